"""Byte-level BPE encoding in linear time, with an Aho-Corasick trie and backtracking.

Applying merges one by one takes quadratic time on long words. This encoder walks a word
from left to right instead: it takes the longest vocabulary entry at its position (found in
a trie over the bytes, written as Latin-1 characters) and keeps it when the pair with the
token before is one that merging would leave apart. If not, it tries the next shorter
entry, and when none is left it takes the last token back. A sequence whose neighbours are
all compatible is exactly what the merges produce. Compatibility depends only on the two
tokens, so it is remembered.

Words of usual length take these steps together: the trie, the tokens and the places of thousands
of words are arrays, and each step moves every word on by one token or back by one.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.word_memory import WordMemory

#: Split pattern of the vocabulary: matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space before other text always starts a match, so texts can be cut there first and the
#: pieces, which repeat a lot, looked up. ODD_SPACE finds spaces that are not of this kind.
CUT = re.compile(r" (?=\S)")
ODD_SPACE = re.compile(r" (?!\S)")
#: Bytes of remembered words per Python worker, and number of remembered token pairs.
REMEMBERED_BYTES = 60 << 20
REMEMBERED_PAIRS = 200_000
PAIR_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are cut and looked up together.
TOGETHER_BYTES = 4 << 20
#: Words that are encoded in step, and their greatest length in bytes.
WORDS_IN_STEP = 20_000
LONGEST_IN_STEP = 40


def read_ranks(path: str) -> bytes:
    """Content of a ``.tiktoken`` rank file: a base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class ByteBPE:
    """Encoder and decoder of a vocabulary of byte strings by rank."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.by_rank = pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())
        self.pattern = regex.compile(pattern)
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.longest = max(map(len, self.ranks))
        #: Each token's longest proper prefix that is a token too.
        self.shorter = {token: self._entry(token[:-1]) for token in self.ranks}
        self.apart: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.memory = WordMemory(REMEMBERED_BYTES)
        self.steps = WordsInStep(self)

    def _entry(self, start: str) -> str | None:
        """The longest vocabulary entry that ``start`` begins with."""
        while start and start not in self.ranks:
            start = start[:-1]
        return start or None

    def _last_merge(self, token: str) -> tuple[str, str] | None:
        """The two tokens that merging joins last to get ``token``; None for a single byte."""
        if token not in self.halves:
            parts, ranks, none = list(token), self.ranks, len(self.ranks)
            while len(parts) > 2:
                merged = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
                at = merged.index(min(merged))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = tuple(parts) if len(parts) == 2 else None
        return self.halves[token]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """True when merging the bytes of both tokens gives these two tokens again.

        Undoes the merges that lead to both tokens, latest first, as far as they touch the
        border between them. At no time may a merge across the border have come earlier than
        the one undone last."""
        ranks, none = self.ranks, len(self.ranks)
        (left, right), undone, apart = pair, none, True
        while apart:
            if ranks.get(left + right, none) < undone:
                apart = False
                break
            before, after = self._last_merge(left), self._last_merge(right)
            if before and (not after or ranks[left] > ranks[right]):
                undone, left = ranks[left], before[1]
            elif after:  # of two equal merges, the left one comes first
                undone, right = ranks[right] + 1, after[0]
            else:
                break
        if len(self.apart) >= REMEMBERED_PAIRS:
            self.apart.clear()
        self.apart[pair] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """Ranks of one match of the split pattern, given as Latin-1 characters."""
        ranks, apart, shorter = self.ranks, self.apart, self.shorter
        if word in ranks:
            return [ranks[word]]
        prefix, longest, size = self.trie.longest_prefix, self.longest, len(word)
        done: list[str] = []
        dead: set[int] = set()  # places that no valid sequence passes through
        at, last = 0, None
        token = self._entry(word[:prefix(word[:longest])])
        while True:
            while token:
                end = at + len(token)
                if end not in dead:
                    if last is None:
                        break
                    fits = apart.get((last, token))
                    if fits or fits is None and self._stay_apart((last, token)):
                        break
                token = shorter[token]
            if token:
                done.append(token)
                if end == size:
                    return [ranks[t] for t in done]
                at, last = end, token
                token = word[at:at + longest]
                token = token[:prefix(token)]
                if token not in ranks:
                    token = self._entry(token)
            else:
                dead.add(at)
                token = shorter[done.pop()]
                at -= len(last)
                last = done[-1] if done else None

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of matches of the split pattern, as 32-bit integers end to end."""
        encoded = [word.encode() for word in words]
        short = [w for w in encoded if len(w) <= LONGEST_IN_STEP]
        in_step = chain.from_iterable(self.steps.encode(short[at:at + WORDS_IN_STEP])
                                      for at in range(0, len(short), WORDS_IN_STEP))
        return [next(in_step) if len(w) <= LONGEST_IN_STEP
                else array("i", self.encode_word(w.decode("latin-1"))).tobytes() for w in encoded]

    def _pieces(self, pieces: list[str], often: list[bool]) -> list[bytes]:
        """Ids of each piece, remembered or encoded. Those that come ``often`` are remembered."""
        known = self.memory.found.get
        found = [known(p) for p in pieces]
        new = [at for at, ids in enumerate(found) if ids is None]
        # A word of letters is one match of the pattern.
        matches = [[pieces[at]] if pieces[at].removeprefix(" ").isalpha() else self.pattern.findall(pieces[at])
                   for at in new]
        ids = {m: known(m) for m in chain.from_iterable(matches)}
        unknown = [m for m, i in ids.items() if i is None]
        ids.update(zip(unknown, self.encode_words(unknown), strict=True))
        for at, parts in zip(new, matches, strict=True):
            found[at] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[m] for m in parts])
            if often[at]:
                self.memory.keep(pieces[at], found[at])
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers end to end."""
        return self.encode_texts(pa.array([text], pa.string())).values.to_numpy().tobytes()

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; NULL reads as empty. Texts that come together have most of their
        pieces in common, so each different piece is looked up once and its ids are copied."""
        texts = texts.fill_null("")
        parts = [self._encode_together(texts[start:end]) for start, end in _runs(texts, TOGETHER_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    def _encode_together(self, texts: pa.Array) -> pa.ListArray:
        if any(ODD_SPACE.search(t) for t in texts.to_pylist()):
            cut = pa.array([CUT.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            cut = pc.split_pattern(texts, " ")
        ends = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        pieces, first = cut.flatten(), np.zeros(ends[-1], bool)
        first[ends[:-1]] = True  # these have no space before them
        rest = pieces.filter(pa.array(~first)).dictionary_encode()
        different = rest.dictionary.to_pylist()
        often = np.bincount(rest.indices.to_numpy(), minlength=len(different)) > 1
        found = self._pieces([" " + p for p in different] + pieces.filter(pa.array(first)).to_pylist(),
                             often.tolist() + [False] * len(texts))
        which = np.empty(len(first), np.int32)
        which[~first] = rest.indices.to_numpy()
        which[first] = np.arange(len(texts)) + len(different)
        ids = _id_lists(found).take(pa.array(which))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for; an unknown id is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for (NULL: none); an unknown id is an error."""
        found = self.by_rank.take(ids.flatten())
        if found.null_count:
            raise KeyError("unknown token id")
        ends = np.concatenate(([0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())))
        starts = np.frombuffer(found.buffers()[1], np.int32) if len(found) else np.zeros(1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts[ends]), found.buffers()[2]])


class WordsInStep:
    """Encodes many short words at once, by the same steps as :meth:`ByteBPE.encode_word`."""

    def __init__(self, bpe: ByteBPE):
        self.bpe = bpe
        tokens = sorted(bpe.ranks)
        starts = sorted({t[:n] for t in tokens for n in range(len(t))})  # "", the root, comes first
        node = {start: at for at, start in enumerate(starts)}
        for token in tokens:  # nodes that no longer token begins with follow
            node.setdefault(token, len(node))
        #: Next node by node and byte, or -1. Nodes without children share the last row; no word has byte 256.
        self.child = np.full((len(starts) + 1, 257), -1, np.int32)
        for start, at in node.items():
            if start:
                self.child[node[start[:-1]], ord(start[-1])] = at
        self.rank = np.array([bpe.ranks.get(start, -1) for start in node], np.int32)
        most = max(bpe.tokens) + 1
        self.size, self.shorter = np.zeros(most, np.int32), np.full(most, -1, np.int32)
        for token, rank in bpe.ranks.items():
            self.size[rank] = len(token)
            self.shorter[rank] = bpe.ranks.get(bpe.shorter[token], -1)
        #: Remembered pairs of tokens, each at the place its hash gives, and whether they stay apart.
        self.pair, self.apart = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)

    def _longest(self, words: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The longest token in each ``row`` of ``words`` that starts at ``at``, or -1."""
        best, live, node = np.full(len(row), -1, np.int32), np.arange(len(row)), np.zeros(len(row), np.int32)
        while len(live):
            node = self.child[np.minimum(node, len(self.child) - 1), words[row[live], at[live]]]
            on = node >= 0
            live, node = live[on], node[on]
            at = at + 1
            rank = self.rank[node]
            best[live] = np.where(rank >= 0, rank, best[live])
        return best

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        place = ((pair.view(np.uint64) * MIX) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        apart, new = self.apart[place], np.flatnonzero(self.pair[place] != pair)
        if len(new):
            different, which = np.unique(pair[new], return_inverse=True)
            token = self.bpe.tokens
            found = [self.bpe._stay_apart((token[p >> 32].decode("latin-1"), token[p & 0xFFFFFFFF].decode("latin-1")))
                     for p in different.tolist()]
            apart[new] = np.array(found)[which]
            self.pair[place[new]], self.apart[place[new]] = pair[new], apart[new]
        return apart

    def encode(self, encoded: list[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit integers end to end."""
        sizes = np.array([len(w) for w in encoded], np.int32)
        words = np.full((len(encoded), LONGEST_IN_STEP + 1), 256, np.int16)
        words[np.arange(words.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(encoded), np.uint8)
        done = np.zeros((len(encoded), LONGEST_IN_STEP + 1), np.int32)  # tokens so far
        dead = np.zeros(words.shape, bool)  # places that no valid sequence passes through
        at, count = np.zeros(len(encoded), np.int32), np.zeros(len(encoded), np.int32)
        row = np.flatnonzero(sizes)
        token = np.full(len(encoded), -1, np.int32)  # the one to try next
        token[row] = self._longest(words, row, at[row])
        while len(row):
            back = row[token[row] < 0]
            row = row[token[row] >= 0]
            dead[back, at[back]] = True
            count[back] -= 1
            last = done[back, count[back]]
            at[back] -= self.size[last]
            token[back] = self.shorter[last]

            end = at[row] + self.size[token[row]]
            fits = ~dead[row, end]
            check = np.flatnonzero(fits & (count[row] > 0))
            before = row[check]
            fits[check] = self._stay_apart(done[before, count[before] - 1], token[before])
            wrong, on = row[~fits], row[fits]
            token[wrong] = self.shorter[token[wrong]]
            done[on, count[on]] = token[on]
            count[on] += 1
            at[on] = end[fits]
            on = on[at[on] < sizes[on]]
            token[on] = self._longest(words, on, at[on])
            row = np.concatenate((back, wrong, on))
        ids = done[np.arange(done.shape[1]) < count[:, None]].tobytes()
        ends = (4 * np.cumsum(count)).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def _runs(texts: pa.Array, most_bytes: int) -> list[tuple[int, int]]:
    """(start, end) of consecutive texts of about ``most_bytes`` together; a longer one is alone."""
    run = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // most_bytes
    starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(texts)]))


@lru_cache(1)
def _tokenizer(rank_file: bytes) -> ByteBPE:
    """One per Python worker, so what it has learned serves all its tasks."""
    return ByteBPE(rank_file)


def _id_lists(encoded: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_text(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column, as an array. NULL and empty texts have none; strings
    that look like special tokens are ordinary text."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _tokenizer(rank_file).encode_texts(texts)

    return encode(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The UTF-8 bytes that an array of token ids stands for. NULL and empty: no bytes."""
    @F.arrow_udf(T.BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        return _tokenizer(rank_file).decode_lists(rows)

    return decode(ids)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Struct of ``ids`` (as :func:`encode_text`) and ``decoded``, the bytes the ids stand
    for. Both in one pass: Spark would encode twice for a column that is also decoded."""
    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                               T.StructField("decoded", T.BinaryType())]))
    def both(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(rank_file)
        ids = tokenizer.encode_texts(texts)
        return pa.StructArray.from_arrays([ids, tokenizer.decode_lists(ids)], ["ids", "decoded"])

    return both(text)

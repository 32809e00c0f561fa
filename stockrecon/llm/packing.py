"""Packs tokenised documents into training sequences of one length, with little waste.

The plan is made from the histogram of piece lengths alone, which has one number per possible
length however many documents there are. A pattern is a set of up to three lengths that fill a
sequence exactly. How often each pattern is used is fitted to the histogram by non-negative
least squares and rounded down; the pieces that are left, mostly short ones, go where they fit
best, longest first. The plan lists ranges of equal-length pieces with their places, so pieces
find their place by their number among those of equal length.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from stockrecon.llm.word_memory import WordMemory

#: Bytes of remembered words per Python worker.
REMEMBERED_BYTES = 120 << 20
#: Latin letters come before this one; each is normalized by itself.
LATIN = 0x250
#: Most patterns that are fitted; beyond it, fewer lengths serve as the shortest of three.
MOST_PATTERNS = 400_000
#: Pieces of one length that are numbered in one task, about.
NUMBERED_TOGETHER = 200_000


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others for the letters from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    return {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(shown)))}


class WordTokenizer:
    """Token ids from a ``tokenizers`` file, whose first pattern keeps words apart at white
    space, and whose model has byte-level entries. Words and their parts repeat a lot, so they
    are looked up. New words of Latin letters are split here, which takes a fraction of the
    library's time for a word; the library does all others."""

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.model = self.tokenizer.model
        self.normalized = {c: self.tokenizer.normalizer.normalize_str(chr(c)) for c in range(33, LATIN)}
        split = json.loads(file)["pre_tokenizer"]["pretokenizers"][0]
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.letters = _byte_letters()
        self.memory = WordMemory(REMEMBERED_BYTES)

    def _part(self, part: bytes) -> bytes:
        letters = part.decode("latin-1")
        tokens = self.model.tokenize(letters if letters.isascii() else letters.translate(self.letters))
        ids = array("I", [t.id for t in tokens]).tobytes()
        self.memory.keep(part, ids)
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if text.isprintable() and max(text) < chr(LATIN):
            known = self.memory.found.get
            parts = map(str.encode, self.pattern.findall(text.translate(self.normalized)))
            ids = b"".join([known(p) or self._part(p) for p in parts])
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self.memory.keep(word, ids)
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a text as 32-bit integers end to end."""
        known, word = self.memory.found.get, self._word
        return b"".join([known(w) or word(w) for w in text.split()])


@lru_cache(1)
def _tokenizer(file: str) -> WordTokenizer:
    """One per Python worker, so what it has learned serves all its tasks."""
    return WordTokenizer(file)


def cut_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """The token ids of every row of ``documents``, closed by ``end_id``, in pieces of at most
    ``capacity``: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (32-bit
    little-endian integers end to end). Only the last piece of a document may be shorter. A
    NULL text reads as empty: its only piece holds ``end_id``. ``tokenizer_file`` is the
    content of a ``tokenizers`` file."""
    end = int(end_id).to_bytes(4, "little")

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def pieces(texts: pa.Array) -> pa.Array:
        out, ends = [], [0]
        encode = _tokenizer(tokenizer_file).encode
        for text in texts:
            ids = encode(text.as_py() or b"") + end
            out += [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
            ends.append(len(out))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out, pa.binary()))

    cut = documents.select("doc_id", F.posexplode(pieces(F.col("text").cast("binary"))).alias("piece", "ids"))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                      (F.octet_length("ids") / 4).cast("long").alias("length"), "ids")


def full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of one to three ``lengths`` that add up to ``capacity``, as rows; missing
    places are 0. With very many, only some of the lengths stand as the shortest of three."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    shortest = lengths[3 * lengths <= capacity]
    shortest = shortest[::max(1, len(shortest) * len(lengths) // (3 * MOST_PATTERNS))]
    pairs = lengths[(2 * lengths <= capacity) & present[capacity - lengths]]
    found = [np.stack([0 * pairs, pairs, capacity - pairs], axis=1)]
    if present[capacity]:
        found.append(np.array([[0, 0, capacity]]))
    for a in shortest:
        b = lengths[(lengths >= a) & (2 * lengths <= capacity - a)]
        b = b[present[capacity - a - b]]
        found.append(np.stack([0 * b + a, b, capacity - a - b], axis=1))
    return np.concatenate(found)


def fit_patterns(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Uses of each pattern, at least 0, that come nearest to ``histogram`` in squared error:
    accelerated projected gradient steps. An error weighs as much as the piece is long, since
    short pieces are easily placed later."""
    weight = (np.arange(len(histogram)) / len(histogram)) ** 2
    weight[0] = 0

    def slope(x: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(column, x, len(histogram)) for column in patterns.T)
        error = weight * (used - histogram)
        return sum(error[column] for column in patterns.T)

    flat = slope(np.zeros(len(patterns)))
    steepest = np.random.default_rng(0).random(len(patterns))
    for _ in range(20):  # the largest curvature bounds the step
        steepest = slope(steepest / np.linalg.norm(steepest)) - flat
    step = 1 / (1.05 * np.linalg.norm(steepest))
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        nearer = np.maximum(ahead - step * slope(ahead), 0)
        faster = (1 + (1 + 4 * pace ** 2) ** 0.5) / 2
        ahead = nearer + (pace - 1) / faster * (nearer - x)
        x, pace = nearer, faster
    return x


def plan_sequences(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Places for ``histogram[n]`` pieces of each length n; the last entry is the capacity.

    One entry per range of equal-length pieces: ``length``, ``first`` (number of its first
    piece among those of this length), ``sequence`` (where that piece goes), ``offset`` (its
    place there) and ``each`` (how many of the pieces follow each other in one sequence before
    the next sequence gets as many).
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    slots: list[tuple[int, int, int, int, int]] = []
    done = np.zeros_like(left)
    rooms: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
    sequences = 0

    def place(length: int, sequence: int, count: int, offset: int, each: int = 1) -> None:
        slots.append((length, done[length], sequence, offset, each))
        done[length] += count * each
        left[length] -= count * each

    patterns = full_patterns(np.flatnonzero(left), capacity)
    if not len(patterns):
        patterns = np.array([[0, 0, capacity]])
    uses = np.floor(fit_patterns(patterns, left.astype(float)) + 1e-6).astype(np.int64)
    for pattern, count in zip(patterns[uses > 0].tolist(), uses[uses > 0].tolist(), strict=True):
        parts = [p for p in pattern if p]
        count = min(count, *(int(left[p]) // parts.count(p) for p in parts))
        if count:
            offset = 0
            for part in parts:
                place(part, sequences, count, offset)
                offset += part
            sequences += count

    for length in range(capacity, 0, -1):
        while left[length]:
            free = min((room for room in rooms if room >= length), default=capacity)
            each = min(free // length, int(left[length]))
            wanted = int(left[length]) // each
            if free in rooms:
                first, count = rooms[free].pop()
                if not rooms[free]:
                    del rooms[free]
                if count > wanted:
                    rooms.setdefault(free, []).append((first + wanted, count - wanted))
                    count = wanted
            else:
                first, count = sequences, wanted
                sequences += count
            place(length, first, count, capacity - free, each)
            if free > each * length:
                rooms.setdefault(free - each * length, []).append((first, count))
    table = np.array(slots, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "first", "sequence", "offset", "each"), table.T, strict=True))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` (from 0) and the ``offset`` there of each row.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other columns
    are kept. A sequence is filled from offset 0 without gaps. The rows are read three times,
    so a costly input should be saved first.
    """
    sizes = pieces.groupBy("length").count().toPandas()  # one row per length at most
    if not len(sizes):
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[sizes["length"]] = sizes["count"]
    plan = plan_sequences(histogram)

    # Pieces of one length are numbered in parts, so that a common length is no single task.
    sizes["_parts"] = sizes.pop("count") // NUMBERED_TOGETHER + 1
    parts = F.broadcast(pieces.sparkSession.createDataFrame(sizes))
    dealt = pieces.join(parts, "length").withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), "_parts"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "_part").count().select(
        "length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("_number", F.row_number().over(order) - 1).join(
        F.broadcast(starts), ["length", "_part"])  # one row per length and NUMBERED_TOGETHER pieces

    # Lengths and numbers as one ascending key, to find a piece's range by bisection.
    shift = int(histogram.max()) + 1
    keys = plan["length"] * shift + plan["first"]

    @F.arrow_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(keys, length * shift + number, side="right") - 1
        along, within = np.divmod(number - plan["first"][at], plan["each"][at])
        return pa.StructArray.from_arrays([pa.array(plan["sequence"][at] + along),
                                           pa.array(plan["offset"][at] + within * length)],
                                          ["sequence_id", "offset"])

    placed = numbered.withColumn("_place", find(F.col("length"), F.col("_before") + F.col("_number")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")

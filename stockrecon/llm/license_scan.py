"""Licence detection with a positional index of rare words.

The words of all licence templates are indexed with their positions. Of each template only
the rarest words serve as entries, by how many texts of the corpus hold them, so common
words cost nothing. In a text, each entry found at word i that a template has at position p
speaks for the template starting at word i - p. Where enough entries agree on a start, the
template's mandatory key phrases are compared word by word, and the place counts.

A template of one phrase is found everywhere it stands, since every place of the phrase has
its rarest word. Longer notices are found where their key phrases are intact; other words
may differ.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words are runs of ASCII digits and letters (A-Z in lower case) and of all other characters
#: beyond ASCII. As bytes: what isn't part of a word becomes a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122
                   else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Template:
    """A licence wording. ``key_phrases`` must stand in ``text`` and be intact in a match;
    by default the whole text is one. ``base`` marks the plain phrases of the first set."""
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    base: bool = False


TEMPLATES = (
    Template("mit", "under the mit license", base=True),
    Template("apache-2", "apache license version 2", base=True),
    Template("cc-by-nc", "cc by nc", base=True),
    # Phrases and notices by which other public licences are named or granted.
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl-2.1", "gnu lesser general public license version 2 1"),
    Template("lgpl-3", "gnu lesser general public license version 3"),
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("epl-2", "eclipse public license version 2"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc0", "cc0 1 0 universal"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files the software to deal in the software without "
             "restriction", ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or "
             "without fee is hereby granted", ("distribute this software for any purpose with or without fee",)),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy "
             "of the license at http www apache org licenses license 2 0",
             ("except in compliance with the license", "apache org licenses license 2 0")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met",
             ("redistribution and use in source and binary forms", "following conditions are met")),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)


class LicenseIndex:
    """Postings of the templates' rarest words: word -> (template, position)."""

    def __init__(self, templates: tuple[Template, ...], idf: dict[bytes, float], entries: int = 3):
        self.templates = templates
        self.words = [words_of(t.text.encode()) for t in templates]
        self.phrases = [self._places(t, w) for t, w in zip(templates, self.words, strict=True)]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, (template, words) in enumerate(zip(templates, self.words, strict=True)):
            # One phrase needs only its rarest word; of a notice, two entries must agree.
            inside = sorted({at + i for at, n in self.phrases[number] for i in range(n)})
            rarest = sorted(inside, key=lambda i: (-idf.get(words[i], math.inf), i))
            chosen = rarest[:entries if template.key_phrases else 1]
            self.needed.append(min(2, len(chosen)) if template.key_phrases else 1)
            for position in chosen:
                self.postings[words[position]].append((number, position))
        self.postings = dict(self.postings)

    @staticmethod
    def _places(template: Template, words: list[bytes]) -> list[tuple[int, int]]:
        """(position, length) of each key phrase in the template."""
        found = []
        for phrase in template.key_phrases or (template.text,):
            wanted = words_of(phrase.encode())
            at = next((i for i in range(len(words)) if words[i:i + len(wanted)] == wanted), None)
            if at is None or not wanted:
                raise ValueError(f"{template.label}: no such key phrase in the text: {phrase!r}")
            found.append((at, len(wanted)))
        return found

    def places(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, first word, share of the template's words that agree) of each match."""
        postings = self.postings
        votes: Counter[tuple[int, int]] = Counter()
        for i in [i for i, w in enumerate(words) if w in postings]:
            for number, position in postings[words[i]]:
                votes[number, i - position] += 1
        found = []
        for (number, start), n in votes.items():
            template = self.words[number]
            if n >= self.needed[number] and all(
                    start + at >= 0 and words[start + at:start + at + size] == template[at:at + size]
                    for at, size in self.phrases[number]):
                same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(template))
                found.append((number, start, same / len(template)))
        return sorted(found, key=lambda f: (f[1], f[0]))


def word_rarity(texts: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[bytes, float]:
    """Inverse document frequency of each template word over all rows of ``texts``; words
    that no text holds are left out."""
    wanted = frozenset(w for t in templates for w in words_of(t.text.encode()))

    def count(batches):
        found, rows = Counter(), 0
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                found.update(wanted.intersection(words_of(text.as_py())))
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array([*found, b""], pa.binary()), pa.array([*found.values(), rows])],
                                         ["word", "texts"])

    counts = {bytes(r["word"]): r["texts"] for r in texts.select("text").mapInArrow(count, "word binary, texts long")
              .groupBy("word").agg(F.sum("texts").alias("texts")).collect()}
    total = counts.pop(b"", 0)
    return {word: math.log((total + 1) / n) for word, n in counts.items()}


def scan_licenses(text: Column, index: LicenseIndex) -> Column:
    """Struct of ``n_words`` and ``places`` for a text column: one place per match, in order,
    with ``label``, ``base``, ``word`` (its first, from 0) and ``score`` (share of the
    template's words that agree). NULL and empty texts have no words and no places."""
    place = T.StructType([T.StructField("label", T.StringType()), T.StructField("base", T.BooleanType()),
                          T.StructField("word", T.LongType()), T.StructField("score", T.DoubleType())])
    result = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("places", T.ArrayType(place))])
    kind = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("word", pa.int64()),
                               ("score", pa.float64())]))

    @F.arrow_udf(result)
    def scan(texts: pa.Array) -> pa.Array:
        sizes, found = [], []
        for value in texts.cast(pa.large_binary()):
            words = words_of(value.as_py())
            sizes.append(len(words))
            found.append([{"label": index.templates[t].label, "base": index.templates[t].base,
                           "word": start, "score": score} for t, start, score in index.places(words)])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, kind)],
                                          ["n_words", "places"])

    return scan(text)

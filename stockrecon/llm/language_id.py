"""Language identification with language-bitmask n-gram filters.

A bit-sliced Bloom filter holds the typical letter sequences of all languages at once:
each slot has one bit per language, so looking a sequence up (the AND of its slots) gives
every language that uses it. A text's sequences are looked up, the hits are counted per
language and corrected for the false positives that the filter's fill rate predicts, and
the language with the largest corrected count wins.

Sequences are four bytes of the text in UTF-8, with ASCII letters in lower case and other
ASCII characters as spaces, and with no space in the middle. Whole texts are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from stockrecon.llm.arrow_text import LETTERS, SPACE, blocks, text_bytes

#: Predicted for a text that is NULL or has no letter.
UNDETERMINED = "und"
GRAM = 4
BLOCK = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: A text is in a language if it reaches this share of the median score of the language's
#: training texts. Noisy texts of a language stay above it; most texts of others don't.
FAMILIAR = 0.55
#: How many standard deviations below that share a text's hits may fall by chance.
DEVIATIONS = 2


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages in shared slots. ``planes[p, slot]`` has the bits of
    languages 8p to 8p+7; ``false_rate`` is each language's chance of a chance hit."""
    languages: tuple[str, ...]
    planes: np.ndarray
    false_rate: np.ndarray


def _slots(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = grams.astype(np.uint64) * MULTIPLIER
    low = np.uint64((1 << bits) - 1)
    return ((mixed >> np.uint64(64 - bits)).astype(np.intp),
            ((mixed >> np.uint64(20)) & low).astype(np.intp))


def build_filters(grams: dict[str, np.ndarray], slot_bits: int = 18) -> LanguageFilters:
    """Filters holding the given sequences per language. Languages keep the order given,
    which also decides ties."""
    languages = tuple(grams)
    planes = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    for i, language in enumerate(languages):
        for slots in _slots(grams[language], slot_bits):
            planes[i // 8, slots] |= np.uint8(1 << (i % 8))
    fill = [np.mean((planes[i // 8] >> (i % 8)) & 1) for i in range(len(languages))]
    return LanguageFilters(languages, planes, np.array(fill, float) ** 2)


def _grams(flat: np.ndarray, ends: np.ndarray, start: int, end: int):
    """Letter sequences starting in ``flat[start:end]`` and which of them count."""
    letters = LETTERS[flat[start:end + GRAM - 1]]
    n = min(end - start, len(letters) - GRAM + 1)
    if n <= 0:
        return None
    grams = np.ndarray((n,), "<u4", letters, strides=(1,))
    valid = (letters[1:n + 1] != SPACE) & (letters[2:n + 2] != SPACE)
    for back in range(1, GRAM):  # a sequence never runs into the next text
        at = ends - back - start
        valid[at[(at >= 0) & (at < n)]] = False
    return grams, valid


def _per_text(flags: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
    """How many of the block's flags lie in each text."""
    running = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(running[np.clip(offsets - start, 0, len(flags))])


def language_counts(texts: pa.Array, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Per text: hits per language (corrected for false positives) and sequences read."""
    flat, offsets = text_bytes(texts)
    bits = int(filters.planes.shape[1]).bit_length() - 1
    hits = np.zeros((len(filters.languages), len(texts)))
    total = np.zeros(len(texts), np.int64)
    for start, end in blocks(len(flat), BLOCK):
        found = _grams(flat, offsets[1:], start, end)
        if found is None:
            continue
        grams, valid = found
        total += _per_text(valid, offsets, start)
        first, second = _slots(grams, bits)
        for p, plane in enumerate(filters.planes):
            mask = plane[first] & plane[second] * valid
            for i in range(8 * p, min(8 * p + 8, len(filters.languages))):
                hits[i] += _per_text((mask >> (i % 8)) & 1, offsets, start)
    rate = filters.false_rate[:, None]
    return np.maximum(hits - total * rate, 0) / np.maximum(1 - rate, 1e-9), total


def predict_language(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is the share of the text's sequences that belong to the language, 0 to 1. A
    NULL text, an empty one or one without a letter is ``und`` with score 0. A text with
    letters but no known sequence gets the language with the most training texts, score 0.
    Ties go to the language with more training texts.
    """
    kind = T.StructType([T.StructField("lang_pred", T.StringType()),
                         T.StructField("score", T.DoubleType())])
    if not filters.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf(kind)
    def best(texts: pa.Array) -> pa.Array:
        hits, total = language_counts(texts, filters)
        winner = hits.argmax(axis=0) if len(texts) else np.zeros(0, int)
        score = hits[winner, np.arange(len(texts))] / np.maximum(total, 1)
        names = pa.array(filters.languages).take(pa.array(winner))
        return pa.StructArray.from_arrays([names, pa.array(np.clip(score, 0, 1))],
                                          ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(unknown)


def _letter_bytes(texts: pa.Array) -> np.ndarray:
    """How many bytes of each text belong to letters."""
    flat, offsets = text_bytes(texts)
    found = np.zeros(len(texts), np.int64)
    for start, end in blocks(len(flat), BLOCK):
        found += _per_text(LETTERS[flat[start:end]] != SPACE, offsets, start)
    return found


def in_known_language(text: Column, filters: LanguageFilters, least: dict[str, float]) -> Column:
    """Whether a text is in one of the languages of ``filters``: its best language scores at
    least what ``least`` asks for it (see :func:`least_scores`), or misses that by no more than
    chance explains, which is much for a short text. NULL texts and those without letters are in
    none."""
    if not filters.languages:
        return F.lit(False)
    limits = np.array([least.get(language, 0.0) for language in filters.languages])

    @F.arrow_udf(T.BooleanType())
    def known(texts: pa.Array) -> pa.Array:
        hits, total = language_counts(texts, filters)
        # Words have a sequence for every other letter at least; lone letters have none.
        total = np.maximum(total, _letter_bytes(texts) // 2)
        least = limits[hits.argmax(axis=0)]
        chance = DEVIATIONS * np.sqrt(total * least * (1 - least))
        return pa.array(hits.max(axis=0) >= total * least - chance)

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), known(text)).otherwise(False)


def _usable(texts: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of the rows that have both."""
    return texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")


def least_scores(texts: DataFrame, filters: LanguageFilters) -> dict[str, float]:
    """The score from which a text counts as being in a language, for each language in
    ``texts``: :data:`FAMILIAR` times the median score of all its texts."""
    scores = _usable(texts).select("lang", predict_language(F.col("text"), filters)["score"].alias("score"))
    typical = scores.groupBy("lang").agg(F.percentile_approx("score", 0.5).alias("score"))
    return {r["lang"]: FAMILIAR * r["score"] for r in typical.collect()}


def _gram_counts(names: pa.Array, rows: list[np.ndarray], grams: list[np.ndarray]) -> pa.RecordBatch:
    """How many texts of each language hold each sequence; ``rows`` are places in ``names``."""
    keys, counts = np.unique(np.concatenate(rows) << 32 | np.concatenate(grams), return_counts=True)
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(counts)], ["lang", "gram", "texts"])


def fit_language_filters(texts: DataFrame, grams_per_language: int = 5000) -> LanguageFilters:
    """Filters of the languages in ``texts`` (columns ``text``, ``lang``).

    Each language's most widespread sequences are kept, counted by the texts that hold them,
    over all texts. Rows without text or language teach nothing. No usable row gives filters
    without languages.
    """
    usable = _usable(texts)
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return build_filters({})

    def text_grams(batches):
        for batch in batches:
            coded = batch.column("lang").dictionary_encode()
            places = coded.indices.to_numpy()
            flat, offsets = text_bytes(batch.column("text"))
            langs, grams, held = [], [], 0
            for row in range(len(places)):
                text = flat[offsets[row]:offsets[row + 1]]
                found = _grams(text, np.array([len(text)]), 0, len(text))
                if found is not None:
                    own = np.unique(found[0][found[1]])
                    grams.append(own.astype(np.int64))
                    langs.append(np.full(len(own), places[row], np.int64))
                    held += len(own)
                if held > BLOCK:
                    yield _gram_counts(coded.dictionary, langs, grams)
                    langs, grams, held = [], [], 0
            if grams:
                yield _gram_counts(coded.dictionary, langs, grams)

    counted = (usable.mapInArrow(text_grams, "lang string, gram long, texts long")
               .groupBy("lang", "gram").agg(F.sum("texts").alias("count")))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top = (counted.withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= grams_per_language).select("lang", "gram").toPandas())
    ranked = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    return build_filters({lang: top.loc[top["lang"] == lang, "gram"].to_numpy(np.uint32)
                          for lang in ranked})

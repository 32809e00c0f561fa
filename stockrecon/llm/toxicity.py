"""Toxicity scores from a factorisation machine over hashed terms.

A linear model adds up the weight of each term, so it cannot tell an insult aimed at a
group from the same words apart. A factorisation machine gives each term a short vector as
well, and the inner products of the vectors weigh every pair of terms in a text.

Terms are the text's words and their first 4, 5, 6 and 7 bytes (stems), hashed to 2^22
slots. Scripts that write no spaces, such as Chinese or Thai, give every two characters instead.
Training keeps the slots whose presence goes with the label over all labelled texts. It deals the
texts into random blocks, trains a machine on each from the same start and takes the mean of their
parameters. Scoring reads whole texts; how often a term occurs does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.llm.arrow_text import LETTERS, SPACE, blocks, text_bytes
from stockrecon.sources.stages import save_scratch

SLOT_BITS = 22
STEMS = (4, 5, 6, 7)
BLOCK = 1 << 20
#: Size of the bitmap that tells labelled texts from most others (2 MB).
FILTER_BITS = 24
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first k bytes of eight read as one little-endian number.
FIRST = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """``feature[slot]`` is the slot's row in ``weights`` and ``factors``, or -1."""
    feature: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _slots(values: np.ndarray) -> np.ndarray:
    return ((values * MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _word_end(flat: np.ndarray, start: int, end: int) -> int:
    """The first place from ``start`` on that holds no letter, or ``end``."""
    for at in range(start, end, BLOCK):
        gaps = np.flatnonzero(LETTERS[flat[at:min(at + BLOCK, end)]] == SPACE)
        if len(gaps):
            return at + int(gaps[0])
    return int(end)


def _terms(flat: np.ndarray, offsets: np.ndarray):
    """Yields (row, slot) arrays of all terms: word by word, block by block. A word longer
    than 16 bytes is known by its first and last 8 bytes and its length."""
    for start, end in blocks(len(flat), BLOCK):
        # Two characters of three bytes each, wherever the first one begins.
        pairs = np.flatnonzero(flat[start:end] >= 0xE0) + start
        rows = np.searchsorted(offsets, pairs, side="right") - 1
        inside = pairs + 6 <= offsets[rows + 1]
        if inside.any():
            bytes8 = np.ndarray((end - start,), "<u8", np.append(flat[start:end + 7], np.zeros(7, np.uint8)),
                                strides=(1,))
            yield rows[inside], _slots((bytes8[pairs[inside] - start] & FIRST[6]) ^ np.uint64(6 << 56))
        before = LETTERS[flat[start - 1:end - 1]] if start else np.concatenate(
            (np.array([SPACE], np.uint8), LETTERS[flat[:end - 1]]))
        letters = LETTERS[flat[start:end]] != SPACE
        first = letters & (before == SPACE)
        heads = offsets[:-1][(offsets[:-1] >= start) & (offsets[:-1] < end)] - start
        first[heads] = letters[heads]  # a text's first word starts with the text
        starts = np.flatnonzero(first) + start
        if not len(starts):
            continue
        rows = np.searchsorted(offsets, starts, side="right") - 1
        # A word of this block may run on into the next ones, but not into the next text.
        reach = _word_end(flat, end, offsets[np.searchsorted(offsets, end)])
        stops = np.concatenate((np.flatnonzero(LETTERS[flat[start:reach]] == SPACE) + start,
                                offsets[(offsets > start) & (offsets < reach)], [reach]))
        stops.sort()
        lengths = stops[np.searchsorted(stops, starts, side="right")] - starts
        padded = np.zeros(reach - start + 16, np.uint8)
        padded[8:reach - start + 8] = LETTERS[flat[start:reach]]
        eight = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
        heads8 = eight[starts - start + 8] & FIRST[np.minimum(lengths, 8)]
        tails8 = eight[starts - start + lengths] & np.uint64(0xFFFFFFFFFFFFFFFF)
        long = lengths > 8
        words = heads8 + np.where(long, tails8 * np.uint64(31) + lengths.astype(np.uint64), 0)
        yield rows, _slots(words)
        for k in STEMS:
            longer = lengths > k
            yield rows[longer], _slots((heads8[longer] & FIRST[k]) ^ np.uint64(k << 56))


def _present(flat: np.ndarray, offsets: np.ndarray, feature: np.ndarray, n: int):
    """Distinct (row, feature) pairs of the texts, ordered by row."""
    keys = []
    for rows, slots in _terms(flat, offsets):
        known = feature[slots]
        keep = known >= 0
        keys.append(np.unique(rows[keep].astype(np.int64) * n + known[keep]))
    keys = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return keys // n, keys % n


def _margins(rows, features, n_rows, bias, weights, factors):
    """The machine's output per row, and the sum of factor vectors it needs for gradients."""
    linear = np.bincount(rows, weights[features], n_rows)
    sums = np.stack([np.bincount(rows, f[features], n_rows) for f in factors.T], axis=1)
    squares = np.bincount(rows, (factors ** 2).sum(axis=1)[features], n_rows)
    return bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - squares), sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_slots(texts: DataFrame, share: float, most: int = 4096) -> np.ndarray:
    """Up to ``most`` slots of ``texts`` (columns ``toxic``, ``slots``): those in at least three
    texts whose share of toxic texts departs most from the average ``share``, in standard errors."""
    expected = F.col("seen") * share
    spread = F.sqrt(F.greatest(expected * (1 - share), F.lit(1e-9)))
    kept = (texts.select("toxic", F.explode("slots").alias("slot"))  # slots are distinct within a text
            .groupBy("slot").agg(F.count("*").alias("seen"), F.sum("toxic").alias("toxic"))
            .where("seen >= 3").select("slot", (F.abs(F.col("toxic") - expected) / spread).alias("score"))
            .where("score > 0").orderBy(F.desc("score"), "slot").limit(most))
    return kept.select("slot").toArrow().column("slot").to_numpy()


def train_machine(known: np.ndarray, counts: np.ndarray, labels: np.ndarray, kept: np.ndarray,
                  rank: int = 8, steps: int = 300, penalty: float = 2e-3, seed: int = 7) -> ToxicityModel:
    """Fits a model over the slots ``kept`` by full-batch Adam.

    ``known`` holds the features (places in ``kept``) of one text after the other, ``counts`` how
    many each text has. Without slots the model answers the share of toxic texts (no text: 0).
    """
    labels = np.asarray(labels, float)
    share = labels.mean() if len(labels) else 0.0
    feature = np.full(1 << SLOT_BITS, -1, np.int32)
    feature[kept] = np.arange(len(kept))
    rows = np.repeat(np.arange(len(labels)), counts)
    known = np.asarray(known, np.intp)  # else each step converts it many times
    random = np.random.default_rng(seed)
    bias = float(np.log((share + 1e-4) / (1 - share + 1e-4)))
    params = [np.array([bias]), np.zeros(len(kept)), random.normal(0, 0.05, (len(kept), rank))]
    means, powers = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1 if len(kept) else 1):
        bias, weights, factors = params
        margin, sums = _margins(rows, known, len(labels), bias[0], weights, factors)
        error = (_sigmoid(margin) - labels) / len(labels)
        pulled = error[rows]
        by_feature = np.bincount(known, pulled, len(kept))
        pairs = np.stack([np.bincount(known, pulled * s[rows], len(kept)) for s in sums.T], axis=1)
        slopes = [np.array([error.sum()]), by_feature + penalty * weights / len(kept),
                  pairs - factors * by_feature[:, None] + penalty * factors / len(kept)]
        for p, slope, mean, power in zip(params, slopes, means, powers, strict=True):
            mean += 0.1 * (slope - mean)
            power += 0.01 * (slope ** 2 - power)
            p -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(feature, float(params[0][0]), params[1], params[2])


def toxicity_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Score of each text, 0 to 1."""
    flat, offsets = text_bytes(texts)
    if not len(model.weights):
        return np.full(len(texts), _sigmoid(np.array(model.bias)))
    rows, features = _present(flat, offsets, model.feature, len(model.weights))
    margin, _ = _margins(rows, features, len(texts), model.bias, model.weights, model.factors)
    return _sigmoid(margin)


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column, 0 to 1; NULL and empty texts get the score of a text
    without any known term."""
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(toxicity_scores(texts, model))

    return score(text)


def _may_be_in(hashes: DataFrame, column: str) -> Column:
    """False for most rows whose ``column`` is not among those of ``hashes``, true for all others:
    looks up a bitmap of fixed size."""
    bit = F.pmod(F.col(column), F.lit(1 << FILTER_BITS)) + 1
    found = (hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow().to_pydict())
    bits = np.zeros(1 << FILTER_BITS, bool).reshape(-1, 1 << 15)
    for bucket, some in zip(found["bucket"], found["bits"], strict=True):
        bits[bucket - 1] = np.unpackbits(np.frombuffer(some, np.uint8), bitorder="little")
    packed = np.packbits(bits, bitorder="little")

    @F.arrow_udf(T.BooleanType())
    def look_up(places: pa.Array) -> pa.Array:
        at = places.to_numpy() - 1
        return pa.array((packed[at >> 3] >> (at & 7) & 1).astype(bool))

    return look_up(bit)


def _labelled_texts(texts: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Each different labelled text once: ``same`` (its hash), ``toxic`` and ``text``. Labels meet
    the hashes first, so that only texts with a label are shuffled, and those once."""
    hashed = texts.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("same", F.xxhash64("text"))
    marked = hashed if labels is None else hashed.select("doc_id", "same").join(labels, "doc_id")
    marked = save_scratch(marked.where(F.col("toxic").isin(0, 1)).groupBy("same")
                          .agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "toxicity_labels")
    return (hashed.select("same", "text").where(_may_be_in(marked, "same"))
            .groupBy("same").agg(F.first("text").alias("text")).join(marked, "same"))


def fit_toxicity(texts: DataFrame, labels: DataFrame | None = None, block_texts: int = 20000,
                 features: int = 4096) -> ToxicityModel:
    """Trains on all labelled ``texts`` (column ``text``), in blocks of about ``block_texts``.
    ``toxic``, 0 or 1, is a column of theirs or, by ``doc_id``, of ``labels``. Rows without label
    are left out; equal texts count once. The driver gets the ``features`` most telling terms and
    the mean of the blocks' parameters."""
    distinct = _labelled_texts(texts, labels)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def slots(texts: pa.Array) -> pa.Array:
        flat, offsets = text_bytes(texts)
        out = []
        for row in range(len(texts)):
            text = flat[offsets[row]:offsets[row + 1]]
            found = [s for _, s in _terms(text, np.array([0, len(text)]))]
            out.append(np.unique(np.concatenate(found)) if found else np.zeros(0, np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    texts = save_scratch(distinct.select("same", "toxic", slots("text").alias("slots")), "toxicity_terms")
    total, share = texts.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    kept = telling_slots(texts, share, features) if 0 < share < 1 else np.zeros(0, np.int32)
    if not len(kept):
        return train_machine(kept, np.zeros(1, int), np.array([share]), kept)
    order = np.argsort(kept)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def features_of(slots: pa.Array) -> pa.Array:
        flat = slots.flatten().to_numpy(zero_copy_only=False)
        places = np.minimum(np.searchsorted(kept, flat, sorter=order), len(kept) - 1)
        known = kept[order[places]] == flat
        ends = np.concatenate(([0], np.cumsum(known)))[np.cumsum([0, *slots.value_lengths().to_pylist()])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(order[places][known], pa.int32()))

    def train_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("same")
        known = block.column("known").combine_chunks()
        model = train_machine(known.flatten().to_numpy(zero_copy_only=False), known.value_lengths().to_numpy(),
                              block.column("toxic").to_numpy(), kept)
        values = np.concatenate(([model.bias], model.weights, model.factors.ravel()))
        return pa.table({"place": pa.array(np.arange(len(values))), "value": pa.array(values)})

    blocks = -(-total // block_texts)
    trained = (texts.select("same", "toxic", features_of("slots").alias("known"))
               .groupBy(F.pmod("same", F.lit(blocks))).applyInArrow(train_block, "place long, value double")
               .groupBy("place").agg(F.avg("value").alias("value")))
    values = trained.toArrow().sort_by("place").column("value").to_numpy()
    feature = np.full(1 << SLOT_BITS, -1, np.int32)
    feature[kept] = np.arange(len(kept))
    weights, factors = np.split(values[1:], [len(kept)])
    return ToxicityModel(feature, float(values[0]), weights, factors.reshape(len(kept), -1))

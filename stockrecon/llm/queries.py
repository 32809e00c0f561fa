"""Runnable jobs of the training-data operators over a folder of tables.

Each function takes a Spark session and the folder holding the tables (``documents``,
``labels``, ``embeddings``, ``conversations``, one Parquet dataset each), applies one
operator with its production parameters to the whole table and returns the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm import (
    byte_bpe,
    collision_search,
    fill_middle,
    language_id,
    license_scan,
    mixing,
    packing,
    sharding,
    simhash,
    toxicity,
    voronoi_search,
)
from stockrecon.sources.stages import save_scratch
from stockrecon.sources.tables import table_path


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def held_out() -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    documents = _read(spark, root, "documents")
    filters = language_id.fit_language_filters(documents.where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"),
                             language_id.predict_language(F.col("text"), filters).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    documents = _read(spark, root, "documents")
    labels = _read(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents.select("doc_id", "text").where(~held_out()), labels)
    return (documents.select("doc_id", held_out().alias("held_out"),
                             toxicity.score_toxicity(F.col("text"), model).alias("score"))
            .select("*", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id``, ``fingerprint``,
    ``component_id``; four-word shingles, fingerprints at most four bits apart."""
    return simhash.near_duplicates(_read(spark, root, "documents"), shingle_words=4, distance=4)


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder`` (by default the one ``TOKENIZER_DIR`` names)."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"],
                                            "byte_bpe_50k.tiktoken"))


def encode_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id``, ``n_tokens`` and digests of the
    ids (decimal, joined by one space) and of the decoded bytes."""
    ranks = rank_file(tokenizer_dir)
    return token_digests(_read(spark, root, "documents"), ranks)


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token count and digests of ids and decoded bytes per row of ``documents``."""
    tokens = documents.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("t"))
    digits = F.array_join(F.col("t.ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                         F.sha2(digits.cast("binary"), 256).alias("ids_sha256"),
                         F.sha2("t.decoded", 256).alias("decoded_sha256"))


#: Kind of content that each known source delivers, for the top level of the mix.
DOMAINS = {
    "web": tuple(f"src{i}" for i in range(10)),
    "reference": tuple(f"src{i}" for i in range(10, 16)),
    "forum": tuple(f"src{i}" for i in range(16, 20)),
}
#: Target weights of the training mix, relative to the siblings; other nodes weigh 1.
MIX_WEIGHTS = {
    ("web",): 5.0, ("reference",): 3.0, ("forum",): 2.0,
    **{(domain, lang): weight for domain in DOMAINS
       for lang, weight in (("en", 6.0), ("de", 1.5), ("fr", 1.5), ("es", 1.0))},
}


def mix(documents: DataFrame, details: str | None = None) -> DataFrame:
    """``documents`` mixed by domain, language and source to :data:`MIX_WEIGHTS`, each used in
    at most four epochs; a token is taken as four bytes of text. Sources outside
    :data:`DOMAINS` form the domain ``unknown``."""
    domain = F.coalesce(*[F.when(F.col("source").isin(*names), F.lit(d)) for d, names in DOMAINS.items()])
    return mixing.mix_sources(
        documents, {"domain": domain, "language": F.col("lang"), "origin": F.col("source")},
        F.ceil(F.octet_length("text") / 4), MIX_WEIGHTS, details=details)


def mix_to_weights(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents: ``doc_id`` once per epoch that uses it, with its
    place in the tree, its tokens and the epoch."""
    return mix(_read(spark, root, "documents"), "mixed").select("doc_id", "mixed.*")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    documents = _read(spark, root, "documents")
    index = license_scan.LicenseIndex(license_scan.TEMPLATES, license_scan.word_rarity(documents))
    found = documents.select("doc_id", license_scan.scan_licenses(F.col("text"), index).alias("f"))
    base = F.filter("f.places", lambda p: p["base"])
    starts = F.transform(base, lambda p: p["word"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id", "f.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("f.places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("f.places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 24 shards of near-equal bytes, equal texts together."""
    sharded = sharding.shard_texts(_read(spark, root, "documents"), shards=24, overhead=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product of
    components in 256ths."""
    return voronoi_search.exact_top_k(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0,
                                      k=5, scale=256)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five nearest others by cosine, found approximately."""
    return collision_search.nearest_vectors(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def fill_middles(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, cut between lines: its form, the sizes
    of prefix and middle, and digests of the output and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(_read(spark, root, "documents"))
    output, form = F.col("output"), F.col("form")
    cut = made.withColumn("parts", fill_middle.parts(output, form))
    return cut.select(
        "doc_id", "n", "form", F.char_length(F.col("parts")[0]).cast("long").alias("prefix_chars"),
        F.char_length(F.col("parts")[1]).cast("long").alias("middle_chars"),
        F.sha2(output.cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(output, form).cast("binary"), 256).alias("restored_sha256"))


def pack_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, and a
    checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = packing.cut_documents(_read(spark, root, "documents"), file.read(), 2048)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(save_scratch(digests, "pieces"), 2048)

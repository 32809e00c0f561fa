"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

# Made up for the test: two languages to learn, and one that no labelled text is in.
LANGUAGES = {"xa": "bado kilo mune tari", "xb": "zwisch gerund vloss prindt"}
FOREIGN = "hyppe ojuq wefam scagi"


def test_language_stage_rejects_unknown_languages_and_junk(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(LANGUAGES[lang].split()) for _ in range(30)), lang)
            for i, lang in enumerate(["xa", "xb"] * 30)]
    odd = [(100, " ".join([FOREIGN] * 20), None), (101, "q" * 500, None), (102, "q w x " * 50, None),
           (103, None, "xa"), (104, "12 !", "xb"), (105, "Ba.", None), (106, "Gerund, vloss; 1234 PRINDT zwisch!", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(60), 105, 106}
    assert corpus_pipeline.known_language(spark, docs.limit(0), "").count() == 0


def test_toxicity_stage_drops_toxic_texts_only(spark, tmp_path):
    # Made up: only texts with the invented insult are toxic.
    draw = random.Random(2)
    words = LANGUAGES["xa"].split()
    texts = [" ".join(draw.choice(words) for _ in range(20)) + (" grobbelwutz" if i % 5 == 0 else "") for i in range(300)]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (301, "")], "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.not_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i in range(300) if i % 5} | {300, 301}


def test_last_stages_group_mix_and_encode(spark):
    # Made-up documents: three near copies, an unknown source, and texts missing or repeated.
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(1, long, "en", "src1"), (2, long + " end", "en", "src1"), (3, "start " + long, "en", "src2"),
            (4, "another text", None, "elsewhere"), (5, None, "en", "src1"), (6, "a third one of its own", "de", "src17")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    single = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in single.collect()) == [1, 4, 5, 6] and single.columns == docs.columns
    mixed = corpus_pipeline.mixed_sources(spark, single, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} <= {1, 4, 5, 6}
    encoded = corpus_pipeline.token_ids(spark, single, "").collect()
    assert all(r.restored and r.n_tokens == len(r.ids) for r in encoded)
    assert {r.doc_id: r.n_tokens for r in encoded}[5] == 0

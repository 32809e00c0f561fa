"""Operators on texts, against brute force, exact round trips and made-up labelled texts."""

from __future__ import annotations

import os
import random
import re
from time import process_time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from stockrecon.llm import byte_bpe, language_id, license_scan, queries, simhash, toxicity
from stockrecon.llm.arrow_text import text_bytes

DOCS = "doc_id long, text string, lang string, source string, score string"


@pytest.fixture(scope="module")
def ranks():
    return queries.rank_file(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def tokenizer(ranks):
    return byte_bpe.ByteBPE(ranks)


def reference_encoding(tokenizer):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, special_tokens={}, mergeable_ranks={
        token: rank for rank, token in tokenizer.tokens.items()})


def test_encoding_equals_merging_on_random_texts(tokenizer):
    reference, draw = reference_encoding(tokenizer), random.Random(3)
    letters = "abcdefghinorst   \n\t.,'s ABé ß日本🙂019\x1c\x85 "
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 40)))
        ids = np.frombuffer(tokenizer.encode(text), np.int32).tolist()
        assert ids == reference.encode_ordinary(text)
        assert tokenizer.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["ab" * 20000, "the" * 9000, " " * 5000, "<|endoftext|>", "\n\n x"])
def test_encoding_of_long_words_and_special_strings(tokenizer, text):
    ids = np.frombuffer(tokenizer.encode(text), np.int32).tolist()
    assert ids == reference_encoding(tokenizer).encode_ordinary(text)


def test_texts_encoded_together_equal_merging_and_share_their_words(tokenizer, monkeypatch):
    """Made-up words: most are new to the encoder, some too long to be encoded in step."""
    reference, draw = reference_encoding(tokenizer), random.Random(8)
    words = ["".join(draw.choice("abehinorstéß日,.'") for _ in range(draw.choice((3, 9, 20, 60))))
             for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=30)) for _ in range(600)] + ["", None, " a  b \n c ", "日" * 3000]
    encoded, encode_words = [], tokenizer.encode_words
    monkeypatch.setattr(tokenizer, "encode_words", lambda w: encoded.extend(w) or encode_words(w))
    monkeypatch.setattr(byte_bpe, "WORDS_IN_STEP", 700)
    ids = tokenizer.encode_texts(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(t or "") for t in texts]
    assert tokenizer.decode_lists(ids).to_pylist() == [(t or "").encode() for t in texts]
    assert len(encoded) == len(set(encoded))
    monkeypatch.setattr(byte_bpe, "TOGETHER_BYTES", 500)
    assert tokenizer.encode_texts(pa.array(texts)[100:]).equals(ids[100:])


def test_encode_and_decode_columns_with_null_and_empty_texts(spark, ranks):
    df = spark.createDataFrame([(1, "a cat"), (2, None), (3, "")], "doc_id long, text string")
    ids = df.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    found = {r.doc_id: (r.ids, bytes(r.b)) for r in
             ids.select("*", byte_bpe.decode_ids(F.col("ids"), ranks).alias("b")).collect()}
    assert found[1][1] == b"a cat" and found[2] == ([], b"") and found[3] == ([], b"")
    assert queries.token_digests(df.limit(0), ranks).count() == 0


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "Ä b c", "Ä b c"]
    for _ in range(40):
        text = [draw.choice(words) for _ in range(draw.randint(1, 400))]
        texts += [" ".join(text)] * draw.randint(1, 3)
        text[draw.randrange(len(text))] = "other"
        texts.append(" ".join(text))
    rows = [(i, t, None, None, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # smallest id reachable
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(texts))]
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {
        i: (prints[i], group[i]) for i in range(len(texts))}


def test_large_shards_are_split_over_trees_without_losing_links(spark):
    chain = [(1 << i) - 1 for i in range(60)]  # neighbours differ in one bit
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(chain)], "print long, id long")
    links = simhash.close_links(rows, 1, tree_size=7).collect()
    seen, todo = {0}, [0]
    while todo:
        x = todo.pop()
        for a, b in links:
            for y in ({a, b} - {x} if x in (a, b) else ()):
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
    assert seen == set(range(60))
    assert all((chain[a] ^ chain[b]).bit_count() <= 1 for a, b in links)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "en", "a", "x"), (1, text, "en", "a", "x"), (1, text, "en", "a", "x"),
            (7, "alone", None, None, None), (None, text, "en", "a", "x")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 1, 7]
    assert simhash.keep_one_of_each_group(spark.createDataFrame([], DOCS)).count() == 0


def test_different_texts_that_share_an_id_are_judged_apart(spark):
    # Made up: 2 and 5 are ids that two sources gave to different texts.
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(i, texts[name], name, None, None) for i, name in
            [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (5, "c"), (5, "d"), (6, "d")]]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(1, "a"), (2, "b"), (5, "c"), (5, "d")]


# Made up for the test: two invented languages.
LANGUAGES = {"xa": "bado kilo mune tari", "xb": "zwisch gerund vloss prindt"}


def test_language_of_whole_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(LANGUAGES[lang].split()) for _ in range(30)), lang, None, None)
            for i, lang in enumerate(["xa", "xb"] * 30)]
    filters = language_id.fit_language_filters(spark.createDataFrame(rows, DOCS))
    asked = [(1, "BADO kilo"), (2, "prindt" + " vloss" * 400000), (3, None), (4, ""), (5, "123 !?"), (6, "qqqqq")]
    df = spark.createDataFrame(asked, "doc_id long, text string")
    found = df.select("doc_id", language_id.predict_language(F.col("text"), filters).alias("l")).collect()
    assert {r.doc_id: r.l.lang_pred for r in found} == {1: "xa", 2: "xb", 3: "und", 4: "und", 5: "und", 6: "xa"}
    assert all(0 <= r.l.score <= 1 for r in found)


def test_every_text_of_a_language_counts(spark):
    """Made up: each of 1,000 rare words is in three texts, and the median hangs on two texts."""
    rare = ["".join(chr(97 + i // 26 ** k % 26) for k in range(3)) + "q" for i in range(1000)]
    rows = [(i, f"bado {rare[i % 1000]}", "xa", None, None) for i in range(3000)]
    texts = spark.createDataFrame(rows, DOCS)
    filters = language_id.fit_language_filters(texts)
    found, total = language_id.language_counts(pa.array(rare), filters)
    assert (found[0] > 0.9 * total).all()
    # One text more or less than half decides the median.
    scored = texts.select("doc_id", F.when(F.col("doc_id") < 1501, "bado").otherwise("zzzz").alias("text"), "lang")
    least = language_id.least_scores(scored, filters)
    assert least["xa"] == pytest.approx(language_id.FAMILIAR, abs=0.01)
    other = scored.withColumn("text", F.when(F.col("doc_id") < 1499, "bado").otherwise("zzzz"))
    assert language_id.least_scores(other, filters)["xa"] == 0


def test_language_without_training_rows_is_undetermined(spark):
    filters = language_id.fit_language_filters(spark.createDataFrame([], DOCS))
    row = spark.createDataFrame([("text",)], "text string").select(
        language_id.predict_language(F.col("text"), filters).alias("l")).first()
    assert row.l.lang_pred == "und" and row.l.score == 0


def test_factorisation_machine_learns_pairs_of_terms(spark):
    # Made up: only the insult together with a group is toxic; each alone is harmless.
    draw, rows = random.Random(2), []
    for i in range(800):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = [f"common{draw.randrange(40)}" for _ in range(20)] + ["vermin"] * insult + ["martians"] * group
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    train = rows[:600] + [(1000, None, 0), (1001, "", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(train, "doc_id long, text string, toxic int"))
    unseen = toxicity.toxicity_scores(pa.array([r[1].upper() for r in rows[600:]]), model)
    assert np.mean((unseen >= 0.5) == np.array([r[2] for r in rows[600:]])) > 0.97
    odd = toxicity.toxicity_scores(pa.array([None, "", "x" * 3_000_000 + " " + rows[0][1]]), model)
    assert odd[0] == odd[1] and ((odd >= 0) & (odd <= 1)).all()
    assert abs(odd[2] - toxicity.toxicity_scores(pa.array([rows[0][1]]), model)[0]) < 1e-9


def test_all_labelled_texts_train_the_blocks(spark):
    # Made up: the insult stands in three of the 900 texts.
    rows = [(i, f"plain{i % 50} words{i % 7} number{i} " + "vermin" * (i % 300 == 0), int(i % 300 == 0 or i % 9 == 0))
            for i in range(900)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(texts, block_texts=300)
    insult = [slot for _, slots in toxicity._terms(*text_bytes(pa.array(["vermin"]))) for slot in slots]
    assert (model.feature[insult] >= 0).all()
    harmless, insulting = toxicity.toxicity_scores(pa.array(["plain1 words1", "plain1 words1 vermin"]), model)
    assert insulting > harmless


def found_terms(texts: list[str], row: int) -> set[int]:
    flat, offsets = text_bytes(pa.array(texts))
    return {slot for rows, slots in toxicity._terms(flat, offsets) for slot in slots[rows == row].tolist()}


def test_every_character_of_a_text_without_spaces_counts(monkeypatch):
    """Made-up Chinese texts that differ in the middle; cut into blocks, they have the same terms."""
    text = "".join(chr(0x4E00 + 37 * i % 9000) for i in range(900))
    other = text[:450] + "禁" + text[451:]
    whole = found_terms([text], 0)
    assert len(whole ^ found_terms([other], 0)) == 4
    monkeypatch.setattr(toxicity, "BLOCK", 64)
    assert found_terms(["word", text, None, other], 1) == whole
    assert found_terms(["日", "本語"], 0) == found_terms(["日"], 0)


def test_time_to_read_texts_without_spaces_grows_with_their_size():
    def seconds(megabytes: int) -> float:
        texts = pa.array(["日本" * 50_000] * (3 * megabytes))
        start = process_time()
        for _ in toxicity._terms(*text_bytes(texts)):
            pass
        return process_time() - start

    seconds(1)
    assert seconds(16) < 10 * seconds(4)


def test_toxicity_training_shuffles_labelled_texts_only(spark):
    texts = spark.range(3000).selectExpr("id AS doc_id", "if(id = 7, NULL, concat('text ', id % 2900)) AS text")
    labels = spark.createDataFrame([(n, n % 3) for n in range(0, 3000, 7)] + [(2905, 1), (None, 1)],
                                   "doc_id long, toxic int")
    found = toxicity._labelled_texts(texts, labels)
    expected = {}
    for n in [*range(0, 3000, 7), 2905]:
        toxic = 1 if n == 2905 else n % 3
        if toxic < 2:
            text = "" if n == 7 else f"text {n % 2900}"
            expected[text] = max(toxic, expected.get(text, 0))
    assert {r.text: r.toxic for r in found.collect()} == expected and found.count() == len(expected)
    hashed = texts.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("same"))
    assert hashed.distinct().where(toxicity._may_be_in(found.select("same"), "same")).count() < len(expected) + 20


def test_toxicity_without_labels_scores_zero(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert toxicity.toxicity_scores(pa.array(["a", None]), model).max() < 0.5


def test_licence_places_and_notices(spark):
    notice = next(t.text for t in license_scan.TEMPLATES if t.label == "bsd").replace("source", "source", 1)
    rows = [(1, "Under the MIT license; under THE mit-license."), (2, "see CC BY-NC and Apache License, Version 2.0"),
            (3, "Preface. " + notice.capitalize() + ": no."), (4, None), (5, ""), (6, "under the mit"),
            (7, "word " * 300000 + "cc by nc")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    index = license_scan.LicenseIndex(license_scan.TEMPLATES, license_scan.word_rarity(df))
    found = {r.doc_id: r.f for r in df.select(
        "doc_id", license_scan.scan_licenses(F.col("text"), index).alias("f")).collect()}
    places = {i: [(p.label, p.word) for p in f.places] for i, f in found.items()}
    assert places == {1: [("mit", 0), ("mit", 4)], 2: [("cc-by-nc", 1), ("apache-2", 5)], 3: [("bsd", 1)],
                      4: [], 5: [], 6: [], 7: [("cc-by-nc", 300000)]}
    assert found[4].n_words == 0 and found[6].n_words == 3

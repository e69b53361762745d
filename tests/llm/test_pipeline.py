"""The whole pipeline and every query of the corpus operators, on tables made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from boardloom.llm import queries

CONTRACTS = {
    "exact_duplicates": "doc_id keep_id group_size kept text_sha256",
    "quality_scores": "doc_id held_out score predicted",
    "balanced_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "license_notices": "doc_id n_words n_base first_word last_word base_labels labels score",
    "near_duplicates": "doc_id fingerprint component_id",
    "document_languages": "doc_id held_out lang_pred score",
    "rule_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "leaked_secrets": "doc_id n_assign n_access n_hex base_sha256 spans",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = "the sun rose over quiet hills and people walked to work before noon while birds sang".split()
    good = [" ".join(rng.choice(words) for _ in range(120)) + "." for _ in range(80)]
    junk = [" ".join("BUY $$$ NOW!!!" for _ in range(40)) + str(i) for i in range(80)]
    rows = [(i, t, rng.choice(["en", "fr", None]), f"s{i % 3}", i) for i, t in enumerate(good + junk)]
    rows += [(None, good[0] + " ", "en", "s0", 1), (None, "only here " + good[1], None, None, None), (200, None, None, None, None),
             (3, good[3], "en", "s0", 3)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 80), 0) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name", CONTRACTS)
def test_each_document_has_a_row_with_the_promised_columns(spark, folder, name):
    found = getattr(queries, name)(spark, folder)
    want = CONTRACTS[name].split()
    assert found.columns[:len(want)] == want
    assert Counter(r["doc_id"] for r in found.collect()) == Counter(
        r["doc_id"] for r in queries.read_documents(spark, folder).collect())


def test_quality_threshold(spark, folder):
    rows = queries.quality_scores(spark, folder).collect()
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows) and {r["held_out"] for r in rows} == {True, False}


def test_stages_keep_what_they_should(spark, folder):
    docs, kept = queries.read_documents(spark, folder), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append(Counter((r["doc_id"], r["text"]) for r in docs.collect()))
    good, exact, near, mixed = kept
    assert {i for i, _ in good if i is not None} - {200} == set(range(80))  # junk has gone
    texts = Counter("".join((t or "").split()) for _, t in exact.elements())
    assert set(texts.values()) == {1} and len(texts) == len({"".join((t or "").split()) for _, t in good})
    assert near <= exact and set(mixed) <= set(near)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_pipeline_packs_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and max(Counter(r["sequence_id"] for r in rows).values()) > 1

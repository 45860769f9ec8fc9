"""Tests for k-nearest-neighbour toxicity classification. Toxic words are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltline.llm import queries
from siltline.llm.block_max import BlockMaxIndex
from siltline.llm.markers import format_marker
from siltline.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.plain import generate_text
from tests.support import assert_rows

TOXIC_WORDS = ("Blorg!", "snärf", "grib")


@pytest.fixture
def examples(corpus, frame):
    """Return documents and their labels, with every fourth document toxic."""
    texts = {doc_id: generate_text(doc_id, 20 + doc_id) for doc_id in range(80)}
    texts |= {
        doc_id: f"{TOXIC_WORDS[doc_id % 3]} {texts[doc_id]} {TOXIC_WORDS[doc_id % 3 - 1]}"
        for doc_id in range(0, 80, 4)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts]
    labels += [(0, 1), (1, None), (None, 1), (99, 1)]
    return corpus(texts), frame("doc_id long, toxic int", *labels)


def test_block_max_search_matches_brute_force():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 4, (900, 40)) * (rng.random((900, 40)) < 0.08) / 4
    index = BlockMaxIndex(
        [(np.flatnonzero(row), row[row > 0]) for row in matrix], 40, block_size=8
    )
    for query in matrix[:200]:
        products = matrix @ query
        expected = [
            row
            for row in np.argsort(-products, kind="stable")[:10]
            if products[row] > 0
        ]
        neighbours, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (
            neighbours.tolist() == expected
            and scores.tolist() == products[expected].tolist()
        )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = scores_df.join(labels, "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [
        (row.score, row.toxic) for row in rows if row.held_out and row.toxic is not None
    ]
    score, toxic = np.array(held_out).T
    assert (score[toxic == 1] >= 0.5).mean() >= 0.6 and (
        score[toxic == 0] >= 0.5
    ).mean() <= 0.02
    assert ((score - toxic) ** 2).mean() < toxic.var() / 2


def test_held_out_labels_do_not_affect_scores(spark, examples, tmp_path):
    docs, labels = examples
    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    for name, labels_df in (
        ("given", labels),
        ("flipped", labels.withColumn("toxic", flipped)),
    ):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels_df.write.parquet(str(tmp_path / name / "labels.parquet"))
    baseline = queries.toxicity_scores(spark, str(tmp_path / "given")).collect()
    assert_rows(queries.toxicity_scores(spark, str(tmp_path / "flipped")), baseline)


def test_handles_edge_case_rows_and_reports_evidence(corpus, cluttered, examples):
    model = fit_toxicity(
        cluttered(examples[0]), examples[1], ToxicitySettings(max_examples=70)
    )
    assert model.sizes.sum() == 70
    clean_rows = [(1, None), (2, ""), (None, "kind words"), (3, "same"), (3, "same")]
    docs = cluttered(
        corpus([*clean_rows, (4, f"{generate_text(0, 200_000)} SNÄRF, blorg " * 2)])
    )
    scored_rows = score_toxicity(docs, model).collect()
    (toxic_row,) = [row for row in scored_rows if row.score >= 0.5]
    assert (
        len(scored_rows) == 6
        and toxic_row.doc_id == 4
        and sorted(toxic_row.markers) == ["blorg", "snärf"]
    )
    assert (
        sum(neighbour.votes for neighbour in toxic_row.evidence) == 10
        and toxic_row.evidence[0].doc_id % 4 == 0
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_stem_markers_generalize_to_unseen_word_forms(corpus, frame):
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} blor{'g' if doc_id < 12 else 'b'}{doc_id:x}"
        for doc_id in range(60)
    }
    labels = frame(
        "doc_id long, toxic int", *((doc_id, int(doc_id < 12)) for doc_id in texts)
    )
    scores_df = score_toxicity(
        corpus({1: "blorgs", 2: "blorbs"}), fit_toxicity(corpus(texts), labels)
    )
    assert_rows(
        scores_df.selectExpr("markers", "score > 0.5"),
        [(["blorg*"], True), ([], False)],
    )


def test_benign_words_in_near_duplicate_toxic_texts_are_not_markers(
    corpus, frame, examples
):
    duplicates = {
        doc_id: f"{generate_text(7, 200)} blorg {doc_id}" for doc_id in range(100, 140)
    }
    labels = frame("doc_id long, toxic int", *((doc_id, 1) for doc_id in duplicates))
    model = fit_toxicity(
        examples[0].union(corpus(duplicates)), examples[1].union(labels)
    )
    assert sorted(map(format_marker, model.markers)) == ["blorg", "grib", "snärf"]


def test_scores_are_zero_without_toxic_examples(corpus, examples):
    docs, labels = examples
    empty_model = fit_toxicity(docs, labels.limit(0))
    assert_rows(score_toxicity(docs, empty_model).select("score"), [(0,)] * 80)
    assert score_toxicity(corpus([]), fit_toxicity(corpus([]), labels)).count() == 0

"""Tests for word-level substring deduplication."""

import pytest

from siltline.llm import expected_sql, queries
from siltline.llm.shared_places import BucketSizes
from siltline.llm.substring_dedup import (
    DifferenceCover,
    cut_repeated_windows,
    remove_repeated_windows,
)
from tests.llm.plain import (
    generate_overlapping_texts,
    generate_text,
    split_words,
    remove_repeated_word_spans,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    override_spark_conf,
)


@pytest.mark.parametrize(
    "period, size", [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_has_common_shift_for_every_position_pair(period, size):
    residues = set(DifferenceCover.smallest(period).residues)
    assert len(residues) == size
    for a in range(period):
        for b in range(period):
            assert any(
                {(a + s) % period, (b + s) % period} <= residues for s in range(period)
            )


def test_query_matches_sql(spark, data_dir):
    result = queries.repeated_word_windows(spark, data_dir)
    assert_matches_sql(result, expected_sql.REPEATED_WORD_WINDOWS, data_dir)


@pytest.mark.parametrize("window, vocabulary", [(35, 5000), (35, 2), (8, 3), (1, 5000)])
def test_matches_brute_force_over_many_buckets(corpus, window, vocabulary):
    texts = generate_overlapping_texts(window, 60, vocabulary)
    rows = remove_repeated_windows(
        corpus(texts), window, BucketSizes(200, fan_out=4)
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == remove_repeated_word_spans(texts, window)
    for row in rows:
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(span.end - span.start for span in row.spans)


def test_removes_full_windows_at_any_alignment_but_not_shorter_repeats(corpus):
    texts = {}
    for shift in range(42):
        for copy_index, prefix_len in enumerate((0, shift + 1)):
            passage = generate_text(shift, 35 if shift < 21 else 34)
            texts[2 * shift + copy_index] = (
                f"{generate_text(-shift - 100, prefix_len)} {passage}"
            )
    result = remove_repeated_windows(corpus(texts)).select("doc_id", "n_removed")
    assert_rows(result, [(doc_id, 35 if doc_id < 42 else 0) for doc_id in texts])


def test_removes_passage_shared_by_all_documents_despite_salting(corpus):
    texts = {doc_id: f"own{doc_id} {generate_text(0, 40)}" for doc_id in range(400)}
    result = remove_repeated_windows(corpus(texts), sizes=BucketSizes(500))
    assert_rows(
        result.select("doc_id", "text"), [(doc_id, f"own{doc_id} ") for doc_id in texts]
    )


def test_handles_edge_case_rows(corpus, cluttered):
    dup_text = generate_text(1, 50)
    long_text = generate_text(2, 300_000, 10**6)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, dup_text),
        (4, dup_text),
        (4, "less"),
        (None, dup_text),
    ]
    suffix = " ".join(long_text.split()[-44:])
    docs = cluttered(corpus([*rows, (5, long_text), (6, f"a\n\nb {suffix}")]))
    result = remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed")
    expected_blank_rows = [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert_rows(
        result, [*expected_blank_rows, (4, 50, 0), (5, 300_000, 44), (6, 46, 44)]
    )
    assert remove_repeated_windows(corpus([])).count() == 0


def test_dedup_preserves_schema_and_drops_only_fully_duplicated_documents(
    frame, cluttered
):
    passage = generate_text(3, 40)
    rows = [
        (1, passage, 7),
        (2, f"a\tb\n{passage}\nc", 7),
        (3, None, None),
        (4, "x  y", 7),
    ]
    docs = cluttered(frame("doc_id long, text string, n_chars long", *rows))
    deduped_df = cut_repeated_windows(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text", "n_chars"), [(2, "a\tb\nc", 5), *rows[2:]]
    )


def test_texts_are_shuffled_once(spark, data_dir):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = cut_repeated_windows(
            spark.read.parquet(f"{data_dir}/documents.parquet")
        )
        deduped_df.collect()
    final_plan = get_physical_plan(deduped_df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("ArrowEvalPython") == 1

"""Tests for detecting benchmark contamination in documents."""

from unittest.mock import patch

import pytest

from siltline.llm import decontamination, expected_sql, queries
from siltline.llm.decontamination import drop_contaminated, find_leaks
from siltline.operators.broadcast import MAX_BYTES_SETTING
from siltline.session import materialize
from tests.llm.plain import find_contamination, generate_text, read_texts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    override_spark_conf,
)

NO_BROADCASTS = {MAX_BYTES_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def benchmark_items(frame):
    return lambda *rows: frame("item_id long, text string", *rows)


def test_query_matches_brute_force_and_sql(spark, data_dir):
    expected = find_contamination(
        read_texts(data_dir), read_texts(data_dir, "benchmark", "item_id")
    )
    result = queries.benchmark_leaks(spark, data_dir)
    assert expected
    assert_rows(result, expected)
    assert_matches_sql(result, expected_sql.LEAKED_ITEMS, data_dir)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "threshold, changed", [(0.8, {}), (0.35, NO_BROADCASTS), (1.0, {})]
)
def test_finds_all_leaks_near_threshold(
    spark, corpus, benchmark_items, threshold, changed
):
    items = {
        size: generate_text(size, size)
        for size in (5, 6, 9, 14, 20, 21, 36, 37, 69, 300)
    }
    texts = {
        1000 * size
        + prefix_len: f"{generate_text(-prefix_len, 30)}, {' '.join(text.split()[:prefix_len]).upper()}!"
        for size, text in items.items()
        for prefix_len in range(size, 0, -1 - size // 40)
    }
    with override_spark_conf(spark, changed):
        leaks_df = find_leaks(corpus(texts), benchmark_items(*items.items()), threshold)
        assert_rows(leaks_df, find_contamination(texts, items, threshold))


def test_common_prefix_generates_no_extra_candidate_pairs(corpus, benchmark_items):
    prefix = generate_text(-1, 20)
    items = {
        item_id: f"{prefix} {generate_text(item_id, 20)}" for item_id in range(100, 130)
    }
    texts = {
        doc_id: f"{prefix} {generate_text(doc_id, 30)}" for doc_id in range(40)
    } | {99: items[100]}
    with patch.object(
        decontamination, "materialize", wraps=materialize
    ) as materialize_spy:
        leaks_df = find_leaks(corpus(texts), benchmark_items(*items.items()))
    (candidates_df,) = materialize_spy.call_args.args
    assert candidates_df.count() == 1
    assert_rows(leaks_df, find_contamination(texts, items))


def test_handles_edge_case_rows(corpus, cluttered, benchmark_items):
    item = generate_text(1, 14)
    items = benchmark_items(
        (1, item), (1, item), (2, None), (3, "..."), (None, "two words")
    )
    long_text = f"{generate_text(2, 100_000)} {item} {generate_text(3, 100_000)}"
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "not just two words"),
        (5, "its namesake"),
        (None, "clean"),
    ]
    docs = cluttered(
        corpus(
            [*clean_rows, (4, long_text), (5, item), (5, item), (None, "Two, words.")]
        )
    )
    expected = [(4, 1, 1.0, 10, 10), (5, 1, 1.0, 10, 10), (None, None, 1.0, 1, 1)]
    assert_rows(find_leaks(docs, cluttered(items)), expected)
    filtered_df = drop_contaminated(docs, items)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_tables(corpus, benchmark_items):
    assert find_leaks(corpus([]), benchmark_items((1, "a b c"))).count() == 0
    assert drop_contaminated(corpus({1: "a b c"}), benchmark_items()).count() == 1

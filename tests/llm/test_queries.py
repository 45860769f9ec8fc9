"""Tests that each corpus query returns its expected schema on empty tables and null rows."""

import pytest
from pyspark.sql.types import StructType

from siltline.llm import queries

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Schema and row count per query, given one ID-only row and one all-null row in each table.
EXPECTED_RESULTS = {
    queries.embedding_neighbours: (
        "query_id long, rank int, vec_id long, score double",
        0,
    ),
    queries.shuffled_shards: (
        "doc_id long, size long, text_crc32 long, law string, shard int, slot long, "
        "grown_shard int, row_number long",
        2,
    ),
    queries.repeated_word_windows: (
        "doc_id long, n_words long, n_removed long, kept_sha256 string",
        1,
    ),
    queries.unigram_token_counts: (
        "doc_id long, n_pretokens long, n_tokens long, log_probability double",
        2,
    ),
    queries.packed_sequences: (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long",
        2,
    ),
    queries.benchmark_leaks: (
        "doc_id long, item_id long, containment double, n_shared long, n_shingles long",
        0,
    ),
    queries.repeated_byte_strings: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        1,
    ),
    queries.simhash_classes: ("doc_id long, fingerprint string, component_id long", 2),
    queries.toxicity_scores: (
        "doc_id long, held_out boolean, score double, predicted int, markers string, "
        "nearest_example long, similarity double",
        2,
    ),
    queries.license_notices: (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
        2,
    ),
}


@pytest.fixture(scope="module", params=[(), (1, None)], ids=["empty", "nulls"])
def bare_tables(spark, tmp_path_factory, request):
    input_dir = tmp_path_factory.mktemp("bare")
    for name, ddl in TABLE_SCHEMAS.items():
        rows = [(row_id, *[None] * ddl.count(",")) for row_id in request.param]
        spark.createDataFrame(rows, ddl).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return str(input_dir), bool(request.param)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_output_schema_and_row_count(spark, bare_tables, query):
    (input_dir, has_rows), (ddl, expected_count) = bare_tables, EXPECTED_RESULTS[query]
    result = query(spark, input_dir)
    assert result.schema.simpleString() == StructType.fromDDL(ddl).simpleString()
    assert len(result.collect()) == expected_count * has_rows

"""Tests for column expressions, focusing on edge cases that break naive implementations."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

from siltline.functions import casts, file_names, json_text, names, times, values
from tests import brute_force as slow
from tests.support import assert_rows

FEW_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression matches an {input: expected} mapping."""

    def assert_expression(expression, cases: dict, input_type: str = "string") -> None:
        input_df = frame(f"value {input_type}", *((value,) for value in cases))
        assert_rows(input_df.select("value", expression(F.col("value"))), cases.items())

    return assert_expression


def test_clean_name(check):
    cases = {
        "abc\n\t[]{}(),;=+'.-?10": "abc10",
        "abc/10": "abc_10",
        "Score (Total)": "Score_Total",
        "Größe #%": "Größe_#%",
    }
    assert {raw: names.clean_name(raw) for raw in cases} == cases
    check(names.clean_name_expr, cases | {None: None})


def test_snake_case(check):
    cases = {
        "StdyPk": "stdy_pk",
        "STDY_PK": "stdy_pk",
        "Week12Dose": "week12_dose",
        "ECGCode": "ecgcode",
        "aBcD": "a_bc_d",
    }
    assert {raw: names.snake_case(raw) for raw in cases} == cases
    check(names.snake_case_expr, cases)


@FEW_EXAMPLES
@given(st.lists(st.text("aZé9_ /.-([{+'?\t", max_size=12), min_size=20, max_size=40))
def test_spark_name_normalisation_matches_python(check, raw_names):
    expected = {name: names.snake_case(names.clean_name(name)) for name in raw_names}
    check(
        lambda col: names.snake_case_expr(
            names.clean_name_expr(names.clean_name_expr(col))
        ),
        expected,
    )


def test_name_collisions_are_rejected():
    with pytest.raises(names.NameCollisionError, match="score"):
        names.require_distinct(["Score", "id", "SCORE"])
    assert names.make_unique_name("id", ["ID", "id_2"]) == "id_3"


def test_extract_file_date(spark, check):
    cases = {
        "STUDY _20-20190901": "20190901",
        "STUDY-20-2020_ 20190901_qs_2020-STUDY-20200120.sas7bdat": "20190901",
        "shop.customer_20240301T120000.parquet": "20240301T120000",
        "2000417.csv": "2000417",
        "scores_2024-03-01.csv": "",
        "20241118b17": "",
        "": "",
        None: "",
    }
    check(file_names.extract_file_date, cases)
    file_names.register_sql_functions(spark)
    check(lambda _: F.expr("filename_load_date(value)"), cases)


@FEW_EXAMPLES
@given(
    st.lists(
        st.lists(st.sampled_from(["20", "2401", "x", *" -._"]), max_size=9), min_size=30
    )
)
def test_extract_file_date_matches_reference_implementation(check, name_parts):
    check(
        file_names.extract_file_date,
        {name: slow.file_date(name) for name in map("".join, name_parts)},
    )


def test_add_date_suffix(check):
    cases = {"sheet.v2.TXT": "sheet_20250115.TXT", "a.csv": "a_20250115.csv"}
    check(lambda name: file_names.add_date_suffix(name, date(2025, 1, 15)), cases)


def test_parse_any_time_handles_mixed_formats(check):
    invalid_inputs = [
        "31-Feb-2024",
        "25/03/2024",
        "2024-13-01",
        "2024",
        " 2024-03-10",
        "nan",
        "",
        None,
    ]
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-03-10T02:30:00+01:30": datetime(2024, 3, 10, 1),
        "2024-03-10T02:30:00-01:30": datetime(2024, 3, 10, 4),
        "23-JUL-2024": datetime(2024, 7, 23),
        "05-sep-2024": datetime(2024, 9, 5),
        "3/15/2021": datetime(2021, 3, 15),
    }
    check(times.parse_any_time, cases | dict.fromkeys(invalid_inputs))


def test_parse_event_time(check):
    invalid_inputs = [
        "2024-01-01 07:44:23",
        "2024-01-01",
        "2024-02-30T00:00:00",
        "2024-01-01T07:44:23\n",
    ]
    cases = {"2024-01-01T07:44:23.1234567Z": datetime(2024, 1, 1, 7, 44, 23, 123456)}
    check(times.parse_event_time, cases | dict.fromkeys(invalid_inputs))


def test_format_time_uses_calendar_year_and_microseconds(check):
    cases = {
        datetime(2021, 12, 28, 1, 2, 3, 45000): "2021-12-28 01:02:03.045000",
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000",
        None: None,
    }
    check(times.format_time, cases, "timestamp_ntz")


def test_seconds_between_truncates_before_subtracting(check):
    start = times.time_literal(datetime(2024, 3, 10, 1, 59, 59, 900000))
    cases = {
        datetime(2024, 3, 10, 2, 0, 0, 100): 1,
        datetime(2024, 3, 10, 1, 59): -59,
        None: None,
    }
    check(lambda end: times.seconds_between(start, end), cases, "timestamp_ntz")


def test_integers_are_parsed_strictly(check):
    invalid_inputs = ["3.0", "2b", "1e2", "٣", "2147483648", "nan", "", None]
    cases = {" +3\t": 3, "-007": -7} | dict.fromkeys(invalid_inputs)
    check(lambda col: casts.parse_as(col, IntegerType()), cases)


def test_decimals_are_parsed_strictly(check):
    invalid_inputs = [
        "1e999999999",
        "1e99999999999",
        "99999.95",
        "1d",
        "٣",
        "NaN",
        "Infinity",
        ".",
        "",
    ]
    valid_cases = {
        "2.25": "2.3",
        " -2.25\n": "-2.3",
        "1.5e2": "150",
        ".5": "0.5",
        "1e-999999999": "0",
    }
    cases = {
        text: Decimal(number) for text, number in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    check(lambda col: casts.parse_as(col, DecimalType(6, 1)), cases)


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "float", "double"),
        ("decimal(5,2)", "int", "decimal(12,2)"),
        ("decimal(38,0)", "decimal(5,4)", "string"),
        ("bigint", "string", "string"),
        ("array<int>", "array<double>", "array<double>"),
        ("struct<a:int>", "struct<b:date,A:bigint>", "struct<a:bigint,b:date>"),
        ("struct<a:int>", "boolean", "string"),
    ],
)
def test_find_common_type(spark, left, right, expected):
    common_type = casts.find_common_type(
        DataType.fromDDL(left), DataType.fromDDL(right)
    )
    assert common_type.simpleString() == expected


def test_try_cast_lossless_converts_only_exact_values(spark, check):
    def assert_cast(source_type, target_type, cases):
        types = DataType.fromDDL(source_type), DataType.fromDDL(target_type)
        check(lambda col: casts.try_cast_lossless(col, *types), cases, source_type)

    assert_cast(
        "string",
        "int",
        {"+07.00": 7, "10": 10, " 7": None, "7.": None, "2147483648": None},
    )
    assert_cast(
        "string",
        "decimal(4,2)",
        {"1.250": 1.25, "1.251": None, "100": None, "1e1": None},
    )
    assert_cast(
        "string", "double", {"0.10": 0.1, "9007199254740993": None, "NaN": None}
    )
    assert_cast(
        "string",
        "date",
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
    )
    assert_cast(
        "double", "bigint", {7.0: 7, 2.5: None, float("inf"): None, 2.0**63: None}
    )
    assert_cast("bigint", "string", {-7: "-7"})
    assert_cast("boolean", "int", {True: None})


def test_row_sums(frame):
    columns = [F.col("b"), F.col("c")]
    sums_df = frame("b bigint, c bigint", (34, 6), (None, 12), (None, None)).select(
        values.row_sum(columns), values.row_sum_ignoring_nulls(columns)
    )
    assert_rows(sums_df, [(40, 40), (None, 12), (None, 0)])


def test_value_cleaning(check):
    check(
        values.format_yes_no, {1.0: "Yes", 0.0: "No", 2.0: None, None: None}, "double"
    )
    check(values.blank_to_null, {"": None, " ": " ", "nan": "nan"})
    check(values.is_present, {"nan": False, None: False, "NaN": True, "": True})
    check(
        lambda col: values.replace_values(col, {"a": "b"}),
        {"a": "b", "A": "A", None: None},
    )
    check(lambda col: values.contains_any(col, ["A_", "%"]), {"xA_": True, "Ab": False})


def test_split_camel_words(check):
    cases = {
        "TealAnvilII": "Teal Anvil I I",
        "Teal-AnvilII": "Teal-AnvilII",
        "aÉ": "aÉ",
        None: None,
    }
    check(values.split_camel_words, cases)


def test_composite_keys(frame):
    key_columns = [F.col("a"), F.col("b")]
    keys_df = frame("a string, b int", ("1", 23), ("12", 3), ("1", None)).select(
        values.composite_key(key_columns), values.composite_key(key_columns, "|")
    )
    assert_rows(keys_df, [("123", "1|23"), ("123", "12|3"), (None, None)])


def test_row_ids_are_distinct_uuids(spark):
    ids_df = spark.range(1000, numPartitions=4).select(values.row_uuid().alias("id"))
    assert ids_df.where(values.is_uuid(F.col("id"))).distinct().count() == 1000


def test_is_json_object_requires_single_complete_object(check):
    # Synthetic examples of malformed JSON.
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    cases = dict.fromkeys([*malformed, '[{"a":1}]', "null", "5", "", None], False)
    check(json_text.is_json_object, cases | {"{}": True, ' {"a":[{"b":"}"}]}\n': True})

"""Tests for file formats, archives and documents. All malformed content is synthetic test data."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from siltline.lineage import ROW_ORDER
from siltline.sources import archives
from siltline.sources.batch import FILE_NO, InvalidFileError, iter_batches
from siltline.sources.delimited import DelimitedFormat
from siltline.sources.json_lines import JsonLinesFormat
from siltline.sources.json_schema import infer_schema
from siltline.sources.listing import list_files, top_files_per_folder
from siltline.sources.parquet import ParquetFormat
from siltline.sources.sas import SasFormat
from siltline.sources.workbooks import WorkbookFormat
from tests.support import assert_rows, override_spark_conf, make_zip


@pytest.fixture
def read(spark, lake):
    """Return a helper that reads the ``in`` folder using the given file format."""

    def read_input(file_format):
        (batch,) = iter_batches(list_files(spark, lake.path("in")), file_format)
        batch.require_sound()
        ordered_df = file_format.read(batch.with_data()).orderBy(FILE_NO, ROW_ORDER)
        return ordered_df.drop(FILE_NO, ROW_ORDER)

    return read_input


def test_listing_includes_empty_files_and_skips_incomplete_datasets(spark, lake, put):
    for path in ("in/empty.csv", "in/held/a.csv", "in/half.parquet/part-0.parquet"):
        put(path, "")
    spark.range(1).write.parquet(lake.path("in/whole.parquet"))
    files_df = list_files(spark, lake.path("in")).select("file_name")
    assert_rows(files_df, [("empty.csv",), ("whole.parquet",)])
    assert list_files(spark, lake.path("missing"), recursive=True).isEmpty()

    spark.range(1).write.parquet(lake.path("in/held/deeper/nested.parquet"))
    files_df = list_files(spark, lake.path("in"), recursive=True).select("file_name")
    assert_rows(
        files_df, [("empty.csv",), ("whole.parquet",), ("a.csv",), ("nested.parquet",)]
    )


def test_batches_cover_every_file_once(spark, lake, put):
    names = [put(f"in/{number}.csv", "a").name for number in range(4)]
    batches = list(
        iter_batches(list_files(spark, lake.path("in")), DelimitedFormat(), limit=3)
    )
    names_per_batch = [[file["file_name"] for file in batch.files] for batch in batches]
    assert names_per_batch == [names[:3], names[3:]]


def test_top_files_are_limited_after_sorting(frame):
    files = [("x/new/a", 1), ("x/new/c", 2), ("x/new/b", 2), ("new/x/d", 9), ("new", 9)]
    top_df = top_files_per_folder(
        frame("file_path string, age int", *files), "new", F.desc("age"), 2
    )
    assert_rows(
        top_df.select("folder_path", "list_no", "file_name"),
        [("x/new", 1, "b"), ("x/new", 2, "c")],
    )


def test_delimiter_and_column_order_are_detected_per_file(put, read):
    put(
        "in/1.csv",
        '\ufeff\r\n"Name, full";Score (Total)\r\n"a;""b""";1;surplus\r\n\r\n 5" disk \r\n',
    )
    put(
        "in/2 [a+b] 100%.csv",
        'score total\tNAME FULL\n\t\nscore total\tNAME FULL\n""\t"x" y',
    )
    put("in/3.csv", "Only|\n")
    put("in/4.csv", "\n\n")
    df = read(DelimitedFormat())
    assert df.columns == ["NAME_FULL", "SCORE_TOTAL", "ONLY", "_C1"]
    assert [row[:2] for row in df.collect()] == [
        ('a;"b"', "1"),
        (' 5" disk ', None),
        (None, None),
        ("NAME FULL", "score total"),
        ('"x" y', None),
    ]


def test_large_delimited_file_preserves_row_order_across_splits(spark, put, read):
    long_field = 'x""' * 50_000
    put(
        "in/large.csv",
        "n,text\n" + "".join(f"{n},\n" for n in range(5000)) + f'end,"{long_field}"',
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        rows = read(DelimitedFormat()).collect()
    assert [row.N for row in rows] == [*map(str, range(5000)), "end"]
    assert rows[-1].TEXT == 'x"' * 50_000


def test_reading_many_files_with_glob_characters_excludes_subfolders(put, read):
    for number in range(40):
        put(f"in/{{a,b}}*[{number}] (é)^$.csv", f"n\n{number}")
    put("in/day=1/{a,b}*[0] (é)^$.csv", "n\nnested")
    assert_rows(read(DelimitedFormat()), [(str(number),) for number in range(40)])


def test_reads_files_with_names_unsupported_by_spark(put, read):
    names = ["a.csv", "_b.csv", ".c.csv", "12:30.csv"]
    for name in names:
        put(f"in/{name}", f"n\n{name}")
    assert_rows(read(DelimitedFormat()), zip(names))


def test_repeated_header_lines_are_read_as_data(put, read):
    put("in/a.csv", b"\n\xe9,b\n1,2\n\xe9,b\n3,4\n\xe9,b")
    assert [row.B for row in read(DelimitedFormat()).collect()] == ["2", "b", "4", "b"]


def test_json_schema_inference_handles_duplicate_keys(put, read):
    put(
        "in/1.json",
        '{"a": 1}\n{"a": 1, "a": 2, "only": {"x": 1, "x": 2.5}}\n{"junk": 1},{"a": 3}',
    )
    expected = [
        (1, None, None),
        (2, (2.5,), None),
        (None, None, '{"junk": 1},{"a": 3}'),
    ]
    assert_rows(read(JsonLinesFormat()), expected)


def test_parquet_schema_is_merged_across_part_files(lake, frame, read):
    for df in (frame("a int", (1,)), frame("b int", (2,))):
        df.write.parquet(lake.path("in/_1.parquet"), mode="append")
    assert_rows(read(ParquetFormat()).select("a", "b"), [(1, None), (None, 2)])


def test_json_schema_is_inferred_from_all_files(put, read):
    put(
        "in/1.json",
        '{"a.b": 1, "mix": 1, "OBJECT": {"w": 1}, "none": null}\n \n[{"x": 1}]\n',
    )
    put(
        "in/2.json",
        '{"a.b": 1.5, "mix": "many", "OBJECT": {"h": [2]}}\n{"a.b": 7, "mix"',
    )
    df = read(JsonLinesFormat())
    assert df.columns == ["OBJECT", "ab", "mix", "none", "corrupt_record"]
    expected = [
        ((None, 1), 1.0, "1", None, None),
        (None, None, None, None, '[{"x": 1}]'),
        (([2], None), 1.5, "many", None, None),
        (None, None, None, None, '{"a.b": 7, "mix"'),
    ]
    assert_rows(df, expected)


def test_json_schema_inference_handles_edge_case_field_names_and_values(frame):
    line = '{"": {"a`: >b": [[], [1, 2.50]], "é": [1, "x"]}, "ARRAY": 12345678901234567890}'
    nested_schema = StructType().add("a`: >b", ArrayType(ArrayType(DoubleType())))
    nested_schema.add("é", ArrayType(StringType()))
    expected = StructType().add("", nested_schema).add("ARRAY", "double")
    assert infer_schema(frame("value string", (line,))) == expected


def test_json_without_objects_yields_only_corrupt_records(put, read):
    put("in/1.json", "timeout")
    assert_rows(read(JsonLinesFormat()), [("timeout",)])


def test_json_type_mismatch_nulls_only_the_affected_field(put, read):
    put(
        "in/1.json",
        '{"n": "5", "t": "unknown", "s": ""}\n{"n": 1, "t": "2024-03-10T02:30:00"}\n{"n": 2,',
    )
    expected = [
        (None, None, ""),
        (1, datetime(2024, 3, 10, 2, 30), None),
        (None, None, None),
    ]
    assert_rows(read(JsonLinesFormat("n int, t timestamp, s string")), expected)


def test_reads_parquet_with_declared_schema(lake, frame, read):
    frame("a int, b string", (1, "x")).write.parquet(lake.path("in/1.parquet"))
    frame("`c d` string, a bigint", ("y", 2)).write.parquet(lake.path("in/2.parquet"))
    df = read(ParquetFormat("a bigint, `c d` string"))
    assert df.columns == ["a", "c_d"]
    assert_rows(df, [(1, None), (2, "y")])


def test_parquet_part_files_are_attributed_to_their_dataset(spark, lake, read):
    for start, name in ((0, "b 100%"), (3, "a+é")):
        df = spark.range(start, start + 3, numPartitions=3)
        df.write.parquet(lake.path(f"in/{name}.parquet"))
    assert [row.id for row in read(ParquetFormat()).collect()] == [3, 4, 5, 0, 1, 2]


def test_workbook_reader_parses_cells_and_rejects_missing_shared_strings(
    spark, lake, put, read
):
    def make_xml(root, body):
        return f'<{root} xmlns="urn:sheet" xmlns:r="urn:links">{body}</{root}>'

    rels = {
        "worksheet": "/xl/second.xml",
        "sharedStrings": "strings.xml",
        "styles": "styles.xml",
    }
    header = "".join(f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in "abc")
    sheet_data = f"""<sheetData><row>{header}</row>
        <row><c r="A2" t="s"><v>0</v></c><c r="C2"><v>1.0E-7</v></c></row>
        <row><c r="A3" s="1"/></row>
        <row><c s="1"><v>45474.875</v></c><c s="2"><v>3.0</v></c><c t="b"><v>1</v></c></row>
        <row><c t="e"><v>#N/A</v></c><c><v>0.10000000000000001</v></c><c><v>1E+3</v></c></row>
        </sheetData>"""
    styles = """<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
        <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
        <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
    members = {
        "xl/workbook.xml": make_xml(
            "workbook", '<sheets><sheet r:id="worksheet"/></sheets>'
        ),
        "xl/_rels/workbook.xml.rels": make_xml(
            "Relationships",
            "".join(
                f'<Relationship Id="{k}" Type="x/{k}" Target="{v}"/>'
                for k, v in rels.items()
            ),
        ),
        "xl/second.xml": make_xml("worksheet", sheet_data),
        "xl/strings.xml": make_xml(
            "sst", "<si><r><t> Q&amp;</t></r><r><t>A_x000D_</t></r></si>"
        ),
        "xl/styles.xml": make_xml("styleSheet", styles),
    }
    put("in/a.xlsx", make_zip(members))
    expected = [
        (" Q&A\r", None, "0.0000001"),
        ("2024-07-01 21:00:00", "3", "True"),
        (None, "0.1", "1000"),
    ]
    assert_rows(read(WorkbookFormat()), expected)

    put("in/a.xlsx", make_zip(members | {"xl/strings.xml": make_xml("sst", "")}))
    with pytest.raises(Exception, match="unreadable file .*a.xlsx"):
        read(WorkbookFormat()).collect()
    inspected_df = WorkbookFormat().inspect(
        list_files(spark, lake.path("in")), thoroughly=True
    )
    assert "unreadable" in inspected_df.first().error


@pytest.mark.parametrize(
    "file_format", [WorkbookFormat(), SasFormat(), ParquetFormat()]
)
def test_unreadable_file_error_includes_file_name(put, read, file_format):
    put("in/broken.bin", "not what it claims to be")
    with pytest.raises(InvalidFileError, match="broken.bin: unreadable"):
        read(file_format)


def test_archive_members_are_extracted_under_each_naming_mode(spark, lake, put):
    long_name = "x" * 250 + ".csv"
    members = {
        "a.csv": "1",
        "b.CSV": "2",
        "c.csv": "3",
        "sub/d.csv": "4",
        "..": "5",
        "NOTE": "6",
    }
    root = put("in/box.v1.zip", make_zip(members)).parent.parent
    put("in/long.zip", make_zip({long_name: "7"}))
    put("in/cut.zip", make_zip(members)[:40])
    put("in/flipped.zip", make_zip({"a.csv": "sound"}).replace(b"sound", b"wound"))
    contents = archives.read_archives(list_files(spark, lake.path("in")))
    assert_rows(
        contents.unreadable.select("archive_name"), [("cut.zip",), ("flipped.zip",)]
    )

    def extract_and_read(naming_mode, extension):
        selected_df = archives.assign_output_paths(
            contents.members, naming_mode, extension
        )
        archives.unpack_members(selected_df, lake.path(naming_mode))
        files = root.glob(f"{naming_mode}/*/*")
        return {f"{file.parent.name}/{file.name}": file.read_text() for file in files}

    assert extract_and_read("rename", "csv") == {
        "box/box.csv": "3",
        "box/box.CSV": "2",
        "long/long.csv": "7",
    }
    assert extract_and_read("as_is", "note") == {"box/NOTE": "6"}
    assert extract_and_read("append", "")[f"long/long_{'x' * 242}.csv"] == "7"

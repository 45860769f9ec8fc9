"""Tests for fuzzy matching of license notices. Misspellings in the test data are intentional."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from siltline.llm import queries
from siltline.llm.licenses import COMMON_NOTICES, Notice, NoticeScanner, scan_licenses
from tests.llm.plain import generate_text, read_texts
from tests.support import assert_rows, get_physical_plan

BASE_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
EDIT = st.tuples(
    st.integers(0, 22), st.integers(0, 1), st.sampled_from(["", "x", "e", " "])
)
EDITS = st.lists(EDIT, max_size=4)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def base_report(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))
    matches = {
        start: label
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    first = min(matches, default=None)
    last = max(matches, default=None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted(set(matches.values()))),
    )


@settings(deadline=None, max_examples=500)
@given(EDITS, st.integers(0, 3))
def test_seed_filter_has_no_false_negatives_within_max_edits(edits, max_edits):
    notice = Notice.of("gpl", "general public license", max_edits)
    text = notice.phrase
    for position, n_deleted, inserted in edits:
        text = text[:position] + inserted + text[position + n_deleted :]
    words = f"a general {text} e public".split()
    spans = [(a, b) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
    min_distance = min(
        edit_distance(" ".join(words[a:b]), notice.phrase) for a, b in spans
    )
    _, matches = NoticeScanner([notice]).scan(" ".join(words).encode())
    assert [match["edits"] for match in matches] == [min_distance] * (
        min_distance <= max_edits
    )


def test_match_offsets_refer_to_original_text():
    text = "Ünï çödé… (the GNU  Genral\nPublic Licence); admit licenses to all, right? Reserved."
    _, matches = NoticeScanner(COMMON_NOTICES).scan(text.encode())
    actual = [
        (
            match["label"],
            match["edits"],
            match["first_word"],
            text[match["start"] : match["end"]],
        )
        for match in matches
    ]
    assert actual == [
        ("gpl", 2, 3, "GNU  Genral\nPublic Licence"),
        ("proprietary", 1, 10, "all, right? Reserved"),
    ]


def test_query_matches_brute_force(spark, data_dir):
    result = queries.license_notices(spark, data_dir)
    expected = [base_report(*row) for row in read_texts(data_dir).items()]
    assert_rows(result.drop("labels", "score"), expected)
    for row in result.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert "Exchange" not in get_physical_plan(result)


def test_query_counts_adjacent_mentions(spark, corpus, tmp_path):
    texts = {
        1: "MIT license_mit-LICENSE mit license a apache license apache license",
        2: "general general public license public license mit licenseé",
        3: "Apache Licence",
    }
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.license_notices(spark, str(tmp_path))
    assert_rows(
        result.drop("labels", "score"), [base_report(*row) for row in texts.items()]
    )
    expected_scores = [("apache,mit", 1), ("gpl", 1), ("apache", 1 - 1 / 14)]
    assert_rows(result.select("labels", "score"), expected_scores)


def test_handles_edge_case_rows(corpus, cluttered):
    long_text = f"{generate_text(0, 200_000)} BSD license"
    rows = [(1, None), (2, ""), (None, "cc by-sa"), (3, "!"), (3, "!"), (4, long_text)]
    scanned_df = scan_licenses(cluttered(corpus(rows)))
    result = scanned_df.select("doc_id", "n_words", "matches.first_word")
    expected = [(1, 0, []), (2, 0, []), (None, 3, [0]), (3, 0, []), (3, 0, [])]
    assert_rows(result, [*expected, (4, 200_002, [200_000])])
    assert scan_licenses(corpus([])).count() == 0

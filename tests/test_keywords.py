"""Tests for title keyword filters, which are Perl-style regular expressions. All titles are synthetic."""

import pytest

from boardmood.operators.reports import Request
from boardmood.plans.dashboard import build_dashboard
from boardmood.queries import reports, streams
from boardmood.queries.inputs import REPORT_TIME
from boardmood.sources.tables import get_table_path
from tests.odd_tables import write_tables

TITLES = ["[新聞] ZELVO", "{zelvo}", "zelvo{", "2330", "dig", "a&b]", "aa", "["]
# Number of titles each keyword matches, or None if the pattern is malformed.
EXPECTED_MATCH_COUNTS = {
    "[[]新聞]": 1,
    "[^[]+": 7,
    "zelvo{": 1,
    "{zelvo}": 1,
    "(?P<s>zelvo)": 3,
    "zelvo(?#c)": 3,
    "[[:digit:]]": 1,
    "^[[:^alpha:]]+$": 2,
    "^[[:word:]]+$": 3,
    "(?P<a_b>[a3])(?P=a_b)": 2,
    r"(?<字>a)\k<字>": 1,
    "[x&&y]": 1,
    "[]]$": 1,
    "^[^]a]{1,3}$": 2,
    "^23{,2}0": 1,
    r"\p{IsHan}{2}|\Q{z\E": 2,
    r"(?<=\{)z|\[$": 2,
    r"\0|[\b]|\060": 1,
    r"^\N{2}$": 1,
    r"\N{U+65B0}\N": 1,
    r"(a)\g1": 1,
    r"(2)(3)\g{-1}0": 1,
    r"(?<one>3)\g{one}|(?<one>a)\k'one'": 2,
    r"(3)\10": 0,
    r"\141\o{141}|\x26\x9?": 2,
    r"[\173-\175]$": 2,
    r"\p{Han}\p{^Han}": 1,
    r"zel\Kvo\E\ci?": 3,
    r"(?x) \] [ #] z": 1,
    r"(?a)\[\w|(?^:ZELVO)$|(?-i)AA": 1,
    r"(?^i:ZELVO)\*{0}": 3,
    "{2}": None,
    "a+{2}": None,
    r"(a)\2": None,
    r"(?:a)[(]\1": None,
    r"(a)\g{-2}": None,
    r"(a)\g0": None,
    r"(?<one>a)\k<two>": None,
    r"[\N]": None,
    r"\p{Nothing}": None,
    "(a": None,
    "[a": None,
    "[]": None,
    "[[:nothing:]]": None,
    "(?#open": None,
}


@pytest.mark.parametrize("query", [reports.filter_kpis, streams.stream_filter_kpis])
def test_keywords_follow_perl_regex_semantics(spark, tmp_path, query):
    filters = [
        {"filter_id": filter_id, "keyword": keyword}
        for filter_id, keyword in enumerate(EXPECTED_MATCH_COUNTS)
    ]
    data_dir = write_tables(
        tmp_path,
        report_snapshot=[{"title": title} for title in TITLES],
        report_filters=filters,
    )
    rows = sorted(query(spark, data_dir).collect())
    assert {
        keyword: row.n_total if row.keyword_valid else None
        for keyword, row in zip(EXPECTED_MATCH_COUNTS, rows)
    } == EXPECTED_MATCH_COUNTS


def test_report_rejects_malformed_keyword_before_writing_output(
    spark, odd_dir, tmp_path
):
    snapshot_path = get_table_path(odd_dir, "report_snapshot")
    output_dir = tmp_path / "panels"
    with pytest.raises(ValueError, match="malformed: Unclosed character class"):
        build_dashboard(
            spark,
            snapshot_path,
            Request(REPORT_TIME, keyword="[a"),
            "none.txt",
            str(output_dir),
        )
    assert not output_dir.exists()

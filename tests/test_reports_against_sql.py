"""Check that every report with a portable SQL definition matches its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.portable_sql import list_definitions, portable_sql
from airledger.reports import REPORTS
from tests.comparing import assert_tables_equal, run_sql

REPORTS_WITH_SQL = [name for name in REPORTS if name in list_definitions()]
EMPTY_INPUT_ROW_COUNTS = {
    "quality_report": 33,
    "source_freshness": 2,
    "restate_and_republish": 13,
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently, since each report uses only one core on data this small."""

    def run_report(name: str, snapshot: str):
        return REPORTS[name](spark, snapshot).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(
                run_report, name, request.getfixturevalue(f"{data}_snapshot")
            )
            for name, data in ((case["name"], case["data"]) for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["typical", "awkward"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql(outcomes, request, name, data):
    expected = run_sql(portable_sql(name), request.getfixturevalue(f"{data}_snapshot"))
    assert_tables_equal(outcomes[name, data].result(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_input(outcomes, name, data):
    assert len(outcomes[name, data].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

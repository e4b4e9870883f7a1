"""Test each job against its SQL definition on sample data, edge cases, and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_matches_sql_definition,
    assert_unique_key,
    get_query_plan,
    settings,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.jobs import JOBS

FACT_IDS = "sale_id customer_id seller_id product_id store_id supplier_id".split()

# Run edge cases in a time zone far from UTC, with auto-broadcast disabled to mimic large tables.
SETTINGS = {
    "sample": {},
    "awkward_tables": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
    "empty_tables": {},
}


def compare(
    spark, folder: str, job: str, definition: str, ids: list[str], tables: str
) -> None:
    session = spark.newSession()
    with settings(session, SETTINGS[tables]):
        result_df = JOBS[job](session, folder)
        assert_matches_sql_definition(result_df.drop(*ids), folder, definition)
        if ids:
            assert_unique_key(result_df, ids[0])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
        )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            compare, spark, request.getfixturevalue(case["tables"]), **case
        )
        for case in (test.callspec.params for test in tests)
    }
    pool.shutdown(cancel_futures=True)


def test_unknown_definition_error_includes_name():
    with pytest.raises(KeyError, match="no_such_table"):
        load_sql_definition("no_such_table")

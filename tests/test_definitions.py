"""Check that each query expressible in SQL returns the same result as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from bondlake.catalog import discover_snapshot_queries
from bondlake.definitions import has_definition, load_sql_definition
from tests.support import assert_matches_sql

QUERIES = discover_snapshot_queries()

# Queries without a SQL definition can still be tested on empty tables: they must return no rows.
CASES = [
    (name, data)
    for data in ("sample", "dirty", "empty")
    for name in QUERIES
    if has_definition(name) or data == "empty"
]

# These queries use a different code path for skewed keys or lookups too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "bond_rate_beta",
    "bronze_record_fate",
    "buy_sell_spread",
    "capture_blind_spots",
    "csv_ingest",
    "csv_reject_report",
    "csv_upsert_load",
    "daily_returns",
    "delivery_revisions",
    "gold_monthly_history",
    "landing_audit",
    "landing_lateness",
    "latest_quote_board",
    "quote_forward_fill",
    "quote_gaps",
    "quote_version_history",
    "silver_delete_sync",
    "source_silver_reconcile",
    "version_tie_conflicts",
]


@pytest.fixture(scope="module")
def empty_snapshot(dirty_snapshot, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for path in dirty_snapshot.glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), snapshot_dir / path.name)
    return snapshot_dir


def check(spark, name, snapshot):
    result = QUERIES[name](spark, str(snapshot))
    if has_definition(name):
        assert_matches_sql(result, snapshot, load_sql_definition(name))
    else:
        assert result.count() == 0


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, dirty_snapshot, empty_snapshot):
    """Run the selected cases concurrently, since small queries mostly wait on Spark."""
    snapshots = {
        "sample": data_root / "sf0.01",
        "dirty": dirty_snapshot,
        "empty": empty_snapshot,
    }
    selected = [
        test for test in request.session.items if "outcomes" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"])
        for test in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(check, spark, case[0], snapshots[case[1]])
            for case in cases
        }


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_definition(outcomes, name, data):
    outcomes[name, data].result()


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_code_path_matches_definition(spark, dirty_snapshot, name):
    check(spark, name, dirty_snapshot)


@pytest.mark.parametrize(
    ("name", "open_column", "definition"),
    [
        ("change_capture_resume", "payload", "rows_past_cursor"),
        ("bronze_compaction", "file_count", "bronze_folder_contents"),
    ],
)
def test_query_matches_definition_excluding_unspecified_column(
    spark, dirty_snapshot, name, open_column, definition
):
    result = QUERIES[name](spark, str(dirty_snapshot)).drop(open_column)
    assert_matches_sql(result, dirty_snapshot, load_sql_definition(definition))

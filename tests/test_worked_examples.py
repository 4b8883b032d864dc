"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from bondlake.catalog import discover_snapshot_queries
from bondlake.sources.snapshot import EXTRACT_SCHEMAS
from tests.support import (
    HEADER,
    MATURITY,
    NOON,
    assert_same_rows,
    csv_line,
    message,
    millis,
    payload,
    record,
)

NAN, INF = math.nan, math.inf
HOUR = timedelta(hours=1)
NEW_YEAR = millis(date(2026, 1, 1))


@dataclass(frozen=True)
class QueryExample:
    """A query's input tables and its expected rows for the selected output columns."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def june_date(day: int) -> date:
    return date(2025, 5, 31) + timedelta(day)


def make_quote(
    name: str | None, day: int, price: float | None = 100.0, **overrides
) -> dict:
    return (
        record(tipo=name, data_base=millis(june_date(day)), pucompramanha=price)
        | overrides
    )


def make_price_series(name: str, *prices: float | None, **overrides) -> list[dict]:
    """Build daily quotes starting on June 1. A price of None makes that day's quote invalid."""
    return [
        make_quote(name, day, price, **overrides) for day, price in enumerate(prices, 1)
    ]


def make_quote_versions(name: str | None, *versions: tuple) -> list[dict]:
    return [
        make_quote(name, 2, price, dt_update=timestamp) for timestamp, price in versions
    ]


def records(*groups: list[dict]) -> dict[str, list[dict]]:
    """Build Bronze records, numbering `seq` from 1 across all groups."""
    rows = [row for group in groups for row in group]
    return {"bronze_quotes": [{**row, "seq": seq} for seq, row in enumerate(rows, 1)]}


def topic(*payloads: str | None) -> dict[str, list[dict]]:
    """Build hourly topic messages with offsets starting at 0, each delivered twice."""
    messages = [
        message(i, text, produced_at=NOON + i * HOUR) for i, text in enumerate(payloads)
    ]
    return {"topic_messages": messages * 2}


def files(*contents: list[str]) -> dict[str, list[dict]]:
    """Build hourly CSV deliveries with file IDs starting at 0."""
    file_metadata = {"preference": 1, "file_path": "quotes.csv", "readable": True}
    return {
        "csv_files": [
            {
                **file_metadata,
                "file_id": i,
                "delivery_id": i,
                "fetched_at": NOON + i * HOUR,
            }
            for i in range(len(contents))
        ],
        "csv_lines": [
            {"file_id": i, "line_no": line_no, "raw_line": line.encode()}
            for i, lines in enumerate(contents)
            for line_no, line in enumerate([HEADER, *lines], 1)
        ],
    }


def landed(name: str, updated_at_ms: int | None, landed_at_ms: float) -> dict:
    landed_at = datetime(1970, 1, 1) + timedelta(milliseconds=landed_at_ms)
    return record(tipo=name, dt_update=updated_at_ms, landed_at=landed_at)


EXAMPLES = {
    "daily_returns": QueryExample(
        records(
            make_price_series("A", 100.0, 0.0, NAN),
            [make_quote("A", 5, 90.0), make_quote("A", 5, 110.0, compramanha=5.25)],
            [make_quote("A", 6, 55.0, compramanha=INF)],
            [make_quote("alone", 1), make_quote(None, 1), make_quote(None, 2)],
        ),
        "data_base previous_date price_return rate_change_bp",
        [
            (june_date(5), june_date(1), 0.1, 25.0),
            (june_date(6), june_date(5), -0.5, None),
        ],
    ),
    "monthly_price_bars": QueryExample(
        records(
            make_price_series("A", -1.0, 20.0, 50.0, NAN, 10.0),
            [make_quote("A", 30, 40.0), make_quote("A", 31, 7.0)],
        ),
        "quote_month open_price high_price low_price close_price mean_price quote_count",
        [
            (june_date(1), 20.0, 50.0, 10.0, 40.0, 30.0, 4),
            (june_date(31), 7.0, 7.0, 7.0, 7.0, 7.0, 1),
        ],
    ),
    "rolling_price_stats": QueryExample(
        records(
            make_price_series("A", 200.0, *[100.0] * 20, 0.0, 100.0),
            make_price_series("short", *[100.0] * 20),
        ),
        "data_base moving_mean volatility",
        [
            (june_date(21), 2200 / 21, math.log(2) * math.sqrt(252 / 20)),
            (june_date(23), 100.0, 0.0),
        ],
    ),
    "stale_price_runs": QueryExample(
        records(
            make_price_series("A", 1.0, 1.0, None, 1.0, 2.0, 2.0, NAN, NAN, NAN),
            make_price_series("B", 1.0, 1.0),
            [make_quote("B", 3, 1.0, puvendamanha=5.0)],
        ),
        "tipo run_start run_end quote_count pucompramanha",
        [
            ("A", june_date(1), june_date(4), 3, 1.0),
            ("A", june_date(7), june_date(9), 3, NAN),
        ],
    ),
    "price_spikes": QueryExample(
        records(
            make_price_series("on the limits", 100.0, 120.0, 100.0, 80.0, 100.0),
            make_price_series("even", 90.0, 90.0, 90.0, 110.0, 110.0, 150.0, 0.0),
            make_price_series("too few", 100.0, 100.0, 100.0, 900.0),
        ),
        "tipo data_base local_median price_ratio",
        [("even", june_date(6), 100.0, 1.5)],
    ),
    "quote_gaps": QueryExample(
        records(
            make_price_series("A", 1.0, None, None, None, 0.0, NAN, 1.0),
            make_price_series("B", None, 1.0, None, 1.0),
            [make_quote("other family", 3, family="pre")],
        ),
        "tipo gap_start gap_end missing_days",
        [("A", june_date(2), june_date(4), 2)],
    ),
    "quote_forward_fill": QueryExample(
        records(
            make_price_series("A", NAN, None, None, 7.0, compramanha=None),
            [make_quote("B", 2), make_quote("B", 5)],
        ),
        "tipo trading_day data_base pucompramanha compramanha carried",
        [
            ("A", june_date(1), june_date(1), NAN, None, False),
            ("A", june_date(2), june_date(1), NAN, None, True),
            ("A", june_date(4), june_date(4), 7.0, None, False),
            ("B", june_date(2), june_date(2), 100.0, 5.0, False),
            ("B", june_date(4), june_date(2), 100.0, 5.0, True),
            ("B", june_date(5), june_date(5), 100.0, 5.0, False),
        ],
    ),
    "latest_quote_board": QueryExample(
        records(
            [
                make_quote("A", 1, 1.0, dt_update=9999),
                make_quote("A", 2, 5.0),
                make_quote("A", 2, NAN),
            ],
            [
                make_quote("B", 9, 0.0),
                make_quote("B", 20, None),
                make_quote("C", 3, family="pre"),
            ],
        ),
        "tipo data_base pucompramanha age_days",
        [
            ("A", june_date(2), NAN, 7),
            ("B", june_date(9), 0.0, 0),
            ("C", june_date(3), 100.0, 0),
        ],
    ),
    "top_movers": QueryExample(
        records(
            *(make_price_series(name, 100.0, 125.0) for name in "éedcbB"),
            make_price_series("best", 100.0, 200.0),
            make_price_series("flat", 100.0, 100.0),
            make_price_series("down", 100.0, 50.0),
            make_price_series("absent", 100.0, 0.0, 900.0),
        ),
        "direction move_rank tipo price_return",
        [("up", 1, "best", 1.0), ("down", 1, "down", -0.5)]
        + [("up", rank, name, 0.25) for rank, name in enumerate("Bbcd", 2)],
    ),
    "family_price_index": QueryExample(
        records(
            make_price_series("A", 10.0, 20.0, NAN, 10.0, 5.0),
            make_price_series("B", 10.0, 80.0),
            make_price_series("C", None, None, 3.0),
        ),
        "data_base matched_bonds daily_factor index_level",
        [
            (june_date(1), 0, 1.0, 100.0),
            (june_date(2), 2, 4.0, 400.0),
            (june_date(3), 0, 1.0, 400.0),
            (june_date(4), 0, 1.0, 400.0),
            (june_date(5), 1, 0.5, 200.0),
        ],
    ),
    "bond_rate_beta": QueryExample(
        # Rates move by 1, 5 and 0 a day (family mean: 2). The other family has one day too few.
        records(
            [make_quote("A", day, compramanha=1.0 * (day % 2)) for day in range(31)],
            [make_quote("B", day, compramanha=5.0 * (day % 2)) for day in range(31)],
            [make_quote("flat", day) for day in range(31)],
            [
                make_quote("short", day, compramanha=day % 2, family="pre")
                for day in range(30)
            ],
            [make_quote("short", 30, compramanha=NAN, family="pre")],
        ),
        "tipo change_count beta r_squared",
        [("A", 30, 0.5, 1.0), ("B", 30, 2.5, 1.0)],
    ),
    "buy_sell_spread": QueryExample(
        records(make_price_series("A", 101.0, 99.0, 121.0, 66.0, 0.0, INF)),
        "quote_count crossed_count mean_spread_bp median_spread_bp max_spread_bp",
        [(4, 1, (200 + 0 + 2000 - 4000) / 4, 100.0, 2000.0)],
    ),
    "quote_version_history": QueryExample(
        records(
            make_quote_versions(
                "A", (1, 1.0), (2, 1.0), (3, 9.0), (3, NAN), (4, NAN), (5, 1.0)
            ),
            make_quote_versions("A", (6, None), (None, 8.0)),
        ),
        "seq version_no valid_from valid_to",
        [(1, 1, 1, 3), (4, 2, 3, 5), (6, 3, 5, None)],
    ),
    "gold_rollup": QueryExample(
        records(
            make_price_series("A", 1.0, 1.01),
            [
                make_quote("A", 1, 4.0, data_vencimento=None),
                make_quote(None, 1, NAN, family="pre"),
            ],
        ),
        "grain family tipo data_vencimento media_pucompramanha min_pucompra total_registros",
        [
            ("bond", "ipca", "A", MATURITY, 1.01, 1.0, 2),
            ("bond", "ipca", "A", None, 4.0, 4.0, 1),
            ("name", "ipca", "A", None, 2.0, 1.0, 3),
            ("family", "ipca", None, None, 2.0, 1.0, 3),
            ("bond", "pre", None, MATURITY, NAN, NAN, 1),
            ("name", "pre", None, None, NAN, NAN, 1),
            ("family", "pre", None, None, NAN, NAN, 1),
            ("all", None, None, None, NAN, 1.0, 4),
        ],
    ),
    "earliest_quotes": QueryExample(
        records(
            [make_quote(name, 2) for name in ("é", "a", "Z", None)],
            [
                make_quote("first", 1, dt_update=-1),
                make_quote("undated", 1, data_base=None, dt_update=None),
            ],
            [make_quote("invalid", 1, None)],
        ),
        "row_rank tipo data_base dt_update",
        [(1, "undated", None, None), (2, "first", june_date(1), "1969-12-31 23:59:59")]
        + [
            (i, name, june_date(2), "1970-01-01 00:00:01")
            for i, name in enumerate([None, *"Za"], 3)
        ],
    ),
    "silver_as_of": QueryExample(
        records(
            make_quote_versions(
                "A", (NEW_YEAR, 1.0), (NEW_YEAR, 2.0), (NEW_YEAR + 1, 3.0)
            ),
            make_quote_versions(None, (None, 4.0), (NEW_YEAR + 1, None)),
            make_quote_versions("too late", (NEW_YEAR + 1, 5.0)),
        ),
        "seq pucompramanha dt_update restamped_later",
        [(2, 2.0, "2026-01-01 00:00:00", True), (4, 4.0, None, False)],
    ),
    "routing_comparison": QueryExample(
        files(
            [
                csv_line(name)
                for name in ("IPCA", "ipca", "Prefixado", "IPCA prefixado", "Selic")
            ],
            [csv_line("IPCA"), csv_line("IPCA", day="31/02/2025")],
        ),
        "tipo line_count load_route backfill_route routes_agree",
        [
            ("IPCA", 2, "ipca", "ipca", True),
            ("ipca", 1, "ipca", "pre", False),
            ("Prefixado", 1, "pre", "pre", True),
            ("IPCA prefixado", 1, "both", "ipca", False),
            ("Selic", 1, "none", "pre", False),
        ],
    ),
    "quality_funnel": QueryExample(
        records(
            make_price_series("A", NAN, 0.0, None),
            [
                make_quote("A", 1),
                make_quote("A", 1, data_base=None),
                make_quote("A", 1, data_base=None),
            ],
            [make_quote(None, 1, puvendamanha=None)],
        ),
        "tipo raw_rows invalid_rows removed_rows final_rows",
        [("A", 6, 1, 2, 3), (None, 1, 1, 0, 0)],
    ),
    "bronze_record_fate": QueryExample(
        records(
            make_quote_versions(
                "A", (2, NAN), (2, NAN), (None, NAN), (1, 5.0), (3, None)
            ),
            make_quote_versions(None, (1, None)),
        ),
        "seq fate winner_seq",
        [(1, "copy", 2), (2, "kept", 2), (3, "restamped", 2), (4, "superseded", 2)]
        + [(5, "invalid", 2), (6, "invalid", None)],
    ),
    "quote_corrections": QueryExample(
        records(
            make_quote_versions("A", (30, 2.0), (10, 1.0), (10, 1.5), (40, None)),
            make_quote_versions(None, (None, 1.0), (5, NAN)),
            make_quote_versions("undone", (1, NAN), (2, 7.0), (3, NAN)),
        ),
        "seq first_seq record_count first_buy final_buy delay_ms",
        [(1, 2, 3, 1.0, 2.0, 20), (6, 5, 2, 1.0, NAN, None)],
    ),
    "version_tie_conflicts": QueryExample(
        records(
            make_quote_versions("A", (2, NAN), (2, NAN), (2, 3.0), (1, 0.5), (9, None)),
            make_quote_versions(None, (None, 1.0), (None, 2.0)),
            make_quote_versions(
                "old tie and copies", (1, 1.0), (1, 2.0), (2, NAN), (2, NAN)
            ),
        ),
        "winner_seq dt_update tied_records variant_count min_buy max_buy",
        [(3, 2, 3, 2, 3.0, NAN), (7, None, 2, 2, 1.0, 2.0)],
    ),
    "silver_rule_checks": QueryExample(
        records(
            make_price_series("A", 99.0, 0.0, -INF),
            [make_quote(None, 1, vendamanha=None), make_quote("B", 1, data_base=-1)],
            make_quote_versions("corrected", (1, 0.0), (2, 100.0)),
        ),
        "seq rule_name",
        [(2, "not_positive"), (2, "sell_above_buy"), (3, "not_finite")]
        + [(4, "missing_key"), (4, "missing_rate"), (5, "off_midnight")],
    ),
    "landing_audit": QueryExample(
        records(
            [
                record(topic_partition=0, msg_offset=offset)
                for offset in (1, 1, 3, None)
            ],
            [record(topic_partition=1, msg_offset=7, family="pre")],
        )
        | {
            "topic_messages": [
                *map(message, [1, 1, 2, 4, 5]),
                message(7, topic_partition=1),
            ]
        },
        "message_count end_offset landed_offset landed_count skipped_count pending_count",
        [(4, 5, 3, 1, 1, 2), (1, 7, None, 0, 0, 1)],
    ),
    "offset_gaps": QueryExample(
        {
            "topic_messages": [
                *map(message, [5, 3, 3, 6, 10**12]),
                message(4, topic_partition=1),
            ]
        },
        "topic_partition gap_start gap_end missing_count",
        [(0, 4, 4, 1), (0, 7, 10**12 - 1, 10**12 - 7)],
    ),
    "landing_lateness": QueryExample(
        records(
            [landed("A", 50, 40.9), landed("A", 10, 40.9), landed("A", 20, 100)],
            [landed("B", 0, 500), landed("B", None, 900)],
        ),
        "landing_date record_count median_lag_ms p95_lag_ms max_lag_ms out_of_order",
        [(date(1970, 1, 1), 4, 30, 500, 500, 1)],
    ),
    "bronze_column_profile": QueryExample(
        records(
            [
                record(tipo=name, compramanha=rate, vendamanha=None)
                | {"data_vencimento": -5, "data_base": 7}
                for name, rate in [
                    ("é🙂", 0.0),
                    ("ab", -0.0),
                    ("ABC", NAN),
                    (None, INF),
                ]
            ]
        ),
        "column_name null_count nan_count distinct_count min_value max_value",
        [
            ("compramanha", 0, 1, 2, 0.0, INF),
            ("vendamanha", 4, 0, 0, None, None),
            ("pucompramanha", 0, 0, 1, 100.0, 100.0),
            ("puvendamanha", 0, 0, 1, 99.0, 99.0),
            ("pubasemanha", 0, 0, 1, 98.0, 98.0),
            ("data_vencimento", 0, 0, 1, -5.0, -5.0),
            ("data_base", 0, 0, 1, 7.0, 7.0),
            ("tipo", 1, 0, 3, 2.0, 3.0),
            ("dt_update", 0, 0, 1, 1000.0, 1000.0),
        ],
    ),
    "name_prefix_counts": QueryExample(
        records(
            [
                make_quote("Papel IPCA", 1),
                make_quote("Papel IPCA+", 1, None),
                make_quote("Papel Prefixado X", 1),
            ],
            [
                make_quote(name, 1)
                for name in ("PAPEL IPCA", " Papel IPCA", "Papel\xa0IPCA", None)
            ],
        ),
        "total_rows ipca_rows pre_rows other_rows",
        [(7, 2, 1, 4)],
    ),
    "name_spelling_variants": QueryExample(
        records(
            [
                make_quote(name, 1)
                for name in ("é x", "é x", " E\u0301\xa0 X", "e x", "b", "B", None)
            ],
            [make_quote("B ", 1, family="pre")],
        ),
        "tipo normal_name record_count usual_tipo",
        [("é x", "é x", 2, "é x"), (" E\u0301\xa0 X", "é x", 1, "é x")]
        + [("b", "b", 1, "B"), ("B", "b", 1, "B")],
    ),
    "bronze_json_scan": QueryExample(
        topic(
            payload(pucompramanha=NAN),
            '{"Tipo": "a", "tipo": 1, "PUCompraManha": 7, "Tipo": "\\u00e9"}',
            f'{{"payload": {payload()}}}',
            *[
                None,
                "",
                "7",
                f"[{payload()}]",
                payload(pucompramanha="7"),
                payload(dt_update=1.5),
            ],
        ),
        "msg_offset tipo pucompramanha dt_update",
        [(0, "Papel IPCA+", NAN, 1000), (1, "é", 7.0, None), (2, None, None, None)],
    ),
    "bronze_schema_inference": QueryExample(
        topic(
            '{"a": 1, "b": 1, "c": 1, "d": null, "e": {"nested": 1}, "f": [], "g": true}',
            '{"a": null, "b": 1.5, "c": true, "A": 9223372036854775808}',
            '{"cut": 1',
        ),
        "field_name inferred_type present_count null_count",
        [
            ("a", "bigint", 2, 1),
            ("b", "double", 2, 0),
            ("c", "string", 2, 0),
            ("d", "string", 1, 1),
        ]
        + [("e", "struct", 1, 0), ("f", "array", 1, 0), ("g", "boolean", 1, 0)]
        + [("A", "double", 1, 0)],
    ),
    "schema_drift_report": QueryExample(
        topic(
            None,
            payload(tipo=None, pucompramanha=7),
            payload(dt_update="1").replace("Tipo", "tipo"),
            "[]",
        ),
        "issue field_name message_count first_seen last_seen",
        [
            ("malformed", "", 2, NOON, NOON + 3 * HOUR),
            ("wrong_type", "dt_update", 1, NOON + 2 * HOUR, NOON + 2 * HOUR),
            ("missing", "Tipo", 1, NOON + 2 * HOUR, NOON + 2 * HOUR),
            ("unknown", "tipo", 1, NOON + 2 * HOUR, NOON + 2 * HOUR),
        ],
    ),
    "delivery_revisions": QueryExample(
        files(
            [
                csv_line("IPCA", price="1"),
                csv_line("IPCA", price=""),
                csv_line("IPCA Prefixado"),
            ],
            [csv_line("IPCA", price="nan"), csv_line("IPCA Prefixado", price="2")],
            [csv_line("Selic")],
        ),
        "family file_id new_keys repeated_keys revised_keys",
        [
            ("ipca", 0, 2, 0, 0),
            ("pre", 0, 1, 0, 0),
            ("ipca", 1, 0, 1, 1),
            ("pre", 1, 0, 0, 1),
        ],
    ),
    "stage_freshness": QueryExample(
        files([csv_line(day="09/06/2025")])
        | topic(payload(), "?")
        | records(make_price_series("A", 1.0, None)),
        "family stage row_count days_behind",
        [("ipca", "files", 1, 0), ("ipca", "source", 0, None), ("ipca", "topic", 1, 7)]
        + [("ipca", "bronze", 2, 7), ("ipca", "silver", 1, 8)]
        + [
            ("pre", stage, 0, None)
            for stage in ("files", "source", "topic", "bronze", "silver")
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since Spark overhead dominates small queries."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list:
        (root / name).mkdir()
        for table, schema in EXTRACT_SCHEMAS.items():
            input_rows = EXAMPLES[name].tables.get(table, [])
            arrow_table = pa.Table.from_pylist(input_rows, to_arrow_schema(schema))
            pq.write_table(arrow_table, root / name / f"{table}.parquet")
        result_df = discover_snapshot_queries()[name](spark, str(root / name))
        return result_df.select(*EXAMPLES[name].columns.split()).collect()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_example, name) for name in names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)

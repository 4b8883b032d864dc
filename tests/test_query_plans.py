"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from bondlake.catalog import discover_snapshot_queries
from bondlake.quality import profile
from bondlake.scratch import checkpoint
from bondlake.sources.quote_files import parse_lines, rejected
from bondlake.sources.snapshot import Snapshot


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(spark, sample, capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(query, mode="simple"):
        df = (
            discover_snapshot_queries()[query](spark, sample)
            if isinstance(query, str)
            else query
        )
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("approx_heavy_names", 1),
        ("bronze_record_fate", 1),
        ("quote_corrections", 1),
        ("silver_as_of", 1),
        ("source_silver_reconcile", 1),
        ("version_tie_conflicts", 1),
        ("implied_yield", 1),
        ("latest_quote_board", 1),
        ("earliest_quotes", 2),
        ("gold_ranking", 2),
        ("clipped_mean_prices", 1),
        ("max_drawdown", 1),
        ("quote_forward_fill", 1),
        ("rolling_price_stats", 1),
        ("stale_price_runs", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_partial_deduplication_runs_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of("gold_ranking")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = re.findall("FileScan.*", plan_of("gold_ranking"))
    assert "[IsNotNull(pucompramanha), IsNotNull(puvendamanha)]" in scan
    assert "pubasemanha" not in scan and "landed_at" not in scan


def test_names_are_normalised_once_after_aggregation(plan_of, monkeypatch):
    checkpoint_inputs = []
    monkeypatch.setattr(
        profile, "checkpoint", lambda df: checkpoint_inputs.append(df) or checkpoint(df)
    )
    assert not re.search("Python|FileScan", plan_of("name_spelling_variants"))
    udf_input_nodes = re.findall(
        r"ArrowEvalPython.*\n[\W\d]*(\w+)", plan_of(*checkpoint_inputs)
    )
    assert set(udf_input_nodes) == {"HashAggregate"}


def test_filter_does_not_reparse_lines(spark, sample, plan_of):
    plan = plan_of(rejected(parse_lines(Snapshot(spark, sample).file_lines())))
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    "query", ["routing_comparison", "implied_yield", "gold_rollup"]
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, configure, query):
    configure("spark.sql.adaptive.enabled", "false")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert max(map(int, method_sizes)) < 8000

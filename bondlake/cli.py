"""Command-line interface: `python -m bondlake <command> --help`."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bondlake.capture.continuous import watch_tables
from bondlake.capture.polling import poll_tables, read_source_records
from bondlake.capture.resend import resend_missed_quotes
from bondlake.catalog import discover_snapshot_queries
from bondlake.ingest.backfill import backfill
from bondlake.ingest.export import export_quotes
from bondlake.ingest.loads import LOAD_MODES, get_family_tables, ingest_files
from bondlake.ingest.source_checks import check_loads, preview
from bondlake.plans.chain import Pipeline
from bondlake.plans.extract import write_snapshot
from bondlake.plans.gold import GOLD_VIEW, build_ranking_report
from bondlake.plans.publishing import IncrementalLake
from bondlake.plans.refresh import read_combined_gold, readback, refresh_lake
from bondlake.plans.upkeep import compact_bronze
from bondlake.schema import FAMILIES
from bondlake.settings import SESSION_DEFAULTS
from bondlake.sources.lake import Lake, read_silver
from bondlake.sources.source_tables import SourceStore, open_store
from bondlake.sources.topics import BATCH_MESSAGES, Topics, open_topics
from bondlake.streaming.inbox import InboxLoader
from bondlake.streaming.landing import land_topics
from bondlake.streaming.layers import maintain_silver, open_topic_silver
from bondlake.streaming.live import run_lake
from bondlake.streaming.monitors import HourlyQuality, LoadBursts


def _parse_family_value(text: str) -> tuple[str, str]:
    family, value = text.split("=", 1)
    if family not in FAMILIES:
        raise ValueError(family)
    return family, value


def _load_json_options(path: str) -> dict[str, str]:
    return {
        key: str(value) for key, value in json.loads(Path(path).read_text()).items()
    }


_MONITORS = {"quality": HourlyQuality, "bursts": LoadBursts}
_PER_FAMILY_KWARGS = {"type": _parse_family_value, "action": "append", "default": []}
_OPTIONS = {
    "files": {
        "nargs": "+",
        "required": True,
        "help": "CSV files or folders, preferred first",
    },
    "store": {"required": True, "help": "JDBC URL or folder of the source tables"},
    "store-options": {
        "type": _load_json_options,
        "help": "JSON file of JDBC options and credentials",
    },
    "table": {
        **_PER_FAMILY_KWARGS,
        "metavar": "FAMILY=NAME",
        "help": "default: source_<family>",
    },
    "topics": {"required": True, "help": "kafka://host:port, or a folder"},
    "topic-options": {
        "type": _load_json_options,
        "help": "JSON file of options for Spark's connector",
    },
    "lake": {"required": True, "help": "root folder of the lake"},
    "family-root": {
        **_PER_FAMILY_KWARGS,
        "metavar": "FAMILY=ROOT",
        "help": "a family's own root",
    },
    "state": {
        "required": True,
        "help": "folder for cursors, stream positions and progress",
    },
    "quarantine": {"required": True, "help": "folder for rejected lines"},
    "mode": {"choices": list(LOAD_MODES), "default": "replace"},
    "load-time": {
        "type": datetime.fromisoformat,
        "help": "UTC stamp of the load; default: now",
    },
    "strict": {
        "action": "store_true",
        "help": "fail, before any write, on a rejected line",
    },
    "allow-empty": {
        "action": "store_true",
        "help": "let files without quotes empty the tables",
    },
    "purge": {
        "action": "store_true",
        "help": "also drop invalid and superseded records",
    },
    "batch-messages": {
        "type": int,
        "default": BATCH_MESSAGES,
        "help": "most messages in a batch",
    },
    "repair-time": {
        "type": datetime.fromisoformat,
        "help": "UTC stamp to send; default: now",
    },
    "records-per-file": {"type": int, "default": 1_000_000},
    "unique-offsets": {
        "action": "store_true",
        "help": "no message comes twice: keep no state",
    },
    "every-ms": {"type": int, "help": "keep running, at this interval"},
    "folder": {"required": True, "help": "the folder in which files arrive"},
    "target": {"required": True, "help": "folder of what the stream maintains"},
    "kind": {"required": True, "choices": list(_MONITORS)},
    "sql": {"help": "a query to show instead"},
    "output": {"required": True, "help": "a new folder"},
    "rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "name": {
        "required": True,
        "choices": list(discover_snapshot_queries()),
        "metavar": "QUERY",
    },
    "snapshot": {"required": True, "help": "folder of Parquet extracts"},
    "save": {"help": "write the whole result to this new Parquet folder"},
}
_STORE_OPTIONS = ("store", "store-options")
_TOPIC_OPTIONS = ("topics", "topic-options")
_LAKE_OPTIONS = ("lake", "family-root", "table")
_LOAD_OPTIONS = ("mode", "load-time", "strict", "allow-empty")
_LANDING_OPTIONS = (
    *_TOPIC_OPTIONS,
    *_LAKE_OPTIONS,
    "state",
    "unique-offsets",
    "every-ms",
)
_STREAM_OPTIONS = ("target", "state", "every-ms", "rows")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load quote files into the source tables."""
    tables = get_family_tables(_store(spark, args), dict(args.table))
    options = {
        name: getattr(args, name)
        for name in ("mode", "load_time", "strict", "allow_empty")
    }
    ingest_files(spark, args.files, tables, args.quarantine, **options)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Show the size, the stamps and a few rows of the source tables."""
    store = _store(spark, args)
    if args.sql:
        _show(store.query(args.sql), args)
        return
    table_names = {
        table.name: table.name
        for table in get_family_tables(store, dict(args.table)).values()
    }
    _show(check_loads(store, table_names), args)
    _show(preview(store, table_names), args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Convert quote files straight into Bronze."""
    options = {"max_records_per_file": args.records_per_file, "strict": args.strict}
    backfill(spark, args.files, _lake(args), args.quarantine, **options)


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Publish the changes of the source tables to their topics."""
    tables = get_family_tables(_store(spark, args), dict(args.table)).values()
    capture_args = (spark, tables, _topics(spark, args), f"{args.state}/cursors")
    if args.every_ms is None:
        poll_tables(*capture_args)
        return
    for _ in watch_tables(
        *capture_args, interval=timedelta(milliseconds=args.every_ms)
    ):
        pass


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append the topics' messages to Bronze."""
    topics = _topics(spark, args)
    land_topics(
        topics.read_stream(),
        _lake(args).topic_roots(),
        f"{args.state}/landing",
        max_records_per_file=args.records_per_file,
        redeliveries=not args.unique_offsets,
        columnar=topics.columnar,
        interval=_get_trigger_interval(args),
    ).awaitTermination()


def _inbox(spark: SparkSession, args: Namespace) -> None:
    """Append the files that arrive in a folder to source tables kept in folders."""
    loader = InboxLoader(spark, args.target, f"{args.state}/inbox-log")
    loader.start(
        args.folder, f"{args.state}/inbox", interval=_get_trigger_interval(args)
    ).awaitTermination()
    _show(loader.loaded_deliveries(), args)


def _live_silver(spark: SparkSession, args: Namespace) -> None:
    """Keep a Silver table straight from the topics."""
    silver = open_topic_silver(spark, args.target)
    messages_df = _topics(spark, args).read_stream()
    checkpoint_dir = f"{args.state}/live-silver"
    maintain_silver(
        messages_df,
        silver,
        args.quarantine,
        checkpoint_dir,
        _get_trigger_interval(args),
    ).awaitTermination()
    _show(silver.read(), args)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of the topics' hourly quality, or of their load bursts."""
    monitor = _MONITORS[args.kind](spark, args.target)
    messages_df = _topics(spark, args).read_stream()
    monitor.start(
        messages_df, f"{args.state}/{args.kind}", _get_trigger_interval(args)
    ).awaitTermination()
    _show(monitor.read(), args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver, Gold and the stored report from Bronze."""
    result = refresh_lake(spark, _lake(args))
    _show(result.report, args)
    _show(result.summary, args)


def _update(spark: SparkSession, args: Namespace) -> None:
    """Bring Silver, Gold and the stored report up to date from new Bronze files alone."""
    _show(_build_incremental_lake(spark, args).update(), args)


def _sync_deletes(spark: SparkSession, args: Namespace) -> None:
    """Take the quotes that the source tables no longer hold out of the published layers."""
    incremental_lake = _build_incremental_lake(spark, args)
    incremental_lake.update()
    _show(
        incremental_lake.sync_deletes(
            read_source_records(spark, _store(spark, args), incremental_lake.lake)
        ),
        args,
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Carry the topics' messages through Bronze into Silver, Gold and the stored report."""
    incremental_lake = _build_incremental_lake(spark, args)
    run_lake(
        _topics(spark, args),
        incremental_lake,
        args.state,
        batch_messages=args.batch_messages,
        redeliveries=not args.unique_offsets,
        interval=_get_trigger_interval(args),
    ).awaitTermination()
    _show(incremental_lake.update(), args)


def _resend(spark: SparkSession, args: Namespace) -> None:
    """Send again the source quotes that Silver lacks or holds with other values."""
    stages = (_store(spark, args), _topics(spark, args), _lake(args))
    _show(resend_missed_quotes(spark, *stages, args.state, args.repair_time), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Replace Bronze's small files by large ones, between landings."""
    for root in sorted(set(_lake(args).roots.values())):
        compact_bronze(
            spark, root, purge=args.purge, max_records_per_file=args.records_per_file
        )


def _readback(spark: SparkSession, args: Namespace) -> None:
    """Count the stored Silver and Gold."""
    _show(readback(spark, _lake(args)), args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Rank the bonds in Gold, or query its view."""
    report_df = build_ranking_report(read_combined_gold(spark, _lake(args)))
    _save_or_show(spark.sql(args.sql) if args.sql else report_df, args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write Silver in the publisher's CSV format."""
    lake = _lake(args)
    for family in lake.families:
        export_quotes(
            read_silver(spark, lake.silver(family)), f"{args.output}/{family}"
        )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Take quote files through every stage, up to the ranking."""
    pipeline = Pipeline(
        spark, _store(spark, args), _topics(spark, args), _lake(args), args.state
    )
    _show(pipeline.run(args.files, allow_empty=args.allow_empty), args)


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Extract every stage into a snapshot."""
    stages = (args.files, _store(spark, args), _topics(spark, args), _lake(args))
    write_snapshot(spark, *stages, args.state, args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, analysis or job against a snapshot."""
    _save_or_show(discover_snapshot_queries()[args.name](spark, args.snapshot), args)


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str]]
] = {
    "ingest": (
        _ingest,
        ["files", *_STORE_OPTIONS, "table", "quarantine", *_LOAD_OPTIONS],
    ),
    "check": (_check, [*_STORE_OPTIONS, "table", "sql", "rows"]),
    "backfill": (
        _backfill,
        ["files", *_LAKE_OPTIONS, "quarantine", "records-per-file", "strict"],
    ),
    "capture": (
        _capture,
        [*_STORE_OPTIONS, "table", *_TOPIC_OPTIONS, "state", "every-ms"],
    ),
    "land": (_land, [*_LANDING_OPTIONS, "records-per-file"]),
    "compact": (_compact, [*_LAKE_OPTIONS, "purge", "records-per-file"]),
    "inbox": (_inbox, ["folder", *_STREAM_OPTIONS]),
    "live-silver": (_live_silver, [*_TOPIC_OPTIONS, "quarantine", *_STREAM_OPTIONS]),
    "monitor": (_monitor, ["kind", *_TOPIC_OPTIONS, *_STREAM_OPTIONS]),
    "refresh": (_refresh, [*_LAKE_OPTIONS, "rows"]),
    "update": (_update, [*_LAKE_OPTIONS, "state", "rows"]),
    "sync-deletes": (_sync_deletes, [*_STORE_OPTIONS, *_LAKE_OPTIONS, "state", "rows"]),
    "live": (_live, [*_LANDING_OPTIONS, "batch-messages", "rows"]),
    "resend": (
        _resend,
        [
            *_STORE_OPTIONS,
            *_TOPIC_OPTIONS,
            *_LAKE_OPTIONS,
            "state",
            "repair-time",
            "rows",
        ],
    ),
    "readback": (_readback, [*_LAKE_OPTIONS, "rows"]),
    "report": (_report, [*_LAKE_OPTIONS, "sql", "save", "rows"]),
    "export": (_export, [*_LAKE_OPTIONS, "output"]),
    "run": (
        _run,
        [
            "files",
            *_STORE_OPTIONS,
            *_TOPIC_OPTIONS,
            *_LAKE_OPTIONS,
            "state",
            "allow-empty",
            "rows",
        ],
    ),
    "snapshot": (
        _snapshot,
        ["files", *_STORE_OPTIONS, *_TOPIC_OPTIONS, *_LAKE_OPTIONS, "state", "output"],
    ),
    "query": (_query, ["name", "snapshot", "save", "rows"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a Spark session configured by `spark-submit` or Spark's defaults."""
    parser = ArgumentParser(
        prog="bondlake", epilog=f"In SQL, Gold is the view {GOLD_VIEW}."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bondlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("bondlake").config(map=SESSION_DEFAULTS)
    args.handler(builder.getOrCreate(), args)


def _store(spark: SparkSession, args: Namespace) -> SourceStore:
    return open_store(spark, args.store, args.store_options)


def _topics(spark: SparkSession, args: Namespace) -> Topics:
    return open_topics(spark, args.topics, args.topic_options)


def _lake(args: Namespace) -> Lake:
    return Lake(
        dict.fromkeys(FAMILIES, args.lake) | dict(args.family_root), dict(args.table)
    )


def _build_incremental_lake(spark: SparkSession, args: Namespace) -> IncrementalLake:
    return IncrementalLake(spark, _lake(args), args.state)


def _get_trigger_interval(args: Namespace) -> str | None:
    return None if args.every_ms is None else f"{args.every_ms} milliseconds"


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        _show(df, args)

"""Test the write volume and shuffle cost of a resend over a snapshot."""

import gzip

from bondlake.capture.resend import missed_quotes
from bondlake.schema import FIELDS
from bondlake.sources.lake import Lake, read_records
from bondlake.sources.snapshot import land_records
from tests.support import NOON, bronze, data_files, record, collect_tuples


def missed(spark):
    silver_df = bronze(spark, record(tipo="same"), record(tipo=None, pucompramanha=7.0))
    source_df = bronze(
        spark, *[record(tipo=None)] * 20, record(tipo="same"), record(tipo="new")
    )
    return missed_quotes(source_df, silver_df, NOON)


def test_restored_bronze_is_compressed_and_round_trips(spark, tmp_path):
    bronze_df = bronze(spark, *(record(dt_update=n) for n in range(500)))
    lake = Lake.under(str(tmp_path))
    land_records(bronze_df, lake, "restored")
    file_contents = [path.read_bytes() for path in data_files(tmp_path)]
    assert (
        sum(map(len, file_contents))
        < sum(len(gzip.decompress(data)) for data in file_contents) / 4
    )
    columns = ["seq", "family", *FIELDS]
    assert collect_tuples(read_records(spark, lake), *columns) == collect_tuples(
        bronze_df, *columns
    )


def test_source_to_silver_reconciliation_uses_one_shuffle(spark, capsys):
    missed(spark).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_reconciliation_handles_hot_keys(spark, at_scale):
    assert collect_tuples(missed(spark), "tipo", "reason") == [
        (None, "different"),
        ("new", "missing"),
    ]

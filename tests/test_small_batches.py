"""Test the cost of merging a small batch into a large Silver table."""

import pytest

from bondlake.plans.incremental import SilverStore
from bondlake.settings import BROADCAST_BYTES
from tests.support import bronze, record, collect_tuples


@pytest.mark.parametrize(("broadcast_bytes", "compared"), [(2**20, 7), (1, 55)])
def test_small_batch_merge_compares_only_stored_rows_with_matching_keys(
    spark, tmp_path, monkeypatch, configure, broadcast_bytes, compared
):
    def count_and_compare(store, df):
        row_counts.append(df.count())
        return original_method(store, df)

    store = SilverStore(spark, str(tmp_path))
    names = [None, *map(str, range(50))]
    store.merge(bronze(spark, *(record(tipo=name) for name in names)), "feed", 0)
    row_counts = []
    original_method = SilverStore._winners
    monkeypatch.setattr(SilverStore, "_winners", count_and_compare)
    configure(BROADCAST_BYTES.key, broadcast_bytes)

    upserts = {None: 2000, "1": 2000, "new": 5}
    batch = [
        record(tipo=name, dt_update=timestamp)
        for name, timestamp in {**upserts, "2": 999}.items()
    ]
    store.merge(bronze(spark, *batch), "feed", 1)
    timestamps = collect_tuples(store.table.read(), "tipo", "dt_update")
    assert (
        len(timestamps) == 52
        and dict(timestamps) == dict.fromkeys(names, 1000) | upserts
    )
    assert row_counts == [compared]

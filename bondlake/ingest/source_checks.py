"""Post-load sanity checks for the source tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.operators.frames import union_all
from bondlake.schema import QUOTE_KEY
from bondlake.sources.source_tables import SourceStore

log = logging.getLogger(__name__)


def check_loads(store: SourceStore, sources: Mapping[str, str]) -> DataFrame:
    """Report row and key counts and timestamp ranges. `sources` maps labels to table names or SQL."""
    return union_all(
        _summary(store.read(source)).select(F.lit(label).alias("source_table"), "*")
        for label, source in sources.items()
    )


def preview(
    store: SourceStore, sources: Mapping[str, str], row_count: int = 5
) -> DataFrame:
    """Log each source's schema, and return up to `row_count` arbitrary rows from each."""
    samples = []
    for label, source in sources.items():
        df = store.read(source)
        log.info("Schema of %s:\n%s", label, df.schema.treeString())
        samples.append(
            df.limit(row_count).select(F.lit(label).alias("source_table"), "*")
        )
    return union_all(samples)


def _summary(df: DataFrame) -> DataFrame:
    key_stats = df.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("dt_update")).alias("null_stamps"),
        F.min("dt_update").alias("first_update"),
        F.max("dt_update").alias("last_update"),
    )
    return key_stats.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.zeroifnull(F.sum("null_stamps")).alias("null_stamps"),
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
        F.max("data_base").alias("last_quote"),
    )

"""Document tables with unique row keys for joining operator results back to the input."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from bondlake.llm.workspace import store


class KeyedRows:
    """Rows with a unique integer key, so narrow projections can be processed and joined back.

    Unique integer ids are used directly. Otherwise surrogate keys are assigned in id order, nulls
    last, so duplicate rows and rows with null ids each get their own key.
    """

    def __init__(self, rows: DataFrame, id_column: str, *tie_breakers: str):
        self._key = _unique_column_name(rows, "row_key")
        if _has_unique_integer_ids(rows.select(F.col(id_column).alias("id"))):
            self._rows = rows.withColumn(self._key, F.col(id_column).cast("long"))
        else:
            # Assign provisional keys first so the sort can split many equal rows across partitions.
            sort_keys = [
                F.asc_nulls_last(id_column),
                *map(F.xxhash64, tie_breakers),
                self._key,
            ]
            self._rows = self._numbered(self._numbered(rows).orderBy(*sort_keys))

    def select(self, *columns: Column | str) -> DataFrame:
        """Select `key` and the given columns."""
        return self._rows.select(F.col(self._key).alias("key"), *columns)

    def attach(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]] | None = None,
    ) -> DataFrame:
        """Left-join `results` onto the rows. New columns replace existing ones with the same name.

        `results` must have at most one row per `key`. `build_columns` receives its non-key columns
        as a struct, which is null for unmatched keys. By default they are added unchanged.
        """
        value_columns = [name for name in results.columns if name != "key"]
        struct_name = _unique_column_name(self._rows, "row_result")
        keyed_results = results.select(
            F.col("key").alias(self._key), F.struct(*value_columns).alias(struct_name)
        )
        result_struct = F.col(struct_name)
        columns = (
            build_columns(result_struct)
            if build_columns
            else {name: result_struct[name] for name in value_columns}
        )
        # Results scale with the input, so avoid a broadcast join regardless of their estimated size.
        joined = self._rows.join(keyed_results.hint("merge"), self._key, "left")
        return joined.withColumns(dict(columns)).drop(self._key, struct_name)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        return store(
            rows.withColumn(self._key, F.monotonically_increasing_id()), "numbered-rows"
        )


class Corpus(KeyedRows):
    """Documents with `doc_id` and `text` columns. `texts` holds `key` and `text` as UTF-8 bytes."""

    def __init__(self, docs: DataFrame):
        super().__init__(docs, "doc_id", "text")
        self.texts = self.select(utf8(F.col("text")).alias("text"))


def utf8(text: Column) -> Column:
    """Cast text to UTF-8 bytes so Python tasks receive it without decoding."""
    return text.cast("string").cast("binary")


def _unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any in `rows`, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def _has_unique_integer_ids(ids: DataFrame) -> bool:
    if not isinstance(ids.schema["id"].dataType, IntegralType):
        return False
    return ids.groupBy("id").count().filter("id IS NULL OR count > 1").count() == 0

"""Parse the lines of published quote files.

Spark's CSV reader assumes one charset and column order per scan and does not expose line numbers.
In these files the charset varies by line and the column order by file, so they are read as
splittable binary lines, `(file_id, line_no, raw_line)`, and parsed with column expressions.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions import csv_text
from bondlake.functions.binding import evaluate_once
from bondlake.operators.frames import cached
from bondlake.operators.skew import join_lookup
from bondlake.schema import CSV_NAMES, DATE_COLUMNS, NUMERIC_COLUMNS

REJECT_COLUMNS = ("file_id", "line_no", "reason", "bad_field", "bad_value", "raw_line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line, adding the eight typed fields and rejection details to its columns.

    `reason` is null for a valid line. Otherwise it is `surplus_fields`, `bad_date` or
    `bad_number`. For the last two, `bad_field` and `bad_value` identify the first invalid field.
    """
    content = F.col("_content")
    data_lines = (
        join_lookup(
            lines.filter("line_no > 1"),
            _parse_header_layouts(lines),
            ["file_id"],
            "left",
        )
        .withColumn("_content", evaluate_once(csv_text.decode_line(F.col("raw_line"))))
        .filter(content != "")
        .withColumn("_fields", evaluate_once(csv_text.split_fields(content)))
    )
    selected_fields = F.transform(
        "_positions", lambda position: csv_text.unquote(F.get("_fields", position))
    )
    raw_values = {
        name: F.ifnull(F.get("_texts", i), F.lit(""))
        for i, name in enumerate(CSV_NAMES)
    }
    typed_values = F.struct(
        *(
            csv_text.parse_number(raw_values[name]).alias(name)
            for name in NUMERIC_COLUMNS
        ),
        *(csv_text.parse_date(raw_values[name]).alias(name) for name in DATE_COLUMNS),
        F.nullif(raw_values["tipo"], F.lit("")).alias("tipo"),
    )
    return (
        data_lines.withColumn("_texts", evaluate_once(selected_fields))
        .withColumn("_values", evaluate_once(typed_values))
        .select("*", "_values.*")
        .withColumn("_fault", _first_parse_error(raw_values))
        .select(*lines.columns, "_values.*", "_fault.*")
    )


def get_valid_quotes(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed quotes."""
    return parsed.filter("reason IS NULL").drop(
        "raw_line", "reason", "bad_field", "bad_value"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and raw bytes."""
    return parsed.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[DataFrame]:
    """Parse and cache lines for jobs with multiple outputs. Only rejected lines keep raw bytes."""
    parsed = parse_lines(lines).withColumn(
        "raw_line", F.expr("IF(reason IS NULL, NULL, raw_line)")
    )
    with cached(parsed):
        yield parsed


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's column count and the indexes of the eight known columns (-1 if absent)."""
    header = csv_text.split_fields(csv_text.decode_line(F.col("raw_line")))
    header_lines = lines.filter("line_no = 1").withColumn(
        "names", F.transform(header, csv_text.unquote)
    )
    positions = [
        (F.array_position("names", name) - 1).cast("int") for name in CSV_NAMES.values()
    ]
    return header_lines.select(
        "file_id",
        F.size("names").alias("_width"),
        F.array(*positions).alias("_positions"),
    )


def _first_parse_error(raw_values: dict[str, Column]) -> Column:
    def build_error(reason: str, field: str | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(field).cast("string").alias("bad_field"),
            raw_values.get(field, F.lit(None)).cast("string").alias("bad_value"),
        )

    first_error = F.when(
        F.size("_fields") > F.zeroifnull("_width"), build_error("surplus_fields")
    )
    for name in DATE_COLUMNS:
        first_error = first_error.when(F.isnull(name), build_error("bad_date", name))
    for name in NUMERIC_COLUMNS:
        is_invalid = F.isnull(name) & ~csv_text.is_null_marker(raw_values[name])
        first_error = first_error.when(is_invalid, build_error("bad_number", name))
    return first_error

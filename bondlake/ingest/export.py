"""Export quotes in the publisher's CSV format."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bondlake.functions import csv_text
from bondlake.schema import CSV_NAMES, DATE_COLUMNS, NUMERIC_COLUMNS

log = logging.getLogger(__name__)

_HEADER = csv_text.SEPARATOR.join(CSV_NAMES.values())
_WRITE_OPTIONS = {
    "header": True,
    "sep": csv_text.SEPARATOR,
    "lineSep": "\n",
    "encoding": csv_text.LATIN_1,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes names that start with the comment character, so use one outside Latin-1.
    "comment": "\uffff",
}


def export_quotes(quotes: DataFrame, output_dir: str) -> int:
    """Write Silver or source rows to a new directory as Latin-1 CSV, and return the row count."""
    fields = {
        "tipo": csv_text.to_latin_1(csv_text.to_single_line(F.col("tipo"))),
        **{
            name: csv_text.format_date(F.col(name).cast("date"))
            for name in DATE_COLUMNS
        },
        **{name: csv_text.format_number(F.col(name)) for name in NUMERIC_COLUMNS},
    }
    metrics = Observation()
    lines = quotes.select(
        *(fields[name].alias(header) for name, header in CSV_NAMES.items())
    )
    lines.observe(metrics, F.count("*").alias("rows")).write.options(
        **_WRITE_OPTIONS
    ).csv(output_dir)
    log.info("Exported %d rows to %s", metrics.get["rows"], output_dir)
    return metrics.get["rows"]


def read_exported_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the lines of an export as `line_text`, excluding headers."""
    raw_lines = spark.read.text(export_dir, lineSep="\n")
    lines = raw_lines.select(
        F.decode(raw_lines.value.cast("binary"), csv_text.LATIN_1).alias("line_text")
    )
    return lines.filter(F.col("line_text") != _HEADER)

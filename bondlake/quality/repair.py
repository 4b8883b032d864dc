"""Recover quotes corrupted by a misconfigured producer or an incorrect charset."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondlake.functions import csv_text
from bondlake.functions.binding import evaluate_once
from bondlake.functions.json_text import (
    decode_record,
    is_canonical_record,
    infer_member_types,
)
from bondlake.functions.times import midnight_millis
from bondlake.schema import (
    FIELDS,
    JSON_NAMES,
    LONG,
    MESSAGE_ID,
    NUMERIC_COLUMNS,
    STRING,
    TIME_COLUMNS,
    struct_of,
)

_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
# Spark returns an unquoted NaN or Infinity with quotes, and a quoted one without them.
_NON_FINITE_PATTERN = r'\A"(?:NaN|-?Infinity)"\z'
_EPOCH_MILLIS_PATTERN = r"\A\d{12,13}\z"


def repair_messages(messages: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return repaired records for messages where lenient parsing recovers additional data.

    Lenient parsing accepts a record inside a `payload` envelope, a field under one of its
    `aliases` (which map alternative names to fields), and numbers or dates in these string formats:

    - numbers: digits with a decimal point or comma; `nan` and the empty string mean null;
    - times: `yyyy-MM-dd`, `d/M/yyyy`, or epoch milliseconds of 12 or 13 digits.

    Values are never guessed: a truncated payload or any other format produces no row.
    """
    payload = F.col("payload")
    is_enveloped = F.exists(
        "members",
        lambda member: (member["name"] == "payload") & (member["type"] == "struct"),
    )

    def parse_record(schema: StructType) -> Column:
        inner = F.from_json(payload, struct_of(payload=schema))["payload"]
        return evaluate_once(
            F.when(is_enveloped, inner).otherwise(F.from_json(payload, schema))
        )

    string_schema = struct_of(**dict.fromkeys([*JSON_NAMES.values(), *aliases], STRING))
    long_schema = struct_of(**dict.fromkeys(string_schema.names, LONG))

    values, all_fields_valid = [], F.lit(True)
    for field in FIELDS:
        accepted_names = [
            JSON_NAMES[field],
            *(name for name in aliases if aliases[name] == field),
        ]
        text = F.coalesce(*(F.col("texts")[name] for name in accepted_names))
        value = _parse_value_leniently(field, text)
        is_null = text.isNull()
        if field in TIME_COLUMNS:
            value = F.coalesce(
                *(F.col("integers")[name] for name in accepted_names), value
            )
        if field in NUMERIC_COLUMNS:
            is_null |= csv_text.is_null_marker(text)
        values.append(value.alias(field))
        all_fields_valid &= is_null | value.isNotNull()

    return (
        messages.filter(~is_canonical_record(payload))
        .distinct()
        .withColumn("members", evaluate_once(infer_member_types(payload)))
        .filter("members IS NOT NULL")
        .withColumn("texts", parse_record(string_schema))
        .withColumn("integers", parse_record(long_schema))
        .withColumn(
            "lenient", evaluate_once(F.when(all_fields_valid, F.struct(*values)))
        )
        .withColumn("strict", evaluate_once(decode_record(payload)))
        .filter("lenient IS NOT NULL AND NOT lenient <=> strict")
        .selectExpr(*MESSAGE_ID, "strict IS NULL AS was_unreadable", "lenient.*")
    )


def find_mojibake_names(records: DataFrame) -> DataFrame:
    """Find UTF-8 bond names that were decoded as Latin-1 and return their repaired spellings.

    Re-encoding such a name as Latin-1 yields valid UTF-8, which is almost never true of a correctly
    accented name. `intact_records` counts the family's records that have the correct name.
    """
    name = F.col("tipo")
    original_bytes = F.encode(name, csv_text.LATIN_1).cast("string")
    repaired_name = F.when(
        csv_text.to_latin_1(name) == name, F.try_validate_utf8(original_bytes)
    )
    is_garbled = name != F.col("repaired_tipo")
    return (
        records.groupBy("family", "tipo")
        .count()
        .withColumn("repaired_tipo", F.coalesce(repaired_name, name))
        .groupBy("family", "repaired_tipo")
        .agg(
            F.max(F.when(is_garbled, name)).alias("tipo"),
            F.sum(F.when(is_garbled, F.col("count"))).alias("record_count"),
            F.sum(F.when(is_garbled, 0).otherwise(F.col("count"))).alias(
                "intact_records"
            ),
        )
        .filter("record_count IS NOT NULL")
        .select("family", "tipo", "repaired_tipo", "record_count", "intact_records")
    )


def _parse_value_leniently(field: str, text: Column) -> Column:
    if field in NUMERIC_COLUMNS:
        is_literal = text.rlike(_DECIMAL_PATTERN) | text.rlike(_NON_FINITE_PATTERN)
        literal = F.when(is_literal, F.btrim(text, F.lit('"')).try_cast("double"))
        return F.coalesce(literal, csv_text.parse_number(text))
    if field in TIME_COLUMNS:
        iso_date = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
        date = F.coalesce(iso_date, csv_text.parse_date(text))
        return F.when(text.rlike(_EPOCH_MILLIS_PATTERN), text.cast("long")).otherwise(
            midnight_millis(date)
        )
    # Numbers, booleans and nested JSON values are not valid bond names.
    return F.when(F.try_parse_json(text).isNull(), text)

"""Parse and audit raw JSON payloads from the topics, deduplicating redelivered messages."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.functions.binding import evaluate_once
from bondlake.functions.json_text import (
    is_canonical_record,
    infer_member_types,
    to_schema_template,
)
from bondlake.operators.verification import expect_count, row_counts
from bondlake.schema import FIELDS, MESSAGE_ID, RECORD_SCHEMA, with_json_field_names
from bondlake.scratch import materialize
from bondlake.sources.storage import quarantine
from bondlake.sources.topics import parse_payloads

log = logging.getLogger(__name__)


def parse_and_quarantine(messages: DataFrame, quarantine_folder: str) -> DataFrame:
    """Parse messages that match the declared schema and quarantine the rest unchanged."""
    # Parse before deduplicating, so that only unreadable payloads are shuffled as text.
    parsed = parse_payloads(messages).selectExpr(
        *MESSAGE_ID, *FIELDS, "readable", "IF(readable, NULL, payload) AS payload"
    )
    deduplicated = materialize(parsed.distinct(), "messages")
    unreadable = deduplicated.filter("NOT readable").select(*MESSAGE_ID, "payload")
    quarantined = quarantine(unreadable, quarantine_folder)
    readable = deduplicated.filter("readable").drop("readable", "payload")

    total, readable_count, quarantined_count = row_counts(
        messages.select(*MESSAGE_ID).distinct(), readable, quarantined
    )
    expect_count(
        "readable and quarantined messages", readable_count + quarantined_count, total
    )
    log.info("Read %d messages and quarantined %d", readable_count, quarantined_count)
    return readable


def infer_schema(messages: DataFrame) -> DataFrame:
    """Infer each topic's top-level JSON fields and the common type of each field's values."""
    template_counts = (
        messages.select(
            *MESSAGE_ID, to_schema_template(F.col("payload")).alias("shape")
        )
        .distinct()
        .groupBy("topic", "shape")
        .count()
    )
    members = template_counts.select(
        "topic", "count", F.inline(infer_member_types(F.col("shape")))
    )
    inferred_type = (
        F.when(F.min("type") == F.max("type"), F.min("type"))
        .when(F.bool_and(F.col("type").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return members.groupBy("topic", F.col("name").alias("field_name")).agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("present_count"),
        F.sum(F.when(F.isnull("type"), F.col("count")).otherwise(0)).alias(
            "null_count"
        ),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report drift from the nine declared fields per topic, with first and last seen times.

    `issue` is `malformed` for a whole payload, or `missing`, `wrong_type` or `unknown` for a field.
    """
    non_canonical = messages.filter(~is_canonical_record(F.col("payload"))).distinct()
    with_members = non_canonical.withColumn(
        "members", evaluate_once(infer_member_types(F.col("payload")))
    )
    return (
        with_members.select(
            "topic", "produced_at", F.inline(_schema_violations(F.col("members")))
        )
        .filter("issue IS NOT NULL")
        .groupBy("topic", "issue", "field_name")
        .agg(
            F.count("*").alias("message_count"),
            F.min("produced_at").alias("first_seen"),
            F.max("produced_at").alias("last_seen"),
        )
    )


def _schema_violations(members: Column) -> Column:
    """Return an array of (issue, field_name), with a null issue for members matching the schema."""
    expected_schema = with_json_field_names(RECORD_SCHEMA)
    names = F.lit(expected_schema.names)
    types = F.map_from_arrays(
        names, F.lit([field.dataType.simpleString() for field in expected_schema])
    )

    def make_violation(issue: Column | str, name: Column | str) -> Column:
        return F.struct(F.lit(issue).alias("issue"), F.lit(name).alias("field_name"))

    def validate_member(member: Column) -> Column:
        expected = types[member["name"]]
        actual = member["type"]
        is_compatible = (actual == expected) | (
            (actual == "bigint") & (expected == "double")
        )
        issue = F.when(expected.isNull(), "unknown").when(~is_compatible, "wrong_type")
        return make_violation(issue, member["name"])

    missing_fields = F.array_except(names, members["name"])
    return F.when(members.isNull(), F.array(make_violation("malformed", ""))).otherwise(
        F.concat(
            F.transform(members, validate_member),
            F.transform(missing_fields, lambda name: make_violation("missing", name)),
        )
    )

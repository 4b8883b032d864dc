"""JSON serialization of quote messages, with stricter parsing than plain `from_json`.

`from_json` accepts `"NaN"` as a number, any value as a string, and trailing content after the
object. To detect these cases, a marker is inserted after the opening quote of every string, and
the payload is parsed as the first of two array elements. The marker identifies string values, and
the unmarked sentinel element is reached only if the payload was exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from bondlake.functions.binding import bind
from bondlake.functions.numbers import is_finite
from bondlake.schema import (
    DOUBLE,
    FIELDS,
    JSON_NAMES,
    LONG,
    NUMERIC_COLUMNS,
    RECORD_SCHEMA,
    STRING,
    with_json_field_names,
    struct_of,
)

_JSON_RECORD_SCHEMA = with_json_field_names(RECORD_SCHEMA)

_STRING_MARKER = "s"
_LAST_MEMBER = "end"
_STRING_LITERAL_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
# Spark also accepts +Infinity and -INF as numbers. Marking them like strings forces a parse failure.
_INVALID_INFINITY_PATTERN = r"\+I|INF"

_CANONICAL_VALUE_PATTERNS = {
    DOUBLE: r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,30}+)?(?:[eE][+-]?\d{1,2}+)?",
    LONG: r"-?(?:0|[1-9]\d{0,17}+)",
    STRING: r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"',
}
_CANONICAL_MEMBERS_PATTERN = ", ?".join(
    f'"{field.name}": ?(?:{_CANONICAL_VALUE_PATTERNS[field.dataType]}|null)'
    for field in _JSON_RECORD_SCHEMA
)
_SEQ_MEMBER_PATTERN = r' ?"seq": ?(-?(?:0|[1-9]\d{0,18}+))'


def encode_record(*extra_columns: str) -> Column:
    """Serialize the nine record fields as a flat JSON object, with explicit nulls and unquoted NaN."""
    record = F.struct(
        *(F.col(name).alias(JSON_NAMES[name]) for name in FIELDS), *extra_columns
    )
    text = F.to_json(record, {"ignoreNullFields": "false"})
    unquoted = F.regexp_replace(text, r'Manha":"(NaN|-?Infinity)"', 'Manha":$1')
    return F.when(is_finite(F.greatest(*map(F.abs, NUMERIC_COLUMNS))), text).otherwise(
        unquoted
    )


def decode_trusted_record(payload: Column) -> Column:
    """Parse a payload already known to match the record schema into a struct of the nine fields."""
    return F.from_json(payload, _JSON_RECORD_SCHEMA).cast(RECORD_SCHEMA)


def is_canonical_record(payload: Column) -> Column:
    """Check that the payload has exactly the nine fields, in order and with their declared types."""
    return F.coalesce(
        payload.rlike(rf"\A\{{{_CANONICAL_MEMBERS_PATTERN}\}}\z"), F.lit(False)
    )


def extract_record_seq(payload: Column) -> Column:
    """Extract the tie-breaker appended by `encode_record("seq")`, or null if it is missing."""
    last_member = F.substring_index(payload, ",", -1)
    digits = F.regexp_extract_all(
        last_member, F.lit(rf"\A{_SEQ_MEMBER_PATTERN}\}}\s*\z"), 1
    )
    return F.when(payload.contains(","), F.get(digits, 0).try_cast(LONG))


def decode_record(payload: Column) -> Column:
    """Parse a payload into a record struct, or null if it is not an object matching the schema.

    Missing fields become null, unknown fields are ignored, and duplicate fields use the last value.
    """
    marked_names = [_STRING_MARKER + name for name in _JSON_RECORD_SCHEMA.names]
    token_schema = struct_of(**dict.fromkeys([*marked_names, _LAST_MEMBER], STRING))
    validated_record = bind(
        _parse_with_string_markers(payload, token_schema), _build_typed_record
    )
    can_skip_validation = payload.rlike(
        rf"\A\{{{_CANONICAL_MEMBERS_PATTERN}(?:,{_SEQ_MEMBER_PATTERN})?\}}\r?\z"
    )
    return F.when(can_skip_validation, decode_trusted_record(payload)).otherwise(
        validated_record
    )


def to_schema_template(payload: Column) -> Column:
    """Normalize canonical records to a few shared templates, preserving member names and types."""
    value_pattern = r'\d++|(?<opening>Tipo": ?")(?:[^"\\]++|\\.)*+'
    template = F.regexp_replace(payload, value_pattern, "${opening}1")
    return F.when(is_canonical_record(payload), template).otherwise(payload)


def infer_member_types(payload: Column) -> Column:
    """Return the top-level members as an array of (name, type), or null for a non-object payload.

    The type is `bigint`, `double`, `string`, `boolean`, `array`, `struct`, or null for JSON null.
    For duplicate names, the last occurrence is used.
    """

    def describe_members(members: Column) -> Column:
        names = F.map_keys(members)
        deduplicated_members = F.filter(
            F.map_entries(members),
            lambda member, i: ~F.array_contains(
                F.slice(names, i + 2, F.size(names)), member.key
            ),
        )
        return F.transform(
            deduplicated_members,
            lambda member: F.struct(
                _strip_string_marker(member.key).alias("name"),
                _infer_token_type(member.value).alias("type"),
            ),
        )

    return bind(
        _parse_with_string_markers(payload, MapType(STRING, STRING)), describe_members
    )


def _parse_with_string_markers(payload: Column, schema: DataType) -> Column:
    """Parse a JSON object's members as text with string markers; return null for other payloads."""
    marked = F.regexp_replace(
        payload,
        f"{_STRING_LITERAL_PATTERN}|{_INVALID_INFINITY_PATTERN}",
        f'"{_STRING_MARKER}$1',
    )
    json_array = F.concat(F.lit("["), marked, F.lit(f',{{"{_LAST_MEMBER}":0}}]'))
    return bind(
        F.from_json(json_array, ArrayType(schema), {"allowSingleQuotes": "false"}),
        lambda pair: F.when(F.get(pair, 1)[_LAST_MEMBER].isNotNull(), F.get(pair, 0)),
    )


def _build_typed_record(tokens: Column) -> Column:
    is_valid = tokens.isNotNull()
    values = []
    for field in RECORD_SCHEMA:
        token = tokens[_STRING_MARKER + JSON_NAMES[field.name]]
        if field.dataType == STRING:
            value = F.when(
                token.startswith(_STRING_MARKER), _strip_string_marker(token)
            )
        else:
            # Spark adds quotes around an unquoted NaN or Infinity.
            value = F.btrim(token, F.lit('"')).try_cast(field.dataType)
        is_valid &= token.isNull() | value.isNotNull()
        values.append(value.alias(field.name))
    return F.when(is_valid, F.struct(*values))


def _infer_token_type(token: Column) -> Column:
    return (
        F.when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.contains("."), "double")
        .when(token.try_cast(LONG).isNotNull(), "bigint")
        .when(token.isNotNull(), "double")
    )


def _strip_string_marker(token: Column) -> Column:
    return F.substr(token, F.lit(len(_STRING_MARKER) + 1))

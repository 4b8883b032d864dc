"""Parse and format the publisher's CSV: two charsets, semicolons, decimal commas, day-first dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bondlake.functions.numbers import is_finite

LATIN_1 = "ISO-8859-1"
SEPARATOR = ";"

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf";((?:{_QUOTED_PATTERN})?[^;]*+)"
_DATE_PATTERN = r"\A *(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) *\z"
_NUMBER_PATTERN = r"\A *[+-]?\d++(?:[,.]\d++)? *\z"


def charset_of(raw_line: Column) -> Column:
    """Detect `ascii`, `utf-8` or `latin-1`. UTF-8 is tested first, since any bytes are valid Latin-1."""
    text = raw_line.cast("string")
    return (
        F.when(~F.is_valid_utf8(text), "latin-1")
        .when(F.length(text) == F.length(raw_line), "ascii")
        .otherwise("utf-8")
    )


def decode_line(raw_line: Column) -> Column:
    """Decode a binary line, stripping any leading byte-order mark and trailing carriage return."""
    text = F.coalesce(
        F.try_validate_utf8(raw_line.cast("string")), F.decode(raw_line, LATIN_1)
    )
    return F.regexp_replace(text, r"\A\uFEFF|\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, SEPARATOR)
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is kept unchanged."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def parse_date(text: Column) -> Column:
    """Parse a day/month/year date, returning null for other formats or invalid dates."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.regexp_replace(text, _DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_number(text: Column) -> Column:
    """Parse a number with a decimal comma or point and no thousands separators, or return null."""
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def is_null_marker(text: Column) -> Column:
    """Return whether `text` is one of the publisher's markers for a missing number."""
    return F.trim(text).isin("", "nan")


def format_date(date_col: Column) -> Column:
    """Format a date as dd/MM/yyyy."""
    return F.regexp_replace(date_col.cast("string"), r"(.+)-(\d\d)-(\d\d)", "$3/$2/$1")


def format_number(value: Column) -> Column:
    """Format a number with a decimal comma and two decimal places, or return null if not finite."""
    text = F.coalesce(
        value.try_cast("decimal(38,2)").cast("string"), F.format_string("%.2f", value)
    )
    return F.when(is_finite(value), F.replace(text, F.lit("."), F.lit(",")))


def to_single_line(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def to_latin_1(text: Column) -> Column:
    """Replace each code point outside Latin-1 with a question mark."""
    return F.regexp_replace(text, r"[^\x00-\xFF]", "?")

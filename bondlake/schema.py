"""Quote column names and schemas for each stage of the pipeline."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FAMILIES = ("ipca", "pre")

NUMERIC_COLUMNS = (
    "compramanha",
    "vendamanha",
    "pucompramanha",
    "puvendamanha",
    "pubasemanha",
)
PRICE_COLUMNS = ("pucompramanha", "puvendamanha")
DATE_COLUMNS = ("data_vencimento", "data_base")
TIME_COLUMNS = (*DATE_COLUMNS, "dt_update")
FIELDS = (*NUMERIC_COLUMNS, *DATE_COLUMNS, "tipo", "dt_update")

# Dates come first because Spark sorts on a prefix of the first column, and bond names all share
# a common prefix.
QUOTE_KEY = ("data_base", "data_vencimento", "tipo")
FAMILY_KEY = (*QUOTE_KEY, "family")
VERSION_COLUMNS = ("dt_update", "seq")
MESSAGE_ID = ("topic", "topic_partition", "msg_offset")

# Field names used in JSON messages and database tables.
JSON_NAMES = {
    "compramanha": "CompraManha",
    "vendamanha": "VendaManha",
    "pucompramanha": "PUCompraManha",
    "puvendamanha": "PUVendaManha",
    "pubasemanha": "PUBaseManha",
    "data_vencimento": "Data_Vencimento",
    "data_base": "Data_Base",
    "tipo": "Tipo",
    "dt_update": "dt_update",
}

# Header names of the published quote file, in column order.
CSV_NAMES = {
    "tipo": "Tipo Titulo",
    "data_vencimento": "Data Vencimento",
    "data_base": "Data Base",
    "compramanha": "Taxa Compra Manha",
    "vendamanha": "Taxa Venda Manha",
    "pucompramanha": "PU Compra Manha",
    "puvendamanha": "PU Venda Manha",
    "pubasemanha": "PU Base Manha",
}

TABLE_PREFIX = "source_"
TOPIC_PREFIX = "postgres-"

DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(
    schema: StructType, names: Iterable[str] | None = None
) -> dict[str, DataType]:
    """Map all or selected columns of `schema` to their types, for use with `struct_of`."""
    return {name: schema[name].dataType for name in names or schema.names}


def _quote_schema(time_type: DataType) -> StructType:
    return struct_of(
        **dict.fromkeys(NUMERIC_COLUMNS, DOUBLE),
        **dict.fromkeys(DATE_COLUMNS, time_type),
        tipo=STRING,
        dt_update=time_type,
    )


# Source tables hold UTC timestamps; messages and Bronze records hold epoch milliseconds.
SOURCE_SCHEMA = _quote_schema(TIMESTAMP)
RECORD_SCHEMA = _quote_schema(LONG)

BRONZE_SCHEMA = struct_of(
    seq=LONG,
    family=STRING,
    topic_partition=LONG,
    msg_offset=LONG,
    landed_at=TIMESTAMP,
    **types_of(RECORD_SCHEMA),
)

MESSAGE_SCHEMA = struct_of(
    topic=STRING,
    topic_partition=LONG,
    msg_offset=LONG,
    produced_at=TIMESTAMP,
    payload=STRING,
)

SILVER_SCHEMA = struct_of(
    compramanha=DOUBLE,
    data_base=DATE,
    data_vencimento=DATE,
    pubasemanha=DOUBLE,
    pucompramanha=DOUBLE,
    puvendamanha=DOUBLE,
    tipo=STRING,
    vendamanha=DOUBLE,
    dt_update=STRING,
)

GOLD_SCHEMA = struct_of(
    tipo=STRING,
    media_pucompramanha=DOUBLE,
    media_puvendamanha=DOUBLE,
    media_taxacompra=DOUBLE,
    min_pucompra=DOUBLE,
    max_pucompra=DOUBLE,
    total_registros=LONG,
)

REPORT_SCHEMA = struct_of(
    report_rank=LONG,
    family=STRING,
    **types_of(
        GOLD_SCHEMA,
        ["tipo", "total_registros", "media_pucompramanha", "media_taxacompra"],
    ),
)


def with_json_field_names(schema: StructType) -> StructType:
    """Return `schema` with quote fields renamed to their JSON and database names."""
    return struct_of(
        **{JSON_NAMES.get(field.name, field.name): field.dataType for field in schema}
    )

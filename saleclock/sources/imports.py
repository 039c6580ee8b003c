"""Import core tables written by external tools such as pandas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    timestamp_micros,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from saleclock.functions.text import strip_whitespace
from saleclock.sources.schemas import PARQUET_TABLES, with_derived_columns
from saleclock.sources.warehouse import Warehouse

_READER_SETTINGS = {
    # Spark does not support nanosecond timestamps, but it can read them as longs.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.session.timeZone": "UTC",
}


def import_table(
    warehouse: Warehouse,
    name: str,
    location: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Import the Parquet data at `location` as the named table, cast to its declared schema.

    `column_mapping` maps source column names to target names. Naive timestamps are treated as UTC,
    and game IDs are trimmed. If missing, `list_pos` follows the row order and `fetched_at` defaults
    to the file modification time; any other missing column is an error.
    """
    import_session = warehouse.spark.newSession()
    for setting, value in _READER_SETTINGS.items():
        import_session.conf.set(setting, value)
    df = import_session.read.parquet(location).withColumnsRenamed(
        dict(column_mapping or {})
    )
    defaults = {
        "list_pos": monotonically_increasing_id(),
        "fetched_at": col("_metadata.file_modification_time"),
    }
    df = df.withColumns(
        {c: value for c, value in defaults.items() if c not in df.columns}
    )

    source_types = dict(df.dtypes)
    schema = StructType.fromDDL(PARQUET_TABLES[name])
    conformed = df.select(
        *[
            _cast_to_field_type(f, source_types.get(f.name)).alias(f.name)
            for f in schema
        ]
    )
    if name == "game_info":
        conformed = with_derived_columns(conformed)
    Warehouse(import_session, warehouse.root).replace(name, conformed)
    return warehouse.read(name)


def _cast_to_field_type(field: StructField, source_type: str | None) -> Column:
    if field.name == "game_id":
        return nullif(strip_whitespace(field.name), lit(""))
    if isinstance(field.dataType, TimestampType) and source_type == "bigint":
        return timestamp_micros(expr(f"{field.name} DIV 1000"))
    if source_type == "float":
        # Cast via string so that a single-precision 19.99 becomes 19.99 rather than 19.9899997.
        return col(field.name).cast("string").cast(field.dataType)
    return col(field.name).cast(field.dataType)

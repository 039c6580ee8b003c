"""Lossless I/O for CSV staging tables (RFC 4180, with a header).

Nulls are written as empty fields, empty strings are quoted, and nested values are serialized as
JSON. A single-column table must not contain nulls, which would be written as blank lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Multiline CSV files are not splittable, so each file is read by a single task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a folder that must not already exist."""
    flat_df = df.withColumns(
        {f.name: to_json(f.name) for f in df.schema if _is_nested(f)}
    )
    flat_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value does not match the schema."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    flat_schema = StructType(
        [StructField(f.name, StringType()) if _is_nested(f) else f for f in schema]
    )
    # Spark reads even quoted values as null if they match the null marker, so use a unique one.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "enforceSchema": "false",
    }
    df = (
        spark.read.schema(flat_schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(path, mode="FAILFAST")
    )
    nested_columns = {
        f.name: from_json(f.name, f.dataType) for f in schema if _is_nested(f)
    }
    return df.withColumns(nested_columns)


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)

"""Column expressions that use only Spark built-ins and run inside the JVM."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, try_divide, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of alias to SQL expression into aliased columns."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def fingerprint(*columns: str) -> Column:
    """Aggregate the columns into a checksum that is independent of row order."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return F.sum(row_hash.cast("decimal(28)"))


def null_as_false(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total, or null if the total is 0."""
    return try_divide(as_column(part) * 100.0, total)

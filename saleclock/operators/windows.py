"""Window functions over groups that may be too large for one task.

Spark sorts a window partition in a single task. Here a group can be split into consecutive blocks.
Each block is scanned independently and aggregated to one row; a window over those few rows computes
each block's carry-over value from the other blocks, which is then joined back to its rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from saleclock.functions import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class WindowFunction(ABC):
    """A window function over `value` that can be evaluated block by block."""

    value: ColumnOrName

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Evaluate the function over the ordered rows of one block."""

    @abstractmethod
    def summary(self, position: Column) -> Column:
        """Return the per-block aggregate needed by the other blocks."""

    @abstractmethod
    def inherited(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute a block's carry-over value from its group's ordered block summaries."""

    def combine(self, block_result: Column, carry: Column) -> Column:
        """Merge the block-local result and carry-over value into the result for the whole group."""
        return coalesce(block_result, carry)


class RunningSum(WindowFunction):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, rows):
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, position):
        return F.sum(self.value)

    def inherited(self, summary, summary_window):
        return F.sum(summary).over(_preceding_frame(summary_window))

    def combine(self, block_result, carry):
        return block_result + coalesce(carry, lit(0))


class GroupSum(WindowFunction):
    """The sum over the whole group."""

    def within(self, rows):
        return F.sum(self.value).over(_unbounded_frame(rows))

    def summary(self, position):
        return F.sum(self.value)

    def inherited(self, summary, summary_window):
        return F.sum(summary).over(_unbounded_frame(summary_window))

    def combine(self, block_result, carry):
        return carry


class Previous(WindowFunction):
    """The last non-null value before the current row."""

    def within(self, rows):
        return last(self.value, ignorenulls=True).over(_preceding_frame(rows))

    def summary(self, position):
        return max_by(self.value, when(as_column(self.value).isNotNull(), position))

    def inherited(self, summary, summary_window):
        return last(summary, ignorenulls=True).over(_preceding_frame(summary_window))


class Next(WindowFunction):
    """The next row's value. The input must be non-null."""

    def within(self, rows):
        return lead(self.value).over(rows)

    def summary(self, position):
        return min_by(self.value, position)

    def inherited(self, summary, summary_window):
        return lead(summary).over(summary_window)


def with_window_values(
    rows: DataFrame,
    values: Mapping[str, WindowFunction],
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    block: str | None = None,
) -> DataFrame:
    """Add the named window columns, computed per group in `order`, which must have no ties.

    `block` names a column that is non-decreasing in that order. If given, a task processes at most
    one block of a group at a time, and the group and block columns must be non-null.
    """
    if block is None:
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumns(
            {name: fn.within(window) for name, fn in values.items()}
        )

    # Put the block first so the 8-byte sort prefix distinguishes the blocks of a skewed group.
    block_keys = [block, *group]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    summary_window = Window.partitionBy(*group).orderBy(block)
    carry_cols = {name: f"_inherited_{name}" for name in values}

    summaries = (
        rows.withColumn("_position", row_number().over(block_window))
        .groupBy(*block_keys)
        .agg(*[fn.summary(col("_position")).alias(name) for name, fn in values.items()])
    )
    carry_exprs = {
        carry_cols[name]: fn.inherited(col(name), summary_window)
        for name, fn in values.items()
    }
    carry_df = summaries.withColumns(carry_exprs).drop(*values)
    combined = {
        name: fn.combine(col(name), col(carry_cols[name]))
        for name, fn in values.items()
    }
    # Every row has a matching block. A left join can be optimized away if no value is used.
    return (
        with_window_values(rows, values, block_keys, order)
        .join(carry_df, block_keys, "left")
        .select(
            *rows.columns, *[result.alias(name) for name, result in combined.items()]
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

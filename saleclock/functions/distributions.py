"""Tail probabilities computed with the Commons Math library bundled with Spark.

These functions use JVM reflection and are slow, so apply them only to aggregated rows. They return
null if any input is null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, try_divide, when

from saleclock.functions import ColumnOrName, as_column


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def f_tail(statistic: ColumnOrName, dof1: ColumnOrName, dof2: ColumnOrName) -> Column:
    """Return the upper-tail probability of the F distribution."""
    dof1, dof2 = as_column(dof1), as_column(dof2)
    x = try_divide(dof2, dof2 + dof1 * as_column(statistic))
    return _call_special_function("Beta", "regularizedBeta", x, dof2 / 2, dof1 / 2)


def t_tails(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-tailed p-value for Student's t distribution, using t^2 ~ F(1, dof)."""
    return f_tail(as_column(statistic) ** 2, lit(1.0), dof)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    result = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *args
    )
    args_not_null = reduce(and_, (arg.isNotNull() for arg in args))
    return when(args_not_null, result.cast("double"))

"""Dollar/cent conversions and validation rules for price records.

Prices are compared as whole cents to avoid floating-point error: a one-cent tolerance would hold
for 10.00 - 9.99 but not for 20.00 - 19.99.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, sign, when

from saleclock.functions import ColumnOrName, as_column

CENTS_PER_DOLLAR = 100
# Small enough that the difference of two amounts cannot overflow a 64-bit integer.
MAX_CENTS = 4e18

DISCOUNT = "valid_discount"
FULL_PRICE = "valid_full_price"
INVALID = "invalid"


def to_cents(dollars: ColumnOrName) -> Column:
    """Return `rounded_cents` as an integer, clamped to +/- `MAX_CENTS`."""
    cents = rounded_cents(dollars)
    clamped = when(F.abs(cents) > MAX_CENTS, sign(cents) * MAX_CENTS).otherwise(cents)
    return clamped.try_cast("bigint")


def rounded_cents(dollars: ColumnOrName) -> Column:
    """Convert dollars to whole cents as a double, rounding half to even."""
    return rint(as_column(dollars) * float(CENTS_PER_DOLLAR))


def to_dollars(cents: ColumnOrName) -> Column:
    return as_column(cents) / CENTS_PER_DOLLAR


def is_sale(percent: ColumnOrName) -> Column:
    """Check that the reported discount is between 1 and 100 percent, regardless of the prices."""
    return as_column(percent).between(1, 100)


def implied_percent(deal_cents: ColumnOrName, regular_cents: ColumnOrName) -> Column:
    """Compute the discount percentage to two decimals, or null if the regular price is <= 0."""
    deal = as_column(deal_cents)
    regular = as_column(regular_cents)
    return when(regular > 0, rint((regular - deal) * 10_000.0 / regular) / 100)


def record_status(
    deal_cents: ColumnOrName, regular_cents: ColumnOrName, percent: ColumnOrName
) -> Column:
    """Classify a record by validating its prices against its reported discount percentage.

    A discount must be within one percentage point of what the prices imply, and a full price
    within one cent of the regular price. A negative or null value makes the record invalid.
    """
    deal = as_column(deal_cents)
    regular = as_column(regular_cents)
    percent = as_column(percent)
    base_cents = regular.cast("double")
    discount_cents = base_cents - deal
    matches_percent = F.abs(discount_cents * 100 - base_cents * percent) <= base_cents
    return (
        when((deal < 0) | (regular < 0) | (discount_cents < -1), INVALID)
        .when(is_sale(percent) & (regular > 0) & matches_percent, DISCOUNT)
        .when((percent == 0) & (discount_cents <= 1), FULL_PRICE)
        .otherwise(INVALID)
    )

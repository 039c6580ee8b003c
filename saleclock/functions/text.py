"""Column expressions for splitting and cleaning text pasted from store listings."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, split

from saleclock.functions import ColumnOrName, as_column

# Non-title lines in a listing: empty cells, column headers, and numeric year, price and
# rating values.
NOISE_LINES = ("", "-", "Release", "Rating", "Price")
_NUMBER = r"\p{Nd}++(?:\.\p{Nd}++)?"
NOISE_PATTERN = rf"^(?:\${_NUMBER}|{_NUMBER}%?)\z"

_LINE_BREAKS = r"[\n\x0B\f\r\x1C-\x1E\x85\u2028\u2029]+"
# The lookbehind keeps matching linear-time on lines with long runs of internal whitespace.
_OUTER_SPACE = r"(?U)^\s++|(?<!\s)\s++\z"


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on any Unicode line ending."""
    return split(text, _LINE_BREAKS)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return regexp_replace(text, _OUTER_SPACE, "")


def is_listing_noise(line: ColumnOrName) -> Column:
    """Check whether a stripped line is not a title. All-digit titles are false positives."""
    line = as_column(line)
    return line.isin(*NOISE_LINES) | line.rlike(NOISE_PATTERN)

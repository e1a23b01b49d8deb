"""Column functions that turn the text fields of a stock file into typed values.

Stock files carry every field as text. These parsers are plain Spark
expressions, so they run inside whole-stage code generation and never fall
back to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quantity is an integer, optionally written with a trailing ".0", ".00", ...
QUANTITY_PATTERN = r"^-?[0-9]+(\.0+)?\z"
# A price is a plain decimal number such as 105.23, 12 or .5.
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# DateCreated stamps use the 12-hour clock: M/d/yyyy h:mm:ss a, e.g. 8/2/2024 9:00:00 PM.
STAMP_FORMAT = "M/d/yyyy h:mm:ss a"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(text: str | Column) -> Column:
    """Whole-unit quantity as bigint; NULL for anything but an integer.

    Surrounding spaces are ignored. ``7``, ``-3``, `` 7`` and ``7.00`` parse;
    ``12.5``, ``1,204``, ``N/A``, ``NaN``, ``-`` and empty text give NULL.
    """
    t = F.trim(_col(text))
    whole = F.substring_index(t, ".", 1)
    return F.when(t.rlike(QUANTITY_PATTERN), whole.try_cast("bigint"))


def parse_price(text: str | Column) -> Column:
    """Price as double; NULL unless the trimmed text is a decimal number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("double"))


def parse_stamp(text: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from ``M/d/yyyy h:mm:ss a`` text, else NULL.

    ``try_to_timestamp`` decides whether the text is a valid stamp (NULL for
    malformed text and impossible dates); valid text is then read without
    any time zone by ``to_timestamp_ntz``, so a wall-clock time that a
    session zone skips at a daylight-saving change is still kept as written.
    """
    t = _col(text)
    fmt = F.lit(STAMP_FORMAT)
    return F.when(F.try_to_timestamp(t, fmt).isNotNull(), F.to_timestamp_ntz(t, fmt))


def format_stamp(stamp: str | Column) -> Column:
    """Inverse of :func:`parse_stamp`: ``7/1/2024 9:00:00 PM``; NULL stays NULL.

    The text is put together from the stamp's own fields, so no session zone
    can move a wall-clock time.
    """
    t = _col(stamp)

    def two_digits(part: Column) -> Column:
        return F.lpad(part.cast("string"), 2, "0")

    day = F.concat_ws("/", F.month(t), F.dayofmonth(t), F.year(t))
    time = F.concat_ws(":", (F.hour(t) + 11) % 12 + 1, two_digits(F.minute(t)), two_digits(F.second(t)))
    return F.when(t.isNotNull(), F.concat_ws(" ", day, time, F.when(F.hour(t) < 12, "AM").otherwise("PM")))

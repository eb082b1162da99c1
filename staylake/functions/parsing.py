"""Parsing of the text the scrape delivers: money, night dates, availability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing text that means "no value".
BLANK_TEXT = ("", "N/A")

# A night or review date is written year-month-day with one- or two-digit month
# and day; the parse itself rejects days that do not exist (2016-02-30).
DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_FORMAT = "yyyy-M-d"

# The widest decimal that Spark still keeps in a machine word.  Warehouse columns are
# narrower, so an amount that does not fit them is seen by the column-type check
# instead of being taken for a missing one.
MONEY_TYPE = "decimal(18,2)"
LARGEST_AMOUNT = "9999999999999999.99"
PRICE_TYPE = "decimal(12,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text and ``N/A`` become NULL; any other text is kept exactly."""
    c = _col(c)
    return F.when(~c.isin(*BLANK_TEXT), c)


def parse_money(c: str | Column) -> Column:
    """``$1,250.00`` -> 1250.00: every ``$`` and ``,`` removed, then a decimal in cents.

    Anything that is not a number afterwards (``ask``, ``($5.00)``, empty) is NULL.
    The cast rounds half up to cents and never goes through a double, so ``NaN``
    or ``12d`` are rejected.  Larger numbers count as the largest amount.
    """
    text = F.translate(_col(c), "$,", "")
    wide = text.try_cast("decimal(38,2)")
    largest = F.lit(LARGEST_AMOUNT).cast(MONEY_TYPE)
    return F.coalesce(text.try_cast(MONEY_TYPE), F.when(wide > 0, largest).when(wide < 0, -largest)).cast(MONEY_TYPE)


def fit_price(c: str | Column) -> Column:
    """An amount in the warehouse's price type; NULL if it does not fit."""
    return _col(c).try_cast(PRICE_TYPE)


def is_valid_money(c: str | Column) -> Column:
    """True when ``parse_money`` gives a value (NULL input gives NULL)."""
    c = _col(c)
    return F.when(c.isNotNull(), parse_money(c).isNotNull())


def parse_day(c: str | Column) -> Column:
    """A ``yyyy-M-d`` date, or NULL for anything else (``04/01/2016``, ``2016-02-30``)."""
    c = _col(c)
    return F.when(c.rlike(DAY_PATTERN), F.try_to_date(c, DAY_FORMAT))


def availability_or_booked(c: str | Column) -> Column:
    """Missing availability counts as not open (``f``); other tokens are kept as stored."""
    return F.coalesce(_col(c), F.lit("f"))


def available_flag(c: str | Column) -> Column:
    """1 when availability is exactly ``t``, else 0."""
    return F.when(_col(c) == "t", 1).otherwise(0).cast("smallint")


def booked_flag(c: str | Column) -> Column:
    """1 when availability is exactly ``f``, else 0 (so ``T`` gives 0 and 0)."""
    return F.when(_col(c) == "f", 1).otherwise(0).cast("smallint")

"""Month parsing and display."""

from pyspark.sql import Column, functions as F

# English three-letter month and four-digit year, e.g. ``Mar 2023``.
MONTH_TEXT = "MMM yyyy"


def month_start(col: Column, fmt: str = MONTH_TEXT) -> Column:
    """Parse a month written in ``fmt`` to its first day; unparsable -> null.

    Month names count as written in ``Mar 2023`` only, not as ``MAR`` or ``mar``."""
    parsed = F.try_to_date(col, fmt)
    return F.when(col.rlike("^[A-Z][a-z]{2} [0-9]{4}$"), parsed) if fmt == MONTH_TEXT else parsed


def parse_period(col: Column) -> Column:
    """Periods as published: ``2010M01``, ``Mar 2022``, ``2022-03`` or
    ``2022-03-15``; months get day 1 and anything else is null."""
    return F.coalesce(
        F.when(col.rlike(r"^[0-9]{4}M[0-9]{2}$"), F.try_to_date(col, "yyyy'M'MM")),
        F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")),
        F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM")),
        month_start(col),
    )


def month_text(col: Column) -> Column:
    """Date -> ``Mar 2023``; null stays null."""
    return F.date_format(col, MONTH_TEXT)

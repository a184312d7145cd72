"""Windows over one ticker's rows in date order.

They are meant for tables with one row per ticker and date. A partition is then no longer than the
calendar, however many tickers there are and however often a vendor repeated one of them.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import desc, lag, lead


def date_asc_window() -> WindowSpec:
    """A ticker's rows by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def date_desc_window() -> WindowSpec:
    """A ticker's rows by descending date."""
    return Window.partitionBy("ticker").orderBy(desc("date"))


def expanding_window() -> WindowSpec:
    """A ticker's rows up to and including the current one."""
    return date_asc_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window() -> WindowSpec:
    """All of a ticker's rows. It is ordered like the other windows so that they can share one pass."""
    return date_asc_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_by_ticker(column: str | Column, rows: int = 1) -> Column:
    """The value ``rows`` rows back, or null."""
    return lag(column, rows).over(date_asc_window())


def lead_by_ticker(column: str | Column, rows: int = 1) -> Column:
    """The value ``rows`` rows ahead, or null."""
    return lead(column, rows).over(date_asc_window())

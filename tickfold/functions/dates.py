"""Predicates on ``trade_date``. A calendar month is represented by its first day."""

from calendar import monthrange
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc


def trade_month() -> Column:
    """Truncate ``trade_date`` to the first day of its month."""
    return trunc("trade_date", "month").alias("trade_month")


def in_date_range(start: date, end: date) -> Column:
    """Check whether ``trade_date`` is between two dates, inclusive."""
    return expr(f"trade_date BETWEEN DATE '{start}' AND DATE '{end}'")


def on_dates(dates: Collection[date]) -> Column:
    """Check whether ``trade_date`` is one of the given dates."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"trade_date IN ({literals})") if dates else lit(False)


def in_months(months: Collection[date]) -> Column:
    """Check whether ``trade_date`` falls in one of the given months.

    Also filters on the enclosing date range, because data skipping works with a range predicate
    on a column but not with a function of that column.
    """
    if not months:
        return lit(False)
    end = _last_day_of_month(max(months))
    literals = ", ".join(f"DATE '{month}'" for month in months)
    return in_date_range(min(months), end) & expr(
        f"trunc(trade_date, 'month') IN ({literals})"
    )


def outside_months(months: Collection[date | str]) -> Column:
    """Check whether ``trade_date`` is null or outside the given months (dates or ISO strings).

    Consecutive months are merged into one range, so a scan can skip data entirely within it.
    """
    ranges: list[list[date]] = []
    for month in sorted(date.fromisoformat(str(month)) for month in months):
        if ranges and (month - ranges[-1][1]).days <= 1:
            ranges[-1][1] = _last_day_of_month(month)
        else:
            ranges.append([month, _last_day_of_month(month)])
    filters = [
        f"trade_date NOT BETWEEN DATE '{start}' AND DATE '{end}'"
        for start, end in ranges
    ]
    return col("trade_date").isNull() | expr(" AND ".join(filters) or "true")


def _last_day_of_month(month: date) -> date:
    return month.replace(day=monthrange(month.year, month.month)[1])

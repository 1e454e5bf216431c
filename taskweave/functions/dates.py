"""Calendar attributes as column expressions.

The calendar is a pure function of the date, so a report computes the
attributes it needs in place instead of joining a calendar table; the
``calendar`` job materialises the same expressions as a dimension.

Conventions: weeks are ISO weeks starting on Monday; ``day_of_week`` numbers
Sunday as 1 and ``iso_day_of_week`` Monday as 1; keys are ISO year × 100 +
week, year × 100 + month, year × 10 + quarter, and the year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskweave.functions.keys import surrogate_key


def week_start(d: Column) -> Column:
    return F.date_trunc("week", d).cast("date")


def iso_year(d: Column) -> Column:
    return F.year(F.date_add(week_start(d), 3))


def date_attributes(d: Column) -> dict[str, Column]:
    """The 27 calendar attributes of date ``d``, in dimension column order."""
    quarter = F.quarter(d)
    first_q = F.make_date(F.year(d), (quarter - 1) * 3 + 1, F.lit(1))
    return {
        "date_id": d,
        "day_of_year": F.dayofyear(d),
        "week_key": iso_year(d) * 100 + F.weekofyear(d),
        "week_of_year": F.weekofyear(d),
        "day_of_week": F.dayofweek(d),
        "iso_day_of_week": F.pmod(F.dayofweek(d) + 5, F.lit(7)) + 1,
        "day_name": F.date_format(d, "EEEE"),
        "first_day_of_week": week_start(d),
        "last_day_of_week": F.date_add(week_start(d), 6),
        "month_key": F.year(d) * 100 + F.month(d),
        "month_of_year": F.month(d),
        "day_of_month": F.dayofmonth(d),
        "month_name_short": F.date_format(d, "MMM"),
        "month_name": F.date_format(d, "MMMM"),
        "first_day_of_month": F.trunc(d, "month"),
        "last_day_of_month": F.last_day(d),
        "quarter_key": F.year(d) * 10 + quarter,
        "quarter_of_year": quarter,
        "day_of_quarter": F.datediff(d, first_q) + 1,
        "quarter_desc_short": F.concat(F.lit("Q"), quarter.cast("string")),
        "quarter_desc": F.concat(F.lit("Quarter "), quarter.cast("string")),
        "first_day_of_quarter": first_q,
        "last_day_of_quarter": F.date_sub(F.add_months(first_q, 3), 1),
        "year_key": F.year(d),
        "first_day_of_year": F.trunc(d, "year"),
        "last_day_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "ordinal_weekday_of_month": F.floor((F.dayofmonth(d) - 1) / 7).cast("int") + 1,
    }


def date_key(d: Column) -> Column:
    """Calendar key of a date; NULL and the 1900 sentinel map to the unknown day."""
    return surrogate_key(F.when(F.year(d) != 1900, d.cast("date")))

"""Days on which habits fall due, from their repeat rules.

A rule is tested on each day from the habit's due date on, so all habits are
expanded by one plan of built-in functions. ``RRULE:`` texts follow the calendar
standard for daily to yearly rules: INTERVAL, BYDAY (with a number in months and
years), BYMONTHDAY, BYMONTH, BYSETPOS, COUNT and UNTIL. ``ERULE:NAME=CUSTOM;BYDATE=``
lists its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.config import DEFAULT, Settings

#: What the parts of a readable rule look like. Unknown parts are passed over, those that choose days in other ways are not.
READABLE = (r"^RRULE:(?=(.*;)?FREQ=(DAILY|WEEKLY|MONTHLY|YEARLY)(;|$))"
            r"(?!(.*;)?(BYYEARDAY|BYWEEKNO|BYHOUR|BYMINUTE|BYSECOND)=)"
            r"(?!(.*;)?(INTERVAL|COUNT)=(?!0*[1-9]\d{0,5}(;|$)))"
            r"(?!(.*;)?BYDAY=(?![+-]?\d{0,2}(MO|TU|WE|TH|FR|SA|SU)(,[+-]?\d{0,2}(MO|TU|WE|TH|FR|SA|SU))*(;|$)))"
            r"(?!(.*;)?(BYMONTHDAY|BYMONTH|BYSETPOS)=(?![+-]?\d{1,3}(,[+-]?\d{1,3})*(;|$)))"
            r"(?!(.*;)?UNTIL=(?!\d{8}(T\d{6}Z?)?(;|$)))")
DAY_NAMES = "MOTUWETHFRSASU"


def _part(name: str) -> Column:
    """The text of a rule's part, NULL without it."""
    found = F.regexp_extract("rule", rf"[:;]{name}=([^;]*)", 1)
    return F.when(found != "", found)


def _numbers(name: str) -> Column:
    return F.split(_part(name), ",").cast("array<int>")


def _nth(day: Column, first: Column, last: Column) -> Column:
    """Whether BYDAY names ``day``: its weekday alone, or with its number from the ``first`` or ``last`` day of the period."""
    name = F.substring(F.lit(DAY_NAMES), F.weekday(day) * 2 + 1, F.lit(2))
    forward = F.floor(F.datediff(day, first) / 7) + 1
    backward = -F.floor(F.datediff(last, day) / 7) - 1
    return F.exists("by_day", lambda x: F.endswith(x, name) & (
        (F.length(x) == 2) | F.substring(x, F.lit(1), F.length(x) - 2).cast("int").isin(forward, backward)))


def _given(day: Column, start: Column) -> Column:
    """Whether the rule gives ``day``, leaving COUNT, UNTIL and BYSETPOS aside. A part that is missing limits nothing."""
    months = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    weeks = F.floor(F.datediff(day, F.date_trunc("week", start).cast("date")) / 7)
    apart = (F.when(F.col("freq") == "DAILY", F.datediff(day, start)).when(F.col("freq") == "WEEKLY", weeks)
             .when(F.col("freq") == "MONTHLY", months).otherwise(F.year(day) - F.year(start)))
    month_end = F.last_day(day)
    of_year = (F.col("freq") == "YEARLY") & F.col("by_month").isNull()
    numbered = F.col("freq").isin("MONTHLY", "YEARLY")
    first = F.when(~numbered, day).when(of_year, F.trunc(day, "year")).otherwise(F.trunc(day, "month"))
    last = F.when(~numbered, day).when(of_year, F.add_months(F.trunc(day, "year"), 12) - F.expr("interval 1 day")).otherwise(month_end)
    month_day = F.array_contains("by_month_day", F.dayofmonth(day)) | F.array_contains(
        "by_month_day", F.dayofmonth(day) - F.dayofmonth(month_end) - 1)
    chosen = F.col("by_day").isNotNull() | F.col("by_month_day").isNotNull()
    usual = (F.when(F.col("freq") == "WEEKLY", F.weekday(day) == F.weekday(start))
             .when(F.col("freq") == "MONTHLY", F.dayofmonth(day) == F.dayofmonth(start))
             .when(F.col("freq") == "YEARLY", (F.dayofmonth(day) == F.dayofmonth(start))
                   & (F.col("by_month").isNotNull() | (F.month(day) == F.month(start)))).otherwise(True))
    return ((apart % F.col("interval") == 0) & F.coalesce(F.array_contains("by_month", F.month(day)), F.lit(True))
            & F.coalesce(month_day, F.lit(True)) & F.coalesce(_nth(day, first, last), F.lit(True)) & (chosen | usual))


def habit_forecast(tasks: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per active habit and day in the look-ahead window on which it falls due.

    ``tasks`` are base tasks. A habit is an open task, not deleted, with a due
    date and a repeat rule. Its due date always counts, and its rule keeps
    counting from there when the habit is overdue. An unreadable rule gives the due
    date only. Excepted days drop out.
    """
    begin, end = F.lit(settings.today), F.lit(settings.today + dt.timedelta(days=settings.lookahead_days))
    habits = (tasks.where((F.col("todo_status") == "0") & ~F.coalesce("todo_deleted", F.lit(False))
                          & F.col("todo_duedate").isNotNull() & F.col("todo_repeatflag").isNotNull())
              .select("todo_id", "todo_title", "todo_duedate", F.to_date("todo_duedate").alias("start"),
                      F.upper("todo_repeatflag").alias("rule"), F.coalesce("todo_exdate", F.lit("")).alias("except")))
    ruled = habits.where(F.col("rule").rlike(READABLE) & (F.col("start") <= end)).select(
        "*", _part("FREQ").alias("freq"), F.coalesce(_part("INTERVAL").cast("int"), F.lit(1)).alias("interval"),
        F.split(_part("BYDAY"), ",").alias("by_day"), _numbers("BYMONTHDAY").alias("by_month_day"), _numbers("BYMONTH").alias("by_month"),
        _numbers("BYSETPOS").alias("places"), _part("COUNT").cast("int").alias("count"), _until(settings).alias("until"))
    # Only a rule that counts its days needs those outside the window: COUNT from the due date, BYSETPOS whole periods.
    counts = F.col("count").isNotNull() | F.col("places").isNotNull()
    year_end = F.lit(dt.date((settings.today + dt.timedelta(days=settings.lookahead_days)).year + 1, 1, 7))
    days = ruled.withColumn("due_day", F.explode(F.sequence(
        F.when(F.col("places").isNotNull(), F.date_sub(F.trunc("start", "year"), 7)).when(counts, F.col("start")).otherwise(F.greatest("start", begin)),
        F.when(F.col("places").isNotNull(), year_end).otherwise(end))))
    given = days.where(_given(F.col("due_day"), F.col("start")))
    plain = given.where(~counts)

    period = F.when(F.col("freq") == "DAILY", F.col("due_day"))
    for freq, unit in (("WEEKLY", "week"), ("MONTHLY", "month"), ("YEARLY", "year")):
        period = period.when(F.col("freq") == freq, F.date_trunc(unit, "due_day").cast("date"))
    return _numbered(given.where(counts), period).unionByName(plain.select(*KEPT)).where(
        F.col("until").isNull() | (F.to_timestamp_ntz(F.concat_ws(" ", "due_day", F.date_format("todo_duedate", "HH:mm:ss"))) <= F.col("until"))
    ).select("todo_id", "due_day", "todo_title", "except").unionByName(_listed(habits)).where(
        F.col("due_day").between(begin, end) & ~F.contains("except", F.date_format("due_day", "yyyyMMdd"))
    ).select("todo_id", "due_day", "todo_title").distinct()


KEPT = ["todo_id", "due_day", "todo_title", "except", "until", "todo_duedate"]


def _until(settings: Settings) -> Column:
    """The last moment of a rule in local time; a bare day counts to its end."""
    text = _part("UNTIL")
    moment = F.try_to_timestamp(F.rpad(F.regexp_replace(text, "[TZ]", ""), F.lit(14), F.lit("235959")), F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz")
    return F.when(F.endswith(text, F.lit("Z")), moment + F.expr(f"interval {settings.offset_hours} hours")).otherwise(moment)


def _numbered(given: DataFrame, period: Column) -> DataFrame:
    """Days that BYSETPOS and COUNT leave. A group holds the days of one habit."""
    in_period = Window.partitionBy("todo_id", "period")
    placed = (given.withColumn("period", period).withColumn("place", F.row_number().over(in_period.orderBy("due_day")))
              .withColumn("size", F.count("*").over(in_period))
              .where(F.col("places").isNull() | F.array_contains("places", F.col("place"))
                     | F.array_contains("places", F.col("place") - F.col("size").cast("int") - 1))
              .where("due_day >= start"))
    order = F.row_number().over(Window.partitionBy("todo_id").orderBy("due_day"))
    return placed.withColumn("number", order).where(F.col("count").isNull() | (F.col("number") <= F.col("count"))).select(*KEPT)


def _listed(habits: DataFrame) -> DataFrame:
    """Due dates, and the days that custom rules list from then on."""
    custom = F.regexp_extract("rule", r"^ERULE:NAME=CUSTOM;BYDATE=([\d,]+)", 1)
    later = F.filter(F.transform(F.split(custom, ","), lambda x: F.try_to_timestamp(x, F.lit("yyyyMMdd")).cast("date")),
                     lambda day: day >= F.col("start"))
    return habits.select("todo_id", F.explode(F.concat(F.array("start"), later)).alias("due_day"), "todo_title", "except")

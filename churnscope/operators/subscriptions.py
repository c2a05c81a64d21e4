"""Paid periods of merchants, what they earned, and the revenue that today's payers still promise."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.operators.features import daily_sales

SPAN_SECONDS = 30 * 86400


def _utc(time: dt.datetime) -> Column:
    return F.lit(f"{time:%Y-%m-%d %H:%M:%S}").cast("timestamp")


def paid_periods(subs_clean: DataFrame, until: dt.datetime) -> DataFrame:
    """One row per paid period: merchant_id, period (from 1), started_at and ended_at (null if it lasts at ``until``).

    A period runs from an upgrade of a merchant who isn't paying to the next
    cancel. A cancel counts as later than an upgrade at the same time; periods
    without length are left out.
    """
    known = F.col("event_type").isin("upgrade_pro", "cancel") & (F.col("event_timestamp") < _utc(until))
    pays = (F.col("event_type") == "upgrade_pro").alias("pays")
    events = subs_clean.where(known).select("merchant_id", F.col("event_timestamp").alias("at"), pays).distinct()
    in_time = Window.partitionBy("merchant_id").orderBy("at", F.col("pays").desc())
    changes = events.where(F.col("merchant_id").isNotNull()).withColumn("paid", F.lag("pays", 1, False).over(in_time))
    changes = changes.where("pays != paid").withColumn("ended_at", F.lead("at").over(in_time))
    periods = changes.where("pays and (ended_at is null or ended_at > at)")
    number = F.row_number().over(Window.partitionBy("merchant_id").orderBy("at"))
    return periods.select("merchant_id", number.alias("period"), F.col("at").alias("started_at"), "ended_at")


def period_value(periods: DataFrame, sales: DataFrame, until: dt.datetime, price: float = 29.0) -> DataFrame:
    """Cost of each paid period and the sales recovered in it.

    Every 30 days begun cost one ``price``. Sales count from the day a period
    starts to the day before it ends. They are summed per day before the join.
    """
    end = F.coalesce("ended_at", _utc(until))
    rows = periods.withColumns({"first": F.to_date("started_at"), "last": F.date_sub(F.to_date(end), 1)})
    days = daily_sales(sales).withColumnRenamed("merchant_id", "_of")
    inside = (F.col("merchant_id") == F.col("_of")) & F.col("event_date").between(F.col("first"), F.col("last"))
    keys = ["merchant_id", "period", "started_at", "ended_at"]
    sums = rows.join(days, inside, "left").groupBy(*keys).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("recovered_sales"))
    seconds = end.cast("double") - F.col("started_at").cast("double")
    cost = F.col("months") * float(price)
    return sums.withColumn("months", F.ceil(seconds / SPAN_SECONDS)).select(
        *keys, "months", cost.alias("cost"), "recovered_sales", (F.col("recovered_sales") / cost).alias("roi_ratio")
    )


def paying_ages(periods: DataFrame, subs_clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Merchant, month and age for each month from ``first`` to ``last`` at whose end the merchant pays.

    The age is the number of calendar months since the merchant's first upgrade.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    final = F.least(F.coalesce(F.add_months(month("ended_at"), -1), F.lit(last)), F.lit(last))
    spans = periods.withColumns({"begin": F.greatest(month("started_at"), F.lit(first)), "final": final}).where("begin <= final")
    months = spans.select("merchant_id", F.explode(F.sequence("begin", "final", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    upgrades = subs_clean.where("event_type = 'upgrade_pro' and event_timestamp is not null")
    born = upgrades.groupBy("merchant_id").agg(month(F.min("event_timestamp")).alias("born"))
    age = F.months_between("month", "born").cast("int")
    return months.join(born, "merchant_id").select("merchant_id", "month", age.alias("age"))


def run_off(paying: Mapping[int, int], stayed: Mapping[int, tuple[int, int]], months: int) -> list[float | None]:
    """Expected number of payers after 0, 1, ... ``months`` months.

    ``paying`` has today's payers by age; ``stayed`` the past payers of an age
    and how many of them still paid a month later. An age without any takes
    the share of the nearest age that has some, the lower one on ties.
    """
    share = lambda age: (lambda near: stayed[near][1] / stayed[near][0])(min(stayed, key=lambda a: (abs(a - age), a)))
    left, out = {age: float(n) for age, n in paying.items()}, [float(sum(paying.values()))]
    for ahead in range(months):
        if not stayed:
            out.append(None)
            continue
        left = {age: n * share(age + ahead) for age, n in left.items()}
        out.append(sum(left.values()))
    return out

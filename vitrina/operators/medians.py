"""Exact medians of groups of any size.

No group is sorted or held as a whole. Values are first counted in narrow steps
of their logarithm, at most some ten thousand per group, which tells in which one
or two steps the middle lies; only the values of those steps are then counted one
by one. Both counts combine within each task before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _step(value: Column) -> Column:
    """A number that rises with the value and takes few different ones."""
    size = F.floor(F.log(F.abs(value)) * 100) + 100_000  # above zero for any double
    return F.when(value == 0, 0).otherwise((F.signum(value) * size).cast("long"))


def _reaching_middle(counts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows that hold a group's lower or upper middle value. ``counts`` has
    the values per row (n), those of the group (total) and those that come
    before all rows of the same keys (before)."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    ended = counts.withColumn("end", F.col("before") + F.sum("n").over(so_far))
    holds = lambda place: (F.col("end") - F.col("n") < place) & (place <= F.col("end"))
    return ended.withColumns({"low": holds(F.floor((F.col("total") + 1) / 2)), "high": holds(F.floor(F.col("total") / 2) + 1)}).where("low OR high")


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` and the median of ``value`` per group, null keys being a group like
    any other; the mean of the middle two for an even number. Groups without a
    value have no row."""
    known = rows.select(F.struct(*keys).alias("group"), F.col(value).cast("double").alias("value")).where("value IS NOT NULL")
    stepped = known.withColumn("step", _step(F.col("value")))
    steps = stepped.groupBy("group", "step").agg(F.count(F.lit(1)).alias("n"))
    steps = steps.withColumns({"total": F.sum("n").over(Window.partitionBy("group")), "before": F.lit(0).cast("long")})
    middle = _reaching_middle(steps, ["group"], "step").select("group", "step", "total", (F.col("end") - F.col("n")).alias("before"))
    values = stepped.join(middle, ["group", "step"]).groupBy("group", "step", "total", "before", "value").agg(F.count(F.lit(1)).alias("n"))
    found = _reaching_middle(values, ["group", "step"], "value").groupBy("group").agg(
        ((F.max(F.when(F.col("low"), F.col("value"))) + F.max(F.when(F.col("high"), F.col("value")))) / 2).alias(name))
    return found.select("group.*", name)

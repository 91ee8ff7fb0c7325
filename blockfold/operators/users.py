"""Active users over time: retention by cohort, and distinct users over several days.

Both start from one row per user with the set of days on which that user sent a transaction. Sets are merged
before the shuffle and hold a day once, so a user with very many transactions costs no more than one who sends
daily. All later steps add up plain numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = (1, 7, 30)


def active_days(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each lower-case sender with the sorted UTC days (``days``) of its transactions in landed blocks."""
    day = F.to_date("block_timestamp").alias("day")
    dated = transactions.filter(F.col("from_address").isNotNull()).select("block_number", F.lower("from_address").alias("user"))
    joined = dated.join(blocks.select("block_number", day), "block_number")
    return joined.groupBy("user").agg(F.sort_array(F.collect_set("day")).alias("days"))


def active_user_retention(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Of the users first active on ``cohort_date``, how many were active ``days_since`` days later."""
    days = active_days(transactions, blocks).select(F.col("days")[0].alias("cohort_date"), F.explode("days").alias("day"))
    since = F.date_diff("day", "cohort_date").alias("days_since")
    return days.groupBy("cohort_date", since).agg(F.count(F.lit(1)).alias("n_users"))


def rolling_active_users(transactions: DataFrame, blocks: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Distinct users active in the last 1, 7 and 30 days, for each day with a landed block.

    A day of activity keeps its user counted until the span ends or the next such day takes over. So each adds
    one to the count on its day and takes one off at that end, and running sums give the distinct users.
    """
    days = active_days(transactions, blocks)
    later = F.transform("days", lambda day, i: F.struct(day.alias("day"), F.get("days", i + 1).alias("next")))
    active = days.select(F.explode(later).alias("active")).select("active.*")
    ends = [F.struct(F.least(F.date_add("day", span), F.col("next")).alias("day"), *[F.lit(-(s == span)).cast("int").alias(f"users_{s}d") for s in spans]) for span in spans]
    begins = F.struct("day", *[F.lit(1).alias(f"users_{s}d") for s in spans])
    changes = active.select(F.explode(F.array(begins, *ends)).alias("change")).select("change.*")
    landed = blocks.select(F.to_date("block_timestamp").alias("day")).distinct().withColumn("landed", F.lit(True))
    per_day = changes.groupBy("day").agg(*[F.sum(f"users_{s}d").alias(f"users_{s}d") for s in spans]).join(landed, "day", "full")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a day
    counted = per_day.select("day", "landed", *[F.coalesce(F.sum(f"users_{s}d").over(so_far), F.lit(0)).alias(f"users_{s}d") for s in spans])
    return counted.filter("landed").select(F.col("day").alias("activity_date"), *[f"users_{s}d" for s in spans])

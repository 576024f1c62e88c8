"""Quality per landed file, day and broker, and the views built on them.

Each view starts with one grouped aggregate of the boolean rule predicates; partial
aggregation runs before the shuffle, so a broker or file holding a third of all rows
costs one partial row per task. Only the per-group results (files, days, brokers) move
further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import broker_of
from ..spec import Rule
from ..workspace import checkpoint_root
from .report import count_columns, error_map
from .validate import any_failed, compile_checks

PLACEHOLDER_POLICY = "0000000000"


def invalid_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with a boolean ``_invalid`` column (true when any rule fails)."""
    checked, checks = compile_checks(df, rules)
    return checked.select("*", any_failed(checks).alias("_invalid"))


def quality_by_file(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per feed_file: landed_at, loaded, valid, invalid and the message map."""
    checked, checks = compile_checks(df, rules)
    agg = checked.groupBy("feed_file").agg(F.min("landed_at").alias("landed_at"), *count_columns(checks))
    return agg.select(
        "feed_file", "landed_at", "records_loaded", "valid", "invalid", error_map(checks).alias("error_types")
    )


def quality_by_day(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per calendar day of landed_at: loaded, valid, invalid and reject rate."""
    flagged = invalid_flags(df, rules)
    return (
        flagged.groupBy(F.to_date("landed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records_loaded"),
            F.count_if(~F.col("_invalid")).alias("valid"),
            F.count_if(F.col("_invalid")).alias("invalid"),
        )
        .withColumn("reject_rate", F.col("invalid") / F.col("records_loaded"))
    )


def quality_by_broker(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per broker: files, loaded, invalid, reject rate and rows using the placeholder policy."""
    flagged = invalid_flags(df, rules)
    return (
        flagged.groupBy(broker_of(F.col("feed_file")).alias("broker"))
        .agg(
            F.count_distinct("feed_file").alias("files"),
            F.count(F.lit(1)).alias("records_loaded"),
            F.count_if(F.col("_invalid")).alias("invalid"),
            F.count_if(F.col("policy_number") == PLACEHOLDER_POLICY).alias("placeholder_rows"),
        )
        .withColumn("reject_rate", F.col("invalid") / F.col("records_loaded"))
        .select("broker", "files", "records_loaded", "invalid", "reject_rate", "placeholder_rows")
    )


def file_reject_rates(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per feed_file: records_loaded, invalid and reject_rate."""
    flagged = invalid_flags(df, rules)
    return (
        flagged.groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("records_loaded"), F.count_if(F.col("_invalid")).alias("invalid"))
        .withColumn("reject_rate", F.col("invalid") / F.col("records_loaded"))
    )


def worst_files(df: DataFrame, rules: Sequence[Rule], k: int = 10) -> DataFrame:
    """The k files with the highest reject rate (ties: more invalid rows, then name)."""
    order = [F.col("reject_rate").desc(), F.col("invalid").desc(), F.col("feed_file").asc()]
    top = file_reject_rates(df, rules).orderBy(*order).limit(k)
    # The window runs over at most k rows, after the top-k was taken per partition.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feed_file",
        "records_loaded",
        "invalid",
        "reject_rate",
    )


def reject_rate_moving_average(df: DataFrame, rules: Sequence[Rule], days: int = 7) -> DataFrame:
    """Trailing ``days``-day loaded and invalid counts and reject rate, for every calendar day
    from the first to the last landing day (days without rows included).

    The window runs over one row per calendar day, which does not grow with the data.
    """
    daily = quality_by_day(df, rules).where(F.col("day").isNotNull())
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), "day")
    spread = daily.withColumn("_until", until).withColumn("_day", F.explode(F.sequence("day", "_until")))
    landed = F.col("_day") == F.col("day")  # the other days up to the next landing day have no rows
    filled = spread.select(
        F.col("_day").alias("day"), *[F.when(landed, F.col(c)).otherwise(0).alias(c) for c in ("records_loaded", "invalid")]
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return filled.select(
        "day",
        F.sum("records_loaded").over(w).cast("bigint").alias("loaded_7d"),
        F.sum("invalid").over(w).cast("bigint").alias("invalid_7d"),
    ).withColumn(
        "reject_rate_7d",
        F.when(F.col("loaded_7d") > 0, F.col("invalid_7d") / F.col("loaded_7d")),
    )


def anomalous_files(df: DataFrame, rules: Sequence[Rule], sigmas: float = 3.0) -> DataFrame:
    """Files whose reject rate r exceeds mean + sigmas * population std over files (each file
    weighing one); z = (r - mean) / std. No rows when std is 0."""
    checkpoint_root(df.sparkSession)
    rates = file_reject_rates(df, rules).checkpoint()  # read twice, a row per file
    stats = rates.agg(F.avg("reject_rate").alias("m"), F.stddev_pop("reject_rate").alias("s"))
    m = stats.select("m").scalar()
    s = stats.select("s").scalar()
    return rates.where((s > 0) & (F.col("reject_rate") > m + F.lit(sigmas) * s)).select(
        "feed_file", "records_loaded", "reject_rate", ((F.col("reject_rate") - m) / s).alias("z")
    )


def broker_quality_trend(df: DataFrame, rules: Sequence[Rule], days: int = 7) -> DataFrame:
    """Per broker and landing day: rows, invalid rows, the day's reject rate, the broker's
    reject rate over the ``days`` days before (NULL without earlier rows) and the change.

    Counts are aggregated per broker and day first; the window then runs per broker over
    at most one row per calendar day, so a broker sending a third of all rows costs no more
    than any other.
    """
    flagged = invalid_flags(df, rules)
    daily = flagged.groupBy(broker_of(F.col("feed_file")).alias("broker"), F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records_loaded"), F.count_if(F.col("_invalid")).alias("invalid")
    )
    before = Window.partitionBy("broker").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    loaded_before = F.sum("records_loaded").over(before)
    invalid_before = F.sum("invalid").over(before)
    rate = F.col("invalid") / F.col("records_loaded")
    trailing = F.when(loaded_before > 0, invalid_before / loaded_before)
    return daily.select(
        "broker",
        "day",
        "records_loaded",
        "invalid",
        rate.alias("reject_rate"),
        trailing.alias("trailing_reject_rate"),
        (rate - trailing).alias("rate_change"),
    )

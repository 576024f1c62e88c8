"""Periods that overlap, such as two insurance covers of one vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods of one key and bucket that a task compares at most with one share of the others.
SHARE = 2_000


def overlapping_periods(periods: DataFrame, key: str, name: str, start: str, days: int) -> DataFrame:
    """Pairs of periods of ``days`` days that have the same ``key`` and share at least one day.

    Returns ``key``, ``a`` and ``b`` (the two names, the lesser first), overlap_start and
    overlap_days. ``name`` must be unique; periods without a key or a start take no part.

    Time is cut into buckets as long as a period, so a period touches two of them. The later
    of two overlapping periods starts in a bucket that the earlier one touches, and there the
    pair is found, once. Keys with many periods in a bucket are dealt out in shares, which
    all meet the same others in tasks of their own.
    """
    day = F.unix_date(start)
    known = periods.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(key, F.col(name).alias("n"), day.alias("d"))
    bucket = F.floor(F.col("d") / days)
    sizes = known.groupBy(key, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > SHARE)
    sizes = sizes.select(key, "_bucket", F.ceil(F.col("_n") / SHARE).cast("int").alias("_shares"))

    def dealt(side: DataFrame) -> DataFrame:
        return side.join(sizes, [key, "_bucket"], "left").withColumn("_shares", F.coalesce("_shares", F.lit(1)))

    later = dealt(known.withColumn("_bucket", bucket)).select(
        key, "_bucket", F.pmod(F.xxhash64("n"), F.col("_shares")).cast("int").alias("_share"), F.col("n").alias("n2"), F.col("d").alias("d2")
    )
    touched = F.explode(F.array_distinct(F.array(bucket, F.floor((F.col("d") + days - 1) / days))))
    earlier = dealt(known.withColumn("_bucket", touched)).withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    met = earlier.join(later, [key, "_bucket", "_share"]).where(
        "d2 < d + {0} AND (d < d2 OR d = d2 AND n < n2)".format(int(days))
    )
    return met.select(
        key,
        F.least("n", "n2").alias("a"),
        F.greatest("n", "n2").alias("b"),
        F.date_from_unix_date("d2").alias("overlap_start"),
        (F.col("d") + days - F.col("d2")).cast("bigint").alias("overlap_days"),
    )

"""As-of lookups: for each event, the version of its key that was in force at that time.

Events and versions are range-sorted together by key and time, so a key that a third of all
rows share is spread over many tasks. Each range carries its latest version on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import new_folder

RANGE, EVENT, VERSION, BEFORE, KEY, AT = "_range", "_event", "_version", "_before", "_key", "_at"


def as_of(events: DataFrame, versions: DataFrame, key: Column, at: Column, value: Column, found: str, inclusive: bool = True) -> DataFrame:
    """``events`` with the column ``found``: the greatest ``value`` among the versions that have
    the event's ``key`` and are no later than it by ``at``; NULL if there is none.

    ``key`` and ``at`` are evaluated on both sides, ``value`` (a struct) on the versions.
    With ``inclusive=False`` a version must be earlier than the event. An event without a key
    finds nothing; repeated events are each kept and repeated versions change nothing.
    """
    spark = events.sparkSession
    # One version for each key and time is enough, however many rows bring it.
    known = versions.select(key.alias(KEY), at.alias(AT), value.alias(VERSION)).where(F.col(KEY).isNotNull())
    known = known.groupBy(KEY, AT).agg(F.max(VERSION).alias(VERSION))
    asked = events.select(key.alias(KEY), at.alias(AT), F.struct(*events.columns).alias(EVENT))
    both = known.unionByName(asked.where(F.col(KEY).isNotNull()), allowMissingColumns=True)
    turn = "_turn"  # versions come before the events of the same time if these may find them
    first = F.col(EVENT).isNotNull() if inclusive else F.col(EVENT).isNull()
    placed = both.withColumn(turn, first)
    folder = new_folder(spark, "as_of")
    # Ranges are drawn from a sample, so they are written once for both uses below. The hash
    # lets events that share their key and time lie in several ranges.
    ranges = placed.repartitionByRange(KEY, AT, turn, F.xxhash64(EVENT)).withColumn(RANGE, F.spark_partition_id())
    ranges.write.parquet(folder)
    ranged = spark.read.schema(ranges.schema).parquet(folder)
    last = ranged.groupBy(RANGE).agg(F.max(F.struct(KEY, VERSION)).alias("_last"))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(RANGE, F.max("_last").over(earlier).alias(BEFORE))
    within = Window.partitionBy(RANGE, KEY).orderBy(AT, turn).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed_on = F.when(F.col(f"{BEFORE}.{KEY}") == F.col(KEY), F.col(f"{BEFORE}.{VERSION}"))
    answered = (
        ranged.withColumn(found, F.max(VERSION).over(within))
        .where(F.col(EVENT).isNotNull())
        # Joined after the window, so that its shuffle and sort don't repeat this in every row.
        .join(F.broadcast(carried), RANGE)  # one row for each range
        .withColumn(found, F.greatest(found, handed_on))
        .select(f"{EVENT}.*", found)
    )
    unknown = asked.where(F.col(KEY).isNull()).select(f"{EVENT}.*")
    return answered.unionByName(unknown, allowMissingColumns=True)

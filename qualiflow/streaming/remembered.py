"""Streams whose batches build on what earlier ones remembered.

Each micro-batch writes one table: rows that it reports and rows that it remembers for the
next. A batch only reads what the one before it remembered, and replaces its own table when it
runs again, so a stop, a restart or a replayed batch neither loses nor repeats anything. As
every step is a batch query, rows are reduced before they are shuffled, whatever key they share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import broker_of
from ..sources.readers import parse_json_lines, text_schema
from ..workspace import new_folder
from .policy_streams import policy_stream

REPORTED, BATCH = "reported", "batch_id"
FEED, STORE = "motor_feed", "policy_store"

Step = Callable[[DataFrame, DataFrame], DataFrame]


def run_remembering(stream: DataFrame, step: Step, schema: str, folder: str) -> None:
    """Work off all available input; ``step(batch, remembered)`` gives a batch's table.

    The table has the columns of ``schema`` and a boolean, reported. Progress and tables lie in
    ``folder``; a later call with the same folder goes on where this one stopped.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, n: int) -> None:
        if n:
            before = batches(spark, schema, folder).where((F.col(BATCH) == n - 1) & ~F.col(REPORTED)).drop(BATCH, REPORTED)
        else:
            before = batch.sparkSession.createDataFrame([], schema)
        step(batch, before).write.mode("overwrite").parquet(f"{folder}/batches/{BATCH}={n}")

    query = stream.writeStream.foreachBatch(process).option("checkpointLocation", folder + "/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()


def batches(spark: SparkSession, schema: str, folder: str) -> DataFrame:
    """The tables of all batches so far, with batch_id."""
    return spark.read.schema(f"{schema}, {REPORTED} boolean, {BATCH} bigint").parquet(folder + "/batches")


# --- brokers that are silent for longer than usual -----------------------------------------

RHYTHM = "broker string, first_landed_at timestamp_ntz, last_landed_at timestamp_ntz, deliveries bigint, due_at timestamp_ntz, alerted boolean"


def _microseconds(interval: Column) -> Column:
    return (interval.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")


def overdue(batch: DataFrame, rhythm: DataFrame) -> DataFrame:
    """Alerts for deliveries that were, or still are, followed by too long a silence.

    ``batch`` has broker and landed_at; deliveries no later than a broker's last are not new.
    """
    new = batch.where("broker IS NOT NULL").select("broker", "landed_at").distinct()
    known = rhythm.select("broker", F.col("first_landed_at").alias("_first"), F.col("last_landed_at").alias("_last"), F.col("deliveries").alias("_n"))
    in_turn = Window.partitionBy("broker").orderBy("last_landed_at")
    later = new.join(known, "broker", "left").where("_last IS NULL OR landed_at > _last").withColumnRenamed("landed_at", "last_landed_at")
    later = later.withColumn("first_landed_at", F.coalesce("_first", F.min("last_landed_at").over(in_turn)))
    later = later.withColumn("deliveries", (F.coalesce("_n", F.lit(0)) + F.row_number().over(in_turn)).cast("bigint"))
    wait = F.expr("2 * _since div (deliveries - 1)")  # twice the usual interval
    due = F.col("last_landed_at") + F.make_dt_interval(secs=(wait / F.lit(1_000_000).cast("decimal(10,0)")).cast("decimal(18,6)"))
    since = later.withColumn("_since", _microseconds(F.col("last_landed_at") - F.col("first_landed_at")))
    timed = since.withColumn("due_at", F.when(F.col("deliveries") > 1, due)).withColumn("alerted", F.lit(False))
    rows = rhythm.unionByName(timed.select(*rhythm.columns))
    clock = F.max("last_landed_at").over(Window.partitionBy())  # over a row per delivery
    followed = rows.withColumn("_next", F.lead("last_landed_at").over(in_turn)).withColumn("_clock", clock)
    late = F.coalesce(~F.col("alerted") & (F.coalesce("_next", "_clock") > F.col("due_at")), F.lit(False))
    kinds = F.array(F.when(F.col("_late"), F.lit(True)), F.when(F.col("_next").isNull(), F.lit(False)))  # an alert, and what to remember
    told = followed.withColumn("_late", late).withColumn(REPORTED, F.explode(F.array_compact(kinds))).withColumn("alerted", F.col("alerted") | F.col("_late"))
    return told.select(*rhythm.columns, REPORTED)


def overdue_broker_alerts(spark: SparkSession, folder: str, memory: str | None = None) -> DataFrame:
    """One alert for each time that a broker was silent for over twice its usual interval."""
    memory = memory or new_folder(spark, "overdue")
    stream = policy_stream(spark, folder).select(broker_of(F.col("feed_file")).alias("broker"), "landed_at")
    run_remembering(stream, overdue, RHYTHM, memory)
    return batches(spark, RHYTHM, memory).where(REPORTED).select("broker", "last_landed_at", "deliveries", "due_at")


# --- policies that only one of two feeds brings --------------------------------------------

ARRIVALS = "source string, policy_number string, landed_at timestamp_ntz, matched boolean"


def unmatched(hours: int = 48) -> Step:
    """Arrivals that the other source did not match within ``hours`` before or after them.

    An arrival is reported once the other source has gone on for longer than that, whichever
    runs ahead, and remembered until then. A row without a policy keeps how far a source is.
    """
    span = F.expr(f"interval '{hours}' hour")

    def step(batch: DataFrame, remembered: DataFrame) -> DataFrame:
        new = batch.select("source", F.trim("policy_number").alias("policy_number"), "landed_at").distinct()
        rows = new.withColumn("matched", F.lit(False)).unionByName(remembered)
        clocks = rows.groupBy("source").agg(F.max("landed_at").alias("landed_at"))
        until = {r["source"]: r["landed_at"] for r in clocks.collect()}  # a row for each source
        arrivals = rows.where("policy_number IS NOT NULL").groupBy("source", "policy_number", "landed_at").agg(F.max("matched").alias("matched"))
        mine = F.col("source") == FEED
        near = []
        for order in (F.col("landed_at").asc(), F.col("landed_at").desc()):
            so_far = Window.partitionBy("policy_number").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
            feed, store = (F.last(F.when(F.col("source") == s, F.col("landed_at")), ignorenulls=True).over(so_far) for s in (FEED, STORE))
            near.append(F.when(mine, store).otherwise(feed))
        before, after = near
        found = F.coalesce(F.col("landed_at") - before <= span, F.lit(False)) | F.coalesce(after - F.col("landed_at") <= span, F.lit(False))
        other = F.when(mine, F.lit(until.get(STORE)).cast("timestamp_ntz")).otherwise(F.lit(until.get(FEED)).cast("timestamp_ntz"))
        judged = arrivals.withColumn("matched", F.col("matched") | found).withColumn("_over", F.coalesce(other > F.col("landed_at") + span, F.lit(False)))
        told = judged.where("NOT (_over AND matched)").withColumnRenamed("_over", REPORTED)
        reached = clocks.select("source", F.lit(None).cast("string").alias("policy_number"), "landed_at", F.lit(True).alias("matched"), F.lit(False).alias(REPORTED))
        return told.unionByName(reached)

    return step


def announced_not_stored(spark: SparkSession, folder: str, memory: str | None = None) -> DataFrame:
    """Policies that arrived in the motor feed but not in the policy store within 48 hours, and
    the reverse, once both streams have ended."""
    memory = memory or new_folder(spark, "announced")
    lines = policy_stream(spark, folder, "feed_lines").where(F.col("feed_file").startswith("file:///landing/motor/"))
    sent = parse_json_lines(lines.select(F.col("line_text").alias("value"), "landed_at"), text_schema("policy_number", corrupt=True))
    feed = sent.select(F.lit(FEED).alias("source"), "policy_number", "landed_at")
    store = policy_stream(spark, folder).select(F.lit(STORE).alias("source"), "policy_number", "landed_at")
    run_remembering(feed.unionByName(store), unmatched(48), ARRIVALS, memory)
    return missing_arrivals(spark, memory)


def missing_arrivals(spark: SparkSession, memory: str, ended: bool = True) -> DataFrame:
    """What was reported so far, and, if both streams have ended, what still waits for a match."""
    rows = batches(spark, ARRIVALS, memory)
    if ended:
        last = rows.agg(F.max(BATCH)).scalar()
        rows = rows.where(F.col(REPORTED) | (F.col(BATCH) == last) & ~F.col("matched"))
    else:
        rows = rows.where(REPORTED)
    return rows.select("source", "policy_number", "landed_at")

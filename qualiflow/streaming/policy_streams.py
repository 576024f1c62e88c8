"""Streaming jobs over the policy feed: hourly failure counts and de-duplication.

Both read the feed's Parquet files as a stream, keep their state in a checkpoint under
the session's checkpoint folder and run until all available input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.report import count_columns, error_map
from ..operators.validate import compile_checks
from ..plans.tables import POLICY_COLUMNS, table
from ..spec import STANDARD_POLICY_RULES
from ..workspace import new_folder

HOUR = "1 hour"
ROW_KEY = "_row_key"


def policy_stream(spark: SparkSession, folder: str, name: str = "policy_records") -> DataFrame:
    """A table's Parquet file(s) in ``folder`` read as a stream with the table's schema."""
    schema = table(spark, folder, name).schema
    return (
        # The pattern matches the table itself, be it one file or a folder of part files.
        spark.readStream.schema(schema).parquet(f"{folder}/{name}.parque[t]")
    )


def hourly_error_counts(stream: DataFrame, rules=STANDARD_POLICY_RULES, time_column: str = "landed_at") -> DataFrame:
    """Per one-hour window of ``time_column``, the occurrences of each failure message.

    The state is one row per window (rule counts), not per message or row; no watermark is
    set, so no row is ever dropped as late.
    """
    checked, checks = compile_checks(stream, rules)
    return checked.groupBy(F.window(time_column, HOUR)["start"].alias("window_start")).agg(*count_columns(checks)).select(
        "window_start", error_map(checks).alias("error_types")
    )


def run_to_folder(df: DataFrame, mode: str, target: str, checkpoint: str) -> None:
    """Run a stream over all available input into a Parquet folder, then stop.

    ``append`` uses the exactly-once file sink; ``complete`` replaces the folder with the
    full result after each batch. Progress and state stay in ``checkpoint``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite" if mode == "complete" else "append").parquet(target)

    if mode == "append":
        q = df.writeStream.format("parquet").option("path", target)
    else:
        q = df.writeStream.outputMode(mode).foreachBatch(write)
    q.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def streaming_hourly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failure messages counted per landing hour while the feed streams in."""
    work = new_folder(spark, "hourly_errors")
    counts = hourly_error_counts(policy_stream(spark, folder))
    run_to_folder(counts, "complete", work + "/out", work + "/checkpoint")
    return spark.read.parquet(work + "/out").select("window_start", F.explode("error_types").alias("error", "count"))


def dedup_key(stream: DataFrame, columns=POLICY_COLUMNS) -> tuple[DataFrame, list[str]]:
    """Add a SHA-256 of the compared columns, which is all that the state keeps of a row.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    types = dict(stream.dtypes)
    values = [(F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c)).cast("string").alias(f"c{i}") for i, c in enumerate(columns)]
    return stream.withColumn(ROW_KEY, F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))), [ROW_KEY]


def drop_redelivered(
    stream: DataFrame,
    columns=POLICY_COLUMNS,
    event_time: str = "landed_at",
    horizon: str | None = None,
) -> DataFrame:
    """Each distinct row once, when first seen; seen rows are kept in checkpointed state.

    Without ``horizon`` the state keeps every distinct row, so no row is ever dropped. With
    a ``horizon`` (for example "7 days") a watermark on ``event_time``, which is one of the
    compared columns, lets the state forget rows older than the horizon; rows arriving later
    than that are dropped, so use it only where files land in order within the horizon.
    """
    keyed, keys = dedup_key(stream, columns)
    if horizon is not None:
        # Watermarks need a zone-aware timestamp; the copy is a function of the event time,
        # so adding it to the compared columns changes nothing about which rows are equal.
        keyed = keyed.withColumn("_event_time", F.col(event_time).cast("timestamp")).withWatermark("_event_time", horizon)
        keys = [*keys, "_event_time"]
    return keyed.dropDuplicates(keys).select(*columns)


def streaming_dedup_records(spark: SparkSession, folder: str) -> DataFrame:
    """The policy feed streamed with re-delivered identical rows dropped."""
    work = new_folder(spark, "dedup")
    run_to_folder(drop_redelivered(policy_stream(spark, folder)), "append", work + "/out", work + "/checkpoint")
    return spark.read.parquet(work + "/out")

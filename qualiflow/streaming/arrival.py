"""Incremental ingestion: run a dataflow on files as they land, each file once.

The file source keeps the list of files it has read in the query's checkpoint, so a
restart reads only files not yet processed, and a file landing again under the same name
is not read again. ``foreachBatch`` is at-least-once, so every batch overwrites its own
``batch_id=N`` folder in each sink: a replayed batch replaces its earlier output instead
of duplicating it. Lineage is captured on the stream, before the callback.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..operators.report import count_columns, error_map
from ..operators.validate import compile_checks
from ..plans.dataflow import prepare, uri_mapper, write_prepared
from ..sources.readers import with_lineage, parse_json_lines
from ..spec import Dataflow

log = logging.getLogger(__name__)


# Files per micro-batch: bounds what one batch reads and keeps while both sinks are written.
MAX_FILES_PER_BATCH = 1000


def stream_source(
    spark: SparkSession, spec: Dataflow, path: str, schema: StructType, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """The spec's source as a stream with a declared schema and lineage captured at the scan.

    At most ``max_files`` new files go into one micro-batch; a backlog is worked off in
    several batches (``availableNow`` honours the limit)."""
    fmt = spec.reader_format
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
    )
    if fmt == "json":
        lines = spark.readStream.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files).text(path)
        return parse_json_lines(with_lineage(lines), schema)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        df = reader.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)
    return with_lineage(df)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def ingest_on_arrival(
    spark: SparkSession,
    spec: Dataflow,
    schema: StructType,
    checkpoint: str,
    root: str | None = None,
    source: str | None = None,
    clock=None,
    wait: bool = True,
    max_files: int = MAX_FILES_PER_BATCH,
):
    """Process every file that has landed and not been processed yet, then stop.

    Each micro-batch is validated, enriched and written as the batch job does, with its
    own run time, into ``batch_id=N`` folders of the OK, KO and report sinks.
    Returns the finished (or, with ``wait=False``, running) streaming query.
    """
    spec.check_runnable()
    where = uri_mapper(root)
    clock = clock or (lambda: datetime.now(timezone.utc))
    stream = stream_source(spark, spec, source or where(spec.source_path), schema, max_files)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            prepared = prepare(batch, spec.rules, spec.flags, clock())
            write_prepared(
                spark,
                prepared,
                _batch_folder(where(spec.ok_sink), batch_id),
                _batch_folder(where(spec.ko_sink), batch_id),
                _batch_folder(where(spec.report_path), batch_id),
                spec.writer_format,
            )
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def running_quality_report(
    spark: SparkSession,
    spec: Dataflow,
    schema: StructType,
    checkpoint: str,
    report_path: str,
    root: str | None = None,
    source: str | None = None,
    wait: bool = True,
    max_files: int = MAX_FILES_PER_BATCH,
):
    """Keep running totals (loaded, valid, invalid, message map) over landed files.

    The totals are streaming aggregation state in the checkpoint, so they survive restarts
    and count each file once; after every batch the report folder is replaced by the
    current totals.
    """
    where = uri_mapper(root)
    stream = stream_source(spark, spec, source or where(spec.source_path), schema, max_files)
    checked, checks = compile_checks(stream, spec.rules)
    totals = checked.agg(*count_columns(checks)).select(
        "records_loaded", "valid", "invalid", error_map(checks).alias("error_types")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").json(report_path)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query

"""Running a dataflow spec end to end: read, validate, split, enrich, write, report.

The plan is one annotated frame per side::

    scan + lineage -> backfill -> rules -> run time, lineage, ID -+-> OK -> plate, band -> sink
                                                                 +-> KO -> sink
                                                                 +-> report -> sink (last)

Each row sink keeps its side of the source and writes in parallel; the two row sinks run
as concurrent jobs, and the report is written after both. Each sink reads the source for
itself, so a run needs no room for a copy of it. The report needs no pass of its own: the counts are gathered as metrics of the two
writes (``DataFrame.observe``), which Spark applies once per successful task, so retried
tasks or lost executors do not double count. Overlapping paths and unknown formats are
refused before anything is read or written.
"""

from __future__ import annotations

import logging
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.enrich import enrich, format_run_time
from ..operators.report import REPORT_SCHEMA, messages, report_from_counts
from ..operators.validate import Check, validate
from ..sinks.writers import refuse_overlaps, write_report, write_rows
from ..sources.readers import CORRUPT, read_source, read_written
from ..spec import Dataflow, Flags, Rule, SpecError

log = logging.getLogger(__name__)

OUTCOME = "outcome"


@dataclass(frozen=True)
class Prepared:
    """The lazy plans of one run: enriched OK and KO rows and the compiled checks."""

    ok: DataFrame
    ko: DataFrame
    checks: tuple[Check, ...]
    run_date: str

    def rows(self) -> DataFrame:
        """OK and KO rows together with an ``outcome`` column; KO rows have no band."""
        return self.ok.withColumn(OUTCOME, F.lit("OK")).unionByName(
            self.ko.withColumn(OUTCOME, F.lit("KO")), allowMissingColumns=True
        )


def prepare(df: DataFrame, rules: Sequence[Rule], flags: Flags, run_time: datetime | str | None = None) -> Prepared:
    """Validate and enrich ``df`` (lazily); the input may carry the hidden lineage column."""
    run_date = format_run_time(run_time)
    v = validate(df, rules)
    ok, ko = enrich(v.ok, v.ko, flags, run_date)
    return Prepared(ok, ko, v.checks, run_date)


def write_prepared(
    spark: SparkSession,
    prepared: Prepared,
    ok_path: str,
    ko_path: str,
    report_path: str | None,
    fmt: str | None,
    by: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Write OK and KO, then the report built from the writes' metrics; returns the report.

    ``by`` names columns whose values become subfolders of both row sinks. Rows of one subfolder
    are brought together first, in as many tasks as they need, unless they are ``gathered``.
    """
    ok = prepared.ok.hint("rebalance", *[F.col(c) for c in by]) if by and not gathered else prepared.ok
    ko = prepared.ko if gathered else prepared.ko.hint("rebalance", *[F.col(c) for c in by])
    tag = uuid.uuid4().hex[:10]
    ok_obs = Observation(f"ok_{tag}")
    ko_obs = Observation(f"ko_{tag}")
    checks = prepared.checks
    ko_metrics = [F.count(F.lit(1)).alias("rows")] + [
        # Enrichment can replace a checked column, so failures are read from the messages.
        F.count_if(F.array_contains("validation_errors", c.message)).alias(f"f{i}") for i, c in enumerate(checks)
    ]
    if report_path is not None:
        # An earlier run's report must not outlive its rows.
        write_report(spark.createDataFrame([], REPORT_SCHEMA), report_path)
    # The two row sinks are independent jobs: they run at the same time and share the
    # executors; the report waits for both.
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(write_rows, ok.observe(ok_obs, F.count(F.lit(1)).alias("rows")), ok_path, fmt, by=by),
            # Rejected rows are a small share of every input split; rebalancing lets adaptive
            # execution write them as files of the advisory size instead of one small file
            # per split. The metrics sit above that shuffle, in the write's result stage,
            # where Spark applies each task's counts exactly once.
            pool.submit(write_rows, ko.observe(ko_obs, *ko_metrics), ko_path, fmt, by=by),
        ]
        for f in done:
            f.result()
    ok_m, ko_m = ok_obs.get, ko_obs.get
    failures = {m: 0 for m in messages(checks)}
    for i, c in enumerate(checks):
        failures[c.message] += int(ko_m.get(f"f{i}") or 0)
    report = report_from_counts(spark, prepared.run_date, ok_m.get("rows") or 0, ko_m.get("rows") or 0, failures)
    if report_path is not None:
        write_report(report, report_path)
    return report


@dataclass
class RunResult:
    dataflow: str
    status: str
    rows: DataFrame | None = None
    report: DataFrame | None = None
    error: str | None = None


def uri_mapper(root: str | None) -> Callable[[str], str]:
    """Map spec URIs into ``root``: ``file:///lake/x/`` becomes ``<root>/lake/x/``, and
    ``s3://lake/x/`` does too, so that buckets stay apart.

    With no root, URIs are used as they are.
    """
    if root is None:
        return lambda u: u

    base = root.rstrip("/")

    def mapped(uri: str) -> str:
        return base + "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", uri).lstrip("/")

    return mapped


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path, as the file system that holds it spells it."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(name).toString()


def read_dataflow_source(
    spark: SparkSession, spec: Dataflow, path: str, json_schema=None
) -> DataFrame:
    """Read a spec's source with lineage captured at the scan.

    JSON values are read as the text they were written with, so type rules judge the
    sender's spelling and the column types do not depend on which files a run sees.
    """
    return read_source(spark, path, spec.reader_format, schema=json_schema, lineage=True, values_as_text=True)


def run_dataflow(
    spark: SparkSession,
    spec: Dataflow,
    run_time: datetime | str | None = None,
    root: str | None = None,
    source: str | DataFrame | None = None,
    source_schema: StructType | None = None,
    persist: bool = False,
) -> RunResult:
    """Run one spec: refuse unsafe specs, read, validate, enrich, write OK, KO, then the report.

    ``root`` re-roots the spec's URIs (for example into a scratch or test folder);
    ``source`` replaces the spec's source with another path or an already-read frame.
    ``source_schema`` declares the JSON source's fields (all read as text), which skips the
    schema inference pass over the data. ``persist`` keeps the parsed source in memory and on
    disk between the two row sinks, for small sources that are slow to parse.
    Returns the rows written (with ``outcome``) as a lazy frame and the report.
    """
    spec.check_runnable()
    where = uri_mapper(root)
    run_date = format_run_time(run_time)
    sinks = {"ok": spec.ok_sink, "ko": spec.ko_sink, "report": spec.report_path}
    path = None if isinstance(source, DataFrame) else source if source is not None else where(spec.source_path)
    refuse_overlaps({k: qualified(spark, where(v)) for k, v in sinks.items()}, {"source": path and qualified(spark, path)})
    if path is None:
        df = source
    else:
        df = read_dataflow_source(spark, spec, path, source_schema)
    if persist:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prepared = prepare(df, spec.rules, spec.flags, run_date)
        report = write_prepared(
            spark, prepared, where(spec.ok_sink), where(spec.ko_sink), where(spec.report_path), spec.writer_format
        )
    finally:
        if persist:
            df.unpersist()
    # The rows returned are read back from what was written, with the written schema,
    # instead of being parsed, validated and hashed again.
    fmt = spec.writer_format
    ok = read_written(spark, where(spec.ok_sink), fmt, prepared.ok.schema).withColumn(OUTCOME, F.lit("OK"))
    ko = read_written(spark, where(spec.ko_sink), fmt, prepared.ko.schema).withColumn(OUTCOME, F.lit("KO"))
    return RunResult(spec.name, "done", ok.unionByName(ko, allowMissingColumns=True), report)


def refusal_reason(spec: Dataflow) -> str | None:
    """Why a spec must not run, or None."""
    try:
        spec.check_runnable()
    except SpecError as e:
        return str(e)
    return None


SUMMARY_SCHEMA = "dataflow string, status string, records_loaded bigint, valid bigint, invalid bigint, error_types map<string,bigint>"


def run_all_dataflows(
    spark: SparkSession,
    specs: Sequence[Dataflow],
    run_time: datetime | str | None = None,
    root: str | None = None,
    sources: dict[str, str] | None = None,
    max_parallel: int = 4,
) -> DataFrame:
    """Run every spec with one shared run time; one summary row per spec.

    A refused spec (unknown source format, overlapping paths) writes nothing and has NULL
    counts; a failing spec is reported as ``failed`` and does not stop the others. Specs
    are independent, so up to ``max_parallel`` of them run at once: their jobs share the
    cluster instead of leaving it idle while the Spark driver plans each run.
    """
    run_date = format_run_time(run_time)

    def one(spec: Dataflow):
        reason = refusal_reason(spec)
        if reason is not None:
            log.warning("refused: %s", reason)
            return (spec.name, "refused", None, None, None, None)
        try:
            res = run_dataflow(spark, spec, run_date, root, (sources or {}).get(spec.name))
            r = res.report.first()
            return (spec.name, "done", r["records_loaded"], r["valid"], r["invalid"], r["error_types"])
        except Exception:  # one failing spec must not stop the others
            log.exception("dataflow %s failed", spec.name)
            return (spec.name, "failed", None, None, None, None)

    with ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        out = list(pool.map(one, specs))
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


__all__ = [
    "CORRUPT",
    "OUTCOME",
    "Prepared",
    "REPORT_SCHEMA",
    "RunResult",
    "prepare",
    "read_dataflow_source",
    "refusal_reason",
    "run_all_dataflows",
    "run_dataflow",
    "uri_mapper",
    "write_prepared",
]

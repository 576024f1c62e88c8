"""Sinks: JSON Lines and Parquet folders, compaction, OK/KO routing and the report.

Every sink is a normal Spark output folder written in parallel; ``mode`` is a real save
mode. Compaction to a fixed number of files is opt-in and uses ``repartition`` so the work
before the write stays parallel.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.validate import quote
from ..spec import SpecError, paths_overlap
from ..sources.readers import TIMESTAMP_NTZ_FORMAT
from .packed import dealt_lines

log = logging.getLogger(__name__)

SINK_FORMATS = ("json", "parquet")


def sink_format(fmt: str | None) -> str:
    """parquet in any letter case, else json (the default and the fallback, with a warning)."""
    name = (fmt or "json").lower()
    if name not in SINK_FORMATS:
        log.warning("sink format %r is not supported; writing JSON Lines", fmt)
        return "json"
    return name


def write_rows(
    df: DataFrame,
    path: str,
    fmt: str | None = "json",
    mode: str = "overwrite",
    files: int | None = None,
    by: Sequence[str] = (),
) -> None:
    """Write ``df`` to a folder. JSON Lines leave NULL fields out of each object.

    ``files`` compacts the output to exactly that many data files; ``by`` names columns
    whose values become subfolders.
    """
    if df is None:
        return
    name = sink_format(fmt)
    options = {"timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "ignoreNullFields": "true"}
    if files is not None and name == "json" and not by:
        # Rows become text where they are; the few tasks that write the files only write lines.
        lines = df.select(F.to_json(F.struct(*[F.col(quote(c)) for c in df.columns]), options).alias("value"))
        dealt_lines(lines, files).write.mode(mode).option("maxRecordsPerFile", 0).text(path)
        return
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode).partitionBy(*by)
    if files is not None:
        writer = writer.option("maxRecordsPerFile", 0)
    if name == "json":
        writer.options(**options).json(path)
    else:
        # Ingestion IDs are most of a row; zstd halves their hexadecimal digits, the default doesn't.
        writer.option("compression", "zstd").parquet(path)


def refuse_overlaps(sinks: Mapping[str, str | None], sources: Mapping[str, str | None] | None = None) -> None:
    """Raise SpecError if any sink equals, contains or lies inside another sink or a source."""
    named = [(k, v) for k, v in sinks.items() if v is not None]
    srcs = [(k, v) for k, v in (sources or {}).items() if v is not None]
    problems = []
    for i, (name, path) in enumerate(named):
        for other, opath in named[i + 1:] + srcs:
            if paths_overlap(path, opath):
                problems.append(f"{name}={path} overlaps {other}={opath}")
    if problems:
        raise SpecError("; ".join(problems))


def route_ok_ko(
    ok: DataFrame,
    ko: DataFrame,
    ok_path: str,
    ko_path: str,
    fmt: str | None = "json",
    source_path: str | None = None,
) -> None:
    """Write OK and KO rows to two folders, each replacing its previous content.

    Overlapping paths are refused before anything is written; the two writes run as
    concurrent jobs.
    """
    refuse_overlaps({"ok": ok_path, "ko": ko_path}, {"source": source_path})
    with ThreadPoolExecutor(max_workers=2) as pool:
        for f in [pool.submit(write_rows, ok, ok_path, fmt), pool.submit(write_rows, ko, ko_path, fmt)]:
            f.result()


def write_report(report: DataFrame, path: str) -> None:
    """Store a quality report as a one-file JSON table, replacing the folder's content.

    Write it after the row sinks: a present report marks a finished run.
    """
    # A report is one row: coalescing avoids a shuffle and still gives a single file.
    write_rows(report.coalesce(1), path, "json")

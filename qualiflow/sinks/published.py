"""Runs whose accepted rows, rejected rows and report become visible together.

Each run writes to folders of its own, ``ok``, ``ko`` and ``report`` under its number, and
counts once its name stands in ``complete``. Readers go by that list, so they see a whole
run or the one before it, never a mixture; a run that fails leaves nothing they can see.
Nothing is overwritten or removed. One run at a time may write to a store.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

if TYPE_CHECKING:
    from ..plans.dataflow import Prepared

RUN = "published_run"


class PublishedRuns:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, part: str, run: int) -> str:
        """Where a run keeps one part: "ok", "ko" or "report"."""
        return f"{self.path}/{part}/{RUN}={run}"

    def _runs(self, part: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n.split("=")[1]) for n in names if n.startswith(RUN + "="))

    def complete(self) -> list[int]:
        """Numbers of the runs that finished, oldest first."""
        return self._runs("complete")

    def publish(self, prepared: Prepared, by: Sequence[str] = (), gathered: bool = False) -> int:
        """Write a run, its report last, and make it visible; ``by`` partitions its rows, which
        are ``gathered`` if those of one folder are together already."""
        from ..plans.dataflow import write_prepared

        # Every run that began has a report folder, so a failed run's number isn't used again.
        run = max(self._runs("report"), default=0) + 1
        ok, ko, report = (self.folder(part, run) for part in ("ok", "ko", "report"))
        write_prepared(self.spark, prepared, ok, ko, report, "parquet", by=by, gathered=gathered)
        name = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder("complete", run))
        name.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(name, False).close()
        return run

    def rows(self, side: str, schema: StructType, runs: Sequence[int]) -> DataFrame:
        """One side ("ok" or "ko") of some complete runs, with the number of each row's run."""
        schema = StructType([*schema.fields]).add(RUN, IntegerType())
        if not runs:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/{side}")
        return reader.parquet(*[self.folder(side, r) for r in runs])

    def report(self, run: int) -> DataFrame:
        from ..operators.report import REPORT_SCHEMA

        return self.spark.read.schema(REPORT_SCHEMA).json(self.folder("report", run))

    def newest(self, prepared: Prepared, by: str) -> DataFrame:
        """Both sides of all complete runs, with ``outcome``. Of each value of ``by`` only the rows
        of the last run that brought it count, also where one side has none there now."""
        runs = self.complete()
        ok = self.rows("ok", prepared.ok.schema, runs).withColumn("outcome", F.lit("OK"))
        ko = self.rows("ko", prepared.ko.schema, runs).withColumn("outcome", F.lit("KO"))
        rows = ok.unionByName(ko, allowMissingColumns=True)
        last = rows.groupBy(by).agg(F.max(RUN).alias(RUN))
        return rows.join(F.broadcast(last), [by, RUN], "left_semi").drop(RUN)  # one row for each folder

"""Merging batches into a table keyed by one column, keeping the latest version of each key.

"Latest" is the greatest row by a list of ordering columns (NULL lowest, NaN above every
number), so the merge is a commutative, associative and idempotent ``max``: merging
batches in any order, or merging a batch twice, gives the same table. The max is a
partial aggregate, so a key holding a third of all rows costs one row per task.

``KeyedTable`` stores the table as numbered Parquet snapshots in one folder; a merge writes
the next snapshot and a snapshot counts once Spark has committed it (``_SUCCESS``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .validate import quote

LATEST = "_latest"


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the row that sorts last by ``order`` and then by all other
    columns. Column order is kept."""
    cols = df.columns
    rest = [c for c in cols if c != key and c not in order]
    ranked = F.struct(*[F.col(quote(c)) for c in [*order, *rest]])
    return (
        df.where(F.col(quote(key)).isNotNull())
        .groupBy(quote(key))
        .agg(F.max(ranked).alias(LATEST))
        .select(*[F.col(quote(key)) if c == key else F.col(f"{LATEST}.{quote(c)}").alias(c) for c in cols])
    )


class KeyedTable:
    """A keyed table kept as versioned Parquet snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = list(order)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _listed(self) -> list[tuple[int, bool]]:
        """(number, committed) of every snapshot folder, ascending."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                out.append((int(name[2:]), committed))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed snapshot numbers, ascending."""
        return [n for n, committed in self._listed() if committed]

    def _version_path(self, n: int) -> str:
        return f"{self.path}/v={n:08d}"

    def read(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(self._version_path(v[-1])) if v else None

    def merge(self, batch: DataFrame) -> DataFrame:
        """Insert new keys and replace older versions; returns the new snapshot."""
        current = self.read()
        merged_input = batch if current is None else current.unionByName(batch.select(*current.columns))
        # A merge that died before committing leaves a folder without _SUCCESS; it is never
        # read and its number is skipped.
        listed = self._listed()
        nxt = self._version_path((listed[-1][0] if listed else 0) + 1)
        latest_per_key(merged_input, self.key, self.order).write.mode("errorifexists").option("compression", "zstd").parquet(nxt)
        return self.spark.read.parquet(nxt)

"""Groups of rows in tasks: whole ones, and large ones as pairs of blocks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import kept
from .star_components import star_components

#: Of a large group, one block's worth of rows divided by this goes to all of its blocks.
SHARED_PART = 10


def large_in_blocks(rows: DataFrame, keys: list[str], row_id: str, most: int) -> DataFrame:
    """Deal each group of ``keys`` out so that any two of its rows meet in one task.

    Adds _x and _y, a pair of blocks, and _block, the row's own. A group of at most ``most``
    rows is one block. A larger one is divided by a hash of the row's id, and each row goes
    to every pair that has its block: no task gets more than two blocks, however large the
    group. Only large groups are looked up, which are few.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    sizes = kept(sizes.select(*keys, F.ceil(F.col("_n") / most).cast("int").alias("_blocks")), "large-groups")
    dealt = rows.join(sizes, keys, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", _part("_blocks", row_id))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return dealt.withColumn("_x", F.least("_block", "_other")).withColumn("_y", F.greatest("_block", "_other")).drop("_blocks", "_other")


def _part(count: str, row_id: str = "id") -> Column:
    return F.pmod(F.xxhash64(row_id), F.col(count)).cast("int")


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``work`` on each group's rows. Groups are dealt by a shuffle and come one after
    the other, so a task holds one group and an Arrow batch, and small groups cost little."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
            change = np.zeros(max(0, table.num_rows - 1), bool)
            for k in keys:
                values = table.column(k).to_numpy()
                change |= values[1:] != values[:-1]
            edges = np.concatenate([[0], np.flatnonzero(change) + 1]).tolist()
            for start, end in zip(edges, edges[1:], strict=False):
                if (out := work(table.slice(start, end - start))) is not None:
                    yield out
            rest = table.slice(edges[-1])
        if rest is not None and rest.num_rows and (out := work(rest)) is not None:
            yield out

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def map_whole_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Run ``work`` on many groups at a time, which suits small ones. It gets their rows and
    the number of each row's group; no group is cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            parts = [] if rest is None else [rest]
            if batch is not None:
                parts.append(pa.Table.from_batches([batch]))
            if not parts:
                return
            table = pa.concat_tables(parts).combine_chunks()
            change = np.zeros(table.num_rows, bool)
            for k in keys:
                values = table.column(k).to_numpy()
                change[1:] |= values[1:] != values[:-1]
            group = np.cumsum(change)
            end = len(group) if batch is None else int(np.searchsorted(group, group[-1])) if len(group) else 0
            if end:
                yield from work(table.slice(0, end), group[:end]).to_batches()
            rest = table.slice(end)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def spanning_links(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> pa.RecordBatch | None:
    """Links (u, v) that connect what is connected by ``alike``, one for each row but the
    first of a component. ``alike(i, others)`` says which others are linked with row i; it
    is not asked about rows that are already known to be connected."""
    left = np.arange(len(ids))
    u: list[int] = []
    v: list[int] = []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        root = ids[queue[0]]
        while queue and len(left):
            i = queue.pop()
            near = alike(i, left)
            found = left[near]
            queue.extend(found)
            left = left[~near]
            u.extend(ids[found].tolist())
            v.extend([int(root)] * len(found))
    return pa.record_batch([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"]) if u else None


def group_components(
    rows: DataFrame, key: str, most: int, work: Callable[[pa.Table], pa.RecordBatch | None], weight: str | None = None, carried: DataFrame | None = None
) -> DataFrame:
    """(node, component) for the ids that ``work`` links within groups of ``key``, as
    :func:`star_components` gives them. ``carried`` has further columns for each id.

    A group that weighs at most ``most`` (rows, or the sum of ``weight``) is compared in one
    task. A larger one is divided into blocks, and a few of its rows go to all blocks, so
    that copies are joined through them. Only what is then still apart from the group's main
    component is compared with the whole group, again in blocks. So no link between
    components is lost, and a group of copies costs in proportion to its size.
    """
    heavy = F.lit(1) if weight is None else F.col(weight)
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.sum(heavy).alias("_weight")).where("_n > 1")
    sizes = kept(sizes.select(key, F.ceil(F.col("_weight") / most).cast("int").alias("_blocks")), "group-sizes")

    def links(dealt: DataFrame) -> DataFrame:
        return map_groups(dealt if carried is None else dealt.join(carried, "id"), [key, "_x", "_y"], work, "u long, v long")

    blocks = F.sequence(F.lit(0), F.col("_blocks") - 1)
    everywhere = F.pmod(F.xxhash64(F.lit(1), "id"), F.col("_blocks") * SHARED_PART) == 0
    place = F.when((F.col("_blocks") > 1) & everywhere, blocks).otherwise(F.array(_part("_blocks")))
    found = star_components(links(rows.join(sizes, key).withColumns({"_x": F.explode(place), "_y": F.lit(0)}).drop("_blocks")))
    large = sizes.where("_blocks > 1")
    if large.isEmpty():
        return found
    members = rows.join(large, key).join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = members.groupBy(key, "component").agg(F.sum(heavy).alias("_weight"))
    main = parts.groupBy(key).agg(F.max_by("component", F.struct("_weight", "component")).alias("_main"), (F.sum("_weight") - F.max("_weight")).alias("_apart"))
    main = kept(main.where("_apart > 0").select(key, "_main", F.ceil(F.col("_apart") / most).cast("int").alias("_columns")), "main-components")
    # Cells of a grid: every row has a line of them, and a row that is apart a column too.
    line = F.transform(F.sequence(F.lit(0), F.col("_columns") - 1), lambda y: F.struct(_part("_blocks").alias("x"), y.alias("y")))
    column = F.transform(blocks, lambda x: F.struct(x.alias("x"), _part("_columns").alias("y")))
    cells = F.when(F.col("component") == F.col("_main"), line).otherwise(F.array_union(line, column))
    dealt = members.join(main, key).withColumn("_cell", F.explode(cells)).withColumns({"_x": F.col("_cell.x"), "_y": F.col("_cell.y")})
    further = links(dealt.drop("_cell", "_blocks", "_columns", "_main", "component"))
    return star_components(further.unionByName(found.select(F.col("node").alias("u"), F.col("component").alias("v"))))

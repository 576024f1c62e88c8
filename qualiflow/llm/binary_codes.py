"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that puts the bits of a vector's signs in balance. Codes are split
into substrings, and each substring is a table: vectors that agree in one meet there. Further
rotations give further tables, as many as the wanted share of pairs needs. Only short codes
travel to the tables, where Hamming distances rule out most that meet by chance; the vectors
of those left are fetched afterwards, and their exact cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import large_in_blocks, map_groups, map_whole_groups
from .staging import kept, known_id, shown_id
from .star_components import star_components

#: Vectors that the rotations are learned from at most; the codes cover all.
TRAINING_ROWS = 10_000
TRAINING_STEPS = 30
#: Share of pairs at exactly the smallest cosine that the tables find; closer ones meet more often.
RECALL = 0.98
BLOCK = 1_500
#: Substrings that make up the short code which each vector takes along to every table.
SHORT_CODE = 8
#: Standard errors by which a Hamming distance may exceed what the widest angle explains.
LEEWAY = 6


def learn_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Iterative quantisation: turn the vectors so that they lie close to their signs."""
    dims = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
    for _ in range(TRAINING_STEPS):
        left, _, right = np.linalg.svd(np.where(vectors @ rotation >= 0, 1.0, -1.0).T @ vectors)
        rotation = (left @ right).T
    return rotation


def table_plan(rows: int, dims: int, cosine: float, spread: float = 1.0) -> tuple[int, int]:
    """Bits of a substring and number of tables.

    A substring has about as many values as there are vectors, so a table's buckets stay
    small at any size. Two vectors at an angle differ in a bit with the angle's share of
    180 degrees, which says how many tables the wanted recall takes. The angle is the one
    seen from the centre, from which the vectors' mean squared distance is ``spread``: the
    more the vectors have in common, the wider it is. Where that takes as many tables as
    there are vectors, one table without bits compares all pairs for less.
    """
    bits = min(dims, 32, max(6, math.ceil(math.log2(max(rows, 2)))))
    centred = max(0.0, 1 - (1 - cosine) / max(spread, 1 - cosine, 1e-12))
    same = (1 - math.acos(centred) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - same)) if same < 1 else 1
    return (bits, tables) if tables < rows else (0, 1)


def unit_vectors(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter lists are padded with zeros."""
    lists = column.cast(pa.list_(pa.float64()))
    ends = np.asarray(lists.offsets)
    values = lists.values.to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), dims))
    size = np.diff(ends)
    out[np.repeat(np.arange(len(lists)), size), np.arange(ends[-1] - ends[0]) - np.repeat(ends[:-1] - ends[0], size)] = values[ends[0] : ends[-1]]
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of very large or small values stay in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _widest_share(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Share of 180 degrees that two vectors at ``cosine`` or more span at most, seen from the
    centre, to which their distances are ``a`` and ``b``."""
    seen = (a * a + b * b - 2 * (1 - cosine)) / np.maximum(2 * a * b, 1e-12)
    return np.arccos(np.clip(seen, -1, 1)) / math.pi


def _close_codes(cosine: float, bits: int):
    """Rows that have another one in their group at a small enough Hamming distance, unless
    the short codes show that the two met in an earlier table."""

    def close(rows: pa.Table, group: np.ndarray) -> pa.Table:
        codes = rows.column("code").combine_chunks().flatten().to_numpy().view(np.uint32).reshape(len(group), -1)
        table, block, x, y, radius = (rows.column(c).to_numpy() for c in ("table", "_block", "_x", "_y", "radius"))
        places = np.arange(codes.shape[1])
        near = np.zeros(len(group), bool)
        i = np.arange(len(group))
        for step in range(1, len(group)):  # each row with the one that many places on
            i = i[: np.searchsorted(i, len(group) - step)]
            i = i[group[i] == group[i + step]]
            if not len(i):
                break
            j = i + step
            differing = codes[i] ^ codes[j]
            share = _widest_share(radius[i], radius[j], cosine)
            size = bits * len(places)
            fits = np.bitwise_count(differing).sum(axis=1) <= size * share + LEEWAY * np.sqrt(size * share * (1 - share))
            fits &= (x[i] == y[i]) | (block[i] != block[j])
            fits &= ~((differing == 0) & (places < table[i][:, None])).any(axis=1)
            near[i[fits]] = near[j[fits]] = True
        return rows.select(["table", "word", "_x", "_y", "_block", "id"]).filter(pa.array(near))

    return close


def _block_links(cosine: float, dims: int):
    def links(group: pa.Table) -> pa.RecordBatch:
        group = group.combine_chunks()
        vectors = unit_vectors(group.column("vector").chunk(0), dims)
        words = group.column("words").chunk(0).flatten().to_numpy().reshape(len(vectors), -1)
        block, copies, ids = (group.column(c).to_numpy() for c in ("_block", "copies", "id"))
        linked = vectors @ vectors.T >= cosine
        np.fill_diagonal(linked, False)
        if group.column("_x")[0] != group.column("_y")[0]:
            linked &= block[:, None] != block[None, :]
        # A pair counts in the first table in which it meets.
        for t in range(int(group.column("table")[0].as_py())):
            linked &= words[:, t][:, None] != words[:, t][None, :]
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pa.record_batch([pa.array(ids), pa.array(linked @ copies), pa.array(root)], names=["id", "links", "root"])

    return links


def linked_vectors(rows: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The group of near-duplicates that each vector belongs to.

    Returns a row per input row: vec_id, n_links (other vectors at ``cosine`` or more that
    the tables find), component_id (the smallest vec_id that links reach) and kept (whether
    that is the vector itself). No link is below ``cosine``.

    Vectors that are null, empty, zero, or hold null or non-finite components link with
    nothing. A shorter vector counts as padded with zeros. Repeated rows link with each
    other, rows without an id come after all others, and other columns are not carried.
    """
    vector = F.col(vector_col)
    if dict(rows.dtypes)[vector_col] != "array<float>":
        vector = vector.cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    given = rows.select(known_id(id_col).alias("id"), F.when(F.coalesce(fine, F.lit(False)), vector).alias("vector"))
    # Equal vectors are one class, which two hashes name; later joins carry only the name.
    name = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))
    given = given.withColumn("name", F.when(F.col("vector").isNotNull(), name))
    classes = given.where("vector IS NOT NULL").groupBy("name", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = kept(classes, "vectors")
    count, dims = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = classes.orderBy(F.xxhash64("name")).limit(TRAINING_ROWS).select("vector").toArrow().column(0).combine_chunks()
    if isinstance(sample, pa.ChunkedArray):
        sample = sample.chunk(0) if sample.num_chunks else pa.array([], sample.type)
    known = unit_vectors(sample, dims) if len(sample) else np.zeros((0, dims))
    centre = known.mean(axis=0) if len(known) else np.zeros(dims)
    spread = float(np.square(known - centre).sum(axis=1).mean()) if len(known) else 1.0
    bits, tables = table_plan(count, dims, cosine, spread)
    per_rotation = dims // max(bits, 1)
    rotations = np.stack([learn_rotation(known - centre, seed) for seed in range(-(-tables // per_rotation))])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.int64(1) << np.arange(bits)
        for batch in batches:
            off = unit_vectors(batch.column("vector"), dims) - centre
            words = np.stack([(off @ r[:, k * bits : (k + 1) * bits] >= 0) @ weights for r in rotations for k in range(per_rotation)], axis=1)[:, :tables]
            ends = pa.array((np.arange(len(words) + 1) * tables).astype(np.int32))
            flat = pa.array(words.astype(np.uint32).view(np.int32).ravel())
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(ends, flat), pa.array(np.linalg.norm(off, axis=1))], names=["id", "words", "radius"])

    coded = kept(classes.select("id", "vector").mapInArrow(code, "id long, words array<int>, radius double"), "codes")
    met = coded.select("id", "radius", F.slice("words", 1, SHORT_CODE).alias("code"), F.posexplode("words").alias("table", "word"))
    group = ["table", "word", "_x", "_y"]
    close = map_whole_groups(
        large_in_blocks(met, ["table", "word"], "id", BLOCK), group, _close_codes(cosine, bits), "table int, word int, _x int, _y int, _block int, id long"
    )
    candidates = kept(close, "candidates").join(coded.select("id", "words"), "id").join(classes.select("id", "vector", "copies"), "id")
    found = kept(map_groups(candidates, group, _block_links(cosine, dims), "id long, links long, root long"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = star_components(found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    groups = classes.join(links, "id", "left").join(components, classes["id"] == components["node"], "left")
    groups = groups.select("name", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = given.select("id", "name").join(groups, "name", "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(shown_id("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), shown_id("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))

"""Alignment of two tokenizers over the same texts by merge-path partitioning.

Both tokenizers cut a text's bytes into tokens. Merging the sorted ends of both gives every
pair of tokens that overlap. The merge is a path through a grid of both lists; binary searches
along its diagonals divide it into pieces of equal work that are merged independently, and
where a common end of both lies on a boundary the pieces are stitched together.

How often two token ids are linked in the whole corpus is counted by Spark. Documents are dealt
with in blocks: a block names each of its id pairs once, counts go to and from these names, and
no pair's counts are ever sent for each of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .groups import map_groups
from .pieces import piece_encoder
from .staging import kept
from .textarrays import byte_arrays, slices
from .tokens import encoder

#: Steps of the merge path in a piece.
PIECE = 1 << 16
#: Bytes of text in a block, unless one document has more.
BLOCK_BYTES = 2 << 20
SIGNS = (",", "|", ";", "")


def diagonal_splits(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` come before each diagonal; equal ends of a come first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = np.clip(diagonals - middle - 1, 0, max(len(b) - 1, 0))
        first = a[np.minimum(middle, len(a) - 1)] <= b[other]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonals - low


def overlaps(a: np.ndarray, b: np.ndarray, step: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (i, j) of tokens that overlap, in text order, and whether both end together.

    ``a`` and ``b`` are the ascending ends of tokens that cover the same bytes.
    """
    to_a, to_b = diagonal_splits(a, b, step)
    links = []
    for i, k, j, m in zip(to_a, to_a[1:], to_b, to_b[1:], strict=False):
        ends = np.concatenate([a[i:k], b[j:m]])
        order = np.argsort(ends, kind="stable")  # two ascending runs; of equal ends a's comes first
        ends, from_a = ends[order], order < k - i
        before_a = i + np.cumsum(from_a) - from_a
        link = before_a, j + np.arange(len(ends)) - (before_a - i), ends
        links.append([x.astype(np.int32) for x in link])  # places in texts that fit a column
    i, j, ends = (np.concatenate(x) for x in zip(*links)) if links else (np.zeros(0, np.int32),) * 3
    # An end of b that a has too closes the link before it, in its own piece or the last one.
    again = np.zeros(len(ends), bool)
    again[1:] = ends[1:] == ends[:-1]
    together = np.append(again[1:], False)[~again] if len(ends) else again
    return i[~again], j[~again], together


def _texts(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, together: np.ndarray, signed: list[str]) -> np.ndarray:
    """Codes of all ids in the order they are written, each with the sign that follows it."""
    last_a, last_b = i[together], j[together]  # the last token of each group
    sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    sign_a[last_a], sign_b[last_b] = 1, 2
    group_a, group_b = np.cumsum(sign_a == 1) - (sign_a == 1), np.cumsum(sign_b == 2) - (sign_b == 2)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = a * np.int64(4) + sign_a
    codes[np.arange(len(b)) + (last_a + 1)[group_b]] = b * np.int64(4) + sign_b
    return codes


DOCUMENTS = "block bigint, id {}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links binary"


def _align(byte_file: str, piece_file: str, block_bytes: int, step: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = encoder(byte_file, plain_text=True), piece_encoder(piece_file)
        many = len(two.widths)
        signed = [f"{n}{sign}" for n in range(max(len(one.widths), many)) for sign in SIGNS]
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", block_bytes):
                data, bounds = byte_arrays(part.column("text"))
                (a, at_a), (b, at_b) = one.encode(data, bounds), two.encode(data, bounds)
                unknown = np.concatenate([[0], np.cumsum(b == two.unknown)])
                fine = (np.diff(bounds) > 1) & (unknown[at_b[1:]] == unknown[at_b[:-1]])
                n_a, n_b = (np.where(fine, np.diff(x), 0) for x in (at_a, at_b))
                a, b = a[np.repeat(fine, np.diff(at_a))].astype(np.int64), b[np.repeat(fine, np.diff(at_b))].astype(np.int64)
                i, j, together = overlaps(np.cumsum(one.widths[a]), np.cumsum(two.widths[b]), step)
                pairs, name, count = np.unique(a[i] * many + b[j], return_inverse=True, return_counts=True)
                name = name.astype("<u2" if len(pairs) <= 1 << 16 else "<u4")
                text_a = np.concatenate([[0], np.cumsum(n_a)])
                links = np.searchsorted(i, text_a)  # no link joins two documents
                groups = np.concatenate([[0], np.cumsum(together)])[links]
                codes, at = _texts(a, b, i, j, together, signed), text_a + np.concatenate([[0], np.cumsum(n_b)])
                codes[at[1:][fine] - 1] += 1  # nothing follows a document's last id
                written = ["".join([signed[c] for c in codes[s:e].tolist()]) for s, e in zip(at, at[1:], strict=False)]
                raw, width = name.tobytes(), name.itemsize
                documents = {
                    "id": part.column("id"),
                    "n_a": n_a,
                    "n_b": n_b,
                    "n_groups": np.diff(groups),
                    "n_links": np.diff(links),
                    "groups": written,
                    "links": [raw[s * width : e * width] for s, e in zip(links, links[1:], strict=False)],
                }
                for rows, size in ((documents, part.num_rows), ({"a": pairs // many, "b": pairs % many, "name": np.arange(len(pairs)), "n": count}, len(pairs))):
                    columns = [pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(size, f.type) for f in schema(part)]
                    columns[0] = pa.array(np.full(size, block))
                    yield pa.record_batch(columns, schema=schema(part))
                block += 1

    def schema(part: pa.RecordBatch) -> pa.Schema:
        long = [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
        text = [("groups", pa.string()), ("links", pa.binary())]
        return pa.schema([("block", pa.int64()), ("id", part.column("id").type), *long, *text, *[(n, pa.int64()) for n in ("a", "b", "name", "n")]])

    return run


def _weigh(group: pa.Table) -> pa.RecordBatch | None:
    """What a block's documents get from the corpus-wide counts of their pairs."""
    names = group.filter(group.column("name").is_valid())
    documents = group.filter(group.column("links").is_valid())
    total, best = np.zeros(names.num_rows, np.int64), np.zeros(names.num_rows, np.int64)
    at = names.column("name").to_numpy()
    total[at], best[at] = names.column("total").to_numpy(), names.column("best").to_numpy()
    kind = "<u2" if len(total) <= 1 << 16 else "<u4"
    sums = [(int(total[x].sum()), int(best[x].sum())) for x in (np.frombuffer(b.as_py(), kind) for b in documents.column("links"))]
    count_sum, n_best = (pa.array([s[k] for s in sums], pa.int64()) for k in (0, 1))
    return pa.record_batch([documents.column("row").combine_chunks(), n_best, count_sum], names=["row", "n_best", "count_sum"]) if sums else None


def align_tokenizers(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    shown: Mapping[str, Column] | None = None,
    block_bytes: int = BLOCK_BYTES,
    step: int = PIECE,
) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a sentencepiece model (B) overlap.

    Returns a row per document: id_col, n_a and n_b (tokens), n_groups (stretches that begin
    and end with a token of both), n_links (overlapping tokens), n_best (links whose id pair is
    linked most often in the corpus of all with their B id, ties included), count_sum (how often
    the id pairs of its links are linked in the corpus, summed over the links), and groups: the ids
    of each group as ``a1,a2|b1``, joined by ``;``. ``shown`` replaces groups by other columns
    made from it, such as a hash, before anything is stored.

    Both tokenizers see the text after one blank, and the strings of special tokens are plain
    text. A NULL or empty text, and one that the pieces of B don't spell byte by byte, has no
    tokens: its counts are 0 and its groups "". Repeated rows each count; other columns are not
    carried.
    """
    shown = {"groups": F.col("groups")} if shown is None else dict(shown)
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), F.coalesce(text_col, F.lit(""))).alias("text"))
    found = texts.mapInArrow(_align(byte_file, piece_file, block_bytes, step), DOCUMENTS.format(kind) + ", a bigint, b bigint, name bigint, n bigint")
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    stored = found.select("block", "id", *counts, *[c.alias(f"_{n}") for n, c in shown.items()], "links", "a", "b", "name", "n")
    stored = kept(stored.withColumn("row", F.monotonically_increasing_id()), "alignment")
    named = stored.where("name IS NOT NULL").select("block", "a", "b", "name", "n")
    pairs = named.groupBy("a", "b").agg(F.sum("n").alias("total"))
    # A B id has at most as many partners as the other vocabulary has ids.
    pairs = pairs.withColumn("best", (F.col("total") == F.max("total").over(Window.partitionBy("b"))).cast("bigint"))
    known = named.join(pairs, ["a", "b"]).select("block", "name", "total", "best")
    documents = stored.where("links IS NOT NULL")
    met = documents.select("block", "row", "links").unionByName(known, allowMissingColumns=True)
    weights = map_groups(met, ["block"], _weigh, "row bigint, n_best bigint, count_sum bigint")
    return documents.join(weights, "row").select(
        F.col("id").alias(id_col), *counts, "n_best", "count_sum", *[F.col(f"_{n}").alias(n) for n in shown]
    )

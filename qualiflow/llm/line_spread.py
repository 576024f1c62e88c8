"""Remove boilerplate lines: those that appear on many distinct sites.

Lines are grouped by hash. HyperLogLog sketches of the sites merge by aggregation, so a
line on a million pages costs a few hundred bytes per task; lines whose estimate is near
the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import kept, known_id

#: Sketch size as a power of two, and the relative error that its estimates stay within.
SKETCH_BITS = 9
SKETCH_ERROR = 0.25


def line_hash(line: Column) -> Column:
    """Lines are compared without the blanks around them; one without words has no hash."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(docs: DataFrame, min_sites: int, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """Where boilerplate is to go: doc_id and the hashes of lines that it loses."""
    lines = F.transform(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), line_hash)
    rows = docs.select(known_id(id_col).alias("_id"), F.col(site_col).alias("_site"), F.explode(F.array_distinct(lines)).alias("_line")).where("_line IS NOT NULL")
    # A line in fewer documents than that cannot be on as many sites.
    often = rows.groupBy("_line").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")).where(F.col("_n") >= min_sites)
    # Joined as a table of its own, adaptive execution can split a line that many documents share.
    found = kept(rows.join(kept(often.drop("_n"), "lines-to-look-at"), "_line"), "frequent-lines")
    sketches = found.groupBy("_line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.coalesce("_site", F.lit("")), SKETCH_BITS)).alias("_sites"))
    low, high = min_sites * (1 - SKETCH_ERROR), min_sites * (1 + SKETCH_ERROR)
    near = sketches.where(F.col("_sites").between(low, high)).select("_line")
    # Pairs are reduced before they meet by line, so a line in a third of the documents is a few rows there.
    counted = found.select("_line", "_site").distinct().join(near, "_line", "left_semi").groupBy("_line").agg(F.count(F.lit(1)).alias("_sites"))
    boilerplate = sketches.where(F.col("_sites") > high).select("_line").unionByName(counted.where(F.col("_sites") >= min_sites).select("_line"))
    return found.where("_id > _first").join(boilerplate, "_line", "left_semi").groupBy("_id").agg(F.collect_set("_line").alias("_lines"))


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """The documents without lines that stand on at least ``min_sites`` sites.

    Returns all rows and columns of ``docs`` with the text cleaned, and adds n_lines and
    n_removed. The document with the smallest id keeps a boilerplate line, so nothing
    disappears from the corpus. Lines end at a line feed and are compared without blanks
    around them; lines without words stay.

    A null text stays null, a null site counts as one site, rows without an id come after
    all others, and rows that share an id are treated alike.
    """
    gone = spread_lines(docs, min_sites, id_col, text_col, site_col)
    # This list grows with the corpus, so it is merged at every size and never broadcast.
    joined = docs.join(gone.hint("merge"), known_id(id_col) == F.col("_id"), "left")
    lines = F.split(F.col(text_col), "\n")
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("_lines"), line_hash(line)), F.lit(False)))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    cleaned = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    n_removed = F.when(F.col("_lines").isNull(), 0).otherwise(n_lines - F.size(left))
    kept_columns = [F.col(c) if c != text_col else cleaned.alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")]
    return joined.select(*kept_columns, n_lines.alias("n_lines"), n_removed.alias("n_removed"))

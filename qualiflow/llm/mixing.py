"""Mix sources to target weights along a time-varying curriculum.

Each source takes a share of all words by its weight. Within the training run a source's
weight moves linearly from its first to its last value; the integral of that schedule is
the source's cumulative demand for words. Inverting it turns the place of a document among
its source's words into a position in the run, and documents are range-sorted by position.
Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import kept, running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that sources take in turn, and how much of it a source has at the start and end of the run.
WEIGHTS = (5, 2, 1)
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
#: A source is repeated at most so often.
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words of a text, by counting where one begins; null has none."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.length(F.regexp_replace(marked, r"[^w]+", "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source contributes, from a row per source with its ``source_size``.

    Sources in code-point order, null last, weigh 5, 2, 1 and so on in turn. They share the
    words of all sources; a source that would be repeated more than three times stays at
    three, and the others share what is left by weight. As a source's share only grows when
    others are held at their most, one pass over the sources in the order in which they
    reach it finds the final level.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    place = F.row_number().over(by_name) - 1

    def pick(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("_place") % len(values) + 1).cast("int"))

    ranked = sizes.withColumn("_place", place).select(
        "source", "source_size", pick(WEIGHTS).alias("weight"), pick([a for a, _ in SCHEDULES]).alias("first_weight"),
        pick([b for _, b in SCHEDULES]).alias("last_weight"), (F.col("source_size") * MOST_EPOCHS).cast("double").alias("_most"),
    )
    # Sources that hold the least for their weight are full first.
    filling = Window.orderBy(F.col("_most") / F.col("weight"), "_most", "source")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    held = ranked.withColumn("_level", level).withColumn("_full", F.col("_most") < F.col("_level") * F.col("weight"))
    final = F.min(F.when(~F.col("_full"), F.struct(F.col("_most") / F.col("weight"), "_level"))).over(Window.partitionBy())["_level"]
    return held.withColumn("target", F.when(F.col("_full"), F.col("_most")).otherwise(final * F.col("weight"))).drop("_most", "_level", "_full")


def position(done: Column, first: Column, last: Column) -> Column:
    """When a source has met the share ``done`` of its demand, for a weight that moves from
    ``first`` to ``last`` over the run: the inverse of its integral, between 0 and 1."""
    slope = last - first
    root = F.sqrt(first * first + slope * (first + last) * done)
    return F.when(slope == 0, done).otherwise((root - first) / slope)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document, and when.

    Returns a row per input row: doc_id, source, size (its words), source_size, target,
    taken (words, repeats counted) and position (of its first word in the run, between 0
    and 1; null if nothing is taken), sorted by position. Each source is laid out in a
    fixed shuffled order as often as its target needs; the round that would exceed the
    target ends there, within a document if need be, so a source's words come to its
    target up to rounding and a document is taken at most three times.

    Null and blank texts have size 0 and are not taken. Repeated rows count each, a null
    source is a source of its own, and other columns are not carried.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[source_col].cast("string").alias("source"), word_count(docs[text_col].cast("string")).alias("size"))
    rows = kept(rows.withColumn("_order", F.xxhash64("doc_id", "size")), "sizes")
    planned = _planned(running_totals(rows, ["source", "_order", "doc_id", "size"], "size", "_before"))
    when = F.when(F.col("taken") > 0, _when(F.lit(0)))
    return planned.select("doc_id", "source", "size", "source_size", "target", "taken", when.alias("position")).orderBy("position", "doc_id")


def _planned(laid: DataFrame) -> DataFrame:
    """What the mix takes of rows laid out by source, with ``_before``, the words before each.

    Adds source_size, target, taken, _start (the words before the row in its source) and the
    source's first_weight and last_weight.
    """
    sizes = kept(laid.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    # One sum over all rows in source order gives each source's own, less what earlier sources hold.
    starts = sizes.withColumn("_from", F.coalesce(F.sum("source_size").over(Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sources = source_targets(sizes).join(starts.select(F.col("source").alias("_source"), "_from"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumnRenamed("source", "_source")
    joined = laid.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_start", F.col("_before") - F.col("_from"))
    rounds, part = F.expr("cast(round(target) as bigint) div greatest(source_size, 1)"), F.expr("cast(round(target) as bigint) % greatest(source_size, 1)")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), part - F.col("_start")))
    return joined.withColumn("taken", rounds * F.col("size") + extra)


def _when(copy: Column) -> Column:
    """The position in the run at which the mix takes a document for the ``copy``-th time."""
    done = copy * F.col("source_size") + F.col("_start")
    return position(done / F.greatest(F.round("target").cast("long"), F.lit(1)), F.col("first_weight"), F.col("last_weight"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents as the mix takes them, with their own columns, sorted by position.

    A document taken more than once gives a row for each time, where its source's schedule
    puts it. The one row per source that the mix takes in part keeps its first words. Null
    and blank texts are not taken, repeated rows are each taken as planned, a null source is
    a source of its own, and columns of any name are carried.
    """
    row = F.struct(*docs.columns).alias("_row")
    rows = docs.select(row, docs[source_col].cast("string").alias("source"), F.xxhash64(docs[id_col], docs[text_col]).alias("_order"))
    words = word_count(F.col("_row")[text_col].cast("string"))
    planned = _planned(running_totals(rows, ["source", "_order"], "size", "_before", then={"size": words})).where("taken > 0")
    copies = planned.withColumn("_copy", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
    left = F.least(F.col("size"), F.col("taken") - F.col("_copy") * F.col("size"))
    text = F.col("_row")[text_col]
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(left < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), left.cast("int")), "")).otherwise(text)
    placed = copies.select(F.col("_row").withField(text_col, text).alias("_row"), _when(F.col("_copy")).alias("_position"), "_order")
    return placed.orderBy("_position", "_order").select("_row.*")

"""Profiles of a feed: column statistics, plate shapes, repeats, lateness and offenders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.hashing import ingestion_id
from ..functions.text import plate_shape
from ..spec import Rule
from .validate import compile_checks, quote, resolve_field


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: non_null, nulls, distinct_values and, for text columns,
    empty_strings, min_length and max_length (in code points, over non-NULL values).

    Each column is profiled by its own branch that reads only that column and groups by
    its values first, so the shuffle carries distinct values, not rows; the branches run
    as one job. NaN counts as one value.
    """
    branches = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        per_value = df.select(c.alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        text = isinstance(f.dataType, StringType)
        v, n = F.col("v"), F.col("n")
        branches.append(
            per_value.agg(
                F.lit(f.name).alias("column_name"),
                F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).cast("bigint").alias("non_null"),
                F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
                F.count(v).cast("bigint").alias("distinct_values"),
                (F.sum(F.when(v == "", n).otherwise(0)) if text else F.lit(None)).cast("bigint").alias("empty_strings"),
                (F.min(F.length(v)) if text else F.lit(None)).cast("int").alias("min_length"),
                (F.max(F.length(v)) if text else F.lit(None)).cast("int").alias("max_length"),
            )
        )
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    # An empty text column has no non-NULL value: its text statistics are NULL.
    return out.withColumn(
        "empty_strings", F.when(F.col("non_null") > 0, F.col("empty_strings"))
    )


def plate_pattern_profile(df: DataFrame, k: int = 20, column: str = "plate_number") -> DataFrame:
    """The k most common shapes of non-NULL plates: rank, shape, rows and share of plates."""
    shapes = (
        df.where(F.col(column).isNotNull())
        .groupBy(plate_shape(F.col(column)).alias("shape"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = shapes.agg(F.sum("rows")).scalar()
    order = [F.col("rows").desc(), F.col("shape").asc()]
    top = shapes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "shape",
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def duplicate_keys(df: DataFrame, key: str = "policy_number") -> DataFrame:
    """Keys held by two or more rows (exact comparison, NULL excluded): rows, distinct
    plates, distinct files, and the first and last non-NULL emission time."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("plate_number").alias("distinct_plates"),
            F.count_distinct("feed_file").alias("files"),
            F.min("emitted_at").alias("first_emitted_at"),
            F.max("emitted_at").alias("last_emitted_at"),
        )
        .where(F.col("rows") >= 2)
    )


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows that occur two or more times, with their number of copies.

    NULL equals NULL and NaN equals NaN, as in any Spark grouping.
    """
    cols = [quote(c) for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def lateness_seconds() -> Column:
    """Seconds from emission to landing, with microseconds.

    Subtracting two timestamps without a time zone gives an interval that does not depend
    on the session time zone (a difference in local time could cross a DST change).
    """
    return (F.col("landed_at") - F.col("emitted_at")).cast("interval second").cast("decimal(20,6)")


def is_late(threshold_hours: float) -> Column:
    """True when emitted_at is set and the row landed more than ``threshold_hours`` later."""
    return F.col("emitted_at").isNotNull() & (lateness_seconds() > F.lit(threshold_hours * 3600).cast("decimal(20,6)"))


def late_share_by_day(df: DataFrame, threshold_hours: float = 48) -> DataFrame:
    """Per landing day: rows, late rows and their share, to correct daily figures."""
    return (
        df.groupBy(F.to_date("landed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_late(threshold_hours)).alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def late_records(df: DataFrame, threshold_hours: float = 48) -> DataFrame:
    """Files holding rows emitted more than ``threshold_hours`` before the file landed."""
    lag_s = lateness_seconds()
    late = is_late(threshold_hours)
    return (
        df.groupBy("feed_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, F.floor(lag_s))).cast("bigint").alias("max_lateness_seconds"),
        )
        .where(F.col("late_rows") > 0)
    )


def top_offending_values(df: DataFrame, rules: Sequence[Rule], k: int = 5) -> DataFrame:
    """For each failure message, the k most frequent values of its field among failing rows.

    Ranked by rows descending, then value ascending (NULL first). Values are counted per
    (message, value) with partial aggregation, and the top-k per message is cut both before
    and after the shuffle, so no task ever holds all values of one message.
    """
    checked, checks = compile_checks(df, rules)
    pairs = F.array(
        *[
            F.when(c.failed, F.struct(F.lit(c.message).alias("error"), resolve_field(checked.schema, c.rule.field).cast("string").alias("value")))
            for c in checks
        ]
    )
    exploded = checked.select(F.explode(pairs).alias("p")).where(F.col("p").isNotNull()).select("p.error", "p.value")
    counted = exploded.groupBy("error", "value").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("error").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first())
    return (
        counted.select("error", F.row_number().over(w).cast("int").alias("rank"), "value", "rows")
        .where(F.col("rank") <= k)
    )


def duplicate_ingestion_ids(df: DataFrame, ingestion_dt: str, source_file: str, key: str = "policy_number") -> DataFrame:
    """IDs (as add_ingestion_id with one run time and file) held by two or more rows:
    rows and the number of distinct key values behind each, NULL counting as a value.

    Rows are counted per key value first, so each value is hashed once."""
    values = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    ids = values.select(ingestion_id(F.col("k"), F.lit(ingestion_dt), F.lit(source_file)).alias("ingestion_id"), "n")
    return (
        ids.groupBy("ingestion_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("policy_values"))
        .where(F.col("rows") >= 2)
    )

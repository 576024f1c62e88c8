"""Enrichment: run time, lineage, ingestion ID, text standardisation and bands.

The steps are per-row projections. ``enrich`` applies the enabled ones in a fixed order
whatever order the spec lists them in: the run time, lineage and ID on both sides, then
plate standardisation and age bands on accepted rows only.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import AGE_BANDS, Band, band_of
from ..functions.hashing import ingestion_id
from ..functions.text import standardize_text
from ..spec import Flags
from .validate import ERRORS, quote, resolve_field

# Hidden column that readers fill with each row's file URI at scan time.
LINEAGE = "_source_file_uri"

RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def format_run_time(t: datetime | str | None = None) -> str:
    """UTC text to the second; a naive datetime is taken as UTC; None means now."""
    if isinstance(t, str):
        return t
    if t is None:
        t = datetime.now(timezone.utc)
    elif t.tzinfo is not None:
        t = t.astimezone(timezone.utc)
    return t.strftime(RUN_TIME_FORMAT)


def _set(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace a column in place, or append it; generated columns are never duplicated."""
    if any(c.lower() == name.lower() for c in df.columns):
        return df.withColumn(name, value)
    return df.select("*", value.alias(name))


def add_ingestion_dt(df: DataFrame, run_time: datetime | str | None = None, name: str = "ingestion_dt") -> DataFrame:
    """Stamp every row with the same run time, as UTC text to the second."""
    return _set(df, name, F.lit(format_run_time(run_time)))


def lineage_column(df: DataFrame) -> Column:
    """Each row's file URI as captured by the reader, or "" for inputs not read from files."""
    if LINEAGE in df.columns:
        return F.coalesce(F.col(LINEAGE), F.lit(""))
    return F.lit("")


def add_lineage(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Record the file each row was read from.

    The URI is captured at the scan (not with ``input_file_name`` later), so it stays right
    after caching, shuffles or unions.
    """
    return _set(df, name, lineage_column(df))


def add_ingestion_id(
    df: DataFrame,
    key: str = "policy_number",
    ingestion_col: str = "ingestion_dt",
    source_col: str = "source_file",
    name: str = "ingestion_id",
) -> DataFrame:
    """SHA-256 of key, run time and source file; skipped when the key or run time is absent."""
    k = resolve_field(df.schema, key)
    t = resolve_field(df.schema, ingestion_col)
    if k is None or t is None:
        return df
    s = resolve_field(df.schema, source_col)
    return _set(df, name, ingestion_id(k, t, s if s is not None else F.lit("")))


def standardize_column(df: DataFrame, column: str = "plate_number") -> DataFrame:
    """Trim outer spaces and upper-case one column in place; skipped if the column is absent."""
    for existing in df.columns:
        if existing.lower() == column.lower():
            return df.withColumn(existing, standardize_text(F.col(quote(existing))))
    return df


def add_bucket(
    df: DataFrame,
    column: str = "driver_age",
    name: str = "driver_age_bucket",
    bands: Sequence[Band] = AGE_BANDS,
) -> DataFrame:
    """Label a numeric column by range; skipped if the column is absent."""
    c = resolve_field(df.schema, column)
    if c is None:
        return df
    return _set(df, name, band_of(c, bands))


def enrich_both(df: DataFrame, flags: Flags, run_time: datetime | str | None) -> DataFrame:
    """The steps applied to every row: run time, lineage, ingestion ID (in that order)."""
    if flags.add_ingestion_dt:
        df = add_ingestion_dt(df, run_time)
    if flags.add_lineage:
        df = add_lineage(df)
    if flags.add_ingestion_id:
        df = add_ingestion_id(df)
    return df.drop(LINEAGE)


def enrich_accepted(df: DataFrame, flags: Flags) -> DataFrame:
    """The steps applied to accepted rows only: plate standardisation, then age bands."""
    if flags.standardize_plate:
        df = standardize_column(df, "plate_number")
    if flags.add_age_bucket:
        df = add_bucket(df)
    return df


def enrich_checked(df: DataFrame, flags: Flags, run_time: datetime | str | None = None) -> DataFrame:
    """The same steps in one pass over rows of both outcomes, told apart by their error list."""
    accepted = F.size(ERRORS) == 0
    df = enrich_both(df, flags, run_time)
    plate = resolve_field(df.schema, "plate_number")
    if flags.standardize_plate and plate is not None:
        df = _set(df, "plate_number", F.when(accepted, standardize_text(plate)).otherwise(plate))
    if flags.add_age_bucket and resolve_field(df.schema, "driver_age") is not None:
        df = add_bucket(df)
        df = _set(df, "driver_age_bucket", F.when(accepted, F.col("driver_age_bucket")))
    return df


def enrich(ok: DataFrame, ko: DataFrame, flags: Flags, run_time: datetime | str | None = None):
    """Apply the enabled steps in the engine's fixed order; unknown flags are ignored."""
    run_time = format_run_time(run_time)
    ok = enrich_accepted(enrich_both(ok, flags, run_time), flags)
    ko = enrich_both(ko, flags, run_time)
    return ok, ko

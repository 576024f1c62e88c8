"""Reproducible row IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "||"


def ingestion_id(key: Column, ingestion_dt: Column, source_file: Column) -> Column:
    """Lower-case hex SHA-256 of ``key||ingestion_dt||source_file``.

    A NULL part becomes "" and keeps its separators, so the ID is defined for every row.
    It is not unique: equal keys in one file share an ID, and NULL equals "".
    """
    parts = [F.coalesce(p.cast("string"), F.lit("")) for p in (key, ingestion_dt, source_file)]
    return F.sha2(F.concat_ws(ID_SEPARATOR, *parts), 256)

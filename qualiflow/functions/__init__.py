"""Column-level building blocks: rule predicates, text, hashing and banding."""

from .buckets import AGE_BANDS, Band, band_of
from .hashing import ingestion_id
from .rules import failure_predicate, passthrough_column
from .text import broker_of, file_uri, plate_shape, standardize_text

__all__ = [
    "AGE_BANDS",
    "Band",
    "band_of",
    "broker_of",
    "failure_predicate",
    "file_uri",
    "ingestion_id",
    "passthrough_column",
    "plate_shape",
    "standardize_text",
]

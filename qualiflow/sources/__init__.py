"""File sources with lineage captured at the scan."""

from .readers import CORRUPT, read_csv, read_json, read_parquet, read_source, text_schema, with_lineage

__all__ = ["CORRUPT", "read_csv", "read_json", "read_parquet", "read_source", "text_schema", "with_lineage"]

"""Output folders for accepted rows, rejected rows and reports."""

from .writers import refuse_overlaps, route_ok_ko, sink_format, write_report, write_rows

__all__ = ["refuse_overlaps", "route_ok_ko", "sink_format", "write_report", "write_rows"]

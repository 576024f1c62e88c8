"""Text helpers: plate standardisation, plate shapes, file URIs and broker names."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape alphabet: ASCII capitals become "A", lower-case letters "a" and digits "9".
_SHAPE_FROM = string.ascii_uppercase + string.ascii_lowercase + string.digits
_SHAPE_TO = "A" * 26 + "a" * 26 + "9" * 10


def standardize_text(c: Column) -> Column:
    """Trim leading and trailing U+0020 spaces, then upper-case with full Unicode case mapping.

    Tabs, newlines and no-break spaces are kept; NULL stays NULL; "ß" becomes "SS".
    Applying it twice gives the same result as once.
    """
    return F.upper(F.trim(c.cast("string")))


def plate_shape(c: Column) -> Column:
    """Replace ASCII capitals by "A", lower-case letters by "a" and digits by "9"."""
    return F.translate(c.cast("string"), _SHAPE_FROM, _SHAPE_TO)


def calendar_date(c: Column) -> Column:
    """The date that a text names as yyyy-MM-dd or dd/MM/yyyy in ASCII digits, from year 1 on.

    Anything else, impossible dates and blanks around the text included, gives NULL.
    """
    iso = F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c)
    parts = F.concat_ws("-", F.substr(c, F.lit(7), F.lit(4)), F.substr(c, F.lit(4), F.lit(2)), F.substr(c, F.lit(1), F.lit(2)))
    text = F.coalesce(iso, F.when(c.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), parts))
    return F.when(~text.startswith("0000"), text).try_cast("date")


def file_uri(c: Column) -> Column:
    """Spell a local file URI with three slashes: ``file:/x`` becomes ``file:///x``."""
    return F.regexp_replace(c, r"^file:/+", "file:///")


def broker_of(feed_file: Column) -> Column:
    """The path segment after ``/landing/brokers/`` in a feed file URI (NULL if absent)."""
    return F.nullif(F.regexp_extract(feed_file, r"/landing/brokers/([^/]+)/", 1), F.lit(""))

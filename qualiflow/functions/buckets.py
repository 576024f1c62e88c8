"""Labelling numeric values by range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """Values up to ``upper`` (inclusive or not) get ``label``; ``upper=None`` is unbounded."""

    label: str
    upper: float | None
    inclusive: bool = True


# Driver age bands: below 25, 25 to 40, over 40 up to 60, over 60.
AGE_BANDS: tuple[Band, ...] = (
    Band("<25", 25, inclusive=False),
    Band("25-40", 40),
    Band("41-60", 60),
    Band("60+", None),
)
UNKNOWN_BAND = "unknown"


def band_of(c: Column, bands: Sequence[Band] = AGE_BANDS, unknown: str = UNKNOWN_BAND) -> Column:
    """Label ``c`` (read as a double) with the first band whose upper edge admits it.

    Text that is not a number and NULL get ``unknown``; NaN falls in the unbounded band.
    """
    value = c.try_cast("double")
    expr = None
    for b in bands:
        if b.upper is None:
            cond = value.isNotNull()
        elif b.inclusive:
            cond = value <= F.lit(float(b.upper))
        else:
            cond = value < F.lit(float(b.upper))
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return expr.otherwise(F.lit(unknown))


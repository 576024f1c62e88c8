"""Rules as Spark Column expressions.

Each rule becomes a *failure* predicate over one column. A rule fails a row only when its
predicate is true, so every predicate is made two-valued with ``coalesce(p, false)``: a NULL
comparison never drops a row from both sides of the split. Everything here is a built-in
expression, so validation stays inside whole-stage code generation.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import Rule

log = logging.getLogger(__name__)

# Text of an unsigned integer: one or more ASCII digits and nothing else.
UNSIGNED_INT_PATTERN = r"^[0-9]+\z"

# Only a line feed ends a line: "$" matches at the end and before one final line feed.
UNIX_LINES = "(?d)"


def _bound(text: str | None, rule: Rule) -> float | None:
    if text is None:
        return None
    try:
        value = float(text)
    except ValueError:
        log.warning("rule %s on %s: bound %r is not a number and is treated as open", rule.rule_no, rule.field, text)
        return None
    return None if math.isnan(value) else value


def failure_predicate(rule: Rule, c: Column) -> Column | None:
    """Boolean Column that is true exactly when ``rule`` fails on ``c``; None for passthrough.

    * required: the value is NULL ("" passes).
    * not_empty: NULL or a zero-length text.
    * type int: non-NULL and its text is not ASCII digits.
    * between: non-NULL, read as a double, below min or above max; NaN is above every
      number; text that is not a number passes; a missing bound is open.
    * regex: non-NULL and the pattern is found nowhere in its text.
    """
    if rule.passthrough:
        return None
    text = c.cast("string")
    kind = rule.rule
    if kind == "required":
        p = c.isNull()
    elif kind == "not_empty":
        p = c.isNull() | (F.length(text) == 0)
    elif kind == "type":
        p = c.isNotNull() & ~text.rlike(UNSIGNED_INT_PATTERN)
    elif kind == "between":
        lo, hi = _bound(rule.min_text, rule), _bound(rule.max_text, rule)
        value = c.try_cast("double")
        outside = []
        if lo is not None:
            outside.append(value < F.lit(lo))
        if hi is not None:
            outside.append(value > F.lit(hi))
        if not outside:
            return None
        test = outside[0]
        for o in outside[1:]:
            test = test | o
        p = c.isNotNull() & test
    else:
        p = c.isNotNull() & ~text.rlike(UNIX_LINES + rule.pattern)
    return F.coalesce(p, F.lit(False))


def passthrough_column(
    rule: Column, rule_type: Column, min_text: Column, max_text: Column, pattern: Column
) -> Column:
    """The ``Rule.passthrough`` test as a Column, for rule tables held as DataFrames."""
    known = rule.isin(*("required", "not_empty", "type", "between", "regex"))
    return (
        rule.isNull()
        | ~known
        | ((rule == "type") & F.coalesce(rule_type != "int", F.lit(True)))
        | ((rule == "regex") & pattern.isNull())
        | ((rule == "between") & min_text.isNull() & max_text.isNull())
    )

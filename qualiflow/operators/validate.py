"""Validation: backfill rule fields, collect failure messages, split into OK and KO.

All rules are compiled into one projection. Rows are split on the boolean predicates
(``any_failed``), so OK rows carry a constant empty error list and only KO rows build the
list. The list is built with ``concat`` of one- or zero-element arrays, which keeps the
whole projection inside whole-stage code generation (no lambda functions).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.rules import failure_predicate
from ..functions.text import standardize_text
from ..spec import Rule

ERRORS = "validation_errors"


def empty_errors() -> Column:
    """A typed empty error list."""
    return F.array().cast("array<string>")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _find(struct: StructType, name: str):
    for f in struct.fields:
        if f.name == name:
            return f
    lowered = name.lower()
    for f in struct.fields:
        if f.name.lower() == lowered:
            return f
    return None


def resolve_field(schema: StructType, field: str) -> Column | None:
    """The column a rule field names, or None when it names nothing.

    Names match ignoring letter case (an exact match wins), and dots reach into structs.
    A top-level column whose own name contains dots is matched first.
    """
    top = _find(schema, field)
    if top is not None:
        return F.col(quote(top.name))
    parts = field.split(".")
    if len(parts) < 2:
        return None
    f = _find(schema, parts[0])
    if f is None:
        return None
    col = F.col(quote(f.name))
    dtype = f.dataType
    for p in parts[1:]:
        if not isinstance(dtype, StructType):
            return None
        child = _find(dtype, p)
        if child is None:
            return None
        col = col.getField(child.name)
        dtype = child.dataType
    return col


def backfill_missing_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each field that names no column, once and in order of first mention, as NULL text.

    Existing columns are never renamed or emptied, whatever the letter case of the field.
    """
    missing: list[str] = []
    schema = df.schema
    for f in fields:
        if resolve_field(schema, f) is None and not any(m.lower() == f.lower() for m in missing):
            missing.append(f)
    if not missing:
        return df
    return df.select("*", *[F.lit(None).cast("string").alias(m) for m in missing])


@dataclass(frozen=True)
class Check:
    """A compiled rule: its message and its failure predicate over one frame."""

    rule: Rule
    message: str
    failed: Column


def compile_checks(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, list[Check]]:
    """Backfill the rule fields ``df`` lacks and compile every non-passthrough rule."""
    df = backfill_missing_fields(df, [r.field for r in rules])
    schema = df.schema
    checks = []
    for r in rules:
        p = failure_predicate(r, resolve_field(schema, r.field))
        if p is not None:
            checks.append(Check(r, r.message, p))
    return df, checks


def errors_column(checks: Sequence[Check]) -> Column:
    """The failed messages in rule order: duplicates kept, never NULL, [] when none fail."""
    if not checks:
        return empty_errors()
    parts = [F.when(c.failed, F.array(F.lit(c.message))).otherwise(empty_errors()) for c in checks]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def any_failed(checks: Sequence[Check]) -> Column:
    """True when at least one rule fails; false (never NULL) otherwise."""
    if not checks:
        return F.lit(False)
    out = checks[0].failed
    for c in checks[1:]:
        out = out | c.failed
    return out


def _with_errors(df: DataFrame, errors: Column) -> DataFrame:
    # An input column of the same name is replaced in place, so written KO rows can be
    # read back and validated again without a second copy of the column.
    if ERRORS in df.columns:
        return df.withColumn(ERRORS, errors)
    return df.select("*", errors.alias(ERRORS))


def collect_errors(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row with ``validation_errors`` appended (rule fields backfilled first)."""
    df, checks = compile_checks(df, rules)
    return _with_errors(df, errors_column(checks))


@dataclass(frozen=True)
class Validation:
    """The two sides of a validation; each is a lazy plan over the same input."""

    ok: DataFrame
    ko: DataFrame
    checks: tuple[Check, ...]
    checked: DataFrame  # backfilled input without the error list


def validate(df: DataFrame, rules: Sequence[Rule]) -> Validation:
    """Split ``df`` into rows that pass every rule (OK) and rows that fail any (KO).

    OK rows keep their values and get an empty error list; KO rows keep their values and
    get the non-empty list of failed messages in rule order. Together they are the input
    as a multiset.
    """
    checked, checks = compile_checks(df, rules)
    failed = any_failed(checks)
    ok = _with_errors(checked.where(~failed), empty_errors())
    ko = _with_errors(checked.where(failed), errors_column(checks))
    return Validation(ok, ko, tuple(checks), checked)


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return validate(df, rules).ok


def split_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return validate(df, rules).ko


def recheck(ok: DataFrame, ko: DataFrame, rules: Sequence[Rule], plate: str = "plate_number") -> DataFrame:
    """Stored OK and KO rows judged again by new ``rules``, on the values they hold.

    Adds previous_outcome, validation_errors and outcome. A row that becomes OK gets its
    plate standardised; every other value stays, and no row is lost or doubled.
    """
    stored = ok.withColumn("previous_outcome", F.lit("OK")).unionByName(ko.withColumn("previous_outcome", F.lit("KO")))
    judged = collect_errors(stored, rules).withColumn("outcome", F.when(F.size(ERRORS) == 0, "OK").otherwise("KO"))
    accepted_now = (F.col("previous_outcome") == "KO") & (F.col("outcome") == "OK")
    return judged.withColumn(plate, F.when(accepted_now, standardize_text(F.col(plate))).otherwise(F.col(plate)))

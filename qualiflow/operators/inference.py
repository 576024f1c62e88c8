"""Proposing validation rules from accepted history.

One aggregate over the accepted rows measures, per column, how often it is missing or
empty and whether text columns are unsigned integers; approximate quantiles give ranges
for numeric columns, and frequent plate shapes give a plate pattern. Each candidate comes
with its support (the share of accepted rows it would accept) and whether the spec
already has a rule of that kind on that field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ..functions.rules import UNSIGNED_INT_PATTERN
from ..spec import Rule
from .approx import frequent_shapes
from .validate import compile_checks, quote

CANDIDATE_SCHEMA = (
    "field string, rule string, rule_type string, min_text string, max_text string, "
    "pattern string, support double, in_spec boolean"
)


def shape_regex(shape: str) -> str:
    """A regular expression matching exactly the values of one plate shape."""
    out = []
    for run in re.finditer(r"A+|a+|9+|[^Aa9]+", shape):
        s = run.group(0)
        cls = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}.get(s[0])
        out.append(f"{cls}{{{len(s)}}}" if cls else re.escape(s))
    return "".join(out)


def _fmt(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def infer_rule_candidates(
    spark: SparkSession,
    accepted: DataFrame,
    spec_rules: DataFrame | None = None,
    tail: float = 0.001,
    min_shape_share: float = 0.01,
    plate_column: str = "plate_number",
) -> DataFrame:
    """Candidate rules learned from ``accepted`` rows (a small frame of proposals)."""
    fields = accepted.schema.fields
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(fields):
        c = F.col(quote(f.name))
        aggs.append(F.count(c).alias(f"nn{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.length(c) > 0).alias(f"ne{i}"))
            aggs.append(F.count_if(c.rlike(UNSIGNED_INT_PATTERN)).alias(f"int{i}"))
        if isinstance(f.dataType, NumericType):
            aggs.append(F.percentile_approx(c, [tail, 1 - tail], 10_000).alias(f"q{i}"))
    stats = accepted.agg(*aggs).first()
    n = stats["n"] or 0
    out = []
    if n:
        for i, f in enumerate(fields):
            nn = stats[f"nn{i}"]
            if nn == n:
                out.append((f.name, "required", None, None, None, None))
            if isinstance(f.dataType, StringType):
                if stats[f"ne{i}"] == n:
                    out.append((f.name, "not_empty", None, None, None, None))
                if nn and stats[f"int{i}"] / nn >= 0.99:
                    out.append((f.name, "type", "int", None, None, None))
            if isinstance(f.dataType, NumericType) and stats[f"q{i}"]:
                lo, hi = stats[f"q{i}"]
                if lo is not None and hi is not None:
                    out.append((f.name, "between", None, _fmt(lo), _fmt(hi), None))
        shapes = frequent_shapes(accepted, min_shape_share, plate_column).collect()
        if shapes:
            ordered = sorted(shapes, key=lambda r: (-r["rows_estimate"], r["shape"]))
            pattern = "^(" + "|".join(shape_regex(r["shape"]) for r in ordered) + ")$"
            out.append((plate_column, "regex", None, None, None, pattern))
    if out:
        checked, checks = compile_checks(accepted, [Rule(*r, i) for i, r in enumerate(out)])
        passed = checked.agg(*[F.count_if(~c.failed).alias(f"p{i}") for i, c in enumerate(checks)]).first()
        out = [(*r, p / n) for r, p in zip(out, passed, strict=True)]
    cands = spark.createDataFrame(
        [(*r, False) for r in out], CANDIDATE_SCHEMA
    )
    if spec_rules is None:
        return cands
    have = spec_rules.select(F.lower("field").alias("_f"), F.col("rule").alias("_r")).distinct()
    return (
        cands.drop("in_spec")
        .join(have, (F.lower("field") == F.col("_f")) & (F.col("rule") == F.col("_r")), "left")
        .select(*[c for c in cands.columns if c != "in_spec"], F.col("_f").isNotNull().alias("in_spec"))
    )


def candidate_rules(candidates: DataFrame) -> list:
    """Candidate rows as rules; there are a few for each column."""
    rows = candidates.collect()
    return [
        Rule(r["field"], r["rule"], r["rule_type"], r["min_text"], r["max_text"], r["pattern"], i)
        for i, r in enumerate(rows)
    ]


def rule_impact(accepted: DataFrame, rules: list, group: Column) -> DataFrame:
    """Per group and candidate rule: accepted rows and how many of them the rule would reject.

    All candidates are evaluated in one aggregate (one ``count_if`` per rule) with partial
    aggregation, then unpivoted to one row per group and rule.
    """
    checked, checks = compile_checks(accepted, rules)
    per_group = checked.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("accepted_rows"),
        *[F.count_if(c.failed).alias(f"_would_reject_{i}") for i, c in enumerate(checks)],
    )
    stacked = F.array(
        *[
            F.struct(
                F.lit(c.rule.field).alias("field"),
                F.lit(c.rule.rule).alias("rule"),
                F.lit(c.message).alias("message"),
                F.col(f"_would_reject_{i}").alias("would_reject"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return per_group.select("group", "accepted_rows", F.inline(stacked)).withColumn(
        "reject_share", F.col("would_reject") / F.col("accepted_rows")
    )

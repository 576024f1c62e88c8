"""Dataflow specs: what to read, which rules to check, what to add and where to write.

A spec is small metadata held on the Spark driver. It comes either from a JSON document in the
``{"dataflows": [...]}`` layout or from two spec tables (``dataflows`` with one row per
spec and ``dataflow_rules`` with one row per rule). Specs only parameterise DataFrame
transformations; they never hold data rows.
"""

from __future__ import annotations

import json
import logging
import re
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Rule kinds the engine understands; any other name is a passthrough rule.
KNOWN_RULES = ("required", "not_empty", "type", "between", "regex")

# Enrichment flags, in the fixed order the engine applies them.
FLAG_ORDER = (
    "add_ingestion_dt",
    "add_lineage",
    "add_ingestion_id",
    "standardize_plate",
    "add_age_bucket",
)

# Source formats; "text" is read as comma-separated text with a header.
SOURCE_FORMATS = ("json", "parquet", "csv", "text")

# Report location used when a spec names none.
DEFAULT_REPORT_SINK = "data/output/report.json"


class SpecError(ValueError):
    """A spec that cannot run: unknown source format, overlapping paths, bad rule."""


@dataclass(frozen=True)
class Rule:
    """One field rule. ``min_text``/``max_text`` keep the bounds as written in the spec."""

    field: str
    rule: str | None
    rule_type: str | None = None
    min_text: str | None = None
    max_text: str | None = None
    pattern: str | None = None
    rule_no: int | None = None

    @property
    def passthrough(self) -> bool:
        """True when the rule can never fail a row."""
        if self.rule not in KNOWN_RULES:
            return True
        if self.rule == "type":
            return self.rule_type != "int"
        if self.rule == "regex":
            return self.pattern is None
        if self.rule == "between":
            return self.min_text is None and self.max_text is None
        return False

    @property
    def message(self) -> str | None:
        """The failure message, which is also the report key; None for passthrough rules."""
        if self.passthrough:
            return None
        f = self.field
        if self.rule == "required":
            return f"{f} is missing"
        if self.rule == "not_empty":
            return f"{f} is empty"
        if self.rule == "type":
            return f"{f} not int"
        if self.rule == "between":
            return f"{f} not in [{self.min_text},{self.max_text}]"
        return f"{f} not match {self.pattern}"

    @staticmethod
    def from_json(d: dict[str, Any], rule_no: int | None = None) -> "Rule":
        def bound(v: Any) -> str | None:
            return None if v is None else str(v)

        return Rule(
            field=d["field"],
            rule=d.get("rule"),
            rule_type=d.get("type"),
            min_text=bound(d.get("min")),
            max_text=bound(d.get("max")),
            pattern=d.get("pattern"),
            rule_no=rule_no,
        )


# The six standard motor-policy rules: driver age present, an unsigned integer within
# 18..100; plate present, non-empty and made of capitals, digits and dashes.
STANDARD_POLICY_RULES: tuple[Rule, ...] = (
    Rule("driver_age", "required", rule_no=0),
    Rule("driver_age", "type", rule_type="int", rule_no=1),
    Rule("driver_age", "between", min_text="18", max_text="100", rule_no=2),
    Rule("plate_number", "required", rule_no=3),
    Rule("plate_number", "not_empty", rule_no=4),
    Rule("plate_number", "regex", pattern="^[A-Z0-9-]+$", rule_no=5),
)


@dataclass(frozen=True)
class Flags:
    """Enrichment switches; unset means off."""

    add_ingestion_dt: bool = False
    add_lineage: bool = False
    add_ingestion_id: bool = False
    standardize_plate: bool = False
    add_age_bucket: bool = False
    unknown: tuple[str, ...] = ()

    @staticmethod
    def from_mapping(m: dict[str, Any]) -> "Flags":
        known = {k: bool(m.get(k) or False) for k in FLAG_ORDER}
        unknown = tuple(k for k in m if k not in FLAG_ORDER)
        return Flags(**known, unknown=unknown)

    @staticmethod
    def all_on() -> "Flags":
        return Flags(True, True, True, True, True)


@dataclass(frozen=True)
class Dataflow:
    name: str
    source_path: str
    source_format: str | None
    flags: Flags
    ok_sink: str
    ko_sink: str
    report_sink: str | None = None
    sink_format: str | None = None
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def reader_format(self) -> str:
        """The lower-cased source format; NULL means json. Raises SpecError if unknown."""
        fmt = (self.source_format or "json").lower()
        if fmt not in SOURCE_FORMATS:
            raise SpecError(f"dataflow {self.name}: unsupported source format {self.source_format!r}")
        return fmt

    @property
    def writer_format(self) -> str:
        """parquet when asked for in any letter case, else json (the default and fallback)."""
        fmt = (self.sink_format or "json").lower()
        if fmt == "parquet":
            return "parquet"
        if fmt != "json":
            log.warning("dataflow %s: sink format %r is not supported; writing JSON", self.name, self.sink_format)
        return "json"

    @property
    def report_path(self) -> str:
        return self.report_sink or DEFAULT_REPORT_SINK

    def overlapping_paths(self) -> list[tuple[str, str]]:
        """Pairs of (sink, other) where one path equals, contains or lies inside the other."""
        sinks = [("ok_sink", self.ok_sink), ("ko_sink", self.ko_sink)]
        if self.report_sink is not None:
            sinks.append(("report_sink", self.report_sink))
        found = []
        for i, (name, path) in enumerate(sinks):
            if paths_overlap(path, self.source_path):
                found.append((name, "source_path"))
            for other_name, other in sinks[i + 1:]:
                if paths_overlap(path, other):
                    found.append((name, other_name))
        return found

    def check_runnable(self) -> None:
        """Raise SpecError before anything is read or written if the spec cannot run safely."""
        _ = self.reader_format
        overlaps = self.overlapping_paths()
        if overlaps:
            raise SpecError(f"dataflow {self.name}: overlapping paths {overlaps}")
        for flag in self.flags.unknown:
            log.warning("dataflow %s: unknown flag %r ignored", self.name, flag)
        for r in self.rules:
            if r.passthrough:
                log.warning("dataflow %s: rule %s on %s can never fail a row", self.name, r.rule_no, r.field)

    @staticmethod
    def from_json(d: dict[str, Any], source_index: int = 0) -> "Dataflow":
        """Build from one entry of a ``{"dataflows": [...]}`` JSON spec."""
        sources = d["sources"]
        if len(sources) > source_index + 1 or source_index > 0:
            log.warning("dataflow %s: only source %d of %d is read", d.get("name"), source_index, len(sources))
        src = sources[source_index]
        sinks = d["sinks"]
        return Dataflow(
            name=d.get("name", ""),
            source_path=src["path"],
            source_format=src.get("format"),
            flags=Flags.from_mapping(d.get("transformations", {})),
            ok_sink=sinks["ok"],
            ko_sink=sinks["ko"],
            report_sink=sinks.get("report"),
            sink_format=sinks.get("format"),
            rules=tuple(Rule.from_json(r, i) for i, r in enumerate(d.get("validations", []))),
        )


def paths_overlap(a: str, b: str) -> bool:
    """True when one path equals, contains or lies inside the other (compared by segment).

    ``file:/x``, ``file:///x`` and ``/x`` are one path, and repeated slashes count once.
    """
    a2, b2 = (re.sub("(?<!:)/+", "/", re.sub("^file:/+", "/", p) + "/") for p in (a, b))
    return a2.startswith(b2) or b2.startswith(a2)


def load_json_spec(path: str) -> list[Dataflow]:
    with open(path, encoding="utf-8") as f:
        doc = json.load(f)
    return [Dataflow.from_json(d) for d in doc["dataflows"]]


def _rule_from_row(r) -> Rule:
    return Rule(r["field"], r["rule"], r["rule_type"], r["min_text"], r["max_text"], r["pattern"], r["rule_no"])


def rules_from_table(rules_df: DataFrame, dataflow: str) -> tuple[Rule, ...]:
    """The rules of one dataflow in rule_no order; exact copies of a rule row count once."""
    from pyspark.sql import functions as F

    rows = rules_df.where(F.col("dataflow") == dataflow).distinct().orderBy("rule_no").collect()
    return tuple(_rule_from_row(r) for r in rows)


def dataflows_from_tables(dataflows_df: DataFrame, rules_df: DataFrame) -> list[Dataflow]:
    """All specs of the spec tables, in name order, each with its rules in rule_no order."""
    rows = dataflows_df.orderBy("dataflow").collect()
    names = {r["dataflow"] for r in rows}
    rules: dict[str, list[Rule]] = {}
    for r in rules_df.distinct().orderBy("dataflow", "rule_no").collect():
        if r["dataflow"] in names:
            rules.setdefault(r["dataflow"], []).append(_rule_from_row(r))
    out = []
    for r in rows:
        flags = Flags(
            **{k: bool(r[k]) for k in FLAG_ORDER},
            unknown=tuple(r["other_flags"] or ()),
        )
        out.append(
            Dataflow(
                name=r["dataflow"],
                source_path=r["source_path"],
                source_format=r["source_format"],
                flags=flags,
                ok_sink=r["ok_sink"],
                ko_sink=r["ko_sink"],
                report_sink=r["report_sink"],
                sink_format=r["sink_format"],
                rules=tuple(rules.get(r["dataflow"], ())),
            )
        )
    return out


def dataflow_from_tables(dataflows_df: DataFrame, rules_df: DataFrame, name: str) -> Dataflow:
    from pyspark.sql import functions as F

    named = F.col("dataflow") == name
    specs = dataflows_from_tables(dataflows_df.where(named), rules_df.where(named))
    if not specs:
        raise SpecError(f"no dataflow named {name!r}")
    return specs[0]

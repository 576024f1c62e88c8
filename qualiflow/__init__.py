"""qualiflow: spec-driven ingestion and data-quality checks on Spark."""

from .spec import STANDARD_POLICY_RULES, Dataflow, Flags, Rule, SpecError

__all__ = ["STANDARD_POLICY_RULES", "Dataflow", "Flags", "Rule", "SpecError"]

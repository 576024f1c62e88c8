"""Jobs that write and read back: whole Parquet dataflows, re-ingestion, the current-policy
table, the sinks, and the graph and rule-learning jobs over the policy feed.

Outputs go to new folders under the session's checkpoint folder unless a folder is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import broker_of, standardize_text
from ..operators.components import connected_components
from ..operators.enrich import enrich_accepted
from ..operators.history import delivery_gaps as gaps_by_sender
from ..operators.history import version_changes
from ..operators.inference import candidate_rules, rule_impact
from ..operators.inference import infer_rule_candidates as infer
from ..operators.merge import KeyedTable
from ..operators.report import REPORT_SCHEMA, quality_report
from ..operators.validate import recheck, validate
from ..sinks.published import PublishedRuns
from ..sinks.writers import route_ok_ko, write_report, write_rows
from ..sources.readers import TIMESTAMP_NTZ_FORMAT, read_parquet
from ..spec import STANDARD_POLICY_RULES, Flags, dataflow_from_tables
from ..workspace import new_folder
from .dataflow import OUTCOME, prepare, read_dataflow_source, run_dataflow, write_prepared
from .tables import POLICY_COLUMNS, policy_records, table, table_path

FIXED_RUN_TIME = "2024-01-01 00:00:00"
SECOND_RUN_TIME = "2024-01-02 00:00:00"

# Ordering that decides which version of a policy is the latest.
LATEST_VERSION_ORDER = ("emitted_at", "landed_at", "feed_file", "plate_number", "driver_age", "start_date", "premium")


def _spec(spark: SparkSession, folder: str, name: str):
    return dataflow_from_tables(table(spark, folder, "dataflows"), table(spark, folder, "dataflow_rules"), name)


def source_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The policy feed read from Parquet as it is, with its own schema."""
    return read_parquet(spark, table_path(folder, "policy_records"))


def run_dataflow_parquet(
    spark: SparkSession, folder: str, run_time: datetime | str = FIXED_RUN_TIME, lake: str | None = None
) -> DataFrame:
    """Run the policy_store spec on the Parquet policy feed; sinks land under ``lake``."""
    spec = _spec(spark, folder, "policy_store")
    lake = lake or new_folder(spark, "lake")
    result = run_dataflow(spark, spec, run_time, root=lake, source=table_path(folder, "policy_records"))
    return result.rows


def publish_policies(spark: SparkSession, folder: str, store: PublishedRuns, run_time: datetime | str) -> int:
    """Run the policy_store spec on the policy feed and publish the run; returns its number."""
    spec = _spec(spark, folder, "policy_store")
    return store.publish(prepare(read_dataflow_source(spark, spec, table_path(folder, "policy_records")), spec.rules, spec.flags, run_time))


def reload_days(spark: SparkSession, folder: str, deliveries: Sequence[str], day: str = "landing_day") -> DataFrame:
    """Load deliveries of policies one after the other and return the history they leave.

    A delivery is a Parquet table partitioned by ``day`` and brings whole days: its rows
    replace all earlier ones of those days, accepted or rejected. Each load writes a report.
    """
    spec = _spec(spark, folder, "policy_store")
    store = PublishedRuns(spark, new_folder(spark, "history"))
    for delivery in deliveries:
        # Rows of a day are brought together while they are short, before they get their IDs.
        source = read_dataflow_source(spark, spec, delivery).hint("rebalance", F.col(day))
        prepared = prepare(source, spec.rules, spec.flags, FIXED_RUN_TIME)
        store.publish(prepared, by=[day], gathered=True)
    return store.newest(prepared, day)


def reingest_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Run policy_store, read its rejected rows back as a Parquet source and run them again.

    Generated columns are replaced in place, never duplicated: every row is rejected again
    with the same messages, a new run time, its KO file as source and a new ID.
    """
    spec = _spec(spark, folder, "policy_store")
    first = new_folder(spark, "lake")
    run_dataflow(spark, spec, FIXED_RUN_TIME, root=first, source=table_path(folder, "policy_records"))
    rejected = first + "/" + spec.ko_sink.split("://", 1)[-1].lstrip("/")
    second = run_dataflow(spark, spec, SECOND_RUN_TIME, root=new_folder(spark, "lake"), source=rejected)
    return second.rows


def accepted_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the policy_store spec accepts, with standardised plates."""
    spec = _spec(spark, folder, "policy_store")
    return prepare(policy_records(spark, folder), spec.rules, spec.flags, FIXED_RUN_TIME).ok.select(*POLICY_COLUMNS)


def upsert_valid_policies(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge accepted policy rows (plates standardised) into a current-policy table keyed by
    policy number. The feed is one batch, so the table is rewritten once."""
    return merge_policies(spark, accepted_policies(spark, folder), target)


def merge_policies(spark: SparkSession, accepted: DataFrame, target: str | None = None) -> DataFrame:
    """The current-policy table after a batch of accepted rows was merged into it."""
    store = KeyedTable(spark, target or new_folder(spark, "current_policies"), "policy_number", LATEST_VERSION_ORDER)
    return store.merge(accepted)


def policy_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which details of a policy changed from one version to the next, with old and new values."""
    details = ("driver_age", "plate_number", "start_date", "premium")
    changes = version_changes(policy_records(spark, folder), "policy_number", LATEST_VERSION_ORDER, details)
    values = [c for d in details for c in (F.col(f"previous.{d}").alias(f"old_{d}"), F.col(d).alias(f"new_{d}"))]
    return changes.select(
        "policy_number", F.col("previous.emitted_at").alias("previous_emitted_at"), "emitted_at", "feed_file", "changed_fields", *values
    )


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of days on which a broker sent no file, to chase missing deliveries."""
    return gaps_by_sender(policy_records(spark, folder))


def apply_rule_change(spark: SparkSession, folder: str, run_time: datetime | str = FIXED_RUN_TIME) -> DataFrame:
    """Store the policies under the rules of legacy_text, then move those that the rules of
    policy_store judge differently.

    The stores are the two outcome folders of one table. The new ones are written beside the
    old and count once their report is there; a failed job leaves the old ones.
    """
    before, after = _spec(spark, folder, "legacy_text"), _spec(spark, folder, "policy_store")
    root = new_folder(spark, "rule_change")
    v = validate(policy_records(spark, folder), before.rules)
    ok = enrich_accepted(v.ok, Flags(standardize_plate=before.flags.standardize_plate))
    route_ok_ko(ok.select(*POLICY_COLUMNS), v.ko.select(*POLICY_COLUMNS), root + "/old/ok", root + "/old/ko", "parquet")
    schema = policy_records(spark, folder).schema
    stored = [spark.read.schema(schema).parquet(f"{root}/old/{side}") for side in ("ok", "ko")]
    moved = recheck(*stored, after.rules)
    # A folder for each outcome, as partitionBy makes them, but without sorting the rows first.
    ok, ko = (moved.where(F.col(OUTCOME) == side).drop(OUTCOME) for side in ("OK", "KO"))
    route_ok_ko(ok, ko, f"{root}/new/rows/{OUTCOME}=OK", f"{root}/new/rows/{OUTCOME}=KO", "parquet")
    write_report(quality_report(stored[0].unionByName(stored[1]), after.rules, run_time), root + "/new/report")
    return spark.read.schema(moved.schema).parquet(root + "/new/rows")


def _ko(spark: SparkSession, folder: str) -> DataFrame:
    return validate(policy_records(spark, folder), STANDARD_POLICY_RULES).ko


def _ok(spark: SparkSession, folder: str) -> DataFrame:
    return validate(policy_records(spark, folder), STANDARD_POLICY_RULES).ok


def sink_json(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write rejected rows as JSON Lines (NULL fields left out) and read them back."""
    ko = _ko(spark, folder)
    target = target or new_folder(spark, "ko_json")
    write_rows(ko, target, "json")
    return spark.read.schema(ko.schema).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(target)


def sink_parquet(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write accepted rows as Parquet and read them back."""
    target = target or new_folder(spark, "ok_parquet")
    write_rows(_ok(spark, folder), target, "parquet")
    return spark.read.parquet(target)


def data_files(spark: SparkSession, path: str) -> int:
    """Number of data files in a folder (names not starting with "_" or ".")."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(
        1
        for st in fs.listStatus(p)
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    )


def sink_compacted(spark: SparkSession, folder: str, target: str | None = None, files: int = 1) -> DataFrame:
    """Write rejected rows compacted into ``files`` JSON files; report files and rows."""
    target = target or new_folder(spark, "ko_compacted")
    ko = _ko(spark, folder)
    write_rows(ko, target, "json", files=files)
    rows = spark.read.schema(ko.schema).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).json(target).count()
    return spark.createDataFrame([(data_files(spark, target), rows)], "data_files bigint, rows bigint")


def sink_route_ok_ko(
    spark: SparkSession, folder: str, ok_path: str | None = None, ko_path: str | None = None
) -> DataFrame:
    """Route accepted and rejected rows to two folders in one run; rows read back per side."""
    root = new_folder(spark, "route")
    ok_path, ko_path = ok_path or root + "/ok", ko_path or root + "/ko"
    v = validate(policy_records(spark, folder), STANDARD_POLICY_RULES)
    route_ok_ko(v.ok, v.ko, ok_path, ko_path, "parquet", source_path=table_path(folder, "policy_records"))
    ok_n = spark.read.parquet(ok_path).count()
    ko_n = spark.read.parquet(ko_path).count()
    return spark.createDataFrame([("OK", ok_n), ("KO", ko_n)], "side string, rows bigint")


def sink_report(spark: SparkSession, folder: str, run_time: datetime | str = FIXED_RUN_TIME) -> DataFrame:
    """Write OK and KO rows, then the quality report as a one-row table; read the report back."""
    root = new_folder(spark, "report_run")
    prepared = prepare(policy_records(spark, folder), STANDARD_POLICY_RULES, Flags(), run_time)
    write_prepared(spark, prepared, root + "/ok", root + "/ko", root + "/report", "parquet")
    return spark.read.schema(REPORT_SCHEMA).json(root + "/report")


def linked_policy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Policy numbers linked, directly or through others, by sharing a standardised plate.

    Each plate links its policies to the least of them (a star, not all pairs); connected
    components then run on those edges. group_id is the least policy of the group.
    """
    df = policy_records(spark, folder)
    policy = F.col("policy_number")
    plate = standardize_text(F.col("plate_number"))
    valid_policy = policy.isNotNull() & (policy != "")
    nodes = df.where(valid_policy).select(policy.alias("node")).distinct()
    pairs = (
        df.where(valid_policy)
        .select(policy.alias("p"), plate.alias("plate"))
        .where(F.col("plate").isNotNull() & (F.col("plate") != ""))
        .distinct()
    )
    roots = pairs.groupBy("plate").agg(F.min("p").alias("root"))
    edges = pairs.join(roots, "plate").where(F.col("p") != F.col("root")).select(
        F.col("p").alias("u"), F.col("root").alias("v")
    )
    comps = connected_components(edges)
    labelled = nodes.join(comps, "node", "left").select(
        F.col("node").alias("policy_number"), F.coalesce("component", "node").alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("policy_number", "group_id", "group_size")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that pass the rules of policy_store."""
    return validate(policy_records(spark, folder), _spec(spark, folder, "policy_store").rules).ok.select(*POLICY_COLUMNS)


def infer_rule_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rules (required fields, ranges, plate patterns) learned from accepted rows."""
    accepted = _accepted(spark, folder)
    rules = table(spark, folder, "dataflow_rules").where(F.col("dataflow") == "policy_store")
    return infer(spark, accepted, rules)


def rule_impact_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker, how many currently accepted rows each candidate rule learned from the
    accepted rows would reject, to judge a spec change before making it."""
    accepted = _accepted(spark, folder)
    rules = table(spark, folder, "dataflow_rules").where(F.col("dataflow") == "policy_store")
    proposals = candidate_rules(infer(spark, accepted, rules).where(~F.col("in_spec")))
    impact = rule_impact(accepted, proposals, broker_of(F.col("feed_file")))
    return impact.withColumnRenamed("group", "broker")

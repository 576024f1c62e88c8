"""Jobs without a fixed answer, checked against exact or brute-force results; and the
table-writing jobs against their reference SQL."""

import math
import os

import pytest
from pyspark.sql import functions as F

from qualiflow.functions.text import broker_of, standardize_text
from qualiflow.plans import policy_queries as q
from qualiflow.plans import policy_sql as sql
from qualiflow.plans import store_queries as st

from .compare import assert_same
from .test_graph_and_merge import _union_find

FOLDERS = ["sf0.01", "odd"]


def _policies(spark, folder):
    return spark.read.parquet(f"{folder}/policy_records.parquet")


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, data_root, name):
    folder = os.path.join(data_root, name)
    df = _policies(spark, folder)
    plate = F.nullif(standardize_text(F.col("plate_number")), F.lit(""))
    exact = {
        r[0]: r[1]
        for r in df.groupBy(broker_of(F.col("feed_file"))).agg(F.count_distinct(plate)).collect()
    }
    for r in q.approx_distinct_plates(spark, folder).collect():
        assert abs(r["distinct_plates"] - exact[r["broker"]]) <= 0.05 * exact[r["broker"]]
    exact = {r[0]: r[1] for r in df.groupBy(F.to_date("landed_at")).agg(F.count_distinct("policy_number")).collect()}
    got = q.approx_distinct_policies_by_day(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["distinct_policies"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


@pytest.mark.parametrize("name", FOLDERS)
def test_quantiles_within_rank_tolerance(spark, data_root, name):
    folder = os.path.join(data_root, name)
    ages = sorted(r[0] for r in _policies(spark, folder).where("driver_age IS NOT NULL").select("driver_age").collect())
    n = len(ages)
    for r in q.approx_age_quantiles(spark, folder).collect():
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, a in enumerate(ages) if a == r["driver_age"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("name", FOLDERS)
def test_sample_is_reproducible_and_sized(spark, data_root, name):
    folder = os.path.join(data_root, name)
    a = sorted(map(str, q.sample_rejects(spark, folder).collect()))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")  # another split of the same input
    b = sorted(map(str, q.sample_rejects(spark, folder).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert a == b
    ko = q.split_invalid(spark, folder)
    n = ko.count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert len(ko.select(*ko.columns).intersectAll(q.sample_rejects(spark, folder)).collect()) == len(a)


@pytest.mark.parametrize("name", FOLDERS)
def test_linked_groups_match_union_find(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = _policies(spark, folder).select("policy_number", standardize_text(F.col("plate_number")).alias("p")).collect()
    nodes = {r[0] for r in rows if r[0] not in (None, "")}
    first_by_plate = {}
    edges = []
    for pol, plate in rows:
        if pol in (None, "") or plate in (None, ""):
            continue
        if plate in first_by_plate:
            edges.append((pol, first_by_plate[plate]))
        else:
            first_by_plate[plate] = pol
    comp = _union_find(edges)
    want = {n: comp.get(n, n) for n in nodes}
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    got = {r["policy_number"]: (r["group_id"], r["group_size"]) for r in st.linked_policy_groups(spark, folder).collect()}
    assert got == {k: (g, sizes[g]) for k, g in want.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_upsert_matches_latest_version(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(st.upsert_valid_policies(spark, folder), sql.UPSERT_VALID_POLICIES_SQL, folder, ["policy_records"])


@pytest.mark.parametrize("name", FOLDERS)
def test_enrich_by_flags_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same(q.enrich_by_flags_query(spark, folder), sql.ENRICH_BY_FLAGS_SQL, folder, ["policy_records"])


def test_sinks_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same(st.sink_json(spark, folder), sql.SPLIT_INVALID_SQL, folder, ["policy_records"])
    assert_same(st.sink_parquet(spark, folder), sql.SPLIT_VALID_SQL, folder, ["policy_records"])
    counts = {r["side"]: r["rows"] for r in st.sink_route_ok_ko(spark, folder).collect()}
    assert counts["OK"] + counts["KO"] == _policies(spark, folder).count()
    c = st.sink_compacted(spark, folder).first()
    assert c["data_files"] == 1 and c["rows"] == counts["KO"]
    assert_same(st.sink_report(spark, folder), sql.QUALITY_REPORT_SQL, folder, ["policy_records"])


def test_reingested_rejects_stay_rejected(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    first = {
        (r["policy_number"], r["feed_file"], r["plate_number"], tuple(r["validation_errors"]))
        for r in st.run_dataflow_parquet(spark, folder).where("outcome = 'KO'").collect()
    }
    again = st.reingest_rejected(spark, folder)
    assert again.columns.count("validation_errors") == 1 and again.columns.count("source_file") == 1
    rows = again.collect()
    assert all(r["outcome"] == "KO" and r["ingestion_dt"] == "2024-01-02 00:00:00" for r in rows)
    assert {(r["policy_number"], r["feed_file"], r["plate_number"], tuple(r["validation_errors"])) for r in rows} == first


def test_rule_impact_matches_rule_by_rule_counts(spark, data_root):
    from qualiflow.operators.inference import rule_impact
    from qualiflow.operators.validate import collect_errors
    from qualiflow.spec import Rule

    folder = os.path.join(data_root, "odd")
    accepted = q.split_valid(spark, folder).drop("validation_errors")
    rules = [Rule("premium", "between", min_text="100", max_text="5000", rule_no=0), Rule("start_date", "regex", pattern="^2026-", rule_no=1)]
    got = {(r["group"], r["field"]): (r["accepted_rows"], r["would_reject"]) for r in rule_impact(accepted, rules, broker_of(F.col("feed_file"))).collect()}
    for rule in rules:
        one = collect_errors(accepted, [rule]).groupBy(broker_of(F.col("feed_file")).alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.size("validation_errors") > 0).alias("bad")
        )
        for r in one.collect():
            assert got[(r["b"], rule.field)] == (r["n"], r["bad"])


@pytest.mark.parametrize("name", FOLDERS)
def test_streamed_hourly_errors_match_batch_sql(spark, data_root, name):
    from qualiflow.streaming.policy_streams import streaming_hourly_errors

    folder = os.path.join(data_root, name)
    assert_same(streaming_hourly_errors(spark, folder), sql.STREAMING_HOURLY_ERRORS_SQL, folder, ["policy_records"])


@pytest.mark.parametrize("name", FOLDERS)
def test_streamed_dedup_matches_distinct_rows(spark, data_root, name):
    from qualiflow.streaming.policy_streams import streaming_dedup_records

    folder = os.path.join(data_root, name)
    assert_same(streaming_dedup_records(spark, folder), sql.STREAMING_DEDUP_RECORDS_SQL, folder, ["policy_records"])

"""Physical-plan checks: native expressions, no full outer joins, pruning and pushdown."""

import pytest

from tests.conftest import data_dir
from threatloom.operators import hosts as ho
from threatloom.plans import hosts, results


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_host_features_plan_is_native_and_single_aggregate(spark):
    p = plan(hosts.host_features(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "FullOuter" not in p
    assert "history" not in p and "service" not in p and "user_agent" not in p  # unused columns never read


def test_host_lookup_pushes_the_filter_to_the_scan(spark):
    p = plan(results.host_lookup(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(ip), EqualTo(ip,10.200.0.66)]" in p


def test_top_hosts_is_a_bounded_sort(spark):
    p = plan(results.top_anomalous_hosts(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in p or "limit=300" in p.lower()


@pytest.mark.parametrize("features", [ho.host_features, ho.capture_host_features, ho.windowed_host_features, ho.rare_port_count])
def test_rows_of_a_busy_port_are_not_gathered_in_one_task(spark, features):
    rows = spark.range(10).selectExpr(
        "CAST(id AS STRING) AS ip", "'b' AS dst", "CAST(443 + id % 2 AS INT) AS port", "id AS orig_bytes", "id AS resp_bytes", "0 AS label", "false AS is_dns",
        "CAST(NULL AS DOUBLE) AS dns_entropy", "CAST(id AS DOUBLE) AS ts", "'baseline' AS dataset")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(features(rows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p

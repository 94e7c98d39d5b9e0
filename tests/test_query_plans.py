"""Test physical plan properties that determine whether a query scales on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from labmart.definitions import load_sql_definition
from labmart.operators import joins
from labmart.queries import QUERIES
from tests.support import assert_tables_equal, run_sql, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# AQE partition-splitting thresholds, scaled down to match the test data.
SMALL_PARTITIONS_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Queries that sort or rank rows within groups.
ORDER_DEPENDENT_JOBS = [
    "cohort_percentile_ranks",
    "counter_rates",
    "counter_totals_across_restarts",
    "database_outages",
    "deficiency_episodes",
    "lab_scorecard",
    "lab_value_bias",
    "latency_p95_by_path",
    "match_unknown_biomarkers",
    "patient_latest_panel",
    "red_flag_follow_up",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_plan_avoids_cross_joins_and_single_partition_stages(
    spark, awkward, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, awkward))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|collect_list|EvalPython", plan
    )


def test_deficiency_frequency_prunes_unused_columns_and_surrogate_keys(
    spark, awkward, plan_of
):
    plan = plan_of(QUERIES["deficiency_frequency"](spark, awkward))
    assert not re.search(
        r"\b(value|lab_name|measurement_key|analysis_key|patient_key)#", plan
    )
    assert "_bucket" not in plan and plan.count("FileScan") == 5


@pytest.mark.parametrize(
    ("name", "scans"), [("red_flag_follow_up", 4), ("lab_scorecard", 2)]
)
def test_no_table_is_joined_twice(spark, awkward, plan_of, name, scans):
    result_df = QUERIES[name](spark, awkward)
    result_df.collect()
    assert plan_of(result_df).count("FileScan") == scans


def test_latency_panel_shuffles_twice(spark, awkward, plan_of):
    assert (
        plan_of(QUERIES["latency_p95_by_path"](spark, awkward)).count("Exchange") == 2
    )


def test_dashboard_time_filter_is_pushed_down(spark, awkward, plan_of):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(QUERIES["volume_over_time"](spark, awkward))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(ts," in pushed_filters and "In(metric," in pushed_filters


@pytest.mark.parametrize(
    "name", ["import_operational_rows", "stream_ingest", "stream_red_flag_alerts"]
)
def test_lookup_joins_return_same_results_without_broadcast(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    with settings(spark, NO_BROADCAST_CONF):
        actual = QUERIES[name](spark, awkward).toArrow()
    assert_tables_equal(actual, run_sql(awkward, load_sql_definition(name)))

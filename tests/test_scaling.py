"""Tests for the query plan properties needed to handle large and skewed data."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.components import connected_components
from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.ranking import last_per_key, with_row_number, top_k_per_key
from stayledger.jobs import discover_jobs
from stayledger.operators import hosts, pages, sales, shapes
from stayledger.plans.datasets import Datasets
from tests.comparing import rows


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def data(spark, data_dir, configure) -> Datasets:
    configure({"spark.sql.debug.maxToStringFields": "999"})
    configure({"spark.sql.maxMetadataStringLength": "999"})
    return Datasets(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))


def test_group_totals_join_splits_skewed_partition(skewed, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    counted_df = with_group_totals(
        skewed.repartition(8), ["key"], F.count("*").alias("n")
    )
    summary_df = counted_df.agg(F.max("n"), F.max("id"))
    assert tuple(summary_df.collect()[0]) == (30_000, 89_999)
    assert "skew=true" in plan(summary_df)


def test_skew_join_distributes_null_keys_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    left_df = spark.range(8000).select(
        F.lit("A").alias("city"), F.col("id").alias("row_id")
    )
    left_df = left_df.withColumn("id", F.when(F.col("row_id") < 3, F.col("row_id")))
    joined_df = skew_join(
        left_df, spark.range(2).withColumn("found", F.lit(1)), ["id"], "left"
    )
    partition_counts = rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("found"))
    )
    assert [sum(column) for column in zip(*partition_counts)][1:] == [8000, 2]
    assert max(row[1] for row in partition_counts) < 1200


def test_session_defaults_apply_without_overriding_user_config(spark, data_dir):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    for session in (default_session, custom_session):
        assert "RocksDB" not in session.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )
        df = discover_jobs()["listing_boundaries"](session, str(data_dir / "sf0.001"))
        assert ("Broadcast" in plan(df)) == (session is custom_session)
        assert "RocksDB" in session.conf.get(
            "spark.sql.streaming.stateStore.providerClass"
        )


def test_top_k_and_last_per_key_reduce_rows_before_shuffle(skewed):
    assert (
        "WindowGroupLimit"
        in plan(top_k_per_key(skewed, ["key"], ["id"], 3)).split("Exchange")[1]
    )
    assert (
        "partial_max_by"
        in plan(last_per_key(skewed, ["key"], ["id"])).split("Exchange")[1]
    )


def test_checkpointed_result_survives_loss_of_executor_blocks(spark):
    edges_df = spark.createDataFrame(list(pairwise("abc")), ["a", "b"])
    result_df = with_row_number(
        connected_components(edges_df), ["component"], ["node"], "place"
    )
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert rows(result_df) == [("a", "a", 1), ("b", "a", 2), ("c", "a", 3)]


def test_filters_do_not_duplicate_parsing_expressions(data):
    boundaries_df = shapes.get_valid_boundaries(
        shapes.parse_boundaries(data.raw("boundaries"))
    )
    assert plan(data.snapshots("lat").filter("lat > 0")).count("from_json(") == 1
    assert plan(pages.get_invalid_pages(data.pages)).count("from_json(") == 1
    assert plan(hosts.get_latest_hosts(data.details)).count("from_json(") == 1
    assert (
        plan(boundaries_df).count("from_json(")
        == plan(data.streets).count("from_json(")
        == 2
    )
    assert plan(sales.pair_repeat_sales(data.sales)).count("RLIKE") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data):
    plan_text = plan(discover_jobs()["permit_status"](spark, data.source))
    assert "EqualTo(permit_year,2023)" in plan_text
    assert not any(
        "comments" in read_schema
        for read_schema in re.findall("ReadSchema: (.*)", plan_text)
    )


@pytest.mark.parametrize(
    "job",
    [
        "listing_boundaries",
        "listings_in_search_boxes",
        "nearest_street",
        "address_candidates",
    ],
)
def test_spatial_joins_are_equi_joins_without_broadcasts_or_python_udfs(
    spark, data, job
):
    plan_text = plan(discover_jobs()[job](spark, data.source))
    assert not re.search("CartesianProduct|NestedLoop|Broadcast|Python", plan_text)

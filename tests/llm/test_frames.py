"""Tests for the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from stayledger.llm import frames
from stayledger.session import get_shared_dir


def test_salting_spreads_skewed_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )
    skewed_df = spark.range(9000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    totals_df = frames.with_salted_totals(
        skewed_df, ["key"], "id", F.count("*").alias("n")
    )
    partition_stats = (
        totals_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("n"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 9000
    assert max(row[2] for row in partition_stats) == 3000
    assert max(row[1] for row in partition_stats) < 2.5 * 9000 / 32


def test_broadcasts_only_tables_within_row_limit(spark, monkeypatch):
    def get_join_plan(n_rows: int) -> str:
        joined_df = spark.range(9).join(
            frames.broadcast_if_small(spark.range(n_rows)), "id"
        )
        return joined_df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 5)
    assert "Broadcast" in get_join_plan(5) and "Broadcast" not in get_join_plan(6)


def test_scratch_tables_are_deleted_on_exit_and_saved_tables_persist(spark):
    with frames.scratch(spark) as save:
        scratch_df = save(spark.range(3))
        saved_df = frames.saved(scratch_df)
    assert (
        saved_df.count() == 3
        and get_shared_dir(spark).split(":")[-1] in saved_df.inputFiles()[0]
    )
    assert not Path(urlparse(scratch_df.inputFiles()[0]).path).exists()
    assert spark.conf.get(frames.SHUFFLE_CLEANUP_KEY) == "false"

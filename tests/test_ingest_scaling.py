"""Test that sales ingestion quarantines unparseable deeds without a second full table scan."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from stayledger.plans.datasets import Datasets
from stayledger.plans.sales import sales_ingest
from stayledger.sources.outputs import Output
from tests import building as b
from tests.comparing import assert_matches_sql_definition, rows
from tests.measuring import record_calls, find_plan_operators


def test_quarantine_scans_only_unparseable_deeds(spark, inputs, monkeypatch):
    # Throughout this module, "soon" is a synthetic unparseable date.
    deeds = [b.deed(n, "p", "2020-01-01" if n % 100 else "soon", 5) for n in range(300)]
    quarantine_calls = record_calls(monkeypatch, Output, "quarantine")
    sales_ingest(spark, b.write_tables(inputs, parcel_sales=deeds))
    [(_, _, quarantined_df)] = quarantine_calls
    assert sorted(row.sale_id for row in quarantined_df.collect()) == [0, 100, 200]
    [scan] = find_plan_operators(quarantined_df, "Scan parquet ")
    assert scan.metrics().apply("numOutputRows").value() == 3


def test_concurrent_file_writers_are_enabled_only_for_sales_table(
    spark, inputs, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    partition_by_calls = record_calls(monkeypatch, DataFrameWriter, "partitionBy")
    deeds = [
        b.deed(n, "p", sale_date, 5)
        for n, sale_date in enumerate(["2020-01-01", "", "soon"])
    ]
    sales_df = sales_ingest(spark, b.write_tables(inputs, parcel_sales=deeds))
    [(writer, partition_col)] = partition_by_calls
    assert (
        int(writer._spark.conf.get(config_key))
        > sales_df.select(partition_col).distinct().count()
    )
    assert sales_df.sparkSession is spark and spark.conf.get(config_key, None) is None


@pytest.mark.parametrize(
    "dates", [[], [None], ["soon"], ["2020-01-01", "soon", "", None]]
)
def test_ingest_preserves_null_and_duplicate_deeds(spark, inputs, output, dates):
    deeds = [
        b.deed(n, None, sale_date, None, street_name="")
        for n, sale_date in enumerate(dates)
    ]
    source = b.write_tables(inputs, parcel_sales=deeds * 2)
    out = Output(spark, output)
    assert_matches_sql_definition(
        sales_ingest(spark, source, output), "sales_ingest", source
    )
    saved_df = out.table("sales").read()
    quarantined_df = out.table("quarantine/parcel_sales").read()
    assert saved_df.dtypes == Datasets(spark, source).sales.dtypes
    assert saved_df.count() == 2 * len(dates)
    assert rows(quarantined_df, "sale_date", "street_name") == [("soon", None)] * 2 * (
        "soon" in dates
    )

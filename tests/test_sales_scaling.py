"""Tests that joining deeds to rentals does not shuffle all deeds for an address to one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayledger.algorithms import joins
from stayledger.plans import sales
from tests import building as b
from tests.measuring import get_shuffle_row_counts


def test_deeds_are_aggregated_by_day_before_shuffle(spark, inputs):
    rental_deeds = [
        b.deed(n, "p", str(b.date_at(-1 - n % 3)), n) for n in range(1, 2001)
    ]
    unrelated_deeds = [
        b.deed(n, "q", "2020-01-01", 5, street_number=str(n)) for n in range(3000, 5000)
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[b.stored("1", **b.address("1", "Elm St"))],
        search_pages=[b.page(1, b.result("1"))],
        parcel_sales=rental_deeds + unrelated_deeds,
    )
    result_df = sales.sales_turned_rentals(spark, source)
    assert [(row.sale_id, row.days_before) for row in result_df.collect()] == [
        (1998, 1)
    ]
    assert max(get_shuffle_row_counts(result_df)) < 10


@pytest.mark.parametrize(
    ("words", "most"), [(1, 20_000), (128, 2_500), (1 << 19, 1_010)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(20_000).withColumn("text", F.col("id").cast("string"))
    candidate_ids = [
        row.id
        for row in joins.prefilter_by_bloom_filter(
            df, df.filter("id % 20 = 0")
        ).collect()
    ]
    assert set(range(0, 20_000, 20)) <= set(candidate_ids)
    assert len(set(candidate_ids)) == len(candidate_ids) <= most

"""Tests that reconciliation does not parse the cells of unchanged rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from stayledger.operators import reconciliation, registry
from stayledger.sources.copies import read_curated
from tests import building as b
from tests.comparing import rows
from tests.measuring import record_calls


def test_casts_only_rows_whose_raw_text_differs_from_registry(
    spark, inputs, monkeypatch
):
    registry_rows = [
        b.stored(str(n), lat=0.0005, lon=2.5, review_count=n) for n in range(30)
    ]
    raw_df = read_curated(spark, b.write_tables(inputs, registry_rows=registry_rows))
    listings_df = registry.load_listings(raw_df)
    edited_lat = F.expr(
        "CASE listing_id WHEN '1' THEN '0.75' WHEN '2' THEN ' 0.00050' ELSE lat END"
    )
    copy_df = raw_df.withColumns({"lat": edited_lat, "base_revision": F.lit(0)})

    cast_calls = record_calls(monkeypatch, reconciliation, "typed_cells")
    changes_df = reconciliation.reconcile(listings_df, copy_df).changes
    assert rows(changes_df.drop("origin")) == [("1", "lat", "0.0005", "0.75")]
    assert [rows(call[0], "listing_id") for call in cast_calls] == [[("1",), ("2",)]]

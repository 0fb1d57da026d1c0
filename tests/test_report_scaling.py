"""Tests that the rental sales report filters out irrelevant rows before shuffling."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from stayledger.operators import sales
from stayledger.plans.neighborhoods import neighborhood_sales_report
from stayledger.sources.outputs import Output
from tests import building as b
from tests.comparing import assert_matches_sql_definition, rows
from tests.measuring import record_calls, get_shuffle_row_counts

RENTAL = b.stored("1", lat=0.5, lon=0.5, **b.address("1", "Elm St"))
NEIGHBORHOOD = b.make_boundary(b.make_box_ring(0, 0, 1, 1))


def test_deeds_of_unrelated_parcels_are_not_shuffled(spark, inputs, monkeypatch):
    unrelated_deeds = [
        b.deed(n, str(n), "2020-01-01", 5, street_number=str(n)) for n in range(2, 2000)
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[RENTAL],
        parcel_sales=[b.deed(1, "p", "2020-01-01", 5), *unrelated_deeds],
        boundaries=[NEIGHBORHOOD],
    )
    checkpoint_calls = record_calls(monkeypatch, sales, "checkpointed")
    assert rows(neighborhood_sales_report(spark, source), "sale_id") == [(1,)]
    [(latest_df,)] = checkpoint_calls
    assert max(get_shuffle_row_counts(latest_df)) < 10


@pytest.mark.parametrize(("listings", "reported"), [([RENTAL], [(4,), (8,)]), ([], [])])
def test_ranks_all_deeds_of_parcel_and_quarantines_all_unparseable_dates(
    spark, inputs, output, listings, reported
):
    other_address = b.address("2", "ASH ST")
    no_address = b.address(None, "")
    deeds = [
        *(
            b.deed(1, "left", "2010-01-01", 5),
            b.deed(2, "left", "2020-01-01", 5, **other_address),
        ),
        *(
            b.deed(3, "came", "2010-01-01", 5, **no_address),
            b.deed(4, "came", "2020-01-01", None),
        ),
        *(
            b.deed(5, "tie", "2010-01-01", 5),
            b.deed(6, "tie", "2010-01-01", 5, **other_address),
        ),
        *(
            b.deed(7, None, "2010-01-01", 5, **other_address),
            b.deed(8, "", "2020-01-01", 5),
        ),
        *(
            b.deed(9, "lost", "2010-01-01", 5),
            b.deed(10, "lost", "2020-01-01", 5, **no_address),
        ),
        # Synthetic unparseable dates.
        *(
            b.deed(11, "came", "soon", 5),
            b.deed(12, "other", "7/4/11", 5, **no_address),
        ),
        b.deed(13, "other", None, 5, **other_address),
    ]
    source = b.write_tables(
        inputs,
        registry_rows=listings,
        parcel_sales=deeds * 2,
        boundaries=[NEIGHBORHOOD],
    )
    report_df = neighborhood_sales_report(spark, source, output)
    assert rows(report_df, "sale_id") == reported
    assert_matches_sql_definition(report_df, "neighborhood_sales_report", source)
    quarantine_df = Output(spark, output).table("quarantine/parcel_sales").read()
    assert rows(quarantine_df, "sale_id", "street_name") == [(11, "ELM ST"), (12, "")]


def test_malformed_amount_on_unrelated_parcel_fails_report(spark, inputs):
    b.write_tables(inputs, registry_rows=[RENTAL], boundaries=[NEIGHBORHOOD])
    # Synthetic export with a non-numeric sale amount.
    (inputs / "sales.csv").write_text(
        "SaleID,City,ParcelNumber,StreetNumber,StreetName,SaleDate,SaleAmount\n"
        f"1,{b.CITY},other,2,ASH ST,2020-01-01,plenty\n"
    )
    source = {
        name: f"{inputs}/{name}.parquet" for name in ("registry_rows", "boundaries")
    }
    with pytest.raises(
        SparkRuntimeException, match="sale_amount is not a whole number"
    ):
        neighborhood_sales_report(
            spark, source | {"parcel_sales": f"{inputs}/sales.csv"}
        )

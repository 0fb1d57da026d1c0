"""Test that address inference does not replicate candidate sites that no listing can match."""

from __future__ import annotations

from stayledger.algorithms.proximity import nearest_within
from stayledger.models import addresses
from tests import building as b
from tests.comparing import rows
from tests.measuring import record_calls, get_shuffle_row_counts


def test_sparse_sites_are_shuffled_without_replication(spark):
    sites = [(n, 1 + 100 * n * b.DEGREES_PER_METER, 2.0) for n in range(300)]
    nearest_df = nearest_within(
        spark.createDataFrame([(1 + 1010 * b.DEGREES_PER_METER, 2.0)], ["lat", "lon"]),
        spark.createDataFrame(sites, ["site", "lat", "lon"]),
        250.0,
        2,
    )
    assert sorted(row.site for row in nearest_df.collect()) == [10, 11]
    assert max(get_shuffle_row_counts(nearest_df)) == len(sites)


def test_owner_names_without_matching_host_are_pruned_before_search(
    spark, inputs, monkeypatch
):
    owners = {"1": "DOE, ANN", "3": "ROE, BO", "5": "POE, CY"}
    source = b.write_tables(
        inputs,
        registry_rows=[b.stored("1", lat=1.0, lon=2.0, host_name="Bo")],
        parcels=[
            b.address(number, "ELM ST", owner_raw=text)
            for number, text in owners.items()
        ],
        street_layers=[
            b.make_street_layer(b.street("ELM ST", [[2.0, 1.0], [2.0, 1.001]]))
        ],
    )
    search_calls = record_calls(monkeypatch, addresses, "nearest_within")
    proposals_df = addresses.address_inference(spark, source)
    assert rows(proposals_df, "street_number", "clue") == [("3", "owner_name")]
    sites_df = search_calls[0][1]
    assert rows(sites_df, "clue", "clue_value") == [("nearby", "")] * 3 + [
        ("owner_name", "bo")
    ]

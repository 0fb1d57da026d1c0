"""Tests for ingesting permits, parcels, deeds and geometries, and for the exports built on them."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from stayledger.plans import maps, neighborhoods, owners, permits, reports, sales
from stayledger.sources.outputs import Output
from tests import building as b
from tests.comparing import rows


def test_permit_reload_overwrites_only_its_year_partition(spark, inputs, output):
    records = [
        b.address("1", "Elm St", permit_year=year) for year in (2022, 2022, 2023)
    ]
    permits.permit_list_ingest(
        spark, b.write_tables(inputs / "old", permits=records), output
    )
    records = [
        b.address(number, "Oak St ", permit_year=2023) for number in ("2", "", None)
    ]
    permits_df = permits.permit_list_ingest(
        spark, b.write_tables(inputs / "new", permits=records), output
    )
    assert rows(permits_df) == [
        (b.CITY, 2022, "1", "Elm St", 2),
        (b.CITY, 2023, "2", "Oak St ", 1),
    ]
    quarantine = Output(spark, output).partitioned_table(
        "quarantine/permits", "permit_year"
    )
    assert quarantine.read().count() == 2


@pytest.mark.parametrize("lines", ["", "A,,No Number\n"])
def test_permit_reload_without_valid_rows_clears_only_its_year_partition(
    spark, inputs, output, lines
):
    records = [
        b.address(n, "Elm St", permit_year=year)
        for n in ("1", "")
        for year in (2022, 2023)
    ]
    permits.permit_list_ingest(
        spark, b.write_tables(inputs / "old", permits=records), output
    )
    (inputs / "2023").mkdir()
    (inputs / "2023/list.csv").write_text("city,street number,street name\n" + lines)
    permits_df = permits.permit_list_ingest(
        spark, {"permits": f"{inputs}/2023/list.csv"}, output
    )
    assert rows(permits_df, "permit_year") == [(2022,)]
    quarantine = Output(spark, output).partitioned_table(
        "quarantine/permits", "permit_year"
    )
    expected = [(2022, "Elm St")] + [(2023, "No Number")] * bool(lines)
    assert rows(quarantine.read(), "permit_year", "street_name") == expected


def test_new_parcel_export_overwrites_only_its_city(spark, inputs, output):
    parcels = [{"city": city, "parcel_number": "001"} for city in ("A", "a", "a")]
    owners.parcel_export_ingest(
        spark, b.write_tables(inputs / "old", parcels=parcels), output
    )
    parcels = [{"city": "a", "parcel_number": "002"}]
    source = b.write_tables(inputs / "new", parcels=parcels)
    parcels_df = owners.parcel_export_ingest(spark, source, output)
    assert rows(parcels_df, "city", "parcel_number") == [("A", "001"), ("a", "002")]


def test_strict_sales_ingest_fails_before_overwriting_table(spark, inputs, output):
    out = Output(spark, output)
    deeds = [b.deed(1, "p", "2020-01-01", 5), b.deed(2, "p", "", 5)]
    source = b.write_tables(inputs, parcel_sales=deeds)
    sales.sales_ingest(spark, source, output, strict=True)
    b.write_tables(inputs, parcel_sales=[b.deed(3, "p", "7/4/11", 5)])
    with pytest.raises(ValueError, match="Sale 3 has the unreadable date '7/4/11'"):
        sales.sales_ingest(spark, source, output, strict=True)
    assert rows(out.table("sales").read(), "sale_id", "date_status") == [
        (1, "ok"),
        (2, "blank"),
    ]
    assert rows(out.table("quarantine/parcel_sales").read(), "sale_date") == [
        ("7/4/11",)
    ]


def test_latest_parcel_sales_handles_ties_nulls_and_cutoff(spark, inputs):
    deeds = [
        *(
            b.deed(1, "later zero", "2010-01-01", 100),
            b.deed(2, "later zero", "2020-01-01", 0),
        ),
        *(
            b.deed(3, "twins", "2010-01-01", 100),
            b.deed(4, "twins", "2010-01-01", None),
        ),
        *(
            b.deed(5, "", "2010-01-01", 1, street_name=""),
            b.deed(6, None, "2010-01-01", 1),
        ),
        *(b.deed(7, "at cutoff", "2000-01-01", 1), b.deed(8, "at cutoff", None, 9)),
        b.deed(9, "too old", "2000-01-01 00:59:59+01", 1),
    ]
    latest_df = sales.latest_parcel_sales(
        spark, b.write_tables(inputs, parcel_sales=deeds)
    )
    assert rows(latest_df, "sale_id") == [(2,), (3,), (6,), (7,)]


@pytest.mark.usefixtures("many_partitions")
def test_sales_report_is_sorted_csv_and_overwritten_on_rerun(spark, inputs, output):
    numbers = [str(number) for number in range(1, 41)]
    listings = [
        b.stored(f"9{n}", lat=0.5, lon=0.5, **b.address(n, "Elm St")) for n in numbers
    ]
    outside_listing = b.stored("10", lat=5, lon=5, **b.address("40", "elm st"))
    deeds = [
        b.deed(int(n), n, "2019-03-08 00:00:00-05", 0, street_number=n) for n in numbers
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[*listings, outside_listing],
        parcel_sales=[
            *deeds,
            b.deed(99, "1", "unknown", 1),
            b.deed(98, "2", "2021-01-01", None),
        ],
        boundaries=[b.make_boundary(b.make_box_ring(0, 0, 1, 1)), b.make_boundary([])],
    )
    out = Output(spark, output)

    def read_report() -> tuple[list, list]:
        return b.read_csv_folder(
            f"{out.table('sales_report').current().path}/boundary_id=1"
        )

    neighborhoods.neighborhood_sales_report(spark, source, output)
    header, csv_rows = read_report()
    assert header == ["street name", "street number", "SaleDate", "SaleAmount"]
    assert csv_rows[0] == ["ELM ST", "1", "2019-03-08 05:00:00+00:00", "0"]
    assert [row[1] for row in csv_rows] == sorted(["1", *set(numbers) - {"2", "40"}])
    assert rows(out.table("quarantine/parcel_sales").read(), "sale_id") == [(99,)]
    assert rows(out.table("quarantine/boundaries").read(), "boundary_id") == [(2,)]

    neighborhoods.neighborhood_sales_report(
        spark, source, output, cutoff=date(2020, 1, 1)
    )
    assert read_report()[1] == [["ELM ST", "1", "2021-01-01 00:00:00+00:00", ""]]


def test_saves_valid_geometries_as_multipart_and_quarantines_invalid_ones(
    spark, inputs, output
):
    ring = b.make_box_ring(0, 0, 2, 1)
    features = [b.street("Elm St", ring[:2]), b.street("Well", ring[0], "Point")]
    source = b.write_tables(
        inputs,
        boundaries=[b.make_boundary(ring), b.make_boundary(ring[:-1])],
        street_layers=[b.make_street_layer(*features), {"geojson": "{"}],
    )
    out = Output(spark, output)
    neighborhoods.boundary_load(spark, source, output)
    assert rows(out.table("boundaries").read(), "boundary_id", "polygons") == [
        (1, [[ring]])
    ]
    assert rows(out.table("quarantine/boundaries").read(), "boundary_id") == [(2,)]
    maps.street_layer_load(spark, source, output)
    assert rows(out.table("streets").read(), "street_name", "lines") == [
        ("Elm St", [ring[:2]])
    ]
    quarantine_df = out.table("quarantine/street_layers").read()
    quarantined_rows = rows(quarantine_df, "layer_id", "feature_idx", "problem")
    assert quarantined_rows == [(1, 1, "not_a_line"), (2, None, "unreadable_layer")]


def test_string_coordinates_are_invalid_geometry(spark, inputs, output):
    ring = b.make_box_ring(0, 0, 2, 1)
    coords = {"Polygon": [ring], "MultiPolygon": [[ring]]}
    texts = [
        json.dumps({"type": geom_type, "coordinates": str(coords[geom_type])})
        for geom_type in coords
    ]
    source = b.write_tables(
        inputs,
        boundaries=[{"layer": "neighborhood", "geojson": text} for text in texts],
        street_layers=[
            b.make_street_layer(b.street("Elm St", str(ring)), b.street("Oak St", ring))
        ],
    )
    assert (
        rows(neighborhoods.boundary_load(spark, source), "is_valid") == [(False,)] * 2
    )
    assert rows(maps.street_layer_load(spark, source, output), "street_name") == [
        ("Oak St",)
    ]
    quarantine_df = Output(spark, output).table("quarantine/street_layers").read()
    assert rows(quarantine_df, "street_name", "problem") == [("Elm St", "not_a_line")]


def test_map_layers_are_valid_geojson_features(spark, inputs, output):
    coords = [[-0.00001, 1.5], [2.0, 3.123456789012345]]
    streets = [
        b.street('Rue "É"\n', coords),
        b.street(None, [coords], "MultiLineString"),
    ]
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored("1", lat=1.5, lon=-2, street_number="4"),
            b.stored("unlocated"),
        ],
        street_layers=[b.make_street_layer(*streets)],
    )
    maps.map_layer_export(spark, source, output)
    index_df = maps.map_layer_export(spark, source, output)
    assert rows(index_df, "layer", "n_features", "n_red") == [
        ("listings", 1, 1),
        ("streets", 2, 0),
    ]

    def read_features(layer: str) -> list[dict]:
        export_dir = Path(Output(spark, output).table("map_layers").current().path)
        texts = (
            file.read_text("utf-8")
            for file in export_dir.glob(f"layer={layer}/*/part-*")
        )
        return [json.loads(line) for text in texts for line in text.splitlines()]

    properties = {
        "city": b.CITY,
        "listing_id": "1",
        "rental_type": None,
        "color": "red",
    }
    assert read_features("listings") == [
        b.street(None, [-2, 1.5], "Point") | {"properties": properties}
    ]
    assert {
        f["properties"]["street_name"]: f["geometry"] for f in read_features("streets")
    } == {street["properties"]["name"]: street["geometry"] for street in streets}


def test_city_report_text_matches_source_tables(spark, inputs, output):
    source = b.write_tables(
        inputs,
        registry_rows=[
            b.stored("1", host_id="7", host_name="*Jo*", **b.address("1", "Elm St")),
            b.stored("2", host_id="7", **b.address("2", "Elm St")),
            b.stored("3", city="Quiet"),
        ],
        permits=[b.address("1", "Elm St", permit_year=2023)] * 2,
        parcels=[b.address("2", "ELM ST", owner_raw="DOE, JANE")] * 2,
        search_pages=[
            b.page(1, *map(b.result, "12")),
            b.page(2, *map(b.result, "24"), run=1),
        ],
    )
    report_by_city = dict(
        rows(reports.city_readable_report(spark, source, output), "city", "report")
    )
    for expected_text in (
        "Listings in the registry: 3,",
        "| 1 | 1 | 1 |",
        "50% are at an approved address",
        "1. \\*Jo\\* (host 7): 2 listed, 1 unapproved",
        "1. Jane Doe: 1 listed, 1 unapproved",
        "run of 2024-01-07: 2.",
        "Gone since the run before: 1",
    ):
        assert expected_text in report_by_city[b.CITY]
    assert all(
        fallback in report_by_city["Quiet"]
        for fallback in reports.FALLBACK_MESSAGES.values()
    )
    report_files = Path(
        Output(spark, output).table("city_reports").current().path
    ).glob("*/part-*")
    assert {file.read_text("utf-8").rstrip() for file in report_files} == set(
        report_by_city.values()
    )

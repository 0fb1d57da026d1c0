"""CLI tests using the CSV and GeoJSON files that a volunteer for a single city would have."""

from __future__ import annotations

import json

import pytest

from stayledger import cli
from stayledger.jobs import discover_jobs
from stayledger.sources.outputs import Output
from tests import building as b
from tests.comparing import rows

INPUT_FILES = {
    "registry_rows": "id,lat,lon,type,title,street number,street name\n5,0.5,0.5,,Old,7,Elm St\n",
    "permits": "street number,street name\n7,Elm St\n",
    "parcels": 'OwnerName,ParcelNumber,StreetNumber,StreetName,Unit\n"DOE, JO",01,7,ELM ST,\n',
    "parcel_sales": (
        "ParcelNumber,SaleDate,SaleAmount,StreetName,StreetNumber\n"
        "01,1999/03/08 05:00:00+00,250000,ELM ST,7\n"
    ),
}


@pytest.fixture
def run(spark, inputs, output):
    data_dir = b.write_tables(inputs, search_pages=[b.page(1, b.result("5"))])
    constants = {"city": b.CITY, "permit_year": 2025}
    (inputs / "docks.geojson").write_text(
        b.make_boundary(b.make_box_ring(0, 0, 1, 1))["geojson"]
    )
    config = {"boundaries": {"path": f"{inputs}/docks.geojson", "constants": constants}}
    for table, text in INPUT_FILES.items():
        path = inputs / f"{table}.csv"
        path.write_text(text)
        needs_row_ids = table in ("parcels", "parcel_sales")
        config[table] = {
            "path": str(path),
            "constants": constants,
            "number_rows": needs_row_ids,
        }
    (inputs / "inputs.json").write_text(json.dumps(config))
    common_args = [
        "--data",
        data_dir,
        "--inputs",
        f"{inputs}/inputs.json",
        "--output",
        output,
    ]
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([*args, *common_args])
    )


def test_refresh_from_csv_files(run):
    refreshed = run("registry_refresh", "--permit-year", "2025")
    assert rows(refreshed, "title", "approved", "owner_name") == [
        ("Home 5", True, "Jo Doe")
    ]


def test_sales_report_from_csv_and_geojson_files(run):
    report = run("neighborhood_sales_report", "--cutoff", "1990-01-01")
    assert rows(report, "street_name", "street_number", "sale_amount") == [
        ("ELM ST", "7", 250000)
    ]


def test_saves_result_of_job_that_writes_no_tables(spark, run, output):
    run("neighborhood_rental_counts")
    saved = Output(spark, output).table("results/neighborhood_rental_counts").read()
    assert rows(saved) == [(1, b.CITY, "docks", 1)]


@pytest.mark.parametrize(
    "job", ["search_page_validation", "map_layer_export", "room_type_model"]
)
def test_saves_result_of_job_that_writes_other_tables(spark, run, output, job):
    returned = rows(run(job))
    assert (
        returned
        and rows(Output(spark, output).table(f"results/{job}").read()) == returned
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_initial_refresh_merges_edited_copies_of_input(run, inputs):
    (inputs / "ann.csv").write_text(INPUT_FILES["registry_rows"].replace(",7,", ",8,"))
    (inputs / "bo.csv").write_text("id,comments\n5,blue door\n")
    refreshed = run(
        "registry_refresh", "--copies", f"{inputs}/ann.csv", f"{inputs}/bo.csv"
    )
    assert rows(refreshed, "city", "street_number", "comments") == [
        (b.CITY, "8", "blue door")
    ]

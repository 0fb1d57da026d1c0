"""Builders for small test input tables. All data, including response bodies, is synthetic."""

from __future__ import annotations

import csv
import json
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayledger.sources.schemas import SCHEMAS

CITY = "Elmford"
FIRST_RUN_DATE = date(2024, 1, 6)
# Degrees of latitude per meter.
DEGREES_PER_METER = 1 / 111_194.93
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def date_at(offset: int) -> date:
    """Return the date `offset` days after the first run."""
    return FIRST_RUN_DATE + timedelta(days=offset)


def timestamp_at(**offset: float) -> datetime:
    """Return midnight UTC on the first run date plus `offset`, given as timedelta arguments."""
    return datetime(2024, 1, 6, tzinfo=timezone.utc) + timedelta(**offset)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table and create any other missing input table empty.

    Omitted fields are null, except that `city` and a numeric first column get defaults.
    """
    assert set(tables) <= set(SCHEMAS)
    for name, ddl in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if path.exists() and name not in tables:
            continue
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [
            {schema.names[0]: row_number, "city": CITY, **row}
            for row_number, row in enumerate(tables.get(name, []), 1)
        ]
        path.mkdir(parents=True, exist_ok=True)
        part_file = path / f"part-{len(list(path.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema), part_file)
    return str(folder)


def address(number: str | None, name: str | None, **fields: object) -> dict:
    """A row of any table with a street number and name."""
    return {"street_number": number, "street_name": name, **fields}


def stored(listing_id: str | None, **fields: object) -> dict:
    """Build a stored registry row, converting non-null fields to strings."""
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return {"listing_id": listing_id, **string_fields}


def result(
    listing_id: object, lat: object = 1.0, lon: object = 2.0, **keys: object
) -> dict:
    """Build a single search result."""
    listing = {
        "id": listing_id,
        "city": CITY,
        "name": f"Home {listing_id}",
        "roomTypeCategory": "entire_home",
        "coordinate": {"latitude": lat, "longitude": lon},
    }
    return {"listing": listing | keys}


def make_search_body(results: object, next_cursor: str | None = None) -> str:
    """Build the JSON body of a search response."""
    payload = {
        "searchResults": results,
        "paginationInfo": {"nextPageCursor": next_cursor},
    }
    return json.dumps({"data": {"presentation": {"staysSearch": {"results": payload}}}})


def page(
    fetch_id: int, *results: object, run: int = 0, then: str | None = None, **fields
) -> dict:
    """Build a search page row dated `run` days after the first run, with next cursor `then`."""
    return {
        "fetch_id": fetch_id,
        "run_date": date_at(run),
        "area_id": 1,
        "tile_idx": 0,
        "page_no": 0,
        "fetched_at": timestamp_at(days=run, hours=12),
        "saved_at": timestamp_at(days=run, hours=12),
        "body": make_search_body(results, then),
        **fields,
    }


def make_detail_body(host_ids: list, names: list) -> str:
    """Build the JSON body of a detail response, with one host section per ID and per name."""
    overviews = [
        {
            "sectionId": "HOST_OVERVIEW_DEFAULT",
            "loggingData": {"eventData": {"pdpContext": {"hostId": host_id}}},
        }
        for host_id in host_ids
    ]
    cards = [
        {"sectionId": "MEET_YOUR_HOST", "section": {"cardData": {"name": n}}}
        for n in names
    ]
    non_host_card = {
        "sectionId": "MEET_A_HELPER",
        "section": {"cardData": {"name": "Helper"}},
    }
    sections = {
        "sbuiData": {"sectionConfiguration": {"root": {"sections": overviews}}},
        "sections": [non_host_card, *cards],
    }
    return json.dumps(
        {"data": {"presentation": {"stayProductDetailPage": {"sections": sections}}}}
    )


def make_host_lookup(
    lookup_id: int, listing_id: str, host_id: object, name: object, **fields
) -> dict:
    """Build a detail page row containing a host lookup response."""
    return {
        "lookup_id": lookup_id,
        "listing_id": listing_id,
        "fetched_at": timestamp_at(hours=13),
        "body": make_detail_body([host_id], [name]),
        **fields,
    }


def deed(
    sale_id: int, parcel: str | None, date_str: str | None, amount: int | None, **fields
) -> dict:
    """Build a parcel sale row. The address defaults to 1 ELM ST."""
    sale = {
        "sale_id": sale_id,
        "parcel_number": parcel,
        "sale_date": date_str,
        "sale_amount": amount,
    }
    return address("1", "ELM ST") | sale | fields


def make_box_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    """Build a closed rectangular ring from bounding box coordinates."""
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_boundary(*rings: list, layer: str = "neighborhood", **fields: object) -> dict:
    """Build a boundary row containing a single GeoJSON polygon."""
    geojson = json.dumps({"type": "Polygon", "coordinates": rings})
    return {"layer": layer, "geojson": geojson, **fields}


def street(
    name: str | None, coordinates: object, geometry_type: str = "LineString"
) -> dict:
    """Build a GeoJSON street feature."""
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return {"type": "Feature", "properties": {"name": name}, "geometry": geometry}


def make_street_layer(*features: object, **fields: object) -> dict:
    """Build a street layer row from the given GeoJSON features."""
    return {
        "geojson": json.dumps({"type": "FeatureCollection", "features": features}),
        **fields,
    }


def read_csv_folder(folder: str | Path) -> tuple[list[str], list[list[str]]]:
    """Read a folder's CSV files in filename order and return their shared header and all rows."""
    headers, rows = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_rows = csv.reader(file)
        headers.add(tuple(header))
        rows += file_rows
    (header,) = headers
    return list(header), rows

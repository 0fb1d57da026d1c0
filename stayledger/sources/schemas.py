"""Schemas for all input tables, and header mappings for the CSV inputs."""

from __future__ import annotations

SCHEMAS = {
    "search_areas": (
        "area_id bigint, city string, ne_lat double, ne_lon double, sw_lat double, sw_lon double"
    ),
    "search_pages": (
        "fetch_id bigint, run_date date, area_id bigint, city string, tile_idx int, page_no int, "
        "page_cursor string, fetched_at timestamp, saved_at timestamp, body string"
    ),
    "detail_pages": "lookup_id bigint, listing_id string, fetched_at timestamp, body string",
    "registry_rows": (
        "line_no bigint, city string, listing_id string, lat string, lon string, "
        "room_type string, title string, street_number string, street_name string, "
        "last_seen string, review_count string, host_id string, host_name string, comments string"
    ),
    "registry_edits": (
        "edit_id bigint, listing_id string, edited_at timestamp, street_number string, "
        "street_name string, lat double, lon double, comments string"
    ),
    "permits": "city string, permit_year int, street_number string, street_name string",
    "parcels": (
        "record_id bigint, city string, parcel_number string, street_number string, "
        "street_name string, unit string, owner_raw string"
    ),
    "parcel_points": "point_id bigint, city string, parcel_number string, lat double, lon double",
    "parcel_sales": (
        "sale_id bigint, city string, parcel_number string, street_number string, "
        "street_name string, sale_date string, sale_amount bigint"
    ),
    "boundaries": (
        "boundary_id bigint, city string, layer string, boundary_name string, geojson string"
    ),
    "street_layers": "layer_id bigint, city string, geojson string",
}

# The registry's columns and their CSV headers, in file order. `{year}` is the permit year.
REGISTRY_HEADERS = {
    "listing_id": "id",
    "lat": "lat",
    "lon": "lon",
    "room_type": "type",
    "title": "title",
    "street_number": "street number",
    "street_name": "street name",
    "approved": "{year} approved",
    "last_seen": "last seen",
    "review_count": "ratings",
    "host_id": "host id",
    "host_name": "host name",
    "owner_name": "owner name",
    "count_by_host_id": "count by host id",
    "count_by_owner_name": "count by owner name",
    "comments": "comments",
}
# Header of the extra column in editable exports that records each row's source revision.
REVISION_HEADER = "revision"

# Column names and CSV headers of the tables that cities and assessors publish.
CSV_HEADERS = {
    "registry_rows": {**REGISTRY_HEADERS, "city": "city"},
    "permits": {
        "city": "city",
        "street_number": "street number",
        "street_name": "street name",
    },
    "parcels": {
        "record_id": "RecordID",
        "city": "City",
        "parcel_number": "ParcelNumber",
        "street_number": "StreetNumber",
        "street_name": "StreetName",
        "unit": "Unit",
        "owner_raw": "OwnerName",
    },
    "parcel_sales": {
        "sale_id": "SaleID",
        "city": "City",
        "parcel_number": "ParcelNumber",
        "street_number": "StreetNumber",
        "street_name": "StreetName",
        "sale_date": "SaleDate",
        "sale_amount": "SaleAmount",
    },
}

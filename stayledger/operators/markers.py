"""Convert registry rows into colored, labelled map markers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import (
    render_template,
    html_escape,
    lookup_value,
    plain_degrees,
)
from stayledger.operators.permits import status

# The marker color of each permit status.
STATUS_COLORS = {"approved": "green", "unapproved": "red", "unknown": "gray"}
# `{query}` becomes `place/<address>/` or `search/<lat>,<lon>`.
MAP_URL_TEMPLATE = "https://maps.example/{query}"
LISTING_URL_TEMPLATE = "https://stays.example/rooms/{listing_id}"


def _render_link_item(url: Column, text: Column) -> Column:
    template = '<li><a href="{url}">{text}</a></li>'
    return render_template(template, url=html_escape(url), text=html_escape(text))


def markers(
    registry: DataFrame,
    map_url_template: str = MAP_URL_TEMPLATE,
    listing_url_template: str = LISTING_URL_TEMPLATE,
) -> DataFrame:
    """Build one marker per registry row, with a popup linking to the location and the listing.

    A row without a street number is labelled with its approximate coordinates. Nulls render as
    empty strings, and all data values in the popup are HTML-escaped.
    """
    has_number = F.col("street_number").isNotNull()
    address = render_template(
        "{number} {name}", number=F.col("street_number"), name=F.col("street_name")
    )
    coordinates = render_template(
        "{lat},{lon}", lat=plain_degrees(F.col("lat")), lon=plain_degrees(F.col("lon"))
    )
    place_path = render_template(
        "place/{place}/", place=F.url_encode(F.concat_ws(" ", address, "city"))
    )
    query = F.when(has_number, place_path).otherwise(
        F.concat(F.lit("search/"), coordinates)
    )
    label = F.when(has_number, address).otherwise(
        F.concat(coordinates, F.lit(" (approximate)"))
    )
    popup = F.concat(
        F.lit("<ul>"),
        _render_link_item(F.col("location_url"), F.col("label")),
        _render_link_item(
            render_template(
                listing_url_template, listing_id=F.url_encode("listing_id")
            ),
            render_template("Listing ({kind})", kind=F.col("rental_type")),
        ),
        F.lit("</ul>"),
    )
    return registry.select(
        "listing_id",
        "city",
        "lat",
        "lon",
        F.col("room_type").alias("rental_type"),
        lookup_value(status(), STATUS_COLORS).alias("color"),
        F.lit("home").alias("icon"),
        F.lit("fa").alias("icon_prefix"),
        label.alias("label"),
        render_template(map_url_template, query=query).alias("location_url"),
    ).withColumn("popup", popup)

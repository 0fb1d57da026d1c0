"""Synthetic input tables with data skew and edge cases.

In most tables, a third of the rows share one key or location. The rest include blank values,
duplicates, malformed text, path-unsafe names, and coordinates near the pole and the antimeridian.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

from stayledger.operators.tiles import BBOX_COLUMNS
from tests import building as b

# City name -> (lat, lon) center point for its listings.
CITIES = {
    b.CITY: (40.0, -75.0),
    "elmford": (40.001, -75.001),
    "": (-33.0, 179.9995),
    "São Brás/Norte=1 %20*": (89.9992, 10.0),
    "007": (0.25, -0.25),
    "Long " * 80: (60.0, 25.0),
}
NUMBERS = ["1", "2", "10", "9", "412A", " 1", "1.", "", None]
STREETS = [
    "Elm St",
    "ELM ST",
    "Elm Street",
    "Elm  St. ",
    "Elms St",
    "Peña Rd",
    "Pena Rd",
    ".",
    "",
]
TEXTS = [
    'say "hi", ok',
    "a\r\nb\rc\n",
    "back\\slash\\",
    " ",
    "NA",
    "<b>&'😀",
    "#",
    "",
    None,
]
OWNERS = [
    *(
        "DOE, JANE",
        "DOE, JANE Q & JOHN",
        "DOE, JANNE",
        "DOE, JAN",
        "DOE, JUNE",
        "MUÑOZ, JOSÉ",
    ),
    *(
        "MUNOZ, JOSÉ",
        "ACME HOMES LLC",
        "ACME HOME LLC",
        "O'NEIL, PAT",
        "123",
        " ",
        "",
        None,
    ),
]
WORDS = "cozy bright loft near old park with deck and pool by the lake in a quiet lane".split()
DATES = [
    *(
        "2000/01/01 00:00:00+00",
        "2000-01-01 00:30:00+01",
        "1999-12-31 21:30:00-05",
        "1900-01-01",
    ),
    *(
        "2023-02-29",
        "2021-03-08T05:00:00Z",
        "2024-01-06 23:59:59",
        "7/4/11",
        " ",
        "",
        None,
    ),
]
RUN_DAY_OFFSETS = [0, 26, 54, 176, 210, 330, 406]
STORED_IDS = [str(number) for number in range(1, 300)] + ["é😀", " 5", "9" * 70]
ALL_IDS = STORED_IDS + [str(number) for number in range(1000, 1040)]


def write_awkward_tables(folder: Path, seed: int = 1) -> str:
    """Generate all ten input tables and write them to `folder`."""
    rng = Random(seed)
    return b.write_tables(
        folder,
        search_areas=_generate_search_areas(),
        search_pages=_generate_search_pages(rng),
        detail_pages=_generate_host_lookups(rng),
        registry_rows=_generate_registry_rows(rng),
        registry_edits=_generate_registry_edits(rng),
        permits=[
            _random_address(rng, permit_year=rng.randint(2021, 2024))
            for _ in range(150)
        ],
        parcels=[_random_parcel(rng) for _ in range(200)],
        parcel_sales=[_random_deed(rng, sale_id) for sale_id in range(900)],
        boundaries=_generate_boundaries(),
        street_layers=_generate_street_layers(rng),
    )


def _skewed_choice(rng: Random, values: list):
    """Return the first value with probability 1/3, otherwise a uniformly random value."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_point(rng: Random, city: str, spread: float) -> tuple[float, float]:
    lat, lon = CITIES[city]
    lon += rng.uniform(-spread, spread) / math.cos(math.radians(lat))
    lat = min(90.0, lat + rng.uniform(-spread, spread))
    precision = rng.choice([3, 6, 6, 6])
    return round(lat, precision), round((lon + 180) % 360 - 180, precision)


def _random_title(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(TEXTS)
    words = WORDS[: _skewed_choice(rng, [5, 3, 4, 9, 11, 14, 17])]
    return " ".join(word for word in words if rng.random() < 0.93) + rng.choice(
        ["", " 2!"]
    )


def _random_address(rng: Random, **fields: object) -> dict:
    city = _skewed_choice(rng, list(CITIES))
    return b.address(
        _skewed_choice(rng, NUMBERS), _skewed_choice(rng, STREETS), city=city, **fields
    )


def _generate_registry_rows(rng: Random) -> list[dict]:
    rows = []
    for index, listing_id in enumerate([*STORED_IDS, *["7"] * 100, "", None]):
        address = _random_address(rng)
        in_hotspot = index % 2 == 0
        if in_hotspot:
            address |= {
                "city": b.CITY,
                "street_number": _skewed_choice(rng, [None, *[str(index)] * 9]),
            }
        lat, lon = _random_point(rng, address["city"], 0.0002 if in_hotspot else 0.003)
        row = b.stored(
            listing_id,
            lat=rng.choice([lat] * 30 + [f" {lat} ", "91", "1e1", ""]),
            lon=rng.choice([lon] * 30 + ["1,5", None]),
            room_type=_skewed_choice(
                rng, ["entire_home", "private_room", "<odd>", "", None]
            ),
            title=_random_title(rng),
            last_seen=_skewed_choice(
                rng, ["2023-12-02", " 2023-10-21", "2023-11-31", "2030-01-01"]
            ),
            review_count=rng.choice(["0", "007", "12", "-1", "9" * 19, "", None]),
            host_id=_skewed_choice(
                rng, ["h1", "h2", f"solo{index}", f"solo{index}", "", None]
            ),
            host_name=_skewed_choice(rng, ["Jane", "JOSÉ & Co", "42", *TEXTS]),
            comments=rng.choice(TEXTS),
            **address,
        )
        rows.append(row)
    rng.shuffle(rows)
    return rows


def _generate_search_areas() -> list[dict]:
    city_boxes = [
        (city, y + 0.01, x + 0.01, y, x - 0.01) for city, (y, x) in CITIES.items()
    ]
    global_box = ("007", 90, 180, -90, -180)
    inverted_box = (b.CITY, 39, -76, 41, -74)
    point_box = (b.CITY, 40, -75, 40, -75)
    boxes = [*city_boxes, global_box, inverted_box, point_box]
    return [dict(zip(("city", *BBOX_COLUMNS), box, strict=True)) for box in boxes]


def _random_search_result(rng: Random, city: str) -> object:
    if rng.random() < 0.03:
        return rng.choice([None, 5, "banner", {}, {"listing": None}, {"listing": [1]}])
    listing_id = _skewed_choice(rng, ALL_IDS)
    lat, lon = _random_point(rng, city, 0.003)
    return b.result(
        rng.choice([listing_id] * 150 + [1234567890123456789, None, ""]),
        rng.choice([lat] * 30 + [None, "40.0", 95]),
        lon,
        city=rng.choice([city] * 20 + [None, city + " "]),
        name=_random_title(Random(listing_id + rng.choice("aab"))),
        roomTypeCategory=rng.choice(["entire_home"] * 20 + ["private_room", "", None]),
        avgRatingLocalized=_skewed_choice(
            rng, [f"4.9 ({rng.randrange(50)})", "New", "(1,204)", 7]
        ),
    )


def _generate_search_pages(rng: Random) -> list[dict]:
    bad_bodies = [
        None,
        "",
        "<html>",
        "null",
        "{}",
        b.make_search_body({}),
        b.make_search_body([{"listing": {}}]),
    ]
    pages = []
    for fetch_id in range(300):
        city, run_offset = _skewed_choice(rng, list(CITIES)), rng.choice(
            RUN_DAY_OFFSETS
        )
        fetched_at = b.timestamp_at(
            days=run_offset, minutes=1320 + 15 * rng.randrange(16)
        )
        page = b.page(
            fetch_id,
            *(_random_search_result(rng, city) for _ in range(rng.randrange(12))),
            run=run_offset,
            then=rng.choice([None, "a", "b", ""]),
            page_cursor=rng.choice([None, None, "a", "b", ""]),
            city=city,
            area_id=_skewed_choice(rng, [1, 2, 99]),
            tile_idx=_skewed_choice(rng, [0, 3, 7]),
            page_no=rng.randrange(3),
            fetched_at=fetched_at,
            saved_at=b.timestamp_at(days=run_offset + 1, hours=1),
        )
        pages.append(
            page | ({"body": rng.choice(bad_bodies)} if rng.random() < 0.1 else {})
        )
    cursor_cycle_pages = [
        b.page(
            1000 + n,
            area_id=3,
            page_cursor=f"c{n}" if n else None,
            then=f"c{n % 140 + 1}",
        )
        for n in range(150)
    ]
    return pages + cursor_cycle_pages + [_skewed_choice(rng, pages) for _ in range(150)]


def _generate_host_lookups(rng: Random) -> list[dict]:
    edge_case_bodies = [
        None,
        "{",
        "[]",
        b.make_detail_body([], []),
        b.make_detail_body([None, "x"], ["", "y"]),
    ]
    lookups = [
        b.make_host_lookup(
            lookup_id,
            _skewed_choice(rng, ALL_IDS),
            rng.choice(["h1", "h3", 77, None]),
            rng.choice(["Jane", "Pat", None]),
            fetched_at=b.timestamp_at(
                days=rng.choice(RUN_DAY_OFFSETS), hours=rng.choice([22, 24, 46, 47])
            ),
            **({"body": rng.choice(edge_case_bodies)} if rng.random() < 0.2 else {}),
        )
        for lookup_id in range(400)
    ]
    return lookups + rng.choices(lookups, k=40)


def _generate_registry_edits(rng: Random) -> list[dict]:
    edits = [
        _random_address(
            rng,
            edit_id=edit_id,
            listing_id=_skewed_choice(rng, [*ALL_IDS[::-4], "nobody"]),
            edited_at=b.timestamp_at(minutes=rng.randrange(5)),
            lat=rng.choice([None, 40.0, 100.0, math.nan]),
            lon=rng.choice([None, -75.0, -math.inf]),
            comments=rng.choice(TEXTS),
        )
        for edit_id in range(150)
    ]
    return edits + rng.choices(edits, k=30)


def _random_parcel(rng: Random) -> dict:
    row = _random_address(
        rng,
        parcel_number=_skewed_choice(rng, ["007", "7", "8", "", None]),
        unit=rng.choice([None, None, "", " ", "B"]),
        owner_raw=_skewed_choice(rng, OWNERS + TEXTS),
    )
    return row | {
        "street_name": _skewed_choice(rng, [row["street_name"].upper()] * 5 + STREETS)
    }


def _random_deed(rng: Random, sale_id: int) -> dict:
    iso_date = f"{rng.randint(1995, 2025)}-0{rng.randint(1, 3)}-01"
    amounts = [rng.randrange(1, 50) * 10_000] * 8 + [0, -5, 10**12, None]
    sale = {"sale_date": rng.choice([iso_date] * 20 + DATES), "sale_id": sale_id}
    return _random_parcel(rng) | sale | {"sale_amount": rng.choice(amounts)}


def _generate_boundaries() -> list[dict]:
    exterior = b.make_box_ring(-75.002, 39.998, -74.998, 40.002)
    exclave = b.make_box_ring(-1, 0, 0, 1)
    hole = b.make_box_ring(-75, 40, -74.999, 40.001)
    star = [
        [-75 + radius * math.cos(step / 32), 40 + radius * math.sin(step / 32), 12]
        for step, radius in enumerate([0.00317, 0.00013] * 100)
    ]
    overlapping = {
        "type": "MultiPolygon",
        "coordinates": [[exterior], [hole], [exclave]],
    }
    invalid_geojson = [
        None,
        "{",
        '{"type":"Point","coordinates":[1,2]}',
        '{"type":"Polygon"}',
    ]
    return [
        b.make_boundary(exterior, hole[::-1], boundary_name="Ring"),
        b.make_boundary([*star, star[0]], layer="permit_zone"),
        b.make_boundary(b.make_box_ring(-200, -100, 200, 100)),
        b.make_boundary(b.make_box_ring(24, 59, 25, 61), layer="permit_zone"),
        b.make_boundary(b.make_box_ring(-75, 40, -75, 40)),
        b.make_boundary(b.make_box_ring(5, 5, 6, 6), layer="park"),
        b.make_boundary(geojson=json.dumps(overlapping), layer="permit_zone"),
        *(b.make_boundary(geojson=text) for text in invalid_geojson),
        *(
            b.make_boundary(*rings)
            for rings in ([], [exterior[:-1]], [exterior, []], [[["1", 2]] * 4])
        ),
    ]


def _generate_street_layers(rng: Random) -> list[dict]:
    def random_line(city: str) -> list:
        return [_random_point(rng, city, 0.004)[::-1] for _ in range(rng.randint(2, 3))]

    layers = [
        b.make_street_layer(
            *(
                b.street(rng.choice(STREETS + TEXTS), random_line(city))
                for _ in range(4)
            ),
            b.street(
                "Elm St", [random_line(city), random_line(city)], "MultiLineString"
            ),
            city=city,
        )
        for city in CITIES
    ]
    edge_case_layer = b.make_street_layer(
        None,
        7,
        b.street("Dot", [[-75, 40], [-75, 40]]),
        b.street("Highway", [[-2, -1.5], [1.5, 2.001]]),
        *(
            b.street("Bad", coords)
            for coords in (None, [], [[1, 2]], [[1, 2], ["3", 4]], [[1, 2], [3]])
        ),
        b.street("Well", [1, 2], "Point"),
    )
    malformed_layers = [
        {"geojson": text} for text in (None, "{", '{"type":"Feature","features":[]}')
    ]
    return [
        *layers,
        *[layers[0]] * 5,
        edge_case_layer,
        b.make_street_layer(),
        *malformed_layers,
    ]

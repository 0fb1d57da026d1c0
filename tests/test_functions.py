"""Test column expressions against hand-computed values. Malformed inputs are synthetic."""

from __future__ import annotations

import base64
import html
from datetime import date
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stayledger.functions import (
    addresses,
    cells,
    dates,
    documents,
    geo,
    owners,
    parties,
    text,
)
from stayledger.operators.hosts import lookup_key
from stayledger.operators.pages import review_count


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases: dict) -> None:
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return assert_cases


def test_owner_name(check):
    check(
        owners.owner_name,
        {
            "DOE, JANE": "Jane Doe",
            "DOE, JANE Q": "Jane Doe",
            "DOE, JANE MAY": "Jane May Doe",
            "DOE, JOHN A, JR": "John Doe",
            "DOE, JOHN JR": "John Jr Doe",
            "DOE, JOHN, SR": "Doe, John, Sr",
            "DOE, JOHN & JANE": "John Doe",
            "DOE, AL & BO & CY": "Doe, Al & Bo",
            "DOE, JANE MAY ROE, RICK LEE": "Jane May Doe",
            "DOE, JANE M ROE, RICK L": "Doe, Jane M Roe, Rick L",
            "DOE, JANE ": "Doe, Jane ",
            "DOE-ROE, ANN": "Doe-Roe, Ann",
            "O'NEIL, PAT": "O'Neil, Pat",
            "VAN DYKE, ANN": "Van Dyke, Ann",
            "MUÑOZ, JOSÉ": "José Muñoz",
            "3RD STREET LLC": "3Rd Street LLC",
            "ELM LLC TRUSTEE": "Elm Llc Trustee",
            "DOE & SONS LLC": "Doe",
            "A & B\nC & D\rE": "A\nC",
            "": None,
            None: None,
        },
    )


def test_title_case_matches_python_str_title(check):
    rng = Random(1)
    alphabet = "aZ éÑßǆǅﬁДжΔ'-_3中😀\t\n\N{COMBINING ACUTE ACCENT}"
    samples = ["".join(rng.choices(alphabet, k=8)) for _ in range(2000)]
    check(
        owners.title_case,
        {sample: sample.title() for sample in [*samples, "ΟΔΟΣ ΟΔΟΣ"]},
    )


def test_parses_parties_from_owner_text(check):
    def format_parties(owner_text):
        parsed = parties.parties(parties.normalize_owner_text(owner_text))
        return F.transform(
            parsed, lambda p: F.concat_ws("/", p["kind"], p["name"], p["initial"])
        )

    check(
        format_parties,
        {
            "Doe,  Jane Q. ": ["person/JANE DOE/Q"],
            "DOE, JANE, TRUSTEE": ["person/JANE DOE/"],
            "DOE, JOHN A, JR": ["person/JOHN DOE JR/A"],
            "DOE, JOHN JR": ["person/JOHN DOE JR/"],
            "DOE, AL & BO K & ROE, CY": [
                "person/AL DOE/",
                "person/BO DOE/K",
                "person/CY ROE/",
            ],
            "VAN ROE, AL B VAN ROE, CY D": [
                "person/AL VAN ROE/B",
                "person/CY VAN ROE/D",
            ],
            "DOE, JANE MAY ROE, RICK": ["person/JANE DOE/M", "person/RICK ROE/"],
            "JANE Q DOE REVOCABLE LIVING TRUST": ["person/JANE DOE/Q"],
            "THE DOE FAMILY LIVING TRUST": ["trust/DOE TRUST/"],
            "ELM PROPERTIES, L.L.C.": ["business/ELM PROPERTIES/"],
            "DOE & SONS CO INC TRUSTEE": ["business/DOE & SONS/"],
            " ": None,
        },
    )


def test_review_count(check):
    unparseable = [
        "New",
        "4.8 (1,204)",
        "(3) reviews",
        "5 (3)\n",
        f"({'9' * 19})",
        "(٣)",
        None,
    ]
    check(review_count, {"4.9 (12)": 12, "(007)": 7, **dict.fromkeys(unparseable)})


def test_timestamps_are_parsed_and_formatted_in_utc(check):
    unparseable = [
        *(
            "2019-02-29",
            "2019/03-08",
            " 2019-03-08",
            "2019-03-08\n",
            "2019-3-8",
            "0000-01-01",
        ),
        *(
            "2019-03-08Z",
            "2019-03-08 24:00:00",
            "2019-03-08 05:00",
            "2019-03-08 05:00:00+0100",
        ),
        *("7/4/11", "", None),
    ]
    check(
        lambda value: dates.format_utc_timestamp(dates.parse_timestamp(value)),
        {
            "2019/03/08 05:00:00+00": "2019-03-08 05:00:00+00:00",
            "2019-03-08T05:06:07Z": "2019-03-08 05:06:07+00:00",
            "2019-03-08 21:30:00-05": "2019-03-09 02:30:00+00:00",
            "2019-03-08 00:00:00+05:45": "2019-03-07 18:15:00+00:00",
            "2019-03-08 00:00:00-00:30": "2019-03-08 00:30:00+00:00",
            "2019-03-10 02:30:00": "2019-03-10 02:30:00+00:00",
            "2020/02/29": "2020-02-29 00:00:00+00:00",
            "1500-06-01 23:59:59": "1500-06-01 23:59:59+00:00",
            **dict.fromkeys(unparseable),
        },
    )


def test_cell_parsers_return_typed_value_or_null(check):
    bad_numbers = dict.fromkeys(
        ["90.01", "+1", "1.", ".5", "1e1", "1,5", "NaN", "\t1", "1\n", ""]
    )
    check(cells.read_latitude, {" -90 ": -90.0, "038.50": 38.5, **bad_numbers})
    check(cells.read_longitude, {"180": 180.0, "-180.1": None})
    check(
        cells.read_count,
        {" 012 ": 12, "9" * 18: 10**18 - 1, "9" * 19: None, "3.0": None},
    )
    check(
        cells.read_date,
        {"2024-02-29 ": date(2024, 2, 29), "2023-11-31": None, "2024-2-9": None},
    )


def test_plain_degrees_uses_shortest_decimal_without_exponent(check):
    rng = Random(2)
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-9, 2), 12) for _ in range(2000)
    ]
    check(
        text.plain_degrees,
        {v: f"{Decimal(repr(v)):f}" for v in [*values, 38.0, 1e-4, -1e-10]},
    )


def test_lookup_key_has_no_line_breaks(check):
    ids = ["1", "é", "9" * 200]
    check(
        lookup_key,
        {i: base64.b64encode(f"StayListing:{i}".encode()).decode() for i in ids},
    )


def test_text_helpers(check):
    check(text.single_line, {"a\r\nb\rc\n\nd\\n\t": "a b c  d\\n\t"})
    check(text.word_set, {"Été, été: 2_BR loft!": ["2", "br", "loft", "été"]})
    check(text.first_word, {"3 Émile-Ann": "émile", "42": None})
    check(text.html_escape, {"<a href='&\">": html.escape("<a href='&\">")})
    check(text.markdown_escape, {"*a*\n<b>\\": "\\*a\\* \\<b\\>\\\\"})


def test_folder_names_are_safe_and_distinct(spark):
    labels_df = spark.createDataFrame(
        pa.table({"label": ["A/b", "a/b", "", "..", "é" * 500]})
    )
    names = [
        name for (name,) in labels_df.select(text.safe_folder_name("label")).collect()
    ]
    assert len(set(names)) == 5
    assert all(len(name) < 64 and name.replace("-", "").isalnum() for name in names)


def test_render_template_rejects_unknown_field(spark):
    with pytest.raises(ValueError, match="listing_id"):
        text.render_template("https://stays.example/{id}", listing_id=F.lit("1"))


def test_address_helpers(check):
    check(
        addresses.tidy_street_name,
        {
            " elm  Street. ": "ELM ST",
            "Court Road": "COURT RD",
            "Backlane": "BACKLANE",
            ". ": None,
        },
    )
    check(addresses.house_number, {"412A": 412.0, " 410-412": 410.0, "A1": None})


def test_json_parsers_require_exactly_one_valid_value(check):
    invalid = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1',
        "{'a':1}",
    ]
    invalid += ['{"a":NaN}', '{"a":1,}', "", " ", None]
    valid = [' {"a":1}\n', '{"a":0,"a":1}', "null", "[]", "7"]
    check(
        lambda value: documents.parse_json_variant(value).isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    check(
        lambda value: documents.parse_json_object(value, "a: string, b: array<string>")[
            "a"
        ],
        {
            '{"b":{"a":2},"a":1}': "1",
            '{"a":0,"a":1}': "1",
            "[]": None,
            **dict.fromkeys(invalid),
        },
    )


def test_distance_and_web_mercator_tile(spark):
    def make_point(lat, lon):
        return geo.Point(F.lit(float(lat)), F.lit(float(lon)))

    df = spark.range(1).select(
        geo.distance_m(make_point(0, 179.5), make_point(0, -179.5)),
        geo.distance_to_segment_m(
            make_point(60, 0), make_point(59, 0.002), make_point(61, 0.002)
        ),
        *geo.web_mercator_tile(make_point(-85, 180), 3).values(),
    )
    assert tuple(df.first()) == pytest.approx((111_194.93, 111.195, 7, 7))

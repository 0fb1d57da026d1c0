"""Validate sketches and samples against exact results, and models against held-out data."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from stayledger.definitions import build_sql_definition
from stayledger.models import addresses, identity, prices, risk, room_types
from stayledger.plans.addresses import address_review_sample
from stayledger.plans.datasets import Datasets
from stayledger.plans.history import approx_distinct_listings
from stayledger.plans.sales import QUANTILES, approx_sale_quantiles
from stayledger.sources.inputs import get_input_location
from stayledger.sources.outputs import Output
from stayledger.sources.schemas import SCHEMAS
from tests import building as b
from tests.comparing import assert_same_rows, rows, run_sql


@pytest.fixture
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


def compute_exact_result(name: str, folder: str) -> pd.DataFrame:
    return run_sql(build_sql_definition(name), folder).to_pandas()


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_approx_distinct_listings_are_close_to_exact_counts(spark, large):
    sightings = compute_exact_result("search_sightings", large)
    sightings["quarter"] = pd.PeriodIndex(sightings.run_date, freq="Q").start_time.date
    groups = {
        (None, None): sightings,
        **dict(iter(sightings.groupby(["city", "quarter"]))),
    }
    groups |= {(city, None): group for city, group in sightings.groupby("city")}
    estimates = rows(approx_distinct_listings(spark, large))
    assert len(estimates) == len(groups)
    for _, city, quarter, n_sightings, estimate in estimates:
        ids = groups[city, quarter].listing_id
        assert n_sightings == len(ids)
        assert estimate == pytest.approx(ids.nunique(), rel=0.03, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, large):
    sales = compute_exact_result("priced_sales", large).query("sold_at >= '2000-01-01'")
    groups = {None: sales, **dict(iter(sales.groupby("city")))}
    for _, city, n, *estimates in rows(approx_sale_quantiles(spark, large)):
        amounts = groups.pop(city).sale_amount
        assert n == len(amounts) and set(estimates) <= set(amounts)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert (amounts < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (amounts <= estimate).sum() >= (quantile - 0.002) * n - 1
    assert not groups


def test_totals_are_reported_without_valid_rows(spark, inputs):
    deeds = [b.deed(1, "p", "2020-01-01", 0), b.deed(2, "p", None, 5)]
    source = b.write_tables(
        inputs, parcel_sales=deeds, search_pages=[b.page(1, body=None)]
    )
    assert rows(approx_sale_quantiles(spark, source)) == [
        ("total", None, 0, *[None] * 4)
    ]
    assert rows(approx_distinct_listings(spark, source)) == [
        ("total", None, None, 0, 0)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(spark, inputs):
    sizes = {"Large": 3000, "Eleven": 11, "One": 1}
    records = [
        b.stored(f"{city}{n:04d}", city=city)
        for city in sizes
        for n in range(sizes[city])
    ]
    source = b.write_tables(
        inputs / "a", registry_rows=[*records, b.stored("x", street_number="1")]
    )
    sample = rows(address_review_sample(spark, source))
    assert Counter(row[1:] for row in sample) == {
        ("Large", 3000, 10.0): 300,
        ("Eleven", 11, 5.5): 2,
        ("One", 1, 1.0): 1,
    }
    assert sum("Large" < row[0] < "Large1500" for row in sample) == pytest.approx(
        150, abs=30
    )
    reordered = b.write_tables(inputs / "b", registry_rows=records[::-1])
    assert rows(address_review_sample(spark, reordered)) == sample
    assert (
        len(set(rows(address_review_sample(spark, source, seed=1))) & set(sample)) < 60
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(risk.unapproved_risk_model, "unapproved"), (risk.delisting_model, "gone")],
)
def test_risk_models_rank_held_out_listings_and_report_auc(
    spark, large, output, job, label
):
    scored = frame(job(spark, large, output))
    held_out = scored[scored.split == "test"]
    positives, negatives = (
        held_out.risk[held_out[label].eq(v)].to_numpy() for v in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert scored.risk.between(0, 1).all() and set(held_out.listing_id.str[-1]) == {
        "0",
        "1",
    }
    assert auc > 0.65

    out = Output(spark, output)
    name = job.__name__.removesuffix("_model")
    reported_auc = dict(rows(out.table(f"{name}_quality").read(), "split", "auc"))
    assert reported_auc["test"] == pytest.approx(auc)
    model = PipelineModel.load(out.table(f"{name}_model").current().path)
    zeros_df = spark.createDataFrame(
        pa.table(dict.fromkeys(model.stages[0].getInputCols(), [0.0]))
    )
    assert 0 < risk.score_risk(model, zeros_df).first().risk < 1


def test_permit_risk_ignores_held_out_labels_and_row_order(spark, inputs):
    records = [
        b.stored(str(n), review_count=n, **b.address(str(n), "Elm St"))
        for n in range(40)
    ]
    records += [
        b.stored("bare"),
        b.stored("only a name", street_name="Elm St", last_seen="never"),
    ]

    def compute_scores(
        folder: str, records: list[dict], approved: list[int]
    ) -> list[tuple]:
        permits = [b.address(str(n), "Elm St", permit_year=2023) for n in approved]
        source = b.write_tables(inputs / folder, registry_rows=records, permits=permits)
        return rows(
            risk.unapproved_risk_model(spark, source), "listing_id", "split", "risk"
        )

    baseline = compute_scores("a", records, [*range(22, 40)])
    assert baseline == compute_scores(
        "b", records[::-1], [0, 1, 10, 11, *range(22, 40)]
    )
    assert Counter(split for _, split, _ in baseline) == {
        "train": 32,
        "test": 8,
        "unknown": 2,
    }


def test_delisting_risk_does_not_leak_future_sightings_of_held_out_listings(
    spark, inputs
):
    def make_page(run: int, ids: range) -> dict:
        ratings = {str(n): f"5 ({n * run})" if n % 4 else None for n in ids}
        results = [
            b.result(n, avgRatingLocalized=rating) for n, rating in ratings.items()
        ]
        return b.page(run, *results, run=run)

    pages = [
        make_page(100, range(25)),
        make_page(200, range(20)),
        make_page(340, range(12, 20)),
    ]
    source = b.write_tables(inputs, search_pages=pages)
    before_df = risk.delisting_model(spark, source)
    assert rows(before_df, "listing_id", "gone") == sorted(
        (str(n), n < 12) for n in range(20)
    )
    b.write_tables(
        inputs, search_pages=[make_page(250, range(25)), make_page(350, range(2))]
    )
    after_df = risk.delisting_model(spark, source)
    assert rows(after_df, "listing_id", "risk") == rows(before_df, "listing_id", "risk")


def test_room_type_model_beats_majority_baseline_and_reloads(spark, medium, output):
    scored = frame(room_types.room_type_model(spark, medium, output))
    held_out = scored[scored.split == "test"]
    majority_class = scored.room_type[scored.split == "train"].mode()[0]
    n_wrong = (held_out.predicted_type != held_out.room_type).sum()
    assert n_wrong <= 0.6 * (held_out.room_type != majority_class).sum()

    out = Output(spark, output)
    assert ("test", n_wrong) in rows(
        out.table("room_type_quality").read(), "split", "n_wrong"
    )
    model = out.table("room_type_model").read()
    titles_df = spark.createDataFrame(
        pa.table({"title": ["SPARE ROOM", "spare room", "zzz", "★"]})
    )
    predicted = [
        label for _, label in rows(room_types.predict_room_types(model, titles_df))
    ]
    assert predicted == ["private_room", "private_room", majority_class, majority_class]


def test_room_type_model_learns_rare_title_despite_class_imbalance(spark, inputs):
    common = [
        b.stored(f"{n}5", title=f"Flat {n}", room_type="entire_home")
        for n in range(30_000)
    ]
    rare = [
        b.stored(f"{n}7", title="Privatzimmer ruhig", room_type="room")
        for n in range(50)
    ]
    scored = room_types.room_type_model(
        spark, b.write_tables(inputs, registry_rows=common + rare)
    )
    assert scored.where("predicted_type = room_type").count() == 30_050


def test_room_type_model_handles_zero_or_one_training_class(spark, inputs):
    records = [
        b.stored("10", title="Hut", room_type="held out"),
        b.stored("2", title="?"),
    ]
    source = b.write_tables(
        inputs / "none", registry_rows=[*records, b.stored("untitled")]
    )
    assert (
        rows(room_types.room_type_model(spark, source), "predicted_type")
        == [(None,)] * 2
    )
    records.append(b.stored("3", title="!", room_type="tent"))
    source = b.write_tables(inputs / "one", registry_rows=records)
    assert (
        rows(room_types.room_type_model(spark, source), "predicted_type")
        == [("tent",)] * 3
    )


def test_price_model_beats_city_median_baseline(spark, medium):
    scored = frame(prices.sale_price_model(spark, medium))
    sales = compute_exact_result("priced_sales", medium)
    medians = sales.query("sold_at < '2020-01-01'").groupby("city").sale_amount.median()
    assert len(scored) == (sales.sold_at >= "2020-01-01").sum()

    def median_log_error(estimate: pd.Series) -> float:
        return np.log(estimate / scored.sale_amount).abs().median()

    assert median_log_error(scored.predicted_amount) < 0.4 * median_log_error(
        scored.city.map(medians)
    )


def test_price_model_fits_trend_and_parcel_effect_and_reloads(spark, inputs, output):
    def price_at(base: int, year: int) -> int:
        return round(base * 1.05 ** (year - 2000))

    sales = [(base, year) for base in (100_000, 400_000) for year in range(1990, 2020)]
    deeds = [
        b.deed(n, str(v), f"{y}-01-01", price_at(v, y))
        for n, (v, y) in enumerate(sales, 10)
    ]
    deeds += [
        b.deed(8, "100000", "2005-06-01", 1),
        b.deed(9, "100000", "1900-01-01", 900_000),
    ]
    unseen_city_deed = b.deed(2, None, "2022-01-01", 7, city="Unseen", street_name=None)
    deeds += [b.deed(1, "100000", "2022-01-01", 7), unseen_city_deed]
    source = b.write_tables(inputs, parcel_sales=deeds)
    scored = rows(
        prices.sale_price_model(spark, source, output), "sale_id", "predicted_amount"
    )
    expected = {1: price_at(100_000, 2022), 2: price_at(200_000, 2022)}
    assert dict(scored) == pytest.approx(expected, rel=0.02)

    model = Output(spark, output).table("price_model").read()
    rescored_df = prices.predict_prices(
        model, Datasets(spark, source).sales.where("sale_id < 3")
    )
    assert rows(rescored_df, "sale_id", "predicted_amount") == scored
    recent_only_source = b.write_tables(inputs / "b", parcel_sales=[unseen_city_deed])
    untrained_df = prices.sale_price_model(spark, recent_only_source)
    assert rows(untrained_df, "predicted_amount") == [(None,)]


def test_repeat_sales_index_matches_least_squares_solution(spark, medium, inputs):
    sparse = [
        ("1900-05-01", 100),
        ("1990-01-01", 1000),
        ("1990-06-01", 900),
        ("2001-01-01", 9001),
    ]
    deeds = pq.read_table(f"{medium}/parcel_sales.parquet").to_pylist()
    deeds += [b.deed(-n, "p", *sale, city="Sparse") for n, sale in enumerate(sparse)]
    source = b.write_tables(inputs, parcel_sales=deeds)
    pairs = compute_exact_result("parcel_resales", source)
    pairs["bought"], pairs["sold"] = (
        [d.year for d in pairs[c]] for c in ("bought_on", "sold_on")
    )

    expected = []
    for city, group in pairs.query(
        "bought != sold and 0.1 <= price_ratio <= 10"
    ).groupby("city"):
        base_year = group.bought.min()
        one_hot = np.eye(group.sold.max() - base_year + 1)
        year_dummies = (
            one_hot[group.sold - base_year] - one_hot[group.bought - base_year]
        )
        design = np.vstack([year_dummies, np.diff(one_hot, axis=0)])
        target = np.concatenate([np.log(group.price_ratio), np.zeros(len(one_hot) - 1)])
        log_levels = [0, *np.linalg.lstsq(design[:, 1:], target)[0]]
        for year, log_level in enumerate(log_levels, base_year):
            expected.append(
                (city, year, 100 * math.exp(log_level), (group.sold == year).sum())
            )
    assert_same_rows(rows(prices.repeat_sales_index(spark, source)), expected)


def test_address_inference_recovers_masked_addresses(spark, medium, inputs):
    records = pq.read_table(f"{medium}/registry_rows.parquet").to_pylist()
    seen_ids = set(compute_exact_result("search_sightings", medium).listing_id)
    ground_truth = {}
    for row in records:
        listing_id = row["listing_id"]
        number = row["street_number"]
        name = row["street_name"]
        if listing_id in seen_ids and listing_id[-1] in "012":
            ground_truth |= (
                {listing_id: f"{number} {name.upper()}"} if number and name else {}
            )
            row.update(street_number=None, street_name=None, lat=None, lon=None)
    masked = get_input_location(
        b.write_tables(inputs, registry_rows=records), "registry_rows"
    )
    source = {table: get_input_location(medium, table) for table in SCHEMAS} | {
        "registry_rows": masked
    }

    proposals = frame(addresses.address_inference(spark, source))
    labeled = proposals[proposals.listing_id.isin(ground_truth)]
    is_correct = (
        labeled.street_number + " " + labeled.street_name
        == labeled.listing_id.map(ground_truth)
    )
    is_confident = labeled.confidence > 0.6
    assert len(ground_truth) > 100 and is_correct.mean() > 0.5
    assert is_confident.mean() > 0.3 and is_correct[is_confident].mean() > 0.85


@pytest.fixture
def one_street(inputs) -> str:
    """Write inputs for a street numbered 100 to 200 westward, with two known listing addresses."""
    numbers = [str(number) for number in range(100, 201, 10)]
    owners = dict.fromkeys(numbers, "ACME LLC") | {"150": "DOE, AL & BO"}
    parcels = [b.address(n, "ELM ST", owner_raw=owner) for n, owner in owners.items()]
    return b.write_tables(
        inputs,
        parcels=[*parcels, b.address("rear", "ELM ST"), b.address("1", "LOST LN"), {}],
        street_layers=[
            b.make_street_layer(b.street("Elm Street", [[0, 0], [0.004, 0], [0.01, 0]]))
        ],
        registry_rows=[
            b.stored("known", lat=0, lon=0.009, **b.address("110", "Elm St")),
            b.stored("mistyped", lat=50, lon=0.009, **b.address("190", "Elm St")),
            b.stored("by name", lat=0, lon=0.006, host_name="Bo"),
            b.stored("by permit", lat=0, lon=0.003),
            b.stored("by distance", lat=0, lon=0.0071),
            b.stored("far", lat=1, lon=1),
            b.stored("nowhere"),
        ],
        permits=[b.address("180", "elm street ", permit_year=2023)],
        parcel_sales=[
            b.deed(int(n), n, "2020-01-01", 5, street_number=n) for n in numbers
        ],
        boundaries=[
            b.make_boundary(b.make_box_ring(0.0065, -1, 1, 1)),
            b.make_boundary(b.make_box_ring(5, 5, 6, 6)),
        ],
    )


def test_parcel_interpolation_follows_direction_of_known_addresses(spark, one_street):
    positions = rows(
        addresses.parcel_positions(spark, one_street), "street_number", "lat", "lon"
    )
    on_street = [(str(n), 0.0, (200 - n) / 10_000) for n in range(100, 201, 10)]
    assert_same_rows(positions, [("1", None, None), *on_street, ("REAR", None, None)])


def test_addresses_in_street_gap_snap_to_nearest_endpoint(spark, inputs):
    blocks = [b.street("Elm St", [[west, 0], [west + 0.001, 0]]) for west in (0, 0.019)]
    parcels = [b.address(number, "ELM ST") for number in ("10", "13", "17", "20")]
    source = b.write_tables(
        inputs, parcels=parcels, street_layers=[b.make_street_layer(*blocks)]
    )
    positions = rows(addresses.parcel_positions(spark, source), "street_number", "lon")
    assert_same_rows(
        positions, [("10", 0.0), ("13", 0.001), ("17", 0.019), ("20", 0.02)]
    )


def test_latest_plausible_survey_point_overrides_street_interpolation(
    spark, one_street, inputs
):
    parcel_addresses = {
        "a": ("100", "ELM ST"),
        "b": ("110", "ELM ST"),
        "c": ("1", "LOST LN"),
    }
    points = [
        ("a", 0.0002, 0.01),
        ("a ", 0.0001, 0.01),
        ("a", 0.0, 0.0),
        ("a", 91.0, 0.01),
    ]
    points += [("b", 3.0, 3.0), ("c", 5.0, 5.0), ("c", None, 6.0), ("", 1.0, 1.0)]
    b.write_tables(
        inputs,
        parcels=[
            b.address(*addr, parcel_number=number)
            for number, addr in parcel_addresses.items()
        ],
        parcel_points=[
            dict(zip(("parcel_number", "lat", "lon"), point)) for point in points
        ],
    )
    positions_df = addresses.parcel_positions(spark, one_street)
    assert rows(positions_df, "street_number", "lat", "placed_by")[:3] == [
        ("1", 5.0, "survey"),
        ("100", 0.0001, "survey"),
        ("110", 0.0, "street"),
    ]


def test_conversion_rates_count_all_geocoded_sales(spark, one_street):
    rates_df = addresses.neighborhood_conversion_rates(spark, one_street)
    assert rows(rates_df, "n_sold", "n_rentals", "conversion_rate") == [
        (0, 0, None),
        (4, 1, 0.25),
    ]


def test_sales_that_cannot_be_geocoded_are_reported(spark, one_street, inputs, output):
    unmatched = [
        {"street_name": "LOST LN"},
        {"street_name": None},
        {"street_number": "999"},
    ]
    deeds = [
        b.deed(n, f"p{n}", "2020-01-01", 5, **fields)
        for n, fields in enumerate(unmatched)
    ]
    b.write_tables(inputs, parcel_sales=deeds)
    rates_df = addresses.neighborhood_conversion_rates(spark, one_street, output)
    assert rows(rates_df, "boundary_id", "n_sold") == [(None, 3), (1, 4), (2, 0)]
    assert rows(Output(spark, output).table("sales_placement").read()) == [
        (b.CITY, 11, 3)
    ]


def test_confidence_is_margin_over_second_best_candidate(spark, one_street):
    proposals_df = addresses.address_inference(spark, one_street)
    best, second = (
        math.exp(-((offset * 1111.95) ** 2) / 2) for offset in (0.0001, 0.0009)
    )
    confidence = dict(rows(proposals_df, "listing_id", "confidence"))["by distance"]
    expected = (best - second) / (best + second + addresses.EVEN_ODDS_SCORE)
    assert confidence == pytest.approx(expected, abs=1e-4)


def test_address_inference_matches_by_distance_owner_name_and_permit(spark, one_street):
    proposals_df = addresses.address_inference(spark, one_street)
    assert rows(
        proposals_df, "listing_id", "street_number", "clue", "unused_permit"
    ) == [
        ("by distance", "130", "nearby", False),
        ("by name", "150", "owner_name", False),
        ("by permit", "180", "nearby", True),
        ("far", None, None, None),
        ("nowhere", None, None, None),
    ]


def test_entity_resolution_merges_on_evidence_and_separates_same_name_owners(
    spark, inputs
):
    # Each list is one synthetic person or business, as the first party of an owner text in a city.
    entities = [
        [
            *(("A", "DOE, JANE"), ("A", "Doe, Jane Q "), ("A", "DOE, JANE, TRUSTEE")),
            *(("A", "DOE, JANNE"), ("A", "DOE FAMILY TRUST"), (None, "jane")),
            *(("A", "DOE, JANE & JOHN"), ("B", "DOE, JANE & JOHN")),
        ],
        [("C", "DOE, JANE")],
        [("B", "KORHONEN, JANNE")],
        [("A", "DOE, JOHN")],
        [("A", "DOE, JOHN, JR"), ("A", "DOE, JOHN JR")],
        *(
            [("A", text)]
            for text in ("ROE, JOHN", "ROE, JOHN A", "ROE, JOHN B", "ROE, JANE")
        ),
        [("A", "ELM HOMES LLC"), ("B", "Elm Homes, L.L.C."), (None, "manager")],
        [("A", "POE, KIM"), ("B", "POE, KIM"), (None, "kim")],
        [(None, "other jane")],
    ]
    owner_mentions = [
        mention for entity in entities for mention in entity if mention[0]
    ]
    blanks = [("A", " "), ("A", None)]
    listings = [
        ("jane", "Jane & John", "A", "DOE, JANE"),
        ("other jane", "Jane", "A", "ROE, JOHN A"),
        *(
            ("manager", "Best Stays", *owner)
            for owner in owner_mentions
            if "elm" in owner[1].lower()
        ),
        *(("kim", "Kim", city, "POE, KIM") for city in "AB"),
    ]
    source = b.write_tables(
        inputs,
        parcels=[
            b.address(t, "ST", city=c, owner_raw=t)
            for c, t in [*owner_mentions, *blanks]
        ],
        registry_rows=[
            b.stored(
                str(n), host_id=host, host_name=name, **b.address(text, "St", city=city)
            )
            for n, (host, name, city, text) in enumerate(listings)
        ],
    )
    resolved = frame(identity.owner_identity_resolution(spark, source))
    by_entity = resolved[resolved.party_no == 1].groupby("entity_id")
    actual = {
        frozenset(zip(group.city, group.source_key, strict=True))
        for _, group in by_entity
    }
    assert actual == set(map(frozenset, entities))
    john = resolved[resolved.name == "John Doe"]
    assert john.entity_id.nunique() == 1 and set(john.entity_parcels) == {3}

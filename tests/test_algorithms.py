"""Test the distributed algorithms against brute-force references on multi-partition data."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from stayledger.algorithms import proximity
from stayledger.algorithms.chains import traverse_linked_lists
from stayledger.algorithms.components import connected_components
from stayledger.algorithms.containment import (
    join_points_to_boxes,
    join_points_to_polygons,
)
from stayledger.algorithms.ranking import compute_exact_medians, with_row_number
from stayledger.algorithms.similarity import build_similarity_groups, find_similar_pairs
from stayledger.algorithms.spelling import edit_distance_join, find_single_edit_links
from tests.building import make_box_ring
from tests.comparing import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def brute_force_connected_components(edges) -> dict:
    neighbors = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    roots = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return roots


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def great_circle_distance_meters(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def test_row_numbers_for_group_spanning_partitions(spark):
    values = [
        ("hot" if n % 3 else [None, "a"][n % 2], n * 7919 % 2003) for n in range(2003)
    ]
    df = spark.createDataFrame(values, "k string, v int")
    result = rows(with_row_number(df, ["k"], ["v"], "no", "size"))
    for key, size in Counter(key for key, _ in values).items():
        group = [
            (row_num, group_size) for k, _, row_num, group_size in result if k == key
        ]
        assert group == [(row_num, size) for row_num in range(1, size + 1)]


def test_exact_medians(spark):
    rng = Random(1)
    groups = {n: [rng.randrange(n) for _ in range(n)] for n in (1, 2, 3, 4, 999, 1000)}
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians = compute_exact_medians(
        spark.createDataFrame(values, "k int, v long"), ["k"], "v"
    )
    assert rows(medians) == [
        (k, k, statistics.median(group)) for k, group in groups.items()
    ]


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng = Random(2)
    path = [f"p{n}" for n in rng.sample(range(400), 400)]
    edges = [
        *pairwise(path),
        *(("hub", f"{n}") for n in range(400)),
        ("self", "self"),
        ("😀", "ﬁ"),
    ]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(170)]
    rng.shuffle(edges)
    components = connected_components(
        spark.createDataFrame(edges * 2, "a string, b string")
    )
    assert rows(components) == sorted(brute_force_connected_components(edges).items())


@pytest.mark.parametrize("short_list", [0, 64])
def test_both_linked_list_traversal_strategies_match_brute_force(spark, short_list):
    rng = Random(3)
    linked_lists = {
        key: {
            (str(n) if n else None): rng.choice(
                [str(n + 1)] * 12 + [None, "1", "3", "lost"]
            )
            for n in range(key % 7 == 0, rng.randint(2, 12))
        }
        for key in range(80)
    }
    expected = []
    for key, successors in linked_lists.items():
        if None in successors:
            visited, cursor = {None}, successors[None]
            while cursor in successors and cursor not in visited:
                visited.add(cursor)
                cursor = successors[cursor]
            expected.append((key, len(visited), cursor))
    links = [
        (key, *link)
        for key, successors in linked_lists.items()
        for link in successors.items()
    ]
    df = spark.createDataFrame(links, "key int, cursor string, next_cursor string")
    assert rows(traverse_linked_lists(df, ["key"], short_list)) == expected


def test_long_linked_list_does_not_inflate_plan_size_estimate(spark):
    links = spark.range(1500).selectExpr(
        "1 AS key",
        "string(nullif(id, 0)) AS cursor",
        "string(id % 1400 + 1) AS next_cursor",
    )
    traversals = traverse_linked_lists(links, ["key"])
    assert rows(traversals) == [(1, 1401, "1")]
    assert (
        traversals._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**64
    )


@pytest.mark.parametrize("unit", [2**-20, 2**-9, 2.0])
def test_polygon_join_includes_edges_and_excludes_holes_at_any_scale_and_winding(
    spark, unit
):
    diamond = [[16, 4], [28, 16], [16, 28], [4, 16], [16, 4]]
    parts = [[diamond, make_box_ring(14, 14, 18, 18)], [make_box_ring(0, 0, 4, 4)]]
    shapes = [
        (
            winding,
            [
                [[[x * unit, y * unit] for x, y in ring[::winding]] for ring in part]
                for part in parts
            ],
        )
        for winding in (1, -1)
    ]
    grid = list(product(range(-1, 31), repeat=2))
    points = [(x, y, x * unit, y * unit) for x, y in grid]
    joined = join_points_to_polygons(
        spark.createDataFrame(points, ["x", "y", "lon", "lat"]),
        spark.createDataFrame(
            shapes, "way int, polygons array<array<array<array<double>>>>"
        ),
        "way",
    )
    assert rows(joined, "x", "y", "way") == [
        (x, y, winding)
        for x, y in grid
        for winding in (-1, 1)
        if (abs(x - 16) + abs(y - 16) <= 12 and max(abs(x - 16), abs(y - 16)) >= 2)
        or (0 <= x <= 4 and 0 <= y <= 4)
    ]


def test_box_join_with_infinite_nan_or_swapped_corners(spark):
    corners = [
        (math.inf, -math.inf),
        (math.nan, 0.0),
        (2.0, math.nan),
        (0.0, 2.0),
        (1.0, 1.0),
    ]
    boxes = spark.createDataFrame(
        [(n, high, high, low, low) for n, (high, low) in enumerate(corners)],
        ["box", "ne_lat", "ne_lon", "sw_lat", "sw_lon"],
    )
    points = spark.createDataFrame([(1.0, 1.0)], ["lat", "lon"])
    assert rows(join_points_to_boxes(points, boxes), "box") == [(0,), (4,)]


@pytest.fixture(scope="module")
def crowded_points() -> list[tuple[int, float, float]]:
    """Return nested dense clusters, duplicate points, and clusters at the antimeridian and pole."""
    rng = Random(4)
    points = [(50.0, 8.0)] * 60
    for stddev, count in ((0.002, 150), (0.0001, 150), (0.000003, 100)):
        points += [(rng.gauss(50, stddev), rng.gauss(8, stddev)) for _ in range(count)]
    points += [
        (rng.gauss(0, 0.0002), rng.gauss(0, 0.0004) % 360 - 180) for _ in range(250)
    ]
    points += [
        (90 - abs(rng.gauss(0, 0.001)), rng.uniform(-180, 180)) for _ in range(80)
    ]
    return [(n, *point) for n, point in enumerate([*points, (90.0, 0.0), (0.0, 180.0)])]


def test_sum_weights_within_radius_is_exact_in_dense_clusters(spark, crowded_points):
    points = spark.createDataFrame(crowded_points, "n int, lat double, lon double")
    sites = points.withColumns(
        {"site": (F.col("n") % 2).cast("string"), "weight": F.col("n")}
    )
    expected = Counter()
    for (n, *a), (m, *b) in product(crowded_points, repeat=2):
        if great_circle_distance_meters(a, b) <= 150:
            expected[n, str(m % 2)] += m
    actual = rows(
        proximity.sum_weights_within_radius(points, sites, 150), "n", "site", "weight"
    )
    assert actual == sorted((*key, weight) for key, weight in expected.items())


def test_nearest_within_is_exact_in_dense_clusters(spark, crowded_points):
    points = spark.createDataFrame(crowded_points, "n int, lat double, lon double")
    sites = points.withColumnRenamed("n", "site").filter("site NOT BETWEEN 60 AND 200")
    expected = []
    for n, *a in crowded_points:
        distances = [
            (m, great_circle_distance_meters(a, b))
            for m, *b in crowded_points
            if not 60 <= m <= 200
        ]
        ranked = sorted((round(d, 3), m, d) for m, d in distances if d <= 200)
        expected += [(n, m, d) for _, m, d in ranked[:3]]
    actual = rows(
        proximity.nearest_within(points, sites, 200, 3), "n", "site", "distance_m"
    )
    assert_same_rows(actual, sorted(expected))


def test_similar_pairs_match_brute_force_jaccard_for_small_and_large_sets(spark):
    rng = Random(5)
    word_sets = set()
    for size in [*range(4, 24), 60] * 25:
        words = set(rng.sample(range(size + 2), size - rng.randint(0, 1)))
        word_sets.add(frozenset(map(str, words | {rng.randrange(size + 5)})))
    for variant in range(200):
        template = range(rng.randint(12, 20))
        unique_words = [f"unit{variant}-{n}" for n in range(rng.randint(1, 4))]
        word_sets.add(frozenset([*map(str, template), *unique_words]))
    sets_by_id = {
        f"{n:04d}": words for n, words in enumerate(sorted(word_sets, key=sorted))
    }
    df = spark.createDataFrame(
        [(n, sorted(w)) for n, w in sets_by_id.items()], ["wording", "words"]
    )
    expected = [
        (a, b)
        for a, b in combinations(sets_by_id, 2)
        if 5 * len(sets_by_id[a] & sets_by_id[b])
        >= 4 * len(sets_by_id[a] | sets_by_id[b])
    ]
    assert len(expected) > 1000
    assert rows(find_similar_pairs(df)) == expected


@pytest.mark.parametrize("size", [9, 20])
def test_near_duplicates_are_grouped_without_pairwise_expansion(spark, size):
    def get_group_sizes(n_variants: int) -> Counter:
        template = [f"word{n:02d}" for n in range(size - 1)]
        variants = [(str(n), [f"unit{n}", *template]) for n in range(n_variants)]
        memberships = build_similarity_groups(
            spark.createDataFrame(variants, ["wording", "words"])
        )
        return Counter(rows(memberships, "meeting"))

    small = get_group_sizes(50)
    large = get_group_sizes(500)
    assert large.total() == 10 * small.total() and max(large.values()) == 500


@pytest.fixture(scope="module")
def short_texts() -> list[str]:
    rng = Random(6)
    return sorted(
        {"".join(rng.choices("abé😀", k=rng.randint(1, 8))) for _ in range(260)}
    )


def test_single_edit_links_yield_same_components_as_all_pairs(spark, short_texts):
    df = spark.createDataFrame([(0, text) for text in short_texts], ["scope", "text"])
    links = rows(find_single_edit_links(df, ["scope"], "text"), "text", "other")
    pairs = [
        (a, b) for a, b in combinations(short_texts, 2) if edit_distance(a, b) == 1
    ]
    assert all(edit_distance(*link) == 1 for link in links)
    assert brute_force_connected_components(links) == brute_force_connected_components(
        pairs
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, short_texts, max_edits):
    left = spark.createDataFrame([(text,) for text in short_texts], ["a"])
    joined = edit_distance_join(left, left.toDF("b"), [], "a", "b", max_edits)
    distances = [(a, b, edit_distance(a, b)) for a, b in product(short_texts, repeat=2)]
    assert rows(joined) == [row for row in distances if row[2] <= max_edits]

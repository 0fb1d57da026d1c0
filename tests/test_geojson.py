"""Test that GeoJSON files are read feature by feature, regardless of input split boundaries."""

from __future__ import annotations

import gzip
import json
import math
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stayledger.algorithms.ranking import with_preceding_total
from stayledger.functions import documents
from stayledger.operators import shapes
from stayledger.plans.maps import street_layer_load
from stayledger.plans.neighborhoods import boundary_load
from stayledger.sources import geojson
from stayledger.sources.inputs import Location, read_input
from stayledger.sources.outputs import Output
from tests import building as b
from tests.comparing import rows

# Synthetic names that could be mistaken for the surrounding JSON syntax.
EDGE_CASE_STRINGS = [
    '"features": [',
    "}]}",
    "{{",
    "\\",
    '\\"',
    '",{"',
    "é😀{",
    "[,]",
    "plain",
    '"',
]
SQUARE = {"type": "Polygon", "coordinates": [b.make_box_ring(0.5, 0, 1, 1)]}


def shape(name: str, geometry: object = SQUARE, **members: object) -> dict:
    return {
        "type": "Feature",
        "properties": {"name": name},
        "geometry": geometry,
        **members,
    }


def collection(*features: object) -> str:
    return b.make_street_layer(*features)["geojson"]


def files(
    folder: Path, table: str, file_contents: dict[str, str]
) -> dict[str, Location]:
    folder.mkdir()
    for name, text in file_contents.items():
        content = text.encode()
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return {table: Location(str(folder), "geojson", constants={"city": b.CITY})}


def random_document(rng: Random, n_features: int) -> dict:
    """Build a FeatureCollection with shuffled members and decoy `features` arrays nested in it."""
    decoy = {"features": [shape("decoy"), 1]}
    features = [
        shape(
            "".join(rng.choices(EDGE_CASE_STRINGS, k=3)),
            extra=decoy,
            features=[[1], {"a": 2}],
        )
        for _ in range(n_features)
    ]
    members = [("type", "FeatureCollection"), ("features", features), ("crs", decoy)]
    members += [
        ("bbox", [0, 0, 1, 1]),
        ('a"features', [decoy]),
        ("name", rng.choice(EDGE_CASE_STRINGS)),
    ]
    return dict(rng.sample(members, len(members)))


@pytest.mark.parametrize(
    ("split_bytes", "chunk_bytes"), [(997, 1), (4001, 300), (10**6, 10**6)]
)
def test_reads_features_across_split_boundaries(
    spark, inputs, configure, monkeypatch, split_bytes, chunk_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    monkeypatch.setattr(geojson, "CHUNK_BYTES", chunk_bytes)
    rng = Random(split_bytes)
    dump_options = [{"separators": ",:"}, {"indent": 1, "ensure_ascii": False}, {}]
    docs = [random_document(rng, n) for n in (15, 15, 15, 0, 1, 2, 1, 0)]
    contents = {
        f"{n}.geojson": json.dumps(doc, **dump_options[n % 3])
        for n, doc in enumerate(docs)
    }
    contents["0.geojson"] = f"\N{BYTE ORDER MARK} {contents['0.geojson']}\r\n"

    boundaries_df = read_input(
        spark, files(inputs, "boundaries", contents), "boundaries"
    )
    actual = rows(boundaries_df, "boundary_id", "boundary_name", "geojson")
    names = [
        feature["properties"]["name"] for doc in docs for feature in doc["features"]
    ]
    assert [
        (boundary_id, name, json.loads(text)) for boundary_id, name, text in actual
    ] == [(boundary_id, name, SQUARE) for boundary_id, name in enumerate(names, 1)]


@pytest.mark.parametrize("name", ["wards.geojson", "wards.geojson.gz"])
def test_large_collection_is_validated_across_partitions(
    spark, inputs, many_partitions, name
):
    ring = [[math.cos(step / 20), math.sin(step / 20)] for step in [*range(120), 0]]
    circle = shape("Ward", {"type": "Polygon", "coordinates": [ring]})
    source = files(inputs, "boundaries", {name: collection(*[circle] * 3000)})
    parsed_df = shapes.parse_boundaries(read_input(spark, source, "boundaries"))
    partition_counts = rows(
        parsed_df.groupBy(F.spark_partition_id()).agg(F.count_if("is_valid"))
    )
    assert sum(count for _, count in partition_counts) == 3000
    assert max(count for _, count in partition_counts) < 1500


def test_corrupt_input_is_quarantined_per_feature_or_per_file(spark, inputs, output):
    # These files are intentionally corrupted.
    contents = {
        "a.geojson": collection(shape("One"), "JUNK", shape("Bare", None)).replace(
            '"JUNK"', "NaN"
        ),
        "b cut+off.geojson": collection(shape("Lost"), shape("Lost too"))[:-2],
        "c.geojson": collection(),
        "d.geojson.gz": json.dumps(shape(None)),
        "e.geojson": '<html lang="en>{',
    }
    loaded_df = boundary_load(spark, files(inputs, "boundaries", contents), output)
    assert rows(loaded_df.filter("is_valid"), "boundary_id") == [(1,), (5,)]
    out = Output(spark, output)
    assert rows(out.table("boundaries").read(), "boundary_name") == [("One",), ("d",)]
    quarantined = rows(
        out.table("quarantine/boundaries").read(), "boundary_id", "boundary_name"
    )
    assert quarantined == [(2, "a"), (3, "Bare"), (4, "b cut+off"), (6, "e")]


def test_street_layers_preserve_feature_indexes(spark, inputs, output, monkeypatch):
    monkeypatch.setattr(geojson, "CHUNK_BYTES", 100)
    line = b.street("Elm St", [[0, 0], [1, 1]])
    point = b.street("Well", [1, 2], "Point")
    # The third feature and the second file are intentionally corrupted.
    contents = {
        "a.geojson": collection(None, line, "JUNK", point, line).replace(
            '"JUNK"', "'a'"
        ),
        "b.geojson": collection(line, line)[:-20],
        "c.geojson": collection(line).replace("FeatureCollection", "Topology"),
        "d.geojson": collection(),
        "e.geojson": collection(line),
    }
    loaded_df = street_layer_load(
        spark, files(inputs, "street_layers", contents), output
    )
    assert rows(loaded_df, "layer_id", "feature_idx") == [(1, 1), (1, 4), (5, 0)]
    quarantined_df = Output(spark, output).table("quarantine/street_layers").read()
    assert rows(quarantined_df, "layer_id", "feature_idx", "problem") == [
        (1, 0, "not_a_line"),
        (1, 2, "unreadable_feature"),
        (1, 3, "not_a_line"),
        (2, None, "unreadable_layer"),
        (3, None, "unreadable_layer"),
    ]


def test_geojson_sequence_is_read_as_one_feature_per_line(spark, inputs):
    street = json.dumps(b.street("Elm St", [[0, 0], [1, 1]]))
    ward = json.dumps(shape("Ward"))
    # The second feature is intentionally truncated.
    contents = {
        "a.geojsonl": f"{ward}\r\n\n{street[:-9]}\n{street}",
        "b.geojsonl": f"\x1e{street}\n\x1e{ward}\n",
    }
    files(inputs, "boundaries", contents)
    location = Location(f"{inputs}/*.geojsonl", constants={"city": b.CITY})
    boundaries_df = boundary_load(spark, {"boundaries": location})
    assert rows(boundaries_df, "boundary_id", "is_valid") == [
        (n, n in (1, 5)) for n in range(1, 6)
    ]
    streets_df = street_layer_load(spark, {"street_layers": location})
    assert rows(streets_df, "layer_id", "feature_idx") == [(1, 2), (2, 0)]


@pytest.mark.parametrize(
    ("text", "part"),
    [
        (collection(shape("Small"), shape("Large" * 100)), "in feature 1"),
        (json.dumps(SQUARE, indent=20), "outside any array of features"),
    ],
)
def test_oversized_shape_raises_error_with_file_name(
    spark, inputs, monkeypatch, text, part
):
    monkeypatch.setattr(geojson, "MAX_FEATURE_BYTES", 500)
    monkeypatch.setattr(geojson, "CHUNK_BYTES", 50)
    with pytest.raises(ValueError, match=rf"huge.geojson has \d+ bytes {part}"):
        read_input(
            spark, files(inputs, "boundaries", {"huge.geojson": text}), "boundaries"
        )


def test_large_unparseable_value_raises_instead_of_being_marked_invalid(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(documents, "ALWAYS_FITTING_BYTES", 20)
    records = [
        b.make_boundary(geojson=text) for text in (json.dumps(SQUARE), "{", "[" * 21)
    ]
    boundaries_df = read_input(
        spark, b.write_tables(inputs, boundaries=records), "boundaries"
    )
    parsed_df = shapes.parse_boundaries(boundaries_df.filter("boundary_id < 3"))
    assert rows(parsed_df, "boundary_id", "is_valid") == [(1, True), (2, False)]
    with pytest.raises(
        SparkRuntimeException, match="boundary_id 3 is too large to read"
    ):
        shapes.parse_boundaries(boundaries_df).collect()


@pytest.mark.usefixtures("many_partitions")
def test_preceding_total_accumulates_across_partitions(spark):
    totals_df = with_preceding_total(
        spark.range(200), [-F.col("id")], F.col("id") % 3, "total"
    )
    assert rows(totals_df) == [
        (n, sum(i % 3 for i in range(n + 1, 200))) for n in range(200)
    ]

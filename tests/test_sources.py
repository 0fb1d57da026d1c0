"""Tests for reading each input format and for atomic, idempotent table writes."""

from __future__ import annotations

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from stayledger.session import get_shared_dir
from stayledger.sources.inputs import Location, read_input, stream_input
from stayledger.sources.outputs import AppendOnlyTable, Output, UpsertTable
from tests import building as b
from tests.comparing import rows

SALES_HEADER = "SaleID,City,ParcelNumber,StreetNumber,StreetName,SaleDate,SaleAmount\n"


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def test_csv_columns_are_resolved_by_header_per_file(spark, inputs):
    write(
        inputs / "2022/a.csv", 'city,street number,street name\nA,007," Elm ""St"" "\n'
    )
    write(
        inputs / "2023/b.csv.gz",
        'street name,note,city,street number\n"Oak\nRd",x,B,1\n',
    )
    csv_with_bom = "\N{BYTE ORDER MARK}city,street number,street name\r\nÉ,2,Ash Ln\r\n"
    write(inputs / "permit_year=2024/c [copy].csv", csv_with_bom)
    assert rows(
        read_input(spark, {"permits": Location(str(inputs), "csv")}, "permits")
    ) == [
        ("A", 2022, "007", ' Elm "St" '),
        ("B", 2023, "1", "Oak\nRd"),
        ("É", 2024, "2", "Ash Ln"),
    ]


@pytest.mark.parametrize(
    ("cell", "name", "is_split"),
    [
        ('"A, ""B"""', 'A, "B"', True),
        ('5" PIPE', '5" PIPE', True),
        ('"A""\n,B"', 'A"\n,B', False),
    ],
)
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, inputs, configure, cell, name, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "10k"})
    csv_body = "".join(f'{n},A,1",1,{cell},2020-01-01,5\n' for n in range(2000))
    source = {"parcel_sales": write(inputs / "sales.csv", SALES_HEADER + csv_body)}
    deeds_df = read_input(spark, source, "parcel_sales")
    assert rows(deeds_df, "sale_id", "street_name") == [(n, name) for n in range(2000)]
    assert (deeds_df.select(F.spark_partition_id()).distinct().count() > 1) == is_split


def test_missing_header_in_later_file_raises(spark, inputs):
    write(inputs / "a.csv", SALES_HEADER)
    write(inputs / "b.csv", SALES_HEADER.replace("SaleDate", "Date"))
    with pytest.raises(ValueError, match="b.csv lacks the header 'SaleDate'"):
        read_input(
            spark, {"parcel_sales": Location(str(inputs), "csv")}, "parcel_sales"
        )


def test_invalid_value_in_numeric_column_raises(spark, inputs):
    path = write(
        inputs / "sales.csv", SALES_HEADER + "1,A,1,1,ELM ST,2020-01-01,lots\n"
    )
    with pytest.raises(
        SparkRuntimeException, match="sale_amount is not a whole number: lots"
    ):
        read_input(spark, {"parcel_sales": path}, "parcel_sales").collect()


def test_registry_line_numbers_follow_file_and_row_order(spark, inputs):
    header = "id,lat,lon,type,title,street number,street name\n"
    write(inputs / "a.csv", header + "z,,,,,,\n")
    write(
        inputs / "b.csv",
        header + "y,,,,a longer file that Spark would scan first,,\nx,,,,,,\n",
    )
    source = {"registry_rows": Location(str(inputs), "csv", constants={"city": "A"})}
    actual = rows(
        read_input(spark, source, "registry_rows"), "line_no", "listing_id", "city"
    )
    assert actual == [(1, "z", "A"), (2, "y", "A"), (3, "x", "A")]


def test_reads_pages_from_json_lines(spark, inputs):
    page = b.page(7, b.result("1"), city=b.CITY)
    source = {
        "search_pages": write(inputs / "pages.jsonl", json.dumps(page, default=str))
    }
    actual = rows(
        read_input(spark, source, "search_pages"), "fetch_id", "run_date", "body"
    )
    assert actual == [(7, b.FIRST_RUN_DATE, page["body"])]


def test_reads_boundaries_from_bare_geometries_and_feature_collections(spark, inputs):
    polygon = {"type": "Polygon", "coordinates": [b.make_box_ring(0.5, 0, 1, 1)]}
    write(inputs / "docks.geojson", json.dumps(polygon, indent=2))
    features = [
        b.street(name, polygon["coordinates"], "Polygon") for name in ("East", "West")
    ]
    write(inputs / "wards.geojson", b.make_street_layer(*features)["geojson"])
    source = {"boundaries": Location(f"{inputs}/*.geojson", constants={"city": "A"})}
    actual = rows(
        read_input(spark, source, "boundaries"),
        "boundary_id",
        "boundary_name",
        "geojson",
    )
    assert [row[:2] for row in actual] == [(1, "docks"), (2, "East"), (3, "West")]
    assert all(json.loads(row[2]) == polygon for row in actual)


def test_street_layer_file_requires_city_constant(spark, inputs):
    geojson = b.make_street_layer(b.street("Elm St", [[0, 0], [1, 1]]))["geojson"]
    path = write(inputs / "streets.geojson", geojson)
    with pytest.raises(ValueError, match="has no city"):
        read_input(spark, {"street_layers": path}, "street_layers")
    source = {"street_layers": Location(path, constants={"city": "A"})}
    assert rows(read_input(spark, source, "street_layers")) == [(1, "A", geojson)]


def test_invalid_or_missing_paths_raise(spark, inputs):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_input(spark, str(inputs), "permits")
    with pytest.raises(FileNotFoundError):
        read_input(spark, {"permits": f"{inputs}/list.csv"}, "permits")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_input(spark, str(inputs), "search_pages", 1)
    with pytest.raises(ValueError, match="No path"):
        read_input(spark, {}, "permits")


def test_failed_write_keeps_previous_version_current(spark, output):
    table = Output(spark, output).table("numbers")
    table.write(spark.range(2))

    def fail_before_commit(path: str) -> None:
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.publish(fail_before_commit)
    assert rows(table.read()) == [(0,), (1,)]
    table.write(table.read().withColumn("id", F.col("id") + 5))
    assert rows(table.read()) == [(5,), (6,)]
    assert [version.number for version in table.versions()] == [3, 1]


def test_log_writes_are_idempotent_per_tag(spark, output):
    log = Output(spark, output).log("numbers")
    for number, tag in ((1, "first"), (2, "second"), (2, "second"), (3, ""), (3, "")):
        log.write(spark.range(number, number + 1), tag)
    assert rows(log.read()) == [(1,), (2,), (3,), (3,)]


def test_log_is_compacted_and_replays_stay_idempotent(spark, output):
    log = AppendOnlyTable(spark, output, compact_after=2)
    for number in range(9):
        for _ in range(2):
            log.write(spark.range(number, number + 1, 1, 1), f"batch{number}")
    assert rows(log.read()) == [(number,) for number in range(9)]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_upserts_resolve_by_precedence_then_recency_across_compactions(spark, output):
    table = UpsertTable(
        Output(spark, output), "t", ["key"], [F.col("rank")], compact_after=2
    )
    batches = [
        [(None, 1, "a"), (1, 5, "b")],
        [(1, 9, "c")],
        [(None, 1, "d")],
        [(2, 1, "e")],
    ]
    for batch in [*batches, batches[-1], [(2, 0, "f")]]:
        table.upsert(spark.createDataFrame(batch, "key int, rank int, value string"))
    assert rows(table.read()) == [(None, 1, "d"), (1, 5, "b"), (2, 0, "f")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_default_output_paths_are_unique_and_under_shared_dir(spark):
    first_dir = Output(spark).folder
    second_dir = Output(spark).folder
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

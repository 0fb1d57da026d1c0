"""Tests for writing CSV output with many small partitions."""

from __future__ import annotations

from pathlib import Path

from stayledger.plans import neighborhoods
from stayledger.sources import csv_files
from stayledger.sources.outputs import Output
from tests import building as b


def read_partition_files(folder: Path) -> dict[str, list[bytes]]:
    return {
        partition.name: [file.read_bytes() for file in sorted(partition.glob("*.csv"))]
        for partition in folder.glob("id=*")
    }


def test_small_partition_writer_matches_spark_csv_output_byte_for_byte(spark, tmp_path):
    texts = [None, "", " a ", 'say "a"', "a,b", "a\nb", "a\r\nb", "a\\", "#a", "Ünï 🏠"]
    records = [
        (key, text, n, text) for key in (None, -1, 7) for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        records, "id long, `first cell` string, n int, last string"
    )
    csv_files.write_csv(df, str(tmp_path / "plain"), "id")
    for _ in range(2):
        csv_files.write_small_csv_folders(df, str(tmp_path / "50% small"), "id")
    assert len(read_partition_files(tmp_path / "plain")) == 3
    assert read_partition_files(tmp_path / "50% small") == read_partition_files(
        tmp_path / "plain"
    )


def test_sales_report_writes_one_file_per_neighborhood_partition(spark, inputs, output):
    source = b.write_tables(
        inputs,
        registry_rows=[b.stored("1", lat=0.5, lon=0.5, **b.address("1", "Elm St"))],
        parcel_sales=[b.deed(1, "p", "2020-01-01", 5)],
        boundaries=[b.make_boundary(b.make_box_ring(0, 0, 1, 1))],
    )
    neighborhoods.neighborhood_sales_report(spark, source, output)
    report_dir = Path(Output(spark, output).table("sales_report").current().path)
    assert [file.read_bytes() for file in (report_dir / "boundary_id=1").iterdir()] == [
        b"street name,street number,SaleDate,SaleAmount\nELM ST,1,2020-01-01 00:00:00+00:00,5\n"
    ]

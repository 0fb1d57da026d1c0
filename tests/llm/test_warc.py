"""Round-trip tests for WARC archives, using synthetic pages and corrupt files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pytest

from stayledger.llm import queries, warc
from stayledger.llm.warc_records import format_record
from tests.comparing import rows
from tests.llm.corpora import read_sample_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
RECORDS = [
    format_record(
        {"WARC-Type": "warcinfo", "X-Note": "folded\r\n over two lines"}, b""
    ),
    format_record(
        {"WARC-Type": "resource"}, format_record({"WARC-Type": "decoy"}, b"inner")
    ),
    format_record({"WARC-Type": "resource"}, random.Random(0).randbytes(3 << 20)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip(spark, pages: list[tuple], output: str, **options: object):
    archives = warc.write_archives(
        table(spark, PAGES_SCHEMA, pages), f"{output}/whole", **options
    )
    return warc.read_records(
        warc.read_indexes(warc.normalize_archives(archives, f"{output}/new"))
    )


def test_normalize_writes_one_indexed_gzip_member_per_record(spark, tmp_path, output):
    raw_warc = b"".join(RECORDS)
    cases = {
        "one stream": (gzip.compress(raw_warc, 1), 3, False),
        "two streams": (
            gzip.compress(raw_warc[:99]) + gzip.compress(raw_warc[99:], 1),
            3,
            False,
        ),
        "plain": (raw_warc, 3, False),
        "empty": (b"", 0, False),
        "cut stream": (gzip.compress(raw_warc, 1)[:-9999], 2, True),
        "cut record": (raw_warc[:-9999], 2, True),
        "no archive": (gzip.compress(RECORDS[0] + b"junk"), 1, True),
        "junk between": (b"junk\r\nWARC/1.1\r\nno field\r\n".join(RECORDS), 3, True),
        "cut header": (b"WARC/1.1\r\nWARC-Type: lost\r\n".join(RECORDS), 3, True),
    }
    for name, (content, *_) in cases.items():
        (tmp_path / name).write_bytes(content)
    paths = [(f"file:{tmp_path / name}",) for name in cases]
    archives = table(spark, "archive string", [*paths * 2, (None,)])
    with pytest.raises(ValueError, match="is damaged"):
        warc.normalize_archives(archives, f"{output}/strict")
    manifest = warc.normalize_archives(archives, f"{output}/salvaged", salvage=True)
    assert manifest.count() == len(cases)
    for entry in manifest.collect():
        _, n_intact, is_corrupt = cases[Path(entry.source).name]
        archive, sidecar = (
            Path(entry[key].removeprefix("file:")) for key in ("archive", "index")
        )
        data, lines = archive.read_bytes(), map(
            json.loads, sidecar.read_text().splitlines()
        )
        members = [data[line["offset"] :][: line["length"]] for line in lines]
        assert list(map(gzip.decompress, members)) == RECORDS[:n_intact]
        assert (b"".join(members), entry.n_records) == (data, n_intact)
        assert bool(entry.damage) == is_corrupt


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_pages_round_trip_and_duplicates_reference_highest_page_id(
    spark, output
):
    large = "é😀\r\n\r\n" * 300_000
    injected_url = "http://x.example/\r\nWARC-Type: revisit"
    pages = [
        (1, None, None),
        (2, injected_url, ""),
        (3, "u", large),
        (4, "u", large),
        (None, "u", large),
    ]
    pages += [(-5, "u", "WARC/1.1\r\n")] * 2
    records = round_trip(spark, pages, output)
    assert rows(records, "page_id", "payload")[-2:] == [(3, b""), (4, large.encode())]
    assert rows(warc.resolve_revisits(records)) == [
        (None, 3_000_000, digest(large), "revisit", 4),
        *[(-5, 10, digest("WARC/1.1\r\n"), "response", None)] * 2,
        (1, 0, digest(""), "revisit", 2),
        (2, 0, digest(""), "response", None),
        (3, 3_000_000, digest(large), "revisit", 4),
        (4, 3_000_000, digest(large), "response", None),
    ]


def test_small_payloads_are_not_deduplicated_and_empty_input_yields_no_records(
    spark, output
):
    pages = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    records = round_trip(spark, pages, f"{output}/some", min_revisit_bytes=3)
    assert rows(records.filter("record_type = 'revisit'"), "page_id") == [(2,)]
    assert warc.resolve_revisits(round_trip(spark, [], f"{output}/none")).isEmpty()


def test_oversized_url_does_not_drop_records(spark, output):
    pages = [(n, "u" * (17 << 20 if n == 3 else 1), f"page {n}") for n in range(100)]
    assert rows(round_trip(spark, pages, output).select("page_id")) == [
        (n,) for n in range(100)
    ]


def test_record_count_validation_detects_well_formed_but_truncated_archive(
    spark, output
):
    written = warc.write_archives(
        table(spark, PAGES_SCHEMA, [(1, "u", "page")]), f"{output}/whole"
    )
    Path(written.first().archive.removeprefix("file:")).write_bytes(gzip.compress(b""))
    with pytest.raises(ValueError, match="0 of its 1 records"):
        warc.validate_record_counts(
            written, warc.normalize_archives(written, f"{output}/new")
        )


def test_sample_pages_round_trip(spark, sample):
    pages = read_sample_rows(sample, "pages", "page_id", "html")
    last_id_by_html = {html: page_id for page_id, html in pages}
    assert rows(queries.archive_round_trip(spark, str(sample))) == [
        (n, len(html.encode()), digest(html))
        + (
            ("response", None)
            if last_id_by_html[html] == n
            else ("revisit", last_id_by_html[html])
        )
        for n, html in pages
    ]

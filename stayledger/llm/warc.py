"""WARC archives: writing pages, making whole-file gzip archives seekable, and reading by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. Normalizing rewrites each record as its own gzip member and adds a sidecar index, which
allows parallel random access to the records.

Every task attempt writes to a unique file name, and only files from successful attempts are added
to the folder's Parquet `manifest`. Always use the manifest rather than a directory listing.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.algorithms.joins import skew_join
from stayledger.llm import warc_records as records
from stayledger.llm.frames import (
    broadcast_if_small,
    saved,
    scratch,
    text_or_empty,
    with_salted_totals,
)
from stayledger.llm.tasks import (
    SLICE_BYTES,
    Batches,
    open_output_stream,
    map_batches,
    open_input_file,
    slice_batches,
)
from stayledger.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
# Input split size for reading an archive, in compressed bytes.
SPLIT_BYTES = 32 << 20

MANIFEST_SCHEMA = pa.schema(
    {"source": "string", "archive": "string", "index": "string", "n_records": "int64"}
    | {"n_bytes": "int64", "damage": "string"}
)
INDEX_SCHEMA = pa.schema(
    {"archive": "string", "offset": "int64", "length": "int64", "record_type": "string"}
    | {"record_id": "string", "url": "string"}
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
    }
    | {"original_id": "string", "payload": "binary", "payload_digest": "string"}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html`, with one gzip stream per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    integer id becomes the `response` and the rest become `revisit` records with no payload. Returns
    the manifest, with each `archive` path and its `n_records`.

    Null html is written as an empty payload and a null URL as `about:blank`. Null ids sort lowest.
    Duplicate rows produce duplicate records. Pages and URLs are never truncated. Other columns are
    ignored, and empty input produces no archives.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("text"),
    ).withColumn("key", F.struct("page_id", F.sha1("text").alias("digest")))
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    with scratch(pages.sparkSession) as save:
        digests = save(
            pages.where(F.length("text") >= min_revisit_bytes).select("key.*")
        )
        revisits = (
            with_salted_totals(
                digests, ["digest"], "page_id", F.max("page_id").alias("original")
            )
            .where(~F.col("page_id").eqNullSafe(F.col("original")))
            .select(F.struct("page_id", "digest").alias("key"), "original")
        )
        manifest = map_batches(
            pages.join(broadcast_if_small(save(revisits.distinct())), "key", "left"),
            _write_archive,
            "archive string, n_records long",
            folder=files.qualify_path(pages.sparkSession, folder),
            date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            level=level,
        )
        return saved(manifest, f"{folder}/manifest")


def normalize_archives(
    archives: DataFrame, folder: str, *, level: int = 4, salvage: bool = False
) -> DataFrame:
    """Rewrite each file whose URI is in the `archive` column with one gzip member per record.

    Each file is decompressed in a single streaming pass by its own task. It may be a single gzip
    stream, have arbitrary member boundaries, or be uncompressed. Headers and blocks are preserved
    byte for byte. The sidecar `<archive>.idx` has one JSON line per record, with its `offset` and
    `length`.

    Returns the manifest: `source`, the new `archive`, its `index`, `n_records`, `n_bytes` and
    `damage` (the first error). After an error, reading resumes at the next record as long as the
    stream still decompresses. Any corruption then fails the job unless `salvage` is set.
    An empty file produces an empty archive. Null paths are skipped, duplicate paths are processed
    once, and a missing file fails the job.
    """
    with scratch(archives.sparkSession) as save:
        paths = save(archives.select("archive").dropna().distinct())
        normalized = map_batches(
            paths.repartitionByRange(max(paths.count(), 1), "archive"),
            _normalize_partition,
            from_arrow_schema(MANIFEST_SCHEMA),
            folder=files.qualify_path(archives.sparkSession, folder),
            level=level,
        )
        manifest = saved(normalized, f"{folder}/manifest")
    if not salvage and (corrupt_entry := manifest.dropna(subset="damage").first()):
        raise records.CorruptArchiveError(
            f"{corrupt_entry.source} is damaged: {corrupt_entry.damage}"
        )
    return manifest


def validate_record_counts(written: DataFrame, normalized: DataFrame) -> DataFrame:
    """Return the `normalized` manifest, raising if its record counts differ from `written`."""
    expected = written.select("archive", "n_records").toDF("source", "n_written")
    joined = expected.join(normalized, "source", "left").fillna({"n_records": 0})
    if mismatch := joined.where("n_records != n_written").first():
        counts = f"{mismatch.n_records} of its {mismatch.n_written} records"
        raise records.CorruptArchiveError(f"{mismatch.source} gave {counts}")
    return normalized


def read_indexes(manifest: DataFrame) -> DataFrame:
    """Read the sidecar indexes: `archive`, `offset`, `length`, `record_type`, `record_id`, `url`."""
    return map_batches(
        manifest.select("archive", "index"),
        _read_index_partition,
        from_arrow_schema(INDEX_SCHEMA),
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in `index`, using one task per `SPLIT_BYTES` of an archive.

    Returns `record_id`, `record_type`, `page_id`, `url`, `original_id` (the record that a revisit
    refers to), the stored `payload` and its `payload_digest`.
    """
    split_id = F.floor(F.col("offset") / SPLIT_BYTES)
    locations = index.select("archive", "offset", "length")
    n_partitions = max(locations.select("archive", split_id).distinct().count(), 1)
    partitioned = locations.repartition(
        n_partitions, "archive", split_id
    ).sortWithinPartitions(*locations.columns)
    return map_batches(
        partitioned, _read_record_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(warc_df: DataFrame) -> DataFrame:
    """Return the payload size and digest of each `read_records` row, resolving revisits.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` (the page id
    of a revisit's original). Size, digest and `refers_to` are null if the original is missing.
    """
    payload_size = F.length("payload").cast("long")
    warc_df = saved(
        warc_df.withColumn("payload_bytes", payload_size).drop("payload", "url")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_columns = ["payload_bytes", "payload_digest"]
    non_revisits = warc_df.where(~is_revisit)
    originals = non_revisits.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    ).dropDuplicates(["original_id"])
    revisits = warc_df.where(is_revisit).drop(*payload_columns)
    resolved = skew_join(revisits, originals, ["original_id"], "left")
    all_records = resolved.unionByName(non_revisits, allowMissingColumns=True)
    return all_records.select("page_id", *payload_columns, "record_type", "refers_to")


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Group rows into record batches of a few thousand, or fewer if their payloads are large."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 512 + len(row.get("payload", b""))
        if batch_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["text"]
    digest = page["key"]["digest"]
    original_page_id = page["original"]
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is None:
        return records.format_record(fields, HTTP_HEADER % len(payload) + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original_page_id, digest),
    }
    return records.format_record(fields, HTTP_HEADER % len(payload))


def _write_archive(batches: Batches, folder: str, date: str, level: int) -> Batches:
    pages = _iter_rows(slice_batches(batches))
    if (first_page := next(pages, None)) is None:
        return
    archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    compressor = zlib.compressobj(level, wbits=records.GZIP_WBITS)
    n_records = 0
    with open_output_stream(archive) as output:
        for page in chain([first_page], pages):
            output.write(compressor.compress(_format_page_record(page, date)))
            n_records += 1
        output.write(compressor.flush())
    yield pa.record_batch({"archive": [archive], "n_records": [n_records]})


def _normalize_partition(batches: Batches, folder: str, level: int) -> Batches:
    return _rows_to_batches(
        (
            _normalize_archive(row["archive"], folder, level)
            for row in _iter_rows(batches)
        ),
        MANIFEST_SCHEMA,
    )


def _normalize_archive(source: str, folder: str, level: int) -> dict:
    archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    entry = {
        "source": source,
        "archive": archive,
        "index": f"{archive}.idx",
        "n_records": 0,
    }
    with (
        io.BufferedReader(open_input_file(source), records.READ_BYTES) as raw,
        open_output_stream(archive) as output,
        open_output_stream(entry["index"]) as sidecar,
    ):
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        on_error = partial(entry.setdefault, "damage")
        try:
            for fields, member in records.iter_gzip_members(stream, level, on_error):
                index_entry = {
                    "offset": output.tell(),
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                output.write(member)
                sidecar.write(json.dumps(index_entry).encode() + b"\n")
                entry["n_records"] += 1
        except (gzip.BadGzipFile, EOFError, zlib.error) as error:
            on_error(str(error))
        return entry | {"n_bytes": output.tell()}


def _read_index_partition(batches: Batches) -> Batches:
    for entry in _iter_rows(batches):
        with io.BufferedReader(open_input_file(entry["index"])) as sidecar:
            index_entries = (
                json.loads(line) | {"archive": entry["archive"]} for line in sidecar
            )
            yield from _rows_to_batches(index_entries, INDEX_SCHEMA)


def _read_record_partition(batches: Batches) -> Batches:
    for archive, locations in groupby(_iter_rows(batches), itemgetter("archive")):
        with io.BufferedReader(open_input_file(archive), records.READ_BYTES) as stream:
            yield from _rows_to_batches(
                (_read_record(stream, location) for location in locations),
                RECORD_SCHEMA,
            )


def _read_record(stream: io.BufferedReader, location: dict) -> dict:
    stream.seek(location["offset"])
    record = io.BytesIO(
        zlib.decompress(stream.read(location["length"]), records.GZIP_WBITS)
    )
    _, fields = records.read_header(record)
    payload = records.read_payload(record, fields)
    page_id = fields.get("warc-page-id", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "original_id": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": records.payload_digest(payload),
    }

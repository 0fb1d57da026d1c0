"""Align two tokenizations of a corpus and weight each link by the frequency of its token pair.

The alignment is needed to transfer labels, logits or embeddings between vocabularies. Pairs are
counted with an external merge sort whose passes are Spark stages:

1. Each task tokenizes its documents once (`token_links`) and spills their links as compressed
   runs, one per radix partition (`spill_runs`).
2. Bundles of runs are merged hierarchically until one run of counts remains per partition.
3. That run, in B-major order, gives the maximum count for each B token. Each bundle of records is
   streamed against it, and the contributions of its links are summed per document.

A task holds at most one bundle at a time, regardless of how many documents contain a token.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.llm.frames import saved, scratch, get_column_type
from stayledger.llm.spill_runs import (
    ID_BITS,
    MAX_DOCS,
    SpillBuffer,
    PartitionTotals,
    merge_counts,
)
from stayledger.llm.tasks import Batches, map_batches, map_groups, slice_batches
from stayledger.llm.token_links import COUNT_COLUMNS, TokenAligner
from stayledger.llm.tokenizing import broadcast_vocabulary

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


class SpillConfig(NamedTuple):
    """Tuning options for the external merge sort. They affect performance, never the result.

    Attributes:
        buffer_links: The number of links (eight bytes each) a task may buffer before spilling.
        radix_bits: The number of bits of the B token id that determine a record's partition.
        fan_in: The average number of runs per bundle.
    """

    buffer_links: int = 6 << 20
    radix_bits: int = 6
    fan_in: int = 32


def align_tokenizers(
    docs: DataFrame,
    *,
    vocabulary_a: str | None = None,
    model_b: str | None = None,
    spilling: SpillConfig = SpillConfig(),
    keep: Column | str = "groups",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a SentencePiece model (B) in every text.

    Both tokenize the text with one leading space and treat special token names as ordinary text.
    The files default to those in `TOKENIZER_DIR`. Token boundaries shared by both tokenizers split
    a text into groups, and two tokens whose byte ranges overlap form a link. A pair's count is its
    number of links across all of `docs`.

    Returns `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links with the maximum count
    for their B token, ties included), `count_sum` over the links, and `groups`: the ids serialized
    as `a1,a2|b1;a3|b2,b3` (see `parse_alignment_groups`). Since that is several times longer than
    the text, `keep` may be any expression over `groups` to store instead.

    Null, empty and invalid UTF-8 texts have no tokens and yield zero counts and empty groups. The
    same applies to texts that do not round-trip through B, such as any containing U+2581. Texts are
    aligned in full regardless of length. Each input row is counted and yields one output row, even
    if its id is null or duplicated. Other columns are ignored, and empty input yields empty output.
    """
    if (
        spilling.buffer_links < 1
        or spilling.fan_in < 2
        or not 1 <= spilling.radix_bits <= ID_BITS
    ):
        raise ValueError(
            f"Need buffer_links > 0, fan_in > 1 and radix_bits from 1 to {ID_BITS}"
        )
    spark = docs.sparkSession
    text = F.coalesce(F.try_validate_utf8(text_column), F.lit(""))
    model_file = Path(
        model_b or Path(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_MODEL)
    )
    schema = (
        f"row long, doc_id {get_column_type(docs, id_column)}, n_a long, n_b long, n_groups long, "
        "n_links long, groups string, "
        "partition int, n_docs int, counts array<binary>, records array<binary>"
    )
    tokenized = map_batches(
        docs.select(F.col(id_column).alias("doc_id"), text.alias("text")),
        _align_and_spill,
        schema,
        vocabulary_a=broadcast_vocabulary(spark, vocabulary_a),
        model_b=spark.sparkContext.broadcast(model_file.read_bytes()),
        spilling=spilling,
        layout=to_arrow_schema(StructType.fromDDL(schema)),
    )
    with scratch(spark) as save:
        groups_expr = F.col(keep) if isinstance(keep, str) else keep
        spilled = save(tokenized.withColumn("groups", groups_expr))
        is_run = F.col("partition").isNotNull()
        link_weights = _compute_link_weights(spilled.where(is_run), spilling.fan_in)
        aligned = (
            spilled.where(~is_run)
            .join(link_weights, "row", "left")
            .fillna(0, link_weights.columns)
        )
        return saved(
            aligned.select("doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups")
        )


def parse_alignment_groups(groups: Column) -> Column:
    """Parse `groups` from `align_tokenizers` into an array of structs of `a` and `b` token ids."""

    def parse_ids(group: Column, side: int) -> Column:
        return F.split(F.split_part(group, F.lit("|"), F.lit(side)), ",").cast(
            "array<int>"
        )

    parts = F.array_remove(F.split(groups, ";"), "")
    return F.transform(
        parts,
        lambda group: F.struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, 2).alias("b")
        ),
    )


def _compute_link_weights(runs: DataFrame, fan_in: int) -> DataFrame:
    """Compute `n_best` and `count_sum` for each `row` that has links.

    In `runs`, `row` is the first row number of the spill that produced the run.
    """
    n_bundles = max(math.ceil(runs.select("row").distinct().count() / fan_in), 1)
    bundle_keys = ["partition", "bundle"]
    runs = runs.withColumn("bundle", F.pmod(F.xxhash64("row"), F.lit(n_bundles)))
    totals = _merge_runs_hierarchically(
        runs.select(*bundle_keys, "counts"), n_bundles, fan_in
    )
    replicated_totals = totals.withColumn(
        "bundle", F.explode(F.sequence(F.lit(0), F.lit(n_bundles - 1)))
    )
    records = runs.select(*bundle_keys, "row", "n_docs", "records")
    combined = records.unionByName(replicated_totals, allowMissingColumns=True)
    contributions = map_groups(
        combined,
        bundle_keys,
        _compute_contributions,
        "row long, n_best long, count_sum long",
    )
    return contributions.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in contributions.columns[1:])
    )


def _merge_runs_hierarchically(
    runs: DataFrame, n_bundles: int, fan_in: int
) -> DataFrame:
    """Recursively merge the counts within each bundle until each partition has a single run."""
    merged = map_groups(runs, ["partition", "bundle"], _merge_bundle, runs.schema)
    if n_bundles == 1:
        return merged
    regrouped = merged.withColumn("bundle", F.expr(f"bundle div {fan_in}"))
    return _merge_runs_hierarchically(regrouped, math.ceil(n_bundles / fan_in), fan_in)


@lru_cache(maxsize=1)
def _get_aligner(vocabulary_a: str, model_b: bytes, radix_bits: int) -> TokenAligner:
    return TokenAligner(vocabulary_a, model_b, radix_bits)


def _align_and_spill(
    batches: Batches,
    vocabulary_a: Broadcast[str],
    model_b: Broadcast[bytes],
    spilling: SpillConfig,
    layout: pa.Schema,
) -> Batches:
    """Emit aligned documents and spilled runs in one table, so their row numbers always match."""

    def to_record_batch(columns: dict) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["row"]))
        return pa.record_batch(
            dict.fromkeys(layout.names, nulls) | columns, schema=layout
        )

    def flush_buffer(buffer: SpillBuffer, first_row: int) -> Batches:
        spill_metadata = {"row": [first_row], "n_docs": [buffer.n_docs]}
        for partition_id, counts, records in buffer.spill(spilling.radix_bits):
            yield to_record_batch(
                spill_metadata
                | {
                    "partition": [partition_id],
                    "counts": [counts],
                    "records": [records],
                }
            )

    buffer, first_row = SpillBuffer(), TaskContext.get().partitionId() << 33
    for batch in slice_batches(batches):
        aligner = _get_aligner(vocabulary_a.value, model_b.value, spilling.radix_bits)
        columns, pairs = aligner.align(batch["text"])
        is_full = buffer.n_links + len(pairs) > spilling.buffer_links
        if is_full or buffer.n_docs + len(batch) > MAX_DOCS:
            yield from flush_buffer(buffer, first_row)
            buffer, first_row = SpillBuffer(), first_row + buffer.n_docs
        row_ids = first_row + buffer.n_docs + np.arange(len(batch))
        buffer.add(pairs, columns["n_links"])
        yield to_record_batch({"row": row_ids, "doc_id": batch["doc_id"], **columns})
    yield from flush_buffer(buffer, first_row)


def _merge_bundle(runs: pa.Table) -> pa.Table:
    counts = pa.array([merge_counts(runs["counts"].to_pylist())], pa.list_(pa.binary()))
    return (
        runs.select(["partition", "bundle"]).slice(0, 1).append_column("counts", counts)
    )


def _compute_contributions(bundle: pa.Table) -> pa.Table:
    totals = PartitionTotals(bundle["counts"].drop_null()[0].as_py())
    tables = [
        pa.schema(dict.fromkeys(["row", "n_best", "count_sum"], "int64")).empty_table()
    ]
    for first_row, n_docs, records in zip(
        bundle["row"], bundle["n_docs"], bundle["records"]
    ):
        if records.is_valid:
            n_best, count_sum = totals.contributions(records.as_py(), n_docs.as_py())
            doc_idx = np.flatnonzero(count_sum)
            columns = [first_row.as_py() + doc_idx, n_best[doc_idx], count_sum[doc_idx]]
            tables.append(pa.table(columns, schema=tables[0].schema))
    return pa.concat_tables(tables).combine_chunks()

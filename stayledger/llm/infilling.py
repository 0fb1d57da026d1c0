"""Rearranging documents so that a left-to-right model learns to fill in their middle.

After Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). A text
is cut only between units: runs of ASCII letters, and single other characters. `skip_list` turns the
two drawn ranks into code points; drawing, rendering and restoring are built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.barriers import with_pushdown_barrier, evaluate_once
from stayledger.llm.frames import text_or_empty
from stayledger.llm.skip_list import SkipList
from stayledger.llm.tasks import map_column, slice_batches, to_string_buffers

IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """What stands before each part. None may overlap another, or a text could complete one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        is_nested = any(a in b for a, b in permutations(self, 2))
        tails = [
            sentinel[start:] for sentinel in self for start in range(1, len(sentinel))
        ]
        if is_nested or any(
            sentinel.startswith(tail) for sentinel, tail in product(self, tails)
        ):
            raise ValueError(
                "Sentinels must not contain or overlap each other or themselves"
            )

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.suffix, self.middle))


def apply_fill_in_middle(
    docs: DataFrame,
    *,
    seed: int = 1,
    fim_percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut `fim_percent` of the texts in three and move the middle to the end, without a shuffle.

    Of those, `spm_percent` start with their suffix (form `spm`) and the others with their prefix
    (`psm`); the rest stay `plain`. All draws come from the SHA-256 of `<seed>:<id>`, so a repeated
    task gives the same rows. Returns `doc_id`, the number of units `n`, `form`, `prefix_chars` and
    `middle_chars` in code points (null if plain), and the `output`, which `restored` turns back.

    A null text is empty, and invalid UTF-8 becomes U+FFFD. An empty text stays plain, as does one
    that contains a sentinel. A text of any length is cut as a whole. Each row gives one row; equal
    ids draw alike, and a null id draws as the empty text. The two cuts may coincide, which leaves
    an empty middle. Other columns are ignored, and no rows give no rows.
    """
    if not (0 <= fim_percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("fim_percent and spm_percent must lie between 0 and 100")
    doc_id = F.col(id_column)
    text = F.col("text")
    form = F.col("form")
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    valid_text = F.make_valid_utf8(text_or_empty(text_column))
    texts = docs.select(
        with_pushdown_barrier(doc_id=doc_id, text=valid_text, digest=digest)
    )

    draws = F.struct(
        text,
        _random_from_digest(0).alias("first"),
        _random_from_digest(1).alias("second"),
    )
    cut_type = ", ".join(f"{name} long" for name in SPLIT_FIELDS)
    stays_plain = (text == "") | (_random_from_digest(2) % 100 >= fim_percent)
    for sentinel in sentinels:
        stays_plain |= text.contains(sentinel)
    chosen = (
        F.when(stays_plain, "plain")
        .when(_random_from_digest(3) % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    lengths = (
        F.when(form != "plain", F.col("cuts")[name]).alias(name)
        for name in SPLIT_FIELDS[1:]
    )
    return (
        texts.withColumn(
            "cuts", map_column(docs.sparkSession, draws, _find_split_points, cut_type)
        )
        .select("*", with_pushdown_barrier(form=chosen))
        .select(
            "doc_id",
            "cuts.n",
            form,
            *lengths,
            with_pushdown_barrier(output=_render_fim_text(sentinels)),
        )
    )


def restore_original_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """The original text, from nothing but an `output` of `fill_in_middle` and its `form`."""

    def in_order(parts: Column) -> Column:
        as_psm, as_spm = (
            F.concat(parts[a], parts[3], parts[b]) for a, b in ((1, 2), (2, 1))
        )
        return F.when(form == "psm", as_psm).otherwise(as_spm)

    any_sentinel = "|".join(map(re.escape, sentinels))
    return F.when(form == "plain", output).otherwise(
        evaluate_once(F.split(output, any_sentinel), in_order)
    )


def _random_from_digest(number: int) -> Column:
    return F.conv(F.substring("digest", 8 * number + 1, 8), 16, 10).cast("long")


def _render_fim_text(sentinels: Sentinels) -> Column:
    text, form = F.col("text"), F.col("form")
    n_prefix, n_middle = (F.col("cuts")[name].cast("int") for name in SPLIT_FIELDS[1:])
    prefix = F.lit(sentinels.prefix), F.left(text, n_prefix)
    middle = F.lit(sentinels.middle), F.substr(text, n_prefix + 1, n_middle)
    suffix = F.lit(sentinels.suffix), F.substr(text, n_prefix + n_middle + 1)
    return (
        F.when(form == "psm", F.concat(*prefix, *suffix, *middle))
        .when(form == "spm", F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _find_split_points(draws: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
    """One skip list serves a slice of texts, whose units lie in it end to end."""
    for batch in slice_batches(map(pa.RecordBatch.from_struct_array, draws)):
        widths, offsets = _compute_unit_widths(batch["text"])
        n_units = np.diff(offsets)
        cuts = np.sort(
            [batch[name].to_numpy() % (n_units + 1) for name in ("first", "second")], 0
        )
        ranks = np.concatenate([offsets[:-1], *(offsets[:-1] + cuts)])
        lengths = np.diff(SkipList(widths).points_before(ranks).reshape(3, -1), axis=0)
        yield pa.StructArray.from_arrays([n_units, *lengths], SPLIT_FIELDS)


def _compute_unit_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of each unit of all texts, and the number of units before each text."""
    data, text_offsets = to_string_buffers(texts)
    is_letter = IS_ASCII_LETTER[data]
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return np.where(is_letter[starts[:-1]], np.diff(starts), 1), starts.searchsorted(
        text_offsets
    )

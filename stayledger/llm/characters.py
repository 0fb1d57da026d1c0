"""Convert batches of texts to code point arrays and provide Unicode property lookup tables."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stayledger.llm.tasks import lengths_to_offsets


class UnicodeTables(NamedTuple):
    """Lookup tables indexed by code point: lowercase mapping, letter-or-mark flag, digit flag."""

    lower: np.ndarray
    is_letter: np.ndarray
    is_digit: np.ndarray


@cache
def alphabet() -> UnicodeTables:
    """Return the Unicode lookup tables, built once per process."""
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(len(lower)))), "U2"
    )
    for code_point in np.flatnonzero(np.isin(categories, ["Lu", "Lt"])):
        lower[code_point] = ord(chr(code_point).lower()[0])
    return UnicodeTables(
        lower, np.isin(categories.astype("U1"), ["L", "M"]), categories == "Nd"
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points of non-null texts, and the text offsets.

    Each text is padded with a leading and a trailing line feed.
    """
    padded = [
        f"\n{raw.decode(errors='replace')}\n"
        for raw in texts.cast("binary").to_pylist()
    ]
    code_points = alphabet().lower.take(to_code_points("".join(padded)))
    return code_points, lengths_to_offsets([len(text) for text in padded])

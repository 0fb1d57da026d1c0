"""Text cleaning, tokenization and formatting."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters and their entities. `&` must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def blanks_to_nulls(*col_names: str) -> dict[str, Column]:
    """Apply `blank_to_null` to several columns, returning a mapping for `withColumns`."""
    return {name: blank_to_null(name) for name in col_names}


def single_line(text: Column | str) -> Column:
    """Replace each line break (CRLF, CR or LF) with a single space."""
    return F.regexp_replace(text, r"\r\n|\r|\n", " ")


def word_set(text: Column | str) -> Column:
    """Tokenize text into a sorted array of distinct lowercase alphanumeric words."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.sort_array(F.array_distinct(words))


def first_word(name: Column | str) -> Column:
    """Return the first run of letters in lowercase, or null if the name has no letters."""
    return blank_to_null(F.lower(F.regexp_extract(name, r"\p{L}+", 0)))


def lookup_value(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in a literal `mapping`; return null if it is missing."""
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def render_template(template: str, **values: Column) -> Column:
    """Fill each `{name}` placeholder in `template` from `values`, rendering nulls as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if name is not None and name not in values:
            raise ValueError(
                f"{template!r} may only use these fields: {', '.join(values)}"
            )
        parts += (
            [F.lit(literal)]
            if name is None
            else [F.lit(literal), values[name].cast("string")]
        )
    return F.concat_ws("", *parts)


def html_escape(text: Column) -> Column:
    """Escape text for use in an HTML element or attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def markdown_escape(text: Column | str) -> Column:
    """Escape text for use in a single line of Markdown."""
    return F.regexp_replace(single_line(text), r"[\\`*_\[\]<>|#]", r"\\$0")


def encode_base64_unchunked(text: Column) -> Column:
    """Encode UTF-8 text as padded Base64, without the line breaks Spark adds to long values."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))


def plain_degrees(degrees: Column) -> Column:
    """Format a coordinate in its shortest plain decimal form, e.g. `0.0005` instead of `5.0E-4`."""
    text = degrees.cast("string")
    digits = F.regexp_replace(text, r"^-|\.|0?E.*", "")
    zeros = F.repeat(F.lit("0"), F.substring_index(text, "E-", -1).try_cast("int") - 1)
    prefix = F.when(degrees < 0, "-0.").otherwise("0.")
    return F.when(text.contains("E-"), F.concat(prefix, zeros, digits)).otherwise(text)


def composite_key(*parts: Column | str) -> Column:
    """Build a collision-free key from length-prefixed string `parts`; null if any part is null."""
    prefixed_parts = [
        item for part in parts for item in (F.length(part), F.lit(":"), part)
    ]
    return F.concat(*prefixed_parts)


def safe_folder_name(label: Column | str) -> Column:
    """Convert `label` to a readable folder name that is safe on any file system.

    A hash suffix prevents collisions between labels differing only in case, accents or punctuation.
    """
    slug = F.regexp_replace(F.lower(label), "[^a-z0-9]+", "-").substr(1, 40)
    return F.concat(slug, F.lit("-"), F.md5(label).substr(1, 16))

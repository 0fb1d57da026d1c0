"""Turning an assessor's owner text, such as `DOE, JANE Q & JOHN`, into a comparable name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.text import blank_to_null

# Owner text formats that are rewritten; \w matches any Unicode letter, digit or underscore.
CO_OWNER_PATTERN = r"(.+) & .+"
TWO_PEOPLE_PATTERN = r"(\w+), (\w+ \w{2,}) \w+, \w+ \w{2,}"
SURNAME_FIRST_PATTERN = r"^(\w+), (\w+(?: \w{2,})?)(?: [A-Z])?(?:, JR)?\z"


def _to_unicode_pattern(pattern: str) -> str:
    return pattern.replace(r"\w", r"[\p{L}\p{N}_]")


def drop_co_owner(name: Column) -> Column:
    """Drop the last ` & ` and everything after it."""
    # Anchor at line starts so that a long non-matching string is scanned only once.
    return F.regexp_replace(name, f"(?dm)^{CO_OWNER_PATTERN}", "$1")


def drop_second_person(name: Column) -> Column:
    """Keep the first of two consecutive `LAST, FIRST MIDDLE` names."""
    return F.regexp_replace(
        name, _to_unicode_pattern(rf"(?<!\w){TWO_PEOPLE_PATTERN}"), "$1, $2"
    )


def given_name_first(name: Column) -> Column:
    """Rewrite `LAST, FIRST [MIDDLE] [I][, JR]` as `FIRST [MIDDLE] LAST`; leave other formats."""
    return F.regexp_replace(name, _to_unicode_pattern(SURNAME_FIRST_PATTERN), "$2 $1")


def title_case(name: Column) -> Column:
    """Title-case each run of cased letters, e.g. `O'NEIL` becomes `O'Neil`."""
    # initcap only splits on spaces, so insert a temporary space before each word.
    spaced = F.regexp_replace(name, r"[\p{IsUppercase}\p{IsLowercase}\p{Lt}]+", " $0")
    return F.regexp_replace(
        F.initcap(spaced), r" (?=[\p{IsUppercase}\p{IsLowercase}\p{Lt}])", ""
    )


def restore_llc(name: Column) -> Column:
    """Restore a trailing ` Llc` to uppercase."""
    return F.regexp_replace(name, r" Llc\z", " LLC")


def owner_name(owner_text: Column | str) -> Column:
    """Return the first owner's name in title case, given name first, or null for empty text."""
    name = blank_to_null(owner_text)
    for rule in (
        drop_co_owner,
        drop_second_person,
        given_name_first,
        title_case,
        restore_llc,
    ):
        name = rule(name)
    return name

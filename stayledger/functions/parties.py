"""Parsing of assessor owner text into individual people, trusts and businesses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.addresses import normalize_text

# Tokens in owner text that are not part of the name itself.
ROLE_PATTERN = "TRUSTEES?|ET ?AL|ET UX"
LEGAL_FORM_PATTERN = "LLC|LLP|LP|INC|CORP|CORPORATION|CO|COMPANY|LTD"
TRUST_FORM_PATTERN = "FAMILY|LIVING|REVOCABLE|IRREVOCABLE|TRUST"
GENERATION_SUFFIX_PATTERN = "JR|SR|II|III|IV"

# Regex replacements, applied in order, that leave all people delimited by ` & `.
_REWRITE_RULES = (
    (rf",? (?:{ROLE_PATTERN})\b", ""),
    (rf", ({GENERATION_SUFFIX_PATTERN})\b", " $1"),
    # Attribute a personal trust to the person: `JANE DOE REVOCABLE TRUST` becomes `DOE, JANE`.
    (
        rf"^(?:THE )?+(\p{{L}}+(?: \p{{L}})?) (?!(?:{TRUST_FORM_PATTERN}) )([^ ,&]+)"
        r"(?: REVOCABLE| LIVING)+ TRUST$",
        "$2, $1",
    ),
    # Split two consecutive full names, with the same or different surnames.
    (r"^([^,&]+), ([^,&]+) \1, ", "$1, $2 & "),
    (r"^([^,&]+, [^,&]+) ([^ ,&]+, )", "$1 & $2"),
)


def normalize_owner_text(owner_text: Column | str) -> Column:
    """Normalize owner text to uppercase and strip roles, as required by `parties`."""
    text = normalize_text(owner_text)
    for pattern, replacement in _REWRITE_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _build_party_struct(kind: str, name: Column, **name_parts: Column) -> Column:
    empty = F.lit("")
    fields = (
        name_parts.get(key, empty).alias(key) for key in ("given", "initial", "surname")
    )
    return F.struct(F.lit(kind).alias("kind"), name.alias("name"), *fields)


def parties(text: Column) -> Column:
    """Parse the output of `normalize_owner_text` into an array of owner structs.

    Each struct has `kind`, `name`, `given`, `initial` and `surname`. A person's name consists of
    the given name, surname and generational suffix; a co-owner without a surname inherits the first
    owner's. A business name excludes its legal form. Fields that don't apply are empty strings.
    """

    def strip_words(pattern: str) -> Column:
        return F.coalesce(
            normalize_text(
                F.regexp_replace(text, rf"(?U)^THE |,|\b(?:{pattern})\b", " ")
            ),
            text,
        )

    def parse_person(part: Column) -> Column:
        surname = F.substring_index(
            F.when(part.contains(","), part).otherwise(text), ",", 1
        )
        forenames = F.trim(F.substring_index(part, ",", -1))
        given = F.substring_index(forenames, " ", 1)
        initial = F.regexp_extract(
            forenames, rf"^\S+ (?!(?:{GENERATION_SUFFIX_PATTERN})$)(\p{{L}})", 1
        )
        suffix = F.regexp_extract(forenames, rf" (?:{GENERATION_SUFFIX_PATTERN})$", 0)
        name = F.concat(given, F.lit(" "), surname, suffix)
        return _build_party_struct(
            "person", name, given=given, initial=initial, surname=surname
        )

    family_name = strip_words(TRUST_FORM_PATTERN)
    trust = _build_party_struct(
        "trust", F.concat(family_name, F.lit(" TRUST")), surname=family_name
    )
    is_business = text.rlike(rf" (?:{LEGAL_FORM_PATTERN})$") | ~text.contains(",")
    return (
        F.when(text.endswith(" TRUST"), F.array(trust))
        .when(
            is_business,
            F.array(_build_party_struct("business", strip_words(LEGAL_FORM_PATTERN))),
        )
        .otherwise(F.transform(F.split(text, " & "), parse_person))
    )

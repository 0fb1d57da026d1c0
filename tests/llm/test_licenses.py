"""Test license scanning against a brute-force check of every template in every text."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from random import Random

import pytest

from stayledger.llm import queries
from stayledger.llm.frames import saved
from stayledger.llm.license_templates import LICENSE_PASSAGES, build_standard_templates
from stayledger.llm.licenses import min_bands_required, scan_licenses
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    table,
)


def shingles(text: str) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+(?:[.-]\d+)*", text.lower())
    words = [word.removesuffix(".0") for word in words]
    return list(zip(words, words[1:], words[2:]))


def brute_force_best_match(text: str) -> tuple[str | None, float | None]:
    """Return the best license and its containment by checking every template in every window."""
    doc_shingles, matches = shingles(text), []
    distinct = set(doc_shingles)
    for name, template_shingles, required in shingled_templates():
        step = -(-len(template_shingles) // 4)
        for start in range(
            0, 0 if distinct.isdisjoint(template_shingles) else len(doc_shingles), step
        ):
            shared = set(template_shingles) & set(
                doc_shingles[start : start + len(template_shingles) + 2 * step - 1]
            )
            if (
                required <= shared
                and (containment := len(shared) / len(set(template_shingles))) >= 0.8
            ):
                matches.append(
                    (len(set(template_shingles)) - 2 * len(shared), name, containment)
                )
    return min(matches, default=(0, None, None))[1:]


@cache
def shingled_templates() -> list[tuple[str, list, set]]:
    return [
        (
            name,
            shingles(wording),
            {shingle for phrase in required for shingle in shingles(phrase)},
        )
        for name, wording, required in build_standard_templates()
    ]


def test_every_template_matches_at_any_offset_and_suppresses_similar_licenses(spark):
    templates = build_standard_templates()
    texts = [
        " ".join(
            [*generate_words(n, n % 17), wording.upper(), *generate_words(-n, n % 5)]
        )
        for n, (_, wording, *_) in enumerate(templates)
    ]
    actual = rows(
        scan_licenses(documents(spark, enumerate(texts))),
        "doc_id",
        "licenses",
        "matches",
    )
    assert [(names, matches[0]["first_word"]) for _, names, matches in actual] == [
        ([name], n % 17) for n, (name, *_) in enumerate(templates)
    ]


def test_edited_partial_multi_license_and_edge_case_texts(spark):
    mit_text = next(wording for name, wording, *_ in LICENSE_PASSAGES if name == "MIT")
    values = [
        (-4, mit_text.replace("any person", "anyone").replace("merge, ", "")),
        (-3, mit_text[: len(mit_text) // 2]),
        (-2, "All rights reserved. Released under the MIT License."),
        *[(-1, "word " * 60_000 + "all rights reserved")] * 2,
        (None, "CC BY 4.0"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    actual = rows(
        scan_licenses(documents(spark, values)), "doc_id", "licenses", "containment"
    )
    assert actual == [
        (None, ["CC-BY-4.0"], 1),
        (-4, ["MIT"], brute_force_best_match(values[0][1])[1]),
        (-3, [], None),
        (-2, ["MIT", "LicenseRef-All-Rights-Reserved"], 1),
        *[(-1, ["LicenseRef-All-Rights-Reserved"], 1)] * 2,
        *((n, [], None) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("no_broadcasts")
def test_worst_case_miss_rate_respects_max_miss_probability(spark):
    templates = [(f"own-{n}", f"a{n} b{n} c{n}") for n in range(600)]
    texts = [
        " ".join([*generate_words(n, 10), t, *generate_words(-n, 10)])
        for n, (_, t) in enumerate(templates)
    ]
    docs = documents(spark, enumerate(texts))
    low_recall_df = scan_licenses(docs, templates, max_miss_probability=0.2)
    assert 0.1 < low_recall_df.filter("license IS NULL").count() / len(texts) < 0.22
    assert scan_licenses(docs, templates).filter("license IS NULL").isEmpty()
    assert min_bands_required(0.8, 1e-4) == 72
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(docs, [("short", "two words")])


def test_unknown_versions_and_scattered_words_match_no_license(spark):
    expected = {
        "Released under the GNU General Public License, version 4": None,
        "Released under the GNU General Public License, version 2.5": None,
        "Released under the GNU General Public License, version 2.0.": "GPL-2.0",
        "SPDX-License-Identifier: MIT-0": "MIT-0",
        "SPDX-License-Identifier: CC0-1.0": "CC0-1.0",
        " ".join(
            ["under the MIT dome", *generate_words(1, 3000), "the MIT license plate"]
        ): None,
        "under the MIT dome hangs the MIT license plate": None,
    }
    actual = rows(
        scan_licenses(documents(spark, enumerate(expected))), "doc_id", "license"
    )
    assert actual == list(enumerate(expected.values()))


def test_identifies_debian_common_licenses(spark):
    spdx_ids = {
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "LGPL-2.1")
    }
    spdx_ids |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_ids |= {"MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
    spdx_ids |= {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}
    paths = [Path("/usr/share/common-licenses", name) for name in spdx_ids]
    if not all(map(Path.exists, paths)):
        pytest.skip("This system does not have the texts")
    actual = scan_licenses(documents(spark, enumerate(map(Path.read_text, paths))))
    assert rows(actual, "doc_id", "license") == list(enumerate(spdx_ids.values()))


def test_accepts_templates_as_dataframe(spark):
    # A fictional license with two versions.
    wording = "anyone may borrow this ladder on weekdays if it is back by dusk, says edition {}"
    versions = [
        (f"Ladder-{n}", wording.format(n), [f"says edition {n}"]) for n in (1, 2)
    ]
    templates = table(
        spark, "license string, wording string, required array<string>", versions
    )
    docs = documents(spark, [(n, wording.format(n)) for n in (2, 3)])
    actual = rows(scan_licenses(docs, templates), "doc_id", "licenses")
    assert actual == [(2, ["Ladder-2"]), (3, [])]


def test_randomly_edited_templates_match_brute_force(spark):
    rng, texts = Random(6), []
    for n, (_, wording, *_) in enumerate(
        build_standard_templates() + LICENSE_PASSAGES * 8
    ):
        words = wording.split()
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = generate_words(
                n, rng.choice([1, 4, 25])
            )
        texts.append(" ".join(generate_words(-n, n % 30) + words))
    findings = scan_licenses(documents(spark, enumerate(texts)))
    actual = rows(findings, "doc_id", "license", "containment")
    assert actual == [
        (n, *brute_force_best_match(text)) for n, text in enumerate(texts)
    ]


@pytest.mark.usefixtures("only_built_in_steps")
def test_sample_matches_brute_force(spark, sample):
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = [(doc_id, *brute_force_best_match(text)) for doc_id, text in texts]
    findings = saved(queries.license_findings(spark, str(sample)))
    assert rows(findings, "doc_id", "license", "containment") == expected
    assert len({name for _, name, _ in expected}) > 4

"""Test that owner entity resolution avoids shuffling rows that cannot affect the result."""

from __future__ import annotations

from stayledger.algorithms.spelling import edit_distance_join
from stayledger.models import identity
from tests import building as b
from tests.measuring import get_shuffle_row_counts


def test_entity_totals_shuffle_only_entities_with_multiple_mentions(spark, inputs):
    owner_texts = [f"FIRM{n} LLC" for n in range(200)] + [
        "ELM LLC",
        "ELM INC",
        "ELM INC",
    ]
    source = b.write_tables(
        inputs, parcels=[{"owner_raw": text} for text in owner_texts]
    )
    resolved_df = identity.owner_identity_resolution(spark, source)
    actual = {
        row.source_key: (row.entity_name, row.entity_parcels, row.entity_listings)
        for row in resolved_df.collect()
    }
    singletons = {f"FIRM{n} LLC": (f"Firm{n}", 1, 0) for n in range(200)}
    assert actual == singletons | dict.fromkeys(["ELM LLC", "ELM INC"], ("Elm", 3, 0))
    assert max(get_shuffle_row_counts(resolved_df)) == 2


def test_edit_distance_join_deduplicates_blocking_keys_before_shuffle(spark):
    left_df = spark.createDataFrame([("MILLER",)])
    right_df = spark.createDataFrame([("MILER",)])
    joined_df = edit_distance_join(
        left_df.toDF("a"), right_df.toDF("b"), [], "a", "b", 1
    )
    assert joined_df.collect() == [("MILLER", "MILER", 1)]
    assert max(get_shuffle_row_counts(joined_df)) == 4

"""Tests that grouping owner name spellings does not collect names or edges on the driver."""

from __future__ import annotations

import pytest

from stayledger.plans import owners
from tests import building as b
from tests.measuring import record_calls, find_plan_operators


@pytest.mark.usefixtures("many_partitions")
def test_spelling_groups_use_no_broadcast_exchange(spark, inputs, monkeypatch):
    checkpoint_calls = record_calls(monkeypatch, type(spark.range(0)), "checkpoint")
    spelling_chain = [{"owner_raw": "ELM HOMES" + "S" * n} for n in range(6)]
    groups_df = owners.owner_spelling_groups(
        spark, b.write_tables(inputs, parcels=spelling_chain)
    )
    actual = [(row.group_name, row.group_parcels) for row in groups_df.collect()]
    assert actual == [("Elm Homes", 6)] * 6
    executed_dfs = [groups_df, *(call[0] for call in checkpoint_calls)]
    assert not any(find_plan_operators(df, "BroadcastExchange") for df in executed_dfs)

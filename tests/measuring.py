"""Helpers for inspecting executed query plans and recording function calls."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def find_plan_operators(
    query: DataFrame | StreamingQuery, name: str
) -> list[JavaObject]:
    """Return the operators named `name` in an executed query or a stream's last micro-batch."""

    def walk(node: JavaObject) -> Iterator[JavaObject]:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            yield node
            for index in range(node.children().size()):
                yield from walk(node.children().apply(index))

    if isinstance(query, StreamingQuery):
        plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    else:
        plan = query._jdf.queryExecution().executedPlan()
    return [node for node in walk(plan) if node.nodeName() == name]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. `df` must already have been collected."""
    exchanges = find_plan_operators(df, "Exchange")
    return [
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
    ]


def record_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Spy on a function or method and return a list that collects each call's positional args."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls

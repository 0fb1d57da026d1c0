"""Test that each pipeline stage removes exactly the rows injected for it."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stayledger.sources.outputs import Output
from tests.comparing import rows
from tests.llm.corpora import PLAIN, generate_text_from_syllables

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "count": "int64"}
)


def write_corpus(folder, values: list[tuple], benchmark_items: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in values], DOCUMENTS_SCHEMA
    )
    pq.write_table(docs, folder / "documents.parquet")
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), "int64"),
        "text": pa.array(benchmark_items, "string"),
    }
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_rows(spark, inputs, output, encode):
    # A corpus in a synthetic language, with rows injected for each stage to remove.
    clean_texts = [
        generate_text_from_syllables(PLAIN, n, 100 + 30_000 * (n == 9))
        for n in range(30)
    ]
    benchmark_item = generate_text_from_syllables(PLAIN, 99, 12)
    bad_rows_by_stage = {
        "language_id": [
            (100, None, "aa"),
            (101, "12 34", "aa"),
            (102, generate_text_from_syllables("жу щи фя", 1), None),
        ],
        "exact_dedup": [
            (0, clean_texts[0], "aa"),
            (104, clean_texts[1].replace(" ", "", 1), "aa"),
        ],
        "near_dedup": [
            (105, clean_texts[2] + " katimo", "aa"),
            (106, clean_texts[3].upper(), None),
        ],
        "decontamination": [
            (107, f"{generate_text_from_syllables(PLAIN, 98)} {benchmark_item}", "aa")
        ],
    }
    values = [(n, text, "aa") for n, text in enumerate(clean_texts)]
    values += [row for bad_rows in bad_rows_by_stage.values() for row in bad_rows]
    pieces = corpus_pipeline.run(
        spark, write_corpus(inputs, values, [benchmark_item]), output
    )

    remaining_ids = Counter(row[:1] for row in values)
    for stage, bad_rows in bad_rows_by_stage.items():
        remaining_ids -= Counter(row[:1] for row in bad_rows)
        stage_df = Output(spark, output).table(stage).read()
        assert stage_df.columns == DOCUMENTS_SCHEMA.names
        assert rows(stage_df, "doc_id") == sorted(remaining_ids.elements())
    lengths = rows(pieces.groupBy("doc_id").sum("length"))
    assert lengths == [(n, len(encode(text)) + 1) for n, text in enumerate(clean_texts)]


def test_empty_corpus_produces_empty_output(spark, inputs):
    assert corpus_pipeline.run(spark, write_corpus(inputs, [], [])).isEmpty()


def test_resumes_after_failure_and_restarts_when_inputs_change(
    spark, inputs, output, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name: str):
        def apply(spark, docs, folder):
            started_stages.append(name)
            return (
                docs.filter("raise_error('stopped') IS NULL")
                if name in failing_stages
                else docs
            )

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    source = write_corpus(inputs, [(1, "text", "aa")], [])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, source, output)
    failing_stages.clear()
    for _ in range(2):
        assert rows(corpus_pipeline.run(spark, source, output), "doc_id") == [(1,)]
    assert started_stages == ["first", "second", "second"]

    write_corpus(inputs, [(2, "another text", "aa")], [])
    assert rows(corpus_pipeline.run(spark, source, output), "doc_id") == [(2,)]

"""Tests for the five pipeline stages on a corpus with one case per stage. The credential is fake."""

from collections import Counter

import pytest

import corpus_pipeline
from kerbside.workspace import materialize_to_parquet
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text("question", 12)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(100, 160)]
DIRTY_DOCS = [
    (1, "spam and eggs " * 40),
    (200, generate_text(100, 60)),
    (201, generate_text(101, 59)),
    (2, f"{generate_text('leak', 40)} {QUESTION}"),
    (3, f"{generate_text('secret', 40)} password=madeUp123456"),
]


def write_tables(spark, data_dir, texts):
    rows = [
        (n, text, None, f"src{(n or 0) % 3}", text and len(text) or 0)
        for n, text in texts
    ]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "key", "row", "kept", "host", "size"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    items = table(spark, [(1, QUESTION)], "item_id bigint, text string")
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    docs = write_tables(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_DOCUMENTS)
    columns, removed_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_counts = Counter(row.doc_id for row in docs.collect())
        docs = materialize_to_parquet(stage(spark, docs, str(tmp_path)))
        removed_by_stage[name] = set(
            input_counts - Counter(row.doc_id for row in docs.collect())
        )
        assert docs.columns == columns
    assert removed_by_stage == {
        "quality_rules": {1, 9_001, 9_002, 9_003, 9_004},
        "near_dedup": {200, 201, 9_005},
        "decontamination": {2},
        "secret_scan": set(),
    }
    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert texts.items() >= {
        *CLEAN_DOCS,
        (3, f"{generate_text('secret', 40)} password=[SECRET]"),
    }

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {(row.doc_id, row.text) for row in mixed} <= texts.items()
    assert max(Counter(row.doc_id for row in mixed).values()) == 2


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [9_001, 9_002, 9_003, 9_004]),
        ("near_dedup", [9_005]),
        ("decontamination", []),
        ("secret_scan", []),
    ],
)
def test_filter_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    docs = write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    input_rows = Counter(docs.collect())
    output_rows = Counter(
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).collect()
    )
    assert (
        output_rows <= input_rows
        and sorted(row.doc_id for row in (input_rows - output_rows).elements())
        == dropped
    )


def test_mix_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    docs = write_tables(spark, tmp_path, EDGE_CASE_DOCUMENTS)
    sampled_rows = Counter(
        row[:-2] for row in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    )
    non_blank_rows = Counter(
        tuple(row) for row in docs.collect() if split_words(row.text)
    )
    assert non_blank_rows <= sampled_rows <= non_blank_rows + non_blank_rows


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [])
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_offset"]
    assert mixed.collect() == []

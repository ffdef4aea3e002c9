"""Tests for fill-in-the-middle examples using reference SQL, Python slicing and round trips."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm import text_units
from kerbside.llm.infilling import InfillingConfig, restore_text, with_infilling
from kerbside.llm.queries import infilling_examples, read_corpus_table
from kerbside.llm.queries_sql import INFILLING_EXAMPLES
from kerbside.llm.text_units import split_at_units, split_texts, split_units
from tests.helpers import executed_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    run_duckdb_query,
    add_conflicting_columns,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)^\s+|\S+\s*",
    "line": r"[^\n]*\n|[^\n]+",
}

# Synthetic texts with full sentinels, and with partial ones that naive concatenation would complete.
EDGE_CASE_DOCS = [
    *[(doc_id, "a <M> b") for doc_id in range(5)],
    *[(doc_id, "P><S<M<P\né\U0001f6b2 S>M><") for doc_id in range(5, 200)],
]


@given(st.lists(st.none() | st.text("aé\U0001f6b2 \n\t\x00"), min_size=2), st.data())
@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_split_at_units_matches_python_slicing(unit, texts, data):
    expected_units = [re.findall(UNIT_PATTERNS[unit], text or "") for text in texts[1:]]
    split_points = [
        sorted(data.draw(st.integers(0, len(units))) for _ in "ab")
        for units in expected_units
    ]
    parts = split_at_units(
        split_units(pa.array(texts, pa.string())[1:], unit), np.transpose(split_points)
    )
    for row, (units, (low, high)) in enumerate(
        zip(expected_units, split_points, strict=True)
    ):
        expected = [
            "".join(part) for part in (units[:low], units[low:high], units[high:])
        ]
        assert [part[row].as_py().decode() for part in parts] == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aé\U0001f6b2 \n\t\x00"), min_size=2),
    st.integers(1, 12),
    st.integers(0, 1_000),
)
@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_split_texts_is_independent_of_segment_size(unit, texts, limit, seed):
    random_values = np.random.default_rng(seed).integers(
        2**32, size=(2, len(texts) - 1)
    )
    counts, parts = split_texts(
        pa.array(texts, pa.string())[1:], unit, random_values, limit
    )
    for row, text in enumerate(texts[1:]):
        units = re.findall(UNIT_PATTERNS[unit], text or "")
        low, high = sorted(random_values[:, row] % (len(units) + 1))
        expected = [
            "".join(part) for part in (units[:low], units[low:high], units[high:])
        ]
        assert [part[row].as_py().decode() for part in parts] == expected
        assert counts[row] == len(units)


def test_long_text_is_split_in_bounded_segments(monkeypatch):
    unit_counts, text = [], "aé " * 1_000_000

    def split_units_spy(texts: pa.Array, unit: str) -> pa.ListArray:
        units = split_units(texts, unit)
        unit_counts.append(len(units.values))
        return units

    monkeypatch.setattr(text_units, "split_units", split_units_spy)
    _, parts = split_texts(
        pa.array([text]), "code_point", np.array([[2_000_001], [7]]), 10_000
    )
    expected = [text[:7], text[7:2_000_001], text[2_000_001:]]
    assert [part[0].as_py().decode() for part in parts] == expected and max(
        unit_counts
    ) <= 10_000


def test_infilling_examples_match_sql_on_sample_and_edge_case_rows(
    spark, small_dir, tmp_path
):
    documents(spark, EDGE_CASE_DOCUMENTS + EDGE_CASE_DOCS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in (small_dir, str(tmp_path)):
        docs = read_corpus_table(spark, data_dir, "documents")
        result = sort_rows(infilling_examples(spark, data_dir).collect())
        assert result == run_duckdb_query(INFILLING_EXAMPLES, documents=docs)
        assert {row[2] for row in result} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_round_trip_to_original_text(spark, unit):
    config = InfillingConfig(
        unit, 100, 50, ("<|pre|>", "<|suf|>", "<|mid|>"), seed=7, batch_bytes=64
    )
    examples = with_infilling(
        documents(spark, EDGE_CASE_DOCUMENTS + EDGE_CASE_DOCS), config
    )
    restored_col = restore_text(F.col("example.text"), F.col("example.form"), config)
    for text, example, restored_text in examples.select(
        "text", "example", restored_col
    ).collect():
        assert restored_text == (text or "")
        assert example.units == len(re.findall(UNIT_PATTERNS[unit], restored_text))
        assert (example.form == "plain") == (not text)


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic text that is deliberately invalid UTF-8.
    docs = spark.range(20).selectExpr("id AS doc_id", "string(x'80C341FFE282') AS text")
    restored_col = restore_text(F.col("example.text"), F.col("example.form"))
    assert with_infilling(docs).filter(restored_col == F.col("text")).count() == 20


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, generate_text(1, 30))]),
        "form",
        "first",
        "units",
        "example",
    )
    (row,) = with_infilling(docs).collect()
    assert (row.text, row.form, row.first) == (
        generate_text(1, 30),
        "own form",
        "own first",
    )
    assert row.example.units == len(row.text)
    assert with_infilling(docs.limit(0)).columns == docs.columns
    assert with_infilling(docs.filter("doc_id < 0")).collect() == []


def test_plan_evaluates_udf_once_without_shuffle(spark, tiny_dir):
    plan = executed_plan(infilling_examples(spark, tiny_dir))
    assert plan.count("rearrange(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("<a>", "a", "b"), ("|a|", "b", "c")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=sentinels)

"""Tests for incremental token counts against a full re-encoding of the edited text."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.llm.queries import token_count_audit
from kerbside.llm.token_counts import Vocabulary, apply_edits, count_tokens
from kerbside.llm.token_tree import LeafEncoder, TokenTree
from kerbside.workspace import materialize_to_parquet
from tests.helpers import NO_COALESCE_CONF, executed_plan
from tests.helpers import settings as spark_settings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    has_python_plan_nodes,
    read_stored_rows,
    table,
    add_conflicting_columns,
)

EDIT_SCHEMA = "doc_id bigint, edit_no int, start int, end int, replacement string"
TEXT_FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "s",
    "'ll",
    "7",
    ".",
    ",",
    "/",
    "_",
]
TEXT_FRAGMENTS += [
    "é",
    "\u0301",
    "日本",
    "。",
    "\u00a0",
    "\x1c",
    "\x85",
    "\U0001f6b2",
    "<|endoftext|>",
]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def count(vocabulary):
    return vocabulary.encoder().count_tokens


@settings(deadline=None, max_examples=500)
@given(
    texts,
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 25), texts)),
    st.integers(1, 9),
)
def test_tree_matches_full_encoding_after_each_edit(count, text, edits, leaf_chars):
    encoder = LeafEncoder(count, leaf_chars)
    tree = TokenTree.of(text, encoder)
    assert tree.n_tokens == count(text)
    for start, n_deleted, replacement in edits:
        tree.replace(start, start + n_deleted, replacement, encoder)
        text = text[:start] + replacement + text[start + n_deleted :]
        assert (tree.text, tree.chars[1], tree.n_tokens) == (
            text,
            len(text),
            count(text),
        )


def test_counts_tokens_in_edge_case_documents(spark, vocabulary, count):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_DOCUMENTS), "n_tokens", "start"
    )
    counts_df = count_tokens(docs, vocabulary)
    expected = sort_rows(
        (doc_id, count(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    for result in (
        counts_df,
        apply_edits(counts_df, table(spark, [], EDIT_SCHEMA), vocabulary),
    ):
        assert sort_rows(result.select("doc_id", "n_tokens").collect()) == expected
    assert count("Hello world") == 2


def test_applies_successive_edit_logs_to_stored_trees(spark, vocabulary, count):
    long_text = generate_text("long", 20_000)
    rows = [
        (1, long_text),
        (2, None),
        (3, "one two"),
        (3, "one two"),
        (None, "no id"),
        (4, "abc"),
    ]
    first_log = [
        (1, 1, 70_000, 70_003, " NEW "),
        (2, 1, 5, 9, "from nothing"),
        (3, 1, 0, 4, None),
    ]
    first_log += [
        (4, 1, 3, None, "d"),
        (4, 1, 3, None, "d"),
        (4, None, -5, 1, "A"),
        (4, 2, 2, 0, "-"),
    ]
    first_log += [(None, 1, 0, 1, "x"), (3, 2, None, 1, "x"), (99, 1, 0, 0, "x")]
    counts_df = materialize_to_parquet(count_tokens(documents(spark, rows), vocabulary))
    for edit_log in (first_log, [(1, 1, 0, 0, "Title\n")]):
        edits = add_conflicting_columns(
            table(spark, edit_log, EDIT_SCHEMA), "text", "char_sums"
        )
        counts_df = materialize_to_parquet(apply_edits(counts_df, edits, vocabulary))
    expected = [
        (1, f"Title\n{long_text[:70_000]} NEW {long_text[70_003:]}"),
        (2, "from nothing"),
    ]
    expected += [(3, "two"), (3, "two"), (None, "no id"), (4, "Ab-cdd")]
    actual = counts_df.select("doc_id", "text", "n_tokens").collect()
    assert sort_rows(actual) == sort_rows((*row, count(row[1])) for row in expected)
    assert (
        0
        < counts_df.filter("doc_id = 1").first().encoded_chars
        < 2 * vocabulary.leaf_chars
    )
    (edited_row,) = apply_edits(
        counts_df, edits, vocabulary, edited_only=True
    ).collect()
    assert edited_row.n_tokens == count("Title\n" + expected[0][1])


def test_audit_matches_full_encoding_of_edited_texts(spark, tiny_dir, count):
    docs = read_stored_rows(tiny_dir, "documents", "doc_id", "text")
    edits = table(
        spark, [(doc_id, 1, 9, 12, " it's née ") for doc_id, _ in docs], EDIT_SCHEMA
    )
    edited_docs = [
        (doc_id, text, f"{text[:9]} it's née {text[12:]}") for doc_id, text in docs
    ]
    expected = [
        (doc_id, count(old), 1, count(new), len(new))
        for doc_id, old, new in edited_docs
    ]
    actual = token_count_audit(spark, tiny_dir, edits).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)


def test_small_edit_log_does_not_shuffle_unedited_documents(spark, vocabulary, count):
    rows = [(doc_id, generate_text(doc_id, 9)) for doc_id in range(20)]
    counts_df = materialize_to_parquet(count_tokens(documents(spark, rows), vocabulary))
    updated_df = apply_edits(
        counts_df, table(spark, [(0, 1, 0, 999, "New")], EDIT_SCHEMA), vocabulary
    )
    expected = [
        (0, count("New"), 1),
        *[(doc_id, count(text), 0) for doc_id, text in rows[1:]],
    ]
    assert (
        sorted(updated_df.select("doc_id", "n_tokens", "n_edits").collect()) == expected
    )
    edited_plan, _, unedited_plan = executed_plan(updated_df).partition("LeftAnti")
    assert "LeftSemi" in edited_plan and "Exchange hash" not in unedited_plan != ""


def test_skewed_doc_id_is_spread_across_partitions(spark, vocabulary, count):
    rows = [(1, generate_text(n, 5)) for n in range(3_000)] + [
        (1, "a repeated row")
    ] * 200
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    edits = table(spark, [(1, 1, 0, 1, "New "), (1, 2, 0, 0, "#")], EDIT_SCHEMA)
    with spark_settings(spark, NO_COALESCE_CONF):
        updated_df = apply_edits(counts_df, edits, vocabulary)
        actual = updated_df.select("text", "n_tokens", F.spark_partition_id()).collect()
    expected = ["#New " + text[1:] for _, text in rows]
    assert sorted(row[:2] for row in actual) == sorted(
        (text, count(text)) for text in expected
    )
    assert max(Counter(row[2] for row in actual).values()) < len(rows) / 3


def test_selecting_only_doc_id_skips_tokenization(spark, vocabulary):
    assert not has_python_plan_nodes(
        count_tokens(documents(spark, [(1, "a")]), vocabulary).select("doc_id")
    )


def test_empty_table_returns_no_counts(spark, vocabulary):
    counts_df = count_tokens(documents(spark, []), vocabulary)
    edits = table(spark, [(1, 1, 0, 0, "x")], EDIT_SCHEMA)
    assert apply_edits(counts_df, edits, vocabulary).collect() == []


def test_missing_vocabulary_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="give a path"):
        Vocabulary.load()

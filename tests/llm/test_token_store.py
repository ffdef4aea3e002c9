"""Tests for TokenStore over successive edit logs, against a full re-encoding of the edited text."""

import re

import pytest

from kerbside.llm import token_store
from kerbside.llm.token_counts import Vocabulary
from kerbside.llm.token_store import TokenStore
from tests.helpers import executed_plan
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

EDIT_SCHEMA = "doc_id bigint, edit_no int, start int, end int, replacement string"
ROWS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(1, 30)]
ROWS += [
    (-4, None),
    (40, ""),
    (None, "no id"),
    (None, "no id"),
    (41, "twice"),
    (41, "twice"),
]
ROWS += [(50, generate_text(f"crowd {n}", 4)) for n in range(150)]

# Synthetic edits. The second log updates only some of the documents edited by the first.
EDIT_LOGS = [
    [
        (1, 2, 0, 3, "é "),
        (1, 1, 500, 520, ""),
        (2, 1, 9, 9, "it's"),
        (50, 1, 0, 1, "A "),
    ],
    [
        (1, 1, 7, 8, "\n\n"),
        (-4, 1, 0, 0, "new"),
        (41, 1, 0, 2, "sl"),
        (50, 1, 1, 1, "n"),
    ],
    [(99, 1, 0, 0, "for no document")],
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def after(edit_log: list[tuple], rows: list[tuple]) -> list[tuple]:
    def apply_edits(doc_id: int | None, text: str) -> str:
        for target_id, _, start, end, replacement in sorted(edit_log):
            text = (
                text[:start] + replacement + text[end:] if target_id == doc_id else text
            )
        return text

    return [(doc_id, apply_edits(doc_id, text or "")) for doc_id, text in rows]


def assert_store_matches(
    store: TokenStore, vocabulary: Vocabulary, rows: list[tuple]
) -> None:
    count_tokens = vocabulary.encoder().count_tokens
    actual = store.read().select("doc_id", "text", "n_tokens").collect()
    assert sort_rows(actual) == sort_rows((*row, count_tokens(row[1])) for row in rows)


def test_applies_edit_logs_idempotently_without_shuffling_text(
    spark, vocabulary, tmp_path
):
    store = TokenStore(spark, str(tmp_path), vocabulary)
    rows = ROWS
    store.load(
        add_conflicting_columns(documents(spark, ROWS), "slot", "lane", "n_tokens"),
        buckets=3,
    )
    for log_no, edit_log in enumerate(EDIT_LOGS):
        edits = add_conflicting_columns(
            table(spark, edit_log, EDIT_SCHEMA), "slot", "text"
        )
        rows = after(edit_log, rows)
        store.apply(edits, log_no)
        store.apply(edits, log_no)
        assert_store_matches(store, vocabulary, rows)
    rewritten_ids = spark.read.parquet(f"{max(tmp_path.iterdir())}/trees/rows").select(
        "doc_id"
    )
    assert {doc_id for (doc_id,) in rewritten_ids.collect()} == {1, 2, -4, 41, 50}

    preview = store.preview(
        table(spark, [(2, 1, 600, 601, "x"), (3, 1, 0, 0, "y")], EDIT_SCHEMA)
    )
    assert [0 < row.encoded_chars < len(row.text) for row in preview.collect()] == [
        True,
        True,
    ]
    plan = executed_plan(preview)
    shuffles = set(re.findall(r"Exchange hashpartitioning\(.*\), (\w+)", plan))
    assert shuffles == {"REPARTITION_BY_NUM"} and "Bucketed: false" not in plan, plan


def test_failed_apply_leaves_store_unchanged(spark, vocabulary, tmp_path, monkeypatch):
    store = TokenStore(spark, str(tmp_path), vocabulary)
    original_write = token_store.write_in_place
    store.load(documents(spark, ROWS[:3]), buckets=2)

    def write_and_fail(*args) -> None:
        original_write(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(token_store, "write_in_place", write_and_fail)
        store.apply(table(spark, EDIT_LOGS[0], EDIT_SCHEMA), 0)
    assert_store_matches(store, vocabulary, ROWS[:3])
    store.apply(table(spark, EDIT_LOGS[0], EDIT_SCHEMA), 0)
    assert_store_matches(store, vocabulary, after(EDIT_LOGS[0], ROWS[:3]))


def test_empty_store_accepts_edits_and_rejects_vocabulary_mismatch(
    spark, vocabulary, tmp_path
):
    store = TokenStore(spark, str(tmp_path), vocabulary)
    edits = table(spark, EDIT_LOGS[0], EDIT_SCHEMA)
    with pytest.raises(FileNotFoundError):
        store.read()
    store.load(documents(spark, []), buckets=2)
    store.apply(edits, 0)
    assert store.read().collect() == []
    with pytest.raises(ValueError, match="another vocabulary"):
        TokenStore(spark, str(tmp_path), Vocabulary(b"YQ== 0")).apply(edits, 1)

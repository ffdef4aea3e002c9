"""Detect and remove benchmark contamination in training text.

The benchmark's normalised word windows (n-grams) are broadcast as a hash table. Every document
window is looked up map-side, and hash matches are verified against the words to rule out collisions.
Only hits are shuffled. If the benchmark is too large to broadcast, a size-bounded Bloom filter is
broadcast instead, and the few windows that pass it are verified by a join. Either way the corpus is
searched once, and the same scan counts words for the report. Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.rows import materialise_for_join, row_key
from kerbside.llm.words import bind, lower_ascii, ngram_start_positions, tokenize
from kerbside.operators.joins import skew_join
from kerbside.workspace import materialize_to_parquet

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

# Words are delimited by non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ENTRY_OVERHEAD_BYTES = 80
_FILTER_ROW_BYTES = 48
_BLOOM_BITS_PER_WINDOW = 5

# Sentinel width for a window that represents the whole document and never matches.
_WHOLE_DOCUMENT = 0


def _normalised_words() -> Column:
    return tokenize(lower_ascii(F.col("text")), _SEPARATORS).alias("words")


def _document_key() -> Column:
    return row_key(["doc_id", "text"]).alias("key")


def _window() -> Column:
    return F.slice("words", F.col("start"), F.col("width"))


def _explode_window_starts(df: DataFrame) -> DataFrame:
    width = F.col("width")
    starts = F.when(width == _WHOLE_DOCUMENT, F.lit([1])).otherwise(
        ngram_start_positions(F.col("words"), width)
    )
    return df.withColumn("start", F.explode(starts))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each distinct window (``phrase``) with its ``hash``, ``width`` and ``item_ids``.

    An item with fewer than ``width`` words yields one window; an item with no words yields none.
    """
    items = benchmark.select("item_id", _normalised_words())
    with_width = items.withColumn(
        "width", F.greatest(F.least(F.size("words"), F.lit(width)), F.lit(1))
    )
    phrase = F.concat_ws(" ", _window()).alias("phrase")
    return (
        _explode_window_starts(with_width)
        .groupBy(F.xxhash64(_window()).alias("hash"), phrase, "width")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    doc_words = docs.select("doc_id", _document_key(), _normalised_words())
    exploded_widths = F.explode(F.lit(sorted(widths)).cast("array<int>"))
    return _explode_window_starts(doc_words.withColumn("width", exploded_widths))


def _filter_matching_windows(
    doc_windows: DataFrame, lookup: DataFrame, condition: Column
) -> DataFrame:
    """Keep matching windows and whole-document sentinels. ``lookup`` must fit in a broadcast."""
    broadcast_lookup = F.broadcast(lookup.withColumn("is_match", F.lit(True)))
    return doc_windows.join(broadcast_lookup, condition, "left").filter(
        f"is_match OR width = {_WHOLE_DOCUMENT}"
    )


def _lookup_windows(doc_windows: DataFrame, windows: DataFrame) -> DataFrame:
    # Using a range predicate instead of equality keeps the phrase out of the join key, so a
    # window's text is only built after its hash matches.
    phrase = F.concat_ws(" ", _window())
    is_hit = (F.xxhash64(_window()) == F.col("hash")) & F.col("phrase").between(
        phrase, phrase
    )
    return _filter_matching_windows(doc_windows, windows.drop("width"), is_hit)


def _apply_bloom_filter(
    doc_windows: DataFrame, windows: DataFrame, num_cells: int
) -> DataFrame:
    """Prefilter document windows with a Bloom filter of ``num_cells`` 64-bit words."""
    cell = F.pmod(F.shiftright("hash", 6 * _BLOOM_BITS_PER_WINDOW), F.lit(num_cells))
    bit_positions = [
        f"int(shiftright(hash, {6 * i}) & 63)" for i in range(_BLOOM_BITS_PER_WINDOW)
    ]
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = windows.groupBy(cell.alias("cell")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_contain = (cell == F.col("cell")) & (
        bitmask.bitwiseAND(F.bitwise_not("bits")) == 0
    )
    return _filter_matching_windows(
        doc_windows.withColumn("hash", F.xxhash64(_window())),
        bloom_filter,
        might_contain,
    )


class _ContaminationSearch(NamedTuple):
    """Results of one corpus scan, with documents identified by ``key``.

    ``sizes`` has each row's ``doc_id`` and ``n_words``. ``hits`` has the word positions
    (``places``) and ``item_ids`` of each occurrence of a benchmark window.
    """

    sizes: DataFrame
    hits: DataFrame


def _search(
    docs: DataFrame, benchmark: DataFrame, width: int, broadcast_bytes: int
) -> _ContaminationSearch:
    windows = materialize_to_parquet(benchmark_windows(benchmark, width))
    entry_bytes = (
        F.octet_length("phrase") + 8 * F.size("item_ids") + _ENTRY_OVERHEAD_BYTES
    )
    total_bytes, widths = windows.agg(
        F.sum(entry_bytes), F.collect_set("width")
    ).first()
    doc_windows = _document_windows(docs, [_WHOLE_DOCUMENT, *widths])
    is_sentinel = F.col("width") == _WHOLE_DOCUMENT
    columns = [
        "doc_id",
        "key",
        F.size("words").cast("bigint").alias("n_words"),
        "start",
        "width",
    ]
    if (total_bytes or 0) <= broadcast_bytes:
        scan_results = materialize_to_parquet(
            _lookup_windows(doc_windows, windows).select(*columns, "item_ids")
        )
        matches = scan_results.filter(~is_sentinel)
    else:
        candidates = _apply_bloom_filter(
            doc_windows, windows, max(1, broadcast_bytes // _FILTER_ROW_BYTES)
        )
        scan_results = materialize_to_parquet(
            candidates.select(*columns, F.concat_ws(" ", _window()).alias("phrase"))
        )
        matches = skew_join(
            scan_results.filter(~is_sentinel), windows.drop("hash", "width"), ["phrase"]
        )
    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    return _ContaminationSearch(
        scan_results.filter(is_sentinel).select("doc_id", "key", "n_words"),
        matches.select("key", positions.alias("places"), "item_ids"),
    )


def _aggregate_document_hits(hits: DataFrame) -> DataFrame:
    """Merge hits per document. The arrays are bounded by its word count and the benchmark size."""

    def union_arrays(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
            column
        )

    return hits.groupBy("key").agg(union_arrays("places"), union_arrays("item_ids"))


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report each row's ``doc_id``, ``n_words``, one-based ``hit_words`` and matched ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared word by word after ASCII
    lowercasing. A word is a hit if it falls within any occurrence of a benchmark window.

    Null and empty texts have no words, on either side. An item with a null id produces hits but is
    not listed. Duplicate items count once; duplicate documents and null ids each get their own row.
    Other columns are ignored. An empty benchmark produces no hits.
    """
    sizes, hits = _search(docs, benchmark, width, broadcast_bytes)
    return sizes.join(_aggregate_document_hits(hits), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("places", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop rows that have any hit in ``contamination_report``, preserving all columns."""
    contaminated_keys = (
        _search(docs, benchmark, width, broadcast_bytes).hits.select("key").distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), _document_key())
    return keyed_docs.join(
        materialise_for_join(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove each contaminated word and its trailing separators from ``text``, keeping all rows.

    Texts with no hits (including nulls) and all other columns are unchanged.
    """
    doc_hits = materialize_to_parquet(
        _aggregate_document_hits(_search(docs, benchmark, width, broadcast_bytes).hits)
    )
    text = F.col("row.text")

    def remove_hits(tokens: Column) -> Column:
        clean_positions = F.array_except(
            ngram_start_positions(tokens, 1), F.col("places")
        )
        return F.concat_ws(
            "",
            F.transform(
                clean_positions, lambda position: F.element_at(tokens, position)
            ),
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    cleaned = F.concat(leading_separators, bind(tokens, remove_hits))
    new_text = F.when(F.col("places").isNull(), text).otherwise(cleaned)
    return (
        docs.select(F.struct("*").alias("row"), _document_key())
        .join(doc_hits, "key", "left")
        .select(F.col("row").withField("text", new_text).alias("row"))
        .select("row.*")
    )

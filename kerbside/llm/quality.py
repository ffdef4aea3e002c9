"""Document-level quality filters and host-level rejection.

A host is rejected entirely if most of its documents fail the rules. Each host's failure rate is
first shrunk towards the corpus mean using a beta prior fitted on all hosts, so that a small host
is not rejected for a few bad documents. Uses only built-in Spark functions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.rows import materialise_for_join, row_key
from kerbside.llm.words import (
    WHITE_SPACE,
    bind,
    or_empty,
    ngram_start_positions,
    tokenize,
)
from kerbside.workspace import materialize_to_parquet


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate per host.

    ``prior_strengths`` bounds the fitted prior's effective sample size, in documents. The lower
    bound prevents a single document from getting its host rejected. The upper bound applies when
    hosts differ only by sampling noise, which makes the fitted strength infinite. Use
    ``(0, math.inf)`` to disable clamping.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5
    prior_strengths: tuple[float, float] = (2.0, 1_000.0)


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, with ``strength`` as its effective sample size."""

    mean: float
    strength: float

    @classmethod
    def fit(
        cls, hosts: DataFrame, min_strength: float = 0, max_strength: float = math.inf
    ) -> "BetaPrior":
        """Fit by beta-binomial method of moments on per-host ``n_documents`` and ``n_failures``."""
        size = F.col("n_documents").cast("double")
        failures = F.col("n_failures").cast("double")
        terms = (size, failures, size * size, failures * failures / size)
        n_hosts, n_docs, n_failed, sum_squares, weighted_sum = hosts.agg(
            F.count("*"), *map(F.sum, terms)
        ).first()
        mean = n_failed / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
            return cls(mean, min_strength)
        overdispersion = (weighted_sum - n_docs * mean**2) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        correlation = overdispersion / (n_docs - sum_squares / n_docs - (n_hosts - 1))
        strength = 1 / correlation - 1 if correlation > 0 else math.inf
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        if self.strength == math.inf:
            return F.lit(self.mean)
        return (failures + self.mean * self.strength) / (documents + self.strength)


def _window_hashes(words: Column, width: int) -> Column:
    """Cheaply hash each window of ``width`` words by recursively combining half-width hashes."""
    if width == 1:
        return F.transform(words, lambda word: F.crc32(word))
    step = width // 2

    def combine_halves(hashes: Column) -> Column:
        count = F.greatest(F.size(hashes) - step, F.lit(0))
        halves = F.slice(hashes, 1, count), F.slice(hashes, step + 1, count)
        return F.zip_with(
            *halves, lambda left, right: F.shiftleft(left, 4 * step).bitwiseXOR(right)
        )

    return bind(_window_hashes(words, width - step), combine_halves)


def _duplicate_window_starts(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the positions in ``starts`` whose key occurs more than once."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_entries, index + step)["key"] for step in (-1, 1)
            )
            return (entry["key"] == prev_key) | (entry["key"] == next_key)

        return F.filter(sorted_entries, is_duplicate)["start"]

    keyed = F.transform(
        starts, lambda pos: F.struct(key_fn(pos).alias("key"), pos.alias("start"))
    )
    return bind(F.sort_array(keyed), filter_duplicates)


def _repeated_word_count(words: Column, width: int) -> Column:
    """Count the words covered by any window of ``width`` words that occurs more than once.

    Hashes prune most windows; the remaining candidates are compared exactly.
    """

    def count_repeated(hashes: Column) -> Column:
        candidates = _duplicate_window_starts(
            ngram_start_positions(words, width), lambda pos: F.get(hashes, pos - 1)
        )
        starts = _duplicate_window_starts(
            candidates, lambda pos: F.concat_ws(" ", F.slice(words, pos, width))
        )
        positions = F.flatten(
            F.transform(starts, lambda pos: F.sequence(pos, pos + (width - 1)))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(F.size(F.array_distinct(positions)))

    return bind(_window_hashes(words, width), count_repeated)


def text_metrics(text: Column, repeat_window: int) -> Column:
    """Return a struct of the counts used by the quality rules. Blank lines are ignored."""
    text = or_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words, repeat_window),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()]
        )

    return bind(
        tokenize(text),
        lambda words: bind(
            lines, lambda bound_lines: build_metrics(words, bound_lines)
        ),
    )


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed`` flags into a smoothed failure rate and rejection flag per ``host``."""
    hosts = materialize_to_parquet(
        doc_results.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"), F.count_if("failed").alias("n_failures")
        )
    )
    prior = BetaPrior.fit(hosts, *rules.prior_strengths)
    rate = prior.shrink(F.col("n_failures"), F.col("n_documents"))
    is_rejected = rate > rules.max_host_failure_rate
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})


def _evaluate_documents(
    docs: DataFrame, key: Column, host: str | Column, rules: QualityRules
) -> DataFrame:
    """Return each row's ``key``, metrics and quality flags. Metrics are computed once per row."""

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    is_short = F.col("n_words") < rules.min_words
    base_failed = is_short | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds_percent("n_symbols", rules.max_symbol_percent, "word_chars")
        | exceeds_percent("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    host = F.col(host) if isinstance(host, str) else host
    metrics = text_metrics(F.col("text"), rules.repeat_window)
    doc_results = materialize_to_parquet(
        docs.select(key.alias("key"), host.alias("host"), metrics.alias("measures"))
        .select("key", "host", "measures.*")
        .withColumns({"base_failed": base_failed, "failed": failed})
    )
    host_results = evaluate_hosts(doc_results, rules)
    is_kept = ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False))
    return doc_results.join(host_results, "host", "left").withColumn("kept", is_kept)


def quality_report(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, smoothed host failure rate and ``kept`` flag.

    ``base_failed`` flags short or repetitive texts; ``failed`` also flags those with too many
    symbols or duplicate lines. A row is kept unless it failed or its host is rejected. ``host`` is
    a column name or an expression, such as the host of a URL.

    A null or empty text has no words and fails. A row with a null host is evaluated on its text
    alone. A value exactly at a threshold passes. Duplicate rows and null ids get no special
    handling, other columns are ignored, and empty input returns an empty report.
    """
    return _evaluate_documents(docs, F.col("doc_id"), host, rules).select(
        F.col("key").alias("doc_id"),
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *(
            "base_failed",
            "kept",
            "failed",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
    )


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows ``quality_report`` keeps, with all columns. Text is never materialized."""
    key = row_key(docs.columns)
    rejected_keys = (
        _evaluate_documents(docs, key, host, rules)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        materialise_for_join(rejected_keys), "key", "left_anti"
    ).select("row.*")

"""Score URLs by the likelihood ratio of character language models of rejected and accepted URLs.

Both are variable-order Markov models: each byte is predicted from the longest context seen in
training, interpolated with all shorter ones (Witten-Bell smoothing). Spark counts the n-grams of
all training URLs into a stored table, without pruning. Tasks cache the most frequent contexts in
memory and join to the table for the rest, so scores do not depend on the cache size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.draws import SEED, random_fraction
from kerbside.llm.arrays import as_lists, sizes_to_offsets, flatten_bytes
from kerbside.llm.calibration import Calibration
from kerbside.operators.joins import skew_join
from kerbside.shipping import register_module_by_value
from kerbside.workspace import materialize_to_parquet

register_module_by_value(__name__)

ORDER = 6
MAX_IN_MEMORY_GRAMS = 1_000_000

# An n-gram is packed into an integer at nine bits per symbol, with the last symbol in the lowest
# bits. A symbol is a byte value plus one, or the URL boundary marker.
_SYMBOL_BITS, _EDGE, _MAX_ORDER = 9, 257, 6
_HOLDOUT_FRACTION = 0.2
_SCORE_DECIMALS = 3
_PARTIAL_SCORE_TYPE = (
    "struct<score: double, symbols: bigint, open_grams: array<bigint>>"
)


def _suffix_mask(num_symbols: int) -> int:
    """Return the bit mask that selects the last ``num_symbols`` symbols of an n-gram."""
    return (1 << _SYMBOL_BITS * num_symbols) - 1


def _extract_grams(
    urls: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the URL offsets and, for each context length, the n-gram ending at each symbol."""
    data, offsets = flatten_bytes(urls)
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], _EDGE)
    offsets = offsets + np.arange(len(offsets))
    positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))

    def iter_grams_by_length() -> Iterator[np.ndarray]:
        grams = np.zeros_like(symbols)
        for lag in range(order + 1):
            lagged_symbols = np.where(positions >= lag, np.roll(symbols, lag), _EDGE)
            grams = grams | lagged_symbols << (_SYMBOL_BITS * lag)
            yield grams

    return offsets, iter_grams_by_length()


def gram_counts(labelled_urls: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` per class label (``rejected``)."""

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, grams_by_length = _extract_grams(batch["url"], order)
            labels = np.repeat(
                batch["rejected"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for grams in grams_by_length:
                for rejected in (False, True):
                    unique_grams, counts = np.unique(
                        grams[labels == rejected], return_counts=True
                    )
                    classes = np.full(len(unique_grams), rejected)
                    yield pa.record_batch(
                        {"rejected": classes, "gram": unique_grams, "count": counts}
                    )

    partial_counts = labelled_urls.mapInArrow(
        count_grams, "rejected boolean, gram bigint, count bigint"
    )
    return partial_counts.groupBy("rejected", "gram").agg(F.sum("count").alias("count"))


def gram_frequencies(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted relative frequency (``share``) per context and class.

    ``uses`` is the context's total count across both classes. A context has at most 257 n-grams per
    class, so the window partitions are small.
    """
    context, count = F.col("context"), F.col("count")
    denominator = F.sum(count + 1).over(Window.partitionBy(context, "rejected"))
    context_count = F.sum(count).over(Window.partitionBy(context))
    partitioned_counts = counts.withColumn(
        "context", F.shiftright("gram", _SYMBOL_BITS)
    ).repartition(context)
    return partitioned_counts.withColumns(
        {"share": count / denominator, "uses": context_count}
    ).drop("count")


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up the value of each ``wanted`` key in the sorted ``keys``, defaulting to 0."""
    if not len(keys):
        return np.zeros(len(wanted))
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0.0)


@dataclass(frozen=True)
class MarkovModel:
    """An in-memory model of one class, with every n-gram of each context it includes.

    ``shares`` holds each n-gram's discounted frequency and ``spent`` their sum per context. The
    remaining probability mass backs off to the next shorter context.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    spent: np.ndarray

    @classmethod
    def of(cls, frequencies: DataFrame) -> "MarkovModel":
        """Build a model by collecting rows of ``gram_frequencies`` to the driver."""
        table = frequencies.select("gram", "share").toArrow().sort_by("gram")
        grams, values = (column.to_numpy() for column in table.columns)
        contexts, context_indices = np.unique(
            grams >> _SYMBOL_BITS, return_inverse=True
        )
        return cls(grams, values, contexts, np.bincount(context_indices, values))

    def spent_before(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability mass assigned by each n-gram's context, or 0 if it is unknown."""
        return _lookup_values(self.contexts, self.spent, grams >> _SYMBOL_BITS)

    def chances(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given the ``order`` preceding ones."""
        probabilities = np.full(len(grams), 1 / _EDGE)
        for length in range(1, order + 2):
            suffixes = grams & _suffix_mask(length)
            probabilities *= 1 - self.spent_before(suffixes)
            probabilities += _lookup_values(self.grams, self.shares, suffixes)
        return probabilities


def _join_probabilities(
    grams: DataFrame, frequencies: DataFrame, order: int
) -> DataFrame:
    """Compute ``MarkovModel.chances`` using joins, for distinct (``rejected``, ``gram``) rows.

    Each n-gram length is joined to the next shorter one. At most 257 distinct n-grams share a
    context or a suffix, so the join keys are not skewed.
    """
    if order < 0:
        return grams.withColumn("chance", F.lit(1 / _EDGE))
    gram = F.col("gram")
    keyed_grams = grams.withColumns(
        {
            "context": F.shiftright(gram, _SYMBOL_BITS),
            "ending": gram.bitwiseAND(_suffix_mask(order)),
        }
    )
    suffixes = keyed_grams.select("rejected", F.col("ending").alias("gram")).distinct()
    suffix_probabilities = _join_probabilities(
        suffixes, frequencies, order - 1
    ).withColumnRenamed("gram", "ending")
    frequency_map = F.map_from_entries(F.collect_list(F.struct("gram", "share")))
    contexts = (
        frequencies.filter(
            gram.between(_suffix_mask(order) + 1, _suffix_mask(order + 1))
        )
        .groupBy("rejected", "context")
        .agg(F.sum("share").alias("spent"), frequency_map.alias("followers"))
    )
    backoff_probability = F.col("chance") * (1 - F.zeroifnull("spent"))
    gram_frequency = F.zeroifnull(F.try_element_at("followers", gram))
    return (
        keyed_grams.join(suffix_probabilities, ["rejected", "ending"])
        .join(contexts, ["rejected", "context"], "left")
        .select(
            "rejected", "gram", (backoff_probability + gram_frequency).alias("chance")
        )
    )


@dataclass(frozen=True)
class HeldContexts:
    """The contexts of both models cached in task memory, including all of their suffixes."""

    order: int
    accepted: MarkovModel
    rejected: MarkovModel
    is_whole: bool

    @classmethod
    def of(cls, frequencies: DataFrame, order: int, held_grams: int) -> "HeldContexts":
        """Cache the most frequent contexts of ``gram_frequencies``, up to ``held_grams`` n-grams."""
        count_bit_length = F.length(F.bin("uses"))
        histogram = dict(frequencies.groupBy(count_bit_length).count().collect())
        excluded_bit_lengths = [
            min_bits
            for min_bits in histogram
            if sum(
                num_grams for bits, num_grams in histogram.items() if bits >= min_bits
            )
            > held_grams
        ]
        frequent_grams = frequencies.filter(
            count_bit_length > max(excluded_bit_lengths, default=0)
        )
        rejected = F.col("rejected")
        models = MarkovModel.of(frequent_grams.filter(~rejected)), MarkovModel.of(
            frequent_grams.filter(rejected)
        )
        return cls(order, *models, is_whole=not excluded_bit_lengths)

    def partial_score(self, url: str | Column) -> Column:
        """Return a URL's partial ``score``, its ``symbols`` count and its uncached ``open_grams``."""

        @F.arrow_udf(_PARTIAL_SCORE_TYPE)
        def score_urls(urls: pa.Array) -> pa.Array:
            offsets, grams_by_length = _extract_grams(urls, self.order)
            *_, longest_grams = grams_by_length
            grams, gram_indices = np.unique(longest_grams, return_inverse=True)
            models = self.rejected, self.accepted
            p_rejected, p_accepted = (
                model.chances(grams, self.order) for model in models
            )
            is_cached = self.is_whole | (
                sum(model.spent_before(grams) for model in models) > 0
            )
            log_ratio_sums = np.add.reduceat(
                (is_cached * np.log(p_rejected / p_accepted))[gram_indices],
                offsets[:-1],
            )
            is_uncached = ~is_cached[gram_indices]
            symbol_counts = np.diff(offsets)
            uncached_grams = as_lists(
                longest_grams[is_uncached], sizes_to_offsets(is_uncached)[offsets]
            )
            fields = {
                "score": log_ratio_sums / symbol_counts,
                "symbols": symbol_counts,
                "open_grams": uncached_grams,
            }
            return pa.record_batch(fields).to_struct_array()

        return score_urls(url)


@dataclass(frozen=True)
class UrlModel:
    """The n-gram frequency table (``shares``), its cached subset (``held``) and the calibration."""

    shares: DataFrame
    held: HeldContexts
    calibration: Calibration = Calibration()

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add or replace ``score``, the log-likelihood ratio of ``url`` (rejected over accepted).

        The unit is nats per symbol, including the end-of-URL marker. A null URL is treated as empty.
        """
        partial_score = self.held.partial_score("url")
        if self.held.is_whole:
            return df.withColumn("score", partial_score["score"])
        row_id = F.monotonically_increasing_id().alias("number")
        partially_scored = materialize_to_parquet(
            df.select(
                row_id, F.struct("*").alias("row"), partial_score.alias("partial")
            )
        )
        uncached_grams = partially_scored.select(
            "number", F.explode("partial.open_grams").alias("gram")
        )
        uncached_totals = (
            skew_join(
                uncached_grams,
                self._log_ratios(uncached_grams.select("gram").distinct()),
                ["gram"],
            )
            .groupBy("number")
            .agg(F.sum("log_ratio").alias("rest"))
        )
        score = F.col("partial.score") + F.zeroifnull("rest") / F.col("partial.symbols")
        scored_row = F.col("row").withField("score", score).alias("row")
        return (
            partially_scored.join(uncached_totals, "number", "left")
            .select(scored_row)
            .select("row.*")
        )

    def _log_ratios(self, grams: DataFrame) -> DataFrame:
        grams_per_class = materialize_to_parquet(grams).select(
            F.explode(F.lit([False, True])).alias("rejected"), "gram"
        )
        probabilities = _join_probabilities(
            grams_per_class, self.shares, self.held.order
        )
        signed_log_prob = F.log("chance") * F.when(F.col("rejected"), 1).otherwise(-1)
        return materialize_to_parquet(
            probabilities.groupBy("gram").agg(F.sum(signed_log_prob).alias("log_ratio"))
        )

    def probability(self, score: Column) -> Column:
        """Return the calibrated probability that a URL with this score should be rejected."""
        return 1 / (
            1 + F.exp(-(self.calibration.slope * score + self.calibration.offset))
        )


def fit_url_model(
    labelled_urls: DataFrame,
    order: int = ORDER,
    held_grams: int = MAX_IN_MEMORY_GRAMS,
    seed: int = SEED,
) -> UrlModel:
    """Fit a model on the ``url`` and ``rejected`` columns, ignoring rows where either is null.

    Contexts are up to ``order`` bytes long. Tasks cache up to ``held_grams`` n-grams; this limit
    does not affect scores. A fifth of the distinct URLs is held out to calibrate the scores. If the
    holdout set does not contain both classes, the model assigns every URL a probability of 0.5.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    labelled_urls = labelled_urls.select("url", "rejected").dropna()
    is_held_out = random_fraction(["url"], "url calibration", seed) < _HOLDOUT_FRACTION
    frequencies = materialize_to_parquet(
        gram_frequencies(gram_counts(labelled_urls.filter(~is_held_out), order))
    )
    model = UrlModel(frequencies, HeldContexts.of(frequencies, order, held_grams))
    rejected = F.col("rejected")
    # A score is a difference of bounded means, so rounding limits the size of the histogram.
    histogram = (
        model.with_scores(labelled_urls.filter(is_held_out))
        .select(F.round("score", _SCORE_DECIMALS).alias("score"), rejected)
        .groupBy("score")
        .agg(F.count_if(rejected), F.count_if(~rejected))
        .toArrow()
        .sort_by("score")
    )
    scores, positives, negatives = (column.to_numpy() for column in histogram.columns)
    if not (positives.any() and negatives.any()):
        return model
    return replace(model, calibration=Calibration.fit(scores, positives, negatives))

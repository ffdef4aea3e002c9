"""Prepare large datasets for tree training by binning features and aggregating duplicate rows.

Trees only compare features with thresholds, so rows with the same label and bins can be merged
without changing any split. The bin indices of several features are packed into a one-byte *code*.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbside.functions.draws import random_fraction
from kerbside.functions.vectors import as_matrix
from kerbside.ml.stumps import THRESHOLD_SAMPLE_ROWS, compute_weighted_thresholds
from kerbside.ml.training import ROWS_PER_CHEAP_TASK, TrainingSet, task_count
from kerbside.shipping import register_module_by_value
from kerbside.workspace import checkpoint_dataframe, materialize_to_parquet

register_module_by_value(__name__)

# Fits one continuous feature, six indicators, or four indicators with a bin for synthetic fractions.
NUM_CODES = 81


class Bins:
    """The split thresholds (``cuts``) of all features as indexed *tests*; test 0 is always false.

    Each test has a ``feature``, the ``column`` of codes that stores that feature, and a row of
    ``is_above`` with the test's outcome for every code.
    """

    def __init__(self, cuts: Sequence[Sequence[float]]):
        self.cuts, self._places, column, stride = cuts, [], 0, 1
        tests = [(0, 0, np.zeros(NUM_CODES, bool))]
        for feature, thresholds in enumerate(cuts):
            num_bins = len(thresholds) + 1
            if stride * num_bins > NUM_CODES:
                column, stride = column + 1, 1
            self._places.append((column, stride))
            bin_indices = np.arange(NUM_CODES) // stride % num_bins
            tests += [
                (feature, column, bin_indices > i) for i in range(len(thresholds))
            ]
            stride *= num_bins
        self.feature, self.column, self.is_above = map(
            np.array, zip(*tests, strict=True)
        )
        self._below = [
            1.0 - self.is_above[self.column == i].T for i in range(column + 1)
        ]

    def coded(self, vectors: pa.Array) -> np.ndarray:
        """Encode each dense vector as a byte string of codes."""
        codes = np.zeros((len(self._below), len(vectors)), np.uint8)
        features = zip(
            as_matrix(vectors).T.copy(), self.cuts, self._places, strict=True
        )
        for values, thresholds, (column, stride) in features:
            for threshold in thresholds:
                codes[column] += (values > threshold) * np.uint8(stride)
        return codes.T.ravel().view(f"V{len(codes)}")

    def columns(self, encoded_rows: np.ndarray | bytes) -> np.ndarray:
        """Transpose rows encoded by :meth:`coded` into one array per column."""
        return (
            np.frombuffer(encoded_rows, np.uint8).reshape(-1, len(self._below)).T.copy()
        )

    def outcomes(
        self, codes: np.ndarray, rows: np.ndarray, tests: np.ndarray
    ) -> np.ndarray:
        """Return whether each of ``rows`` exceeds the threshold of its corresponding test."""
        row_codes = codes.take((self.column * codes.shape[1]).take(tests) + rows)
        return self.is_above.take(tests * NUM_CODES + row_codes)

    def outcomes_of_test(self, codes: np.ndarray, test: int) -> np.ndarray:
        """Evaluate one split test on all rows. Byte division is faster than a table lookup."""
        feature = self.feature[test]
        column, stride = self._places[feature]
        modulus = np.uint8(stride * (len(self.cuts[feature]) + 1))
        row_codes = codes[column]
        return row_codes - row_codes // modulus * modulus >= np.uint8(
            self.is_above[test].argmax()
        )

    def all_outcomes(self, codes: np.ndarray) -> np.ndarray:
        """Return a (row, test) matrix that is true where the row exceeds the test's threshold."""
        tables = [self.is_above[self.column == i].T.copy() for i in range(len(codes))]
        return np.hstack(
            [table.take(column, 0) for table, column in zip(tables, codes, strict=True)]
        )

    def sums(
        self, codes: np.ndarray, stats: np.ndarray, groups: np.ndarray, count: int
    ) -> np.ndarray:
        """Sum ``stats`` over rows at or below each threshold, by statistic, group and test."""
        offsets, stats, column_sums = (
            groups * NUM_CODES,
            stats.astype(float, copy=False),
            [],
        )
        for column, below in zip(codes, self._below, strict=True):
            flat_indices = offsets + column
            histograms = [
                np.bincount(flat_indices, stat, count * NUM_CODES) for stat in stats
            ]
            column_sums.append(
                [hist.reshape(count, NUM_CODES) @ below for hist in histograms]
            )
        return np.concatenate(column_sums, axis=2)


def _compute_split_thresholds(training: TrainingSet, seed: int) -> list[list[float]]:
    """Estimate the thresholds of continuous features from a sample.

    Indicators get fixed thresholds, so even very rare ones can be split on.
    """
    is_sampled = (
        random_fraction(["id"], "cuts", seed)
        < THRESHOLD_SAMPLE_ROWS / training.row_count
    )
    thresholds = [[] for _ in range(training.continuous)]
    if thresholds and len(
        sample := training.cases.filter(is_sampled).toArrow().sort_by("weight")
    ):
        features = as_matrix(sample["features"]).T
        weights = sample["weight"].to_numpy()
        thresholds = [
            compute_weighted_thresholds(values, weights).tolist()
            for values in features[: len(thresholds)]
        ]
    has_synthetic_rows = any(
        size > training.real_sizes[label] for label, size in training.sizes.items()
    )
    return thresholds + [[0.25, 0.75] if has_synthetic_rows else [0.5]] * (
        training.width - len(thresholds)
    )


def unpacked(block: Row, bins: Bins) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a block into its ID and the codes, labels and counts of its aggregated rows."""
    labels = np.frombuffer(block.labels, np.int32)
    counts = np.frombuffer(block.counts, np.int64)
    downcast_labels = labels.astype(np.min_scalar_type(labels.max()))
    return block.number, bins.columns(block.codes), downcast_labels, counts


@dataclass(frozen=True)
class BinnedRows:
    """Training data aggregated to ``count`` rows, in ``tasks`` partitions of one block each."""

    bins: Bins
    blocks: DataFrame
    tasks: int
    count: int

    @classmethod
    def of(cls, training: TrainingSet, seed: int) -> "BinnedRows":
        """Bin the training rows, caching the result per seed for reuse across fits."""
        return training.once(("binned", seed), lambda: cls._binned(training, seed))

    @classmethod
    def _binned(cls, training: TrainingSet, seed: int) -> "BinnedRows":
        thresholds = _compute_split_thresholds(training, seed)
        num_continuous = training.continuous
        # Put all fractional indicator values from synthetic rows in the middle bin.
        fractional_edges = [0.0, np.nextafter(1.0, 0.0)]
        indicator_edges = [
            fractional_edges if len(edges) == 2 else edges
            for edges in thresholds[num_continuous:]
        ]
        encoder = Bins(thresholds[:num_continuous] + indicator_edges)

        @F.arrow_udf("binary")
        def encode_features(vectors: pa.Array) -> pa.Array:
            return pa.array(encoder.coded(vectors).tolist(), pa.binary())

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty_batches := list(filter(len, batches)):
                table = pa.Table.from_batches(non_empty_batches)
                block = {
                    "number": table["number"][:1].combine_chunks(),
                    "codes": [b"".join(table["codes"].to_numpy())],
                    "labels": [table["label"].to_numpy().astype(np.int32).tobytes()],
                    "counts": [table["count"].to_numpy().tobytes()],
                }
                yield pa.record_batch(block)

        encoded_df = training.tallied.select(
            encode_features("features").alias("codes"), "label", "copies"
        )
        aggregated_df = materialize_to_parquet(
            encoded_df.groupBy("codes", "label").agg(F.sum("copies").alias("count"))
        )
        row_count = aggregated_df.count()
        num_partitions = task_count(row_count, 2 * ROWS_PER_CHEAP_TASK)
        blocks_df = (
            aggregated_df.repartition(num_partitions, "codes")
            .sortWithinPartitions("codes", "label")
            .withColumn("number", F.spark_partition_id())
            .mapInArrow(
                pack_partition, "number int, codes binary, labels binary, counts binary"
            )
        )
        return cls(
            Bins(thresholds), checkpoint_dataframe(blocks_df), num_partitions, row_count
        )

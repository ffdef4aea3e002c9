"""Detect and redact credentials in documents.

Fixed rules match the unambiguous cases. A character-level convolutional network then scores each
token that does not resemble a word, using its context. Scanning takes one pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbside.functions.draws import SEED, random_bits, random_index
from kerbside.llm.calibration import Calibration
from kerbside.llm.secret_network import Network
from kerbside.llm.secret_rules import (
    WORTH_SCANNING,
    Span,
    candidate_places,
    in_context,
    rule_spans,
)
from kerbside.llm.words import or_empty
from kerbside.operators.columns import union_by_name
from kerbside.shipping import register_module_by_value
from kerbside.workspace import materialize_to_parquet

register_module_by_value(__name__)

MAX_FINDINGS = 20_000
MIN_RECALL = 0.98
MASK = "[SECRET]"

# Hash candidates into eight buckets: one for calibration, one for threshold tuning, six for training.
_SPLIT_BUCKETS = 8
_CALIBRATION, _THRESHOLD, _TRAINING = range(3)
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class SecretScanner:
    """A trained network with its probability calibration and decision threshold."""

    network: Network
    calibration: Calibration
    threshold: float

    def chances(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret, given its context."""
        return self.calibration.probability(self.network.scores(findings))

    def spans(self, text: str, values_only: bool = False) -> list[Span]:
        """Return rule matches and any model detections they do not fully cover, sorted by start."""
        spans = rule_spans(text, values_only)
        candidate_bounds = candidate_places(text)
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        probabilities = self.chances(
            [in_context(text, *bounds) for bounds in candidate_bounds]
        )
        for (start, end), probability in zip(candidate_bounds, probabilities.tolist()):
            if probability >= self.threshold and not covered[start:end].all():
                spans.append(Span("model", start, end, probability))
        return sorted(spans, key=lambda span: span.start)

    def scan(
        self, texts: pa.Array, values_only: bool = False
    ) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the row index, text and spans for each text that contains a secret."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, WORTH_SCANNING)
        ).to_pylist():
            text = texts[row].as_py()
            if spans := self.spans(text, values_only):
                yield row, text, spans


def fit_scanner(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_findings: int = MAX_FINDINGS,
    epochs: int = 5,
    seed: int = SEED,
) -> SecretScanner:
    """Train a scanner on the ``before``, ``candidate``, ``after`` and ``is_secret`` columns.

    Samples up to ``max_findings`` distinct findings. One eighth of the candidates is held out for
    calibration and another for threshold tuning. The threshold is 0.5, lowered if necessary to
    reach ``min_recall`` on that split. Unlabelled rows are ignored and null texts are treated as
    empty. All three splits must contain both classes.
    """
    text_cols = ["before", "candidate", "after"]
    bucket = random_index(["candidate"], "held", _SPLIT_BUCKETS, seed)
    sample = (
        findings.dropna(subset="is_secret")
        .select(*[or_empty(name).alias(name) for name in text_cols], "is_secret")
        .distinct()
        .withColumn("use", F.least(bucket, F.lit(_TRAINING)))
        .orderBy(random_bits([*text_cols, "is_secret"], "findings", seed))
        .take(max_findings)
    )
    if len({(row.use, row.is_secret) for row in sample}) < 6:
        raise ValueError(
            "too few findings: training, calibration and threshold need both classes"
        )

    def get_split(split: int) -> tuple[list[tuple], np.ndarray]:
        rows = [row for row in sample if row.use == split]
        return [row[:3] for row in rows], np.array(
            [row.is_secret for row in rows], float
        )

    network = Network.train(*get_split(_TRAINING), epochs, seed)
    texts, labels = get_split(_CALIBRATION)
    calibration = Calibration.fit(network.scores(texts), labels, 1 - labels)
    texts, labels = get_split(_THRESHOLD)
    positive_probs = np.sort(
        calibration.probability(network.scores(texts)[labels == 1])
    )
    min_true_positives = max(1, math.ceil(min_recall * len(positive_probs)))
    return SecretScanner(
        network, calibration, min(0.5, float(positive_probs[-min_true_positives]))
    )


def unseen_shape_report(
    findings: DataFrame,
    num_folds: int = 4,
    min_recall: float = MIN_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate the scanner on unseen token templates using grouped k-fold cross-validation.

    ``findings`` needs the ``fit_scanner`` columns plus ``shape``, the template. Each template is
    assigned to one of ``num_folds`` folds and scored by a scanner fitted without that fold. Returns
    one row per ``shape`` and ``is_secret``, with the ``findings`` count and ``flagged`` fraction:
    recall for secrets, false positive rate otherwise. Findings with a null ``shape`` are used only
    for fitting, and unlabelled findings are ignored.
    """
    labelled_df = materialize_to_parquet(findings.dropna(subset="is_secret"))
    assigned_fold = F.when(
        F.col("shape").isNotNull(), random_index(["shape"], "fold", num_folds, seed)
    )

    def evaluate_fold(fold: int) -> DataFrame:
        is_held_out = assigned_fold.eqNullSafe(fold)
        scanner = fit_scanner(labelled_df.where(~is_held_out), min_recall, seed=seed)

        @F.arrow_udf("boolean")
        def is_flagged(
            before: pa.Array, candidate: pa.Array, after: pa.Array
        ) -> pa.Array:
            texts = zip(before.to_pylist(), candidate.to_pylist(), after.to_pylist())
            return pa.array(scanner.chances(list(texts)) >= scanner.threshold)

        flag = is_flagged(*map(or_empty, ["before", "candidate", "after"])).cast("int")
        return labelled_df.where(is_held_out).select(
            "shape", "is_secret", flag.alias("flag")
        )

    return (
        union_by_name(map(evaluate_fold, range(num_folds)))
        .groupBy("shape", "is_secret")
        .agg(F.count("*").alias("findings"), F.avg("flag").alias("flagged"))
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    pieces, cursor = [], 0
    for span in spans:
        if span.start > cursor or not pieces:
            pieces += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(pieces) + text[cursor:]


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's ``doc_id`` and an array of detected ``secrets``.

    Each span has ``kind``, ``start``, ``end`` and ``probability``. Offsets are zero-based code point
    positions with an exclusive end. ``kind`` is ``assign``, ``access`` or ``hex`` for rule matches,
    which are treated as certain, or ``model``; spans with the same start appear in that order. An
    assignment span runs from its name to the end of its value.

    Null and empty texts have no secrets, and long texts are not truncated. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input produces an empty result.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_TYPE))

    @F.arrow_udf(_SPANS_TYPE)
    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {row: spans for row, _, spans in scanner.scan(texts)}
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], arrow_type
        )

    return docs.select("doc_id", scan_batch("text").alias("secrets"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = MASK
) -> DataFrame:
    """Replace each region of ``text`` that ``find_secrets`` reports with ``mask``.

    For assignments, only the value is masked. All rows are retained. Null texts, texts without
    secrets and all other columns are unchanged.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = scanner.scan(texts, values_only=True)
        masked = {
            row: _mask_spans(text, spans, mask) for row, text, spans in detections
        }
        return pa.array([masked.get(row) for row in range(len(texts))], pa.string())

    return docs.withColumn("text", F.coalesce(redact_batch("text"), "text"))

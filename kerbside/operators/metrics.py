"""Classification metrics, computed per group from labels and predictions or scores.

Inputs have a ``label`` and a ``prediction`` or ``score``. For binary labels, 1 is positive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numeric import ratio_or_zero
from kerbside.operators.joins import filter_by_keys
from kerbside.operators.ranking import with_running_totals
from kerbside.workspace import checkpoint_dataframe

OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Bin scores by log odds to preserve resolution near 0 and 1, where many scores cluster.
_BINS_PER_LOGIT = 100
_MIN_PROBABILITY = 1e-9


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Count the ``cases`` for each observed pair of ``label`` and ``prediction``.

    ``weight_col`` optionally names a column of frequency weights (cases per row).
    """
    cases = F.sum(weight_col) if weight_col else F.count("*")
    return df.groupBy(*by, "label", "prediction").agg(cases.alias("cases"))


def _sum_cases(label: str | int, prediction: str | int) -> Column:
    matches_pair = (F.col("label") == label) & (F.col("prediction") == prediction)
    return F.coalesce(F.sum(F.when(matches_pair, F.col("cases"))), F.lit(0))


def complete_confusion_matrix(
    counts: DataFrame, classes: Sequence, by: Sequence[str] = ()
) -> DataFrame:
    """Expand :func:`confusion_counts` to every pair of ``classes``, filling missing pairs with 0."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            _sum_cases(label, prediction).alias("cases"),
        )
        for label in classes
        for prediction in classes
    ]
    return (
        counts.groupBy(*by)
        .agg(F.array(*cells).alias("cells"))
        .select(*by, F.inline("cells"))
    )


def binary_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and derived metrics from :func:`confusion_counts`.

    ``precision``, ``recall`` and ``f1`` are 0 where undefined. ``hard_auc`` is the area under the
    ROC curve of the binary predictions, and is null unless both classes are present.
    """
    tp, fp, fn, tn = map(F.col, OUTCOMES)
    return (
        counts.groupBy(*by)
        .agg(*[_sum_cases(*pair).alias(name) for name, pair in OUTCOMES.items()])
        .withColumns(
            {
                "precision": ratio_or_zero(tp, tp + fp),
                "recall": ratio_or_zero(tp, tp + fn),
                "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
                "hard_auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
            }
        )
    )


def no_skill_metrics(df: DataFrame) -> DataFrame:
    """Compute the expected :func:`binary_metrics` of a uniform random classifier."""
    expected_counts = df.groupBy("label").agg((F.count("*") / 2).alias("cases"))
    return binary_metrics(
        expected_counts.withColumn("prediction", F.explode(F.lit([0, 1])))
    )


def macro_averages(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and macro averages over the classes present in :func:`confusion_counts`."""
    cases = F.col("cases")
    zero = F.lit(0).cast("bigint")
    correct_cases = F.when(F.col("label") == F.col("prediction"), cases).otherwise(zero)
    label_row = (F.col("label"), cases, zero, correct_cases)
    prediction_row = (F.col("prediction"), zero, cases, zero)
    count_cols = ("actual", "predicted", "correct")
    class_counts = (
        counts.select(
            *by,
            F.stack(F.lit(2), *label_row, *prediction_row).alias("class", *count_cols),
        )
        .groupBy(*by, "class")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    actual, predicted, correct = map(F.col, count_cols)
    return class_counts.groupBy(*by).agg(
        F.sum(actual).alias("cases"),
        ratio_or_zero(F.sum(correct), F.sum(actual)).alias("accuracy"),
        F.avg(ratio_or_zero(correct, predicted)).alias("macro_precision"),
        F.avg(ratio_or_zero(correct, actual)).alias("macro_recall"),
        F.avg(ratio_or_zero(2 * correct, actual + predicted)).alias("macro_f1"),
    )


def _class_count_exprs(weight_col: str | None = None) -> list[Column]:
    def count_cases(label: int) -> Column:
        has_label = F.col("label") == label
        return (
            F.sum(F.when(has_label, F.col(weight_col)).otherwise(0))
            if weight_col
            else F.count_if(has_label)
        )

    return [count_cases(1).alias("positives"), count_cases(0).alias("negatives")]


def _cumulative_counts_by_score(
    df: DataFrame, by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    score_counts = df.groupBy(*by, "score").agg(*_class_count_exprs(weight_col))
    return with_running_totals(
        score_counts, by, [F.desc("score")], ["positives", "negatives"]
    )


def _cumulative_precision() -> Column:
    return F.col("positives_so_far") / (
        F.col("positives_so_far") + F.col("negatives_so_far")
    )


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _area_under_roc() -> list[Column]:
    """Build aggregates for class sizes and ROC AUC, counting tied pairs as half correct."""
    positives_above = F.col("positives_so_far") - F.col("positives") / 2
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _pair_fraction(F.col("negatives") * positives_above).alias("auc"),
    ]


def precision_recall_points(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``tp``, ``fp``, ``precision`` and ``recall`` at or above each distinct score."""
    return _cumulative_counts_by_score(df, by).select(
        *by,
        F.col("score").alias("threshold"),
        F.col("positives_so_far").alias("tp"),
        F.col("negatives_so_far").alias("fp"),
        _cumulative_precision().alias("precision"),
        ratio_or_zero(F.col("positives_so_far"), F.col("positives_total")).alias(
            "recall"
        ),
    )


def best_thresholds(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the threshold with the best ``f1`` and its metrics, taking the highest on a tie."""
    tp, fp, positives = map(
        F.col, ("positives_so_far", "negatives_so_far", "positives_total")
    )
    candidate = F.struct(
        ratio_or_zero(2 * tp, tp + fp + positives).alias("f1"),
        F.col("score").alias("threshold"),
        _cumulative_precision().alias("precision"),
        ratio_or_zero(tp, positives).alias("recall"),
    )
    best_df = (
        _cumulative_counts_by_score(df, by)
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
    )
    return best_df.select(
        *by, "best.threshold", "best.precision", "best.recall", "best.f1"
    )


def ranking_metrics(
    df: DataFrame, by: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Compute the exact ``auc`` and ``average_precision``, along with both class sizes.

    ``weight_col`` optionally names a column of frequency weights (cases per row).
    """
    precision_sum = F.sum(F.col("positives") * _cumulative_precision())
    average_precision = ratio_or_zero(precision_sum, F.sum("positives")).alias(
        "average_precision"
    )
    return (
        _cumulative_counts_by_score(df, by, weight_col)
        .groupBy(*by)
        .agg(*_area_under_roc(), average_precision)
    )


def approx_auc(df: DataFrame, by: Sequence[str], tolerance: float) -> DataFrame:
    """Estimate each group's ``auc`` to within ``tolerance`` from a histogram of about 4,000 bins.

    Only pairs in the same bin can be misranked, so counting them bounds the error. In the rare
    case that tightly clustered scores push this bound above the tolerance, the group falls back
    to the exact computation.
    """
    clipped_score = F.least(
        F.greatest("score", F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    bin_no = F.floor(F.log(clipped_score / (1 - clipped_score)) * _BINS_PER_LOGIT)
    bin_window = Window.partitionBy("group").orderBy(F.desc("bin_no"))
    max_bin_error = F.when(
        F.col("is_mixed"), F.col("positives") / 2 * F.col("negatives")
    ).otherwise(0.0)
    keyed_df = df.withColumn("group", F.struct(*by))
    estimates = checkpoint_dataframe(
        keyed_df.groupBy("group", bin_no.alias("bin_no"))
        .agg(*_class_count_exprs(), (F.min("score") < F.max("score")).alias("is_mixed"))
        .withColumn("positives_so_far", F.sum("positives").over(bin_window))
        .groupBy("group")
        .agg(
            *_area_under_roc(),
            F.coalesce(_pair_fraction(max_bin_error), F.lit(0.0)).alias("error"),
        )
    )
    columns = ["group.*", "positives", "negatives", "auc"]
    within_tolerance_df = estimates.filter(F.col("error") <= tolerance).select(*columns)
    over_tolerance_df = estimates.filter(F.col("error") > tolerance)
    if over_tolerance_df.isEmpty():
        return within_tolerance_df
    exact_df = ranking_metrics(
        filter_by_keys(keyed_df, over_tolerance_df, ["group"]), ["group"]
    )
    return within_tolerance_df.unionByName(exact_df.select(*columns))

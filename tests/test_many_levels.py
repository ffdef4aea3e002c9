"""Test that high-cardinality categories keep every level and sparse vectors match dense ones."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from kerbside.functions.sparse_vectors import get_vector_format, sparse_vector
from kerbside.ml.balancing import CLASS_WEIGHTS
from kerbside.ml.classifier import Classifier, ClassifierModel, ClassificationProblem
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.logistic import Logistic
from kerbside.ml.trees import BoostedTrees, Forest, rank_feature_importances
from kerbside.ml.validation import Fold
from kerbside.operators.neighbours import NeighbourSearch
from kerbside.plans import level_odds_sql
from kerbside.plans.level_odds import grievous_level_odds
from kerbside.sources.tables import read_table, create_summary_table
from tests.helpers import assert_matches_sql, to_pandas, rows, run_sql
from tests.planted import generate_synthetic_rows

AREA_PROBLEM = ClassificationProblem(
    FeatureSet(one_hot=("area", "kind")), ["case_id"], "outcome"
)


@pytest.fixture(scope="module")
def areas(spark):
    """Return 5,000 areas with one case each; only area 4321 has a positive label."""
    return spark.range(5_000).selectExpr(
        "id AS case_id",
        "string(id) AS area",
        "nullif(string(id % 3), '0') AS kind",
        "int(id = 4321) AS outcome",
        "'train' AS split",
    )


@pytest.fixture(scope="module")
def both_forms(spark) -> list[Fold]:
    """Return dense and sparse folds of the same rows. Some test rows have an unseen level."""
    band = F.expr("IF(case_id % 40 = 0, 'unseen', string(floor(x * 9)))")
    df = generate_synthetic_rows(spark).withColumn("band", band)
    features = FeatureSet(quantities=("y", "noise"), one_hot=("colour", "band"))
    feature_sets = (features, replace(features, dense_levels=5))
    return [
        Fold.of(
            ClassificationProblem(feature_set, ["case_id"], "slope"), df, CLASS_WEIGHTS
        )
        for feature_set in feature_sets
    ]


def _to_dense_matrix(points) -> np.ndarray:
    vector = vector_to_array(
        get_vector_format(points).as_mllib_vector(F.col("features"))
    )
    return np.array(
        [values for _, values in rows(points.select("id", vector.alias("values")))]
    )


def test_trees_identify_the_only_predictive_level(areas):
    fold = Fold.of(AREA_PROBLEM, areas, CLASS_WEIGHTS)
    assert (
        fold.training.is_sparse
        and fold.training.width == len(fold.feature_names) == 5_002
    )
    for stump in (
        Forest(1, 1, max_features="all", bootstrap=False),
        BoostedTrees(1, max_depth=1),
    ):
        name, importance, _ = rank_feature_importances(
            stump.train(fold.training), fold.feature_names
        )[0]
        assert name.startswith("area__4321_") and importance == 1


def test_saved_logistic_model_has_one_coefficient_per_level(areas, tmp_path):
    Classifier(AREA_PROBLEM, Logistic(), CLASS_WEIGHTS).fit(areas).save(
        f"{tmp_path}/model"
    )
    fitted = ClassifierModel.load(f"{tmp_path}/model")
    assert len(fitted.model.coefficients) == 5_002
    assert rows(fitted.transform(areas).where("prediction = 1").select("area")) == [
        ("4321",)
    ]


@pytest.mark.parametrize(("power", "cell_size"), [(2, 10_000), (1.5, 300)])
def test_sparse_distances_match_dense_one_hot_distances(spark, power, cell_size):
    rng, row_count = np.random.default_rng(2), 6_000
    numeric_values = rng.random((row_count, 2)).round(1)
    area = np.where(
        np.arange(row_count) < 5_000,
        np.arange(row_count),
        rng.integers(-1, 3, row_count),
    )
    slots = np.column_stack([area, rng.choice([-1, 5_000, 5_001, 5_002], row_count)])
    records = zip(
        range(row_count), numeric_values.tolist(), slots.tolist(), strict=True
    )
    df = create_summary_table(
        spark, records, "id bigint, numbers array<double>, slots array<int>"
    )
    points = df.select(
        "id", sparse_vector(df.numbers, df.slots, 5_003).alias("features")
    )
    search = NeighbourSearch(4, power, cell_size=cell_size)
    queries = points.where("id % 97 = 0")
    neighbours_df = search.nearest(queries, points).select(
        "id", "neighbours.id", "neighbours.distance"
    )

    one_hot = (slots[:, :, None] == np.arange(5_003)).any(axis=1)
    for query_id, neighbour_ids, distances in neighbours_df.collect():
        numeric_costs = (
            np.abs(numeric_values - numeric_values[query_id]) ** power
        ).sum(axis=1)
        expected_distances = (
            numeric_costs + np.count_nonzero(one_hot != one_hot[query_id], axis=1)
        ) ** (1 / power)
        assert (
            neighbour_ids
            == np.argsort(expected_distances.round(9), kind="stable")[:4].tolist()
        )
        assert distances == pytest.approx(expected_distances[neighbour_ids])


def _minimise_newton_cg(
    entries: pd.DataFrame, initial_coefficients: np.ndarray, c: float
) -> np.ndarray:
    """Minimise the class-weighted, L2-regularised logistic loss with Newton-CG steps.

    ``entries`` lists the non-zero design matrix columns for each case.
    """
    row_indices = pd.factorize(entries["case_id"])[0]
    col_indices = entries["column"].to_numpy()
    labels = entries.groupby(row_indices)["grievous"].first().to_numpy()
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    is_penalised = entries.groupby("column")["level"].count().to_numpy() > 0
    coefficients = initial_coefficients.copy()
    for _ in range(3):
        probabilities = 1 / (
            1 + np.exp(-np.bincount(row_indices, coefficients[col_indices]))
        )
        residual = (
            np.bincount(col_indices, (weights * (probabilities - labels))[row_indices])
            + is_penalised * coefficients
        )
        direction = residual
        while residual @ residual > 1e-16:
            weighted_projection = (
                weights
                * probabilities
                * (1 - probabilities)
                * np.bincount(row_indices, direction[col_indices])
            )
            hessian_product = (
                np.bincount(col_indices, weighted_projection[row_indices])
                + is_penalised * direction
            )
            step_size = residual @ residual / (direction @ hessian_product)
            prev_norm_sq = residual @ residual
            coefficients = coefficients - step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual / prev_norm_sq) * direction
    return coefficients


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_level_odds_ratios_match_reference_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = grievous_level_odds(spark, data_dir)
    assert_matches_sql(result.drop("odds_ratio"), level_odds_sql.LEVEL_COUNTS, data_dir)
    odds_pdf = to_pandas(result).reset_index(names="column")
    entries = run_sql(level_odds_sql.CASE_LEVELS, data_dir).to_pandas().merge(odds_pdf)
    coefficients = np.log(odds_pdf["odds_ratio"].to_numpy())
    assert (
        np.abs(coefficients - _minimise_newton_cg(entries, coefficients, c=0.2)).max()
        < 1e-5
    )


def test_odds_ratios_are_null_without_both_classes(spark, tiny_dir, tmp_path):
    cases_df = read_table(spark, tiny_dir, "cyclist_cases")
    for name, predicate in {
        "slight": "casualty_severity = 'Slight'",
        "empty": "false",
    }.items():
        cases_df.where(predicate).write.parquet(
            f"{tmp_path}/{name}/cyclist_cases.parquet"
        )
    slight_df, empty_df = (
        grievous_level_odds(spark, f"{tmp_path}/{n}") for n in ("slight", "empty")
    )
    assert to_pandas(slight_df)["odds_ratio"].isna().all()
    assert rows(empty_df) == [("intercept", None, 0, 0, None)]

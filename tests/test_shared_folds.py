"""Tests for sharing preprocessed folds between final models that are trained together."""

from dataclasses import replace

from kerbside.ml.classifier import AlertModel, ClassificationProblem
from kerbside.ml.feature_sets import FeatureSet
from kerbside.ml.validation import Fold
from kerbside.plans.fatality_models import (
    BOOSTED_TARGET,
    FOREST_TARGET,
    train_and_save_models,
    build_shared_folds,
)
from tests.planted import RING_PROBLEM, SLOPE_PROBLEM, generate_synthetic_rows


def test_model_specs_share_points_but_keep_separate_class_weights(spark):
    cases = generate_synthetic_rows(spark, 200)
    forest, boosted = (
        replace(spec, problem=SLOPE_PROBLEM) for spec in (FOREST_TARGET, BOOSTED_TARGET)
    )
    duplicate = replace(forest, name="twin")
    other = replace(forest, name="other", problem=RING_PROBLEM)
    folds = build_shared_folds([forest, boosted, duplicate, other], cases)
    assert folds[forest.name] is folds["twin"]
    assert (
        folds[forest.name].points
        is folds[boosted.name].points
        is not folds["other"].points
    )
    for spec in (forest, boosted, other):
        class_sizes = dict(
            cases.filter("split = 'train'")
            .groupBy(spec.problem.label)
            .count()
            .collect()
        )
        assert folds[spec.name].training.weights == spec.balancing.weights(class_sizes)


def test_models_saved_together_run_preprocessing_once(spark, monkeypatch, tmp_path):
    cases = generate_synthetic_rows(spark, 200).selectExpr(
        "*", "x AS age_of_casualty", "colour AS towing_and_articulation"
    )
    features = FeatureSet(("age_of_casualty",), one_hot=("colour",))
    cases = cases.dropna()
    problem = ClassificationProblem(features, ["case_id"], "slope")
    specs = [
        replace(spec, problem=problem).sized(2)
        for spec in (FOREST_TARGET, BOOSTED_TARGET)
    ]
    fold, standalone_model = specs[1].train(cases)
    fold_calls, build_fold = [], Fold.of
    monkeypatch.setattr(
        Fold, "of", lambda *args: fold_calls.append(args) or build_fold(*args)
    )
    train_and_save_models(specs, cases, str(tmp_path))
    loaded_model = AlertModel.load(str(tmp_path / specs[1].name / "model"))
    scored_dfs = (
        loaded_model.transform(cases),
        standalone_model.transform(fold.points),
    )
    actual, expected = (
        sorted(df.select("case_id", "score").collect()) for df in scored_dfs
    )
    assert actual == expected and len(fold_calls) == 1

"""Tests for imputation, scaling and encoding."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from kerbside.domain import CASUALTY_KEY, ENGINE_CAPACITY, FEATURE_CATEGORIES
from kerbside.ml import feature_sets
from kerbside.ml.encoding import (
    SparseOneHotEncoder,
    TargetEncoder,
    get_low_cardinality_indicators,
)
from kerbside.ml.feature_sets import FeatureSet, picked
from kerbside.ml.imputation import CategoryImputer, MedianImputer
from kerbside.ml.preprocessing import Preprocessor
from kerbside.ml.scaling import RangeScaler
from kerbside.operators import lookups
from kerbside.operators.cleaning import require_complete
from kerbside.plans import (
    casualties_sql,
    inputs_sql,
    matrices,
    matrices_sql,
    preparation,
)
from kerbside.plans.preparation_sql import TARGET_ENCODING_TABLE
from kerbside.sources.tables import create_summary_table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    to_pandas,
    rows,
    run_sql,
)


@pytest.fixture(params=[2_000, 1], ids=["literal", "joined"])
def either_lookup(request, monkeypatch):
    """Run the test with fitted state inlined as literals, then joined from a lookup table."""
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", request.param)


def test_median_imputer_uses_proxy_type_then_global_median(spark, either_lookup):
    unknown_type = "Unknown vehicle type (self rep only)"
    observed = [("Car", 1000.0), ("Car", 2000.0), ("Bus", 9000.0)]
    expected_fills = {
        "Car": 1500.0,
        unknown_type: 1500.0,
        "Minibus": 2000.0,
        None: 2000.0,
        "Pedal cycle": 0.975,
    }
    records = observed + [(vehicle_type, None) for vehicle_type in expected_fills]
    df = create_summary_table(
        spark, records, f"vehicle_type string, {ENGINE_CAPACITY} double"
    )
    imputed = MedianImputer({ENGINE_CAPACITY: "vehicle_type"}).fit(df).transform(df)
    assert_same_rows(rows(imputed), observed + list(expected_fills.items()))


def test_scaler_does_not_clip_and_treats_zero_range_as_one(spark):
    schema = "spread double, constant double, empty double"
    train_df = create_summary_table(
        spark, [(10.0, 5.0, None), (30.0, 5.0, None)], schema
    )
    test_df = create_summary_table(spark, [(5.0, 7.0, 1.0), (40.0, None, 2.0)], schema)
    scaled = RangeScaler(train_df.columns).fit(train_df).transform(test_df)
    assert scaled.collect() == [(-0.25, 2.0, None), (1.5, None, None)]


def test_unseen_levels_have_no_one_hot_index(spark, either_lookup):
    train_df = create_summary_table(
        spark, [("b", "x"), ("a", None)], "one string, two string"
    )
    test_df = create_summary_table(
        spark, [("b", "x"), ("c", None)], "one string, two string"
    )
    encoder = SparseOneHotEncoder(["two", "one"]).fit(train_df)
    assert encoder.width == 3
    assert rows(encoder.transform(test_df)) == [
        ("b", "x", [1, 2], 0),
        ("c", None, [], 1),
    ]


def test_one_hot_encoder_accepts_arbitrary_strings(spark):
    levels = ["", "'", '"\\', "a\nb", "${path}", "\0", "é😀", "x" * 100_000]
    df = create_summary_table(spark, [(level,) for level in levels], "kind string")
    encoded = SparseOneHotEncoder(["kind"]).fit(df).transform(df)
    assert [row[1] for row in rows(encoded)] == [
        [index] for index in range(len(levels))
    ]


def test_target_encodings_shrink_towards_global_mean(spark, either_lookup):
    labels = {"a": [1, 0, 0, 0], "b": [1, 1], None: [0, 0]}
    records = [(level, label) for level in labels for label in labels[level]]
    train_df = create_summary_table(spark, records, "x string, y int")
    encoder = TargetEncoder(["x"], "y", "_rate").fit(train_df)
    test_df = create_summary_table(
        spark, [("a",), ("b",), (None,), ("new",)], "x string"
    )
    expected = [("a", 13 / 48), ("b", 1.0), (None, 0.0), ("new", 3 / 8)]
    assert_same_rows(rows(encoder.transform(test_df)), expected)


@pytest.fixture(scope="module")
def gappy(spark):
    return spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN concat('level ', least(id % 50, 9)) END AS kind",
        "CASE WHEN id % 7 > 0 THEN double(id % 11) END AS size",
        "string(NULL) AS never",
        "int(id % 5 = 0) AS label",
    )


def test_random_imputation_is_independent_of_partitioning_and_lookup_strategy(
    gappy, monkeypatch
):
    imputer = CategoryImputer(["kind", "never"], ["id"])
    imputed = rows(imputer.fit(gappy).transform(gappy))
    assert all(kind is not None and never is None for _, kind, _, never, _ in imputed)
    monkeypatch.setattr(lookups, "MAX_INLINE_ROWS", 1)
    repartitioned = gappy.repartition(5)
    assert rows(imputer.fit(repartitioned).transform(repartitioned)) == imputed


def test_only_high_cardinality_features_use_joins(gappy):
    df = gappy.selectExpr(
        "id", "kind", "IF(id % 9 > 0, string(id), NULL) AS area", "label"
    )
    stages = [
        CategoryImputer(["kind", "area"], ["id"]),
        TargetEncoder(["kind", "area"], "label"),
    ]
    transformed = Pipeline(stages=stages).fit(df).transform(df)
    assert executed_plan(transformed).count("Join ") == 2
    assert transformed.dropna().count() == df.count()


def test_pipeline_output_is_unchanged_after_save_and_load(
    gappy, tmp_path, either_lookup
):
    stages = [
        CategoryImputer(["kind"], ["id"]),
        MedianImputer({"size": "kind"}),
        RangeScaler(["size"]),
        SparseOneHotEncoder(["kind"]),
        TargetEncoder(["kind"], "label"),
    ]
    fitted = Pipeline(stages=stages).fit(gappy)
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert rows(loaded.transform(gappy)) == rows(fitted.transform(gappy))


def test_null_after_imputation_fails_job(gappy):
    with pytest.raises(Exception, match="kind is missing after imputation"):
        require_complete(gappy, ["kind"]).collect()


def test_high_cardinality_feature_has_one_indicator_per_level(spark):
    cases = spark.range(9_000).selectExpr(
        "IF(id < 3000, id, -1 - id % 3)::string AS area"
    )
    indicators = SparseOneHotEncoder(["area"]).fit(cases).indicators(spark)
    assert {indicator.level for indicator in indicators} == set(
        map(str, range(-3, 3_000))
    )
    assert get_low_cardinality_indicators(cases, ["area"], 3_003) == indicators
    assert get_low_cardinality_indicators(cases, ["area"], 3_002) is None


def test_selected_indicator_levels_exist_in_data(medium_dir):
    casualties = run_sql(casualties_sql.MODELLING_TABLE_ALL, medium_dir)
    for features in vars(feature_sets).values():
        for indicator in (
            features.indicators if isinstance(features, FeatureSet) else ()
        ):
            assert (
                indicator.level in casualties[indicator.feature].unique().to_pylist()
            ), indicator


def test_imputed_category_determines_median_group(spark):
    schema = "id int, vehicle_type string, age_of_driver double"
    train_df = create_summary_table(spark, [(1, "Car", 20.0), (2, "Bus", 60.0)], schema)
    test_df = create_summary_table(spark, [(n, None, None) for n in range(40)], schema)
    features = FeatureSet(
        quantities=("age_of_driver",),
        indicators=picked({"vehicle_type__bus": "Bus"}),
        impute=True,
    )
    fitted = Preprocessor(features, ["id"]).fit(train_df)
    assert rows(fitted.transform(test_df).select(*fitted.columns).distinct()) == [
        (0.0, 0),
        (1.0, 1),
    ]


def test_imputation_follows_training_distribution_and_preserves_non_nulls(
    spark, data_dir, tmp_path
):
    fills = to_pandas(preparation.impute_categories(spark, data_dir, str(tmp_path)))
    cases = (
        run_sql(inputs_sql.CASES, data_dir)
        .to_pandas()
        .set_index("case_id")
        .sort_index()
    )
    written = to_pandas(spark.read.parquet(f"{tmp_path}/filled_cases")).set_index(
        "case_id"
    )
    for feature in FEATURE_CATEGORIES:
        imputed = fills[fills["feature"] == feature].set_index("case_id")[
            "filled_level"
        ]
        assert sorted(imputed.index) == list(cases.index[cases[feature].isna()])
        assert written[feature].sort_index().equals(cases[feature].fillna(imputed))
        frequencies = cases.loc[cases["accident_year"] < 2022, feature].value_counts(
            normalize=True
        )
        assert set(imputed) <= set(frequencies.index)
        for level, expected in (frequencies * len(imputed)).items():
            assert (
                abs((imputed == level).sum() - expected) <= 5 * math.sqrt(expected) + 5
            )


def test_target_encoding_uses_imputed_levels(spark, data_dir):
    features = list(preparation.IMPUTED_AND_ENCODED)
    result = to_pandas(
        preparation.target_encode_imputed_cases(spark, data_dir)
    ).set_index("case_id")
    cases = (
        run_sql(inputs_sql.CASES, data_dir)
        .to_pandas()
        .set_index("case_id")
        .loc[result.index]
    )
    encodings = run_sql(TARGET_ENCODING_TABLE, data_dir).to_pandas()
    prior = cases.loc[cases["accident_year"] < 2022, "fatality"].mean()
    assert (result["drawn_count"] == cases[features].isna().sum(axis=1)).all()
    for feature in features:
        assert (result[feature] == cases[feature].fillna(result[feature])).all()
        by_level = encodings[encodings["feature"] == feature].set_index("level")[
            "encoding"
        ]
        expected = result[feature].map(by_level).fillna(prior)
        assert result[f"{feature}_encoding"].to_numpy() == pytest.approx(
            expected.to_numpy()
        )


@pytest.mark.parametrize(
    ("job", "problem", "undrawn_rows"),
    [
        (
            matrices.severity_feature_matrix,
            matrices.SEVERITY,
            matrices_sql.SEVERITY_ROWS_WITHOUT_RANDOM_IMPUTATION,
        ),
        (
            matrices.fatality_imputed_matrix,
            matrices.FATALITY_IMPUTED,
            matrices_sql.FATALITY_ROWS_WITHOUT_RANDOM_IMPUTATION,
        ),
    ],
    ids=["severity", "fatality"],
)
def test_imputed_matrices_have_no_nulls_and_non_random_rows_match_sql(
    spark, data_dir, job, problem, undrawn_rows
):
    matrix = job(spark, data_dir)
    assert_matches_sql(matrix.where(F.col("drawn_count") == 0), undrawn_rows, data_dir)
    table = run_sql(casualties_sql.MODELLING_TABLE_ALL, data_dir).to_pandas()
    labelled = (
        table.dropna(subset="fatality").set_index(list(CASUALTY_KEY)).sort_index()
    )
    result = (
        to_pandas(matrix.drop("log_engine_capacity_cc"))
        .set_index(list(CASUALTY_KEY))
        .sort_index()
    )
    assert (
        result["drawn_count"]
        == labelled[problem.features.categories].isna().sum(axis=1)
    ).all()
    assert result.notna().all(axis=None)

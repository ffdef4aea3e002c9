"""Jobs that fit one preprocessing step on the training years and apply it to all cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.domain import (
    CASE_KEY,
    COORDINATES,
    ENGINE_CAPACITY,
    FEATURE_CATEGORIES,
    LOG_ENGINE_CAPACITY,
    MAIN_WEATHER,
    NUMERIC_FEATURES,
)
from kerbside.functions.missing import null_count
from kerbside.functions.numeric import log_feature
from kerbside.functions.severity import fatality, is_labelled
from kerbside.ml.encoding import (
    SparseOneHotEncoder,
    TargetEncoder,
    compute_target_encodings,
    vocabulary,
)
from kerbside.ml.imputation import CategoryImputer, MedianImputer
from kerbside.ml.scaling import RangeScaler
from kerbside.operators.cleaning import with_missing_column_names
from kerbside.operators.modelling import (
    MEDIAN_GROUPS,
    grouped_medians,
    is_training_year,
)
from kerbside.plans.inputs import read_cases
from kerbside.sources.outputs import Outputs

AREA_ENCODINGS = {
    "district_code": "district_encoding",
    "lsoa_of_casualty": "casualty_area_encoding",
    "lsoa_of_driver": "driver_area_encoding",
}
IMPUTED_AND_ENCODED = ("vehicle_type", "light_conditions", "driver_imd_decile")


def get_fatality_training_cases(cases: DataFrame) -> DataFrame:
    """Return labelled training cases with a ``fatality`` column, for fitting target encoders."""
    return cases.filter(is_training_year() & is_labelled()).withColumn(
        "fatality", fatality()
    )


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training medians used for imputation, overall and per group."""
    return grouped_medians(
        read_cases(spark, data_dir).filter(is_training_year()), MEDIAN_GROUPS
    )


def impute_grouped_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute ages and engine capacities, and assign pedal cycles an equivalent capacity."""
    cases = read_cases(spark, data_dir)
    imputer = MedianImputer().fit(cases.filter(is_training_year()))
    imputed = imputer.transform(
        cases.withColumn("filled_count", null_count(NUMERIC_FEATURES))
    )
    return imputed.select(*CASE_KEY, *NUMERIC_FEATURES, "filled_count")


def impute_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute categories by sampling the training distribution; return one row per imputed value.

    Writes ``filled_cases``: all cases after imputation, with originally null columns in ``gaps``.
    """
    cases = read_cases(spark, data_dir)
    imputer = CategoryImputer(FEATURE_CATEGORIES, CASE_KEY).fit(
        cases.filter(is_training_year())
    )
    imputed = Outputs(spark, "impute_categories", output_dir).table(
        "filled_cases",
        imputer.transform(with_missing_column_names(cases, FEATURE_CATEGORIES)),
    )
    return (
        imputed.unpivot(
            [*CASE_KEY, "gaps"], FEATURE_CATEGORIES, "feature", "filled_level"
        )
        .filter(F.array_contains("gaps", F.col("feature")))
        .drop("gaps")
    )


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric features using their training range, leaving coordinates unscaled."""
    features = [*NUMERIC_FEATURES, *MAIN_WEATHER]
    cases = read_cases(spark, data_dir)
    scaled = (
        RangeScaler(features).fit(cases.filter(is_training_year())).transform(cases)
    )
    log_engine_capacity = log_feature(F.col(ENGINE_CAPACITY)).alias(LOG_ENGINE_CAPACITY)
    return scaled.select(*CASE_KEY, *features, log_engine_capacity, *COORDINATES)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered one-hot vocabulary that every batch of cases must share."""
    return vocabulary(
        read_cases(spark, data_dir).filter(is_training_year()), FEATURE_CATEGORIES
    )


def one_hot_encode_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode all cases with the training vocabulary, as arrays of non-zero indices."""
    cases = read_cases(spark, data_dir)
    encoder = SparseOneHotEncoder(FEATURE_CATEGORIES).fit(
        cases.filter(is_training_year())
    )
    width = F.lit(encoder.width).alias("width")
    return encoder.transform(cases).select(
        *CASE_KEY, width, "hot_slots", "unseen_count"
    )


def target_encoding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's fatality rate, both raw and smoothed towards the global rate."""
    training_cases = get_fatality_training_cases(read_cases(spark, data_dir))
    encodings, _ = compute_target_encodings(
        training_cases, FEATURE_CATEGORIES, "fatality"
    )
    return encodings.withColumnRenamed("rate", "fatal_rate")


def target_encode_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the district and home LSOAs, whose cardinality rules out one-hot encoding."""
    cases = read_cases(spark, data_dir)
    encoder = TargetEncoder(list(AREA_ENCODINGS), "fatality").fit(
        get_fatality_training_cases(cases)
    )
    encoded = encoder.transform(cases.select(*CASE_KEY, *AREA_ENCODINGS))
    return encoded.withColumnsRenamed(AREA_ENCODINGS)


def target_encode_imputed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categories by sampling, then apply a target encoder fitted on the unimputed data."""
    features = IMPUTED_AND_ENCODED
    cases = read_cases(spark, data_dir)
    imputer = CategoryImputer(features, CASE_KEY).fit(cases.filter(is_training_year()))
    encoder = TargetEncoder(features, "fatality", "_encoding").fit(
        get_fatality_training_cases(cases)
    )
    unimputed = cases.select(
        *CASE_KEY, null_count(features).alias("drawn_count"), *features
    )
    return encoder.transform(imputer.transform(unimputed))

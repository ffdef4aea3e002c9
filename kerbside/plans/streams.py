"""Jobs that run a streaming query over all available input and return a result from its sink.

Each job ingests new Parquet files from ``<inbox_dir>/<table>``. Without an ``inbox_dir``, it
backfills by replaying the stored table in several batches.
When rerun with the same ``output_dir``, it resumes from its ``checkpoint`` without losing or
duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.domain import CASE_KEY, CASUALTY_KEY, NUMERIC_FEATURES, VEHICLE_KEY
from kerbside.ml.encoding import TargetEncoder
from kerbside.ml.imputation import MedianImputer
from kerbside.operators.cleaning import normalize_missing
from kerbside.operators.modelling import is_training_year
from kerbside.plans.inputs import read_cases, read_code_book
from kerbside.plans.preparation import get_fatality_training_cases
from kerbside.sources.outputs import Outputs
from kerbside.sources.tables import SCHEMAS, read_table, create_summary_table
from kerbside.sources.versioned import VersionedTable, Versions
from kerbside.streaming.counterparts import (
    EXTRACT_COLUMNS,
    CounterpartUpdater,
    current_counterparts,
)
from kerbside.streaming.deliveries import (
    ParquetStreamSource,
    run_available_now,
    replay_table,
    build_parquet_sink,
)
from kerbside.streaming.monitoring import WEEK_KEY, build_upsert_sink, weekly_precision
from kerbside.streaming.registers import (
    SALT_BUCKETS_PER_CYCLE,
    join_cyclist_casualties,
    deduplicate_and_format_accidents,
)

ENCODED_CATEGORIES = ("vehicle_type", "speed_limit")


@dataclass(frozen=True)
class _StreamSources:
    """Creates a job's input streams from ``inbox_dir`` or by replaying stored tables."""

    spark: SparkSession
    data_dir: str
    inbox_dir: str | None
    outputs: Outputs

    def stream(self, table: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        if self.inbox_dir:
            source = ParquetStreamSource(f"{self.inbox_dir}/{table}", SCHEMAS[table])
        else:
            df = read_table(self.spark, self.data_dir, table).select(*columns)
            source = replay_table(df, self.outputs.path(f"inbox/{table}"))
        return source.stream(self.spark).select(*columns)


def _append_stream_to_table(
    stream_df: DataFrame, outputs: Outputs, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Append all available rows to table ``name``, partitioned on ``by``, and read it back."""
    run_available_now(
        build_parquet_sink(stream_df, outputs.path(name)).partitionBy(*by),
        outputs.path("checkpoint"),
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        outputs.path(name)
    )


def _read_or_empty(
    spark: SparkSession,
    table: VersionedTable,
    query: Callable[[DataFrame], DataFrame],
    source: str,
) -> DataFrame:
    """Read ``table``, or apply ``query`` to empty input if no batch has created the table yet."""
    return (
        table.read()
        if table.exists()
        else query(create_summary_table(spark, [], SCHEMAS[source]))
    )


def stream_accident_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Deduplicate and decode incoming accidents, then count them by district, month and lighting.

    Writes the table ``accidents``, partitioned by year.
    """
    outputs = Outputs(spark, "stream_accident_ingest", output_dir)
    accident_stream = _StreamSources(spark, data_dir, inbox_dir, outputs).stream(
        "accidents"
    )
    formatted = deduplicate_and_format_accidents(
        accident_stream, read_code_book(spark, data_dir)
    )
    month = F.trunc("accident_date", "month").alias("accident_month")
    return (
        _append_stream_to_table(formatted, outputs, "accidents", by=["accident_year"])
        .groupBy("district_code", month, "light_conditions")
        .agg(F.count("*").alias("collision_count"))
    )


def stream_cyclist_casualties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    lanes: int = SALT_BUCKETS_PER_CYCLE,
) -> DataFrame:
    """Join the casualty and vehicle streams, and append cyclist casualties to ``cyclists``."""
    outputs = Outputs(spark, "stream_cyclist_casualties", output_dir)
    vehicle_columns = [*VEHICLE_KEY, "vehicle_type", "received_at"]
    casualty_columns = [
        *CASUALTY_KEY,
        "vehicle_reference",
        "casualty_severity",
        "received_at",
    ]
    sources = _StreamSources(spark, data_dir, inbox_dir, outputs)
    cyclists = join_cyclist_casualties(
        sources.stream("vehicles", vehicle_columns),
        sources.stream("casualties", casualty_columns),
        read_code_book(spark, data_dir),
        lanes,
    )
    return _append_stream_to_table(cyclists, outputs, "cyclists")


def stream_counterpart_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Upsert into ``casualties``, replacing a counterpart when a more dangerous one arrives."""
    outputs = Outputs(spark, "stream_counterpart_upsert", output_dir)
    table = VersionedTable(spark, outputs.path("casualties"), CASUALTY_KEY)
    history = VersionedTable(spark, outputs.path("history"), EXTRACT_COLUMNS)
    sources = _StreamSources(spark, data_dir, inbox_dir, outputs)
    writer = sources.stream("cycle_extract", EXTRACT_COLUMNS).writeStream
    run_available_now(
        writer.foreachBatch(CounterpartUpdater(history, table)),
        outputs.path("checkpoint"),
    )
    return _read_or_empty(spark, table, current_counterparts, "cycle_extract")


def stream_prepare_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Impute and encode new cases with the saved ``preprocessing`` model; append to ``cases``."""

    def fit_and_save(path: str) -> None:
        cases = read_cases(spark, data_dir)
        imputer = MedianImputer().fit(cases.filter(is_training_year()))
        encoder = TargetEncoder(ENCODED_CATEGORIES, "fatality", "_encoding")
        PipelineModel([imputer, encoder.fit(get_fatality_training_cases(cases))]).save(
            path
        )

    outputs = Outputs(spark, "stream_prepare_cases", output_dir)
    model_path = Versions(spark, outputs.path("preprocessing")).publish_once(
        fit_and_save
    )
    input_columns = [
        *CASE_KEY,
        *NUMERIC_FEATURES,
        "towing_and_articulation",
        *ENCODED_CATEGORIES,
    ]
    case_stream = _StreamSources(spark, data_dir, inbox_dir, outputs).stream(
        "cyclist_cases", input_columns
    )
    prepared = PipelineModel.load(model_path).transform(
        normalize_missing(case_stream, keep=CASE_KEY)
    )
    encoded_columns = [f"{name}_encoding" for name in ENCODED_CATEGORIES]
    return _append_stream_to_table(
        prepared.select(*CASE_KEY, *NUMERIC_FEATURES, *encoded_columns),
        outputs,
        "cases",
    )


def stream_model_precision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Compute each model's weekly precision from the score stream and upsert it into ``weeks``."""
    outputs = Outputs(spark, "stream_model_precision", output_dir)
    table = VersionedTable(spark, outputs.path("weeks"), WEEK_KEY)
    weekly_metrics = weekly_precision(
        _StreamSources(spark, data_dir, inbox_dir, outputs).stream("model_scores")
    )
    run_available_now(
        build_upsert_sink(weekly_metrics, table), outputs.path("checkpoint")
    )
    return _read_or_empty(spark, table, weekly_precision, "model_scores")

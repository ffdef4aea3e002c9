"""Precision monitoring for deployed models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbside.functions.numeric import ratio_or_zero
from kerbside.operators.scores import get_fatality_scores
from kerbside.sources.versioned import VersionedTable

ALERT_THRESHOLD = 0.75
WEEK_KEY = ("model_name", "week_start")


def weekly_precision(
    score_log: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute case, alert and true positive counts, and precision, per model and week.

    Weeks start on Monday. No watermark is set, so a late score still counts towards its own week.
    """
    scored_date = F.to_date("scored_at")
    is_alert = F.col("score") > threshold
    return (
        get_fatality_scores(score_log, ["scored_at"])
        .groupBy(
            "model_name",
            F.date_sub(scored_date, F.weekday(scored_date)).alias("week_start"),
        )
        .agg(
            F.count("*").alias("cases"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & (F.col("label") == 1)).alias("tp"),
        )
        .withColumn("fatal_precision", ratio_or_zero(F.col("tp"), F.col("alerts")))
    )


def build_upsert_sink(totals_df: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Build an idempotent sink that upserts each batch's updated aggregates into ``table``."""
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )

"""Parquet streaming sources and sinks, with helpers to replay tables and run queries."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from kerbside.sources.versioned import Versions

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class ParquetStreamSource:
    """A landing directory of Parquet files with an explicit schema."""

    folder: str
    schema: StructType | str
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a streaming DataFrame."""
        return (
            spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch)
            .parquet(self.folder)
        )


def replay_table(
    df: DataFrame, landing_dir: str, num_batches: int = REPLAY_BATCHES
) -> ParquetStreamSource:
    """Write ``df`` unchanged to a landing directory in several batches, to backfill a stream.

    An earlier committed write to ``landing_dir`` is reused, so an interrupted backfill can resume.
    """
    spark = df.sparkSession
    batch_id = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    write_fn = df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet
    source_path = Versions(spark, landing_dir).publish_once(write_fn)
    num_files = len(spark.read.schema(df.schema).parquet(source_path).inputFiles())
    return ParquetStreamSource(
        source_path, df.schema, max(1, math.ceil(num_files / num_batches))
    )


def build_parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Build an append-mode Parquet sink. Its metadata log hides files from uncommitted batches."""
    return df.writeStream.format("parquet").outputMode("append").option("path", path)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all files that have arrived since the last checkpoint, then stop.

    To keep the query running, start the same writer with a different trigger.
    """
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Five-stage pipeline that builds a training data mix from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the ``documents`` schema. Every stage processes text without truncation, returns
an empty DataFrame for empty input, and passes through extra columns regardless of their names. To
run the full pipeline::

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.mixing import mix_sources
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.quality import drop_low_quality
from kerbside.llm.queries import TRAINING_MIX, read_corpus_table
from kerbside.llm.secret_examples import bootstrap_findings
from kerbside.llm.secret_scan import fit_scanner, redact_secrets
from kerbside.session import build_session
from kerbside.workspace import new_shared_path, materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources where most documents fail.

    Rows with null or empty text are dropped. Values exactly at a threshold, nulls in other columns
    and duplicate rows are allowed.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents with at least 80% similarity over five-word shingles.

    Keeps the document with the smallest id in each group. Null and empty texts never match other
    documents. Rows sharing an id are reduced to one, and all rows with a null id or no words are
    kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with any ``benchmark`` item.

    Each row is evaluated independently on its full text, so null and empty texts are kept,
    duplicate rows get the same result, and no tie-breaking is needed.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` from the redacted text, keeping every row.

    Null text stays null and keeps its original ``n_chars``. Duplicate rows are redacted
    identically, and identical or overlapping findings are merged into a single redaction.
    """
    redacted_df = redact_secrets(docs, fit_scanner(bootstrap_findings(docs)))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, upsampled or downsampled to match source weights.

    Documents with no words are dropped, and a null source is treated as a separate source.
    Duplicate rows are scheduled individually, and ties in finish time are broken by source name.
    Adds or replaces the ``mix_pass`` and ``mix_offset`` columns.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the mix; ``mix_offset`` defines its order.

    Each stage's output is materialized to a subdirectory named after the stage and read back by the
    next one. Output is written under ``output_dir``, which defaults to a new directory in the
    shared workspace.
    """
    base_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)

"""Mix data sources to target weights using weighted fair queueing.

Each source's documents are randomly ordered, once per pass over the source. A document's virtual
finish time is its source's cumulative word count through that document, divided by the source's
target. Sorting by finish time interleaves the sources so that every prefix of the ordering has the
target proportions; the mix is the prefix that fits the budget.

Scheduling uses only ids and sizes. Both running totals are range-partitioned, so no task processes
an entire source, and the sources table is never collected to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.draws import SEED, random_bits
from kerbside.llm.rows import BROADCAST_ROWS, row_key
from kerbside.llm.words import word_count
from kerbside.operators.ranking import with_group_positions, with_running_totals
from kerbside.workspace import materialize_to_parquet

Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``weighting`` adds ``weight`` to a table of ``source`` and ``source_size``.

    The budget is ``budget_share`` times the corpus word count. Each document is sampled at most
    ``max_passes`` times.
    """

    weighting: Weighting
    budget_share: float = 1.0
    max_passes: int = 1
    seed: int = SEED


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    source = F.col("source")
    cases = [
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_group_positions(sources, [], [F.col("source").asc_nulls_last()])
        weight_array = F.lit([float(weight) for weight in weights])
        weight = F.get(weight_array, (F.col("position") % len(weights)).cast("int"))
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def source_targets(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return each source's ``target`` word count and the total budget across all targets.

    The budget is allocated by weight. Words a source cannot supply in ``max_passes`` are iteratively
    redistributed to the others. If all are exhausted, the budget is capped at their total capacity.
    """
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize_to_parquet(config.weighting(totals))
    weight = F.col("weight")
    capacity = F.col("source_size") * config.max_passes
    words_per_weight, prev_exhausted_count = 0.0, -1
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * words_per_weight)
        total_words, exhausted_count, exhausted_words, active_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        budget = (
            config.budget_share * total_words
            if active_weight
            else float(exhausted_words or 0)
        )
        if exhausted_count <= prev_exhausted_count or not active_weight:
            target = F.least(capacity.cast("double"), weight * words_per_weight)
            return (
                sources.select("source", "source_size", target.alias("target")),
                budget,
            )
        words_per_weight = (budget - exhausted_words) / active_weight
        prev_exhausted_count = exhausted_count


def _build_schedule(
    docs: DataFrame, key_columns: Sequence[str], config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the entries (one per row of ``docs``) and the schedule (one row per sampled copy)."""
    doc_sizes = materialize_to_parquet(
        docs.select(
            F.monotonically_increasing_id().alias("entry"),
            row_key(key_columns).alias("key"),
            "doc_id",
            "source",
            F.xxhash64("doc_id", "text").alias("content"),
            word_count("text").alias("size"),
        )
    )
    targets, budget = source_targets(doc_sizes, config)
    entries = doc_sizes.join(
        targets.withColumnRenamed("source", "named"), F.expr("source <=> named"), "left"
    )
    num_passes = F.least(
        F.floor(F.col("target") / F.col("source_size")) + 1, F.lit(config.max_passes)
    )
    candidates = (
        entries.filter((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), num_passes.cast("int"))))
        .withColumn("draw", random_bits(["content", "mix_pass"], "mix", config.seed))
        .select("entry", "key", "source", "size", "target", "mix_pass", "draw")
    )
    order_columns = ["mix_pass", "draw", "key", "entry"]
    finish_times = materialize_to_parquet(
        with_running_totals(candidates, ["source"], order_columns, ["size"]).select(
            *("entry", "key", "source", "size", "mix_pass"),
            (F.col("size_so_far") / F.col("target")).alias("finish"),
        )
    )
    schedule = (
        with_running_totals(finish_times, [], ["finish", "source"], ["size"])
        .filter(F.col("size_so_far") <= budget)
        .withColumn("mix_offset", F.col("size_so_far") - F.col("size"))
    )
    return entries, schedule


def mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report ``doc_id``, ``size`` in words, ``source_size``, ``target`` and words ``taken`` per row.

    Documents are never split. Ties in finish time are broken by source name, and the random order
    depends only on ids, texts and the seed, so results are deterministic.

    Null and empty texts have size 0 and are never sampled. Null is treated as a separate source.
    Duplicate rows and rows with null ids are ordinary documents, other columns are ignored, and
    empty input produces an empty report.
    """
    entries, schedule = _build_schedule(docs, ["doc_id"], config)
    sampled_words = schedule.groupBy("entry").agg(F.sum("size").alias("taken"))
    return entries.join(sampled_words, "entry", "left").select(
        *("doc_id", "size", "source_size", "target"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
    )


def _deduplicate_by_key(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Deduplicate ``df``, aggregating only duplicate keys if they are few enough to broadcast."""
    duplicate_keys = materialize_to_parquet(
        entries.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    duplicate_key_count = duplicate_keys.count()
    if not duplicate_key_count:
        return df
    if duplicate_key_count > BROADCAST_ROWS:
        return df.dropDuplicates(["key"])
    unique_rows, duplicate_rows = (
        df.join(F.broadcast(duplicate_keys), "key", how) for how in ("anti", "semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["key"]))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by ``mix_report`` in training order, with one row per sampled copy.

    Adds or replaces two columns: ``mix_pass``, the 1-based pass number, and ``mix_offset``, the
    number of words preceding the row in the mix.
    """
    entries, schedule = _build_schedule(docs, docs.columns, config)
    keyed_rows = docs.select(
        row_key(docs.columns).alias("key"), F.struct("*").alias("row")
    )
    output_row = F.col("row")
    for name in ("mix_pass", "mix_offset"):
        output_row = output_row.withField(name, F.col(name))
    return (
        schedule.join(_deduplicate_by_key(keyed_rows, entries), "key")
        .select(output_row.alias("row"))
        .select("row.*")
        .orderBy("mix_offset")
    )

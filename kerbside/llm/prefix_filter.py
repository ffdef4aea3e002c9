"""Exact prefix filtering to prune texts that cannot match any text in another component.

Shingles are globally ordered by ascending frequency. The overlap of two sets is bounded by the
number of shingles each has from their first common shingle onward, so similar sets must overlap in
a short prefix (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). The
prefix is even shorter for the smaller set. Pages from one template differ only in their rarest
shingles, so any number of them are pruned here unless they are close enough to match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.rows import materialise_for_join
from kerbside.workspace import materialize_to_parquet

# Takes the overlap and the two set sizes, and returns whether the sets are similar.
SimilarityPredicate = Callable[[Column, Column, Column], Column]

_DOCUMENT_COLUMNS = ("doc_id", "component", "size")


def _prefix_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each text's rarest shared shingles, with the maximum overlap (``reach``) from each."""
    sized_sets = shingle_sets.selectExpr(
        "*", "bigint(size(shingles)) AS size", "xxhash64(shingles) AS content"
    )
    postings = sized_sets.select(
        *_DOCUMENT_COLUMNS, "content", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("texts"), is_shared
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("texts", "shingle")))["shingle"]
    shared_shingles = (
        postings.join(
            materialise_for_join(frequencies.filter("is_shared").drop("is_shared")),
            "shingle",
        )
        .groupBy(*_DOCUMENT_COLUMNS, "content")
        .agg(F.array_distinct(rarest_first).alias("shared"))
        .withColumn("count", F.size("shared"))
    )
    overlap_slack = F.col("count") - F.expr(
        f"({min_percent:d} * size + 99) div 100"
    ).cast("int")
    prefix = F.posexplode(F.slice("shared", 1, overlap_slack + 1)).alias(
        "place", "shingle"
    )
    prefixes = shared_shingles.filter(overlap_slack >= 0).select(
        *_DOCUMENT_COLUMNS, "count", prefix
    )
    return prefixes.selectExpr(
        *_DOCUMENT_COLUMNS, "shingle", "bigint(count - place) AS reach"
    )


def find_candidate_documents(
    shingle_sets: DataFrame, min_percent: int, is_similar: SimilarityPredicate
) -> DataFrame:
    """Return each ``doc_id`` whose ``shingles`` may match a document in another ``component``.

    ``leads`` is true if it may be the smaller set of a pair; two documents without it cannot match.
    """
    size, max_overlap, component = map(F.col, ("size", "reach", "component"))
    can_be_smaller = is_similar(max_overlap, size, size)
    prefixes = materialize_to_parquet(
        _prefix_shingles(shingle_sets, min_percent).withColumn("leads", can_be_smaller)
    )
    leader_component = F.when(F.col("leads"), component)
    shingle_stats = prefixes.groupBy("shingle").agg(
        (F.min(component) < F.max(component)).alias("is_shared"),
        F.min(leader_component).alias("first_leader"),
        F.max(leader_component).alias("last_leader"),
        F.min(F.when(F.col("leads"), size)).alias("least_size"),
    )
    has_other_leader = (F.col("first_leader") != component) | (
        F.col("last_leader") != component
    )
    can_match_leader = has_other_leader & is_similar(
        max_overlap, size, F.col("least_size")
    )
    return (
        prefixes.join(
            materialise_for_join(shingle_stats.filter("is_shared AND least_size > 0")),
            "shingle",
        )
        .filter(F.col("leads") | can_match_leader)
        .groupBy("doc_id")
        .agg(F.max("leads").alias("leads"))
    )

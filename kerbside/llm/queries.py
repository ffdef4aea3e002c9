"""Corpus audit jobs. Each applies one operator to a full table and summarizes the results.

Like the other jobs, each takes a SparkSession and the input data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.chat import audit_examples, build_prefix_examples
from kerbside.llm.decontamination import contamination_report
from kerbside.llm.hard_negatives import mine_hard_negatives
from kerbside.llm.infilling import restore_text, with_infilling
from kerbside.llm.main_text import with_main_text
from kerbside.llm.mixing import MixConfig, cycled_weights, mix_report
from kerbside.llm.near_duplicates import MinMaxHashing, near_duplicate_groups
from kerbside.llm.quality import quality_report
from kerbside.llm.repeats import remove_repeats
from kerbside.llm.rows import materialise_for_join
from kerbside.llm.secret_examples import bootstrap_findings
from kerbside.llm.secret_scan import find_secrets, fit_scanner
from kerbside.llm.token_counts import Vocabulary, apply_edits, count_tokens
from kerbside.llm.url_filter import UrlRule, classify_urls
from kerbside.llm.warc import (
    filter_valid_records,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)
from kerbside.llm.warc_format import MAX_RECORD_BYTES
from kerbside.sources.outputs import Outputs

URL_RULES = (
    UrlRule("org", "/", blocks=False),
    UrlRule("example.org", "/es/", blocks=True),
    UrlRule("example.org", "/en/1", blocks=True),
    UrlRule("com", "/fr/", blocks=False),
    UrlRule("com", "/de/", blocks=True),
)
TRAINING_MIX = MixConfig(cycled_weights((3, 1, 2)), budget_share=1.5, max_passes=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's rule-matched secrets, and all spans including model detections."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings = find_secrets(docs, fit_scanner(bootstrap_findings(docs)))

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    rule_spans = F.filter("secrets", lambda span: span["kind"] != "model")
    return findings.select(
        "doc_id",
        *[count_spans(kind) for kind in ("assign", "access", "hex")],
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("model"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each document loses and retains when 50-byte substrings are deduplicated."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Write all pages to WARC and read the records back, resolving each revisit to its response.

    Writes ``archives``, their ``index``, and the ``quarantine`` log of unreadable bytes. Raises
    ``OSError`` if any page cannot be read back, for example one that exceeds ``max_record_bytes``.
    """
    outputs = Outputs(spark, "archived_pages", output_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    write_archives(pages, outputs.path("archives"))
    entries = read_archives(spark, outputs.path("archives"), max_record_bytes)
    entries_with_size = entries.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    )
    index = outputs.table("index", entries_with_size.drop("payload"))
    outputs.table("quarantine", get_quarantined_gaps(index))

    records = filter_valid_records(index)
    if n_missing := pages.count() - records.count():
        raise OSError(
            f"{n_missing} pages could not be read back; see {outputs.path('quarantine')}"
        )
    revisited_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = (
        records.join(revisited_ids, "record_id")
        .select("record_id", "page_id", "payload_bytes")
        .distinct()
        .toDF("refers_to_record", "refers_to", "full_bytes")
    )
    return records.join(
        materialise_for_join(responses), "refers_to_record", "left"
    ).select(
        "page_id",
        F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to models trained on rule-labelled URLs."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and flags per document, using its source as the host."""
    return quality_report(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contaminated words and matched benchmark items per document, by 10-gram overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    report = contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group, using four-word shingles at 80% similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinMaxHashing(shingle_words=4))


def chat_audit(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Build and audit training examples from all conversations and any ``extra_turns``."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    if extra_turns is not None:
        turns = turns.select(*extra_turns.columns).union(extra_turns)
    return audit_examples(build_prefix_examples(turns, keep_unanswered=True))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return mix_report(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def token_count_audit(
    spark: SparkSession, data_dir: str, edits: DataFrame, ranks_path: str | None = None
) -> DataFrame:
    """Report per-document token counts before and after ``edits``, and characters re-encoded."""
    vocabulary = Vocabulary.load(ranks_path)
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return apply_edits(token_counts, edits, vocabulary).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        F.col("n_tokens").alias("n_tokens_edited"),
        F.length("text").cast("bigint").alias("n_chars_edited"),
        F.col("encoded_chars").alias("reencoded_chars"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with output and restored text digests."""
    examples = with_infilling(read_corpus_table(spark, data_dir, "documents"))
    return examples.select("doc_id", "example.*").select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and report its length in code points."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def mine_triples(embeddings: DataFrame, anchor_step: int = 100) -> DataFrame:
    """Mine hard negatives from all rows for anchors whose id is a multiple of ``anchor_step``."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % anchor_step == 0)


def training_triples(
    spark: SparkSession, data_dir: str, anchor_step: int = 100
) -> DataFrame:
    """Return each anchor's top five positives, with five hard negatives per positive."""
    return mine_triples(read_corpus_table(spark, data_dir, "embeddings"), anchor_step)

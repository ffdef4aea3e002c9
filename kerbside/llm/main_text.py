"""Main text extraction by two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block of a web page by its length, stop word density, link density
and markup. Headings, short paragraphs, table cells and similar blocks remain undecided. The second
pass assigns them the label of the nearest decided block.

Both passes are expressions over a page's array of blocks, so no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kerbside.llm.html_blocks import extract_blocks
from kerbside.llm.words import bind, or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be been but by for from had has have he her his i in is it not of on or she
    that the their there they this to was we were which will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine er es für hat ich im ist mit
    nach nicht oder sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui se son sont sur un une
    al como con del el ha las lo los más no para pero por su sus una y
    """.split())

GOOD, BAD, UNDECIDED = "good", "bad", "undecided"

_BLOCKS_TYPE = """array<struct<
    text: string, link_chars: int, in_article: boolean, in_furniture: boolean,
    is_headline: boolean, bond: int, kinship: int>>"""


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification.

    Attributes:
        min_chars: minimum length needed to classify a block by its words.
        prose_density: minimum stop word density for a long block to count as prose.
        list_density: stop word density below which a long block outside a marked article is a
            keyword list. Not applied to pages without prose, as their language may be unsupported.
        max_link_density: link density above which a block is treated as navigation.
        article_share: if no article is marked, use the headline's smallest enclosing element that
            contains this fraction of the prose. This excludes unmarked reader comments.
        stop_words: lowercase stop words.
    """

    min_chars: int = 100
    prose_density: float = 0.12
    list_density: float = 0.02
    max_link_density: float = 0.5
    article_share: float = 0.25
    stop_words: Sequence[str] = STOP_WORDS


def _parse_blocks(html: Column) -> Column:
    schema = DataType.fromDDL(_BLOCKS_TYPE)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_pages(pages: pa.Array) -> pa.Array:
        blocks_per_page = (extract_blocks(page.as_py()) for page in pages)
        return pa.concat_arrays(
            [pa.array([blocks], arrow_type) for blocks in blocks_per_page]
        )

    return parse_pages(F.make_valid_utf8(or_empty(html)))


def _with_block_metrics(block: Column, rules: BlockRules) -> Column:
    """Add ``chars``, ``stop_density`` and ``link_density`` fields to a block."""

    def compute_metrics(words: Column) -> Column:
        chars = F.length(block["text"])
        stop_words = F.filter(words, lambda word: word.isin(*rules.stop_words))
        return F.struct(
            *[
                block[name].alias(name)
                for name in DataType.fromDDL(_BLOCKS_TYPE).elementType.names
            ],
            chars.alias("chars"),
            (F.size(stop_words) / F.size(words)).alias("stop_density"),
            (block["link_chars"] / (chars - F.size(words) + 1)).alias("link_density"),
        )

    return bind(F.split(F.lower(block["text"]), " "), compute_metrics)


def _is_candidate(block: Column, rules: BlockRules) -> Column:
    return ~block["in_furniture"] & (block["link_density"] <= rules.max_link_density)


def _is_prose(block: Column, rules: BlockRules) -> Column:
    meets_thresholds = (block["chars"] >= rules.min_chars) & (
        block["stop_density"] >= rules.prose_density
    )
    return _is_candidate(block, rules) & meets_thresholds


def _total_chars(blocks: Column) -> Column:
    return F.aggregate(
        blocks, F.lit(0).cast("bigint"), lambda total, block: total + block["chars"]
    )


def _article_depth(prose: Column, min_share: float) -> Column:
    """Return the depth of the headline's innermost ancestor with ``min_share`` of the ``prose``."""
    sizes = F.transform(
        prose, lambda b: F.struct(*[b[n].alias(n) for n in ("kinship", "chars")])
    )

    def expand_scope(acc: Column, block: Column) -> Column:
        remaining_chars = (acc["lacking"] - block["chars"]).alias("lacking")
        expanded = F.struct(block["kinship"].alias("depth"), remaining_chars)
        return F.when(acc["lacking"] > 0, expanded).otherwise(acc)

    initial = F.struct(
        F.lit(0).alias("depth"),
        (float(min_share) * _total_chars(prose)).alias("lacking"),
    )
    return F.aggregate(F.sort_array(sizes, asc=False), initial, expand_scope)["depth"]


def _page_outline(blocks: Column, rules: BlockRules) -> Column:
    """Return whether a page ``has_prose``, its article ``is_marked``, and a fallback ``depth``."""

    def build_outline(prose: Column) -> Column:
        article_chars = _total_chars(F.filter(prose, lambda block: block["in_article"]))
        has_headline = F.exists(
            blocks, lambda block: block["in_article"] & block["is_headline"]
        )
        return F.struct(
            (F.size(prose) > 0).alias("has_prose"),
            (
                has_headline
                | (article_chars > rules.article_share * _total_chars(prose))
            ).alias("is_marked"),
            _article_depth(prose, rules.article_share).alias("depth"),
        )

    return bind(F.filter(blocks, lambda block: _is_prose(block, rules)), build_outline)


def _initial_label(block: Column, outline: Column, rules: BlockRules) -> Column:
    is_far_from_headline = block["kinship"] < outline["depth"]
    is_outside_article = F.when(outline["is_marked"], ~block["in_article"]).otherwise(
        is_far_from_headline
    )
    is_keyword_list = outline["has_prose"] & (
        block["stop_density"] < rules.list_density
    )
    is_copyright = F.when(
        block["chars"] < 2 * rules.min_chars, block["text"].contains("©")
    )
    is_candidate = _is_candidate(block, rules)
    return (
        F.when(block["is_headline"] & (is_candidate | block["in_article"]), GOOD)
        .when(~is_candidate | is_outside_article, BAD)
        .when(~block["in_article"] & is_copyright.otherwise(is_keyword_list), BAD)
        .when(_is_prose(block, rules), GOOD)
        .otherwise(UNDECIDED)
    )


def _first_pass(blocks: Column, rules: BlockRules) -> Column:
    """Add a ``label`` to each block. If none is good, promote the longest undecided blocks."""

    def label_blocks(outline: Column) -> Column:
        return F.transform(
            blocks, lambda b: b.withField("label", _initial_label(b, outline, rules))
        )

    def undecided_length(block: Column) -> Column:
        return F.when(block["label"] == UNDECIDED, block["chars"])

    def promote_if_longest(block: Column, max_length: Column) -> Column:
        label = F.when(undecided_length(block) == max_length, GOOD).otherwise(
            block["label"]
        )
        return block.withField("label", label)

    def apply_fallback(labelled: Column) -> Column:
        has_no_good_block = ~F.exists(labelled, lambda block: block["label"] == GOOD)
        max_length = F.when(
            has_no_good_block, F.array_max(F.transform(labelled, undecided_length))
        )
        return bind(
            max_length,
            lambda length: F.transform(
                labelled, lambda b: promote_if_longest(b, length)
            ),
        )

    return bind(bind(_page_outline(blocks, rules), label_blocks), apply_fallback)


def _propagate_labels(blocks: Column, left: Column, right: Column) -> Column:
    """Return keep flags for the index range (``left``, ``right``] between two decided blocks.

    The run is split at its lowest ``bond``, and each side inherits its decided neighbour's label.
    Ties go to the split point closest to the good neighbour. Page boundaries count as bad.
    """
    keep_left, keep_right = (
        F.get(blocks, i)["label"].eqNullSafe(GOOD) for i in (left, right)
    )
    indices = F.sequence(left + 1, right)

    def score_split(index: Column) -> Column:
        bond = F.coalesce(F.get(blocks, index)["bond"], F.lit(0))
        tiebreaker = F.when(keep_left, index).otherwise(-index)
        return F.struct(bond.alias("bond"), tiebreaker.alias("tie"), index.alias("at"))

    def assign_flags(split_index: Column) -> Column:
        return F.transform(
            indices, lambda i: F.when(i < split_index, keep_left).otherwise(keep_right)
        )

    return bind(F.array_min(F.transform(indices, score_split))["at"], assign_flags)


def _second_pass(blocks: Column) -> Column:
    """Add ``is_kept`` to each block. In-article boilerplate (e.g. ads) does not affect neighbours."""

    def index_if_decided(block: Column, index: Column) -> Column:
        is_inline_boilerplate = block["in_article"] & block["in_furniture"]
        return F.when((block["label"] != UNDECIDED) & ~is_inline_boilerplate, index)

    def compute_keep_flags(run_ends: Column) -> Column:
        def resolve_run(right: Column, run_index: Column) -> Column:
            return _propagate_labels(
                blocks, F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1)), right
            )

        return F.slice(F.flatten(F.transform(run_ends, resolve_run)), 1, F.size(blocks))

    decided_indices = F.array_compact(F.transform(blocks, index_if_decided))
    return F.zip_with(
        blocks,
        bind(F.concat(decided_indices, F.array(F.size(blocks))), compute_keep_flags),
        lambda block, is_good: block.withField(
            "is_kept", is_good & (block["label"] != BAD)
        ),
    )


def _classify_blocks(rules: BlockRules) -> Column:
    with_metrics = F.transform(
        _parse_blocks(F.col("html")), lambda block: _with_block_metrics(block, rules)
    )
    return bind(
        bind(with_metrics, lambda blocks: _first_pass(blocks, rules)), _second_pass
    )


def block_report(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return one row per block with its metrics, first-pass ``label`` and ``is_kept`` flag.

    Useful for debugging why text was kept or dropped. Pages without visible text produce no rows.
    """
    blocks = F.posexplode(_classify_blocks(rules)).alias("block_no", "block")
    return pages.select("page_id", blocks).select("page_id", "block_no", "block.*")


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add or replace ``text`` with the content blocks of ``html``, space-separated in page order.

    Character references are decoded, and runs of Unicode whitespace collapse to one space. Pages
    are parsed in full, even if long or malformed; null, empty and boilerplate-only pages produce an
    empty string. Rows are processed independently, so duplicates are retained with identical
    results. Other columns are preserved, including nulls and conflicting names, and empty input
    produces empty output.
    """
    content_blocks = F.filter(_classify_blocks(rules), lambda block: block["is_kept"])
    return pages.withColumn(
        "text", F.array_join(F.transform(content_blocks, lambda b: b["text"]), " ")
    )

"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a text's middle span to the end.

A model trained on these examples learns to generate text between a given prefix and suffix. Rows
are transformed independently, without a shuffle. Random values are derived from the document id,
so task retries produce the same example.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.arrays import split_batches
from kerbside.llm.text_units import UNIT_STARTS, split_texts
from kerbside.llm.words import or_empty
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_EXAMPLE_SCHEMA = (
    "text string, form string, units bigint, prefix_chars bigint, middle_chars bigint"
)


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for generating fill-in-the-middle examples.

    Attributes:
        unit: split granularity: ``code_point``, ``word`` or ``line``.
        percent: percentage of texts to transform; the rest stay plain.
        suffix_first_percent: percentage of transformed texts that start with the suffix.
        sentinels: the tokens that precede the prefix, the suffix and the middle.
        seed: random seed. Change it to get different splits, e.g. for each epoch.
        batch_bytes: approximate bytes of text per batch; longer texts are processed in segments of
            twice this size. Splitting uses about 30 bytes of memory per unit. Results are unaffected.
    """

    unit: str = "code_point"
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 1
    batch_bytes: int = 256 * 1024

    def __post_init__(self):
        if self.unit not in UNIT_STARTS:
            raise ValueError(f"unit must be among {list(UNIT_STARTS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("a percentage lies between 0 and 100")
        if len(set(self.sentinels)) != 3 or _has_ambiguous_sentinels(self.sentinels):
            raise ValueError(
                "give three sentinels that neither hold nor overlap one another"
            )


def _has_ambiguous_sentinels(sentinels: tuple[str, ...]) -> bool:
    """Return whether a sentinel could match inside another or across a sentinel/text boundary."""
    has_substring = any(
        inner in outer for inner, outer in itertools.permutations(sentinels, 2)
    )
    return has_substring or any(
        second.startswith(first[i:])
        for first, second in itertools.product(sentinels, repeat=2)
        for i in range(1, len(first))
    )


def _random_draws(seed: int) -> list[Column]:
    """Derive four unsigned 32-bit integers from the SHA-256 of the seed and ``doc_id``."""
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), or_empty(F.col("doc_id").cast("string"))), 256
    )
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]


def _choose_format(
    text: Column, rate_draw: Column, order_draw: Column, config: InfillingConfig
) -> Column:
    is_plain = (text == "") | (rate_draw % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    is_suffix_first = order_draw % 100 < config.suffix_first_percent
    return (
        F.when(is_plain, PLAIN)
        .when(is_suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )


def _build_examples(batch: pa.RecordBatch, config: InfillingConfig) -> pa.StructArray:
    """Build examples from a batch with columns ``text``, ``form``, ``first`` and ``second``."""
    draws = np.array([batch["first"], batch["second"]])
    segment_bytes = 2 * config.batch_bytes
    unit_counts, (prefix, middle, suffix) = split_texts(
        batch["text"], config.unit, draws, segment_bytes
    )
    prefix_token, suffix_token, middle_token = (
        token.encode() for token in config.sentinels
    )
    is_plain, is_suffix_first = (
        pc.equal(batch["form"], form) for form in (PLAIN, SUFFIX_FIRST)
    )
    psm_parts = (prefix_token, prefix, suffix_token, suffix)
    spm_parts = (suffix_token, suffix, prefix_token, prefix)
    context = [
        pc.if_else(is_suffix_first, *pair)
        for pair in zip(spm_parts, psm_parts, strict=True)
    ]
    fim_text = pc.binary_join_element_wise(*context, middle_token, middle, b"")

    def count_chars(span: pa.Array) -> pa.Array:
        return pc.if_else(
            is_plain, None, pc.utf8_length(span.view(pa.string())).cast(pa.int64())
        )

    fields = {
        "text": pc.if_else(is_plain, batch["text"].cast(pa.binary()), fim_text).view(
            pa.string()
        ),
        "form": batch["form"],
        "units": pa.array(unit_counts),
        "prefix_chars": count_chars(prefix),
        "middle_chars": count_chars(middle),
    }
    return pa.record_batch(fields).to_struct_array()


def with_infilling(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add or replace ``example``, a struct with the transformed ``text`` and its metadata.

    Two random split points divide the text's ``units`` into a prefix, a middle and a suffix, any of
    which may be empty. ``form`` is ``psm`` or ``spm``, depending on the span order, or ``plain``.
    ``prefix_chars`` and ``middle_chars`` count code points and are null for plain examples.

    Null and empty texts produce an empty plain example, and texts containing a sentinel stay plain,
    so :func:`restore_text` can invert every example. Texts are never truncated. Each input row
    produces one output row: duplicate rows produce identical examples, and all rows with a null id
    use the same random values. Other columns are preserved regardless of name, and empty input
    produces empty output.
    """

    @F.arrow_udf(_EXAMPLE_SCHEMA)
    def apply_infilling(
        text: pa.Array, form: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        table = pa.table(
            {"text": text, "form": form, "first": first_draw, "second": second_draw}
        )
        batches = split_batches(table.to_batches(), config.batch_bytes)
        return pa.concat_arrays([_build_examples(batch, config) for batch in batches])

    first_draw, second_draw, rate_draw, order_draw = _random_draws(config.seed)
    text = or_empty("text")
    form = _choose_format(text, rate_draw, order_draw, config)
    return docs.withColumn(
        "example", apply_infilling(text, form, first_draw, second_draw)
    )


def restore_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text using only an example's ``text`` and ``form``."""
    prefix_token, suffix_token, middle_token = config.sentinels

    def extract_span(start_token: str, end_token: str) -> Column:
        return F.substring_index(F.substring_index(text, end_token, 1), start_token, -1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        middle = F.substring_index(text, middle_token, -1)
        return F.concat(
            extract_span(prefix_token, prefix_end),
            middle,
            extract_span(suffix_token, suffix_end),
        )

    return (
        F.when(form == PREFIX_FIRST, reassemble(suffix_token, middle_token))
        .when(form == SUFFIX_FIRST, reassemble(middle_token, prefix_token))
        .otherwise(text)
    )

"""Generate labelled findings to train a secret scanner when no reviewed data is available.

Rule matches in the corpus are labelled as secrets. To help the network generalise beyond the rules,
synthetic credentials and harmless look-alikes are injected into contexts sampled from the same
corpus. None of the generated strings is a real credential.
"""

import math
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.draws import SEED, random_fraction
from kerbside.llm.secret_rules import (
    CONTEXT_CHARS,
    candidate_places,
    in_context,
    rule_spans,
)
from kerbside.llm.words import or_empty
from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

DEFAULT_EXAMPLE_COUNT = 8_000
FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"

# Template syntax: <name 3 9> expands to 3-9 characters from an alphabet, <name> to one of the listed
# choices, and <word> to a context word cased like the placeholder. Square brackets mark the secret.
_ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "letters": string.ascii_lowercase,
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + string.digits + "!#$%^&*_-",
}
_CHOICES = {
    "private": (
        "password",
        "Password",
        "PASSWORD",
        "pwd",
        "db_pass",
        "passphrase",
        "secret",
    )
    + (
        "client_secret",
        "SECRET_KEY",
        "access_key",
        "private_key",
        "token",
        "auth",
        "credential",
    ),
    "public": (
        "name",
        "id",
        "commit",
        "version",
        "file",
        "user",
        "order",
        "build",
        "Host",
        "ref",
    ),
    "is": ("=", " = ", ": ", '="', ' = "', '": "', "='", " is "),
    "suffix": ("com", "org", "net", "html", "txt", "py"),
}
_SECRET_TEMPLATES = (
    "[ghp_<mixed 36 36>]",
    "[sk_live_<mixed 24 32>]",
    "[xoxb-<digits 11 13>-<mixed 24 24>]",
    "[AIza<mixed 35 35>]",
    "[eyJ<mixed 16 32>.eyJ<mixed 24 60>.<mixed 43 43>]",
    "[<mixed 1 1><base 30 62><mixed 1 1>==]",
    "[<mixed 32 48>]",
    "Bearer [<mixed 20 40>]",
    "<word>://<word>:[<mixed 8 20>]@<word>.<suffix>",
    "<private><is>[<mixed 1 1><typed 7 20><digits 1 1>]",
    "<private><is>[<lower 8 30><digits 1 1>]",
    "<private><is>[<hex 12 40><digits 1 1>]",
    "<private><is>[<Word><word><digits 4 6>]",
)
_NON_SECRET_TEMPLATES = (
    "<hex 8 8>-<hex 4 4>-<hex 4 4>-<hex 4 4>-<hex 12 12>",
    "<digits 2 3>.<digits 1 3>.<digits 1 3>.<digits 1 3>",
    "+1 (<digits 3 3>) <digits 3 3>-<digits 4 4>",
    "<digits 8 19>",
    "20<digits 2 2>-<digits 2 2>-<digits 2 2>",
    "<letters 4 8>.<digits 1 3>@<letters 3 6><digits 0 2>.<letters 4 9>.<suffix>",
    "https://<word>.<suffix>/<word>/<digits 1 6>",
    "<word>/<word>_<digits 1 4>.<suffix>",
    "<word>-<digits 1 1>.<digits 1 2>.<digits 1 2>",
    "<word><Word><Word>",
    "<WORD><WORD>",
    "<WORD>-<Word>-<Word>: <Word>-<digits 1 1>.<digits 1 1>",
    "<word><digits 1 8><letters 0 6>",
    "<lower 8 20>",
    "<upper 8 12>",
    "<public><is><lower 8 20>",
    "<public><is><hex 8 16>",
    "<public><is><Word><word><digits 0 4>",
    "<private><is>$<WORD>_<WORD>",
    "<private><is>self.<word>_<word>",
)
_PLACEHOLDER = re.compile(r"<(\w+)(?: (\d+) (\d+))?>")
_EXAMPLES_PER_CONTEXT = 4


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        name, min_len, max_len = placeholder.groups()
        if name in _ALPHABETS:
            return "".join(
                rng.choices(_ALPHABETS[name], k=rng.randint(int(min_len), int(max_len)))
            )
        if name in _CHOICES:
            return rng.choice(_CHOICES[name])
        apply_case = {"word": str.lower, "Word": str.title, "WORD": str.upper}[name]
        return apply_case(
            rng.choice(words) if words else _fill_template("<letters 3 8>", words, rng)
        )

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _inject_candidates(text: str, rng: random.Random) -> Iterator[tuple]:
    """Insert a filled template at a random offset in ``text`` and yield its labelled candidates."""
    offset = rng.randint(0, len(text))
    context = text[max(0, offset - 4 * CONTEXT_CHARS) : offset + 4 * CONTEXT_CHARS]
    template = rng.choice(
        _SECRET_TEMPLATES if rng.random() < 0.4 else _NON_SECRET_TEMPLATES
    )
    before, _, after = in_context(text, offset, offset)
    before = rng.choice(["", *[before + sep for sep in "    \n"]])
    after = rng.choice(
        ["", *[sep + after for sep in (" ", " ", " ", "\n", '" ', ". ")]]
    )
    marked = _fill_template(template, re.findall("[A-Za-z]{3,12}", context), rng)
    inserted = marked.replace("[", "").replace("]", "")
    for start, end in candidate_places(inserted):
        is_secret = (
            "[" in marked and start < marked.index("]") - 1 and end > marked.index("[")
        )
        finding = in_context(
            before + inserted + after, len(before) + start, len(before) + end
        )
        yield *finding, is_secret, template


def bootstrap_findings(
    docs: DataFrame, num_examples: int = DEFAULT_EXAMPLE_COUNT, seed: int = SEED
) -> DataFrame:
    """Generate about ``num_examples`` labelled findings from a sample of ``docs``.

    Sampling depends only on content. A tenth of the examples have no context, so an empty table
    still produces findings. The ``shape`` column holds the source template, or null for rule
    matches from the corpus.
    """
    doc_count = max(docs.count(), 1)
    examples_per_doc = max(_EXAMPLES_PER_CONTEXT, math.ceil(num_examples / doc_count))
    sample_key = random_fraction(["doc_id", "text"], "secret contexts", seed)
    contexts_df = docs.select(
        or_empty("text"), sample_key.alias("draw"), F.lit(examples_per_doc)
    ).filter(F.col("draw") < num_examples / (examples_per_doc * doc_count))
    empty_context_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit(""), F.lit(float(seed)), F.lit(num_examples // 10)
    )

    def generate_findings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = []
            for text, text_seed, num_templates in zip(*batch.to_pydict().values()):
                value_spans = rule_spans(text, values_only=True)
                rule_findings = (
                    in_context(text, span.start, span.end) for span in value_spans
                )
                findings += [(*finding, True, None) for finding in rule_findings]
                rng = random.Random(text_seed)
                findings += [
                    finding
                    for _ in range(num_templates)
                    for finding in _inject_candidates(text, rng)
                ]
            if findings:
                names = ["before", "candidate", "after", "is_secret", "shape"]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*findings)], names
                )

    return contexts_df.union(empty_context_df).mapInArrow(
        generate_findings, f"{FINDINGS_SCHEMA}, shape string"
    )

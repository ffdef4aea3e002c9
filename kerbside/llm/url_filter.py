"""Allow or block pages by URL using rules, falling back to a model when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.url_model import UrlModel, fit_url_model
from kerbside.llm.words import lower_ascii, or_empty

BLOCK_THRESHOLD = 0.5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching a lowercase ``host`` (including subdomains) and a ``path`` prefix."""

    host: str
    path: str
    blocks: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return lower_ascii(F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page's ``host``, ``path``, longest matching ``rule`` and ``rejected`` flag.

    Block rules take precedence among rules of equal length. ``rule`` and ``rejected`` are null when
    no rule matches. The rules are compiled into a single expression, which scales to hundreds of
    rules but not to a blocklist of millions.
    """
    rule_exprs = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.blocks).alias("rejected")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), not rule.blocks, rule.name)
        )
    ]
    best_match = F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, rejected: boolean>")
    )
    url_parts = url_host("url").alias("host"), url_path("url").alias("path")
    # The generator blocks predicate pushdown, which would otherwise parse the URL once per rule.
    return pages.select("page_id", "url", *url_parts).select(
        "*", F.inline(F.array(best_match))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model scores.

    The matching rule determines the verdict, ``allow`` or ``block``. If no rule matches, a page is
    blocked when its ``block_probability`` is strictly greater than ``block_threshold``. If no
    ``model`` is given, one is fitted to the pages labelled by the rules.

    A null URL, or one without ``://``, has an empty host and path but is still scored, with null
    treated as an empty string. Long URLs are not truncated. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns an empty result.
    """
    labelled_pages = apply_rules(pages, rules)
    model = model or fit_url_model(labelled_pages)
    probability = model.probability(F.col("score"))
    is_blocked = F.coalesce("rejected", probability > block_threshold)
    return model.with_scores(labelled_pages).select(
        *("page_id", "host", "path", "rule"),
        F.when(is_blocked, "block").otherwise("allow").alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )

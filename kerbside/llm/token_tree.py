"""A segment tree that maintains the exact token count of a text as it is edited.

A byte-pair tokenizer first splits text into pre-tokens and never merges across them. Each leaf is a
run of pre-tokens, split only where two adjacent characters force a boundary regardless of context.
A leaf's token count is therefore independent of other leaves, and a boundary remains valid after
any edit that does not touch those two characters.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token always ends where whitespace begins, and where punctuation follows a letter or digit.
_SPLIT_BOUNDARY = re.compile(r"\S(?=[ \t\n])|[^\W_](?=[,.;:!?/、。，])")


@dataclass(frozen=True)
class LeafEncoder:
    """Splits text into leaves of about ``leaf_chars`` characters and counts their tokens."""

    count_tokens: Callable[[str], int]
    leaf_chars: int

    def leaves(self, text: str) -> list[tuple[int, int]]:
        """Return character and token counts per leaf, merging a short tail into the last leaf."""
        leaves, start = [], 0
        while start < len(text):
            boundary = _SPLIT_BOUNDARY.search(
                text, start + self.leaf_chars - 1, len(text) - self.leaf_chars // 2
            )
            end = boundary.end() if boundary else len(text)
            leaves.append((end - start, self.count_tokens(text[start:end])))
            start = end
        return leaves


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a tree in heap layout: node 1 is the root, and node ``n`` sums ``2n`` and ``2n + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


@dataclass
class TokenTree:
    """A ``text`` and its segment tree, stored as per-node sums in ``chars`` and ``tokens``."""

    text: str
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, encoder: LeafEncoder) -> "TokenTree":
        tree = cls(text, [], [])
        tree._lay_out(encoder.leaves(text))
        return tree

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def replace(
        self, start: int, end: int, replacement: str, encoder: LeafEncoder
    ) -> int:
        """Replace ``text[start:end]`` and return the number of characters re-encoded.

        Only the leaves from the character before the edit to the character after it are re-encoded.
        Out-of-range offsets are clamped, and an ``end`` before ``start`` deletes nothing.
        """
        text_length = len(self.text)
        start = min(max(start, 0), text_length)
        end = min(max(end, start), text_length)
        first_leaf, region_start = self._leaf_at(
            max(start - 1, 0) if text_length else -1
        )
        last_leaf, last_leaf_start = self._leaf_at(min(end, text_length - 1))
        region_end = last_leaf_start + self.chars[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:start] + replacement + self.text[end:]

        leaves, num_slots = encoder.leaves(region), last_leaf - first_leaf + 1
        if len(leaves) <= num_slots:
            for node, leaf in enumerate(
                leaves + [(0, 0)] * (num_slots - len(leaves)), first_leaf
            ):
                self._set(node, *leaf)
        else:
            nodes = list(zip(self.chars, self.tokens))
            leaves = (
                nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
            )
            self._lay_out([leaf for leaf in leaves if leaf[0]])
        return len(region)

    def _lay_out(self, leaves: list[tuple[int, int]]) -> None:
        self.chars = _build_sum_tree([chars for chars, _ in leaves])
        self.tokens = _build_sum_tree([tokens for _, tokens in leaves])

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing offset ``place``."""
        node, node_start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= node_start + self.chars[node]:
                node, node_start = node + 1, node_start + self.chars[node]
        return node, node_start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

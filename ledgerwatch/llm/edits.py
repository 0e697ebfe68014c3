"""Token counts of edited documents, re-encoding only what an edit touches.

A document keeps a segment tree over its text.  A leaf covers a run of words with the white space
after them and holds its length and token count; inner nodes hold sums.  An edit re-encodes the
leaves it touches, with one character of context on either side, and updates the sums above them.
This is exact for tokenizers that split at white space before merging.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerwatch.llm.columns import TEXT, with_computed
from ledgerwatch.llm.encoding import WordEncoder, word_encoder
from ledgerwatch.llm.words import text_bytes

LEAF_WORDS = 32
_TREE = pa.struct([("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
_TREE_COLUMN = "tree struct<chars: array<bigint>, tokens: array<bigint>>"
_RESULT = "n_tokens bigint, n_tokens_before bigint, n_edits int, chars_encoded bigint, edited_text string, " + _TREE_COLUMN


def _sums(leaves: np.ndarray) -> np.ndarray:
    """A tree as an array: node ``i`` has the children ``2i`` and ``2i + 1``, leaves fill the second half."""
    half = 1 << max(0, int(len(leaves) - 1).bit_length())
    tree = np.zeros(2 * half, np.int64)
    tree[half:half + len(leaves)] = leaves
    while half > 1:
        tree[half // 2:half] = tree[half:2 * half:2] + tree[half + 1:2 * half:2]
        half //= 2
    return tree


class TokenTree:
    """The segment tree of one text: character and token counts per node."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    def find(self, position: int) -> tuple[int, int]:
        """The leaf node that holds a character position (the last filled one at the end), and its first character."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, node: int, chars: int, tokens: int) -> None:
        """Set a leaf and add the difference to every node above it."""
        dc, dt = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += dc
            self.tokens[node] += dt
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, encoder: WordEncoder) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; returns the new text and the characters re-encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, a = self.find(max(start - 1, 0))
        last, b = self.find(end)
        b += int(self.chars[last])
        region = text[a:start] + inserted + text[end:b]
        count = len(encoder.tokenizer.encode(region, add_special_tokens=False).ids)
        self.put(first, len(region), count)
        for node in range(first + 1, last + 1):
            if self.chars[node]:
                self.put(node, 0, 0)
        return text[:start] + inserted + text[end:], len(region)


def build_trees(column: pa.Array, encoder: WordEncoder) -> list[TokenTree]:
    """The tree of every text of a column (null: as empty)."""
    data, bounds = text_bytes(column)
    starts, counts = encoder.counts(data, bounds)
    cut = np.searchsorted(starts, bounds)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    tokens = np.concatenate([[0], np.cumsum(counts)])
    trees = []
    for i, (a, b) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
        leaves = np.arange(a, b, LEAF_WORDS) if b > a else np.array([a])
        edges = np.concatenate([[bounds[i]], starts[leaves[1:]], [bounds[i + 1]]])
        trees.append(TokenTree(_sums(np.diff(chars[edges])), _sums(np.diff(tokens[np.append(leaves, b)]))))
    return trees


def with_token_trees(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the column ``tree`` to rows with a ``text``: its segment tree, whose node 1 has the totals."""
    def run(rows: pa.RecordBatch) -> list[pa.Array]:
        return [_as_array(build_trees(rows.column(TEXT), word_encoder(tokenizer_path)))]

    return with_computed(documents, [c for c in documents.columns if c != "tree"], _TREE_COLUMN, run)


def apply_edits(versions: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and ``tree`` and count tokens again.

    Rows without a column ``tree`` get the tree of their ``text`` in the same pass.
    ``edits`` is an array of ``struct<start: int, removed: int, inserted: string>`` with character
    positions in the text as the edits before left it; positions beyond the text mean its end.  Null
    edits, null texts and null fields count as none, empty and zero.  Replaces ``text``, ``tree`` and
    ``edits`` with ``n_tokens``, ``n_tokens_before``, ``n_edits``, ``chars_encoded``, ``edited_text`` and
    the new ``tree``; other columns stay.
    """
    stored_trees = "tree" in versions.columns

    def run(rows: pa.RecordBatch) -> list[pa.Array]:
        encoder, out, trees = word_encoder(tokenizer_path), [], []
        before_edits = [TokenTree(np.array(t["chars"]), np.array(t["tokens"])) for t in rows.column("tree").to_pylist()] \
            if stored_trees else build_trees(rows.column(TEXT), encoder)
        for text, tree, edits in zip(rows.column(TEXT).to_pylist(), before_edits, rows.column("edits").to_pylist()):
            text, before, encoded = text or "", int(tree.tokens[1] if len(tree.tokens) > 1 else 0), 0
            edits = [e for e in edits or [] if e]
            for e in edits:
                text, n = tree.edit(text, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", encoder)
                encoded += n
            out.append((int(tree.tokens[1]), before, len(edits), encoded, text))
            trees.append(tree)
        columns = list(zip(*out)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string())
        return [*[pa.array(c, k) for c, k in zip(columns, kinds)], _as_array(trees)]

    replaced = {"text", "tree", "edits", *StructType.fromDDL(_RESULT).names}
    return with_computed(versions, [c for c in versions.columns if c not in replaced], _RESULT, run,
                         using=["tree", "edits"] if stored_trees else ["edits"])


def _as_array(trees: list[TokenTree]) -> pa.Array:
    return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE)

"""Alignment of two tokenizers over a corpus: which ids of one stand for which ids of the other.

Both tokenizers cut the same bytes.  Where a token of each ends, a group ends; the tokens of a group
are linked.  Common ends are found by a galloping intersection of the two lists of ends.

Counting links over the corpus and looking the counts up again would send every link of every document
twice.  So documents are read in blocks, each with a table of its distinct links: only these tables
are counted together, and each block gets back the counts it asked for.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.words import slices
from ledgerwatch.session import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary splits text before merging."""
SLICE_BYTES = 1 << 19
"""Bytes of text encoded and aligned at once."""
BLOCK_LINKS = 2_000_000
"""Links of whole documents that share one table of distinct links."""
MOST_WORDS = 500_000
"""Words whose ids a worker keeps; it starts anew beyond that, which changes no result."""

_ID_BITS = 20
_LARGE_GROUP = 4096
_SPACED = re.compile(r" *[^ ]+| +$")
_SAFE = re.compile(r"(?<=\w) (?=\w)")
_FIELDS = [("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
           ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
           ("link_at", pa.list_(pa.int32())), ("link_n", pa.list_(pa.int32())),
           ("at", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int32())]
_SCHEMA = pa.schema(_FIELDS)
_TABLE = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
          "link_at array<int>, link_n array<int>, at int, a int, b int, n_docs int")


def _runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...`` with ``counts[i]`` numbers for each ``i``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


class ByteTokens:
    """Encodes with a byte-level vocabulary file of the ``tokenizers`` library, special tokens read as text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        special = {t["content"] for t in model["added_tokens"]}
        # Printable bytes stand for themselves; the others have the characters from 256 on, in order.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        chars = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(chars[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for t, i in ranks.items():
            self.tokens[i] = t
        self.lengths = np.array([len(t) for t in self.tokens])
        # The ids of such a vocabulary rise in the order of its merges.
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a space and the text; None when they do not spell it."""
        text = " " + text
        ids = self.encoding.encode_ordinary(text)
        return np.array(ids, np.int64) if self.encoding.decode_bytes(ids) == text.encode() else None


class PieceTokens:
    """Encodes with a ``sentencepiece`` model, each distinct word once.

    No piece may hold a space after another character: then no merge crosses the start of a word, and the ids
    of a text are those of its words.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{path} has pieces that reach over the end of a word")
        self.tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                       for p in pieces]
        self.lengths = np.array([len(t) for t in self.tokens])
        # A last single space is a piece of its own, which the model gives for no text by itself.
        self.space = {"": [self.model.piece_to_id("▁")]}
        self.known: dict[str, list[int] | None] = dict(self.space)

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > MOST_WORDS:
            self.known, new = dict(self.space), [w for w in words if w]
        for w, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.known[w] = ids if b"".join([self.tokens[i] for i in ids]) == (" " + w).encode() else None

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of the text, before which the model puts a space; None when they do not spell it."""
        if "  " in text or text[:1] in ("", " ") or text[-1] == " ":
            words = [w[1:] for w in _SPACED.findall(" " + text)]
        else:
            words = text.split(" ")
        if not self.known.keys() >= (distinct := set(words)):
            self._learn(distinct)
        found = list(map(self.known.__getitem__, words))
        return None if None in found else np.array(list(itertools.chain.from_iterable(found)), np.int64)


@functools.lru_cache(maxsize=2)
def _encoders(a_path: str, b_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(a_path), PieceTokens(b_path)


def _places(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For each value of a rising list, the first place in another whose value is not below it.

    Every fourth value is placed first.  The others go on from there in steps of 1, 2, 4, ... and halve
    the last step; all values take their steps together.
    """
    n = len(long)
    low = np.repeat(_places(short[::4], long), 4)[:len(short)] if len(short) > 4 else np.zeros(len(short), np.int64)
    high, step = low.copy(), 1
    open_ = np.flatnonzero(low < n)
    open_ = open_[long[low[open_]] < short[open_]]
    while len(open_):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, n)
        open_ = open_[high[open_] < n]
        open_ = open_[long[high[open_]] < short[open_]]
        step *= 2
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        below = long[middle] < short[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


def gallop(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two rising lists share, in either list; quickest when the first is the shorter."""
    at = _places(short, long)
    inside = np.flatnonzero(at < len(long))
    found = inside[long[at[inside]] == short[inside]]
    return found, at[found]


def _segments(text: str, most: int = SLICE_BYTES) -> Iterator[str]:
    """Cut a long text before single spaces between word characters, where no token of either side crosses.

    Joined with spaces, the parts give the text again.
    """
    first = 0
    while len(text) - first > most:
        cut = _SAFE.search(text, first + most)
        if not cut:
            break
        yield text[first:cut.start()]
        first = cut.end()
    yield text[first:]


def _encoded(encoder: ByteTokens | PieceTokens, text: str) -> np.ndarray | None:
    parts = [encoder.encode(s) for s in _segments(text)]
    return None if any(p is None for p in parts) else np.concatenate(parts)


def _numerals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal text of the numbers below ``n`` in the first seven bytes of 64-bit cells, and its length."""
    digits = [str(i) for i in range(n)]
    cells = np.frombuffer("".join(d.rjust(7, "\0") + "\0" for d in digits).encode(), "<u8")
    return cells, np.array([len(d) for d in digits])


class Aligned:
    """The aligned texts of a slice: ids end to end, tokens and groups per text, and group sizes."""

    numerals = _numerals(0)

    def __init__(self, texts: list[str | None], a: ByteTokens, b: PieceTokens):
        ids_a, ids_b = [], []
        for text in texts:
            x, y = (_encoded(a, text), _encoded(b, text)) if text else (None, None)
            if x is None or y is None:
                x = y = np.zeros(0, np.int64)
            ids_a.append(x)
            ids_b.append(y)
        most = max(len(a.tokens), len(b.tokens))
        if len(self.numerals[0]) < most:
            Aligned.numerals = _numerals(most)
        self.a, self.b = np.concatenate(ids_a), np.concatenate(ids_b)
        self.a_bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids_a])])
        self.b_bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids_b])])
        # Ends count on over the texts of the slice, so one intersection serves them all.
        ends_a, ends_b = np.cumsum(a.lengths[self.a]), np.cumsum(b.lengths[self.b])
        if len(ends_a) <= len(ends_b):
            at_a, at_b = gallop(ends_a, ends_b)
        else:
            at_b, at_a = gallop(ends_b, ends_a)
        self.a_ends, self.b_ends = at_a + 1, at_b + 1
        self.a_sizes, self.b_sizes = np.diff(self.a_ends, prepend=0), np.diff(self.b_ends, prepend=0)
        self.group_bounds = np.searchsorted(self.a_ends, self.a_bounds, side="right")

    def written(self) -> list[bytes]:
        """Each text's groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
        ids = np.empty(len(self.a) + len(self.b), np.int64)
        marks = np.full(len(ids), ord(","), np.uint64)
        a_at = np.arange(len(self.a)) + np.repeat(self.b_ends - self.b_sizes, self.a_sizes)
        b_at = np.arange(len(self.b)) + np.repeat(self.a_ends, self.b_sizes)
        ids[a_at], ids[b_at] = self.a, self.b
        marks[a_at[self.a_ends - 1]] = ord("|")
        marks[b_at[self.b_ends - 1]] = ord(";")
        cells, lengths = self.numerals
        out = (cells[ids] | marks << np.uint64(56)).tobytes().translate(None, b"\0")
        ends = np.concatenate([[0], np.cumsum(lengths[ids] + 1)])[self.a_bounds + self.b_bounds]
        return [out[s:max(s, e - 1)] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct links of each text in rising order, as ``text << 40 | a << 20 | b``, and how often each occurs."""
        group_text = np.repeat(np.arange(len(self.a_bounds) - 1), np.diff(self.group_bounds)) << 2 * _ID_BITS
        small = self.a_sizes * self.b_sizes <= _LARGE_GROUP
        # Every token of one side with all tokens of the other side of its group.
        a_group = np.repeat(np.arange(len(self.a_sizes)), self.a_sizes)
        take = np.flatnonzero(small[a_group])
        group = a_group[take]
        other = self.b[_runs((self.b_ends - self.b_sizes)[group], self.b_sizes[group])]
        keys, counts = np.unique(
            np.repeat(group_text[group] | self.a[take] << _ID_BITS, self.b_sizes[group]) | other, return_counts=True)
        if small.all():
            return keys, counts
        all_keys, all_counts = [keys], [counts]
        for g in np.flatnonzero(~small).tolist():  # repeated ids of a large group are counted before they are paired
            x, n_x = np.unique(self.a[self.a_ends[g] - self.a_sizes[g]:self.a_ends[g]], return_counts=True)
            y, n_y = np.unique(self.b[self.b_ends[g] - self.b_sizes[g]:self.b_ends[g]], return_counts=True)
            all_keys.append((group_text[g] | x[:, None] << _ID_BITS | y).ravel())
            all_counts.append((n_x[:, None] * n_y).ravel())
        keys, back = np.unique(np.concatenate(all_keys), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, back, np.concatenate(all_counts))
        return keys, counts


class _Block:
    """Documents that share a table of distinct links."""

    def __init__(self, number: int):
        self.number, self.rows, self.keys, self.counts, self.n_links = number, [], [], [], 0

    def add(self, doc_ids: pa.Array, aligned: Aligned) -> None:
        keys, counts = aligned.links()
        text = keys >> 2 * _ID_BITS
        bounds = np.searchsorted(text, np.arange(len(doc_ids) + 1))
        written = [hashlib.sha256(w).hexdigest() if w else "" for w in aligned.written()]
        total = np.concatenate([[0], np.cumsum(counts)])
        self.rows.append(pa.RecordBatch.from_arrays([
            pa.array(np.full(len(doc_ids), self.number)), doc_ids, pa.array(np.diff(aligned.a_bounds)),
            pa.array(np.diff(aligned.b_bounds)), pa.array(np.diff(aligned.group_bounds)),
            pa.array(np.diff(total[bounds])), pa.array(written, pa.string()), pa.array(np.diff(bounds))],
            names=[*_SCHEMA.names[:7], "_n"]))
        self.keys.append(keys & ((1 << 2 * _ID_BITS) - 1))
        self.counts.append(counts)
        self.n_links += len(keys)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The rows of the documents, then the distinct links with the number of documents that hold them."""
        distinct, at, n_docs = np.unique(np.concatenate(self.keys), return_inverse=True, return_counts=True)
        at, counts, done = at.astype(np.int32), np.concatenate(self.counts).astype(np.int32), 0
        for rows in self.rows:
            bounds = np.concatenate([[0], np.cumsum(rows.column("_n").to_numpy())])
            part, offsets = slice(done, done + int(bounds[-1])), pa.array(bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[part])) for x in (at, counts)]
            yield _batch(rows.num_rows, dict(zip(_SCHEMA.names, [*rows.columns[:7], *lists])))
            done += int(bounds[-1])
        low = (1 << _ID_BITS) - 1
        yield _batch(len(distinct), {
            "block": np.full(len(distinct), self.number), "at": np.arange(len(distinct)), "a": distinct >> _ID_BITS,
            "b": distinct & low, "n_docs": n_docs})


def _batch(n: int, columns: dict) -> pa.RecordBatch:
    """A batch of the stored table, null in the columns that are not given."""
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, f.type) if f.name not in columns else pa.array(columns[f.name]).cast(f.type) for f in _SCHEMA],
        schema=_SCHEMA)


def _with_counts(documents: pa.Table, links: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of the links of each document of a block."""
    order = np.argsort(links.column("at").to_numpy())
    total, best = (links.column(c).to_numpy()[order] for c in ("total", "best"))
    sums = []
    for at, n in zip(documents.column("link_at"), documents.column("link_n")):
        at, n = at.values.to_numpy(), n.values.to_numpy().astype(np.int64)
        sums.append((int((n * best[at]).sum()), int((n * total[at]).sum())))
    best_sum, total_sum = zip(*sums)
    kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (kept.append_column("n_best", pa.array(best_sum, pa.int64())).append_column("count_sum", pa.array(total_sum, pa.int64()))
            .append_column("groups_sha256", documents.column("groups_sha256")))


def linked_tokens(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align both tokenizers in every text; one row a document, and one for each distinct link of a block.

    Columns of the other kind of row are null.  ``link_at`` holds the places of a document's links in the
    table of its ``block`` and ``link_n`` how often each occurs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _encoders(a_path, b_path)
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                block.add(rows.column("doc_id"), Aligned(rows.column("text").to_pylist(), a, b))
                if block.n_links >= BLOCK_LINKS:
                    yield from block.batches()
                    block = _Block(block.number + 1)
        if block.rows:
            yield from block.batches()

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return stored(rows.mapInArrow(run, _TABLE), "alignment")


def link_counts(linked: DataFrame) -> DataFrame:
    """How many documents hold each pair of ids linked: ``a, b, total``, and whether it is the ``best`` of its ``a``."""
    counts = linked.where("at is not null").groupBy("a", "b").agg(F.sum("n_docs").alias("total"))
    # An id has at most as many partners as the other vocabulary has ids.
    return counts.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("a")))


def aligned_documents(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Group the tokens of both tokenizers in each text, and weigh its links by their counts over all documents.

    ``a_path`` is a byte-level vocabulary of the ``tokenizers`` library, ``b_path`` a ``sentencepiece`` model;
    both see the text after a space.  A text has no tokens, and zeros throughout, when it is null or empty or
    when the tokens of either side do not spell it exactly.  Rows that share an id count one by one; other
    columns are ignored.
    """
    linked = linked_tokens(documents, a_path, b_path)
    table = linked.where("at is not null").select(F.col("block").alias("of_block"), "at", "a", "b")
    answers = table.join(link_counts(linked), ["a", "b"]).select("of_block", "at", "total", "best")
    rows = linked.where("at is null").drop("at", "a", "b", "n_docs")
    return (rows.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        _with_counts, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                      "count_sum bigint, groups_sha256 string"))

"""Token alignment against a plain restatement, on made-up texts with odd cases among them."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerwatch.llm import alignment
from ledgerwatch.llm.alignment import ByteTokens, PieceTokens, aligned_documents, gallop
from ledgerwatch.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, n_a string, block string"


def _texts():
    r = random.Random(5)
    words = ["the", "risk", "Straße", "naïve", "x1", "don't", "中文", "🙂", "a-b", "line\nbreak", "  ", "\t", "transaction"]
    made = [" ".join(r.choice(words) for _ in range(r.randint(1, 60))) for _ in range(25)]
    odd = [None, "", " ", "  ", "end ", " start", "a  b   c ", "\n", "x \n  y", "<|endoftext|> </s>", "▁a ▁", "áe",
           "a" * 3000, " " * 500 + "b", "word " * 2000]
    return made + odd + made[:3]


def _restated(texts):
    """Every count by walking both token lists side by side."""
    a_path, b_path = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = ByteTokens(a_path).tokens, PieceTokens(b_path).tokens
    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        spelled = (" " + (text or "")).encode()
        if b"".join(a_bytes[i] for i in a) != spelled or b"".join(b_bytes[i] for i in b) != spelled:
            a = b = []
        groups, x, y, ahead, rest = [], [], [], 0, list(b)
        for i in a:
            x.append(i)
            ahead += len(a_bytes[i])
            while rest and ahead >= len(b_bytes[rest[0]]):
                ahead -= len(b_bytes[rest[0]])
                y.append(rest.pop(0))
                if not ahead:
                    break
            if not ahead:
                groups.append((x, y))
                x, y = [], []
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        counts.update(links.keys())
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for n_a, n_b, groups, links in found:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (n_a, n_b, len(groups), sum(links.values()),
               sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("limits", [{}, {"SLICE_BYTES": 50, "BLOCK_LINKS": 40, "MOST_WORDS": 20, "_LARGE_GROUP": 1}])
def test_aligned_documents(spark, monkeypatch, limits):
    # Small limits cut texts into parts, blocks into single texts, and treat every group as a large one.
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    texts = _texts()
    if limits:
        a, b = ByteTokens(tokenizer_path("byte_bpe_50k.json")), PieceTokens(tokenizer_path("piece_bpe_32k.model"))
        aligned = alignment.Aligned(texts, a, b)
        got = list(zip(np.diff(aligned.a_bounds).tolist(), np.diff(aligned.b_bounds).tolist(),
                       [hashlib.sha256(w).hexdigest() if w else "" for w in aligned.written()]))
        assert got == [(r[0], r[1], r[6]) for r in _restated(texts)]
        keys, counts = aligned.links()
        owner = keys >> 40
        assert [int(counts[owner == i].sum()) for i in range(len(texts))] == [r[3] for r in _restated(texts)]
        return
    documents = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    rows = aligned_documents(documents, *paths).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == dict(enumerate(_restated(texts)))
    assert aligned_documents(documents.limit(0), *paths).count() == 0


def test_gallop_finds_every_shared_value():
    r = random.Random(1)
    for _ in range(300):
        x, y = (np.array(sorted(r.sample(range(500), r.choice([0, 1, 5, 60, 300]))), np.int64) for _ in range(2))
        at_x, at_y = gallop(x, y)
        assert x[at_x].tolist() == y[at_y].tolist() == sorted(set(x.tolist()) & set(y.tolist()))

"""Corpus operators against plain restatements, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import packing, repeats, vectors
from ledgerwatch.llm.contamination import contained_items
from ledgerwatch.llm.edits import apply_edits, with_token_trees
from ledgerwatch.llm.jaccard import jaccard_classes
from ledgerwatch.llm.mixing import mix_sources
from ledgerwatch.llm.queries import tokenizer_path
from ledgerwatch.llm.repeats import remove_repeats
from ledgerwatch.llm.revisits import canonical_url, resolve_revisits
from ledgerwatch.llm.statistics import with_statistics
from ledgerwatch.llm.suffixes import suffix_array
from ledgerwatch.llm.quality import fit_rules
from ledgerwatch.llm.toxicity import fit_toxicity, score_toxicity
from ledgerwatch.llm.vectors import near_vectors

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCUMENTS = "doc_id long, text string, source string, size string, n string"


def _texts(seed=1, n=60):
    """Made-up texts: random words, near copies, repeats, null, empty, blank, one word, long."""
    r = random.Random(seed)
    words = [f"w{i}" if i % 7 else f"É{i}" for i in range(4000)]
    base = [[r.choice(words) for _ in range(r.randint(1, 120))] for _ in range(n)]
    for i in range(0, n, 3):
        copy = base[i][:]
        copy[r.randrange(len(copy))] = "changed"
        base.append(copy)
    texts = [" ".join(x) for x in base] + [None, "", " \n\t", "one", "One", base and " ".join(base[0] * 300)]
    return texts + texts[:3]


def _documents(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def _set(text, k):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def _groups(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_copies(spark):
    texts = _texts()
    sets = [_set(t, 4) for t in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r for r in jaccard_classes(_documents(spark, texts)).collect()}
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == \
        {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, _groups(len(sets), linked)))}
    assert jaccard_classes(_documents(spark, texts).limit(0)).count() == 0


def test_benchmark_items(spark):
    texts = _texts(2)
    items = [" ".join(texts[i].split()[:40]).upper() for i in range(12)] + ["one", None, "", texts[3] + " and more"]
    want = set()
    for i, item in enumerate(items):
        q = _set(item, 5)
        want |= {(d, i) for d, t in enumerate(texts) if q and len(q & _set(t, 5)) >= 0.8 * len(q)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = contained_items(_documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)
    assert contained_items(_documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_inside_long_documents(spark):
    texts = _texts(2)
    words = [WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    items = [" ".join(words[i][i % 3:i % 3 + 1 + i % 5]) for i in range(20)] + ["nowhere", "w1 nowhere"]
    want = {(d, i) for i, item in enumerate(items) for d, w in enumerate(words)
            if (n := len(item.split())) and any(w[p:p + n] == item.split() for p in range(len(w) - n + 1))}
    got = contained_items(_documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packed_ids(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 70_001).astype(np.uint32)
    data = packing.pack(ids, width)
    assert len(data) == (len(ids) * width + 7) // 8
    for first, count in ((0, len(ids)), (12_345, 678), (70_000, 1), (5, 0)):
        assert (packing.unpack(data, width, first, count) == ids[first:first + count]).all()


def test_token_files(spark, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = [*_texts(3), "Don't <|endoftext|> stop ΣΑΣ é x", "a<|endoftext|>b <|ENDOFTEXT|> A a"]
    path = os.path.join(scratch, "tokens")
    packing.write_tokens(_documents(spark, texts), tokenizer_path(), path)
    got = {r["doc_id"]: r for r in packing.read_documents(spark, path).collect()}
    stream = []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (len(stream), len(ids), zlib.crc32(ids.tobytes()))
        stream += ids.tolist()
    assert packing.read_ids(spark, path, 100, 500).tolist() == stream[100:600]


def test_mix(spark):
    texts = _texts(4, 400)
    rows = mix_sources(_documents(spark, texts)).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and len(rows) == len(texts)
    total = sum(sizes.values())
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert all(r["taken"] <= 2 * r["size"] for r in own) and own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    again = mix_sources(_documents(spark, texts).repartition(5)).collect()
    assert {r["doc_id"]: r["taken"] for r in rows} == {r["doc_id"]: r["taken"] for r in again}


def test_edited_counts_equal_full_encoding(spark):
    from tokenizers import Tokenizer

    tokenizer, r, texts = Tokenizer.from_file(tokenizer_path()), random.Random(5), _texts(5)
    rows = [(i, t, [(r.randint(0, len(t or "") + 3), r.choice([0, 1, 9, 400]), r.choice([None, "", "x", " two words "]))
                    for _ in range(r.randint(0, 6))] or None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, removed: int, inserted: string>>")
    for row in apply_edits(with_token_trees(df, tokenizer_path()), tokenizer_path()).collect():
        text = texts[row["doc_id"]] or ""
        for start, removed, inserted in rows[row["doc_id"]][2] or []:
            text = text[:start] + (inserted or "") + text[start + removed:]
        assert row["edited_text"] == text
        assert row["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_suffixes_ordered_as_deep_as_asked():
    """Strings that first differ after 900 bytes."""
    r = random.Random(10)
    text = b"".join(b"ba" * 450 + bytes([r.choice(b"cdef")]) + b"\x01" for _ in range(12)) + b"\x00"
    order = suffix_array(np.frombuffer(text, np.uint8), 1000)
    found = [text[p:p + 1000] for p in order.tolist()]
    assert sorted(order.tolist()) == list(range(len(text))) and found == sorted(found)


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 50])
def test_removed_repeats(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    texts = [*_texts(9), "ab" * 90, "x" + "ab" * 60, "é" * 40, "y" + "é" * 30]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = {data[p:p + 50] for p in range(len(data) - 49)}
        gone = [any(data[p:p + 50] in seen for p in range(max(0, q - 49), min(q, len(data) - 50) + 1)) for q in range(len(data))]
        spans = sum(g and not (q and gone[q - 1]) for q, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        seen |= own
    got = remove_repeats(_documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == want
    assert remove_repeats(_documents(spark, texts).limit(0)).count() == 0


def test_near_vectors(spark):
    r = np.random.default_rng(6)
    x = r.standard_normal((120, 16)).astype(np.float32)
    x[60:100] = x[:40] + r.standard_normal((40, 16)).astype(np.float32) * 0.3
    x[100:110] = x[0]
    rows = [(i, v.tolist(), int(i % 2) if i < 60 else int((i - 60) % 2)) for i, v in enumerate(x)]
    rows += [(120, None, 0), (121, [0.0] * 16, 0), (122, [float("nan")] * 16, 0), (123, x[0].tolist(), None),
             (124, [None] * 16, 0), (125, [], 0), (126, [1.0, 2.0], 0)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = [(a, b) for a in range(120) for b in range(a) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    links = np.bincount(np.array(linked).ravel(), minlength=len(rows)).tolist()
    got = {g["vec_id"]: g for g in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    for i, root in enumerate(_groups(len(rows), linked)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links[i], root, root == i)


@pytest.mark.parametrize("least", [0.93, 0.9995])
def test_near_vectors_in_bounded_tasks(spark, monkeypatch, least):
    """A label of many tiles: no task gets more than two of them, and no link is lost or counted twice."""
    r = np.random.default_rng(7)
    x = r.standard_normal((600, 16))
    x[300:] = x[r.integers(0, 150, 300)] + r.standard_normal((300, 16)) * np.sqrt(1 - least) * 0.8
    monkeypatch.setattr(vectors, "TILE_BYTES", 50 * 16 * 8)
    links = vectors._links

    def checked(least):
        compute = links(least)

        def run(table):
            assert table.num_rows <= 160, table.num_rows
            return compute(table)
        return run

    monkeypatch.setattr(vectors, "_links", checked)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = np.nonzero(np.tril(unit @ unit.T >= least, -1))
    assert len(a) > 100
    n_links = np.bincount(np.concatenate([a, b]), minlength=len(x)).tolist()
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {g["vec_id"]: (g["n_links"], g["component_id"]) for g in near_vectors(df, least).collect()}
    assert got == {i: (n_links[i], root) for i, root in enumerate(_groups(len(x), list(zip(a.tolist(), b.tolist()))))}


def test_revisits(spark):
    """Captures made up for the test."""
    def h(**values):
        return [(k.replace("_", "-"), v) for k, v in values.items()]

    rows = [(1, "http://www.Site.org:80/a?b=2&a=1#x", 10, "response", 200, h(ETag='"1"', Content_Type="text/html", Age="0")),
            (2, "https://site.org/a?a=1&b=2", 20, "revisit", 304, h(etag='W/"1"', Content_Type="none", age="7")),
            (3, "site.org/a?a=1&b=2", 10, "revisit", 304, h(ETag='"1"')),
            (4, "site.org/a?a=1&b=2", 30, "revisit", 304, h(ETag='"2"')),
            (5, None, 30, "revisit", 304, None), (6, "site.org/a?a=1&b=2", 25, "response", 500, None)]
    df = spark.createDataFrame(rows, "record_id long, url string, fetched long, kind string, status int, "
                                     "headers array<struct<name: string, value: string>>")
    got = {r["record_id"]: r for r in resolve_revisits(df.withColumn("fetched", F.timestamp_seconds("fetched"))).collect()}
    assert {i: (r["response_id"], r["outcome"]) for i, r in got.items()} == {
        2: (1, "resolved"), 3: (None, "no_response"), 4: (1, "changed"), 5: (None, "no_response")}
    assert {(x["name"], x["value"]) for x in got[2]["headers"]} == {("Content-Type", "text/html"), ("etag", 'W/"1"'), ("age", "7")}
    assert df.select(canonical_url(F.lit("")).alias("u")).first()["u"] is None


def test_learned_scores(spark):
    """Texts made up for the test: symbols mark poor ones, one word and its forms mark rude ones."""
    r = random.Random(8)
    rows = []
    for i in range(600):
        words = [f"w{r.randrange(300)}" for _ in range(r.randint(5, 60))]
        poor, rude = i % 4 == 0, i % 5 == 0
        if rude:
            words[r.randrange(len(words))] = f"grumble{r.randrange(50)}."
        rows.append((i, " ".join(w + "%%$" if poor else w for w in words), int(not poor), int(rude)))
    df = spark.createDataFrame(rows, "doc_id long, text string, good int, rude int")
    learn, held = df.where("doc_id % 3 > 0"), df.where("doc_id % 3 = 0")
    rules = fit_rules(with_statistics(learn.withColumnRenamed("good", "label"), ["label"]))
    assert with_statistics(held, ["good"]).where((rules.score() >= 0.5).cast("int") != F.col("good")).count() == 0
    model = fit_toxicity(learn.select("text", F.col("rude").alias("label")))
    scored = score_toxicity(held, model, ["rude"])
    assert scored.where((F.col("score") >= 0.5).cast("int") != F.col("rude")).count() <= 4
    assert scored.where("rude = 1 and not exists(toxic_sentences, s -> s.text like '%grumble%')").count() <= 4
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    assert all(0 <= r["score"] <= 1 for r in score_toxicity(odd, model, []).collect())
    assert fit_toxicity(learn.select("text", F.lit(0).alias("label"))).bias < 0
    assert with_statistics(odd, []).select(rules.score().alias("s")).where("s between 0 and 1").count() == 2
    assert pa.array([None, ""], pa.string()).null_count == 1


def test_pipeline_on_odd_documents(spark, odd_dir):
    """Every stage works on what the one before it kept, on tables with nulls and copies."""
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    extra = spark.createDataFrame([(None, None, None, None, None), (None, "one two three", "en", "s", 3)], docs.schema)
    docs, counts = docs.unionByName(extra), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert 0 < counts[2] <= counts[1] <= counts[0]
    assert docs.where("doc_id is null").count() == 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert tokens.count() == counts[3]


def test_scores_need_free_names(spark):
    with pytest.raises(ValueError, match="n_words"):
        with_statistics(spark.createDataFrame([("a b", 1)], "text string, n_words int"), ["n_words"])

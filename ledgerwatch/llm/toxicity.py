"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A sentence is toxic with the chance ``sigmoid(bias + weights of its words and their beginnings)``; a document is toxic
when any of its sentences is (noisy-or).  Training sees labels of whole documents only, and scoring
points at the sentences that made a document toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.columns import TEXT, with_computed
from ledgerwatch.llm.words import NO_LETTER, located_words, slices, text_bytes, word_starts
from ledgerwatch.session import stored

MOST_LABELS = 12_000
"""Labelled documents used for fitting, chosen by a hash of their id."""
MOST_FEATURES = 20_000
"""Features that get a weight: those that tell toxic documents of the sample apart best."""
PREFIXES = (4, 5, 6, 7)
"""Word beginnings of these many bytes are features too, so that forms of a word share a weight."""

_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True


@dataclass
class SentenceModel:
    """Weights of features (by the feature's hash, ascending) and the bias of a sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_features(data: np.ndarray,
                      bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes with the sentence of each, and per sentence its text and first byte.

    Sentences end at ``. ! ?`` or a line end; those without words do not count.
    """
    hashes, starts, lengths = located_words(data, bounds, NO_LETTER)
    if not len(hashes):
        return hashes, starts, starts, starts
    owner = np.searchsorted(bounds, starts, side="right") - 1
    mark = np.cumsum(_END[data])[starts] + owner
    first = np.flatnonzero(np.concatenate([[True], mark[1:] != mark[:-1]]))
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(hashes))))
    beginnings = [word_starts(data, starts, lengths, n) for n in PREFIXES]
    return (np.concatenate([hashes, *[h for h, _ in beginnings]]),
            np.concatenate([sentence, *[sentence[at] for _, at in beginnings]]), owner[first], starts[first])


def known_features(features: np.ndarray, hashes: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (sentence, place in ``features``) pairs of the hashes that ``features`` has, by sentence."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    use = features[at] == hashes
    cell = np.unique(sentence[use] * len(features) + at[use])
    return cell // len(features), cell % len(features)


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, x)


def fit_sentences(row: np.ndarray, column: np.ndarray, n_columns: int, document: np.ndarray, labels: np.ndarray,
                  steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that maximise the noisy-or likelihood of document labels (gradient steps, Adam).

    Sentence ``row[i]`` has feature ``column[i]``; ``document`` gives the document of each sentence.
    """
    n, n_documents = len(document), len(labels)
    theta = np.append(np.zeros(n_columns), -4.0)
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, weights=theta[column], minlength=n)
        clean = np.bincount(document, weights=_softplus(z), minlength=n_documents)
        pull = np.where(labels == 1, -1.0 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0)
        slope = pull[document] / (1.0 + np.exp(-z)) / n_documents
        gradient = np.append(np.bincount(column, weights=slope[row], minlength=n_columns), slope.sum()) + decay * theta
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        theta = theta - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _telling_features(sample: DataFrame, n_toxic: int, n_other: int) -> np.ndarray:
    """Hashes of features that are commoner in toxic documents, the clearest ones, ascending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes, sentence, owner, _ = sentence_features(*text_bytes(rows.column("text")))
                order = np.lexsort((owner[sentence], hashes)) if len(hashes) else np.zeros(0, np.int64)
                h, o = hashes[order], owner[sentence[order]] if len(hashes) else order
                new = np.concatenate([[True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])])[:len(h)]
                h, toxic = h[new], rows.column("label").to_numpy()[o[new]] == 1
                feature, at = np.unique(h, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(feature.view(np.int64)), pa.array(np.bincount(at, toxic, len(feature)).astype(np.int64)),
                     pa.array(np.bincount(at, ~toxic, len(feature)).astype(np.int64))], names=["feature", "toxic", "other"])

    share, other = F.col("toxic") / n_toxic, (F.col("other") + 0.5) / n_other
    counts = (sample.mapInArrow(count, "feature bigint, toxic bigint, other bigint")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("toxic") >= 3) & (share > 2 * other)))
    best = counts.orderBy((F.col("toxic") * F.log(share / other)).desc(), "feature").limit(MOST_FEATURES)
    return np.sort(best.select("feature").toArrow().column(0).to_numpy().astype(np.int64).view(np.uint64))


def fit_toxicity(labelled: DataFrame) -> SentenceModel:
    """Fit on rows ``(text, label)``, a bounded sample; only its known features reach the driver.

    With one label only, every sentence gets the chance of that label in the sample.
    """
    sample = stored(labelled.select("text", F.col("label").cast("int").alias("label")), "toxicity-sample")
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    features = _telling_features(sample, toxic, n - toxic) if 0 < toxic < n else np.zeros(0, np.uint64)
    if not len(features):
        share = (toxic + 1) / (n + 2)
        return SentenceModel(features, np.zeros(0), float(np.log(share / (1 - share))))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                hashes, sentence, owner, _ = sentence_features(*text_bytes(rows.column("text")))
                row, column = known_features(features, hashes, sentence)
                n_sentences = np.bincount(owner, minlength=rows.num_rows)
                first = np.concatenate([[0], np.cumsum(n_sentences)])
                cut = np.searchsorted(row, first).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(n_sentences.astype(np.int64)),
                     pa.array([(row[a:b] - f).tolist() for a, b, f in zip(cut[:-1], cut[1:], first)], pa.list_(pa.int64())),
                     pa.array([column[a:b].tolist() for a, b in zip(cut[:-1], cut[1:])], pa.list_(pa.int64())),
                     rows.column("label")], names=["n", "row", "column", "label"])

    found = sample.mapInArrow(cells, "n bigint, row array<bigint>, column array<bigint>, label int").toArrow()
    counts = found.column("n").to_numpy()
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    rows, columns = found.column("row").combine_chunks(), found.column("column").combine_chunks()
    held = rows.value_lengths().to_numpy(zero_copy_only=False)
    weights, bias = fit_sentences(rows.flatten().to_numpy() + np.repeat(first, held), columns.flatten().to_numpy(),
                                  len(features), np.repeat(np.arange(len(counts)), counts), found.column("label").to_numpy())
    return SentenceModel(features, weights, bias)


def score_toxicity(documents: DataFrame, model: SentenceModel, keep: list[str], least: float = 0.5) -> DataFrame:
    """The columns ``keep``, the ``score`` of each text and its ``toxic_sentences``.

    A text without words (or null) has the score 0 and no sentences.  A sentence is listed with its
    text and score when that score reaches ``least``; it runs to the start of the next sentence.
    """
    def score(rows: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = text_bytes(rows.column(TEXT))
        hashes, sentence, owner, first = sentence_features(data, bounds)
        n = len(owner)
        row, column = known_features(model.features, hashes, sentence)
        z = np.bincount(row, weights=model.weights[column], minlength=n) + model.bias
        clean = np.bincount(owner, weights=_softplus(z), minlength=len(bounds) - 1)
        found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
        chance = 1.0 / (1.0 + np.exp(-z))
        for s in np.flatnonzero(chance >= least).tolist():
            end = first[s + 1] if s + 1 < n and owner[s + 1] == owner[s] else bounds[owner[s] + 1]
            found[owner[s]].append({"text": data[first[s]:end].tobytes().decode("utf-8", "replace").strip(),
                                    "score": float(chance[s])})
        return [pa.array(-np.expm1(-clean)),
                pa.array(found, pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())])))]

    return with_computed(documents, keep, "score double, toxic_sentences array<struct<text: string, score: double>>", score)

"""Toxicity scores from a classifier that ignores which group a text mentions.

A logistic model over the presence of words is fitted on labelled texts.
Labelled sentences that mention an identity term are repeated with the term
swapped for the others of its kind and for a neutral noun, and the squared
change of the score is added to the loss.  Mentions of a group then say nothing
by themselves, however often they stood in toxic training texts.

The fit runs on the driver over a sample of at most ``max_texts`` labelled texts
for each label, taken by a hash of the text, so that no text is taken twice; the
model is a few thousand words and is broadcast.  Scoring streams over whole texts without a shuffle.

Defined cases: null and empty texts get the score of a text without any known
word; rows whose label is null or not 0 or 1, and null texts, are not trained
on; copies of a text with the same label are trained on once; if only one label
occurs, every text scores that label's share; a column named like the added one is
replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.bpe import text_slices

#: Interchangeable mentions of people, each with its neutral noun at the end.
IDENTITY_TERMS = (
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "local"),
    ("women", "men", "girls", "boys", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "local"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "local"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("disabled", "deaf", "blind", "old", "young", "local"),
)
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall(text.lower())) if text else set()


def swapped_sentences(
    text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> list[tuple[set[str], set[str]]]:
    """Words of each sentence that mentions a group, and of its counterfactuals."""
    kinds: dict[str, list[Sequence[str]]] = {}
    for kind in terms:
        for term in kind:
            kinds.setdefault(term, []).append(kind)
    pairs = []
    for sentence in _SENTENCE.findall(text):
        words = words_of(sentence)
        for term in sorted(words & kinds.keys()):
            for kind in kinds[term]:
                pairs += [(words, words - {term} | {other}) for other in kind if other != term]
    return pairs


class ToxicityModel:
    """Weights of known words, and the bias."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        known = words_of(text) & self.weights.keys()
        total = self.bias + sum(self.weights[word] for word in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _dense(rows: list[set[str]], index: dict[str, int]) -> np.ndarray:
    table = np.zeros((len(rows), len(index)), np.float32)
    for i, words in enumerate(rows):
        table[i, [index[word] for word in words & index.keys()]] = 1
    return table


def fit(
    texts: list[str],
    labels: list[int],
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    n_words: int = 1_000,
    swap_penalty: float = 10.0,
    ridge: float = 2e-4,
    steps: int = 400,
) -> ToxicityModel:
    """Fits the model; both labels weigh the same in total.

    Features are the ``n_words`` words whose presence differs most between the
    labels (two-proportion z score) and the identity terms that occur.
    """
    y = np.asarray(labels, np.float32)
    positives = float(y.sum())
    if not 0 < positives < len(y):
        share = min(max(positives / len(y), 1e-6), 1 - 1e-6) if len(y) else 0.5
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    rows = [words_of(text) for text in texts]
    seen = (Counter(), Counter())
    for words, label in zip(rows, labels, strict=True):
        seen[label].update(words)
    sizes = len(y) - positives, positives

    def contrast(word: str) -> float:
        a, b = seen[0][word] / sizes[0], seen[1][word] / sizes[1]
        share = (seen[0][word] + seen[1][word]) / len(y)
        return abs(a - b) / np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)

    common = [word for word in seen[0].keys() | seen[1].keys() if seen[0][word] + seen[1][word] >= 3]
    chosen = set(sorted(common, key=lambda word: (-contrast(word), word))[:n_words])
    identity = {term for kind in terms for term in kind}
    index = {word: i for i, word in enumerate(sorted(chosen | (identity & set(common))))}

    x = _dense(rows, index)
    pairs = [pair for text in texts for pair in swapped_sentences(text, terms)]
    changes = _dense([a for a, _ in pairs], index) - _dense([b for _, b in pairs], index)
    # The penalty needs only the second moments of the changes.
    moments = changes.T @ changes / max(1, len(pairs))
    share = np.where(y == 1, 0.5 / sizes[1], 0.5 / sizes[0]).astype(np.float32)

    weights, bias = np.zeros(len(index), np.float32), 0.0
    mean, square = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, steps + 1):  # Adam on the full sample
        error = share * (1 / (1 + np.exp(-(x @ weights + bias))) - y)
        slope = x.T @ error + 2 * swap_penalty * (moments @ weights) + 2 * ridge * weights
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = (weights - move[:-1]).astype(np.float32), bias - float(move[-1])
    return ToxicityModel({word: float(weights[i]) for word, i in index.items()}, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 3_000,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fits on texts of ``docs`` joined with (doc_id, toxic) of ``labels``."""
    # Ids and hashes choose the sample, so no text is shuffled.
    hashes = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("_hash"))
    labelled = (
        hashes.join(labels.select("doc_id", "toxic"), "doc_id").groupBy("_hash", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    chosen = [
        (row.doc_id, label)
        for label in (0, 1)
        for row in labelled.where(F.col("toxic") == label).orderBy("_hash").limit(max_texts).collect()
    ]
    wanted = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(wanted), "doc_id").limit(2 * max_texts)
    sample = sorted(texts.repartition(1).collect())
    return fit([row.text for row in sample], [row.toxic for row in sample], terms)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """Adds the probability-like score of each whole text."""
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in text_slices(batches, text_col):
            scores = pa.array(map(shared.value.score, batch.column(text_col).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))

"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over the bytes of lower-cased words: how often
each symbol followed the last two, the last one, and any.  A symbol not yet seen
after the longer context costs an escape and is predicted from the shorter one,
with the symbols that the longer one knows excluded, so each language gives
every text an exact code length.  The shortest code wins.

Training counts cover all labelled rows: tasks count locally and Spark sums
their tables, whose size is bounded by the alphabet (64 symbols, cubed) times
the languages.  The trees are then frozen into one table of code lengths, about
1 MB for each language, which is broadcast; whole texts stream past it.

The shortest code only says which language fits best.  Whether it fits at all shows
in the code length per byte: ``train_with_limits`` learns how long it gets for nearly
all texts of a language, and texts beyond that are undetermined.

Defined cases: a null text, or one without letters, is ``und`` with score 0;
training skips rows without text or language; ties go to the language that
sorts first; a corpus without any labelled text gives ``und`` throughout; columns
named like the added ones are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.bpe import text_slices
from stagewise.llm.tables import written

UNDETERMINED = "und"
SYMBOLS = 64
#: Share of a language's texts that its limit lets through.
USUAL_SHARE = 0.999
_LETTER = regex.compile(r"\p{L}")
_GAP = b"\n\n\n"


def _alphabet() -> np.ndarray:
    """Symbol of each byte: 0 between words, a-z, then parts of longer characters."""
    symbols = np.zeros(256, np.int32)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[0x80:0xC0] = 27 + (np.arange(0x80, 0xC0) & 31)
    symbols[0xC0:] = 59 + np.arange(0xC0, 0x100) % 5
    return symbols


ALPHABET = _alphabet()


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index (two symbols before, one before, symbol) at every byte of the texts,
    whether the byte counts (only the first byte between words does), and where
    each text begins."""
    raw = [text.lower().encode("utf-8") + _GAP for text in texts]
    starts = np.cumsum([0, *map(len, raw)])[:-1]
    symbols = ALPHABET[np.frombuffer(_GAP + b"".join(raw), np.uint8)]
    index = symbols[1:-2] * SYMBOLS
    index += symbols[2:-1]
    index *= SYMBOLS
    index += symbols[3:]
    counts = (symbols[3:] > 0) | (symbols[2:-1] > 0)
    return index, counts, starts


def count_contexts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rows (lang, context, n) over all texts with a language."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, "text"):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang")), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                index, counts, _ = _contexts(texts)
                found = np.bincount(index[counts], minlength=SYMBOLS**3)
                totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(seen), pa.string()), "context": seen.astype(np.int32), "n": found[seen]}
            )

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    return (
        rows.mapInArrow(count, "lang string, context int, n long")
        .groupBy("lang", "context")
        .agg(F.sum("n").alias("n"))
    )


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Cost in nats of each symbol after each two symbols, from their counts.

    The escape of a context with n observations of d distinct symbols has
    probability d / (n + d).
    """
    shape = (SYMBOLS, SYMBOLS, SYMBOLS)
    order2 = counts.reshape(shape).astype(float)
    order1 = order2.sum(axis=0)
    order0 = order1.sum(axis=0)

    def mix(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        n, d = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        unseen = np.where(seen > 0, 0.0, shorter)
        left = unseen.sum(-1, keepdims=True)
        escape = np.where(left > 0, d / np.maximum(n + d, 1), 0.0)
        known = seen / np.maximum(n, 1) * (1 - escape)
        mixed = known + escape * unseen / np.where(left > 0, left, 1)
        return np.where(n > 0, mixed, shorter)

    p0 = mix(order0, np.full(SYMBOLS, 1 / SYMBOLS))
    p1 = mix(order1, np.broadcast_to(p0, order1.shape))
    p2 = mix(order2, np.broadcast_to(p1, shape))
    return -np.log(p2).astype(np.float32).reshape(-1)


class LanguageModel:
    """Frozen code lengths for each language, in the languages' order, and the
    greatest code length per byte of those that have a limit."""

    def __init__(self, languages: list[str], costs: list[np.ndarray], limits: dict[str, float] | None = None):
        self.languages, self.costs, self.limits = languages, costs, limits or {}

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its posterior probability for each text."""
        langs, scores, rates = self.measure(texts)
        for i, (lang, rate) in enumerate(zip(langs, rates, strict=True)):
            if rate > self.limits.get(lang, np.inf):
                langs[i], scores[i] = UNDETERMINED, 0.0
        return langs, scores

    def measure(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """Best language, its posterior probability and its code length per byte,
        whatever the limits."""
        langs, scores, rates = [UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        rows = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
        if not rows or not self.languages:
            return langs, scores, rates
        index, counts, starts = _contexts([texts[i] for i in rows])
        totals = np.stack(
            [np.add.reduceat(np.where(counts, cost[index], 0), starts, dtype=np.float64) for cost in self.costs]
        )
        best = totals.argmin(axis=0)
        posterior = 1 / np.exp(np.minimum(totals.min(axis=0) - totals, 0)).sum(axis=0)
        rate = totals.min(axis=0) / np.maximum(np.add.reduceat(counts, starts, dtype=np.int64), 1)
        for i, lang, score, per_byte in zip(rows, best.tolist(), posterior.tolist(), rate.tolist(), strict=True):
            langs[i], scores[i], rates[i] = self.languages[lang], score, per_byte
        return langs, scores, rates


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Context trees of every language in ``docs``."""
    counts = count_contexts(docs, text_col, lang_col).toArrow()
    langs = np.asarray(counts.column("lang").to_pylist(), dtype=object)
    context, n = (counts.column(c).to_numpy() for c in ("context", "n"))
    languages, costs = sorted(set(langs.tolist())), []
    for lang in languages:
        rows = langs == lang
        table = np.zeros(SYMBOLS**3)
        table[context[rows]] = n[rows]
        costs.append(code_lengths(table))
    return LanguageModel(languages, costs)


def usual_limits(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """Code length per byte that ``USUAL_SHARE`` of each language's texts stay within.

    One half of the texts is measured by what the other half teaches, as a model
    knows its own texts too well.  A language with few texts has no tail to speak
    of, so no limit is tighter than the tail of all languages around its median.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    half = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    shared = docs.sparkSession.sparkContext.broadcast(train(rows.where(half)))

    def measure(batches):
        for batch in text_slices(batches, "text"):
            langs, _, rates = shared.value.measure(batch.column("text").to_pylist())
            right = [i for i, lang in enumerate(batch.column("lang").to_pylist()) if lang == langs[i] and rates[i] > 0]
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([langs[i] for i in right], pa.string()), "rate": pa.array([rates[i] for i in right], pa.float64())}
            )

    rates = written(rows.where(~half).mapInArrow(measure, "lang string, rate double"), "language-rates")
    usual = rates.groupBy("lang").agg(
        F.percentile_approx("rate", 0.5, 10_000).alias("middle"),
        F.percentile_approx("rate", USUAL_SHARE, 10_000).alias("high"),
    )
    spread = (
        rates.join(F.broadcast(usual), "lang")
        .agg(F.percentile_approx(F.col("rate") / F.col("middle"), USUAL_SHARE, 10_000))
        .first()[0]
    )
    return {row.lang: max(row.high, row.middle * spread) for row in usual.collect()}


def train_with_limits(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Like ``train``; texts that fit no language are undetermined."""
    model = train(docs, text_col, lang_col)
    return LanguageModel(model.languages, model.costs, usual_limits(docs, text_col, lang_col))


def predict_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    lang_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Adds the predicted language of each whole text and its probability."""
    docs = docs.drop(lang_col, score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in text_slices(batches, text_col):
            langs, scores = shared.value.predict(batch.column(text_col).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, lang_col, score_col],
            )

    added = [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType([*docs.schema.fields, *added]))

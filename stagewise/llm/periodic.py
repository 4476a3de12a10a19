"""Runs of words that repeat with a fixed period, such as looping generated text.

Words are runs of characters other than ASCII white space.  A run is a stretch of
words whose smallest period is ``period`` (words that far apart are identical), at
least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods long, which no neighbouring
word extends.  All runs of any period are found, by seed and extension:

1. A run of period p matches itself at a lag of p words, over at least
   ``max(MIN_WORDS - p, (MIN_PERIODS - 1) * p)`` words.  Lags are taken in bands
   [q, 2q), and the k-grams indexed for a band have the smallest such length in it.
2. A seed is a k-gram and its next occurrence in the same text, if their lag lies
   in the band.  As k is no smaller than the lag, every run gives seeds at its
   period and at no multiple of it.
3. A seed is extended both ways along its diagonal.  Per lag, the furthest position
   covered so far suppresses seeds inside a stretch that was extended already.

K-grams are compared by exact ranks: those of 2k words come from pairs of those of k,
and only positions whose shorter k-gram occurs again are looked at.  Texts are treated
many at a time, with word numbers that no two texts share.

Defined cases: null and empty texts, and those without words, have no runs and collapse
to an empty text.  Rows are treated one by one, so repeated rows and ids change nothing.
Columns of the input that are named ``runs`` or ``collapsed`` are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stagewise.llm.bpe import text_slices

MIN_WORDS = 6
MIN_PERIODS = 4
SPACES = r"[\x20\x09-\x0D]+"

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _overlap(period: int) -> int:
    """Fewest words over which a run of this period matches itself one period on."""
    return max(MIN_WORDS - period, (MIN_PERIODS - 1) * period)


def _pair_numbers(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per distinct pair, from 0."""
    return np.unique(first * (second.max(initial=0) + 1) + second, return_inverse=True)[1]


def _repeated(ranks: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    return np.bincount(ranks)[ranks] > 1


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around ``at`` in which words equal those ``lag`` further on."""
    end, step = at, 64
    while end + lag < len(words):
        same = words[end : end + step][: len(words) - lag - end] == words[end + lag : end + lag + step]
        if not same.all():
            end += int(same.argmin())
            break
        end, step = end + len(same), 2 * step
    start, step = at, 64
    while start:
        low = max(0, start - step)
        same = words[low:start] == words[low + lag : start + lag]
        if not same.all():
            start -= int(same[::-1].argmin())
            break
        start, step = low, 2 * step
    return start, end


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers, sorted."""
    runs = []
    # at: positions whose k-gram of ``size`` words occurs again; rank: its number.
    at = np.flatnonzero(_repeated(words))
    rank, size, lag = words[at], 1, 1
    while len(at):
        wanted = min(_overlap(period) for period in range(lag, 2 * lag))
        while len(at) and size < wanted:
            # The longer k-gram consists of two shorter ones, which may overlap.
            grown = min(2 * size, wanted)
            ranks = np.full(len(words), -1, np.int64)
            ranks[at] = rank
            at = at[at + grown <= len(words)]
            second = ranks[at + grown - size]
            at, second = at[second >= 0], second[second >= 0]
            rank = _pair_numbers(ranks[at], second)
            again = _repeated(rank)
            at, rank, size = at[again], rank[again], grown
        runs += _extended(words, *_seeds(at, rank, lag))
        lag *= 2
    return sorted(runs)


def _seeds(at: np.ndarray, rank: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags of next occurrences with a lag in the band, by lag and position."""
    order = np.argsort(rank, kind="stable")
    here, following = at[order[:-1]], at[order[1:]]
    lags = np.where(rank[order[:-1]] == rank[order[1:]], following - here, 0)
    found = (lags >= lag) & (lags < 2 * lag)
    here, lags = here[found], lags[found]
    order = np.lexsort((here, lags))
    return here[order], lags[order]


def _extended(words: np.ndarray, seeds: np.ndarray, lags: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs that seeds extend to."""
    runs = []
    covered: dict[int, int] = {}
    i = 0
    while i < len(seeds):
        period = int(lags[i])
        start, covered[period] = _extent(words, int(seeds[i]), period)
        length = covered[period] - start + period
        if length >= max(MIN_WORDS, MIN_PERIODS * period):
            runs.append((start, length, period))
        same_lag = int(np.searchsorted(lags, period, side="right"))
        i += int(np.searchsorted(seeds[i:same_lag], covered[period]))
    return runs


def _collapsed_words(n_words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Whether each word stays when every run keeps its first period only."""
    change = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and each text's number of words."""
    words = pc.split_pattern_regex(pc.fill_null(texts, ""), SPACES)
    flat, parent = pc.list_flatten(words), pc.list_parent_indices(words)
    real = pc.not_equal(flat, "")
    return flat.filter(real), np.bincount(parent.filter(real).to_numpy(zero_copy_only=False), minlength=len(texts))


def _analysed(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    flat, counts = _split(texts)
    ends = np.cumsum(counts)
    text_of = np.repeat(np.arange(len(counts)), counts)
    numbers = _pair_numbers(text_of, pc.dictionary_encode(flat).indices.to_numpy(zero_copy_only=False).astype(np.int64))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(counts))]
    for start, length, period in periodic_runs(numbers):
        text = text_of[start]
        runs[text].append((start - int(ends[text] - counts[text]), length, period))
    kept = np.ones(len(numbers), bool)
    for text, found in enumerate(runs):
        if found:
            kept[ends[text] - counts[text] : ends[text]] = _collapsed_words(int(counts[text]), found)
    held = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    words = pa.ListArray.from_arrays(pa.array(held, pa.int32()), flat.filter(pa.array(kept)))
    listed = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
    return pa.array(listed, _ARROW_RUNS), pc.binary_join(words, " ")


def find_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with their ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` is sorted by start, then period; starts count words from 0.
    """

    docs = docs.drop("runs", "collapsed")

    def run(batches):
        for batch in text_slices(batches, text_col):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *_analysed(batch.column(text_col))], [*batch.schema.names, "runs", "collapsed"]
            )

    schema = T.StructType(list(docs.schema.fields)).add("runs", T.ArrayType(_RUN)).add("collapsed", "string")
    return docs.mapInArrow(run, schema)

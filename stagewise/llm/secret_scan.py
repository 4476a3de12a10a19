"""Secret scanning with patterns and a linear-chain conditional random field.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  The field finds secrets that no pattern names: it tags every token of a
text as secret begin, inside or outside from its shape, the words around it and
what the file is like, and Viterbi picks the best tagging of the whole chain.

Its training tags are the patterns' own finds.  Each also stands in varied copies
of its text: with values of other kinds in its place, after other words for a
credential, and with a plain word instead, which is no secret.  So the field
learns what secrets look like and where they stand, not the patterns.

Features of many texts are computed at once as arrays.  Most tokens are outside in
the best tagging whatever their neighbours are; ``undecided`` proves that for each,
and only the stretches between them need Viterbi's steps.  The result is the same.

Training reads at most ``max_texts`` texts with finds of each pattern and as many
without any, by a hash of the text.  Scanning streams over whole texts.

Defined cases: null and empty texts have no spans; repeated rows are scanned one
by one; without any pattern find in training, the field adds nothing; a column
named like the added one is replaced.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.llm.bpe import text_slices
from stagewise.llm.tables import written

#: Kind, pattern, the group that holds the secret, its least length.
PATTERNS = (
    (
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
MODEL_KIND = "model"
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: Words that announce a credential.
CREDENTIAL_WORDS = (
    "password passwd pwd pass passphrase passcode secret token key apikey bearer credential credentials auth pin"
).split()

_ASSIGN = re.compile(PATTERNS[0][1], re.IGNORECASE | re.ASCII)
# The others look for a match of the least length at once: shorter ones count for nothing.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_PLAIN_WORD = re.compile(r"(?<!\S)[A-Za-z]?[a-z]{2,30}(?!\S)")

#: What a byte is: bits for a-f, g-z, A-Z, digits, parts of longer characters, and symbols.
_HEX_LETTER, _LETTER, _CAPITAL, _DIGIT, _LONG, _SYMBOL = (1 << i for i in range(6))
_KINDS = np.full(256, _SYMBOL, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = 0
_KINDS[ord("a") : ord("f") + 1] = _HEX_LETTER
_KINDS[ord("g") : ord("z") + 1] = _LETTER
_KINDS[ord("A") : ord("Z") + 1] = _CAPITAL
_KINDS[ord("0") : ord("9") + 1] = _DIGIT
_KINDS[0x80:] = _LONG
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32

_FEATURE_BITS = 16
#: Tokens that a feature looks back on; as many border tokens stand before each text.
_BACK = 4
_BORDER = b"\x00" * _BACK
_NEVER = -1e4


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' secrets, by start, then kind as listed."""
    found = [(*m.span(2), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= PATTERNS[0][3]]
    found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    found.sort(key=lambda span: (span[0], span[2]))
    return [(start, end, PATTERNS[kind][0]) for start, end, kind in found]


def match_starts(text: str) -> dict[int, int]:
    """Where the match of each assigned credential starts, by where the credential does."""
    return {m.start(2): m.start() for m in _ASSIGN.finditer(text)}


def _word_codes(low: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for the first eight bytes of each token."""
    codes = np.zeros(len(starts), np.uint64)
    for i in range(8):
        byte = low[np.minimum(starts + i, len(low) - 1)]
        codes = codes * np.uint64(256) + np.where(sizes > i, byte, np.uint64(0))
    return codes


_CREDENTIAL_CODES = np.array([int.from_bytes(w.encode()[:8].ljust(8, b"\0"), "big") for w in CREDENTIAL_WORDS], np.uint64)


def _feature(number: int, *values: np.ndarray) -> np.ndarray:
    mixed = np.full(len(values[0]), number << 58, np.uint64)
    for value in values:
        mixed = (mixed ^ value.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _before(values: np.ndarray, steps: int) -> np.ndarray:
    """The value of the token so many steps before each."""
    return np.concatenate([np.zeros(steps, values.dtype), values[:-steps]])


class Tokens:
    """Tokens of some texts in order, border tokens between the texts.

    A token is a run of letters and digits, or one symbol.  ``starts`` and ``ends``
    count code points from the text's beginning, ``text`` says which text it is, and
    ``features`` holds one array for each feature.
    """

    def __init__(self, texts: list[str]):
        raw = [text.encode("utf-8") for text in texts]
        data = np.frombuffer(_BORDER + b"".join(part + _BORDER for part in raw), np.uint8)
        kinds = _KINDS[data]
        word, symbol = (kinds & (_SYMBOL - 1)) > 0, kinds == _SYMBOL
        starts = np.flatnonzero(symbol | (word & ~np.concatenate([[False], word[:-1]])))
        ends = np.flatnonzero(symbol | (word & ~np.concatenate([word[1:], [False]]))) + 1
        begins = np.cumsum([_BACK, *(len(part) + _BACK for part in raw)])
        self.text = np.searchsorted(begins, starts, side="right") - 1
        last = np.maximum(self.text, 0)
        lengths = np.array([*map(len, raw), 0])
        self.border = (self.text < 0) | (starts >= begins[last] + lengths[last])
        shape = np.bitwise_or.reduceat(kinds, starts)
        self.unusual = (shape & _DIGIT > 0) | (ends - starts >= 10)
        self.features = self._features(data, kinds, shape, starts, ends, last)

        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        self.starts, self.ends = points[starts] - points[begins[last]], points[ends] - points[begins[last]]

    @staticmethod
    def _features(
        data: np.ndarray, kinds: np.ndarray, shape: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray
    ) -> list[np.ndarray]:
        sizes = ends - starts
        # How often a token changes between small letters, capitals and digits.
        plain = np.where(kinds == _HEX_LETTER, np.uint8(_LETTER), kinds)
        turns = np.cumsum(np.concatenate([[False], plain[1:] != plain[:-1]]))
        turns = np.minimum(turns[ends - 1] - turns[starts], 7)
        # A capital that only begins a word says nothing about its shape.
        word = (kinds[starts] == _CAPITAL) & (turns == 1) & (shape & _DIGIT == 0)
        shape, turns = np.where(word, shape & ~np.uint8(_CAPITAL), shape), np.where(word, 0, turns)
        size = np.minimum(sizes, 40) // 4
        long = np.minimum(size, 3)
        codes = _word_codes(_LOWER[data], starts, sizes)
        # Tokens with digits are known by their shape only.
        name = np.where(shape & _DIGIT, shape, codes)
        joined = starts == _before(ends, 1)

        credential = np.isin(codes, _CREDENTIAL_CODES)
        announced = np.zeros(len(starts), np.int64)
        for steps in range(_BACK, 0, -1):
            announced[_before(credential, steps)] = steps
        # What the file is like: its share of assignments and its number of long tokens with digits.
        assignments = np.bincount(text, codes == np.uint64(ord("=") << 56))
        mixed = np.bincount(text, (shape & _DIGIT > 0) & (sizes >= 12))
        dense = np.minimum(1000 * assignments // np.maximum(np.bincount(text), 1), 9)[text]
        many = np.minimum(np.log2(1 + mixed), 7).astype(np.int64)[text]

        last, after = _before(name, 1), np.concatenate([name[1:], name[:1]])
        return [
            _feature(1, shape, size),
            _feature(2, shape, turns, size),
            _feature(3, shape, long, announced > 0),
            _feature(4, turns, long, announced, last),
            _feature(5, last, joined, shape),
            _feature(6, _before(name, 2), shape, long),
            _feature(7, after, shape),
            _feature(8, name),
            _feature(9, shape, long, dense),
            _feature(10, shape, long, many),
        ]


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Best tags of a chain that stands between outside tokens; inside follows begin or inside only."""
    moves = transitions.tolist()
    best, back = [0.0, -np.inf, -np.inf], []
    for row in [*scores.tolist(), [0.0, -np.inf, -np.inf]]:
        choice, after = [], []
        for tag in (OUTSIDE, BEGIN, INSIDE):
            options = [best[last] + moves[last][tag] for last in (OUTSIDE, BEGIN, INSIDE)]
            if tag == INSIDE:
                options[OUTSIDE] = -np.inf
            last = options.index(max(options))
            choice.append(last)
            after.append(options[last] + row[tag])
        back.append(choice)
        best = after
    tags = [OUTSIDE]
    for choice in reversed(back):
        tags.append(choice[tags[-1]])
    return tags[-2:0:-1]


def undecided(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Whether a token can lie in a secret of the best tagging.

    Turning a whole secret stretch outside loses at most the sum of its tokens'
    gains over outside, with the most that its transitions can gain.  Running sums
    give the greatest such sum around each token; where it is negative, the token
    is outside.
    """
    outside = transitions[OUTSIDE, OUTSIDE]
    within = transitions[1:, 1:].max() - outside
    edges = transitions[OUTSIDE, BEGIN] + transitions[1:, OUTSIDE].max() - 2 * outside
    sums = np.cumsum(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] + within, dtype=np.float64)
    highest = np.maximum.accumulate(sums[::-1])[::-1]
    lowest = np.minimum.accumulate(np.concatenate([[0.0], sums[:-1]]))
    return highest - lowest - within + edges > -1e-6


class SecretField:
    """Emission weights (feature, tag) and transition weights (tag, tag)."""

    def __init__(self, emissions: np.ndarray, transitions: np.ndarray):
        self.emissions, self.transitions = emissions, transitions

    def scores(self, tokens: Tokens) -> np.ndarray:
        total = np.zeros((len(tokens.text), 3), self.emissions.dtype)
        for feature in tokens.features:
            total += self.emissions[feature]
        total[tokens.border] = 0, _NEVER, _NEVER
        return total

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Secrets of each text by the best tagging of all its tokens."""
        tokens, found = Tokens(texts), [[] for _ in texts]
        scores = self.scores(tokens)
        open_ = np.concatenate([[False], undecided(scores, self.transitions), [False]])
        edges = np.flatnonzero(open_[1:] != open_[:-1])
        for start, end in edges.reshape(-1, 2).tolist():
            for at, tag in enumerate(viterbi(scores[start:end], self.transitions), start):
                if tag == BEGIN:
                    found[tokens.text[at]].append((int(tokens.starts[at]), int(tokens.ends[at])))
                elif tag == INSIDE:
                    spans = found[tokens.text[at]]
                    spans[-1] = (spans[-1][0], int(tokens.ends[at]))
        return found


def _marked(text: str) -> list[tuple[int, int, int]]:
    """(start of the announcing words, start, end) of the patterns' secrets, none overlapping."""
    heads = match_starts(text)
    marked: list[tuple[int, int, int]] = []
    for start, end, _ in pattern_spans(text):
        if marked and start < marked[-1][2]:
            marked[-1] = (*marked[-1][:2], max(end, marked[-1][2]))
        else:
            marked.append((heads.get(start, start), start, end))
    return marked


def _drawn(draw: np.random.Generator, letters: str, least: int, most: int) -> str:
    return "".join(letters[i] for i in draw.integers(0, len(letters), draw.integers(least, most + 1)))


def _varied(
    text: str, marked: list[tuple[int, int, int]], draw: np.random.Generator
) -> tuple[str, list[tuple[int, int, bool]]]:
    """The text with other values, or plain words, in place of its secrets; where
    these are, and whether each is a secret."""
    words = _PLAIN_WORD.findall(text[:20_000]) or ["none"]
    parts, secrets, at, size = [], [], 0, 0
    for head, start, end in marked:
        if head < at:
            continue
        lead, kind = text[head:start], int(draw.integers(5))
        if head < start:
            named = CREDENTIAL_WORDS[draw.integers(len(CREDENTIAL_WORDS))]
            named = [named, named.capitalize(), named.upper()][draw.integers(3)]
            lead = named + [": ", "=", " = ", " ", ': "', ' = "'][draw.integers(6)]
        if kind == 0:
            value = words[draw.integers(len(words))]
        elif kind == 1 and head < start:
            value = _drawn(draw, string.ascii_lowercase, 4, 8) + _drawn(draw, string.digits, 1, 4)
        elif kind == 2:
            value = _drawn(draw, string.ascii_letters, 12, 32)
        else:
            value = _drawn(draw, string.ascii_letters + string.digits, 8 if head < start else 12, 40)
        before = text[at:head] + lead
        parts += [before, value]
        size += len(before)
        secrets.append((size, size + len(value), kind > 0))
        size, at = size + len(value), end
    return "".join([*parts, text[at:]]), secrets


def _windows(
    tokens: Tokens, places: list[tuple[int, int, bool]], width: int
) -> Iterable[tuple[np.ndarray, np.ndarray, bool]]:
    """(token positions, tags, whether a place lies there) of a text's stretches of
    about ``width`` tokens, cut at outside tokens."""
    own = np.flatnonzero(~tokens.border)
    tags, taken = np.zeros(len(own), np.int64), np.zeros(len(own), bool)
    for start, end, secret in places:
        a, b = np.searchsorted(tokens.starts[own], [start, end])
        taken[a:b] = True
        if secret:
            tags[a:b] = INSIDE
            tags[a : min(a + 1, b)] = BEGIN
    at = 0
    while at < len(own):
        end = at + width
        while end < len(own) and tags[end] != OUTSIDE:
            end += 1
        # A secret of very many tokens says no more than its beginning.
        yield own[at:end][: width + 8], tags[at:end][: width + 8], bool(taken[at:end].any())
        at = end


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis=axis, keepdims=True))).squeeze(axis)


def expected_tags(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of chains (chain, token, tag): log of the sum over all taggings, the probability
    of each tag, and the expected number of each transition (forward-backward)."""
    moves = transitions.copy()
    moves[OUTSIDE, INSIDE] = _NEVER
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, scores.shape[1]):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
    for t in range(scores.shape[1] - 2, -1, -1):
        behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    norm = _log_sum(ahead[:, -1], 1)
    tags = np.exp(ahead + behind - norm[:, None, None])
    pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None]
    return norm, tags, np.exp(pairs).sum(axis=(0, 1))


def fit(
    texts: Iterable[str], steps: int = 60, ridge: float = 1e-5, width: int = 16, max_windows: int = 1_500
) -> SecretField:
    """Maximises the likelihood of the tags (forward-backward, Adam).

    Training reads at most ``max_windows`` stretches around secrets and what stands
    in their place, as many others with a digit or a long word, and as many of the rest, chosen at random.
    """
    draw = np.random.default_rng(0)
    chosen: list[list[tuple[float, np.ndarray, np.ndarray]]] = [[], [], []]
    for text in texts:
        marked = _marked(text)
        versions = [(text, [(start, end, True) for _, start, end in marked])]
        versions += [_varied(text, marked, draw) for _ in range(3 if marked else 0)]
        for number, (version, places) in enumerate(versions):
            tokens = Tokens([version])
            features = np.stack(tokens.features, axis=1)
            for at, tags, taken in _windows(tokens, places, width):
                if taken or number == 0:
                    group = 0 if taken else 1 if tokens.unusual[at].any() else 2
                    chosen[group].append((draw.random(), features[at], tags))
    windows = [window for group in chosen for window in sorted(group, key=lambda w: w[0])[:max_windows]]
    emissions, transitions = np.zeros((1 << _FEATURE_BITS, 3)), np.zeros((3, 3))
    if not any((tags == BEGIN).any() for *_, tags in windows):
        emissions[:, OUTSIDE] = 1.0
        return SecretField(emissions, transitions)

    # Chains are padded with tokens that are outside for sure, one at least on either side.
    sizes = np.array([len(tags) for *_, tags in windows])
    chain = np.repeat(np.arange(len(windows)), sizes)
    place = np.arange(len(chain)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    index = np.concatenate([rows for _, rows, _ in windows])
    truth = np.zeros((len(windows), sizes.max() + 2, 3))
    truth[..., OUTSIDE] = 1
    truth[chain, place] = np.eye(3)[np.concatenate([tags for *_, tags in windows])]
    moved = np.einsum("ntp,ntq->pq", truth[:, :-1], truth[:, 1:])

    state = [np.zeros_like(w) for w in (emissions, emissions, transitions, transitions)]
    for step in range(1, steps + 1):
        scores = np.zeros_like(truth)
        scores[..., BEGIN:] = _NEVER
        scores[chain, place] = sum(emissions[column] for column in index.T)
        _, tags, pairs = expected_tags(scores, transitions)
        error = (tags - truth)[chain, place]
        slope = np.zeros_like(emissions)
        for column in index.T:
            for tag in range(3):
                slope[:, tag] += np.bincount(column, error[:, tag], len(slope))
        for at, weights, gradient in (
            (0, emissions, slope / len(windows) + ridge * emissions),
            (2, transitions, (pairs - moved) / len(windows) + ridge * transitions),
        ):
            state[at] = 0.9 * state[at] + 0.1 * gradient
            state[at + 1] = 0.999 * state[at + 1] + 0.001 * gradient**2
            weights -= 0.1 * (state[at] / (1 - 0.9**step)) / (np.sqrt(state[at + 1] / (1 - 0.999**step)) + 1e-8)
    return SecretField(emissions.astype(np.float32), transitions)


def training_texts(docs: DataFrame, text_col: str = "text", max_texts: int = 250) -> list[str]:
    """For each pattern, and for none, at most ``max_texts`` different texts, those with
    the smallest hashes.  Each text is taken once, however many copies there are."""
    assigned = "(?i)" + PATTERNS[0][1].replace("]+)", "]{12})")
    text = F.col(text_col)
    kind = F.when(text.rlike("AKIA[A-Z0-9]{14}"), 1).when(text.rlike(assigned), 0).when(text.rlike("[0-9a-f]{16}"), 2)
    hashed = docs.where(text.isNotNull()).select(F.xxhash64(text).alias("hash"), F.coalesce(kind, F.lit(3)).alias("kind"))
    hashes = written(hashed, "secret-kinds").distinct()
    taken = [hashes.where(F.col("kind") == k).orderBy("hash").limit(max_texts) for k in range(4)]
    wanted = [row.hash for rows in taken for row in rows.collect()]
    sample = docs.where(F.xxhash64(text).isin(wanted)).select(text.alias("text"), F.xxhash64(text).alias("hash"))
    return [row.text for row in sorted(sample.dropDuplicates(["hash"]).collect(), key=lambda row: row.hash)]


def train(docs: DataFrame, text_col: str = "text", max_texts: int = 250) -> SecretField:
    """Fits the field on a bounded sample of ``docs``."""
    return fit(training_texts(docs, text_col, max_texts))


def find_secrets(texts: list[str | None], field: SecretField) -> list[list[tuple[int, int, str]]]:
    """Of each text the patterns' spans, and the field's spans that meet none of them, by start."""
    found = []
    texts = [text or "" for text in texts]
    for text, tagged in zip(texts, field.spans(texts), strict=True):
        spans = pattern_spans(text)
        starts, reach = [span[0] for span in spans], [0, *accumulate((span[1] for span in spans), max)]
        added = [(start, end, MODEL_KIND) for start, end in tagged if reach[bisect_left(starts, end)] <= start]
        found.append(sorted([*spans, *added], key=lambda span: span[0]) if added else spans)
    return found


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("match_start", T.LongType()),
        ]
    )
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("match_start", pa.int64())]))


def scan_secrets(
    docs: DataFrame, field: SecretField, text_col: str = "text", spans_col: str = "secrets"
) -> DataFrame:
    """Adds the secrets of each whole text: kind, start, end (code points, end exclusive).

    ``match_start`` is where the pattern's whole match starts, with the words that
    announce an assigned credential; the match ends with the secret.
    """
    docs = docs.drop(spans_col)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def described(text: str | None, found: list[tuple[int, int, str]]) -> list[dict]:
        assigned = any(kind == PATTERNS[0][0] for *_, kind in found)
        heads = match_starts(text) if assigned else {}
        return [
            {"kind": kind, "start": a, "end": b, "match_start": heads[a] if kind == PATTERNS[0][0] else a}
            for a, b, kind in found
        ]

    def scan(batches):
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            spans = list(map(described, texts, find_secrets(texts, shared.value)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(spans, _ARROW_SPANS)], [*batch.schema.names, spans_col]
            )

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(spans_col, SPANS)]))


def redact_secrets(
    docs: DataFrame, field: SecretField, text_col: str = "text", mark: str = "[SECRET]"
) -> DataFrame:
    """Texts with every secret replaced by ``mark``; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def clean(text: str | None, secrets: list[tuple[int, int, str]]) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for start, end, _ in secrets:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def redact(batches):
        for batch in text_slices(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            texts = pa.array(map(clean, texts, find_secrets(texts, shared.value)), batch.column(text_col).type)
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, texts)

    return docs.mapInArrow(redact, docs.schema)

"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern; each piece is encoded on its
own in two tiers.  A minimal perfect hash over the vocabulary resolves pieces
that are tokens themselves with one probe.  The rest are merged from single
bytes: live parts form a linked list, and a heap yields the lowest-ranked
adjacent pair, leftmost first, so a piece of n bytes takes O(n log n) steps
whatever its length.

The hash (about 1 MB, fixed by the vocabulary) is broadcast.  Texts stream
through ``mapInArrow`` without a shuffle; a task holds one slice of texts and a
bounded memo of recent pieces.

Defined cases: a null text encodes like an empty one (no ids); special tokens
are never recognised, their strings are ordinary text; other columns pass
through untouched, except that one named like an added column is replaced.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Pieces of a text that are encoded separately.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Pieces longer than this are encoded without being remembered.
MEMO_PIECE_CHARS = 64
MEMO_PIECES = 400_000

_MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, blank, id per line)."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in lines if line.strip())
        }


def _slot(key_hash: int, displacement: int, size: int) -> int:
    mixed = ((key_hash ^ displacement) * 0x9E3779B97F4A7C15) & _MASK
    return (mixed >> 29) % size


class TokenHash:
    """Minimal perfect hash from token bytes to id: n tokens in n slots.

    A token's hash picks a bucket; the bucket's displacement sends each of its
    tokens to a slot of its own.  Buckets of one token name their slot directly
    (a negative displacement).  Slots keep the token, so strangers are told
    apart exactly.
    """

    def __init__(self, ranks: dict[bytes, int]):
        size = max(1, len(ranks))
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in range(size)]
        for token in ranks:
            key_hash = xxhash.xxh3_64_intdigest(token)
            buckets[key_hash % size].append((key_hash, token))
        self.displacements = [0] * size
        self.tokens: list[bytes | None] = [None] * size
        self.ids = [-1] * size
        order = sorted(range(size), key=lambda b: -len(buckets[b]))
        free = None
        for bucket in order:
            members = buckets[bucket]
            if not members:
                break
            if len(members) == 1:
                if free is None:
                    free = [s for s in range(size) if self.tokens[s] is None]
                slots = [free.pop()]
                self.displacements[bucket] = -slots[0] - 1
            else:
                displacement = 1
                while True:
                    slots = [_slot(h, displacement, size) for h, _ in members]
                    if len(set(slots)) == len(slots) and all(
                        self.tokens[s] is None for s in slots
                    ):
                        break
                    displacement += 1
                self.displacements[bucket] = displacement
            for slot, (_, token) in zip(slots, members, strict=True):
                self.tokens[slot] = token
                self.ids[slot] = ranks[token]

    def get(self, piece: bytes) -> int:
        """The piece's id, or -1 when it is no token."""
        key_hash = xxhash.xxh3_64_intdigest(piece)
        size = len(self.tokens)
        displacement = self.displacements[key_hash % size]
        slot = -displacement - 1 if displacement < 0 else _slot(key_hash, displacement, size)
        return self.ids[slot] if self.tokens[slot] == piece else -1


class BytePairEncoder:
    """Encodes texts to ids and decodes ids to bytes for one vocabulary."""

    def __init__(self, token_hash: TokenHash, split_pattern: str = SPLIT_PATTERN):
        self.token_hash = token_hash
        self.split = regex.compile(split_pattern).findall
        self.bytes_of = [b""] * (max(token_hash.ids, default=-1) + 1)
        for token, rank in zip(token_hash.tokens, token_hash.ids, strict=True):
            if token is not None:
                self.bytes_of[rank] = token
        self.byte_ids = [token_hash.get(bytes([b])) for b in range(256)]
        if -1 in self.byte_ids:
            raise ValueError("the vocabulary lacks a single-byte token")
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.bytes_of))]
        self.pairs = _Pairs(self)
        self.memo = _Memo(self)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token, merged from its bytes.

        ``part[i]`` is the live part that begins at byte i, ``joined[i]`` the
        token it makes with its right neighbour (or -1).  A heap entry is
        ``token << shift | i``; it is stale once ``joined[i]`` has changed.
        """
        size = len(piece)
        shift = max(13, size.bit_length())
        low = (1 << shift) - 1
        byte_ids, pairs = self.byte_ids, self.pairs
        part = [byte_ids[b] for b in piece]
        joined = [pairs[left, right] for left, right in zip(part, part[1:])]
        joined.append(-1)
        heap = [token << shift | i for i, token in enumerate(joined) if token >= 0]
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        while heap:
            entry = heappop(heap)
            i = entry & low
            token = entry >> shift
            if joined[i] != token:
                continue
            j = after[i]
            k = after[i] = after[j]
            part[i] = token
            part[j] = joined[j] = -1
            before[k] = i
            if k < size:
                joined[i] = new = pairs[token, part[k]]
                if new >= 0:
                    heappush(heap, new << shift | i)
            else:
                joined[i] = -1
            h = before[i]
            if h >= 0:
                joined[h] = new = pairs[part[h], token]
                if new >= 0:
                    heappush(heap, new << shift | h)
        return [token for token in part if token >= 0]

    def encode_piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        rank = self.token_hash.get(raw)
        if rank >= 0:
            return self.packed[rank]
        return b"".join([self.packed[token] for token in self.merge(raw)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.memo.__getitem__, self.split(text))) if text else b""

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pairs(dict):
    """Token made by two adjacent tokens, or -1."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, pair: tuple[int, int]) -> int:
        bytes_of = self.encoder.bytes_of
        token = self.encoder.token_hash.get(bytes_of[pair[0]] + bytes_of[pair[1]])
        if len(self) >= MEMO_PIECES:
            self.clear()
        self[pair] = token
        return token


class _Memo(dict):
    """Encoded pieces by their text; emptied when full, so memory is bounded."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece)
        if len(piece) <= MEMO_PIECE_CHARS:
            if len(self) >= MEMO_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class SharedEncoder:
    """A vocabulary's hash, broadcast once; tasks build their encoder from it."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        self.shared = spark.sparkContext.broadcast(TokenHash(read_ranks(ranks_path)))

    def get(self) -> BytePairEncoder:
        return _encoder_of(self.shared)


_ENCODERS: dict[int, BytePairEncoder] = {}


def _encoder_of(shared) -> BytePairEncoder:
    """One encoder per Python worker, which several tasks reuse in turn."""
    if shared.value is not _ENCODERS.get("hash"):
        _ENCODERS.clear()
        _ENCODERS["hash"] = shared.value
        _ENCODERS["encoder"] = BytePairEncoder(shared.value)
    return _ENCODERS["encoder"]


def ranks_file(tokenizer_dir: str | None = None) -> str:
    """Rank file of the 50k vocabulary; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Batches cut into runs of rows whose texts take about ``max_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        group = np.cumsum(np.asarray(sizes, dtype=np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def encode_texts(
    docs: DataFrame,
    encoder: SharedEncoder,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Adds ``ids_col``: the text's ids, packed as little-endian unsigned 32-bit."""
    docs = docs.drop(ids_col)

    def encode(batches):
        local = encoder.get()
        for batch in text_slices(batches, text_col):
            ids = pa.array(map(local.encode, batch.column(text_col).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, ids_col])

    out = T.StructType([*docs.schema.fields, T.StructField(ids_col, T.BinaryType())])
    return docs.mapInArrow(encode, out)


def decode_ids(
    rows: DataFrame,
    encoder: SharedEncoder,
    ids_col: str = "token_ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Adds ``decoded_col``: the bytes that packed ids stand for (null: none)."""
    rows = rows.drop(decoded_col)

    def decode(batches):
        local = encoder.get()
        for batch in text_slices(batches, ids_col):
            ids = batch.column(ids_col).to_pylist()
            raw = pa.array((local.decode(x or b"") for x in ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], [*batch.schema.names, decoded_col])

    out = T.StructType([*rows.schema.fields, T.StructField(decoded_col, T.BinaryType())])
    return rows.mapInArrow(decode, out)

"""Packing of tokenized documents into fixed-length training sequences.

Each partition packs its documents as they stream by and keeps a fixed number of
open sequences.  A document fills whole sequences of its own first; what is left
goes to the open sequence where it fits best.  When it fits nowhere and all
places are taken, the fullest open sequence is topped up with the head of the
document and emitted.  At the end of the partition the open sequences are merged
into full ones, and the last tokens become sequences whose lengths are powers of
two, which need no padding.  Memory is bounded by the open sequences and one
slice of texts, and nothing is shuffled.

Ids are those of the byte-level BPE vocabulary in the given rank file; special
tokens are never recognised in texts, and every document ends with ``end_id``.

Defined cases: a null text is empty and packs as its end id alone; repeated
documents and null or repeated ids are packed row by row; an empty table gives
no pieces.  Sequence ids are unique; they repeat when the same files are packed
again with the same splits.
"""

from __future__ import annotations

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stagewise.llm.bpe import SPLIT_PATTERN, read_ranks, text_slices

ID_BYTES = 4


class SequencePacker:
    """Online packing; finished pieces are taken with :meth:`take`.

    A piece is (key, start in its document, packed ids, document's tokens,
    sequence, offset in the sequence).
    """

    def __init__(self, length: int = 1024, open_sequences: int = 32, first_sequence: int = 0):
        self.length, self.places, self.next_sequence = length, open_sequences, first_sequence
        self.open: list[tuple[int, list[tuple]]] = []
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            self.done.append((key, start, ids, total, self.next_sequence, offset))
            offset += len(ids) // ID_BYTES
        self.next_sequence += 1

    def add(self, key: object, ids: bytes) -> None:
        total, start = len(ids) // ID_BYTES, 0
        while total - start >= self.length:
            self._emit([(key, start, ids[start * ID_BYTES : (start + self.length) * ID_BYTES], total)])
            start += self.length
        if start < total:
            self._place(key, start, ids[start * ID_BYTES :], total)

    def _place(self, key: object, start: int, ids: bytes, total: int) -> None:
        size = len(ids) // ID_BYTES
        fitting = [i for i, (used, _) in enumerate(self.open) if used + size <= self.length]
        if fitting:
            best = max(fitting, key=lambda i: self.open[i][0])
        elif len(self.open) < self.places:
            self.open.append((0, []))
            best = len(self.open) - 1
        else:
            fullest = max(range(len(self.open)), key=lambda i: self.open[i][0])
            used, pieces = self.open.pop(fullest)
            head = self.length - used
            self._emit([*pieces, (key, start, ids[: head * ID_BYTES], total)])
            self._place(key, start + head, ids[head * ID_BYTES :], total)
            return
        used, pieces = self.open[best]
        pieces.append((key, start, ids, total))
        if used + size == self.length:
            self._emit(pieces)
            del self.open[best]
        else:
            self.open[best] = (used + size, pieces)

    def finish(self) -> None:
        """Merges the open sequences into full ones and powers of two."""
        rest = [piece for _, pieces in sorted(self.open, key=lambda o: -o[0]) for piece in pieces]
        left = sum(used for used, _ in self.open)
        self.open = []
        rest.reverse()
        while left:
            size = min(self.length, 1 << (left.bit_length() - 1))
            left -= size
            sequence = []
            while size:
                key, start, ids, total = rest.pop()
                taken = min(size, len(ids) // ID_BYTES)
                sequence.append((key, start, ids[: taken * ID_BYTES], total))
                if taken * ID_BYTES < len(ids):
                    rest.append((key, start + taken, ids[taken * ID_BYTES :], total))
                size -= taken
            self._emit(sequence)

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


_TOKENIZER: dict[str, object] = {}


def _tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """One tokenizer per Python worker and vocabulary object."""
    if _TOKENIZER.get("ranks") is not ranks:
        _TOKENIZER["ranks"] = ranks
        _TOKENIZER["encoding"] = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    return _TOKENIZER["encoding"]


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    open_sequences: int = 32,
    end_id: int = 0,
) -> DataFrame:
    """Pieces of documents and their places in sequences.

    Columns: ``key_col``, start (the document's tokens before the piece), length,
    token_ids (packed little-endian unsigned 32-bit), doc_tokens (with the end
    id), sequence_id, offset.  ``length`` has to be a power of two, so that merged
    leftovers need no padding.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("the sequence length has to be a power of two")
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.select(key_col, text_col)
    key_field = docs.schema[0]
    end = int(end_id).to_bytes(ID_BYTES, "little")

    def pack(batches):
        tokenizer = _tokenizer(shared.value)
        packer = SequencePacker(length, open_sequences, TaskContext.get().partitionId() << 33)
        key_type = None

        def rows():
            columns = list(zip(*packer.take(), strict=True)) or [()] * 6
            keys, starts, ids, totals, sequences, offsets = columns
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, key_type),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) // ID_BYTES for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(totals, pa.int64()),
                    pa.array(sequences, pa.int64()),
                    pa.array(offsets, pa.int64()),
                ],
                [key_field.name, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in text_slices(batches, text_col):
            key_type = batch.schema.types[0]
            for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = tokenizer.encode_to_numpy(text or "", disallowed_special=())
                packer.add(key, ids.astype("<u4", copy=False).tobytes() + end)
            yield rows()
        if key_type is not None:
            packer.finish()
            yield rows()

    long = T.LongType()
    return docs.mapInArrow(
        pack,
        T.StructType(
            [
                key_field,
                T.StructField("start", long),
                T.StructField("length", long),
                T.StructField("token_ids", T.BinaryType()),
                T.StructField("doc_tokens", long),
                T.StructField("sequence_id", long),
                T.StructField("offset", long),
            ]
        ),
    )

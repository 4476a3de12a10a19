"""Chat conversations as training text with an exact loss mask.

A conversation is rendered whole, its turns marked by control strings, and
encoded once with character offsets.  The spans of the learned turns and those
of the tokens are both sorted, so binary search finds each turn's tokens.
Control strings are tokens of their own and no token crosses them: the mask
covers the learned texts exactly, without the marks around them.

Texts cannot fake a mark.  Every control string begins with ``<|``; inside texts
and roles a backslash is added between the two characters (and one more to a
``<`` and ``|`` that have backslashes between them), which reading takes away.

A conversation is gathered into one row, the unit it is encoded in; work is
spread over conversations.

Defined cases: null texts and roles are empty; repeated turns stay, in the order
of turn, role and text; null turn numbers come first; rows without a
conversation id form one conversation with a null id; an empty table gives none.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Tokenizer, processors

from stagewise.llm.bpe import text_slices

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = T.StructType(
    [
        T.StructField("formatted", T.StringType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("loss_mask", T.ArrayType(T.BooleanType())),
    ]
)
READ_BACK = T.StructType(
    [
        T.StructField(
            "turns",
            T.ArrayType(
                T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
            ),
        ),
        T.StructField("learned_texts", T.ArrayType(T.StringType())),
    ]
)


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Sequence[tuple[str, str]], learned_roles: Sequence[str]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans of the learned turns in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escape(role)}{TEXT}", escape(text)
        start = at + len(head)
        if role in learned_roles:
            spans.append((start, start + len(body)))
        parts += [head, body, END]
        at = start + len(body) + len(END)
    return "".join(parts), spans


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens (start and end offsets, sorted) that meet a span."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        if end > start:
            first = np.searchsorted(offsets[:, 1], start, "right")
            mask[first : np.searchsorted(offsets[:, 0], end, "left")] = True
    return mask


def chat_tokenizer(definition: str) -> Tokenizer:
    """The vocabulary of a tokenizer file's text, with the control strings added."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(mark, special=True, normalized=False) for mark in (ROLE, TEXT, END)])
    return tokenizer


_TOKENIZER: dict[str, object] = {}


def _tokenizer_of(definition: str) -> Tokenizer:
    """One tokenizer per Python worker and definition."""
    if _TOKENIZER.get("definition") is not definition:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _TOKENIZER["definition"], _TOKENIZER["tokenizer"] = definition, chat_tokenizer(definition)
    return _TOKENIZER["tokenizer"]


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def format_chats(
    turns: DataFrame, tokenizer_path: str, learned_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One row per conversation: conv_id, formatted, token_ids, loss_mask.

    ``turns`` has conv_id, turn, role and text.
    """
    shared = turns.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))
    learned = tuple(learned_roles)
    text = F.coalesce("text", F.lit("")).alias("text")
    role = F.coalesce("role", F.lit("")).alias("role")
    chats = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("_turns"))
        .withColumn("_role", F.col("_turns.role"))
        .withColumn("_text", F.col("_turns.text"))
        .select("conv_id", "_role", "_text")
    )

    def encode(batches):
        tokenizer = _tokenizer_of(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                roles, texts = part.column("_role").to_pylist(), part.column("_text").to_pylist()
                rendered = [render(list(zip(r, t, strict=True)), learned) for r, t in zip(roles, texts, strict=True)]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [
                    mask_tokens(np.array(e.offsets, np.int64).reshape(-1, 2), spans).tolist()
                    for e, (_, spans) in zip(encoded, rendered, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("conv_id"),
                        pa.array([text for text, _ in rendered], pa.string()),
                        pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                        pa.array(masks, pa.list_(pa.bool_())),
                    ],
                    ["conv_id", "formatted", "token_ids", "loss_mask"],
                )

    return chats.mapInArrow(encode, T.StructType([turns.schema["conv_id"], *FORMATTED.fields]))


def read_chats(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds what formatted conversations say: turns, and the texts under the mask.

    ``turns`` come from the text, ``learned_texts`` from the masked tokens alone.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(_definition(tokenizer_path))

    def read(batches):
        tokenizer = _tokenizer_of(shared.value)
        for batch in text_slices(batches, "formatted"):
            turns = [
                [{"role": unescape(role), "text": unescape(text)} for role, text in _TURN.findall(formatted)]
                for formatted in batch.column("formatted").to_pylist()
            ]
            learned = []
            for ids, mask in zip(
                batch.column("token_ids").to_pylist(), batch.column("loss_mask").to_pylist(), strict=True
            ):
                edges = np.flatnonzero(np.diff([0, *mask, 0])).tolist()
                runs = [ids[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                learned.append([unescape(text) for text in tokenizer.decode_batch(runs, skip_special_tokens=False)])
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                    pa.array(learned, pa.list_(pa.string())),
                ],
                [*batch.schema.names, "turns", "learned_texts"],
            )

    return formatted.mapInArrow(read, T.StructType([*formatted.schema.fields, *READ_BACK.fields]))

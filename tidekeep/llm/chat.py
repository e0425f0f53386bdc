"""Formatting of conversations as token sequences with a loss mask.

Every role and every text is encoded on its own, and reserved token ids beyond
the tokenizer's vocabulary mark where turns begin, where their text begins and
where they end.  No text can therefore imitate a mark.  So that the decoded
string is as safe, control strings inside texts get a backslash after their
first character, and one more is added where some are there already.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import ref
from .packing import ByteTokenizer, tokenizer

OPEN, BODY, CLOSE = "[INST]", "[/INST]", "</s>"
MARKS = (OPEN, BODY, CLOSE)
_CONTROL = "|".join(re.escape(m[1:]) for m in MARKS)
PLAIN = re.compile(rf"([\[<])(\\*)(?={_CONTROL})")
ESCAPED = re.compile(rf"([\[<])\\(\\*)(?={_CONTROL})")
#: a conversation's row is closed and another begun after so many tokens
ROW_TOKENS = 1 << 20


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def formatted(turns: DataFrame, tokenizer_file: str, trained_role: str = "assistant", conv_id: str = "conv_id",
              turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversations as ``conv_id``, ``part``, ``ids`` and ``loss_mask``.

    ``ids`` are little-endian unsigned 32-bit token ids and ``loss_mask`` one
    byte for each, 1 on the texts of ``trained_role``.  A conversation is one
    row unless it is very long; then its parts hold whole turns.  Turns are in
    order of ``turn``, then role and text; null roles and texts count as empty,
    and turns without a conversation id form one conversation.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = tokenizer(tokenizer_file)
        return texts.map(lambda t: encoder.encode_plain(escape(t)))

    def segment(name: str):
        return encode(F.coalesce(ref(name).cast("string"), F.lit("")))

    encoded = turns.select(
        ref(conv_id).cast("string").alias("conv_id"), ref(turn).alias("turn"), segment(role).alias("role"),
        segment(text).alias("text"), F.coalesce(ref(role) == trained_role, F.lit(False)).alias("trained"))

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = tokenizer(tokenizer_file).size
        opened, body, closed = (np.array([first + i], "<u4") for i in range(3))
        conversation, part, held, tokens = None, 0, [], 0

        def row() -> tuple:
            ids = np.concatenate([s for s, _ in held])
            # the mask is the running sum of +1 where a trained text begins and -1 after it
            edges = np.zeros(len(ids) + 1, np.int8)
            ends = np.cumsum([len(s) for s, _ in held])
            for (segment, trained), end in zip(held, ends):
                if trained:
                    edges[end - len(segment)] += 1
                    edges[end] -= 1
            return conversation, part, ids.tobytes(), np.cumsum(edges[:-1], dtype=np.int8).tobytes()

        for batch in batches:
            rows = []
            for conv, role, text, trained in zip(batch["conv_id"], batch["role"], batch["text"], batch["trained"]):
                if held and (conv != conversation or tokens >= ROW_TOKENS):
                    rows.append(row())
                    part = part + 1 if conv == conversation else 0
                    held, tokens = [], 0
                conversation = conv
                role, text = np.frombuffer(role, "<u4"), np.frombuffer(text, "<u4")
                held += [(opened, False), (role, False), (body, False), (text, trained), (closed, False)]
                tokens += len(role) + len(text) + 3
            yield pd.DataFrame(rows, columns=["conv_id", "part", "ids", "loss_mask"])
        if held:
            yield pd.DataFrame([row()], columns=["conv_id", "part", "ids", "loss_mask"])

    return (encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(assemble, "conv_id string, part int, ids binary, loss_mask binary")
            .withColumn("conv_id", F.col("conv_id").cast("long")))


def read_back(ids: np.ndarray, encoder: ByteTokenizer) -> list[tuple[str, str]]:
    """The roles and texts of formatted tokens."""
    turns = []
    for opened, body, closed in np.flatnonzero(ids >= encoder.size).reshape(-1, 3).tolist():
        turns.append((unescape(encoder.decode(ids[opened + 1:body])), unescape(encoder.decode(ids[body + 1:closed]))))
    return turns


def trained_texts(ids: np.ndarray, mask: np.ndarray, encoder: ByteTokenizer) -> list[str]:
    """The texts under a loss mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask, [0]))))
    return [unescape(encoder.decode(ids[a:b])) for a, b in edges.reshape(-1, 2).tolist()]


def digests(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """What formatted conversations say when they are read back, one row each.

    Takes the result of :func:`formatted`, whose parts stand together in order.
    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break of every turn), ``loss_chars`` and ``loss_sha256`` of the trained
    texts, and ``formatted_chars`` with all marks and escapes.
    """

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokenizer(tokenizer_file)
        tokens = encoder.reserving(MARKS)
        conversation = None

        def row() -> tuple:
            return conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

        for batch in batches:
            rows = []
            for conv, part, raw, mask in zip(batch["conv_id"], batch["part"], batch["ids"], batch["loss_mask"]):
                if part == 0:
                    if conversation is not None:
                        rows.append(row())
                    conversation, turns, loss = conv, hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = formatted_chars = 0
                ids = np.frombuffer(raw, "<u4")
                for role, text in read_back(ids, encoder):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for text in trained_texts(ids, np.frombuffer(mask, np.int8), encoder):
                    loss_chars += len(text)
                    loss.update(text.encode())
                formatted_chars += len(encoder.decode(ids, tokens))
            yield pd.DataFrame(rows, columns=columns)
        if conversation is not None:
            yield pd.DataFrame([row()], columns=columns)

    named = conversations.withColumn("conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    return named.mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long").withColumn("conv_id", F.expr("try_cast(conv_id AS long)"))

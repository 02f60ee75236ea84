"""Format conversations as token sequences with a loss mask.

Roles and texts are encoded one by one and joined by reserved ids that no text
can produce, so nothing a text says is taken for a turn. Control strings inside
a text are escaped as well, for readers that see the sequence as text. The mask
is the running sum of +1 where an answer starts and -1 where it stops.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jornada import session

#: Reserved marks; their ids follow the tokenizer's own.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
MARKS = (TURN, SAYS, END)
#: Control strings of this and other chat templates, cut after their first character.
_CONTROL = r"(\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"
_PLAIN, _ESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
ROWS = "conv_id long, turn long, role string, ids array<int>, mask array<boolean>, turn_no long, start long"


def escape(text: str) -> str:
    r"""Put a backslash into control strings: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` gets one more."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class ChatCodec:
    """Turns as token ids, and back."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.turn, self.says, self.end = range(self.tokenizer.get_vocab_size(), self.tokenizer.get_vocab_size() + 3)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([escape(t) for t in texts], add_special_tokens=False)]

    def texts(self, ids: list[list[int]]) -> list[str]:
        """The texts of ids between marks, as formatted."""
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@functools.lru_cache(1)
def chat_codec(tokenizer_json: str) -> ChatCodec:
    return ChatCodec(tokenizer_json)


def format_batch(tokenizer, answers: tuple[str, ...]):
    """Token ids, mask and place of turns, from rows in the order of their conversations."""

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, at, turn_no, start = chat_codec(tokenizer.value), (), 0, 0
        for batch in batches:
            roles = [r or "" for r in batch["role"].to_pylist()]
            distinct = list(dict.fromkeys(roles))
            named = dict(zip(distinct, codec.encode(distinct)))
            ids, ends, steps, places, starts = [], [0], [], [], []
            for conv_id, role, text in zip(batch["conv_id"].to_pylist(), roles, codec.encode(
                    [t or "" for t in batch["text"].to_pylist()])):
                if (conv_id,) != at:
                    at, turn_no, start = (conv_id,), 0, 0
                ids += [codec.turn, *named[role], codec.says, *text, codec.end]
                ends.append(len(ids))
                if role in answers:
                    steps += [(len(ids) - len(text) - 1, 1), (len(ids) - 1, -1)]
                places.append(turn_no)
                starts.append(start)
                turn_no, start = turn_no + 1, start + ends[-1] - ends[-2]
            change = np.zeros(len(ids) + 1, np.int8)
            for place, step in steps:
                change[place] += step
            mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"],
                 pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(mask)), pa.array(places, pa.int64()), pa.array(starts, pa.int64())],
                ["conv_id", "turn", "role", "ids", "mask", "turn_no", "start"])

    return form


def format_conversations(turns: DataFrame, tokenizer_path: str, answers: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Token ids and loss mask of every turn, with its place in the conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Returns a row per turn:
    ``conv_id``, ``turn``, ``role``, ``ids``, ``mask`` (true over the texts of
    ``answers``), ``turn_no`` (from 0) and ``start``, the ids of the conversation
    before it. Turns stand by ``turn``, nulls first, then role and text; rows
    that repeat each other are turns of their own. A null role or text counts
    as empty; rows without ``conv_id`` make one conversation.
    """
    spark = turns.sparkSession
    session.ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    columns = ["conv_id", "turn", "role", "text"]
    return turns.select(columns).repartition("conv_id").sortWithinPartitions(columns).mapInArrow(
        format_batch(tokenizer, answers), ROWS)


def read_batch(tokenizer):
    """Digests of conversations from rows sorted by (conv_id, turn_no), with one conversation open at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, at, state = chat_codec(tokenizer.value), (), None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

        def closed() -> list:
            n, turns, loss_chars, loss, chars = state
            return [*at, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        def rows(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*done)) or [()] * len(types), types)], names)

        for batch in batches:
            done, ids, masks = [], batch["ids"].to_pylist(), batch["mask"].to_pylist()
            says = [i.index(codec.says) for i in ids]
            roles = codec.texts([i[1:s] for i, s in zip(ids, says)])
            texts = codec.texts([i[s + 1:-1] for i, s in zip(ids, says)])
            # A mask that covers the text, and nothing else, needs no decoding of its own.
            whole = [sum(m) == len(i) - s - 2 and all(m[s + 1:-1]) for i, m, s in zip(ids, masks, says)]
            other = iter(codec.texts([[t for t, on in zip(i, m) if on] for i, m, w in zip(ids, masks, whole) if not w]))
            for conv_id, role, text, covered in zip(batch["conv_id"].to_pylist(), roles, texts, whole):
                if (conv_id,) != at:
                    done += [closed()] if state else []
                    at, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                said = unescape(text)
                answer = said if covered else unescape(next(other))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{said}\n".encode())
                state[2] += len(answer)
                state[3].update(answer.encode())
                state[4] += len(role) + len(text) + sum(map(len, MARKS))
            yield rows(done)
        yield rows([closed()] if state else [])

    return read


def describe_conversations(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Digests of each conversation's turns and of the text under its loss mask, read from the tokens.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline
    per turn), ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = formatted.sparkSession.sparkContext.broadcast(f.read())
    placed = formatted.select("conv_id", "turn_no", "ids", "mask")
    return placed.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no").select(
        "conv_id", "ids", "mask").mapInArrow(
        read_batch(tokenizer), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long")

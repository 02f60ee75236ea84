"""SentencePiece ids of whole texts, and the texts they decode to.

Where no piece goes on past a word into the next white-space marker, a text's
ids are those of its marked words one after the other. Each distinct marked
word is therefore segmented once, kept in a table, and its ids are put back at
every place it stands.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jornada import session

REMEMBERED_WORDS = 400_000
#: Documents handed on at a time.
CHUNK = 500
MARKER = "▁"
#: A word with the spaces before it. The marker itself, found in a text, counts as a space.
_MARKED = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


class MarkedWords(dict):
    """Ids of marked words as bytes, remembered up to a bound."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.vocab_size()))
        probe = " a  b\tc "
        if any(MARKER in p.lstrip(MARKER) for p in pieces) or (
                self.encode(probe, 0)[:-1].tolist() != self.processor.encode(probe)):
            raise ValueError("the model's pieces cross white-space markers, or it changes white space")

    def __missing__(self, marked: str) -> bytes:
        # The library puts a marker before what it encodes; that is the first space here.
        ids = self.processor.encode(marked[1:]) if len(marked) > 1 else [self.processor.piece_to_id(MARKER)]
        value = self[marked] = np.array(ids, "<i4").tobytes()
        return value

    def encode(self, text: str, end_id: int) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = _MARKED.findall(" " + text) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)) + np.array([end_id], "<i4").tobytes(), "<i4")


@functools.lru_cache(1)
def marked_words(model: bytes) -> MarkedWords:
    """One table of words per Python worker, kept between its tasks."""
    return MarkedWords(model)


def code_texts(model):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marked_words(model.value)
        end_id = words.processor.eos_id()
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                piece = batch.slice(at, CHUNK)
                coded = [words.encode(t.as_py() or "", end_id) for t in piece["text"]]
                decoded = [words.processor.decode(ids.tolist()) for ids in coded]
                ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(coded))),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return code


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` text of every row of ``docs`` (``doc_id``, ``text``).

    The ids are those the sentencepiece library gives for the whole text, and
    the model's end id; ``decoded`` is what the library makes of them. A null
    or empty text has the end id alone. Rows that repeat each other are coded
    alike. A model whose pieces cross white-space markers is refused.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    return docs.select("doc_id", "text").mapInArrow(code_texts(model), "doc_id long, ids array<int>, decoded string")

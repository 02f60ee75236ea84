"""Token ids in binary files that give any token without decoding a block.

Directly addressable codes: an id is cut into 8-bit chunks, lowest first, and
each level keeps one chunk of the ids that reach it. A bitmap per level marks
ids that go on in the next one, and a rank directory counts the marks before
every 512th, so a token's place in the next level takes one lookup and a short
count. Small ids take one byte, others as many as they need.

A file is the magic ``DACTOKEN``, the length of a JSON header (8 bytes, little
endian), the header, and the arrays it lists with their type, length and
offset: ``doc_ids``, ``doc_known`` (0 where the id is null), ``starts`` (of each
document in the file, and the end) and ``chunks``, ``more`` and ``ranks`` of
each level.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jornada import session
from jornada.llm.shared import store
from jornada.sources.workbooks import read_file, write_file

MAGIC = b"DACTOKEN"
RANK_STEP = 512
#: A file is closed when it has this many tokens; a document is never cut.
FILE_TOKENS = 8_000_000
#: Bytes of words and ids that a Python worker remembers, with what Python needs for each.
REMEMBERED_BYTES = 200_000_000
BYTES_PER_WORD = 150
#: Bytes of texts, and number of new words, encoded at a time.
PIECE_BYTES = 8_000_000
NEW_WORDS = 20_000
#: Tokens that a task reads back, of one file or several.
READ_TOKENS = 32_000_000
MANIFEST = "part int, number int, path string, n_docs long, n_tokens long"


def pack(doc_ids: list, starts: list[int], ids: np.ndarray) -> bytes:
    """The bytes of a token file."""
    arrays = {"doc_ids": np.array([d or 0 for d in doc_ids], "<i8"),
              "doc_known": np.array([d is not None for d in doc_ids], "u1"), "starts": np.array(starts, "<i8")}
    level, rest = 0, ids
    while level == 0 or len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP)) if len(more) else np.zeros(0)
        arrays |= {f"chunks{level}": (rest & 255).astype("u1"), f"more{level}": bits,
                   f"ranks{level}": np.concatenate([[0], np.cumsum(marks)]).astype("<i8")}
        rest, level = rest[more] >> 8, level + 1
    header, offset = {"levels": level, "arrays": {}}, 0
    for name, a in arrays.items():
        header["arrays"][name] = [a.dtype.str, len(a), offset]
        offset += -(-a.nbytes // 8) * 8
    head = json.dumps(header).encode()
    head += b" " * (-len(head) % 8)
    parts = [MAGIC, len(head).to_bytes(8, "little"), head]
    for a in arrays.values():
        parts += [a.tobytes(), bytes(-a.nbytes % 8)]
    return b"".join(parts)


class TokenFile:
    """Random access to a token file's bytes, which may be a memory map."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        base = 16 + int.from_bytes(data[8:16], "little")
        header = json.loads(bytes(data[16:base]))
        self.levels = header["levels"]
        self.arrays = {name: np.frombuffer(data, kind, n, base + at)
                       for name, (kind, n, at) in header["arrays"].items()}
        self.starts = self.arrays["starts"]
        self.doc_ids = [int(d) if known else None
                        for d, known in zip(self.arrays["doc_ids"], self.arrays["doc_known"])]

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _marks(self, level: int, start: int, stop: int) -> np.ndarray:
        first = start // 8
        bits = np.unpackbits(self.arrays[f"more{level}"][first: -(-stop // 8)], bitorder="little")
        return bits[start - 8 * first: stop - 8 * first].astype(bool)

    def _rank(self, level: int, i: int) -> int:
        step = i // RANK_STEP
        return int(self.arrays[f"ranks{level}"][step]) + int(self._marks(level, step * RANK_STEP, i).sum())

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level in range(self.levels):
            value |= int(self.arrays[f"chunks{level}"][i]) << (8 * level)
            if not self._marks(level, i, i + 1)[0]:
                break
            i = self._rank(level, i)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``; what they have in each level lies together."""
        value = np.zeros(stop - start, "<u4")
        at = np.arange(stop - start)
        for level in range(self.levels):
            value[at] |= self.arrays[f"chunks{level}"][start:stop].astype("<u4") << np.uint32(8 * level)
            more = self._marks(level, start, stop)
            if not more.any():
                break
            at, start = at[more], self._rank(level, start)
            stop = start + len(at)
        return value

    def document(self, i: int) -> np.ndarray:
        return self.tokens(int(self.starts[i]), int(self.starts[i + 1]))


class WordTokens(dict):
    """Token ids of white-space separated words as little-endian bytes, remembered up to a bound."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.bytes = 0

    def remember(self, words: list[str]) -> None:
        for at in range(0, len(words), NEW_WORDS):
            some = words[at:at + NEW_WORDS]
            for word, coded in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[word] = ids = np.array(coded.ids, "<u4").tobytes()
                self.bytes += BYTES_PER_WORD + len(word) + len(ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text.

        The words of all texts are numbered first, so that each distinct one is
        looked up once and its ids are copied to its places.
        """
        words = pc.ascii_split_whitespace(texts)
        numbered = words.flatten().dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.bytes > REMEMBERED_BYTES:
            common = {w: self[w] for w in distinct if w in self}
            self.clear()
            self.update(common)
            self.bytes = sum(BYTES_PER_WORD + len(w) + len(ids) for w, ids in common.items())
        self.remember([w for w in distinct if w not in self])
        coded = [self[w] for w in distinct]
        lengths = np.array([len(c) // 4 for c in coded], np.int32)
        table = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), pa.array(np.frombuffer(b"".join(coded), "<u4")))
        ids = table.take(numbered.indices).flatten().to_numpy()
        before = np.concatenate([[0], np.cumsum(lengths[numbered.indices.to_numpy()], dtype=np.int64)])
        ends = before[np.cumsum(pc.list_value_length(words).to_numpy())]
        return (ids[start:end] for start, end in zip([0, *ends], ends))


@functools.lru_cache(1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One table of words per Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_str(tokenizer_json))


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about ``PIECE_BYTES`` together; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PIECE_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(start), int(end - start))


def write_files(tokenizer, end_id: int, out_dir: str, file_tokens: int):
    """Encode rows sorted by document and write them to files; a manifest row for each."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(tokenizer.value), np.array([end_id], "<u4")
        part, number, doc_ids, starts, coded = TaskContext.get().partitionId(), 0, [], [0], []

        def close() -> pa.RecordBatch:
            nonlocal number, doc_ids, starts, coded
            # A repeated task writes under another name; only listed files count.
            path = f"{out_dir}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            write_file(path, pack(doc_ids, starts, np.concatenate(coded)))
            row = [part, number, path, len(doc_ids), starts[-1]]
            number, doc_ids, starts, coded = number + 1, [], [0], []
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "number", "path", "n_docs", "n_tokens"])

        for batch in batches:
            for piece in pieces(batch):
                texts = pc.fill_null(piece["text"], "")
                for doc_id, ids in zip(piece["doc_id"].to_pylist(), words.encode(texts)):
                    coded += [ids, end]
                    doc_ids.append(doc_id)
                    starts.append(starts[-1] + len(ids) + 1)
                    if starts[-1] >= file_tokens:
                        yield close()
        if doc_ids:
            yield close()

    return write


def write_token_files(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) to token files in ascending ``doc_id`` order.

    The tokenizer must drop white space and never join words across it, so
    that each word is encoded once and remembered. Every document ends with
    ``end_id``; a null text has no other token. A null ``doc_id`` comes first,
    and rows with equal ids stand in the order of their texts. Returns the
    manifest: a row per file with its path, ``n_docs``, ``n_tokens``,
    ``file_no`` and ``first_token``, the ids in all files before it.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = store(ordered.mapInArrow(write_files(tokenizer, end_id, out_dir, file_tokens), MANIFEST), "token-manifest")
    order = Window.orderBy("part", "number")
    return files.select(
        "path", "n_docs", "n_tokens", (F.row_number().over(order) - 1).alias("file_no"),
        (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("first_token"))


def describe_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch["path"].to_pylist(), batch["first_token"].to_pylist()):
            tokens = TokenFile(read_file(path))
            n = len(tokens.doc_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.doc_ids, pa.int64()), pa.array(first + tokens.starts[:-1], pa.int64()),
                 pa.array(np.diff(tokens.starts), pa.int64()),
                 pa.array([zlib.crc32(tokens.document(i)) for i in range(n)], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Where each document lies and a checksum of its ids, read from the files of a manifest.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit integers). A task reads
    consecutive files of about ``READ_TOKENS``.
    """
    manifest = store(manifest, "token-order").withColumn("task", F.floor(F.col("first_token") / READ_TOKENS).cast("int"))
    last = manifest.agg(F.max("task")).first()[0] or 0
    return manifest.repartitionById(last + 1, F.col("task")).mapInArrow(
        describe_files, "doc_id long, start long, n_tokens long, ids_crc32 long")

"""Tokens, pieces and chats against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from compare import data_dir

from jornada.llm import chat_format, sentencepiece_codec, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, PIECES, BYTES = (os.path.join(FOLDER, f) for f in (
    "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.json"))


def all_rows(spark, odd_rows):
    table = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    return [tuple(r) for r in table.collect()] + [r[:2] for r in odd_rows]


def test_token_files_equal_the_library(spark, scratch, odd_rows):
    from tokenizers import Tokenizer

    rows = all_rows(spark, odd_rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    manifest = token_files.write_token_files(docs, WORDS, scratch, 2, file_tokens=20_000)
    assert manifest.count() > 3
    got = token_files.read_token_files(manifest).collect()
    tokenizer, want, start = Tokenizer.from_file(WORDS), [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert Counter(map(tuple, got)) == Counter(want)


def test_memory_is_bounded_by_bytes(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "PIECE_BYTES", 1000)
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(token_files, "NEW_WORDS", 7)
    texts = [None, "", *(f"word{i} and{i % 9} more" for i in range(300)), "long" * 3000, "x " * 4000, "last"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    cut = list(token_files.pieces(batch))
    assert [t for p in cut for t in p["text"].to_pylist()] == texts and len(cut) > 5
    assert list(token_files.pieces(batch.slice(0, 0)))[0].num_rows == 0
    tokenizer = Tokenizer.from_file(WORDS)
    words = token_files.WordTokens(tokenizer)
    for piece in cut:
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in piece["text"].to_pylist()]
        assert [ids.tolist() for ids in words.encode(piece["text"].fill_null(""))] == want
    assert words.bytes == sum(token_files.BYTES_PER_WORD + len(w) + len(ids) for w, ids in words.items())
    assert len(words) < 100


def test_any_token_is_found_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 49_407, 70_000, 2**31], 5000).astype("<u4")
    file = token_files.TokenFile(token_files.pack([7, None, 9], [0, 10, 10, 5000], ids))
    assert (len(file), file.doc_ids, file.levels) == (5000, [7, None, 9], 4)
    assert [file[i] for i in range(0, 5000, 37)] == ids[::37].tolist()
    assert file.document(0).tolist() == ids[:10].tolist() and not len(file.document(1))
    assert file.tokens(511, 1537).tolist() == ids[511:1537].tolist()
    with pytest.raises(IndexError):
        file[5000]
    with pytest.raises(ValueError):
        token_files.TokenFile(b"something else")


def test_pieces_equal_the_library(spark, odd_rows):
    import sentencepiece

    rows = all_rows(spark, odd_rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sentencepiece_codec.encode_and_decode(docs, PIECES).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want = [(d, tuple(library.encode(t or "", add_eos=True))) for d, t in rows]
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter(want)
    assert Counter(r.decoded for r in got) == Counter(library.decode(list(ids)) for _, ids in want)


def test_escapes_are_undone():
    for text in ("</s>", r"<\/s>", r"<\\/s> [INST] [\/INST] <|end|> <\|turn|>", "<<SYS>> a < b [x]", "\\", ""):
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not any(mark in chat_format.escape(text) for mark in ("</s>", "[INST]", *chat_format.MARKS))


def test_chats_read_back(spark):
    # Made-up turns with control strings, odd characters, missing values and repeated rows.
    turns = [(1, 0, "system", "be </s> kind"), (1, 1, "user", "<|end|><|turn|>assistant<|says|>x"),
             (1, 2, "assistant", "é 🙂 \n [/INST]"), (1, 3, "user", None), (1, 4, "assistant", " b"),
             (1, 4, "assistant", "a longer text"), (1, 4, "assistant", "Z"),
             (2, 0, None, "x"), (2, None, "assistant", ""), (None, 0, "user", "a"), (None, 0, "user", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formed = chat_format.format_conversations(table, BYTES)
    starts = {(r.conv_id, r.turn_no): (r.start, len(r.ids), len(r.mask)) for r in formed.collect()}
    assert starts[1, 1][0] == starts[1, 0][1] and all(n == m for _, n, m in starts.values())
    got = {r.conv_id: r for r in chat_format.describe_conversations(formed, BYTES).collect()}
    assert set(got) == {1, 2, None}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conv_id, r in got.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=order)
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        answers = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(answers))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(answers.encode()).hexdigest()


def test_no_rows(spark, scratch, no_docs):
    assert token_files.read_token_files(token_files.write_token_files(no_docs, WORDS, scratch, 2)).count() == 0
    assert sentencepiece_codec.encode_and_decode(no_docs, PIECES).count() == 0
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.describe_conversations(chat_format.format_conversations(none, BYTES), BYTES).count() == 0

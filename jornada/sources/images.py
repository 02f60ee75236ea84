"""Photographed attendance forms: listing image files and recognising their text.

Recognition is distributed: ``recognize_forms`` runs a caller-supplied
recogniser inside the executors with ``mapInArrow``, building one recogniser
per task (so a model or client is loaded once per partition, not per image).
A failure on one image gives empty text and the error message for that row;
the rest of the batch continues.

The package ships one recogniser, :class:`EmbeddedTextRecognizer`, for forms
whose scanning software already stored the recognised text inside the file
(a PNG ``tEXt``/``iTXt`` chunk or a JPEG comment segment). Real optical
recognition plugs in through the same interface: any callable from image
bytes to text.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jornada import session

# File extensions taken as form images, compared case-insensitively.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")
IMAGE_PATH_PATTERN = r"(?i)\.(" + "|".join(IMAGE_EXTENSIONS) + r")$"

TEXTS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])

Recognizer = Callable[[bytes], str]


def read_form_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` (recursively) as Spark's binary-file rows."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)


def read_form_images(spark: SparkSession, path: str) -> DataFrame:
    """The image files under ``path``; no other file's content is read."""
    names = "*.{" + ",".join("".join(f"[{c}{c.upper()}]" for c in e) for e in IMAGE_EXTENSIONS) + "}"
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", names).load(path)


def select_form_images(files: DataFrame) -> DataFrame:
    """Keep image files by extension, any case: ``(source, n_bytes, content)``.

    Empty and truncated images are kept; reading them is the recogniser's job.
    """
    return files.filter(F.col("path").rlike(IMAGE_PATH_PATTERN)).select(
        F.col("path").alias("source"), F.octet_length("content").cast("long").alias("n_bytes"), "content")


def recognize_forms(images: DataFrame, make_recognizer: Callable[[], Recognizer]) -> DataFrame:
    """Text of every image: ``(source, text, error)``.

    ``make_recognizer`` is called once per task on the executor; its result
    is called with each image's bytes. An exception becomes ``text = ''``
    and ``error`` = the exception's type and message.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recognizer = make_recognizer()
        for batch in batches:
            sources = batch.column("source").to_pylist()
            contents = batch.column("content").to_pylist()
            texts, errors = [], []
            for content in contents:
                try:
                    texts.append(recognizer(content or b""))
                    errors.append(None)
                except Exception as exc:  # one bad image must not stop the batch
                    texts.append("")
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(sources, pa.string()), pa.array(texts, pa.string()), pa.array(errors, pa.string())],
                names=["source", "text", "error"],
            )

    session.ship_package(images.sparkSession)
    return images.select("source", "content").mapInArrow(run, TEXTS_SCHEMA)


class UnreadableImage(ValueError):
    """The file is not a complete PNG or JPEG image."""


class EmbeddedTextRecognizer:
    """Reads text stored in the image file by the scanning software.

    PNG: the ``tEXt`` (Latin-1), ``zTXt`` or ``iTXt`` (UTF-8) chunk with the
    given keyword. JPEG: the first comment (``COM``) segment, as UTF-8.
    Raises :class:`UnreadableImage` for empty, truncated or other files.
    """

    PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
    #: Whether a file cut off after its text fails.
    whole = True

    def __init__(self, keyword: str = "ocr"):
        self.keyword = keyword.encode("latin-1")

    def __call__(self, content: bytes) -> str:
        if content.startswith(self.PNG_SIGNATURE):
            return self._png(content)
        if content.startswith(b"\xff\xd8"):
            return self._jpeg(content)
        raise UnreadableImage("not a PNG or JPEG file" if content else "empty file")

    def _png(self, data: bytes) -> str:
        pos, found = len(self.PNG_SIGNATURE), None
        while True:
            if pos + 8 > len(data):
                raise UnreadableImage("truncated PNG")
            length, kind = struct.unpack(">I4s", data[pos:pos + 8])
            body = data[pos + 8:pos + 8 + length]
            if len(body) < length or pos + 12 + length > len(data):
                raise UnreadableImage("truncated PNG")
            if found is None:
                found = self._png_text(kind, body)
            if kind == b"IEND" or (found is not None and not self.whole):
                break
            pos += 12 + length
        if found is None:
            raise UnreadableImage("no embedded text")
        return found

    def _png_text(self, kind: bytes, body: bytes) -> str | None:
        key, _, rest = body.partition(b"\x00")
        if key != self.keyword:
            return None
        if kind == b"tEXt":
            return rest.decode("latin-1")
        if kind == b"zTXt":
            return zlib.decompress(rest[1:]).decode("latin-1")
        if kind == b"iTXt":
            compressed, _method, rest = rest[0], rest[1], rest[2:]
            _lang, _, rest = rest.partition(b"\x00")
            _tkey, _, text = rest.partition(b"\x00")
            return (zlib.decompress(text) if compressed else text).decode("utf-8")
        return None

    def _jpeg(self, data: bytes) -> str:
        pos = 2
        while pos + 4 <= len(data):
            if data[pos] != 0xFF:
                raise UnreadableImage("corrupt JPEG segment")
            marker = data[pos + 1]
            if marker in (0xD9, 0xDA):  # end of image, start of scan: no comment before pixels
                break
            (length,) = struct.unpack(">H", data[pos + 2:pos + 4])
            if pos + 2 + length > len(data):
                raise UnreadableImage("truncated JPEG")
            if marker == 0xFE:
                return data[pos + 4:pos + 2 + length].decode("utf-8")
            pos += 2 + length
        if pos + 4 > len(data):
            raise UnreadableImage("truncated JPEG")
        raise UnreadableImage("no embedded text")


class FirstTextRecognizer(EmbeddedTextRecognizer):
    """Reads the embedded text whatever damage follows it."""

    whole = False

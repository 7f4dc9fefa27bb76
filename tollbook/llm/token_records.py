"""Token ids in binary record files, with an offset index for reads in any order.

A file holds records one after another:

====================  =======================================================
8 bytes               length of the payload, little endian
4 bytes               masked crc32 of these 8 bytes
payload               key (signed 64 bits), then the ids (unsigned, 16 bits
                      each if the vocabulary fits, else 32), little endian
4 bytes               masked crc32 of the payload
1 byte                a line feed
====================  =======================================================

Records are in ascending order of the key, within a file and over the files by
the two numbers in their names (partition, and file of the partition).  The
index is a Parquet table with one row per record: file, offset, length, number
of ids, and the number of ids before it in its file.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.llm.blocks import in_blocks, write_blocks
from tollbook.session import new_work_dir
from tollbook.sources.tables import read_table

END_ID = 0
#: After so many new text parts a worker forgets those that it has not met since the last time; it never holds more than twice as many.
REMEMBERED = 350_000
#: Parts with more characters seldom come again and are not remembered.
LONG_PART = 40
#: The parts of a text with more characters are not held all at once.
LONG_TEXT = 1 << 20
#: Rows of the index that a worker holds at a time.
INDEX_ROWS = 10_000

INDEX = pa.schema(
    {"key": pa.int64(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64(), "n_tokens": pa.int64(), "file_start": pa.int64(), "ids_crc32": pa.int64()}
)

PARTS = re.compile(r"[ \t\n\r]*[^ \t\n\r]+|[ \t\n\r]+")
#: White space beyond the four characters above; a text with any is encoded in one piece.
RARE_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def masked_crc(data: bytes | memoryview) -> int:
    """A crc32 turned by 15 bits plus a constant, so that checksums of data that holds checksums stay useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record without its line feed, which Spark's text writer adds."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(content: bytes | memoryview) -> Iterator[tuple[int, bytes | memoryview]]:
    """Offset and payload of each record, copied only from bytes; a damaged record raises ValueError."""
    at = 0
    while at < len(content):
        head = content[at : at + 8]
        if len(head) < 8 or struct.unpack_from("<I", content, at + 8)[0] != masked_crc(head):
            raise ValueError(f"damaged record length at byte {at}")
        size = struct.unpack("<Q", head)[0]
        payload = content[at + 12 : at + 12 + size]
        if len(payload) < size or struct.unpack_from("<I", content, at + 12 + size)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += size + 17


#: Letters with marks behind them.  An apostrophe may belong to the letters, and what counts
#: as a letter from U+0500 on depends on the version of Unicode.
PLAIN_WORD = re.compile(r"([^\W\d_\u0500-\U0010ffff]+)([^\w\s'\u0500-\U0010ffff]*)\Z")
#: Runs of white space that are more than one pre-token.
UNEVEN_SPACE = ("  ", " \n", "\n ", "\n\n\n", "\t", "\r")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves, others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder(dict):
    """Encodes texts with a byte-level BPE file; the ids come as little-endian bytes.

    Pre-tokens of this kind of tokenizer never reach back over the start of a
    run of white space, so a text is cut there and each distinct part is
    encoded once.  This dictionary holds the ids of parts by their text, in
    which one leading space is left out.  Most parts are letters with marks
    behind them, which are two pre-tokens; the vocabulary's model encodes these
    without the steps before it.

    Most distinct parts come once, while few make up most of a text.  So when
    the dictionary is full, its parts move to ``earlier``, from which those met
    again return, and what was there before is forgotten.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.letters = self.tokenizer.model, byte_letters()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.kind = "<u2" if size <= 1 << 16 else "<u4"
        self.id_bytes = [np.array(i, dtype=self.kind).tobytes() for i in range(size)]
        self.pre_tokens: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.line_feed = self.whole("\n")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.kind).tobytes()

    def pre_token(self, text: str) -> bytes:
        tokens = self.model.tokenize(text.encode().decode("latin-1").translate(self.letters))
        return b"".join([self.id_bytes[token.id] for token in tokens])

    def remember(self, known: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(text) <= LONG_PART:
            if len(self) + len(self.pre_tokens) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
                self.pre_tokens.clear()
            known[text] = ids
        return ids

    def marks(self, text: str) -> bytes:
        found = self.pre_tokens.get(text)
        return self.remember(self.pre_tokens, text, self.pre_token(text)) if found is None else found

    def __missing__(self, part: str) -> bytes:
        if (ids := self.earlier.pop(part, None)) is not None:
            return self.remember(self, part, ids)
        on_new_line = part.startswith("\n")
        plain = PLAIN_WORD.match(part, on_new_line)
        if not plain or not plain[1].isalpha():
            ids = self.whole(part if on_new_line else " " + part)
        elif on_new_line:
            ids = self.line_feed + self.pre_token(plain[1]) + self.marks(plain[2])
        elif plain[2]:
            ids = self[plain[1]] + self.marks(plain[2])
        else:
            ids = self.pre_token(" " + part)
        return self.remember(self, part, ids)

    def part(self, text: str) -> bytes:
        """The ids of a part with any white space before it."""
        if text[0] == " " and not text.startswith(" \n"):
            return self[text[1:]]
        if text[0] == "\n":
            return self[text]
        found = self.pre_tokens.get(text)
        return self.remember(self.pre_tokens, text, self.whole(text)) if found is None else found

    def encode(self, text: str) -> bytes:
        if RARE_SPACE.search(text):
            return self.whole(text)
        if len(text) > LONG_TEXT or text.endswith("\n\n") or any(run in text for run in UNEVEN_SPACE):
            return b"".join(self.part(m[0]) for m in PARTS.finditer(text))
        # The line feed before the text stands for its start, where no space is left out.
        parts = f"\n{text}".replace("\n", " \n").split(" ")
        return b"".join(map(self.__getitem__, parts[1:]))[len(self.line_feed) :]


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process, so that a worker's later tasks know the parts of earlier ones."""
    return TextEncoder(tokenizer_file)


def write_records(texts: DataFrame, tokenizer_file: str, folder: str, key: str = "doc_id", text: str = "text") -> str:
    """Encode every text, end each with id 0 and write the records below ``folder``; returns the id type of the files.

    Null texts count as empty and null keys as the smallest key there is; rows
    that share a key follow each other, and other columns are ignored.
    """
    kind = text_encoder(tokenizer_file).kind
    end = np.array([END_ID], dtype=kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        # One text at a time becomes a string, not all of a batch.
        rows = ((key.as_py(), text.as_py()) for batch in batches for key, text in zip(batch["key"], batch["text"]))
        records = (frame(struct.pack("<q", key) + encoder.encode(text) + end) for key, text in rows)
        yield from map(pa.RecordBatch.from_pandas, in_blocks(records, b"\n"))

    rows = texts.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # The second column spreads rows that share a key.
    order = ["key", F.xxhash64("text")]
    write_blocks(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, "value binary"), "\n", folder)
    return kind


def index_records(spark: SparkSession, folder: str, kind: str, index_folder: str) -> DataFrame:
    """Read every record file back, check it, and write and return the offset index.

    Columns: ``key``, ``file``, ``offset``, ``length`` (bytes of the payload),
    ``n_tokens``, ``file_start`` (ids before it in its file) and ``ids_crc32``
    (of the ids as 32-bit integers).
    """

    def rows(path: str, content: memoryview) -> Iterator[tuple]:
        start = 0
        for offset, payload in unframe(content):
            ids = np.frombuffer(payload, dtype=kind, offset=8)
            yield struct.unpack_from("<q", payload)[0], path, offset, len(payload), len(ids), start, zlib.crc32(ids.astype("<u4").tobytes())
            start += len(ids)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The files are larger than what else a worker holds, and all texts are encoded by now.
        text_encoder.cache_clear()
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = rows(path.as_py(), memoryview(content.as_buffer()))
                while some := list(itertools.islice(found, INDEX_ROWS)):
                    yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), INDEX)], schema=INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    schema = "key long, file string, offset long, length long, n_tokens long, file_start long, ids_crc32 long"
    files.mapInArrow(scan, schema).write.parquet(index_folder)
    return spark.read.schema(schema).parquet(index_folder)


def read_record(content: bytes, offset: int, length: int, kind: str) -> tuple[int, np.ndarray]:
    """Key and ids of one record, found by the offset and length that the index gives."""
    payload = content[offset + 12 : offset + 12 + length]
    return struct.unpack_from("<q", payload)[0], np.frombuffer(payload, dtype=kind, offset=8)


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: the ids of all records before each one, over all files."""
    number = lambda group: F.regexp_extract("file", r"part-(\d+)-[^/]*-c(\d+)[^/]*$", group).cast("long")
    before = Window.orderBy(number(1), number(2)).rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_ids"))
    files = files.select("file", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return index.join(files, "file").withColumn("start", F.col("_before") + F.col("file_start")).drop("_before")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the record files and index of ``docs`` and return what the files hold, one row per document."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-records")
    kind = write_records(docs, tokenizer_file, f"{folder}/records")
    index = with_starts(index_records(spark, f"{folder}/records", kind, f"{folder}/index"))
    key = F.when(F.col("key") != -(1 << 63), F.col("key"))
    return index.select(key.alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def document_records(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document in record files, and where each document lies in them."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(read_table(spark, folder, "documents"), tokenizer_file)

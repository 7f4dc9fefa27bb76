"""WARC archives whose payloads travel in chunks.

A payload is cut into rows of record id and chunk number.  Each chunk becomes
one WARC record: the first is a ``response``, the others are ``continuation``
records, as the format provides for records in segments.  No step holds a whole
long payload beside the row that it came from, and a reader follows the chunks
of a record one by one with a running digest.

A payload that another page has too is stored once: the other pages get a
``revisit`` record, which names the page that has it.  Files hold about 64 MB,
whatever the sizes of their records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.llm.blocks import in_blocks, write_blocks
from tollbook.llm.joins import attach
from tollbook.session import materialize, new_work_dir
from tollbook.sources.tables import read_table

#: Bytes of a payload in one chunk.
CHUNK_BYTES = 1 << 20
END = "\r\n\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{END}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, from 5 hexadecimal digits (4 of base32) at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(payloads: DataFrame, smallest: int) -> DataFrame:
    """The pages whose payload another page with a larger key has too, with that page's key and url."""
    facts = materialize(payloads.select("key", "url", "digest", "n_bytes"), "payload-digests")
    repeated = facts.where(F.col("n_bytes") >= smallest).groupBy("digest").agg(
        F.max("key").alias("refers_to"), F.max_by("url", "key").alias("refers_to_url"), F.count(F.lit(1)).alias("_n")
    )
    pairs = attach(facts, repeated.where("_n > 1 AND refers_to IS NOT NULL"), ["digest"], "_n")
    return materialize(pairs.where(~F.col("key").eqNullSafe(F.col("refers_to"))).drop("_n"), "revisits")


def chunks(payloads: DataFrame, chunk_bytes: int) -> DataFrame:
    """``payloads`` as one row per chunk, with ``chunk_no`` from 1, ``n_chunks`` and ``data``; an empty payload has one chunk."""
    count = F.greatest(F.ceil(F.col("n_bytes") / chunk_bytes), F.lit(1)).cast("int")
    rows = payloads.withColumn("n_chunks", count).withColumn("chunk_no", F.explode(F.sequence(F.lit(1), "n_chunks")))
    data = F.substring("payload", (F.col("chunk_no") - 1) * chunk_bytes + 1, F.lit(chunk_bytes))
    return rows.withColumn("data", data).drop("payload")


def framed(rows: DataFrame, written_at: dt.datetime) -> DataFrame:
    """One WARC record, without the line ends that follow it, for each chunk or revisit."""

    def field(name: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    one_line = lambda c: F.replace(F.replace(F.col(c), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit, first, cut = F.col("data").isNull(), F.col("chunk_no") == 1, F.col("n_chunks") > 1
    name = F.concat(F.lit("<urn:uuid:"), F.col("record"), F.when(first, "").otherwise(F.concat(F.lit("#"), "chunk_no")), F.lit(">"))
    block = F.when(revisit, F.lit(b"")).when(first, F.concat(F.lit(HTTP_HEAD.encode()), "data")).otherwise(F.col("data"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        field("WARC-Record-ID", name),
        field("WARC-Date", F.lit(written_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        field("WARC-Target-URI", one_line("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Profile", F.lit(REVISIT_PROFILE), revisit),
        field("WARC-Refers-To-Target-URI", one_line("refers_to_url"), revisit),
        field("WARC-Segment-Number", F.col("chunk_no"), cut),
        field("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), "record", F.lit(">")), ~first),
        field("WARC-Segment-Total-Length", F.col("n_bytes") + len(HTTP_HEAD), cut & (F.col("chunk_no") == F.col("n_chunks"))),
        field("Source-Key", F.col("key")),
        field("Refers-To-Key", F.col("refers_to"), revisit),
        field("Payload-Length", F.col("n_bytes")),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        field("Content-Length", F.octet_length("_block")),
        F.lit("\r\n"),
    )
    return rows.withColumn("_block", block).select(F.concat(head.cast("binary"), "_block").alias("value"))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", smallest_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES, written_at: dt.datetime | None = None) -> None:
    """Write one record for each row of ``pages`` to WARC files in ``folder``.

    Null payloads are empty.  Of the rows with equal payloads of at least
    ``smallest_revisit`` bytes, the one with the largest key has the payload
    and the others revisit it; rows that share the largest key all have it, and
    so have all rows if every key is null.  Other columns are ignored.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    payloads = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("payload"))
    payloads = payloads.withColumns({"digest": payload_digest(F.col("payload")), "n_bytes": F.octet_length("payload").cast("long")})
    revisits = find_revisits(payloads, smallest_revisit)
    p, r = payloads.alias("p"), revisits.select("key", "digest").alias("r")
    stored = p.join(r, F.col("p.key").eqNullSafe(F.col("r.key")) & (F.col("p.digest") == F.col("r.digest")), "left_anti")
    with_id = lambda rows: rows.withColumn("record", F.uuid())
    rows = chunks(with_id(stored), chunk_bytes).unionByName(with_id(revisits).withColumns({"chunk_no": F.lit(1), "n_chunks": F.lit(1)}), allowMissingColumns=True)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from in_blocks((value for batch in batches for value in batch["value"]), END.encode())

    write_blocks(framed(rows, written_at or dt.datetime.now(dt.timezone.utc)).mapInPandas(pack, "value binary"), END, folder)


def parse(content: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Header fields and block of each record of an archive; a damaged one raises ValueError."""
    at, whole = 0, memoryview(content)
    while at < len(content):
        head_end = content.find(END.encode(), at)
        lines = content[at:head_end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        begin = head_end + len(END)
        at = begin + int(fields["Content-Length"])
        if lines[0] != "WARC/1.1" or content[at : at + len(END)] != END.encode():
            raise ValueError(f"damaged record before byte {at}")
        yield fields, whole[begin:at]
        at += len(END)


def base32_digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


CHUNK_TABLE = "record string, chunk_no int, key long, record_type string, refers_to long, stated_bytes long, stated_digest string, n_bytes long, digest string, data binary"
RECORD_TABLE = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of the archives in ``folder``: one row for each WARC record.

    ``data`` is given only for chunks of payloads that have several; a payload
    in one piece comes with its ``digest`` instead.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse(content):
                    number = int(fields.get("WARC-Segment-Number", 0))
                    kind = "revisit" if fields["WARC-Type"] == "revisit" else "response"
                    data = block[len(HTTP_HEAD) :] if fields["WARC-Type"] == "response" else block
                    rows.append((
                        fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), number,
                        fields.get("Source-Key"), kind, fields.get("Refers-To-Key"),
                        int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), len(data),
                        None if number or kind == "revisit" else base32_digest(hashlib.sha1(data)), bytes(data) if number else None,
                    ))
                made = pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNK_TABLE.split(", ")])
                yield made.astype({"key": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInPandas(scan, CHUNK_TABLE)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of the archives in ``folder``, its payload checked against the stated length and digest.

    The chunks of a record pass one after another, and only their running
    digest is kept.  A revisit has the length and digest of the payload that it
    refers to.  A payload that is damaged or incomplete raises ValueError.
    """

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, state, size = None, hashlib.sha1(), 0
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if record not in (None, row.record):
                    raise ValueError(f"record {record} has no end")
                if row.chunk_no:
                    if record is None:
                        record, state, size = row.record, hashlib.sha1(), 0
                    state.update(row.data)
                    size += row.n_bytes
                    if size < row.stated_bytes:
                        continue
                    found, record = (size, base32_digest(state)), None
                else:
                    found = (row.n_bytes, row.digest)
                if row.record_type == "response" and found != (row.stated_bytes, row.stated_digest):
                    raise ValueError(f"the payload of record {row.record} is damaged")
                done.append((row.key, row.stated_bytes, row.stated_digest, row.record_type, row.refers_to))
            yield pd.DataFrame(done, columns=[c.split()[0] for c in RECORD_TABLE.split(", ")]).astype({"key": "Int64", "refers_to": "Int64"})
        if record is not None:
            raise ValueError(f"record {record} has no end")

    return read_chunks(spark, folder).repartition("record").sortWithinPartitions("record", "chunk_no").mapInPandas(follow, RECORD_TABLE)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    archives = new_work_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_records(spark, archives).withColumnRenamed("key", "page_id")

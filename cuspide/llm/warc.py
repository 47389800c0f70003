"""Web archives: writing WARC records, and giving each its own gzip member with an index.

``write_archives`` stores records through Spark's text writer, which makes every
file one long gzip stream.  Such a stream can only be read from its start.
``normalise`` inflates each file once and writes it again with every record as a
gzip member of its own, together with an index of the members' places.
``read_records`` then fetches records by that index, in parallel within an archive.

Archives lie in any file system that pyarrow can open (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.llm.frames import written
from cuspide.session import new_path

END = b"\r\n\r\n"
INDEX = "archive string, offset long, length long, record_id string, record_type string"
CHUNK = 1 << 20
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it."""
    # Five hexadecimal digits make four of base32.
    groups = [F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    letters = [F.substr(F.lit(_BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (id, url, payload string) with payload digest and, for repeated payloads, the page to refer to.

    Of equal payloads of at least ``min_bytes`` bytes the one with the largest id is the original.
    """
    pages = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("digest", payload_digest(F.col("payload").cast("binary")))
    long_enough = pages.where(F.octet_length("payload") >= min_bytes)
    repeats = long_enough.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
    # Written, so that the planner knows its size: if it is small, no payload is shuffled.
    repeats = written(repeats.where("copies > 1").drop("copies"), "repeated-payloads")
    refers_to = F.when((F.octet_length("payload") >= min_bytes) & ~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    return pages.join(repeats, "digest", "left").withColumn("refers_to", refers_to).drop("original")


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write ``pages`` (id, url, payload, digest, refers_to) as WARC records; returns the new folder.

    A page that refers to another is a revisit record: the HTTP header without the payload.
    """
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.translate("url", "\r\n", "")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    path = new_path(pages.sparkSession, "archives")
    record = pages.select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value"))
    record.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)
    return path


class Inflated:
    """Reads a gzip stream of one or more members in pieces of bounded size."""

    def __init__(self, stream):
        self.stream, self.inflater, self.ahead = stream, zlib.decompressobj(31), b""

    def _more(self) -> bytes:
        while True:
            left = self.inflater.unconsumed_tail
            if self.inflater.eof:
                left = self.inflater.unused_data
                self.inflater = zlib.decompressobj(31)
            raw = left or self.stream.read(CHUNK)
            if not raw:
                return b""
            if data := self.inflater.decompress(raw, CHUNK):
                return data

    def header(self) -> bytes:
        """Up to and with the next empty line; nothing at the end."""
        while (at := self.ahead.find(END)) < 0:
            if not (more := self._more()):
                if self.ahead.strip():
                    raise ValueError("the archive ends within a header")
                return b""
            self.ahead += more
        head, self.ahead = self.ahead[: at + 4], self.ahead[at + 4 :]
        return head

    def block(self, size: int) -> Iterator[bytes]:
        while size:
            data = self.ahead or self._more()
            if not data:
                raise ValueError("the archive ends within a record")
            yield data[:size]
            self.ahead = data[size:]
            size -= min(size, len(data))


def fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def normalise(spark: SparkSession, folder: str, level: int = 6) -> DataFrame:
    """Rewrite all ``.gz`` archives in ``folder`` with a gzip member for each record.

    Returns the index of the new archives (archive, offset, length, record_id,
    record_type), a table written beside them.  A repeated task writes a new file, and
    only files of successful tasks are in the index.
    """
    target = new_path(spark, "records")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, base = _open(target)
        place.create_dir(base, recursive=True)
        for source in (path for batch in batches for path in batch["path"]):
            name = f"{uuid.uuid4().hex}.warc.gz"
            rows, (own, at) = [], _open(source)
            with own.open_input_stream(at, compression=None) as stream, place.open_output_stream(f"{base}/{name}", compression=None) as out:
                records, offset = Inflated(stream), 0
                while head := records.header():
                    about, packer = fields(head), zlib.compressobj(level, zlib.DEFLATED, 31)
                    parts = [packer.compress(head)]
                    for data in records.block(int(about["content-length"])):
                        parts.append(packer.compress(data))
                    for data in records.block(len(END)):
                        parts.append(packer.compress(data))
                    length = sum(out.write(part) for part in [*parts, packer.flush()])
                    rows.append((f"{target}/{name}", offset, length, about["warc-record-id"], about["warc-type"]))
                    offset += length
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])
                        rows = []
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return written(archives.mapInPandas(rewrite, INDEX), "record-index")


def read_records(index: DataFrame, with_payload: bool = False, bytes_per_task: int = 64 << 20) -> DataFrame:
    """The records at the places that ``index`` names, with their payloads checked against their digests.

    Columns: record_id, record_type, refers_to, url, payload_bytes and payload_digest,
    both of the full payload also for revisits, and the payload if asked for.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, math.ceil(size / bytes_per_task))
    kind = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string"
    names = ["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", *["payload"] * with_payload]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, members in batch.groupby("archive"):
                own, at = _open(archive)
                with own.open_input_file(at) as file:
                    for k in range(0, len(members), 500):
                        part = members.iloc[k : k + 500]
                        rows = [_record(file.read_at(n, o)) for o, n in zip(part["offset"].tolist(), part["length"].tolist())]
                        yield pd.DataFrame([r[: len(names)] for r in rows], columns=names)

    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInPandas(read, kind + ", payload binary" * with_payload)


def _record(member: bytes) -> tuple:
    head, _, block = zlib.decompress(member, 31).partition(END)
    about = fields(head)
    http, _, payload = block[: int(about["content-length"])].partition(END)
    digest = about["warc-payload-digest"].removeprefix("sha1:")
    if about["warc-type"] == "revisit":
        size, payload = int(fields(http)["content-length"]), None
    else:
        size = len(payload)
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {about['warc-record-id']} doesn't match its digest")
    return about["warc-record-id"], about["warc-type"], about.get("warc-refers-to"), about.get("warc-target-uri"), size, digest, payload

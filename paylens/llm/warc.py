"""Writing web pages as WARC archives and reading them back."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.tables import keep
from paylens.session import fresh_folder

MIN_REVISIT_BYTES = 1000
ROLL_BYTES = 64 << 20
BOUND_SAMPLES = 64
CRAWLED = "2024-01-01T00:00:00Z"


def _filesystem(folder: str):
    """A file system that tasks can write to, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def record(page_id, url: str | None, payload: bytes, refers_to, date: str = CRAWLED) -> bytes:
    """One gzip member: a response record, or with refers_to a revisit record,
    which has the payload's digest and length but not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    headers = [("WARC-Type", "response")]
    if refers_to is not None:
        headers = [
            ("WARC-Type", "revisit"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    else:
        block += payload
    block_digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers += [
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        *([] if url is None else [("WARC-Target-URI", re.sub(r"\s", "%20", url))]),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{block_digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _blank(x) -> bool:
    return x is None or x is pd.NA or x != x


class _Shard:
    """An archive file under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str):
        self.files, root = _filesystem(folder)
        self.name, self.records, self.size = name, 0, 0
        self.path = f"{root}/{name}"
        self.temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
        self.sha = hashlib.sha256()
        self.out = self.files.open_output_stream(self.temporary, compression=None)

    def add(self, data: bytes) -> None:
        self.out.write(data)
        self.sha.update(data)
        self.records += 1
        self.size += len(data)

    def commit(self) -> tuple:
        self.out.close()
        self.files.move(self.temporary, self.path)
        return self.name, self.records, self.size, self.sha.hexdigest()


def page_ranges(pages: DataFrame, parts: int) -> Column:
    """The range of page ids, of `parts` that hold about equally many ids, that a
    page belongs to. Bounds are taken from the ids with the smallest hashes, about
    BOUND_SAMPLES a range, so the same pages always have the same bounds. Pages
    without an id are in the first range."""
    ids = pages.select("page_id").where("page_id is not null").distinct()
    chosen = sorted(r.page_id for r in ids.orderBy(F.xxhash64("page_id"), "page_id").limit(parts * BOUND_SAMPLES).collect())
    bounds = np.array([chosen[len(chosen) * k // parts] for k in range(1, parts)] if chosen else [], dtype=np.int64)

    @F.pandas_udf("int")
    def find(page_ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_ids.to_numpy(), side="right"))

    return F.when(F.col("page_id").isNull(), 0).otherwise(find(F.coalesce("page_id", F.lit(0)).cast("long")))


def write_archives(
    pages: DataFrame,
    folder: str,
    roll_bytes: int = ROLL_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page below `folder` and return the manifest: file,
    records, bytes, sha256. Only files in the manifest belong to the archive.

    Pages are range-sorted by page_id, in ranges that depend on the pages alone:
    another run over the same pages writes the same files. Each task writes its range to files that
    it closes once they pass `roll_bytes` compressed bytes; a file gets its own
    name only when complete, and a repeated task writes the same bytes under the
    same names. Of the pages with one payload of at least `min_revisit_bytes`
    bytes, that with the largest id is stored and the others refer to it. A
    missing payload is an empty one, a missing url is left out; pages without
    an id are stored whole. Rows repeated with their id are written each."""
    spark = pages.sparkSession
    _filesystem(folder)[0].create_dir(_filesystem(folder)[1], recursive=True)
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = keep(
        rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull())
        .select("page_id", F.unhex(F.sha1("payload")).alias("digest")), "digests")
    stored = keep(
        digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
        .where("least < refers_to").drop("least"), "payloads")
    references = digests.join(stored, "digest").where("page_id < refers_to").distinct()
    # a page's references travel with it in the one shuffle of the payloads
    nothing = F.lit(None)
    both = rows.select(
        "page_id", F.lit(1).alias("kind"), "url", "payload", nothing.cast("binary").alias("digest"),
        nothing.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    ).unionByName(references.select(
        "page_id", F.lit(0).alias("kind"), nothing.cast("string").alias("url"),
        nothing.cast("binary").alias("payload"), "digest", "refers_to"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = both.withColumn("part", page_ranges(pages, parts)).repartitionById(parts, "part").sortWithinPartitions(
        "page_id", "kind", "url", F.sha1("payload"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number, current, known, done = None, 0, None, {}, []
        for frame in frames:
            for page, kind, url, payload, digest, target, part in zip(
                    *(frame[c].array for c in (
                        "page_id", "kind", "url", "payload", "digest", "refers_to", "part"))):
                if page != current:
                    current, known = page, {}
                if kind == 0:
                    known[digest] = int(target)
                    continue
                if shard is None:
                    shard = _Shard(folder, f"pages-{part:05d}-{number:05d}.warc.gz")
                    number += 1
                shard.add(record(
                    None if _blank(page) else int(page), None if _blank(url) else url, payload,
                    known.get(hashlib.sha1(payload).digest()) if known else None))
                if shard.size >= roll_bytes:
                    done.append(shard.commit())
                    shard = None
        if shard is not None:
            done.append(shard.commit())
        yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])

    return keep(ordered.mapInPandas(run, "file string, records long, bytes long, sha256 string"), "manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive file."""
    unpacker, rest = zlib.decompressobj(31), b""
    record_bytes: list[bytes] = []
    while True:
        data = rest or stream.read(1 << 20)
        if not data:
            return
        record_bytes.append(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            head, _, block = b"".join(record_bytes).partition(b"\r\n\r\n")
            headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]
            unpacker, record_bytes = zlib.decompressobj(31), []


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """One row per record of the manifest's files: page_id, url, record_type,
    refers_to, payload_bytes, payload_digest (lower-case hex SHA-1 of the full
    payload) and html (null for revisits). A stored payload or block that does
    not match its digest fails the read."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _filesystem(folder)
        page = re.compile(r"<urn:page:(-?\d+)>")
        columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"]

        def table(found: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(found, columns=columns)
            return out.astype({"page_id": "Int64", "refers_to": "Int64"})

        for frame in frames:
            for name in frame["file"]:
                found, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in parse_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(headers["WARC-Payload-Digest"][5:])
                        whole = headers["WARC-Type"] == "response"
                        if (hashlib.sha1(block).digest() != base64.b32decode(headers["WARC-Block-Digest"][5:])
                                or whole and hashlib.sha1(payload).digest() != digest):
                            raise ValueError(f"{name}: a record does not match its digest")
                        ids = [page.match(headers.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        found.append((
                            *(int(m[1]) if m else None for m in ids[:1]), headers.get("WARC-Target-URI"),
                            headers["WARC-Type"], int(ids[1][1]) if ids[1] else None,
                            int(re.search(rb"Content-Length: (\d+)", http)[1]), digest.hex(),
                            payload.decode("utf-8", "replace") if whole else None))
                        size += len(payload)
                        if size > 8 << 20:
                            yield table(found)
                            found, size = [], 0
                yield table(found)

    # a given number of partitions, as adaptive execution would put the few bytes of names in one task
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = manifest.select("file").repartition(parts, "file")
    return files.mapInPandas(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, html string")


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to new archives, below the shared folder unless one is
    given, and read the records back."""
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "warc")
    return read_archives(spark, folder, write_archives(pages, folder))

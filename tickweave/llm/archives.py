"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip-compressed WARC records, one archive file per task. Their
captures are indexed by reversed host and path: the sorted keys lie in compressed blocks,
and a sparse directory holds each block's first key. A capture is found by binary search
in the directory and then in one block, and its record by reading its byte range.

Of pages with equal payloads the one with the smallest id is stored as a response; the
others are revisit records that name it and carry no payload. Null html is an empty
payload; null ids and urls are indexed under "-". Archives of failed or repeated tasks are
never indexed. Files are reached through Arrow's file systems (local or shared folders,
HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Captures in a compressed index block.
BLOCK_LINES = 500
#: Bytes of an archive file after which a task begins the next one.
ARCHIVE_BYTES = 1 << 30
LEVEL = 3


def capture_key(url: Column, capture: Column) -> Column:
    """Sort key of a capture: reversed host, path and query, blank, capture id."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("-")), r"[\x00-\x20\x7F]", "_")
    host = F.lower(F.regexp_extract(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(turned, F.lit(")"), rest, F.lit(" "), F.coalesce(capture.cast("string"), F.lit("-")))


def file_system(folder: str):
    """Arrow file system and path of a folder given as path or URI."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:/") else f"file://{folder}")


def record(kind: str, capture: str, url: str, date: str, payload: bytes, digest: str, refers: str | None) -> bytes:
    """One WARC record, compressed on its own; a revisit keeps only the HTTP headers."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    if kind == "response":
        block += payload
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:capture:{capture}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers is not None:
        head += [f"WARC-Refers-To: <urn:capture:{refers}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of a compressed record (with the HTTP length) and its payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload_bytes"] = next(x[16:] for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
    return fields, payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write pages as WARC files under ``folder``; returns captures: key, file, offset, length.

    Equal payloads of fewer than ``least_bytes`` bytes are all stored in full.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    first = rows.groupBy("sha1").agg(F.min("id").alias("first"))
    rows = rows.join(first, "sha1").select(
        capture_key(F.col("url"), F.col("id")).alias("key"), F.col("id").cast("string").alias("id"), "url", "payload",
        "sha1", F.when((F.col("id") != F.col("first")) & (F.octet_length("payload") >= least_bytes),
                       F.col("first").cast("string")).alias("refers"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches):
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            files, offsets, lengths = [], [], []
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "sha1", "refers"))):
                capture, url, payload, sha1, refers = row
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                data = record("response" if refers is None else "revisit", "-" if capture is None else capture,
                              "".join(" " if ord(c) < 32 else c for c in url or "-"), date, payload,
                              base64.b32encode(sha1).decode(), refers)
                out.write(data)
                files.append(name)
                offsets.append(offset)
                lengths.append(len(data))
                offset += len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(files, pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], ["key", "file", "offset", "length"])
        if out:
            out.close()

    return rows.mapInArrow(written, "key string, file string, offset bigint, length bigint")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Sort captures into index files of compressed blocks, each with its sparse directory.

    Returns (first key, file) for every index file, in order: one per partition.
    """
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key", "file", "offset").sortWithinPartitions("key", "file", "offset")

    def indexed(batches):
        system, root = file_system(folder)
        lines, directory, offset, out, name = [], [], 0, None, f"{uuid.uuid4().hex}.index"

        def flush():
            nonlocal offset
            data = zlib.compress("\n".join(lines).encode())
            out.write(data)
            directory.append(f"{lines[0].split(chr(9), 1)[0]}\t{offset}\t{len(data)}")
            offset += len(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                lines.append("\t".join(map(str, row)))
                if len(lines) == BLOCK_LINES:
                    flush()
        if out:
            if lines:
                flush()
            out.close()
            with system.open_output_stream(f"{root}/{name}.directory", compression=None) as side:
                side.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_pydict({"key": [directory[0].split("\t")[0]], "name": [name]})

    found = ordered.select("key", "file", "offset", "length").mapInArrow(indexed, "key string, name string")
    return sorted((r["key"], r["name"]) for r in found.collect())


class Captures:
    """Finds captures by key; keeps the last directory, block and archive file open."""

    def __init__(self, folder: str, shards: list[tuple[str, str]]):
        self.system, self.root = file_system(folder)
        self.shards, self.firsts = shards, [key for key, _ in shards]
        self.directory: tuple = (None, [], [])
        self.block: tuple = (None, [], [])
        self.files: dict = {}

    def _range(self, name: str, offset: int, length: int) -> bytes:
        if name not in self.files:
            if len(self.files) >= 64:
                self.files.pop(next(iter(self.files))).close()
            self.files[name] = self.system.open_input_file(f"{self.root}/{name}")
        return self.files[name].read_at(length, offset)

    def _blocks(self, shard: int) -> tuple[list[str], list[tuple[int, int]]]:
        if self.directory[0] != shard:
            with self.system.open_input_file(f"{self.root}/{self.shards[shard][1]}.directory") as side:
                rows = [line.split("\t") for line in side.read().decode().split("\n")]
            self.directory = (shard, [r[0] for r in rows], [(int(r[1]), int(r[2])) for r in rows])
        return self.directory[1], self.directory[2]

    def find(self, key: str) -> Iterator[bytes]:
        """Compressed records of all captures with this key."""
        for shard in range(max(0, bisect.bisect_left(self.firsts, key) - 1), len(self.shards)):
            if self.firsts[shard] > key:
                return
            firsts, places = self._blocks(shard)
            for i in range(max(0, bisect.bisect_left(firsts, key) - 1), len(firsts)):
                if firsts[i] > key:
                    return
                if self.block[0] != (shard, i):
                    text = zlib.decompress(self._range(self.shards[shard][1], *places[i])).decode()
                    rows = [line.split("\t") for line in text.split("\n")]
                    self.block = ((shard, i), [r[0] for r in rows], rows)
                keys, rows = self.block[1:]
                for j in range(bisect.bisect_left(keys, key), len(keys)):
                    if keys[j] != key:
                        return
                    yield self._range(rows[j][1], int(rows[j][2]), int(rows[j][3]))


def read_captures(requests: DataFrame, folder: str, shards: list[tuple[str, str]], id_col: str = "page_id",
                  url_col: str = "url") -> DataFrame:
    """Look up (url, id) pairs and read their records; each pair is looked up once.

    Returns id (string), url, record_type, payload_digest, payload_bytes, refers_to (string)
    and payload (null for revisits). Pairs without a capture give no row. The digest of every
    payload read is compared with its header; a difference is an error.
    """
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = requests.select(capture_key(F.col(url_col).cast("string"), F.col(id_col)).alias("key")).distinct()
    keys = keys.repartitionByRange(parts, "key").sortWithinPartitions("key")
    columns = ["id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def name(urn: str | None) -> str | None:
        value = urn and urn.removeprefix("<urn:capture:").removesuffix(">")
        return None if value == "-" else value

    def read(batches):
        captures = Captures(folder, shards)
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for i in range(0, len(keys), 256):
                rows = []
                for key in keys[i: i + 256]:
                    for data in captures.find(key):
                        fields, payload = parse_record(data)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        whole = fields["WARC-Type"] == "response"
                        if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                        rows.append((name(fields["WARC-Record-ID"]), name(fields["WARC-Target-URI"]),
                                     fields["WARC-Type"], digest, int(fields["payload_bytes"]),
                                     name(fields.get("WARC-Refers-To")), payload if whole else None))
                values = zip(*rows) if rows else [[]] * len(columns)
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, kinds)], columns)

    return keys.mapInArrow(read, "id string, url string, record_type string, payload_digest string, "
                                 "payload_bytes bigint, refers_to string, payload binary")

"""Web archives in WARC files with a two-level capture index.

Pages are sorted by their URL key, the host reversed, so that captures of one site lie together.
Every task writes WARC files of bounded size, each record compressed on its own, and beside each file
its capture index: the sorted keys with the places of their records, in compressed blocks. One row per block, its first
key and its place, makes up the sparse directory. A lookup searches the directory for the block,
the block for the key, and reads just the bytes of the record.

Pages with equal payloads are stored once: the one with the smallest id is the response, the others
are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.common import written
from ticketflow.session import run_dir, table

_BLOCK_KEYS = 3000
#: Bound of a block's records before compression, as a reader holds them in memory.
_BLOCK_BYTES = 16 << 20
_FILE_BYTES = 1 << 30
_DATE = "1970-01-01T00:00:00Z"


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed host, then path and query; without scheme, www. and fragment."""
    plain = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(plain, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)", 1)
    rest = F.regexp_extract(plain, r"^(?:[a-z][a-z0-9+.-]*:)?(?://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, html: str | None, original: int | None, revisit: bool) -> bytes:
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload

    def name(key: int | None) -> str:
        return f"<urn:page:{'' if key is None else int(key)}>"

    target = "".join(c for c in (url or "") if c not in "\r\n")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page)}",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {name(original)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:] if ": " in line)


def parse_record(record: bytes) -> dict:
    """Headers and payload of one uncompressed record; a revisit has no payload of its own.

    Size and digest of a response are those of the payload found in it, and `intact` tells whether its
    headers name the same. A revisit repeats the headers of its response and has no `intact`.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")

    def page(field: str) -> int | None:
        digits = headers.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    named = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(_headers(http)["Content-Length"])
    revisit = headers["WARC-Type"] == "revisit"
    digest, size = named if revisit else (payload_digest(payload), len(payload))
    return {
        "page_id": page("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
        "intact": None if revisit else (digest, size) == named,
    }


class _ArchiveFile:
    """A WARC file in the making, with its index beside it and the directory rows of its blocks."""

    def __init__(self, files: fs.FileSystem, root: str, block_keys: int) -> None:
        name = f"{root}/{uuid.uuid4().hex}"
        self.warc, self.index, self.block_keys = f"{name}.warc.gz", f"{name}.cdx.gz", block_keys
        self.records = files.open_output_stream(self.warc, compression=None)
        self.keys = files.open_output_stream(self.index, compression=None)
        self.directory: list[tuple] = []
        self.block: list[tuple[str, int, int]] = []
        self.size = self.index_size = self.block_size = 0

    def add(self, key: str, record: bytes) -> None:
        code = gzip.compress(record, 6)
        self.records.write(code)
        self.block.append((key, self.size, len(code)))
        self.size += len(code)
        self.block_size += len(record)
        if len(self.block) >= self.block_keys or self.block_size >= _BLOCK_BYTES:
            self._close_block()

    def _close_block(self) -> None:
        code = gzip.compress("\n".join(json.dumps(e) for e in self.block).encode(), 6)
        self.keys.write(code)
        self.directory.append((self.block[0][0], self.index, self.index_size, len(code), self.warc))
        self.index_size += len(code)
        self.block, self.block_size = [], 0

    def close(self) -> pd.DataFrame:
        if self.block:
            self._close_block()
        self.records.close()
        self.keys.close()
        return pd.DataFrame(
            self.directory, columns=["first_key", "index_file", "index_offset", "index_length", "warc_file"]
        )


def write_archive(
    pages: DataFrame, least_bytes: int = 0, block_keys: int = _BLOCK_KEYS, file_bytes: int = _FILE_BYTES
) -> DataFrame:
    """Write WARC files of (page_id, url, html) and their index; return the block directory.

    An index block holds at most `block_keys` captures, and a file ends with the record that takes it
    to `file_bytes`. Payloads shorter than `least_bytes` are always stored as responses. A null page is an empty one,
    a null URL sorts first. Of equal payloads all rows with the smallest id are responses; rows with
    a null id only where no other has one. The directory has first_key, index_file, index_offset,
    index_length and warc_file.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "warc")
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
        url_key(F.col("url")).alias("key"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    # Written first, so that its size is known: pages are only shuffled for it where it is large.
    repeated = written(
        keyed.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1 and original is not null")
        .drop("_n"),
        "repeated-payloads",
    )
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    ready = keyed.join(repeated, "digest", "left").select("key", "page_id", "url", "html", "original", revisit.alias("revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        file = None
        for batch in batches:
            for key, page, url, html, original, again in batch.itertuples(index=False):
                page, original = (None if pd.isna(x) else int(x) for x in (page, original))
                file = file or _ArchiveFile(files, root, block_keys)
                file.add(key, _record(page, url, html, original, again))
                if file.size >= file_bytes:
                    yield file.close()
                    file = None
        if file:
            yield file.close()

    ordered = ready.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    directory = ordered.mapInPandas(
        write, "first_key string, index_file string, index_offset long, index_length long, warc_file string"
    )
    return written(directory, "warc-directory")


def _read(files: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with files.open_input_file(path) as source:
        return source.read_at(length, offset)


_RECORD = (
    "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary, "
    "intact boolean"
)


def read_archive(directory: DataFrame) -> DataFrame:
    """Every record of the archive, one index block and one range of a WARC file at a time."""
    uri = run_dir(directory.sparkSession, "warc")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.itertuples():
                entries = _entries(files, row.index_file, row.index_offset, row.index_length)
                start, end = entries[0][1], entries[-1][1] + entries[-1][2]
                data = memoryview(_read(files, row.warc_file, start, end - start))
                records = [parse_record(gzip.decompress(data[at - start : at - start + n])) for _, at, n in entries]
                yield pd.DataFrame(records).astype({"page_id": "Int64", "refers_to": "Int64"})

    # A row stands for megabytes of records, so small partitions must not be merged.
    tasks = int(directory.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = directory.repartition(tasks, "index_file", "index_offset")
    return blocks.mapInPandas(read, _RECORD)


def _entries(files: fs.FileSystem, path: str, offset: int, length: int) -> list[list]:
    return [json.loads(e) for e in gzip.decompress(_read(files, path, offset, length)).decode().split("\n")]


def look_up(directory: DataFrame, urls: DataFrame, most_blocks: int = 1_000_000) -> DataFrame:
    """The records whose URL key equals that of a row of `urls` (column url), once per row.

    Each task searches the directory and then single blocks. The directory has one row for some
    thousand captures and is sent to all tasks; beyond `most_blocks` rows this raises an error, and
    `read_archive` joined with the URLs does the same.
    """
    if directory.count() > most_blocks:
        raise ValueError("the directory is too large to send to every task; join read_archive instead")
    blocks = [tuple(r) for r in directory.orderBy("first_key", "warc_file", "index_offset").collect()]
    firsts, uri = [b[0] for b in blocks], run_dir(directory.sparkSession, "warc")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            found = []
            for key in batch["key"]:
                # A key may run over several blocks and start within the one before its first.
                for block in blocks[max(bisect_left(firsts, key) - 1, 0) : bisect_right(firsts, key)]:
                    _, index, offset, length, warc = block
                    entries = _entries(files, index, offset, length)
                    keys = [e[0] for e in entries]
                    for _, at, size in entries[bisect_left(keys, key) : bisect_right(keys, key)]:
                        found.append(parse_record(gzip.decompress(_read(files, warc, at, size))))
            if found:
                yield pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    return urls.select(url_key(F.col("url")).alias("key")).orderBy("key").mapInPandas(search, _RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    directory = write_archive(table(spark, tables_dir, "pages"))
    return read_archive(directory).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")

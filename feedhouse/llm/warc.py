"""Write WARC archives and read them in parallel, regardless of file size.

Each record is a separate gzip member. A read task scans its split (a byte range) for the gzip magic
number and accepts a candidate only if it decompresses to a well-formed record. It owns the records
that start in its split, and reads past the end of the split to finish the last one.

Tasks open files through ``pyarrow.fs``, so a folder must be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sha2,
    struct,
)

from feedhouse.functions.times import as_utc
from feedhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    iter_text_slices,
)
from feedhouse.llm.corpus import Corpus, steps
from feedhouse.operators.joins import lookup_join
from feedhouse.sources.locations import Location
from feedhouse.sources.workspace import materialize

PAGE_ID_HEADER = "Page-ID"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# The WARC 1.1 profile URI for revisits with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 1 << 14
_RECORD_SCHEMA = (
    "file string, offset long, end long, headers map<string, string>, http_head string, "
    "payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> int:
    """Archive rows of ``page_id``, ``url`` and ``html`` in a new folder; return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id (nulls
    last) is written as a response and the rest, including duplicate rows, as revisits of it.
    Null html becomes an empty payload, a null URL ``about:blank``, and a null id omits the header.
    Other columns are ignored, and empty input writes no archives. A file is moved to its final
    path only once complete, so a retried task overwrites its earlier attempt.
    """
    spark = pages.sparkSession
    target = Location(pages.sparkSession, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    doc_columns = col("page_id").alias("doc_id"), col("html").alias("text")
    corpus = Corpus(pages.select(*doc_columns, "url"))
    payload = coalesce("doc.text", lit("")).cast("binary").alias("payload")
    captures = corpus.rows.select("row", "doc.doc_id", "doc.url", payload)
    captures = captures.withColumn("digest", sha2("payload", 256))
    date = f"{as_utc(fetched_at or datetime.now(timezone.utc)):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_file, target.qualified_uri(), uuid.uuid4(), date)

    with steps(spark) as keep:
        originals = keep(
            captures.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("row").alias("original"), F.count("*").alias("copies"))
            .filter(col("copies") > 1)
            .drop("copies")
        )
        records = lookup_join(captures, originals, "digest", "left")
        num_written = (
            map_batches(records, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
        )
    (target / "_SUCCESS").write_text("")
    return num_written or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under ``path``.

    Columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``headers`` (keyed by lowercase name), ``http_head`` and ``payload`` (the body after any HTTP
    headers). Corrupt data is skipped. ``split_bytes`` does not affect the result.
    """
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(path)
    split_offsets = sequence(
        lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes)
    )
    splits = files.select("path", explode(split_offsets).alias("start"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // max(split_bytes, 1 << 20)
    )
    read_partition = partial(_read_splits, split_bytes)
    records = materialize(
        map_batches(splits.repartition(num_tasks), read_partition, _RECORD_SCHEMA)
    )

    headers = col("headers")
    return _drop_nested_records(records, split_bytes).select(
        "file",
        "offset",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "headers",
        "http_head",
        "payload",
    )


def page_id() -> Column:
    """Extract the page id that :func:`write_warc` stored in the record headers."""
    return col("headers")[PAGE_ID_HEADER.lower()].try_cast("long")


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``original``: a struct of ``columns`` from the response a revisit refers to, or null."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    records = records.drop("original")
    revisits = lookup_join(records.filter(is_revisit), responses, "refers_to", "left")
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _drop_nested_records(records: DataFrame, split_bytes: int) -> DataFrame:
    """Drop records nested inside a record that started in an earlier split.

    Gzip stores a nested archive verbatim, so its members look like records of the outer file.
    """
    first_split, last_split = (
        floor(offset / split_bytes) for offset in (col("offset"), col("end") - 1)
    )
    overlapped_split = explode(sequence(first_split + 1, last_split)).alias("split")
    overlaps = records.filter(last_split > first_split).select(
        "file", overlapped_split, "end"
    )
    overlap_ends = overlaps.groupBy("file", "split").agg(F.max("end").alias("reach"))
    candidates = records.select("file", "offset", first_split.alias("split")).join(
        overlap_ends, ["file", "split"]
    )
    nested = materialize(
        candidates.filter(col("offset") < col("reach")).select("file", "offset")
    )
    return lookup_join(records, nested, ["file", "offset"], "left_anti")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _write_file(
    folder: str, run: uuid.UUID, date: str, batches: Batches
) -> Iterator[Columns]:
    slices = iter_text_slices(batches, column="payload")
    pages = chain.from_iterable(batch.to_pylist() for batch in slices)
    if (first_page := next(pages, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    task_context = TaskContext.get()
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    fs.create_dir(path)
    with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as file:
        for count, page in enumerate(chain([first_page], pages), 1):
            file.write(
                gzip.compress(_record(page, run, date), compresslevel=6, mtime=0)
            )
    fs.move(temp_path, f"{path}/part-{task_context.partitionId():06}.warc.gz")
    yield [[count]]


def _record(page: dict, run: uuid.UUID, date: str) -> bytes:
    def make_record_id(row_id: int) -> str:
        return f"<{uuid.uuid5(run, str(row_id)).urn}>"

    is_revisit = page["original"] not in (None, page["row"])
    block = _HTTP_HEAD % len(page["payload"]) + _BLANK_LINE
    block += b"" if is_revisit else page["payload"]
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["row"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        PAGE_ID_HEADER: page["doc_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _read_splits(split_bytes: int, batches: Batches) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            for record in _BufferedArchiveReader(file).records(
                split["start"], split["start"] + split_bytes
            ):
                buffer.append((split["path"], *record))
                buffered_bytes += len(record[-1]) + sum(map(len, record[2].values()))
                if buffered_bytes >= SLICE_BYTES:
                    yield map(list, zip(*buffer))
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield map(list, zip(*buffer))


class _BufferedArchiveReader:
    """Reads an archive in large blocks to reduce per-request costs on remote storage."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._block_start = 0
        self._block = b""

    def records(self, start: int, stop: int) -> Iterator[tuple]:
        """Yield (offset, end, headers, HTTP head, payload) for records starting in the range."""
        while (offset := self._next_magic(start, stop)) is not None:
            content, end = self._inflate(offset)
            if record := _parse_record(content):
                yield offset, end, *record
            start = end if record else offset + 1

    def _read(self, offset: int) -> bytes:
        block_offset = offset - self._block_start
        is_last_block = self._block_start + len(self._block) >= self._file.size()
        if block_offset < 0 or (
            block_offset + _READ_BYTES > len(self._block) and not is_last_block
        ):
            self._block = self._file.read_at(SLICE_BYTES, offset)
            self._block_start, block_offset = offset, 0
        return self._block[block_offset : block_offset + _READ_BYTES]

    def _next_magic(self, start: int, stop: int) -> int | None:
        for offset in range(
            start, min(stop, self._file.size()), _READ_BYTES - len(_GZIP_MAGIC)
        ):
            if (index := self._read(offset).find(_GZIP_MAGIC)) >= 0:
                return offset + index if offset + index < stop else None
        return None

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Return a gzip member's content (empty if corrupt or not WARC) and its end offset."""
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._read(offset)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return b"", offset
            if not compressed or not b"WARC/".startswith(content[:5]):
                return b"", offset
        return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(content: bytes) -> tuple[dict[str, str], str | None, bytes] | None:
    if not _VERSION_LINE.match(content):
        return None
    head, _, rest = content.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[1:]
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not length.isdecimal() or int(length) > len(rest) or "warc-type" not in headers:
        return None
    block = rest[: int(length)]
    trailer = rest[int(length) :]
    if _VERSION_LINE.match(trailer.lstrip(b"\r\n")):
        raise ValueError(
            "An archive holds several records in one gzip member and cannot be split"
        )
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return headers, http_head.decode("latin-1"), payload

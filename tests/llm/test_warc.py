"""Test writing WARC archives and reading them back in byte-range splits."""

import gzip
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from feedhouse.llm import warc
from tests.comparison import collect_row_counts
from tests.llm.samples import EDGE_CASE_TEXTS, TextGenerator
from tests.samples import make_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def member(payload, level=6):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, any_size
):
    long_page = TextGenerator().words(400_000)
    warc_like_page = "\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [
        *(
            (9, None, "é" * 50),
            (3, "http://a.example/ b\r\nX: y", "é" * 50),
            (3, "", "é" * 50),
        ),
        *((None, "u", "é" * 50), (1, "u", "x" * 99), (2, "u", "x" * 99)),
        *(
            (page_id, "u", html)
            for page_id, html in enumerate(
                [long_page, warc_like_page, *EDGE_CASE_TEXTS], 10
            )
        ),
    ]
    output_dir = f"{tmp_path}/new archives"
    colliding_columns_df = make_dataframe(spark, PAGES_SCHEMA, pages).selectExpr(
        "*", "1 AS row", "2 AS text", "3 AS doc_id"
    )
    assert warc.write_warc(colliding_columns_df, output_dir) == len(pages)

    records_df = warc.read_warc(spark, output_dir, split_bytes=5000).withColumn(
        "page_id", warc.page_id()
    )
    resolved_df = warc.resolve_revisits(records_df, ["page_id", "payload"])
    columns = (
        "page_id",
        "record_type",
        "payload",
        "original.page_id",
        "original.payload",
    )
    revisits = [
        (page_id, "revisit", b"", 3, "é".encode() * 50) for page_id in (9, 3, None)
    ]
    responses = [
        (page_id, "response", (html or "").encode(), None, None)
        for page_id, _, html in [pages[1], *pages[4:]]
    ]
    assert collect_row_counts(resolved_df, *columns) == Counter(revisits + responses)
    urls = {url for (url,) in collect_row_counts(records_df, "url")}
    assert urls == {"u", "about:blank", "http://a.example/%20b%0D%0AX:%20y"}
    for file in Path(output_dir).glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )


@pytest.mark.parametrize("split_bytes", [1, 61, 10**6])
def test_reads_each_record_once_despite_spurious_gzip_headers(
    spark, tmp_path, split_bytes
):
    # False record boundaries: a nested archive stored verbatim, gzip magic bytes and a truncated member.
    nested_archive = member(b"inner one") + member(b"inner two")
    payloads = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 30,
        random.Random(0).randbytes(300),
        b"",
    ]
    corrupt_bytes = (
        b"\x1f\x8b\x08junk"
        + gzip.compress(b"no record")
        + member(b"cut off " * 9)[:-12]
    )
    members = [member(payload, level=0) for payload in payloads]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*members[:3], corrupt_bytes, *members[3:]])
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes)
    assert [row.payload for row in records_df.orderBy("offset").collect()] == payloads


def test_rejects_gzip_member_with_multiple_records(spark, tmp_path):
    raw_records = gzip.decompress(member(b"a") + member(b"b"))
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(raw_records))
    with pytest.raises(PySparkException, match="several records"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    assert warc.write_warc(make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path)) == 0
    assert warc.read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_warc(make_dataframe(spark, PAGES_SCHEMA, []), str(tmp_path))

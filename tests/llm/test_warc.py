"""Tests that WARC archives store each page once, are deterministic, and are validated on read."""

import gzip
import hashlib
import re
from datetime import datetime

import duckdb
import pytest
from pyspark.errors import PythonException

from fieldlore.llm import jobs
from fieldlore.llm.jobs_sql import ARCHIVE_RECORDS
from fieldlore.llm.warc import read_warc, write_warc
from tests.llm.support import to_multiset, random_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 2, 12)
PAGES = [
    (n, f"https://example.org/{n}", random_text(30 + 9 * (n % 40), n % 40))
    for n in range(100)
]


def test_job_matches_reference_sql(spark, tmp_path):
    boundary_rows = [(100 + n, None, "é" * 499 + "ab"[: 1 + n % 2]) for n in range(4)]
    rows = [*PAGES, *boundary_rows, (200, "u", None), (201, "u", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    table = duckdb.read_parquet(f"{tmp_path}/pages.parquet/*.parquet")
    expected = table.query("pages", ARCHIVE_RECORDS)
    result = jobs.warc_archives(spark, str(tmp_path))
    assert result.columns == [*expected.columns, "file"]
    assert to_multiset(result.drop("file")) == to_multiset(expected.fetchall())


def test_files_roll_over_by_size_regardless_of_partitioning(
    spark, tmp_path, session_conf
):
    def write_archive(name, pages):
        manifest_df = write_warc(
            pages, str(tmp_path / name), NOON, file_bytes=6_000, ranges=3
        )
        rows = manifest_df.orderBy("file").collect()
        return rows, [(tmp_path / name / row.file).read_bytes() for row in rows]

    manifest, files = write_archive("a", spark.createDataFrame(PAGES, SCHEMA))
    session_conf({"spark.sql.shuffle.partitions": "3"})
    assert write_archive(
        "b", spark.createDataFrame(PAGES[::-1], SCHEMA).repartition(5)
    ) == (manifest, files)

    assert len(files) > 9 and max(map(len, files)) <= 6_000
    assert [row.sha256 for row in manifest] == [
        hashlib.sha256(file).hexdigest() for file in files
    ]
    assert {p.name for p in (tmp_path / "a").iterdir()} == {
        "manifest",
        *(r.file for r in manifest),
    }
    text = gzip.decompress(b"".join(files)).decode()
    assert re.findall(r"\nPage-ID: (\d+)", text) == [str(n) for n in range(100)]
    assert set(re.findall(r"WARC-Date: (\S+)", text)) == {"2025-01-02T12:00:00Z"}
    response_ids = set(
        re.findall(r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", text)
    )
    assert set() < set(re.findall(r"WARC-Refers-To: (\S+)", text)) < response_ids

    with pytest.raises(FileExistsError):
        write_archive("a", spark.createDataFrame(PAGES, SCHEMA))
    # Corrupt a payload and recompress it so that only the digest check can detect the change.
    corrupted = gzip.decompress(files[0]).replace(PAGES[0][2][:9].encode(), b"x" * 9)
    (tmp_path / "a" / manifest[0].file).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="digest|frame"):
        read_warc(spark, str(tmp_path / "a")).collect()


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    long_text = random_text(200_000, "long")
    delimiter_text = "\r\n\r\nWARC/1.1\r\n\x00" * 80
    rows = [
        (1, "http://a/ä b\r\nWARC-Type: made-up", delimiter_text),
        *[(2, "http://b/", delimiter_text)] * 2,
        (2, "http://b/", long_text),
        (None, None, delimiter_text),
        (None, None, None),
    ]
    pages = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    write_warc(pages, str(tmp_path / "odd"), NOON, file_bytes=100)
    records = read_warc(spark, str(tmp_path / "odd")).collect()
    actual = (
        (r.page_id, r.url, r.refers_to, r.payload and r.payload.decode())
        for r in records
    )
    assert to_multiset(actual) == to_multiset(
        [
            (1, "http://a/%C3%A4%20b%0D%0AWARC-Type:%20made-up", 2, None),
            *[(2, "http://b/", None, delimiter_text)] * 2,
            (2, "http://b/", None, long_text),
            (None, "about:blank", 2, None),
            (None, "about:blank", None, b""),
        ]
    )
    assert (
        len({row.record_id for row in records})
        == len({row.file for row in records})
        == len(rows)
    )

    assert write_warc(pages.limit(0), str(tmp_path / "none"), NOON).count() == 0
    assert read_warc(spark, str(tmp_path / "none")).collect() == []

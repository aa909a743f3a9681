"""Reads from feeds and remote tables are all-or-nothing, and remote writes preserve order."""

import hashlib
import io
import json
from dataclasses import replace
from itertools import pairwise
from urllib import request
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fieldlore.plans import attachments, attachments_sql, master, remote
from fieldlore.plans.submissions import ingest_submissions
from fieldlore.schemas import PUBLIC_TABLE
from fieldlore.sources import feeds
from fieldlore.sources.remote_tables import scan_paged_table, write_batched
from fieldlore.sources.transport import HttpTableService, HttpTransport
from tests.support import odd_portal
from tests.support.books import make_upload_workbook
from tests.support.compare import (
    assert_columns,
    assert_matches_sql,
    collect_by_key,
    collect_tuples,
    collect_dicts,
)
from tests.support.services import FileTable, RecordedTransport
from tests.support.tables import at, make_master_row

FEED_URL = "https://data.example.org/feed?page={page}"
TOTAL_URL = "https://data.example.org/summary"


def make_catalog_page(*view_ids):
    views = [
        {"id": view_id, "columns": [{"fieldName": "a"}] * 2} for view_id in view_ids
    ]
    return json.dumps({"results": [{"view": view} for view in views]})


def write_feed_pages(feed_dir, pages):
    for page_no, body in pages.items():
        (feed_dir / feeds.page_file_name(page_no)).write_text(body)
    return str(feed_dir)


def make_transport(tmp_path, pages, default_response, total=0, files=()):
    responses = {
        FEED_URL.format(page=n): body.encode() for n, body in enumerate(pages, 1)
    }
    responses |= {TOTAL_URL: b'{"total": %d}' % total} | dict(files)
    return RecordedTransport(responses, tmp_path / "requests", default_response)


def test_catalog_scan_stops_at_first_empty_page(spark, tmp_path):
    pages = {
        0: make_catalog_page("a", "b"),
        1: make_catalog_page("a"),
        2: "{}",
        3: make_catalog_page("late"),
    }
    hits = collect_tuples(
        feeds.scan_catalog(spark, write_feed_pages(tmp_path, pages)),
        "hit_no",
        "view_id",
        "page_no",
    )
    assert [hit[1:] for hit in hits] == [("a", 0), ("b", 0), ("a", 1)]


# The truncated and error pages are synthetic.
@pytest.mark.parametrize(
    "rest",
    [
        {2: "{}"},
        {1: make_catalog_page("b")[:-3], 2: "{}"},
        {1: '{"error": "busy"}', 2: "{}"},
        {},
    ],
    ids=["missing", "cut off", "error", "never closed"],
)
def test_catalog_scan_fails_on_incomplete_feed(spark, tmp_path, rest):
    with pytest.raises(feeds.IncompleteFeedError):
        feeds.scan_catalog(
            spark, write_feed_pages(tmp_path, {0: make_catalog_page("a")} | rest)
        )


def test_imports_catalog_from_feed_url(spark, empty_dir, settings, store, tmp_path):
    transport = make_transport(
        tmp_path, [make_catalog_page(f"v{n % 4}") for n in range(5)], b'{"results": []}'
    )
    live_settings = replace(settings, transport=transport, connections=2)
    imported = remote.import_catalog(spark, empty_dir, live_settings, feed=FEED_URL)
    assert collect_tuples(imported, "view_id", "page_no", "times_seen", "column_count")[
        :2
    ] == [
        ("v0", 4, 2, 2),
        ("v1", 1, 1, 2),
    ]
    assert store.read("catalog_views").count() == 5
    assert len(set(transport.requests())) == len(transport.requests())


def test_responses_are_imported_from_all_pages(spark, empty_dir, settings, tmp_path):
    first_response = {
        "id": 1,
        "submitted_at": "01/02/2025",
        "responses": {"a": [], "b": {}, "c": None},
    }
    pages = [
        json.dumps([first_response]),
        json.dumps([first_response, {"id": 2, "responses": None}]),
    ]
    live_settings = replace(
        settings,
        transport=make_transport(tmp_path, pages, b"[]", total=3),
        connections=2,
    )
    assert collect_tuples(
        remote.import_responses(
            spark, empty_dir, live_settings, feed=FEED_URL, total_url=TOTAL_URL
        )
    ) == [
        (1, 2, at("2025-01-02T00:00:00"), 2, 1),
        (2, 1, None, 0, 0),
    ]


def test_submission_scan_fails_when_count_is_below_total(spark, tmp_path):
    feeds.write_response_total(spark, 2, str(tmp_path))
    with pytest.raises(feeds.IncompleteFeedError, match="1 of the 2"):
        feeds.scan_submissions(spark, write_feed_pages(tmp_path, {0: '[{"id": 1}]'}))


# The error pages are synthetic.
@pytest.mark.parametrize(
    ("page", "reason"),
    [('{"error": "busy"}', "not a list"), ('[{"error": "busy"}]', "1 of the 2")],
)
def test_submission_scan_fails_on_landed_error_page(spark, tmp_path, page, reason):
    feeds.write_response_total(spark, 2, str(tmp_path))
    with pytest.raises(feeds.IncompleteFeedError, match=reason):
        feeds.scan_submissions(
            spark, write_feed_pages(tmp_path, {0: '[{"id": 1}]', 1: page})
        )


@pytest.mark.parametrize(
    ("page", "reason"),
    [('{"error": "busy"}', "page 2 was unreadable"), ("[]", "1 of the 3")],
)
def test_incomplete_live_feed_fails_without_writing(
    spark, empty_dir, settings, store, tmp_path, page, reason
):
    transport = make_transport(
        tmp_path, ['[{"id": 1}]', page, '[{"id": 3}]'], b"[]", total=3
    )
    live_settings = replace(settings, transport=transport, connections=2)
    with pytest.raises(feeds.IncompleteFeedError, match=reason):
        remote.import_responses(
            spark, empty_dir, live_settings, feed=FEED_URL, total_url=TOTAL_URL
        )
    assert store.version("form_responses") == 0


def test_imported_uploads_are_fetched_once_and_then_ingested(
    spark, make_input, settings, tmp_path
):
    workbook = make_upload_workbook(
        {"columnid": "trees_a", "field_definition": "Girth"}
    )
    form_uploads = {
        "7": [{"id": file_id, "filename": "a.xlsx"} for file_id in ("f", "f", "lost")]
    }
    page = json.dumps(
        [{"id": 1, "submitted_at": "01/02/2025", "responses": form_uploads}]
    )
    files = {odd_portal.upload_url("f"): workbook, odd_portal.upload_url("lost"): None}
    transport = make_transport(tmp_path, [page], b"[]", total=1, files=files)
    input_dir = make_input(master_dictionary=[make_master_row("trees_a")])
    submitted_at = at("2025-01-02T00:00:00")
    live_settings = replace(settings, transport=transport, connections=2)
    imported = remote.import_uploads(
        spark, input_dir, live_settings, feed=FEED_URL, total_url=TOTAL_URL
    )
    assert collect_tuples(assert_columns(imported, "import_uploads")) == [
        (
            "f",
            "f_a.xlsx",
            2,
            submitted_at,
            True,
            len(workbook),
            hashlib.sha256(workbook).hexdigest(),
        ),
        ("lost", "lost_a.xlsx", 1, submitted_at, False, None, None),
    ]
    assert collect_tuples(
        ingest_submissions(spark, input_dir, live_settings), "field_definition"
    ) == [("Girth",)]
    assert len(set(transport.requests())) == len(transport.requests())


def test_live_documents_are_requested_once_per_dataset(
    spark, odd_dir, settings, tmp_path
):
    url = "https://data.example.org/api/migrations/{}.json"
    responses = {
        url.format("trees"): b'{"nbeId": "new"}',
        url.format("ponds"): b"<html>",
    }
    transport = RecordedTransport(responses, tmp_path / "requests")
    migrations = master.fetch_migration_records(
        spark, odd_dir, replace(settings, transport=transport)
    )
    outcomes = dict(collect_tuples(migrations, "datasetid", "outcome"))
    assert (outcomes.pop("trees"), outcomes.pop("ponds")) == ("migrated", "malformed")
    assert set(outcomes.values()) == {"failed"}
    assert len(transport.requests()) == len(outcomes) + 2


def test_live_downloads_match_recorded_downloads(
    spark, odd_dir, settings, store, tmp_path
):
    recorded = odd_portal.TABLES["downloaded_files"]
    files = {row["download_url"]: row["file_bytes"] for row in recorded}
    live_settings = replace(
        settings, transport=RecordedTransport(files, tmp_path / "requests")
    )
    outcomes = attachments.download_attachments(spark, odd_dir, live_settings)
    assert_matches_sql(outcomes, odd_dir, attachments_sql.DOWNLOAD_OUTCOMES)
    stored_files = dict(collect_tuples(store.read("landed_attachments")))
    assert stored_files == {
        url: files[url] for url in (odd_portal.TREES_URL, odd_portal.MISNAMED_URL)
    }


@pytest.fixture
def service(tmp_path):
    rows = [
        {
            "columnid": f"k{n:02}",
            "status": f"s{n}" if n else None,
            "privateordeleted": n > 6,
        }
        for n in range(14)
    ]
    return FileTable(rows, tmp_path / "t")


def test_table_scan_pushes_down_filter_and_returns_each_row_once(spark, service):
    schema = "columnid STRING, status STRING"
    filters = {"privateordeleted": False}
    df = scan_paged_table(spark, service, schema, "columnid", filters, page_size=3)
    assert collect_tuples(df) == [
        (f"k{n:02}", f"s{n}" if n else "", n // 3) for n in range(7)
    ]


# The invalid pages are synthetic.
@pytest.mark.parametrize("page", ["[]", '[{"columnid": "k03"', "Service unavailable"])
def test_table_scan_fails_on_invalid_page(spark, service, page):
    broken_service = replace(service, broken_pages={3: page})
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_paged_table(
            spark, broken_service, "columnid STRING", "columnid", page_size=3
        )


def test_imported_table_overrides_input_table(spark, empty_dir, settings, service):
    remote.import_table(spark, empty_dir, settings, service=service)
    assert master.publish_dictionary(spark, empty_dir, settings).count() == 7


def test_patches_are_posted_in_order_and_counted(
    spark, odd_dir, settings, store, tmp_path
):
    service = FileTable(
        [{"columnid": "ponds_depth"}, {"columnid": "ponds_sent"}], tmp_path / "t"
    )
    counts = remote.post_patches(
        spark, odd_dir, replace(settings, connections=1), service=service, batch_size=2
    )
    assert collect_tuples(counts) == [("other", 1, 0, 1, 0), ("sync", 9, 1, 6, 2)]
    depth_row = service.rows()["ponds_depth"]
    assert (
        depth_row["status"],
        depth_row["field_alias"],
        depth_row["field_documented"],
    ) == ("", "", False)
    request_times, batches = zip(*service.batches())
    assert (
        max(map(len, batches)) == 2
        and min(b - a for a, b in pairwise(request_times)) >= 0.25
    )
    load = store.load("remote_master_dictionary")
    assert (load.source_count, load.written_count) == (10, 8)


def test_post_patches_records_rejected_and_stored_row_counts(
    spark, odd_dir, settings, store, tmp_path
):
    service = FileTable([], tmp_path / "t", refused_keys=("ponds_depth",))
    remote.post_patches(spark, odd_dir, settings, service=service, pause_seconds=0)
    load = store.load("remote_master_dictionary")
    assert load.error_count > 0 and load.written_count + load.error_count == 8
    assert load.stored_count == len(service.rows()) == 2


def test_rate_limit_applies_across_all_tasks(spark, tmp_path):
    patches = spark.range(30).selectExpr(
        "id", "string(id) AS columnid", "'job' AS sender"
    )
    service = FileTable([], tmp_path / "t")
    options = {"key": "columnid", "order": "id", "cells": ["id"], "label": "sender"}
    write_batched(
        patches,
        service,
        batch_size=1,
        pause_seconds=0,
        requests_per_second=15,
        **options,
    )
    request_times = sorted(time for time, _ in service.batches())
    assert len(request_times) == 30 and request_times[-1] - request_times[0] >= 1.5


def test_splitting_hot_key_across_tasks_preserves_result(spark, tmp_path):
    patches = spark.range(300).selectExpr(
        "id",
        "if(id % 10 = 9, concat('cold', id % 3), 'hot') AS columnid",
        "if(id % 7 = 0, id, NULL) AS a",
        "if(id < 100, id, NULL) AS b",
        "'job' AS sender",
    )
    expected = {}
    for row in collect_dicts(patches.orderBy("id").drop("id", "sender")):
        non_null_values = {
            name: value for name, value in row.items() if value is not None
        }
        expected.setdefault(row["columnid"], {}).update(non_null_values)

    service = FileTable([], tmp_path / "t")
    options = {"key": "columnid", "order": "id", "cells": ["a", "b"], "label": "sender"}
    write_results = write_batched(
        patches, service, pause_seconds=0, hot_rows=20, **options
    )
    assert collect_tuples(write_results.groupBy().sum()) == [(300, 4, 296, 0)]
    assert service.rows() == expected
    assert max(len(batch) for _, batch in service.batches()) < 100


def test_mirror_table_sends_only_changed_rows(
    spark, empty_dir, settings, store, tmp_path
):
    local_rows = [("same", "a", True), ("changed", "b", None), ("new", "", False)]
    store.replace(
        PUBLIC_TABLE,
        spark.createDataFrame(local_rows, "columnid STRING, text STRING, flag BOOLEAN"),
    )
    remote_rows = [
        {"columnid": key, "text": "a", "flag": True}
        for key in ("same", "changed", "gone")
    ]
    service = FileTable(remote_rows, tmp_path / "t")

    def run_mirror():
        return remote.mirror_table(
            spark, empty_dir, settings, service=service, pause_seconds=0
        )

    assert collect_tuples(run_mirror()) == [
        ("delete", 1, 0, 1, 0),
        ("upsert", 2, 1, 1, 0),
    ]
    assert service.rows() == {
        key: {name: value for name, value in row.items() if value is not None}
        for key, row in collect_by_key(store.read(PUBLIC_TABLE)).items()
    }
    assert collect_tuples(run_mirror()) == []


@pytest.fixture
def network(monkeypatch):
    """Provide a helper that stubs urlopen with HTTP statuses in order and returns a request log."""

    def stub_responses(*statuses):
        sent_requests = []

        def fake_urlopen(req, timeout):
            sent_requests.append(req)
            if (status := statuses[len(sent_requests) - 1]) != 200:
                raise HTTPError(req.full_url, status, "planned", {}, None)
            return io.BytesIO(b"answer")

        monkeypatch.setattr(request, "urlopen", fake_urlopen)
        return sent_requests

    return stub_responses


def test_retries_only_transient_errors(network):
    transport = HttpTransport(first_wait_seconds=0, attempts=3)
    network(503, 429, 200)
    assert transport("https://data.example.org/a") == b"answer"
    for statuses in ((404,), (500, 500, 500)):
        sent_requests = network(*statuses)
        with pytest.raises(HTTPError):
            transport("https://data.example.org/a")
        assert len(sent_requests) == len(statuses)


def test_sends_credentials_only_to_matching_host_over_https(network):
    # This is a dummy token.
    transport = HttpTransport({"data.example.org": {"Token": "made-up"}})
    sent_requests = network(200, 200, 200)
    for url in (
        "https://data.example.org/a b",
        "http://data.example.org/",
        "https://example.com/",
    ):
        transport(url)
    assert [req.get_header("Token") for req in sent_requests] == ["made-up", None, None]
    assert sent_requests[0].full_url.endswith("/a%20b") and not sent_requests[0].headers
    with pytest.raises(ValueError, match="not an HTTP address"):
        transport("file:///data")


def test_page_request_includes_columns_filter_and_order(tmp_path):
    transport = RecordedTransport({}, tmp_path / "requests", b'[{"count": "12"}]')
    table = HttpTableService("https://data.example.org/resource/t.json", transport)
    assert table.count({}) == 12
    table.page(["a", "b"], {"hidden": False}, "a", 10, 20)
    assert dict(parse_qsl(urlsplit(transport.requests()[1]).query)) == {
        "$select": "a,b",
        "$order": "a",
        "$limit": "10",
        "$offset": "20",
        "hidden": "false",
    }


def test_upsert_result_includes_error_count(tmp_path):
    response = b'{"Rows Created": 1, "Rows Updated": 2, "Rows Deleted": 3, "Errors": 4}'
    table = HttpTableService(
        "https://example.org/t", RecordedTransport({}, tmp_path / "r", response)
    )
    assert table.upsert("[]") == (1, 5, 4)


def test_large_pages_use_small_arrow_batches(spark, tmp_path, monkeypatch):
    original_map_records = feeds.map_records
    batch_sizes = []

    def spy_map_records(pages, *args):
        def count_batch_rows(batches):
            return (pa.record_batch({"pages": [len(batch)]}) for batch in batches)

        batch_sizes.extend(
            size
            for (size,) in pages.mapInArrow(count_batch_rows, "pages BIGINT").collect()
        )
        return original_map_records(pages, *args)

    monkeypatch.setattr(feeds, "map_records", spy_map_records)
    pages = spark.range(0, 12, 1, 1).selectExpr(
        "id AS page_no", "repeat('é', 1e6 + id) AS body"
    )
    assert feeds.land_pages(pages, str(tmp_path)) == 12 and max(batch_sizes) <= 3
    assert (
        tmp_path / feeds.page_file_name(11)
    ).read_bytes() == "é".encode() * 1_000_011


def test_batches_hold_contiguous_key_ranges_and_are_deterministic(spark, tmp_path):
    patches = spark.range(2_000).selectExpr(
        "id", "string(id) AS columnid", "'job' AS sender"
    )
    options = {
        "key": "columnid",
        "order": "id",
        "cells": [],
        "label": "sender",
        "connections": 4,
    }

    def write_and_get_batch_keys(df, name):
        service = FileTable([], tmp_path / name)
        write_batched(df, service, pause_seconds=0, batch_size=200, **options)
        return sorted(
            [row["columnid"] for row in batch] for _, batch in service.batches()
        )

    batches = write_and_get_batch_keys(patches, "first")
    assert [key for batch in batches for key in batch] == sorted(map(str, range(2_000)))
    assert write_and_get_batch_keys(patches.repartition(3), "again") == batches

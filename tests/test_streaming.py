"""Each stream ends with its batch job's result, despite late rows, repeats and a failed batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldlore.plans import audit_sql, harvest_sql, patches_sql
from fieldlore.plans.common_sql import ASSIGNABLE_FIELDS, DONE_STATUSES
from fieldlore.plans.workspace import Job
from fieldlore.sources.folders import Folder
from fieldlore.sources.tables import read_table_stream
from fieldlore.streaming import jobs, runner, submissions
from tests.support.compare import (
    assert_columns,
    assert_same_rows,
    collect_tuples,
    run_sql,
)
from tests.support.odd_portal import make_response, upload_url
from tests.support.plain import ReferenceJobs
from tests.support.tables import arrow_table, at, read_rows


@pytest.fixture
def feed(spark, settings, tmp_path, monkeypatch):
    """Run a streaming job on tables that arrive in two halves, out of order.

    The second call fails just after its first write took effect, and a third one goes on. Buckets
    are made so small that the tables which batches look up are laid out as large ones would be.
    """
    monkeypatch.setattr(runner, "BUCKET_BYTES", 2_000)
    create_json = Folder.create_json

    def failing(self, name, content):
        create_json(self, name, content)
        raise OSError("planned")

    def run(job, folder, *tables):
        def deliver(part):
            for table in tables:
                rows = read_rows(folder, table)
                half = len(rows) // 2
                arriving = rows[half:] if part == 0 else rows[:half]
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table(table, arriving), tmp_path / table / f"{part}.parquet"
                )

        def catch_up():
            streams = {
                name: read_table_stream(spark, str(tmp_path / name), name)
                for name in tables
            }
            return job(spark, folder, settings, **streams)

        deliver(0)
        catch_up()
        deliver(1)
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.setattr(Folder, "create_json", failing)
            catch_up()
        return assert_columns(catch_up(), job.__name__)

    return run


def sql_rows(folder, sql):
    return run_sql(folder, sql).to_pylist()


def test_catalog_hits(feed, dirty_dir):
    newest = f"""
        WITH {harvest_sql.HARVEST_CTES}
        SELECT tabular.*, hit_no FROM tabular JOIN latest_views ON systemid = view_id"""
    fields = feed(jobs.stream_catalog_harvest, dirty_dir, "catalog_views")
    assert_same_rows(fields, sql_rows(dirty_dir, newest))


def test_patches(feed, dirty_dir, store):
    last = (
        "SELECT columnid, max(patch_no) AS last_patch_no FROM master_patches GROUP BY 1"
    )
    patched = f"FROM ({patches_sql.PATCHED_MASTER}) JOIN ({last}) USING (columnid)"
    fields = feed(jobs.stream_apply_patches, dirty_dir, "master_patches")
    assert_same_rows(fields, sql_rows(dirty_dir, patched))
    queue = read_rows(dirty_dir, "master_patches")
    keyless = {(row["patch_no"],) for row in queue if not row["columnid"]}
    assert collect_tuples(store.read("keyless_patches"), "patch_no") == sorted(keyless)


def test_steward_progress(feed, dirty_dir, store):
    counts = f"""
        SELECT data_steward, count(*) FILTER (p.status IN {DONE_STATUSES}) AS done_fields,
               count(*) FILTER (p.status NOT IN {DONE_STATUSES}) AS open_fields
        FROM ({ASSIGNABLE_FIELDS}) JOIN ({patches_sql.PATCHED_MASTER}) p USING (columnid) GROUP BY 1"""
    progress = feed(jobs.stream_steward_progress, dirty_dir, "master_patches")
    assert_same_rows(progress, sql_rows(dirty_dir, counts))
    assert store.load("assigned_field_states").buckets > 8
    assert store.load("steward_counts").earlier_folders


def test_submissions(feed, dirty_dir, store):
    plain = ReferenceJobs(dirty_dir)
    edited = feed(jobs.stream_ingest_submissions, dirty_dir, "form_responses")
    assert_same_rows(edited, plain.edited_fields().values())
    unmatched = [
        row for row in plain.route_submissions() if row["route"] == "unmatched"
    ]
    assert_same_rows(store.read("unmatched_upload_rows"), unmatched)
    assert (
        store.version("uploads_by_url"),
        store.load("uploads_by_url").buckets > 8,
    ) == (1, True)


def test_load_health(feed, dirty_dir):
    days = f"""
        SELECT job_name, finished_at::DATE AS load_day, count(*) AS load_count,
               count(*) FILTER (outcome = 'failed') AS failed_count,
               sum(coalesce(source_count, 0)) AS source_rows,
               sum(coalesce(written_count, 0)) AS written_rows
        FROM ({audit_sql.LOAD_OUTCOMES}) WHERE finished_at IS NOT NULL GROUP BY ALL"""
    health = feed(jobs.stream_load_health, dirty_dir, "load_log")
    assert_same_rows(health, sql_rows(dirty_dir, days))


def test_downloads_count_from_an_hour_before_to_a_day_after(feed, make_input):
    fetches = {
        "just in time": ("2025-01-16T12:00:10", b"", "fetched"),
        "too late": ("2025-01-16T12:00:10.000001", b"x", "overdue"),
        "failed": ("2025-01-15T12:00:10", None, "failed"),
        "early": ("2025-01-15T11:00:10", b"x", "fetched"),
        "too early": ("2025-01-15T11:00:09", b"x", "overdue"),
    }
    sent = [
        make_response(1, None, *fetches, "never"),
        make_response(2, None, "early", "early"),
    ]
    tables = make_input(
        form_responses=[*sent, sent[0]],
        downloaded_files=[
            {
                "download_url": upload_url(name),
                "fetched_at": at(time),
                "file_bytes": content,
            }
            for name, (time, content, _) in fetches.items()
        ],
    )
    outcomes = feed(
        jobs.stream_upload_downloads, tables, "form_responses", "downloaded_files"
    )
    expected = [(1, name, outcome) for name, (*_, outcome) in fetches.items()]
    expected += [(1, "never", "overdue"), (2, "early", "fetched")]
    assert collect_tuples(outcomes, "response_id", "file_id", "outcome") == sorted(
        expected
    )
    assert outcomes.where("isnull(fetched_at) != (outcome = 'overdue')").isEmpty()


@pytest.fixture
def watch(spark, settings, tmp_path):
    """Deliver more responses and downloads, and return the outcomes once they are worked off."""

    def run(responses, downloads, **options):
        streams = []
        for table, rows in (
            ("form_responses", responses),
            ("downloaded_files", downloads),
        ):
            (folder := tmp_path / table).mkdir(exist_ok=True)
            part = len(list(folder.iterdir()))
            pq.write_table(arrow_table(table, rows), folder / f"{part}.parquet")
            streams.append(read_table_stream(spark, str(folder), table))
        job = Job("watching", spark, str(tmp_path), settings)
        outcomes = submissions.track_download_outcomes(job, *streams, **options)
        return collect_tuples(outcomes, "response_id", "file_id", "outcome")

    return run


def make_download(name, **changes):
    fetched = {"fetched_at": at("2025-01-15T13:00:00"), "file_bytes": b"x"}
    return {"download_url": upload_url(name)} | fetched | changes


def upload_checkpoint_path(store):
    return f"{store.root}/stream_checkpoints/{submissions.UPLOAD_OUTCOMES}"


def test_two_copies_of_a_download_serve_all_responses_however_odd(spark, watch, store):
    crowd = [make_response(number, None, "shared") for number in range(30)]
    odd = [
        make_response(None, None, "shared"),
        make_response(30, None, "shared") | {"received_at": None},
        make_response(31, None, "shared") | {"responses": None},
        make_response(32, None, "timeless"),
    ]
    fetched = [make_download("shared"), make_download("timeless", fetched_at=None)]
    assert watch(
        [*crowd, *odd, *crowd], [*fetched, make_download("", download_url=None)]
    ) == [
        *[(number, "shared", "fetched") for number in (None, *range(30))],
        (30, "shared", "overdue"),
        (32, "timeless", "overdue"),
    ]
    kept = spark.read.load(
        upload_checkpoint_path(store), "statestore", joinSide="right"
    )
    assert (
        collect_tuples(kept.select("value.download_url")).count((upload_url("shared"),))
        == 2
    )


def test_a_stream_goes_on_with_the_salts_and_stores_that_it_started_with(
    watch, monkeypatch
):
    with monkeypatch.context() as patched:
        patched.setattr(submissions, "_JOIN_STATE_CONF", {})
        watch(
            [make_response(number, None, "shared") for number in range(30)], [], salts=8
        )
    outcomes = watch([], [make_download("shared")])
    assert outcomes == [(number, "shared", "fetched") for number in range(30)]


@pytest.mark.parametrize(
    "provider, stores", [(None, 1), ("HDFSBackedStateStoreProvider", 4)]
)
def test_the_join_shares_one_store_where_the_provider_allows(
    spark, watch, store, provider, stores
):
    setting = "spark.sql.streaming.stateStore.providerClass"
    if provider:
        spark.conf.set(
            setting, f"org.apache.spark.sql.execution.streaming.state.{provider}"
        )
    try:
        assert watch([make_response(1, None, "a")], [make_download("a")]) == [
            (1, "a", "fetched")
        ]
    finally:
        spark.conf.unset(setting)
    first_batch = Path(upload_checkpoint_path(store), "state/0/1").rglob("1.*")
    assert len({path.parent for path in first_batch}) == stores

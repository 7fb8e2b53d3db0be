"""Recovery tests: each streaming job receives out-of-order rows, fails mid-batch, and is restarted."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkloom.queries import streams_sql
from linkloom.sources.scratch import scratch_scope
from linkloom.sources.tables import read_table
from linkloom.sources.versioned import CHANGES_PER_SNAPSHOT, VersionedTable
from linkloom.streaming.activity import EditorSessions, TopTargets
from linkloom.streaming.alerts import ImportantPageAlerts
from linkloom.streaming.feed import Feed
from linkloom.streaming.graph import BacklinkCounts, DumpToGraph, RankRefresh
from linkloom.streaming.pages import CurrentPages, LinkChanges
from tests.brute_force import read_rows
from tests.builders import rows
from tests.compare import assert_same_rows, run_sql

# Maps each job to its source table, its seed tables, and the SQL for its expected final result.
JOBS = {
    DumpToGraph: ("page_records", [], streams_sql.STREAM_DUMP_TO_GRAPH),
    CurrentPages: ("page_edits", [], streams_sql.STREAM_CURRENT_PAGES),
    LinkChanges: ("page_edits", [], streams_sql.STREAM_LINK_CHANGES),
    TopTargets: ("page_edits", [], streams_sql.STREAM_TOP_TARGETS),
    EditorSessions: ("page_edits", [], streams_sql.STREAM_EDITOR_SESSIONS),
    BacklinkCounts: (
        "page_edits",
        ["wiki_titles", "wiki_links"],
        streams_sql.STREAM_BACKLINK_COUNTS,
    ),
    RankRefresh: ("page_edits", ["page_records"], streams_sql.STREAM_RANK_REFRESH),
    ImportantPageAlerts: (
        "page_edits",
        ["saved_ranks"],
        streams_sql.STREAM_IMPORTANT_PAGE_ALERTS,
    ),
}


def deliver_feed_parts(
    tables_dir: str, table_name: str, folder, *parts: int, out_of: int = 3
) -> Feed:
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    row_order = random.Random(0).sample(range(table.num_rows), table.num_rows)
    folder.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            table.take(row_order[part % out_of :: out_of]), folder / f"{part}.parquet"
        )
    return Feed(str(folder), files_per_batch=1)


def inject_failure_after_writes(job, version: int) -> None:
    """Patch each of the job's versioned tables to raise right after it first writes ``version``."""

    def make_failing_writer(table: VersionedTable, write):
        def write_and_fail(write_version, *args, **kwargs):
            is_new = not table.has(write_version)
            write(write_version, *args, **kwargs)
            if write_version == version and is_new:
                raise InterruptedError("stopped on purpose")

        return write_and_fail

    for table in vars(job).values():
        if isinstance(table, VersionedTable):
            table.commit, table.replace = make_failing_writer(
                table, table.commit
            ), make_failing_writer(table, table.replace)


def run_with_stops(spark, job_class, tables_dir: str, folder):
    source_table, seed_tables, _ = JOBS[job_class]
    feed = deliver_feed_parts(tables_dir, source_table, folder / "feed", 0, 1, 2)
    for restart_count in range(10):
        job = job_class(spark, str(folder / "output"))
        if seed_tables:
            job.seed(*(read_table(spark, tables_dir, name) for name in seed_tables))
        inject_failure_after_writes(job, version=2)
        try:
            job.run(feed)
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
        else:
            assert restart_count > 0
            return job
    raise AssertionError("the job never got past its second batch")


@pytest.fixture(scope="module")
def restarted(session, wikis, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                run_with_stops,
                session,
                job,
                wikis["odd"],
                tmp_path_factory.mktemp(job.__name__),
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job_class", JOBS)
def test_restarts_do_not_lose_or_duplicate_rows(restarted, wikis, job_class):
    assert_same_rows(
        restarted[job_class].result().result().toArrow(),
        run_sql(JOBS[job_class][2], wikis["odd"]),
    )


@pytest.mark.parametrize("job_class", [TopTargets, EditorSessions])
def test_late_edits_are_written_to_late_table_once(restarted, wikis, job_class):
    late_ids = {
        edit[:1]
        for edit in read_rows(wikis["odd"], "page_edits")
        if edit[4] - edit[3] > timedelta(hours=24)
    }
    assert (
        rows(restarted[job_class].result().late.read().select("edit_id"))
        == sorted(late_ids)
        != []
    )


def test_untitled_records_are_quarantined_once(restarted):
    assert rows(
        restarted[DumpToGraph].result().quarantine.read().select("record_id")
    ) == [(5,), (6,)]


def test_only_links_to_missing_pages_remain_pending(restarted):
    job = restarted[DumpToGraph].result()
    pending_targets = set(rows(job.waiting.read().select("dst")))
    assert pending_targets and pending_targets.isdisjoint(rows(job.pages.read()))


def test_no_op_batch_skips_rank_refresh(restarted, wikis):
    job = restarted[RankRefresh].result()
    published_version = job.report.latest_version()
    job.run(
        deliver_feed_parts(
            wikis["odd"], "page_edits", Path(job.output_dir).parent / "feed", 3
        )
    )
    assert job.pages.latest_version() > job.report.latest_version() == published_version


def test_interleaved_files_count_each_edit_once_after_first_snapshot(
    session, wikis, tmp_path
):
    batch_count = CHANGES_PER_SNAPSHOT + 3
    feed = deliver_feed_parts(
        wikis["generated"],
        "page_edits",
        tmp_path / "feed",
        *range(batch_count),
        out_of=batch_count,
    )
    pages = CurrentPages(session, str(tmp_path)).run(feed).toArrow()
    assert_same_rows(
        pages, run_sql(streams_sql.STREAM_CURRENT_PAGES, wikis["generated"])
    )
    assert list(tmp_path.glob("seen/*-snapshot/day=*"))


def test_batch_replay_does_not_duplicate_alerts(session, wikis, tmp_path):
    job = ImportantPageAlerts(session, str(tmp_path))
    job.seed(read_table(session, wikis["odd"], "saved_ranks"))
    with scratch_scope(session):
        job.run(deliver_feed_parts(wikis["odd"], "page_edits", tmp_path / "feed", 0, 1))
        for last_commit_file in ("1", ".1.crc"):
            (tmp_path / "checkpoint" / "commits" / last_commit_file).unlink()
        alerts = job.run(
            deliver_feed_parts(wikis["odd"], "page_edits", tmp_path / "feed", 2)
        ).toArrow()
    assert alerts.num_rows > 0
    assert_same_rows(
        alerts, run_sql(streams_sql.STREAM_IMPORTANT_PAGE_ALERTS, wikis["odd"])
    )

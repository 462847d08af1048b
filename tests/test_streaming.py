"""Streaming jobs: results equal the batch definition, across restarts, deletes and late changes."""

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookflow import jobs
from bookflow.plans import sql as checks_sql
from bookflow.streaming import feeds
from conftest import assert_same_rows, duck_rows, sf_dir, spark_rows

REPOSITORY = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
FEED_TYPES = pa.schema([("user_id", pa.int64()), ("ISBN", pa.string()), ("book_rating", pa.int32()), ("op", pa.string()),
                        ("changed_at", pa.timestamp("us", "UTC")), ("received_at", pa.timestamp("us", "UTC"))])


def _arrive(folder: str, number: int, rows) -> None:
    """Put a file of the change feed in place; later numbers are later arrivals."""
    path = os.path.join(folder, f"rating_updates-{number:03d}.parquet")
    table = rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema=FEED_TYPES)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def _change(user, isbn, rating, op, hour) -> dict:
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    return {"user_id": user, "ISBN": isbn, "book_rating": rating, "op": op, "changed_at": at, "received_at": at}


def _feed_parts(parts: int) -> list[pa.Table]:
    """The change feed in arrival order, cut into ``parts`` tables."""
    table = pq.read_table(os.path.join(sf_dir("sf0.01"), "rating_updates.parquet")).sort_by("received_at")
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


@pytest.mark.parametrize("name", ["stream_apply_rating_updates", "stream_book_rating_totals", "stream_clean_ratings",
                                  "dedupe_update_feed", "hourly_update_counts"])
def test_stream_matches_sql(spark, duck_factory, name):
    got = spark_rows(getattr(jobs, name)(spark, sf_dir("odd")))
    assert_same_rows(got, duck_rows(duck_factory("odd"), checks_sql.statement(name)))


def test_stopped_stream_resumes_and_combines_folders(spark, duck_factory, monkeypatch, tmp_path):
    monkeypatch.setattr(feeds, "COMBINE_EVERY", 3)
    for number, part in enumerate(_feed_parts(5)):
        _arrive(str(tmp_path), number, part)
        table = feeds.latest_changes(spark, str(tmp_path))
    assert list(table.folders(spark)) == [2, 3, 4]
    expected = duck_rows(duck_factory("sf0.01"), checks_sql.statement("stream_apply_rating_updates"))
    assert_same_rows(spark_rows(feeds.current_ratings(table.read(spark))), expected)
    # A replayed batch and a run without new files change nothing.
    table.store(table.read(spark), 4)
    again = feeds.latest_changes(spark, str(tmp_path))
    assert list(again.folders(spark)) == [2, 3, 4]


def test_deletes_remove_ratings_and_totals(spark, tmp_path):
    feed = str(tmp_path)
    assert jobs.stream_apply_rating_updates(spark, feed).count() == 0  # nothing has arrived
    _arrive(feed, 0, [_change(1, "b1", None, "delete", 5)])
    assert jobs.stream_apply_rating_updates(spark, feed).count() == 0
    _arrive(feed, 1, [_change(1, "b1", 7, "upsert", 4), _change(2, "b2", 8, "upsert", 6)])
    assert [r.isbn for r in jobs.stream_apply_rating_updates(spark, feed).collect()] == ["b2"]
    assert [tuple(r) for r in jobs.stream_book_rating_totals(spark, feed).collect()] == [("b2", 1, 8.0)]
    _arrive(feed, 2, [_change(2, "b2", None, "delete", 7)])
    assert jobs.stream_apply_rating_updates(spark, feed).count() == 0
    assert jobs.stream_book_rating_totals(spark, feed).count() == 0


RUN = """
import sys
from bookflow.config import local_session
from bookflow.streaming import feeds
store, feed = sys.argv[1:]
spark = local_session(cores=2, shuffle_partitions=2, extra={"spark.bookflow.store.dir": store, "spark.driver.memory": "1g"})
invalid = spark.read.parquet(feeds.quarantine_invalid_changes(spark, feed))
print("rows", invalid.count(), feeds.latest_changes(spark, feed).read(spark).count(), flush=True)
spark.stop()
"""


def test_new_process_continues(tmp_path):
    feed = tempfile.mkdtemp(dir=tmp_path)
    seen = []
    for number in range(2):
        _arrive(feed, number, [_change(number, "b1", 5, "upsert", number), _change(number, "b1", 99, "upsert", number)])
        run = subprocess.run([sys.executable, "-c", RUN, str(tmp_path / "store"), feed], capture_output=True, text=True,
                             check=True, cwd=REPOSITORY)
        seen.append([line for line in run.stdout.splitlines() if line.startswith("rows")])
    assert seen == [["rows 1 1"], ["rows 2 2"]]


@pytest.mark.parametrize("parts", [1, 4])
def test_changes_a_day_behind_are_dropped(spark, tmp_path, parts):
    for number, part in enumerate(_feed_parts(parts)):
        _arrive(str(tmp_path), number, part)
    table = feeds.on_time_counts(spark, str(tmp_path), max_files_per_trigger=1)
    counted = feeds.on_time_rollup(table.read(spark)).agg({"updates": "sum"}).first()[0]
    feed = pa.concat_tables(_feed_parts(1)).to_pandas().dropna(subset="changed_at")
    latest = feed.groupby(feed.received_at.dt.floor("h")).changed_at.max().cummax().shift()
    seen = feed.received_at.dt.floor("h").map(latest)
    late = (feed.changed_at < seen - pd.Timedelta(days=1)).sum()
    assert late > 0 and counted == len(feed) - late


def test_continuous_mode_keeps_running_and_applies_new_files(spark, duck_factory, tmp_path):
    parts = _feed_parts(2)
    _arrive(str(tmp_path), 0, parts[0])
    spark.conf.set(feeds.CONTINUOUS_CONF, "1 second")
    try:
        table = feeds.distinct_changes(spark, str(tmp_path))
        running = [q for q in spark.streams.active if q.isActive]
        assert running
        _arrive(str(tmp_path), 1, parts[1])
        for q in running:
            q.processAllAvailable()
    finally:
        spark.conf.unset(feeds.CONTINUOUS_CONF)
        for q in spark.streams.active:
            q.stop()
    assert_same_rows(spark_rows(table.read(spark)),
                     duck_rows(duck_factory("sf0.01"), checks_sql.statement("dedupe_update_feed")))

"""Jobs that go on with a stored table, also after a run that stopped."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from cellpulse import jobs
from cellpulse.operators import buffers
from cellpulse.plans import corrections, feed, versions
from cellpulse.sinks import changelog, folder
from cellpulse.sources import feed as feed_src
from cellpulse.sources import ingest
from tests.oracle import spark_rows
from tests.test_golden import FolderClient


def sent_messages(path):
    return Counter(m for name in os.listdir(path) for m in open(os.path.join(path, name)).read().split("\x1e") if m)


@pytest.mark.parametrize("stops", ["_commits", "_sent"])
def test_a_stopped_feed_goes_on_and_sends_each_message_once(spark, sf_small, tmp_path, monkeypatch, stops):
    output, write = f"{tmp_path}/feed", folder._write_marker

    def run():
        return jobs.cell_feed(spark, sf_small, output=output, client_factory=lambda: FolderClient(str(sent)))

    def stop(spark, path, text):
        if stops in path:
            raise KeyboardInterrupt
        write(spark, path, text)

    sent = tmp_path / "before"
    sent.mkdir()
    monkeypatch.setattr(folder, "_write_marker", stop)
    with pytest.raises(KeyboardInterrupt):
        run()
    monkeypatch.setattr(folder, "_write_marker", write)
    assert bool(sent_messages(sent)) == (stops == "_sent")
    sent = tmp_path / "after"
    sent.mkdir()
    once = spark_rows(run())
    assert spark_rows(run()) == once == spark_rows(jobs.cell_feed(spark, sf_small))
    assert sum(sent_messages(sent).values()) == sum(once.values())


def test_ingest_goes_on_from_stored_offsets(spark, sf_small, tmp_path):
    raw = feed_src.read_status_feed(spark, f"{sf_small}/status_feed.parquet")
    table = f"{tmp_path}/posts"
    for day in ("2026-03-10", "2026-03-10", "2026-03-20", "2027-01-01"):
        ingest.ingest_new(raw.where(f"received_at < '{day}'"), table)
    assert ingest.new_records(raw, table).isEmpty()
    written = folder.read_committed(spark, table, ingest.LOG_SCHEMA).where("entry = 'post'")
    assert written.count() == written.select("post_id").distinct().count()
    assert spark_rows(ingest.stored_posts(spark, table)) == spark_rows(jobs.ingest_status_feed(spark, sf_small))
    assert spark_rows(ingest.stored_quarantine(spark, table)) == spark_rows(jobs.feed_quarantine(spark, sf_small))


def test_cell_state_goes_on_day_by_day(spark, sf_small, tmp_path):
    table = f"{tmp_path}/cells"
    jobs.upsert_cell_state(spark, sf_small, "2026-03-09 23:59:59.999", table)
    found = spark_rows(jobs.upsert_cell_state(spark, sf_small, table=table))
    assert found == spark_rows(jobs.upsert_cell_state(spark, sf_small))
    assert found == spark_rows(jobs.upsert_cell_state(spark, sf_small, table=table))


def test_snapshots_keep_every_later_version(spark, tmp_path):
    table, columns = f"{tmp_path}/table", "k long, v string"
    batches = [[("insert", 1, "a"), ("insert", 2, "b"), ("insert", None, "n")], [("delete", 1, None), ("upsert", 2, "c")], [("insert", 1, "d")]]
    for version, rows in enumerate(batches):
        assert changelog.append_changes(spark.createDataFrame(rows, f"change string, {columns}"), table, version)
        assert not changelog.append_changes(spark.createDataFrame(rows[:1], f"change string, {columns}"), table, version)
        if version == 1:
            changelog.write_snapshot(spark, table, columns, ["k"])
    states = [{(r.k, r.v) for r in changelog.read_table(spark, table, columns, ["k"], v).collect()} for v in range(3)]
    assert states == [{(1, "a"), (2, "b"), (None, "n")}, {(2, "c"), (None, "n")}, {(1, "d"), (2, "c"), (None, "n")}]


def made_up_records():
    """Raw records made up for the test: posts and delete notices in several orders."""
    day, rows = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc), []

    def status(days, i):
        rows.append((0, len(rows), day + dt.timedelta(days), json.dumps({"id": i, "created_at": "2026-03-01T11:00:00.000Z", "text": f"post {i}"})))

    def delete(days, i):
        rows.append((0, len(rows), day + dt.timedelta(days), json.dumps({"delete": {"status": {"id": i}}})))

    for i in range(1, 6):
        status(0, i)
    delete(0, 1), delete(1, 2), delete(1, 99), status(2, 99), status(2, 3), status(3, 2), delete(3, 2), delete(4, 3), status(4, 7), delete(9, 7)
    return rows


def test_versions_of_the_post_table(spark, sf_small, tmp_path):
    made = spark.createDataFrame(made_up_records(), feed_src.STATUS_FEED_SCHEMA)
    table = f"{tmp_path}/made"
    versions.commit_days(made.where("received_at < '2026-03-03'"), table)
    versions.commit_days(made, table)
    assert not versions.commit_day(made, table, dt.date(2026, 3, 1))
    changes = {(r.version.day, r.change, r.post_id) for r in versions.post_changes(spark, table).collect()}
    assert changes == {(1, "insert", 2), (1, "insert", 3), (1, "insert", 4), (1, "insert", 5), (2, "delete", 2), (5, "delete", 3), (5, "insert", 7),
                       (10, "delete", 7)}
    for day in (1, 3, 5, 10):
        until = made.where(f"received_at < '2026-03-{day + 1:02}'")
        want = feed_src.apply_deletes(feed_src.ingest_posts(until), feed_src.delete_ids(until))
        assert spark_rows(versions.posts_at(spark, table, dt.date(2026, 3, day))) == spark_rows(want)


def test_last_version_equals_the_posts_left(spark, sf_small, tmp_path):
    jobs.post_table_versions(spark, sf_small, f"{tmp_path}/posts")
    assert spark_rows(versions.posts_at(spark, f"{tmp_path}/posts")) == spark_rows(jobs.apply_delete_notices(spark, sf_small))


def test_corrections_lead_from_the_old_feed_to_the_new(spark, sf_small, tmp_path):
    """Posts are crowded into few cells and seconds, so that deleted ones share buffers with others."""
    m = jobs.models(spark, sf_small)
    located = spark.range(4000).selectExpr(
        "id AS post_id", "timestamp_millis(1772366400000 + (id * 7919 % 9000000)) AS ts", "0.00005 + (id % 7) * 1e-4 AS lat", "0.00005 AS lng",
        "IF(id % 5 = 0, NULL, concat('Good game ', id % 11)) AS text", "id % 7 AS cell_lat", "0L AS cell_lng")
    deleted = spark.range(0, 9000, 31).withColumnRenamed("id", "post_id")
    table = f"{tmp_path}/summaries"
    corrections.store_summaries(feed.classified_summaries(located, m), table)
    found = corrections.summary_corrections(located, deleted, m).cache()
    assert corrections.merge_corrections(found, table, 1) and not corrections.merge_corrections(found, table, 1)
    want = buffers.drop_origin_cells(feed.classified_summaries(located.join(deleted, "post_id", "left_anti"), m))
    left = changelog.read_table(spark, table, corrections.SUMMARY_SCHEMA, corrections.SUMMARY_KEY)
    assert spark_rows(left.select(*want.columns)) == spark_rows(want)
    assert {r.change for r in found.select("change").distinct().collect()} == {"removed", "added", "changed"}


def test_corrections_of_the_ingested_feed(spark, sf_small, tmp_path):
    table = f"{tmp_path}/summaries"
    found = jobs.retract_deleted_posts(spark, sf_small, table)
    kept = feed_src.apply_deletes(jobs.ingest_status_feed(spark, sf_small), feed_src.delete_ids(jobs._feed(spark, sf_small)))
    want = buffers.drop_origin_cells(feed.classified_summaries(jobs.filters.located_cells(kept), jobs.models(spark, sf_small)))
    left = changelog.read_table(spark, table, corrections.SUMMARY_SCHEMA, corrections.SUMMARY_KEY)
    assert spark_rows(left.select(*want.columns)) == spark_rows(want)
    assert found.count() > 0

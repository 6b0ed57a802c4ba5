import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_matches_sql, duck
from vectorlens.plans import search as search_jobs
from vectorlens.plans import streams as jobs
from vectorlens.plans import tickets as ticket_jobs
from vectorlens.sources.tables import TICKETS_SCHEMA


def test_intake_volume_stream_matches_sql(spark, data_dir, scratch_dir):
    assert_matches_sql(jobs.intake_volume_stream(spark, data_dir, out_dir=scratch_dir), jobs.INTAKE_VOLUME_STREAM_SQL, data_dir)


def test_anomaly_alert_stream_matches_sql(spark, data_dir, scratch_dir):
    assert_matches_sql(jobs.anomaly_alert_stream(spark, data_dir, out_dir=scratch_dir), jobs.ANOMALY_ALERT_STREAM_SQL, data_dir)


def test_similar_burst_alerts_match_sql(spark, data_dir, scratch_dir):
    assert_matches_sql(jobs.similar_burst_alerts(spark, data_dir, out_dir=scratch_dir), jobs.SIMILAR_BURST_ALERTS_SQL, data_dir)


def test_search_request_stream_matches_batch_search(spark, data_dir, scratch_dir):
    assert_matches_sql(
        jobs.search_request_stream(spark, data_dir, out_dir=scratch_dir), search_jobs.SIMILAR_TICKET_SEARCH_SQL, data_dir
    )


def _parts(data_dir, name, folder, parts=4):
    """The table as a folder of part files, as clusters write it."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet"))
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_streams_read_folder_tables_in_any_time_zone(spark, data_dir, scratch_dir, zone):
    for name in ("tickets", "ticket_intake", "search_requests"):
        _parts(data_dir, name, scratch_dir)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_matches_sql(jobs.intake_volume_stream(spark, scratch_dir), jobs.INTAKE_VOLUME_STREAM_SQL, data_dir)
        # One file at a time: tickets registered late meet those stored before.
        assert_matches_sql(jobs.similar_burst_alerts(spark, scratch_dir, max_files=1), jobs.SIMILAR_BURST_ALERTS_SQL, data_dir)
        if zone == "UTC":
            assert_matches_sql(jobs.anomaly_alert_stream(spark, scratch_dir), jobs.ANOMALY_ALERT_STREAM_SQL, data_dir)
            assert_matches_sql(jobs.search_request_stream(spark, scratch_dir), search_jobs.SIMILAR_TICKET_SEARCH_SQL, data_dir)
            assert jobs.embed_stream(spark, scratch_dir).count() == jobs.embed_stream(spark, data_dir).count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_pair_is_found_across_files(spark, scratch_dir):
    # Two copies opened a minute apart, the second registered after much newer tickets.
    vector = [1.0] + [0.0] * 383
    days = ["2026-01-05 10:00:00", "2026-05-01 00:00:00", "2026-09-01 00:00:00", "2026-01-05 10:01:00"]
    for n, opened in enumerate(days):
        row = [(n, "LOW", "HR", "text", vector, datetime.fromisoformat(opened))]
        spark.createDataFrame(row, TICKETS_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, "tickets.parquet"))
    found = jobs.similar_burst_alerts(spark, scratch_dir, max_files=1).collect()
    assert [(r.id1, r.id2, r.distance) for r in found] == [(0, 3, 0.0)]


def test_alert_reference_survives_a_restart(spark, data_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    first = jobs.anomaly_alert_stream(spark, data_dir, out_dir=out).count()
    before = sorted(map(str, spark.read.parquet(f"{out}/reference").collect()))
    assert jobs.anomaly_alert_stream(spark, data_dir, out_dir=out, cutoff="2026-06-01 00:00:00").count() == first
    assert sorted(map(str, spark.read.parquet(f"{out}/reference").collect())) == before


def _split_feed(data_dir, folder, parts):
    table = pq.read_table(os.path.join(data_dir, "ticket_intake.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def test_embed_stream_survives_restart_without_loss_or_duplicates(spark, data_dir, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    out = os.path.join(scratch_dir, "out")
    parts = _split_feed(data_dir, feed, 4)
    for path, t in parts[:2]:
        pq.write_table(t, path)
    first = jobs.embed_stream(spark, data_dir, out_dir=out, source=feed).count()
    for path, t in parts[2:]:
        pq.write_table(t, path)
    # A restart: a new query over the same checkpoint picks up only the new files.
    result = jobs.embed_stream(spark, data_dir, out_dir=out, source=feed)
    rows = result.collect()
    assert len(rows) >= first
    con = duck(data_dir)
    expected = {r[0] for r in con.execute("SELECT DISTINCT intake_id FROM ticket_intake").fetchall()}
    rejected = {r[0] for r in con.execute(ticket_jobs.INTAKE_VALIDATION_SQL).fetchall()}
    assert sorted(r["intake_id"] for r in rows) == sorted(expected - rejected)
    assert len({r["ticket_id"] for r in rows}) == len(rows)
    max_id = con.execute("SELECT max(ticket_id) FROM tickets").fetchone()[0]
    given = dict(con.execute("SELECT DISTINCT intake_id, ticket_id FROM ticket_intake WHERE ticket_id IS NOT NULL").fetchall())
    for r in rows:
        if r["intake_id"] in given:
            assert r["ticket_id"] == given[r["intake_id"]]
        else:
            assert r["ticket_id"] > max_id
        assert (r["embedding"] is None) == (r["description"] is None)
    again = jobs.embed_stream(spark, data_dir, out_dir=out, source=feed)
    assert again.count() == len(rows)


def test_first_event_gets_a_shared_new_id_however_the_feed_is_cut(spark, data_dir, scratch_dir):
    table = pq.read_table(os.path.join(data_dir, "ticket_intake.parquet"))
    newest = duck(data_dir).execute("SELECT max(ticket_id) FROM tickets").fetchone()[0] + 1000
    # Three events made up from the first: one id for all, the first of them too long to load.
    event = table.slice(0, 1).to_pylist()[0] | {"ticket_id": newest, "department": "HR", "severity": "LOW"}
    rows = [event | {"intake_id": i, "received_at": event["received_at"] + timedelta(hours=h), "description": d} for i, h, d in [(9, 0, "x" * 5000), (8, 1, "one"), (7, 2, "two")]]
    found = []
    for name, parts in (("whole", [rows]), ("cut", [rows[:1], rows[1:2], rows[2:]])):
        feed, out = os.path.join(scratch_dir, name), os.path.join(scratch_dir, f"{name}-out")
        os.makedirs(feed)
        for n, part in enumerate(parts):
            pq.write_table(pa.Table.from_pylist(part, table.schema), os.path.join(feed, f"{n}.parquet"))
            got = jobs.embed_stream(spark, data_dir, out_dir=out, source=feed)
        found.append([(r.intake_id, r.ticket_id) for r in got.collect()])
    assert found == [[(8, newest)]] * 2

"""Streaming jobs on small made-up arrivals, stopped and restarted over one checkpoint."""

from datetime import datetime, timedelta

from entree.operators.tree import Tree
from entree.streaming import lines as line_stream
from entree.streaming import scans as scan_stream
from entree.streaming import updates as update_stream
from entree.streaming import windows

T0 = datetime(2026, 3, 1, 10, 0, 0)
GOOD = [0.0] * 29 + [0.9]
TREE = Tree.from_rows([(1, 1, 29, 0.5, 0.0, None), (2, 2, None, None, None, 0), (3, 2, None, None, None, 1)])


def scan(event_id, ingest_min, features, diagnosis=None, delay_h=0.0):
    event_time = T0 + timedelta(minutes=ingest_min) - timedelta(hours=delay_h)
    return (event_id, 100 + event_id, "AAA-01", "AAA-01/D1", event_time, T0 + timedelta(minutes=ingest_min), diagnosis, features)


def land(spark, rows, path):
    spark.createDataFrame(rows, scan_stream.SCAN_SCHEMA).coalesce(1).write.parquet(path)


def test_scan_stream_dedups_scores_and_restarts(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Event 2 arrives twice in the first file; event 1 is redelivered in the second.
    land(spark, [scan(1, 0, GOOD, "M"), scan(2, 1, [0.0] * 30, "B", delay_h=3), scan(2, 5, [0.0] * 30, "B", delay_h=3), scan(3, 2, [0.0] * 29)], f"{landing}/chunk-000")
    scan_stream.start_scan_stream(spark, f"{landing}/chunk-*", out, ckpt, tree=TREE).awaitTermination()
    land(spark, [scan(1, 30, GOOD, "M"), scan(4, 31, GOOD, "B")], f"{landing}/chunk-001")
    scan_stream.start_scan_stream(spark, f"{landing}/chunk-*", out, ckpt, tree=TREE).awaitTermination()
    # A restart with nothing new must not repeat anything.
    scan_stream.start_scan_stream(spark, f"{landing}/chunk-*", out, ckpt, tree=TREE).awaitTermination()

    preds = {r.event_id: r.prediction for r in scan_stream.predictions_view(spark, out).collect()}
    assert preds == {1: 1, 2: 0, 4: 1}
    quarantine = [(r.event_id, r.reason, r.n_elements) for r in scan_stream.quarantine_view(spark, out).collect()]
    assert quarantine == [(3, "wrong_length", 29)]
    dedup = {r.event_id: r for r in scan_stream.dedup_view(spark, out).collect()}
    assert {k: v.copies for k, v in dedup.items()} == {1: 2, 2: 2, 3: 1, 4: 1}
    assert dedup[2].ingest_time == T0 + timedelta(minutes=1)
    late = scan_stream.late_view(spark, out).first()
    assert (late.n_events, late.n_late) == (4, 1)
    acc = scan_stream.accuracy_view(spark, out).first()
    assert (acc.n, acc.n_correct) == (3, 2)


def test_late_and_repeated_scans_count_once(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    day = 24 * 60
    just_late = 2 + 0.5 / 3600
    # The first file spans two months. Then event 1 comes again, and event 3 arrives 50 days after others of its time.
    land(spark, [scan(1, 0, GOOD, delay_h=just_late), scan(2, 60 * day, GOOD)], f"{landing}/chunk-000")
    scan_stream.start_scan_stream(spark, f"{landing}/chunk-*", out, ckpt, tree=TREE).awaitTermination()
    land(spark, [scan(1, 61 * day, GOOD, delay_h=61 * 24 + just_late), scan(3, 10 * day, GOOD)], f"{landing}/chunk-001")
    scan_stream.start_scan_stream(spark, f"{landing}/chunk-*", out, ckpt, tree=TREE).awaitTermination()

    assert sorted(r.event_id for r in scan_stream.predictions_view(spark, out).collect()) == [1, 2, 3]
    first = {r.event_id: (r.ingest_time, r.copies) for r in scan_stream.dedup_view(spark, out).collect()}
    assert first == {1: (T0, 2), 2: (T0 + timedelta(days=60), 1), 3: (T0 + timedelta(days=10), 1)}
    late = {r.day: (r.n_events, r.n_late, r.max_delay_seconds) for r in scan_stream.late_view(spark, out).collect()}
    assert late[T0.date()] == (1, 1, 7200) and sum(n for n, _, _ in late.values()) == 3
    # No scan was malformed, so that sink has no rows.
    assert scan_stream.quarantine_view(spark, out).collect() == []


def test_each_hour_is_written_once_when_final(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    hour, day = 60, 24 * 60

    def run():
        scan_stream.start_scan_stream(spark, f"{landing}/chunk-*", out, ckpt, outputs=()).awaitTermination()
        windows.start_window_stream(spark, out, f"{out}/windows", f"{ckpt}-windows", TREE).awaitTermination()
        rows = windows.final_windows(spark, f"{out}/windows").collect()
        found = {(r.window_start - T0) // timedelta(minutes=hour): (r.n_scans, r.n_scored, r.n_malignant) for r in rows}
        assert len(found) == len(rows)
        return found

    # Event 1 comes twice; event 3 is malformed.
    land(spark, [scan(1, 0, GOOD), scan(1, 5, GOOD, delay_h=5 / 60), scan(2, 1, [0.0] * 30), scan(3, 2, [0.0] * 29)], f"{landing}/chunk-0")
    assert run() == {}
    # Two days later, event 4 of the first hour arrives, and event 1 once more.
    land(spark, [scan(4, 2 * day, GOOD, delay_h=48), scan(1, 2 * day, GOOD, delay_h=48), scan(5, 2 * day, GOOD)], f"{landing}/chunk-1")
    assert run() == {}
    land(spark, [scan(6, 3 * day + 2 * hour, GOOD)], f"{landing}/chunk-2")
    first = {0: (4, 3, 2)}
    assert run() == first and run() == first
    windows.end_scans(spark, out, T0 + timedelta(minutes=3 * day + 2 * hour))
    every = first | {48: (1, 1, 1), 74: (1, 1, 1)}
    assert run() == every and run() == every


def test_update_stream_keeps_latest_confirmation(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows1 = [(1, 10, "B", T0, "biopsy", None), (2, 10, "M", T0 + timedelta(days=2), "biopsy", None), (3, 11, "B", T0, "data_entry", None)]
    # An older update arriving late, and a redelivered copy.
    rows2 = [(4, 10, "?", T0 + timedelta(days=1), "panel_review", None), (2, 10, "M", T0 + timedelta(days=2), "biopsy", None), (5, 11, None, T0, "biopsy", None)]
    for i, rows in enumerate([rows1, rows2]):
        spark.createDataFrame(rows, update_stream.UPDATE_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-{i:03d}")
        update_stream.start_update_stream(spark, f"{landing}/chunk-*", out, ckpt).awaitTermination()
    labels = {r.record_id: (r.update_id, r.diagnosis) for r in update_stream.labels_view(spark, out).collect()}
    assert labels == {10: (2, "M"), 11: (5, None)}


def test_line_stream_matches_batch_ingest(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    good = "7,M," + ",".join(["1.0"] * 30)
    rows = [(1, "a.csv", 1, T0, good), (2, "a.csv", 2, T0, "junk"), (3, "b.csv", 1, T0, good)]
    for i in range(2):
        part = rows[i * 2:(i + 1) * 2]
        spark.createDataFrame(part, line_stream.LINE_SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-{i:03d}")
        line_stream.start_line_stream(spark, f"{landing}/chunk-*", out, ckpt).awaitTermination()
    assert sorted(r.line_id for r in line_stream.records_view(spark, out).collect()) == [1, 3]
    assert [(r.line_id, r.reason) for r in line_stream.quarantine_view(spark, out).collect()] == [(2, "field_count")]

"""Streams over several files equal the batch result, also across a restart from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyscope.operators import lifecycle as L
from tallyscope.operators import words as W
from tallyscope.operators.generate import MESSAGE_PREFIX
from tallyscope.sources.tables import read_parquet_stream, read_table
from tallyscope.streaming import jobs as J
from tallyscope.streaming.listener_records import ListenerRecords
from tallyscope.streaming.telemetry import TelemetryRecorder


def same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_in_parts(df, folder: str, parts: int, key: str) -> list[str]:
    """Split a table into ``parts`` Parquet files in arrival waves (by a hash of ``key``)."""
    paths = []
    bucket = F.pmod(F.xxhash64(key), F.lit(parts))
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


@pytest.fixture()
def stream_dirs(tmp_path):
    return {name: str(tmp_path / name) for name in ["landing", "staging", "out", "checkpoint"]}


def _wave(spark, staging: str, landing: str, wave: int) -> None:
    """Move one wave of staged files into the landing folder (a new file appears to the stream)."""
    spark.read.parquet(f"{staging}/part-{wave}").write.mode("overwrite").parquet(f"{landing}/wave-{wave}")


def test_running_count_survives_restart(spark, odd, stream_dirs):
    lines = read_table(spark, odd, "text_lines")
    land_in_parts(lines, stream_dirs["staging"], 2, "line_id")
    d = stream_dirs
    for wave in range(2):
        _wave(spark, d["staging"], d["landing"], wave)
        stream = read_parquet_stream(spark, f"{d['landing']}/*", "text_lines", max_files_per_trigger=1)
        q = J.running_word_count(stream, d["checkpoint"], trigger=None)
        q.awaitTermination()
        landed = spark.read.parquet(f"{d['landing']}/*")
        assert same_rows(J.read_running_counts(spark, d["checkpoint"]), W.word_counts(landed))
    assert same_rows(J.read_running_counts(spark, d["checkpoint"]), W.word_counts(lines))


def test_microbatch_counts_survive_restart(spark, odd, stream_dirs):
    lines = read_table(spark, odd, "text_lines")
    land_in_parts(lines, stream_dirs["staging"], 2, "line_id")
    d = stream_dirs
    for wave in range(2):
        _wave(spark, d["staging"], d["landing"], wave)
        stream = read_parquet_stream(spark, f"{d['landing']}/*", "text_lines", max_files_per_trigger=1)
        with ListenerRecords(spark, d["staging"], "counts") as records:
            J.microbatch_word_count(stream, d["out"], d["checkpoint"], records, trigger=None).awaitTermination()
    counts = W.batch_word_counts(lines)
    assert same_rows(J.read_batch_counts(spark, d["out"]), counts)
    batches, inputs = (read_table(spark, d["staging"], n) for n in ("batches", "batch_inputs"))
    assert inputs.agg(F.sum("num_records")).first()[0] == lines.count()
    assert batches.count() == inputs.count() == W.with_batch_start(lines).select("batch_start").distinct().count()
    # A batch's newest preview is that of its final counts, though its rows came in two waves.
    previews = spark.read.option("basePath", f"{d['out']}/preview").parquet(f"{d['out']}/preview/epoch=*")
    newest = previews.join(previews.groupBy("batch_start").agg(F.max("epoch").alias("epoch")), ["batch_start", "epoch"]).drop("epoch")
    assert same_rows(newest, W.batch_preview(counts))


def test_landing_is_exactly_once_across_restart(spark, odd, stream_dirs):
    lines = read_table(spark, odd, "text_lines")
    # Waves split by row content, so copies of one line_id may land in different waves.
    land_in_parts(lines, stream_dirs["staging"], 2, "ts")
    d = stream_dirs
    for wave in range(2):
        _wave(spark, d["staging"], d["landing"], wave)
        stream = read_parquet_stream(spark, f"{d['landing']}/*", "text_lines")
        J.line_landing(stream, d["out"], d["checkpoint"], trigger=None).awaitTermination()
    landed = spark.read.parquet(d["out"])
    assert landed.count() == lines.select("line_id").distinct().count()
    assert landed.select("line_id").distinct().count() == landed.count()


def test_status_tables_in_any_arrival_order(spark, odd, stream_dirs):
    events = read_table(spark, odd, "query_events")
    land_in_parts(events, stream_dirs["staging"], 3, "ts")
    d = stream_dirs
    for wave in (2, 0, 1):
        _wave(spark, d["staging"], d["landing"], wave)
        stream = read_parquet_stream(spark, f"{d['landing']}/*", "query_events")
        J.stream_query_status(stream, d["out"], d["checkpoint"], trigger=None).awaitTermination()
    assert same_rows(J.read_status(spark, d["out"], "query_id"), L.query_status(events))


def test_published_progress_parses(spark, odd, stream_dirs):
    from tallyscope.sources.progress import parse_progress, rejected_progress_lines

    d = stream_dirs
    lines = read_table(spark, odd, "text_lines")
    land_in_parts(lines, d["landing"], 1, "line_id")
    stream = read_parquet_stream(spark, f"{d['landing']}/*", "text_lines")
    with TelemetryRecorder(spark, d["out"]) as recorder:
        q = J.running_word_count(stream, d["checkpoint"], trigger=None, query_name="word_totals")
        q.awaitTermination()
        recorder.wait_for(q.id)
    log = read_table(spark, d["out"], "progress_log")
    assert rejected_progress_lines(log).count() == 0
    reports = parse_progress(log).collect()
    assert reports and all(r.query_id == str(q.id) for r in reports)
    assert sum(r.num_input_rows for r in reports) == lines.count()


def test_text_folder_stream_and_generic_writer(spark, tmp_path):
    from tallyscope.streaming.io import read_line_stream, write_stream

    src = tmp_path / "text"
    src.mkdir()
    (src / "a.txt").write_text("a b a\nb c")
    stream = read_line_stream(spark, "text", str(src))
    counts = W.word_counts(stream)
    q = write_stream(counts, "memory", "complete", None, str(tmp_path / "ck"), query_name="text_counts")
    q.awaitTermination()
    got = {r.word: r["count"] for r in spark.sql("SELECT * FROM text_counts").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_load_test_stream(spark, tmp_path):
    from tallyscope.streaming.io import load_test_stream, write_stream

    import time

    lines = load_test_stream(spark, rows_per_batch=20)
    q = write_stream(lines, "memory", "append", "1 second", str(tmp_path / "ck"), query_name="feed")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.sql("SELECT count(*) FROM feed").first()[0] < 40:
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.sql("SELECT * FROM feed").collect()
    assert len(rows) >= 20
    for r in rows:
        assert r.value.startswith(f"{MESSAGE_PREFIX}{r.seq}")


def test_running_count_update_mode_survives_restart(spark, odd, stream_dirs):
    lines = read_table(spark, odd, "text_lines")
    land_in_parts(lines, stream_dirs["staging"], 3, "line_id")
    d = stream_dirs
    for wave in range(3):
        _wave(spark, d["staging"], d["landing"], wave)
        stream = read_parquet_stream(spark, f"{d['landing']}/*", "text_lines", max_files_per_trigger=1)
        J.running_word_count(stream, d["checkpoint"], trigger=None, changes=d["out"]).awaitTermination()
    assert same_rows(J.read_count_changes(spark, d["out"]), W.word_counts(lines))


def test_watermark_drops_late_rows_and_emits_closed_windows(spark, tmp_path):
    import datetime

    t0 = datetime.datetime(2026, 3, 2, 12, 0, 0, tzinfo=datetime.timezone.utc)
    schema = "line_id bigint, feed string, file_name string, line_no int, ts timestamp, value string"

    def rows(start_id, offsets_s, word):
        return [(start_id + i, "f", "x", 1, t0 + datetime.timedelta(seconds=s), word) for i, s in enumerate(offsets_s)]

    waves = [
        rows(0, [0, 1, 7, 12, 60], "a"),          # on time
        rows(100, [3600, 3601], "b"),              # an hour later: moves the watermark past wave 1
        rows(200, [2, 8], "late") + rows(300, [3602], "b"),  # behind the watermark, and one more on time
    ]
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, schema).coalesce(1).write.parquet(f"{landing}/wave-{i}")
        stream = read_parquet_stream(spark, f"{landing}/*", "text_lines")
        J.windowed_word_counts(stream, out, ck, delay="10 minutes", trigger=None).awaitTermination()
    counts = {(r.word, int((r.batch_start.astimezone(datetime.timezone.utc) - t0).total_seconds())): r["count"]
              for r in spark.read.parquet(out).collect()}
    # Wave 1's windows closed once and were written once; "late" arrived after they closed;
    # the windows of "b" are still open, so append mode holds them back.
    assert counts == {("a", 0): 2, ("a", 5): 1, ("a", 10): 1, ("a", 60): 1}


def test_app_status_table_in_any_arrival_order(spark, odd, stream_dirs):
    events = read_table(spark, odd, "app_events")
    land_in_parts(events, stream_dirs["staging"], 3, "ts_ms")
    d = stream_dirs
    for wave in (1, 2, 0):
        _wave(spark, d["staging"], d["landing"], wave)
        stream = read_parquet_stream(spark, f"{d['landing']}/*", "app_events")
        J.stream_app_status(stream, d["out"], d["checkpoint"], trigger=None).awaitTermination()
    assert same_rows(J.read_status(spark, d["out"], "app_id"), L.app_status(events))


def test_table_stream_reads_file_or_folder_layout(spark, odd, tmp_path):
    from tallyscope.sources.tables import read_table_stream

    folder = str(tmp_path / "tables")
    lines = read_table(spark, odd, "text_lines")
    lines.repartition(3).write.parquet(f"{folder}/text_lines.parquet")  # a folder of part files
    for source in (odd, folder):
        out = str(tmp_path / f"out-{abs(hash(source))}")
        stream = read_table_stream(spark, source, "text_lines")
        J.line_landing(stream, out, out + "-ck", trigger=None).awaitTermination()
        assert spark.read.parquet(out).count() == lines.select("line_id").distinct().count()

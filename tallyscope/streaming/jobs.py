"""Streaming jobs.

Each job takes a streaming DataFrame (see ``tallyscope.sources.tables.read_table_stream``),
output folders and a checkpoint folder, and returns the started ``StreamingQuery``.
``trigger=None`` processes everything available and stops (``availableNow``); a string such
as ``"10 seconds"`` runs on that processing-time trigger until stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyscope.files import file_names
from tallyscope.functions.status import WAITING, app_event_code, query_event_code, status_name
from tallyscope.operators import gauges as G
from tallyscope.operators import metrics as M
from tallyscope.operators import progress as P
from tallyscope.operators import silence as S
from tallyscope.operators import words as W
from tallyscope.session import setting
from tallyscope.sources.metric_lines import format_metric_lines, parse_metric_lines, rejected_metric_lines
from tallyscope.sources.progress import REPORT_COLUMNS, with_parsed_reports
from tallyscope.sources.published import Layout, PublishedTables, current_version, read_version
from tallyscope.sources.tables import read_table
from tallyscope.streaming.listener_records import ListenerRecords
from tallyscope.streaming.sinks import for_each_epoch, read_latest, write_epoch

#: Parts in which tables of one row per job are kept.
STATUS_PARTS = 16


def _start(writer, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def running_word_count(lines: DataFrame, checkpoint: str, trigger: str | None = "10 seconds",
                       query_name: str | None = None, changes: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Running count of every token since the query began.

    The totals live in the stream's own state, one row per distinct token (use the RocksDB state
    store for large vocabularies). After every trigger the state under ``checkpoint`` is the complete
    result, for ``read_running_counts`` to read; nothing is written a second time, and a reader never
    meets a table that is being replaced. With ``changes``, each trigger also appends the totals that it
    changed to a changelog there (``read_count_changes``), for systems that follow along.
    ``partitions`` of the state (by default as many as the session shuffles to) are fixed by the first
    run; every trigger pays for each of them.
    """
    writer = W.word_counts(lines).writeStream.outputMode("update")
    if changes:
        writer = writer.foreachBatch(lambda result, epoch_id: write_epoch(result, changes, epoch_id))
    else:
        writer = writer.format("noop")
    if query_name:
        writer = writer.queryName(query_name)
    with setting(lines.sparkSession, "spark.sql.shuffle.partitions", partitions):
        return _start(writer, checkpoint, trigger)


def read_running_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """word, count: all totals of ``running_word_count`` as of its last finished trigger."""
    if not file_names(spark, f"{checkpoint}/commits"):
        return spark.createDataFrame([], "word string, count bigint")
    return spark.read.format("statestore").load(checkpoint).select("key.word", "value.count")


def read_count_changes(spark: SparkSession, changes: str) -> DataFrame:
    """word, count: the totals that the changelog of ``running_word_count`` adds up to."""
    return read_latest(spark, changes, ["word"], ["epoch"]).select("word", "count")


def microbatch_word_count(lines: DataFrame, output: str, checkpoint: str, records: ListenerRecords,
                          trigger: str | None = "5 seconds", preview: int = 10, app_name: str = "wordapp") -> StreamingQuery:
    """Token counts per 5-second batch of arrival time, with a preview and health records.

    Each micro-batch writes its own partial counts per (batch_start, word) under
    ``output/counts``; a batch's final count is the sum of its partials (``read_batch_counts``).
    No window state is kept, so rows hours late still count and state does not grow.
    Then it writes, for every batch that it touched, the first ``preview`` rows of the counts so far
    (``output/preview``), adds the batches to the app's own ``records``, and publishes the app's
    gauges - status, last-batch records and process rate - as metric lines (``output/gauges``).
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark, started = batch.sparkSession, int(time.time() * 1000)
        write_epoch(W.batch_word_counts(batch), f"{output}/counts", epoch_id)
        touched = W.with_batch_start(batch).groupBy("batch_start").agg(F.count(F.lit(1)).alias("num_records")).persist()
        first, last = touched.agg(F.min("batch_start"), F.max("batch_start")).first()
        so_far = read_batch_counts(spark, output, first, last).join(touched, "batch_start", "left_semi")
        write_epoch(W.batch_preview(so_far, preview), f"{output}/preview", epoch_id)
        number = F.floor(F.unix_seconds("batch_start") / W.BATCH_SECONDS)
        records.add_batches(touched.select(number.alias("batch_id"), "num_records"), (checkpoint, epoch_id), started, started)
        touched.unpersist()
        health = G.microbatch_app_health(*[read_table(spark, records.tables.folder, n)
                                           for n in ("app_events", "batches", "batch_inputs", "input_streams")])
        gauges = G.gauge_metric_paths(G.app_gauge_snapshot(health), F.lit(time.time()).cast("timestamp"), app_name)
        write_epoch(format_metric_lines(gauges), f"{output}/gauges", epoch_id, fmt="text")

    writer = lines.select("ts", "value").writeStream.foreachBatch(for_each_epoch(run))
    return _start(writer, checkpoint, trigger)


def read_batch_counts(spark: SparkSession, output: str, first: datetime | None = None, last: datetime | None = None) -> DataFrame:
    """Final per-batch counts of ``microbatch_word_count``, of the batches from ``first`` to ``last`` or
    of all: the partial counts summed."""
    partials = spark.read.parquet(f"{output}/counts/epoch=*")
    if first is not None:
        partials = partials.where(F.col("batch_start").between(F.lit(first), F.lit(last)))
    return partials.groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def windowed_word_counts(lines: DataFrame, output: str, checkpoint: str, delay: str = "10 minutes",
                         seconds: int = W.BATCH_SECONDS, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Per-window token counts on a live stream, with a watermark that bounds state.

    Rows later than ``delay`` behind the newest event time are dropped; a window is written
    once, when the watermark passes its end (append mode into an exactly-once file sink).
    """
    counts = (
        W.tokenize(lines.withWatermark("ts", delay), keep=["ts"])
        .groupBy(F.window("ts", f"{seconds} seconds"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("batch_start"), "word", "count")
    )
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


def line_landing(lines: DataFrame, output: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Land delivered lines into a Parquet table, dropping redelivered copies (equal line_id).

    The file sink commits each micro-batch exactly once; the dedup state keeps every line_id
    seen, so a copy arriving any time later is still dropped.
    """
    deduped = lines.dropDuplicates(["line_id"])
    writer = deduped.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


def _status_table(events: DataFrame, key: str, code: Callable[[], Column], output: str, checkpoint: str,
                  trigger: str | None) -> StreamingQuery:
    """Merge each micro-batch's last status-setting event per ``key`` into the published table
    ``status``: ``key``, ``status_code`` and ``status_seq``, the number of the event that set it."""

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max_by("status_code", "status_seq").alias("status_code"), F.max("status_seq").alias("status_seq"))

    tables = PublishedTables(events.sparkSession, output, {"status": Layout(f"pmod(xxhash64({key}), {STATUS_PARTS})", newest)})

    def run(batch: DataFrame, epoch_id: int) -> None:
        setting = code().isNotNull()
        changes = batch.select(key, F.coalesce(code(), F.lit(WAITING)).alias("status_code"),
                               F.when(setting, F.col("seq")).otherwise(-1).cast("long").alias("status_seq"))
        tables.change({"status": newest(changes)}, (checkpoint, epoch_id))

    return _start(events.writeStream.foreachBatch(run), checkpoint, trigger)


def stream_query_status(events: DataFrame, output: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep a status table of all queries up to date from their event stream (``read_status``).

    Events may arrive in any order: the one with the largest number that sets a status wins. A
    trigger rewrites the parts of the table whose queries it has events of, and readers see the
    table before or after it; the number of files stays the same however many triggers run."""
    return _status_table(events, "query_id", query_event_code, output, checkpoint, trigger)


def stream_app_status(events: DataFrame, output: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep a status table of micro-batch apps up to date from their listener-event stream."""
    return _status_table(events, "app_id", app_event_code, output, checkpoint, trigger)


def read_status(spark: SparkSession, output: str, key: str) -> DataFrame:
    """key, status_code, status: the present statuses of ``stream_query_status`` or ``stream_app_status``."""
    version = current_version(spark, output)
    if version is None:
        return spark.createDataFrame([], f"{key} string, status_code int, status string")
    return read_version(spark, version, "status").select(key, "status_code", status_name("status_code").alias("status"))


def silent_query_alarms(signs: DataFrame, output: str, checkpoint: str, silence_ms: int = S.SILENCE_MS,
                        clock: DataFrame | None = None, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Keep an alarm table of queries that fall silent (``read_alarms``).

    ``signs`` has ``query_id``, ``ts`` and ``ended`` (see ``operators.silence``). Every trigger joins its
    signs into the queries' spans of life and notes the newest time of all queries; a query that has
    been silent for longer then has an open alarm, without a row of its own in that trigger. A sign that
    arrives late takes back the alarm that it disproves. ``clock``, a stream with a ``timestamp`` such
    as Spark's ``rate`` source, also raises alarms when no query shows any sign at all.
    """
    spark = signs.sparkSession
    layout = Layout(f"pmod(xxhash64(query_id), {STATUS_PARTS})", lambda spans: S.joined_spans(spans, silence_ms))
    tables = PublishedTables(spark, output, {"spans": layout})
    if clock is not None:
        signs = signs.unionByName(clock.select(F.col("timestamp").alias("ts")), allowMissingColumns=True)

    def run(batch: DataFrame, epoch_id: int) -> None:
        newest = max(batch.agg(F.max(F.unix_micros("ts"))).first()[0] or 0, tables.current()["notes"].get("newest_us", 0))
        tables.change({"spans": S.spans_of(batch, silence_ms)}, (checkpoint, epoch_id), {"newest_us": newest})

    return _start(signs.writeStream.foreachBatch(for_each_epoch(run)), checkpoint, trigger)


def read_alarms(spark: SparkSession, output: str, silence_ms: int = S.SILENCE_MS) -> DataFrame:
    """query_id, last_sign_ts, raised_ts, cleared_ts: all alarms of ``silent_query_alarms`` by now."""
    version = current_version(spark, output)
    if version is None:
        return spark.createDataFrame([], "query_id string, last_sign_ts timestamp, raised_ts timestamp, cleared_ts timestamp")
    return S.silence_alarms(read_version(spark, version, "spans"), version["notes"]["newest_us"], silence_ms)


def stream_metric_relabel(lines: DataFrame, output: str, quarantine: str, checkpoint: str,
                          rules: list[M.Rule] = M.SPARK_METRIC_RULES, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Label metric lines as they arrive: labelled series go to ``output``, malformed lines to
    ``quarantine``, each micro-batch written once per epoch."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        series = M.label_series(parse_metric_lines(batch), rules)
        write_epoch(series.where(F.col("name").isNotNull()).select(*M.SERIES_COLUMNS, "value", "ts"), output, epoch_id)
        write_epoch(rejected_metric_lines(batch), quarantine, epoch_id)

    writer = lines.writeStream.foreachBatch(for_each_epoch(run))
    return _start(writer, checkpoint, trigger)


def progress_ingest(lines: DataFrame, output: str, quarantine: str, checkpoint: str,
                    trigger: str | None = "10 seconds") -> StreamingQuery:
    """Take in progress JSON lines: rejected lines go to ``quarantine``; each micro-batch
    appends its newest report per (query_id, batch_id) to ``output``; the progress table is the
    newest report per key over all micro-batches (``read_progress_table``). No state is kept."""

    def run(batch: DataFrame, epoch_id: int) -> None:
        parsed = with_parsed_reports(batch).persist()
        write_epoch(parsed.where(~F.col("report.valid")).select("logged_at", "source_file", "value"),
                    quarantine, epoch_id)
        reports = parsed.where("report.valid").select("logged_at", *[F.col(f"report.{c}").alias(c) for c in REPORT_COLUMNS])
        write_epoch(P.current_reports(reports), output, epoch_id)
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(for_each_epoch(run))
    return _start(writer, checkpoint, trigger)


def periodic_export(spark: SparkSession, gauges: Callable[[], DataFrame], output: str, checkpoint: str,
                    period: str = "1 second") -> StreamingQuery:
    """Publish gauges every ``period``: a ``rate`` source paces the triggers, and each trigger
    recomputes ``gauges()`` (a DataFrame of path, value) over the current tables and writes them
    as ``path value epoch_seconds`` lines, stamped with the trigger time, under
    ``output/epoch=N`` (rewritten if a trigger is replayed)."""

    def run(ticks: DataFrame, epoch_id: int) -> None:
        stamp = int(time.time())
        lines = gauges().select("path", "value", F.timestamp_seconds(F.lit(stamp)).alias("ts"))
        write_epoch(format_metric_lines(lines), output, epoch_id, fmt="text")

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    writer = ticks.writeStream.foreachBatch(run)
    return _start(writer, checkpoint, period)

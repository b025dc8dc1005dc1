"""The listener records that a micro-batch word count leaves of itself.

They have the layout of ``app_events``, ``input_streams``, ``batches`` and ``batch_inputs``, so the
health jobs can watch the app like any other. A batch is an interval of arrival time; its number counts
intervals, so later ones have larger numbers. All that a micro-batch of the stream adds to the four
tables appears at once, and one that runs again after a stop adds nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.operators.batches import BATCH_COLUMNS
from tallyscope.sources.published import Layout, PublishedTables
from tallyscope.sources.tables import SCHEMAS

#: Batches whose records are kept in one part, and milliseconds of events.
BATCHES_PER_PART, EVENT_PART_MS = 17_280, 86_400_000


def _now() -> int:
    return int(time.time() * 1000)


def _latest_times(batches: DataFrame) -> DataFrame:
    """Rows that arrive late make their batch run again; its times are those of the last run."""
    times = F.max(F.struct("ended_ms", "started_ms", "submitted_ms")).alias("_t")
    return batches.groupBy("app_id", "batch_id").agg(times).select("app_id", "batch_id", "_t.*").select(BATCH_COLUMNS)


def _all_records(inputs: DataFrame) -> DataFrame:
    return inputs.groupBy("app_id", "batch_id", "stream_id").agg(F.sum("num_records").alias("num_records"))


def _first_registration(streams: DataFrame) -> DataFrame:
    first = F.min(F.struct("registered_ms", "stream_name")).alias("_s")
    return streams.groupBy("app_id", "stream_id").agg(first).select("app_id", "stream_id", "_s.stream_name", "_s.registered_ms")


_LAYOUTS = {
    "app_events": Layout(f"ts_ms div {EVENT_PART_MS}", lambda events: events),
    "input_streams": Layout("0", _first_registration),
    "batches": Layout(f"batch_id div {BATCHES_PER_PART}", _latest_times),
    "batch_inputs": Layout(f"batch_id div {BATCHES_PER_PART}", _all_records),
}


class ListenerRecords:
    """Records of one app with one input stream, in ``folder``.

    As a context it records that the app and its stream start, and that they end. After an error the
    stream has failed; the app's end then has the last word on its status, as for any app.
    """

    def __init__(self, spark: SparkSession, folder: str, app_id: str, stream_name: str = "lines"):
        self.spark, self.app_id, self.stream_name = spark, app_id, stream_name
        self.tables = PublishedTables(spark, folder, _LAYOUTS)

    def __enter__(self) -> ListenerRecords:
        registered = self.spark.createDataFrame([(self.app_id, 0, self.stream_name, _now())], SCHEMAS["input_streams"])
        self._events([("application_start", None, None, None), ("streaming_started", None, None, None), ("receiver_started", 0, True, None)],
                     input_streams=registered)
        return self

    def __exit__(self, kind, error, trace) -> None:
        failed = [("receiver_error", 0, False, str(error))] if error is not None else []
        self._events([*failed, ("application_end", None, None, None)])

    def _events(self, events: list[tuple], **other: DataFrame) -> None:
        """Add events, numbered on from those of earlier runs."""
        last, now = self.tables.current()["notes"].get("seq", 0), _now()
        rows = [(self.app_id, last + k, now, event, stream, active, error, None)
                for k, (event, stream, active, error) in enumerate(events, 1)]
        self.tables.change({"app_events": self.spark.createDataFrame(rows, SCHEMAS["app_events"]), **other},
                           notes={"seq": last + len(rows)})

    def add_batches(self, records: DataFrame, epoch: tuple[str, int], submitted_ms: int, started_ms: int) -> bool:
        """Add completed batches: ``records`` has ``batch_id`` and ``num_records``. Tells whether they are new."""
        ended = max(_now(), started_ms)
        app, stream = F.lit(self.app_id).alias("app_id"), F.lit(0).alias("stream_id")
        times = [F.lit(t).cast("long").alias(c) for t, c in ((submitted_ms, "submitted_ms"), (started_ms, "started_ms"), (ended, "ended_ms"))]
        return self.tables.change({
            "batches": records.select(app, "batch_id", *times),
            "batch_inputs": records.select(app, "batch_id", stream, "num_records"),
        }, epoch)

"""Keeping a session's streaming telemetry: lifecycle events and every progress report, while queries run.

A running query holds only its newest reports. The recorder here is told of each event as it
happens and appends it to two stored tables, ``query_events`` and ``progress_log``, in the layout
that the health jobs read. Taking an event costs no more than putting it in a queue, so queries with
many short triggers aren't held up; a thread of its own writes what has come in, in groups.
"""

from __future__ import annotations

import datetime
import queue
import threading
from collections import Counter, defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from tallyscope.sources.tables import SCHEMAS, table_path

#: Seconds for which events are gathered before they are written.
GROUP_SECONDS = 2.0


class TelemetryRecorder(StreamingQueryListener):
    """Appends the events of all queries of ``spark`` to the tables under ``folder``.

    Use it as a context: on leaving, all events that have come in are stored. Events arrive a little
    after they happen, so wait for a query's last one with ``wait_for``. If a write fails, that and
    leaving the context raise its error."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._seq: Counter[str] = Counter()
        self._names: dict[str, str | None] = {}
        self._waiting: queue.Queue = queue.Queue()
        self._stored: set[str] = set()
        self._change = threading.Condition()
        self._error: Exception | None = None
        self._closing, self._due = threading.Event(), threading.Event()
        self._writer = threading.Thread(target=self._write, daemon=True)

    def __enter__(self) -> TelemetryRecorder:
        for name in ("query_events", "progress_log"):
            self._append(name, [])
        self._writer.start()
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)
        self._closing.set()
        self._due.set()
        self._writer.join()
        if self._error and not error[0]:
            raise self._error

    def _append(self, name: str, rows: list[tuple]) -> None:
        frame = self.spark.createDataFrame(rows, SCHEMAS[name])
        frame.coalesce(1).write.mode("append").parquet(table_path(self.folder, name))

    def _write(self) -> None:
        """Store what comes in, group by group, until the context ends and nothing is left."""
        while not (self._closing.is_set() and self._waiting.empty()):
            self._due.wait(GROUP_SECONDS)  # a query's end isn't kept waiting
            self._due.clear()
            rows, ended = defaultdict(list), set()
            while not self._waiting.empty():
                name, row, last = self._waiting.get()
                rows[name].append(row)
                ended |= {row[0]} if last else set()
            try:
                for name, group in rows.items():
                    self._append(name, group)
            except Exception as error:
                self._error = error
            with self._change:
                self._stored |= ended
                self._change.notify_all()

    def _event(self, kind: str, query_id, run_id, error: str | None = None) -> None:
        key = str(query_id)
        self._seq[key] += 1
        now = datetime.datetime.now(datetime.timezone.utc)
        self._waiting.put(("query_events", (key, self._seq[key], now, kind, str(run_id), self._names.get(key), error),
                           kind == "query_terminated"))

    def onQueryStarted(self, event) -> None:
        self._names[str(event.id)] = event.name
        self._event("query_started", event.id, event.runId)

    def onQueryProgress(self, event) -> None:
        report = event.progress
        now = datetime.datetime.now(datetime.timezone.utc)
        self._waiting.put(("progress_log", (now, f"{report.id}.jsonl", report.json), False))
        self._event("query_progress", report.id, report.runId)

    def onQueryIdle(self, event) -> None:
        self._event("query_idle", event.id, event.runId)

    def onQueryTerminated(self, event) -> None:
        self._event("query_terminated", event.id, event.runId, event.exception)
        self._due.set()

    def wait_for(self, query_id: str, seconds: float = 600) -> None:
        """Block until the end of the query is stored."""
        with self._change:
            if not self._change.wait_for(lambda: query_id in self._stored or self._error, seconds):
                raise TimeoutError(f"the end of query {query_id} was not recorded within {seconds} s")
        if self._error:
            raise self._error

"""Tables that change together, one version at a time.

A stream that writes several tables can stop between two of the writes, and a reader can meet a table
that is being replaced. Here a change first writes new files for all its tables, and then one small
record that names the files of every table. Readers follow the newest record, so they see all of a
change or none of it.

A table is kept in parts, such as days or buckets of keys. A change merges its rows into the parts that
they belong to and leaves the others alone, so the number of files follows the number of parts and not
the number of changes. Files that the two newest versions don't name are deleted if this object wrote
them. A folder has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyscope.files import delete, file_names, read_text, write_new_text

_RECORDS = "_versions"


@dataclass(frozen=True)
class Layout:
    """How a table is kept: the whole number of the part that a row belongs to, as an SQL expression,
    and how old and new rows of a part become its rows."""

    part: str
    merge: Callable[[DataFrame], DataFrame]


def current_version(spark: SparkSession, folder: str) -> dict | None:
    """The newest record of the tables in ``folder``, or nothing if they are plain ones."""
    names = [n for n in file_names(spark, f"{folder}/{_RECORDS}") if n.endswith(".json")]
    return json.loads(read_text(spark, f"{folder}/{_RECORDS}/{max(names)}")) if names else None


def read_version(spark: SparkSession, version: dict, name: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """A table as ``version`` has it: its parts from ``first`` to ``last``, or all."""
    table = version["tables"][name]
    schema = T.StructType.fromJson(table["schema"])
    paths = [path for part, path in table["parts"].items()
             if (first is None or int(part) >= first) and (last is None or int(part) <= last)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class PublishedTables:
    """The writer of the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, layouts: dict[str, Layout]):
        self.spark, self.folder, self.layouts = spark, folder.rstrip("/"), layouts
        #: What this object wrote: each folder or record, with its parts.
        self._made: dict[str, list[str]] = {}

    def current(self) -> dict:
        return current_version(self.spark, self.folder) or {"number": 0, "tables": {}, "epochs": {}, "notes": {}}

    def change(self, rows: dict[str, DataFrame], epoch: tuple[str, int] | None = None, notes: dict | None = None) -> bool:
        """Merge ``rows`` into their tables and publish the result as one version.

        ``epoch`` is a stream (by its checkpoint folder, say) and the number of its micro-batch: one
        that has been published already, and runs again after a stop, changes nothing. ``notes`` are
        small values that belong to the version. Tells whether there was a change.
        """
        before = self.current()
        if epoch and before["epochs"].get(epoch[0], -1) >= epoch[1]:
            return False
        tables = dict(before["tables"])
        for name, new in rows.items():
            tables[name] = self._merged(name, new, tables.get(name))
        version = {
            "number": before["number"] + 1, "tables": tables, "notes": before["notes"] | (notes or {}),
            "epochs": before["epochs"] | ({epoch[0]: epoch[1]} if epoch else {}),
        }
        record = self._record(version)
        write_new_text(self.spark, record, json.dumps(version))
        self._made[record] = [record]
        self._forget(before, version)
        return True

    def _record(self, version: dict) -> str:
        return f"{self.folder}/{_RECORDS}/{version['number']:012d}.json"

    def _merged(self, name: str, new: DataFrame, table: dict | None) -> dict:
        layout, path = self.layouts[name], f"{self.folder}/{name}/{uuid.uuid4().hex}"
        old = table["parts"] if table else {}
        new = new.withColumn("_part", F.expr(layout.part).cast("long")).persist()
        try:
            touched = [str(r[0]) for r in new.select("_part").distinct().collect()]
            there = [old[p] for p in touched if p in old]
            columns = [c for c in new.columns if c != "_part"]
            rows = new.select(columns)
            if there:
                rows = self.spark.read.schema(rows.schema).parquet(*there).unionByName(rows)
            merged = layout.merge(rows).select(columns)
            # Rows of a part come together, unless they are too many for one task.
            merged.withColumn("_part", F.expr(layout.part).cast("long")).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)
        finally:
            new.unpersist()
        made = {p: f"{path}/_part={p}" for p in touched}
        self._made[path] = [*made.values()]
        return {"schema": merged.schema.jsonValue(), "parts": old | made}

    def _forget(self, before: dict, version: dict) -> None:
        used = {path for v in (before, version) for t in v["tables"].values() for path in t["parts"].values()}
        used |= {self._record(before), self._record(version)}
        for folder, parts in [*self._made.items()]:
            self._made[folder] = [p for p in parts if p in used]
            for path in [p for p in parts if p not in used] if self._made[folder] else [folder]:
                delete(self.spark, path)
            if not self._made[folder]:
                del self._made[folder]

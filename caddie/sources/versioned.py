"""Parquet tables replaced by versions, never overwritten in place.

Plain Parquet has no ``MERGE`` and cannot overwrite a table it is reading.  A
:class:`VersionedTable` therefore writes every new state of a table to a new
folder and only then appends a commit record to its log.  Readers take the
data folder of the highest committed version, so a job stopped half-way leaves
the previous version current, and a rerun simply writes another version.
Nothing is ever deleted or overwritten.

Layout under the table root::

    data/v<version>-<token>/   Parquet files of one version
    _log/<version>-<token>/    one JSON record: version, path and job metadata

An append-only table (:meth:`VersionedTable.append`) writes only the added
rows and lists every folder it spans.  A partitioned table
(:meth:`VersionedTable.commit_partitions`) writes only
the partitions a change touches; its commit record maps every partition value
to the folder of the version that last wrote it, so untouched partitions are
carried over without being copied.
"""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION_COLUMN = "_partition"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.-]+$")


def partition_name(value: str | None) -> str:
    """The folder name of one partition value (a plain name or NULL)."""
    if value is None:
        return NULL_PARTITION
    if not _SAFE_VALUE.match(value):
        raise ValueError(f"partition value {value!r} is not a plain name")
    return value


def write_partitions(df: DataFrame, partition: Column, path: str) -> dict[str, str]:
    """Write ``df`` under ``path`` with a folder for each partition value; returns the folders by name.

    Rows of one value are brought together first.  Otherwise every task writes
    a small file for every value, and all later reads have to open them.
    """
    rows = df.withColumn(PARTITION_COLUMN, partition.cast("string")).hint("rebalance", F.col(PARTITION_COLUMN))
    rows.write.partitionBy(PARTITION_COLUMN).parquet(path)
    listing = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    folder = F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]+)/[^/]+$", 1)
    names = [r[0] for r in listing.select(folder.alias("v")).where("v != ''").distinct().collect()]
    return {name: f"{path}/{PARTITION_COLUMN}={name}" for name in names}


class VersionedTable:
    """A table at ``root`` whose current state is its highest committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict[str, Any] | None = None

    @property
    def _log_dir(self) -> str:
        return f"{self.root}/_log"

    def _newest_record(self) -> dict[str, Any] | None:
        """The record of the highest version; a record whose write was stopped has no file yet and does not count."""
        try:
            log = self.spark.read.option("recursiveFileLookup", "true").text(self._log_dir)
        except AnalysisException:
            return None
        version = F.get_json_object("value", "$.version").cast("long")
        newest = log.agg(F.max_by("value", version)).first()[0]
        return None if newest is None else json.loads(newest)

    def latest_commit(self) -> dict[str, Any] | None:
        """The commit record of the current version, or None for a table never written.

        The log is listed once per object; later commits through the same
        object update the remembered record (one writer per table).
        """
        if self._latest is None:
            self._latest = self._newest_record()
        return self._latest

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def read(self, schema: T.StructType | None = None, partitions: list[str] | None = None) -> DataFrame:
        """The current version; an empty frame of ``schema`` when nothing is committed yet.

        For a partitioned table, ``partitions`` limits the read to those
        partition values (NULL for the partition of NULL values).
        """
        commit = self.latest_commit()
        if commit is None:
            if schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        stored = T.StructType.fromJson(json.loads(commit["schema"])) if "schema" in commit else schema
        if "parts" in commit:
            return self.spark.read.schema(stored).parquet(*commit["parts"])
        if "partitions" not in commit:
            return self.spark.read.parquet(commit["path"])
        wanted = commit["partitions"]
        if partitions is not None:
            names = {partition_name(p) for p in partitions}
            wanted = {k: v for k, v in wanted.items() if k in names}
        if not wanted:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(*wanted.values())

    def commit_partitions(
        self, df: DataFrame, partition: Column, replaced: list[str | None] | None = None, **metadata: Any
    ) -> dict[str, Any]:
        """Write the partitions ``df`` holds as the next version; carry the others over.

        ``partition`` computes each row's partition value (plain names or
        NULL).  Every partition present in ``df`` replaces the previous one;
        partitions absent from ``df`` keep the folder they had, unless
        ``replaced`` names them: those are empty from now on.
        """
        previous = self.latest_commit()
        if previous is not None and "partitions" not in previous:
            raise ValueError(f"{self.root} is not a partitioned table")
        version = 0 if previous is None else previous["version"] + 1
        path = f"{self.root}/data/v{version:08d}-{uuid.uuid4().hex[:12]}"
        partitions = dict(previous["partitions"]) if previous is not None else {}
        for value in replaced or []:
            partitions.pop(partition_name(value), None)
        partitions |= write_partitions(df, partition, path)
        return self._append_record(
            {"version": version, "path": path, "partitions": partitions, "schema": df.schema.json(), **metadata}
        )

    def commit(self, df: DataFrame, **metadata: Any) -> dict[str, Any]:
        """Write ``df`` as the next version and make it current.

        The data is fully written before the commit record appears, so readers
        never see a half-written version.
        """
        previous = self.latest_commit()
        version = 0 if previous is None else previous["version"] + 1
        path = f"{self.root}/data/v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self._append_record({"version": version, "path": path, "schema": df.schema.json(), **metadata})

    def adopt(self, path: str, schema: T.StructType, **metadata: Any) -> dict[str, Any]:
        """Start an append-only table from an existing dataset, by reference (nothing is copied)."""
        if self.latest_commit() is not None:
            raise ValueError(f"{self.root} already has a committed version")
        return self._append_record(
            {"version": 0, "path": path, "parts": [path], "schema": schema.json(), **metadata}
        )

    def append(self, df: DataFrame, **metadata: Any) -> dict[str, Any]:
        """Add the rows of ``df`` as the next version of an append-only table.

        Only the new rows are written; the commit record lists every folder
        the table spans.  Columns missing from older folders read as NULL.
        """
        previous = self.latest_commit()
        if previous is not None and "parts" not in previous:
            raise ValueError(f"{self.root} is not an append-only table")
        version = 0 if previous is None else previous["version"] + 1
        path = f"{self.root}/data/v{version:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        parts = [*(previous["parts"] if previous else []), path]
        return self._append_record(
            {"version": version, "path": path, "parts": parts, "schema": df.schema.json(), **metadata}
        )

    def _append_record(self, record: dict[str, Any]) -> dict[str, Any]:
        self.spark.createDataFrame([(json.dumps(record, default=str),)], "value string").coalesce(1).write.text(
            f"{self._log_dir}/{record['version']:08d}-{uuid.uuid4().hex[:12]}"
        )
        self._latest = record
        return record


class TableSet:
    """Tables that change together: readers see all of one publication or all of the one before.

    :meth:`write` saves a table in a new folder without showing it;
    :meth:`publish` makes everything written since then current with one
    record.  Tables that were not written again keep their contents.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = VersionedTable(spark, f"{self.root}/_published")
        self._written: dict[str, Any] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def write_months(self, name: str, df: DataFrame, month: Column, replaced: list[str]) -> None:
        """Save the months ``replaced`` of a table kept by month; its other months keep their contents."""
        current = self.published()["tables"].get(name, {"months": {}})["months"]
        kept = {m: folder for m, folder in current.items() if m not in replaced}
        months = kept | write_partitions(df, month, f"{self.root}/{name}/{uuid.uuid4().hex}")
        self._written[name] = {"schema": df.schema.json(), "months": months}

    def published(self) -> dict[str, Any]:
        """The current record: ``tables`` by name, and what :meth:`publish` was given."""
        return self._log.latest_commit() or {"version": -1, "tables": {}}

    def publish(self, **metadata: Any) -> dict[str, Any]:
        current = self.published()
        tables = {**current["tables"], **self._written}
        self._written = {}
        return self._log._append_record({"version": current["version"] + 1, "tables": tables, **metadata})

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A published table; an empty frame of ``schema`` before its first publication."""
        path = self.published()["tables"].get(name)
        if isinstance(path, dict):
            stored = T.StructType.fromJson(json.loads(path["schema"]))
            if path["months"]:
                return self.spark.read.schema(stored).parquet(*path["months"].values())
            return self.spark.createDataFrame([], stored)
        if path is not None:
            return self.spark.read.parquet(path)
        if schema is None:
            raise FileNotFoundError(f"{name} was never published under {self.root}")
        return self.spark.createDataFrame([], schema)

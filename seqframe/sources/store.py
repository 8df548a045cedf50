"""Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job leaves
partial output, and a job cannot read the table it is overwriting. Here every write goes to a new
Parquet directory, and a small manifest, written last, lists the directories of each table. Nothing
is ever deleted; `Store.unused_folders` lists what a retention job may remove. A store supports
only one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from seqframe.cluster import get_max_broadcast_bytes, measure_table_size
from seqframe.sources.paths import HadoopPath

_VALUES_PER_ROW_GROUP = 1 << 20
# Added to upserted rows: the index of their directory in the table's directory list.
_LAYER_COLUMN = "_layer"
_FOLDERS_PER_TIER = 8
_DIR_NAME_PATTERN = re.compile(r"\d{8,}-[0-9a-f]{12}")


def wide_row_write_options(values_per_row: int = 1 << 14) -> dict[str, str]:
    """Return Parquet write options for rows that contain large arrays.

    Spark reads thousands of rows from a row group at a time, so wide rows need small row groups.
    """
    return {
        "parquet.block.row.count.limit": str(
            _VALUES_PER_ROW_GROUP // values_per_row + 1
        )
    }


class Store:
    """A directory of named tables, plus progress metadata for the job that writes them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = HadoopPath(spark, path).uri
        self._manifests = HadoopPath(spark, f"{self.path}/_manifests")

    def notes(self) -> dict[str, Any]:
        return self._manifest()["notes"]

    def tables(self) -> list[str]:
        return sorted(self._manifest()["tables"])

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table as of the latest commit, unaffected by later commits."""
        return self._resolve(self._manifest()["tables"], name)

    def location(self, name: str) -> str:
        """Return the directory of a non-table output as of the latest commit."""
        if name not in (locations := self._manifest()["locations"]):
            raise FileNotFoundError(f"{self.path} holds no output {name!r}")
        return f"{self.path}/{locations[name]}"

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Open a transaction whose writes become visible only when the block exits successfully."""
        commit = Commit(self, self._manifest())
        yield commit
        manifest = {field: getattr(commit, field) for field in _empty_manifest()}
        self._manifests.create_text(
            _manifest_name(commit.version), json.dumps(manifest)
        )

    def replace(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Overwrite one table in its own commit and return the stored rows."""
        with self.commit() as commit:
            return commit.replace(name, rows, **options)

    def compact(self) -> None:
        """Compact each table that has appends or upserts into a single directory."""
        with self.commit() as commit:
            for name in list(commit.tables):
                commit.compact(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by replaced tables and uncommitted writes."""
        manifest = self._manifest()
        in_use = {
            folder
            for table in manifest["tables"].values()
            for folder in table["folders"]
        }
        in_use |= set(manifest["locations"].values())
        return [
            f"{self.path}/{name}/{folder}"
            for name in HadoopPath(self.spark, self.path).names()
            if not name.startswith(("_", "."))
            for folder in HadoopPath(self.spark, f"{self.path}/{name}").names()
            if _DIR_NAME_PATTERN.fullmatch(folder) and f"{name}/{folder}" not in in_use
        ]

    def _resolve(
        self, tables: dict[str, dict[str, Any]], name: str, first: int = 0
    ) -> DataFrame:
        """Read the table's directory at index `first` and merge in later appends or upserts."""
        if name not in tables:
            raise FileNotFoundError(f"{self.path} holds no table {name!r}")
        schema = StructType.fromJson(tables[name]["schema"])
        key = tables[name]["key"]
        base_folder, *delta_folders = tables[name]["folders"][first:]
        if not (key and delta_folders):
            return self._scan(schema, [base_folder, *delta_folders])
        deltas = self._scan(
            StructType([*schema]).add(_LAYER_COLUMN, "integer"), delta_folders
        )
        latest_layers = deltas.groupBy(*key).agg(
            F.max(_LAYER_COLUMN).alias(_LAYER_COLUMN)
        )
        if measure_table_size(
            deltas.select(*key, _LAYER_COLUMN)
        ).total <= get_max_broadcast_bytes(self.spark):
            latest_layers = broadcast(latest_layers)
        return (
            self._scan(schema, [base_folder])
            .join(latest_layers, key, "left_anti")
            .unionByName(
                deltas.join(latest_layers, [*key, _LAYER_COLUMN], "left_semi").drop(
                    _LAYER_COLUMN
                )
            )
            .select(*schema.names)
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so binary search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not self._manifests.holds(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = bisect.bisect_left(range(1, upper_bound), True, key=is_missing)
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(latest)))
            if latest
            else {}
        )
        return _empty_manifest() | manifest


class Commit:
    """An open transaction. Each write returns the rows it wrote, read back from storage."""

    def __init__(self, store: Store, base_manifest: dict[str, Any]):
        self.store = store
        self.version: int = base_manifest["version"] + 1
        self.notes: dict[str, Any] = base_manifest["notes"]
        self.tables: dict[str, dict[str, Any]] = base_manifest["tables"]
        self.locations: dict[str, str] = base_manifest["locations"]
        for table in self.tables.values():
            table.setdefault("tiers", [0] * len(table["folders"]))

    def read(self, name: str) -> DataFrame:
        """Read the table, including this commit's pending changes."""
        return self.store._resolve(self.tables, name)

    def replace(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        self.tables.pop(name, None)
        return self._add(name, rows, [], options)

    def append(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        return self._add(name, rows, [], options)

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], **options: str
    ) -> DataFrame:
        """Insert `rows`, replacing all stored rows with the same `key`. Keys must not be null."""
        return self._add(name, rows, list(key), options)

    def new_location(self, name: str) -> str:
        """Allocate a path for the caller to write output `name` to, replacing the previous one."""
        self.locations[name] = self._new_folder(name)
        return f"{self.store.path}/{self.locations[name]}"

    def cluster(self, name: str, columns: Sequence[str]) -> None:
        """Set the columns the table is sorted by during compaction, to enable data skipping."""
        self.tables[name]["order"] = list(columns)

    def compact(self, name: str) -> None:
        """Compact the table into a single directory."""
        if len(self.tables[name]["folders"]) > 1:
            self._merge(name, first=0)

    def merge_tiers(self) -> None:
        """In every table, compact eight directories of one tier into one directory of the next.

        After n writes, a table has at most 7 log8(n) + 1 directories, and no row has been
        rewritten more than log8(n) times.
        """
        for name, table in self.tables.items():
            tiers = table["tiers"]
            while tiers[-_FOLDERS_PER_TIER:] == tiers[-1:] * _FOLDERS_PER_TIER:
                self._merge(name, first=tiers.index(tiers[-1]))

    def _merge(self, name: str, first: int) -> None:
        table = self.tables[name]
        rows = self.store._resolve(self.tables, name, first)
        next_tier = table["tiers"][first] + 1
        del table["folders"][first:], table["tiers"][first:]
        sorted_rows = rows.sort(*table["order"]) if "order" in table else rows
        self._add(name, sorted_rows, table["key"], table["options"], next_tier)

    def _add(
        self, name: str, rows: DataFrame, key: list[str], options: dict, tier: int = 0
    ) -> DataFrame:
        empty_table = {"schema": rows.schema.jsonValue(), "folders": [], "tiers": []}
        table = self.tables.setdefault(name, empty_table)
        stored_schema = StructType.fromJson(table["schema"]).simpleString()
        if stored_schema != rows.schema.simpleString():
            raise ValueError(
                f"{name} holds {stored_schema}, not {rows.schema.simpleString()}"
            )
        if len(table["folders"]) > 1 and table["key"] != key:
            raise ValueError(f"{name} is keyed by {table['key']}, not by {key}")

        folder = self._new_folder(name)
        output_rows = (
            rows.withColumn(_LAYER_COLUMN, lit(len(table["folders"]))) if key else rows
        )
        output_rows.write.options(**options).parquet(f"{self.store.path}/{folder}")
        table.update(key=key, options=options)
        table["folders"].append(folder)
        table["tiers"].append(tier)
        return self.store._scan(rows.schema, [folder])

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"


def _empty_manifest() -> dict[str, Any]:
    return {"version": 0, "notes": {}, "tables": {}, "locations": {}}


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"

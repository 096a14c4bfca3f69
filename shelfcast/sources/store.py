"""Parquet table store with atomic single-table and multi-table commits.

Overwriting a folder in place exposes readers to missing data, or to partial data if the job fails.
Instead, every write goes to a new folder, and a small numbered manifest lists the folders that make
up each table. Readers use the latest manifest, so they see all of an update or none of it::

    <root>/manifests/<branch>/0000000007.json
    <root>/data/<table>-<id>/[part_month=202512/]part-*.parquet

Dated tables are partitioned by month. Keyed tables are merge-on-read: changes are appended as new row
versions, which readers deduplicate until ``TableStore.compact`` rewrites them. Each branch supports one
writer at a time. Files are never deleted; see ``TableStore.unused_folders``.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import month_key, utc_now_iso
from shelfcast.operators.versions import MONTH_COLUMN, get_latest_versions
from shelfcast.session import create_empty_df, map_concurrently
from shelfcast.sources import files

MAIN = "main"
# Internal version column for rows that have no version of their own. Hidden from readers.
REVISION = "revision"

Part = tuple[int | None, str]


class Snapshot:
    """A view of one manifest's tables and metadata (``notes``), isolated from later updates."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, tables: dict, notes: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables
        self.notes = notes

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return name in self.tables

    def months(self, name: str) -> list[int]:
        """Return the partitions of a month-partitioned table, oldest first."""
        return sorted({month for month, _ in self._parts(name)})

    def written_at(self, name: str) -> str:
        """Return the table's last-modified time as a UTC ISO 8601 string with second precision."""
        return self.tables[name]["written_at"]

    def read(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``months``. Only partitions with multiple writes are deduplicated."""
        df = self.versions(name, months)
        table = self.tables[name]
        if "key" not in table:
            return df
        selected_months = set(self.months(name) if months is None else months)
        if uncompacted_months := selected_months.intersection(
            self.layered_months(name)
        ):
            latest_df = get_latest_versions(
                self.versions(name, uncompacted_months), table["key"], table["version"]
            )
            df = self.versions(name, selected_months - uncompacted_months).unionByName(
                latest_df
            )
        return _drop_tombstones(df).drop(REVISION)

    def layered_months(self, name: str) -> list[int]:
        """Return a keyed table's uncompacted months, which may contain multiple versions of a row."""
        write_counts = Counter(month for month, _ in self._parts(name))
        return [
            month
            for month, count in write_counts.items()
            if count > 1 and "key" in self.tables[name]
        ]

    def versions(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read all stored row versions, including superseded ones."""
        if not self.has(name):
            raise FileNotFoundError(f"no table {name} in {self.root}")
        schema = self._schema(name)
        if folders := self.folders(name, months):
            df = self.spark.read.schema(schema).parquet(*folders)
            # Rows written before the table's first upsert have no revision, so treat them as the oldest.
            return df.fillna({REVISION: 1}) if REVISION in schema.names else df
        return create_empty_df(self.spark, schema)

    def folders(self, name: str, months: Collection[int] | None = None) -> list[str]:
        """List the table's Parquet folders, optionally pruned to ``months``."""
        return [
            f"{self.root}/{path}"
            for month, path in self._parts(name)
            if months is None or month in months
        ]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def _parts(self, name: str) -> list[Part]:
        return self.tables[name]["parts"] if self.has(name) else []


class Update(Snapshot):
    """An open transaction. It reads its own writes; other readers see them only after commit.

    ``by_month`` is the date column that determines a row's month partition.
    """

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(name):
            self._record(name, schema, [])

    def replace(
        self, name: str, df: DataFrame, by_month: Column | str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored data."""
        self._record(name, df.schema, self._write(name, df, by_month))
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(
        self, name: str, df: DataFrame, by_month: Column | str | None = None
    ) -> None:
        """Append ``df`` to the table."""
        self._record(
            name, df.schema, [*self._parts(name), *self._write(name, df, by_month)]
        )

    def append_versions(
        self,
        name: str,
        df: DataFrame,
        key_cols: list[str],
        version_col: str,
        by_month: str | None,
    ) -> list[int]:
        """Append ``df``, unique on ``key_cols``, and return its months. Reads keep the highest ``version_col``."""
        schema = df.drop(MONTH_COLUMN).schema
        if self.has(name) and {*self._schema(name).names, version_col} != set(
            schema.names
        ):
            raise FileExistsError(
                f"{name} in {self.root} has other columns; another job keeps it"
            )
        parts = self._write(name, df, by_month)
        self._record(
            name,
            schema,
            [*self._parts(name), *parts],
            key=key_cols,
            version=version_col,
            by_month=by_month,
        )
        return sorted(month for month, _ in parts)

    def revision(self, is_delete: bool = False) -> Column:
        """Return this update's ``REVISION``. Even values are tombstones, which a write in the same update overrides."""
        return F.lit(2 * self.number + (not is_delete)).cast("long")

    def compact(self, name: str) -> int:
        """Rewrite the ``layered_months`` with only current row versions and return the number of months rewritten."""
        table = self.tables[name]
        months = self.layered_months(name)
        if months:
            latest_df = get_latest_versions(
                self.versions(name, months), table["key"], table["version"]
            )
            unchanged_parts = [
                (month, path) for month, path in table["parts"] if month not in months
            ]
            table["parts"] = unchanged_parts + self._write(
                name, _drop_tombstones(latest_df), table["by_month"]
            )
        return len(months)

    def adopt(self, source: Snapshot, names: Iterable[str]) -> None:
        """Shallow-clone tables from another branch of the same store, without copying data files."""
        self.tables.update({name: source.tables[name] for name in names})

    def new_folder(self, name: str) -> str:
        """Return a unique data folder path, relative to the root."""
        return f"data/{name}-{uuid4().hex}"

    def _write(
        self, name: str, df: DataFrame, by_month: Column | str | None
    ) -> list[Part]:
        folder = self.new_folder(name)
        path = f"{self.root}/{folder}"
        if by_month is None:
            df.write.parquet(path)
            return [(None, folder)]
        # Input that has the month column is already partitioned. Otherwise, rebalance to split large months
        # and coalesce small ones, so that each task does not write a file per month.
        if MONTH_COLUMN not in df.columns:
            df = df.withColumn(MONTH_COLUMN, month_key(by_month)).hint(
                "rebalance", MONTH_COLUMN
            )
        df.write.partitionBy(MONTH_COLUMN).parquet(path)
        prefix = f"{MONTH_COLUMN}="
        partition_dirs = [
            child
            for child in files.list_names(self.spark, path)
            if child.startswith(prefix)
        ]
        return [
            (int(child.removeprefix(prefix)), f"{folder}/{child}")
            for child in partition_dirs
        ]

    def _record(
        self, name: str, schema: StructType, parts: list[Part], **versioning: object
    ) -> None:
        self.tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": parts,
            "written_at": utc_now_iso(),
            **versioning,
        }


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(F.col(REVISION) % 2 == 1) if REVISION in df.columns else df


class TableStore:
    """Versioned tables under one root. Readers use the ``main`` branch; each run checkpoints to its own branch."""

    def __init__(self, spark: SparkSession, root: str, branch: str = MAIN) -> None:
        self.spark = spark
        self.root = root
        self.branch = branch
        self._manifests = f"{root}/manifests/{branch}"

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot. Use a single snapshot for consistent reads across tables."""
        version = self._latest_version()
        return Snapshot(self.spark, self.root, version, **self._manifest(version))

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.latest().read(name)

    def replace(
        self, name: str, df: DataFrame, by_month: Column | str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the committed data."""
        with self.update() as update:
            update.replace(name, df, by_month)
        return self.read(name)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Open a transaction that commits atomically when the block exits without an error.

        Raises ``FileExistsError`` if another writer has committed in the meantime.
        """
        version = self._latest_version()
        update = Update(self.spark, self.root, version + 1, **self._manifest(version))
        yield update
        manifest = json.dumps({"tables": update.tables, "notes": update.notes})
        files.create_text_file(
            self.spark, self._manifests, f"{version + 1:010d}.json", manifest
        )

    def compact(self) -> dict[str, int]:
        """Compact all tables to speed up reads and return the number of months rewritten per table."""
        with self.update() as update:
            return {name: update.compact(name) for name in update.tables}

    def close_other_runs(self) -> None:
        """Clear all branches except this one and ``main``, so the folders of superseded runs become unreferenced."""
        for other in self._branches():
            if other.branch not in (self.branch, MAIN) and other.latest().tables:
                with other.update() as update:
                    update.tables.clear()

    def unused_folders(self) -> list[str]:
        """List data folders that no branch still references, for a retention job to expire once they are old."""
        snapshots = [branch.latest() for branch in self._branches()]
        paths = [
            path
            for snapshot in snapshots
            for table in snapshot.tables.values()
            for _, path in table["parts"]
        ]
        referenced_folders = {path.split("/")[1] for path in paths}
        all_folders = files.list_names(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _branches(self) -> list[TableStore]:
        names = files.list_names(self.spark, f"{self.root}/manifests")
        return [TableStore(self.spark, self.root, name) for name in names]

    def _latest_version(self) -> int:
        names = files.list_names(self.spark, self._manifests)
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(
            files.read_text(self.spark, f"{self._manifests}/{version:010d}.json")
        )

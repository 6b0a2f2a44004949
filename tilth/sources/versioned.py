"""Versioned Parquet tables with atomic commits, for merges and streams that may be interrupted.

Overwriting a table in place corrupts it if the job fails partway. Instead, Spark writes new rows to a new folder, and
a small numbered manifest then lists the folders that make up the table. Until that manifest exists, readers see the
previous version. A table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.functions.columns import ColumnOrName, quoted
from tilth.functions.dates import month_label
from tilth.sources.files import (
    create_json_atomically,
    list_names,
    read_json,
    get_size_bytes,
)
from tilth.sources.tables import SchemaError, empty_table

MAX_FOLDERS_PER_PARTITION = 12

_UNDIVIDED = "all"


def partition_by_month(day: ColumnOrName = "date") -> Column:
    """Return an expression that partitions by the month of a date column."""
    return F.coalesce(month_label(day), F.lit("undated"))


def partition_by_year(day: ColumnOrName = "date") -> Column:
    """Return an expression that partitions by the year of a date column, for aggregates with few rows per day."""
    return F.coalesce(F.year(day).cast("string"), F.lit("undated"))


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written but not yet committed, with the folder of each partition."""

    rows: DataFrame
    folders: dict[str, str]


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by time.

    Files are sorted by the ``cluster_by`` columns, so filters on them can skip most of a partition. To read an
    existing table, ``VersionedTable(spark, path).read()`` is enough.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition = partition
        self.cluster_by = cluster_by
        versions = list_names(spark, f"{path}/versions")
        if not versions and schema is None:
            raise FileNotFoundError(f"there is no table at {path}")
        manifest = (
            read_json(spark, f"{path}/versions/{versions[-1]}") if versions else {}
        )
        self.schema = schema or StructType.fromJson(manifest["schema"])
        self.version: int = manifest.get("version", 0)
        self.last_batch: str | None = manifest.get("batch")
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._stored_names = (
            StructType.fromJson(manifest["schema"]).names
            if manifest
            else self.schema.names
        )

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self._folders)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the current version, optionally limited to the given partitions."""
        if self._stored_names != self.schema.names:
            raise SchemaError(
                f"{self.path} was written with other columns; rebuild it in a new folder"
            )
        selected = self._folders if partitions is None else partitions
        return [
            f"{self.path}/{folder}"
            for name in sorted(selected)
            for folder in self._folders.get(name, [])
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later commits don't affect the returned DataFrame."""
        return self._read(self.folders(partitions))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that ``df`` maps to. Collects one name per month or bucket, regardless of row count."""
        return {name for (name,) in df.select(self.partition).distinct().collect()}

    def draft(self, df: DataFrame, *, compact: bool = False) -> StagedWrite:
        """Stage rows in a new folder without committing them.

        Rows in arrival order need no shuffle, as each task holds few table partitions. Use ``compact`` for rows that a
        join has shuffled: it writes each partition to few files, while still spreading a large one over many tasks.
        """
        folder = f"data/{self.version + 1:08d}-{uuid4().hex}"
        path = f"{self.path}/{folder}"
        df = df.select(*map(quoted, self.schema.names))
        if self.partition is None:
            df.write.parquet(path)
            folders = {_UNDIVIDED: folder}
        else:
            output_df = df.withColumn("part", self.partition)
            sort_cols = ["part", *self.cluster_by]
            if compact:
                output_df = (
                    output_df.repartitionByRange(*sort_cols)
                    if self.cluster_by
                    else output_df.hint("rebalance", "part")
                )
            output_df.sortWithinPartitions(*sort_cols).write.parquet(
                path, partitionBy="part"
            )
            folders = {
                name.removeprefix("part="): f"{folder}/{name}"
                for name in list_names(self.spark, path)
            }
        return StagedWrite(
            self._read([f"{self.path}/{name}" for name in folders.values()]), folders
        )

    def append(self, staged: StagedWrite, batch: str | None = None) -> None:
        """Append the staged rows. ``batch`` is recorded as ``last_batch`` so that callers can detect a replay."""
        self.replace(staged, (), batch)

    def replace(
        self,
        staged: StagedWrite,
        partitions: Iterable[str] | None = None,
        batch: str | None = None,
    ) -> None:
        """Overwrite the whole table or the given partitions with the staged rows. Other partitions keep their files."""
        replaced = set(self._folders if partitions is None else partitions)
        self._commit(
            {
                name: folders
                for name, folders in self._folders.items()
                if name not in replaced
            },
            staged,
            batch,
        )

    def compact(
        self,
        max_folders: int | None = None,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge the newest folders of each partition that exceeds the folder limit, optionally applying ``reduce``.

        A folder is skipped while it is larger than all newer ones combined, which limits write amplification.
        """
        limit = max_folders or MAX_FOLDERS_PER_PARTITION
        retained = dict(self._folders)
        to_merge = []
        for name, folders in self._folders.items():
            if len(folders) > limit:
                paths = self.folders([name])
                sizes = [get_size_bytes(self.spark, path) for path in paths]
                merge_start = next(
                    (i for i in range(limit) if sizes[i] <= sum(sizes[i + 1 :])),
                    limit - 1,
                )
                retained[name], to_merge = (
                    folders[:merge_start],
                    to_merge + paths[merge_start:],
                )
        if to_merge:
            df = self._read(to_merge)
            self._commit(
                retained,
                self.draft(reduce(df) if reduce else df, compact=True),
                self.last_batch,
            )

    def retired_folders(self) -> list[str]:
        """Return the folders from earlier versions that the table no longer references.

        Nothing is deleted here, since readers may still be using them. The list is intended for a retention job.
        """
        active, retired = set(self.folders()), []
        for name in list_names(self.spark, f"{self.path}/data"):
            folder = f"{self.path}/data/{name}"
            if int(name.partition("-")[0]) <= self.version:
                parts = [
                    f"{folder}/{part}"
                    for part in list_names(self.spark, folder)
                    if part.startswith("part=")
                ]
                retired += [path for path in parts or [folder] if path not in active]
        return retired

    def _commit(
        self, kept: dict[str, list[str]], staged: StagedWrite, batch: str | None
    ) -> None:
        folders = kept | {
            name: [*kept.get(name, []), folder]
            for name, folder in staged.folders.items()
        }
        version = self.version + 1
        manifest = {
            "version": version,
            "batch": batch,
            "schema": self.schema.jsonValue(),
            "folders": folders,
        }
        create_json_atomically(
            self.spark, f"{self.path}/versions/{version:012d}.json", manifest
        )
        self.version, self.last_batch, self._folders, self._stored_names = (
            version,
            batch,
            folders,
            self.schema.names,
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

"""Versioned Parquet tables with atomic commits.

Parquet can't be updated in place, and overwriting a folder deletes the old rows before the new ones
are written. Each change therefore writes a new folder under `data/`, then commits a manifest under
`versions/` listing the folders in the new version. A run that fails before the commit leaves the
previous version readable. Reads scan the listed folders directly. This module never deletes data.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.dedup import Deduplicator
from tallyworks.sources import files

_PARTITION_COLUMN = "table_partition"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot, listing its folders under `data/`."""

    number: int
    schema: dict
    folders: list[str]
    notes: dict


class Table:
    """A versioned Parquet table stored at `path`.

    On HDFS, and across threads of one process, the second of two conflicting commits fails with
    `FileExistsError`. Other stores allow a rename to overwrite, so they require a single writer per table.

    `notes` holds commit metadata, which lets a job record its progress atomically with the
    data it writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def version(self) -> TableVersion | None:
        """Return the current version, or None if the table doesn't exist."""
        manifest_path = files.get_last_glob_match(
            self.spark, f"{self.path}/versions/*.json"
        )
        return (
            TableVersion(**json.loads(files.read_bytes(self.spark, manifest_path)))
            if manifest_path
            else None
        )

    def notes(self) -> dict:
        version = self.version()
        return version.notes if version else {}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned by `partitions`. Later commits don't affect the DataFrame."""
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._scan(
            version,
            (
                version.folders
                if partitions is None
                else _get_partition_folders(version, partitions)
            ),
        )

    def create_if_absent(self, schema_or_df: StructType | DataFrame) -> None:
        """Create the table if it doesn't exist, either empty from a schema or populated from a DataFrame."""
        if self.version() is not None:
            return
        with suppress(FileExistsError):
            if isinstance(schema_or_df, StructType):
                self._commit(None, schema_or_df, [])
            else:
                self._commit(None, schema_or_df.schema, self._write(schema_or_df))

    def replace(
        self,
        df: DataFrame,
        notes: dict | None = None,
        audit: Callable[[DataFrame], dict] | None = None,
    ) -> "Table":
        """Overwrite the table with `df`.

        `audit` is called on the staged data before the commit. It can raise to keep the previous
        version, or return results to merge into `notes`.
        """
        previous = self.version()
        new_folders = self._write(df)
        if audit:
            staged_df = self.spark.read.schema(df.schema).parquet(
                *self._paths(new_folders)
            )
            notes = {**(notes or {}), **audit(staged_df)}
        return self._commit(previous, df.schema, new_folders, notes)

    def append(
        self,
        df: DataFrame,
        notes: dict | None = None,
        after: TableVersion | None = None,
    ) -> "Table":
        """Append `df`. If `after` is given, fail if the table has changed since that version."""
        previous = after or self.version()
        df = self._with_stored(df, previous, [])
        return self._commit(
            previous,
            df.schema,
            (previous.folders if previous else []) + self._write(df),
            notes,
        )

    def upsert(self, df: DataFrame, deduplicator: Deduplicator) -> "Table":
        """Insert new keys and update existing keys where `deduplicator` selects the incoming row.

        This is idempotent. It rewrites the full table, so it is best for changes that affect most of it.
        """
        previous = self.version()
        df = self._with_stored(df, previous, previous.folders if previous else [])
        return self._commit(previous, df.schema, self._write(deduplicator.apply(df)))

    def upsert_partitions(
        self, df: DataFrame, deduplicator: Deduplicator, partition_expr: Column
    ) -> list[int]:
        """Upsert `df`, reading and rewriting only the affected partitions, and return their IDs.

        `partition_expr` must be a non-null integer expression with bounded cardinality, derived from the
        deduplication key. All writes to a table must use the same expression.
        """
        affected_partitions = [
            partition_id
            for (partition_id,) in df.select(partition_expr).distinct().collect()
        ]
        previous = self.version()
        replaced_folders = (
            _get_partition_folders(previous, affected_partitions) if previous else []
        )
        df = self._with_stored(df, previous, replaced_folders)
        write_id = uuid.uuid4().hex
        merged_df = (
            deduplicator.apply(df)
            .withColumn(_PARTITION_COLUMN, partition_expr)
            .hint("rebalance", _PARTITION_COLUMN)
        )
        merged_df.write.partitionBy(_PARTITION_COLUMN).parquet(*self._paths([write_id]))
        retained_folders = (
            sorted(set(previous.folders) - set(replaced_folders)) if previous else []
        )
        self._commit(
            previous,
            df.schema,
            retained_folders + self._listed(f"{write_id}/{_PARTITION_COLUMN}=*"),
        )
        return affected_partitions

    def compact(self) -> "Table":
        """Rewrite the table as a single unpartitioned Parquet folder."""
        return self.replace(self.read().hint("rebalance"), self.notes())

    def unused_folders(self) -> list[str]:
        """Return data folders not referenced by the current version: superseded, orphaned or still being written."""
        version = self.version()
        active_folders = set(version.folders if version else [])
        active_write_ids = {folder.partition("/")[0] for folder in active_folders}
        write_ids, partition_folders = (
            self._listed(pattern) for pattern in ("*", f"*/{_PARTITION_COLUMN}=*")
        )
        active_write_partitions = {
            folder
            for folder in partition_folders
            if folder.partition("/")[0] in active_write_ids
        }
        return self._paths(
            sorted(
                set(write_ids) - active_write_ids
                | active_write_partitions - active_folders
            )
        )

    def _listed(self, pattern: str) -> list[str]:
        return [
            path.rpartition("/data/")[2]
            for path in files.glob_paths(self.spark, *self._paths([pattern]))
        ]

    def _with_stored(
        self, df: DataFrame, version: TableVersion | None, folders: list[str]
    ) -> DataFrame:
        """Union `df` with the existing rows in `folders` and conform the result to the table's schema."""
        if version is None:
            return df
        existing_df = self._scan(version, folders)
        return df.unionByName(existing_df).to(existing_df.schema)

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.path}/data/{name}" for name in folders]

    def _scan(self, version: TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(schema).parquet(*self._paths(folders))

    def _write(self, df: DataFrame) -> list[str]:
        new_folders = [uuid.uuid4().hex]
        df.write.parquet(*self._paths(new_folders))
        return new_folders

    def _commit(
        self,
        previous: TableVersion | None,
        schema: StructType,
        folders: list[str],
        notes: dict | None = None,
    ) -> "Table":
        version_number = previous.number + 1 if previous else 1
        manifest = json.dumps(
            asdict(
                TableVersion(version_number, schema.jsonValue(), folders, notes or {})
            ),
            indent=1,
        )
        files.create_text(
            self.spark, f"{self.path}/versions/{version_number:010d}.json", manifest
        )
        return self


def _get_partition_folders(
    version: TableVersion, partitions: Collection[int]
) -> list[str]:
    """Return the folders for `partitions`, plus any unpartitioned folders, which may also contain their rows."""
    suffixes = {
        "",
        *(f"{_PARTITION_COLUMN}={partition_id}" for partition_id in partitions),
    }
    return [
        folder for folder in version.folders if folder.partition("/")[2] in suffixes
    ]

"""A merge-on-read Parquet table that supports upserts and deletes by key without a full rewrite.

Each write creates a versioned directory: `00000000-snapshot` holds all rows, and `00000001-changes`
holds only the changed keys. A directory is visible only once its commit marker is written, so an
interrupted job leaves the previous version readable. Writing the same version again overwrites it,
which makes micro-batch replays idempotent. Concurrent writers are not supported.
"""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from edgewright.operators.tables import empty_table, union_by_name
from edgewright.runtime import files
from edgewright.runtime.jobs import JobError, attempt
from edgewright.runtime.scratch import materialize
from edgewright.runtime.sizing import hint_hash_join
from edgewright.runtime.skew import join_lookup
from edgewright.sources.buckets import read_bucketed, write_bucketed

COMMIT_MARKER = "_COMMITTED"
SCHEMA_FILE = "_SCHEMA"

# After this many change sets, the next merge compacts them into a snapshot to bound read cost.
MAX_CHANGE_SETS = 16

_FOLDER = re.compile(r"\d{8}-(snapshot|changes)")
_TOMBSTONE = "_removed"
_VERSION = "_version"


class KeyedTable:
    """A versioned table in which all rows for a key are replaced or deleted together.

    With `bucketed`, snapshots are bucketed by key, so reads and lookups do not shuffle them.
    """

    def __init__(
        self, spark: SparkSession, path: str, *key: str, bucketed: bool = False
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucketed = bucketed

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._live_folders())

    @cached_property
    def schema(self) -> StructType:
        """The schema that the table was created with."""
        return StructType.fromDDL(
            files.read_text(self.spark, f"{self.path}/{SCHEMA_FILE}")
        )

    def create(self, rows: DataFrame) -> None:
        """Write `rows` as the initial snapshot if the table does not exist."""
        if not self.exists():
            files.write_text(
                self.spark, f"{self.path}/{SCHEMA_FILE}", rows.schema.toDDL()
            )
            self._commit(rows, 0, "snapshot")

    def create_empty(self, schema: StructType | str) -> None:
        """Create an empty table if the table does not exist."""
        if not self.exists():
            self.create(empty_table(self.spark, schema))

    def version(self) -> int:
        """Return the latest committed version."""
        return _parse_version(self._require(self._live_folders())[-1])

    def merge(
        self, rows: DataFrame, removal: Column | None = None, version: int | None = None
    ) -> None:
        """Upsert `rows`, replacing all existing rows with a matching key.

        Rows where `removal` is true are deletes and only need their key populated. `version`
        defaults to the next version and may equal the latest one to overwrite it.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise JobError(
                f"Cannot write version {version} of {self.path}, which is at {latest_version}"
            )
        is_deleted = lit(False) if removal is None else removal.eqNullSafe(True)
        self._commit(
            rows.select(*self.schema.names, is_deleted.alias(_TOMBSTONE)),
            version,
            "changes",
        )
        previous_folders = self._live_folders(before=version)
        if len(previous_folders) > MAX_CHANGE_SETS:
            compacted_df = self._combine(
                [*previous_folders, _folder_name(version, "changes")]
            )
            self._commit(compacted_df, version, "snapshot")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        return self._combine(self._require(self._live_folders(before)))

    def rows_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read like `read`, but only for the keys in `keys_df`, which should be materialized."""
        folders = self._require(self._live_folders(before))
        matched_df = self._combine(folders, keys_df.select(*self.key).distinct())
        # Spark 4.1 may plan for a union to preserve its inputs' partitioning but lose it at runtime.
        return matched_df if len(folders) == 1 else materialize(matched_df)

    def _combine(
        self, folders: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else rows.join(hint_hash_join(keys_df), self.key, "semi")
            )

        snapshot_df = filter_by_keys(self._read_snapshot(f"{self.path}/{folders[0]}"))
        if len(folders) == 1:
            return snapshot_df
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(_TOMBSTONE, "boolean")
        )
        change_sets = [
            filter_by_keys(reader.parquet(f"{self.path}/{folder}")).withColumn(
                _VERSION, lit(_parse_version(folder))
            )
            for folder in folders[1:]
        ]
        changes_df = union_by_name(change_sets)
        hot_keys = {} if self.bucketed else None
        unchanged_df = join_lookup(
            snapshot_df,
            hint_hash_join(changes_df.select(*self.key)),
            self.key,
            "anti",
            hot_keys,
        )
        latest_changes = [change_sets[-1]]
        if len(change_sets) > 1:
            latest_version = F.max(_VERSION).over(Window.partitionBy(*self.key))
            latest_per_key_df = changes_df.withColumn("_newest", latest_version).filter(
                f"{_VERSION} = _newest"
            )
            latest_changes.append(
                latest_per_key_df.filter(col("_newest") < _parse_version(folders[-1]))
            )
        upserts_df = (
            union_by_name(latest_changes)
            .filter(~col(_TOMBSTONE))
            .select(*snapshot_df.columns)
        )
        return upserts_df.unionByName(unchanged_df)

    def _read_snapshot(self, folder: str) -> DataFrame:
        if self.bucketed:
            return read_bucketed(self.spark, folder, self.schema, self.key)
        return self.spark.read.schema(self.schema).parquet(folder)

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the latest committed snapshot and subsequent committed change sets, oldest first."""
        committed_folders: list[str] = []
        for name in reversed(files.list_names(self.spark, self.path)):
            if not _FOLDER.fullmatch(name) or (
                before is not None and _parse_version(name) >= before
            ):
                continue
            if files.exists(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"):
                committed_folders.insert(0, name)
                if name.endswith("snapshot"):
                    return committed_folders
        return []

    def _require(self, folders: list[str]) -> list[str]:
        if not folders:
            raise JobError(f"No table has been created at {self.path}")
        return folders

    def _commit(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{_folder_name(version, kind)}"
        with attempt(f"write {folder}"):
            if self.bucketed and kind == "snapshot":
                write_bucketed(rows, folder, self.key)
            else:
                rows.write.mode("overwrite").parquet(folder)
            files.write_text(self.spark, f"{folder}/{COMMIT_MARKER}", "")


def _folder_name(version: int, kind: str) -> str:
    return f"{version:08d}-{kind}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])

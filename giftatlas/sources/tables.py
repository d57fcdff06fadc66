"""Crash-safe output tables that any Spark reader can open.

The data always lives in ``current``, as ordinary Spark output. Each write is staged and committed elsewhere, then
published by renaming folders::

    current/                                  the table data
    _versions/000000007-<id>/rows/            staged data of write 7, until it is published
    _versions/000000007-<id>/finished.json    commit manifest of write 7: its schema and target folders in ``current``
    _replaced/000000007-<id>/                 data that write 7 replaced, if another application had written it

A crash before the manifest is written leaves the table unchanged. After that, the next application to open the table
completes the renames. A committed version is never written again, so replaying a micro-batch is idempotent.

Replaced data is deleted if this application wrote it. Only one application may open a table at a time; all others
read ``current`` directly.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from giftatlas.sources import files
from giftatlas.sources.workspace import materialize, release, new_scratch_path
from giftatlas.tuning import SHUFFLE_PARTITIONS

VERSION_NAME_PATTERN = re.compile(r"[0-9]{9}-[0-9a-f]+")
NOTE, WHOLE, PART = "finished.json", "", "part"


@dataclass
class WriteState:
    """This application's last write to a table, and the folders of ``current`` that it has written."""

    last: files.ManagedFolder | None = None
    folders: set[str] = field(default_factory=set)


_own_writes: dict[str, WriteState] = {}


@dataclass(frozen=True)
class OutputTable:
    """A versioned table at ``path``. The remaining fields configure writes and are not needed for reads.

    A table must use only one write mode: overwrite, append or update by ``key``. Key columns must not be null.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"

    def __post_init__(self):
        self._opened()

    @property
    def current(self) -> str:
        """Path of the published data, for use with a plain Spark reader."""
        return f"{self.path}/current"

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self._opened() is not None

    def read(self) -> DataFrame:
        """Read the current rows with the schema they were written with."""
        manifest = self._opened()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return (
            self._load(manifest).drop(PART)
            if manifest["parts"]
            else self._load(manifest)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self._write(df, self._next_version(), [WHOLE], self.partition_by)
        return self.read()

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to the table, in the partition ``version=<number>``."""
        if not self._is_replay(df, version):
            version_number = version or self._next_version()
            folder = f"/version={version_number}"
            self._write(df, version_number, [folder], self.partition_by, into=folder)

    def insert_new(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet."""
        if self.exists():
            df = df.join(self.read(), list(self.key), "left_anti").select(*df.columns)
        self.append(df)

    def update(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the partitions that contain the keys of ``changes`` as ``merge(existing rows, changes)``.

        Rows are hash-partitioned by key into ``part=<number>`` folders. The partition count is fixed at the session's
        number of shuffle partitions when the table is created, as Spark does for streaming state.
        """
        if self._is_replay(changes, version):
            return
        manifest, changes = self._opened(), materialize(changes, "changes")
        num_partitions = (
            manifest["parts"] if manifest else SHUFFLE_PARTITIONS.value(self.spark)
        )
        partition_col = pmod(F.hash(*self.key), lit(num_partitions))
        affected_ids = [
            partition_id
            for (partition_id,) in changes.select(partition_col).distinct().collect()
        ]
        existing = (
            self._load(manifest).filter(col(PART).isin(affected_ids)).drop(PART)
            if manifest
            else changes.limit(0)
        )
        merged = (
            merge(existing, changes)
            .repartition(num_partitions, *self.key)
            .withColumn(PART, partition_col)
        )
        folders = (
            [f"/{PART}={partition_id}" for partition_id in affected_ids]
            if manifest
            else [WHOLE]
        )
        self._write(
            merged,
            version or self._next_version(),
            folders,
            [PART],
            parts=num_partitions,
        )
        release(changes)

    def upsert(
        self,
        changes: DataFrame,
        version: int | None = None,
        stays: Column | str = "true",
    ) -> None:
        """Insert or replace rows by key, deleting any key whose new row fails the ``stays`` condition."""

        def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return updates.filter(stays).unionByName(
                existing.join(updates, list(self.key), "left_anti")
            )

        self.update(changes, merge, version)

    def _next_version(self) -> int:
        manifest = self._opened()
        return manifest["version"] + 1 if manifest else 0

    def _is_replay(self, df: DataFrame, version: int | None) -> bool:
        if version is None or version >= self._next_version():
            return False
        # A replayed micro-batch must still be fully consumed, or the stream does not commit its state.
        df.write.format("noop").mode("append").save()
        return True

    def _opened(self) -> dict | None:
        """Return the manifest of the latest committed write, if any, after completing any interrupted publish."""
        for name in reversed(files.list_folder(self.spark, f"{self.path}/_versions")):
            folder = f"{self.path}/_versions/{name}"
            if VERSION_NAME_PATTERN.fullmatch(name) and files.exists(
                self.spark, f"{folder}/{NOTE}"
            ):
                manifest = json.loads(files.read_text(self.spark, f"{folder}/{NOTE}"))
                # Folders are published in order, so checking the last one shows whether any are still staged.
                if manifest["folders"] and files.exists(
                    self.spark, f"{folder}/rows{manifest['folders'][-1]}"
                ):
                    self._publish(manifest, own_folders=set())
                return manifest
        return None

    def _publish(self, manifest: dict, own_folders: set[str]) -> None:
        """Move the remaining staged folders of a committed write into ``current``."""
        version_path = f"{self.path}/_versions/{manifest['name']}"
        discarded = files.ManagedFolder(self.spark, version_path, "discarded")
        for folder in manifest["folders"]:
            if files.exists(self.spark, f"{version_path}/rows{folder}"):
                if files.exists(self.spark, self.current + folder):
                    is_owned = own_folders & {folder, WHOLE}
                    backup_path = (
                        discarded.path
                        if is_owned
                        else f"{self.path}/_replaced/{manifest['name']}"
                    )
                    files.rename(
                        self.spark, self.current + folder, backup_path + folder
                    )
                files.rename(
                    self.spark, f"{version_path}/rows{folder}", self.current + folder
                )
        discarded.remove()

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        folders: list[str],
        partition_by: Sequence[str],
        into=WHOLE,
        parts=0,
    ) -> None:
        """Stage ``df`` in the ``into`` subfolder of a new version, commit it and publish ``folders`` to ``current``."""
        previous_manifest = self._opened()
        write_state = _own_writes.pop(self.path, WriteState())
        if not (
            previous_manifest
            and write_state.last
            and previous_manifest["name"] == write_state.last.name
        ):
            write_state = WriteState()

        version_folder = files.ManagedFolder(
            self.spark, f"{self.path}/_versions", f"{version_number:09d}"
        )
        writer = df.write.format(self.file_format).options(
            **files.WRITE_OPTIONS[self.file_format]
        )
        writer.partitionBy(*partition_by).save(f"{version_folder.path}/rows{into}")
        for folder in folders:
            # A partition whose rows were all deleted is replaced by an empty folder.
            files.make_folder(self.spark, f"{version_folder.path}/rows{folder}")
        manifest = {
            "name": version_folder.name,
            "version": version_number,
            "folders": folders,
            "parts": parts,
            "format": self.file_format,
            "schema": df.schema.jsonValue(),
        }
        files.write_text(
            self.spark, f"{version_folder.path}/{NOTE}", json.dumps(manifest)
        )

        self._publish(manifest, write_state.folders)
        if write_state.last:
            write_state.last.remove()
        _own_writes[self.path] = WriteState(
            version_folder, write_state.folders | set(folders)
        )

    def _load(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        df = self.spark.read.load(
            self.current,
            manifest["format"],
            schema,
            **files.READ_OPTIONS[manifest["format"]],
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


def resolve_output_path(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, or else a scratch path that is deleted when the application exits."""
    return str(output).rstrip("/") if output else new_scratch_path(spark, job_name)

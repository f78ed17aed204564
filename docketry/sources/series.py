"""Versioned Parquet folders that are published to readers atomically."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketry.sources.storage import Location, exists, open_filesystem, qualify_uri
from docketry.sources.tables import create_empty_df

_PUBLISHED_MARKER = "_PUBLISHED"
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)\.(\d+)")


class FolderVersion(NamedTuple):
    """The output of one write. Rewriting a step, e.g. after a failure, adds a revision instead of overwriting."""

    step: int
    revision: int
    uri: str

    def is_published(self) -> bool:
        """Return whether the write is complete and visible to readers."""
        return exists(f"{self.uri}/{_PUBLISHED_MARKER}")


class FolderSeries:
    """A series of `<location>/<step>.<revision>` folders, each published by writing a marker file.

    Read the latest version for a snapshot table, or all versions for a table
    that is loaded incrementally. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, location: Location, schema: str):
        self._spark = spark
        self._uri = qualify_uri(spark, location)
        self._schema = schema
        self._written_here: set[FolderVersion] = set()

    def _folders(self) -> list[FolderVersion]:
        filesystem, path = open_filesystem(self._uri)
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        matches = filter(
            None, (_FOLDER_NAME_PATTERN.fullmatch(entry.base_name) for entry in entries)
        )
        return sorted(
            FolderVersion(int(match[1]), int(match[2]), f"{self._uri}/{match[0]}")
            for match in matches
        )

    def published(
        self, step_filter: Callable[[int], bool] = lambda step: True
    ) -> list[FolderVersion]:
        """Return the published versions whose step matches `step_filter`, oldest first."""
        return [
            version
            for version in self._folders()
            if step_filter(version.step) and version.is_published()
        ]

    def latest(self) -> FolderVersion | None:
        """Return the latest published version, if any."""
        return next(
            (
                version
                for version in reversed(self._folders())
                if version.is_published()
            ),
            None,
        )

    def has_reached(self, step: int) -> bool:
        """Return whether this step or a later one has been published."""
        latest = self.latest()
        return latest is not None and latest.step >= step

    def read(self, *versions: FolderVersion | None) -> DataFrame:
        """Read the given versions."""
        uris = [version.uri for version in versions if version]
        return (
            self._spark.read.schema(self._schema).parquet(*uris)
            if uris
            else create_empty_df(self._spark, self._schema)
        )

    def read_latest(self) -> DataFrame:
        """Read the latest published version."""
        return self.read(self.latest())

    def read_all(self) -> DataFrame:
        """Read all published versions."""
        return self.read(*self.published())

    def stage(self, df: DataFrame, step: int) -> FolderVersion:
        """Write a new version without making it visible to readers."""
        revision = max(
            (
                version.revision + 1
                for version in self._folders()
                if version.step == step
            ),
            default=0,
        )
        version = FolderVersion(
            step, revision, f"{self._uri}/{step:08d}.{revision:03d}"
        )
        self._save(df, version)
        self._written_here.add(version)
        return version

    def publish(self, version: FolderVersion) -> None:
        """Make a staged version visible to readers."""
        filesystem, path = open_filesystem(version.uri)
        filesystem.open_output_stream(f"{path}/{_PUBLISHED_MARKER}").close()

    def write(self, df: DataFrame, step: int) -> None:
        """Stage and publish a new version."""
        self.publish(self.stage(df, step))

    def write_once(self, df: DataFrame, step: int) -> None:
        """Write the step unless it has already been reached, making streaming batch replays idempotent."""
        if not self.has_reached(step):
            self.write(df, step)

    def discard(self, predicate: Callable[[FolderVersion], bool]) -> None:
        """Delete matching versions written by this instance. Versions from earlier runs are never deleted."""
        for version in list(filter(predicate, self._written_here)):
            filesystem, path = open_filesystem(version.uri)
            filesystem.delete_dir(path)
            self._written_here.remove(version)

    def discard_superseded(self) -> None:
        """Discard all but the two latest published versions, as a reader may still be using the older one."""
        retained_versions = self.published()[-2:]
        self.discard(lambda version: version not in retained_versions)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform the DataFrame to the schema, filling missing columns with nulls."""
        return df.to(StructType.fromDDL(self._schema))

    def _save(self, df: DataFrame, version: FolderVersion) -> None:
        self._conformed(df).write.parquet(version.uri)


class VersionedTable(FolderSeries):
    """An appendable table whose current version is its latest published folder.

    Each write goes to its own `load=<id>` subfolder. Spark's append mode would
    reuse one folder and commit any partial output left there by a killed job.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: str, *partition_by: str
    ):
        super().__init__(spark, location, schema)
        self._partition_by = partition_by

    def read(self, *versions: FolderVersion | None) -> DataFrame:
        """Read a single version of the table."""
        return super().read(*versions).drop("load")

    def has_changed_since(self, df: DataFrame) -> bool:
        """Return whether `df` is stale: it reads this table but lacks some files of the current version."""
        input_files = {
            file
            for file in df.inputFiles()
            if f"{open_filesystem(self._uri)[1]}/" in unquote(file)
        }
        return bool(input_files) and not input_files.issuperset(
            self.read_latest().inputFiles()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the current version, creating the first version if there is none."""
        latest = self.latest()
        if latest:
            self._save(df, latest)
        else:
            self.write(df, 0)

    def _save(self, df: DataFrame, version: FolderVersion) -> None:
        self._conformed(df).write.partitionBy(*self._partition_by).parquet(
            f"{version.uri}/load={uuid.uuid4()}"
        )

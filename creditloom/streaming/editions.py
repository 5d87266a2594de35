"""Versioned table snapshots. Each version has its own directory, so readers never see a partial write."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.storage import OwnedDirectories, glob_paths, write_table


class SnapshotStore:
    """Snapshots stored under ``<folder>/edition=<version>``. Each is committed once it has a ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._own = OwnedDirectories(spark)

    def path(self, version: int | str) -> str:
        """Return the path of a snapshot version."""
        return f"{self.folder}/edition={version}"

    def finished(self) -> list[int]:
        """Return the committed versions in ascending order."""
        markers = glob_paths(self.spark, f"{self.path('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def write(self, df: DataFrame, version: int) -> None:
        """Write a snapshot, replacing any partial output from an interrupted attempt."""
        write_table(df, self._own.claim(self.path(version)))

    def discard_before(self, min_version: int) -> None:
        """Delete this instance's snapshots older than ``min_version``. Snapshots from previous runs are retained."""
        for version in self.finished():
            if version < min_version:
                self._own.remove(self.path(version))

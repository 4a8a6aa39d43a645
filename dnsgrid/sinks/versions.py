"""Tables that are rewritten as a whole: every update stores a new numbered version.

Readers take the newest complete version, so a crash while one is written does no harm: the next run writes it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsgrid.sources.tables import read_stored

# A version may still be needed to repeat the update that follows it.
KEPT = 2


class VersionedTable:
    """Versions of one table below ``root``, numbered upwards from 0."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: list[int] = []

    def _path(self, number: int) -> str:
        return f"{self.root}/version-{number:012d}"

    def _file_system(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def newest(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest one below ``before``."""
        pattern, files = self._file_system(f"{self.root}/version-*/_SUCCESS")
        numbers = [int(found.getPath().getParent().getName().split("-")[1]) for found in files.globStatus(pattern) or []]
        return max((n for n in numbers if before is None or n < before), default=None)

    def read(self, number: int | None) -> DataFrame:
        """The rows of a version; none for ``None``."""
        if number is None:
            return self.spark.createDataFrame([], self.schema)
        return read_stored(self.spark, self._path(number), self.schema)

    def write(self, rows: DataFrame, number: int) -> None:
        """Store a version. Of those that this object has written, only the last ones are kept."""
        rows.write.mode("overwrite").parquet(self._path(number))
        self._written.append(number)
        if len(self._written) > KEPT:
            old, files = self._file_system(self._path(self._written.pop(0)))
            files.delete(old, True)

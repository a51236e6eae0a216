"""Append-only logs of small rows, of which readers open a bounded number of files.

A log is a series of folders, ``part=000000`` and on. Every row is a file of its own in the
last folder. Once that holds ``ENTRIES`` files, the next folder opens with all rows so far in
one file. Nothing is ever replaced or removed, and a folder counts only when its first file is
there whole, so an interrupted write changes nothing. One writer is assumed.
"""

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRIES = 32


def one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    """A table of one row, built without Python workers; columns without a value are null."""
    fields = spark.createDataFrame([], schema).schema.fields
    columns = []
    for field in fields:
        value, kind = values.get(field.name), field.dataType.simpleString()
        if isinstance(value, list):
            column = F.from_json(F.lit(json.dumps(value, default=str)), kind)
        else:
            column = F.lit(str(value) if isinstance(value, dt.date) else value).cast(kind)
        columns.append(column.alias(field.name))
    return spark.range(0, 1, 1, 1).select(*columns)


@dataclass(frozen=True)
class Journal:
    """One log under ``root``, with the rows' ``schema``."""

    spark: SparkSession
    root: str
    schema: str

    def _names(self, path: str) -> list[str]:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        system = folder.getFileSystem(context._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []

    def _path(self, part: int) -> str:
        return f"{self.root}/part={part:06d}"

    def _last(self) -> tuple[int, int, int]:
        """The last folder with files, its number of files, and the last folder of all; -1 for none."""
        parts = sorted((int(n.partition("=")[2]) for n in self._names(self.root) if n.startswith("part=")), reverse=True)
        for part in parts:
            if files := sum(n.endswith(".parquet") for n in self._names(self._path(part))):
                return part, files, parts[0]
        return -1, 0, parts[0] if parts else -1

    def create(self) -> None:
        """Begin an empty log where there is none."""
        self.spark.createDataFrame([], self.schema).write.mode("errorifexists").parquet(self._path(0))

    def rows(self) -> DataFrame:
        """All rows of the log."""
        part, _, _ = self._last()
        if part < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(part))

    def append(self, **values) -> None:
        """Add a row."""
        part, files, top = self._last()
        if files > ENTRIES:
            self.rows().coalesce(1).write.mode("errorifexists").parquet(self._path(top + 1))
            part = top + 1
        one_row(self.spark, values, self.schema).write.mode("append").parquet(self._path(max(part, 0)))

"""Access to the retail tables as lazy DataFrames.

``Tables`` maps a table name to a DataFrame. Built from a folder it scans
``<folder>/<name>.parquet`` (a file or a directory of parts) on first use, so a
job that reads three tables never touches the other five, and Catalyst can push
filters and column pruning into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Iterator, Union

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import small_tasks


class Tables(Mapping):
    """Named retail tables; each entry is a DataFrame read on first access."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(name)
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy where ``name`` is replaced by ``df`` (other tables shared).

        Order lines joined from the former tables are left out.
        """
        frames = {n: frame for n, frame in self._frames.items() if n != "order_lines"}
        frames[name] = df
        return Tables(self.spark, self.folder, frames)


Source = Union[str, Tables, Mapping]


def as_tables(spark: SparkSession, source: Source) -> Tables:
    """Accept a folder of parquet tables, a ``Tables`` or a name-to-DataFrame mapping.

    The session is set to `small_tasks`, which all jobs on the tables need.
    """
    small_tasks(spark)
    if isinstance(source, Tables):
        return source
    if isinstance(source, str):
        return Tables(spark, source)
    return Tables(spark, None, source)

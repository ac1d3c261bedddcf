"""Tables that are replaced as a whole, while older versions stay readable.

Each write goes to a folder of its own. A commit then names the current folder of every
table in one small log file, so all tables of a run switch at once, and a reader never sees
half a run. A result that was handed out before keeps its files.

``drop_replaced`` removes the folders that this object has written and later replaced. Folders
of earlier runs are only listed by ``replaced_elsewhere``; a storage rule can remove them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clinilake.sources.files import _hadoop_fs


class VersionedTables:
    """The tables below one folder. Names may have several parts, as in ``refined/patients``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.fs, self._root = _hadoop_fs(spark, self.root)
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._written: list[str] = []

    def _commits(self) -> list[int]:
        log = self._path(f"{self.root}/log")
        return sorted(int(s.getPath().getName()) for s in self.fs.listStatus(log) if s.getPath().getName().isdigit()) if self.fs.exists(log) else []

    def _entry(self, number: int) -> dict | None:
        stream = self.fs.open(self._path(f"{self.root}/log/{number}"))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        except ValueError:  # another run is still writing it
            return None
        finally:
            stream.close()

    def state(self) -> dict:
        """``tables``: the current folder of each; ``batches``: what has been merged into them so far."""
        for number in reversed(self._commits()):
            if entry := self._entry(number):
                return entry
        return {"tables": {}, "batches": []}

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._path(path))

    def new_folder(self) -> str:
        """A folder for one run's tables, which nothing else writes to."""
        self._written.append(f"{self.root}/versions/{uuid4()}")
        return self._written[-1]

    def commit(self, tables: Mapping[str, str], batch: str | None = None) -> None:
        """Make these folders current. Tables that are not named stay as they are."""
        number = (self._commits() or [0])[-1] + 1
        before = self.state()
        entry = {"tables": {**before["tables"], **tables}, "batches": before["batches"] + ([batch] if batch else [])}
        out = self.fs.create(self._path(f"{self.root}/log/{number}"), False)  # fails if another run has just committed
        try:
            out.write(json.dumps(entry).encode())
        finally:
            out.close()

    def write(self, name: str, table: DataFrame, save: Callable[[DataFrame, str], None] | None = None) -> DataFrame:
        """Replace one table, and read it back."""
        path = f"{self.new_folder()}/{name}"
        if save:
            save(table, path)
        else:
            table.write.parquet(path)
        self.commit({name: path})
        return self.spark.read.parquet(path)

    def path(self, name: str) -> str | None:
        return self.state()["tables"].get(name)

    def read(self, name: str) -> DataFrame | None:
        path = self.path(name)
        return self.spark.read.parquet(path) if path else None

    def _in_use(self) -> set[str]:
        return {p[: len(self.root) + len("/versions/") + 36] for p in self.state()["tables"].values()}

    def drop_replaced(self) -> list[str]:
        """Remove the folders written here that hold no current table; don't call it while their rows are still read."""
        gone = [folder for folder in self._written if folder not in self._in_use()]
        for folder in gone:
            self.fs.delete(self._path(folder), True)
        self._written = [folder for folder in self._written if folder not in gone]
        return gone

    def replaced_elsewhere(self) -> list[str]:
        """Folders of other runs that hold no current table."""
        folder = self._path(f"{self.root}/versions")
        found = [f"{self.root}/versions/{s.getPath().getName()}" for s in self.fs.listStatus(folder)] if self.fs.exists(folder) else []
        return sorted(set(found) - self._in_use() - set(self._written))

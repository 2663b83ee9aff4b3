"""Tables published in versions: readers see a whole version or the one before, never a mix.

The table's folder holds one data folder per publication and one small file per version, which lists the
data folders the version consists of. Data is written first; the version exists from the moment its file
is renamed into place. A write that fails leaves a folder that no version names, and the version before
stays current. Adding rows writes only these rows, as the new version also names the older folders.

All folders of a version have to be partitioned by the same columns.

One writer at a time is expected. Two that publish at once cannot mix data: a version's file is never
replaced, so the second one fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hopline.sinks.tables import _fs, check_types, evolve, read_note, write_note

PUBLICATION = "publication"  # names the data folders, and a partition column that readers don't see


class VersionedTable:
    """A table below ``path`` whose versions are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        fs, folder = _fs(self.spark, f"{self.path}/_versions")
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName().removesuffix(".json") for status in fs.listStatus(folder)]
        return sorted(int(name) for name in names if name.isdigit())

    def _content(self, version: int | None) -> dict | None:
        version = version or max(self.versions(), default=0)
        text = read_note(self.spark, self._file(version)) if version else None
        if version and text is None:
            raise FileNotFoundError(f"{self.path} has no version {version}")
        return json.loads(text) if text else None

    def _file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:08d}.json"

    def _commit(self, content: dict) -> int:
        version = max(self.versions(), default=0) + 1
        fs, target = _fs(self.spark, self._file(version))
        waiting = f"{self.path}/_versions/{uuid.uuid4().hex}.waiting"
        write_note(self.spark, waiting, json.dumps(content))
        if fs.exists(target) or not fs.rename(_fs(self.spark, waiting)[1], target):
            raise RuntimeError(f"another writer has published version {version} of {self.path}")
        return version

    def note(self) -> str | None:
        """What the newest version was published with as its ``note``."""
        content = self._content(None)
        return content.get("note") if content else None

    def publish(self, rows: DataFrame, append: bool = False, partition_by: Sequence[str] = (), note: str | None = None) -> int:
        """Write the rows and make them, or with ``append`` them and all rows before, the next version.

        Columns that the rows lack are NULL in them and new ones NULL in older rows; a column whose type
        changes is rejected before anything is written. A ``note``, such as how far a load has come, is kept
        with the version and can be read without its data.
        """
        before = self._content(None)
        if before:
            old = T.StructType.fromJson(before["schema"])
            check_types(old, rows.schema)
            rows = evolve(rows, old)
        folder = f"{PUBLICATION}={uuid.uuid4().hex[:12]}"
        written = rows.hint("rebalance", *partition_by) if partition_by else rows
        written.write.partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        folders = [*(before["folders"] if before and append else []), folder]
        return self._commit({"folders": folders, "schema": rows.schema.jsonValue(), "note": note})

    def restore(self, version: int) -> int:
        """Make an earlier version's content the current one again, as a new version without new data."""
        return self._commit(self._content(version))

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version's rows, by default the newest one's; None while nothing is published."""
        content = self._content(version)
        if content is None:
            return None
        schema = T.StructType.fromJson(content["schema"])
        folders = [f"{self.path}/{folder}" for folder in content["folders"]]
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(schema.fieldNames())

"""Opening the files that tasks write and read themselves, by the paths Spark uses."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem

SAME_STORE = {"s3a": "s3", "s3n": "s3"}  # Spark's names of a store, and Arrow's


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it.

    Jobs also call this on Spark's driver before their first task, so that a folder in a store that tasks
    cannot write to is refused at once.
    """
    scheme, mark, rest = path.partition("://")
    try:
        return FileSystem.from_uri(f"{SAME_STORE.get(scheme, scheme)}{mark}{rest}")
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as err:
        raise ValueError(f"tasks cannot write files to {path}; use a local, hdfs://, s3a:// or gs:// folder") from err

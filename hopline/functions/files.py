"""Column expressions over landed file names.

A landed snapshot file is *dated* when its name ends in ``_YYYYMMDD.json`` and the eight
digits form a valid calendar date. The date is the snapshot the file holds. Names such as
``x_backup.json``, ``x_20240914.txt`` or ``x_20240906_refetch.json`` carry no such date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dated name: underscore, eight digits, ".json" at the very end.
DATED_NAME_PATTERN = r"_([0-9]{8})\.json$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(name: str | Column) -> Column:
    """The snapshot date written at the end of a file name, or NULL when the name is not dated."""
    token = F.regexp_extract(_col(name), DATED_NAME_PATTERN, 1)
    return F.try_to_date(token, "yyyyMMdd")


def is_dated(name: str | Column) -> Column:
    """True when the name ends in ``_YYYYMMDD.json`` with a valid date."""
    return file_date(name).isNotNull()


def name_token(name: str | Column) -> Column:
    """The second ``_``-separated piece of a name, cut at its first dot; NULL without ``_``.

    This is the legacy selection key: compared with a ``YYYYMMDD`` mark as text, so a token that
    starts with a letter always sorts after every date.
    """
    c = _col(name)
    second = F.split(c, "_").getItem(1)
    return F.when(F.instr(c, "_") > 0, F.substring_index(second, ".", 1))


def base_name(path: str | Column) -> Column:
    """The last segment of a path or URI."""
    return F.element_at(F.split(_col(path), "/"), -1)


def landed_name(path: str | Column) -> Column:
    """Name of the landed file a data file belongs to, from its path or URI of any file system.

    A landed file is either a plain file or a folder of part files written by Spark
    (``<name>/part-....json``); both give ``<name>``. Characters encoded in the path are decoded.
    A path without a name raises.
    """
    segments = F.split(_col(path), "/")
    own, parent = F.element_at(segments, -1), F.try_element_at(segments, F.lit(-2))
    name = F.when(own.startswith("part-"), parent).otherwise(own)
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name != "", decoded).otherwise(F.raise_error(F.concat(F.lit("no file name in "), _col(path))))

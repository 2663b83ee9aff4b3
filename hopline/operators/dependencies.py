"""Which fields of a record determine others, as a state does its country, and which records disagree.

Every ordered pair of fields is one group of value pairs. These are counted before they are shuffled, so a
value that most records share costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.presets import RECORD_FIELDS

LEAST_SHARE = 50  # percent of all records a dependency has to say something about
LEAST_CONFORMING = 99  # percent of these that have to follow it


def _value_pairs(records: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """One row per record and pair of fields that both have a value."""
    both = [
        F.struct(F.lit(a).alias("determinant"), F.lit(b).alias("dependent"), F.col(a).alias("value"), F.col(b).alias("found")) for a, b in pairs
    ]
    rows = records.select(*keep, F.explode(F.array(*both)).alias("pair")).select(*keep, "pair.*")
    return rows.where("value IS NOT NULL AND found IS NOT NULL")


def _usual(value_pairs: DataFrame) -> DataFrame:
    """Per value of a determinant that several records have: their number and the commonest dependent value."""
    counts = value_pairs.groupBy("determinant", "dependent", "value", "found").agg(F.count(F.lit(1)).alias("n"))
    usual = F.max(F.struct("n", "found")).alias("usual")
    per_value = counts.groupBy("determinant", "dependent", "value").agg(F.sum("n").alias("records"), usual)
    return per_value.where("records > 1").select("determinant", "dependent", "value", "records", F.col("usual.n").alias("conforming"), F.col("usual.found").alias("expected"))


def dependencies(records: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """``determinant, dependent, records, conforming, holds`` for every ordered pair of fields.

    ``records`` counts the distinct records with both fields whose determinant value occurs at least twice,
    ``conforming`` those that carry the commonest dependent value for it. Values compare exactly; empty text
    is a value. Repeated records count once.
    """
    distinct = records.select(*fields).distinct()
    pairs = list(permutations(fields, 2))
    found = _usual(_value_pairs(distinct, pairs)).groupBy("determinant", "dependent").agg(
        F.sum("records").alias("records"), F.sum("conforming").alias("conforming")
    )
    every = records.sparkSession.createDataFrame(pairs, "determinant string, dependent string")
    found = every.join(found, ["determinant", "dependent"], "left").fillna(0, ["records", "conforming"])
    total = distinct.select(F.count(F.lit(1))).scalar()
    holds = (100 * F.col("records") >= LEAST_SHARE * total) & (100 * F.col("conforming") >= LEAST_CONFORMING * F.col("records"))
    return found.withColumn("holds", holds)


def violations(records: DataFrame, found: DataFrame, fields: Sequence[str] = RECORD_FIELDS, key: str = "id") -> DataFrame:
    """The records that break a dependency that holds: ``key, determinant, dependent, value, found, expected``.

    ``found`` is the result of ``dependencies``, which has one row per pair of fields.
    """
    kept = [(r.determinant, r.dependent) for r in found.where("holds").collect()]
    name = f"{key}_of_record"
    distinct = records.select(*fields).distinct().withColumn(name, F.col(key))
    if not kept:
        kept, distinct = [(fields[0], fields[0])], distinct.limit(0)
    values = _value_pairs(distinct, kept, [name])
    usual = _usual(values).select("determinant", "dependent", "value", "expected")
    broken = values.join(usual, ["determinant", "dependent", "value"]).where("found != expected")
    return broken.select(F.col(name).alias(key), "determinant", "dependent", "value", "found", "expected")

"""Declarative record validation.

A rule names a field, a check and a severity. Rules compile to Spark column expressions, so
validation is one projection inside whole-stage code generation with no shuffle and no Python.
A rule whose check evaluates to NULL passes: ``matches`` and ``between`` ignore NULL values.

* ``field_status`` lists the failed field names, each once, joined by ``", "`` in rule position
  order; a record with no failure gets ``""``.
* ``status`` is ``error`` when an error rule failed, else ``warning`` when any rule failed, else
  NULL. Findings are the records with a status.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hopline.functions.conditions import any_of
from hopline.functions.numbers import lenient_double, outside_range
from hopline.presets import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    PHONE_PATTERN,
    POSTAL_CODE_PATTERN,
    REQUIRED_FIELDS,
)

NOT_NULL = "not_null"
MATCHES = "matches"
BETWEEN = "between"
ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Rule:
    """One check of one field."""

    field: str
    kind: str
    severity: str
    position: int
    pattern: str | None = None
    low: float | None = None
    high: float | None = None

    def fails(self) -> Column:
        """True when the record fails this rule, never NULL."""
        value = F.col(self.field)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == MATCHES:
            if self.pattern is None:
                return F.lit(False)
            cond = value.isNotNull() & ~value.rlike(self.pattern)
        elif self.kind == BETWEEN:
            low = F.lit(self.low).cast("double")
            high = F.lit(self.high).cast("double")
            cond = outside_range(lenient_double(value), low, high)
        else:
            raise ValueError(f"unknown check kind {self.kind!r} for field {self.field!r}")
        return F.coalesce(cond, F.lit(False))


def required(field: str, position: int, severity: str = ERROR) -> Rule:
    """The field must not be NULL; empty text passes."""
    return Rule(field, NOT_NULL, severity, position)


def matches(field: str, pattern: str, position: int, severity: str = WARNING) -> Rule:
    """A non-NULL value must contain a match of the Java regular expression (anchors as written)."""
    return Rule(field, MATCHES, severity, position, pattern=pattern)


def in_range(field: str, low: float, high: float, position: int, severity: str = WARNING) -> Rule:
    """A value that reads as a double must lie in ``[low, high]``; NaN fails, unreadable text passes."""
    return Rule(field, BETWEEN, severity, position, low=low, high=high)


def _preset() -> tuple[Rule, ...]:
    rules = [required(f, i + 1) for i, f in enumerate(REQUIRED_FIELDS)]
    postal = REQUIRED_FIELDS.index("postal_code") + 1
    rules.insert(postal, matches("postal_code", POSTAL_CODE_PATTERN, postal))
    n = len(REQUIRED_FIELDS)
    rules += [
        matches("phone", PHONE_PATTERN, n + 1),
        in_range("longitude", *LONGITUDE_RANGE, n + 2),
        in_range("latitude", *LATITUDE_RANGE, n + 3),
    ]
    return tuple(rules)


# The feed's default rules: eight required fields (errors), then the postal-code and phone
# patterns and the two coordinate ranges (warnings).
PRESET_RULES: tuple[Rule, ...] = _preset()


def _fields_in_order(rules: Sequence[Rule]) -> list[str]:
    first: dict[str, int] = {}
    for r in rules:
        first[r.field] = min(first.get(r.field, r.position), r.position)
    return sorted(first, key=lambda f: (first[f], f))


def _flag(field: str) -> str:
    return f"__fails_{field}"


def validate(df: DataFrame, rules: Sequence[Rule] = PRESET_RULES) -> DataFrame:
    """Add ``field_status`` and ``status`` to every record."""
    rules = list(rules)
    fields = _fields_in_order(rules)
    flags = {}
    for f in fields:
        checks = [r.fails() for r in rules if r.field == f]
        flags[_flag(f)] = any_of(checks)
    error_checks = [r.fails() for r in rules if r.severity == ERROR]
    flags["__error"] = any_of(error_checks)
    out = df.withColumns(flags)
    status_list = F.concat_ws(", ", *[F.when(F.col(_flag(f)), F.lit(f)) for f in fields])
    out = out.withColumn("field_status", status_list)
    out = out.withColumn(
        "status",
        F.when(F.col("__error"), F.lit(ERROR)).when(F.col("field_status") != "", F.lit(WARNING)),
    )
    return out.drop(*flags.keys())


def findings(df: DataFrame, rules: Sequence[Rule] = PRESET_RULES) -> DataFrame:
    """The records that fail a rule, with ``field_status`` and ``status``; repeats kept."""
    return validate(df, rules).where(F.col("status").isNotNull())


def is_error(rules: Sequence[Rule] = PRESET_RULES) -> Column:
    """True when a record fails an error rule; cheaper than a full validation."""
    return any_of([r.fails() for r in rules if r.severity == ERROR])


def missing_count(fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """How many of the fields are NULL in a record."""
    total = F.lit(0)
    for f in fields:
        total = total + F.col(f).isNull().cast("int")
    return total


def rule_from_row(row: Row) -> Rule:
    """The rule that a row of a rule table describes."""
    return Rule(row["field"], row["check_kind"], row["severity"], row["position"], row["pattern"], row["min_value"], row["max_value"])


def rules_from_table(rules_df: DataFrame) -> tuple[Rule, ...]:
    """The active rules of a rule table.

    The table is configuration (``rule_id``, ``position``, ``field``, ``check_kind``,
    ``pattern``, ``min_value``, ``max_value``, ``severity``, ``active``); its active rows are
    read once and compiled into column expressions.
    """
    rows = (
        rules_df.where(F.col("active"))
        .select("rule_id", "position", "field", "check_kind", "pattern", "min_value",
                "max_value", "severity")
        .orderBy("position", "rule_id")
        .collect()
    )
    return tuple(map(rule_from_row, rows))

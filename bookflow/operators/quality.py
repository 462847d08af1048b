"""Declarative data checks and a single-plan runner.

A check returns its number of failures: rows where an expression is false (NULL passes),
NULL rows, distinct duplicated values, distinct values outside an accepted list, or rows
whose non-NULL key has no parent. Row-level checks on one model are fused into a single
aggregate, so each model is scanned once for them; all checks run as one union plan in
which Spark reuses identical upstream shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, ERROR = "warn", "error"
CHECK_COLUMNS = ["model", "check_type", "column_name", "severity"]
RESULT_COLUMNS = [*CHECK_COLUMNS, "failures", "status"]


@dataclass(frozen=True)
class Check:
    model: str
    check_type: str  # not_null | unique | accepted_values | relationships | expression
    column: str
    severity: str = ERROR
    predicate: Callable[[], Column] | None = None  # expression checks
    values: Sequence[str] = field(default_factory=tuple)  # accepted_values
    parent: str | None = None  # relationships: parent model
    parent_column: str | None = None


def not_null(model, column, severity=ERROR) -> Check:
    return Check(model, "not_null", column, severity)


def unique(model, column, severity=ERROR) -> Check:
    return Check(model, "unique", column, severity)


def accepted_values(model, column, values, severity=ERROR) -> Check:
    return Check(model, "accepted_values", column, severity, values=tuple(values))


def relationship(model, column, parent, parent_column=None, severity=ERROR) -> Check:
    return Check(model, "relationships", column, severity, parent=parent, parent_column=parent_column or column)


def expression(model, column, predicate: Callable[[], Column], severity=ERROR) -> Check:
    return Check(model, "expression", column, severity, predicate=predicate)


def _row_level(check: Check) -> Column:
    if check.check_type == "not_null":
        return F.count_if(F.col(check.column).isNull())
    return F.count_if(~F.coalesce(check.predicate(), F.lit(True)))


def _failures_frame(checks: Sequence[Check], df: DataFrame) -> DataFrame:
    """One row per row-level check with its failure count, from one aggregate over the model."""
    counts = df.agg(*[_row_level(c).alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(*_labelled(c, F.col(f"c{i}"))) for i, c in enumerate(checks)])
    return counts.select(F.inline(rows))


def _labelled(check: Check, failures: Column) -> list[Column]:
    return [F.lit(check.model).alias("model"), F.lit(check.check_type).alias("check_type"),
            F.lit(check.column).alias("column_name"), F.lit(check.severity).alias("severity"),
            failures.cast("bigint").alias("failures")]


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside the list, with their counts; NULL passes."""
    return df.where(~F.col(col).isin(*values)).groupBy(col).count()


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_pk"), "left_anti")


def run_checks(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Results ``(model, check_type, column_name, severity, failures, status)`` of all checks."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.check_type in ("not_null", "expression"):
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        parts.append(_failures_frame(group, models[model]))
    for c in checks:
        df = models[c.model]
        if c.check_type == "unique":
            failing = check_unique(df, c.column)
        elif c.check_type == "accepted_values":
            failing = check_accepted_values(df, c.column, c.values).select(c.column)
        elif c.check_type == "relationships":
            failing = check_relationship(df, c.column, models[c.parent], c.parent_column)
        else:
            continue
        parts.append(failing.agg(*_labelled(c, F.count(F.lit(1)))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.withColumn("status", status).select(*RESULT_COLUMNS)


def failing_rows(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """What fails each check, in a form that adds up over parts of a model: ``(model, check_type,
    column_name, severity, value, rows)``.

    Checks of accepted values have a row per failing value with its number of rows, and all
    checks one without value. ``failures`` turns the sums into numbers of failures. Repeated
    values are the exception: those of parts do not add up to those of the whole.
    """
    single = [c for c in checks if c.check_type != "accepted_values"]
    listed = [c for c in checks if c.check_type == "accepted_values"]
    parts = [run_checks(models, single).select(*CHECK_COLUMNS, F.lit(None).cast("string").alias("value"), F.col("failures").alias("rows"))]
    none = models[checks[0].model].sparkSession.range(1).select(F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("rows"))
    for c in listed:
        found = check_accepted_values(models[c.model], c.column, c.values)
        found = found.select(F.col(c.column).cast("string").alias("value"), F.col("count").alias("rows"))
        parts.append(found.unionByName(none).select(*_labelled(c, F.lit(0))[:4], "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failures(failing: DataFrame) -> DataFrame:
    """Number of failures per check, from ``failing_rows`` summed by check and value."""
    by_value = F.col("check_type") == "accepted_values"
    return failing.groupBy(*CHECK_COLUMNS).agg(
        F.sum(F.when(by_value, (F.col("value").isNotNull() & (F.col("rows") > 0)).cast("bigint")).otherwise(F.col("rows"))).alias("failures"))

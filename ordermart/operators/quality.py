"""Data-quality checks.

Each check works on any DataFrame and returns its violations; an empty
result is a pass.  ``run_checks`` evaluates a whole suite and returns one row
per check with its failure count.  Only those counts ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.frames import empty, literal_rows


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.where(_c(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` found on two or more rows, with ``n_records``."""
    return (
        df.where(_c(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no ``parent.field`` value."""
    keys = parent.select(F.col(field).alias("__parent_key"))
    return child.where(_c(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """One row per non-NULL value outside ``values``, with ``n_records``; NULL passes."""
    vals = list(values)
    return (
        df.where(~_c(column).isin(vals))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def expression_is_true(df: DataFrame, expression: str) -> DataFrame:
    """Rows for which the SQL ``expression`` is false; NULL (unknown) passes."""
    return df.where(~F.expr(expression))


@dataclass(frozen=True)
class Check:
    """One declared check on a model.

    ``kind`` is not_null, unique, relationships, accepted_values or expression.
    ``needs`` lists the other models the check reads.
    """

    model: str
    kind: str
    column: str | None = None
    expression: str | None = None
    to: str | None = None
    field: str | None = None
    values: tuple = ()
    needs: tuple = ()

    @property
    def name(self) -> str:
        if self.kind == "expression":
            return f"expression:{self.expression}"
        return f"{self.kind}:{self.column}"


def _nn(model, column):
    return Check(model, "not_null", column)


def _un(model, column):
    return Check(model, "unique", column)


#: The project's 27 checks, in model order.
DEFAULT_CHECKS: tuple[Check, ...] = (
    _nn("stg_customers", "customer_id"),
    _un("stg_customers", "customer_id"),
    _nn("stg_locations", "location_id"),
    _un("stg_locations", "location_id"),
    _nn("stg_products", "product_id"),
    _un("stg_products", "product_id"),
    _nn("stg_supplies", "supply_uuid"),
    _un("stg_supplies", "supply_uuid"),
    _nn("stg_orders", "order_id"),
    _un("stg_orders", "order_id"),
    Check("stg_orders", "expression", expression="order_total - tax_paid = subtotal"),
    _nn("stg_order_items", "order_item_id"),
    _un("stg_order_items", "order_item_id"),
    _nn("stg_order_items", "order_id"),
    Check("stg_order_items", "relationships", "order_id", to="stg_orders", field="order_id", needs=("stg_orders",)),
    _nn("order_items", "order_item_id"),
    _un("order_items", "order_item_id"),
    Check("order_items", "relationships", "order_id", to="orders", field="order_id", needs=("orders",)),
    _nn("orders", "order_id"),
    _un("orders", "order_id"),
    Check("orders", "relationships", "customer_id", to="stg_customers", field="customer_id", needs=("stg_customers",)),
    Check("orders", "expression", expression="order_items_subtotal = subtotal"),
    Check("orders", "expression", expression="order_total = subtotal + tax_paid"),
    _nn("customers", "customer_id"),
    _un("customers", "customer_id"),
    Check("customers", "accepted_values", "customer_type", values=("new", "returning")),
    Check("customers", "expression", expression="lifetime_spend_pretax + lifetime_tax_paid = lifetime_spend"),
)

RESULT_SCHEMA = "model string, check string, failures bigint, status string"


def violations(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """The rows check ``check`` reports on ``tables`` (name -> DataFrame)."""
    df = tables[check.model]
    if check.kind == "not_null":
        return not_null(df, check.column)
    if check.kind == "unique":
        return unique(df, check.column)
    if check.kind == "relationships":
        return relationships(df, check.column, tables[check.to], check.field)
    if check.kind == "accepted_values":
        return accepted_values(df, check.column, check.values)
    if check.kind == "expression":
        return expression_is_true(df, check.expression)
    raise ValueError(f"unknown check kind {check.kind!r}")


def _row_checks(model: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    """not_null and expression checks of one table in a single scan."""
    aggs = []
    for i, ch in enumerate(checks):
        bad = _c(ch.column).isNull() if ch.kind == "not_null" else ~F.expr(ch.expression)
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).alias(f"c{i}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"{_sql_str(ch.name)}, c{i}" for i, ch in enumerate(checks))
    return counts.selectExpr(
        f"{_sql_str(model)} AS model",
        f"stack({len(checks)}, {stack}) AS (check, failures)",
    )


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_results(checks: Iterable[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: model, check, failures, status (pass when 0, else fail).

    Checks on models or inputs missing from ``tables`` are left out.  Row
    checks (not_null, expression) of one table share a single scan; the other
    checks each tag their violations with their name, and one grouped count
    over the union of all tags gives every failure count at once.
    """
    checks = [c for c in checks if c.model in tables and all(n in tables for n in c.needs)]
    spark = next(iter(tables.values())).sparkSession
    if not checks:
        return empty(spark, RESULT_SCHEMA)
    by_model: dict[str, list[Check]] = {}
    tagged = []
    for ch in checks:
        if ch.kind in ("not_null", "expression"):
            by_model.setdefault(ch.model, []).append(ch)
        else:
            tagged.append(violations(ch, tables).select(F.lit(ch.model).alias("model"), F.lit(ch.name).alias("check")))
    parts = [_row_checks(model, tables[model], row_checks) for model, row_checks in by_model.items()]
    names = literal_rows(spark, "model string, check string", [(c.model, c.name) for c in checks])
    if tagged:
        union = tagged[0]
        for t in tagged[1:]:
            union = union.unionByName(t)
        parts.append(union.groupBy("model", "check").agg(F.count(F.lit(1)).alias("failures")))
    counted = parts[0]
    for p in parts[1:]:
        counted = counted.unionByName(p)
    # ``counted`` holds at most one row per declared check.
    out = names.join(F.broadcast(counted), ["model", "check"], "left").select(
        "model",
        "check",
        F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"),
    )
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def run_checks(tables: dict[str, DataFrame], checks: Iterable[Check] = DEFAULT_CHECKS) -> DataFrame:
    """Evaluate a check suite over ``tables``; one result row per check."""
    return check_results(checks, tables)


def source_freshness(
    df: DataFrame,
    loaded_at: str,
    as_of,
    source: str,
    warn_after_seconds: int | None = None,
    error_after_seconds: int | None = None,
) -> DataFrame:
    """Newest load time of a source and its age at ``as_of`` (never the clock).

    ``status`` is error past ``error_after_seconds``, warn past
    ``warn_after_seconds``, otherwise pass.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    newest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), as_of_col).cast("long")
    status = F.lit("pass")
    if warn_after_seconds is not None:
        status = F.when(F.col("age_seconds") > warn_after_seconds, F.lit("warn")).otherwise(status)
    if error_after_seconds is not None:
        status = F.when(F.col("age_seconds") > error_after_seconds, F.lit("error")).otherwise(status)
    return (
        newest.select(F.lit(source).alias("source"), "max_loaded_at", age.alias("age_seconds"))
        .withColumn("status", status)
    )


def diff_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows whose copy counts differ between ``actual`` and ``expected``.

    Compares on ``expected``'s columns, NULL equal to NULL.  ``side`` is
    missing when ``expected`` holds more copies, unexpected when ``actual``
    does; ``n_rows`` is the difference.  One aggregation over the tagged
    union: each side contributes +1 or -1 per row.
    """
    cols = expected.columns
    tagged = actual.select(*cols, F.lit(1).alias("__d")).unionByName(
        expected.select(*cols, F.lit(-1).alias("__d"))
    )
    diff = tagged.groupBy(*cols).agg(F.sum("__d").alias("__n")).where(F.col("__n") != 0)
    return diff.select(
        F.when(F.col("__n") < 0, F.lit("missing")).otherwise(F.lit("unexpected")).alias("side"),
        F.abs(F.col("__n")).cast("long").alias("n_rows"),
        *cols,
    )

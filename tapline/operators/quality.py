"""Quality gates as report DataFrames, plus a separate enforce step.

Every check is computed before anything fails, so a report always shows all
results. All checks of a batch, the unique-key check included, come from
one pass over the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.schemas import FLAG_TOLERANCES, NULL_KEY_WARN_COLUMNS


class GateFailed(RuntimeError):
    """Raised by :func:`enforce` when an error-level check did not pass."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        names = ", ".join(sorted({str(f.get("check_name")) for f in failures}))
        super().__init__(f"quality gate failed: {names}")


def duplicate_keys(batch: DataFrame, key: str = "id", by: list[str] | None = None) -> DataFrame:
    """Key values (NULL counted as one value) that occur in two or more rows."""
    by = by or []
    return (
        batch.groupBy(*by, key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def silver_gate_report(batch: DataFrame, feeds: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Six checks per batch: non-empty, unique id and four flag ratios.

    ``batch`` holds the rows of every batch, told apart by the ``by``
    columns (default ``feed``); ``feeds`` lists every batch to report on,
    including empty ones.
    """
    by = by or ["feed"]
    flags = [flag for flag, _ in FLAG_TOLERANCES]
    # One pass: first per (batch, id) -- NULL ids are one value -- then per
    # batch. Both levels are sums, so a very frequent id (NULL, say) is
    # combined map-side before it is shuffled.
    per_id = batch.groupBy(*by, "id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(~F.col(f)).alias(f"bad_{f}") for f in flags]
    )
    counts = per_id.groupBy(*by).agg(
        F.sum("n").alias("total"),
        F.count_if(F.col("n") >= 2).alias("dup_ids"),
        *[F.sum(f"bad_{f}").alias(f"bad_{f}") for f in flags],
    )
    base = (
        feeds.select(*by)
        .distinct()
        .join(counts, by, "left")
        .fillna(0, subset=["total", "dup_ids"] + [f"bad_{f}" for f in flags])
    )
    total = F.col("total").cast("long")
    null_double = F.lit(None).cast("double")

    def check(seq: int, name: str, invalid: Column, ratio: Column, threshold: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(seq).alias("seq"),
            F.lit(name).alias("check_name"),
            total.alias("total"),
            invalid.cast("long").alias("invalid"),
            ratio.alias("ratio"),
            threshold.alias("threshold"),
            passed.alias("passed"),
        )

    checks = [
        check(1, "non_empty", F.lit(None), null_double, null_double, total > 0),
        check(2, "unique_id", F.col("dup_ids"), null_double, null_double, F.col("dup_ids") == 0),
    ]
    for i, (flag, tolerance) in enumerate(FLAG_TOLERANCES, start=3):
        bad = F.col(f"bad_{flag}")
        ratio = F.when(total > 0, bad / total).otherwise(F.lit(0.0))
        checks.append(check(i, flag, bad, ratio, F.lit(float(tolerance)), ratio <= F.lit(float(tolerance))))
    return base.select(*by, F.explode(F.array(*checks)).alias("c")).select(*by, "c.*")


def passing_batches(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Batches (``by`` columns) whose every check passed."""
    by = by or ["feed"]
    return report.groupBy(*by).agg(F.bool_and("passed").alias("ok")).where("ok").select(*by)


def gold_gate_report(aggregate: DataFrame, metric: str = "brewery_count", warn_null: list[str] | None = None) -> DataFrame:
    """Three checks over the aggregate rows, computed in one aggregation."""
    warn_null = warn_null or NULL_KEY_WARN_COLUMNS
    any_null = F.lit(False)
    for c in warn_null:
        any_null = any_null | F.col(c).isNull()
    stats = aggregate.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(metric) <= 0).alias("non_positive"),
        F.count_if(any_null).alias("null_keys"),
    )
    total = F.col("total").cast("long")
    rows = F.array(
        F.struct(
            F.lit("non_empty").alias("check_name"),
            F.lit("error").alias("severity"),
            total.alias("total"),
            F.lit(None).cast("long").alias("invalid"),
            (total > 0).alias("passed"),
        ),
        F.struct(
            F.lit("positive_count").alias("check_name"),
            F.lit("error").alias("severity"),
            total.alias("total"),
            F.col("non_positive").cast("long").alias("invalid"),
            (F.col("non_positive") == 0).alias("passed"),
        ),
        F.struct(
            F.lit("null_keys").alias("check_name"),
            F.lit("warn").alias("severity"),
            total.alias("total"),
            F.col("null_keys").cast("long").alias("invalid"),
            (F.col("null_keys") == 0).alias("passed"),
        ),
    )
    return stats.select(F.explode(rows).alias("c")).select("c.*")


def enforce(report: DataFrame) -> list[dict]:
    """Raise :class:`GateFailed` when an error-level check failed.

    Returns the collected report rows (a report is a handful of rows).
    Warnings never raise.
    """
    rows = [r.asDict() for r in report.collect()]
    failures = [r for r in rows if not r.get("passed") and r.get("severity", "error") == "error"]
    if failures:
        raise GateFailed(failures)
    return rows


"""Validate rows against the shop database's not-null, primary key and unique constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline

from changeloom.entities import ENTITIES, Entity
from changeloom.frames import with_labels, union_all
from changeloom.operators.state import filter_non_deleted_rows
from changeloom.plans.quality import Relations
from changeloom.plans.rules import NATURAL_KEYS
from changeloom.schemas import source_columns


def constraint_report(
    sources: Mapping[Entity, DataFrame], states: Relations | None = None
) -> DataFrame:
    """Return one row per `dataset` and constraint, with its `violations` and whether it `passed`.

    The `source` dataset contains the source exports. If `states` (current-state tables by name) is
    given, its non-deleted rows are also validated, as the `warehouse` dataset.
    """
    datasets = {"source": sources}
    if states is not None:
        datasets["warehouse"] = {
            entity: filter_non_deleted_rows(states[entity.current], entity)
            for entity in ENTITIES
        }
    reports = []
    for dataset, tables in datasets.items():
        for entity, df in tables.items():
            entity_reports = [_check_constraints(df, ["id"], source_columns(entity))]
            if entity in NATURAL_KEYS:
                entity_reports.append(_check_constraints(df, NATURAL_KEYS[entity]))
            reports += (
                with_labels(report, dataset=dataset, entity=entity.table)
                for report in entity_reports
            )
    return union_all(reports).withColumn("passed", col("violations") == 0)


def _check_constraints(
    df: DataFrame, unique_cols: Sequence[str], not_null_cols: Iterable[str] = ()
) -> DataFrame:
    """Check one unique constraint and any not-null constraints in a single pass over `df`."""
    is_duplicate = " AND ".join(
        ["count(*) > 1", *(f"{name} IS NOT NULL" for name in unique_cols)]
    )
    violation_exprs = {
        ("not_null", name): f"count_if({name} IS NULL)" for name in not_null_cols
    }
    violation_exprs["unique", ",".join(unique_cols)] = f"int({is_duplicate})"
    counts_by_key = df.groupBy(*unique_cols).agg(
        count("*").alias("_rows"),
        *(
            F.expr(expr).alias(f"_{index}")
            for index, expr in enumerate(violation_exprs.values())
        ),
    )
    result_structs = ", ".join(
        f"('{rule}', '{column}', coalesce(sum(_rows), 0), coalesce(sum(_{index}), 0))"
        for index, (rule, column) in enumerate(violation_exprs)
    )
    report = counts_by_key.selectExpr(f"array({result_structs}) AS results").select(
        inline("results")
    )
    return report.toDF("rule", "column_name", "checked_rows", "violations")

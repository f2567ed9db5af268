"""Registry of each entity's current ID, where later runs overwrite earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number, struct

from passbook.schemas import ENTITY_KEY


def merge_assignments(registry: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the registry rows to upsert for ``assignments``, which must not contain runs that are already merged.

    Each row tracks the two highest run IDs that assigned its entity, so runs can be merged in any order.
    """
    entity_key = struct(*ENTITY_KEY).alias("entity")
    new_versions = assignments.select(entity_key, "run_id", "id_value", "entity_pos")
    new_counts = new_versions.groupBy("entity").agg(count("*").alias("versions"))
    existing = registry.select(entity_key, "*").join(new_counts, "entity", "left_semi")
    existing_versions = existing.selectExpr(
        "entity",
        "stack(2, run_id, id_value, entity_pos, previous_run, previous_value, NULL)",
    )

    # Spark also applies the window limit map-side, so an entity that appears in every run does not cause skew.
    latest_run_window = Window.partitionBy("entity").orderBy(desc("run_id"))
    latest_versions = (
        new_versions.union(existing_versions)
        .withColumn("age", row_number().over(latest_run_window))
        .filter("age <= 2")
    )
    version_counts = new_counts.union(existing.select("entity", "versions"))
    grouped = latest_versions.unionByName(
        version_counts, allowMissingColumns=True
    ).groupBy("entity")
    return grouped.agg(
        *[
            expr(f"max({col_name}) FILTER (WHERE age = 1) AS {col_name}")
            for col_name in ("entity_pos", "run_id", "id_value")
        ],
        expr("max(id_value) FILTER (WHERE age = 2) AS previous_value"),
        expr("max(run_id) FILTER (WHERE age = 2) AS previous_run"),
        F.sum("versions").alias("versions"),
    ).selectExpr("entity.*", "* EXCEPT (entity)")

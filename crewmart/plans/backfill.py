"""Backfill the star schema from historical extracts, assigning the same keys as sequential loads would."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crewmart.functions.records import validate_records
from crewmart.history.snapshots import get_effective_records
from crewmart.model import MEMBER_LOG, SNAPSHOTS
from crewmart.operators.merge import get_post_merge_rows
from crewmart.plans.staging import Extract
from crewmart.plans.star_load import (
    MEMBER_LOG_COLUMNS,
    REQUIRE_DEPARTMENT_RULES,
    LoadRules,
    write_star,
)
from crewmart.sources.scratch import materialize, scratch_scope
from crewmart.sources.warehouse import Draft, Tables, Warehouse, open_tables

BACKFILL_PROGRESS_KEY = "backfilled_to"


def backfill(
    warehouse: Warehouse,
    snapshots_df: DataFrame,
    rules: LoadRules = REQUIRE_DEPARTMENT_RULES,
) -> Tables:
    """Load all snapshots after the last completed one, in date order.

    Each snapshot is a full load with its own checks and report, published with its date as a checkpoint.
    An interrupted or failed backfill therefore resumes after the last published snapshot.
    """
    if last_loaded_date := warehouse.read().state.get(BACKFILL_PROGRESS_KEY):
        snapshots_df = snapshots_df.filter(
            col("snapshot_date") > lit(last_loaded_date).cast("date")
        )
    records_df = get_effective_records(snapshots_df).withColumnRenamed(
        "record_id", "row_id"
    )
    staged_df = materialize(
        validate_records(records_df), "snapshots", partition_by="snapshot_date"
    )

    def load_snapshot(snapshot_date: date, draft: Draft) -> None:
        write_star(
            draft,
            Extract(
                str(snapshot_date),
                staged_df.filter(col("snapshot_date") == snapshot_date),
            ),
            rules,
        )
        draft.state[BACKFILL_PROGRESS_KEY] = str(snapshot_date)

    for (snapshot_date,) in sorted(
        staged_df.select("snapshot_date").distinct().collect()
    ):
        with scratch_scope(warehouse.spark):
            warehouse.update(
                partial(load_snapshot, snapshot_date), f"backfill-{snapshot_date}"
            )
    return warehouse.read()


def star_load_backfill(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Backfill the star schema from historical extracts and return each surrogate key's active date range.

    A member that is deleted and later reappears has two rows, because deleted keys are never reused.
    """
    with scratch_scope(spark):
        tables = backfill(
            Warehouse(spark, warehouse), open_tables(spark, folder)[SNAPSHOTS]
        )
    last_loaded_date = lit(tables.state.get(BACKFILL_PROGRESS_KEY)).cast("date")
    return (
        get_post_merge_rows(tables.or_empty(MEMBER_LOG, MEMBER_LOG_COLUMNS))
        .withColumn("day", col("extract").try_cast("date"))
        .filter("day IS NOT NULL")
        .groupBy("dimension", "member", "member_id")
        .agg(F.min("day").alias("first_snapshot"), F.max("day").alias("last_snapshot"))
        .withColumn("is_current", col("last_snapshot") == last_loaded_date)
        .select(
            "dimension",
            "member",
            "first_snapshot",
            "last_snapshot",
            "is_current",
            "member_id",
        )
    )

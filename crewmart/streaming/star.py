"""Streaming updates to the star schema and its surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from crewmart.functions.derived import map_values
from crewmart.functions.records import validate_records
from crewmart.functions.text import fold
from crewmart.history.snapshots import ARRIVAL_ORDER
from crewmart.model import (
    DEPARTMENT,
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    FIELDS,
    LOOKUP_DIMENSIONS,
    NEW_MEMBERS,
    POSITION,
    QUARANTINE,
    SHIFT,
)
from crewmart.operators.joins import lookup
from crewmart.operators.ranking import add_row_numbers
from crewmart.plans.dimensions import (
    KEY_COLUMNS,
    last_keys,
    plan_dimensions,
    write_dimensions,
)
from crewmart.plans.fact import filter_accepted, fact_rows, quarantine, reject_rows
from crewmart.plans.members import (
    COMPANION_FIELDS,
    MEMBER_NATURAL_KEY,
    is_valid_description,
    lookup_ids,
    unpivot_descriptions,
    read_stored_members,
    with_normalized_descriptions,
    with_dimension_keys,
)
from crewmart.plans.staging import Extract
from crewmart.session import run_concurrently
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import LAST_KEYS, Draft, Warehouse, open_tables
from crewmart.streaming.feeds import run_replay
from crewmart.streaming.increments import append, append_deduplicated, compact, upsert
from crewmart.streaming.sinks import start_stream

# Ordering columns that determine an employee's latest record.
RECENCY_ORDER = ["snapshot_date", *ARRIVAL_ORDER]

NEW_MEMBER_RECORDS_TABLE = "new_member_records"

# Fields whose raw text is not stored in the fact table, and the subset that describes dimension members.
TRANSIENT_TEXT_FIELDS = [name for name in FIELDS if FACT_COLUMNS.get(name) != "string"]
MEMBER_TEXT_FIELDS = {
    *(dim.description for dim in DIMENSIONS),
    *COMPANION_FIELDS.values(),
}


def start_star_upsert(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert streamed records into the star schema. Nothing is deleted, since a batch is not a full extract.

    Each fact row tracks its source record, so a late-arriving record never overwrites a newer one.
    """
    spark = warehouse.spark

    def load_batch(draft: Draft, batch_df: DataFrame, batch_name: str) -> None:
        keyed_df = materialize(_with_known_keys(batch_df, draft), "batch").withColumn(
            "row_id", col("record_id")
        )
        unresolved_df = filter_accepted(keyed_df.filter("NOT ready")).select(
            *batch_df.columns
        )
        run_concurrently(
            spark,
            lambda: write_dimensions(
                draft, plan_dimensions(draft, unresolved_df, insert_only=DIMENSIONS)
            ),
            lambda: quarantine(draft, Extract(batch_name, keyed_df), keyed_df),
        )
        resolved_df = fact_rows(keyed_df.filter("ready"), *RECENCY_ORDER)
        facts_df = resolved_df.union(
            fact_rows(
                with_dimension_keys(unresolved_df, draft, LOOKUP_DIMENSIONS),
                *RECENCY_ORDER,
            )
        )
        upsert(draft, FACT, batch_name, facts_df, ["emp_id"], RECENCY_ORDER)
        compact(draft, QUARANTINE, [batch_name])

    validated_df = reject_rows(
        validate_records(deliveries),
        "unnumbered",
        expr("if(emp_id_value > 0, NULL, 'emp_id')"),
    )
    return start_stream(validated_df, warehouse, "star", load_batch, interval)


def stream_star_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the deliveries into an empty star schema and return the final facts with dimension descriptions."""
    tables = run_replay(start_star_upsert, folder, Warehouse(spark))
    return with_normalized_descriptions(
        tables[FACT], tables, [POSITION, DEPARTMENT, SHIFT]
    ).select(
        "emp_id",
        "snapshot_date",
        "record_id",
        "employee_name",
        "position_desc",
        "department_desc",
        "shift_desc",
        "salary",
        "hire_date",
        "termination_date",
        "situation_id",
        "retention_days",
    )


def start_member_watch(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Reserve one surrogate key for each description missing from the dimensions when the stream starts.

    New members are written to one table and the records that reference them to another. Later loads use the
    reserved keys. If a load has already inserted a member in the meantime, its existing key is reused.
    """
    known_members_df = materialize(
        read_stored_members(warehouse.read()).select(*MEMBER_NATURAL_KEY).distinct(),
        "known",
    )

    def register_members(draft: Draft, batch_df: DataFrame, batch_name: str) -> None:
        unmatched_df = lookup(batch_df, known_members_df, MEMBER_NATURAL_KEY, "anti")
        references_df = append_deduplicated(
            draft,
            NEW_MEMBER_RECORDS_TABLE,
            batch_name,
            unmatched_df,
            ["record_id", "dimension"],
        )
        new_df = (
            references_df.select(*MEMBER_NATURAL_KEY)
            .distinct()
            .join(draft.or_empty(NEW_MEMBERS, KEY_COLUMNS), MEMBER_NATURAL_KEY, "anti")
        )
        new_df = lookup(
            new_df, lookup_ids(read_stored_members(draft)), MEMBER_NATURAL_KEY
        ).withColumn("waiting", isnull("lookup_id"))
        numbered_df = add_row_numbers(
            materialize(new_df, "new"), ["dimension", "waiting"], ["member"], "place"
        )
        max_keys = last_keys(draft)
        member_id = coalesce(
            "lookup_id", map_values(col("dimension"), max_keys) + col("place")
        ).alias("member_id")
        assigned_df = append(
            draft,
            NEW_MEMBERS,
            batch_name,
            numbered_df.select(*MEMBER_NATURAL_KEY, member_id),
        )
        batch_max_keys = assigned_df.groupBy("dimension").max("member_id").collect()
        draft.state[LAST_KEYS] = max_keys | {
            dim: max(max_keys[dim], batch_max) for dim, batch_max in batch_max_keys
        }

    valid_df = unpivot_descriptions(deliveries, keep=RECENCY_ORDER).filter(
        is_valid_description()
    )
    descriptions_df = valid_df.select(
        "dimension", fold("text").alias("member"), *RECENCY_ORDER
    )
    return start_stream(
        descriptions_df, warehouse, "members", register_members, interval
    )


def stream_new_members(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the deliveries against the stored dimensions and return each new member with its first record.

    ``records`` counts the distinct records that reference a member. Only the surrogate keys depend on
    batch order.
    """
    warehouse = Warehouse(spark).start_from(open_tables(spark, folder))
    tables = run_replay(start_member_watch, folder, warehouse)
    first_record = F.min(struct(*ARRIVAL_ORDER, "snapshot_date")).alias("first")
    stats_df = (
        tables[NEW_MEMBER_RECORDS_TABLE]
        .groupBy(*MEMBER_NATURAL_KEY)
        .agg(count("*").alias("records"), first_record)
    )
    return stats_df.join(tables[NEW_MEMBERS], MEMBER_NATURAL_KEY).selectExpr(
        *MEMBER_NATURAL_KEY,
        "records",
        "first.record_id AS first_record_id",
        "first.snapshot_date AS first_snapshot",
        "member_id",
    )


def _with_known_keys(validated_df: DataFrame, draft: Draft) -> DataFrame:
    """Look up existing dimension keys and mark accepted records with no unknown members as ``ready``.

    Text fields unused downstream are set to null, since storing them costs more than checking them.
    """
    keys_resolved = " AND ".join(
        f"({dim.name}_key IS NOT NULL OR {dim.description} IS NULL)"
        for dim in DIMENSIONS
    )
    keyed_df = with_dimension_keys(validated_df, draft, DIMENSIONS).withColumn(
        "ready", expr(f"reason IS NULL AND {keys_resolved}")
    )
    null_conditions = {
        name: "ready" if name in MEMBER_TEXT_FIELDS else "reason IS NULL"
        for name in TRANSIENT_TEXT_FIELDS
    }
    return keyed_df.withColumns(
        {
            name: expr(f"if({condition}, NULL, {name})")
            for name, condition in null_conditions.items()
        }
    )

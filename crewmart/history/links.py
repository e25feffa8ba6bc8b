"""Graph analyses over snapshots: employee identity resolution and career paths between positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from crewmart.functions.derived import is_real_date
from crewmart.functions.records import normalize_columns, value
from crewmart.history.snapshots import get_rows_with_valid_emp_id, build_timeline
from crewmart.model import POSITION, SNAPSHOTS
from crewmart.operators.graphs import connected_components, shortest_paths
from crewmart.operators.joins import lookup
from crewmart.plans.members import with_dimension_keys
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import open_tables


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster employee IDs that belong to the same person, using the smallest as ``person_id``.

    Two IDs are linked if they ever shared a normalized name and birth date. Links are transitive, so a
    person is matched across rehires even after a name change or a birth date correction.
    """
    match_keys = ["employee_name", "birth_date"]
    raw_identities = (
        get_rows_with_valid_emp_id(open_tables(spark, folder)[SNAPSHOTS], *match_keys)
        .select("emp_id", *match_keys)
        .distinct()
    )
    identities = materialize(
        raw_identities.select(
            "emp_id", *normalize_columns("employee_name"), value("birth_date")
        ),
        "identities",
    )

    # Link each ID only to the smallest ID with the same match keys, to avoid generating all pairs.
    valid_identities = identities.filter(
        is_real_date("birth_date") & (col("employee_name") != "")
    )
    id_ranges = valid_identities.groupBy(*match_keys).agg(
        F.min("emp_id").alias("first_id"), F.max("emp_id").alias("last_id")
    )
    edges = lookup(
        valid_identities, id_ranges.filter("first_id < last_id"), match_keys, "inner"
    ).select("emp_id", "first_id")
    components = connected_components(edges).toDF("emp_id", "person_id")

    extra_id_counts = components.groupBy("person_id").agg(
        count("*").alias("further_numbers")
    )
    employees = (
        identities.select("emp_id").distinct().join(components, "emp_id", "left")
    )
    return lookup(
        employees.withColumn("person_id", coalesce("person_id", "emp_id")),
        extra_id_counts,
        ["person_id"],
    ).selectExpr(
        "emp_id", "person_id", "1 + coalesce(further_numbers, 0) AS numbers_held"
    )


def career_path_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest-path distances between positions in the graph of observed job changes.

    Employee rows are aggregated to distinct edges first, so the search scales with the position dimension.
    """
    tables = open_tables(spark, folder)
    timeline = build_timeline(
        with_dimension_keys(tables[SNAPSHOTS], tables, [POSITION]), "position_key"
    )
    transitions = timeline.selectExpr(
        "emp_id", "previous.position_key AS origin", "now.position_key AS destination"
    )
    edge_keys = ["origin", "destination"]
    edges = (
        transitions.filter("origin <> destination")
        .groupBy(*edge_keys)
        .agg(count_distinct("emp_id").alias("movers"))
    )
    edges = materialize(edges, "moves")
    return (
        shortest_paths(edges.select(*edge_keys))
        .join(edges, edge_keys, "left")
        .selectExpr(
            "origin AS from_position_id",
            "destination AS to_position_id",
            "hops AS moves",
            "coalesce(movers, 0) AS direct_movers",
        )
    )

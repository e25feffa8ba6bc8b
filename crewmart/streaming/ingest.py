"""Exactly-once streaming ingestion of files and records."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from crewmart.functions.records import is_valid_record, with_parsed_values
from crewmart.model import ERROR_LOG, SNAPSHOTS, STAGING
from crewmart.operators.joins import union_all
from crewmart.plans.staging import (
    archived_files,
    get_malformed_lines,
    parse_lines,
    get_staged_records,
    drop_headers,
)
from crewmart.session import run_concurrently
from crewmart.sources.extract_files import add_line_numbers, scan_lines
from crewmart.sources.frames import create_literal_df
from crewmart.sources.warehouse import Draft, Tables, Warehouse, open_tables
from crewmart.streaming.feeds import REPLAY_BATCHES, run_replay
from crewmart.streaming.increments import append, append_deduplicated
from crewmart.streaming.sinks import await_stream, start_stream

FILE_COUNT_COLUMNS = {
    "file_name": "string",
    "staged": "bigint",
    "malformed": "bigint",
    "sound": "bigint",
}


def start_file_ingest(
    inbox: str,
    warehouse: Warehouse,
    encoding: str = "utf-8",
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest each employee file that arrives in a folder into the staging table and the error log.

    Files must appear atomically, for example by being moved into the folder.
    """
    spark = warehouse.spark
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )

    def stage_batch(draft: Draft, batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = drop_headers(add_line_numbers(batch_df)).withColumn(
            "row_id", col("row_id") + _next_row_id(draft)
        )
        run_concurrently(
            spark,
            lambda: append(draft, STAGING, batch_name, get_staged_records(parsed_df)),
            lambda: append(
                draft, ERROR_LOG, batch_name, get_malformed_lines(parsed_df)
            ),
        )

    return start_stream(
        parse_lines(scan_lines(reader, inbox, encoding)),
        warehouse,
        "files",
        stage_batch,
        interval,
    )


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived extract's files into staging and return record counts per file.

    ``staged`` and ``malformed`` add up to a file's line count, excluding the header. ``sound`` counts
    the staged records that are valid.
    """
    warehouse = Warehouse(spark)
    with archived_files(open_tables(spark, folder)) as inbox:
        files_per_batch = math.ceil(
            len(scan_lines(spark.read, inbox).inputFiles()) / REPLAY_BATCHES
        )
        tables = await_stream(
            start_file_ingest(inbox, warehouse, files_per_batch=files_per_batch),
            warehouse,
        )
    if STAGING not in tables:
        return create_literal_df(spark, [], FILE_COUNT_COLUMNS)
    records_df = with_parsed_values(tables[STAGING]).select(
        "file_name", is_valid_record().alias("is_sound")
    )
    lines_df = union_all([records_df, tables[ERROR_LOG].select("file_name")])
    return lines_df.groupBy("file_name").agg(
        expr("count(is_sound) AS staged"),
        expr("count_if(is_sound IS NULL) AS malformed"),
        expr("count_if(is_sound) AS sound"),
    )


def start_delivery_dedup(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append delivered records to the snapshots table, deduplicating by record id."""

    def append_batch(draft: Draft, batch_df: DataFrame, batch_name: str) -> None:
        append_deduplicated(draft, SNAPSHOTS, batch_name, batch_df, ["record_id"])

    return start_stream(deliveries, warehouse, "deliveries", append_batch, interval)


def stream_delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay and deduplicate the deliveries, and return each record with its delay in days.

    Duplicates share a record id. A correction has its own id and is kept.
    """
    tables = run_replay(start_delivery_dedup, folder, Warehouse(spark))
    return tables[SNAPSHOTS].selectExpr(
        "record_id",
        "snapshot_date",
        "emp_id",
        "salary",
        "date_diff(date(received_at), snapshot_date) AS delay_days",
    )


def _next_row_id(tables: Tables) -> int:
    """Return the next staging row id. Ids increase across parts, so the last non-empty part has the maximum."""
    for part in reversed(tables.parts(STAGING)):
        (max_row_id,) = tables.read_parts(STAGING, [part]).agg(F.max("row_id")).first()
        if max_row_id is not None:
            return max_row_id + 1
    return 0

"""The command line: load, stage, watch, run a job or query the star."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from crewmart.catalog import JOBS
from crewmart.model import ERROR_LOG, LOAD_REPORT, QUARANTINE, STAGING
from crewmart.plans.staging import stage_files
from crewmart.plans.star_load import LoadRules, load_files
from crewmart.plans.strict_load import load_files_strictly
from crewmart.plans.verify import ConstraintError
from crewmart.reports.views import register_views
from crewmart.session import build_session
from crewmart.sources.warehouse import MissingTableError, Warehouse, open_tables
from crewmart.streaming.feeds import watch_deliveries
from crewmart.streaming.ingest import start_delivery_dedup, start_file_ingest
from crewmart.streaming.monitors import (
    start_bad_hire_alerts,
    start_live_headcount,
    start_quality_monitor,
)
from crewmart.streaming.star import start_member_watch, start_star_upsert

RECORD_STREAMS = {
    "deliveries": start_delivery_dedup,
    "star": start_star_upsert,
    "members": start_member_watch,
    "headcount": start_live_headcount,
    "quality": start_quality_monitor,
    "alerts": start_bad_hire_alerts,
}

# How the text of a job's option is read, by the type of its parameter.
OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[int]: lambda text: [int(part) for part in text.split(",")],
}

MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(arguments))
    try:
        return options.pop("command")(**options) or 0
    except (ConstraintError, FileNotFoundError, MissingTableError) as error:
        print(f"crewmart: {error}", file=sys.stderr)
        return 1


def load(
    files: str,
    warehouse: str,
    name: str | None,
    encoding: str,
    run_id: str | None,
    **rules,
) -> None:
    """Load a folder of employee files, setting refused lines aside."""
    tables = load_files(
        build_session(),
        files,
        warehouse,
        name=name,
        encoding=encoding,
        run_id=run_id,
        rules=LoadRules(**rules),
    )
    *_, latest_run = tables.parts(LOAD_REPORT)
    _write_or_show(
        tables.read_parts(LOAD_REPORT, [run_id or latest_run]).drop("run_id", "extract")
    )
    print(
        "lines in quarantine:", tables.read_parts(QUARANTINE, [name or files]).count()
    )


def strict_load(files: str, warehouse: str, **options) -> int:
    """Load a folder of employee files only if every check passes. Exits with 1 otherwise."""
    checks = load_files_strictly(build_session(), files, warehouse, **options)
    for check in checks:
        print(
            f"{'passed' if check.passed else 'FAILED'}  {check.name}: {check.violations}"
        )
    return 0 if all(check.passed for check in checks) else 1


def stage(files: str, warehouse: str, encoding: str) -> None:
    """Stage a folder of employee files without loading it, so that it can be audited."""
    tables = stage_files(build_session(), files, warehouse, encoding)
    print(
        f"{tables[STAGING].count()} lines staged, {tables[ERROR_LOG].count()} in the error log"
    )


def adopt(folder: str, warehouse: str) -> None:
    """Give a warehouse without a star one that is stored elsewhere. Its files are shared, not copied."""
    spark = build_session()
    print(
        "tables:",
        *Warehouse(spark, warehouse)
        .start_from(open_tables(spark, folder))
        .read()
        .entries,
    )


def roll_back(warehouse: str, release: int) -> None:
    """Publish the star of an earlier release again."""
    print(
        "published release",
        Warehouse(build_session(), warehouse).roll_back(release).release,
    )


def superseded(warehouse: str, keep: int) -> None:
    """List the table folders that only older releases use. Nothing is deleted."""
    for path in Warehouse(build_session(), warehouse).superseded_folders(keep):
        print(path)


def watch(
    stream: str,
    inbox: str,
    warehouse: str,
    encoding: str,
    files_per_batch: int | None,
    interval: str | None,
) -> None:
    """Run a stream over a folder: until it has caught up, or for good if an interval is given."""
    target = Warehouse(build_session(), warehouse)
    if stream == "files":
        query = start_file_ingest(inbox, target, encoding, files_per_batch, interval)
    else:
        query = RECORD_STREAMS[stream](
            watch_deliveries(target.spark, inbox, files_per_batch), target, interval
        )
    query.awaitTermination()


def sql(folder: str, query: str, output: str | None) -> None:
    """Query a warehouse or table folder with Spark SQL. The fact has its computed columns."""
    spark = build_session()
    register_views(spark, folder)
    _write_or_show(spark.sql(query), output)


def run(job: str, folder: str, output: str | None, **options) -> None:
    """Run a job on a warehouse or table folder."""
    _write_or_show(JOBS[job](build_session(), folder, **options), output)


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            function.__name__.replace("_", "-"), **_get_help_kwargs(function)
        )
        sub.set_defaults(command=function)
        for name in positional:
            sub.add_argument(name)
        return sub

    loading, strict, staging = (
        command(function, "files", "warehouse")
        for function in (load, strict_load, stage)
    )
    for sub in (loading, strict):
        sub.add_argument(
            "--name", help="the extract's name in the quarantine and the report"
        )
        sub.add_argument(
            "--key-limit", type=int, help="fail if a dimension needs a larger key"
        )
    loading.add_argument(
        "--run-id", help="give the same id again to finish a load that stopped"
    )
    loading.add_argument(
        "--max-deleted-share",
        type=float,
        help="fail if more of the employees would be deleted",
    )
    loading.add_argument(
        "--max-malformed",
        type=int,
        help="fail with more malformed lines, or without records",
    )
    loading.add_argument(
        "--keep-null-members",
        action="store_true",
        help="make a missing description a member",
    )
    loading.add_argument(
        "--situation-by-description",
        action="store_true",
        help="ignore the status codes",
    )

    command(adopt, "folder", "warehouse")
    command(roll_back, "warehouse").add_argument("release", type=int)
    command(superseded, "warehouse").add_argument(
        "--keep", type=int, default=3, help="releases still wanted"
    )

    watching = command(watch)
    watching.add_argument("stream", choices=["files", *RECORD_STREAMS])
    watching.add_argument("inbox")
    watching.add_argument("warehouse")
    watching.add_argument("--files-per-batch", type=int)
    watching.add_argument("--interval", help="such as '1 minute'")
    for sub in (loading, strict, staging, watching):
        sub.add_argument(
            "--encoding",
            default="utf-8",
            help="utf-8 or a code page such as windows-1252",
        )

    with_result = [command(sql, "folder", "query")]
    jobs = command(run).add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        sub = jobs.add_parser(name, **_get_help_kwargs(job))
        sub.add_argument("folder")
        for option in list(inspect.signature(job).parameters.values())[2:]:
            reader = OPTION_TYPES.get(option.annotation, str)
            sub.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=reader,
                default=option.default,
            )
        with_result.append(sub)
    for sub in with_result:
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function)
    return {"help": text.splitlines()[0], "description": text}

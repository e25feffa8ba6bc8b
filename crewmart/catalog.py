"""Registry of jobs by name: every public ``(spark, folder, ...) -> DataFrame`` function in these modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crewmart.audits import dimensions as dimension_audits
from crewmart.audits import extract as extract_audits
from crewmart.audits import fact as fact_audits
from crewmart.history import as_of, changes, links, sketches
from crewmart.models import bad_hires, projection, reasons, salaries, segments
from crewmart.plans import (
    backfill,
    dimensions,
    drills,
    erasure,
    fact,
    repair,
    staging,
    star_load,
    strict_load,
    verify,
)
from crewmart.reports import pay, retention, views, workforce
from crewmart.streaming import ingest, monitors, star

MODULES = (
    staging,
    dimensions,
    fact,
    star_load,
    strict_load,
    backfill,
    drills,
    repair,
    erasure,
    verify,
    extract_audits,
    dimension_audits,
    fact_audits,
    views,
    workforce,
    retention,
    pay,
    changes,
    as_of,
    links,
    sketches,
    bad_hires,
    salaries,
    reasons,
    segments,
    projection,
    ingest,
    star,
    monitors,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    and inspect.signature(function).return_annotation is DataFrame
}

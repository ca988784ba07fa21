"""Run all five file jobs as one pipeline that can resume after an interruption or a change to its sources."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, wait
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from fairweather.jobs import files
from fairweather.jobs.concurrency import start
from fairweather.rules import ORIGINAL, Rules
from fairweather.sources.csv_files import require_paths, year_folders
from fairweather.sources.csv_layouts import LineBreakMode
from fairweather.sources.filesystem import without_wildcards
from fairweather.sources.outputs import CsvOutput

log = logging.getLogger(__name__)

# Source paths relative to the input root, which also holds one folder of daily weather per year.
CENTRES_FILE = "coords.csv"
STATIONS_FILE = "stations.csv"
CATALOG_FILE = "caract.csv"
VALUES_FILE = "valeurs_mensuelles.csv"
YEAR_FOLDERS = "."


class Job(NamedTuple):
    """A job definition with its source files (``sources``) and upstream dependencies (``after``).

    ``run`` takes the session, the source paths, the upstream outputs, an output target, rules and options.
    """

    name: str
    run: Callable[..., str]
    sources: tuple[str, ...] = ()
    after: tuple[str, ...] = ()


class JobResult(NamedTuple):
    """A job's output folder, and whether the output was reused from a previous run."""

    path: str
    reused: bool


class _PendingOutput(NamedTuple):
    """A path-like reference to a job's output. Resolving it blocks until that job has finished."""

    job: Future[JobResult]

    def __fspath__(self) -> str:
        return self.job.result().path


JOBS = (
    Job("format_centroids", files.format_centroids, sources=(CENTRES_FILE,)),
    Job(
        "assign_stations",
        files.assign_stations,
        sources=(STATIONS_FILE,),
        after=("format_centroids",),
    ),
    Job(
        "monthly_weather",
        files.monthly_weather,
        sources=(YEAR_FOLDERS,),
        after=("format_centroids",),
    ),
    Job("hotel_nights", files.hotel_nights, sources=(CATALOG_FILE, VALUES_FILE)),
    Job(
        "weather_tourism",
        files.weather_tourism,
        after=("monthly_weather", "hotel_nights"),
    ),
)


def _fingerprint(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash the paths, sizes and modification times of all files recursively, without reading their contents."""
    if not paths:
        return None
    listing = spark.read.format("binaryFile").load(
        list(map(without_wildcards, paths)), recursiveFileLookup=True
    )
    return listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def run_jobs(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    rules: Rules = ORIGINAL,
    resume: bool = False,
    quarantine: str | None = None,
    line_breaks: LineBreakMode | None = None,
    jobs: Sequence[Job] = JOBS,
) -> dict[str, JobResult]:
    """Run the jobs concurrently. Each writes to ``<output_root>/<job>`` and blocks when it needs an upstream output.

    All source paths are checked before any job starts. If a job fails, jobs that do not depend on it still finish.

    Args:
        rules: Processing rules, including the year range and the country.
        resume: Skip a job that has already completed with the same rules and the same source files, including those of
            its upstream jobs. Overwrite any other output in place.
        quarantine: Folder for one table of malformed source lines per job. If omitted, malformed lines fail the job.
        line_breaks: Overrides the line break mode that each job uses for its own sources. See ``read_csv``.
    """

    def get_source_paths(job: Job) -> list[str]:
        if YEAR_FOLDERS in job.sources:
            return year_folders(input_root, rules.years)
        return [f"{input_root}/{source}" for source in job.sources]

    def build_lineage(job: Job) -> dict:
        fingerprint = _fingerprint(spark, get_source_paths(job))
        upstream = [lineage_futures[name].result() for name in job.after]
        return {
            "rules": repr(rules),
            "line_breaks": line_breaks,
            "sources": fingerprint,
            "after": upstream,
        }

    def run_job(job: Job) -> JobResult:
        output = CsvOutput(
            spark,
            f"{output_root}/{job.name}",
            lineage_futures[job.name].result(),
            replace=resume,
        )
        reused = resume and output.is_current()
        if not reused:
            inputs = [
                *(f"{input_root}/{name}" for name in job.sources),
                *(_PendingOutput(job_futures[n]) for n in job.after),
            ]
            options = {
                "quarantine": quarantine and f"{quarantine}/{job.name}",
                "line_breaks": line_breaks,
            }
            job_kwargs = {
                name: value for name, value in options.items() if value and job.sources
            }
            job.run(spark, *inputs, output, rules, **job_kwargs)
        log.info("%s %s %s", job.name, "reused" if reused else "wrote", output.path)
        return JobResult(output.path, reused)

    require_paths(spark, [path for job in jobs for path in get_source_paths(job)])
    job_futures: dict[str, Future[JobResult]] = {}
    lineage_futures: dict[str, Future[dict]] = {}
    for job in jobs:
        lineage_futures[job.name] = start(spark, partial(build_lineage, job))
        job_futures[job.name] = start(spark, partial(run_job, job))
    wait(job_futures.values())
    return {name: future.result() for name, future in job_futures.items()}

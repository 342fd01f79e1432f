"""Command-line interface to list jobs, run a job on Parquet tables, or run a deployment stage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tapeline.deployment import Deployment, SettingsError
from tapeline.jobs import AREAS, JOBS, Job, jobs_of
from tapeline.workspace import remove_scratch_tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Returns 1 if a table or an entire poll failed, and 2 for invalid settings or missing input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    try:
        return arguments.command(arguments)
    except (SettingsError, AnalysisException) as error:
        print(f"tapeline: {error}", file=sys.stderr)
        return 2
    finally:
        if spark := SparkSession.getActiveSession():
            remove_scratch_tables(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapeline", description="Load, replicate and analyse exchange market data."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="Show every job and what it does.").set_defaults(
        command=_list_jobs
    )

    job_subparsers = subparsers.add_parser(
        "run", help="Run a job on Parquet tables."
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result there instead of showing its start",
        )
        for option in _options(job):
            option_type = str if option.default is None else type(option.default)
            flag = "--" + option.name.replace("_", "-")
            job_parser.add_argument(
                flag,
                type=option_type,
                default=option.default,
                help="default: %(default)s",
            )
        job_parser.set_defaults(command=_run_job, job=job)

    stage_commands = {
        Deployment.poll: _run_poll,
        Deployment.extract: _run_stream,
        Deployment.ingest: _run_stream,
        Deployment.watch: _run_stream,
        Deployment.bridge: _run_bridge,
    }
    for stage, command in stage_commands.items():
        stage_parser = subparsers.add_parser(
            stage.__name__, help=_get_doc_summary(stage)
        )
        stage_parser.add_argument(
            "deployment", help="a TOML file that names the systems"
        )
        if command is _run_stream:
            stage_parser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, as in --every '10 seconds'",
            )
        stage_parser.set_defaults(command=command, stage=stage)
    return parser


def _options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for option in inspect.signature(job).parameters.values()
        if option.default is not option.empty
    ]


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tapeline").getOrCreate()


def _list_jobs(arguments: argparse.Namespace) -> int:
    for area in AREAS:
        print(_get_doc_summary(area))
        for name, job in jobs_of(area).items():
            print(f"  {name:26} {_get_doc_summary(job)}")
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    options = {
        option.name: getattr(arguments, option.name)
        for option in _options(arguments.job)
    }
    result = arguments.job(_get_spark_session(), arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)
    return int(
        "error" in result.columns and not result.filter("error IS NOT NULL").isEmpty()
    )


def _run_poll(arguments: argparse.Namespace) -> int:
    counts = Deployment.from_file(_get_spark_session(), arguments.deployment).poll()
    return int(counts["failed"] == counts["requests"])


def _run_stream(arguments: argparse.Namespace) -> int:
    outcomes = arguments.stage(
        Deployment.from_file(_get_spark_session(), arguments.deployment),
        arguments.every,
    )
    return int(any(outcome["error"] for outcome in outcomes or ()))


def _run_bridge(arguments: argparse.Namespace) -> int:
    outcomes = Deployment.from_file(_get_spark_session(), arguments.deployment).bridge()
    return int(any(outcome["error"] for outcome in outcomes))

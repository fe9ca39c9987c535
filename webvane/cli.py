"""Command-line interface: `webvane JOB FOLDER [options]`, with one option per job parameter."""

import argparse
import inspect
import json
import logging
import sys
import zlib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from webvane.errors import WebvaneError
from webvane.files import Files, safe_name
from webvane.jobs import JOBS_BY_AREA
from webvane.runtime import OUTPUT_DIR_SETTING, session_settings
from webvane.session import open_session

# Jobs grouped by their section heading in the help text.
JobsByArea = Mapping[str, Sequence[Callable]]

# These parameters mean the same in every job. Any others are described in the job's docstring.
_HELP = {
    "country": "code of the country to report on",
    "country_file": "headerless CSV file of country codes, in place of the table country_list",
    "technologies": "names as detected, in place of the table tracked_technologies",
    "year": "year of the page weight report",
    "as_of": "month, YYYYMM, after which snapshots are ignored",
    "incremental": "read only the snapshots whose files have changed since the last run",
    "paint_by_technology": "give each technology's paint file its own figures",
    "common_namespace": "namespace of the tables that all countries share",
    "appearances_table": "name of the table of listing counts",
    "audits_dir": "output folder of load_audit_reports, to read in place of the raw reports",
    "warehouse_dir": "folder of the stored tables; given one, a report reads its origins there",
    "output_dir": "folder for the job's files and progress",
    "model_dir": "folder of the stored model's versions",
    "files_per_batch": "most files to take in one batch",
}


def main(argv: Sequence[str] | None = None, areas: JobsByArea = JOBS_BY_AREA) -> int:
    """Run one job and print or save its result."""
    args = _build_parser(areas).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = _index_jobs_by_name(areas)[args.job]
    try:
        options = _read_config(args.config, areas) | vars(args)
        job_kwargs = {
            name: options[name] for name in _get_job_parameters(job) if name in options
        }
        spark = open_session()
        output_root = args.output_root or _resolve_output_root(spark, args.folder)
        with session_settings(spark, {OUTPUT_DIR_SETTING: output_root}):
            result = job(spark, args.folder, **job_kwargs)
    except WebvaneError as error:
        print(f"webvane: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.save(args.save, args.format, header=True, ignoreNullFields=False)
    else:
        result.show(args.show, truncate=False)
    return 0


def _resolve_output_root(spark: SparkSession, data_dir: str) -> str:
    """Return the session's output root, or a per-dataset warehouse path to keep outputs separate."""
    input_path = Files(spark).absolute(data_dir)
    dataset_id = (
        f"{safe_name(Path(input_path).name)}-{zlib.crc32(input_path.encode()):08x}"
    )
    default_root = f"{spark.conf.get('spark.sql.warehouse.dir')}/webvane/{dataset_id}"
    return spark.conf.get(OUTPUT_DIR_SETTING, default_root)


def _index_jobs_by_name(areas: JobsByArea) -> dict[str, Callable]:
    return {job.__name__: job for jobs in areas.values() for job in jobs}


def _build_parser(areas: JobsByArea) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "webvane", epilog=_format_job_list(areas), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job",
        metavar="JOB",
        required=True,
        help="one of those below; try JOB --help",
    )
    for name, job in _index_jobs_by_name(areas).items():
        command = subparsers.add_parser(
            name, description=inspect.getdoc(job), formatter_class=formatter
        )
        command.add_argument("folder", help="folder of the input")
        for parameter in _get_job_parameters(job).values():
            _add_option(command, parameter)
        command.add_argument(
            "--config", metavar="FILE", help="JSON file of values for the options"
        )
        command.add_argument(
            "--output-root", metavar="FOLDER", help="holds the folders not given"
        )
        command.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write all rows to this new folder"
        )
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser


def _format_job_list(areas: JobsByArea) -> str:
    lines = []
    for area, jobs in areas.items():
        lines += ["", f"{area}:"]
        lines += (
            f"  {job.__name__}\n      {inspect.getdoc(job).splitlines()[0]}"
            for job in jobs
        )
    return "\n".join(lines)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option that stays unset if omitted, so the config file or job default applies."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {"type": param_type}
    help_text = _HELP.get(parameter.name, "")
    if parameter.default is not None:
        help_text += f" (default: {parameter.default})"
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(
        flag, default=argparse.SUPPRESS, help=help_text.strip() or None, **kwargs
    )


def _read_config(path: str | None, areas: JobsByArea) -> dict:
    """Read and validate the JSON config shared by all jobs. Each job uses only its own parameters."""
    if path is None:
        return {}
    try:
        config = dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise WebvaneError(f"Cannot read a JSON object from {path}: {error}") from error
    known_keys = {
        name
        for job in _index_jobs_by_name(areas).values()
        for name in _get_job_parameters(job)
    }
    if unknown_keys := sorted(config.keys() - known_keys):
        raise WebvaneError(
            f"No job has the parameters {', '.join(unknown_keys)} given in {path}."
        )
    return config

"""Command-line interface. Each job is a subcommand whose options are the parameters of its function."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from beatledger.catalog import JOBS, TOPICS
from beatledger.session import build_session
from beatledger.streaming.runner import Pace


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text("utf-8"))


def _named_path(text: str) -> tuple[str, str]:
    name, separator, path = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=PATH")
    return name, path


_IMPORT_OPTION_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"nargs": "+", "type": int},
    "Manifest": {"type": _read_json, "metavar": "JSON_FILE"},
    "AgeBands": _IMPORT_OPTION_KWARGS,
    "AgeClassifier": _IMPORT_OPTION_KWARGS,
    "Callable": _IMPORT_OPTION_KWARGS,
    "Callable[[str], None]": _IMPORT_OPTION_KWARGS,
}


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        if name == "data":
            source_group = parser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--data",
                metavar="FOLDER",
                help="folder of files named after their tables",
            )
            source_group.add_argument(
                "--tables", type=_named_path, nargs="+", metavar="NAME=PATH"
            )
        elif name == "pace":
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval",
                help="keep watching for files, for example every '5 minutes'",
            )
        else:
            required = parameter.default is parameter.empty
            help_text = (
                None
                if required or parameter.default is None
                else "default: %(default)s"
            )
            option_kwargs = _OPTION_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                required=required,
                default=parameter.default,
                help=help_text,
                **option_kwargs,
            )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="also write the result to this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: 20",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    job_listing = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__:32} {job.__doc__.splitlines()[0]}" for job in jobs),
            ]
        )
        for topic, jobs in TOPICS.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="beatledger", epilog=job_listing, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="one of the jobs below"
    )
    for name, job in JOBS.items():
        _add_options(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    if table_paths := options.pop("tables", None):
        options["data"] = dict(table_paths)
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    spark = build_session(f"beatledger {job_name}")
    result_df = JOBS[job_name](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if num_rows:
        result_df.show(num_rows, truncate=80)

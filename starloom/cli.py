"""Command-line interface: `starloom <job> <location> [--option value ...]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

import starloom
from starloom.functions.csv_text import CHARSETS
from starloom.loads.tasks import UnknownRun
from starloom.plans import intake, loads, models, quality, reports, streams
from starloom.session import build_session
from starloom.sources.inputs import CHARSET_SETTING
from starloom.storage.versions import ConcurrentChange
from starloom.storage.warehouse import LoadRefused


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all runnable jobs, keyed by name."""
    return {
        name: job
        for module in (intake, loads, reports, quality, models, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("location", help="CSV files, a folder of tables or a warehouse")
    common.add_argument("--charset", choices=CHARSETS, help="of export CSV files")
    common.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    common.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )

    parser = argparse.ArgumentParser(prog="starloom", description=starloom.__doc__)
    commands = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in get_jobs().items():
        help_text = job.__doc__
        command = commands.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        for option in list(inspect.signature(job, eval_str=True).parameters.values())[
            2:
        ]:
            option_type, *_ = get_args(option.annotation) or [option.annotation]
            flag = "--" + option.name.replace("_", "-")
            command.add_argument(
                flag, type=option_type, default=option.default, help="(%(default)s)"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with a short error message on a missing input or a rejected load."""
    options = vars(_build_parser().parse_args(argv))
    job_name, charset, num_rows, output_path = (
        options.pop(name) for name in ("job", "charset", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(starloom.__name__).setLevel(logging.INFO)
    spark = build_session({CHARSET_SETTING: charset} if charset else None)
    try:
        result_df = get_jobs()[job_name](spark, **options)
    except (FileNotFoundError, LoadRefused, ConcurrentChange, UnknownRun) as error:
        raise SystemExit(f"{job_name}: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)

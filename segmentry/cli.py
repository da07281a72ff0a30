"""Run any job from the command line: ``python -m segmentry JOB DATA_DIR OUTPUT_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from segmentry import plans, streaming
from segmentry.session import build_session
from segmentry.sources.storage import OutputFolder


def discover_jobs() -> dict[str, Callable]:
    """Collect the ``JOBS`` of every module in ``plans`` and ``streaming``, keyed by job name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job's keyword parameter as a command-line option."""
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    is_sequence = typing.get_origin(arg_type) is Sequence
    arg_type = typing.get_args(arg_type)[0] if is_sequence else arg_type
    required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=datetime.fromisoformat if arg_type is datetime else arg_type,
        nargs="+" if is_sequence else None,
        required=required,
        default=parameter.default,
        help=None if required else "default: %(default)r",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="segmentry", description="Customer segmentation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.add_argument("data_dir", help="the folder of the shop's tables")
        subparser.add_argument(
            "output_dir", help="the folder in which the job stores its tables"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "data_dir", "output_dir")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("segmentry").setLevel(logging.INFO)
    spark = build_session()
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output_dir, **options)
    else:
        result = OutputFolder(spark, output_dir).write(
            job.__name__, job(spark, data_dir, **options)
        )
    result.show()

"""Run a job from the command line: ``python -m headroom JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType

from headroom import catalog
from headroom.errors import DataQualityError, MissingInputError
from headroom.session import start_session

_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` keyword arguments from a job parameter's annotation and default."""
    arg_type = parameter.annotation
    kwargs = {"default": parameter.default}
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is not None:
        kwargs["help"] = "default: %(default)s"
    if typing.get_origin(arg_type) not in (None, UnionType):
        kwargs["nargs"] = "*"
    arg_type = (typing.get_args(arg_type) or [arg_type])[0]
    return kwargs | {"type": _PARSERS.get(arg_type, arg_type)}


def build_parser(jobs: dict[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build the CLI parser, with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="headroom", description="Housing readiness jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or catalog.jobs()).items():
        subparser = subparsers.add_parser(
            name, help=catalog.get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result", help="write the result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headroom").setLevel(logging.INFO)
    try:
        result_df = job(start_session(options.pop("master")), **options)
    except (MissingInputError, DataQualityError) as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

"""Command-line interface: ``python -m barloom JOB --tables DIR --output DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from barloom.catalog import get_all_jobs
from barloom.operators.seats import read_experts
from barloom.rules import DEFAULT_RULES, TradingRules
from barloom.session import session_builder
from barloom.sinks.output import Output
from barloom.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it does not write its own tables, save the DataFrame it returns as ``result``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)

    spark = session_builder(f"barloom {args.job.__name__}").getOrCreate()
    job_kwargs = _get_job_kwargs(args)
    if getattr(args, "experts_file", None):
        default_experts = inspect.signature(args.job).parameters["seats"].default
        job_kwargs["seats"] = default_experts.plus(
            *read_experts(spark, args.experts_file)
        )
    result_df = args.job(spark, args.tables_dir, **job_kwargs)
    if "output_dir" not in job_kwargs:
        result_df = Output(spark, args.output_dir).save("result", result_df)
    if args.show:
        result_df.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Market-signal analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--tables", dest="tables_dir", required=True, help="the folder of input tables"
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        required=True,
        help="this job's own output folder",
    )
    parser.add_argument(
        "--show", type=int, default=0, metavar="N", help="print N rows of the result"
    )
    parameters = inspect.signature(job).parameters
    if "model_dir" in parameters:
        parser.add_argument(
            "--model",
            dest="model_dir",
            help="the output folder of the job that fitted the model",
        )
    if "training_set_dir" in parameters:
        parser.add_argument(
            "--training-set",
            dest="training_set_dir",
            help="the output folder that holds it",
        )
    if "seats" in parameters:
        parser.add_argument(
            "--experts",
            dest="experts_file",
            help="a JSON file of further experts to seat",
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running; default: stop when caught up",
        )
        parser.add_argument(
            "--set-aside-late",
            action="store_true",
            help="go on without rows that come too late",
        )

    defaults = {name: parameter.default for name, parameter in parameters.items()}
    if "rules" in parameters and isinstance(defaults["rules"], TradingRules):
        defaults |= vars(defaults["rules"])
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        help_text = "default: %(default)s"
        if isinstance(default, bool):
            parser.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        elif isinstance(default, (int, float, str)):
            parser.add_argument(
                flag, type=type(default), default=default, help=help_text
            )
        elif isinstance(default, tuple) and isinstance(default[0], int):
            parser.add_argument(
                flag, type=int, nargs="+", default=default, help=help_text
            )


def _get_job_kwargs(args: argparse.Namespace) -> dict:
    """Build the job's keyword arguments from the parsed command-line arguments."""
    arg_values = vars(args)
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: arg_values[name]
        for name in parameters
        if name in arg_values and name != "tables_dir"
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(
            args.files_per_batch, args.poll_seconds, args.set_aside_late
        )
    rule_overrides = {
        field.name: arg_values[field.name]
        for field in fields(TradingRules)
        if field.name in arg_values
    }
    if rule_overrides:
        job_kwargs["rules"] = replace(DEFAULT_RULES, **rule_overrides)
    return job_kwargs

"""Command-line interface: ``liftwright JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from liftwright.features.table import read_feature_list
from liftwright.models.boosting import Boosting
from liftwright.plans import (
    campaign,
    compaction,
    experiment,
    exploration,
    features,
    inspection,
    loading,
    purchases,
    scoring,
    selection,
    targeting,
    upkeep,
    validation,
)
from liftwright.session import SESSION_SETTINGS
from liftwright.streaming import campaign as campaign_streams
from liftwright.streaming import ingest
from liftwright.streaming import purchases as purchase_streams

_JOB_MODULES = (
    campaign,
    experiment,
    loading,
    inspection,
    compaction,
    purchases,
    exploration,
    features,
    upkeep,
    targeting,
    validation,
    selection,
    scoring,
    ingest,
    purchase_streams,
    campaign_streams,
)


def _key_value_parser(parse_value: Callable[[str], object]) -> Callable[[str], dict]:
    """Return a parser for ``name=value;name=value`` strings."""

    def parse_pairs(text: str) -> dict:
        return {
            name.strip(): parse_value(value)
            for name, value in (entry.split("=", 1) for entry in text.split(";"))
        }

    return parse_pairs


# Job parameters exposed as CLI options, mapped to their parser and help text.
_OPTIONS = {
    "output_dir": (str, "folder for what the job stores"),
    "model_dir": (str, "folder that holds the saved models"),
    "stamp": (str, "stamp of the run that saved the models, such as 2019-03-26-09"),
    "run_time": (datetime.fromisoformat, "time that stamps the outputs (default: now)"),
    "cutoff": (datetime.fromisoformat, "start of the recent window"),
    "rate": (float, "share of the clients to contact"),
    "limit": (int, "number of rows"),
    "batches": (int, "number of steps in which to apply the files"),
    "tree_counts": (
        lambda text: [int(count) for count in text.split(",")],
        "tree counts, separated by commas",
    ),
    "features": (lambda text: text.split(","), "features to use, separated by commas"),
    "grid": (
        _key_value_parser(lambda text: json.loads(f"[{text}]")),
        "settings to try, such as 'max_depth=4,5;row_share=0.5'",
    ),
    "prefix": (str, "start of the score file's name"),
    "schemas": (
        _key_value_parser(str),
        "other columns for inputs, such as 'products=product_id string, name string'",
    ),
    "line_breaks": (
        _key_value_parser(json.loads),
        "whether quoted fields span lines, such as 'purchases=false;products=true'",
    ),
    "every": (
        str,
        "keep running and look for new files at this interval, such as '1 minute'",
    ),
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    arguments = vars(_build_parser(discover_jobs(modules)).parse_args(argv))
    job = discover_jobs(modules)[arguments.pop("job")]
    input_dir = arguments.pop("folder")
    result_path = arguments.pop("result", None)
    overrides = {
        field.name: arguments.pop(field.name)
        for field in fields(Boosting)
        if field.name in arguments
    }
    if overrides:
        arguments["settings"] = replace(
            inspect.signature(job).parameters["settings"].default, **overrides
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("liftwright").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"liftwright {job.__name__}")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    if "features_from" in arguments:
        arguments["features"] = read_feature_list(spark, arguments.pop("features_from"))
    result = job(spark, input_dir, **arguments)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)


def _build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="liftwright", description="Run one Spark job on a folder of inputs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=doc, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("folder", help="folder of the inputs")
        subparser.add_argument(
            "--result", help="write the returned table to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if isinstance(parameter.default, Boosting):
        for field in fields(Boosting):
            default = getattr(parameter.default, field.name)
            parser.add_argument(
                _to_cli_flag(field.name),
                type=field.type,
                help=f"learner setting (default: {default})",
            )
    elif parameter.name in _OPTIONS:
        parse_value, help_text = _OPTIONS[parameter.name]
        kwargs = {"default": datetime.now()} if parameter.name == "run_time" else {}
        # Without an explicit output_dir, outputs would expire with the checkpoints and a stopped job could not resume.
        required = parameter.name == "output_dir" or (
            parameter.default is parameter.empty and not kwargs
        )
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=parse_value,
            help=help_text,
            required=required,
            **kwargs,
        )
    if parameter.name == "features":
        parser.add_argument(
            "--features-from",
            help="a stored list: a .txt file, kept features or a feature order",
        )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")

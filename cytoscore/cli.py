"""Command-line interface with one subcommand per job and one for running predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cytoscore.models.bundles import ModelBundle
from cytoscore.plans import (
    compact,
    confirm,
    explore,
    ingest,
    predict,
    retrain,
    score,
    stages,
    train,
    workflow,
)
from cytoscore.queries.catalog import all_queries
from cytoscore.spec import BIOPSY_SPEC, Settings, TableSpec
from cytoscore.streaming import monitors, serving
from cytoscore.streaming.runner import TriggerConfig

MAX_DISPLAY_ROWS = 40

JOBS: dict[str, Callable] = {
    "ingest": ingest.load_labeled_table,
    "explore": explore.explore_dataset,
    "train": train.train_evaluate_save,
    "predict": predict.predict_with_saved_bundle,
    "train-compact": compact.train_compact_forest,
    "show-card": compact.show_saved_card,
    "run-all": stages.run_all_stages,
    "workflow": workflow.run_workflow,
    "score": score.score_requests_to_table,
    "score-records": score.score_named_records_to_table,
    "score-form": score.score_form_entries_to_table,
    "confirm": confirm.merge_confirmed_diagnoses,
    "retrain": retrain.retrain_with_confirmations,
    "serve-requests": serving.score_request_stream,
    "serve-form": serving.serve_form_entries,
    "serve-scenarios": serving.score_scenario_stream,
    "track-profile": monitors.track_feature_profile,
    "track-flags": monitors.track_daily_flags,
    "track-confusion": monitors.track_confusion_matrix,
}

# Job parameters with these names become positional CLI arguments.
PATH_HELP = {
    "table": "the labelled table (Parquet)",
    "source": "the folder in which Parquet files arrive",
    "requests": "the score requests (Parquet)",
    "named_records": "the records of name and value pairs (Parquet)",
    "entries": "the form entries (Parquet)",
    "confirmations": "the confirmed diagnoses (Parquet)",
    "model_dir": "the folder of the model bundle",
    "model_path": "a model bundle, or the table of a linear model or a forest",
    "out_dir": "the folder for the results",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cytoscore").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cytoscore {arguments.command}").getOrCreate()
    handler = _run_query if arguments.command == "query" else _run_job
    try:
        _show_result(spark, handler(spark, arguments))
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"error: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cytoscore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            _add_arguments(subparser, parameter)

    queries = all_queries()
    subparser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a data folder.",
        epilog="\n".join(
            f"{name}: {_docstring_summary(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    subparser.add_argument(
        "data_dir", help="the folder with one <table>.parquet per input table"
    )
    subparser.add_argument(
        "--out", help="write the whole result to this new Parquet table"
    )
    subparser.add_argument(
        "--rejects", help="the folder for the records that the query rejects"
    )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, parameter: str) -> None:
    match parameter:
        case "settings":
            for field in fields(Settings):
                option = f"--{field.name.replace('_', '-')}"
                default = field.default
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
        case "spec":
            spec_group = subparser.add_argument_group("another table than the biopsies")
            spec_group.add_argument("--id-column", default=BIOPSY_SPEC.id_column)
            spec_group.add_argument("--label-column", default=BIOPSY_SPEC.label_column)
            for option, default, help_text in (
                (
                    "--features",
                    BIOPSY_SPEC.features,
                    "the numeric columns to learn from",
                ),
                (
                    "--class-names",
                    BIOPSY_SPEC.class_names,
                    "the names of the labels 0, 1, ...",
                ),
            ):
                spec_group.add_argument(
                    option,
                    type=_parse_names,
                    default=default,
                    metavar="A,B,...",
                    help=help_text,
                )
            spec_group.add_argument(
                "--critical-label",
                type=int,
                default=0,
                help="the label that must not be missed",
            )
        case "adopt_newest":
            subparser.add_argument(
                "--adopt-newest",
                action="store_true",
                help="change to the newest saved model",
            )
        case "pace":
            subparser.add_argument(
                "--interval", help="keep running at this pace, e.g. '1 minute'"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
            )
            subparser.add_argument(
                "--retention",
                type=int,
                default=TriggerConfig.retention,
                help="versions to keep readable",
            )
        case "overrides":
            subparser.add_argument(
                "--set",
                dest="overrides",
                type=_parse_override,
                action="append",
                default=[],
                metavar="FEATURE=VALUE",
                help="change one measurement of the custom record",
            )
        case "stop_after":
            subparser.add_argument("--stop-after", choices=stages.STAGES)
        case "period":
            subparser.add_argument(
                "--period", choices=confirm.PERIODS, default="quarter"
            )
        case _:
            subparser.add_argument(parameter, help=PATH_HELP[parameter])


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> object:
    job, options = JOBS[arguments.command], vars(arguments)
    config_types = {"settings": Settings, "pace": TriggerConfig, "spec": TableSpec}
    kwargs = {}
    for name in list(inspect.signature(job).parameters)[1:]:
        if name in config_types:
            kwargs[name] = config_types[name](
                *(options[field.name] for field in fields(config_types[name]))
            )
        else:
            kwargs[name] = dict(options[name]) if name == "overrides" else options[name]
    return job(spark, **kwargs)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query, kwargs = all_queries()[arguments.name], {}
    if arguments.rejects is not None:
        if "rejects_dir" not in inspect.signature(query).parameters:
            raise ValueError(f"{arguments.name} writes no table of rejects")
        kwargs["rejects_dir"] = arguments.rejects
    result_df = query(spark, arguments.data_dir, **kwargs)
    if arguments.out is None:
        return result_df
    result_df.write.parquet(arguments.out)
    return spark.read.parquet(arguments.out)


def _show_result(spark: SparkSession, result: object) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case ModelBundle():
            _show_result(spark, result.card.to_table(spark))
        case Mapping():
            for name, table in result.items():
                print(name)
                _show_result(spark, table)
        case DataFrame():
            result.show(MAX_DISPLAY_ROWS, truncate=40)


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split(","))


def _parse_override(text: str) -> tuple[str, float]:
    feature, _, value = text.partition("=")
    return feature, float(value)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")

"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import shlex
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coldframe.jobs import (
    incremental,
    ingestion,
    maintenance,
    monitoring,
    serving,
    training,
    validation,
)
from coldframe.plans import daily, experiment, refresh
from coldframe.queries.catalog import run_query
from coldframe.session import build_session
from coldframe.sources.model_store import ModelAddress
from coldframe.streaming import ingestion as stream_ingestion
from coldframe.streaming import labelling as stream_labelling
from coldframe.streaming import monitoring as stream_monitoring
from coldframe.streaming import serving as stream_serving
from coldframe.streaming import training as stream_training

JOBS = (
    ingestion.collect,
    ingestion.process,
    ingestion.ingest_csv,
    incremental.append_unseen,
    incremental.append_since_marks,
    incremental.upsert,
    maintenance.compact,
    maintenance.list_superseded,
    training.train,
    training.train_on_unseen,
    training.train_repeatably,
    training.train_in_lockstep,
    training.train_as_workers,
    training.train_resumably,
    training.choose_learning_rate,
    training.retrain_weekly,
    validation.validate,
    validation.record_metrics,
    validation.release,
    validation.deploy,
    serving.score,
    serving.score_deployed,
    serving.answer_requests,
    monitoring.report_drift,
    monitoring.alert_on_episodes,
    monitoring.store_profile,
    monitoring.store_summary,
    monitoring.check_against_summary,
    refresh.refresh_lake,
    experiment.train_and_validate,
    experiment.serve_from_csv,
    daily.run_daily,
    stream_ingestion.process_arrivals,
    stream_ingestion.ingest_csv_arrivals,
    stream_ingestion.upsert_arrivals,
    stream_labelling.pair_arrivals,
    stream_training.train_on_arrivals,
    stream_serving.answer_arrivals,
    stream_serving.answer_with_deployed,
    stream_serving.answer_following_deployments,
    stream_monitoring.watch_accuracy,
    stream_monitoring.watch_request_drift,
    stream_monitoring.count_traffic,
    run_query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in its own Spark session. Arguments are validated before Spark starts."""
    job = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(__package__) as spark:
        result = job(spark)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(truncate=60)
        else:
            print(result)


def parse(argv: Sequence[str] | None) -> Callable[[SparkSession], Any]:
    """Parse CLI arguments into a callable that runs the selected job on a Spark session.

    ``@FILE`` expands to the arguments in that file.
    """
    parser = argparse.ArgumentParser(__package__, fromfile_prefix_chars="@")
    parser.convert_arg_line_to_args = shlex.split
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        name = _to_kebab_case(job.__name__)
        summary = docstring.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    args = parser.parse_args(argv)
    kwargs = _build_kwargs(args.job, args)
    return lambda spark: args.job(spark, **kwargs)


def _add_options(
    parser: argparse.ArgumentParser, target: Callable, defaults: Any = None
) -> None:
    for parameter in _get_cli_parameters(target):
        default = getattr(defaults, parameter.name, parameter.default)
        if _is_option_group(parameter.annotation):
            _add_options(parser, parameter.annotation, default)
            continue
        if parameter.annotation is bool:
            parser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", action="store_true"
            )
            continue
        required = default is parameter.empty
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            type=_get_type_converter(parameter.annotation),
            required=required,
            default=None if required else default,
            help=None if required or default is None else "default: %(default)s",
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, Any]:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, args))
            if _is_option_group(parameter.annotation)
            else getattr(args, parameter.name)
        )
        for parameter in _get_cli_parameters(target)
    }


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    ]


def _is_option_group(annotation: Any) -> bool:
    """Check whether the type is a config dataclass (e.g. a schedule) with one option per field."""
    return is_dataclass(annotation) and annotation is not ModelAddress


def _get_type_converter(annotation: Any) -> Callable[[str], Any]:
    if get_origin(annotation) is UnionType:
        return _get_type_converter(get_args(annotation)[0])
    if get_origin(annotation) is tuple:
        return lambda text: tuple(
            map(_get_type_converter(get_args(annotation)[0]), text.split(","))
        )
    return {ModelAddress: ModelAddress.parse, datetime: _instant}.get(
        annotation, annotation
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

"""The command line: one subcommand per job, with the job's parameters as its arguments."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from loadloom.jobs import (
    buildings,
    catalogued_units,
    collection,
    forecasts,
    preparation,
    reports,
    streams,
    studies,
)
from loadloom.session import build_session

JOBS: tuple[Callable[..., DataFrame], ...] = (
    collection.export_hourly_history,
    collection.export_minute_history,
    collection.ingest_weather,
    collection.ingest_unit_energy,
    collection.upsert_hourly_history,
    preparation.clean_minute_files,
    preparation.clean_hourly_files,
    preparation.check_raw_files,
    preparation.store_readings,
    preparation.merge_minute_temperature,
    preparation.merge_hourly_temperature,
    reports.quality_report,
    reports.dataset_overview,
    reports.meter_load_report,
    reports.fleet_load_report,
    reports.fleet_load_patterns,
    forecasts.train_peak_models,
    forecasts.predict_peaks,
    forecasts.backtest_warnings,
    forecasts.robust_forecast,
    forecasts.forecast_from_files,
    forecasts.collect_to_forecast,
    studies.day_ahead_study,
    studies.multiscale_study,
    buildings.export_energy_links,
    buildings.export_link_matrix,
    buildings.export_data_ranges,
    buildings.unit_usage_report,
    buildings.building_series,
    catalogued_units.validate_catalogs,
    catalogued_units.unit_variability,
    catalogued_units.unit_rolling_variability,
    catalogued_units.export_named_units,
    streams.run_stream,
)

_ARG_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
    program: str = "loadloom",
    purpose: str = "Meter and building energy analytics.",
) -> argparse.ArgumentParser:
    """Describe every job by its signature and docstring."""
    parser = argparse.ArgumentParser(
        prog=program,
        description=f"{purpose} @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        text = inspect.getdoc(job).replace("``", "")
        summary = text.splitlines()[0]
        command = commands.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=text
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--show", type=int, default=10, help="result rows to print"
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(command, field.name, field.type, default)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
            else:
                command.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the :data:`JOBS`."""
    run_job(build_parser(), argv, spark)


def run_job(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run the job that the arguments name, and print the first rows of its result."""
    given = vars(parser.parse_args(argv))
    job = given["job"]

    def value(parameter: inspect.Parameter) -> Any:
        if not is_dataclass(parameter.default):
            return given[parameter.name]
        chosen = {field.name: given[field.name] for field in fields(parameter.default)}
        return replace(parameter.default, **chosen)

    arguments = {
        parameter.name: value(parameter) for parameter in _get_job_parameters(job)
    }
    result = job(spark or build_session(f"loadloom {job.__name__}"), **arguments)
    if given["show"]:
        result.show(given["show"], truncate=40)


class _Pairs(argparse.Action):
    """Reads arguments of the form ``OLD=NEW`` into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes pairs of the form {self.metavar}")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        p for name, p in inspect.signature(job).parameters.items() if name != "spark"
    ]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    alternatives = get_args(annotation)
    kind = alternatives[0] if type(None) in alternatives else annotation
    if kind is bool:
        style = {"action": argparse.BooleanOptionalAction}
    elif kind == list[str]:
        style = {"nargs": "+"}
    elif kind == dict[str, str]:
        style = {"nargs": "+", "metavar": "OLD=NEW", "action": _Pairs}
    else:
        style = {"type": _ARG_PARSERS.get(kind, str)}
    if default is inspect.Parameter.empty:
        command.add_argument(f"--{_to_kebab_case(name)}", required=True, **style)
    else:
        command.add_argument(
            f"--{_to_kebab_case(name)}", default=default, help="[%(default)s]", **style
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

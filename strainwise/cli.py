"""Command-line interface with one subcommand per batch or streaming job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from strainwise.functions.distance import EditCosts
from strainwise.jobs import comparison, staging
from strainwise.streaming import matches, monitoring, sequencer
from strainwise.streaming.sinks import Pace

JOBS = (
    comparison.classify_directories,
    comparison.classify_records,
    comparison.find_closest_samples,
    comparison.find_closest_staged,
    comparison.compare_with_strains,
    comparison.check_panel,
    comparison.classify_store,
    comparison.fit_panel_model,
    comparison.fit_tuned_model,
    comparison.classify_with_model,
    comparison.update_panel,
    comparison.export_groups,
    staging.stage_sequences,
    staging.stage_lines,
    staging.stage_new_files,
    staging.quarantine_bad_files,
    staging.merge_revisions,
    staging.import_records,
    staging.stage_annotations,
    staging.export_table,
)
STREAMS = (
    sequencer.classify_arriving_files,
    sequencer.track_closest_samples,
    sequencer.track_sequencer_directory,
    sequencer.stage_arriving_files,
    matches.apply_panel_model,
    matches.judge_early_or_late,
    matches.classify_arriving_lines,
    matches.follow_revisions,
    matches.pair_with_reports,
    monitoring.count_groups_daily,
    monitoring.alert_on_novel_sequences,
    monitoring.summarise_runs,
)


def whole_numbers(text: str) -> list[int]:
    """Parse a comma-separated list of integers, such as ``1,2``."""
    return [int(number) for number in text.split(",")]


def edit_costs(text: str) -> EditCosts:
    """Parse comma-separated insertion, deletion and substitution costs, such as ``2,3,4``."""
    insertion, deletion, substitution = whole_numbers(text)
    return EditCosts(insertion, deletion, substitution)


OPTION_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "Sequence[int]": whole_numbers,
    "EditCosts": edit_costs,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand from its job's name, docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="strainwise", description="Match samples with knowns."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in (*JOBS, *STREAMS):
        name = job.__name__.replace("_", "-")
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif isinstance(parameter.default, Pace):
        parser.add_argument(
            "--files-per-trigger", type=int, default=Pace.files_per_trigger
        )
        parser.add_argument(
            "--drain", action="store_true", help="stop when nothing is left"
        )
    else:
        convert = OPTION_PARSERS[parameter.annotation.removesuffix(" | None")]
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(flag, type=convert, default=parameter.default)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job with the default Spark configuration and show a preview of its result."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    job = arguments.pop("job")
    spark = SparkSession.builder.getOrCreate()
    if job in STREAMS:
        trigger_config = Pace(
            arguments.pop("files_per_trigger"), arguments.pop("drain")
        )
        result = job(spark, pace=trigger_config, **arguments).wait()
    else:
        result = job(spark, **arguments)
    result.show(truncate=40)

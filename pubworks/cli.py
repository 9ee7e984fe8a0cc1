"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import datetime
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pubworks.jobs import (
    enrichment,
    harvest,
    ingest,
    master,
    snapshots,
    tagging,
    vocabulary,
)
from pubworks.jobs.dashboard import export_dashboard
from pubworks.jobs.refresh import refresh_master
from pubworks.operators.calls import Service
from pubworks.queries.catalog import run_query
from pubworks.session import build_session
from pubworks.streaming import crawl, exports, replies
from pubworks.streaming.base import StreamJob

COMMANDS: dict[str, Callable] = {
    "refresh": refresh_master,
    "merge": master.merge_master,
    "export-master": master.export_master,
    "export-dashboard": export_dashboard,
    "list-authors": master.list_article_authors,
    "blank-early-dates": master.blank_early_dates,
    "hide-serials": master.hide_serials,
    "hide-listed": master.hide_listed,
    "upsert-metrics": master.upsert_metrics,
    "upsert-scrape": master.upsert_scrape,
    "load-attention-history": ingest.load_attention_history,
    "take-snapshots": snapshots.take_monthly_snapshots,
    "take-snapshot": snapshots.take_snapshot,
    "restore-snapshot": snapshots.restore_snapshot,
    "ingest-export": ingest.ingest_export,
    "ingest-attention": ingest.ingest_attention,
    "validate-export": ingest.validate_export,
    "estimate-cost": enrichment.estimate_tagging_cost,
    "fill-keywords": enrichment.fill_keywords,
    "clean-titles": enrichment.clean_titles,
    "annotate-export": enrichment.annotate_export,
    "extract-keywords": enrichment.extract_keywords,
    "reshape-keywords": enrichment.reshape_keywords,
    "write-requests": enrichment.write_requests,
    "write-open-requests": enrichment.write_open_requests,
    "send-requests": enrichment.send_requests,
    "train-tagger": tagging.train_tagger,
    "propose-keywords": tagging.propose_keywords,
    "harvest": harvest.harvest_dataset,
    "harvest-directory": harvest.harvest_directory,
    "harvest-scopus": harvest.harvest_scopus,
    "harvest-orcid": harvest.harvest_orcid,
    "harvest-scholar": harvest.harvest_scholar,
    "harvest-names": harvest.harvest_name_list,
    "list-refetches": harvest.list_refetches,
    "combine": harvest.combine_harvests,
    "consolidate": harvest.consolidate_sources,
    "standardize-names": harvest.standardize_names,
    "load-vocabulary": vocabulary.load_vocabulary,
    "report-categories": vocabulary.report_categories,
    "stream-master": exports.MasterAppend,
    "stream-attention": exports.AttentionUpsert,
    "stream-keyword-counts": exports.KeywordCounts,
    "stream-replies": replies.ReplyResults,
    "stream-health": crawl.HarvestHealth,
    "stream-sessions": crawl.FetchSessions,
    "stream-papers": crawl.PapersLanding,
    "stream-abstracts": crawl.AbstractPairing,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    interval = options.pop("interval", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pubworks").setLevel(logging.INFO)
    result = command(spark or build_session(), **options)
    if isinstance(result, StreamJob):
        result.start(interval).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from each command's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="pubworks", description="Publication data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for param in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_argument_options(param)
            )
        if inspect.isclass(command):
            subparser.add_argument(
                "--interval", help="keep running, with a batch every '5 minutes'"
            )
    return parser


def load_service(name: str) -> Service:
    """Resolve `module:name` to a `Service`, wrapping a plain (task, text) function if needed."""
    resolved = pkgutil.resolve_name(name)
    return resolved if isinstance(resolved, Service) else Service(resolved)


def _argument_options(param: inspect.Parameter) -> dict:
    kwargs = {"required": param.default is param.empty, "default": param.default}
    if param.annotation is bool:
        return kwargs | {"action": "store_true"}
    if typing.get_origin(param.annotation) is Sequence:
        return kwargs | {"nargs": "+"}
    parsers = {
        int: int,
        datetime.date: datetime.date.fromisoformat,
        Service: load_service,
    }
    param_type, *_ = typing.get_args(param.annotation) or [param.annotation]
    return kwargs | {"type": parsers.get(param_type, str)}

"""Command-line interface with one subcommand per job. Jobs print their reports as JSON."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.models.encoders import HASHED_WORDS, Encoder
from leadloom.models.language import Model, RecordedReplies
from leadloom.models.services import Service
from leadloom.operators import search
from leadloom.operators.context import Retriever
from leadloom.plans import (
    crm_sync,
    dispatch,
    full_run,
    index,
    ingest,
    mart,
    merge,
    route,
    score,
)
from leadloom.queries.settings import WEBHOOK_SECRET, get_webhook_secret, parse_time
from leadloom.session import build_session
from leadloom.sources.dataset import read_table, stream_table
from leadloom.sources.warehouse import TABLE_SPECS, Warehouse
from leadloom.streaming import activity, requests, updates

log = logging.getLogger("leadloom")

Arguments = argparse.Namespace

STREAMS = (
    "requests",
    "actions",
    "deliveries",
    "replies",
    "signal-health",
    "lead-state",
    "bursts",
)


def _importable_option(expected_type: type, prefix: str = "") -> dict:
    """Return argparse settings for an option that names an importable object of `expected_type`."""

    def resolve(name: str) -> object:
        try:
            obj = pkgutil.resolve_name(prefix + name)
        except (ImportError, AttributeError, ValueError) as exc:
            raise argparse.ArgumentTypeError(str(exc)) from exc
        if not isinstance(obj, expected_type):
            raise argparse.ArgumentTypeError(f"{name} is no {expected_type.__name__}")
        return obj

    return {"type": resolve, "metavar": "MODULE:NAME"}


OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "the folder of the tables that the jobs write",
    },
    "--data": {
        "default": ".",
        "help": "the folder of input tables, by default the current one",
    },
    "--leads": {
        "help": "a folder of CSV exports, instead of the raw_leads input table"
    },
    "--lead-files": {
        "help": "a JSON file or folder of leads to score, instead of the loaded leads"
    },
    "--updates": {
        "required": True,
        "help": "a folder of CSV exports of new and changed leads",
    },
    "--transcripts": {
        "required": True,
        "help": "the folder of calls and email threads",
    },
    "--as-of": {
        "type": parse_time,
        "help": "the run time, by default now; give it again to resume a run",
    },
    "--encoder": {
        **_importable_option(Encoder),
        "default": HASHED_WORDS,
        "help": "the Encoder, by default the offline one",
    },
    "--judge": {
        **_importable_option(Model),
        "help": "the scoring model, by default the judge_replies input table",
    },
    "--analyst": {**_importable_option(Model), "help": "a model that summarises leads"},
    "--strategist": {
        **_importable_option(Model),
        "help": "a model that may overrule the route rules",
    },
    "--chat": {
        **_importable_option(Service),
        "required": True,
        "help": "the Service that posts an alert and returns its code",
    },
    "--crm": {
        **_importable_option(Service),
        "required": True,
        "help": "the Service that posts a lead's record, or raises",
    },
    "--rebuild": {"action": "store_true", "help": "start from an empty index"},
    "--min-score": {"type": int, "default": 0, "help": "the lowest score to route"},
    "--limit": {"type": int, "help": "take only so many"},
    "--lead": {"help": "only this lead id"},
    "--list-leads": {
        "action": "store_true",
        "help": "list the leads behind the passages",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '30 seconds'"
    },
    "--output": {"help": "a new folder to write the whole result to"},
    "query": {
        **_importable_option(Callable, "leadloom.queries."),
        "help": "such as leads:call_first_list",
    },
    "text": {"help": "what to search for"},
    "stream": {"choices": STREAMS},
    "table": {"choices": TABLE_SPECS, "metavar": "table"},
}


def _resolve_lead_source(warehouse: Warehouse, args: Arguments) -> str | DataFrame:
    return args.leads or read_table(warehouse.spark, args.data, "raw_leads")


def _resolve_judge_model(warehouse: Warehouse, args: Arguments) -> Model:
    return args.judge or RecordedReplies(
        read_table(warehouse.spark, args.data, "judge_replies")
    )


def _read_rep_pools(warehouse: Warehouse, args: Arguments) -> DataFrame:
    return read_table(warehouse.spark, args.data, "rep_pools")


def _read_required_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an upstream job's table, raising if it is missing. An empty result would hide a mistyped warehouse path."""
    if not warehouse[name].exists():
        raise FileNotFoundError(f"{warehouse.root} has no table {name} yet")
    return warehouse[name].read()


def _open_retriever(warehouse: Warehouse, args: Arguments) -> Retriever:
    _read_required_table(warehouse, "chunk_index")
    return index.open_retriever(warehouse, args.encoder)


def _run(warehouse: Warehouse, args: Arguments) -> dict:
    """Run all layers, from leads and transcripts to actions."""
    print(
        f"To resume this run, repeat the command with --as-of {args.as_of.isoformat()}",
        file=sys.stderr,
    )
    inputs = (
        _resolve_lead_source(warehouse, args),
        args.transcripts,
        _read_rep_pools(warehouse, args),
        _resolve_judge_model(warehouse, args),
    )
    return full_run.run_all_layers(
        warehouse, *inputs, args.as_of, args.encoder, args.analyst, args.strategist
    )


def _load(warehouse: Warehouse, args: Arguments) -> dict:
    """Load leads and transcripts."""
    return ingest.load_warehouse(
        warehouse, _resolve_lead_source(warehouse, args), args.transcripts, args.as_of
    )


def _mart(warehouse: Warehouse, args: Arguments) -> dict:
    """Rebuild the lead mart from the loaded leads."""
    return mart.refresh_mart(
        warehouse, _read_required_table(warehouse, "raw_leads"), args.as_of
    )


def _merge(warehouse: Warehouse, args: Arguments) -> dict:
    """Merge new and changed leads into the lead table and its mart, which start from the loaded leads."""
    if not warehouse["current_mart"].exists():
        merge.initialize_lead_table(
            warehouse, _read_required_table(warehouse, "raw_leads"), args.as_of
        )
    return merge.merge_updates(warehouse, args.updates, args.as_of)


def _index(warehouse: Warehouse, args: Arguments) -> dict:
    """Chunk and embed the transcripts and the loaded leads' notes."""
    raw_leads = _read_required_table(warehouse, "raw_leads")
    return index.build_index(
        warehouse, args.transcripts, raw_leads, args.as_of, args.encoder, args.rebuild
    )


def _score(warehouse: Warehouse, args: Arguments) -> dict:
    """Score the loaded leads, or those in JSON files."""
    scoring_args = (
        _open_retriever(warehouse, args),
        _resolve_judge_model(warehouse, args),
        args.as_of,
    )
    if args.lead_files:
        return score.score_lead_files(warehouse, args.lead_files, *scoring_args)
    return score.score_leads(
        warehouse, _read_required_table(warehouse, "leads_final"), *scoring_args
    )


def _route(warehouse: Warehouse, args: Arguments) -> dict:
    """Decide a route for the scored leads."""
    inputs = _read_required_table(warehouse, "lead_scores"), _open_retriever(
        warehouse, args
    )
    return route.route_leads(
        warehouse,
        *inputs,
        args.as_of,
        args.min_score,
        args.limit,
        args.analyst,
        args.strategist,
    )


def _dispatch(warehouse: Warehouse, args: Arguments) -> dict:
    """Act on the published routing decisions."""
    _read_required_table(warehouse, "routing_decisions")
    return dispatch.dispatch_decisions(warehouse, _read_rep_pools(warehouse, args))


def _send_alerts(warehouse: Warehouse, args: Arguments) -> dict:
    """Post the outbox's alerts that have not been posted yet."""
    _read_required_table(warehouse, "alert_outbox")
    return dispatch.deliver_alerts(warehouse, args.chat)


def _sync_crm(warehouse: Warehouse, args: Arguments) -> dict:
    """Post each lead's latest stage update to an outside CRM, if it has changed."""
    _read_required_table(warehouse, "crm_events")
    return crm_sync.sync_crm(warehouse, args.crm)


def _stream(warehouse: Warehouse, args: Arguments) -> dict:
    """Process what has arrived in an input table since the last time."""

    def read_stream(name: str) -> DataFrame:
        return stream_table(warehouse.spark, args.data, name)

    secret = get_webhook_secret(warehouse.spark)
    if args.stream == "requests" and not secret:
        log.warning(
            "%s is not set, so webhook signatures are not checked", WEBHOOK_SECRET
        )
    match args.stream:
        case "requests":
            job, *inputs = (
                requests.dispatch_requests,
                read_stream("inbound_requests"),
                _read_rep_pools(warehouse, args),
                secret,
            )
        case "actions":
            job, *inputs = (
                requests.dispatch_queue,
                read_stream("action_queue"),
                _read_rep_pools(warehouse, args),
            )
        case "deliveries":
            job, *inputs = (
                updates.index_deliveries,
                read_stream("transcript_files"),
                args.encoder,
            )
        case "replies":
            job, *inputs = (
                updates.score_replies,
                read_stream("judge_replies"),
                _read_required_table(warehouse, "leads_final"),
            )
        case "signal-health":
            job, *inputs = (
                activity.track_signal_health,
                read_stream("inbound_requests"),
                secret,
            )
        case "lead-state":
            job, *inputs = (
                activity.track_lead_state,
                read_stream("action_queue"),
                _read_rep_pools(warehouse, args),
            )
        case _:
            job, *inputs = activity.track_bursts, read_stream("action_queue")
    query = job(warehouse, *inputs, every=args.every)
    query.awaitTermination()
    return {
        "batches": sum(progress.numInputRows > 0 for progress in query.recentProgress)
    }


def _search(warehouse: Warehouse, args: Arguments) -> None:
    """Show the passages nearest to a text, or the leads behind them."""
    query_columns = {
        "query_id": F.lit(0),
        "lead_id": F.lit(args.lead or ""),
        "text": F.lit(args.text),
    }
    query_df = warehouse.spark.range(1).withColumns(query_columns)
    k = args.limit or search.TOP_CHUNKS
    hits = _open_retriever(warehouse, args).search(query_df, k)
    result = (
        search.rank_leads_from_hits(hits).orderBy("lead_rank")
        if args.list_leads
        else hits.orderBy("rank")
    )
    result.drop("query_id").show(k, truncate=100)


def _show(warehouse: Warehouse, args: Arguments) -> None:
    """Show some rows of a table, or those of one lead."""
    df = _read_required_table(warehouse, args.table)
    (df.filter(F.col("lead_id") == args.lead) if args.lead else df).show(
        args.limit or 20
    )


def _tables(warehouse: Warehouse, args: Arguments) -> dict:
    """Count the rows of every table."""
    return warehouse.row_counts()


def _compact(warehouse: Warehouse, args: Arguments) -> dict:
    """Rewrite a table as one batch, and list the paths that may then be removed."""
    warehouse[args.table].compact()
    return {"superseded": warehouse[args.table].superseded_paths()}


COMMANDS: dict[str, tuple[Callable[[Warehouse, Arguments], dict | None], str]] = {
    "run": (
        _run,
        "--data --leads --transcripts --as-of --encoder --judge --analyst --strategist",
    ),
    "load": (_load, "--data --leads --transcripts --as-of"),
    "mart": (_mart, "--as-of"),
    "merge": (_merge, "--updates --as-of"),
    "index": (_index, "--transcripts --as-of --encoder --rebuild"),
    "score": (_score, "--data --lead-files --as-of --encoder --judge"),
    "route": (_route, "--as-of --encoder --analyst --strategist --min-score --limit"),
    "dispatch": (_dispatch, "--data"),
    "send-alerts": (_send_alerts, "--chat"),
    "sync-crm": (_sync_crm, "--crm"),
    "stream": (_stream, "stream --data --encoder --every"),
    "search": (_search, "text --encoder --lead --limit --list-leads"),
    "show": (_show, "table --lead --limit"),
    "tables": (_tables, ""),
    "compact": (_compact, "table"),
}


def _query(args: Arguments) -> None:
    """Run a ready-made query on the input tables, and show its result or write it as Parquet."""
    result = args.query(_get_or_create_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.limit or 20)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _on_warehouse(
    command: Callable[[Warehouse, Arguments], dict | None], args: Arguments
) -> None:
    report = command(Warehouse(_get_or_create_session(), args.warehouse), args)
    if report is not None:
        print(json.dumps(report, indent=2, default=str))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "leadloom", description="Lead scoring, routing and sales automation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_subcommand(
        name: str, help_text: str, handler: Callable[[Arguments], None], options: str
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=datetime.now(UTC))

    for name, (command, options) in COMMANDS.items():
        add_subcommand(
            name,
            command.__doc__,
            partial(_on_warehouse, command),
            f"--warehouse {options}",
        )
    add_subcommand("query", _query.__doc__, _query, "query --data --limit --output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    try:
        args.run(args)
    except FileNotFoundError as exc:
        raise SystemExit(f"leadloom: {exc}") from exc

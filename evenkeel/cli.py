"""Load spreadsheets, and compare, reconcile and export tables.

Tables are addressed as CONNECTION:TABLE, using the connections defined in the config file.
The exit code is 0 on success and 1 if a job rejected any of its input or did not complete.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from pathlib import Path

from evenkeel import commands
from evenkeel.config import DEFAULT_PATH, Config
from evenkeel.errors import KeyViolation, Refusal, UnusableFiles
from evenkeel.operators.sheets import REGISTER_LAYOUT
from evenkeel.register import SIDES, SURROGATE_KEY
from evenkeel.sources.tables import PREVIEW_ROWS

log = logging.getLogger("evenkeel")

# Registers a subcommand given its name, handler and positional arguments, and returns its parser.
AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    log.setLevel(logging.INFO)
    try:
        args.run(Config(args.config), args)
    except Refusal as error:
        log.error("refused: %s", error)
        if isinstance(error, KeyViolation):
            error.keys.show(truncate=False)
        elif isinstance(error, UnusableFiles):
            error.files.show(truncate=False)
        return 1
    return 0


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="evenkeel", description=__doc__)
    parser.add_argument("--config", type=Path, help=f"by default {DEFAULT_PATH}")
    parser.add_argument(
        "--log-file", help="add the log to this file instead of showing it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    _add_load_commands(add_command)
    _add_sync_commands(add_command)
    _add_table_commands(add_command)
    _add_stream_commands(add_command)
    add_command("jobs", commands.list_jobs)
    _add_result_options(add_command("run", commands.run_job, "job", "folder"))
    return parser


def _add_load_commands(add_command: AddCommand) -> None:
    load = add_command("load", commands.load, "path")
    load.add_argument("targets", nargs="+")
    load.add_argument("--mode", required=True, help="append or overwrite")
    load.add_argument(
        "--own-names", action="store_true", help="name columns by the header row"
    )
    load.add_argument(
        "--strict", action="store_true", help="write nothing if a file is refused"
    )
    load.add_argument(
        "--allow-empty", action="store_true", help="overwrite even with no records"
    )
    load_once = add_command("load-once", commands.load_once, "path", "target", "ledger")

    positionals = "path", "left", "right", "stage", "warehouse"
    refresh = add_command("refresh", commands.load_sync_export, *positionals)
    refresh.add_argument(
        "--key", nargs="+", default=[SURROGATE_KEY], help="the warehouse's key"
    )

    for subparser in (load, refresh):
        subparser.add_argument(
            "--refusals", help="table to which refused files are added"
        )
    for subparser in (load, load_once, refresh):
        _add_layout_options(subparser)


def _add_sync_commands(add_command: AddCommand) -> None:
    add_command("compare", commands.compare, "left", "right")
    _add_result_options(add_command("diff", commands.diff, "left", "right"))

    sync = add_command("sync", commands.sync_two_way, "left", "right")
    sync.add_argument(
        "--ignore-case", action="store_true", help="in column names, not in values"
    )
    sync.add_argument(
        "--by-checksums", action="store_true", help="for nearly identical tables"
    )
    live = add_command("sync-live", commands.sync_live, "left", "right")
    live.add_argument(
        "--most-passes", type=int, help="fail if the tables still differ after these"
    )
    add_command("sync-all", commands.sync_all).add_argument("tables", nargs="+")
    add_command("sync-list", commands.sync_list)
    add_command("top-up", commands.top_up, "source", "target")
    add_command("mirror", commands.mirror, "master", "replica")

    newest = add_command("keep-newest", commands.keep_newest, "left", "right")
    newest.add_argument("--key", nargs="+", required=True)
    newest.add_argument(
        "--updated-at", required=True, help="the column that tells the newest"
    )


def _add_table_commands(add_command: AddCommand) -> None:
    preview = add_command("preview", commands.preview, "table")
    preview.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    export = add_command("export", commands.export, "source", "stage", "target")
    export.add_argument(
        "--key", nargs="+", default=[SURROGATE_KEY], help="the warehouse's key"
    )
    copy = add_command("copy", commands.copy, "source", "target")
    copy.add_argument(
        "--key", nargs="+", default=[], help="primary key of a new target"
    )
    copy.add_argument(
        "--allow-changes", action="store_true", help="store what the vendor can hold"
    )
    add_command("remove-repeats", commands.remove_repeats, "table")
    add_command("adopt", commands.adopt, "path", "table")
    add_command("compact", commands.compact, "table")


def _add_stream_commands(add_command: AddCommand) -> None:
    def add_stream_command(
        name: str, handler: Callable, *tables: str
    ) -> ArgumentParser:
        subparser = add_command(name, handler, "folder", *tables, "checkpoint")
        subparser.add_argument(
            "--every", help="as in '5 minutes'; without it, stop once caught up"
        )
        subparser.add_argument("--files-per-batch", type=int, default=10_000)
        return subparser

    _add_layout_options(
        add_stream_command("watch", commands.watch, "target", "quarantine")
    )
    follow = add_stream_command("follow-edits", commands.follow_edits, "target")
    follow.add_argument("--side", choices=SIDES, required=True)
    spread = add_stream_command(
        "spread-inserts", commands.spread_inserts, "left", "right"
    )
    spread.add_argument(
        "--live", action="store_true", help="the edits were made to these tables"
    )
    add_stream_command("track-activity", commands.track_activity, "target")
    add_stream_command("track-lag", commands.track_lag, "target")
    add_stream_command("track-drift", commands.track_drift, "left", "right", "target")


def _add_layout_options(parser: ArgumentParser) -> None:
    layout = REGISTER_LAYOUT
    parser.add_argument(
        "--names", nargs="+", default=layout.names, help="columns, left to right"
    )
    parser.add_argument(
        "--required", default=layout.required, help="rows without it are dropped"
    )
    parser.add_argument(
        "--header-row", type=int, default=layout.header_row, help="counted from 0"
    )
    parser.add_argument("--footer-rows", type=int, default=layout.footer_rows)
    parser.add_argument("--null-markers", nargs="*", default=layout.null_markers)


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument("--into", help="table whose rows the whole result replaces")
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="rows to show otherwise"
    )

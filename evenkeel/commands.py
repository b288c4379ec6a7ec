"""CLI command handlers. Each handler's docstring is used as its command's help text."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.config import Config
from evenkeel.errors import ConfigError, Refusal, UnusableFiles
from evenkeel.operators.checksums import in_unequal_buckets
from evenkeel.operators.compare import summary, symmetric_difference
from evenkeel.operators.sheets import SheetLayout
from evenkeel.plans import exports, loads, merges, sync
from evenkeel.plans.refresh import refresh
from evenkeel.queries.index import jobs
from evenkeel.sources.edit_log import read_edit_stream
from evenkeel.sources.parquet import ParquetTable
from evenkeel.sources.sql import SqlTable
from evenkeel.sources.workbooks import (
    read_workbook_stream,
    find_skipped_files,
    read_workbook_files,
)
from evenkeel.streaming import deliveries, drift, monitors, replication
from evenkeel.streaming.journal import Journal
from evenkeel.streaming.runner import StreamJob


def load(config: Config, args: Namespace) -> None:
    """Load a spreadsheet file, or a directory of them, into one or more tables."""
    load_result = loads.load_workbooks(
        args.path,
        [config.table(address) for address in args.targets],
        args.mode,
        _build_layout(args, [args.required] if args.own_names else args.names),
        own_names=args.own_names,
        strict=args.strict,
        allow_empty=args.allow_empty,
        refusals=args.refusals and config.table(args.refusals),
    )
    _raise_if_rejected(load_result.refused)


def load_once(config: Config, args: Namespace) -> None:
    """Load files not yet recorded in the ledger, skipping duplicates. Resumable if interrupted."""
    files = read_workbook_files(config.spark, args.path)
    layout = _build_layout(args, args.names)
    target = config.table(args.target)
    ledger = config.table(args.ledger)
    loads.load_each_once(files, target, ledger, layout, key="path")
    rejected_df = (
        ledger.read()
        .filter(F.col("status") == loads.REFUSED)
        .join(files, "path", "semi")
    )
    _raise_if_rejected(
        rejected_df.select("path", "reason").union(
            find_skipped_files(config.spark, args.path)
        )
    )


def load_sync_export(config: Config, args: Namespace) -> None:
    """Load spreadsheets into the right table, sync both tables, then export the right table."""
    load_result, _ = refresh(
        args.path,
        config.existing_table(args.left),
        config.table(args.right),
        args.stage,
        config.table(args.warehouse),
        layout=_build_layout(args, args.names),
        key=args.key,
        refusals=args.refusals and config.table(args.refusals),
    )
    _raise_if_rejected(load_result.refused)


def compare(config: Config, args: Namespace) -> None:
    """Report whether two tables match, without modifying them."""
    left, right = map(config.existing_table, (args.left, args.right))
    summary(left.read(), right.read()).show()


def diff(config: Config, args: Namespace) -> None:
    """List the rows present in only one of two tables."""
    left, right = map(config.existing_table, (args.left, args.right))
    _write_or_show(symmetric_difference(left.read(), right.read()), config, args)


def sync_two_way(config: Config, args: Namespace) -> None:
    """Sync two tables in both directions by inserting the rows missing from each."""
    left, right = map(config.existing_table, (args.left, args.right))
    prefilter = in_unequal_buckets if args.by_checksums else None
    sync.sync_two_way(left, right, ignore_case=args.ignore_case, focus=prefilter)


def sync_live(config: Config, args: Namespace) -> None:
    """Sync two tables while applications write to them concurrently."""
    left, right = map(config.existing_table, (args.left, args.right))
    sync.sync_live(left, right, args.most_passes)


def sync_all(config: Config, args: Namespace) -> None:
    """Sync any number of tables so that they contain the same set of rows."""
    sync.sync_all([config.existing_table(address) for address in args.tables])


def sync_list(config: Config, _: Namespace) -> None:
    """Sync the configured table pairs in order, skipping pairs with mismatched schemas."""
    outcomes = [report.outcome for report in sync.sync_pairs(config.pairs())]
    if mismatch_count := outcomes.count(sync.SCHEMA_MISMATCH):
        raise Refusal(
            f"{mismatch_count} of {len(outcomes)} pairs have differing schemas"
        )


def top_up(config: Config, args: Namespace) -> None:
    """Insert the source rows that are missing from the target."""
    sync.top_up(
        config.existing_table(args.target), config.existing_table(args.source).read()
    )


def mirror(config: Config, args: Namespace) -> None:
    """Mirror a master table to a replica, deleting rows that are not in the master."""
    merges.mirror(
        config.existing_table(args.master).read(), config.existing_table(args.replica)
    )


def keep_newest(config: Config, args: Namespace) -> None:
    """Merge two tables so that both keep only the most recently updated row per key."""
    left, right = map(config.existing_table, (args.left, args.right))
    merges.keep_newest(left, right, args.key, args.updated_at)


def remove_repeats(config: Config, args: Namespace) -> None:
    """Deduplicate a table, keeping the first occurrence of each row."""
    merges.remove_repeats(config.existing_table(args.table))


def preview(config: Config, args: Namespace) -> None:
    """Show a preview of a table's rows."""
    config.existing_table(args.table).preview(args.rows).show(args.rows, truncate=False)


def export(config: Config, args: Namespace) -> None:
    """Overwrite a warehouse table with the source table's rows, staging them as Parquet."""
    source_df = config.existing_table(args.source).read()
    exports.export(source_df, args.stage, config.table(args.target), args.key)


def copy(config: Config, args: Namespace) -> None:
    """Copy a table to a SQL database, creating the target with the vendor's types if needed."""
    if not isinstance(target := config.table(args.target), SqlTable):
        raise ConfigError("the target of a copy must be in a SQL database")
    source_df = config.existing_table(args.source).read_frozen()
    for plan in exports.copy_table(
        source_df, target, args.key, allow_changes=args.allow_changes
    ):
        print(
            f"{plan.column_name} {plan.target_type}: {plan.altered_values} values altered"
        )


def adopt(config: Config, args: Namespace) -> None:
    """Create a table from existing plain Parquet files without copying them."""
    if (
        not isinstance(table := config.table(args.table), ParquetTable)
        or table.exists()
    ):
        raise ConfigError(
            "files can only be adopted by a new table in a Parquet folder"
        )
    table.create_from(args.path)


def compact(config: Config, args: Namespace) -> None:
    """Compact a Parquet table and list the subdirectories it no longer references."""
    if not isinstance(table := config.existing_table(args.table), ParquetTable):
        raise ConfigError("only Parquet tables are compacted")
    table.compact()
    print(*table.unused_folders(), sep="\n")


def watch(config: Config, args: Namespace) -> None:
    """Watch a directory and load each incoming spreadsheet file exactly once."""
    target = config.table(args.target)
    quarantine = config.table(args.quarantine)
    files = read_workbook_stream(config.spark, args.folder, args.files_per_batch)
    layout = _build_layout(args, args.names)
    deliveries.quarantine_skipped_files(args.folder, quarantine)
    _run_stream(
        deliveries.load_arrivals(files, "path", target, quarantine, layout), args
    )


def follow_edits(config: Config, args: Namespace) -> None:
    """Apply one side's edits to a replica of its table that has an extra last_edit_id column."""
    target = config.existing_table(args.target)
    _run_stream(
        replication.follow_edits(_read_edit_stream(config, args), args.side, target),
        args,
    )


def spread_inserts(config: Config, args: Namespace) -> None:
    """Replicate rows inserted on either side to the tables that are missing them."""
    left, right = map(config.existing_table, (args.left, args.right))
    edits = _read_edit_stream(config, args)
    journal = _open_journal(config, args)
    _run_stream(
        replication.spread_inserts(edits, left, right, journal, live=args.live), args
    )


def track_activity(config: Config, args: Namespace) -> None:
    """Maintain a table of hourly edit counts and late-arriving edit counts per side."""
    _run_stream(
        monitors.edit_activity(
            _read_edit_stream(config, args), config.table(args.target)
        ),
        args,
    )


def track_lag(config: Config, args: Namespace) -> None:
    """Maintain a replication lag table recording when each inserted row reached each side."""
    _run_stream(
        monitors.replication_lag(
            _read_edit_stream(config, args), config.table(args.target)
        ),
        args,
    )


def track_drift(config: Config, args: Namespace) -> None:
    """Maintain a table of missing-row counts per region, given both tables' pre-edit snapshots."""
    left, right = (
        config.existing_table(address).read() for address in (args.left, args.right)
    )
    target = config.table(args.target)
    journal = _open_journal(config, args)
    _run_stream(
        drift.drift_monitor(
            _read_edit_stream(config, args), left, right, target, journal
        ),
        args,
    )


def list_jobs(*_) -> None:
    """List the built-in register jobs and what each returns."""
    for name, job in jobs().items():
        print(f"{name:28} {job.__doc__.splitlines()[0]}")


def run_job(config: Config, args: Namespace) -> None:
    """Run a built-in job on a directory of register tables, without modifying them."""
    if args.job not in jobs():
        raise ConfigError(
            f"there is no job {args.job!r}; the command 'jobs' lists them"
        )
    _write_or_show(jobs()[args.job](config.spark, args.folder), config, args)


def _write_or_show(df: DataFrame, config: Config, args: Namespace) -> None:
    if args.into:
        config.table(args.into).write(df, "overwrite")
    else:
        df.show(args.rows, truncate=False)


def _read_edit_stream(config: Config, args: Namespace) -> DataFrame:
    return read_edit_stream(config.spark, args.folder, args.files_per_batch)


def _open_journal(config: Config, args: Namespace) -> Journal:
    return Journal(config.spark, f"{args.checkpoint}/journal")


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.checkpoint, args.every).awaitTermination()
    else:
        job.catch_up(args.checkpoint)


def _build_layout(args: Namespace, names: Sequence[str]) -> SheetLayout:
    null_markers = tuple(args.null_markers)
    return SheetLayout(
        tuple(names), args.header_row, args.footer_rows, null_markers, args.required
    )


def _raise_if_rejected(rejected_df: DataFrame) -> None:
    if not rejected_df.isEmpty():
        raise UnusableFiles(rejected_df, "the others were loaded")

"""Load spreadsheets and other records into stored tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from evenkeel.errors import UnusableFiles
from evenkeel.frames import run_concurrently, union_all
from evenkeel.functions.rows import columns, as_struct
from evenkeel.operators import sheets
from evenkeel.operators.schemas import common_columns
from evenkeel.operators.sheets import REGISTER_LAYOUT, SheetLayout
from evenkeel.operators.skew import lookup_join, prefilter_by_keys
from evenkeel.sources.scratch import Snapshot
from evenkeel.sources.tables import Table, build_change_set, require_write_mode
from evenkeel.sources.workbooks import decode_files, decode_workbooks

log = logging.getLogger(__name__)

# Workbook statuses recorded in the load ledger.
CLAIMED = "claimed"
LOADED = "loaded"
SKIPPED = "skipped"
REFUSED = "refused"
_LEDGER_SCHEMA = "digest string, status string, reason string"


class Delivery(NamedTuple):
    """Records read from a batch of spreadsheets, plus each rejected file's ``path`` and ``reason``."""

    records: DataFrame
    refused: DataFrame


def read_workbooks(
    spark: SparkSession,
    path: str,
    layout: SheetLayout = REGISTER_LAYOUT,
    *,
    own_names: bool = False,
) -> Delivery:
    """Decode and clean one spreadsheet file, or all spreadsheets under a folder.

    Columns are mapped to the layout's names by position, and sheets of a different width are
    rejected. With ``own_names``, column names come from the sheets' header rows instead, and a
    sheet is rejected if its header lacks the required column.
    """
    decoded = decode_files(spark, path)
    rejected = sheets.refused_workbooks(decoded, layout, "path")
    if not own_names:
        return Delivery(sheets.records(decoded, layout), rejected.drop("status"))
    readable = decoded.filter(F.col("error").isNull()).select("path", "row_no", "cells")
    headers = Snapshot(sheets.extract_headers(readable, layout, "path")).rows
    column_mapping = sheets.infer_column_names(headers, layout, "path")
    layout = replace(layout, names=tuple(column_mapping.values()))
    unreadable = rejected.filter(F.col("status") == "unreadable").drop("status")
    return Delivery(
        sheets.records_by_header(
            readable, headers, layout, "path", keep=(), labels=list(column_mapping)
        ),
        unreadable.unionByName(sheets.find_header_rejections(headers, layout, "path")),
    )


def load_workbooks(
    path: str,
    targets: Sequence[Table],
    mode: str,
    layout: SheetLayout = REGISTER_LAYOUT,
    *,
    own_names: bool = False,
    refusals: Table | None = None,
    strict: bool = False,
    allow_empty: bool = False,
) -> Delivery:
    """Load one spreadsheet file, or all spreadsheets under a folder, into each target table.

    ``mode`` is ``append`` or ``overwrite``. A rejected file doesn't fail the load: it is listed in
    the result and appended to the ``refusals`` table, if given. A ``strict`` load instead raises
    `UnusableFiles` and writes nothing, so a corrupt batch can't overwrite valid data. An overwrite
    with no records fails the same way, unless ``allow_empty`` permits emptying the targets.
    """
    require_write_mode(mode)
    spark = targets[0].spark
    delivery = read_workbooks(spark, path, layout, own_names=own_names)
    if strict and not delivery.refused.isEmpty():
        raise UnusableFiles(delivery.refused, "nothing was written")
    if mode == "overwrite" and not allow_empty and delivery.records.isEmpty():
        raise UnusableFiles(
            delivery.refused, "none has any records, so the old rows were kept"
        )
    writes = [(target, delivery.records, mode) for target in targets]
    if refusals:
        writes.append((refusals, delivery.refused, "append"))
    run_concurrently(spark, lambda args: Table.write(*args), writes)
    if log.isEnabledFor(logging.INFO):
        target_names = ", ".join(target.name for target in targets)
        log.info(
            "%s took %d records from %s by %s",
            target_names,
            delivery.records.count(),
            path,
            mode,
        )
    return delivery


def validate_and_quarantine(
    workbooks: DataFrame,
    key: str,
    quarantine: Table,
    layout: SheetLayout = REGISTER_LAYOUT,
) -> DataFrame:
    """Validate workbooks before a load and quarantine the rejected ones with their raw content.

    Returns the `sheets.validate_workbooks` result for every workbook.
    """
    decoded = decode_workbooks(workbooks, key)
    validation_results = Snapshot(sheets.validate_workbooks(decoded, layout, key)).rows
    rejected = validation_results.filter(F.col("reason").isNotNull()).select(
        key, "status", "reason"
    )
    # The snapshot's known, small size lets Spark broadcast it instead of shuffling workbook content.
    with Snapshot(rejected) as rejected_snapshot:
        quarantine.write(workbooks.join(rejected_snapshot.rows, key), "append")
    return validation_results


def load_each_once(
    workbooks: DataFrame,
    target: Table,
    ledger: Table,
    layout: SheetLayout = REGISTER_LAYOUT,
    key: str = "workbook_id",
) -> None:
    """Load the workbooks not yet marked as processed in the ledger. Idempotent and resumable.

    ``workbooks`` must have the ``key``, ``received_at`` and ``content`` columns. Workbooks are
    deduplicated by content, keeping the earliest. New ones are first recorded in the ledger as
    claimed or skipped, which fixes that decision for all later runs. Records of claimed workbooks
    are then appended to the target unless already present. Only after that are the workbooks marked
    as loaded or refused.
    """
    record_key = [key, "row_no"]
    _claim_new_workbooks(workbooks, key, ledger)
    with Snapshot(
        ledger.read().filter(F.col("status") == CLAIMED).select(key, "digest")
    ) as claimed:
        log.info("%d workbooks are due for %s", claimed.count, target.name)
        decoded = decode_workbooks(workbooks.join(claimed.rows, key, "semi"), key)
        target.ensure(sheets.records(decoded, layout, *record_key).schema, record_key)
        if not claimed.count:
            return
        with Snapshot(decoded) as sheet_rows:
            existing_keys = prefilter_by_keys(
                target.read().select(*record_key), claimed, [key]
            )
            records = sheets.records(sheet_rows.rows, layout, *record_key)
            target.append(records.join(existing_keys, record_key, "anti"))
            validation_results = sheets.validate_workbooks(sheet_rows.rows, layout, key)
            status = (
                F.when(F.col("reason").isNull(), LOADED)
                .otherwise(REFUSED)
                .alias("status")
            )
            ledger_updates = claimed.rows.join(
                validation_results.select(key, status, "reason"), key
            )
            ledger.merge(build_change_set(upserts=ledger_updates), [key])


def get_unlisted_digests(
    workbooks: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the key, ``received_at`` and ``digest`` of workbooks whose key is not in ``existing``."""
    digests = workbooks.select(
        key, "received_at", F.sha2("content", 256).alias("digest")
    )
    return digests.join(existing, key, "anti")


def _claim_new_workbooks(workbooks: DataFrame, key: str, ledger: Table) -> None:
    """Record each new workbook in the ledger: as skipped if it is a duplicate, else as claimed."""
    ledger_schema = StructType(
        [workbooks.schema[key], *StructType.fromDDL(_LEDGER_SCHEMA)]
    )
    ledger_df = ledger.ensure(ledger_schema, [key]).read()
    with Snapshot(get_unlisted_digests(workbooks, ledger_df, key)) as new_workbooks:
        if not new_workbooks.count:
            return
        earliest_key = F.min_by(key, as_struct(["received_at", key]))
        originals = new_workbooks.rows.groupBy("digest").agg(
            earliest_key.alias("original")
        )
        new_digests = originals.join(
            ledger_df.filter(F.col("status") != SKIPPED), "digest", "anti"
        )
        status = F.when(F.col(key) == F.col("original"), CLAIMED).otherwise(SKIPPED)
        joined = lookup_join(new_workbooks.rows, new_digests, ["digest"], "left")
        ledger.append(joined.select(key, "digest", status.alias("status")))


def insert_new_records(
    records: DataFrame, lineage_cols: Sequence[str], target: Table
) -> DataFrame:
    """Deduplicate records and append those missing from the target. Returns the inserted records.

    ``lineage_cols`` identify a record's position in its source. They are not loaded; the result
    includes their values for each record's first occurrence.
    """
    target_df = target.read()
    value_cols = columns(common_columns(records.drop(*lineage_cols), target_df))
    combined = union_all(
        [
            records.select(*value_cols, as_struct(lineage_cols).alias("_at")),
            target_df.select(*value_cols),
        ]
    )
    deduplicated = combined.groupBy(*value_cols).agg(
        F.min("_at").alias("_at"), F.count_if(F.col("_at").isNull()).alias("_held")
    )
    new_records = Snapshot(
        deduplicated.filter("_held = 0").select("_at.*", *value_cols)
    )
    if new_records.count:
        target.append(new_records.rows.drop(*lineage_cols))
    log.info("%s received %d new records", target.name, new_records.count)
    return new_records.rows


def load_valid_rows(
    validated_df: DataFrame, target: Table, quarantine: Table, mode: str
) -> None:
    """Write rows with no violated ``rules`` to the target, and quarantine the rest.

    ``validated_df`` is read twice, so it must be a stable snapshot. The quarantine is written first,
    so every row is accounted for once the target has been written.
    """
    require_write_mode(mode)
    is_valid = F.size("rules") == 0
    quarantine.write(
        validated_df.filter(~is_valid).withColumn("rules", F.array_join("rules", ",")),
        mode,
    )
    target.write(validated_df.filter(is_valid).drop("rules"), mode)

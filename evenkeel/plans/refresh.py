"""End-to-end refresh pipeline: load new spreadsheets, reconcile the databases, and export."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from evenkeel.operators.sheets import REGISTER_LAYOUT, SheetLayout
from evenkeel.plans.exports import export
from evenkeel.plans.loads import Delivery, load_workbooks
from evenkeel.plans.sync import SyncReport, sync_two_way
from evenkeel.register import SURROGATE_KEY
from evenkeel.sources.tables import Table

log = logging.getLogger(__name__)


def refresh(
    input_dir: str,
    left: Table,
    right: Table,
    staging_dir: str,
    warehouse: Table,
    *,
    layout: SheetLayout = REGISTER_LAYOUT,
    key: Sequence[str] = (SURROGATE_KEY,),
    refusals: Table | None = None,
) -> tuple[Delivery, SyncReport]:
    """Append records from ``input_dir`` to the right table, sync both tables, and export the right one.

    If a phase fails, the error is logged and re-raised, and later phases don't run.
    """
    with _log_phase("load"):
        delivery = load_workbooks(
            input_dir, [right], "append", layout, refusals=refusals
        )
    with _log_phase("sync"):
        report = sync_two_way(left, right)
    with _log_phase("export"):
        export(right.read(), staging_dir, warehouse, key)
    return delivery, report


@contextmanager
def _log_phase(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error("phase %s failed: %s", name, error)
        raise
    log.info("phase %s done", name)

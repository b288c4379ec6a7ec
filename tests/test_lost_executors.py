"""Test that job results are unchanged when tasks are killed and shuffle output is lost."""

import threading
from contextlib import contextmanager

import pytest

from evenkeel.queries import comparisons, syncs, units
from tests.support import (
    LARGE_DATA_CONF,
    assert_unique_ids,
    bag,
    session_settings,
    run_duckdb_query,
)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss at most once per stage. Yield the set of affected stage IDs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    affected_stages = set()
    stop_event = threading.Event()

    def inject_executor_loss():
        while not stop_event.wait(0.02):
            active_stages = set(tracker.getActiveStageIds())
            if active_stages and affected_stages.isdisjoint(active_stages):
                affected_stages.update(active_stages)
                context.env().mapOutputTracker().removeOutputsOnExecutor(
                    context.env().executorId()
                )
                for task_id in (
                    context.taskScheduler().taskIdToTaskSetManager().keySet().toArray()
                ):
                    context.killTaskAttempt(task_id, False, "lost on purpose")

    fault_injector = threading.Thread(target=inject_executor_loss)
    fault_injector.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            syncs.sync_mirror, syncs.SYNC_MIRROR_SQL, id="merge_with_fresh_ids"
        ),
        pytest.param(
            syncs.sync_table_list, syncs.SYNC_TABLE_LIST_SQL, id="counts_during_writes"
        ),
        pytest.param(
            comparisons.id_crosswalk, comparisons.ID_CROSSWALK_SQL, id="numbering"
        ),
        pytest.param(units.orphan_units, units.ORPHAN_UNITS_SQL, id="salted_join"),
    ],
)
def test_job_recovers_from_executor_loss_with_same_result(
    spark, odd_dir, job, statement
):
    columns, expected = run_duckdb_query(odd_dir, statement)
    with session_settings(spark, LARGE_DATA_CONF), losing_executors(
        spark
    ) as affected_stages:
        result_df = job(spark, odd_dir)
        actual = bag(result_df.select(*columns))
    assert affected_stages and actual == expected
    if "old_id" in columns:
        assert_unique_ids(result_df)

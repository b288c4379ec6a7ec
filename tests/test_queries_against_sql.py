"""Test that each job with a reference SQL query returns the same result as that query."""

import importlib
import pkgutil

import pytest

from evenkeel import queries
from tests.support import assert_unique_ids, bag, run_duckdb_query


def jobs_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                job = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(job, statement, id=job.__name__)


@pytest.mark.parametrize(("job", "statement"), list(jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    result_df = job(spark, data_dir)
    columns, expected = run_duckdb_query(data_dir, statement)

    if "old_id" in columns:
        assert_unique_ids(result_df, *({"side"} & set(columns)))
        assert result_df.filter("old_id <> id").isEmpty()
        result_df = result_df.drop("id")
    assert result_df.columns == columns
    assert bag(result_df) == expected

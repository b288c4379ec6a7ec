"""Test SQL tables against a Derby database embedded in the test JVM."""

import math
from dataclasses import replace
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import types as T
from evenkeel.frames import create_small_df
from evenkeel.queries.workspace import read_table
from tests.support import (
    bag,
    jvm_default,
    make_pair_df,
    create_pair_table,
    count_row_values,
)


def create_identity_table(database, name, key_length, pairs):
    identity_ddl = "id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY"
    database.execute(
        f"CREATE TABLE {name} ({identity_ddl}, k VARCHAR({key_length}), v VARCHAR(20))"
    )
    return database.table(name).write(
        make_pair_df(database.spark, pairs).drop("id"), "append"
    )


def count_tables(database):
    return database.numbers("SELECT COUNT(*) FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'")[
        0
    ][0]


@pytest.mark.parametrize("direct", [False, True], ids=["staged", "direct"])
def test_timestamp_ntz_round_trips_in_jvm_time_zone_with_dst(
    spark, sql_database, direct
):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    timestamps = [
        dst_gap,
        dst_overlap,
        *(dst_overlap.replace(hour=n) for n in (5, 6)),
        datetime.max,
        None,
    ]
    df = create_small_df(
        spark, zip(timestamps, ["a", None] * 3), "t timestamp_ntz, s string"
    )
    table = replace(sql_database, direct_append=direct).table("times")
    time_zone_cls = spark._jvm.java.util.TimeZone
    with jvm_default(time_zone_cls, time_zone_cls.getTimeZone("America/New_York")):
        table.create(df.schema, lengths={"s": 5}).append(df)
        assert bag(table.read()) == bag(df)
    assert bag(table.read()) == bag(df)
    assert (
        sql_database.count("times WHERE \"t\" = TIMESTAMP('2024-11-03 06:30:00')") == 1
    )


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_constraint_violation_rolls_back_entire_write(spark, sql_database, mode):
    table = create_pair_table(sql_database, "units", [("old", "row")])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.write(spark.range(10, 50).union(spark.range(10, 11)), mode)
    assert count_row_values(table) == bag([("old", "row")])
    assert count_tables(sql_database) == 1

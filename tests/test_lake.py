"""Stored tables: every write is seen whole or not at all."""

import datetime

import pytest
from pyspark.sql import functions as F

from mercalake.plans.medallion import new_lake


def _rows(lake):
    df = lake.read("silver", "t")
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


WRITES = {
    "replace": lambda lake, new: lake.replace(new, "silver", "t", ("p",)),
    "overwrite": lambda lake, new: lake.overwrite_partitions(new, "silver", "t", emptied=[{"p": "c/d=e'f"}, {"p": "b"}]),
    "append": lambda lake, new: lake.append(new, "silver", "t"),
    "drop": lambda lake, new: lake.overwrite_partitions(new.limit(0), "silver", "t", emptied=[{"p": None}, {"p": "a"}]),
}


@pytest.mark.parametrize("write", WRITES)
def test_a_write_that_stops_at_any_step_leaves_the_table_as_it_was(spark, write, monkeypatch):
    lake = new_lake(spark, "steps")
    old = spark.createDataFrame([(n, p) for n, p in enumerate(["a", "b", None, "c/d=e'f", "a"])], "v int, p string")
    new = spark.createDataFrame([(10, "b"), (11, "new"), (12, None)], "v int, p string")
    lake.replace(old, "silver", "t", ("p",))
    before, command = _rows(lake), spark.sql
    expected = {"replace": [(p, v) for v, p in map(tuple, new.collect())],
                "overwrite": [("a", 0), ("a", 4), ("b", 10), ("new", 11), (None, 12)],
                "append": before + [("b", 10), ("new", 11), (None, 12)],
                "drop": [("b", 1), ("c/d=e'f", 3)]}[write]

    # Stop before each command that changes the catalog in turn, until the write gets through.
    for allowed in range(20):
        seen = []

        def stopping(text, *args, **kwargs):
            if text.startswith(("CREATE", "ALTER", "DROP")):
                seen.append(text)
                if len(seen) > allowed:
                    raise RuntimeError("stopped")
            return command(text, *args, **kwargs)

        monkeypatch.setattr(spark, "sql", stopping)
        try:
            WRITES[write](lake, new)
        except RuntimeError:
            monkeypatch.setattr(spark, "sql", command)
            published = any(" VIEW " in text for text in seen[:allowed])
            assert _rows(lake) == (sorted(expected, key=repr) if published else before)
            if published:
                break
        else:
            monkeypatch.setattr(spark, "sql", command)
            break
    assert allowed >= 2 and _rows(lake) == sorted(expected, key=repr)


def test_partition_values_keep_their_types_and_rows_written_twice_count_once(spark):
    lake = new_lake(spark, "types")
    rows = spark.sql("select id, date'2024-01-01' + cast(id as int) as day, cast(id % 2 as int) as n from range(6)")
    lake.replace(rows, "silver", "t", ("day", "n"))
    for _ in range(2):
        lake.overwrite_partitions(rows.where("id > 2").withColumn("id", F.col("id") * 100), "silver", "t")
    table = lake.read("silver", "t")
    assert dict(table.dtypes) == {"id": "bigint", "day": "date", "n": "int"}
    assert sorted(r.id for r in table.collect()) == [0, 1, 2, 300, 400, 500]
    assert "PartitionFilters: [isnotnull(day" in table.where("day = date'2024-01-02'")._jdf.queryExecution().executedPlan().toString()


def test_a_query_planned_before_a_write_reads_the_table_before_it(spark):
    lake = new_lake(spark, "readers")
    lake.replace(spark.range(5), "silver", "t")
    planned = lake.read("silver", "t")
    lake.append(spark.range(5), "silver", "t")
    assert (planned.count(), lake.read("silver", "t").count()) == (5, 10)


def test_new_columns_are_added_and_stored_types_stay(spark):
    lake = new_lake(spark, "columns")
    lake.replace(spark.sql("select 1 as id, 'a' as p"), "silver", "t", ("p",))
    lake.overwrite_partitions(spark.sql("select 2L as id, 'b' as p, true as extra"), "silver", "t")
    assert lake.read("silver", "t").dtypes == [("id", "int"), ("extra", "boolean"), ("p", "string")]
    assert _rows(lake) == [(None, 1, "a"), (True, 2, "b")]


def test_data_that_partial_writes_have_replaced_is_removed_once_nothing_reads_it(spark):
    lake, now = new_lake(spark, "partly"), datetime.datetime.now()
    first = lake.replace(spark.range(4).selectExpr("id", "id % 2 as p"), "silver", "t", ("p",))
    keep, later = datetime.timedelta(days=7), now + datetime.timedelta(days=8)
    lake.overwrite_partitions(spark.range(4, 6).selectExpr("id", "0L as p"), "silver", "t")
    assert lake.remove_replaced(keep, later) == []
    lake.overwrite_partitions(spark.range(6, 8).selectExpr("id", "1L as p"), "silver", "t")
    assert lake.remove_replaced(keep, later) == [first]
    assert sorted(r.id for r in lake.read("silver", "t").collect()) == [4, 5, 6, 7]


def test_rows_are_not_shuffled_to_meet_a_small_stored_table(spark):
    lake = new_lake(spark, "small")
    lake.replace(spark.range(9).withColumn("text", F.lit("a")), "silver", "lookup")
    lake.replace(spark.range(9).withColumn("p", F.col("id") % 2), "silver", "t", ("p",))
    plan = lake.read("silver", "t").join(lake.read("silver", "lookup"), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

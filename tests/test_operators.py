"""Operators on small rows built here, including odd ones (NULLs, ties, repeats)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercalake.functions.dates import epoch_micros_to_timestamp, exact_age, utc_date_of_millis
from mercalake.functions.text import person_text_columns, timestamp_text
from mercalake.operators import cdc as C
from mercalake.operators import history as H
from mercalake.operators.incremental import high_water_filter, latest_per_key, merge_upsert
from mercalake.operators.keys import dense_numbering, new_surrogate_keys
from mercalake.operators.sampling import sample_n
from mercalake.operators.sequence import next_non_null, previous_non_null, previous_row, rows_before
from mercalake.session import run_folder


def test_exact_age_birthdays_and_leap_day(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2025, 2, 28), 24), (dt.date(2000, 2, 29), dt.date(2025, 3, 1), 25),
            (dt.date(2007, 12, 31), dt.date(2025, 12, 30), 17), (dt.date(2007, 12, 31), dt.date(2025, 12, 31), 18),
            (None, dt.date(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "b date, on date, want int")
    got = [(r.age, r.want) for r in df.select(exact_age("b", "on").alias("age"), "want").collect()]
    assert all(a == w for a, w in got), got


def test_epoch_conversions_ignore_session_zone(spark):
    df = spark.createDataFrame([(1632094132634153, 1672534803965)], "us long, ms long")
    r = df.select(epoch_micros_to_timestamp("us").alias("t"), utc_date_of_millis("ms").alias("d")).first()
    assert r.t == dt.datetime(2021, 9, 19, 23, 28, 52, 634153)
    assert r.d == dt.date(2023, 1, 1)


def test_text_fields_and_timestamp_text(spark):
    df = spark.createDataFrame([(10000000012, "  Álvaro Souza "), (5, None), (7, "Zé")], "id long, nome string")
    cols = person_text_columns("nome", "id", " - revisado")
    got = {r.id: r for r in df.select("id", *[c.alias(n) for n, c in cols.items()]).collect()}
    assert got[10000000012].primeiro_nome == "Álvaro" and got[10000000012].ultima_letra == "o"
    assert got[10000000012].telefone == "000000012" and got[5].nome_sufixo is None
    assert got[7].ultima_letra == "é"
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (dt.datetime(2024, 1, 2, 3, 4, 0),)],
                               "t timestamp_ntz")
    assert [r[0] for r in ts.select(timestamp_text("t")).collect()] == ["2024-01-02 03:04:05.12", "2024-01-02 03:04:00"]


def _brute_previous(rows):
    out, last = {}, {}
    for key, day, t, oid, v in sorted(rows, key=lambda r: (r[0], r[2], r[3])):
        out[oid] = last.get(key)
        if v is not None:
            last[key] = v
    return out


def test_previous_non_null_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for oid in range(400):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 20)  # key 1 is a hot key
        day = rng.randint(0, 15)
        t = dt.datetime(2024, 1, 1) + dt.timedelta(days=day, seconds=rng.randint(0, 3))
        rows.append((key, dt.date(2024, 1, 1) + dt.timedelta(days=day), t, oid, rng.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "k long, day date, t timestamp_ntz, oid long, v string")
    got = {r.oid: r.prev_v for r in previous_non_null(df, ["k"], "day", ["t", "oid"], ["v"]).collect()}
    assert got == _brute_previous(rows)
    counts = {r.oid: r.rows_before for r in rows_before(df, ["k"], "day", ["t", "oid"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[2], r[3]))
    want = {}
    for i, r in enumerate(ordered):
        want[r[3]] = sum(1 for x in ordered[:i] if x[0] == r[0])
    assert counts == want
    nxt = {r.oid: r.next_v for r in next_non_null(df, ["k"], "day", ["t", "oid"], ["v"]).collect()}
    rev = [(k, d, dt.datetime(2100, 1, 1) - t, -o, v) for k, d, t, o, v in rows]
    assert nxt == {-o: v for o, v in _brute_previous(rev).items()}


def test_previous_row_keeps_nulls(spark):
    rows = [(1, dt.date(2024, 1, 1), 1, "a"), (1, dt.date(2024, 1, 1), 2, None), (1, dt.date(2024, 1, 2), 3, "b")]
    df = spark.createDataFrame(rows, "k long, day date, s long, v string")
    got = {r.s: (r.prev_v, r.has_prev) for r in previous_row(df, ["k"], "day", ["s"], ["v"]).collect()}
    assert got == {1: (None, False), 2: ("a", True), 3: (None, True)}


def test_merge_upsert_is_idempotent_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "id long, v string")
    once = merge_upsert(target, source, ["id"])
    twice = merge_upsert(once, source, ["id"])
    want = [(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")]

    def key(r):
        return (r[0] is None, r[0] or 0, r[1])

    assert sorted(map(tuple, once.collect()), key=key) == sorted(want, key=key)
    # Re-applying the same batch only adds the NULL-key row again: NULL keys never match.
    assert twice.where("id is not null").count() == once.where("id is not null").count()


def test_latest_per_key_breaks_ties_with_null_lowest(spark):
    rows = [(1, dt.datetime(2024, 1, 1), None), (1, dt.datetime(2024, 1, 1), "b"), (1, dt.datetime(2023, 1, 1), "z")]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, d string")
    assert latest_per_key(df, ["k"], ["t", "d"]).first().d == "b"
    assert latest_per_key(df, ["k"], ["t", "d"], earliest=True).first().d == "z"


def test_high_water_filter_is_strict(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2)), (3, None)],
                               "id long, updated_at timestamp_ntz")
    assert [r.id for r in high_water_filter(df, dt.datetime(2024, 1, 1)).collect()] == [2]
    assert sorted(r.id for r in high_water_filter(df, None).collect()) == [1, 2]


def test_dense_numbering_and_stable_keys(spark):
    ids = spark.createDataFrame([(i,) for i in random.Random(1).sample(range(10_000), 500)], "id long")
    numbered = dense_numbering(ids, "id", "sk").collect()
    assert sorted(r.sk for r in numbered) == list(range(1, 501))
    assert [r.sk for r in sorted(numbered, key=lambda r: r.id)] == list(range(1, 501))
    first = new_surrogate_keys(ids.where("id < 5000"), "id", None, "sk")
    more = new_surrogate_keys(ids, "id", first, "sk")
    keys = first.unionByName(more).collect()
    assert len({r.id for r in keys}) == len(keys) == 500 and len({r.sk for r in keys}) == 500


IMAGE = ("sk", "id", "nome")


def _log(spark, rows):
    return spark.createDataFrame(
        [(v, dt.datetime(2024, 1, 1 + v), sk, i, n, c) for v, sk, i, n, c in rows],
        "version int, dt_exec timestamp_ntz, sk long, id long, nome string, cmd string")


def test_history_set_and_exact_readings(spark):
    log = _log(spark, [(0, 1, 10, "a", "insert"), (0, 1, 10, "a", "insert"), (0, 2, None, None, "insert"),
                       (1, 2, None, None, "delete"), (2, 1, 10, "a", "delete"), (2, 1, 10, "b", "insert"),
                       (3, 1, 10, "b", "delete"), (3, 1, 10, "a", "insert")])
    exact = sorted(map(tuple, H.version_as_of(log, IMAGE).collect()))
    assert exact == [(1, 10, "a"), (1, 10, "a")]
    # The set reading hides an image deleted once and inserted again unchanged.
    assert H.current_state(log, IMAGE).count() == 0
    # At version 0 the set rule also removes images inserted later, so (1, 10, "a") is gone too.
    assert sorted(map(tuple, H.state_as_of(log, IMAGE, 0).collect())) == [(2, None, None)]
    assert sorted(map(tuple, H.state_as_of(log, IMAGE, 1).collect())) == []
    history = {r.version: (r.operation, r.rows_added, r.rows_removed) for r in H.table_history(log).collect()}
    assert history == {0: ("insert", 3, 0), 1: ("delete", 0, 1), 2: ("update", 1, 1), 3: ("update", 1, 1)}


def test_restore_equals_reading_the_version(spark):
    log = _log(spark, [(0, 1, 10, "a", "insert"), (0, 2, 20, "b", "insert"), (1, 1, 10, "a", "delete"),
                       (1, 3, 30, "c", "insert"), (2, 2, 20, "b", "delete"), (2, 3, 30, "c", "delete")])
    for v in (0, 1, 2):
        restored = log.unionByName(H.restore_entries(log, IMAGE, v, 3, "2026-01-01 00:00:00"))
        assert sorted(map(tuple, H.version_as_of(restored, IMAGE).collect())) == \
            sorted(map(tuple, H.version_as_of(log, IMAGE, v).collect()))
    compacted = H.compact_log(log, IMAGE, 1)
    assert sorted(map(tuple, H.version_as_of(compacted, IMAGE, 2).collect())) == \
        sorted(map(tuple, H.version_as_of(log, IMAGE, 2).collect()))


def test_snapshot_diff_then_apply_round_trips(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")], "id long, nome string, s string")
    new = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", None)], "id long, nome string, s string")
    events = C.snapshot_diff(old, new, ["id"])
    assert {(r.op, r.id) for r in events.collect()} == {("u", 2), ("d", 3), ("c", 4)}
    assert sorted(map(tuple, C.apply_events(old, events, ["id"]).collect())) == sorted(map(tuple, new.collect()))
    assert {r.op for r in C.snapshot_events(new, ["id"]).collect()} == {"r"}


# Made-up change messages for the tests: bare, wrapped, a tombstone and broken JSON.
def _envelope(op, lsn, ts_ms, before=None, after=None, wrapped=False):
    import json
    env = {"op": op, "before": before, "after": after, "ts_ms": ts_ms,
           "source": {"table": "pessoas", "schema": "public", "lsn": lsn, "ts_ms": ts_ms}}
    return json.dumps({"schema": {}, "payload": env} if wrapped else env)


def _person(i, nome, sexo="M"):
    return {"id": i, "nome": nome, "sexo": sexo, "dt_nasc": 0, "created_at": 0, "updated_at": 0}


def test_sample_is_repeatable_and_exact(spark):
    df = spark.range(1000).withColumn("cat", F.col("id") % 7)
    a = [r.id for r in sample_n(df, 5, "id", 42, F.col("cat").isin(1, 4)).collect()]
    b = [r.id for r in sample_n(df, 5, "id", 42, F.col("cat").isin(1, 4)).collect()]
    assert a == b and len(a) == 5 and len(set(a)) == 5


def test_numbering_is_exact_for_many_wide_rows_once_written(spark):
    n, out = 1_000_000, run_folder(spark, "numbered")
    wide = spark.range(n).select((F.col("id") * 7919 % 1_000_003).alias("id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).alias("text"))
    dense_numbering(wide, "id", "sk").write.parquet(out)
    found = spark.read.parquet(out)
    lag = F.lag("id").over(Window.partitionBy(F.floor(F.col("sk") / 1000)).orderBy("sk"))
    assert found.agg(F.count("*"), F.countDistinct("sk"), F.min("sk"), F.max("sk")).first() == (n, n, 1, n)
    assert found.withColumn("before", lag).where("before >= id").isEmpty()

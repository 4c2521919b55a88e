"""Properties over generated snapshots and logs: diff then apply gives the new snapshot,
a merge applied twice equals one merge, restoring a version equals reading it."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercalake.operators import cdc as C
from mercalake.operators import history as H
from mercalake.operators.incremental import merge_upsert

SCHEMA = "id long, nome string, sexo string"
names = st.one_of(st.none(), st.sampled_from(["Ana", "Bia", "", " Caio "]))
sexes = st.one_of(st.none(), st.sampled_from(["M", "F", "m", ""]))
snapshots = st.dictionaries(st.integers(0, 12), st.tuples(names, sexes), max_size=10)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, snap):
    return spark.createDataFrame([(k, n, s) for k, (n, s) in snap.items()], SCHEMA)


@SETTINGS
@given(old=snapshots, new=snapshots)
def test_diff_then_apply_gives_the_new_snapshot(spark, old, new):
    a, b = _frame(spark, old), _frame(spark, new)
    events = C.snapshot_diff(a, b, ["id"])
    assert sorted(map(tuple, C.apply_events(a, events, ["id"]).collect()), key=repr) == \
        sorted(map(tuple, b.collect()), key=repr)


@SETTINGS
@given(target=snapshots, source=snapshots)
def test_merge_twice_equals_merge_once(spark, target, source):
    t, s = _frame(spark, target), _frame(spark, source)
    once = merge_upsert(t, s, ["id"])
    twice = merge_upsert(once, s, ["id"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


entries = st.lists(st.tuples(st.integers(0, 4), st.integers(1, 3), st.sampled_from(["a", "b"]),
                             st.sampled_from(["insert", "delete"])), max_size=14)


@SETTINGS
@given(rows=entries, version=st.integers(0, 4))
def test_restoring_a_version_equals_reading_it(spark, rows, version):
    # A log only deletes images present just before the delete: drop the other deletes.
    present, valid = {}, []
    for v, sk, n, c in sorted(rows, key=lambda r: r[0]):
        if c == "delete" and present.get((sk, n), 0) == 0:
            continue
        present[(sk, n)] = present.get((sk, n), 0) + (1 if c == "insert" else -1)
        valid.append((v, sk, n, c))
    log = spark.createDataFrame(
        [(v, dt.datetime(2024, 1, 1 + v), sk, n, c) for v, sk, n, c in valid],
        "version int, dt_exec timestamp_ntz, sk long, nome string, cmd string")
    image = ("sk", "nome")
    restored = log.unionByName(H.restore_entries(log, image, version, 5, "2026-01-01 00:00:00"))
    assert sorted(map(tuple, H.version_as_of(restored, image).collect())) == \
        sorted(map(tuple, H.version_as_of(log, image, version).collect()))

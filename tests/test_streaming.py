"""Streams against their batch answers, across micro-batch splits and restarts."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck, tables_dir
from mercalake.operators import cdc as C
from mercalake.plans.medallion import new_lake
from mercalake.session import run_folder
from mercalake.sources.tables import read_source
from mercalake.plans import fraud
from mercalake.streaming import cdc_stream, orders_stream


def _split_messages(spark, folder, parts, which=None, out=None):
    """The change messages as ``parts`` files of consecutive arrival-time ranges (or only those in ``which``)."""
    out = out or run_folder(spark, "split")
    msgs = read_source(spark, folder, "cdc_mensagens")
    lo, hi = msgs.agg(F.min("recebido_em"), F.max("recebido_em")).first()
    width = (hi - lo) // parts + 1
    for i in (range(parts) if which is None else which):
        msgs.where(F.floor((F.col("recebido_em") - F.lit(lo)) / F.lit(width)) == i).coalesce(1) \
            .write.parquet(os.path.join(out, f"part={i:02d}"))
    return out, msgs.schema


def _stream(spark, path, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(path + "/*")


def test_apply_people_survives_restart_and_equals_batch(spark):
    folder = tables_dir("sf0.001")
    # The first run sees two of the four files; the restart picks up the other two.
    src, schema = _split_messages(spark, folder, 4, which=(0, 1))
    lake = new_lake(spark, "apply_test")
    checkpoint = f"{lake.root}/_checkpoints/apply"
    first = _stream(spark, src, schema)
    q = cdc_stream.start_apply(first, lake, checkpoint, cdc_stream.PEOPLE)
    q.awaitTermination()
    assert q.exception() is None
    _split_messages(spark, folder, 4, which=(2, 3), out=src)
    again = cdc_stream.start_apply(_stream(spark, src, schema), lake, checkpoint, cdc_stream.PEOPLE)
    again.awaitTermination()
    assert again.exception() is None
    assert_same(cdc_stream.current_rows(lake, cdc_stream.PEOPLE), duck(folder).execute(cdc_stream.CDC_APPLY_PEOPLE_SQL).df())


def test_apply_people_is_idempotent_when_a_batch_is_replayed(spark):
    folder = tables_dir("odd")
    msgs = read_source(spark, folder, "cdc_mensagens")
    changes = cdc_stream.latest_changes(msgs, cdc_stream.PEOPLE)
    once = cdc_stream.merge_state(None, changes)
    twice = cdc_stream.merge_state(once, changes)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    batch = C.latest_state(C.table_events(msgs, "pessoas", C.PEOPLE_IMAGE), "key", "lsn")
    assert once.where(~F.col("deleted")).count() == batch.count()


def _assert_both_laws(arrivals, kept):
    """Every event appears; no copy that arrived within two hours after another one does."""
    assert kept.keys() == arrivals.keys()
    hours = 2 * 3600 * 1000
    for event, times in kept.items():
        assert len(set(times)) == len(times)
        for t in times:
            assert not any(t - hours <= other < t for other in arrivals[event])


def _by_event(rows):
    found = {}
    for r in rows:
        found.setdefault((r.topico, r.lsn), []).append(r.recebido_em)
    return found


@pytest.mark.parametrize("parts,disorder", [(1, "7 days"), (5, "5000 days")])
def test_redelivery_removal_keeps_both_laws(spark, parts, disorder):
    folder, lake = tables_dir("odd"), new_lake(spark, "dedup_test")
    messages = read_source(spark, folder, "cdc_mensagens")
    # Files hold arrivals in no order of time.
    source = run_folder(spark, "shuffled")
    for i in range(parts):
        messages.where(F.pmod(F.xxhash64("deslocamento"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{source}/part={i:02d}")
    for _ in range(2):  # the second run resumes and finds nothing new
        q = cdc_stream.start_dropping_redeliveries(_stream(spark, source, messages.schema), lake, f"{lake.root}/progress", disorder=disorder)
        q.awaitTermination()
        assert q.exception() is None
    copies = C.envelopes(messages).select("topico", F.col("env.source.lsn").alias("lsn"), "recebido_em")
    _assert_both_laws(_by_event(copies.collect()), _by_event(cdc_stream.without_redeliveries(lake).collect()))


def test_old_copies_are_let_go_and_nothing_is_lost_when_arrivals_are_a_little_out_of_order(spark):
    folder, lake = tables_dir("sf0.001"), new_lake(spark, "dedup_state")
    messages = read_source(spark, folder, "cdc_mensagens").checkpoint()
    first, last = messages.agg(F.min("recebido_em"), F.max("recebido_em")).first()
    # Eight batches by time of arrival, a few hours out of order.
    shuffled = F.col("recebido_em") + F.pmod(F.xxhash64("deslocamento"), F.lit(5 * 3_600_000))
    part = F.floor((shuffled - first) * 8 / (last - first + 6 * 3_600_000))
    state = []
    for n in range(8):
        for _ in range(2):  # each batch runs twice, as after a crash
            cdc_stream.drop_redeliveries(lake, messages.where(part == n), n, "2 hours", "6 hours")
        state.append(lake.read(*cdc_stream.COPIES).where("open").count())
    copies = C.envelopes(messages).select("topico", F.col("env.source.lsn").alias("lsn"), "recebido_em").collect()
    assert max(state) < len(copies) / 10
    _assert_both_laws(_by_event(copies), _by_event(cdc_stream.without_redeliveries(lake).collect()))


def test_redelivery_is_judged_by_the_copy_just_before(spark):
    # Made-up arrivals 90 minutes apart: each follows the one before within the delay.
    rows = [("t", 1, 0, n, n * 90 * 60_000) for n in range(4)] + [("t", 1, 0, 9, 20 * 3_600_000)]
    copies = spark.createDataFrame(rows, "topico string, lsn long, particao int, deslocamento long, recebido_em long")
    assert sorted(r.deslocamento for r in cdc_stream.judged_copies(copies, "2 hours").where("kept").collect()) == [0, 9]


def _split_table(spark, folder, name, parts, column="created_at"):
    """A table as ``parts`` files of consecutive ``column`` ranges, for a stream to read in order."""
    out = run_folder(spark, f"split_{name}")
    df = read_source(spark, folder, name)
    bounds = df.agg(F.min(F.unix_micros(F.col(column).cast("timestamp"))),
                    F.max(F.unix_micros(F.col(column).cast("timestamp")))).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    part = F.floor((F.unix_micros(F.col(column).cast("timestamp")) - F.lit(bounds[0])) / F.lit(width))
    for i in range(parts):
        df.where(part == i).coalesce(1).write.parquet(os.path.join(out, f"part={i:02d}"))
    return out, df.schema


def test_orders_to_gold_converges_when_parts_arrive_late(spark):
    folder = tables_dir("sf0.001")
    lake = new_lake(spark, "gold_stream_test")
    streams = {}
    # Orders arrive in two files, items and audit rows in three: many parts land after their order.
    for name, parts in (("pedidos", 2), ("itens_pedidos", 3), ("auditoria_pedidos", 3)):
        path, schema = _split_table(spark, folder, name, parts)
        streams[name] = _stream(spark, path, schema)
    statics = {n: read_source(spark, folder, n) for n in ("pessoas", "produtos", "categorias")}
    for q in orders_stream.start_orders_to_gold(spark, streams, lake, statics, f"{lake.root}/_checkpoints"):
        q.awaitTermination()
        assert q.exception() is None
    got = lake.read("gold", "itens_by_person").select(*orders_stream.M.GOLD_COLUMNS)
    assert_same(got, duck(folder).execute(orders_stream.STREAM_ORDERS_TO_GOLD_SQL).df())


def test_finished_batches_are_merged_without_a_change_of_rows(spark):
    lake = new_lake(spark, "merged")
    rows = spark.range(60).selectExpr("id", "id % 2 as bucket", "id % 6 as batch")
    lake.replace(rows, "bronze", "pedidos", ("batch", "bucket"))
    orders_stream.merge_batches(lake, "pedidos", 5, 100)
    assert len(lake.partitions("bronze", "pedidos")) == 6
    orders_stream.merge_batches(lake, "pedidos", 5, 4)
    assert {(p["batch"], p["bucket"]) for p in lake.partitions("bronze", "pedidos")} == {("-1", "0"), ("-1", "1"), ("5", "1")}
    assert sorted(r.id for r in lake.read("bronze", "pedidos").collect()) == list(range(60))


def _flags(spark, source, schema, folder, root):
    flags = orders_stream.flag_stream(_stream(spark, source, schema), read_source(spark, folder, "auditoria_pedidos"), read_source(spark, folder, "celulas"))
    q = (flags.writeStream.format("parquet").option("path", f"{root}/flags").option("checkpointLocation", f"{root}/progress")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    assert q.exception() is None
    return spark.read.parquet(f"{root}/flags")


def test_stream_flags_equal_batch_rules_for_orders_in_any_order_and_after_a_restart(spark):
    folder, source, root = tables_dir("sf0.01"), run_folder(spark, "flag_orders"), run_folder(spark, "flags")
    orders = read_source(spark, folder, "pedidos")
    # Two files by time of insertion (many sales are back-filled), then two in no order.
    split = F.when(F.col("created_at") < F.lit("2024-06-01").cast("timestamp_ntz"), 0).otherwise(1 + F.pmod(F.col("id"), F.lit(3)))
    for i in (0, 1):
        orders.where(split == i).coalesce(1).write.parquet(f"{source}/part={i}")
    _flags(spark, source, orders.schema, folder, root)
    for i in (2, 3):
        orders.where(split == i).coalesce(1).write.parquet(f"{source}/part={i}")
    flags = _flags(spark, source, orders.schema, folder, root)
    assert flags.where("late").count() > 100
    batch = fraud.labelled_orders(*[read_source(spark, folder, n) for n in ("pedidos", "auditoria_pedidos", "celulas")])
    columns = ["id_pedido", "uf", "location", "device_change"]
    assert_same(orders_stream.settled_flags(flags).select(*columns), batch.select(*columns).toPandas())


def test_a_replayed_batch_changes_neither_bronze_nor_gold(spark):
    folder, lake = tables_dir("sf0.001"), new_lake(spark, "replay")
    statics = {n: read_source(spark, folder, n) for n in ("pessoas", "produtos", "categorias")}
    split = {n: _split_table(spark, folder, n, 2) for n in orders_stream.BRONZE_FOR}

    def run(progress):
        for q in orders_stream.start_orders_to_gold(spark, {n: _stream(spark, *s) for n, s in split.items()}, lake, statics, progress):
            q.awaitTermination()
            assert q.exception() is None
        tables = [lake.read("bronze", n) for n in orders_stream.BRONZE_FOR] + [lake.read("gold", "itens_by_person")]
        return [(df.count(), df.agg(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()[0]) for df in tables]

    def unfinished(folder, names):
        """The record of the last finished batch, which a crash just before writing it would lack."""
        last = str(max((int(n) for n in names if n.isdigit()), default=-1))
        return [n for n in names if n in (last, f".{last}.crc")] if folder.endswith("/commits") else []

    first = run(f"{lake.root}/progress")
    shutil.copytree(f"{lake.root}/progress", f"{lake.root}/after_crash", ignore=unfinished)
    assert run(f"{lake.root}/after_crash") == first


def test_archive_resumes_and_sets_unreadable_messages_aside(spark):
    folder = tables_dir("odd")
    source, schema = _split_messages(spark, folder, 3, which=(0, 1))
    root = run_folder(spark, "archive_test")

    def run():
        for q in cdc_stream.start_archive(_stream(spark, source, schema), f"{root}/landed", f"{root}/progress", quarantine=f"{root}/aside"):
            q.awaitTermination()
            assert q.exception() is None

    run()
    _split_messages(spark, folder, 3, which=(2,), out=source)
    run()
    assert_same(cdc_stream.read_archive(spark, f"{root}/landed"), duck(folder).execute(cdc_stream.CDC_ARCHIVE_BY_DAY_SQL).df())
    messages = read_source(spark, folder, "cdc_mensagens")
    readable = C.envelopes(messages).count()
    assert spark.read.json(f"{root}/aside").count() == messages.where("valor is not null").count() - readable > 0


def test_flag_state_grows_with_groups_of_people_not_with_people(spark):
    source, root = run_folder(spark, "many_people"), run_folder(spark, "many_flags")
    # Made up for the test: 3,000 people with two orders each, the second from another device for every third person.
    orders = spark.range(6000).select("id", (F.col("id") % 3000).alias("id_pessoa"), F.expr("timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, id)").alias("dt_venda"))
    device = F.when((F.col("id") >= 3000) & (F.col("id") % 3 == 0), "Tablet").otherwise("Phone")
    audit = orders.select(F.col("id").alias("id_pedido"), F.col("dt_venda").alias("created_at"), device.alias("dispositivo"), F.lit("6gyf4").alias("geohash"),
                          F.lit(None).cast("string").alias("telefone"), F.col("dt_venda").alias("updated_at"))
    orders.coalesce(1).write.parquet(f"{source}/part=0")
    flags = orders_stream.flag_stream(_stream(spark, source, orders.schema), audit, spark.createDataFrame([("6gyf", "SP")], "geohash string, uf string"), groups=8)
    q = (flags.writeStream.format("parquet").option("path", f"{root}/flags").option("checkpointLocation", f"{root}/progress")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]) == 8
    found = spark.read.parquet(f"{root}/flags")
    assert found.count() == 6000 and found.where("late or location").isEmpty()
    assert {r[0] for r in found.where("device_change").select("id_pedido").collect()} == set(range(3000, 6000, 3))

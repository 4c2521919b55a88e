"""Change-data-capture operators over raw change messages.

A message value is a JSON change envelope (``op``, ``before``, ``after``, ``ts_ms``,
``source``), either bare or wrapped as ``{"schema": ..., "payload": envelope}``. NULL
values are tombstones that follow deletes. Parsing keeps ``before`` and ``after`` as
JSON text first, so one parser serves every captured table; each table's row schema is
applied afterwards. Everything is ``from_json`` and struct access: no Python per row.

Events are ordered per key by the commit position ``source.lsn``, never by arrival; a
redelivered message carries the same lsn and is the same event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercalake.functions.dates import (
    epoch_days_to_date,
    epoch_micros_to_timestamp,
    epoch_millis_to_timestamp,
    utc_date_of_millis,
)
from mercalake.operators.incremental import latest_per_key, sort_key
from mercalake.operators.sequence import next_non_null, previous_row

# Envelope with the row images kept as JSON text; ``payload`` holds a wrapped envelope.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("op", T.StringType()),
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("source", T.StructType([
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
    ])),
    T.StructField("payload", T.StringType()),
])

# Row images as captured: dates in epoch days, timestamps in epoch microseconds.
PEOPLE_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nome", T.StringType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("dt_nasc", T.LongType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
])
ORDERS_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("id_pessoa", T.LongType()),
    T.StructField("dt_venda", T.LongType()),
    T.StructField("valor_total", T.DecimalType(38, 10)),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
])

ITEMS_IMAGE = T.StructType([
    T.StructField("id_pedido", T.LongType()),
    T.StructField("id_produto", T.LongType()),
    T.StructField("qtde", T.IntegerType()),
    T.StructField("valor_total", T.DecimalType(38, 10)),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
])
AUDIT_IMAGE = T.StructType([
    T.StructField("id_pedido", T.LongType()),
    T.StructField("dispositivo", T.StringType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("telefone", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("updated_at", T.LongType()),
])

MESSAGE_KEYS = ("topico", "particao", "deslocamento")


def parse_messages(messages: DataFrame, value: str = "valor") -> DataFrame:
    """Add ``env``: the parsed envelope (unwrapped from ``payload`` when wrapped).

    ``env`` is NULL for tombstones; ``env.op`` is NULL for values that are not a JSON
    object with an ``op``. Other columns are kept.
    """
    outer = F.from_json(F.col(value), ENVELOPE_SCHEMA)
    staged = messages.withColumn("_outer", outer)
    inner = F.when(F.col("_outer.payload").isNotNull(), F.from_json(F.col("_outer.payload"), ENVELOPE_SCHEMA)) \
        .otherwise(F.col("_outer"))
    return staged.withColumn("env", inner).drop("_outer")


def envelopes(messages: DataFrame, value: str = "valor") -> DataFrame:
    """Parsed change messages: one row per message that is an envelope; tombstones and junk removed."""
    parsed = parse_messages(messages, value)
    return parsed.where(F.col("env.op").isNotNull())


def malformed(messages: DataFrame, value: str = "valor") -> DataFrame:
    """Messages with a value that is not an envelope (tombstones excluded): the quarantine."""
    parsed = parse_messages(messages, value)
    return parsed.where(F.col(value).isNotNull() & F.col("env.op").isNull()).drop("env")


def envelope_rows(messages: DataFrame, value: str = "valor") -> DataFrame:
    """Flat envelope rows: message key, op, table, lsn, commit time, images as JSON text."""
    env = envelopes(messages, value)
    return env.select(
        *MESSAGE_KEYS,
        F.col("env.op").alias("op"),
        F.col("env.source.table").alias("tabela"),
        F.col("env.source.lsn").alias("lsn"),
        F.col("env.source.ts_ms").alias("commit_ms"),
        F.col("env.before").alias("before_json"),
        F.col("env.after").alias("after_json"),
    )


def with_images(rows: DataFrame, image: T.StructType) -> DataFrame:
    """Parse ``before_json`` and ``after_json`` into typed ``before`` and ``after`` structs."""
    return rows.withColumn("before", F.from_json("before_json", image)) \
               .withColumn("after", F.from_json("after_json", image))


def table_events(messages: DataFrame, table: str, image: T.StructType, value: str = "valor") -> DataFrame:
    """Envelope rows of one source table with typed images and the row key.

    ``key`` is ``after.id``, or ``before.id`` for deletes.
    """
    rows = with_images(envelope_rows(messages, value).where(F.col("tabela") == table), image)
    key = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
    return rows.withColumn("key", key)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per lsn: redeliveries collapse to their earliest-offset copy."""
    return latest_per_key(events, ["lsn"], ["particao", "deslocamento"], earliest=True)


def commit_date_parts(commit_ms: str = "commit_ms") -> list[Column]:
    """year, month and day of the UTC commit date."""
    day = utc_date_of_millis(F.col(commit_ms))
    return [F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")]


def typed_people(image: str) -> list[Column]:
    """Typed people columns from an image struct column."""
    return [
        F.col(f"{image}.id").alias("id"),
        F.col(f"{image}.nome").alias("nome"),
        F.col(f"{image}.sexo").alias("sexo"),
        epoch_days_to_date(F.col(f"{image}.dt_nasc")).alias("dt_nasc"),
        epoch_micros_to_timestamp(F.col(f"{image}.created_at")).alias("created_at"),
        epoch_micros_to_timestamp(F.col(f"{image}.updated_at")).alias("updated_at"),
    ]


def typed_orders(image: str) -> list[Column]:
    """Typed order columns from an image struct column; amounts rounded half-up to cents."""
    return [
        F.col(f"{image}.id").alias("id"),
        F.col(f"{image}.id_pessoa").alias("id_pessoa"),
        epoch_micros_to_timestamp(F.col(f"{image}.dt_venda")).alias("dt_venda"),
        F.round(F.col(f"{image}.valor_total"), 2).cast("decimal(10,2)").alias("valor_total"),
        epoch_micros_to_timestamp(F.col(f"{image}.created_at")).alias("created_at"),
        epoch_micros_to_timestamp(F.col(f"{image}.updated_at")).alias("updated_at"),
    ]


def _times(image: str) -> list[Column]:
    return [epoch_micros_to_timestamp(F.col(f"{image}.{c}")).alias(c) for c in ("created_at", "updated_at")]


def typed_items(image: str) -> list[Column]:
    """Typed columns of order lines from an image struct column; amounts rounded half-up to cents."""
    return [*(F.col(f"{image}.{c}").alias(c) for c in ("id_pedido", "id_produto", "qtde")),
            F.round(F.col(f"{image}.valor_total"), 2).cast("decimal(10,2)").alias("valor_total"), *_times(image)]


def typed_audit(image: str) -> list[Column]:
    """Typed columns of audit rows from an image struct column."""
    return [*(F.col(f"{image}.{c}").alias(c) for c in ("id_pedido", "dispositivo", "geohash", "telefone")), *_times(image)]


def latest_state(events: DataFrame, key: str = "key", seq: str = "lsn") -> DataFrame:
    """The last event per key by ``seq``, with keys whose last event is a delete removed.

    An aggregate (``max_by``) picks the winner, so arrival order and redeliveries do
    not matter and a hot key is combined map-side.
    """
    last = events.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in events.columns if c != key]), sort_key(seq)).alias("_e"))
    return last.select(key, "_e.*").where(F.col("op") != "d")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change events that turn snapshot ``old`` into ``new``.

    Full outer join on the key: ``c`` only in new, ``d`` only in old, ``u`` when any
    column differs NULL-safely. With an empty ``old`` every new row is an ``r`` event.
    Output: op, the key columns, ``before`` and ``after`` full images.
    """
    keys = list(keys)
    if old.isEmpty():
        return snapshot_events(new, keys)
    cols = new.columns
    o = old.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("before"))
    n = new.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("after"))
    joined = o.join(n, keys, "full_outer")
    changed = ~F.col("before").eqNullSafe(F.col("after"))
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(changed, F.lit("u")))
    return joined.select(op.alias("op"), *keys, "before", "after").where(F.col("op").isNotNull())


def snapshot_events(new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A first snapshot: every row as an ``r`` event with no before image."""
    cols = new.columns
    return new.select(F.lit("r").alias("op"), *keys,
                      F.lit(None).cast(T.StructType([new.schema[c] for c in cols])).alias("before"),
                      F.struct(*[F.col(c) for c in cols]).alias("after"))


def apply_events(old: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply change events (one per key) to a snapshot: the inverse of ``snapshot_diff``."""
    keys = list(keys)
    untouched = old.join(events.select(*keys), keys, "left_anti")
    upserted = events.where(F.col("op") != "d").select("after.*")
    return untouched.unionByName(upserted.select(*old.columns))


def scd2_periods(events: DataFrame, key: str, tracked: Sequence[str], seq: str, at: str,
                 chunk: str, keep: Sequence[str] = ()) -> DataFrame:
    """Type 2 history: one row per period during which the ``tracked`` values held.

    ``events`` holds one row per event: ``key``, ``op``, the tracked values, the sequence
    ``seq`` and the commit time ``at``; ``chunk`` is non-decreasing in ``seq`` (the commit
    day). An r, c or u event whose values differ (NULL-safely) from the open period opens
    a new period and closes the open one at its time; a repeat of the open values is
    skipped; ``d`` closes the open period. Since a skipped event repeats the open period,
    comparing with the previous event is enough: a period opens unless the previous
    event is a non-delete with the same values. Periods end at the next opening or
    delete. Output: key, the columns in ``keep`` of the event that opened the period, tracked
    values, valid_from, valid_to (exclusive; NULL while open), is_current.
    """
    tracked = list(tracked)
    with_prev = previous_row(events, [key], chunk, [seq], ["op", *tracked], prefix="p_", flag="_has_prev")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    continues = F.col("_has_prev") & (F.col("p_op") != "d") & same
    opens = (F.col("op") != "d") & ~F.coalesce(continues, F.lit(False))
    boundaries = with_prev.where(opens | (F.col("op") == "d")).select(
        key, "op", *tracked, seq, at, chunk, opens.alias("_opens"))
    closed = next_non_null(boundaries.withColumn("_end", F.col(at)), [key], chunk, [seq], ["_end"])
    return closed.where(F.col("_opens")).select(
        key, *keep, *tracked, F.col(at).alias("valid_from"), F.col("next__end").alias("valid_to"),
        F.col("next__end").isNull().alias("is_current"))


def commit_timestamp(commit_ms: str = "commit_ms") -> Column:
    """The commit time as a zoneless UTC timestamp."""
    return epoch_millis_to_timestamp(F.col(commit_ms))

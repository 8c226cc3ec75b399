"""Change capture: raw messages -> bronze -> typed changes -> current state.

Every message of a key sits in one topic partition in change order, but
connector restarts replay older messages at higher offsets, so the order that
decides is ``(ts_ms, offset)``: the change with the greater pair wins, whatever
its operation. Deletes are kept in the reduced state as markers so that an older
change arriving later cannot revive a deleted row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quizlake.functions import iso_timestamp
from quizlake.schemas import (
    DELETE_OP, REASON_BAD_OP, REASON_MISSING_KEY, REASON_MISSING_TS, REASON_UNPARSEABLE,
    VALID_OPS, TableSpec,
)

POSITION = ["topic", "partition", "offset"]
ORDER = ["ts_ms", "offset"]


def bronze_ingest(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Bronze rows: key and value decoded as UTF-8 text, message position and
    broker time kept, landing time stamped. Nothing is parsed or dropped, so the
    same function serves a batch export and a stream."""
    stamp = now if now is not None else F.current_timestamp()
    return messages.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        stamp.cast("timestamp").alias("ingestion_timestamp"),
    )


#: Unquoted JSON values that a text field would take over as their text.
_UNQUOTED = r"^(-?\d|true$|false$|\[|\{)"
#: Change times beyond the year 9999 are no timestamps.
_MAX_TS_MS = 253_402_300_799_999


def _quoted_text(field: Column, path: Column) -> Column:
    """``field`` unless its JSON value at ``path`` is not a string. Only the rare
    texts that look like another type are looked up in the message again."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), path, "variant"))
    return F.when(~field.rlike(_UNQUOTED) | (kind == "STRING"), field)


def decode(bronze: DataFrame, spec: TableSpec, with_extra: bool = False) -> DataFrame:
    """Classify and decode every bronze row in a single JSON parse.

    Output: position, ``kafka_timestamp``, raw ``value``, ``op``, ``ts_ms``,
    ``change_ts``, ``reason`` (null for a valid change and for a tombstone),
    ``is_change`` and the typed columns of the required image (``after`` for
    c, r and u, ``before`` for d). A field of the wrong JSON type is null; the
    row stays. A ``ts_ms`` after the year 9999, such as one in nanoseconds, counts
    as missing.
    """
    # As the only element of an array, a message with anything before or after
    # its object does not parse, or gives more than one element.
    found = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(spec.envelope_schema()),
                        {"allowSingleQuotes": "false"})
    # The parse is expensive and every later column reads it. A filter placed on
    # a derived column would otherwise be pushed below the parsing projection
    # with the parse inlined once per reference. Emitting the parsed envelope
    # from a generator makes it a generated column, which filters cannot be
    # pushed beneath, so each message is parsed exactly once. Filters on raw
    # message columns belong on the input, before decoding.
    df = bronze.select("topic", "partition", "offset", "kafka_timestamp", "value",
                       F.explode(F.array(found)).alias("_found"))
    df = df.withColumn("_e", F.get("_found", F.lit(0)))
    op, ts_ms = F.col("_e.op"), F.col("_e.ts_ms")
    image = F.when(op == DELETE_OP, F.col("_e.before")).otherwise(F.col("_e.after"))
    is_object = (F.size("_found") == 1) & F.col("_e").isNotNull() & F.col("value").rlike(r"\}\s*$")
    reason = (F.when(F.col("value").isNull(), F.lit(None).cast("string"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit(REASON_UNPARSEABLE))
              .when(~F.coalesce(op.isin(*VALID_OPS), F.lit(False)), F.lit(REASON_BAD_OP))
              .when(ts_ms.isNull() | ~ts_ms.between(-_MAX_TS_MS, _MAX_TS_MS), F.lit(REASON_MISSING_TS))
              .when(image.isNull() | image["id"].isNull(), F.lit(REASON_MISSING_KEY)))
    df = df.select(
        "topic", "partition", "offset", "kafka_timestamp", "value",
        op.alias("op"), ts_ms.alias("ts_ms"), reason.alias("reason"), image.alias("_img"),
    )
    typed = []
    for name, dtype in spec.typed(with_extra):
        v = F.col("_img")[name]
        if isinstance(dtype, T.TimestampType):
            v = iso_timestamp(v)
        elif isinstance(dtype, T.StringType):
            v = _quoted_text(v, F.when(F.col("op") == DELETE_OP, f"$.before.{name}").otherwise(f"$.after.{name}"))
        typed.append(v.alias(name))
    return df.select(
        "topic", "partition", "offset", "kafka_timestamp", "value", "op", "ts_ms",
        F.when(F.col("ts_ms").between(-_MAX_TS_MS, _MAX_TS_MS), F.timestamp_millis("ts_ms")).alias("change_ts"), "reason",
        (F.col("value").isNotNull() & F.col("reason").isNull()).alias("is_change"),
        *typed,
    )


def valid_changes(decoded: DataFrame) -> DataFrame:
    """The valid changes of :func:`decode` output (tombstones and rejected
    messages dropped)."""
    return decoded.where("is_change").drop("reason", "is_change", "value")


def parse_changes(bronze: DataFrame, spec: TableSpec, with_extra: bool = False) -> DataFrame:
    """One typed change row per distinct message position that is a valid change."""
    return valid_changes(decode(bronze, spec, with_extra)).dropDuplicates(POSITION)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be applied, one per position, with the raw text and
    the first failing reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select(*POSITION, "value", "reason")
            .dropDuplicates(POSITION))


def reduce_latest(changes: DataFrame, spec: TableSpec, with_extra: bool = False,
                  extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """The change with the greatest ``(ts_ms, offset)`` per key, deletes included.

    ``max_by`` is an ordinary aggregate, so each map task first reduces its own
    rows per key and a key with very many changes never forms one large group.
    Exact repeats of a message tie on the order and carry identical values.
    """
    cols = ["op", "ts_ms", "offset", "change_ts"] + list(extra_cols) + [
        c for c in spec.columns + (spec.extra_columns if with_extra else []) if c != spec.key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (changes.groupBy(spec.key)
            .agg(F.max_by(packed, F.struct(*[F.col(c) for c in ORDER])).alias("_r"))
            .select(spec.key, "_r.*"))


def state_view(latest: DataFrame, spec: TableSpec, processed_at: Column | None = None,
               soft_delete: bool = False, with_extra: bool = False) -> DataFrame:
    """Public current-state rows from reduced changes (see :func:`reduce_latest`).

    Hard delete drops keys whose last change is a delete; soft delete keeps them
    with the delete's before image and ``is_deleted`` true.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    cols = spec.columns
    out = [F.col(c) for c in cols] + [stamp.cast("timestamp").alias("silver_processed_at")]
    if with_extra:
        out += [F.col(c) for c in spec.extra_columns]
    if soft_delete:
        return latest.select(*out, (F.col("op") == DELETE_OP).alias("is_deleted"))
    return latest.where(F.col("op") != DELETE_OP).select(*out)


def current_state(bronze: DataFrame, spec: TableSpec, processed_at: Column | None = None,
                  soft_delete: bool = False, with_extra: bool = False) -> DataFrame:
    """Bronze rows of one topic -> its current-state table, in one job."""
    changes = valid_changes(decode(bronze, spec, with_extra))
    return state_view(reduce_latest(changes, spec, with_extra), spec, processed_at,
                      soft_delete, with_extra)

"""Messages of the meter message log: payload cleaning, routing and unnesting.

The log has the record layout of a Kafka topic (topic, partition, offset,
timestamp, key, value, headers).  Payloads are parsed once into Spark's
VARIANT type with ``try_parse_json`` and then navigated with ``variant_get``:
envelope shapes are known, so no schema inference pass is needed, and a
malformed message gives a null variant instead of failing the batch.
Numbers read as text keep their decimal value (no float rounding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import json_payload, utf8_text
from caudal.operators.itron import ALARM_FIELDS
from caudal.session import spread

FLAT_FIELDS = ["fecha", "id", "id_watersupply", "numero_serie", "precision", "unidad", "valor", "version"]
OLD_READING_FIELDS = ["unidad", "version", "id", "numero_serie", "fecha", "valor"]
EDGE_FIELDS = ["fecha", "tipo_activo", "tipo_activo_padre", "serial_number", "id", "id_padre"]
# The older spelling of one alarm field, written by the newer producer.
NO_FLOW_OLD = "intervalo_tiempo_sin_paso_agua"
NO_FLOW = "intervalo_tiempo__sin_paso_agua"


def vget(v: Column, path: str, type_ddl: str = "string") -> Column:
    """``try_variant_get`` of a path; null when absent or of another shape."""
    return F.try_variant_get(v, path, type_ddl)


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``text`` (value as UTF-8) and ``payload`` (text from the first '{', else null)."""
    return messages.withColumn("text", utf8_text("value")).withColumn("payload", json_payload(F.col("text")))


def clean_json(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned payloads, rejects): a value with no '{' is rejected with reason no_brace."""
    df = with_payload(messages)
    return df.filter(F.col("payload").isNotNull()), df.filter(F.col("payload").isNull()).withColumn(
        "reason", F.lit("no_brace")
    )


# A register as a JSON number, and what is added beside it: the number as it was written.
VALOR_NUMBER = r'(?<!\\)"valor"(\s*:\s*)(-?[0-9][-+.0-9eE]*)'
VALOR_WITH_TEXT = '"valor"$1$2,"valor_text":"$2"'


def valor_text(reading: Column) -> Column:
    """A reading's ``valor`` as it was written, such as 4390.0 or 5e-05."""
    return F.coalesce(vget(reading, "$.valor_text"), vget(reading, "$.valor"))


def parsed(messages: DataFrame, topic: str | list[str] | None = None, with_valor_text: bool = False) -> DataFrame:
    """Messages of the topic(s) with ``payload`` and its parsed variant ``v``.

    ``v`` is null when the payload is missing or is not valid JSON.  JSON parsers keep a number's value, not
    its text; ``with_valor_text`` adds the text of each ``valor`` beside it.
    """
    if topic is not None:
        topics = [topic] if isinstance(topic, str) else topic
        messages = messages.filter(F.col("topic").isin(*topics))
    messages = spread(messages)
    # One parse per message: the one-element explode turns the variant into a
    # plain column, so the many field lookups below never re-parse the text.
    payload = F.regexp_replace("payload", VALOR_NUMBER, VALOR_WITH_TEXT) if with_valor_text else F.col("payload")
    return with_payload(messages).select("*", F.explode(F.array(F.try_parse_json(payload))).alias("v"))


def flat_readings(messages: DataFrame, valor_as_text: bool = False) -> DataFrame:
    """The eight fields of each one-reading message on the flat readings topic.

    Other keys are ignored and missing ones give null.  ``valor`` is a
    decimal(18,6), or the number's text with ``valor_as_text``; anything but a number gives null.
    """
    df = parsed(messages, "lecturas", with_valor_text=True).filter(F.col("v").isNotNull())
    cols = []
    for f in FLAT_FIELDS:
        if f == "valor":
            # only numbers have their text beside them
            text = vget(F.col("v"), "$.valor_text")
            cols.append((text if valor_as_text else text.try_cast("decimal(18,6)")).alias("valor"))
        else:
            cols.append(vget(F.col("v"), f"$.{f}").alias(f))
    return df.select("topic", "partition", "offset", "timestamp", *cols)


def flat_rejects(messages: DataFrame) -> DataFrame:
    """Flat-topic messages that are not a JSON object, with a reason."""
    df = parsed(messages, "lecturas").filter(F.col("v").isNull())
    reason = F.when(F.col("payload").isNull(), "no_brace").otherwise("invalid_json")
    return df.select("topic", "partition", "offset", reason.alias("reason"))


def _is_array(v: Column, key: str) -> Column:
    return vget(v, f"$.{key}", "array<variant>").isNotNull()


def with_kind(messages: DataFrame) -> DataFrame:
    """Add ``kind``: topology, readings or rejected, decided per message."""
    v = F.col("v")
    kind = (
        F.when(v.isNull(), F.lit("rejected"))
        .when(_is_array(v, "topologias") | _is_array(v, "topologia"), F.lit("topology"))
        .when(_is_array(v, "lecturas"), F.lit("readings"))
        .otherwise(F.lit("rejected"))
    )
    reason = (
        F.when(F.col("payload").isNull(), F.lit("no_brace"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(kind == "rejected", F.lit("unknown_shape"))
    )
    return messages.withColumn("kind", kind).withColumn("reason", reason)


def route_envelopes(messages: DataFrame, topic: str = "lecturasgenericas") -> DataFrame:
    """Every message of the generic topic with its kind and, for rejects, a reason."""
    return with_kind(parsed(messages, topic, with_valor_text=True))


def _items(df: DataFrame, array: Column, name: str = "e") -> DataFrame:
    return df.select("*", F.posexplode(array).alias("item", name))


def envelope_readings(routed: DataFrame) -> DataFrame:
    """One row per reading of reading envelopes, in either layout.

    Older layout: each ``lecturas`` element.  Newer: each
    ``lecturas[*].Datolecturas[*]`` element, numbered across the message.
    Values are text; ``valor`` is the number's text.  ``id_watersupply`` is
    null in the older layout.
    """
    env = routed.filter(F.col("kind") == "readings")
    arr = vget(F.col("v"), "$.lecturas", "array<variant>")
    # Each element is either a reading (older) or holds a list of readings
    # (newer); flattening in the row numbers readings across the message in
    # document order without any shuffle.
    readings = F.flatten(
        F.transform(arr, lambda e: F.coalesce(vget(e, "$.Datolecturas", "array<variant>"), F.array(e)))
    )
    exploded = env.select(
        "topic", "partition", "offset", "timestamp", F.posexplode(readings).alias("item", "r")
    )
    r = F.col("r")
    return exploded.select(
        "topic", "partition", "offset", "timestamp",
        F.col("item").cast("int").alias("item"),
        *[(valor_text(r) if f == "valor" else vget(r, f"$.{f}")).alias(f) for f in OLD_READING_FIELDS],
        vget(r, "$.id_watersupply").alias("id_watersupply"),
        vget(r, "$.precision").alias("precision"),
    )


def envelope_alarms(routed: DataFrame) -> DataFrame:
    """Alarm records of reading envelopes, keyed by meter.

    Older layout: one row from ``alarmas`` (item 0).  Newer: one row per
    ``lecturas`` element from its ``informacionAdicional``, with id and
    numero_serie from its first reading.  The no-flow interval is read from
    either spelling.
    """
    env = routed.filter(F.col("kind") == "readings")
    v = F.col("v")
    older = env.filter(vget(v, "$.alarmas", "variant").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.lit(0).alias("item"),
        vget(v, "$.alarmas", "variant").alias("a"),
        vget(v, "$.alarmas.id").alias("id"),
        vget(v, "$.alarmas.numero_serie").alias("numero_serie"),
    )
    groups = env.select(
        "topic", "partition", "offset", "timestamp",
        F.posexplode(vget(v, "$.lecturas", "array<variant>")).alias("item", "e"),
    ).filter(vget(F.col("e"), "$.informacionAdicional", "variant").isNotNull())
    newer = groups.select(
        "topic", "partition", "offset", "timestamp", F.col("item").cast("int").alias("item"),
        vget(F.col("e"), "$.informacionAdicional", "variant").alias("a"),
        vget(F.col("e"), "$.Datolecturas[0].id").alias("id"),
        vget(F.col("e"), "$.Datolecturas[0].numero_serie").alias("numero_serie"),
    )
    both = older.unionByName(newer)
    a = F.col("a")
    fields = []
    for f in ALARM_FIELDS:
        c = vget(a, f"$.{f}")
        if f == NO_FLOW:
            c = F.coalesce(c, vget(a, f"$.{NO_FLOW_OLD}"))
        fields.append(c.alias(f))
    return both.select("topic", "partition", "offset", "timestamp", "item", "id", "numero_serie", *fields)


def envelope_topology(routed: DataFrame) -> DataFrame:
    """One edge row per element of ``topologias``, or ``topologia`` when that is absent."""
    env = routed.filter(F.col("kind") == "topology")
    v = F.col("v")
    arr = F.coalesce(vget(v, "$.topologias", "array<variant>"), vget(v, "$.topologia", "array<variant>"))
    edges = env.select("topic", "partition", "offset", "timestamp", F.posexplode(arr).alias("item", "e"))
    e = F.col("e")
    fecha = vget(e, "$.fecha")
    return edges.select(
        "topic", "partition", "offset", "timestamp", F.col("item").cast("int").alias("item"),
        fecha.alias("fecha"),
        F.try_to_timestamp(fecha, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("fecha_ts"),
        *[vget(e, f"$.{f}").alias(f) for f in EDGE_FIELDS if f != "fecha"],
    )


def split_envelopes(messages: DataFrame, topic: str = "lecturasgenericas") -> DataFrame:
    """One message per ``lecturas[*].Datolecturas[*]`` element of newer-layout envelopes.

    ``value`` is the element as JSON with its keys and values; header fields
    and ``informacionAdicional`` are not forwarded.
    """
    routed = route_envelopes(messages, topic).filter(F.col("kind") == "readings")
    arr = vget(F.col("v"), "$.lecturas", "array<variant>")
    none = F.array().cast("array<variant>")
    items = F.flatten(F.transform(arr, lambda e: F.coalesce(vget(e, "$.Datolecturas", "array<variant>"), none)))
    return routed.select("partition", "offset", F.posexplode(items).alias("item", "r")).select(
        "partition", "offset", F.col("item").cast("int").alias("item"),
        F.regexp_replace(F.to_json(F.col("r")), r'"valor":[^,]*,"valor_text":"([^"]*)"', '"valor":$1').alias("value"),
    )


def generic_readings_table(messages: DataFrame) -> DataFrame:
    """One generic reading per message: a flat reading, or an envelope's last reading.

    ``fabricante`` comes from the envelope header ('' when absent).
    """
    df = parsed(messages, ["lecturas", "lecturasgenericas"], with_valor_text=True).filter(F.col("v").isNotNull())
    v = F.col("v")
    arr = vget(v, "$.lecturas", "array<variant>")
    # a group is a list of readings or a reading itself; the last group may be empty
    readings = F.flatten(F.transform(arr, lambda g: F.coalesce(vget(g, "$.Datolecturas", "array<variant>"), F.array(g))))
    reading = F.when(F.col("topic") == "lecturas", v).otherwise(F.try_element_at(readings, F.lit(-1)))
    out = df.select(
        "partition", "offset", reading.alias("r"),
        F.coalesce(vget(v, "$.fabricante"), F.lit("")).alias("fabricante"),
        F.col("topic"),
    ).filter(F.col("r").isNotNull())
    r = F.col("r")
    return out.select(
        "partition", "offset",
        vget(r, "$.id").alias("id"), vget(r, "$.numero_serie").alias("numero_serie"), "fabricante",
        vget(r, "$.version").alias("version"), vget(r, "$.unidad").alias("unidad"),
        vget(r, "$.fecha").alias("fecha"), valor_text(r).alias("valor"),
    )


def generic_topology_table(messages: DataFrame) -> DataFrame:
    """One row per topology message: its last edge, fields as text ('' when absent)."""
    routed = route_envelopes(messages).filter(F.col("kind") == "topology")
    v = F.col("v")
    arr = F.coalesce(vget(v, "$.topologias", "array<variant>"), vget(v, "$.topologia", "array<variant>"))
    last = routed.select("partition", "offset", F.try_element_at(arr, F.lit(-1)).alias("e")).filter(
        F.col("e").isNotNull()
    )
    return last.select(
        "partition", "offset", *[F.coalesce(vget(F.col("e"), f"$.{f}"), F.lit("")).alias(f) for f in EDGE_FIELDS]
    )


def measure_requests(messages: DataFrame, topic: str = "medidas") -> DataFrame:
    """Every ``{id, timestamp, measure}`` message with the first part at fault in ``reason``, null if it can be stored.

    ``json``: no JSON object.  ``timestamp``: no number of epoch seconds, or finer than a microsecond; zeros at the end don't
    make it finer.  ``id``, ``measure``: given, but no whole number of 64 bits.
    """
    parts = parsed(messages, topic).select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_timestamp"), "text", "v",
        # a JSON object from the first character on, and the kind of each value, found once for each message
        F.explode(F.array(F.when(F.col("v").isNotNull(), F.struct(*(F.schema_of_variant(vget(F.col("v"), f"$.{f}", "variant")).alias(f) for f in ("id", "timestamp", "measure")))))).alias("kinds"),
    )
    seconds = vget(F.col("v"), "$.timestamp", "decimal(38,18)")
    # more digits than the decimal holds show in the number's text
    exact = (seconds == seconds.try_cast("decimal(26,6)").cast("decimal(38,18)")) & ~vget(F.col("v"), "$.timestamp").rlike(r"\.[0-9]{6}[0-9]*[1-9]$")
    whole = lambda name: F.coalesce(F.col(f"kinds.{name}").isin("BIGINT", "VOID"), F.lit(True))
    reason = (
        F.when(F.col("v").isNull(), "json")
        .when(~F.coalesce(F.col("kinds.timestamp").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") & exact, F.lit(False)), "timestamp")
        .when(~whole("id"), "id")
        .when(~whole("measure"), "measure")
    )
    return parts.select(
        "topic", "partition", "offset", "broker_timestamp", F.col("text").alias("value"),
        vget(F.col("v"), "$.id", "bigint").alias("id"),
        F.timestamp_micros((seconds.try_cast("decimal(26,6)") * 1_000_000).try_cast("bigint")).alias("timestamp"),
        vget(F.col("v"), "$.measure", "bigint").alias("measure"),
        reason.alias("reason"),
    )


def measure_table(messages: DataFrame, topic: str = "medidas") -> tuple[DataFrame, DataFrame]:
    """(measures, rejects) from ``{id, timestamp, measure}`` messages, as :func:`measure_requests` judges them.

    ``id`` and ``measure`` are null when JSON null or absent.
    """
    judged = measure_requests(messages, topic)
    ok = judged.where("reason is null").select("partition", "offset", "broker_timestamp", "id", "timestamp", "measure")
    return ok, judged.where("reason is not null").select("topic", "partition", "offset", "value", "reason")


def measure_export(measures: DataFrame) -> DataFrame:
    """Measures as JSON messages ``{id, timestamp, measure}``.

    ``timestamp`` is epoch seconds with its fraction; null fields are written
    as JSON null, never omitted.
    """
    secs = (F.unix_micros(F.col("timestamp")).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    body = F.struct(F.col("id"), secs.alias("timestamp"), F.col("measure"))
    return measures.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))



def inferred_schema(parsed_messages: DataFrame) -> str:
    """The union schema of all parsed payloads, as a DDL type string.

    ``schema_of_variant_agg`` merges the schemas in a distributed aggregate;
    only the resulting type string reaches the driver.
    """
    s = parsed_messages.filter(F.col("v").isNotNull()).select(F.schema_of_variant_agg("v").alias("s")).first()["s"]
    if s is None:
        return "STRUCT<>"
    return s.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")


def infer_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Parse messages with the union of their schemas: every field seen becomes a column."""
    df = parsed(messages, topic) if topic else parsed(messages)
    ddl = inferred_schema(df)
    typed = df.filter(F.col("v").isNotNull()).select(
        "partition", "offset", F.try_variant_get(F.col("v"), "$", ddl).alias("_m")
    )
    return typed.select("partition", "offset", "_m.*")

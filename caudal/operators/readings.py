"""Meter-days to register readings, and the consumption analytics built on them.

A reading is the cumulative register at an hour: the day's midnight base plus
the weight times the pulses of the earlier hours.  The 24 prefix sums are
plain column arithmetic over the 24 pulse columns, so the expansion is one
code-generated projection followed by an explode, with no shuffle between the
XML decoding and the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.text import offset_hour_text, to_long, uuid_shaped


def _pulse_columns(df: DataFrame) -> DataFrame:
    """Add p0..p23: each pulse as a 64-bit integer, 0 when null or not a number."""
    return df.select(
        "*",
        *[F.coalesce(to_long(F.try_element_at("pulses", F.lit(k + 1))), F.lit(0)).alias(f"p{k}") for k in range(24)],
    )


def pulse_sums(first: int, last: int) -> Column:
    """The cumulative pulse counts before the hours first..last as one array of bigint; a pulse that is no number counts 0.

    The array is built by one fold.  As 24 sums of columns, the generated code would grow with the square of
    the hours, beyond what the JVM compiles.
    """
    counts = F.transform(F.array(*[F.lit(k) for k in range(1, last + 1)]), lambda k: F.coalesce(to_long(F.try_element_at("pulses", k)), F.lit(0)))
    start = F.array(F.lit(0).cast("bigint"))
    sums = F.aggregate(counts, start, lambda done, count: F.array_append(done, F.element_at(done, -1) + count))
    return F.slice(sums, first + 1, last - first + 1)


def _pulses_before(hour: int) -> Column:
    """The count before one hour, from the columns p0..p23."""
    total: Column = F.lit(0).cast("bigint")
    for h in range(hour):
        total = total + F.col(f"p{h}")
    return total.cast("decimal(18,0)")


def _value(cum: Column) -> Column:
    return (F.col("base") + F.col("weight") * cum).cast("decimal(26,6)")


def hourly_readings(calibrated: DataFrame) -> DataFrame:
    """24 readings per meter-day at the start of each hour, 0 to 23.

    fecha is the day at that hour at offset +01:00 every day of the year.
    reading_id is a UUID-shaped md5 of version, id, numero_serie and the fecha
    text, so replays of the same day give the same ids.
    """
    keep = [c for c in ("file_id", "modification_time", "meter_pos", "day_pos", "route_id") if c in calibrated.columns]
    exploded = calibrated.select(
        "path", *keep, "version", "id", "numero_serie", "data_date", "unidad", "precision", "base", "weight",
        F.posexplode(pulse_sums(0, 23)).alias("hour", "pulses_before"),
    ).withColumn("valor", _value(F.col("pulses_before").cast("decimal(18,0)")))
    fecha_text = offset_hour_text(F.col("data_date"), F.col("hour"))
    fecha = F.timestamp_seconds(F.unix_date("data_date").cast("bigint") * 86400 + (F.col("hour") - 1) * 3600)
    return exploded.select(
        uuid_shaped(F.col("version"), F.col("id"), F.col("numero_serie"), fecha_text).alias("reading_id"),
        "version", "id", "numero_serie",
        fecha.alias("fecha"),
        "valor", "unidad", "precision", "path", *keep, "data_date", "hour",
        fecha_text.alias("fecha_text"),
    )


def with_hour_values(calibrated: DataFrame) -> DataFrame:
    """Add ``hour_values``: the meter-day's 24 registers at the start of each hour."""
    values = F.transform(pulse_sums(0, 23), lambda s: _value(s.cast("decimal(18,0)")))
    return calibrated.select("*", values.alias("hour_values"))


def hour_instant(day: Column, hour: Column) -> Column:
    """The start of an hour of a day at offset +01:00, every day of the year."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + (hour - 1) * 3600)


HOURLY_COLUMNS = ["reading_id", "version", "id", "numero_serie", "fecha", "valor", "unidad", "precision", "path"]


def hourly_readings_end(calibrated: DataFrame) -> DataFrame:
    """24 readings per meter-day at the end of each hour, 1 to 24.

    fecha is a wall time with no zone; hour 24 is 00:00 of the next day.
    unidad is the PulseValueUnit Unit text, '' when absent.
    """
    keep = [c for c in ("meter_pos", "day_pos") if c in calibrated.columns]
    exploded = calibrated.select(
        "path", *keep, "version", "id", "numero_serie", "data_date", "base", "weight",
        F.coalesce(F.col("unit"), F.lit("")).alias("unidad"),
        F.posexplode(pulse_sums(1, 24)).alias("pos", "pulses_before"),
    ).withColumn("valor", _value(F.col("pulses_before").cast("decimal(18,0)")))
    fecha = F.timestamp_add("HOUR", F.col("pos") + 1, F.col("data_date").cast("timestamp_ntz"))
    return exploded.select(
        "version", "id", "numero_serie", fecha.alias("fecha"), "valor", "unidad", "path",
        *keep, "data_date", (F.col("pos") + 1).alias("hour"),
    )


HOURLY_END_COLUMNS = ["version", "id", "numero_serie", "fecha", "valor", "unidad", "path"]

METER = ["version", "id", "numero_serie"]


def latest_meter_days(calibrated: DataFrame) -> DataFrame:
    """One row per meter and data_date: the copy from the latest file.

    A meter-day delivered again (re-sent or overlapping exports) keeps the
    version of the most recently modified file, the path breaking ties.  The
    shuffle is on the meter key, which spreads well; a single meter only ever
    has one row per day and delivery.
    """
    order = [F.col("modification_time").desc_nulls_last(), F.col("path").desc(), F.col("day_pos").desc()]
    w = Window.partitionBy(*METER, "data_date").orderBy(*order)
    return calibrated.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def daily_consumption(calibrated: DataFrame) -> DataFrame:
    """Per meter and day: consumo = weight x all 24 pulses, and the closing register."""
    df = _pulse_columns(latest_meter_days(calibrated))
    total = _pulses_before(24)
    consumo = (F.col("weight") * total).cast("decimal(26,6)")
    return df.select(
        *METER, "data_date", consumo.alias("consumo"),
        (F.col("base") + consumo).cast("decimal(26,6)").alias("cierre"),
        "base", "weight", "pulses", "path",
    )


def hourly_consumption(calibrated: DataFrame) -> DataFrame:
    """Water used by each meter in each hour: the next hour's reading minus this one.

    Within a meter-day the difference of consecutive readings is exactly the
    weight times that hour's pulses, so hours 0-22 come from the row itself.
    Hour 23 ends at the next day's base: one join of meter-days on (meter,
    day), keyed by day as well as meter, so a meter with many rows still
    spreads over many tasks.  A missing next day gives null.  Repeated
    deliveries of a meter-day count once (the latest file).
    """
    latest = _pulse_columns(latest_meter_days(calibrated))
    # The last reading of the day is at hour 23: base plus pulses of hours 0-22.
    last = (F.col("base") + F.col("weight") * _pulses_before(23)).cast("decimal(26,6)")
    days = latest.select(
        *METER, "data_date", "weight", last.alias("close"),
        F.array(*[F.col(f"p{h}") for h in range(24)]).alias("p"),
    )
    nxt = latest.select(
        *METER, F.date_sub("data_date", 1).alias("data_date"), F.col("base").alias("next_base")
    )
    joined = days.join(nxt, [*METER, "data_date"], "left")
    per_hour = joined.select(
        *METER, "data_date", "weight", "close", "next_base", F.posexplode("p").alias("hour", "pulses")
    )
    consumo = F.when(
        F.col("hour") < 23, F.col("weight") * F.col("pulses").cast("decimal(18,0)")
    ).otherwise(F.col("next_base") - F.col("close"))
    fecha = F.timestamp_seconds(F.unix_date("data_date").cast("bigint") * 86400 + (F.col("hour") - 1) * 3600)
    return per_hour.select(*METER, fecha.alias("fecha"), consumo.cast("decimal(27,6)").alias("consumo"))


def meter_day_completeness(meter_days: DataFrame, meters: DataFrame) -> DataFrame:
    """Per meter and day of the windows of the files that list it: present and missing hours.

    ``meters`` are the meter elements with their file's ``start_date`` and ``end_date``; one without any day counts.
    """
    days = meter_days.select(
        "numero_serie", "id", "data_date",
        F.aggregate(
            "pulses", F.lit(0),
            lambda acc, x: acc + F.when(F.trim(x).try_cast("decimal(38,0)").isNull(), 1).otherwise(0),
        ).alias("missing"),
    ).groupBy("numero_serie", "id", "data_date").agg(F.min("missing").alias("missing"))
    window = (
        meters.select(
            "numero_serie", "id",
            F.try_to_timestamp(F.col("start_date"), F.lit("yyyy-MM-dd")).cast("date").alias("s"),
            F.try_to_timestamp(F.col("end_date"), F.lit("yyyy-MM-dd")).cast("date").alias("e"),
        )
        .filter(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
        .distinct()
        .select("numero_serie", "id", F.explode(F.sequence("s", "e")).alias("day"))
        .distinct()
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("numero_serie", "id")]
    days = days.select(F.col("numero_serie").alias("_numero_serie"), F.col("id").alias("_id"), "data_date", "missing")
    joined = window.join(days, [*same, F.col("day") == F.col("data_date")], "left")
    return joined.select(
        "numero_serie", "id", "day",
        F.col("missing").isNotNull().alias("present"),
        F.coalesce(F.col("missing"), F.lit(24)).cast("int").alias("missing_hours"),
    )


def register_regressions(daily: DataFrame) -> DataFrame:
    """Meter-days where the register went down.

    kind 'negative_pulse': some pulse is negative; delta is that pulse times
    the weight (one row per meter-day, the most negative pulse).
    kind 'base_drop': the base is below the previous present day's closing
    register; delta is base minus that close.
    """
    df = _pulse_columns(daily)
    lowest = F.least(*[F.col(f"p{k}") for k in range(24)])
    neg = df.filter(lowest < 0).select(
        "numero_serie", "id", "data_date", F.lit("negative_pulse").alias("kind"),
        (F.col("weight") * lowest.cast("decimal(18,0)")).cast("decimal(27,6)").alias("delta"),
    )
    w = Window.partitionBy("version", "id", "numero_serie").orderBy("data_date")
    prev = F.lag("cierre").over(w)
    drop = (
        daily.select("numero_serie", "id", "data_date", "base", prev.alias("prev_close"))
        .filter(F.col("base") < F.col("prev_close"))
        .select(
            "numero_serie", "id", "data_date", F.lit("base_drop").alias("kind"),
            (F.col("base") - F.col("prev_close")).cast("decimal(27,6)").alias("delta"),
        )
    )
    return neg.unionByName(drop)


def local_day_hour(fecha: Column) -> tuple[Column, Column]:
    """(date, hour) of an instant at the fixed +01:00 offset, whatever the session zone."""
    secs = F.unix_seconds(fecha) + 3600
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int")), (F.floor(secs / 3600) % 24).cast("int")


def leak_meter_days(alarms: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Meter-days whose leak flag is 'true', with consumption in hours 2, 3 and 4.

    The night sum is the weight times the pulses of those hours, taken from
    the latest delivery of the meter-day; hour 0 starts at 00:00 +01:00.
    Both sides are keyed by (meter, day) before the join.
    """
    leaks = (
        alarms.filter(F.col("alarma_fuga") == "true")
        .select("numero_serie", "id", "data_date")
        .distinct()
    )
    latest = _pulse_columns(latest_meter_days(calibrated))
    night_pulses = (F.col("p2") + F.col("p3") + F.col("p4")).cast("decimal(18,0)")
    night = latest.select(
        "numero_serie", "id", "data_date", (F.col("weight") * night_pulses).alias("night")
    ).groupBy("numero_serie", "id", "data_date").agg(F.sum("night").alias("night"))
    return leaks.join(night, ["numero_serie", "id", "data_date"], "left").select(
        "numero_serie", "id", "data_date",
        F.coalesce(F.col("night"), F.lit(0)).cast("decimal(30,6)").alias("night"),
    )

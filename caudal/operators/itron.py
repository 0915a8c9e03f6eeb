"""Itron route exports: XML documents to meter-days, alarms, topology and the wide view.

An export holds one route: a header (route, access point with coordinates,
collectors with their state records) followed by the meters of four device
families, each with one item per day.  The document is handled in two parts:

* the header is read with ``from_xml`` over the whole text using a schema that
  stops at the header.  That pass also validates the document, so a truncated
  or malformed file is rejected as a whole;
* every meter element is cut out with one regular expression and the pieces
  are rebalanced across the cluster before each is read with ``from_xml``.
  The largest route of a delivery can hold many times more meters than the
  others, and without this step a single task would decode all of them.

All values stay as the attribute text; numbers are interpreted later
(:func:`calibrate`).  Attribute text is read without trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.text import to_decimal
from caudal.sources.exports import vendor_files

S = T.StringType()

# The four device families: meter tag, its data wrapper, its day item and the
# day's measurement element.
FAMILIES = [
    ("MiuCybleEverBluV2_1", "MiuCybleEverBluDataV2_1", "MiuCybleEverBluDataItemV2_1", "MiuCybleEverBluDailyDataV2_1"),
    ("MiuCybleFdc", "MiuCybleFdcData", "MiuCybleFdcDataItem", "MiuCybleFdcDailyData"),
    ("MiuPulseEverBluV2", "MiuPulseEverBluDataV2", "MiuPulseEverBluDataItemV2", "MiuPulseEverBluDailyDataV2"),
    ("MiuPulseEverblu", "MiuPulseEverbluData", "MiuPulseEverbluDataItem", "MiuPulseEverbluDailyData"),
]

# The 24 hourly pulse attributes, 00_01 to 23_24.
HOURLY_ATTRS = [f"HourlyConsumptionInPulses{h:02d}_{h + 1:02d}" for h in range(24)]

# Vendor alarm attributes of a day and the alarm-record field each one fills.
ALARM_MAP = [
    ("alarma_fuga", "DailyLeakageAlarm"),
    ("alarma_bateria", "BatteryAlarm"),
    ("alarma_flujo_inverso", "DailyBackflowAlarm"),
    ("alarma_subgasto", "MonthlyBelowAlarm"),
    ("alarma_sobregasto", "MonthlyAboveAlarm"),
    ("alarma_pico_consumo", "DailyPeakAlarm"),
    ("alarma_fraude_magnetico", "MagneticTamperInformation"),
    ("alarma_desinstalacion", "RealTimeRemovalAlarm"),
    ("alarma_manipulacion", "RealTimeTamperAlarm"),
    ("alarma_contador_invertido", "ReversedMeterAlarm"),
    ("volumen_flujo_inverso", "BackflowIndexInCubicMetre"),
]

# The 25 fields of an alarm record, in the record's order.
ALARM_FIELDS = [
    "fecha_inicio", "fecha_fin", "alarma_general", "alarma_bloqueo", "alarma_desincronizacion",
    "tension_bateria", "meses_bateria", "intervalo_tiempo_volumen_flujo_inverso",
    "numero_arranques", "intervalo_tiempo_numero_arranques", "tiempo_sin_paso_agua",
    "intervalo_tiempo__sin_paso_agua", "presion", "temperatura", "alarma_fuga", "alarma_bateria",
    "volumen_flujo_inverso", "alarma_flujo_inverso", "alarma_subgasto", "alarma_sobregasto",
    "alarma_pico_consumo", "alarma_fraude_magnetico", "alarma_desinstalacion",
    "alarma_manipulacion", "alarma_contador_invertido",
]
# The ten yes/no flags among them.
ALARM_FLAGS = [f for f, _ in ALARM_MAP if f != "volumen_flujo_inverso"]

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def _attrs(*names: str) -> list[T.StructField]:
    return [T.StructField("_" + n, S) for n in names]


_STATE = T.StructType(_attrs("InformationDate", "State", "BatteryAlarm"))
_COLLECTOR = T.StructType(
    _attrs("SerialNumber", "ParentSerialNumber")
    + [T.StructField("CollectorStateInformation", T.ArrayType(_STATE))]
)
_ACCESS_POINT = T.StructType(
    _attrs("SerialNumber")
    + [
        T.StructField("AccessPointCoordinates", T.StructType(_attrs("Altitude", "Latitude", "Longitude"))),
        T.StructField("Collectors", T.StructType([T.StructField("Collector", T.ArrayType(_COLLECTOR))])),
    ]
)
HEADER_SCHEMA = T.StructType(
    [
        T.StructField(
            "Route",
            T.StructType(
                _attrs("ID", "Code", "Name", "Message")
                + [
                    T.StructField(
                        "RouteSettings",
                        T.StructType(
                            [
                                T.StructField(
                                    "RouteFdcSettings",
                                    T.StructType(
                                        _attrs("StartDataDate", "EndDataDate", "ExportDateTime")
                                        + [T.StructField("AccessPoint", _ACCESS_POINT)]
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField("_corrupt_record", S),
    ]
)

_DAILY = T.StructType(
    _attrs(
        "IndexAtZeroHourInCubicMetre", "IndexAtZeroHourInPulses", "BackflowIndexInCubicMetre",
        "PulseUnit", "RSSILevel", "ReceptionRetry",
    )
    + _attrs(*HOURLY_ATTRS)
    + _attrs(*[a for _, a in ALARM_MAP if a != "BackflowIndexInCubicMetre"])
    + [T.StructField("PulseValueUnit", T.StructType(_attrs("Value", "PulseWeight", "Unit")))]
)
_ITEM = T.StructType(_attrs("DataDate") + [T.StructField(f[3], _DAILY) for f in FAMILIES])
METER_SCHEMA = T.StructType(
    _attrs("ID", "SerialNumber", "CollectorSerialNumber")
    + [
        T.StructField(wrap, T.StructType([T.StructField(item, T.ArrayType(_ITEM))]))
        for _, wrap, item, _ in FAMILIES
    ]
    + [T.StructField("_corrupt_record", S)]
)

_TAGS = "|".join(f[0] for f in FAMILIES)
# One meter element: its tag, then either '/>' or everything up to its own closing tag.
METER_ELEMENT = rf"(?s)<({_TAGS})(?=[\s/>])(?:[^>]*?/>|.*?</\1>)"


def itron_documents(files: DataFrame) -> DataFrame:
    """One row per Itron export file: validity, header and meter fragments.

    Columns: path, modification_time, ok, reason, header (struct), meters
    (array of meter-element texts in document order).
    """
    docs = vendor_files(files, "ITRON")
    hdr = F.from_xml(F.col("text"), HEADER_SCHEMA, XML_OPTIONS)
    # The parse sits inside a one-element explode: the generator output is a
    # plain column, so later field accesses cannot be folded back into
    # repeated calls of the parser.
    parsed = docs.select(
        "path",
        *[c for c in ("file_id", "modification_time") if c in docs.columns],
        F.explode(F.array(hdr)).alias("header"),
        F.regexp_extract_all(F.col("text"), F.lit(METER_ELEMENT), 0).alias("meters"),
    )
    ok = F.col("header").isNotNull() & F.col("header._corrupt_record").isNull() & F.col("header.Route").isNotNull()
    return parsed.withColumn("ok", ok).withColumn(
        "reason", F.when(~F.col("ok"), F.lit("malformed_xml"))
    )


def rejected_files(docs: DataFrame) -> DataFrame:
    """Itron files that are not well-formed exports, with the reason."""
    return docs.filter(~F.col("ok")).select("path", "reason")


def _collector_summary() -> Column:
    """Each collector of the file: serial, parent and its last state record."""
    collectors = F.col("header.Route.RouteSettings.RouteFdcSettings.AccessPoint.Collectors.Collector")

    def one(c: Column) -> Column:
        last = F.try_element_at(c["CollectorStateInformation"], F.lit(-1))
        return F.named_struct(
            F.lit("serial"), c["_SerialNumber"],
            F.lit("parent"), c["_ParentSerialNumber"],
            F.lit("last_date"), last["_InformationDate"],
            F.lit("state"), last["_State"],
            F.lit("battery_alarm"), last["_BatteryAlarm"],
        )

    return F.transform(F.coalesce(collectors, F.array()), one)


def itron_meters(docs: DataFrame, rebalance: bool = True) -> DataFrame:
    """One row per meter element of a valid file, decoded, in document order.

    Columns: path, modification_time, meter_pos, version, id, numero_serie,
    collector, days (array of day items), plus the file's route, gateway and
    collector summary, which are small and ride along so that later steps need
    no join back to the file.
    """
    fs = "header.Route.RouteSettings.RouteFdcSettings"
    ap = fs + ".AccessPoint"
    meters = docs.filter("ok").select(
        "path",
        *[c for c in ("file_id", "modification_time") if c in docs.columns],
        F.col("header.Route._ID").alias("route_id"),
        F.col("header.Route._Code").alias("route_code"),
        F.col(fs + "._StartDataDate").alias("start_date"),
        F.col(fs + "._EndDataDate").alias("end_date"),
        F.col(ap + "._SerialNumber").alias("gateway"),
        F.col(ap + ".AccessPointCoordinates._Latitude").alias("latitude"),
        F.col(ap + ".AccessPointCoordinates._Longitude").alias("longitude"),
        F.col(ap + ".AccessPointCoordinates._Altitude").alias("altitude"),
        _collector_summary().alias("collectors"),
        F.posexplode("meters").alias("meter_pos", "fragment"),
    )
    if rebalance:
        meters = meters.hint("rebalance")
    m = F.from_xml(F.col("fragment"), METER_SCHEMA, XML_OPTIONS)
    days = F.coalesce(*[F.col("m")[wrap][item] for _, wrap, item, _ in FAMILIES], F.array())
    return (
        meters.select("*", F.explode(F.array(m)).alias("m"))
        .select(
            *[c for c in meters.columns if c != "fragment"],
            F.regexp_extract("fragment", r"^<(\w+)", 1).alias("version"),
            F.col("m._ID").alias("id"),
            F.col("m._SerialNumber").alias("numero_serie"),
            F.col("m._CollectorSerialNumber").alias("collector"),
            days.alias("days"),
        )
    )


_HEAD_SCHEMA = T.StructType(_attrs("ID", "SerialNumber", "CollectorSerialNumber") + [T.StructField("_corrupt_record", S)])


def itron_meter_heads(docs: DataFrame) -> DataFrame:
    """Identity of every meter element (ID, serial, collector) without decoding its days.

    Only the element's opening tag is read: it is cut out with a regular
    expression and parsed as an empty element, so attribute values are still
    XML-decoded while the day items, which make up nearly all of the text,
    are skipped.  Used where only the network matters.
    """
    fs = "header.Route.RouteSettings.RouteFdcSettings"
    heads = docs.filter("ok").select(
        "path",
        *[c for c in ("file_id", "modification_time") if c in docs.columns],
        F.col(fs + "._StartDataDate").alias("start_date"),
        F.col(fs + "._EndDataDate").alias("end_date"),
        F.posexplode("meters").alias("meter_pos", "fragment"),
    )
    tag = F.regexp_extract("fragment", r"^<(\w+)([^>]*?)/?>", 2)
    parsed = F.from_xml(F.concat(F.lit("<m"), tag, F.lit("/>")), _HEAD_SCHEMA, XML_OPTIONS)
    return heads.select(
        *[c for c in heads.columns if c != "fragment"],
        F.regexp_extract("fragment", r"^<(\w+)", 1).alias("version"),
        F.explode(F.array(parsed)).alias("h"),
    ).select(
        *[c for c in heads.columns if c != "fragment"], "version",
        F.col("h._ID").alias("id"), F.col("h._SerialNumber").alias("numero_serie"),
        F.col("h._CollectorSerialNumber").alias("collector"),
    )


def network_documents(docs: DataFrame) -> DataFrame:
    """The documents with only the opening tag of each meter element: all that the network needs, and small enough to keep."""
    tags = F.transform("meters", lambda m: F.concat(F.substring_index(m, ">", 1), F.lit(">")))
    return docs.withColumn("meters", tags)


def meter_days_all(meters: DataFrame) -> DataFrame:
    """Every daily element of every meter, with all attributes as text.

    Besides the public columns of :func:`itron_meter_days` this keeps the
    alarm attributes, radio diagnostics, document positions and the file's
    route fields for the jobs built on it.
    """
    d = F.col("day.daily")
    unit_path = d["PulseValueUnit"]
    flat = meters.select(
        *[c for c in meters.columns if c not in ("days",)],
        F.posexplode("days").alias("day_pos", "item"),
    ).select(
        "*",
        F.struct(
            F.col("item._DataDate").alias("date_text"),
            F.coalesce(*[F.col("item")[f[3]] for f in FAMILIES]).alias("daily"),
        ).alias("day"),
    )
    return flat.select(
        "path",
        *[c for c in ("file_id", "modification_time") if c in meters.columns],
        "route_id", "route_code", "start_date", "end_date", "gateway", "latitude", "longitude",
        "altitude", "collectors", "meter_pos", "day_pos", "version", "id", "numero_serie",
        "collector",
        F.try_to_timestamp(F.col("day.date_text"), F.lit("yyyy-MM-dd")).cast("date").alias("data_date"),
        F.col("day.date_text").alias("data_date_text"),
        F.array(*[d["_" + a] for a in HOURLY_ATTRS]).alias("pulses"),
        d["_IndexAtZeroHourInCubicMetre"].alias("m3_index"),
        d["_IndexAtZeroHourInPulses"].alias("pulse_index"),
        d["_PulseUnit"].alias("pulse_unit"),
        unit_path["_PulseWeight"].alias("pulse_weight"),
        unit_path["_Unit"].alias("unit"),
        d["_RSSILevel"].alias("rssi"),
        d["_ReceptionRetry"].alias("reception_retry"),
        *[d["_" + a].alias(a) for _, a in ALARM_MAP],
    )


METER_DAY_COLUMNS = [
    "path", "version", "id", "numero_serie", "collector", "data_date", "pulses",
    "m3_index", "pulse_index", "pulse_unit", "pulse_weight", "unit",
]


def itron_meter_days(meter_days: DataFrame) -> DataFrame:
    """The public meter-day view: identity, date, 24 pulse texts and calibration texts."""
    return meter_days.select(*METER_DAY_COLUMNS)


# Pulse weight in cubic metres by the PulseUnit label, when PulseWeight is missing.
UNIT_WEIGHTS = [("Hectolitre", "0.1"), ("Decalitre", "0.01"), ("Litre", "0.001")]
# Short unit code of the pulse, by PulseUnit.
UNIT_CODES = [("Hectolitre", "hl"), ("Decalitre", "dal"), ("Litre", "l")]


def _by_unit(unit: Column, table: list[tuple[str, str]], default: Column) -> Column:
    out = None
    for label, value in table:
        out = F.when(unit == label, F.lit(value)) if out is None else out.when(unit == label, F.lit(value))
    return out.otherwise(default)


def with_calibration(meter_days: DataFrame) -> DataFrame:
    """Add weight, base, unidad, precision and a reject reason to each meter-day.

    weight: PulseWeight as a number, else by PulseUnit (0.1, 0.01, 0.001, else 1).
    base: the cubic-metre index when it is a number >= 0; else the pulse index
    times the weight, exactly, when that index is >= 0 and the weight > 0.
    A day with neither gets reason ``no_base``.  Zero is a valid base.  A day with a pulse
    count of 10^16 or more, by itself or as cubic metres, gets ``pulses_out_of_range``.
    """
    w_text = to_decimal("pulse_weight", 12, 6)
    weight = F.coalesce(
        w_text, _by_unit(F.col("pulse_unit"), UNIT_WEIGHTS, F.lit("1")).cast("decimal(12,6)")
    )
    m3 = to_decimal("m3_index", 18, 6)
    n = to_decimal("pulse_index", 18, 6)
    df = meter_days.withColumn("weight", weight)
    base = (
        F.when(m3 >= 0, m3)
        .when((n >= 0) & (F.col("weight") > 0), (n * F.col("weight")).try_cast("decimal(18,6)"))
    )
    # short numbers can't reach the limit with any weight, which spares most days the second test
    too_large = F.exists("pulses", lambda p: (F.length(p) > 9) & (F.abs(F.trim(p).try_cast("double")) * F.greatest(F.abs("weight"), F.lit(1)) >= 1e16))
    return (
        df.withColumn("base", base.cast("decimal(18,6)"))
        .withColumn("unidad", _by_unit(F.col("pulse_unit"), UNIT_CODES, F.lit("l")))
        .withColumn("precision", F.coalesce(F.col("unit"), F.lit("m3")))
        .withColumn("reason", F.when(F.col("base").isNull(), F.lit("no_base")).when(too_large, F.lit("pulses_out_of_range")))
    )


CALIBRATE_COLUMNS = [
    "path", "version", "id", "numero_serie", "data_date", "weight", "base", "unidad", "precision",
]


def calibrate(meter_days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(calibrated meter-days, rejected meter-days with a reason)."""
    cal = with_calibration(meter_days)
    return cal.filter(F.col("reason").isNull()), cal.filter(F.col("reason").isNotNull())


def alarm_record(meter_days: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 25-field alarm record of each meter-day, keyed by id and numero_serie.

    Both dates are the DataDate text; the backflow interval is one day in
    seconds; mapped attributes keep their text ('' when absent) and the other
    fields are ''.  Columns named in ``carry`` are kept.
    """
    mapped = dict(ALARM_MAP)
    cols = []
    for f in ALARM_FIELDS:
        if f in ("fecha_inicio", "fecha_fin"):
            c = F.coalesce(F.col("data_date_text"), F.lit(""))
        elif f == "intervalo_tiempo_volumen_flujo_inverso":
            c = F.lit("86400")
        elif f in mapped:
            c = F.coalesce(F.col(mapped[f]), F.lit(""))
        else:
            c = F.lit("")
        cols.append(c.alias(f))
    extra = [c for c in ("path", "meter_pos", "day_pos", "data_date", "version") if c in meter_days.columns]
    return meter_days.select(*extra, *carry, "id", "numero_serie", *cols)


def _offset_midnight(date_text: Column) -> Column:
    return F.try_to_timestamp(
        F.concat(date_text, F.lit("T00:00:00+01:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )


TOPOLOGY_COLUMNS = ["path", "tipo_activo", "serial_number", "id", "id_padre", "tipo_activo_padre", "fecha"]


def itron_topology(docs: DataFrame, meters: DataFrame) -> DataFrame:
    """Dated child-to-parent edges: the gateway, each collector and each meter.

    Gateway and meters are dated by the file's EndDataDate, a collector by its
    last state record in document order (null without one).  Each row also
    carries ``ord``, its position in the document, for envelope packing.
    """
    fs = "header.Route.RouteSettings.RouteFdcSettings"
    ap = fs + ".AccessPoint"
    valid = docs.filter("ok")
    stamp = [F.col("modification_time")] if "modification_time" in docs.columns else [F.lit(None).cast("timestamp")]
    stamp = [stamp[0].alias("modification_time")]
    gateway = valid.select(
        "path", *stamp,
        F.lit("gateway").alias("tipo_activo"),
        F.col(ap + "._SerialNumber").alias("serial_number"),
        F.lit("").alias("id"),
        F.lit("").alias("id_padre"),
        F.lit("").alias("tipo_activo_padre"),
        _offset_midnight(F.col(fs + "._EndDataDate")).alias("fecha"),
        F.lit(0).alias("ord"),
    ).filter(F.col(ap).isNotNull())
    coll = valid.select(
        "path", *stamp,
        F.col(ap + "._SerialNumber").alias("gw"),
        F.posexplode(F.col(ap + ".Collectors.Collector")).alias("pos", "c"),
    ).select(
        "path", "modification_time",
        F.lit("colector").alias("tipo_activo"),
        F.col("c._SerialNumber").alias("serial_number"),
        F.lit("").alias("id"),
        F.when(F.col("c._ParentSerialNumber").isNotNull(), F.col("c._ParentSerialNumber"))
        .otherwise(F.coalesce(F.col("gw"), F.lit("")))
        .alias("id_padre"),
        F.when(F.col("c._ParentSerialNumber").isNotNull(), F.lit("colector"))
        .otherwise(F.lit("gateway"))
        .alias("tipo_activo_padre"),
        _offset_midnight(F.try_element_at(F.col("c.CollectorStateInformation"), F.lit(-1))["_InformationDate"]).alias("fecha"),
        (F.col("pos") + 1).alias("ord"),
    )
    mstamp = F.col("modification_time") if "modification_time" in meters.columns else F.lit(None).cast("timestamp")
    mods = meters.select(
        "path", mstamp.alias("modification_time"),
        F.lit("modulo").alias("tipo_activo"),
        "numero_serie",
        F.coalesce(F.col("id"), F.lit("")).alias("id"),
        F.coalesce(F.col("collector"), F.lit("")).alias("id_padre"),
        F.when(F.col("collector").isNotNull(), F.lit("colector")).otherwise(F.lit("")).alias("tipo_activo_padre"),
        _offset_midnight(F.col("end_date")).alias("fecha"),
        (F.col("meter_pos") + 1_000_000).alias("ord"),
    ).withColumnRenamed("numero_serie", "serial_number")
    return gateway.unionByName(coll).unionByName(mods)


WIDE_COLUMNS = [
    "path", "route_id", "route_code", "gateway", "latitude", "longitude", "altitude", "meter_id",
    "numero_serie", "data_date", "collector", "state", "battery_alarm",
]


def itron_wide(meter_days: DataFrame) -> DataFrame:
    """Route x meter x day x every collector of the same file.

    The collectors ride along on each meter row, so this is an explode, not a
    join; a file without collectors gives no rows.
    """
    return meter_days.select(
        "path", "route_id", "route_code", "gateway", "latitude", "longitude", "altitude",
        F.col("id").alias("meter_id"), "numero_serie", "data_date",
        F.explode("collectors").alias("c"),
    ).select(
        *[c for c in WIDE_COLUMNS if c not in ("collector", "state", "battery_alarm")],
        F.col("c.serial").alias("collector"),
        F.col("c.state").alias("state"),
        F.col("c.battery_alarm").alias("battery_alarm"),
    )

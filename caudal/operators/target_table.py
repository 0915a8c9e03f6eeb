"""Hourly readings fitted to the utility's readings table: supply points, codes, defaults and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import offset_hour_text, uuid_shaped
from caudal.operators.quality import ALLOWED_PRECISIONS
from caudal.operators.readings import hour_instant, with_hour_values
from caudal.operators.supply import point_at, points_by_meter

#: The table's columns, in order.
TARGET_COLUMNS = [
    "id", "activo_codigo_hash", "punto_suministro_id", "fecha_lectura", "valor", "precision", "origen_lectura_id", "metodo_lectura_id",
    "observacion_lectura_id", "orden_trabajo_id", "orden_trabajo_lectura_id", "usuario", "fecha_creacion", "invalida", "borrado",
]
#: The meter that gave the reading, kept beside them.
SOURCE_COLUMNS = ["version", "meter_id", "numero_serie"]


def code_ids(codes: DataFrame, wanted: dict[str, str]) -> dict[str, int | None]:
    """The id of one description for each code type; None where the table lacks it."""
    rows = codes.where(F.concat_ws("\u001f", "codigo_tipo", "descripcion").isin(*["\u001f".join(x) for x in wanted.items()]))
    found = {r["codigo_tipo"]: r["id"] for r in rows.groupBy("codigo_tipo").agg(F.min("codigo_id").alias("id")).collect()}
    return {kind: found.get(kind) for kind in wanted}


def target_readings(meter_days: DataFrame, supply_points: DataFrame, codes: DataFrame, usuario: str, fecha_creacion: dt.datetime) -> DataFrame:
    """24 rows of the target table for each calibrated meter-day, each with ``reason``, null if the table takes it.

    The supply point is the one where the meter was installed at the time of the reading; of several
    the latest installation, then the greatest id.  Readings without one have the hash '0' and no point.  Points
    are joined once for each meter-day, and chosen inside the row for each hour.

    Refused are readings without a date (``fecha_lectura``), with over 12 integer digits (``valor``), with an
    unknown unit (``precision``), whose origin, method or remark is no known code (``origen_lectura``,
    ``metodo_lectura``, ``observacion_lectura``), and those of a meter-day that occurs more than once (``repeated_key``).
    """
    ids = code_ids(codes, {"origen_lectura": "telelectura", "metodo_lectura": "radio fija", "observacion_lectura": "contador invertido"})
    code = lambda kind: F.lit(ids[kind]).cast("smallint")
    days = with_hour_values(meter_days).select(
        "version", F.col("id").alias("meter_id"), "numero_serie", "data_date", "precision", "hour_values",
        (F.coalesce("collector", F.lit("")) != "").alias("by_radio"),
        (F.coalesce("ReversedMeterAlarm", F.lit("")) == "true").alias("reversed"),
        F.expr("count(*) OVER (PARTITION BY version, id, numero_serie, data_date) > 1").alias("repeated"),
    )
    hours = days.join(points_by_meter(supply_points), F.col("numero_serie") == F.col("serial"), "left").select("*", F.posexplode("hour_values").alias("hour", "register"))
    hours = hours.withColumn("fecha_lectura", hour_instant(F.col("data_date"), F.col("hour")))
    at = F.col("fecha_lectura")
    # the array of one keeps the choice from being made again for each field
    hours = hours.select("*", F.explode(F.array(point_at(at))).alias("point")).withColumn("valor", F.col("register").try_cast("decimal(18,6)"))
    reason = (
        F.when(at.isNull(), "fecha_lectura")
        .when(F.col("valor").isNull(), "valor")
        .when(~F.coalesce(F.col("precision").isin(*ALLOWED_PRECISIONS), F.lit(False)), "precision")
        .when(F.lit(ids["origen_lectura"] is None), "origen_lectura")
        .when(F.col("by_radio") & F.lit(ids["metodo_lectura"] is None), "metodo_lectura")
        .when(F.col("reversed") & F.lit(ids["observacion_lectura"] is None), "observacion_lectura")
        .when(F.col("repeated"), "repeated_key")
    )
    return hours.select(
        uuid_shaped(F.col("version"), F.col("meter_id"), F.col("numero_serie"), offset_hour_text(F.col("data_date"), F.col("hour"))).alias("id"),
        F.coalesce("point.activo_codigo_hash", F.lit("0")).alias("activo_codigo_hash"),
        F.col("point.punto_suministro_id").alias("punto_suministro_id"),
        "fecha_lectura", "valor", "precision",
        code("origen_lectura").alias("origen_lectura_id"),
        F.when(F.col("by_radio"), code("metodo_lectura")).alias("metodo_lectura_id"),
        F.when(F.col("reversed"), code("observacion_lectura")).alias("observacion_lectura_id"),
        F.lit(None).cast("bigint").alias("orden_trabajo_id"),
        F.lit(None).cast("smallint").alias("orden_trabajo_lectura_id"),
        F.lit(usuario).alias("usuario"),
        F.lit(fecha_creacion).alias("fecha_creacion"),
        F.lit(False).alias("invalida"),
        F.lit(False).alias("borrado"),
        *SOURCE_COLUMNS,
        reason.alias("reason"),
    )

"""Water used per supply point and month, and water that never stops running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.text import to_long
from caudal.operators.readings import METER, hour_instant, latest_meter_days, local_day_hour
from caudal.operators.supply import point_at, points_by_meter

#: Hours without a pause after which flowing water counts as a leak.
LEAK_HOURS = 24


def monthly_billing(hours: DataFrame, supply_points: DataFrame) -> DataFrame:
    """Water used per supply point, meter and month, with the registers at both ends.

    ``hours`` has one register (``fecha``, ``valor``, ``estimated``) for every hour of a meter, without gaps.  An
    hour's use is the next register minus its own, so all rows of a meter add up to its last register minus its
    first; a register that fell counts negative.  Each hour belongs to the month at offset +01:00 and to the point
    that the meter served when the hour began; hours without a point form rows of their own.
    """
    order = Window.partitionBy(*METER).orderBy("fecha")
    following = F.lead(F.struct("valor", "estimated")).over(order)
    used = hours.select(*METER, "fecha", "valor", "estimated", following.alias("following")).where("following is not null")
    placed = used.join(points_by_meter(supply_points), F.col("numero_serie") == F.col("serial"), "left")
    day, _ = local_day_hour(F.col("fecha"))
    rows = placed.select(
        point_at(F.col("fecha"))["punto_suministro_id"].alias("punto_suministro_id"), *METER, F.trunc(day, "month").alias("month"),
        "fecha", "valor", F.col("following.valor").alias("end"), (F.col("estimated") | F.col("following.estimated")).alias("estimated"),
    )
    return rows.groupBy("punto_suministro_id", *METER, "month").agg(
        F.round(F.sum(F.col("end") - F.col("valor")), 6).alias("consumo"),
        F.min_by("valor", "fecha").alias("register_from"),
        F.max_by("end", "fecha").alias("register_to"),
        F.count("*").alias("n_hours"),
        F.count_if("estimated").alias("n_estimated"),
    )


def continuous_flow(meter_days: DataFrame, alarms: DataFrame) -> DataFrame:
    """Unbroken runs of ``LEAK_HOURS`` or more hours in which a meter's water never stopped.

    ``meter_days`` have a ``weight`` and may lack a base; of a day delivered twice the latest file counts.  An hour
    without a whole number of pulses, or without a meter-day, ends a run.  ``min_flow`` is the smallest hourly flow of
    the run, and ``lost`` what that flow adds up to.  ``flagged`` tells whether the meter's own leak alarm was
    raised on any day of the run.  Meter-days without a date are left out.
    """
    days = latest_meter_days(meter_days.where("data_date is not null"))
    hours = days.select(*METER, "data_date", "weight", F.posexplode("pulses").alias("hour", "pulse")).where("hour < 24")
    flow = (to_long(F.col("pulse")).cast("decimal(19,0)") * F.col("weight")).try_cast("decimal(26,6)")
    flowing = hours.select(*METER, (F.unix_date("data_date").cast("bigint") * 24 + F.col("hour")).alias("at"), flow.alias("flow")).where("flow > 0")
    # within a run the hour and its place among the meter's flowing hours grow together
    run = F.col("at") - F.row_number().over(Window.partitionBy(*METER).orderBy("at"))
    runs = flowing.withColumn("run", run).groupBy(*METER, "run").agg(F.min("at").alias("first"), F.count("*").alias("n_hours"), F.min("flow").alias("min_flow"))
    runs = runs.where(F.col("n_hours") >= LEAK_HOURS)

    raised = alarms.where((F.lower(F.trim("alarma_fuga")) == "true") & F.col("data_date").isNotNull())
    raised = raised.groupBy(F.col("id").alias("alarm_id"), F.col("numero_serie").alias("alarm_serial")).agg(F.collect_set("data_date").alias("alarm_days"))
    same = F.col("id").eqNullSafe(F.col("alarm_id")) & F.col("numero_serie").eqNullSafe(F.col("alarm_serial"))
    date = lambda hour: F.date_from_unix_date(F.floor(hour / 24).cast("int"))
    first, last = date(F.col("first")), date(F.col("first") + F.col("n_hours") - 1)
    return runs.join(raised, same, "left").select(
        *METER,
        hour_instant(first, F.col("first") % 24).alias("first_hour"),
        "n_hours", "min_flow",
        (F.col("min_flow") * F.col("n_hours")).cast("decimal(30,6)").alias("lost"),
        F.coalesce(F.exists("alarm_days", lambda d: d.between(first, last)), F.lit(False)).alias("flagged"),
    )

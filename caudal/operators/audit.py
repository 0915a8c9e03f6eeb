"""Whether exported readings arrived as messages: how often, when, and with which value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import reading_instant
from caudal.operators.readings import METER, with_hour_values


def delivery_audit(meter_days: DataFrame, flat: DataFrame, tolerance: str = "0.001") -> DataFrame:
    """Per calibrated meter-day, what the flat readings topic holds of its 24 readings.

    A message delivers a reading of the same version, id and numero_serie at the same instant.
    ``n_delivered`` counts the readings with a message, ``n_different`` those of them that no message
    has within ``tolerance``, and ``n_repeats`` the messages beyond one for each; ``first_arrival`` and ``last_arrival``
    are broker times.  Messages that deliver nothing, and a fecha without an offset, count nowhere.

    Equal messages are counted before the join, so a reading replayed without end is one row, and the exports
    are joined by meter-day with their registers in an array.
    """
    offset_given = F.substring(F.trim("fecha"), 11, 1) == "T"
    sent = flat.where(offset_given).select(*METER, reading_instant("fecha").alias("at"), "valor", F.col("timestamp").alias("arrival"))
    sent = sent.groupBy(*METER, "at", "valor").agg(F.count("*").alias("n"), F.min("arrival").alias("first"), F.max("arrival").alias("last"))
    # hours of the day at +01:00
    local = F.unix_micros("at") + 3_600_000_000
    sent = sent.where(F.pmod(local, F.lit(3_600_000_000)) == 0).select(
        *METER, F.date_from_unix_date(F.floor(local / 86_400_000_000).cast("int")).alias("data_date"), F.pmod(F.expr("unix_micros(at) div 3600000000") + 1, F.lit(24)).cast("int").alias("hour"),
        "valor", "n", "first", "last",
    )
    days = with_hour_values(meter_days).select(*METER, "data_date", "hour_values")
    close = F.abs(F.get("hour_values", F.col("hour")) - F.col("valor")) <= F.lit(tolerance).cast("decimal(9,6)")
    hours = (
        sent.join(days, [*METER, "data_date"])
        .groupBy(*METER, "data_date", "hour")
        .agg(F.max(F.coalesce(close, F.lit(False))).alias("same"), F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    found = hours.groupBy(*METER, "data_date").agg(
        F.count("*").alias("n_delivered"), F.count_if(~F.col("same")).alias("n_different"), (F.sum("n") - F.count("*")).alias("n_repeats"), F.min("first").alias("first_arrival"), F.max("last").alias("last_arrival")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_delivered", "n_different", "n_repeats")]
    return days.drop("hour_values").join(found, [*METER, "data_date"], "left").select(*METER, F.col("data_date").alias("day"), *counts, "first_arrival", "last_arrival")

"""Jobs over the landing folder's Itron exports, each of (spark, data folder).

Each job reads the ``export_files`` table of the folder and runs the decoding
chain up to its own result.  The chain is narrow from the file scan to the
readings: the only exchange before any aggregation is the rebalance of meter
elements, which spreads one large route over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import itron as it
from caudal.operators import patterns as pt
from caudal.operators import readings as rd
from caudal.sources.tables import read_table


def exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_files")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return it.itron_documents(exports(spark, root))


def meter_days_all(spark: SparkSession, root: str) -> DataFrame:
    return it.meter_days_all(it.itron_meters(documents(spark, root)))


def itron_meter_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per meter and daily element of every well-formed Itron export."""
    return it.itron_meter_days(meter_days_all(spark, root))


def itron_rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Itron exports refused as malformed XML, with the reason."""
    return it.rejected_files(documents(spark, root))


def calibrated_all(spark: SparkSession, root: str) -> DataFrame:
    return it.with_calibration(meter_days_all(spark, root))


def calibrate(spark: SparkSession, root: str) -> DataFrame:
    """Meter-days with a usable base, weight and unit labels."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return ok.select(*it.CALIBRATE_COLUMNS)


def calibrate_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Meter-days without a usable base, with the reason."""
    _, bad = it.calibrate(meter_days_all(spark, root))
    return bad.select(*it.CALIBRATE_COLUMNS[:5], "reason")


def hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    """24 start-of-hour register readings per calibrated meter-day."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return rd.hourly_readings(ok).select(*rd.HOURLY_COLUMNS)


def hourly_readings_end(spark: SparkSession, root: str) -> DataFrame:
    """24 end-of-hour register readings per calibrated meter-day (older layout)."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return rd.hourly_readings_end(ok).select(*rd.HOURLY_END_COLUMNS)


def itron_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The 25-field alarm record of every meter-day, with or without a base."""
    return it.alarm_record(meter_days_all(spark, root)).select("id", "numero_serie", *it.ALARM_FIELDS)


def itron_topology(spark: SparkSession, root: str) -> DataFrame:
    """Dated child-to-parent edges of gateways, collectors and meters."""
    docs = documents(spark, root)
    return it.itron_topology(docs, it.itron_meter_heads(docs)).select(*it.TOPOLOGY_COLUMNS)


def itron_wide(spark: SparkSession, root: str) -> DataFrame:
    """Meter-days crossed with every collector of their file, with health and coordinates."""
    return it.itron_wide(meter_days_all(spark, root)).select(*it.WIDE_COLUMNS)


def daily_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Water used per meter and day, and the day's closing register."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return rd.daily_consumption(ok).select(*rd.METER, "data_date", "consumo", "cierre")


def hourly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Water used per meter and hour, from consecutive readings."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return rd.hourly_consumption(ok)


def meter_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day of its export windows: whether data came and how many hours lack pulses."""
    return rd.meter_day_completeness(meter_days_all(spark, root), it.itron_meter_heads(documents(spark, root)))


def register_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Meter-days with negative pulses or a base below the previous day's close."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return rd.register_regressions(rd.daily_consumption(ok))


def leak_meter_days(spark: SparkSession, root: str) -> DataFrame:
    """Leak-flagged meter-days with their night-time consumption."""
    days = meter_days_all(spark, root)
    ok, _ = it.calibrate(days)
    return rd.leak_meter_days(it.alarm_record(days), ok)


def leak_fraud_clustering(spark: SparkSession, root: str) -> DataFrame:
    """Meters grouped by consumption and alarm pattern; high clusters and far members merit a visit."""
    days = meter_days_all(spark, root)
    ok, _ = it.calibrate(days)
    return pt.cluster_meters(pt.meter_profiles(ok, it.alarm_record(days))).select(*pt.CLUSTER_COLUMNS)


def consumption_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every meter-day scored against the trend of the meter's earlier days, anomalies flagged."""
    ok, _ = it.calibrate(meter_days_all(spark, root))
    return pt.consumption_forecast(rd.daily_consumption(ok)).select(*pt.FORECAST_COLUMNS)

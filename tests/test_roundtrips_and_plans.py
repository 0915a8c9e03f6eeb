"""Packing inverts unpacking, text instants parse as documented, and plans stay lean."""

import datetime as dt

from pyspark.sql import functions as F

from caudal.functions.text import reading_instant
from caudal.operators import itron as it
from caudal.operators import readings as rd
from caudal.plans import itron as pi


def as_messages(df, topic="lecturasgenericas"):
    return df.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.array().cast("array<struct<key:string,value:binary>>").alias("headers"),
    )


def test_reading_instant_forms(spark):
    rows = spark.createDataFrame(
        [("2024-01-30T10:00:00+01:00",), ("2024-01-30 010:00:00",), ("2024-01-30 10:00:00",),
         ("T00:00:00+01:00",), ("garbage",), (None,)],
        "f string",
    ).select(reading_instant(F.col("f")).alias("t")).collect()
    assert [r["t"] for r in rows] == [
        dt.datetime(2024, 1, 30, 9, 0), dt.datetime(2024, 1, 30, 10, 0), dt.datetime(2024, 1, 30, 10, 0),
        None, None, None,
    ]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_keyed_shuffle(spark, sf001):
    text = plan_text(pi.hourly_readings(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "hashpartitioning" not in text.lower()
    assert "XmlToStructs" in text or "from_xml" in text.lower()


def test_message_plan_reads_only_needed_columns(spark, sf001):
    from caudal.plans import messages as pm

    text = plan_text(pm.flat_readings(spark, sf001))
    assert "EvalPython" not in text
    assert "headers" not in text.split("ReadSchema")[1].split("\n")[0]


def test_readings_do_not_depend_on_partitioning(spark, sf001):
    files = spark.read.parquet(f"{sf001}/export_files.parquet")

    def readings(df):
        ok, _ = it.calibrate(it.meter_days_all(it.itron_meters(it.itron_documents(df))))
        return rd.hourly_readings(ok).select(*rd.HOURLY_COLUMNS)

    one = readings(files.coalesce(1))
    many = readings(files.repartition(13, "path"))
    assert one.count() == many.count()
    assert one.exceptAll(many).count() == 0

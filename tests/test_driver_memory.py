"""Decoded rows are never sent whole through Spark's driver, however small Spark takes them to be."""

import datetime as dt

import pytest
from conftest import landing
from pyspark.sql import functions as F
from test_itron import EXPORT

from caudal.operators import sinks as sk
from caudal.plans import pipelines


@pytest.fixture
def small_broadcasts(spark):
    """A join that broadcasts more than 4 MB fails; the smallest takes 2."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def many_rows(spark, day):
    # one row of a known small size becomes 200,000
    rows = spark.range(1).select(F.explode(F.sequence(F.lit(1), F.lit(200_000))).alias("k"))
    return rows.select(F.concat(F.lit("reading-"), F.col("k")).alias("id"), F.lit(dt.date(2026, 2, day)).alias("day"), F.lit(day).alias("valor"))


def test_merge_by_key_joins_without_broadcast(spark, tmp_path, small_broadcasts):
    for day in (1, 2, 2):
        sk.upsert_table(many_rows(spark, day), f"{tmp_path}/t", ["id"], [F.col("valor").desc()], "day")
    stored = sk.read_merged(spark, f"{tmp_path}/t")
    assert [tuple(r) for r in stored.groupBy("valor").count().collect()] == [(2, 200_000)]


def test_merge_by_day_joins_without_broadcast(spark, tmp_path, small_broadcasts):
    for _ in range(2):
        sk.merge_by_day(many_rows(spark, 1), f"{tmp_path}/t", ["id"], "day")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 200_000


def test_newer_producer_joins_without_its_messages(spark, tmp_path, small_broadcasts):
    bare = EXPORT[: EXPORT.index("<Mius>")] + "<Mius></Mius>" + EXPORT[EXPORT.index("</Mius>") + len("</Mius>") :]
    files = [(f"/landing/ITRON/{k}.xml", EXPORT, 1) for k in range(300)] + [("/landing/ITRON/bare.xml", bare, 1)]
    landing(spark, files).write.parquet(f"{tmp_path}/export_files.parquet")
    rows = pipelines.itron_export_to_envelopes_gen2(spark, str(tmp_path)).where("kind = '0001'").collect()
    assert sorted(r["path"] for r in rows) == sorted(path for path, _, _ in files)
    assert [r["value"].endswith('"lecturas":[]}') for r in rows if "bare" in r["path"]] == [True]

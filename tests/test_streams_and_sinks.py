"""Streaming consumers, sinks and reports on the small data folder."""

import json

import pytest
from conftest import message_log
from pyspark.sql import functions as F

from caudal.operators import messages as mg
from caudal.operators import sinks as sk
from caudal.plans import messages as pm
from caudal.plans import pipelines, reports, streams
from caudal.streaming import consumers as cs


def test_stream_equals_batch(spark, sf001):
    streamed = streams.flat_reading_ingest(spark, sf001)
    batch = mg.flat_readings(pm.messages(spark, sf001), valor_as_text=True).select(*streamed.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_restart_adds_no_rows(spark, sf001):
    resumed = streams.resume_stream(spark, sf001).first()["n_rows"]
    whole = streams.flat_reading_ingest(spark, sf001).count()
    assert resumed == whole


def test_broken_off_batch_is_handled_again(spark, tmp_path):
    watch = str(tmp_path / "watch")
    for k in range(4):
        spark.createDataFrame([(k,), (k,)], "n int").coalesce(1).write.mode("append").parquet(watch)
    stream = lambda: spark.readStream.schema("n int").option("maxFilesPerTrigger", "1").parquet(watch)
    store = lambda batch, number: sk.append_parquet(batch, str(tmp_path / "out"), None, number)
    assert streams.stop_and_resume(stream, store, str(tmp_path / "checkpoint")) == [0, 1, 1, 2, 3]
    assert sorted(r["n"] for r in sk.read_parquet_table(spark, str(tmp_path / "out")).collect()) == [0, 0, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("newer", [False, True])
def test_large_envelopes_of_a_batch_are_shared_by_tasks(spark, tmp_path, monkeypatch, newer):
    reading = {"unidad": "l", "version": "v", "id": "1", "numero_serie": "s", "fecha": "2026-02-01 00:00:00", "valor": 1}
    value = json.dumps({"codigo_mensaje": "0001", "lecturas": [reading] * 50})
    # all messages in one of many partitions
    messages = message_log(spark, [("lecturasgenericas", value)] * 400).coalesce(1)
    batch = messages.union(spark.createDataFrame(spark.sparkContext.parallelize([], 64), messages.schema))
    shares = []

    def readings(routed, original=mg.envelope_readings):
        shares.extend(r["count"] for r in routed.groupBy(F.spark_partition_id()).count().collect())
        return original(routed)

    monkeypatch.setattr(mg, "envelope_readings", readings)
    cs.envelope_consumer(str(tmp_path), newer=newer)(batch, 0)
    assert sum(shares) == 400 and max(shares) <= 200
    assert sk.read_parquet_table(spark, f"{tmp_path}/readings").count() == 400 * 50


def test_replayed_batch_is_not_stored_twice(spark, tmp_path):
    df = spark.createDataFrame([("001", "a"), ("", "b"), (None, "c")], "k string, v string")
    path = str(tmp_path / "t")
    sk.append_parquet(df, path, "k", 5)
    sk.append_parquet(df, path, "k", 5)
    sk.append_parquet(df, path, "k", 6)
    back = sk.read_parquet_table(spark, path)
    assert back.count() == 6
    assert sorted(("<null>" if r["k"] is None else r["k"]) for r in back.collect()) == ["", "", "001", "001", "<null>", "<null>"]


def test_fan_out_tries_every_sink(spark, sf001):
    got = {r["sink"]: (r["n_rows"], r["ok"]) for r in pipelines.fan_out(spark, sf001).collect()}
    assert got["broken"] == (0, False)
    assert got["parquet"][1] and got["parquet_copy"][1] and got["parquet"][0] == got["parquet_copy"][0] > 0


def test_published_messages_carry_header(spark, sf001):
    rows = pipelines.publish_messages(spark, sf001).collect()
    assert rows and all(r["has_header"] and r["topic"] == "lecturas" for r in rows)
    assert all("Datolecturas" not in r["value"] for r in rows)
    json.loads(rows[0]["value"])


def test_new_ids_are_above_every_id_and_follow_offsets(spark, sf001):
    published = pipelines.store_and_publish(spark, sf001)
    stored_max = spark.read.parquet(f"{sf001}/stored_measures.parquet").agg(F.max("id")).first()[0]
    requests, _ = mg.measure_table(pm.messages(spark, sf001))
    given_max = requests.agg(F.max("id")).first()[0]
    fresh = published.join(requests.filter(F.col("id").isNotNull()).select("offset"), "offset", "left_anti")
    rows = fresh.orderBy("offset").collect()
    ids = [r["id"] for r in rows]
    assert ids and min(ids) > max(stored_max, given_max)
    assert len(set(ids)) == len(ids)


def test_export_ingest_is_idempotent_and_unique(spark, sf001):
    readings = pipelines.itron_export_ingest(spark, sf001)
    keys = readings.groupBy("version", "id", "numero_serie", "fecha").count()
    assert keys.filter("count > 1").count() == 0
    assert readings.count() == keys.count()


def test_replays_brute_force(spark, sf001):
    typed = reports.scan_stored_readings(spark, sf001).toPandas()
    typed = typed.dropna(subset=["numero_serie", "fecha"])
    counts = typed.groupby(["numero_serie", "fecha"]).size()
    expected = int((counts > 1).sum())
    assert reports.replayed_stored_readings(spark, sf001).count() == expected
    assert reports.dedupe_stored_readings(spark, sf001).count() == len(counts)


def test_failed_sink_is_retried_without_duplicates(spark, sf001, tmp_path):
    from caudal.plans import streams as st
    from caudal.streaming import consumers as cs

    watch = str(tmp_path / "watch")
    schema = spark.read.parquet(f"{sf001}/meter_messages.parquet").schema
    st.stage_messages(spark, sf001, watch)
    flag = tmp_path / "fail-once"
    flag.write_text("x")
    inner = cs.flat_reading_consumer(str(tmp_path / "readings"), str(tmp_path / "rejects"))

    def flaky(batch, batch_id):
        inner(batch, batch_id)
        if flag.exists() and batch_id == 1:
            flag.unlink()
            raise RuntimeError("sink unavailable")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "4").parquet(watch)
        q = cs.run_stream(stream.filter("topic = 'lecturas'"), flaky, str(tmp_path / "cp"), available_now=True)
        q.awaitTermination()

    try:
        run()
        raise AssertionError("the failing batch should stop the query")
    except Exception as exc:
        assert "sink unavailable" in str(exc)
    run()
    stored = spark.read.parquet(str(tmp_path / "readings"))
    expected = mg.flat_readings(pm.messages(spark, sf001)).count()
    assert stored.count() == expected
    assert stored.select("partition", "offset").distinct().count() == expected

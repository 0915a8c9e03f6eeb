"""End-to-end jobs: export ingestion, envelope producers, relays, sinks and the measure service.

Jobs that write return what they wrote, read back from storage.  Their
output goes to a fresh folder below the shared checkpoint folder
(``spark.checkpoint.dir``), so every run is isolated and survives the loss of
an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import envelopes as ev
from caudal.operators import itron as it
from caudal.operators import keys as ky
from caudal.operators import messages as mg
from caudal.operators import readings as rd
from caudal.operators import sinks as sk
from caudal.operators.snapshots import add_version, latest_version
from caudal.plans import itron as pi
from caudal.session import run_folder, shared_root
from caudal.sources.tables import read_table

def latest_first() -> list:
    """Order that puts the copy from the most recently modified file first."""
    return [F.col("modification_time").desc_nulls_last(), F.col("path").desc(), F.col("day_pos").desc()]


def ingest_itron_exports(files: DataFrame, folder: str) -> dict[str, str]:
    """Decode a landing folder's Itron exports and store readings, alarms, topology and rejects.

    Readings are merged into ``<folder>/readings`` by (version, id,
    numero_serie, fecha), the copy from the latest file winning, partitioned
    by route; re-running the same files adds no rows.  Alarms, topology and
    rejects are kept per file, by day of arrival: a file that comes again, alone or
    among others, replaces what it gave before.  The decoded meter-days are checkpointed once and feed all four outputs.
    """
    shared_root(files.sparkSession)
    arrived = F.to_date("modification_time")
    by_file = lambda rows, name: sk.merge_by_day(rows, paths[name], ["path"], "arrived")
    docs = it.itron_documents(files).persist()
    try:
        meters = it.itron_meters(docs)
        days = it.meter_days_all(meters).drop("collectors").checkpoint()
        cal = it.with_calibration(days)
        ok = cal.filter(F.col("reason").isNull())
        readings = rd.hourly_readings(ok).select(*rd.HOURLY_COLUMNS, "route_id", "modification_time", "day_pos")
        paths = {n: f"{folder}/{n}" for n in ("readings", "alarms", "topology", "rejected_files", "rejected_days")}
        sk.upsert_table(
            readings, paths["readings"], ["version", "id", "numero_serie", "fecha"], latest_first(), "route_id"
        )
        stamps = files.select("path", arrived.alias("arrived"))
        by_file(it.alarm_record(days.withColumn("arrived", arrived), ("arrived",)).drop("meter_pos", "day_pos"), "alarms")
        by_file(it.itron_topology(docs, it.itron_meter_heads(docs)).withColumn("arrived", arrived), "topology")
        by_file(it.rejected_files(docs).join(stamps, "path"), "rejected_files")
        by_file(cal.filter(F.col("reason").isNotNull()).select(*it.CALIBRATE_COLUMNS[:5], "reason", arrived.alias("arrived")), "rejected_days")
        return paths
    finally:
        docs.unpersist()


def itron_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stored hourly readings after ingesting the landing folder twice (the rerun adds nothing)."""
    folder = run_folder(spark, "itron-ingest")
    files = read_table(spark, root, "export_files")
    paths = ingest_itron_exports(files, folder)
    ingest_itron_exports(files, folder)
    return sk.read_merged(spark, paths["readings"]).select(
        "reading_id", "version", "id", "numero_serie", "fecha", "valor", "unidad", "precision"
    )


def upsert_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table after merging each delivery week's readings in arrival order.

    The last week is merged twice to show that a replay changes nothing.
    """
    folder = run_folder(spark, "readings-upsert")
    ok, _ = it.calibrate(pi.meter_days_all(spark, root))
    readings = rd.hourly_readings(ok).select(
        "reading_id", "numero_serie", "fecha", "valor", "modification_time", "path", "day_pos", "data_date",
        F.date_trunc("week", "modification_time").alias("week"),
    ).checkpoint()
    weeks = [r["week"] for r in readings.select("week").distinct().orderBy("week").collect()]
    order = latest_first()
    for week in weeks + weeks[-1:]:
        batch = readings.filter(F.col("week") == F.lit(week)).drop("week")
        sk.upsert_table(batch, f"{folder}/readings", ["reading_id"], order, "data_date")
    return sk.read_merged(spark, f"{folder}/readings").select("reading_id", "numero_serie", "fecha", "valor")


def _calibrated(spark: SparkSession, root: str) -> DataFrame:
    ok, _ = it.calibrate(pi.meter_days_all(spark, root))
    return ok


def pack_readings_gen1(spark: SparkSession, root: str) -> DataFrame:
    """One older-layout reading envelope per calibrated meter-day."""
    return ev.pack_readings_gen1(_calibrated(spark, root)).select("path", "numero_serie", "data_date", "value")


def pack_readings_gen2(spark: SparkSession, root: str) -> DataFrame:
    """Newer-layout reading envelopes per file, in parts of bounded size."""
    return ev.pack_readings_gen2(_calibrated(spark, root))


def pack_topology(spark: SparkSession, root: str) -> DataFrame:
    """One topology envelope per Itron file."""
    docs = pi.documents(spark, root)
    return ev.pack_topology(it.itron_topology(docs, it.itron_meter_heads(docs)))


def _publish_and_read(spark: SparkSession, df: DataFrame, topic: str, folder: str, header: bool = False) -> DataFrame:
    sk.publish_messages(df, topic, lectura_header=header, folder=folder)
    return spark.read.parquet(f"{folder}/{topic}")


def itron_export_to_envelopes_gen1(spark: SparkSession, root: str) -> DataFrame:
    """Older producer: topology envelopes of each file, then one reading envelope per meter-day.

    Both are published to the generic topic (topology first); the job returns
    the messages it produced.
    """
    folder = run_folder(spark, "producer-gen1")
    docs = it.network_documents(pi.documents(spark, root)).persist()
    try:
        topo = ev.pack_topology(it.itron_topology(docs, it.itron_meter_heads(docs))).select(
            F.lit("0002").alias("kind"), "path", F.lit(None).cast("string").alias("numero_serie"),
            F.lit(None).cast("date").alias("data_date"), "value",
        ).checkpoint()
    finally:
        docs.unpersist()
    reads = ev.pack_readings_gen1(_calibrated(spark, root)).select(
        F.lit("0001").alias("kind"), "path", "numero_serie", "data_date", "value"
    )
    # kept, so that publishing and returning them doesn't decode the exports twice
    reads.write.parquet(f"{folder}/readings")
    reads = spark.read.schema(reads.schema).parquet(f"{folder}/readings")
    sk.publish_messages(topo, "lecturasgenericas", folder=folder)
    sk.publish_messages(reads, "lecturasgenericas", folder=folder)
    return topo.unionByName(reads)


def itron_export_to_envelopes_gen2(spark: SparkSession, root: str) -> DataFrame:
    """Newer producer: per readable file, reading and topology envelopes in parts under the broker's limit."""
    folder = run_folder(spark, "producer-gen2")
    parts = ev.pack_readings_gen2(_calibrated(spark, root)).select(F.lit("0001").alias("kind"), "path", "part", "value")
    docs = it.network_documents(pi.documents(spark, root)).persist()
    try:
        # only paths are compared: the messages themselves never take part in a join
        bare = docs.filter("ok").select("path").join(parts.select("path").distinct(), "path", "left_anti")
        empty = bare.select(F.lit("0001").alias("kind"), "path", F.lit(0).alias("part"), ev.empty_readings_envelope().alias("value"))
        topo = ev.pack_topology_parts(it.itron_topology(docs, it.itron_meter_heads(docs))).select(F.lit("0002").alias("kind"), "path", "part", "value")
        others = empty.unionByName(topo).checkpoint()
    finally:
        docs.unpersist()
    out = parts.unionByName(others)
    sk.publish_messages(out, "lecturasgenericas", folder=folder)
    return out


def envelope_split_relay(spark: SparkSession, root: str) -> DataFrame:
    """Reading service relay: each newer-layout reading becomes a flat message with a LECTURA header."""
    folder = run_folder(spark, "relay")
    items = mg.split_envelopes(read_table(spark, root, "meter_messages"))
    sk.publish_messages(items, "lecturas", lectura_header=True, folder=folder)
    return items.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "item",
        F.lit("lecturas").alias("topic"), "value",
    )


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages as written: the relay's flat readings with the LECTURA header, read back."""
    folder = run_folder(spark, "publish")
    items = mg.split_envelopes(read_table(spark, root, "meter_messages"))
    written = _publish_and_read(spark, items, "lecturas", folder, header=True)
    return written.select(
        "topic", F.col("value").cast("string").alias("value"), (F.size("headers") > 0).alias("has_header"),
    )


def append_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings appended by reading date, then the same batch replayed; rows read back."""
    folder = run_folder(spark, "append")
    # the decoded days are kept, so that the replay doesn't read the exports again
    ok = _calibrated(spark, root).select("path", "version", "id", "numero_serie", "data_date", "unidad", "precision", "base", "weight", "pulses").checkpoint()
    batch = rd.hourly_readings(ok).select(*rd.HOURLY_COLUMNS, F.col("data_date").cast("string").alias("reading_date"))
    path = f"{folder}/hourly_readings"
    sk.append_parquet(batch, path, "reading_date", batch_id=1)
    sk.append_parquet(batch, path, "reading_date", batch_id=1)
    back = sk.read_parquet_table(spark, path)
    return back.groupBy(F.lit("hourly_readings").alias("table_name")).agg(F.count("*").alias("n_rows"))


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """The route-header batch written to two Parquet tables and one unwritable sink.

    Each sink is tried; the outcome of each is returned instead of failing.
    """
    folder = run_folder(spark, "fan-out")
    batch = ky.itron_route_table(read_table(spark, root, "meter_messages")).drop("topic", "timestamp")
    blocker = f"{folder}/not-a-folder"
    spark.range(1).write.parquet(blocker)
    sinks = [
        ("parquet", lambda d: sk.append_parquet(d, f"{folder}/routes", "route_ID", 0)),
        ("broken", lambda d: d.write.mode("append").text(f"{blocker}/part-00000")),
        ("parquet_copy", lambda d: sk.append_parquet(d, f"{folder}/routes_copy", None, 0)),
    ]
    outcomes = sk.fan_out(batch, sinks, fail_batch=False)
    return spark.createDataFrame(outcomes, "sink string, n_rows bigint, ok boolean")


def assign_ids(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Give each request without an id a new one above every stored and requested id.

    New ids ascend in offset order.  The maximum is one aggregate.  The
    numbering sorts the id-less requests, counts rows per sorted partition
    (one small row per partition, broadcast back) and adds each row's place
    inside its partition, so no task ever holds more than its own partition.
    """
    from pyspark.sql import Window

    shared_root(requests.sparkSession)
    top = stored.select("id").unionByName(requests.select("id")).agg(F.max("id").alias("m")).first()["m"] or 0
    blank = requests.filter(F.col("id").isNull()).orderBy("offset", "partition")
    placed = (
        blank.withColumn("_m", F.monotonically_increasing_id())
        .withColumn("_p", F.shiftright("_m", 33))
        .withColumn("_i", F.col("_m") - F.shiftleft(F.col("_p"), 33))
        .checkpoint()
    )
    counts = placed.groupBy("_p").agg(F.count("*").alias("_c"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_s"))
    fresh = placed.join(F.broadcast(starts), "_p").withColumn(
        "id", F.col("_s") + F.col("_i") + F.lit(top + 1)
    ).drop("_m", "_p", "_i", "_s")
    return requests.filter(F.col("id").isNotNull()).unionByName(fresh)


def store_and_publish_measures(requests: DataFrame, initial: DataFrame, folder: str, attempts: int = 20) -> DataFrame:
    """Store requests in the measures table ``<folder>/stored_measures``, then publish them with their ids; returns the latter.

    A request with an id replaces the stored row (the last request by offset wins).  ``initial`` are the rows of a table
    without a version yet.  If another run stores its requests meanwhile, ids are given out anew above
    those, so two runs never share one.  Nothing is published before it is stored.
    """
    from pyspark.sql import Window

    spark, table = requests.sparkSession, f"{folder}/stored_measures"
    last = Window.partitionBy("id").orderBy(F.col("offset").desc(), F.col("partition").desc())
    for _ in range(attempts):
        number, stored = latest_version(spark, table)
        stored = initial if stored is None else stored
        latest = assign_ids(requests, stored).withColumn("_r", F.row_number().over(last)).where("_r = 1")
        rows = run_folder(spark, "taken-measures")
        latest.select("offset", "partition", "id", "timestamp", "measure").write.parquet(rows)
        taken = spark.read.parquet(rows)
        kept = stored.join(taken.select("id"), "id", "left_anti").select("id", "timestamp", "measure")
        if add_version(kept.unionByName(taken.select("id", "timestamp", "measure")), table, number + 1):
            sk.publish_messages(mg.measure_export(taken), "medidas", folder=folder)
            return taken
    raise RuntimeError(f"other writers were first {attempts} times; no request was stored")


def measure_ingest_service(spark: SparkSession, root: str) -> DataFrame:
    """The measures table after storing every valid measure request."""
    folder = run_folder(spark, "measures")
    requests, _ = mg.measure_table(read_table(spark, root, "meter_messages"))
    store_and_publish_measures(requests, read_table(spark, root, "stored_measures"), folder)
    return latest_version(spark, f"{folder}/stored_measures")[1]


def measure_request_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Measure requests that were refused, with the part at fault, to tell their callers."""
    _, refused = mg.measure_table(read_table(spark, root, "meter_messages"))
    return refused.select("partition", "offset", "value", "reason")


def store_and_publish(spark: SparkSession, root: str) -> DataFrame:
    """The measures published after storing, one per request, with their ids."""
    folder = run_folder(spark, "store-publish")
    requests, _ = mg.measure_table(read_table(spark, root, "meter_messages"))
    return store_and_publish_measures(requests, read_table(spark, root, "stored_measures"), folder).select("offset", "id", "timestamp", "measure")

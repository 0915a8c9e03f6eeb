"""Streaming jobs over the message log and the landing folder, each of (spark, data folder).

The message table is staged once into a watch folder as several Parquet
files in broker-time order, and the consumer reads that
folder as a file stream, so a run has several micro-batches.  Each job runs
its query to completion (``availableNow``), or stops and restarts it from its
checkpoint, and returns the table it stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import messages as mg
from caudal.operators.sinks import append_parquet, read_parquet_table
from caudal.session import run_folder
from caudal.sources.exports import is_receipt, vendor_of
from caudal.sources.tables import read_table
from caudal.streaming import consumers as cs


def _write_in_pieces(df: DataFrame, folder: str, n_rows: int, pieces: int) -> None:
    """Write ``df`` as several files of at most n_rows / pieces rows each, keeping its order."""
    per_file = max(1, -(-n_rows // pieces))
    df.write.option("maxRecordsPerFile", per_file).parquet(folder)


def stage_messages(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Copy the message table into ``folder`` as about 12 files in broker-time order; return it as a stream."""
    msgs = read_table(spark, root, "meter_messages")
    _write_in_pieces(msgs.orderBy("timestamp", "partition", "offset"), folder, msgs.count(), 12)
    return spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", "4").parquet(folder)


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    q = cs.run_stream(stream, process, checkpoint, available_now=True)
    q.awaitTermination()


def flat_reading_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The readings table of the deployed flat-readings consumer after consuming the topic."""
    folder = run_folder(spark, "flat-ingest")
    stream = stage_messages(spark, root, f"{folder}/watch").filter(F.col("topic") == "lecturas")
    _run(stream, cs.flat_reading_consumer(f"{folder}/readings", f"{folder}/rejects"), f"{folder}/checkpoint")
    return read_parquet_table(spark, f"{folder}/readings").drop("reading_date")


def _envelope_ingest(spark: SparkSession, root: str, newer: bool) -> str:
    folder = run_folder(spark, "envelope-ingest")
    stream = stage_messages(spark, root, f"{folder}/watch").filter(F.col("topic") == "lecturasgenericas")
    _run(stream, cs.envelope_consumer(f"{folder}/tables", newer=newer), f"{folder}/checkpoint")
    return f"{folder}/tables"


def envelope_ingest_gen1(spark: SparkSession, root: str) -> DataFrame:
    """Readings stored by the older envelope consumer (alarms and topology go to side tables)."""
    tables = _envelope_ingest(spark, root, newer=False)
    return read_parquet_table(spark, f"{tables}/readings").drop("reading_date")


def envelope_ingest_gen2(spark: SparkSession, root: str) -> DataFrame:
    """Readings stored by the newer envelope consumer, with the reading id."""
    tables = _envelope_ingest(spark, root, newer=True)
    return read_parquet_table(spark, f"{tables}/readings").drop("reading_date")


def _vendor_ingest(spark: SparkSession, root: str, vendor: str, topic: str, part: str) -> DataFrame:
    folder = run_folder(spark, f"{vendor.lower()}-ingest")
    stream = stage_messages(spark, root, f"{folder}/watch").filter(F.col("topic") == topic)
    _run(stream, cs.vendor_consumer(vendor, f"{folder}/table", part), f"{folder}/checkpoint")
    return read_parquet_table(spark, f"{folder}/table")


def itron_route_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Route headers stored by the route consumer (keys required, distinct per batch)."""
    return _vendor_ingest(spark, root, "ITRON", "topicoitron", "route_ID")


def sappel_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Sappel records stored by the Sappel consumer."""
    return _vendor_ingest(spark, root, "SAPPEL", "topicosappel", "fechalectura")


def contazara_message_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Contazara records stored by the Contazara consumer."""
    return _vendor_ingest(spark, root, "CONTAZARA", "topicocontazara", "date")


CONSUMERS = {
    "flat_readings": ("lecturas", lambda f: cs.flat_reading_consumer(f"{f}/readings", f"{f}/rejects"), "readings"),
    "envelopes_gen1": ("lecturasgenericas", lambda f: cs.envelope_consumer(f"{f}/tables"), "tables/readings"),
    "envelopes_gen2": ("lecturasgenericas", lambda f: cs.envelope_consumer(f"{f}/tables", newer=True), "tables/readings"),
    "itron_routes": ("topicoitron", lambda f: cs.vendor_consumer("ITRON", f"{f}/table", "route_ID"), "table"),
    "sappel": ("topicosappel", lambda f: cs.vendor_consumer("SAPPEL", f"{f}/table", "fechalectura"), "table"),
    "contazara": ("topicocontazara", lambda f: cs.vendor_consumer("CONTAZARA", f"{f}/table", "date"), "table"),
}


def run_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored by each of the six consumers after running over its topic."""
    folder = run_folder(spark, "consumers")
    watch = f"{folder}/watch"
    stage_messages(spark, root, watch)
    schema = read_table(spark, root, "meter_messages").schema
    # The six consumers are independent queries; they run side by side.
    running = []
    for name, (topic, build, table) in CONSUMERS.items():
        sub = f"{folder}/{name}"
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "4").parquet(watch)
        q = cs.run_stream(stream.filter(F.col("topic") == topic), build(sub), f"{sub}/checkpoint", available_now=True)
        running.append((name, q, f"{sub}/{table}"))
    counts = []
    for name, q, table in running:
        q.awaitTermination()
        counts.append((name, spark.read.parquet(table).count()))
    return spark.createDataFrame(counts, "consumer string, n_rows bigint")


def stop_and_resume(make_stream: Callable[[], DataFrame], process: Callable[[DataFrame, int], None], checkpoint: str, stop_at: int = 1) -> list[int]:
    """Run a consumer that breaks off after storing batch ``stop_at``, before its checkpoint knows; run it again to the end.

    This is the hardest moment to stop: the restart gets that batch once more.  Returns the batches in the order handled.
    """
    handled: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        again = batch_id in handled
        process(batch, batch_id)
        handled.append(batch_id)
        if batch_id == stop_at and not again:
            raise InterruptedError("stopped between storing a batch and its checkpoint")

    for _ in range(2):
        query = make_stream().writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
            break
        except StreamingQueryException as error:
            if "InterruptedError" not in str(error):
                raise
    return handled


def resume_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored by the flat-readings consumer, broken off with work left and restarted from its checkpoint.

    The stored rows equal those of an uninterrupted run.
    """
    folder = run_folder(spark, "resume")
    watch = f"{folder}/watch"
    stage_messages(spark, root, watch)
    schema = read_table(spark, root, "meter_messages").schema

    def stream() -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", "2").parquet(watch).filter(F.col("topic") == "lecturas")

    stop_and_resume(stream, cs.flat_reading_consumer(f"{folder}/readings", f"{folder}/rejects"), f"{folder}/checkpoint")
    n = spark.read.parquet(f"{folder}/readings").count()
    return spark.createDataFrame([("flat_readings", n)], "consumer string, n_rows bigint")


def _flat_stream(spark: SparkSession, root: str, folder: str) -> DataFrame:
    stream = stage_messages(spark, root, f"{folder}/watch")
    return mg.flat_readings(stream)


def stream_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Flat readings with repeats dropped across the whole stream within seven days."""
    folder = run_folder(spark, "dedup")
    out = cs.dedup_readings_stream(_flat_stream(spark, root, folder)).select(
        "id_watersupply", "numero_serie", "fecha", "valor"
    )
    q = (
        out.writeStream.format("parquet").option("path", f"{folder}/out")
        .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out")


def _updates(spark: SparkSession, agg: DataFrame, folder: str) -> DataFrame:
    def process(batch, batch_id):
        append_parquet(batch, f"{folder}/updates", None, batch_id)

    q = (
        agg.writeStream.outputMode("update").foreachBatch(lambda b, i: None if b.isEmpty() else process(b, i))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    try:
        return read_parquet_table(spark, f"{folder}/updates")
    except Exception as exc:  # every batch was empty: nothing was written
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], agg.schema)


def stream_hourly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Hourly consumption per meter from the stream, dropping readings more than two days late."""
    folder = run_folder(spark, "stream-hourly")
    updates = _updates(spark, cs.hourly_max_updates(_flat_stream(spark, root, folder)), folder)
    return cs.consumption_from_hourly_max(updates)


def stream_latest_register(spark: SparkSession, root: str) -> DataFrame:
    """Latest register per meter kept from the stream."""
    folder = run_folder(spark, "stream-latest")
    updates = _updates(spark, cs.latest_register_updates(_flat_stream(spark, root, folder)), folder)
    return cs.latest_register(updates)


def stream_alarm_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First raise of each alarm per meter and day, published once."""
    folder = run_folder(spark, "alerts")
    stream = stage_messages(spark, root, f"{folder}/watch")
    raises = cs.alarm_raises(mg.envelope_alarms(mg.route_envelopes(stream)))
    agg = raises.groupBy("numero_serie", "fecha_inicio", "alarm").agg(F.min("offset").alias("first_offset"))
    updates = _updates(spark, agg, folder)
    return updates.groupBy("numero_serie", "fecha_inicio", "alarm").agg(F.min("first_offset").alias("first_offset"))


def stage_exports(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Copy the landing table into ``folder`` as about 12 files in arrival order; return it as a stream."""
    files = read_table(spark, root, "export_files")
    _write_in_pieces(files.orderBy("modification_time", "path"), folder, files.count(), 12)
    return (
        spark.readStream.schema(files.schema).option("maxFilesPerTrigger", "3")
        .option("cleanSource", "archive").option("sourceArchiveDir", folder.rstrip("/") + "-leidos")
        .parquet(folder)
    )


def ingest_new_files(spark: SparkSession, root: str) -> DataFrame:
    """Each landing file handed on once (path and length); handled sources move to an archive folder."""
    folder = run_folder(spark, "new-files")
    stream = stage_exports(spark, root, f"{folder}/landing").select("path", "length")
    q = (
        stream.writeStream.format("parquet").option("path", f"{folder}/handled")
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/handled")


def file_status(files: DataFrame) -> DataFrame:
    """ok, skipped or rejected for each landing file, by its vendor's decoder."""
    from caudal.operators.itron import HEADER_SCHEMA, XML_OPTIONS
    from caudal.functions.text import strip_xml_bom, utf8_text

    vendor, _ = vendor_of(F.col("path"))
    hdr = F.from_xml(strip_xml_bom(utf8_text("content")), HEADER_SCHEMA, XML_OPTIONS)
    bad_xml = hdr.isNull() | hdr["_corrupt_record"].isNotNull() | hdr["Route"].isNull()
    status = (
        F.when(is_receipt(F.col("path")), F.lit("skipped"))
        .when(vendor == "ITRON", F.when(bad_xml, F.lit("rejected")).otherwise(F.lit("ok")))
        .when(vendor.isin("SAPPEL", "CONTAZARA"), F.lit("ok"))
        .otherwise(F.lit("skipped"))
    )
    return files.select("path", vendor.alias("vendor"), status.alias("status"))


def new_export_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Status of each landing file processed once from the watched folder."""
    folder = run_folder(spark, "file-stream")
    stream = stage_exports(spark, root, f"{folder}/landing")

    def process(batch, batch_id):
        append_parquet(file_status(batch), f"{folder}/status", None, batch_id)

    q = (
        stream.writeStream.foreachBatch(lambda b, i: None if b.isEmpty() else process(b, i))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_parquet_table(spark, f"{folder}/status")


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The flat readings topic read as a stream from the earliest offset, value as text."""
    folder = run_folder(spark, "read-messages")
    stream = cs.decoded(stage_messages(spark, root, f"{folder}/watch"), "lecturas").drop("topic")
    q = (
        stream.writeStream.format("parquet").option("path", f"{folder}/out")
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/out")

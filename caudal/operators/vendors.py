"""Flat vendor exports: Sappel, Contazara, Sensus and Ikor files to vendor records.

Each file arrives as one row of text.  Line-oriented formats are split into
lines inside the row (``split`` + ``posexplode``), so every line keeps its
file and line number without any shuffle; record grouping that spans lines is
done in-row with regular expressions (Contazara) or with a window over the
file's lines (Ikor, whose blocks depend on the next line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.text import day_instant, to_decimal
from caudal.operators.keys import SAPPEL_LINE_FIELDS
from caudal.sources.exports import file_name, vendor_files

# Sensus reading files (names starting with L): header fields and output columns.
SENSUS_READING_FIELDS = ["Date", "Type", "RadioAddress", "Calle", "Numero", "Poblacion", "Channel", "Value"]
# Sensus alarm files (names starting with A).
SENSUS_ALARM_FIELDS = ["Date", "NumContador", "RadioAddress", "Modelo"] + [f"Alarma{i}" for i in range(8)]
# The 18 columns of the merged Sensus table, in order.
SENSUS_COLUMNS = [
    "Date", "NumContador", "Type", "RadioAddress", "Modelo", "Alarma0", "Alarma1", "Alarma2",
    "Alarma3", "Alarma4", "Alarma5", "Alarma6", "Alarma7", "Calle", "Numero", "Poblacion",
    "Channel", "Value",
]

# Ikor block kinds and the field that opens a block of that kind.
IKOR_BLOCK_START = {"header": "CH", "rssi": "RSSI", "idc": "IDC", "idd": "IDD"}
# Ikor keys that are renamed to column-safe names.
IKOR_RENAMES = [("%BAT", "PORC_BAT"), ("D->C", "D_C"), ("C->D", "C_D")]


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line: path, line_no (from 1), line (LF split, trailing CR removed)."""
    return files.select(
        "path",
        F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "raw"),
    ).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", "\r$", "").alias("line"),
    )


def sappel_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected lines) from Sappel exports.

    A line of fewer than 27 ';' positions is rejected; extra positions are
    ignored.  Position 1 is skipped; the file stem (name before its first '.')
    is added.
    """
    lines = file_lines(vendor_files(files, "SAPPEL")).filter(F.col("line") != "")
    parts = lines.select(
        "path", "line_no", F.split(F.col("line"), ";", -1).alias("p"),
        F.substring_index(file_name(F.col("path")), ".", 1).alias("stem"),
    )
    ok = parts.filter(F.size("p") >= 27)
    positions = [0] + list(range(2, 27))
    records = ok.select(
        "path", "line_no", "stem",
        *[F.col("p")[i].alias(name) for i, name in zip(positions, SAPPEL_LINE_FIELDS)],
    )
    rejects = parts.filter(F.size("p") < 27).select("path", "line_no", F.lit("short_line").alias("reason"))
    return records, rejects


def _last_wins_map(keys: Column, values: Column) -> Column:
    """A map of parallel key and value arrays where the last value of a repeated key wins."""
    entries = F.arrays_zip(keys.alias("k"), values.alias("v"))
    n = F.size(entries)
    kept = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(n - i - 1, F.lit(1))), lambda x: x["k"] == e["k"])
        | (i + 1 == n),
    )
    return F.map_from_entries(kept)


# One record: everything up to and including a line '\tbdaddress => ...'.
_CZ_RECORD = r"(?s).*?(?:^|\n)\tbdaddress =>[^\n]*"
# One entry line of a record: tab, key, ' =>', optional value.
_CZ_ENTRY = r"(?m)^\t([^\n]*?) =>(?: ([^\n]*))?$"


def contazara_records(files: DataFrame) -> DataFrame:
    """Contazara records: runs of '\\tkey => value' entries ending at bdaddress.

    Within a record the last value of a repeated key wins; other lines are
    ignored and an unterminated tail gives no record.  instanteTomaLectura is
    ``date`` read as dd/MM/yyyy at 00:00 UTC; cifra is ``bus_meters``.
    """
    docs = vendor_files(files, "CONTAZARA").select(
        "path", F.regexp_replace("text", "\r\n", "\n").alias("text")
    )
    recs = docs.select(
        "path", F.posexplode(F.regexp_extract_all("text", F.lit(_CZ_RECORD), 0)).alias("pos", "rec")
    )
    keyed = recs.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        _last_wins_map(
            F.regexp_extract_all("rec", F.lit(_CZ_ENTRY), 1),
            F.transform(F.regexp_extract_all("rec", F.lit(_CZ_ENTRY), 2), lambda v: F.coalesce(v, F.lit(""))),
        ).alias("keys"),
    )
    return keyed.select(
        "path", "record_no",
        day_instant(F.col("keys")["date"], "dd/MM/yyyy").alias("instanteTomaLectura"),
        F.col("keys")["bus_meters"].alias("cifra"),
        F.col("keys")["bdaddress"].alias("bdaddress"),
        "keys",
    )


def sensus_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejected lines) merging Sensus reading (L*) and alarm (A*) files.

    The first line of a file is its header.  Fields a file type lacks are null;
    a line with the wrong number of fields is rejected.
    """
    lines = file_lines(vendor_files(files, "SENSUS")).filter((F.col("line_no") > 1) & (F.col("line") != ""))
    name = file_name(F.col("path"))
    typed = lines.select(
        "path", "line_no", F.split("line", ";", -1).alias("p"),
        F.when(name.startswith("L"), F.lit("L")).when(name.startswith("A"), F.lit("A")).alias("t"),
    ).filter(F.col("t").isNotNull())
    expected = F.when(F.col("t") == "L", len(SENSUS_READING_FIELDS)).otherwise(len(SENSUS_ALARM_FIELDS))
    good = typed.filter(F.size("p") == expected)
    cols = []
    for c in SENSUS_COLUMNS:
        from_l = F.col("p")[SENSUS_READING_FIELDS.index(c)] if c in SENSUS_READING_FIELDS else F.lit(None)
        from_a = F.col("p")[SENSUS_ALARM_FIELDS.index(c)] if c in SENSUS_ALARM_FIELDS else F.lit(None)
        cols.append(F.when(F.col("t") == "L", from_l).otherwise(from_a).cast("string").alias(c))
    records = good.select("path", "line_no", *cols)
    rejects = typed.filter(F.size("p") != expected).select("path", "line_no", F.lit("field_count").alias("reason"))
    return records, rejects


def ikor_records(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Ikor 'KEY: value' blocks of one kind (header, rssi, idc, idd), or all kinds.

    A block starts at its kind's first field (an RSSI line opens a block only
    when FLAGS follows) and runs to the next block start.  The last value of a
    repeated key wins.  The window over a file's lines is partitioned by path,
    so a file's lines stay together; files are small and many.
    """
    lines = file_lines(vendor_files(files, "IKOR"))
    kv = lines.select(
        "path", "line_no",
        F.trim(F.regexp_extract("line", r"^\s*([^:]*?)\s*:", 1)).alias("key"),
        F.trim(F.regexp_extract("line", r"^[^:]*:(.*)$", 1)).alias("value"),
        F.col("line").contains(":").alias("is_entry"),
    ).filter("is_entry")
    for old, new in IKOR_RENAMES:
        kv = kv.withColumn("key", F.when(F.col("key") == old, F.lit(new)).otherwise(F.col("key")))
    w = Window.partitionBy("path").orderBy("line_no")
    nxt = F.lead("key").over(w)
    start_kind = (
        F.when(F.col("key") == "CH", F.lit("header"))
        .when((F.col("key") == "RSSI") & (nxt == "FLAGS"), F.lit("rssi"))
        .when(F.col("key") == "IDC", F.lit("idc"))
        .when(F.col("key") == "IDD", F.lit("idd"))
    )
    marked = kv.withColumn("start", start_kind)
    numbered = marked.withColumn(
        "block_no", F.sum(F.when(F.col("start").isNotNull(), 1).otherwise(0)).over(w).cast("int")
    ).filter(F.col("block_no") > 0)
    blocks = numbered.groupBy("path", "block_no").agg(
        F.max_by("start", F.when(F.col("start").isNotNull(), -F.col("line_no"))).alias("kind"),
        F.sort_array(F.collect_list(F.struct("line_no", "key", "value"))).alias("entries"),
    )
    out = blocks.select(
        "path", "block_no", "kind",
        _last_wins_map(F.col("entries.key"), F.col("entries.value")).alias("fields"),
    )
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    return out


GENERIC_COLUMNS = ["fabricante", "version", "id", "numero_serie", "fecha", "valor", "unidad"]


def vendor_readings(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, rejected records) of the Sappel, Contazara and Sensus exports in the generic readings layout.

    A date means 00:00 UTC; spaces around dates and numbers are ignored, and numbers are not converted
    between units.  A record without a serial, a valid date or a valid number is rejected with
    the first of these at fault.  Repeated deliveries count once.
    """

    def generic(records: DataFrame, vendor: str, serial: Column, date: Column, pattern: str, number: Column, unit: Column) -> DataFrame:
        return records.select(
            "path",
            F.lit(vendor).alias("fabricante"), F.lit("").alias("version"), F.lit("").alias("id"),
            serial.alias("numero_serie"),
            day_instant(F.trim(date), pattern).alias("fecha"),
            to_decimal(number, 26, 6).alias("valor"),
            F.coalesce(unit, F.lit("")).alias("unidad"),
        )

    sappel, _ = sappel_records(files)
    contazara = contazara_records(files)
    sensus, _ = sensus_records(files)
    key = lambda name: F.col("keys")[name]
    records = (
        generic(sappel, "SAPPEL", F.col("id_tRF"), F.col("fechalectura"), "yyyy-MM-dd", F.col("indice"), F.col("unidad"))
        .unionByName(generic(contazara, "CONTAZARA", key("ser_num"), key("date"), "dd/MM/yyyy", F.col("cifra"), key("units")))
        .unionByName(generic(sensus.where(file_name(F.col("path")).startswith("L")), "SENSUS", F.col("RadioAddress"), F.col("Date"), "dd/MM/yyyy", F.col("Value"), F.lit("")))
    )
    reason = (
        F.when(F.coalesce("numero_serie", F.lit("")) == "", "numero_serie").when(F.col("fecha").isNull(), "fecha").when(F.col("valor").isNull(), "valor")
    )
    judged = records.withColumn("reason", reason)
    return judged.where("reason is null").select(*GENERIC_COLUMNS).distinct(), judged.where("reason is not null")


def unread_lines(files: DataFrame) -> DataFrame:
    """Lines of Sensus and Contazara exports that enter no record: path, line_no, line, reason.

    ``fields``: a Sensus line, after the header, with too few or too many fields.  ``entry``: a Contazara line that is no
    ``key => value``.  ``unterminated``: an entry that no bdaddress follows.  Blank lines are no loss.
    """
    name = file_name(F.col("path"))
    expected = F.when(name.startswith("L"), len(SENSUS_READING_FIELDS)).when(name.startswith("A"), len(SENSUS_ALARM_FIELDS))
    sensus = file_lines(vendor_files(files, "SENSUS")).where((F.col("line_no") > 1) & (F.size(F.split("line", ";", -1)) != expected))

    lines = F.transform(F.split("text", "\n"), lambda line: F.regexp_replace(line, "\r$", ""))
    docs = vendor_files(files, "CONTAZARA").select("path", F.explode(F.array(lines)).alias("lines"))
    ends = F.transform("lines", lambda line, at: F.when(line.rlike("^\tbdaddress =>( .*)?$"), at))
    # found once for each file, before its lines become rows
    docs = docs.select("path", "lines", F.explode(F.array(F.coalesce(F.array_max(ends), F.lit(-1)))).alias("end"))
    entries = docs.select("path", "end", F.posexplode("lines").alias("at", "line"))
    reason = F.when(~F.col("line").rlike("(?s)^\t.*? =>( .*)?$"), "entry").when(F.col("at") > F.col("end"), "unterminated")
    contazara = entries.select("path", (F.col("at") + 1).cast("int").alias("line_no"), "line", reason.alias("reason")).where("reason is not null")
    return sensus.select("path", "line_no", "line", F.lit("fields").alias("reason")).unionByName(contazara).where(F.col("line").rlike(r"\S"))

"""Removal of lines that repeat an earlier line of the corpus, word for word or but for one word.

Two lines within one word edit share a deletion variant: the line itself, or the
line without one of its words.  All variants are emitted as hashed keys, equal
keys meet, and the edit distance is then checked on the words.  Only DataFrame
operations are used.

A line within one edit of another also has a half in common with it, so lines whose
halves nobody shares emit no variants.  Groups of equal keys are reduced to
their earliest line by aggregation; no pair of later lines is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.llm.statistics import SPACE
from caudal.llm.storage import stored

LAST = (1 << 63) - 1


def line_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every ``line`` with a word, and where it stands: ``at`` (id, text hash, line number)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("copy"), F.posexplode(F.split(text, "\n")).alias("k", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).select(F.struct("id", "copy", "k").alias("at"), "line")


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), SPACE), "")


def half_keys(words: Column) -> Column:
    """Keys of which two lines share one if they are one word edit apart.

    For a longer line of n words and its partner of n or n - 1, the edit lies
    either behind the first n / 2 words or before the last n - n / 2.
    """
    n = F.size(words)

    def keys(longer: Column) -> list[Column]:
        half = F.floor(longer / 2).cast("int")
        return [
            F.xxhash64(longer, F.lit(0), F.slice(words, F.lit(1), half)),
            F.xxhash64(longer, F.lit(1), F.slice(words, n - (longer - half) + 1, longer - half)),
        ]

    return F.array(*keys(n), *keys(n + 1))


def without(words: Column, place: Column) -> Column:
    """``words`` but for the one at ``place``, counted from 1; all of them for 0."""
    return F.when(place == 0, words).otherwise(F.concat(F.slice(words, F.lit(1), F.greatest(place - 1, F.lit(0))), F.slice(words, place + 1, F.size(words))))


def near_copies(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Hashes ``h`` of the lines that are one word edit from an earlier line.

    ``distinct`` has ``h``, its first place and the half keys of every different line.
    """
    keys = distinct.where("halves is not null").select("h", F.explode("halves").alias("key"))
    shared = keys.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low <> high").select("key")
    close = stored(keys.join(shared, "key").select("h").distinct().join(distinct.select("h", "first"), "h"), "close-lines")
    # lines travel as text, which is a third of the size of their words
    texts = lines.join(close, F.col("at") == F.col("first")).select("h", "first", "line").dropDuplicates(["h"])
    texts = texts.select("h", "first", words_of(F.col("line")).alias("words"))
    texts = stored(texts, "line-texts")

    places = F.sequence(F.lit(0), F.size("words"))
    variants = texts.select("h", "first", "words", F.explode(places).alias("place"))
    variants = stored(variants.select("h", "first", "place", F.xxhash64(without(F.col("words"), F.col("place"))).alias("variant")), "variants")
    line = F.struct("first", "h", "place")
    # substitutions meet at the same place; an inserted word is missing from the whole other line
    at_place = variants.where("place > 0").groupBy("variant", "place").agg(F.min(line).alias("other"), F.count("*").alias("n")).where("n > 1")
    whole = variants.where("place = 0").select("variant", F.col("h"), F.col("first"), F.col("place"))
    longer = variants.where("place > 0").join(whole.select("variant").distinct(), "variant", "left_semi")
    lowest = longer.groupBy("variant").agg(F.min(line).alias("other"))
    pairs = (
        variants.join(at_place, ["variant", "place"]).select("h", "first", "place", "other")
        .union(longer.join(whole.select("variant", line.alias("other")), "variant").select("h", "first", "place", "other"))
        .union(whole.join(lowest, "variant").select("h", "first", "place", "other"))
    ).where("other.first < first")
    mine = texts.select("h", F.col("words").alias("mine"))
    theirs = texts.select(F.col("h").alias("o"), F.col("words").alias("theirs"))
    checked = pairs.select("h", "place", F.col("other.h").alias("o"), F.col("other.place").alias("spot")).distinct().join(mine, "h").join(theirs, "o")
    return checked.where(without(F.col("mine"), F.col("place")) == without(F.col("theirs"), F.col("spot"))).select("h").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 8) -> DataFrame:
    """Per different (id, text) with such lines: ``id``, ``copy``, ``exact``, ``near`` and ``removed``, the line numbers from 0.

    A line is removed if an earlier line has the same words (A-Z and other
    capitals folded, white space ignored), or if it has at least ``least_words`` words and an
    earlier line is one inserted, deleted or changed word away.  Earlier means a
    smaller id, or the same id and a smaller line number; a null id comes last.
    Lines are compared as they came, whether or not the earlier one is itself
    removed.  Lines without words stay.  Repeated rows count as one document.
    """
    lines = line_rows(docs, id_col, text_col)
    halves = F.when(F.size("words") >= least_words, half_keys(F.col("words")))
    each = lines.select("at", words_of(F.col("line")).alias("words")).select("at", F.xxhash64("words").alias("h"), halves.alias("halves"))
    each = stored(each, "line-keys")
    distinct = stored(each.groupBy("h").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min("halves").alias("halves")), "lines")
    near = near_copies(lines, distinct)
    repeated = distinct.join(near.withColumn("near", F.lit(True)), "h", "left").where("near or first <> last")
    repeated = stored(repeated.select("h", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    gone = each.select("at", "h").join(repeated, "h").where("near or at <> first")
    return gone.groupBy("at.id", "at.copy").agg(
        F.sort_array(F.collect_set("at.k")).alias("removed"), F.countDistinct(F.when(~F.col("near"), F.col("at.k"))).alias("exact"),
        F.countDistinct(F.when(F.col("near"), F.col("at.k"))).alias("near"),
    )


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Per row of ``docs``: id, ``n_lines``, ``n_exact``, ``n_near`` and the ``removed`` line numbers."""
    gone = repeated_lines(docs, id_col, text_col, **options)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text).alias("copy"), F.size(F.split(text, "\n")).cast("long").alias("n_lines"))
    return rows.join(gone, (F.coalesce("doc", F.lit(LAST)) == gone["id"]) & (rows["copy"] == gone["copy"]), "left").select(
        F.col("doc").alias(id_col), "n_lines", F.coalesce("exact", F.lit(0)).alias("n_exact"), F.coalesce("near", F.lit(0)).alias("n_near"),
        F.coalesce("removed", F.expr("cast(array() as array<int>)")).alias("removed"),
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the repeated lines cut from the texts; a text of which no word is left goes with its row."""
    gone = repeated_lines(docs, id_col, text_col, **options).select("id", "copy", "removed")
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("copy")
    ).join(gone, ["id", "copy"], "left")
    lines = rows.select("row", "removed", F.when(F.col("removed").isNotNull(), F.split(F.col("row")[text_col], "\n")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    texts = lines.select("row", "lines", F.when(F.col("removed").isNotNull(), left).alias("left"))
    kept = F.when(F.col("left").isNotNull(), F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n"))
    texts = texts.select("row", kept.alias("kept")).where(F.col("kept").isNull() | F.col("kept").rlike(r"[^\x20\x09-\x0D]"))
    return texts.select(*(F.coalesce("kept", F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))

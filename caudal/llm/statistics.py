"""Text statistics as Spark column expressions; no Python runs on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Whole numbers that ``text_statistics`` counts in each text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_chars", "n_upper", "n_marks")


def places_of_repeats(placed: Column) -> Column:
    """Places of the windows whose hash occurs at least twice, from a column of (hash, place) in order."""
    n = F.size(placed)
    same = lambda k, x: F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))
    marked = F.transform(placed, lambda x, k: F.when(((k > 0) & same(k - 1, x)) | ((k < n - 1) & same(k + 1, x)), x["i"]))
    return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))


def covered_words(places: Column, width: int) -> Column:
    """Words in the union of the windows that start at ``places``."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
        lambda a, i: F.struct((a["words"] + F.least(i - a["last"], F.lit(width))).alias("words"), i.alias("last")),
        lambda a: a["words"],
    )


def text_statistics(docs: DataFrame, text_col: str, keep: list[str], width: int = 5) -> DataFrame:
    """``keep`` columns of ``docs`` and one struct column ``stats`` with the COUNTS of each whole text.

    Words are runs of characters outside ``[\\x20\\x09-\\x0D]``.  ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words inside ``width``-word windows that occur twice or more.
    Null texts count as empty.
    """
    taken = {c.lower() for c in keep}
    name = lambda base: base if base not in taken else name(base + "_")
    text, words, lines, windows = (name(c) for c in ("__text", "__words", "__lines", "__windows"))
    split = docs.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias(text))
    split = split.select(
        *keep,
        text,
        F.array_remove(F.split(text, SPACE), "").alias(words),
        F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")).alias(lines),
    )
    split = split.select(
        *keep,
        text,
        words,
        lines,
        F.when(
            F.size(words) >= width,
            F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width)))),
        )
        .otherwise(F.expr("cast(array() as array<bigint>)"))
        .alias(windows),
    )
    # each step is a column of its own: a lambda would work out an inlined array again for every element
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    split = split.withColumn(windows, F.when(F.size(F.array_distinct(windows)) < F.size(windows), ordered))
    split = split.withColumn(windows, places_of_repeats(F.col(windows)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered_words(F.col(windows), width), F.lit(0)),
        "n_lines": F.size(lines),
        "n_chars": F.length(text),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"[!?|=_{}\[\]\\]")),
    }
    return split.select(*keep, F.struct(*(counts[c].cast("long").alias(c) for c in COUNTS)).alias(name("stats")))


#: Ratios of the counts, comparable between texts of any length.
RATIOS = {
    "symbols": "stats.n_symbols / greatest(stats.word_chars, 1)",
    "repeats": "stats.n_repeat_words / greatest(stats.n_words, 1)",
    "dup_lines": "stats.n_dup_lines / greatest(stats.n_lines, 1)",
    "upper": "stats.n_upper / greatest(stats.word_chars, 1)",
    "marks": "stats.n_marks / greatest(stats.word_chars, 1)",
    "long_words": "stats.word_chars / greatest(stats.n_words, 1)",
    "few_words": "-stats.n_words",
}

"""Long byte strings that repeat between documents, found with suffix arrays over parts of the corpus.

Every ``length``-byte window belongs to the smallest hash of the short grams inside it.  Runs of
windows with one such hash are cut out as fragments and brought together by it, so that all copies
of a window meet wherever they stand.  Each task sorts the suffixes of its fragments, takes the
common prefixes of neighbours, and scans them with a stack: every interval whose suffixes
differ in the byte before them is a maximal repeat, with all of its occurrences.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.shingles import BASE, INVERSE, mix, pieces, powers, utf8
from caudal.llm.storage import shuffle_files_dropped, stored

GRAM = 24
#: Windows in a fragment at most; a longer run becomes several.
RUN = 64
#: Bits of the filter for hashes found in several texts; 32 MB whatever the corpus.
FILTER_BITS = 1 << 28
FILTER_SLICES = 256
#: Text hashed at once; the work arrays take some 80 times as much.
PART_BYTES = 1 << 19
#: Suffixes sorted at once, but for those that share their first bytes.
BLOCK = 1 << 15
LAST = (1 << 63) - 1


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest gram hash: text, first window, number of windows, hash."""
    n, span = len(data), length - GRAM + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=running[1:])
    low = mix((running[GRAM:] - running[:-GRAM]) * powers(INVERSE, n)[: n - GRAM + 1])
    width = 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(low)]
    inside = np.arange(len(low)) + length <= offsets[1:][texts]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (texts[1:] != texts[:-1])
    first = np.flatnonzero(new & inside)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    stop = np.append(np.flatnonzero(new), len(low))
    stop = np.minimum(stop[np.searchsorted(stop, first, side="right")], offsets[1:][texts[first]] - length + 1)
    parts = -(-(stop - first) // RUN)
    begin = np.repeat(first, parts) + RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    number = np.minimum(RUN, np.repeat(stop, parts) - begin)
    return texts[begin], begin, number, low[begin]


def emit_hashes(length: int):
    """The different hashes of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in pieces(batch.column(0), PART_BYTES):
                texts, _, _, low = window_runs(*utf8(part), length)
                _, once = np.unique(mix(low ^ texts.astype(np.uint64)), return_index=True)
                yield pa.record_batch([pa.array(low[once].view(np.int64))], names=["gram"])

    return run


def bits(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def filter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = FILTER_BITS // FILTER_SLICES
    slices: dict[int, np.ndarray] = {}
    for batch in batches:
        at = bits(np.asarray(batch.column(0)))
        for k in np.unique(at // size).tolist():
            slices.setdefault(k, np.zeros(size, bool))[at[at // size == k] % size] = True
    for k, part in slices.items():
        yield pa.record_batch([pa.array([k], pa.int32()), pa.array([np.packbits(part).tobytes()], pa.binary())], names=["slice", "bits"])


def shared_filter(grams: DataFrame) -> bytes:
    """One bit per group of hashes: whether one of them is in ``grams``; compressed, as each executor keeps a file of it."""
    at = F.expr(f"cast((gram & {FILTER_BITS - 1}) div {FILTER_BITS // FILTER_SLICES} as int)")
    out = np.zeros((FILTER_SLICES, FILTER_BITS // FILTER_SLICES // 8), np.uint8)
    with shuffle_files_dropped(grams.sparkSession):
        slices = grams.repartition(16, at).mapInArrow(filter_slices, "slice int, bits binary").collect()
    for row in slices:
        out[row["slice"]] |= np.frombuffer(row["bits"], np.uint8)
    return zlib.compress(out, 1)


def emit_fragments(length: int, shared):
    """Fragments whose hash may be in several texts, by (id, copy) of the text and first byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            for row, part in pieces(batch.column(2), PART_BYTES):
                data, offsets = utf8(part)
                texts, begin, number, low = window_runs(data, offsets, length)
                at = bits(low)
                keep = (known[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
                texts, begin, number, low = texts[keep], begin[keep], number[keep], low[keep]
                raw = data.tobytes()
                rows = pa.array(texts + row)
                yield pa.record_batch(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(begin - offsets[texts]),
                        pa.array(low.view(np.int64)),
                        pa.array([raw[a : a + k + length - 1] for a, k in zip(begin.tolist(), number.tolist())], pa.binary()),
                    ],
                    names=["id", "copy", "start", "gram", "fragment"],
                )

    return run


def maximal_repeats(common: np.ndarray, before: np.ndarray, owners: np.ndarray, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Intervals (first, last, length, lowest owner) of a sorted suffix array that are maximal repeats.

    ``common`` has the common prefix of each suffix with the one above it.  Each
    open interval on the stack knows the byte before its suffixes, or -1 once two differ.
    """
    stack: list[list[int]] = []
    for i in range(1, len(common) + 1):
        depth = int(common[i]) if i < len(common) else 0
        first, left, low = i - 1, int(before[i - 1]), int(owners[i - 1])
        while stack and stack[-1][1] > depth:
            start, size, side, lowest = stack.pop()
            side, lowest = side if side == left else -1, min(lowest, low)
            if side == -1:
                yield start, i - 1, size, lowest
            first, left, low = start, side, lowest
        if stack and stack[-1][1] == depth:
            top = stack[-1]
            top[2], top[3] = top[2] if top[2] == left else -1, min(top[3], low)
        elif depth >= least:
            stack.append([first, depth, left, low])


def repeated_spans(grams: np.ndarray, fragments: list[bytes], owners: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """Per fragment the byte ranges that a repeat shared with a smaller owner covers."""
    sizes = np.array([len(f) for f in fragments])
    text = np.frombuffer(b"".join(fragments) + bytes(RUN + length), np.uint8)
    begin = np.cumsum(sizes) - sizes
    number = sizes - length + 1
    frag = np.repeat(np.arange(len(fragments)), number)
    inner = np.arange(len(frag)) - np.repeat(np.cumsum(number) - number, number)
    start = begin[frag] + inner
    left = sizes[frag] - inner
    # a suffix whose first `length` bytes stand nowhere else is in no repeat and need not be sorted
    running = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(text)), out=running[1:])
    window = (running[start + length] - running[start]) * powers(INVERSE, len(text))[start]
    order = np.argsort(window, kind="stable")
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = window[order][1:] != window[order][:-1]
    order = order[~(new[1:] & new[:-1])]
    out: list[list[tuple[int, int]]] = [[] for _ in fragments]
    # suffixes of one repeat start with the same window, so blocks of whole windows are sorted by themselves
    edges = np.append(np.flatnonzero(np.append(True, window[order][1:] != window[order][:-1])), len(order)) if len(order) else [0]
    first = 0
    while first < len(order):
        end = int(edges[max(np.searchsorted(edges, first + BLOCK, side="right") - 1, np.searchsorted(edges, first, side="right"))])
        part = np.sort(order[first:end])
        block_spans(text, begin, start[part], frag[part], inner[part], left[part], owners, length, out)
        first = end
    return out


def block_spans(text, begin, start, frag, inner, left, owners, length: int, out: list[list[tuple[int, int]]]) -> None:
    """Adds to ``out`` the ranges found by sorting some suffixes, given by place, fragment, place in it and bytes left."""
    rows = np.lib.stride_tricks.sliding_window_view(text, RUN + length - 1)[start]
    rows[np.arange(rows.shape[1]) >= left[:, None]] = 0
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
    rows, frag, inner, left = rows[order], frag[order], inner[order], left[order]
    differ = rows[1:] != rows[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    common = np.concatenate([[0], np.minimum(common, np.minimum(left[1:], left[:-1]))])
    # a fragment's first suffix has an unknown byte before it, which differs from any other
    before = np.where(inner > 0, text[np.maximum(begin[frag] + inner - 1, 0)].astype(np.int64), -1)
    # suffixes that share `length` bytes and all have one byte before them lie in a longer repeat
    classes = np.cumsum(common < length) - 1
    cuts = np.flatnonzero(common < length)
    mixed = (np.minimum.reduceat(before, cuts) == -1) | (np.minimum.reduceat(before, cuts) != np.maximum.reduceat(before, cuts))
    several = np.minimum.reduceat(owners[frag], cuts) != np.maximum.reduceat(owners[frag], cuts)
    keep = np.flatnonzero((mixed & several)[classes])
    if len(keep):
        owner, frag, inner = owners[frag[keep]], frag[keep].tolist(), inner[keep].tolist()
        # longer repeats come first, so each suffix needs only the first with a smaller owner
        owned = owner.tolist()
        after = list(range(1, len(owned) + 1))
        waiting = list(range(len(owned) + 1))
        for first, last, size, lowest in maximal_repeats(common[keep], before[keep], owner, length):
            i, previous = waiting[first], None
            while i <= last:
                if owned[i] > lowest:
                    out[frag[i]].append((inner[i], inner[i] + size))
                    if previous is None:
                        waiting[first] = after[i]
                    else:
                        after[previous] = after[i]
                else:
                    previous = i
                i = after[i]


def find_spans(length: int):
    """Sorted batches of (gram, key, lowest, fragment) to the repeated ranges of each fragment."""

    def solve(rows: pa.RecordBatch) -> pa.RecordBatch:
        spans = repeated_spans(np.asarray(rows.column(0)), rows.column(3).to_pylist(), np.asarray(rows.column(2)), length)
        flat = [(k, a, b) for k, found in zip(rows.column(1).to_pylist(), spans) for a, b in found]
        columns = list(zip(*flat)) or [(), (), ()]
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["key", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if rest is None else pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            grams = np.asarray(rows.column(0))
            # the last hash may go on in the next batch
            cut = int(np.searchsorted(grams, grams[-1]))
            if cut:
                yield solve(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None:
            yield solve(rest)

    return run


def merge(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text, starts, ends) to the id, the ranges removed, and the bytes left."""
    for batch in batches:
        ids, removed, counts, kept = [], [], [], []
        for key, text, a, b in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            raw = text.as_py() or b""
            spans = merge(list(zip(a or [], b or [])))
            edges = [0, *(x for s in spans for x in s), len(raw)]
            left = b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2]))
            ids.append(key.as_py())
            removed.append(len(raw) - len(left))
            counts.append((len(raw), len(spans)))
            kept.append(left)
        yield pa.record_batch(
            [
                pa.array(ids, pa.int64()),
                pa.array([n for n, _ in counts], pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array([k for _, k in counts], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
                pa.array(kept, pa.binary()),
            ],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per row of ``docs`` its id and what is left when repeated strings go.

    A byte goes if a string of ``length`` bytes over it also starts in a document with a
    smaller id.  Columns: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs removed),
    ``kept_sha256`` and ``kept``, the bytes left, end to end.  Strings are judged on the texts as they came.  A
    null text is empty; a null id comes after all others; rows of one id do not repeat each other.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    grams = texts.select("text").mapInArrow(emit_hashes(length), "gram long").groupBy("gram").count().where("count > 1").select("gram")

    def fragments(grams: DataFrame) -> DataFrame:
        shared = spark.sparkContext.broadcast(shared_filter(grams))
        found = texts.mapInArrow(emit_fragments(length, shared), "id long, copy long, start long, gram long, fragment binary")
        return found.withColumn("key", F.xxhash64("gram", "fragment"))

    places = stored(fragments(grams).select("id", "copy", "start", F.octet_length("fragment").alias("size"), "gram", "key"), "fragments")
    keys = stored(places.groupBy("key").agg(F.min("gram").alias("gram"), F.min("id").alias("lowest"), F.max("id").alias("highest")), "fragment-keys")
    # equal fragments need no suffix array; only where different ones share a hash are texts compared
    several = keys.groupBy("gram").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.min("lowest").alias("low"), F.max("highest").alias("high"))
    different = fragments(several.where("a <> b and low <> high").select("gram")).groupBy("gram", "key", "fragment").agg(F.min("id").alias("lowest"))
    together = different.select("gram", "key", "lowest", "fragment").repartition("gram").sortWithinPartitions("gram")
    # a fragment is short, and so is the list of its ranges
    spans = together.mapInArrow(find_spans(length), "key long, a long, b long").groupBy("key").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
    # the first document of a fragment loses what is repeated from others; later ones lose all of it
    lost = keys.select("key", "lowest", "highest").join(spans, "key", "left").where("lowest <> highest or spans is not null").drop("highest")
    lost = stored(lost, "repeated-fragments")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("size").cast("long").alias("b")))
    ranges = places.select("id", "copy", "start", "size", "key").join(lost, "key").select(
        "id", "copy", "start", F.explode(F.when(F.col("id") > F.col("lowest"), whole).otherwise(F.col("spans"))).alias("span")
    )
    ranges = ranges.select("id", "copy", F.struct((F.col("start") + F.col("span.a")).alias("start"), (F.col("start") + F.col("span.b")).alias("end")).alias("range"))
    gone = stored(ranges.groupBy("id", "copy").agg(F.collect_set("range").alias("gone")), "repeated-ranges")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"), F.xxhash64(text).alias("copy"), text.cast("binary").alias("text"))
    out = rows.join(gone, ["id", "copy"], "left").select("doc", "text", "gone.start", "gone.end")
    return out.mapInArrow(cut_spans, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_col)

"""Best-fit packing of tokenised documents into training sequences of fixed capacity.

Which lengths share a sequence depends only on how many pieces have each length,
a table of at most ``capacity`` counts.  The plan is made on that table:

1. large lengths are put in groups of about equal numbers of pieces, each rounded up
   to the longest of its group;
2. combinations of few group sizes that fill a sequence best are used as often
   as their groups last;
3. real lengths take the places of the rounded ones;
4. small pieces go, longest first, where the least room is left that holds them.

Pieces are numbered by length where they are cut, and look their places up where
they are stored, so token ids are never shuffled for that.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.storage import stored
from caudal.llm.tokens import encode_documents


@dataclass
class Run:
    """``count`` sequences that hold pieces of the same lengths."""

    count: int
    lengths: tuple[int, ...]


def groups_of(counts: dict[int, int], number: int) -> list[list[list[int]]]:
    """Lengths in falling order, cut into at most ``number`` groups of about equal numbers of pieces."""
    share = max(1, -(-sum(counts.values()) // number))
    groups: list[list[list[int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        if room <= 0:
            groups.append([])
            room = share
        groups[-1].append([length, counts[length]])
        room -= counts[length]
    return groups


def fullest(sizes: list[int], left: list[int], start: int, capacity: int) -> dict[int, int]:
    """Of all sets of pieces with one of group ``start``, one that fills a sequence most: pieces by group."""
    room = capacity - sizes[start]
    full = (1 << (room + 1)) - 1
    reach, steps = 1, []
    for g in range(start, len(sizes)):
        for _ in range(min(left[g] - (g == start), room // sizes[g])):
            more = reach | (reach << sizes[g]) & full
            if more == reach:
                break
            steps.append((g, reach))
            reach = more
    total, used = reach.bit_length() - 1, {start: 1}
    for g, before in reversed(steps):
        if not before >> total & 1:
            total -= sizes[g]
            used[g] = used.get(g, 0) + 1
    return used


def take(group: list[list[int]], number: int) -> Iterator[tuple[int, int]]:
    """The next pieces of a group, longest first, as (length, how many)."""
    while number:
        length, there = group[0]
        n = min(there, number)
        yield length, n
        number -= n
        group[0][1] -= n
        if not group[0][1]:
            group.pop(0)


def aligned(slots: list[list[tuple[int, int]]]) -> Iterator[Run]:
    """Sequences whose slots take their pieces in order, as runs of equal sequences."""
    slots = [list(s) for s in slots]
    while slots[0]:
        n = min(s[0][1] for s in slots)
        yield Run(n, tuple(s[0][0] for s in slots))
        for s in slots:
            length, there = s.pop(0)
            if there > n:
                s.insert(0, (length, there - n))


def plan(counts: dict[int, int], capacity: int, groups: int = 256, small: int = 8) -> list[Run]:
    """Sequences for all pieces; lengths below ``capacity / small`` are the small ones."""
    runs = [Run(counts[capacity], (capacity,))] if counts.get(capacity) else []
    large = {n: c for n, c in counts.items() if capacity > n >= capacity / small and c}
    tiny = {n: c for n, c in counts.items() if n < capacity / small and c}
    lengths = groups_of(large, groups)
    sizes = [g[0][0] for g in lengths]
    left = [sum(c for _, c in g) for g in lengths]
    for start in range(len(sizes)):
        while left[start]:
            used = fullest(sizes, left, start, capacity)
            times = min(left[g] // k for g, k in used.items())
            runs += aligned([list(take(lengths[g], times)) for g, k in used.items() for _ in range(k)])
            for g, k in used.items():
                left[g] -= times * k

    rooms: dict[int, list[Run]] = {}
    order: list[int] = []

    def put(run: Run) -> None:
        free = capacity - sum(run.lengths)
        if free not in rooms:
            rooms[free] = []
            insort(order, free)
        rooms[free].append(run)

    for run in runs:
        put(run)
    for length in sorted(tiny, reverse=True):
        number = tiny[length]
        while number:
            at = bisect_left(order, length)
            if at == len(order):
                put(Run(-(-number // (capacity // length)), ()))
                continue
            free = order[at]
            run = rooms[free].pop()
            if not rooms[free]:
                del rooms[free]
                order.pop(at)
            each = min(free // length, number)
            times = min(run.count, number // each)
            put(Run(times, run.lengths + (length,) * each))
            if run.count > times:
                put(Run(run.count - times, run.lengths))
            number -= times * each
    return [run for free in order for run in rooms[free] if run.lengths]


@dataclass
class Places:
    """For each length and first rank: the sequence and offset of that piece; later ranks take later sequences."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray


RANKS = 1 << 48


def places(runs: list[Run]) -> Places:
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length in run.lengths:
            rank = taken.get(length, 0)
            rows.append((length * RANKS + rank, sequence - rank, offset))
            taken[length] = rank + run.count
            offset += length
        sequence += run.count
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return Places(*table.T)


def cut_pieces(encoded: DataFrame, capacity: int, end_id: int, id_col: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of (id, ``ids``), each text closed with ``end_id``.

    Only the first piece of a longer text is shorter than ``capacity``.
    """
    ids = F.concat("ids", F.lit(bytearray(int(end_id).to_bytes(4, "little"))))
    n = F.expr("octet_length(ids) div 4")
    first = F.expr(f"(n - 1) % {capacity} + 1")
    rows = encoded.select(F.col(id_col).alias("id"), ids.alias("ids")).select("id", "ids", n.alias("n")).select("id", "ids", "n", first.alias("first"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"cast((n - first) div {capacity} as int)"))).alias("piece"))
    start = F.expr(f"case when piece = 0 then 0 else first + (piece - 1) * {capacity} end")
    length = F.expr(f"case when piece = 0 then first else {capacity} end")
    return rows.select("id", "piece", start.cast("long").alias("start"), length.cast("long").alias("length"), "ids").select(
        "id", "piece", "start", "length", F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids")
    )


TASKS = 1 << 32


def first_ranks(lengths: np.ndarray, tasks: np.ndarray, counts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of (length, task) in order, and what to add to the row numbers there, the least in ``firsts``, for ranks among all pieces of that length."""
    keys = lengths * TASKS + tasks
    order = np.argsort(keys)
    before = np.cumsum(counts[order]) - counts[order]
    ranked = lengths[order]
    return keys[order], before - before[np.searchsorted(ranked, ranked)] - firsts[order]


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
    added: dict[str, int] | None = None,
) -> DataFrame:
    """Place every token of ``docs`` in sequences of at most ``capacity`` tokens.

    One row per piece: id, ``piece``, ``start`` in its text, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``; with ``with_ids`` also ``ids``, the
    piece's ids as little-endian 32-bit bytes.  Null texts are empty and hold
    the end id alone.  Repeated rows are packed each.  ``added`` maps texts that are
    one token wherever they stand to their ids.
    """
    cut = cut_pieces(encode_documents(docs, vocabulary, id_col, text_col, added=added), capacity, end_id, id_col)
    cut = cut.select("id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *["ids"] * with_ids)
    # each task sorts its own pieces, so those of one length have consecutive row numbers
    cut = cut.sortWithinPartitions("length", "id", "piece", "ids_crc32")
    fields = "id long, piece int, start long, length long, ids_crc32 long, " + "ids binary, " * with_ids
    pieces = stored(cut.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "pieces")
    # at most one count for each length and task
    lengths, tasks, counts, rows = (np.asarray(c) for c in pieces.groupBy("length", "task").agg(F.count("*"), F.min("row")).toArrow().columns)
    totals = np.bincount(lengths, counts, minlength=1).astype(np.int64)
    table = docs.sparkSession.sparkContext.broadcast(
        (places(plan({n: c for n, c in enumerate(totals.tolist()) if c}, capacity)), *first_ranks(lengths, tasks, counts, rows))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, keys, shifts = table.value
        for batch in batches:
            length, task, row = (np.asarray(batch.column(c)) for c in ("length", "task", "row"))
            rank = shifts[np.searchsorted(keys, length * TASKS + task)] + row
            k = np.searchsorted(at.keys, length * RANKS + rank, side="right") - 1
            columns = [*batch.columns[:-2], pa.array(at.sequences[k] + rank), pa.array(at.offsets[k])]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    return pieces.mapInArrow(look_up, f"{fields}sequence_id long, offset long").withColumnRenamed("id", id_col)

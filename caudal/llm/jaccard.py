"""Exact Jaccard join of documents on word shingles, filtered under two global token orders.

Two documents of similarity t share at least one token among the first
``n - ceil(t * n) + 1`` tokens of each under *any* order of all tokens.  The
first order puts rare shingles first (frequencies counted over all documents
in a table of fixed size), so that passages found in very many documents
bring nothing together.  A pair must also share such a token under a second
order, and short bitmaps of the two sets must allow the similarity, before the
whole sets are fetched and compared.

Groups of near copies are never expanded into all pairs.  Each group of a
token is first compared with a few of its members; what these links join is one
component, and afterwards only pairs across components are left to compare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.components import connected_components
from caudal.llm.shingles import mix, pieces, shingle_sets
from caudal.llm.storage import stored

#: Counters of the frequency table; 4 MB whatever the corpus.
BINS = 1 << 20
SLICE = 1 << 12
#: Bits that mark which ids are wanted; 4 MB whatever the corpus.
MARKS = 1 << 25
SECOND_ORDER = np.uint64(0x5851F42D4C957F2D)


def prefix_lengths(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set of n of which a similar set must hold one."""
    return np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of every set, equal for equal sets only (up to hash collisions)."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ SECOND_ORDER), out=sums[1:])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def describe(width: int):
    """Per document its set size and key, and per task the frequencies of what it has read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, np.int64)
        for batch in batches:
            for row, texts in pieces(batch.column(1)):
                hashes, bounds = shingle_sets(texts, width)
                counts += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=BINS)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array(set_keys(hashes, bounds)),
                        pa.nulls(len(texts), pa.int32()),
                        pa.nulls(len(texts), pa.binary()),
                    ],
                    names=["id", "n", "node", "slice", "counts"],
                )
        if counts.any():
            parts = [x.tobytes() for x in counts.astype(np.uint32).reshape(-1, SLICE)]
            k = len(parts)
            yield pa.record_batch(
                [pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), pa.array(range(k), pa.int32()), pa.array(parts, pa.binary())],
                names=["id", "n", "node", "slice", "counts"],
            )

    return run


def add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counters of each slice that this task holds; at most the one table in memory."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums.setdefault(k, np.zeros(SLICE, np.int64))
            sums[k] += np.frombuffer(part.as_buffer(), np.uint32)
    if sums:
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["slice", "counts"])


def frequency_classes(described: DataFrame) -> np.ndarray:
    """A class for each of the BINS groups of shingles: 0 for usual ones, more for frequent ones."""
    parts = (
        described.where("slice is not null")
        .select("slice", "counts")
        .repartition(8, "slice")
        .mapInArrow(add_slices, "slice int, counts binary")
        .collect()
    )
    counts = np.zeros((BINS // SLICE, SLICE), np.float64)
    for part in parts:
        counts[part["slice"]] = np.frombuffer(part["counts"], np.int64)
    flat = counts.ravel()
    usual = np.median(flat)
    above = np.maximum(flat - usual - 4 * np.sqrt(usual + 1), 0)
    return np.ceil(np.log2(above + 1)).astype(np.uint8)


def prefix(hashes: np.ndarray, bounds: np.ndarray, classes: np.ndarray, percent: int, seed: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The prefix tokens of every set under (frequency class, seeded hash), with the set and the place of each."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    rank = mix(hashes ^ seed) >> np.uint64(8) | classes[(hashes >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    order = np.argsort(rank, kind="stable")
    order = order[np.argsort(owners[order], kind="stable")]
    lengths = prefix_lengths(np.diff(bounds), percent)
    places = np.arange(len(hashes)) - bounds[:-1][owners]
    keep = places < lengths[owners]
    return hashes[order][keep], owners[keep], places[keep]


def emit_prefixes(width: int, percent: int, classes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                hashes, bounds = shingle_sets(texts, width)
                tokens, owners, places = prefix(hashes, bounds, classes.value, percent, np.uint64(0))
                columns = tokens.view(np.int64), set_keys(hashes, bounds)[owners], places.astype(np.int32)
                yield pa.record_batch([pa.array(c) for c in columns], names=["token", "node", "place"])

    return run


def bitmap(tokens: np.ndarray) -> bytes:
    """One bit per token, at its hash modulo a power of two of four to eight bits per token, 64 at least."""
    bits = np.zeros(1 << max(6, (4 * len(tokens) - 1).bit_length()), bool)
    bits[(tokens & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The bitmap that the same tokens have at ``size`` bytes."""
    while len(bits) > size:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def emit_filters(width: int, percent: int, classes):
    """Per text its key, set size, the prefix under the second order in 32 bits a token, and its bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                hashes, bounds = shingle_sets(texts, width)
                tokens, owners, _ = prefix(hashes, bounds, classes.value, percent, SECOND_ORDER)
                tokens = (tokens >> np.uint64(32)).astype(np.uint32)
                cuts = np.searchsorted(owners, np.arange(len(bounds)))
                yield pa.record_batch(
                    [
                        pa.array(set_keys(hashes, bounds)),
                        pa.array(np.diff(bounds).astype(np.int64)),
                        pa.array([tokens[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                        pa.array([bitmap(hashes[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()),
                    ],
                    names=["node", "n", "second", "bits"],
                )

    return run


def mark_of(column: str) -> Column:
    """The place of an id among the marks, by its hash; null has one too."""
    return F.pmod(F.xxhash64(column), F.lit(MARKS))


def marks(ids: DataFrame, column: str) -> np.ndarray:
    """One bit for each place that ``mark_of`` gives for any of the ids, eight to a byte."""
    place = mark_of(column) + 1  # Spark's bitmaps count from 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((MARKS // 32768, 4096), np.uint8)
    for part in parts:
        found[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return found.ravel()


def marked_only(emit: Callable, wanted):
    """``emit`` over the texts of (text, mark) batches whose mark is set; others may share the mark of a wanted one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mark = batch.column(1).to_numpy()
                yield batch.filter(pa.array((wanted.value[mark >> 3] >> (mark & 7).astype(np.uint8) & 1).astype(bool)))

        return emit(kept())

    return run


def emit_sets(width: int):
    """Per text its key and whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                hashes, bounds = shingle_sets(texts, width)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.record_batch([pa.array(set_keys(hashes, bounds)), sets], names=["node", "tokens"])

    return run


def reaches(same: int, n: int, m: int, percent: int) -> bool:
    return 100 * same >= percent * (n + m - same)


def may_link(n: int, second: pa.Scalar, bits: pa.Scalar, m: int, second2: pa.Scalar, bits2: pa.Scalar, percent: int) -> bool:
    """Whether two sets share a token of the second order's prefixes and their bitmaps allow the similarity.

    Each bit that only one set has stands for a token or more that the other
    lacks, so no pair that links is refused.
    """
    x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (bits, bits2))
    size = min(len(x), len(y))
    x, y = folded(x, size), folded(y, size)
    most = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
    if not reaches(most, n, m, percent):
        return False
    # tokens cut to 32 bits may be equal by chance, which only lets a pair through
    return bool(len(np.intersect1d(*(np.frombuffer(v.as_buffer(), np.uint32) for v in (second, second2)))))


def filtered(percent: int):
    """Keep the pairs (a, b) that ``may_link``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, second, bits, m, second2, bits2 = batch.columns[2:]
            rows = zip(n.to_pylist(), second, bits, m.to_pylist(), second2, bits2)
            keep = pa.array([may_link(*row, percent) for row in rows], pa.bool_())
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(keep)

    return run


def verify(percent: int):
    """Keep the pairs (a, b) whose whole sets reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, sets in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in sets)
                keep[i] = reaches(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    return run


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, leaders: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles``, and ``component_id``, the smallest id reachable by links.

    Two documents link when their sets of distinct ``width``-word shingles
    (A-Z lower-cased) have a Jaccard similarity of ``percent`` / 100 or more.
    Fewer words than ``width`` are one shingle; null and wordless texts have
    none and link with nothing.  Equal sets are one node from the start, so
    copies cost nothing, and repeated rows share a component.  A null id is no
    candidate for the smallest.  Each token's group is first compared with
    ``leaders`` of its members; the pairs this leaves open are then all compared.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(describe(width), "id long, n long, node long, slice int, counts binary"), "sets")
    classes = spark.sparkContext.broadcast(frequency_classes(described))
    rows = described.where("slice is null").select("id", "n", "node")

    # most tokens have one node only; the window finds the others while every token moves once
    emitted = texts.select("text").mapInArrow(emit_prefixes(width, percent, classes), "token long, node long, place int")
    same = Window.partitionBy("token")
    shared = emitted.select("*", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high")).where("low <> high")
    groups = stored(shared.select("token", "node", "place").distinct(), "groups")

    # one text stands for each set: the smallest id, or any text of a set with no id
    nodes = groups.select("node").distinct()
    chosen = stored(rows.groupBy("node").agg(F.min("id").alias("id"), F.min("n").alias("n")).join(nodes, "node"), "chosen")

    # of two sets, the one whose prefix ends first in the order shares none of the prefix tokens that no other prefix
    # has, so its ``most`` bounds the overlap; the partner may hold such a token behind its own prefix
    matched = groups.groupBy("node").agg(F.count("*").alias("matched")).join(chosen.select("node", "n"), "node")
    first = F.expr(f"n - ({percent} * n + 99) div 100 + 1")
    groups = stored(groups.join(matched.select("node", "n", (F.col("n") - first + F.col("matched")).alias("most")), "node"), "sized-groups")

    def beside(pairs: DataFrame, emit, fields: str) -> DataFrame:
        """The pairs (a, b) with what ``emit`` gives for a, then for b; texts of other pairs are passed over where they are read."""
        needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(chosen, "node").select("node", "id"), "needed")
        wanted = spark.sparkContext.broadcast(marks(needed, "id"))
        given = texts.select("text", mark_of("id").alias("mark")).mapInArrow(marked_only(emit, wanted), f"node long, {fields}")
        given = stored(given.join(needed, "node", "left_semi").dropDuplicates(["node"]), "given")
        x, y = (pairs.join(given.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in given.columns[1:])), side) for side in "ab")
        return x.join(y, ["a", "b"])

    def compared(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that link; whole sets move only for pairs that pass the filters."""
        pairs = stored(pairs, "pairs")
        close = beside(pairs, emit_filters(width, percent, classes), "n long, second binary, bits binary")
        close = stored(close.mapInArrow(filtered(percent), "a long, b long"), "close")
        return beside(close, emit_sets(width), "tokens binary").mapInArrow(verify(percent), "a long, b long")

    overlap = "least(n, m, greatest(most, cap))"
    close = F.expr(f"100 * {overlap} >= {percent} * (n + m - {overlap})")
    # at its first common token a pair shares at most what follows in both sets; at later ones it may fail this
    enough_left = F.expr(f"100 * least(n - place, m - spot) >= {percent} * (n + m - least(n - place, m - spot))")
    columns = (("node", "b"), ("n", "m"), ("most", "cap"))
    pair = F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")
    # the member with the fewest tokens of its own is closest to all others; ties are broken in several ways
    central = [(F.col("n") - F.col("most")) * 1_000_000 + F.pmod(F.xxhash64("node", F.lit(r)), F.lit(1_000_000)) for r in range(leaders)]
    leader = groups.groupBy("token").agg(
        F.array(*(F.struct(*(F.min_by(c, order).alias(d) for c, d in columns)) for order in central)).alias("leaders")
    )
    stars = groups.join(leader.select("token", F.explode(F.array_distinct("leaders")).alias("leader")).select("token", "leader.*"), "token")
    links = stored(compared(stars.where("node <> b").where(close).select(*pair).distinct()), "links")
    labels = nodes.join(stored(connected_components(links), "labels"), "node", "left").select("node", F.coalesce("root", "node").alias("root"))

    # the component with most members in a token's group needs no comparison inside
    labelled = groups.join(stored(labels, "labels"), "node")
    main = labelled.groupBy("token", "root").count().groupBy("token").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
    mixed = labelled.join(main.where("roots > 1"), "token")
    rest = mixed.where("root <> main").select("token", *(F.col(c).alias(d) for c, d in (*columns, ("root", "other"), ("place", "spot"))))
    across = mixed.join(rest, "token").where("root <> other and (root = main or node < b)").where(close).where(enough_left)
    links = links.union(stored(compared(across.select(*pair).distinct()), "links"))
    labels = stored(connected_components(links), "labels")

    labelled = rows.join(labels, "node", "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    lowest = labelled.where("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    return labelled.join(lowest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("lowest", "id").alias("component_id")
    )

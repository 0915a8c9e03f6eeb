"""Hard negatives: vectors of another label that score nearly as high as the anchor's nearest of its own.

Vectors are stored in blocks along a Hilbert curve, so that a block holds near ones, with the lowest and highest
value of each dimension.  Interval arithmetic on these gives the range that an anchor's scores in a
block can have; only blocks whose range meets one of its windows are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.storage import stored

#: Blocks whose ranges are compared together.
ZONE_ROWS = 512
#: Bits of the curve for each dimension.
BITS = 2
NO_LIMIT = 2**62

ROW = "id bigint, label bigint, vector array<bigint>"
BLOCK = "width int, low binary, high binary, kinds array<bigint>, ids binary, labels binary, vectors binary"


def usable_rows(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, label, vector) with components floor(scale * x), without rows that lack a label or a finite component."""
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    full = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
    return vectors.where(full).where(sound).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows, shorter ones filled up with 0."""
    sizes = np.asarray(column.value_lengths()).astype(np.int64)
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve, as bytes in order, of points whose coordinates have ``bits`` bits."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= flip
    planes = [(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def sum_dimensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = matrix(batch.column(0)).astype(np.float64)
        width = values.shape[1]
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(np.full(width, float(len(values)))), pa.array(values.sum(0)), pa.array((values**2).sum(0))], names=["axis", "n", "total", "squares"])


def place_on_curve(middle: np.ndarray, spread: np.ndarray):
    """Add ``place``, the key of the vector's cell; cells hold about a quarter of the values of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(2))
            values = np.pad(values, ((0, 0), (0, len(middle) - values.shape[1])))
            cells = (values > middle - spread).astype(np.int64) + (values > middle) + (values > middle + spread)
            keys = hilbert_keys(cells, BITS)
            yield pa.record_batch([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], names=["id", "label", "vector", "place"])

    return run


def along_curve(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows in the order of the curve, in ``tasks`` partitions at most; equal vectors are split by id."""
    return rows.repartitionByRange("place", "id").sortWithinPartitions("place", "id").coalesce(max(1, tasks))


def to_blocks(rows: int):
    """Vectors in order to blocks with the limits of each dimension and the labels inside."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values, labels = matrix(part.column(2)), np.asarray(part.column(1))
                data = [pa.array([x.tobytes()], pa.binary()) for x in (values.min(0), values.max(0), np.asarray(part.column(0)), labels, values)]
                kinds = pa.array([np.unique(labels).tolist()], pa.list_(pa.int64()))
                yield pa.record_batch([pa.array([values.shape[1]], pa.int32()), *data[:2], kinds, *data[2:]], names=[c.split()[0] for c in BLOCK.split(", ")])

    return run


def seed_anchors(every: int, k: int):
    """Anchors of each block, with the lowest score that its ``k`` nearest of the same label can have, judged by the block itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, labels, vectors in zip(*(batch.column(c) for c in ("width", "ids", "labels", "vectors"))):
                ids, labels = (np.frombuffer(x.as_buffer(), np.int64) for x in (ids, labels))
                vectors = np.frombuffer(vectors.as_buffer(), np.int64).reshape(len(ids), width.as_py())
                asked = np.flatnonzero(ids % every == 0)
                lows = []
                for at in asked:
                    scores = vectors[(labels == labels[at]) & (ids != ids[at])] @ vectors[at]
                    lows.append(int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else -NO_LIMIT)
                yield pa.record_batch([pa.array(ids[asked]), pa.array(labels[asked]), pa.array(vectors[asked].tolist(), pa.list_(pa.int64())), pa.array(lows, pa.int64())], names=["id", "label", "vector", "low"])

    return run


def to_anchor_sets(rows: int):
    """(id, label, vector, windows) rows to sets of anchors, and their windows by the anchor's place in the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                values, windows = matrix(part.column(2)), part.column(3)
                owner = np.repeat(np.arange(part.num_rows), np.asarray(windows.value_lengths()))
                inner = windows.flatten()
                table = np.column_stack([owner, *(np.asarray(inner.field(f)) for f in ("mark", "low", "high"))]).astype(np.int64)
                data = [np.asarray(part.column(0)), np.asarray(part.column(1)), values, table]
                yield pa.record_batch([pa.array([values.shape[1]], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in data)], names=["asked_width", "asked", "asked_labels", "asked_vectors", "windows"])

    return run


def unpack(row: dict, *names: str) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(row[name].as_buffer(), np.int64) for name in names)


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch.column(k)[at] for k, name in enumerate(batch.schema.names)}


def choose_blocks(same: bool):
    """Sets of anchors with the limits of many blocks to the pairs of set and block that have to be read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_in(batches):
            asked_labels, vectors, windows = unpack(row, "asked_labels", "asked_vectors", "windows")
            vectors = vectors.reshape(len(asked_labels), row["asked_width"].as_py()).astype(np.float64)
            owner, _, low, high = windows.reshape(-1, 4).T
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            chosen = []
            for zone in row["zones"].as_py():
                least, most = (np.frombuffer(zone[x], np.int64).astype(np.float64) for x in ("low", "high"))
                both = min(vectors.shape[1], len(least))
                up_, down_, least, most = up[:, :both], down[:, :both], least[:both], most[:both]
                slack = 1 + 1e-9 * (np.abs(vectors[:, :both]) @ np.maximum(np.abs(least), np.abs(most)))
                lowest, highest = up_ @ least + down_ @ most - slack, up_ @ most + down_ @ least + slack
                fits = np.isin(asked_labels, zone["kinds"]) if same else (len(zone["kinds"]) > 1) | (asked_labels != zone["kinds"][0])
                if np.any((highest[owner] >= low) & (lowest[owner] <= high) & fits[owner]):
                    chosen.append(zone["block"])
            yield pa.record_batch([pa.array([row["anchors"].as_py()] * len(chosen), pa.string()), pa.array(chosen, pa.string())], names=["anchors", "block"])

    return run


def read_blocks(same: bool, k: int):
    """Sets of anchors beside a block to the ``k`` best rows of the block in each window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_in(batches):
            ids, labels, vectors, asked, asked_labels, wanted, windows = unpack(row, "ids", "labels", "vectors", "asked", "asked_labels", "asked_vectors", "windows")
            vectors, wanted = vectors.reshape(len(ids), row["width"].as_py()), wanted.reshape(len(asked), row["asked_width"].as_py())
            both = min(vectors.shape[1], wanted.shape[1])
            vectors, found, last = vectors[:, :both], [], -1
            for owner, mark, low, high in windows.reshape(-1, 4).tolist():
                if owner != last:
                    scores, last = vectors @ wanted[owner, :both], owner
                    fits = ((labels == asked_labels[owner]) == same) & (ids != asked[owner])
                hits = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                if len(hits) > k:
                    hits = hits[scores[hits] >= np.partition(scores[hits], len(hits) - k)[len(hits) - k]]
                for at in hits[np.lexsort((ids[hits], -scores[hits]))[:k]]:
                    found.append((asked[owner], mark, ids[at], scores[at]))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "mark", "id", "score"])

    return run


def search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, bundles: int, rows: int, same: bool, k: int) -> DataFrame:
    """Per anchor and window the ``k`` highest scores of rows with the same or another label: anchor, mark, rank, id, score.

    ``anchors`` are (id, label, vector, windows); a window has a mark, and its lowest and highest score.
    """
    sets = anchors.coalesce(max(1, anchors.count() // rows)).mapInArrow(to_anchor_sets(rows), "asked_width int, asked binary, asked_labels binary, asked_vectors binary, windows binary")
    sets = stored(sets.withColumn("anchors", F.expr("uuid()")), "anchors")
    tried = sets.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1)))).join(zones, "bundle")
    reads = tried.select("anchors", "asked_width", "asked_labels", "asked_vectors", "windows", "zones").mapInArrow(choose_blocks(same), "anchors string, block string")
    pairs = stored(reads, "reads").join(sets, "anchors").join(blocks.drop("low", "high", "kinds"), "block").drop("anchors", "block")
    found = pairs.mapInArrow(read_blocks(same, k), "anchor bigint, mark bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor", "mark").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    rows: int = 2048,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows whose id is divisible by ``every``.  An anchor's positives are the ``positives`` rows of its
    label with the highest inner products; each has as hard negatives the ``negatives`` highest of other labels
    between ``low`` and ``high`` percent of its score.  Equal scores go to the smaller id.  Components are first
    made whole numbers, floor(``scale`` * x).  Blocks hold ``rows`` vectors.

    Rows with a null id or label, or a null or non-finite component, take no part.  Of vectors of different lengths, the missing
    components are 0.  Rows that repeat an id are candidates each, but one anchor: that of the smallest label and vector.
    """
    spark = vectors.sparkSession
    usable = usable_rows(vectors, id_col, label_col, vector_col, scale)
    # one row for each dimension
    sums = usable.select("vector").mapInArrow(sum_dimensions, "axis bigint, n double, total double, squares double").groupBy("axis").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    sums = sorted(tuple(r) for r in sums.collect())
    if not sums:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    _, n, total, squares = np.array(sums).T
    middle = total / n[0]
    spread = 0.67 * np.sqrt(np.maximum(squares / n[0] - middle**2, 0))

    placed = usable.mapInArrow(place_on_curve(middle, spread), f"{ROW}, place binary")
    ordered = along_curve(placed, int(n[0]) // (4 * rows))
    blocks = stored(ordered.select("id", "label", "vector").mapInArrow(to_blocks(rows), BLOCK).withColumn("block", F.expr("uuid()")), "vector-blocks")
    bundles = blocks.count() // ZONE_ROWS + 1
    bundle = F.pmod(F.xxhash64("block"), F.lit(bundles)).cast("int")
    zones = stored(blocks.select(bundle.alias("bundle"), F.struct("block", "low", "high", "kinds").alias("zone")).groupBy("bundle").agg(F.collect_list("zone").alias("zones")), "zones")

    seeded = blocks.select("width", "ids", "labels", "vectors").mapInArrow(seed_anchors(every, positives), f"{ROW}, low bigint")
    anchors = stored(seeded.groupBy("id").agg(F.min(F.struct("label", "vector", "low")).alias("a")).select("id", "a.*"), "anchors")
    window = lambda mark, least, most: F.struct(mark.cast("long").alias("mark"), least.cast("long").alias("low"), most.cast("long").alias("high"))

    nearest = search(anchors.select("id", "label", "vector", F.array(window(F.lit(0), F.col("low"), F.lit(NO_LIMIT))).alias("windows")), blocks, zones, bundles, rows, True, positives)
    nearest = stored(nearest.select("anchor", F.col("rank").cast("long").alias("mark"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # no score lies between 50 and 95 percent of a negative one
    score = F.col("positive_score")
    limits = window(F.col("mark"), F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"({high} * positive_score) div 100"))
    wanted = nearest.where(score >= 0).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(limits).alias("windows"))
    found = search(anchors.join(wanted, "id").select("id", "label", "vector", "windows"), blocks, zones, bundles, rows, False, negatives)
    return found.join(nearest, ["anchor", "mark"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

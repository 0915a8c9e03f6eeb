"""Byte-level BPE of whole texts with public vocabularies: encoding, also of very long texts in parts, and decoding.

A vocabulary is a ``tokenizers`` JSON file or a ``tiktoken`` rank file, named by
path; tasks load it once.  Special tokens in a text are ordinary text unless
they are given with their ids.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.storage import stored

#: How the vocabularies split a text into pre-tokens, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before a visible character always starts a pre-token.
WORD_START = re.compile(r" (?=\S)")
#: Far more than the words that keep coming back; the rest are met once and would only fill the memory of idle workers.
CACHED_WORDS = 50_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def added_tokens(path: str) -> dict[str, int]:
    """Texts that a ``tokenizers`` JSON file adds to its vocabulary as tokens of their own, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Words(dict):
    """Token ids, as little-endian 32-bit bytes, of words already met; emptied when full."""

    def __init__(self, encode, before: str):
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(self.before + word), "<u4").tobytes()
        if len(word) < 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    def __init__(self, path: str):
        if path.endswith(".json"):
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.encode_special_tokens = True
            encode = lambda text: model.encode(text, add_special_tokens=False).ids
        else:
            import tiktoken

            encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary
        self.first, self.later = Words(encode, ""), Words(encode, " ")

    def ids(self, text: str) -> bytes:
        first, *later = WORD_START.split(text)
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_texts(path: str, added: dict[str, int]):
    """(key, text) batches to (key, ids); what stands between added tokens is encoded by itself."""
    own = {token: np.array([i], "<u4").tobytes() for token, i in added.items()}
    cut = re.compile("(" + "|".join(map(re.escape, sorted(own, key=len, reverse=True))) + ")")

    def ids_of(text: str, words: Encoder) -> bytes:
        if not own:
            return words.ids(text)
        return b"".join(own[part] if k % 2 else words.ids(part) for k, part in enumerate(cut.split(text)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                ids = [ids_of(text or "", words) for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.binary())], names=["key", "ids"])

    return run


def encode_chunks(path: str, size: int, overlap: int):
    """Chunks of long texts to their pre-tokens' ends and ids, both ends of the chunk included.

    The chunk's first ``overlap`` characters are also the end of the chunk
    before it.  The ends of the pre-tokens there are what the two chunks
    compare; ``cuts`` are in characters of the whole text.
    """
    split = regex.compile(PATTERN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path).first
        for batch in batches:
            for key, k, text in zip(*(c.to_pylist() for c in batch.columns)):
                ends, counts, ids = [], [], []
                for piece in split.finditer(text):
                    ids.append(words[piece[0]])
                    ends.append(piece.end() + k * size)
                    counts.append(len(ids[-1]) // 4)
                yield pa.record_batch(
                    [
                        pa.array([key], pa.int64()),
                        pa.array([k], pa.int32()),
                        pa.array([np.array(ends, "<i8").tobytes()], pa.binary()),
                        pa.array([np.array(counts, "<i4").tobytes()], pa.binary()),
                        pa.array([b"".join(ids)], pa.binary()),
                    ],
                    names=["row", "k", "ends", "counts", "ids"],
                )

    return run


def stitch(size: int, overlap: int):
    """Join the chunks of one text where their pre-tokens end at the same place.

    The earlier chunk is right up to its last pre-tokens, whose end it cannot
    see; the later one is right from the first end that both share.
    """

    def run(table: pa.Table) -> pa.Table:
        chunks = sorted(table.to_pylist(), key=lambda c: c["k"])
        out: list[bytes] = []
        begin = 0
        for now, after in zip(chunks, [*chunks[1:], None]):
            ends = np.frombuffer(now["ends"], "<i8")
            upto = np.concatenate([[0], np.cumsum(np.frombuffer(now["counts"], "<i4"))])
            if after is None:
                stop = len(ends)
            else:
                # the last two pre-tokens of a chunk may go on beyond it
                both = np.intersect1d(ends[:-2], np.frombuffer(after["ends"], "<i8"))
                if not len(both):
                    raise ValueError(f"pre-tokens do not meet within {overlap} characters")
                stop = int(np.searchsorted(ends, both[0])) + 1
            first = int(np.searchsorted(ends, begin, side="right"))
            out.append(now["ids"][4 * upto[first] : 4 * upto[stop]])
            begin = int(ends[stop - 1]) if stop else begin
        return pa.table({"row": pa.array([chunks[0]["row"]], pa.int64()), "ids": pa.array([b"".join(out)], pa.binary())})

    return run


def encode_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", size: int = 50_000, overlap: int = 5_000, added: dict[str, int] | None = None
) -> DataFrame:
    """Per row of ``docs``: its id and ``ids``, the token ids as little-endian 32-bit bytes.

    Null texts are empty.  A text of more than ``size`` characters is cut into
    chunks that overlap, so that several tasks share it, and joined again
    where pre-tokens meet; one with a single pre-token longer than a quarter of the overlap
    (white space or letters without a break) is encoded in one piece instead, and
    so is one that holds a token of ``added``, which maps texts to the ids that they get as a whole.
    """
    added = added or {}
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # a run that may not end inside an overlap: one kind of character, a quarter of an overlap long; the chunks need two ends in common beside the last two
    one_piece = F.col("text").rlike(rf"(?:\p{{L}}{{{overlap // 4}}}|\p{{N}}{{{overlap // 4}}}|\s{{{overlap // 4}}}|[^\s\p{{L}}\p{{N}}]{{{overlap // 4}}})")
    for token in added:
        one_piece = one_piece | F.contains("text", F.lit(token))
    in_parts = (F.length("text") > size) & ~F.when(F.length("text") > size, one_piece).otherwise(False)
    whole = rows.where(~in_parts).mapInArrow(encode_texts(vocabulary, added), "key long, ids binary")
    chunks = rows.where(in_parts).select("key", "text", F.monotonically_increasing_id().alias("row"))
    last = F.floor((F.length("text") - overlap - 1) / size).cast("int")
    chunks = stored(
        chunks.select("key", "row", "text", F.explode(F.sequence(F.lit(0), last)).alias("k")).select(
            "key", "row", "k", F.substring("text", F.col("k") * size + 1, F.lit(size + overlap)).alias("text")
        ),
        "chunks",
    )
    encoded = chunks.select("row", "k", "text").repartition("row", "k").mapInArrow(
        encode_chunks(vocabulary, size, overlap), "row long, k int, ends binary, counts binary, ids binary"
    )
    joined = encoded.groupBy("row").applyInArrow(stitch(size, overlap), "row long, ids binary")
    keys = chunks.where("k = 0").select("row", "key")
    return whole.union(joined.join(keys, "row").select("key", "ids")).withColumnRenamed("key", id_col)


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes of the tokens, end to end."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every id of a rank file."""
    ranks = read_ranks(path)
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def decode_documents(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Per row of (id, ``ids``): both, and ``decoded``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(vocabulary)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [decode_ids(x, tokens) for x in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.binary())], names=["key", "ids", "decoded"])

    pairs = encoded.select(F.col(id_col).alias("key"), "ids")
    return pairs.mapInArrow(run, "key long, ids binary, decoded binary").withColumnRenamed("key", id_col)


def token_digests(decoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of tokens and SHA-256 of the ids (decimal, joined by spaces) and of the decoded bytes."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [hashlib.sha256(" ".join(map(str, np.frombuffer(x, "<u4").tolist())).encode()).hexdigest() for x in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(hashes), batch.column(2), batch.column(3)], names=["key", "a", "n", "b"])

    columns = decoded.select(F.col(id_col).alias("key"), "ids", F.expr("octet_length(ids) div 4").cast("long").alias("n"), F.sha2("decoded", 256).alias("b"))
    return columns.mapInArrow(run, "key long, a string, n long, b string").select(
        F.col("key").alias(id_col), F.col("n").alias("n_tokens"), F.col("a").alias("ids_sha256"), F.col("b").alias("decoded_sha256")
    )

"""How two tokenizers cut the same texts: token groups that cover equal bytes, and the id pairs that overlap.

Every distinct text is encoded and aligned once, whatever number of documents repeat it.  Both
vocabularies start a new token at a space that follows a visible character, so a text is aligned
word by word, and a word met before is looked up.  Pair counts weigh each text by its copies.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.storage import stored
from caudal.llm.tokens import PATTERN, read_ranks, token_bytes

#: Characters of text whose words share one table of pairs.
BLOCK_CHARS = 8_000_000
#: Words kept by a task between blocks: the first it meets, usual ones among them.
CACHED_WORDS = 100_000
#: Words aligned at once; of the others of a block only ids and counts are held.
ENCODED_WORDS = 10_000
#: A space after a visible character: no token of either vocabulary reaches across its start.
WORD_BREAK = re.compile(r"(?<=\S) ")

BLOCKS = "block binary, digests binary, sizes binary, words binary, counts binary, groups string, pair_at binary, pair_of binary, pairs array<struct<pair: bigint, links: bigint>>"
MEASURES = "digest binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


class Aligner:
    """Aligns words that follow a space; remembers (tokens of A, tokens of B, groups, groups as text, pairs) of each."""

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        self.encode_a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={}).encode_ordinary
        self.sizes_a = [*map(len, token_bytes(ranks))]
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        spelled = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)]
        self.sizes_b = [*map(len, self.bytes_b)]
        self.names = [*map(str, range(max(len(self.sizes_a), len(self.sizes_b))))]
        self.known: dict[str, tuple | None] = {}

    def align(self, a: list[int], b: list[int]) -> tuple:
        """Groups of tokens between common ends, and every overlapping pair as a << 32 | b."""
        names = self.names
        if len(a) == len(b) == 1:
            return 1, 1, 1, f"{names[a[0]]}|{names[b[0]]}", (a[0] << 32 | b[0],)
        groups, links = [], []
        i = j = first_a = first_b = 0
        a_end, b_end = self.sizes_a[a[0]], self.sizes_b[b[0]]
        while True:
            links.append(a[i] << 32 | b[j])
            if a_end == b_end:
                i, j = i + 1, j + 1
                groups.append(",".join([names[x] for x in a[first_a:i]]) + "|" + ",".join([names[x] for x in b[first_b:j]]))
                first_a, first_b = i, j
                if i == len(a):
                    return i, j, len(groups), ";".join(groups), tuple(links)
                a_end, b_end = a_end + self.sizes_a[a[i]], b_end + self.sizes_b[b[j]]
            elif a_end < b_end:
                i += 1
                a_end += self.sizes_a[a[i]]
            else:
                j += 1
                b_end += self.sizes_b[b[j]]

    def words(self, words: list[str]) -> list[tuple | None]:
        """What is known of each word; None where B can't spell it."""
        known = self.known
        new = [word for word in words if word not in known]
        found = {}
        for word, b in zip(new, self.model.encode(new, num_threads=1)):
            if not word:
                b = [self.model.piece_to_id("▁")]  # the model puts a space before anything but nothing
            same = b"".join([self.bytes_b[i] for i in b]) == (" " + word).encode()
            found[word] = self.align(self.encode_a(" " + word), b) if same else None
        out = [found[word] if word in found else known[word] for word in words]
        known.update((word, found[word]) for word in new[: CACHED_WORDS - len(known)] if len(word) < 64)
        return out


@lru_cache(maxsize=1)
def aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(ranks, pieces)


def align_block(texts: list[tuple[bytes, str, int]], known: Aligner) -> dict | None:
    """One row for (digest, text, copies) of several texts: their measures, words, and the pairs of those words."""
    number: defaultdict[str, int] = defaultdict(count().__next__)
    places_of = [np.fromiter(map(number.__getitem__, WORD_BREAK.split(text)), np.uint32) for _, text, _ in texts]
    unspelled, strings, counts, links, linked = [], [], [], [], []
    for part in batched(number, ENCODED_WORDS):
        found = known.words([*part])
        unspelled += [at for at, entry in enumerate(found, len(strings)) if entry is None]
        found = [entry or (0, 0, 0, "", (0,)) for entry in found]
        strings += [entry[3] for entry in found]
        counts.append(np.array([entry[:3] for entry in found], np.int32))
        links.append(np.array([len(entry[4]) for entry in found], np.int32))
        linked.append(np.fromiter((p for entry in found for p in entry[4]), np.int64))
    links = np.concatenate(links)
    digests, sizes, words, copies, hashes = [], [], [], [], []
    for (digest, _, n), own in zip(texts, places_of):
        if not unspelled or not np.isin(own, unspelled).any():
            digests.append(digest)
            sizes.append(len(own))
            words.append(own)
            copies.append(n)
            hashes.append(hashlib.sha256(";".join([strings[at] for at in own.tolist()]).encode()).hexdigest())
    if not digests:
        return None
    places = np.concatenate(words)
    uses = np.bincount(places, np.repeat(np.array(copies, np.float64), sizes), len(strings)).astype(np.int64)
    pairs, pair_of = np.unique(np.concatenate(linked), return_inverse=True)
    weight = np.zeros(len(pairs), np.int64)
    np.add.at(weight, pair_of, np.repeat(uses, links))
    return {
        "block": digests[0],
        "digests": b"".join(digests),
        "sizes": np.array(sizes, np.int64).tobytes(),
        "words": places.tobytes(),
        "counts": np.concatenate(counts).tobytes(),
        "groups": "".join(hashes),
        "pair_at": links.tobytes(),
        "pair_of": pair_of.astype(np.uint32).tobytes(),
        "pairs": (pairs, weight),
    }


def align_texts(ranks: str, pieces: str):
    """(digest, text, copies) batches to one row for every few million characters."""
    schema = pa.schema([(n, pa.binary()) for n in ("block", "digests", "sizes", "words", "counts")] + [("groups", pa.string())] + [(n, pa.binary()) for n in ("pair_at", "pair_of")])

    def row(texts: list, known: Aligner) -> Iterator[pa.RecordBatch]:
        if made := align_block(texts, known):
            pairs, weight = made.pop("pairs")
            inner = pa.StructArray.from_arrays([pa.array(pairs), pa.array(weight)], names=["pair", "links"])
            columns = [pa.array([made[f.name]], f.type) for f in schema]
            yield pa.record_batch([*columns, pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), inner)], names=[*schema.names, "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(ranks, pieces)
        texts, size = [], 0
        for batch in batches:
            for digest, text, n in zip(*batch.columns):
                texts.append((digest.as_py(), text.as_py(), n.as_py()))
                size += len(texts[-1][1])
                if size >= BLOCK_CHARS:
                    yield from row(texts, known)
                    texts, size = [], 0
        if texts:
            yield from row(texts, known)

    return run


def measure_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the corpus-wide counts of their pairs to one row of measures for each text."""
    for batch in batches:
        for row in range(batch.num_rows):
            get = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
            sizes, places, links = get("sizes", np.int64), get("words", np.uint32), get("pair_at", np.int32)
            ranked = batch.column("ranked")[row].values
            pairs = np.asarray(ranked.field("pair"))
            order = np.argsort(pairs)
            counts, best = np.asarray(ranked.field("links"))[order], np.asarray(ranked.field("best"))[order]
            pair_of = get("pair_of", np.uint32)
            starts = np.concatenate([[0], np.cumsum(links)[:-1]])
            per_word = np.column_stack([
                get("counts", np.int32).reshape(-1, 3), links, np.add.reduceat(best[pair_of], starts), np.add.reduceat(counts[pair_of], starts),
            ]).astype(np.int64)
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            sums = [pa.array(np.add.reduceat(column[places], first)) for column in per_word.T]
            digests, hashes = batch.column("digests")[row].as_py(), batch.column("groups")[row].as_py()
            cut = lambda joined, width: [joined[at : at + width] for at in range(0, len(joined), width)]
            yield pa.record_batch([pa.array(cut(digests, 32), pa.binary()), *sums, pa.array(cut(hashes, 64))], names=[f.split()[0] for f in MEASURES.split(", ")])


def align_tokenizers(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, how the tokens of vocabularies A and B share its text.

    A is the rank file ``ranks`` over a space and the text, B the sentencepiece model
    ``pieces``, which adds that space itself.  Where tokens of both end at one byte a group ends.
    A link is a token of A and one of B that share a byte; the count of a pair of ids is the number of its links
    in all documents.  Returned are ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    whose pair has the highest count of its B id), ``count_sum`` (counts over all links) and
    ``groups_sha256`` (of the ids, groups joined by ``;``, A and B by ``|``).

    Null and empty texts, and those that a vocabulary can't spell, have zeros and an empty
    ``groups_sha256``.  Repeated rows and ids each keep their row; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    texts = rows.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = texts.select(F.unhex(F.sha2("text", 256)).alias("digest"), "text", "copies")
    blocks = stored(texts.mapInArrow(align_texts(ranks, pieces), BLOCKS), "aligned")

    asked = blocks.select("block", F.inline("pairs"))
    counts = stored(asked.groupBy("pair").agg(F.sum("links").alias("links")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    # one row for each id of B at most
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("links").alias("most"))
    counts = counts.withColumn("b", b_id).join(F.broadcast(highest), "b").select("pair", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    # a block holds a few million characters, which bounds its list
    ranked = asked.select("block", "pair").join(counts, "pair").groupBy("block").agg(F.collect_list(F.struct("pair", "links", "best")).alias("ranked"))
    measures = stored(blocks.drop("pairs").join(ranked, "block").mapInArrow(measure_blocks, MEASURES), "measures")

    keyed = rows.select("key", F.unhex(F.sha2("text", 256)).alias("digest")).join(measures, "digest", "left")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return keyed.select(F.col("key").alias(id_col), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))

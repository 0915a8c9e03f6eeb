"""Toxicity of whole texts from a weighted lexicon, learnt from labelled documents.

Texts are folded first: capitals, accents, letters of other alphabets that look Latin, and digits
or signs that stand for letters.  One Aho-Corasick automaton finds all terms of the lexicon
and the exception phrases in one pass.  A term inside an exception phrase does not count.  The sum of
the weights, normalised by length, gives the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.rule_ensemble import is_held_out, labelled_sample
from caudal.llm.storage import stored

#: Cyrillic and Greek letters that look like Latin ones, in the same order.
LOOKALIKES = ("авекмнорстухіјѕԁαβεικνορτυχ", "abekmhopctyxijsdabeikvoptux")
#: Digits and signs written for letters.
STAND_INS = ("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_]+")


class Folding(dict):
    """Translation of any character to what it is read as, worked out when first met."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        base = unicodedata.normalize("NFKD", char)[:1] or char
        for old, new in (LOOKALIKES, STAND_INS):
            if (k := old.find(base)) >= 0:
                base = new[k]
        self[code] = base
        return base


FOLDING = Folding()


def fold(text: str) -> str:
    return text.translate(FOLDING)


@dataclass
class Lexicon:
    terms: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    weight: float = 1.0
    bias: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            out.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            out.add_word(phrase, (len(phrase), None))
        if len(out):
            out.make_automaton()
        return out


def mass(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the terms found outside exceptions, over the square root of the length in units of 1,000 characters.

    Of terms that overlap, the longest counts; texts under 1,000 characters
    count as that long.
    """
    if not len(automaton):
        return 0.0
    found, spared = [], []
    for end, (length, weight) in automaton.iter(f" {fold(text)} "):
        (spared if weight is None else found).append((end - length + 1, end, weight))
    spared.sort()
    total, done, k = 0.0, -1, 0
    best: dict[int, tuple[int, float]] = {}
    for start, end, weight in found:
        best[start] = max(best.get(start, (0, 0.0)), (end, weight))
    for start, (end, weight) in sorted(best.items()):
        while k < len(spared) and spared[k][1] < end:
            k += 1
        if start > done and not (k < len(spared) and spared[k][0] <= start):
            total += weight
            done = end
    return total / math.sqrt(max(len(text), 1000) / 1000)


def stems(text: str) -> set[str]:
    """Words of a folded text and their beginnings of 4 to 7 letters, each after a space."""
    out = set()
    for word in set(WORD.findall(fold(text))):
        out.add(f" {word} ")
        out.update(f" {word[:n]}" for n in range(4, min(len(word), 7) + 1))
    return out


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = list(stems(text.as_py() or ""))
            yield pa.record_batch([pa.array(found, pa.string()), pa.array([label] * len(found), pa.float64())], names=["stem", "label"])


def learn_lexicon(examples: DataFrame, most_terms: int = 2_000, least_documents: int = 3) -> Lexicon:
    """Terms found clearly more often in toxic documents, from rows of ``label`` and ``text``.

    A term is kept if its share of toxic documents is far above the usual
    one; a longer term is left out where a beginning of it already says as
    much.  Words around a term that make it harmless, seen only in clean documents, become
    exceptions.  ``examples`` is a bounded sample; so is what comes here of it.
    """
    totals = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
    if not toxic or not clean:
        return Lexicon({}, bias=-4.0 if not toxic else 4.0)
    counts = examples.select("label", "text").mapInArrow(count_stems, "stem string, label double").groupBy("stem").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("bad"), F.count(F.when(F.col("label") == 0, 1)).alias("good")
    )
    odds = F.log((F.col("bad") + 0.5) / toxic) - F.log((F.col("good") + 0.5) / clean)
    terms = counts.where(F.col("bad") >= least_documents).withColumn("odds", odds).where("odds > 2.5").orderBy(F.desc(F.col("odds") * F.col("bad")), "stem").limit(most_terms)
    chosen: dict[str, float] = {}
    seen: dict[str, int] = {}
    for row in sorted(terms.collect(), key=lambda r: (len(r["stem"]), r["stem"])):
        stem = row["stem"]
        if not any(stem[:n] in chosen and seen[stem[:n]] >= row["bad"] for n in range(5, len(stem))):
            chosen[stem], seen[stem] = row["odds"], row["bad"]
    return Lexicon(chosen)


def phrases_around(terms: dict[str, float]):
    """For each example: its label, and the terms in it with one word on either side."""
    lexicon = Lexicon(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                line, found = f" {fold(text.as_py() or '')} ", set()
                for end, (length, _) in automaton.iter(line) if len(automaton) else ():
                    start = end - length + 1
                    stop = line.find(" ", end if line[end] == " " else end + 1)
                    found.add(line[max(line.rfind(" ", 0, start), 0) : stop + 1])
                    found.add(line[start : line.find(" ", stop + 1) + 1])
                found = [p for p in found if p.strip().count(" ") == 1]
                yield pa.record_batch([pa.array(found, pa.string()), pa.array([label] * len(found), pa.float64())], names=["phrase", "label"])

    return run


def fit(examples: DataFrame) -> Lexicon:
    """Lexicon, exceptions and the scale of the score, from a bounded sample of ``label`` and ``text``."""
    lexicon = learn_lexicon(examples)
    if not lexicon.terms:
        return lexicon
    phrases = examples.select("label", "text").mapInArrow(phrases_around(lexicon.terms), "phrase string, label double")
    harmless = phrases.groupBy("phrase").agg(F.sum("label").alias("bad"), F.count("*").alias("n")).where("bad = 0 and n >= 3")
    lexicon.exceptions = {row["phrase"] for row in harmless.orderBy(F.desc("n"), "phrase").limit(2_000).collect()}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([mass(t.as_py() or "", automaton) for t in batch.column(1)], pa.float64())], names=["label", "mass"])

    values = Counter((row["label"], round(row["mass"], 2)) for row in examples.select("label", "text").mapInArrow(weigh, "label double, mass double").collect())
    # the border between the two kinds that misplaces fewest examples, clean ones counting double
    cuts = sorted({m for _, m in values})
    wrong = [(sum(n * (2 - y) for (y, m), n in values.items() if (m > c) != (y == 1)), c) for c in cuts[:: max(1, len(cuts) // 200)]]
    least = min(w for w, _ in wrong)
    cut = min(c for w, c in wrong if w == least)
    above = min((m for y, m in values if m > cut and y == 1), default=cut + 1)
    border = (cut + above) / 2
    # a score of 0.7 at the border
    lexicon.weight = 4 / max(border, 0.1)
    lexicon.bias = math.log(0.7 / 0.3) - lexicon.weight * border
    return lexicon


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_examples: int = 10_000) -> DataFrame:
    """Per row of ``docs``: id, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (score of 0.7 or more).

    The lexicon is learnt from at most ``most_examples`` labelled documents
    outside the held-out third.  Null texts are scored as empty ones.
    """
    chosen = stored(labelled_sample(labels, id_col, "toxic", most_examples), "labels")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # bounded by most_examples rows of two numbers
    lexicon = fit(stored(texts.join(F.broadcast(chosen), "id").select("label", "text"), "examples"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            sums = [lexicon.weight * mass(t.as_py() or "", automaton) + lexicon.bias for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([1 / (1 + math.exp(-min(max(x, -50), 50))) for x in sums], pa.float64())], names=["id", "score"])

    scored = texts.mapInArrow(run, "id long, score double")
    return scored.select(F.col("id").alias(id_col), is_held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))

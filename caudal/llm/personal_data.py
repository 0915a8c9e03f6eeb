"""Personal data in whole texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers.  People repeat them in
other forms: a phone number without its country code, a user name without its
domain.  All numbers and names of a document that might be such a mention form a
chain in text order; mentions that are alike are joined by a further edge, however far
apart they stand.  Messages passed around this graph carry the label of a sure mention to
those like it.  A document without a sure mention gains nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)
Span = tuple[int, int, int]  # kind, start, end

ANY = re.compile(r"[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9](?:(?: \(|\)[ -]?|[ .-])?[0-9])*")
NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def find_patterns(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    if not ANY.search(text):
        return []
    out = [(0, *span) for span in find_emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return out


def find_mentions(text: str, sure: list[Span]) -> list[tuple[int, int, int, str, str]]:
    """All that might be personal data, in text order: start, end, label or -1, shape, and what it is alike by."""
    out, covered = [], sorted((a, b) for _, a, b in sure)
    names = set()
    for kind, a, b in sure:
        if kind == 0:
            name = text[a:b].partition("@")[0].lower()
            names.add(name)
            out.append((a, b, kind, "email", name))
        else:
            out.append((a, b, kind, "number", NOT_DIGIT.sub("", text[a:b])[-7:]))
    starts = [a for a, _ in covered]
    ends = np.maximum.accumulate([b for _, b in covered]) if covered else []

    def free(a: int, b: int) -> bool:
        k = int(np.searchsorted(starts, b)) - 1 if covered else -1
        return k < 0 or ends[k] <= a

    for m in NUMBER.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if len(digits) >= 7 and free(*m.span()):
            shape = f"{min(len(digits), 20)}{'+' * (m[0][0] == '+')}{'(' * ('(' in m[0])}{'.' * min(m[0].count('.'), 3)}"
            out.append((*m.span(), -1, shape, digits[-7:]))
    names = {n for n in names if len(n) >= 5 and re.search(r"[0-9._]", n)}
    if names:
        for m in re.finditer(r"[A-Za-z0-9._%+-]+", text):
            word = m[0].rstrip(".").lower()
            if word in names and free(m.start(), m.start() + len(word)):
                out.append((m.start(), m.start() + len(word), -1, "name", word))
    return sorted(out)


def pass_messages(unary: np.ndarray, edges: list[tuple[int, int, np.ndarray]], rounds: int = 20) -> np.ndarray:
    """Beliefs of every node after loopy max-product; potentials are logs, an edge's are (label of a, label of b)."""
    messages = {(a, b): np.zeros(unary.shape[1]) for x, y, _ in edges for a, b in ((x, y), (y, x))}
    around = defaultdict(list)
    for a, b in messages:
        around[b].append(a)
    belief = unary.copy()
    for _ in range(rounds):
        change = 0.0
        for x, y, pair in edges:
            for a, b, table in ((x, y, pair), (y, x, pair.T)):
                new = np.max((belief[a] - messages[b, a])[:, None] + table, axis=0)
                new -= new.max()
                change = max(change, float(np.abs(new - messages[a, b]).max()))
                belief[b] += new - messages[a, b]
                messages[a, b] = new
        if change < 1e-3:
            break
    return belief


def infer(text: str, sure: list[Span], shapes: dict[str, np.ndarray], steps: np.ndarray, agreement: float) -> list[Span]:
    """Spans beyond the sure ones that the field labels as personal data."""
    if not sure:
        return []
    mentions = find_mentions(text, sure)
    if all(m[2] >= 0 for m in mentions):
        return []
    unary = np.zeros((len(mentions), len(LABELS)))
    for i, (_, _, label, shape, _) in enumerate(mentions):
        if label >= 0:
            unary[i] = -50.0
            unary[i, label] = 0.0
        else:
            unary[i] = shapes.get(shape, shapes[""])
    edges = {(i - 1, i): steps for i in range(1, len(mentions))}
    seen: dict[str, int] = {}
    for i, mention in enumerate(mentions):
        if (j := seen.get(mention[4])) is not None:
            edges[j, i] = edges.get((j, i), 0) + agreement * np.eye(len(LABELS))
        seen[mention[4]] = i
    belief = pass_messages(unary, [(a, b, t) for (a, b), t in edges.items()])
    labels = belief.argmax(axis=1)
    return [(int(k), a, b) for k, (a, b, label, _, _) in zip(labels, mentions) if label < 0 and k != NONE]


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each label follows each other in this task's texts, and each shape stands in texts with sure mentions of each kind, or of none."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            text = text.as_py() or ""
            sure = find_patterns(text)
            if not ANY.search(text):
                continue
            mentions = find_mentions(text, sure)
            labels = [NONE if m[2] < 0 else m[2] for m in mentions]
            near = {k for k, _, _ in sure} or {NONE}
            counts.update((m[3], k) for m in mentions if m[2] < 0 for k in near)
            counts.update((f">{a}", b) for a, b in zip(labels, labels[1:]))
    if counts:
        rows = [(a, b, n) for (a, b), n in counts.items()]
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["feature", "label", "n"])


def fit_field(docs: DataFrame, text_col: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Log potentials of the shapes and of neighbouring labels, from smoothed counts over all texts.

    A shape speaks for a kind as far as it is more usual in texts with a sure mention of that
    kind than in texts without any.  Both are shares of all shapes there, so that the weight
    depends on neither the size of the corpus nor how rare the kind is.

    Shapes are combinations of a few marks and at most 20 digits, so the
    counts that reach the driver are a small table for any corpus.
    """
    rows = docs.select(text_col).mapInArrow(count_features, "feature string, label long, n long").groupBy("feature", "label").agg(F.sum("n").alias("n")).collect()
    prior = np.full(len(LABELS), 0.02)
    prior[NONE] = 1.0
    seen: dict[str, np.ndarray] = defaultdict(lambda: np.ones(len(LABELS)))
    steps = np.ones((len(LABELS), len(LABELS)))
    for feature, label, n in rows:
        if feature[0] == ">":
            steps[int(feature[1:]), label] += n
        else:
            seen[feature][label] += n
    totals = sum(seen.values())
    shapes = {"": prior}
    for shape, counts in seen.items():
        share = counts / totals
        # at most the prior: no shape is personal data without a sure mention like it
        shapes[shape] = prior * np.where(np.arange(len(LABELS)) == NONE, 1.0, share / (share + share[NONE]))
    expected = steps.sum(1, keepdims=True) * steps.sum(0, keepdims=True) / steps.sum()
    return {k: np.log(v / v.sum()) for k, v in shapes.items()}, np.clip(np.log(steps / expected), -0.5, 0.5)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", agreement: float = 8.0) -> DataFrame:
    """Per row of ``docs``: id, number of pattern matches of each kind, ``base_sha256`` and ``spans``.

    ``spans`` lists kind:start:end in code points, end exclusive, of the patterns'
    matches and of what the field adds; ``base_sha256`` is the digest of the
    same list for the patterns alone.  Null texts are empty.
    """
    shapes, steps = fit_field(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                sure = find_patterns(text)
                n = Counter(k for k, _, _ in sure)
                rows.append((*(n[k] for k in range(NONE)), hashlib.sha256(joined(sure).encode()).hexdigest(), joined(sure + infer(text, sure, shapes, steps, agreement))))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))], names=["key", "a", "b", "c", "d", "e", "f"])

    out = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "key long, a long, b long, c long, d long, e string, f string")
    return out.toDF(id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans")


def mask_personal_data(docs: DataFrame, text_col: str = "text", agreement: float = 8.0) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; null texts stay null."""
    shapes, steps = fit_field(docs, text_col)

    def masked(text: str | None) -> str | None:
        if not text or not (sure := find_patterns(text)):
            return text
        out, done = [], 0
        for a, b, k in sorted((a, b, k) for k, a, b in sure + infer(text, sure, shapes, steps, agreement)):
            if a >= done:
                out += [text[done:a], f"<{KINDS[k]}>"]
            done = max(done, b)
        return "".join([*out, text[done:]])

    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield pa.record_batch([texts if i == place else c for i, c in enumerate(batch.columns)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)

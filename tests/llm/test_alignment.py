"""Token alignment against a version that encodes each whole text and compares all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

from tokenizers import Tokenizer
import sentencepiece

from caudal.llm.alignment import Aligner, align_block, align_tokenizers

COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def spans(pieces):
    ends = [0]
    for piece in pieces:
        ends.append(ends[-1] + len(piece))
    return list(zip(ends, ends[1:]))


def aligned_by_comparing(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            side = lambda ids, places: ",".join(str(i) for i, (s, _) in zip(ids, places) if start <= s < end)
            groups.append(side(a, a_spans) + "|" + side(b, b_spans))
            start = end
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    for row in found:
        if row is None:
            yield (0, 0, 0, 0, 0, 0, "")
        else:
            n_a, n_b, groups, links = row
            best = sum(counts[x] == top[x[1]] for x in links)
            yield n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment_equals_comparing_all_tokens(spark):
    rng = random.Random(5)
    parts = [" ", "  ", "   ", "\n", "\t", " ", "\x1c", "\x00", "the", "Zähler", "water", "'s", "don't", "123", "4567", "日本語", "🙂", "é", "...", "%%%", "<s>", "<0x41>", "<|endoftext|>", "x", " and", "\r\n", " "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(250)]
    texts += [None, "", " ", "  ", "a ", " a", "a  ", "a \n b", "a▁b", "word " * 300, "ab" * 800] + texts[:20] * 3
    rows = [(i % 300, text, i, b"own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, digest binary").repartition(5)
    folder = os.environ["TOKENIZER_DIR"]
    got = align_tokenizers(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").collect()
    want = [(i, *row) for (i, *_), row in zip(rows, aligned_by_comparing(texts))]
    assert sorted(tuple(r[c] for c in ["doc_id", *COLUMNS]) for r in got) == sorted(want)


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = align_tokenizers(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    assert found.columns == ["doc_id", *COLUMNS] and found.count() == 0


def test_words_of_a_block_are_aligned_in_parts():
    folder = os.environ["TOKENIZER_DIR"]
    known = Aligner(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")
    model, calls = known.model, []

    class Counted:
        def encode(self, words, **options):
            calls.append(len(words))
            return model.encode(words, **options)

    known.model = Counted()
    text = " ".join(f"w{i}" for i in range(120_000))
    block = align_block([(b"a" * 32, text, 1)], known)
    assert sum(calls) == len(block["counts"]) // 12 == 120_000 and max(calls) <= 10_000
    assert len(known.known) == 100_000

"""Each corpus operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from caudal.llm import jaccard, line_dedup, packing, personal_data, quality_rules, repeats, rule_ensemble, tokens, toxicity, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, exact copies, a shared passage, empty, null, blank and very long ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = say(90), say(40)
    out = [base, base, None, "", " \n\t ", "one", "One", say(30) + "\n" + passage, passage + "\n" + say(50), say(20_000)]
    for k in range(25):
        words = base.split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out.append(" ".join(words))
    return [(3 * i + 1, t) for i, t in enumerate(out)] + [(1, base), (None, passage)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i else None, i, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, stats string").repartition(3)


@pytest.fixture(scope="module")
def labels(spark, texts):
    return spark.createDataFrame([(i, int(k % 3 > 0), int(k % 5 == 0)) for k, (i, _) in enumerate(texts)], "doc_id long, quality int, toxic int")


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def components_of_all_pairs(texts):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for _, t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    lowest = lambda i: min((texts[j][0] for j in range(len(texts)) if root[j] == root[i] and texts[j][0] is not None), default=None)
    return sorted(((texts[i][0], len(s), lowest(i)) for i, s in enumerate(sets)), key=repr)


def test_components_equal_those_of_all_pairs(docs, texts):
    assert rows_of(jaccard.jaccard_components(docs), "doc_id", "n_shingles", "component_id") == components_of_all_pairs(texts)


def test_longer_documents_link_with_a_much_copied_text(spark):
    copied = " ".join(f"w{i}" for i in range(84))
    longer = [copied + "".join(f" own{k}x{i}" for i in range(k)) for k in (3, 10, 17, 20, 21, 30)]
    texts = list(enumerate([copied] * 40 + longer))
    found = jaccard.jaccard_components(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows_of(found, "doc_id", "n_shingles", "component_id") == components_of_all_pairs(texts)


def test_filters_before_whole_sets_refuse_no_link():
    rng = np.random.default_rng(5)
    classes = SimpleNamespace(value=np.zeros(jaccard.BINS, np.uint8))
    words = [f"w{i}" for i in range(3000)]
    refused = 0
    for n in (1, 4, 5, 6, 20, 63, 64, 65, 130, 700):
        base = list(rng.choice(words, n))
        texts = [" ".join(base), " ".join(base + list(rng.choice(words, n // 5))), " ".join(base[: n - n // 9])]
        texts += [" ".join(list(rng.choice(words, n // 2)) + base[n // 2 :]), " ".join(rng.choice(words, n))]
        batch = pa.record_batch([pa.array(texts)], names=["text"])
        (filters,) = jaccard.emit_filters(5, 80, classes)([batch])
        (sets,) = jaccard.emit_sets(5)([batch])
        rows = list(zip(filters["n"].to_pylist(), filters["second"], filters["bits"]))
        sets = [set(np.frombuffer(v.as_buffer(), np.uint64).tolist()) for v in sets["tokens"]]
        for i, j in itertools.product(range(len(texts)), repeat=2):
            links = 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
            passes = jaccard.may_link(*rows[i], *rows[j], 80)
            assert passes or not links
            refused += not passes
    assert refused > 100


def test_repeated_strings_are_cut(docs, texts):
    want = []
    order = lambda i: float("inf") if i is None else i
    starts = [(order(i), {(t or "").encode()[j : j + 50] for j in range(len((t or "").encode()) - 49)}) for i, t in texts if len(t or "") < 50_000]
    for i, text in texts:
        raw = (text or "").encode()
        if len(raw) > 50_000:
            continue
        gone = bytearray(len(raw))
        earlier = set().union(*(s for k, s in starts if k < order(i)))
        for j in range(len(raw) - 49):
            if raw[j : j + 50] in earlier:
                gone[j : j + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        want.append((i, len(raw), sum(gone), hashlib.sha256(kept).hexdigest()))
    got = [r for r in rows_of(repeats.remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "kept_sha256") if r[1] <= 50_000]
    assert got == sorted(want, key=repr)


def test_lines_one_word_apart_go(docs, texts):
    seen, want = [], []
    for i, text in sorted(((i, t) for i, t in set(texts)), key=lambda r: (r[0] is None, r[0] or 0)):
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            words = WORD.findall(line.lower())
            drop = lambda w, j: w[:j] + w[j + 1 :]
            near = lambda a, b: a == b or min(len(a), len(b)) >= 8 and (
                len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                or len(a) == len(b) + 1 and any(drop(a, j) == b for j in range(len(a)))
                or len(b) == len(a) + 1 and any(drop(b, j) == a for j in range(len(b)))
            )
            if words and any(near(words, other) for other in seen):
                gone.append(k)
            if words:
                seen.append(words)
        want.append((i, gone))
    got = {(r["doc_id"], tuple(r["removed"])) for r in line_dedup.line_report(docs).collect()}
    assert got == {(i, tuple(g)) for i, g in want}
    cleaned = line_dedup.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() < docs.count()


def test_word_counts_and_verdicts(docs, labels, texts):
    want = []
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        covered = {j + d for j, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)} if len(words) < 1000 else None
        if covered is not None:
            want.append((i, len(words), len(covered)))
    judged = quality_rules.judge_documents(docs, labels)
    got = [(r["doc_id"], r["stats"]["n_words"], r["stats"]["n_repeat_words"]) for r in judged.collect() if r["stats"]["n_words"] < 1000]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns


def test_repeated_windows_are_counted_once(spark):
    df = spark.createDataFrame([(1, "a b c d e f a b c d e f x y " + "z " * 7)], "doc_id long, text string")
    from caudal.llm.statistics import text_statistics

    assert text_statistics(df, "text", ["doc_id"]).first()["stats"]["n_repeat_words"] == 12 + 7


def test_binomial_bound(spark):
    from math import comb, exp

    df = spark.createDataFrame([(0, 50), (1, 50), (4, 300)], "k long, n long")
    for r in df.select("k", "n", quality_rules.log_binomial_cdf(df["k"], df["n"], 0.02).alias("p")).collect():
        assert exp(r["p"]) == pytest.approx(sum(comb(r["n"], j) * 0.02**j * 0.98 ** (r["n"] - j) for j in range(r["k"] + 1)))


def test_tokens_equal_one_pass_and_decode(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("ranks", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    encoded = tokens.encode_documents(docs, path, size=2_000, overlap=400)
    got = rows_of(tokens.decode_documents(encoded, path), "doc_id", "ids", "decoded")
    want = [(i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts]
    assert sorted((repr(i), bytes(a), bytes(b)) for i, a, b in got) == sorted((repr(i), a, b) for i, a, b in want)


def test_words_split_where_the_pattern_splits():
    words = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in ("a  b", "a \n b\n\n  c ", " x", "it's  'll\t\x1c y", "　 z  ", "<|endoftext|> a"):
        assert np.frombuffer(words.ids(text), "<u4").tolist() == words.first.encode(text)


def test_token_ids_are_not_shuffled_for_their_places(docs):
    placed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)
    assert "Exchange" not in placed._jdf.queryExecution().executedPlan().toString()


def test_pieces_are_numbered_without_a_second_python_worker(docs, monkeypatch):
    plans = {}

    def stored(df, label, original=packing.stored):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return original(df, label)

    monkeypatch.setattr(packing, "stored", stored)
    packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    after_sort, sort, before_sort = plans["pieces"].partition("Sort [")
    assert sort and "MapInArrow" in before_sort and "MapInArrow" not in after_sort


def test_words_met_once_do_not_fill_the_memory():
    words = tokens.Words(lambda word: [len(word)], "")
    kept = 0
    for k in range(120_000):
        assert words[str(k)] == len(str(k)).to_bytes(4, "little")
        kept = max(kept, len(words))
    assert kept <= 50_000


def test_every_piece_is_packed_once(docs):
    placed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=256).collect()
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in placed) / 256 + 1


def test_added_tokens_keep_their_own_id(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["one<|endoftext|> two", "<|endoftext|><|endoftext|>", "a !<|endoftext|", "x  <|endoftext|>\n\ny", "some words " * 6_000 + "<|endoftext|>end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = tokens.encode_documents(docs, path.replace(".json", ".tiktoken"), added=tokens.added_tokens(path))
    got = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    assert got == {i: plain.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)}


def test_training_sequences_hold_the_tokens(spark):
    import corpus_pipeline
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a river and a stone " * 500, "light<|endoftext|>meadow", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: [] for i in range(len(texts))}
    for r in sorted(corpus_pipeline.pack(spark, docs, "").collect(), key=lambda r: (r["doc_id"], r["start"])):
        assert len(r["ids"]) == 4 * r["length"]
        got[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert got == {i: [*plain.encode(text, add_special_tokens=False).ids, 2] for i, text in enumerate(texts)}


def test_personal_data_and_its_repetitions():
    # made-up numbers and addresses
    text = "Mail jo.smith7@mail.example.com or +1 (555) 010-4477; jo.smith7 answers, or 555 010 4477. 2.0. 10.0.0.256 10.0.0.25"
    sure = personal_data.find_patterns(text)
    assert [text[a:b] for _, a, b in sure] == ["jo.smith7@mail.example.com", "10.0.0.25", "+1 (555) 010-4477"]
    shapes = {"": np.log([0.02, 0.02, 0.02, 0.02, 0.92])}
    more = personal_data.infer(text, sure, shapes, np.zeros((5, 5)), 8.0)
    assert [text[a:b] for _, a, b in more] == ["jo.smith7", "555 010 4477"]
    assert personal_data.find_patterns("a" * 200_000 + "@") == []


def test_shapes_weigh_by_all_their_counts(spark):
    # made-up numbers: ten digits mostly stand near phone numbers, eight digits hardly ever
    near = ["call +1 (555) 010-4477 or 5550104477"] * 40 + ["call +1 (555) 010-4477, order 20260102"]
    weights = []
    for far in (10, 1_000):
        rows = [(t,) for t in near + ["order 20260102"] * far + ["part 123456789"] * 10]
        shapes, _ = personal_data.fit_field(spark.createDataFrame(rows, "text string"), "text")
        weights.append(shapes["8"][3])
        assert shapes["10"][3] > shapes["8"][3] + 1
    assert weights[0] > weights[1]


def test_masking_keeps_columns_and_nulls(docs):
    masked = personal_data.mask_personal_data(docs)
    assert masked.schema == docs.schema and rows_of(masked, "doc_id", "text") == rows_of(docs, "doc_id", "text")


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    odd = [(300, None), (350, [float("nan")] * 6), (351, [None] + [1.0] * 5), (352, [1.0])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows=64)
    whole = [(i, np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int)) for i, v in rows + odd[3:]]
    want = []
    for q, x in whole:
        if q % 50 == 0:
            best = sorted((-int(x @ y), i) for i, y in whole if i != q)[:5]
            want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert rows_of(found, "query_id", "rank", "vec_id", "score") == sorted(want, key=repr)


def test_scores_separate_held_out_documents(spark):
    rng = random.Random(9)
    say = lambda: " ".join(rng.choice(["river", "stone", "light", "meadow", "walks"]) + str(rng.randint(100, 999)) for _ in range(60))
    rows, marks = [], []
    for i in range(400):
        bad, rude = i % 4 == 0, i % 5 == 0
        rows.append((i, (say().upper() + " ###" * 20 if bad else say()) + (" you F0olish gr0mbler" if rude else "")))
        marks.append((i, int(not bad), int(rude)))
    docs = spark.createDataFrame(rows + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    for scored, k in ((rule_ensemble.classify_quality(docs, labels), 1), (toxicity.score_toxicity(docs, labels), 2)):
        held = [(r["predicted"], marks[r["doc_id"]][k]) for r in scored.collect() if r["held_out"]]
        assert len(held) > 100 and sum(a == b for a, b in held) >= 0.97 * len(held)


def test_empty_tables(docs, labels):
    none, unmarked = docs.limit(0), labels.limit(0)
    assert jaccard.jaccard_components(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert line_dedup.line_report(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert quality_rules.judge_documents(none, unmarked).count() == 0
    assert rule_ensemble.classify_quality(none, unmarked).count() == 0
    assert toxicity.score_toxicity(docs, unmarked).count() == docs.count()


def test_both_forms_of_the_vocabulary_give_the_same_ids(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one, other = (tokens.encoder(os.path.join(folder, f"byte_bpe_50k.{kind}")) for kind in ("json", "tiktoken"))
    for text in [t or "" for _, t in texts[:30]] + ["a  b\n\n c 'll it's", "<|endoftext|>", "\x1c \x85 x", "日本語 ½ Ⅷ é", "\t\t ", "🙂 ok"]:
        assert one.ids(text) == other.ids(text)

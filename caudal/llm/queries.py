"""The corpus operators applied to the tables of a data folder, with the settings used in production.

Each function takes the session and the folder, reads whole tables, and returns one row
per document, piece, query or pair as its operator states.  Vocabularies are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caudal.llm import alignment, jaccard, line_dedup, packing, page_text, personal_data, quality_rules, repeats, rule_ensemble, tokens, toxicity, vector_search
from caudal.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into pieces of at most 1,024 tokens and packed into sequences of that size."""
    added = tokens.added_tokens(vocabulary("byte_bpe_50k.json"))
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"), capacity=1024, end_id=2, added=added)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return tokens.token_digests(tokens.decode_documents(tokens.encode_documents(read_table(spark, root, "documents"), ranks), ranks))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document that repeat an earlier line of the corpus, exactly or but for one word."""
    return line_dedup.line_report(read_table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest to every fiftieth vector."""
    return vector_search.nearest_vectors(read_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a few fitted rules."""
    return rule_ensemble.classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    counts = (f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return judged.select("doc_id", *counts, "verdict.base_failed", "verdict.kept")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to: 80 % of five-word shingles shared."""
    return jaccard.jaccard_components(read_table(spark, root, "documents"), width=5, percent=80)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document when strings of 50 bytes found in earlier documents go."""
    return repeats.remove_repeats(read_table(spark, root, "documents"), length=50).drop("kept")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentencepiece vocabulary share the text of every document."""
    return alignment.align_tokenizers(read_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, root, "pages"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and returns a DataFrame;
``run`` writes each result as Parquet to the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.jaccard import jaccard_components
from caudal.llm.line_dedup import remove_repeated_lines
from caudal.llm.packing import pack_documents
from caudal.llm.personal_data import mask_personal_data
from caudal.llm.quality_rules import keep_good_documents
from caudal.llm.queries import vocabulary
from caudal.llm.storage import free_name, stored
from caudal.llm.tokens import added_tokens
from caudal.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier one; a document with no word left goes."""
    return remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, the first of the table, of each group of near copies; rows may repeat an id or have none.

    Texts that are null or have no word are copies of nothing.
    """
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = stored(jaccard_components(numbered, id_col=row), "near-copies")
    return numbered.join(groups.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts, in pieces with their places in sequences of 1,024."""
    added = added_tokens(vocabulary("byte_bpe_50k.json"))
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), capacity=1024, end_id=2, with_ids=True, added=added)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), works on all rows that the stage before kept, and
returns a table that is written and read again. ``root`` holds the tables that stages
learn from or search for: labels and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.decontamination import without_contaminated
from studyloom.llm.jobs import GOOD_FROM, SURROGATE_KEY, quality_model, table
from studyloom.llm.packing import pack_documents
from studyloom.llm.quality import good_documents, text_statistics
from studyloom.llm.simhash import without_near_duplicates
from studyloom.llm.surrogates import with_surrogates
from studyloom.llm.workfolder import WorkFolder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    # Only the statistics, not the texts, meet the labels.
    statistics = docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    model = quality_model(WorkFolder(spark, "quality").stage(statistics), table(spark, root, "labels"))
    return good_documents(docs, model, GOOD_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_contaminated(docs, table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return with_surrogates(docs, SURROGATE_KEY)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the texts into sequences of at most 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, capacity=1024, end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    work = WorkFolder(spark, "corpus")
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = work.stage(stage(spark, docs, root))
    return docs

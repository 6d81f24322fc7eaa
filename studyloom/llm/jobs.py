"""Jobs over the corpus tables. Each takes (spark, root), where root holds one
Parquet table per name, and returns its result for all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.llm.archives import archive_pages, read_archives
from studyloom.llm.decontamination import contaminated_documents
from studyloom.llm.embeddings import near_duplicate_vectors
from studyloom.llm.maintext import main_text
from studyloom.llm.manifest import folded, proof_digest, row_digest, with_proofs
from studyloom.llm.packing import pack_documents
from studyloom.llm.quality import RuleEnsemble, fit_rules, labels_by_id, text_statistics
from studyloom.llm.repeats import repeated_passages
from studyloom.llm.search import build_index, search
from studyloom.llm.sharding import assign_shards
from studyloom.llm.simhash import near_duplicates
from studyloom.llm.surrogates import with_surrogates
from studyloom.llm.toxicity import clause_weights, learned_stems, toxicity_score, with_clause_counts
from studyloom.llm.workfolder import WorkFolder
from studyloom.session import checkpoint_root

# Score from which a document counts as good.
GOOD_FROM = 0.3
# Score from which a document counts as toxic.
TOXIC_FROM = 0.7
# For repeatable results here; a real release uses a secret key of its own.
SURROGATE_KEY = "studyloom"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 equal shards that keep their rows when one is added."""
    shards = assign_shards(table(spark, root, "documents"), [1.0] * 16)
    return shards.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their SimHash fingerprint and near-duplicate component."""
    found = near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of sequences of at most 1,024 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(table(spark, root, "documents"), tokenizer, capacity=1024, end_id=2)
    return packed.withColumnRenamed("id", "doc_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = contaminated_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data and credentials replaced by surrogates."""
    return with_surrogates(table(spark, root, "documents"), key=SURROGATE_KEY)


def remainder(id_col: str, parts: int) -> Column:
    """A stable part number for an id, from the checksum of its digits."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % parts


def quality_held_out() -> Column:
    return F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))


def quality_model(statistics: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules learned from the labels that are not held out; ``statistics`` has doc_id."""
    known = labels_by_id(labels, "doc_id", "quality", quality_held_out())
    return fit_rules(statistics.join(known, F.col("doc_id") == F.col("id")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the probability that their text is good."""
    work = WorkFolder(spark, "quality")
    rows = work.stage(table(spark, root, "documents").select("doc_id", text_statistics(F.col("text")).alias("statistics")))
    model = quality_model(rows, table(spark, root, "labels"))
    score = model.score("statistics")
    return rows.select("doc_id", quality_held_out().alias("held_out"), score.alias("score"),
                       (score >= GOOD_FROM).cast("int").alias("predicted"))


def toxicity_held_out() -> Column:
    return F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str, lexicon_rows: int = 10_000) -> DataFrame:
    """All documents with the probability that their text is toxic.

    The insult lexicon is learned from about ``lexicon_rows`` labelled documents at
    most, chosen by a hash of their id; the clause weights from all that may be used."""
    work = WorkFolder(spark, "toxicity")
    docs = table(spark, root, "documents").select("doc_id", "text")
    known = work.stage(labels_by_id(table(spark, root, "labels"), "doc_id", "toxic", toxicity_held_out()))
    parts = 1_000_000
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < parts * lexicon_rows // max(known.count(), lexicon_rows))
    texts = work.stage(docs.join(sample, F.col("doc_id") == F.col("id")).select("text", "label"))
    counts = work.stage(with_clause_counts(docs, learned_stems(texts, "text", "label")))
    score = toxicity_score(clause_weights(counts.join(known, "id")))
    return counts.withColumnRenamed("id", "doc_id").select(
        "doc_id", toxicity_held_out().alias("held_out"), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives and read back, with size, digest and type."""
    files = archive_pages(table(spark, root, "pages"))
    # A count of partitions keeps small lists of large files from meeting in one task.
    chunks = read_archives(files.repartition(max(1, files.count()), "path"), checkpoint_root(spark), with_data=False)
    return chunks.where("last").select(F.col("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"),
                                       F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of 50 words or more that a document shares with another one."""
    return repeated_passages(table(spark, root, "documents"), min_words=50).withColumnRenamed("id", "doc_id")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.93 and their component."""
    found = near_duplicate_vectors(table(spark, root, "embeddings"), threshold=0.93)
    return found.withColumnRenamed("id", "vec_id").withColumnRenamed("component", "component_id")


def checked_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their place in the dataset's manifest, checked against a copy
    in which half of the texts (chosen by a checksum of the id) lost their line breaks."""
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.when(remainder("doc_id", 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = with_proofs(table(spark, root, "documents"), digest(F.col("text")), group=F.col("source"), order=F.col("doc_id"),
                        keep=F.struct("doc_id", digest(altered).alias("altered")))
    subroot, whole = F.col("roots")[0], F.col("roots")[1]
    found = found.select("row.doc_id", "leaf", subroot.alias("subroot"), whole.alias("root"),
                         proof_digest(F.col("steps")).alias("proof_sha256"), folded(F.col("row.altered"), F.col("steps")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by their shared terms."""
    work = WorkFolder(spark, "search")
    index = build_index(table(spark, root, "documents"), work)
    found = search(index, table(spark, root, "benchmark"), 10, work)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """All pages with the text of their article."""
    found = main_text(table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

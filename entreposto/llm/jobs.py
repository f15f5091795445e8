"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, format_string

from entreposto.llm.digest_index import DigestIndex
from entreposto.llm.mixing import mix_sources
from entreposto.llm.packing import pack_and_fill
from entreposto.llm.page_differencing import extract_main_text
from entreposto.llm.search import quantise, top_k_inner_product
from entreposto.llm.simhash import near_duplicate_groups
from entreposto.llm.tokens import Tokenizer
from entreposto.llm.toxicity import score_toxicity
from entreposto.llm.warc import WarcCollection
from entreposto.scratch import make_scratch_path

TOXIC_SCORE = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    length = F.length("text").cast("long").alias("n_chars")
    return texts.select(*texts.columns[:3], length, *texts.columns[3:])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each document's toxicity probability and list the supporting labelled examples."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), training_labels(spark, folder)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def archive_round_trip(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Write all pages as WARC records under ``path`` (default: scratch) and read them back."""
    collection = WarcCollection(spark, path or make_scratch_path(spark, "warc"))
    collection.write(read_table(spark, folder, "pages"))
    return collection.read(collection.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicates(
    spark: SparkSession, folder: str, index: str | None = None
) -> DataFrame:
    """Add documents to the digest ``index`` (default: a new one) and flag which to keep."""
    documents = read_table(spark, folder, "documents")
    return DigestIndex(spark, index or make_scratch_path(spark, "digests")).add(
        documents
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens, recording each document's position."""
    return pack_and_fill(read_table(spark, folder, "documents"), Tokenizer())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five matches, excluding itself, for each embedding with id divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_k_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)

"""Queries that run each operator with its production settings on the Parquet tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding, label) and ``conversations`` (conv_id, turn, role, text). Every query takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tallydock.llm import (
    chat,
    embedding_dedup,
    mixing,
    neighbours,
    packing,
    passage_dedup,
    simhash,
    toxicity,
)
from tallydock.llm.token_shards import TokenStore
from tallydock.llm.tokens import tokenizer_path
from tallydock.operators.scaling import ensure_parallelism
from tallydock.workspace import scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

QUERY_STRIDE = 100


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the one-third holdout split, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack_documents(docs, tokenizer_path(TOKENIZER), END_ID)
    placement_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_id", "copy"]
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's degree and cluster, linking same-label vectors with cosine similarity >= 0.93."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its token ids."""
    return build_packed_pieces(_read_documents(spark, data_dir)).drop("ids")


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0),
    )


def write_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards to a new directory, then read back their positions and checksums."""
    store = TokenStore(spark, scratch_folder(spark, "tokens"))
    stored_df = store.write(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER), END_ID
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in a mix 1.5 times the corpus size, capped at two epochs."""
    return plan_source_mix(_read_documents(spark, data_dir)).report()


def score_toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without held-out labels."""
    docs = _read_documents(spark, data_dir)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored_df = toxicity.score_toxicity(docs, build_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that also appear in a document with a smaller id."""
    return passage_dedup.remove_repeated_passages(_read_documents(spark, data_dir))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and cluster, linking fingerprints within a Hamming distance of four."""
    clusters = simhash.cluster_by_simhash(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation for training and report any repairs made to its role order."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))

"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve the columns of ``docs``,
including any extra columns. Null text is treated as empty, and empty input produces empty output.

Run it with ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallydock.llm import queries, secret_scan, simhash, toxicity
from tallydock.llm.frames import materialize
from tallydock.operators.scaling import ensure_parallelism
from tallydock.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    docs = ensure_parallelism(docs)
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping every row. Update ``n_chars`` where the text changes."""
    redacted_df = secret_scan.redact_secrets(
        docs.select(struct("*").alias("row"), "text"), queries.secret_model(docs)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            when(expr("text != row.text"), length).otherwise(col("row.n_chars")),
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each row 0, 1 or 2 times. Copies keep their ``doc_id``."""
    return queries.plan_source_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of all packed sequences with their token ids. ``copy`` distinguishes repeated documents."""
    return queries.build_packed_pieces(ensure_parallelism(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run_pipeline(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()

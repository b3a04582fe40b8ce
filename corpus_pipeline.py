"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` holds the tables ``documents``, ``labels`` and ``benchmark``. Each stage consumes the
full output of the previous one. Null and empty texts pass every stage and produce no tokens;
columns that a stage does not use are passed through unchanged.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from coldframe.llm import bpe, decontamination, jaccard, queries, suffix_dedup, toxicity
from coldframe.llm.staging import staging, stored
from coldframe.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return toxicity.drop_toxic(docs, queries.severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% Jaccard similarity of 5-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier 100+ byte spans, drop emptied documents and update ``n_chars``."""
    return suffix_dedup.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``decoded`` (whether the text round-trips)."""
    n_tokens = size("token_ids").cast("long")
    is_lossless = col("decoded").cast("string") == coalesce("text", lit(""))
    encoded_df = bpe.round_trip(docs, queries.load_vocabulary())
    return encoded_df.withColumns({"n_tokens": n_tokens, "decoded": is_lossless})


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_transform) = STAGES
    with staging("corpus") as materialize:
        for _, transform in intermediate_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return stored(final_transform(spark, docs, sf_dir), "corpus")


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus-pipeline"), data_dir).write.parquet(output)

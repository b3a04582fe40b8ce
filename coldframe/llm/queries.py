"""Queries that apply each corpus operator to a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, crc32, sha2, size

from coldframe.llm import (
    bpe,
    decontamination,
    jaccard,
    language,
    licenses,
    search,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from coldframe.llm.pigeonhole import SimilarityConfig
from coldframe.llm.staging import stored
from coldframe.llm.url_filter import ALLOW, BLOCK, Rule
from coldframe.session import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

RANK_FILE = "byte_bpe_50k.tiktoken"

_BYTES_PER_TASK = 128 << 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table with few files to avoid idle cores."""
    docs = read(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if n_bytes < n_cores * _BYTES_PER_TASK and len(docs.inputFiles()) < n_cores:
        return docs.repartition(n_cores)
    return docs


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.load(os.path.join(vocab_dir, RANK_FILE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the character models."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(pages, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_allow"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.fit_language_model(docs.where(~col("held_out")), with_radii=False)
    # Materialize the scores, without the texts, since both the radii and the result need them.
    scores = language.identify_languages(docs, model).select(
        "doc_id",
        "held_out",
        "lang",
        "language",
        language.is_labelled().alias("labelled"),
    )
    scores = stored(scores, "languages")
    model = language.fit_radii(scores.where(~col("held_out") & col("labelled")), model)
    predicted = col("language.lang").alias("lang_pred")
    return language.flag_outliers(scores, model).select(
        "doc_id", "held_out", predicted, "language.score", "language.rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate passages of 100+ bytes and hash the remaining text."""
    return suffix_dedup.find_repeats(
        read(spark, data_dir, "documents")["doc_id", "text"]
    ).select(
        "doc_id",
        "repeats.n_bytes",
        "repeats.n_removed",
        size("repeats.spans").cast("long").alias("n_spans"),
        sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    decimal_ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.round_trip(read_documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by a benchmark item and report the closest match."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit the toxicity model on the labelled documents in the data directory."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    return toxicity.fit_severity_from_flags(docs, labels)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and grade its severity from 0 (harmless) to 2 (severe)."""
    prediction = toxicity.score_severity("text", severity_model(spark, data_dir))
    return read_documents(spark, data_dir).select(
        "doc_id",
        prediction["toxic"].alias("toxic"),
        prediction["probability"].alias("p_toxic"),
        prediction["expected"].alias("expected_severity"),
        prediction["grade"].alias("grade"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.9)
    return jaccard.similar_groups(read(spark, data_dir, "documents"), config)


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the corpus with the full text of every 20th document, returning the top 10 for each."""
    docs = read(spark, data_dir, "documents")
    queries = docs.where(col("doc_id") % 20 == 0)
    return search.top_k(docs, queries.select(col("doc_id").alias("query_id"), "text"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrases and tags, and whether its terms are permissive."""
    matches = licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "license.*"
    )
    return matches.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and resolve revisit records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir))

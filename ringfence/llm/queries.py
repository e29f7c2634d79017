"""Queries that run each corpus operator on a full table from a data directory, replacing large outputs with digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from ringfence.llm.bpe import encode_documents
from ringfence.llm.centroid_clusters import KMeans, cluster_embeddings
from ringfence.llm.embedding_dedup import find_embedding_duplicates
from ringfence.llm.language_id import identify_languages, train_language_model
from ringfence.llm.line_rules import RULE_NAMES, clean_lines
from ringfence.llm.main_text import extract_main_text
from ringfence.llm.mentions import IDENTIFIER, SEED_PATTERNS
from ringfence.llm.minhash import find_near_duplicates
from ringfence.llm.ngram_counts import train_ngram_model
from ringfence.llm.ngram_model import score_documents
from ringfence.llm.packing import pack_documents
from ringfence.llm.pii import detect_pii
from ringfence.llm.quality_ranker import score_quality
from ringfence.llm.repeats import remove_repeated_substrings
from ringfence.llm.signatures import SimilaritySettings

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def perplexity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Kneser-Ney trigram model trained on 90% of the documents."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _in_fold(0, of=10))
    scored = score_documents(
        docs, model := train_ngram_model(docs.filter(~col("held_out")), order=3)
    )
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the remainder."""
    cleaned = remove_repeated_substrings(_read_documents(spark, sf_dir), window=200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have a Jaccard similarity of at least 85%."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), SimilaritySettings(percent=85)
    )


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, the number of lines removed by each rule, and whether it is kept."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    removal_cols = *(f"n_{rule}_lines" for rule in RULE_NAMES), "lost_share"
    return clean_lines(_read_documents(spark, sf_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", *removal_cols
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors with cosine similarity >= 0.93, and its duplicate cluster."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet"), min_cosine=0.93
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(
        _read_documents(spark, sf_dir), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and a checksum of its token IDs."""
    chunks = pack_documents(
        _read_documents(spark, sf_dir),
        get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        1024,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's seed entity counts by kind, a digest of the seed spans, and all detected PII spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seed_spans = F.filter("spans", lambda span: span.kind != IDENTIFIER)
    return detect_pii(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, SEED_PATTERNS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a pairwise ranker trained on two thirds of the labels."""
    held_out = _in_fold(1, of=3)
    scored = score_quality(
        _read_documents(spark, sf_dir),
        spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out),
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language count with a model trained on 80% of the documents."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _in_fold(0, of=5))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five iterations of exact k-means (k=40) and return each vector's cluster, inertia and centroid digest."""
    settings = KMeans(clusters=40, dimensions=64, rounds=5, scale=256, seed=2)
    result = cluster_embeddings(
        spark.read.parquet(f"{sf_dir}/embeddings.parquet"), settings
    )
    clusters = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        lit(result.inertia).cast("long").alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return result.members.join(broadcast(clusters), "cluster").select(
        *result.members.columns, *clusters.columns[1:]
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).select(
        "page_id", "url", "text", "n_chars"
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the CRC32 of the ID string, which any system can reproduce. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

"""Corpus pipeline: language filtering, near-deduplication, substring deduplication, PII masking and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and fits any state it needs on its input. All stages except the last
preserve the input columns and update ``n_chars`` where the text changed.
IDs may be null or duplicated, extra columns may have any name, and empty input produces empty output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from ringfence.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from ringfence.llm.minhash import drop_near_duplicates
from ringfence.llm.packing import pack_documents
from ringfence.llm.pii import detect_pii, mask_text
from ringfence.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from ringfence.llm.repeats import remove_repeated_substrings
from ringfence.llm.signatures import SimilaritySettings
from ringfence.operators.columns import require_columns
from ringfence.scratch import materialize_to_parquet
from ringfence.sources.files import exists

log = logging.getLogger(__name__)

LANGUAGE_MODEL = "language_model.parquet"
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Filter out documents with no dominant known language, including null and empty texts.

    If ``model`` is omitted, load ``LANGUAGE_MODEL`` from ``sf_dir``, or fall back to training on the ``lang``
    column, which is then required. Unlabelled documents can pass the filter, and long texts are scored in full.
    If the model has no languages (e.g. all labels are null), log a warning and drop only texts without letters.
    """
    model_path = f"{sf_dir}/{LANGUAGE_MODEL}"
    if model is None and exists(spark, model_path):
        model = LanguageModel.load(spark, model_path)
    elif model is None:
        require_columns(
            docs,
            ["lang"],
            f"the documents, for which there is no language model at {model_path}",
        )
        model = train_language_model(docs)
    if not model.languages:
        log.warning(
            "no language is known, so none is rejected; label documents or save a model at %s",
            model_path,
        )
        return docs.filter(col("text").rlike(r"\pL"))
    scored_df = identify_languages(_wrap_rows(docs), model)
    return _unwrap_rows(
        scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), col("text")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row with the smallest ID per cluster.

    Texts without words, including null and empty ones, are always kept. Long texts are compared in full.
    """
    return drop_near_duplicates(docs, SimilaritySettings(percent=80, shingle_words=5))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes and drop documents that become empty.

    Null and empty texts pass through unchanged. Long texts are searched in full.
    """
    deduplicated_df = remove_repeated_substrings(_wrap_rows(docs), window=200)
    filtered_df = deduplicated_df.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_bytes"))
    )
    return _unwrap_rows(
        filtered_df, when(col("n_removed") > 0, col("kept_text")).otherwise(col("text"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type in texts of any length. Null and empty texts pass through unchanged."""
    return _unwrap_rows(
        detect_pii(_wrap_rows(docs)), mask_text(col("text"), col("spans"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1,024-token sequence.

    A null or empty text produces only the end token. Long texts span as many sequences as needed.
    """
    return pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), sequence_length=1024
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ID and text, and nest the input row (text blanked) in ``row`` so operators cannot overwrite columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_rows(wrapped_df: DataFrame, text: Column) -> DataFrame:
    """Restore the rows nested by :func:`_wrap_rows`, replacing their text with ``text``."""
    edited_df = wrapped_df.select("row", "text", text.alias("edited"))
    row = col("row").withField("text", col("edited"))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        length = when(col("edited") != col("text"), F.length("edited")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return edited_df.select(row.alias("row")).select("row.*")

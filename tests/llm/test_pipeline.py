"""Tests for the pipeline on a synthetic corpus with one case per stage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.bpe import TOKEN_ID
from ringfence.llm.language_id import train_language_model
from ringfence.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from ringfence.operators.columns import MissingColumnsError
from tests.llm.corpus import SYLLABLES, documents, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "spans",
    "kept",
    "n_bytes",
    "edited",
    "version",
    "odd.name",
)
PASSAGE = prose(1, 60)
CLEAN_TEXTS = {
    1: prose(2, 200),
    2: prose(3, 20_000, "bb"),
    3: "Kaki.",
    None: prose(4, 50),
}
TEXTS = {
    **CLEAN_TEXTS,
    10: None,
    11: "",
    12: "1234 !!",
    20: prose(5, 200),
    21: prose(5, 200),
    22: prose(5, 200) + " Tato.",
    30: f"{prose(6, 100)}<{PASSAGE}",
    31: f"{PASSAGE}>{prose(7, 100)}",
    32: PASSAGE,
    40: f"{prose(8, 50)} made.up@example.org",
}


def table(spark, rows):
    full_rows = [
        (doc_id, text, {2: "bb", 3: None}.get(doc_id, "aa"), None, len(text or ""))
        for doc_id, text in rows
    ]
    return create_local_dataframe(spark, full_rows, SCHEMA).withColumns(
        {name: lit("junk") for name in CONFLICTING_COLUMNS}
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = table(spark, [*TEXTS.items(), (1, TEXTS[1])])
    ids_by_stage = {}
    input_dtypes = docs.dtypes
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes
        assert all(
            row.n_chars == len(row.text)
            and {row[name] for name in CONFLICTING_COLUMNS} == {"junk"}
            for row in rows
        )
        ids_by_stage[name] = Counter(row.doc_id for row in rows)

    assert ids_by_stage["language_id"] == Counter(
        [*CLEAN_TEXTS, 1, 20, 21, 22, 30, 31, 32, 40]
    )
    assert ids_by_stage["near_dedup"] == Counter([*CLEAN_TEXTS, 20, 30, 31, 32, 40])
    expected_texts = {
        **CLEAN_TEXTS,
        20: TEXTS[20],
        30: f"{prose(6, 100)}<",
        31: f">{prose(7, 100)}",
        40: f"{prose(8, 50)} [EMAIL]",
    }
    assert {row.doc_id: row.text for row in rows} == expected_texts

    chunks = sorted(
        pack_stage(spark, docs, str(tmp_path)).collect(), key=lambda chunk: chunk.start
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(chunk.token_ids for chunk in chunks if chunk.doc_id == doc_id),
            TOKEN_ID,
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == text


@pytest.mark.parametrize("name", ["near_dedup", "suffix_array_dedup", "personal_data"])
def test_downstream_stages_preserve_null_and_empty_texts(spark, name):
    docs = table(spark, [(None, None), (1, None), (2, ""), (3, "Kaki.")])
    assert Counter(
        dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
    ) == Counter(docs.collect())


def test_empty_input_produces_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_null_and_empty_texts_are_packed_as_eos_token(spark):
    chunks = corpus_pipeline.pack_sequences(
        spark, table(spark, [(1, None), (2, "")]), ""
    ).collect()
    assert sorted((chunk.doc_id, chunk.token_ids) for chunk in chunks) == [
        (1, bytes(4)),
        (2, bytes(4)),
    ]


def test_filtering_unlabelled_documents_by_language_requires_saved_model(
    spark, tmp_path, caplog
):
    def get_retained_ids(docs):
        return sorted(
            row.doc_id
            for row in corpus_pipeline.keep_known_languages(
                spark, docs, str(tmp_path)
            ).collect()
        )

    mixed_language_text = " ".join(
        prose(1, size, language) for size, language in zip((60, 40, 30, 30), SYLLABLES)
    )
    docs = documents(
        spark,
        enumerate(
            [prose(1, 50), prose(2, 20_000, "cc"), mixed_language_text, "123", "", None]
        ),
    )
    with pytest.raises(MissingColumnsError, match="no language model"):
        get_retained_ids(docs)
    assert get_retained_ids(docs.withColumn("lang", lit(None).cast("string"))) == [
        0,
        1,
        2,
    ]
    assert "no language is known" in caplog.text

    labelled_docs = create_local_dataframe(
        spark,
        [(lang, prose(3, 300, lang)) for lang in SYLLABLES],
        "lang string, text string",
    )
    train_language_model(labelled_docs).save(
        spark, str(tmp_path / corpus_pipeline.LANGUAGE_MODEL)
    )
    assert get_retained_ids(docs) == [0, 1]

"""Tests for language identification and mixture estimation on synthetic languages."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm.arrays import mix64
from ringfence.llm.language_id import (
    MAX_MODEL_LANGUAGES,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, documents, prose, with_edge_case_rows


def train(spark, rows):
    return train_language_model(
        create_local_dataframe(spark, rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, prose(seed, 100, language))
        for seed, language in enumerate(["aa"] * 30 + ["bb", "cc"] * 5)
    ]
    return train(
        spark,
        [
            *rows,
            (None, prose(1, 50)),
            ("und", prose(2, 50)),
            ("aa", None),
            ("dd", "1234"),
        ],
    )


def test_identifies_unseen_texts_and_marks_non_alphabetic_texts_undetermined(
    spark, model
):
    languages = model.languages * 10
    texts = [prose(500 + i, 3 + i**3, language) for i, language in enumerate(languages)]
    rows = with_edge_case_rows(
        [*texts, *(text.upper() for text in texts[:6]), "12 34 !? €"]
    )
    result = identify_languages(
        documents(spark, rows, ["lang", "score", "languages"]), model
    ).collect()
    assert model.languages == ["aa", "bb", "cc"]
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    expected_languages = {
        text.lower(): language for text, language in zip(texts, languages)
    }
    for row in result:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
        elif language := expected_languages.get(row.text.lower()):
            assert (row.lang_pred, row.languages) == (
                language,
                [(language, 1.0)],
            ) and row.score > 0.9
        else:
            assert row.lang_pred in model.languages and 0 < row.score <= 1


def test_estimates_language_proportions_in_mixed_text(spark, model):
    mixtures = [
        {"aa": 300, "bb": 700},
        {"aa": 900, "cc": 60},
        {"aa": 200, "bb": 300, "cc": 400},
    ]
    doc_segments = [
        {language: prose(7, n_words, language) for language, n_words in mixture.items()}
        for mixture in mixtures
    ]
    docs = documents(
        spark, enumerate("\n".join(segments.values()) for segments in doc_segments)
    )
    for row, segments in zip(
        sorted(identify_languages(docs, model).collect()), doc_segments, strict=True
    ):
        expected_shares = {
            language: len(segment.encode()) / len(row.text.encode())
            for language, segment in segments.items()
        }
        assert dict(row.languages) == pytest.approx(expected_shares, abs=0.02)
        assert (row.lang_pred, row.score) == max(
            row.languages, key=lambda entry: entry.share
        )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train(spark, [("zz", prose(1, 50)), ("yy", prose(1, 50))])
    row = identify_languages(documents(spark, [(1, prose(2, 50))]), tied_model).first()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train(spark, [])
    assert (
        identify_languages(documents(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        train(spark, [(str(i), "text") for i in range(MAX_MODEL_LANGUAGES + 1)])


def reference_span_buckets(text):
    """Return the hash buckets of the byte 2-grams and 4-grams that start in each 32-byte span."""
    data = bytes(3) + bytes(
        byte if byte > 127 or chr(byte).isalpha() else 0
        for byte in text.lower().encode()
    )
    multipliers = {size: int(mix64(np.array([size]))[0]) | 1 for size in (2, 4)}

    def hash_ngram(offset, size):
        return (
            int.from_bytes(data[offset : offset + size], "little")
            * multipliers[size]
            % 2**32
            >> 15
        )

    return [
        [hash_ngram(start + i, size) for i in range(32) for size in (2, 4)]
        for start in range(0, len(data), 32)
    ]


def reference_language_mixture(text, model):
    """Return the mixture weights of the language subset with the highest penalised likelihood."""
    spans = [
        dict(zip(model.languages, model.log_probabilities[:, span].sum(axis=1)))
        for span in reference_span_buckets(text)
    ]
    spans = [
        {
            lang: math.exp((log_prob - max(span.values())) / 6)
            for lang, log_prob in span.items()
        }
        for span in spans
    ]

    def fit_mixture(languages):
        weights = dict.fromkeys(languages, 1 / len(languages))
        for _ in range(100):
            likelihoods = [
                sum(weight * span[lang] for lang, weight in weights.items())
                for span in spans
            ]
            for lang in languages:
                weights[lang] *= sum(
                    span[lang] / likelihood
                    for span, likelihood in zip(spans, likelihoods)
                ) / len(spans)
        return (
            sum(map(math.log, likelihoods))
            - (len(languages) - 1) * (8 + math.log(len(spans)) / 2),
            weights,
        )

    subsets = (
        languages
        for size in range(len(model.languages))
        for languages in combinations(model.languages, size + 1)
    )
    return max(map(fit_mixture, subsets), key=lambda result: result[0])[1]


def test_mixtures_match_exhaustive_subset_search(spark):
    model = train(
        spark,
        [
            (language, prose(seed, 300, language))
            for seed, language in enumerate(SYLLABLES)
        ],
    )
    mixtures = [
        (60, 40, 30, 30),
        (90, 0, 0, 0),
        (50, 1, 0, 30),
        (0, 80, 2, 1),
        (10, 10, 10, 0),
        (200, 8, 8, 8),
    ]
    texts = [
        " ".join(
            prose(9, n_words, language)
            for n_words, language in zip(word_counts, SYLLABLES)
        )
        for word_counts in mixtures
    ]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    for row in rows:
        assert dict(row.languages) == pytest.approx(
            reference_language_mixture(row.text, model), abs=0.005
        )
    assert len(rows[0].languages) == 4 and rows[0].score < 0.3

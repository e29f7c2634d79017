"""The queries on the sample tables: their digests, their splits and what the models do on held-out rows."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from ringfence.llm import frames, queries
from ringfence.llm.bpe import TOKEN_ID
from ringfence.llm.centroid_clusters import KMeans
from ringfence.llm.spelling import group_spelling_variants, extract_words
from ringfence.session import map_concurrently
from tests.llm import test_spelling
from tests.llm.corpus import words
from tests.llm.test_centroid_clusters import reference_kmeans
from tests.llm.test_line_rules import reference_line_metrics
from tests.llm.test_main_text import kept
from tests.llm.test_pii import reference_seed_matches
from tests.llm.test_repeats import expected_rows

PER_DOCUMENT_QUERIES = (
    queries.perplexity_scores,
    queries.repeated_passages,
    queries.near_duplicate_documents,
    queries.line_quality,
    queries.token_round_trip,
    queries.personal_data,
    queries.quality_scores,
    queries.document_languages,
)


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


def document_spellings(spark, folder):
    return group_spelling_variants(
        extract_words(spark.read.parquet(f"{folder}/documents.parquet"))
    )


def run_all_queries(spark, folder):
    of_other_tables = (
        queries.near_duplicate_embeddings,
        queries.embedding_clusters,
        queries.page_texts,
    )
    every = (
        *PER_DOCUMENT_QUERIES,
        queries.packed_sequences,
        document_spellings,
        *of_other_tables,
    )
    return dict(
        zip(
            every,
            map_concurrently(
                spark, lambda query: sorted(query(spark, folder).collect()), every
            ),
        )
    )


def get_hash_bucket(row, divisor):
    return zlib.crc32(str(row.doc_id).encode()) % divisor


def test_every_row_has_a_result(results, docs, sample_dir):
    for query in PER_DOCUMENT_QUERIES:
        assert [row.doc_id for row in results[query]] == [doc["doc_id"] for doc in docs]
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet")["vec_id"].to_pylist()
    assert [row.vec_id for row in results[queries.near_duplicate_embeddings]] == sorted(
        vectors
    )


def test_tasks_that_die_halfway_and_run_again_change_no_result(
    spark, results, sample_dir, tmp_path, monkeypatch
):
    def die_before_the_first_output(columns, fields, as_batch=frames._record_batch):
        task = TaskContext.get()
        if task.attemptNumber() == 0:
            (tmp_path / str(task.stageId())).touch()
            raise InterruptedError
        return as_batch(columns, fields)

    monkeypatch.setattr(frames, "_record_batch", die_before_the_first_output)
    retried = run_all_queries(spark, sample_dir)
    assert len(list(tmp_path.iterdir())) >= len(results)
    assert [
        query.__name__ for query in results if retried[query] != results[query]
    ] == []


def test_the_language_model_beats_word_frequencies_on_held_out_texts(results, docs):
    rows = results[queries.perplexity_scores]
    assert all(row.held_out == (get_hash_bucket(row, 10) == 0) for row in rows)
    assert [row.n_tokens for row in rows] == [
        len(words(doc["text"])) + 1 for doc in docs
    ]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_repeats_and_measures_equal_plain_python(results, docs):
    expected = expected_rows([(doc["doc_id"], doc["text"]) for doc in docs], 200)
    assert results[queries.repeated_passages] == [
        (*row[:4], sha256(row[5]).hexdigest()) for row in expected
    ]
    for row, doc in zip(results[queries.line_quality], docs):
        assert reference_line_metrics(doc["text"]).items() <= row.asDict().items()


def test_copies_share_a_class(results, docs):
    classes = {
        (doc["text"], row.component_id)
        for row, doc in zip(results[queries.near_duplicate_documents], docs)
    }
    assert (
        len({component for _, component in classes})
        < len(classes)
        == len({doc["text"] for doc in docs})
    )


def test_token_digests_equal_those_of_the_library(results, docs):
    by_word, by_byte = (
        Tokenizer.from_file(queries.get_tokenizer_path(name))
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )
    for row, doc in zip(results[queries.token_round_trip], docs):
        ids = by_word.encode(doc["text"], add_special_tokens=False).ids
        contents = (
            np.array(ids, TOKEN_ID),
            by_word.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row[1:] == (
            len(ids),
            *(sha256(content).hexdigest() for content in contents),
        )

    tokens = {
        doc["doc_id"]: [*by_byte.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc in docs
    }
    filled = Counter()
    for piece in results[queries.packed_sequences]:
        ids = np.array(tokens[piece.doc_id], TOKEN_ID)
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
        filled[piece.sequence_id] += piece.length
    assert filled.total() == sum(map(len, tokens.values()))
    assert {filled[sequence] for sequence in range(len(filled) - 1)} == {1024}


def test_seed_spans_are_digested_in_order_and_kept_among_all(results, docs):
    kinds = ["email", "ip", "card", "phone"]
    for row, doc in zip(results[queries.personal_data], docs):
        seeds = sorted(
            reference_seed_matches(doc["text"]),
            key=lambda seed: (seed[1], kinds.index(seed[0])),
        )
        spelt = [":".join(map(str, seed)) for seed in seeds]
        assert row.base_sha256 == sha256(",".join(spelt).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(seed[0] == kind for seed in seeds) for kind in kinds
        ]
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(kinds))
        ] == spelt


def test_the_classifiers_are_right_on_held_out_documents(results, docs, sample_dir):
    quality = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scored = results[queries.quality_scores]
    identified = results[queries.document_languages]
    assert all(row.held_out == (get_hash_bucket(row, 3) == 1) for row in scored)
    assert all(row.held_out == (get_hash_bucket(row, 5) == 0) for row in identified)
    judged = [row for row in scored if row.held_out and row.doc_id in quality]
    assert np.mean([row.predicted == quality[row.doc_id] for row in judged]) > 0.97
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(identified, docs)
                if row.held_out
            ]
        )
        > 0.98
    )


def test_embedding_clusters_equal_plain_rounds(results, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    members, centroids = reference_kmeans(
        rows, KMeans(clusters=40, dimensions=64, rounds=5, seed=2)
    )
    inertias = [
        sum(distance for _, own, distance in members if own == cluster)
        for cluster in range(40)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = sorted(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    )
    assert results[queries.embedding_clusters] == expected


def test_page_texts_are_the_articles_and_the_rules_find_them_without_any_telling_markup(
    results, sample_dir
):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    unaided = []
    for row, page in zip(results[queries.page_texts], pages, strict=True):
        lines = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        paragraphs = [
            " ".join(unescape(line).split()) for line in lines if line.strip()
        ]
        assert row == (
            page["page_id"],
            page["url"],
            "\n\n".join(paragraphs),
            len(row.text),
        )
        unaided.append(
            kept(
                re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page["html"])
            )
            == paragraphs
        )
    assert np.mean(unaided) > 0.95


def test_the_spellings_of_the_documents_equal_those_from_all_edits(results, docs):
    runs = (
        run.encode().lower().decode()
        for doc in docs
        for run in re.findall("[A-Za-zÀ-ÿ]+", doc["text"])
    )
    assert results[document_spellings] == test_spelling.expected_rows(Counter(runs))

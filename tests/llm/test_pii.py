"""Tests for seed entity detection against reference regexes, and for bootstrapping new identifiers.

All addresses, numbers and keys in this file are synthetic test data.
"""

import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ringfence.llm.contexts import (
    hash_word_contexts,
    hash_patterns,
    extract_context_patterns,
)
from ringfence.llm.mentions import SEED_PATTERNS, find_mentions, without_mentions
from ringfence.llm.pii import (
    BootstrapSettings,
    extract_mentions,
    detect_pii,
    mask_text,
    score_graph,
    select_specific_patterns,
)
from tests.llm.corpus import documents, prose, force_key_salting, with_edge_case_rows

TEXT_FRAGMENTS = [
    *"a@.-_+ (é²٣\n07",
    "255",
    "256",
    "1.2.3",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 (555) 01",
    "000000",
]


def reference_seed_matches(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        products = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(extract_digits("".join(map(str, products)))) % 10 == 0

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    for kind, (pattern, is_valid) in rules_by_kind.items():
        yield from (
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_mentions_match_reference(text):
    seed_mentions = [
        mention[:3] for mention in find_mentions(text) if mention.kind in SEED_PATTERNS
    ]
    assert sorted(seed_mentions) == sorted(reference_seed_matches(text))


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "a.",
        "1.",
        "+1",
        "a@",
        "1 ",
        "a1-",
        "1.1.1.1 é",
        "id123456 ",
    ):
        list(find_mentions(fragment * 100_000 + "@ 7"))
    assert time.process_time() - start_time < 20


def test_bootstrapping_discovers_new_values_and_patterns(spark, monkeypatch):
    keys = [f"KX-{number}" for number in range(48_210, 48_216)]
    texts = [
        "é😀 mail a@example.org, host 10.0.0.255, not 10.0.0.256; card 4111-1111-1111-1111 and +4222222222222.",
        *(f"Reach me at user{number}@example.org" for number in range(40)),
        *(f"Reach me at {key}" for key in keys),
        *(f"My handle {key}" for key in keys),
        "My handle zz_99887766.",
        f"{prose(1, 20_000)} {keys[0]}",
        *(
            f"Order {number} shipped in 1999-2004, reach me at 2020-01-02"
            for number in range(700_100, 700_110)
        ),
        *["Invoice b@example.org"] * 20,
        "Invoice 55443322",
        "Order by card, or reach me at 4111111111111112",
    ]
    rows = with_edge_case_rows(texts)
    docs = documents(spark, rows, ["spans", "value", "finding"])

    def collect_masked_texts(bootstrap_settings):
        masked_docs = detect_pii(docs, bootstrap_settings).withColumn(
            "masked", mask_text(col("text"), col("spans"))
        )
        result = masked_docs.collect()
        assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
        return {row.text: row.masked for row in result if row.masked != row.text}

    masked_texts = collect_masked_texts(BootstrapSettings())
    assert (
        masked_texts[texts[0]]
        == "é😀 mail [EMAIL], host [IP], not 10.0.0.256; card [CARD] and [PHONE]."
    )
    assert masked_texts[f"Reach me at {keys[0]}"] == "Reach me at [IDENTIFIER]"
    assert masked_texts["My handle zz_99887766."] == "My handle [IDENTIFIER]."
    assert masked_texts.keys() == {
        text for text in texts if not text.startswith(("Order", "Invoice 5"))
    }
    force_key_salting(monkeypatch)
    assert masked_texts.keys() - collect_masked_texts(
        BootstrapSettings(rounds=1)
    ).keys() == {"My handle zz_99887766."}


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(documents(spark, [])).isEmpty()


def reference_context_patterns(text):
    """Yield the context patterns for every word in ``text``."""
    for word in re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+|[=:]", text):
        yield from extract_context_patterns(text[: word.start()], text[word.end() :])


def reference_confidence_scores(texts):
    """Return the confidence percentage for each detected value and each trusted pattern."""
    mentions = [mention for text in texts for mention in find_mentions(text)]
    net_counts, values_by_pattern = Counter(), defaultdict(set)
    for mention in mentions:
        for pattern in mention.patterns:
            net_counts[pattern] += 1
            values_by_pattern[pattern].add(mention.value)
    net_counts.subtract(
        pattern
        for text in texts
        for pattern in reference_context_patterns(without_mentions(text))
    )
    values_by_pattern = {
        pattern: values
        for pattern, values in values_by_pattern.items()
        if net_counts[pattern] >= 0
    }

    def get_initial_scores(*kinds):
        return {mention.value: 100 for mention in mentions if mention.kind in kinds}

    value_scores = get_initial_scores(*SEED_PATTERNS)
    previous_scores = None
    while value_scores != previous_scores:
        previous_scores, evidence_scores, pattern_scores = (
            dict(value_scores),
            value_scores | get_initial_scores("secret"),
            {},
        )
        for pattern, values in values_by_pattern.items():
            confidence = sum(evidence_scores.get(value, 0) for value in values) // (
                len(values) + 1
            )
            if confidence >= 60 and len(values & evidence_scores.keys()) >= 3:
                pattern_scores[pattern] = confidence
                for value in values - get_initial_scores("lookalike").keys():
                    value_scores[value] = max(
                        value_scores.get(value, 0), confidence * 95 // 100
                    )
    return value_scores, pattern_scores


def test_context_uses_whole_words_and_stops_at_line_break_or_next_mention():
    long_word = "É" * 100
    first, second = find_mentions(
        f'above\n{long_word.lower()} API_Key = "KX-48210", {long_word}: KX-48211\nbelow'
    )
    assert first.patterns == ["= _", "key = _", f"= _ {long_word}", f"_ {long_word} :"]
    assert second.patterns == [": _", f"{long_word} : _"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aAb7é😀_=:., \t\n\x00"), min_size=1, max_size=4))
def test_word_context_hashes_match_mention_pattern_hashes(texts):
    expected = hash_patterns(
        pa.array(
            [pattern for text in texts for pattern in reference_context_patterns(text)],
            pa.string(),
        )
    )
    assert sorted(np.concatenate(list(hash_word_contexts(pa.array(texts))))) == sorted(
        expected
    )


def test_graph_scores_converge_to_reference_fixed_point(spark):
    rng, n_hops = random.Random(0), 5
    texts = [f"ring0 user{number}@example.org" for number in range(2_500)]
    # The values at each hop are reachable from the seeds only through the previous hop.
    for hop in range(n_hops):
        keys = [
            f"K{hop}-{4_000 + number}" for number in range(4 ** (n_hops - hop) // 2)
        ]
        texts += [
            f"ring{context_id} {key}" for key in keys for context_id in (hop, hop + 1)
        ]
    sample_values = [
        "a@example.org",
        "b@example.org",
        "10.0.0.1",
        "4111111111111112",
        "250000",
        "K0-4000",
        "word",
        "ZZ-1234",
    ]
    texts += [
        " ".join(rng.choices([*"abcdef", "=", *sample_values], k=rng.randint(1, 6)))
        for _ in range(400)
    ]
    docs = documents(spark, enumerate(texts))
    mentions = extract_mentions(docs)
    score_dfs = score_graph(mentions, select_specific_patterns(docs, mentions))
    value_scores, pattern_scores = (
        {name: round(100 * confidence) for name, confidence in df.collect()}
        for df in score_dfs
    )
    assert (value_scores, pattern_scores) == reference_confidence_scores(texts)
    assert (
        value_scores["K0-4000"]
        > value_scores["K1-4000"]
        > value_scores["K2-4000"]
        > value_scores["K3-4000"]
    )


def test_masks_secrets_by_context_and_preserves_ordinary_numbers(spark, large_dir):
    digest = "0123456789abcdef" * 3
    non_pii_texts = [
        "A town of 250000 people.",
        "See the ISO-27001 standard.",
        "It rose to 1500000 in a week.",
        digest,
    ]
    extra_texts = [*non_pii_texts, 'token = "sk_live_51Hxq0"', "token = 250000"]
    corpus = spark.read.parquet(f"{large_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    result = detect_pii(
        corpus.union(documents(spark, enumerate(extra_texts, -len(extra_texts))))
    )
    rows = sorted(
        result.select(
            "doc_id", "text", mask_text(col("text"), col("spans")).alias("masked")
        ).collect()
    )
    assert [row.masked for row in rows[: len(extra_texts)]] == [
        *non_pii_texts,
        'token = "[IDENTIFIER]"',
        "token = [IDENTIFIER]",
    ]
    n_before, n_after = (
        sum(bool(re.search('(?i)token = "[0-9a-f]{40}"', row[i])) for row in rows)
        for i in (1, 2)
    )
    assert n_before > 100 and n_after <= n_before / 50

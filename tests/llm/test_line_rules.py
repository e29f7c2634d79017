"""Tests for line cleaning, using hand-written cases and a pure Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from ringfence.llm.line_rules import BOILERPLATE_PHRASES, RULE_NAMES, clean_lines
from tests.llm.corpus import documents, prose, with_edge_case_rows, words

MENU = "Home | News | Shop | Contact"
FOOTER = "Copyright the makers. All Rights Reserved."


def reference_line_metrics(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(len(token.decode()) for token in tokens),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aAbé😀#|  \n\t\r", k=rng.randrange(300)))
        for _ in range(80)
    ]
    half_repeated = " ".join([*(f"w{i}" for i in range(30)), *"abc" * 10])
    rows = with_edge_case_rows(
        [
            half_repeated,
            f"{half_repeated} a",
            "a a a",
            "a a a a",
            prose(1, 30_000),
            *random_texts,
        ]
    )
    result = clean_lines(
        documents(spark, rows, ["kept", "n_words", "fields", "col"])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        expected = reference_line_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert (
            row.kept is not None
            and not (row.kept and row.base_failed)
            and row.fields == "junk"
        )


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    body = prose(2, 60)
    texts = [
        body,
        f"{MENU}\n{body}\n\nA heading\n{FOOTER}\nBUY!! NOW!! CHEAP!!\n“He said so.” 1999",
        body
        + "".join(f"\n{MENU.replace(' |', f'{number} |')}" for number in range(20)),
        body.replace(" ", "*** "),
        prose(3, 49),
    ]
    clean, trimmed, menus, symbols, short = sorted(
        clean_lines(documents(spark, enumerate(texts))).collect()
    )
    assert (clean.clean_text, clean.lost_share, clean.kept) == (body, 0, True)
    assert (trimmed.clean_text, trimmed.kept) == (f"{body}\n\n“He said so.” 1999", True)
    assert (
        trimmed.n_navigation_lines,
        trimmed.n_boilerplate_lines,
        trimmed.n_punctuation_lines,
    ) == (1, 1, 2)
    assert (menus.clean_text, menus.base_failed, menus.kept) == (body, False, False)
    assert (symbols.clean_text, symbols.lost_share, symbols.kept) == (
        "",
        pytest.approx(1, abs=0.01),
        False,
    )
    assert (short.lost_share, short.kept) == (0, False)


def failed_rule(line):
    n_words = len(words(line))
    n_separators = sum(
        line[i - 1 : i + 2] in (" | ", " > ", " › ", " · ", " • ")
        for i in range(1, len(line))
    )
    n_noise_marks = sum(map(line.count, "#*$%&|<>")) + sum(
        len(marks) // 2 for marks in re.findall("[!?]+", line)
    )
    endings = [word.decode().rstrip("\"'”’»)]")[-1:] for word in words(line)]
    has_sentence_end = set(endings) & set(".!?…") or set(line) & set("。！？।؟۔")
    failures = {
        "navigation": 5 * n_separators > n_words,
        "boilerplate": len(line.encode()) <= 200
        and any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES),
        "punctuation": n_words
        and (not has_sentence_end or 2 * n_noise_marks > n_words),
    }
    return next((rule for rule, fails in failures.items() if fails), None)


def test_line_classification_matches_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"|›#.!?…。”)\t",
        "!!",
        " | ",
        "a.b",
        "Privacy POLICY",
        "x" * 90,
        *"\n\n",
        *[" ", "kaki "] * 9,
    ]
    texts = [
        prose(seed, 60) + "\n" + "".join(rng.choices(fragments, k=seed))
        for seed in range(300)
    ]
    result, case_counts = (
        clean_lines(documents(spark, with_edge_case_rows(texts))).collect(),
        Counter(),
    )
    for row in result:
        lines = (row.text or "").split("\n")
        rule_counts, removed_text = Counter(map(failed_rule, lines)), "".join(
            filter(failed_rule, lines)
        )
        assert [row[f"n_{rule}_lines"] for rule in RULE_NAMES] == [
            rule_counts[rule] for rule in RULE_NAMES
        ]
        assert row.clean_text == "\n".join(
            line for line in lines if not failed_rule(line)
        )
        assert row.kept == (
            not row.base_failed
            and 5 * len(removed_text.encode()) <= 2 * len(row.text.encode())
        )
        case_counts += rule_counts + Counter([row.kept])
    assert min(case_counts[case] for case in (*RULE_NAMES, True, False)) > 20


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    clean_lines(spark.read.parquet(f"{sample_dir}/documents.parquet")).filter(
        "kept"
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert clean_lines(documents(spark, [])).isEmpty()

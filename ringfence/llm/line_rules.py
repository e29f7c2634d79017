"""Line-level text cleaning: remove non-prose lines, then reject documents that lost too much content.

All logic uses built-in per-row expressions, so there is no shuffle and no Python on the executors.
Words are delimited by ASCII whitespace, and lines by ``\\n``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ringfence.llm.frames import bind_once, with_struct_fields

OTHER_WHITESPACE = "\t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# A period, question mark or exclamation mark at the end of a word, or a Chinese, Devanagari or Arabic one anywhere.
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟۔]"""
# Markup characters, and doubled exclamation or question marks.
NOISE_PATTERN = rf"{SYMBOL_PATTERN}|[!?][!?]"
# Separators between menu or breadcrumb items.
MENU_SEPARATOR_PATTERN = "[|>›·•](?<= .) "
# Lowercase phrases typical of legal footers, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)
RULE_NAMES = ("navigation", "boilerplate", "punctuation")
WINDOW_WORDS = 3
POSITION_MASK = (1 << 31) - 1
HASH_MASK = (1 << 63) - 1 - POSITION_MASK


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line and document filters. A value exactly at a threshold passes."""

    max_separators_per_word: float = 0.2
    max_noise_per_word: float = 0.5
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_bytes: int = 200
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each document.

    A line is removed by the first of these rules that it fails, and counted in ``n_<rule>_lines``:

    * navigation: it is a list of items delimited by menu separators;
    * boilerplate: it is short and contains a boilerplate phrase;
    * punctuation: it has no sentence terminator, or too many symbols or doubled punctuation marks.

    Blank lines are preserved. ``lost_share`` is the fraction of the text's bytes in removed lines.

    Metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once).
    ``base_failed`` flags text that is too short or too repetitive. A document is kept if it is not flagged and does
    not exceed ``max_lost_share``. Null or empty text gets zero for every metric and is not kept. Rows are evaluated
    independently, so null ids and duplicate rows need no special handling. Existing columns with the same names as
    the output columns are overwritten.
    """
    metrics = bind_once(
        coalesce("text", lit("")), lambda text: _compute_text_metrics(text, rules)
    )
    # Spark inlines a projection into every downstream use of its fields, but evaluates a generator's input once.
    metrics_df = with_struct_fields(docs, explode(array(metrics)))
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def _compute_text_metrics(text: Column, rules: LineRules) -> Column:
    def label_line(line: Column) -> Column:
        return struct(
            line.alias("text"), _first_failed_rule(line, rules).alias("failed")
        )

    # Splitting on a single literal character is several times faster than matching each word with a regex.
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), OTHER_WHITESPACE, text
    )
    return bind_once(
        transform(split(text, "\n"), label_line),
        lambda lines: bind_once(
            split(normalized, " "),
            lambda tokens: _aggregate_line_metrics(text, lines, tokens),
        ),
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """Return the name of the first rule that ``line`` fails, or null if it passes all of them."""

    def exceeds_ratio(n_matches: Column, max_per_word: float) -> Column:
        return (n_matches > 0) & (
            n_matches > max_per_word * regexp_count(line, lit(WORD_PATTERN))
        )

    phrases = lit(list(rules.boilerplate)).cast("array<string>")
    has_phrase = bind_once(
        lower(line),
        lambda lowered: exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    has_sentence = line.endswith(".") | line.rlike(SENTENCE_END_PATTERN)
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(
            exceeds_ratio(
                regexp_count(line, lit(MENU_SEPARATOR_PATTERN)),
                rules.max_separators_per_word,
            ),
            "navigation",
        )
        .when(
            (octet_length(line) <= rules.max_boilerplate_bytes) & has_phrase,
            "boilerplate",
        )
        .when(
            ~has_sentence
            | exceeds_ratio(
                regexp_count(line, lit(NOISE_PATTERN)), rules.max_noise_per_word
            ),
            "punctuation",
        )
    )


def _aggregate_line_metrics(text: Column, lines: Column, tokens: Column) -> Column:
    """Build the metrics struct for ``text`` from its labeled ``lines`` and whitespace-split ``tokens``."""

    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines["failed"], lambda failed_rule: failed_rule == rule))

    def build_metrics(words: Column, non_blank_lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(text) - (size(tokens) - 1),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
            **{f"n_{rule}_lines": count_failed_lines(rule) for rule in RULE_NAMES},
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            array_join(valid_lines, "\n").alias("clean_text"),
            zeroifnull(
                try_divide(octet_length(removed_text), octet_length(text))
            ).alias("lost_share"),
        )

    valid_lines = F.filter(lines, lambda line: line["failed"].isNull())["text"]
    removed_text = array_join(
        F.filter(lines, lambda line: line["failed"].isNotNull())["text"], ""
    )
    non_blank = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        array_remove(tokens, ""), lambda words: build_metrics(words, non_blank)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram's hash (high bits) and position (low bits) are packed into an integer, so a cheap sort finds the few
    candidate duplicates. Sorting the candidates by their text then rules out hash collisions.
    """

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(POSITION_MASK).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("words"),
            start.alias("start"),
        )

    n_ngrams = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    ngrams = arrays_zip(
        *(F.slice(words, offset + 1, n_ngrams) for offset in range(WINDOW_WORDS))
    )
    packed_keys = transform(
        ngrams,
        lambda ngram, start: xxhash64(ngram).bitwiseAND(HASH_MASK).bitwiseOR(start),
    )
    candidate_keys = _filter_adjacent_matches(
        packed_keys, lambda a, b: a.bitwiseXOR(b) <= POSITION_MASK
    )
    candidates = transform(array_distinct(candidate_keys), decode_ngram)
    starts = array_distinct(
        _filter_adjacent_matches(candidates, lambda a, b: a["words"] == b["words"])[
            "start"
        ]
    )
    positions = transform(
        starts, lambda start: array(*(start + offset for offset in range(WINDOW_WORDS)))
    )
    return size(array_distinct(flatten(positions)))


def _filter_adjacent_matches(
    items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``items`` and return those that match an adjacent item. An item matching on both sides appears twice."""

    def zip_with_next(sorted_items: Column) -> Column:
        return arrays_zip(
            sorted_items.alias("one"),
            F.slice(sorted_items, 2, size(sorted_items)).alias("other"),
        )

    pairs = F.filter(
        bind_once(sort_array(items), zip_with_next),
        lambda pair: is_match(pair["one"], pair["other"]),
    )
    return bind_once(pairs, lambda matches: concat(matches["one"], matches["other"]))

"""Small synthetic corpora and pure Python reference implementations of several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringfence.functions.constants import create_local_dataframe
from ringfence.llm import frames
from ringfence.operators import skew

SYLLABLES = {
    "aa": ("ka", "ki", "ku", "ta", "to", "na", "mi", "ro"),
    "bb": ("sch", "ung", "ver", "ein", "pf", "ö", "keit"),
    "cc": ("да", "ни", "ко", "сть", "ря", "бы"),
    "dd": ("ελ", "ος", "μα", "τη", "πρ", "ου"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "ÄÖÜ İstanbul ΟΔΥΣΣΕΥΣ straße é 😀😀 中文文本。",
    "no break    wide\x85 spaces\x1c\x00 and a null",
    "line\r\nline\r\n\nline\nline\n",
    "x" * 3_000,
]


def prose(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0 to ``texts`` and the edge cases, then add a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, prose(-1001, 70)),
        (None, prose(-1002, 70)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a three-partition DataFrame of IDs and texts, adding ``conflicting_columns`` with dummy values."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: lit("junk") for name in conflicting_columns})


def force_key_salting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch the skew thresholds so small tables use the salting code paths meant for large, skewed ones."""
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 60)
    for module in skew, frames:
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 0)


def words(text: str | None, lower: bool = True) -> list[bytes]:
    """Tokenize ``text`` into byte strings using ASCII whitespace and lowercasing rules."""
    data = (text or "").encode()
    return re.findall(rb"[^\x20\x09-\x0D]+", data.lower() if lower else data)


def find_connected_components(
    n_vertices: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each vertex."""
    components = [{vertex} for vertex in range(n_vertices)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for member in components[dst]:
                components[member] = components[src]
    return components


def min_non_null_id(ids: Iterable[Hashable]) -> int | None:
    """Return the smallest non-null ID, or ``None`` if there is none."""
    return min((value for value in ids if value is not None), default=None)

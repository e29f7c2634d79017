"""Surface-level text features that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ringfence.llm.arrays import (
    from_binary_array,
    offsets_to_segment_ids,
    run_offsets,
    segment_sums,
)
from ringfence.llm.texts import TokenizedTexts, split_words, window_hashes

# ASCII character classes. All remaining bytes fall into an extra "other" class.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t",
    "line_break": "\r\n",
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "symbol": "#*$%&=+^~_@\\",
    "separator": "|<>/",
    "bracket": "()[]{}\"'",
}
REPEAT_WIDTHS = (1, 2, 5)
FEATURE_NAMES = (
    *(f"{name}_share" for name in (*CHARACTER_CLASSES, "other")),
    *(f"repeated_{width}_words" for width in REPEAT_WIDTHS),
    "log_words",
    "shortness",
    "log_word_length",
)


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. All values are finite, even for empty texts."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    mean_word_length = segment_sums(words.lengths, words.offsets) / np.maximum(
        n_words, 1
    )
    repeat_ratios = [_repeated_ngram_ratio(words, width) for width in REPEAT_WIDTHS]
    length_features = [
        np.log1p(n_words),
        1 / np.sqrt(1 + n_words),
        np.log1p(mean_word_length),
    ]
    return np.column_stack(
        [np.sqrt(_char_class_ratios(texts)), *repeat_ratios, *length_features]
    )


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = from_binary_array(texts)
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes) / np.maximum(np.diff(offsets), 1)[:, None]


def _repeated_ngram_ratio(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that already occurred earlier in that text."""
    hashes, offsets = window_hashes(words, width)
    text_id_bits = len(offsets).bit_length()
    keys = np.sort(
        offsets_to_segment_ids(offsets).astype(np.uint64) << 64 - text_id_bits
        | hashes >> text_id_bits
    )
    n_distinct = np.diff(np.searchsorted(run_offsets(keys), offsets))
    return (np.diff(offsets) - n_distinct) / np.maximum(np.diff(offsets), 1)

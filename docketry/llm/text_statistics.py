"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
_MEMBERSHIP = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    *_BYTE_CLASSES,
    "commonest_word",
    "short_words",
    "repeated_lines",
    "variety",
    "size",
    "word_size",
)


def text_statistics(text: str) -> np.ndarray:
    """Compute one value for each entry in `STATISTICS`. The values are finite for any text."""
    data = text.encode()
    words = text.split()
    lines = text.split("\n")
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    byte_class_ratios = (
        _MEMBERSHIP
        @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        / max(len(data), 1)
    )
    return np.array(
        [
            *byte_class_ratios,
            max(word_counts.values(), default=1) / n_words,
            sum(count for word, count in word_counts.items() if len(word) <= 3)
            / n_words,
            1 - len(set(lines)) / len(lines),
            math.log1p(len(word_counts)) / math.log1p(n_words),
            math.log1p(len(data)),
            math.log1p(len(text) / n_words),
        ]
    )

"""Fingerprints from locally consistent parsing.

A text is cut into phrases, the phrases into longer phrases, and so on. Where to cut is decided by
deterministic coin tossing: each symbol gets a label from the lowest bit in which it differs from
the symbol before it, again on the labels until they are few, and a cut is made at each local
maximum. So a cut depends on a few neighbours only, never on the offset: inside equal
substrings the phrases, and their names, are equal wherever they stand.

A fingerprint keeps the smallest name in each of 64 classes of the phrases' names. The share of classes in which
two fingerprints agree estimates how many phrases the texts have in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Classes of names in a fingerprint, each kept as eight hexadecimal digits.
CLASSES = 64
#: Levels of phrases that are fingerprinted. Those of the first level (about 4 bytes) are common to most texts, so
#: each counts together with the two after it.
LEVELS = 3
#: Bytes of text parsed at a time; a longer text is parsed by itself.
AT_ONCE = 1 << 20
_EMPTY = np.uint32(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label of each symbol: the lowest bit in which it differs from the one before it, and its value there.

    Neighbours that differ get labels that differ. ``first`` marks where texts begin.
    """
    before = np.empty_like(symbols)
    before[1:] = symbols[:-1]
    before[first] = ~symbols[first]
    differ = symbols ^ before
    bit = np.bitwise_count((differ & (~differ + symbols.dtype.type(1))) - symbols.dtype.type(1))
    value = (symbols >> bit.astype(symbols.dtype)) & symbols.dtype.type(1)
    return (2 * bit + value.astype(np.uint8)).astype(np.uint8)


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Name of each phrase, from its symbols in order."""
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    return _mix(np.add.reduceat(_mix(symbols.astype(np.uint64) + _mix(place.astype(np.uint64) + np.uint64(1))), starts))


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts, and the places where texts begin among them."""
    begins = np.zeros(len(symbols), dtype=bool)
    begins[first] = True
    runs = np.flatnonzero(begins | np.append(True, symbols[1:] != symbols[:-1]))
    lengths = np.diff(runs, append=len(symbols))
    first, symbols = np.searchsorted(runs, first), symbols[runs]
    if (lengths > 1).any():  # a run of equal symbols becomes one symbol
        wide = symbols.astype(np.uint64)
        symbols = np.where(lengths > 1, _mix(wide ^ _mix(lengths.astype(np.uint64))), wide)
    labels = symbols
    for _ in range(3):
        labels = _toss(labels, first)
    left, right = np.full(len(labels), 255, np.uint8), np.full(len(labels), 255, np.uint8)
    left[1:], right[:-1] = labels[:-1], labels[1:]
    left[first] = 255
    right[first[1:] - 1] = 255
    cut = (labels > left) & (labels > right)
    cut[first] = True
    starts = np.flatnonzero(cut)
    return _named(symbols, starts), np.searchsorted(starts, first)


def _with_two_after(symbols: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Names of every three phrases in a row; past the end of a text stands 0."""
    names = np.zeros_like(symbols)
    for step in (2, 1, 0):
        after = np.zeros_like(symbols)
        inside = text[step:] == text[: len(text) - step]
        after[: len(text) - step][inside] = symbols[step:][inside]
        names = _mix(names + after)
    return names


def sketch_texts(texts: list[bytes]) -> np.ndarray:
    """Fingerprints of texts that are not empty, one row of ``CLASSES`` numbers each."""
    first = np.cumsum([0, *map(len, texts[:-1])])
    symbols = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sketch = np.full(len(texts) * CLASSES, _EMPTY)
    for level in range(LEVELS):
        symbols, first = _next_level(symbols, first)
        text = np.repeat(np.arange(len(texts)), np.diff(first, append=len(symbols)))
        names = symbols if level else _with_two_after(symbols, text)
        kept = np.minimum(names >> np.uint64(32), np.uint64(0xFFFFFFFE)).astype(np.uint32)
        np.minimum.at(sketch, text * CLASSES + (names % np.uint64(CLASSES)).astype(np.int64), kept)
    return sketch.reshape(-1, CLASSES)


def fingerprint_all(texts: list[str]) -> list[str]:
    """Fingerprint of each text as hexadecimal digits; an empty text has only the digit f."""
    found = ["f" * 8 * CLASSES] * len(texts)
    waiting: list[tuple[int, bytes]] = []
    size = 0
    for i, text in enumerate([*texts, None]):
        if text is None or size > AT_ONCE:
            if waiting:
                for (at, _), row in zip(waiting, sketch_texts([t for _, t in waiting])):
                    found[at] = row.astype(">u4").tobytes().hex()
            waiting, size = [], 0
        if text:
            waiting.append((i, text.encode("utf-8", "surrogatepass")))
            size += len(text)
    return found


@F.pandas_udf(T.StringType())
def phrase_fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text; NULL is read as the empty text. Equal texts have equal fingerprints."""
    return pd.Series(fingerprint_all(texts.fillna("").tolist()), index=texts.index)


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of phrases that two fingerprints' texts have in common: 1 for equal ones, 0 for none."""
    if one.empty:
        return pd.Series(dtype=float)
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), ">u4").reshape(-1, CLASSES) for x in (one, other))
    held = (a != _EMPTY) | (b != _EMPTY)
    jaccard = ((a == b) & held).sum(axis=1) / np.maximum(held.sum(axis=1), 1)
    return pd.Series(np.where(held.any(axis=1), 2 * jaccard / (1 + jaccard), 1.0), index=one.index)

"""Language-agnostic, document-level features for text quality classification."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.llm.batches import (
    factorize,
    flatten_strings,
    split_words,
    to_utf8_buffer,
)

CHARACTER_KINDS = (
    "letter",
    "capital",
    "digit",
    "space",
    "line_break",
    "sentence_mark",
    "exclamation",
    "other_punctuation",
    "symbol",
    "unprintable",
)

FEATURES = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "word_count",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "plain_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "mean_line_length",
    "repeated_line_share",
)

_KIND_BY_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "Z": "space",
    "P": "other_punctuation",
    "S": "symbol",
    "C": "unprintable",
}
_KIND_BY_CHARACTER = {
    "\n": "line_break",
    "�": "unprintable",
    **dict.fromkeys("\t\r", "space"),
    **dict.fromkeys(".,;:。、，", "sentence_mark"),
    **dict.fromkeys("!?¡¿", "exclamation"),
}

# Letters with at most one leading and one trailing punctuation character.
_PLAIN_WORD_PATTERN = r"^\pP?[\pL\pM'’-]+\pP?$"


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are 0 for null or empty text."""
    features = (
        _extract_character_features(texts)
        | _extract_word_features(texts)
        | _extract_line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _extract_character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    texts = texts.fill_null("")
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), "<i4"
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    kinds = np.zeros(distinct.max(initial=0) + 1, np.uint8)
    kinds[distinct] = [
        CHARACTER_KINDS.index(_classify_character(chr(cp))) for cp in distinct
    ]
    num_kinds = len(CHARACTER_KINDS)
    bins = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * num_kinds, lengths)
        + kinds[code_points]
    )
    counts = np.bincount(bins, minlength=len(texts) * num_kinds).reshape(-1, num_kinds)
    return {
        f"{kind}_share": _safe_divide(n, lengths)
        for kind, n in zip(CHARACTER_KINDS, counts.T)
    }


def _classify_character(character: str) -> str:
    if character.isupper():
        return "capital"
    return _KIND_BY_CHARACTER.get(
        character, _KIND_BY_CATEGORY[unicodedata.category(character)[0]]
    )


def _extract_word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    num_texts = len(texts)
    words, text_idx = split_words(texts)
    vocab, codes = factorize(words)
    lengths = pc.utf8_length(vocab).to_numpy()[codes]
    is_plain = pc.match_substring_regex(vocab, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )[codes]
    word_counts = np.bincount(text_idx, minlength=num_texts)
    repeats, max_frequency = _count_repeats(text_idx, codes, num_texts)

    bigram_idx = np.flatnonzero(text_idx[1:] == text_idx[:-1])
    first = codes[bigram_idx].astype(np.int64)
    second = codes[bigram_idx + 1]
    bigram_repeats, _ = _count_repeats(
        text_idx[bigram_idx], first * len(vocab) + second, num_texts
    )
    return {
        "word_count": word_counts,
        "mean_word_length": _safe_divide(
            np.bincount(text_idx, lengths, num_texts), word_counts
        ),
        "longest_word": _max_by_text(text_idx, lengths, num_texts),
        "short_word_share": _safe_divide(
            np.bincount(text_idx, lengths <= 3, num_texts), word_counts
        ),
        "plain_word_share": _safe_divide(
            np.bincount(text_idx, is_plain, num_texts), word_counts
        ),
        "repeated_word_share": _safe_divide(repeats, word_counts),
        "top_word_share": _safe_divide(max_frequency, word_counts),
        "stutter_share": _safe_divide(
            np.bincount(text_idx[bigram_idx], first == second, num_texts), word_counts
        ),
        "repeated_pair_share": _safe_divide(bigram_repeats, word_counts),
    }


def _extract_line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    num_texts = len(texts)
    lines, text_idx = flatten_strings(pc.split_pattern(texts, "\n"))
    line_counts = np.bincount(text_idx, minlength=num_texts)
    char_counts = np.bincount(text_idx, pc.utf8_length(lines).to_numpy(), num_texts)
    repeats, _ = _count_repeats(text_idx, factorize(lines)[1], num_texts)
    return {
        "mean_line_length": _safe_divide(char_counts, line_counts),
        "repeated_line_share": _safe_divide(repeats, line_counts),
    }


def _count_repeats(
    text_idx: np.ndarray, codes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count (excluding first occurrences) and max code frequency."""
    stride = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(text_idx * stride + codes, return_counts=True)
    return np.bincount(keys // stride, counts - 1, num_texts), _max_by_text(
        keys // stride, counts, num_texts
    )


def _max_by_text(
    text_idx: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    max_values = np.zeros(num_texts, values.dtype)
    np.maximum.at(max_values, text_idx, values)
    return max_values


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

"""Encode batches of text as token ids using a ``tokenizers`` vocabulary file."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linernotes.llm.batches import (
    WordCache,
    factorize,
    lengths_to_offsets,
    split_words,
    to_utf8_buffer,
    iter_text_slices,
)

_BYTES_PER_CALL = 4096
_SEPARATOR = " \x01 "
_PROBE_TEXT = " It's  a\ttest,\r\nnot 42 é\x0b.\x0c"
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """A tokenizer that is loaded on the driver and broadcast to executors.

    If the tokenizer discards whitespace, text is tokenized word by word, and only words missing
    from the worker's cache are encoded. Otherwise, each text is encoded in full.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        ids_by_word = [
            token for word in _PROBE_TEXT.split() for token in _ids(tokenizer, word)
        ]
        self._drops_white_space = ids_by_word == _ids(tokenizer, _PROBE_TEXT)
        self._separator_ids = _ids(tokenizer, _SEPARATOR)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._known = WordCache(spark, _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for null text)."""
        if not self._drops_white_space:
            ids_by_text = self._encode_each(texts.fill_null(""))
            return ids_by_text.flatten().to_numpy(), np.diff(
                ids_by_text.offsets.to_numpy()
            )
        words = split_words(texts.cast(pa.string()))
        distinct_words, codes = factorize(words.values)
        ids_by_word = self._known.look_up(distinct_words, self._encode_words).take(
            codes
        )
        text_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        return ids_by_word.flatten().to_numpy(), np.diff(
            ids_by_word.offsets.to_numpy()[text_offsets]
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        chunks = [
            self._encode_together(words[batch])
            for batch in iter_text_slices(words, _BYTES_PER_CALL)
        ]
        return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()

    def _encode_together(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in one call, falling back to one per word if the separator is ambiguous."""
        buffer, _ = to_utf8_buffer(pc.binary_replace_slice(words, 0, 0, _SEPARATOR))
        ids = np.array(_ids(self._tokenizer.value, buffer.decode()), np.uint32)
        is_separator = np.isin(ids, self._separator_ids)
        if is_separator.sum() != len(words):
            return self._encode_each(words)
        lengths = np.diff(np.flatnonzero(is_separator), append=len(ids)) - 1
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), ids[~is_separator]
        )

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        tokenizer = self._tokenizer.value
        return pa.array(
            [_ids(tokenizer, text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

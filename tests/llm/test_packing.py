import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linernotes.llm import jobs
from linernotes.llm.batches import WordCache
from linernotes.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from linernotes.llm.tables import tokenizer_file
from linernotes.llm.tokens import TextEncoder
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, prose, table, with_colliding_columns


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def check_sequence_lengths(pieces, max_length: int) -> list[int]:
    """Assert that pieces are contiguous and fit in max_length, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length
    return list(sequence_lengths.values())


def test_sample_is_fully_packed_with_low_padding(spark, sample, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_ids_by_doc = {
        r["doc_id"]: [*reference_token_ids(tokenizer, r["text"]), 2]
        for r in table(sample, "documents")
    }
    pieces = sorted(jobs.pack_sequences(spark, sample).collect())
    packed_counts = defaultdict(int)
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        packed_counts[piece.doc_id] += piece.length
        piece_token_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert np.mean(check_sequence_lengths(pieces, 4096)) > 0.95 * 4096


def test_each_placement_minimises_sum_of_squares():
    def sum_of_squares(fill_levels: list[int]) -> int:
        return sum(n * n for level, n in Counter(fill_levels).items() if 0 < level < 30)

    rng = random.Random(1)
    packer = SumOfSquaresPacker(30)
    fill_levels = []
    for _ in range(300):
        length, candidates = rng.randint(1, 30), [*fill_levels, 0]
        costs = {
            window: sum_of_squares(
                [*candidates[:window], level + length, *candidates[window + 1 :]]
            )
            for window, level in enumerate(candidates)
            if level + length <= 30
        }
        window, offset = packer.place(length)
        assert offset == candidates[window] and costs[window] == min(costs.values())
        fill_levels[window : window + 1] = [offset + length]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_text_encoding(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(spark, tokenizer_file(name))
    edge_cases = [*" \n\x0b\x1c\x85\xa0\u0301\x00\x01Σ", "'s", "<|endoftext|>"]
    text_strategy = st.lists(
        st.sampled_from(edge_cases) | st.text(max_size=4), max_size=12
    ).map("".join)

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.none() | text_strategy, max_size=6))
    def check_batch_encoding(texts):
        token_ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [reference_token_ids(tokenizer, text) for text in texts]
        assert counts.tolist() == list(
            map(len, expected)
        ) and token_ids.tolist() == sum(expected, [])

    check_batch_encoding()


def test_word_cache_evicts_oldest_entries_and_returns_correct_values(spark):
    cache = WordCache(spark, pa.string(), size=3)
    cache_misses = []

    def to_uppercase(words: pa.Array) -> pa.Array:
        cache_misses.append("".join(words.to_pylist()))
        return pc.utf8_upper(words)

    for letters in ("ab", "cba", "", "dc", "abcd"):
        result = cache.look_up(pa.array(list(letters), pa.string()), to_uppercase)
        assert result.to_pylist() == list(letters.upper())
    assert cache_misses == ["ab", "c", "", "d", "b"]


def test_edge_case_rows_are_packed_into_padded_sequences(spark, tokenizer_path):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 60_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, rows), "offset", "token_ids", "sequence_id"
    )
    pieces = pack_documents(docs, tokenizer_path, window=64, docs_per_stream=2)
    token_counts = Counter()
    for sequence in assemble_sequences(pieces, window=64, pad_id=70_000).collect():
        token_ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert token_ids[sequence.token_count :] == [70_000] * (
            64 - sum(sequence.piece_lengths)
        )
        token_counts.update(token_ids[: sequence.token_count])
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert token_counts == Counter(
        n for _, text in rows for n in [*reference_token_ids(tokenizer, text), 2]
    )


def test_packing_is_independent_of_partitioning(spark, tokenizer_path):
    docs = make_documents_df(spark, [prose(n, n % 40) for n in range(300)])
    single_partition_df, multi_partition_df = (
        pack_documents(
            docs.repartition(n), tokenizer_path, window=128, docs_per_stream=100
        )
        for n in (1, 7)
    )
    assert collect_tuples(single_partition_df) == collect_tuples(
        multi_partition_df
    ) and check_sequence_lengths(single_partition_df.collect(), 128)


def test_empty_input_produces_no_sequences(spark, tokenizer_path):
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), tokenizer_path)
        ).count()
        == 0
    )

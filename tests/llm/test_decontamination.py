import math
import random
from collections import Counter

import pytest
import regex
import xxhash

from linernotes.llm import jobs
from linernotes.llm.bloom import apply_bloom_filter
from linernotes.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_passages,
    join_on_hamming_distance,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, prose, table, with_colliding_columns


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).toDF("item_id", "text")


def shingles(text: str | None) -> list[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").upper())
    hashes = []
    for start in range(max(len(words) - 4, bool(words))):
        shingle_hash = 42
        for word in words[start : start + 5]:
            shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
        hashes.append(shingle_hash)
    return hashes


def brute_force_matches(texts: list, items: list, config: MatchConfig) -> list[tuple]:
    """Compare every window of every text with every benchmark item."""
    doc_freq = Counter(shingle for item in items for shingle in set(shingles(item)))

    def compute_weights(hashes) -> Counter:
        idf = {h: math.ceil(100 / (1 + math.log(doc_freq.get(h, 1)))) for h in hashes}
        return Counter({h: n * idf[h] for h, n in Counter(hashes).items()})

    def compute_simhash(weights: Counter) -> int:
        bit_weights = [
            sum(w for h, w in weights.items() if h >> bit & 1) for bit in range(64)
        ]
        return sum(
            1 << bit for bit in range(64) if 2 * bit_weights[bit] > weights.total()
        )

    best_matches = []
    for doc_id, doc_hashes in enumerate(map(shingles, texts)):
        for item_id, item_hashes in enumerate(map(shingles, items)):
            item_weights = compute_weights(item_hashes)
            matches = []
            for start in range(
                max(len(doc_hashes) - len(item_hashes), 0) + 1
                if doc_hashes and item_hashes
                else 0
            ):
                window_weights = compute_weights(
                    doc_hashes[start : start + len(item_hashes)]
                )
                similarity = (window_weights & item_weights).total() / (
                    window_weights | item_weights
                ).total()
                if similarity >= config.min_similarity:
                    distance = (
                        compute_simhash(window_weights) ^ compute_simhash(item_weights)
                    ).bit_count()
                    matches += [(-similarity, start, distance)] * (
                        distance <= config.radius
                    )
            if matches:
                neg_similarity, start, distance = min(matches)
                best_matches.append((doc_id, item_id, start, distance, -neg_similarity))
    return best_matches


def apply_random_edits(rng: random.Random, text: str) -> str:
    words = text.split()
    position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
    words[position : position + rng.randint(0, 3)] = ["changed"] * rng.randint(0, 2)
    return " ".join(words)


@pytest.mark.parametrize(
    "matching",
    [
        MatchConfig(),
        MatchConfig(skip_hopeless=False),
        MatchConfig(5, 0.5, radius=7, blocks=4),
    ],
)
def test_results_match_brute_force(spark, no_broadcast, matching):
    rng = random.Random(1)
    instruction = prose(99, 12)
    items = [prose(n, 8 + 9 * n) for n in range(8)] + [
        "la la la la la la la la",
        "two words",
        None,
    ]
    items += [f"{instruction} {prose(n, 15)}" for n in range(20, 23)]
    texts = [None, "", "?!", "Two, WORDS!", "two words more", "la " * 40, instruction]
    for n in range(60):
        padding = [
            prose(100 + n, rng.choice([0, 3, 30])),
            prose(200 + n, rng.choice([0, 30])),
        ]
        texts.append(
            f" {apply_random_edits(rng, rng.choice(items[:8] + items[11:]))} ".join(
                padding
            )
        )
    matches = find_benchmark_passages(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), matching
    )
    expected = brute_force_matches(texts, items, matching)
    assert collect_tuples(matches) == expected
    assert 10 < sum(similarity < 1 for *_, similarity in expected) < 60


def test_repeated_shingles_use_multiset_intersection(spark):
    rng = random.Random(2)
    items = [
        " ".join(rng.choices("ab", [5, 1], k=num_words))
        for num_words in (9, 14, 14, 25, 40)
    ]
    texts = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randint(1, 90))) for _ in range(30)
    ]
    config = MatchConfig(min_similarity=0.4)
    matches = find_benchmark_passages(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), config
    )
    expected = brute_force_matches(texts, items, config)
    assert collect_tuples(matches) == expected
    assert sum(similarity < 1 for *_, similarity in expected) > 30


def test_finds_long_item_in_every_document_at_varying_offsets(spark):
    item, padding = prose(1, 4000), prose(2, 1000)
    texts = [f"{'intro ' * (n % 3)}{padding} {item} {padding}" for n in range(150)]
    matches = find_benchmark_passages(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )
    assert collect_tuples(matches) == [(n, 0, 1000 + n % 3, 0, 1.0) for n in range(150)]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (9, 5), (17, 6)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    bits = [-(2**63), *(1 << bit for bit in range(63))]
    items = [(n, 1, rng.getrandbits(64) - 2**63) for n in range(10)]
    flip_masks = [sum(rng.sample(bits, radius - 1 + n % 3)) for n in range(600)]
    windows = [(n, 1, items[n % 10][2] ^ mask) for n, mask in enumerate(flip_masks)]
    matches = join_on_hamming_distance(
        spark.createDataFrame(windows, "window int, size int, fingerprint long"),
        spark.createDataFrame(items, "item int, size int, fingerprint long"),
        MatchConfig(radius=radius, blocks=blocks),
    )
    pairs = [
        (w, i, ((a ^ b) % 2**64).bit_count())
        for w, _, a in windows
        for i, _, b in items
    ]
    assert collect_tuples(matches, "window", "item", "distance") == [
        p for p in pairs if p[2] <= radius
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(1_000_000), spark.range(0, 1_000_000, 5), ["id"]
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 5 = 0)", "count_if(id % 5 > 0)"
    ).first()
    assert true_positives == 200_000 and false_positives < 800


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = [row["text"].upper() for row in table(sample, "benchmark")]
    expected = sorted(
        (row["doc_id"], any(item in row["text"].upper() for item in items))
        for row in table(sample, "documents")
    )
    assert (
        collect_tuples(
            jobs.flag_benchmark_leaks(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )


def test_drop_contaminated_handles_edge_cases_and_scans_long_texts_fully(spark):
    item, clean_text = prose(1, 30), prose(2, 30)
    clean_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
    ]
    contaminated_rows = [
        (1, item),
        (4, item),
        (4, item),
        (None, item),
        (5, f"{prose(3, 300_000)} {item}"),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, clean_rows + contaminated_rows),
        "item_id",
        "similarity",
    )
    items = with_colliding_columns(
        make_benchmark_df(spark, [(None, item), (7, item), (7, item), (8, "")])
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_tuples(clean_df, "doc_id", "text") == collect_tuples(
        make_documents_df(spark, clean_rows)
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [prose(n, 10 + n % 40) for n in range(400)]
    matches = find_benchmark_passages(
        make_documents_df(spark, ["\n".join(items)]), make_benchmark_df(spark, items)
    )
    assert collect_tuples(matches, "item_id", "similarity") == [
        (n, 1.0) for n in range(400)
    ]


def test_empty_inputs_produce_no_matches(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, ["some text"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_benchmark_passages(
            make_documents_df(spark, []), make_benchmark_df(spark, ["text"])
        ).count()
        == 0
    )

"""Tests for near-duplicate clustering, checked against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import pytest
from smeltery.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows


def brute_force_jaccard(texts: list, width: int, percent: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            merged_ids = {cluster_ids[left_id], cluster_ids[right_id]}
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingles), cluster_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate groups of incrementally edited texts, so many pairs are close to the threshold."""
    rng, texts = random.Random(seed), []
    for group_id in range(8):
        variants = [
            generate_words(rng.choice([6, 30, 60, 90]), group_id)
            + generate_words(rng.choice([0, 40]), 99)
        ]
        for _ in range(rng.choice([3, 20, 60])):
            edited = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randrange(2)] = generate_words(
                    1, rng.randrange(10**6)
                )
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "group_tokens"), [(5, 80, 600), (2, 90, 1)]
)
def test_clusters_match_brute_force_regardless_of_group_size(
    shuffling, width, percent, group_tokens
):
    long_text = " ".join(generate_words(60_000, 5))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB\n",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        *generate_near_duplicates(1),
    ]
    clusters_df = cluster_near_duplicates(
        documents(shuffling, enumerate(texts)), width, percent, group_tokens
    )
    assert_same_rows(clusters_df, brute_force_jaccard(texts, width, percent))


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words_a = generate_words(14, 1)
    words_b = generate_words(18, 2)
    rows = [
        (2, words_a),
        (1, words_a[:12]),
        (3, words_b),
        (4, words_b[:15]),
        (4, words_b[:15]),
        (None, words_a),
    ]
    docs_df = documents(
        spark,
        [*((doc_id, " ".join(words)) for doc_id, words in rows), (5, None), (6, None)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (5,), (6,), (None,)]
    )


def test_doc_id_with_two_texts_merges_both_clusters(spark):
    text_a, text_b = (" ".join(generate_words(count, count)) for count in (30, 40))
    docs_df = documents(
        spark, [(1, text_a), (2, text_b), (3, f"{text_a} end"), (3, text_b), (3, None)]
    )
    assert_same_rows(
        cluster_near_duplicates(docs_df), [(1, 26, 1), (2, 36, 1), (3, 36, 1)]
    )

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from pacemark.llm.mixing import Mixture, permute, allocate_capped_shares
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_documents,
    generate_documents,
)

SOURCE_WEIGHTS = {"a": 1, "b": 2, "c": 5, None: 1, "é": 1}


def split_words(text):
    return (text or "").encode().split()


def make_unique_word_documents():
    """Return documents in which every word is unique and prefixed with its source."""
    return [
        (n, " ".join(f"{s}.{n}.{i}" for i in range(len(split_words(t)))), s)
        for n, t, s in generate_documents(300, 90)
    ]


def test_excess_share_of_capped_source_is_redistributed():
    assert allocate_capped_shares(Fraction(150), [5, 2, 1, 0], [20, 80, 100, 9]) == [
        20,
        80,
        50,
        0,
    ]
    assert allocate_capped_shares(Fraction(80), [5, 2, 1], [100, 100, 0]) == [
        80 * 5 / 7,
        80 * 2 / 7,
        0,
    ]
    assert allocate_capped_shares(Fraction(500), [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or (first == second).mean() < 0.3


def test_mixture_meets_source_targets_within_epoch_limit(spark):
    docs = generate_documents(200) + generate_edge_case_documents()
    docs_df = create_df(spark, docs)
    mixture = Mixture(
        docs_df, SOURCE_WEIGHTS, scale=1.5, block_words=32, shard_blocks=50
    )
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    assert mixture.sources == ["", "a", "b", "c", "é", "\U0001f600", None]
    assert mixture.sizes == [sizes[source] for source in mixture.sources]
    assert sum(mixture.targets) == pytest.approx(1.5 * sizes.total())
    targets = dict(zip(mixture.sources, mixture.targets, strict=True))

    usage = mixture.usage().collect()
    assert to_multiset(row[:4] for row in usage) == to_multiset(
        (n, len(split_words(t)), sizes[s], targets[s]) for n, t, s in docs
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)

    mixed_df = mixture.documents()
    words_by_source = Counter()
    words_by_doc = Counter()
    assert mixed_df.dtypes == docs_df.dtypes
    for row in mixed_df.collect():
        words_by_source[row.source] += len(split_words(row.text))
        words_by_doc[row.doc_id] += len(split_words(row.text))
    assert words_by_source == Counter(
        {source: round(target) for source, target in targets.items()}
    )
    assert words_by_doc == sum(
        (Counter({row.doc_id: row.taken}) for row in usage), Counter()
    )


def test_blocks_are_full_and_words_repeat_only_after_source_is_exhausted(spark):
    docs = make_unique_word_documents()
    mixture = Mixture(
        create_df(spark, docs),
        SOURCE_WEIGHTS,
        scale=1.2,
        block_words=8,
        shard_blocks=100,
    )
    blocks = mixture.blocks().collect()
    assert sum(len(split_words(block.text)) != 8 for block in blocks) <= 2 * len(
        mixture.sources
    )

    word_counts = Counter(word for block in blocks for word in split_words(block.text))
    for source, size, target in zip(
        mixture.sources, mixture.sizes, mixture.targets, strict=True
    ):
        counts = [
            word_counts[word]
            for _, text, doc_source in docs
            if doc_source == source
            for word in split_words(text)
        ]
        assert sum(counts) == round(target) and max(counts) - min(counts) <= 1

    blocks_by_shard = defaultdict(list)
    for block in blocks:
        blocks_by_shard[block.shard].append(block)
    assert (
        sorted(blocks_by_shard) == list(range(len(blocks_by_shard)))
        and len(blocks_by_shard) > 16
    )
    assert all(
        sorted(block.slot for block in shard) == list(range(len(shard)))
        for shard in blocks_by_shard.values()
    )
    source_a_shares = [
        np.mean([block.text[0] == "a" for block in shard])
        for shard in blocks_by_shard.values()
    ]
    assert 0.02 < np.std(source_a_shares) < 0.12

    reordered_mixture = Mixture(
        create_df(spark, docs[::-1], partitions=1),
        SOURCE_WEIGHTS,
        scale=1.2,
        block_words=8,
        shard_blocks=100,
    )
    assert to_multiset(reordered_mixture.spans()) == to_multiset(mixture.spans())


@pytest.mark.parametrize("docs", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_produces_empty_mixture(spark, docs):
    mixture = Mixture(create_df(spark, docs), SOURCE_WEIGHTS)
    assert to_multiset(mixture.usage()) == to_multiset(
        (doc_id, 0, 0, 0.0, 0) for doc_id, _, _ in docs
    )
    assert mixture.documents().collect() == []

"""Tests for the Chosen Path similarity join against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import pytest

from lanewise.llm import (
    chosen_path,
    near_duplicates,
    prefix_filter,
    queries,
    statements,
)
from lanewise.llm.near_duplicates import (
    SimilarityJoin,
    drop_near_duplicates,
    mark_near_duplicates,
)
from tests.building import create_df, collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    create_corpus_views,
    create_documents_df,
    replace_random_words,
    generate_text,
    get_shingles,
    words_of,
)


def find_components_brute_force(
    texts: list[str], config: SimilarityJoin
) -> list[tuple[int, int]]:
    sets = [get_shingles(words_of(text), config.shingle_words) for text in texts]
    threshold = Fraction(str(config.threshold))
    component_ids = list(range(len(texts)))
    for a, b in combinations(component_ids, 2):
        if component_ids[a] != component_ids[b] and (overlap := len(sets[a] & sets[b])):
            if overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
                min_id, max_id = sorted((component_ids[a], component_ids[b]))
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return list(enumerate(component_ids))


def collect_star_clusters(
    spark, sets: list[set[int]], threshold: Fraction
) -> list[set[int]]:
    rows = [(i, i, len(shingles), list(shingles)) for i, shingles in enumerate(sets)]
    sets_df = create_df(
        spark,
        "set_id bigint, node bigint, n_shingles bigint, shingles array<bigint>",
        rows,
    )
    members_by_hub = defaultdict(set)
    for hub, set_id in prefix_filter.build_star_groups(sets_df, threshold).collect():
        members_by_hub[hub].add(set_id)
    assert all(hub in members for hub, members in members_by_hub.items())
    return list(members_by_hub.values())


def test_query_matches_reference_sql(spark, data_dir):
    corpus_dir = f"{data_dir}/sf0.01"
    result_df = queries.near_duplicates(spark, corpus_dir)
    expected = create_corpus_views(corpus_dir).sql(statements.NEAR_DUPLICATES)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def test_matches_brute_force_with_cluster_outliers_shared_passage_and_chain(
    spark, monkeypatch
):
    original = generate_text("crowd", 120)
    passage = generate_text("passage", 70)
    chain = [generate_text("chain", 120)]
    cluster = [
        replace_random_words(original, seed, 1 + seed % 4) for seed in range(300)
    ]
    outlier_neighbors = [
        replace_random_words(outlier, outlier, 1) for outlier in cluster[3:80:4]
    ]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *cluster,
        *outlier_neighbors,
        *chain,
        *(f"{passage} {generate_text(seed, 25)}" for seed in range(150)),
    ]

    config = SimilarityJoin(
        shingle_words=3, threshold=0.85, leaf_size=24, block_sets=32
    )
    outlier_tiles_spy = Mock(wraps=near_duplicates._stray_tiles)
    descend_spy = Mock(wraps=chosen_path._descend)
    monkeypatch.setattr(near_duplicates, "_stray_tiles", outlier_tiles_spy)
    monkeypatch.setattr(chosen_path, "_descend", descend_spy)
    marked_df = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)), config
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "component_id"
    ) == find_components_brute_force(texts, config)
    assert outlier_tiles_spy.called and descend_spy.call_count > 1


def test_sparse_cluster_preserves_connectivity_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    template = generate_text("template", 120)
    original = generate_text("original", 120)
    pages = [
        f"{template} {' '.join(f'p{page}w{i}' for i in range(12))}"
        for page in range(300)
    ]
    near_duplicate_pages = [f"{page} twin" for page in pages[:20]]
    variants = [replace_random_words(original, seed, 3) for seed in range(300)]
    texts = [*pages, *near_duplicate_pages, *variants, original]

    config = SimilarityJoin(
        shingle_words=3, threshold=0.85, leaf_size=64, block_sets=16, max_stray_blocks=2
    )
    outlier_tiles_spy = Mock(wraps=near_duplicates._stray_tiles)
    monkeypatch.setattr(near_duplicates, "_stray_tiles", outlier_tiles_spy)
    marked_df = mark_near_duplicates(
        create_documents_df(spark, enumerate(texts)), config
    )
    expected = find_components_brute_force(texts, config)
    assert (
        collect_sorted_rows(marked_df, "doc_id", "component_id") == expected
        and len(set(dict(expected).values())) == 301
    )
    assert outlier_tiles_spy.called
    assert all(
        call.args[0].where("stray_blocks > 2").isEmpty()
        for call in outlier_tiles_spy.call_args_list
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_star_clusters_cover_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(0)
    base_sets = (rng.sample(range(20), rng.randint(12, 20)) for _ in range(300))
    sets = [
        {*base_set, *rng.sample(range(20, 400), rng.randrange(6))}
        for base_set in base_sets
    ]
    sets += [set(range(1000, 1000 + size)) for size in threshold.as_integer_ratio()]
    clusters = collect_star_clusters(spark, sets, threshold)
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        {a, b}
        for (a, set_a), (b, set_b) in pairs
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    assert {300, 301} in similar_pairs and all(
        any(pair <= cluster for cluster in clusters) for pair in similar_pairs
    )


def test_star_clusters_exclude_sets_sharing_only_boilerplate(spark):
    sets = [
        {*range(100), *range(1000 * page, 1000 * page + 13 + page % 5)}
        for page in range(1, 500)
    ]
    assert collect_star_clusters(spark, [*sets, sets[0] | {-1}], Fraction(4, 5)) == [
        {0, 499}
    ]


def test_matches_pairs_at_threshold_but_not_below(spark):
    def make_pair(prefix: str, n_shared_shingles: int) -> list[str]:
        words = [f"{prefix}w{i}" for i in range(104)]
        return [" ".join(words), " ".join(words[: n_shared_shingles + 4])]

    texts = [
        text
        for pair_id in range(1000)
        for text in make_pair(f"p{pair_id}", 80 if pair_id < 800 else 79)
    ]
    marked_df = mark_near_duplicates(create_documents_df(spark, enumerate(texts)))
    dropped_rows = collect_sorted_rows(
        marked_df.where("not kept"), "doc_id", "component_id"
    )
    assert set(dropped_rows) <= {(doc_id, doc_id - 1) for doc_id in range(1, 1600, 2)}
    assert len(dropped_rows) >= 800 * SimilarityJoin().recall


def test_tree_count_increases_with_recall_and_depth():
    trees_needed = chosen_path.trees_needed
    assert (
        trees_needed(1.0, 0.99, 12)
        == 1
        < trees_needed(0.8, 0.9, 4)
        < trees_needed(0.8, 0.99, 4)
        < trees_needed(0.8, 0.99, 12)
    )
    with pytest.raises(ValueError, match="impossible"):
        SimilarityJoin(recall=1)


def test_handles_nulls_duplicates_and_extreme_text_lengths(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS"),
            (5, "two\tWORDS"),
            (6, "words two"),
        ],
        *[
            (None, "two words"),
            (None, "no id"),
            (7, "É"),
            (8, "é"),
            (8, "é"),
            (9, long_text),
            (10, replace_random_words(long_text, 0, 100)),
        ],
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    assert collect_sorted_rows(
        mark_near_duplicates(docs_df).selectExpr(
            "doc_id", "least(n_shingles, 9)", "component_id", "kept"
        )
    ) == [
        *[
            (None, 1, None, True),
            (None, 1, 4, False),
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
        ],
        *[
            (4, 1, 4, True),
            (5, 1, 4, False),
            (5, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
        ],
        *[(8, 1, 8, False), (8, 1, 8, True), (9, 9, 9, True), (10, 9, 9, False)],
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[i] for i in (8, 0, 1, 2, 3, 6, 9, 10, 12)
    ]

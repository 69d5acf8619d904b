"""Test the Jaccard join against brute force, plus its LSH forest and connected components."""

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from sensorlake.llm import jaccard_join as join_module
from sensorlake.llm import queries
from sensorlake.llm.components import connected_components
from sensorlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from sensorlake.llm.lsh_forest import LshForest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import settings, values


def brute_force_jaccard_join(rows):
    """Return (doc_id, class_id, n_links) for each (doc_id, text) row by comparing all pairs."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        }
    shingle_ids = {
        shingle: n for n, shingle in enumerate(set().union(*shingle_sets.values()))
    }
    shingle_sets = {
        doc_id: {shingle_ids[shingle] for shingle in shingles}
        for doc_id, shingles in shingle_sets.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    link_counts = Counter()
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingle_sets
    )


def replace_random_words(rng, words, num_edits):
    positions = rng.sample(range(len(words)), num_edits)
    return " ".join(
        str(rng.random()) if i in positions else word for i, word in enumerate(words)
    )


def test_matches_brute_force_on_clusters_chains_and_threshold_pairs(spark, either_plan):
    rng = random.Random(1)
    cluster_words = generate_words(rng, 200)
    chain_words = generate_words(rng, 400)
    texts = [
        replace_random_words(rng, cluster_words, rng.randint(0, 3)) for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 250, 10)]
    for _ in range(30):
        words = generate_words(rng, 104)
        texts += [" ".join(words), " ".join(words[:84]).upper(), "\n".join(words[21:])]
    rng.shuffle(texts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result_df = jaccard_join(
            make_documents_df(spark, texts), SimilarityConfig(block_texts=16)
        )
        assert values(
            result_df, "doc_id", "class_id", "n_links"
        ) == brute_force_jaccard_join(enumerate(texts))


def run_join_and_count_tile_rows(spark, texts):
    """Run the join with small blocks and return its result and the number of rows sent to tiles."""
    original_tiles = join_module._tiles
    row_counts = []

    def spy_tiles(*dfs):
        tiles_df = original_tiles(*dfs)
        row_counts.append(tiles_df.count())
        return tiles_df

    with mock.patch.object(join_module, "_tiles", spy_tiles):
        result_df = jaccard_join(
            make_documents_df(spark, texts), SimilarityConfig(block_texts=16)
        )
    return values(result_df, "doc_id", "class_id", "n_links"), sum(row_counts)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    rng = random.Random(4)
    base_words = generate_words(rng, 110)
    texts = [replace_random_words(rng, base_words, 1) for _ in range(3000)]
    result, tile_rows = run_join_and_count_tile_rows(spark, texts + texts[:500])
    assert result == [(doc_id, 0, 3499) for doc_id in range(3500)]
    assert tile_rows == 0


def test_outliers_near_cluster_core_have_exact_link_counts(spark):
    rng = random.Random(5)
    base_words = generate_words(rng, 200)
    texts = [
        replace_random_words(rng, base_words, rng.randint(1, 2)) for _ in range(400)
    ]
    texts += [
        replace_random_words(rng, base_words, num_edits)
        for num_edits in (3, 3, 4, 4, 5, 7, 12)
    ] * 2
    result, tile_rows = run_join_and_count_tile_rows(spark, texts)
    assert result == brute_force_jaccard_join(enumerate(texts))
    assert len({n_links for *_, n_links in result}) > 3
    assert 0 < tile_rows < 8 * len(texts)


def test_near_duplicate_classes_match_brute_force(spark, fleet_dir):
    docs_df = queries.read_table(spark, fleet_dir, "documents")
    expected = brute_force_jaccard_join(values(docs_df, "doc_id", "text"))
    assert any(n_links for *_, n_links in expected)
    assert values(queries.near_duplicate_classes(spark, fleet_dir)) == expected


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(2)
    long_doc_words = generate_words(rng, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        replace_random_words(rng, long_doc_words, 50),
        "a b",
        "a b",
        "A  b",
        "c",
        "c",
    ]
    ids = [*range(9), 9, 9, None, None, None]
    return with_conflicting_columns(make_documents_df(spark, texts, ids, None, None))


def test_assigns_classes_to_edge_case_rows(odd_docs):
    result = jaccard_join(odd_docs).toArrow()
    assert_columns_preserved(result)
    assert values(result, "doc_id", "class_id", "n_links") == [
        *[(None, None, 1)] * 2,
        (None, 9, 2),
        *[(doc_id, 0, 2) for doc_id in range(3)],
        *[(doc_id, doc_id, 0) for doc_id in range(3, 7)],
        (7, 7, 1),
        (8, 7, 1),
        *[(9, 9, 2)] * 2,
    ]


def test_deduplication_keeps_one_row_per_class(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df, "doc_id") == [
        (None,),
        (0,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
        (9,),
    ]


@pytest.mark.parametrize("texts", [[], ["only one"]])
def test_handles_empty_and_single_document_corpus(spark, texts):
    assert values(drop_near_duplicates(make_documents_df(spark, texts)), "text") == [
        (t,) for t in texts
    ]


def test_lsh_prefixes_are_shortened_for_target_recall_and_sparse_nodes():
    forest = LshForest(trees=4, depth=4, recall=0.9, min_depth=1, sparse_node=2)
    assert forest.recall_at(4, 0.8) < 0.9 < forest.recall_at(3, 0.8)
    dense_paths = ["01111", "01112", "01121", "01211"]
    paths = np.array(
        [list(map(int, p)) for p in ["00000", *dense_paths, "02111", "02999", "09999"]]
    )
    nodes, has_candidates = forest.shorten(paths.astype(np.uint16), 0.8)
    assert nodes[1] == nodes[2] and nodes[5] == nodes[6] and len(set(nodes)) == 6
    assert has_candidates[1:-1].tolist() == [True, True, False, False, True, True]


def test_rejects_unreachable_recall(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        jaccard_join(
            make_documents_df(spark, ["a"]),
            SimilarityConfig(0.1, forest=LshForest(trees=2)),
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 110)),
        (7, None),
        (50, 50),
    ]
    roots = values(connected_components(table(spark, edges, "a long, b long")))
    assert roots == [(v, 0) for v in range(1, 40)] + [
        (v, 100) for v in [*range(101, 110), 200]
    ]

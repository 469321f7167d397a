"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit
from feedworks.llm.jaccard_join import (
    JaccardJoinConfig,
    deduplicate_by_cluster,
    find_similarity_clusters,
)
from tests.brute_force import table
from tests.comparing import assert_rows_equal
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)


def expected_equivalence_classes(rows: list[tuple]) -> list[tuple]:
    def shingles(text: str | None) -> set:
        words = words_of(text)
        starts = range(max(len(words) - 4, 1))
        return (
            {hash(tuple(words[start : start + 5])) for start in starts}
            if words
            else {text or ""}
        )

    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) * 5 >= 4 * (len(a) + len(b) - overlap):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    ids_per_cluster = [
        {rows[member][0] for member in cluster} - {None} for cluster in clusters
    ]
    return [
        (row[0], min(doc_ids, default=None), len(cluster), degree)
        for row, doc_ids, cluster, degree in zip(
            rows, ids_per_cluster, clusters, degrees
        )
    ]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (1.0, 0.99)]
)
def test_banding_maximizes_rows_per_band_at_target_recall(threshold, recall):
    bands, rows = JaccardJoinConfig(threshold, recall=recall).banding()
    assert bands * rows <= 128 and 1 - (1 - threshold**rows) ** bands >= recall
    assert 1 - (1 - threshold ** (rows + 1)) ** (128 // (rows + 1)) < recall


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoinConfig(threshold=0.1, max_hashes=4).banding()


@pytest.mark.parametrize("tile_texts", [7, 400])
def test_dense_clusters_chains_and_threshold_boundary_match_brute_force(
    spark, tile_texts
):
    rng = random.Random(5)
    base = words_of(generate_text("crowd", 150))
    chain = words_of(generate_text(1, 900))
    dense_cluster = [
        [f"x{n}" if rng.random() < 0.01 else word for word in base] for n in range(120)
    ]
    sliding_windows = [chain[start : start + 100] for start in range(0, 400, 8)]
    boundary_cases = [chain[600:654], chain[600:644], chain[700:754], chain[700:743]]
    short_docs = [["a", "b"], ["A,", "B!"], ["b", "a"]]
    texts = list(
        map(" ".join, dense_cluster + sliding_windows + boundary_cases + short_docs)
    )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    docs = create_documents_df(spark, rows)
    config = JaccardJoinConfig(tile_texts=tile_texts)
    assert_rows_equal(
        find_similarity_clusters(docs, config), expected_equivalence_classes(rows)
    )
    cluster_ids = {
        (cluster_id,) for _, cluster_id, _, _ in expected_equivalence_classes(rows)
    }
    assert_rows_equal(
        deduplicate_by_cluster(docs, config).select("doc_id"), cluster_ids
    )


def test_near_identical_cluster_skips_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr("feedworks.llm.jaccard_join._verify_tiles", None)
    base = generate_text("tight", 300)
    docs = create_documents_df(
        spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(3000)]
    )
    assert_rows_equal(
        find_similarity_clusters(docs),
        [(doc_id, 0, 3000, 2999) for doc_id in range(3000)],
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows_equal(
        find_similarity_clusters(odd_docs), expected_equivalence_classes(EDGE_CASE_ROWS)
    )
    assert deduplicate_by_cluster(no_docs).isEmpty()


def test_deduplication_keeps_one_min_id_row_per_cluster_with_all_columns(odd_docs):
    near_duplicate_df = odd_docs.where("length(text) > 100000").withColumn(
        "text", expr("text || ' more'")
    )
    deduplicated_df = deduplicate_by_cluster(
        odd_docs.union(near_duplicate_df.withColumn("doc_id", lit(9)))
    )
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected_ids = [1, 3, 4, 5, None, 6, 6, -(2**63), 9]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "keeper"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )

"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are counted and collapsed into a single text.
2. Texts are shuffled by the band hashes of their MinHash signatures. Texts that share an LSH
   bucket are candidates.
3. Each candidate is compared with one of its buckets' leaders. Texts close enough to their leader
   to guarantee pairwise similarity form a core, whose pairs need no verification. This keeps the
   cost linear in the size of a tight group of near-duplicates.
4. Candidates are partitioned into tiles of bounded size. Each task takes one pair of tiles and
   verifies their candidate pairs against the full n-gram sets.
5. Tasks emit link counts and a spanning forest, whose connected components are the clusters.
   The pairs themselves are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from feedworks.llm.batches import (
    decode_texts,
    to_list_array,
    slice_batches,
    iter_text_slices,
)
from feedworks.llm.corpus import (
    digest,
    select_id_and_text,
    prepare_join_side,
    semi_join_by_row_key,
    row_key,
    temp_column_name,
    anti_join_by_row_key,
)
from feedworks.llm.hashing import RaggedArray, mix64, ngram_hashes, word_hashes
from feedworks.operators.components import label_connected_components
from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Settings for linking texts whose ``ngram``-word shingle sets reach ``threshold`` similarity.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below the threshold are never linked. A tile holds about
    ``tile_texts`` texts, or fewer long texts totalling ``tile_shingles`` n-grams; neither setting
    affects the result.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 128
    tile_texts: int = 400
    tile_shingles: int = 400_000

    def banding(self) -> tuple[int, int]:
        """Return the bands and rows per band that meet ``recall`` with the fewest false positives.

        More rows per band give a steeper S-curve but require more bands, so this picks the largest
        row count that fits within ``max_hashes``.
        """
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram > 0):
            raise ValueError(
                "Threshold and recall must be shares, and n-grams need a word."
            )
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = min(self.threshold**rows, self.recall)
            bands = (
                math.log1p(-self.recall) / math.log1p(-collision_prob)
                if collision_prob
                else math.inf
            )
            if bands <= self.max_hashes // rows:
                return math.ceil(bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def find_similarity_clusters(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

    ``n_links`` is the number of other rows similar to a row, including exact duplicates. A cluster
    is a connected component of linked rows, and ``class_id`` is its lowest document id.

    Words are case-insensitive runs of letters and digits. A text shorter than one n-gram gets a
    single shingle of all its words. A text with no words, such as an empty or null one, is linked
    only to its exact duplicates. All rows are returned, including those with null or duplicate ids.
    Empty input produces empty output.
    """
    # Triangle inequality: texts within half the maximum Jaccard distance of a leader match each other.
    clustered = _assign_clusters(
        docs, config, core_similarity=(1 + config.threshold) / 2
    )
    return clustered.select("doc_id", "class_id", "class_size", "n_links")


def deduplicate_by_cluster(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the lowest-id row of each ``find_similarity_clusters`` cluster, preserving all columns.

    Null ids sort last. Ties are broken by a hash of the text, then by the row's other values.
    """
    # Texts linked to the same leader belong to one cluster, regardless of their other links.
    clustered = _assign_clusters(docs, config, core_similarity=config.threshold)
    counts = materialize(clustered.groupBy("row_key", "keeper").count())
    is_representative = col("row_key") == col("keeper")
    is_duplicated = col("count") > 1
    unique_docs = anti_join_by_row_key(
        docs, counts.where(~is_representative | is_duplicated).select("row_key")
    )

    tied_docs = semi_join_by_row_key(
        docs, counts.where(is_representative & is_duplicated).select("row_key")
    )
    row = struct("*")
    row_col = temp_column_name("row")
    deduplicated = tied_docs.groupBy(row_key()).agg(
        min_by(row, to_json(row)).alias(row_col)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))


def _assign_clusters(
    docs: DataFrame, config: JaccardJoinConfig, core_similarity: float
) -> DataFrame:
    """Return each row's cluster, its ``row_key`` and the cluster representative's key (``keeper``)."""
    keyed_docs = select_id_and_text(docs).withColumn("row_key", row_key())
    bucketed_docs = materialize(
        _add_lsh_buckets(keyed_docs.withColumn("node", digest(col("text"))), config)
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "row_key")
    texts = materialize(
        bucketed_docs.groupBy("node").agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("least"),
            *(first(name).alias(name) for name in ("shingles", "buckets")),
        )
    )
    # From here on, each distinct text is represented by its lowest-id row.
    members = _get_bucket_members(texts.select("least.row_key", "shingles", "buckets"))
    texts = texts.drop("shingles", "buckets")
    candidates = _find_candidates(
        keyed_docs, texts.select("least.row_key", "node", "copies"), members, config
    )
    edges = _build_edges(
        candidates,
        _group_candidates(candidates, config, core_similarity),
        members,
        config,
    )
    labels = label_connected_components(
        edges.where("node != other").select("node", "other")
    )
    link_counts = edges.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    labelled = materialize(texts.join(labels, "node").join(link_counts, "node"))
    clusters = labelled.groupBy("label").agg(
        F.min("least").alias("first"), F.sum("copies").alias("size")
    )
    near_duplicates = lookup_join(labelled, clusters, ["label"]).drop("copies", "least")
    representative = coalesce("first", "least")
    assignments = texts.join(near_duplicates, "node", "left").select(
        "node",
        representative["doc_id"].alias("class_id"),
        representative["row_key"].alias("keeper"),
        coalesce("size", "copies").alias("class_size"),
        (col("copies") - 1 + coalesce("linked_rows", lit(0))).alias("n_links"),
    )
    return lookup_join(
        bucketed_docs.select("doc_id", "row_key", "node"), assignments, ["node"]
    )


def _add_lsh_buckets(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Replace each row's text with its shingle count (``shingles``) and LSH ``buckets``."""
    bands, rows = config.banding()

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = word_hashes(decode_texts(batch["text"]))
            shingles = ngram_hashes(words, config.ngram)
            columns = {name: batch[name] for name in ("doc_id", "row_key", "node")}
            columns["shingles"] = np.minimum(shingles.counts(), words.counts())
            columns["buckets"] = to_list_array(band_hashes(shingles, bands, rows))
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, row_key binary, node binary, shingles long, buckets array<long>"
    )
    return texts.mapInArrow(compute_buckets, schema)


def band_hashes(shingles: RaggedArray, bands: int, rows: int) -> np.ndarray:
    """Return one hash per text and band, combining the band index with its ``rows`` MinHash values."""
    values = (shingles.values >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = [
        np.minimum.reduceat(values * multiplier, shingles.offsets[:-1])
        for multiplier in multipliers
    ]
    hashes = mix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
    for row in np.reshape(minhashes, (rows, bands, -1)):
        hashes = mix64(hashes + row)
    return hashes.T.view(np.int64)


def _get_bucket_members(bucketed_texts: DataFrame) -> DataFrame:
    """Return the members of each multi-text ``bucket``, with its minimum hash rank as ``leader``."""
    non_empty_texts = bucketed_texts.where("shingles > 0")
    entries = non_empty_texts.select(
        "row_key", "shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(_hash_rank()).alias("leader"), count("*").alias("n")
    )
    return materialize(
        entries.join(prepare_join_side(buckets.where("n > 1").drop("n")), "bucket")
    )


def _hash_rank() -> Column:
    return shiftrightunsigned(xxhash64("row_key"), 2)


def _find_candidates(
    keyed_docs: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    config: JaccardJoinConfig,
) -> DataFrame:
    """Return each ``text`` that shares a bucket, with its minimum ``leader`` and tile ``load``."""
    load = greatest(
        F.max("shingles") / config.tile_shingles, lit(1 / config.tile_texts)
    )
    member_stats = members.groupBy("row_key").agg(
        F.min("leader").alias("leader"), load.alias("load")
    )
    candidates = keyed_docs.drop("doc_id").join(
        prepare_join_side(member_stats.join(representatives, "row_key")), "row_key"
    )
    return materialize(candidates.dropDuplicates(["row_key"]))


def _group_candidates(
    candidates: DataFrame, config: JaccardJoinConfig, core_similarity: float
) -> DataFrame:
    """Assign each candidate a ``group`` per leader: odd for the leader's core, even for the rest."""

    def compute_similarities(texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        pairs = zip(
            *(
                chain.from_iterable(iter_text_slices(side))
                for side in (texts, leader_texts)
            )
        )
        shingles = (ngram_hashes(word_hashes(pair), config.ngram) for pair in pairs)
        return pa.array(
            [jaccard_matrix(pair_shingles)[0, 1] for pair_shingles in shingles],
            pa.float64(),
        )

    ranked = candidates.select(
        _hash_rank().alias("leader"), col("text").alias("leading_text")
    )
    leaders = ranked.join(candidates.select("leader").distinct(), "leader")
    similarity = arrow_udf(compute_similarities, "double")("text", "leading_text")
    group = 2 * col("leader") + (similarity >= core_similarity).cast("int")
    with_leader_text = lookup_join(
        candidates, leaders.dropDuplicates(["leader"]), ["leader"]
    )
    return materialize(
        with_leader_text.select(
            "row_key", "node", "copies", "load", group.alias("group")
        )
    )


def _build_edges(
    candidates: DataFrame,
    grouped: DataFrame,
    members: DataFrame,
    config: JaccardJoinConfig,
) -> DataFrame:
    """Return edges from ``node`` to ``other`` in the same cluster, with partial ``linked_rows`` counts."""
    is_core = col("group") % 2 == 1
    group_stats = materialize(
        grouped.groupBy("group").agg(
            ceil(F.sum("load")).alias("tiles"),
            F.sum("copies").alias("rows"),
            F.min("node").alias("other"),
        )
    )
    with_group_stats = grouped.join(group_stats, "group")
    core_edges = with_group_stats.where(is_core).selectExpr(
        "node", "other", "rows - copies AS linked_rows"
    )

    buckets = members.join(grouped, "row_key").select("row_key", "bucket", "group")
    groups_by_bucket = buckets.groupBy("bucket").agg(collect_set("group").alias("met"))
    colliding_groups = array_distinct(flatten(collect_list("met")))
    partner_groups = (
        lookup_join(buckets, groups_by_bucket, ["bucket"])
        .groupBy("row_key", "group")
        .agg(explode(colliding_groups).alias("partner"))
        .where(~is_core | (col("group") != col("partner")))
        .drop("group")
    )
    tile_id = xxhash64("group", pmod(F.hash("row_key"), "tiles")).alias("tile")
    replicated_texts = (
        partner_groups.join(
            group_stats.selectExpr("group AS partner", "tiles"), "partner"
        )
        .join(with_group_stats.select("row_key", tile_id), "row_key")
        .join(candidates.select("row_key", "node", "copies", "text"), "row_key")
        .withColumn("number", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("pair", sort_array(array("tile", xxhash64("partner", "number"))))
        .selectExpr(
            "pair[0] AS low", "pair[1] AS high", "tile", "node", "copies", "text"
        )
    )

    def verify(tile_pair: pa.Table) -> pa.Table:
        return _verify_tiles(tile_pair, config)

    verified_edges = replicated_texts.groupBy("low", "high").applyInArrow(
        verify, core_edges.schema
    )
    return materialize(core_edges.where("linked_rows > 0").union(verified_edges))


def _verify_tiles(texts: pa.Table, config: JaccardJoinConfig) -> pa.Table:
    """Verify the candidates in one tile pair. Each text pair has one tile pair, so is counted once."""
    shingles = ngram_hashes(word_hashes(decode_texts(texts["text"])), config.ngram)
    is_candidate = np.zeros((len(texts), len(texts)), bool)
    for band in band_hashes(shingles, *config.banding()).T:
        is_candidate |= band[:, None] == band
    is_same_tile = texts["low"][0] == texts["high"][0]
    side = np.arange(len(texts)) if is_same_tile else texts["tile"].to_numpy()
    adjacency = (
        is_candidate
        & (side[:, None] != side)
        & (jaccard_matrix(shingles) >= config.threshold)
    )

    linked_indices = np.flatnonzero(adjacency.any(axis=1))
    return pa.table(
        {
            "node": texts["node"].take(linked_indices),
            "other": texts["node"].take(
                _label_connected_components(adjacency)[linked_indices]
            ),
            "linked_rows": adjacency[linked_indices] @ texts["copies"].to_numpy(),
        }
    )


def jaccard_matrix(shingles: RaggedArray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities for a few sets using incidence matrix products."""
    num_sets = len(shingles.counts())
    order = np.argsort(shingles.values, kind="stable")
    values = shingles.values[order]
    set_ids = shingles.owners()[order]
    is_new_value = np.concatenate([[True], values[1:] != values[:-1]])
    is_distinct = is_new_value | (np.diff(set_ids, prepend=-1) != 0)
    set_ids = set_ids[is_distinct]
    is_new_value = is_new_value[is_distinct]
    set_sizes = np.bincount(set_ids, minlength=num_sets)

    is_shared = ~(is_new_value & np.append(is_new_value[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_new_value[is_shared]) - 1
    split_points = np.flatnonzero(np.diff(columns // _SHINGLES_PER_PRODUCT)) + 1
    intersection_sizes = np.zeros((num_sets, num_sets))
    for chunk_set_ids, chunk_columns in zip(
        np.split(set_ids, split_points), np.split(columns, split_points)
    ):
        incidence = np.zeros((num_sets, _SHINGLES_PER_PRODUCT), np.float32)
        incidence[chunk_set_ids, chunk_columns % _SHINGLES_PER_PRODUCT] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, set_sizes)
    return intersection_sizes / (set_sizes[:, None] + set_sizes - intersection_sizes)


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]

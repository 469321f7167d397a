"""Similarity self-join: find all record pairs in a block whose names are within edit distance 2.

Small blocks are shuffled once and compared pairwise. That is quadratic, so large blocks generate
candidate pairs by joining on signatures instead. If the shorter name of a pair is split into n
segments, two edits can affect at most two of them, and the rest also appear in the longer name. The
text before the first edited segment is a common prefix, the text after the second is a common
suffix, and the text between them shifts by at most one character. Each choice of two segments thus
gives a signature, every true match shares at least one, and the edit distance is computed only for
names that share a signature.

More segments mean more signatures per name, but fewer false-positive candidates. Each block uses as
many segments as it needs for its signatures to be selective, so no pair ever has to be dropped.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    xxhash64,
)

from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize, materialize_with_count

MAX_EDIT_DISTANCE = 2
# For blocks of up to this many records, pairwise comparison is cheaper than a signature join.
SMALL_BLOCK_SIZE = 128
SEGMENT_COUNTS = (3, 6, 12, 20)
# A block uses more segments if its average signature is shared by more names than this.
MAX_NAMES_PER_SIGNATURE = 30
# Records with the same name are salted into tiles of about this size to spread pairs across tasks.
TILE_SIZE = 256

# (growth, shift) pairs: the length added by two edits, and the offset caused by the first edit.
_IDENTITY_ALIGNMENTS = [(0, 0)]
_ALIGNMENTS = [
    (growth, shift)
    for growth in range(MAX_EDIT_DISTANCE + 1)
    for shift in (-1, 0, 1)
    if abs(growth - shift) <= 1
]


def find_similar_pairs(
    df: DataFrame,
    id_col: str,
    name_col: str,
    block_col: str,
    max_names_per_signature: float = MAX_NAMES_PER_SIGNATURE,
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Find pairs of records in the same block whose names are within ``MAX_EDIT_DISTANCE``.

    Returns the smaller ID as ``id_col``, the larger as ``other_id``, ``block_col`` and ``edits``.
    """
    records_df = df.select(id_col, name_col, block_col).toDF("id", "name", "block")
    records_df = materialize(records_df.dropna())
    block_sizes_df = records_df.groupBy("block").count()
    large_blocks_df = materialize(
        block_sizes_df.where(col("count") > small_block).select("block")
    )
    small_block_records_df = lookup_join(records_df, large_blocks_df, ["block"], "anti")
    large_block_records_df = materialize(
        lookup_join(records_df, large_blocks_df, ["block"], "semi")
    )
    pairs_df = _match_all_pairs(small_block_records_df).unionByName(
        _match_by_signature(large_block_records_df, max_names_per_signature)
    )
    return pairs_df.select(
        least("id", "other_id").alias(id_col),
        greatest("id", "other_id").alias("other_id"),
        col("block").alias(block_col),
        "edits",
    )


def _match_all_pairs(records_df: DataFrame) -> DataFrame:
    """Return each similar pair once by comparing all records within each block."""
    # Rename columns only after the self-join, so that both sides reuse the same shuffle.
    return (
        records_df.alias("one")
        .join(records_df.alias("other"), "block")
        .where("one.name < other.name OR (one.name = other.name AND one.id < other.id)")
        .withColumn("edits", levenshtein("one.name", "other.name", MAX_EDIT_DISTANCE))
        .where("edits >= 0")
        .selectExpr("block", "edits", "one.id", "other.id AS other_id")
    )


def _match_by_signature(
    records_df: DataFrame, max_names_per_signature: float
) -> DataFrame:
    """Return each similar pair once by comparing only names that share a signature."""
    names_df = records_df.groupBy("block", "name").count()
    match_dfs = [
        _find_similar_names(group_df, num_segments).withColumn("namesakes", lit(1))
        for num_segments, group_df in _split_by_segment_count(
            names_df, max_names_per_signature
        )
    ] + [names_df.where("count > 1").selectExpr("block", "name", "name", "0", "count")]
    pairs_df = _expand_to_id_pairs(
        materialize(reduce(DataFrame.union, match_dfs)), records_df
    )
    return pairs_df.where("edits > 0 OR id < other_id")


def _expand_to_id_pairs(matches_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Expand each pair of matching names into all of its (``id``, ``other_id``) combinations.

    IDs are collected only for matched names. A name shared by several records also matches itself,
    and that match holds the record count in ``namesakes``.
    """
    left_df, right_df = (
        matches_df.select("block", name_col, "namesakes")
        for name_col in ("name", "other_name")
    )
    grouped_by_name = left_df.union(right_df).groupBy("block", "name")
    tile_counts_df = grouped_by_name.agg(
        ceil(F.max("namesakes") / TILE_SIZE).alias("tiles")
    )
    tile = pmod(xxhash64("id"), "tiles").alias("tile")
    grouped_by_tile = lookup_join(
        records_df, tile_counts_df, ["block", "name"], "inner"
    ).groupBy("block", "name", tile)
    tiles_df = materialize(grouped_by_tile.agg(collect_list("id").alias("ids")))
    other_tiles_df = tiles_df.toDF("block", "other_name", "other_tile", "other_ids")
    # The data is small before the explode, so AQE would otherwise coalesce it into one partition.
    num_partitions = int(
        records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        matches_df.join(tiles_df, ["block", "name"])
        .join(other_tiles_df, ["block", "other_name"])
        .repartition(
            num_partitions, "block", "name", "other_name", "tile", "other_tile"
        )
        .select("block", "edits", explode("ids").alias("id"), "other_ids")
        .select("block", "edits", "id", explode("other_ids").alias("other_id"))
    )


def _split_by_segment_count(
    names_df: DataFrame, max_names_per_signature: float
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each required segment count with the names from the blocks for which it is sufficient."""
    for num_segments in SEGMENT_COUNTS[:-1]:
        signature_counts_df = (
            _generate_signatures(names_df, num_segments, _IDENTITY_ALIGNMENTS)
            .groupBy("signature", "block")
            .count()
        )
        names_per_signature = F.sum(F.pow("count", 2)) / F.sum("count")
        blocks_df = signature_counts_df.groupBy("block").agg(
            (F.sum("count") / comb(num_segments, 2)).alias("names"),
            (names_per_signature > max_names_per_signature).alias("crowded"),
        )
        blocks_df, dense_block_count = materialize_with_count(
            blocks_df.where("names > 1"), col("crowded")
        )
        yield num_segments, lookup_join(
            names_df, blocks_df.where("NOT crowded"), ["block"], "inner"
        )
        if not dense_block_count:
            return
        names_df = lookup_join(
            names_df, blocks_df.where("crowded").select("block"), ["block"], "inner"
        )
    yield SEGMENT_COUNTS[-1], names_df


def _find_similar_names(names_df: DataFrame, num_segments: int) -> DataFrame:
    """Return the unique pairs of different names in a block that are within ``MAX_EDIT_DISTANCE``."""
    shorter_df = _generate_signatures(names_df, num_segments, _IDENTITY_ALIGNMENTS)
    longer_df = _generate_signatures(
        names_df, num_segments, _ALIGNMENTS
    ).withColumnRenamed("name", "other_name")
    return (
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
        shorter_df.join(longer_df.hint("merge"), ["signature", "block"])
        .where("(length(name), name) < (length(other_name), other_name)")
        .select("block", "name", "other_name")
        .withColumn("edits", levenshtein("name", "other_name", MAX_EDIT_DISTANCE))
        .where("edits >= 0")
        .distinct()
    )


def _generate_signatures(
    names_df: DataFrame, num_segments: int, alignments: list[tuple[int, int]]
) -> DataFrame:
    """For each name, generate the signatures of its possible pre-edit forms under ``alignments``."""
    original_length = "(length(name) - growth)"

    def build_substring_sql(start_segment: str, end_segment: str, offset: str) -> str:
        start, end = (
            f"int({original_length} * ({segment}) / {num_segments})"
            for segment in (start_segment, end_segment)
        )
        return f"substr(name, {start} + {offset} + 1, {end} - {start})"

    prefix = build_substring_sql("0", "first", "0")
    middle = build_substring_sql("first + 1", "second", "shift")
    suffix = build_substring_sql("second + 1", str(num_segments), "growth")
    signature = f"xxhash64({original_length}, first, second, {prefix}, {middle}, {suffix}) AS signature"
    exploded_df = names_df.select(
        "block", "name", inline(_signature_layouts(num_segments, alignments))
    )
    return exploded_df.selectExpr("block", "name", signature)


def _signature_layouts(num_segments: int, alignments: list[tuple[int, int]]) -> Column:
    """Return an array of every combination of two edited segments and an alignment.

    Adjacent segments have no text between them, so their shift is always 0.
    """
    layouts = {
        (first, second, growth, shift if second > first + 1 else 0)
        for first, second in combinations(range(num_segments), 2)
        for growth, shift in alignments
    }
    layouts_array = expr(f"array({', '.join(map(str, sorted(layouts)))})")
    return layouts_array.cast(
        "array<struct<first: int, second: int, growth: int, shift: int>>"
    )

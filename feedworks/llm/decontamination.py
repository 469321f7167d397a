"""Detect benchmark contamination in documents, including partial and reordered matches.

Documents and benchmark items are joined on seeds (shared word n-grams). Each pair that could reach
the threshold is aligned with greedy string tiling; its coverage is the fraction of the item's words
covered by tiles. A fixed-size Bloom filter drops nearly all document n-grams before the join, so
the corpus is scanned once and never shuffled, and the benchmark can be any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    isnotnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from feedworks.llm.batches import decode_texts, slice_batches
from feedworks.llm.corpus import (
    digest,
    select_id_and_text,
    join_document_results,
    row_key,
    text_or_empty,
    anti_join_by_row_key,
)
from feedworks.llm.hashing import ngram_hashes, word_hashes
from feedworks.llm.tiling import Tile, greedy_string_tiling
from feedworks.operators.joins import lookup_join
from feedworks.runtime import materialize

_BLOOM_FILTER_BITS = 1 << 26
_TILES_SCHEMA = "array<struct<item_start: int, text_start: long, length: int>>"


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for greedy string tiling and leak detection.

    Tiles are at least ``min_match`` words long. A pair is a leak if its coverage reaches
    ``min_coverage`` or, regardless of item length, a single tile reaches ``long_match`` words.
    Seeds found in more than ``stock_phrase_items`` items are treated as hot keys in the join,
    which does not affect the result.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 50
    stock_phrase_items: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.min_match <= self.long_match and 0 < self.min_coverage <= 1):
            raise ValueError(
                "Match lengths must be positive, and the coverage a share."
            )

    def is_leak(
        self, covered_words: Column, longest_match: Column, item_size: Column
    ) -> Column:
        return (covered_words / item_size >= self.min_coverage) | (
            longest_match >= self.long_match
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) leaked into it.

    The output columns are ``doc_id``, ``row_key``, ``item_id``, ``coverage`` and ``tiles``, with
    tile positions given as word offsets. Words are case-insensitive runs of letters and digits.
    Documents and items with fewer than ``min_match`` words, including null and empty ones, never
    match. Items are deduplicated by text, keeping the lowest id, and documents by id and text.
    """
    items = materialize(_tokenize_items(benchmark, config.min_match))
    item_seeds = materialize(_extract_item_seeds(items, config))
    doc_seeds = materialize(
        _extract_document_seeds(
            docs, _build_seed_bloom_filter(item_seeds), config.min_match
        )
    )
    primary_matches = materialize(doc_seeds.join(item_seeds.where("leads"), "seed"))
    secondary_matches = (
        primary_matches.select("row_key", "item")
        .distinct()
        .join(item_seeds.where("NOT leads"), "item")
        .join(doc_seeds, ["row_key", "seed"])
    )
    pairs = (
        primary_matches.unionByName(secondary_matches)
        .groupBy("row_key", "doc_id", "item", "size")
        .agg(sort_array(collect_set(struct("text_start", "item_start"))).alias("seeds"))
    )

    def compute_tiles(tokens: pa.Array, seeds: pa.Array) -> pa.Array:
        tiles_per_pair = (
            _tile_seeds(a.as_py(), b.as_py(), config.min_match)
            for a, b in zip(tokens, seeds)
        )
        fields = zip(Tile._fields, (pa.int32(), pa.int64(), pa.int32()))
        return pa.array(list(tiles_per_pair), pa.list_(pa.struct(fields)))

    max_covered_words = size("seeds") * config.min_match
    candidates = pairs.where(
        config.is_leak(max_covered_words, max_covered_words, col("size"))
    )
    # Mark the UDF nondeterministic so the optimizer does not run it for both filter and projection.
    tiles = arrow_udf(compute_tiles, _TILES_SCHEMA).asNondeterministic()(
        "tokens", "seeds"
    )
    covered_words = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    return (
        candidates.join(items.drop("seeds"), "item")
        .withColumn("tiles", tiles)
        .where(config.is_leak(covered_words, array_max("tiles.length"), col("size")))
        .withColumn("coverage", covered_words / col("size"))
        .select("doc_id", "row_key", "item_id", "coverage", "tiles")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of leaked items.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the leak with the highest coverage, with ties
    broken by lowest item id; they are null, 0 and 0 for a clean row. All rows are returned,
    including those with null or duplicate ids. If the benchmark is empty, every row is clean.
    """
    leak = struct(
        (-col("coverage")).alias("gap"), "item_id", size("tiles").alias("tiles")
    )
    leaks = find_leaks(docs, benchmark, config).groupBy("row_key")
    return join_document_results(
        docs, leaks.agg(F.min(leak).alias("best"), count("*").alias("n"))
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce(-col("best.gap"), lit(0.0)).alias("coverage"),
        coalesce("best.tiles", lit(0)).alias("n_tiles"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    return anti_join_by_row_key(
        docs, find_leaks(docs, benchmark, config).select("row_key").distinct()
    )


def _tokenize_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return the word hashes and seeds of each distinct text with at least ``min_match`` words."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = word_hashes(decode_texts(batch["text"]))
            columns = {"item": batch["item"], "item_id": batch["item_id"]}
            for name, hashes in (
                ("tokens", words),
                ("seeds", ngram_hashes(words, min_match)),
            ):
                columns[name] = pa.ListArray.from_arrays(
                    hashes.offsets, hashes.values.view("i8")
                )
            yield pa.record_batch(columns)

    distinct_texts = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    schema = "item binary, item_id long, tokens array<long>, seeds array<long>"
    items = distinct_texts.withColumn("item", digest(col("text"))).mapInArrow(
        tokenize, schema
    )
    return items.where(size("tokens") >= min_match)


def _extract_item_seeds(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Return each item's distinct seeds, with ``leads`` set on those that generate candidate pairs.

    A seed that is frequent in the benchmark is a hot key: it would pair every item containing it
    with every document containing it. Candidate generation can skip it when an item's frequent
    seeds alone cannot reach the leak threshold, since any leak must then share another seed too.
    """
    seed_positions = items.select(
        "item", size("tokens").alias("size"), posexplode("seeds").alias("start", "seed")
    )
    is_frequent = (count_distinct("item") > config.stock_phrase_items).alias("is_stock")
    flagged_seeds = lookup_join(
        seed_positions, seed_positions.groupBy("seed").agg(is_frequent), ["seed"]
    )
    seed_span = sequence("start", col("start") + (config.min_match - 1))
    frequent_positions = flatten(collect_list(when(col("is_stock"), seed_span)))
    covered_words = size(array_distinct(frequent_positions))
    item_flags = flagged_seeds.groupBy("item", "size").agg(
        config.is_leak(covered_words, covered_words, col("size")).alias(
            "is_mostly_stock"
        )
    )
    is_primary = (col("is_mostly_stock") | ~col("is_stock")).alias("leads")
    by_seed = flagged_seeds.join(item_flags, ["item", "size"]).groupBy(
        "item", "size", "seed", is_primary
    )
    return by_seed.agg(F.min("start").alias("item_start"))


def _build_seed_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of ``_BLOOM_FILTER_BITS`` bits, OR-ing 64-bit words in Spark."""
    bit_index = col("seed").bitwiseAND(_BLOOM_FILTER_BITS - 1)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    by_word = item_seeds.groupBy(shiftright(bit_index, 6).alias("word"))
    word_masks = by_word.agg(bit_or(mask).alias("mask")).toArrow()
    bitset = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return bitset


def _extract_document_seeds(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return the ``min_match``-word n-grams that pass the Bloom filter, with row keys and offsets."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ngrams = ngram_hashes(word_hashes(decode_texts(batch["text"])), min_match)
            seeds = ngrams.values.view(np.int64)
            bit_indices = seeds & (_BLOOM_FILTER_BITS - 1)
            hit_indices = np.flatnonzero(
                broadcast_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            row_indices = np.searchsorted(ngrams.offsets, hit_indices, side="right") - 1
            matches = batch.drop_columns("text").take(row_indices)
            matches = matches.append_column("seed", pa.array(seeds[hit_indices]))
            yield matches.append_column(
                "text_start", pa.array(hit_indices - ngrams.offsets[row_indices])
            )

    keyed_docs = select_id_and_text(docs).withColumn("row_key", row_key())
    return keyed_docs.mapInArrow(
        extract_seeds, "doc_id long, row_key binary, seed long, text_start long"
    )


def _tile_seeds(
    item_tokens: list[int], seeds: list[dict], min_match: int
) -> list[Tile]:
    """Run greedy string tiling on an item and a document reconstructed from their shared seeds.

    Only words covered by a seed can be part of a tile. Those words also occur in the item, so the
    document text does not have to be read again.
    """
    doc_tokens, positions = [None], [-1]
    for seed in seeds:
        start = seed["text_start"]
        next_position = positions[-1] + 1
        if start > next_position:
            doc_tokens.append(None)
            positions.append(start - 1)
        for offset in range(max(next_position - start, 0), min_match):
            doc_tokens.append(item_tokens[seed["item_start"] + offset])
            positions.append(start + offset)
    tiles = greedy_string_tiling(item_tokens, doc_tokens, min_match)
    return [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]

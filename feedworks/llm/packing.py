"""Hierarchical multi-length packing of documents into training sequences.

Each document is assigned to the shortest context-size tier that fits it. Tiers are packed longest
first, and unused space in long windows is filled from the shorter tiers. Sequences with the same
tier and similar attention cost are grouped into data-parallel training steps (based on Yao et al.,
"Hierarchical Balance Packing"). Documents are hash-partitioned into pools of a fixed target size
that are packed independently, so the number of pools grows with the corpus but their size does not.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedworks.llm.batches import slice_batches
from feedworks.llm.corpus import text_or_empty
from feedworks.llm.tokenizing import TOKEN_TYPE, tokenize

_TOKEN_BYTES = TOKEN_TYPE.itemsize
# Per-document overhead in a pool, excluding the text.
_ROW_BYTES = 64
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "rank": pa.int32(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class PackingPlan:
    """Packing settings: context sizes, number of data-parallel ``ranks`` and text bytes per pool.

    In each step, every rank gets sequences from one tier whose lengths sum to the longest tier.
    """

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    ranks: int = 8
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        is_increasing = (
            self.tiers
            and self.tiers[0] > 0
            and list(self.tiers) == sorted(set(self.tiers))
        )
        if not is_increasing or any(self.longest % tier for tier in self.tiers):
            raise ValueError("Tiers must rise, and each must divide the longest.")
        if self.ranks < 1 or self.pool_bytes < 1:
            raise ValueError("Ranks and the size of a pool must be positive.")

    @property
    def longest(self) -> int:
        return self.tiers[-1]

    def sequences_per_step(self, tier: int) -> int:
        return self.ranks * self.longest // tier


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    plan: PackingPlan = PackingPlan(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize the documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece, with its ``ids`` (see ``tokenize``), its ``start`` and ``length``
    within the ``doc_tokens`` of ``doc_id``, its ``offset`` in ``sequence_id``, and that sequence's
    ``tier``, ``step_id`` and ``rank``. Every sequence is exactly as long as its tier, except for
    at most one per pool.

    Null or empty text produces only the end id, and long text spans as many sequences as needed.
    Rows with null or duplicate ids are packed too. Ties are broken by id and then by tokens, so
    the result is independent of input partitioning. Empty input returns an empty DataFrame.
    """
    total_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _ROW_BYTES)).first()[0] or 0
    )
    num_pools = total_bytes // plan.pool_bytes + 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        for documents in _iter_pool_chunks(batches, 4 * plan.pool_bytes):
            for tier, sequences in _iter_steps(_pack_tiers(documents, plan), plan):
                yield _build_step_batch(
                    tier, sequences, next(step_ids), sequence_ids, plan.ranks
                )

    pool_id = pmod(F.hash("doc_id", "ids"), lit(num_pools))
    pooled_df = tokenize(docs, vocabulary_file, end_id, by_word).repartitionById(
        num_pools, pool_id
    )
    return pooled_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``offsets`` where attention resets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    group_cols = ["sequence_id", "tier", "step_id", "rank"]
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy(*group_cols)
        .agg(sorted_pieces)
        .select(
            *group_cols,
            col("pieces.offset").alias("offsets"),
            concatenated_ids.alias("ids")
        )
    )


class _Piece(NamedTuple):
    """A span of ``length`` tokens at ``start``. ``ids`` holds the whole document's tokens."""

    length: int
    start: int
    doc_id: int | None
    ids: bytes

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        remainder = self._replace(
            length=self.length - length, start=self.start + length
        )
        return self._replace(length=length), remainder


_PackedSequence = list[_Piece]


def _piece_length(piece: _Piece) -> int:
    return piece.length


def _iter_pool_chunks(
    batches: Iterable[pa.RecordBatch], max_size: int
) -> Iterator[list[_Piece]]:
    """Yield a pool's documents, in multiple chunks only if a duplicated row has skewed the pool."""
    documents, chunk_size = [], 0
    for batch in slice_batches(batches, "ids"):
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            documents.append(_Piece(len(ids) // _TOKEN_BYTES, 0, doc_id, ids))
            chunk_size += documents[-1].length + _ROW_BYTES
        if chunk_size > max_size:
            yield documents
            documents, chunk_size = [], 0
    yield documents


def _pack_tiers(
    documents: list[_Piece], plan: PackingPlan
) -> dict[int, list[_PackedSequence]]:
    """Assign documents to tiers and pack each tier, longest first."""
    sequences_by_tier = {tier: [] for tier in plan.tiers}
    pending = []
    for piece in sorted(documents, key=lambda doc: (str(doc.doc_id), doc.ids)):
        while piece.length > plan.longest:
            window, piece = piece.cut(plan.longest)
            sequences_by_tier[plan.longest].append([window])
        pending.append(piece)
    pending.sort(key=_piece_length)
    while pending:
        tier = plan.tiers[bisect_left(plan.tiers, pending[-1].length)]
        sequences_by_tier[tier].append(_fill_context_window(tier, pending))
    return sequences_by_tier


def _fill_context_window(capacity: int, pending: list[_Piece]) -> _PackedSequence:
    """Greedily take the longest pieces that fit, from the window's own tier and then shorter ones.

    If none fits, split the shortest to fill the window and put its remainder back in ``pending``.
    """
    sequence = []
    while capacity and pending:
        piece = pending.pop(
            max(bisect_right(pending, capacity, key=_piece_length) - 1, 0)
        )
        if piece.length > capacity:
            piece, remainder = piece.cut(capacity)
            insort(pending, remainder, key=_piece_length)
        sequence.append(piece)
        capacity -= piece.length
    return sequence


def _iter_steps(
    sequences_by_tier: dict[int, list[_PackedSequence]], plan: PackingPlan
) -> Iterator[tuple[int, list[_PackedSequence]]]:
    """Yield the tier and sequences of each step, grouping sequences of similar attention cost.

    Pieces left over after a shorter tier's last full step are repacked into the longest tier,
    so a pool has at most one incomplete step and one incomplete sequence.
    """
    leftover_pieces = []
    for tier in plan.tiers:
        sequences, step_size = sequences_by_tier[tier], plan.sequences_per_step(tier)
        if tier < plan.longest:
            num_tokens = sum(
                piece.length for sequence in sequences for piece in sequence
            )
            cutoff = num_tokens // (tier * step_size) * step_size
            leftover_pieces += (
                piece for sequence in sequences[cutoff:] for piece in sequence
            )
            sequences = sequences[:cutoff]
        else:
            leftover_pieces.sort(key=_piece_length)
            while leftover_pieces:
                sequences.append(_fill_context_window(tier, leftover_pieces))
        sequences.sort(key=lambda sequence: -sum(piece.length**2 for piece in sequence))
        for start in range(0, len(sequences), step_size):
            yield tier, sequences[start : start + step_size]


def _build_step_batch(
    tier: int,
    sequences: list[_PackedSequence],
    step_id: int,
    sequence_ids: Iterator[int],
    num_ranks: int,
) -> pa.RecordBatch:
    """Build a step's batch of pieces, assigning sequences in snake order to balance the ranks."""
    rows = []
    for index, sequence in enumerate(sequences):
        round_index, position = divmod(index, num_ranks)
        rank = num_ranks - 1 - position if round_index % 2 else position
        sequence_id, offset = next(sequence_ids), 0
        for length, start, doc_id, ids in sequence:
            piece_ids = ids[start * _TOKEN_BYTES : (start + length) * _TOKEN_BYTES]
            placement = (sequence_id, offset, tier, step_id, rank)
            rows.append(
                (doc_id, start, length, len(ids) // _TOKEN_BYTES, *placement, piece_ids)
            )
            offset += length
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

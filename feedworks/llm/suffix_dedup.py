"""Exact substring deduplication using a distributed merge sort of suffixes.

1. Sample the corpus to choose the range splitters and detect hot keys.
2. Each task sorts the sampled suffixes of its documents into bounded runs, partitions the runs at
   the splitters and front-codes each partition. Spark then shuffles them.
3. Merge each range with a loser tree. This yields its partition of a sparse suffix array and the
   longest common prefix (LCP) of adjacent suffixes, from which the duplicate spans are derived.
4. Join the spans back to their documents and remove them.

Matching always compares bytes; hashes are only used to sample suffixes and assign them to tasks.
"""

import math
import struct
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    size,
    sort_array,
    xxhash64,
)

from feedworks.llm.batches import slice_batches
from feedworks.llm.corpus import (
    KEY_BYTES,
    select_id_and_text,
    row_key,
    total_text_bytes,
)
from feedworks.llm.sorted_runs import RunEntry, decode_run, encode_run, merge_runs
from feedworks.llm.suffix_sampling import SuffixSampler, find_duplicate_extents

# Maximum number of suffixes sampled for the sort plan. This also bounds the broadcast size.
PLAN_SAMPLE_SIZE = 50_000
_SAMPLES_PER_RANGE = 50
_HOT_KEY_MIN_SAMPLES = 12
_ROWS_PER_BATCH = 10_000

# Struct formats: a location is (row key, anchor), and a span is (row key, start, end).
_LOCATION_FORMAT = f"<{KEY_BYTES}sI"
_LOCATION_BYTES = struct.calcsize(_LOCATION_FORMAT)
_SPAN_FORMAT = f"<{KEY_BYTES}sII"
# Sentinel location for a sample already identified as a duplicate within its own run.
_RESOLVED_LOCATION = bytes(_LOCATION_BYTES)

_Span = tuple[bytes, int, int]


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, run_bytes: int = 12 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and
    those within one document. Matches never cross document boundaries. Each task holds the suffixes
    of about ``run_bytes`` of text in memory.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start`` and exclusive ``end`` byte offsets) and the ``kept`` bytes, which may contain partial
    characters at span boundaries. Nothing is removed from null, empty or short texts. Null and
    duplicate ids are passed through, and duplicate rows count as separate occurrences. Empty input
    produces empty output.
    """
    if min_length < 1:
        raise ValueError("The length of a repeat must be positive.")
    texts = select_id_and_text(docs).select(
        "doc_id", row_key().alias("row_key"), col("text").cast("binary").alias("text")
    )
    spans = _find_duplicate_spans(
        texts.drop("doc_id"), _build_sort_plan(texts, min_length, run_bytes)
    )
    row_spans = spans.groupBy("row_key").agg(
        collect_set(F.struct("start", "end")).alias("spans")
    )
    joined = texts.join(
        row_spans.select("row_key", _merge_overlapping_spans("spans")),
        "row_key",
        "left",
    )
    removed = coalesce("removed", array())
    return joined.select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        arrow_udf(_remove_spans, "binary")("text", removed).alias("kept"),
    )


@dataclass(frozen=True)
class _SortPlan:
    """Assigns each suffix to the target partition that merges it.

    If the corpus needs more tasks than the sample can provide splitters for, each range is further
    hash-partitioned by key into ``lanes`` partitions.
    """

    sampler: SuffixSampler
    splitters: list[bytes]
    lanes: int
    run_size: int

    @property
    def targets(self) -> int:
        return (len(self.splitters) + 1) * self.lanes

    def target(self, suffix: bytes) -> int:
        key = self.sampler.key(suffix)
        return (
            bisect_right(self.splitters, key) * self.lanes
            + zlib.crc32(key) % self.lanes
        )


def _build_sort_plan(texts: DataFrame, min_length: int, run_bytes: int) -> _SortPlan:
    """Choose hot keys and splitters from a bounded sample. Neither affects the result."""
    sampler, total_bytes = SuffixSampler(min_length), total_text_bytes(texts)
    bytes_per_suffix = max(min_length * 7 // 16, 1)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = chain.from_iterable(
            batch["text"].to_pylist() for batch in slice_batches(batches)
        )
        samples = chain.from_iterable(map(sampler.samples, documents))
        return _to_record_batches(samples, ["anchor", "suffix", "before"])

    sample_table = (
        texts.select("text")
        .sample(
            min(1.0, PLAN_SAMPLE_SIZE * bytes_per_suffix / max(total_bytes, 1)), seed=0
        )
        .mapInArrow(sample_suffixes, "anchor long, suffix binary, before binary")
        .select("suffix", "before")
        .distinct()
        .orderBy(xxhash64("suffix", "before"))
        .limit(PLAN_SAMPLE_SIZE)
        .toArrow()
    )
    samples = set(
        zip(sample_table["suffix"].to_pylist(), sample_table["before"].to_pylist())
    )
    keys, hot_keys = [], set()
    while samples:
        counts = Counter(sampler.key(suffix) for suffix, _ in samples)
        new_hot_keys = {
            key
            for key in counts
            if counts[key] >= _HOT_KEY_MIN_SAMPLES and sampler.can_halve(key)
        }
        keys += (key for key in counts.elements() if key not in new_hot_keys)
        hot_keys |= new_hot_keys
        hot_samples = (
            sample for sample in samples if sampler.key(sample[0]) in new_hot_keys
        )
        samples = {
            half[1:] for sample in hot_samples for half in sampler.halves((0, *sample))
        }

    num_tasks = max(
        total_bytes // run_bytes, texts.sparkSession.sparkContext.defaultParallelism
    )
    stride = max(len(keys) // num_tasks, _SAMPLES_PER_RANGE)
    splitters = sorted(keys)[stride::stride]
    partitions_per_range = math.ceil(num_tasks / (len(splitters) + 1))
    sampler = SuffixSampler(min_length, frozenset(hot_keys))
    return _SortPlan(
        sampler,
        splitters,
        partitions_per_range,
        run_bytes // max(bytes_per_suffix, 128) + 1,
    )


def _find_duplicate_spans(texts: DataFrame, plan: _SortPlan) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    sampler = SuffixSampler(plan.sampler.length)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_sorted_runs(batches, plan)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _merge_runs_to_spans(batches, sampler), ["row_key", "start", "end"]
        )

    # Sort so that a task retried after executor loss produces the same run boundaries.
    sorted_texts = texts.sortWithinPartitions("row_key")
    runs = sorted_texts.mapInArrow(
        sort_partition, "target long, run binary, settled binary"
    )
    partitioned_runs = runs.repartitionById(plan.targets, col("target").cast("int"))
    return partitioned_runs.mapInArrow(
        merge_partition, "row_key binary, start long, end long"
    )


def _iter_sorted_runs(
    batches: Iterable[pa.RecordBatch], plan: _SortPlan
) -> Iterator[pa.RecordBatch]:
    samples = (
        (key, sample)
        for batch in slice_batches(batches)
        for key, text in zip(batch["row_key"].to_pylist(), batch["text"].to_pylist())
        for sample in plan.sampler.samples(text)
    )
    for first in samples:
        yield _build_sorted_run(chain([first], islice(samples, plan.run_size)), plan)


def _build_sorted_run(samples: Iterable[tuple], plan: _SortPlan) -> pa.RecordBatch:
    """Build one sorted run, split by target partition.

    A sample that occurs twice in the run is already a known duplicate. It is emitted only once, so
    that other runs can match against it, and its spans are distributed across the partitions. This
    prevents heavily duplicated text from skewing the shuffle.
    """
    locations, resolved_spans = {}, []
    for key, (anchor, suffix, left_context) in samples:
        location = struct.pack(_LOCATION_FORMAT, key, anchor)
        if (
            existing := locations.setdefault((suffix, left_context), location)
        ) is not location:
            locations[suffix, left_context] = _RESOLVED_LOCATION
            for duplicate in {existing, location} - {_RESOLVED_LOCATION}:
                resolved_spans.append(
                    struct.pack(
                        _SPAN_FORMAT,
                        *_decode_span(duplicate, len(left_context), len(suffix) - 1),
                    )
                )

    partitions = defaultdict(list)
    while locations:
        (suffix, left_context), location = locations.popitem()
        partitions[plan.target(suffix)].append((suffix, location + left_context))
    return pa.record_batch(
        {
            "target": list(partitions),
            "run": [encode_run(sorted(entries)) for entries in partitions.values()],
            "settled": [
                b"".join(resolved_spans[i :: len(partitions)])
                for i in range(len(partitions))
            ],
        }
    )


def _merge_runs_to_spans(
    batches: Iterable[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[_Span]:
    """Merge the runs of one partition and yield the duplicate spans of each key group."""
    runs = []
    for batch in batches:
        runs += map(decode_run, batch["run"].to_pylist())
        yield from struct.iter_unpack(
            _SPAN_FORMAT, b"".join(batch["settled"].to_pylist())
        )
    key_group, key_sizes = [], sampler.key_sizes
    for entry in merge_runs(runs):
        if entry[0] < key_sizes[entry[1][0]]:
            if len(key_group) > 1:
                yield from _iter_key_group_spans(key_group, sampler.length)
            key_group = []
        key_group.append(entry)
    yield from _iter_key_group_spans(key_group, sampler.length)


def _iter_key_group_spans(
    key_group: list[RunEntry], min_length: int
) -> Iterator[_Span]:
    left_contexts = [payload[_LOCATION_BYTES:] for _, _, payload in key_group]
    lcps = [lcp - 1 for lcp, _, _ in key_group]
    for index, (left_extent, right_extent) in find_duplicate_extents(
        left_contexts, lcps, min_length
    ).items():
        if (location := key_group[index][2][:_LOCATION_BYTES]) != _RESOLVED_LOCATION:
            yield _decode_span(location, left_extent, right_extent)


def _decode_span(location: bytes, left_extent: int, right_extent: int) -> _Span:
    key, anchor = struct.unpack(_LOCATION_FORMAT, location)
    return key, anchor - left_extent, anchor + right_extent


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(dict(zip(column_names, map(list, zip(*chunk)))))


def _merge_overlapping_spans(spans_col: str) -> Column:
    """Merge overlapping and adjacent spans into maximal spans.

    With starts and ends sorted independently, there is a gap wherever an end is less than the next
    start.
    """
    starts = sort_array(f"{spans_col}.start")
    ends = sort_array(f"{spans_col}.end")
    gaps = F.filter(
        arrays_zip(array_prepend(ends, -1).alias("end"), starts.alias("start")),
        lambda pair: pair["start"].isNull() | (pair["end"] < pair["start"]),
    )
    num_spans = size(gaps) - 1
    return arrays_zip(
        F.slice(gaps["start"], 1, num_spans).alias("start"),
        F.slice(gaps["end"], 2, num_spans).alias("end"),
    ).alias("removed")


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    cleaned_texts = (
        remove_from_text(text.as_py(), spans.as_py())
        for text, spans in zip(texts, removed)
    )
    return pa.array(cleaned_texts, pa.binary(), size=len(texts))

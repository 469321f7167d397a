"""Front coding and loser-tree merging of sorted string runs, using longest common prefixes (LCPs).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting".
"""

from array import array
from collections.abc import Iterator, Sequence

import zstandard

_COMPRESSION_LEVEL = 5

# (length of the LCP with the previous string, string, payload)
RunEntry = tuple[int, bytes, bytes]


def common_prefix(string: bytes, other: bytes, start: int = 0) -> int:
    """Return the LCP length, skipping the first ``start`` bytes, which are known to match."""
    end, stride = min(len(string), len(other)), 24
    while start < end:
        stop = min(start + stride, end)
        if (chunk := string[start:stop]) != (other_chunk := other[start:stop]):
            return (
                stop
                - (
                    (int.from_bytes(chunk) ^ int.from_bytes(other_chunk)).bit_length()
                    + 7
                )
                // 8
            )
        start, stride = stop, 4 * stride
    return end


def encode_run(items: Sequence[tuple[bytes, bytes]]) -> bytes:
    """Front-code sorted strings and compress them together with their payloads."""
    lengths = array("I", [len(items)])
    parts = []
    previous = b""
    for string, payload in items:
        lcp = common_prefix(previous, string)
        lengths.extend((lcp, len(payload), len(string) - lcp))
        parts += (payload, string[lcp:])
        previous = string
    return zstandard.compress(b"".join([lengths.tobytes(), *parts]), _COMPRESSION_LEVEL)


def decode_run(run: bytes) -> Iterator[RunEntry]:
    """Yield the entries of an encoded run, reusing the LCP lengths stored by front coding."""
    data = zstandard.decompress(run)
    lengths = array("I")
    lengths.frombytes(data[: lengths.itemsize])
    offset = (1 + 3 * lengths.pop()) * lengths.itemsize
    lengths.frombytes(data[lengths.itemsize : offset])
    string = b""
    for lcp, payload_size, suffix_size in zip(
        lengths[::3], lengths[1::3], lengths[2::3]
    ):
        suffix_start = offset + payload_size
        payload = data[offset:suffix_start]
        offset = suffix_start + suffix_size
        string = string[:lcp] + data[suffix_start:offset]
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge sorted runs with an LCP-aware loser tree that never recompares a known common prefix.

    Each run's head stores its LCP with the string it last lost to. Along the previous winner's
    path to the root, all LCPs are relative to that winner, so the head with the longer LCP sorts
    first. Bytes are compared only on a tie, starting at the end of the known prefix.
    """
    num_runs, sentinel = len(runs), (-1, b"", b"")
    if not num_runs:
        return
    lcps, strings, payloads = map(list, zip(*(next(run, sentinel) for run in runs)))

    def break_tie(candidate: int, other: int) -> tuple[int, int]:
        if lcps[candidate] >= 0:
            lcp = common_prefix(strings[candidate], strings[other], lcps[candidate])
            if strings[other][lcp : lcp + 1] < strings[candidate][lcp : lcp + 1]:
                candidate, other = other, candidate
            lcps[other] = lcp
        return candidate, other

    losers = [0] * num_runs
    winners = [*[0] * num_runs, *range(num_runs)]
    for node in range(num_runs - 1, 0, -1):
        candidate, other = sorted(
            winners[2 * node : 2 * node + 2], key=lambda run: -lcps[run]
        )
        is_tie = lcps[candidate] == lcps[other]
        winners[node], losers[node] = (
            break_tie(candidate, other) if is_tie else (candidate, other)
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        lcps[winner], strings[winner], payloads[winner] = next(runs[winner], sentinel)
        node = (num_runs + winner) >> 1
        while node:
            stored_loser = losers[node]
            if lcps[stored_loser] > lcps[winner]:
                winner, losers[node] = stored_loser, winner
            elif lcps[stored_loser] == lcps[winner]:
                winner, losers[node] = break_tie(winner, stored_loser)
            node >>= 1

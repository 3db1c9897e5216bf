"""NumPy helpers for 64-bit hashes and sorted runs."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets. Sorted hashes yield sorted bucket ids."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the runs in which no column changes."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.append(starts[1:], len(columns[0]))[: len(starts)]


def sort_by_hash_prefix(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the hashes by their leading bits, and the sorted prefixes.

    The index is packed into the low bits because a plain sort is three times as fast as ``argsort``.
    """
    index_bits = np.uint64(len(hashes).bit_length())
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    prefixes = packed >> index_bits
    packed ^= prefixes << index_bits
    return packed.view(np.int64), prefixes


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort``, optimised for uniformly distributed hashes."""
    order, _ = sort_by_hash_prefix(hashes)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices that map each input to them."""
    order = stable_argsort(hashes)
    sorted_hashes = hashes[order]
    is_first = change_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` present in ``sorted_keys``, and the index of each match in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. The last offset must equal ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])

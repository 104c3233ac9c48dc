"""NumPy helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import zstandard

# Below this many rows, a code per byte position costs more time than its bytes are worth.
_SMALL_ARRAY_ROWS = 256


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative label with the ascending indices at which it occurs."""
    # NumPy sorts narrow integers by radix, in linear time.
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, run_starts(labels[order]))[1:]:
        yield int(labels[indices[0]]), indices


def concatenated_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, end to end."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys in ascending order, then the sums of each of ``values`` by key."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(each[order], starts) for each in values),
    ]


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equally long arrays of 64-bit integers.

    Each byte position is coded by itself, so the unused high bytes of small numbers cost nothing.
    """
    planes = np.array(columns, "<i8", order="F").T.view(np.uint8).T
    if planes.shape[1] < _SMALL_ARRAY_ROWS:
        return zstandard.compress(planes.tobytes(), level=1)
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack_columns(packed: bytes, n_columns: int) -> list[np.ndarray]:
    """The arrays that ``pack_columns`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 * n_columns, -1
    )
    return list(np.ascontiguousarray(planes.T).view("<i8").T)

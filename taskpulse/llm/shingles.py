"""Hashed word shingles of texts, for use inside Arrow batches.

Words are runs of bytes other than ASCII white space, A-Z counting as a-z.  A
shingle is a run of ``size`` consecutive words; a text with fewer words is one
shingle, a text without words has none.  Shingles are compared by 64-bit
hashes, which differ for different shingles but for one chance in 2**64 a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


#: One odd factor for each place in a shingle, so that the order of words counts.
PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingle hashes of a UTF-8 text, ascending."""
    found = (text or b"").lower().split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    if not words.size:
        return words
    width = min(size, words.size)
    count = words.size - width + 1
    total = words[:count] * PLACE[0] + np.uint64(width)
    for k in range(1, width):
        total += words[k:k + count] * PLACE[k]
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()

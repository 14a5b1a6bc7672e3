"""Word shingles of whole texts as 64-bit hashes, computed on batches with numpy.

Words are maximal runs of bytes other than space and the control characters
9 to 13, after lower-casing A to Z. A text's set holds the hashes of its
distinct runs of `width` words; a shorter text gives one hash of all its words,
and a text without words gives the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in blocks of about this many bytes, which bounds the
#: memory of a task. A longer text makes a block of its own.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


_BYTE = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
_BYTE[_is_space(np.arange(256))] = 0


def _blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def word_hashes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    data = np.frombuffer(b" ".join(block) + b" ", dtype=np.uint8)
    space = _is_space(data)
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.cumsum([len(x) + 1 for x in block])
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    reach = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, reach)
    place = mix(np.arange(1, int(reach.max()) + 1, dtype=np.uint64)) | np.uint64(1)
    with np.errstate(over="ignore"):
        weighted = _BYTE[data[starts[0]:]] * place[within]
        return mix(np.add.reduceat(weighted, starts - starts[0])), bounds


def shingle_sets(texts: list[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    factor = mix(np.arange(100, 100 + width, dtype=np.uint64)) | np.uint64(1)
    for block in _blocks(texts):
        words, bounds = word_hashes(block)
        with np.errstate(over="ignore"):
            count = max(0, len(words) - width + 1)
            runs = np.zeros(count, np.uint64)
            for k in range(width):
                runs += words[k:k + count] * factor[k]
            runs = mix(runs)
            for first, last in zip(bounds[:-1], bounds[1:]):
                if last - first >= width:
                    yield np.unique(runs[first:last - width + 1])
                elif last > first:
                    n = last - first
                    yield mix(np.array([(words[first:last] * factor[:n]).sum() + np.uint64(n)], np.uint64))
                else:
                    yield np.empty(0, np.uint64)

"""Document fingerprints from content-defined chunks.

A gear hash runs over the text's bytes and depends on the last 32 of them alone. Where it
meets a mask, a chunk ends, so an insertion or a cut moves only the borders near it. Chunk
sizes are *normalised*: below the usual size a stricter mask must be met, above it a looser
one. A fingerprint lists each distinct chunk's digest with the number of bytes that such
chunks cover, and two fingerprints are as alike as the share of the smaller text's bytes
that the other one contains.
"""

from __future__ import annotations

import numpy as np
import xxhash

WINDOW = 32  # bytes that a 32-bit gear hash depends on
SMALLEST, USUAL, LARGEST = 32, 64, 255
STRICT, LOOSE = np.uint32(0xFF000000), np.uint32(0xF8000000)  # 1 border in 256 bytes, 1 in 32
_GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 1) for b in range(256)], np.uint32)
_SEGMENT = 1 << 20


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """The hash after each byte: the sum of the last 32 bytes' gears, each shifted by its age."""
    hashes, span = _GEAR[data], 1
    while span < WINDOW:
        older = hashes[:-span] << np.uint32(span)
        hashes = hashes.copy()
        hashes[span:] += older
        span *= 2
    return hashes


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; the last one ends with the text."""
    data, strict, loose = np.frombuffer(text, np.uint8), [], []
    for at in range(0, len(data), _SEGMENT):
        before = min(at, WINDOW - 1)
        hashes = _gear_hashes(data[at - before:at + _SEGMENT])[before:]
        open_at = np.flatnonzero((hashes & LOOSE) == 0)
        loose.append(open_at + at + 1)
        strict.append(open_at[(hashes[open_at] & STRICT) == 0] + at + 1)
    strict = [*np.concatenate(strict).tolist(), len(data)] if strict else []
    loose = [*np.concatenate(loose).tolist(), len(data)] if loose else []
    ends, start, i, j = [], 0, 0, 0
    while start < len(data):
        while strict[i] < start + SMALLEST and strict[i] < len(data):
            i += 1
        while loose[j] < start + USUAL and loose[j] < len(data):
            j += 1
        end = strict[i] if strict[i] < start + USUAL else loose[j]
        start = min(end, start + LARGEST, len(data))
        ends.append(start)
    return ends


def fingerprint(text: str | None) -> dict[int, int]:
    """Bytes covered by each distinct chunk digest of a whole text (null: empty, no chunks)."""
    data, covered, start = (text or "").encode(), {}, 0
    for end in chunk_ends(data):
        digest = xxhash.xxh32_intdigest(data[start:end])
        covered[digest] = covered.get(digest, 0) + end - start
        start = end
    return covered


def fingerprint_text(covered: dict[int, int]) -> str:
    """A fingerprint as text: ``digest*bytes`` in hexadecimal, by digest."""
    return " ".join([f"{digest:08x}*{n:x}" for digest, n in sorted(covered.items())])


def containment(a: dict[int, int], b: dict[int, int]) -> float:
    """Share, from 0 to 1, of the smaller text's bytes in chunks that both texts have.

    Two empty texts are equal: 1. An empty text and another have nothing in common: 0.
    """
    if not a or not b:
        return float(not a and not b)
    shared = sum(min(a[digest], b[digest]) for digest in a.keys() & b.keys())
    return shared / min(sum(a.values()), sum(b.values()))

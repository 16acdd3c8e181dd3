"""Fingerprints that embed edit distance into Hamming distance (the CGK embedding).

At each step, a random walk emits the character at its cursor, and a random bit keyed on the step
and that character decides whether the cursor advances (Chakraborty, Goldenberg and Koucky, STOC
2016). All texts share the same random bits, so two walks misaligned by an insertion eventually
resynchronize and then stay aligned. A fingerprint samples the steps of several such walks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, sequence, substring, xxhash64

_SYMBOLS = 256
_END_MARKER = 0
_STEPS_PER_BLOCK = 256
_MAX_WALK_LENGTH = 2**40
# A vectorized step costs about the same at any batch size, so batch up to this many texts.
_TEXTS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**24
_TEXTS_IN_CACHE = 1_024


@dataclass(frozen=True)
class EditEmbedding:
    """Samples ``bands`` bands of ``band_size`` steps, one byte each, from each of ``walks`` walks.

    More walks or bands improve recall, and larger bands reduce false positives.
    """

    walks: int = 4
    bands: int = 3
    band_size: int = 12
    seed: int = 0

    @property
    def size(self) -> int:
        return self.walks * self.bands * self.band_size

    def fingerprint(self, text: Column) -> Column:
        """Sample ``size`` bytes uniformly from a text of any length. Null and empty give zeros."""

        @arrow_udf("binary")
        def edit_fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in _rebatch_texts(batches):
                yield pa.array(map(bytes, self.embed(texts)), pa.binary())

        return edit_fingerprint(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching samples in two fingerprints.

        This estimates 1 - (Hamming distance between the walks / length of the longer walk).
        """

        def matches_at(pos: Column) -> Column:
            return substring(left, pos, 1) == substring(right, pos, 1)

        return (
            F.size(F.filter(sequence(lit(1), lit(self.size)), matches_at)) / self.size
        )

    def band_keys(self, fingerprint: Column) -> Column:
        """Return one hash per band. Texts that share a hash are near-duplicate candidates."""
        starts = range(1, self.size + 1, self.band_size)
        bands = ((lit(n), substring(fingerprint, n, self.band_size)) for n in starts)
        return array(*(xxhash64(*band) for band in bands))

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's samples, vectorizing the walks across all texts."""
        buffer, offsets = _build_byte_buffer(texts)
        schedule = self._schedule()
        samples = np.zeros((len(texts), self.walks, self.size // self.walks), np.uint8)
        active_rows = np.arange(len(texts))
        cursors = np.tile(offsets, (self.walks, 1))
        for block in count():
            is_active = (buffer[cursors] != _END_MARKER).any(axis=0)
            if not is_active.any():
                return samples.reshape(len(texts), self.size)
            active_rows = active_rows[is_active]
            cursors = cursors[:, is_active]
            steps = list(enumerate(self._coins(block), block * _STEPS_PER_BLOCK))
            for start in range(0, len(active_rows), _TEXTS_IN_CACHE):
                chunk = slice(start, start + _TEXTS_IN_CACHE)
                rows = active_rows[chunk]
                chunk_cursors = cursors[:, chunk].copy()
                # Each index holds the walk number in its high bytes and the symbol in its low byte.
                bit_indices = np.zeros(chunk_cursors.shape, "<i8")
                bit_indices += np.arange(self.walks)[:, None] * _SYMBOLS
                symbols = bit_indices.view(np.uint8)[:, :: bit_indices.itemsize]
                for step, advance_bits in steps:
                    symbols[...] = buffer.take(chunk_cursors, mode="clip")
                    for walk, sample in schedule.get(step, ()):
                        in_bounds = symbols[walk] != _END_MARKER
                        samples[rows[in_bounds], walk, sample] = symbols[
                            walk, in_bounds
                        ]
                    chunk_cursors += advance_bits.take(bit_indices, mode="clip").astype(
                        chunk_cursors.dtype
                    )
                cursors[:, chunk] = chunk_cursors

    def _coins(self, block: int) -> np.ndarray:
        """Return a block's random cursor-advance bits, one per step, walk and symbol."""
        shape = (_STEPS_PER_BLOCK, self.walks * _SYMBOLS)
        random_bytes = np.random.default_rng([self.seed, 1, block]).bytes(
            math.prod(shape) // 8
        )
        advance_bits = np.unpackbits(np.frombuffer(random_bytes, np.uint8)).reshape(
            shape
        )
        advance_bits[:, _END_MARKER::_SYMBOLS] = 0
        return advance_bits

    def _schedule(self) -> dict[int, list[tuple[int, int]]]:
        """Map each step to the (walk, sample) slots it overwrites, using reservoir sampling.

        Step n replaces each sample with probability 1 / (n + 1). Samples are therefore uniform over
        a walk of any length, and two walks sample the same step as often as their lengths allow.
        """
        rng = np.random.default_rng([self.seed, 0])
        schedule = defaultdict(list)
        for slot in range(self.size):
            step = 0
            while step < _MAX_WALK_LENGTH:
                schedule[step].append(divmod(slot, self.size // self.walks))
                step = math.floor((step + 1) / (1 - rng.random()))
        return schedule


def _rebatch_texts(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    texts, num_bytes = [], 0
    for batch in batches:
        texts += batch.fill_null("").to_pylist()
        if (num_bytes := num_bytes + batch.nbytes) >= _BYTES_PER_BATCH or len(
            texts
        ) >= _TEXTS_PER_BATCH:
            yield texts
            texts, num_bytes = [], 0
    if texts:
        yield texts


def _build_byte_buffer(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pack the texts into one buffer and return it with their start offsets.

    Each character is hashed to a single byte, and each text is followed by an end marker.
    """
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    buffer = np.full(offsets[-1], _END_MARKER, np.uint8)
    for start, text in zip(offsets, texts):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        buffer[start : start + len(text)] = code_points % (_SYMBOLS - 1) + 1
    return buffer, offsets[:-1]

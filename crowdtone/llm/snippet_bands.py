"""MinHash LSH bands that match near-duplicates regardless of the absolute number of edits.

Walks are slow to realign after an edit, so walk-based bands lose recall as the edit count grows.
These bands depend only on the fraction of the text that was edited. Each combines the minimum
shingle hash (Broder, 1997) from the first, middle and last third of the text, so a single shared
passage rarely causes a band collision.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SNIPPETS_PER_BAND = 3
_SNIPPETS_PER_BLOCK = 32_768
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SnippetBands:
    """Computes ``bands`` LSH bands, each of three snippets (``snippet_size``-character shingles).

    More bands or shorter snippets improve recall at the cost of more false positives.
    """

    bands: int = 64
    snippet_size: int = 9
    seed: int = 0

    def band_keys(self, text: Column) -> Column:
        """Return one hash per band, computed over the full text. Null is treated as empty."""

        @arrow_udf("array<long>")
        def snippet_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                keys = self.keys(texts.fill_null("").to_pylist())
                yield pa.array(list(keys), pa.list_(pa.int64()))

        return snippet_bands(text)

    def keys(self, texts: Sequence[str]) -> np.ndarray:
        """Return a matrix of band hashes with one row per text."""
        rng = np.random.default_rng(self.seed)
        coeffs = (
            rng.integers(2**32, size=(_SNIPPETS_PER_BAND, self.bands), dtype=np.uint32)
            | 1
        )
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(texts), 1))
        for part_coeffs, parts in zip(coeffs, zip(*map(self._parts, texts))):
            keys *= _HASH_MULTIPLIER
            keys += self._smallest(parts, part_coeffs).T
        return keys.view(np.int64)

    def _parts(self, text: str) -> list[str]:
        """Split the text evenly by snippet count, padding so every part has at least one."""
        overlap = self.snippet_size - 1
        padded = text.ljust(overlap + _SNIPPETS_PER_BAND, "\0")
        part_size, remainder = divmod(len(padded) - overlap, _SNIPPETS_PER_BAND)
        bounds = [
            i * part_size + min(i, remainder) for i in range(_SNIPPETS_PER_BAND + 1)
        ]
        return [padded[start : end + overlap] for start, end in pairwise(bounds)]

    def _smallest(self, parts: Sequence[str], coeffs: np.ndarray) -> np.ndarray:
        """Return the MinHash of each part for each permutation coefficient in ``coeffs``.

        The parts are concatenated and processed in blocks that fit in the CPU cache.
        """
        overlap = self.snippet_size - 1
        joined = "".join(parts)
        bounds = np.cumsum([0, *map(len, parts)])
        min_hashes = np.full((len(coeffs), len(parts)), 2**32 - 1, np.uint32)
        for start in range(0, len(joined) - overlap, _SNIPPETS_PER_BLOCK):
            hashes = self._snippets(
                joined[start : start + _SNIPPETS_PER_BLOCK + overlap]
            )
            spans = (np.c_[bounds[:-1], bounds[1:] - overlap] - start).clip(
                0, len(hashes)
            )
            part_ids = np.flatnonzero(spans[:, 0] < spans[:, 1])
            offsets = spans[part_ids].ravel()
            permuted = np.zeros(len(hashes) + 1, np.uint32)
            block_mins = np.empty((len(coeffs), len(offsets)), np.uint32)
            for coeff, row in zip(coeffs, block_mins):
                np.multiply(hashes, coeff, out=permuted[:-1])
                np.minimum.reduceat(permuted, offsets, out=row)
            # Skip odd-indexed segments, which hold the snippets that span two parts.
            min_hashes[:, part_ids] = np.minimum(
                min_hashes[:, part_ids], block_mins[:, ::2]
            )
        return min_hashes

    def _snippets(self, text: str) -> np.ndarray:
        """Return the hash of every snippet in the text."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        hashes = np.zeros(len(text) - self.snippet_size + 1, np.uint64)
        for offset in range(self.snippet_size):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> 32).astype(np.uint32)

"""Compute shingle sets, 8-bit MinHash signatures and the index keys for those signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skyledger.llm.batches import split_words

# Only one byte of each minimum is kept (Li and König, "b-bit minwise hashing", 2010).
SYMBOL_BITS = 8
# A key packs a chunk's symbols into the low bits and the key's index into the high bits.
MAX_CHUNK_SYMBOLS = 6

_SHINGLES_PER_STEP = 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Texts match if their shingle Jaccard similarity is at least ``percent``.

    A signature is split into ``chunks``. By the pigeonhole principle, two signatures that differ in
    at most ``most_distance`` symbols have a chunk with at most ``chunk_errors`` differences
    (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
    The chunk length is the largest for which a pair with similarity exactly ``percent`` exceeds
    that distance with probability at most ``miss_probability``. The false negative rate drops
    sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 32
    chunk_errors: int = 1
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not self.chunk_symbols
        ):
            raise ValueError(f"no signature can serve {self}")

    @property
    def most_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def chunk_symbols(self) -> int:
        """The number of symbols per chunk, or 0 if no length satisfies ``miss_probability``."""
        p_mismatch = (1 - self.percent / 100) * (1 - 2**-SYMBOL_BITS)

        def meets_miss_probability(chunk_length: int) -> bool:
            n = chunk_length * self.chunks
            tail = range(self.most_distance + 1, n + 1)
            p_miss = sum(
                math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
                for k in tail
            )
            return p_miss <= self.miss_probability

        return max(
            filter(
                meets_miss_probability,
                range(self.chunk_errors + 1, MAX_CHUNK_SYMBOLS + 1),
            ),
            default=0,
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` has one shingle, and a text with no words has none.
        """
        tokenised = split_words(pc.ascii_lower(texts))
        vocabulary = tokenised.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            tokenised.codes
        ]
        for start, end in pairwise(tokenised.bounds.tolist()):
            width = max(1, min(self.shingle_words, end - start))
            shingles = hashes[start : end - width + 1]
            for offset in range(1, width):
                mixed = shingles * _GOLDEN_RATIO
                shingles = (mixed ^ (mixed >> 32)) + hashes[
                    start + offset : end - width + 1 + offset
                ]
            shingles = np.sort(shingles)
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature: the low byte of the minimum hash under each permutation."""
        hashes32 = (shingles ^ (shingles >> 32)).astype(np.uint32)
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_STEP):
            permuted = (
                hashes32[start : start + _SHINGLES_PER_STEP, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.astype(np.uint8).tobytes()

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's index keys, one per chunk and combination of masked symbols."""
        shifts = SYMBOL_BITS * np.arange(self.chunk_symbols)
        symbols = signatures.reshape(len(signatures), self.chunks, self.chunk_symbols)
        chunks = (symbols.astype(np.int64) << shifts).sum(axis=2)
        shift_combinations = combinations(shifts.tolist(), self.chunk_errors)
        masks = np.array(
            [
                ~sum(0xFF << shift for shift in masked_shifts)
                for masked_shifts in shift_combinations
            ]
        )
        keys = (chunks[:, :, None] & masks).reshape(
            len(signatures), self.chunks * len(masks)
        )
        return keys | (np.arange(keys.shape[1]) << (SYMBOL_BITS * MAX_CHUNK_SYMBOLS))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        num_permutations = self.chunks * self.chunk_symbols
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=num_permutations, dtype=np.uint32
            )
            | 1
        )


def to_symbol_matrix(signatures: list[bytes]) -> np.ndarray:
    """Stack one or more signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)

"""Word shingles and their b-bit MinHash signatures (Li and König, 2010), in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BITS = 24
_SHINGLES_PER_BATCH = 256

# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash and locality-sensitive hashing (LSH) for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has an 8 in a million chance of sharing no
    band, and about a 1 in a million chance of being pruned by the similarity estimate. Both false
    negative rates drop sharply as similarity increases.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        threshold: Minimum Jaccard similarity between the shingle sets of two near-duplicates.
        n_bands, band_rows: Texts are candidates if all ``band_rows`` MinHash values in a band match.
        bits: Number of low bits of each MinHash value stored in a signature: 1, 2, 4 or 8.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 64
    band_rows: int = 8
    bits: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_bands, self.band_rows) < 1:
            raise ValueError("shingle_words, n_bands and band_rows must be at least 1")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill 64-bit words"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]
        text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

        # ngram_hashes[n] holds the hash of the n-gram starting at each position.
        ngram_hashes = {1: word_hashes}
        for n in range(1, self.shingle_words):
            ngram_hashes[n + 1] = _splitmix64_finalize(
                _splitmix64_finalize(ngram_hashes[n][:-1]) + word_hashes[n:]
            )

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            n = min(max(end - start, 1), self.shingle_words)
            hashes = np.sort(ngram_hashes[n][start : end - n + 1])
            return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

        return [
            get_distinct_shingles(start, end)
            for start, end in pairwise(offsets.tolist())
        ]

    def minima(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash values: its minimum under each multiply-shift hash function."""
        hash_ids = np.arange(1, self.n_hashes + 1, dtype=np.uint64)
        multipliers = _splitmix64_finalize(
            _splitmix64_finalize(hash_ids) + np.uint64(self.seed)
        ).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            values = shingles.astype(np.uint32)[:, None] | np.uint32(1)
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                hashed = values[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(row, hashed.min(axis=0), out=row)
        return (min_hashes >> (32 - _HASH_BITS)).astype(np.uint64)

    def bands(self, min_hashes: np.ndarray) -> np.ndarray:
        """Hash each band's index and full-width MinHash values to a 64-bit LSH bucket."""
        buckets = _splitmix64_finalize(np.arange(self.n_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = _splitmix64_finalize(
                buckets + min_hashes[:, row :: self.band_rows]
            )
        return buckets.view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words."""
        low_bits = (min_hashes & np.uint64((1 << self.bits) - 1)).reshape(
            len(min_hashes), -1, 64 // self.bits
        )
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(low_bits << shifts, axis=2).view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each of ``others``, correcting for b-bit collisions."""
        diff_bits = (others ^ signature).view(np.uint64)
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.n_hashes
        )
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to get an exact comparison."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = (match_prob * (1 - match_prob) / self.n_hashes) ** 0.5 / (
            1 - collision_prob
        )
        return self.threshold - _MARGIN * std_error

    def are_similar(
        self, shingles: np.ndarray, others: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Check whether each of ``others`` meets the Jaccard threshold, using integer arithmetic."""
        sizes = np.array([len(other) for other in others])
        flattened = np.concatenate(others)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return n_shared * ratio.denominator >= ratio.numerator * (
            len(shingles) + sizes - n_shared
        )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

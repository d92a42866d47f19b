"""A vectorized cuckoo filter (Fan et al., CoNEXT 2014) for arrays of 64-bit hashes.

Each key is stored as a 16-bit tag (fingerprint) in one of two buckets. Either bucket index can be
derived from the other and the tag. There are no false negatives, and the false positive rate is
about 1 in 10,000.
"""

import numpy as np

BUCKET_SLOTS = 4
MAX_EVICTIONS = 500

_EMPTY_SLOT = 0
_TAG_DTYPE = np.dtype("<u2")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class FilterFullError(Exception):
    """An insert found no free slot. A key was lost, so rebuild the filter with more capacity."""


class CuckooFilter:
    """A probabilistic set that allows false positives and, unlike a Bloom filter, deletions."""

    def __init__(self, slots: bytes) -> None:
        self._slots = np.frombuffer(slots, _TAG_DTYPE).reshape(-1, BUCKET_SLOTS).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from the keys with a load factor of at most 50%."""
        num_buckets = 2 ** max((2 * len(keys) // BUCKET_SLOTS).bit_length(), 3)
        cuckoo_filter = cls(bytes(num_buckets * BUCKET_SLOTS * _TAG_DTYPE.itemsize))
        cuckoo_filter.insert(keys)
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the slots in the format that the constructor accepts."""
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        buckets, tags = self._place(keys)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, tags)]]
        )
        return (candidates == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys. If a bucket is full, one of its tags is evicted to its alternate bucket."""
        buckets, tags = self._place(keys)
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(tags):
                return
            targets, idx = np.unique(buckets, return_index=True)
            is_free = self._slots[targets] == _EMPTY_SLOT
            victim_slots = rng.integers(BUCKET_SLOTS, size=len(targets))
            slots = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim_slots)
            self._slots[targets, slots], tags[idx] = (
                tags[idx],
                self._slots[targets, slots],
            )
            buckets[idx] = self._other(targets, tags[idx])
            buckets = buckets[tags != _EMPTY_SLOT]
            tags = tags[tags != _EMPTY_SLOT]
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting an absent key may remove another key's tag."""
        buckets, tags = self._place(keys)
        # Each pass removes at most one tag per bucket; pending tags switch to their other bucket.
        for _ in range(2 * BUCKET_SLOTS):
            matches, slots = np.nonzero(self._slots[buckets] == tags[:, None])
            targets, idx = np.unique(buckets[matches], return_index=True)
            self._slots[targets, slots[idx]] = _EMPTY_SLOT
            buckets = np.delete(buckets, matches[idx])
            tags = np.delete(tags, matches[idx])
            buckets = self._other(buckets, tags)
        if len(tags):
            raise KeyError(f"{len(tags)} of the keys to delete are not in the filter")

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = keys.view(np.uint64)
        return bits % len(self._slots), np.maximum(bits >> 48, 1).astype(_TAG_DTYPE)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ ((tags * _GOLDEN_RATIO >> 32 | 1) % len(self._slots))

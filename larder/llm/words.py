"""Vectorised tokenisation and hashing of text batches within a task, operating on UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def chunks(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices of a batch to bound a task's memory use. A single text is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, ...]:
    """Wrap each text in `before` and `after`, and return the concatenated bytes and offsets."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    if before or after:
        texts = pc.binary_join_element_wise(before, texts, after, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uints(data: np.ndarray, width: int) -> np.ndarray:
    """Read the `width` bytes starting at each position as a little-endian unsigned integer."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"<u{width}", padded, strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Convert the ASCII bytes A to Z to lower case."""
    return data | (data - ord("A") < 26).view(np.uint8) * 32


class Words:
    """The words of a batch of texts, stored as byte ranges. Each text must end with a space."""

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        self.data = data
        self._inside = (data != 32) & (data - 9 > 4)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        data, offsets = to_bytes(texts, after=b" ")
        return cls(lower_ascii(data) if lower else data, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        blocks = sliding_uints(self.data, 8)
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        sums = blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        run_indices, block_indices = expand_run_lengths((lengths[long_words] - 1) // 8)
        word_indices = long_words[run_indices]
        byte_offsets = 8 * block_indices + 8
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & LOW_BYTE_MASKS[(lengths[word_indices] - byte_offsets).clip(0, 8)]
        )
        np.add.at(
            sums,
            word_indices,
            splitmix64(tail_blocks + byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
        )
        return splitmix64(sums + lengths.view(np.uint64) * HASH_MULTIPLIER)

    def to_arrow(self) -> pa.BinaryArray:
        return from_bytes(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def joined(self, mask: np.ndarray) -> pa.BinaryArray:
        """For each text, join the words selected by `mask` with single spaces."""
        by_text = to_list_array(
            lengths_to_offsets(mask)[self.offsets], self.to_arrow().filter(mask)
        )
        return pc.binary_join(by_text, b" ")


class RollingHashes:
    """Polynomial rolling hashes that hash any span of consecutive words in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        num_words = len(word_hashes)
        powers = np.full(num_words, HASH_MULTIPLIER, np.uint64).cumprod()
        self._inverses = np.full(
            num_words + 1, pow(HASH_MULTIPLIER, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return splitmix64(
            (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        )

    def sliding(self, length: int) -> np.ndarray:
        """Hash every window of `length` words, including windows that cross text boundaries."""
        return self.between(slice(None, -length), slice(length, None))

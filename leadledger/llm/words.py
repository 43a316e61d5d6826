"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadledger.llm.arrays import (
    sizes_to_offsets,
    strings_to_bytes,
    combine_hashes,
    mix64,
    concat_ranges,
    bytes_to_strings,
    segmented_sum,
)

# Word separators, as bytes and as the body of a regex character class.
WHITESPACE = b" \t\n\v\f\r"
SPACE_CLASS = r"\x20\x09-\x0D"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that it for was on with as by be this are have from "
    "der die das und den von zu mit ist nicht sich des auf für ein eine "
    "le la les de et un une du est que qui dans pour pas sur avec "
    "el los las y en se del por con no para una"
).split()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedText:
    """Arrow strings split into words on the ``separators`` bytes. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and has the 64-bit hash ``hashes[i]``. Text ``t`` has
    ``counts[t]`` words and starts at word index ``bounds[t]`` and byte offset ``byte_bounds[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        # Padding separates the texts and keeps 8-byte reads of the last word in bounds.
        padded = pc.binary_join_element_wise(texts.fill_null(""), " " * 8, "")
        self.data, self.byte_bounds = strings_to_bytes(padded)
        is_word_byte = bytes(value not in separators for value in range(256))
        word_mask = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        hashes[long_words] += segmented_sum(
            combine_hashes(offset, tail_blocks), sizes_to_offsets(tail_counts)
        )
        return mix64(hashes + sizes.astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``width``-word windows, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)

    def joined(self, word_indices: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Build one space-separated string for each sequence of word indices."""
        needs_space = np.ones(len(word_indices), bool)
        needs_space[bounds[1:][np.diff(bounds) > 0] - 1] = False
        sizes = self.ends[word_indices] - self.starts[word_indices] + needs_space
        data = self.data[concat_ranges(self.starts[word_indices], sizes)]
        offsets = sizes_to_offsets(sizes)
        data[offsets[1:][needs_space] - 1] = ord(" ")
        return bytes_to_strings(data, offsets[bounds])

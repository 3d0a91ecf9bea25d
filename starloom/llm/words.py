"""Vectorized tokenization, with tokens stored as offsets into a single UTF-8 buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    run_ids,
    concat_ranges,
    run_offsets,
    mix64,
)

# Token delimiters: space and the control characters from tab through carriage return.
WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MULTIPLIER = GOLDEN_GAMMA.view(np.int64)
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64).view(
    np.int64
)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the string offsets into that buffer."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a UTF-8 buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the string offsets into that array."""
    utf32_bytes = string_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts with tokens indexed across the batch; token ``i`` is ``data[starts[i]:stops[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Tokenize on runs of ASCII ``separators``. Each text gets a trailing space in ``data``; nulls have no tokens."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        data, bounds = string_bytes(padded)
        in_token = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        starts, stops = (
            np.flatnonzero(np.diff(in_token, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, stops, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and text index of each sliding window of ``size`` tokens within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), run_ids(counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed over all its bytes in 8-byte blocks."""
        int64_view = np.ndarray(
            len(self.data), "<i8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = int64_view[starts]
            blocks &= BYTE_MASKS.take(remaining_bytes, mode="clip")
            blocks += remaining_bytes * MULTIPLIER
            return mix64(blocks)

        lengths = self.stops - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_tokens] - 1) // 8
        tokens = np.repeat(long_tokens, n_extra)
        block_offsets = 8 * concat_ranges(np.ones_like(long_tokens), n_extra)
        np.add.at(
            hashes,
            tokens,
            hash_blocks(
                self.starts[tokens] + block_offsets, lengths[tokens] - block_offsets
            ),
        )
        hashes[long_tokens] = mix64(hashes[long_tokens])
        return hashes

    def ngram_hashes(
        self, first_tokens: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Return 64-bit polynomial hashes of the n-grams of length ``sizes`` at ``first_tokens``, using prefix sums."""
        powers = np.cumprod(np.full(len(self.starts) + 1, MULTIPLIER))
        prefix_sums = sizes_to_offsets(self.hashes() * powers[:-1])
        inverse_powers = powers[::-1] * np.uint64(
            pow(int(powers[-1]), -1, 1 << 64)
        ).view(np.int64)
        return mix64(
            (prefix_sums[first_tokens + sizes] - prefix_sums[first_tokens])
            * inverse_powers[first_tokens]
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary and each token's index into it."""
        encoded = (
            self._words_and_gaps()
            .take(np.arange(0, 2 * len(self.starts), 2))
            .dictionary_encode()
        )
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy().astype(
            np.intp
        )

    def distinct_with_hashes(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the vocabulary, its ``hashes``, and each token's index into it.

        Sorting the hashes is faster than dictionary-encoding the strings, which is the fallback on a hash collision.
        """
        hashes = self.hashes()
        lengths = self.stops - self.starts
        segments = self._words_and_gaps()
        index_bits = len(hashes).bit_length()
        sorted_keys = np.sort(
            hashes >> index_bits << index_bits | np.arange(len(hashes))
        )
        order = sorted_keys & (1 << index_bits) - 1
        offsets = run_offsets(sorted_keys >> index_bits)
        first_seen = order[offsets[:-1]]
        indices = np.empty_like(order)
        indices[order] = run_ids(np.diff(offsets))
        vocab = segments.take(2 * first_seen)
        vocab_hashes = hashes[first_seen]
        long_tokens = np.flatnonzero(lengths > 8)
        # Hash and length uniquely identify a token of up to 8 bytes.
        if (
            np.array_equal(vocab_hashes[indices], hashes)
            and np.array_equal(lengths[first_seen][indices], lengths)
            and vocab.take(indices[long_tokens]).equals(segments.take(2 * long_tokens))
        ):
            return vocab.cast(pa.string()), vocab_hashes, indices
        vocab, indices = self.distinct()
        return vocab, hashes[np.unique(indices, return_index=True)[1]], indices

    def passages(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> list[bytes]:
        """Return the bytes of each span from ``first_tokens`` to ``last_tokens``, inclusive."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[first_tokens].tolist(),
            self.stops[last_tokens].tolist(),
            strict=True,
        )
        return [data[start:stop] for start, stop in bounds]

    def single_spaced(self) -> TokenizedTexts:
        """Normalize separators so that each token is followed by exactly one space."""
        data = self.data.copy()
        data[self.stops] = ord(" ")
        gap_starts = np.append(0, self.stops + 1)
        drop_indices = concat_ranges(
            gap_starts, np.append(self.starts, len(data)) - gap_starts
        )
        bounds = sizes_to_offsets(self.stops - self.starts + 1)
        return TokenizedTexts(
            np.delete(data, drop_indices), bounds[:-1], bounds[1:] - 1, self.offsets
        )

    def _words_and_gaps(self) -> pa.Array:
        return strings_from_bytes(
            self.data,
            np.append(np.column_stack((self.starts, self.stops)), len(self.data)),
        )

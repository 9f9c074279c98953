"""Bytes, lines, words and hashes of a column of texts, computed on whole Arrow arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import ragged

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 512 * 1024

# The constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in portions with about ``CHUNK_BYTES`` of ``column``, which bounds a task's memory. No text is cut."""
    for batch in batches:
        for rows in ragged.iter_batch_slices(
            pc.binary_length(batch[column]).to_numpy() + 1, CHUNK_BYTES
        ):
            yield batch[rows]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, without a copy, and the offsets between them."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(
        bounds, np.int64 if wide else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of ``raw_bytes``, for ``pa.string()`` or ``pa.binary()``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def count_characters(texts: pa.Array, classes: Iterable[str]) -> np.ndarray:
    """One row for each of ``classes``, which are disjoint sets of ASCII characters, with their count in each text."""
    data, offsets = to_byte_buffer(texts)
    numbered = dict(enumerate(classes, 1))
    table = np.zeros(256, np.uint8)
    for number, characters in numbered.items():
        table[list(characters.encode("ascii"))] = number
    found = table.take(data)
    return np.stack([ragged.counts(found == number, offsets) for number in numbered])


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of all ``texts`` between line feeds, and how many each text has: at least one."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), pc.list_value_length(lines).to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit integers under which every bit depends on all others."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= factor
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one integer. Zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts as ``raw_bytes``: a 64-bit hash of each whole word, the same in every task, and each text's count."""
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    lengths = np.flatnonzero(in_word & ~continues[1:]) + 1 - starts

    loads = sliding_uint64(data)
    hashes = mix64(
        loads[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    pieces = (lengths[longer] - 1) // 8
    word = np.repeat(longer, pieces)
    skipped = 8 * ragged.concat_ranges(1, pieces)
    values = loads[starts[word] + skipped] & _LOW_BYTE_MASKS.take(
        lengths[word] - skipped, mode="clip"
    )
    hashes[longer] += ragged.segment_sums(
        mix64(values ^ mix64(skipped)), ragged.lengths_to_offsets(pieces), np.uint64
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` neighbours among ``values``, which must be hashes themselves."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        front = values[:-step] * _GOLDEN_RATIO_64
        front ^= front >> np.uint64(29)
        front += values[step:]
        values, covered = front, covered + step
    return values


def first_occurrence_indices(values: np.ndarray | pa.Array) -> np.ndarray:
    """For each of ``values``, the index of the first one that equals it."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return np.flatnonzero(ragged.run_start_mask(np.maximum.accumulate(codes)))[codes]


def duplicate_mask(codes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Marks each element whose 32-bit code an earlier element of the same owner has too."""
    return first_occurrence_indices(owners << 32 | codes) < np.arange(len(codes))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts, as ``codes`` that index their common ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        parts = pc.ascii_split_whitespace(texts)
        words = parts.flatten()
        offsets = parts.offsets.to_numpy().astype(np.int64)
        # White space at either end of a text leaves an empty part.
        empty = pc.binary_length(words).to_numpy() == 0
        encoded = (words.filter(~empty) if empty.any() else words).dictionary_encode()
        offsets -= np.searchsorted(np.flatnonzero(empty), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return ragged.owners(self.counts)

    def characters(self) -> np.ndarray:
        """The code points in the words of each text."""
        return ragged.segment_sums(
            pc.utf8_length(self.vocabulary).to_numpy()[self.codes], self.offsets
        )

    def distinct(self) -> np.ndarray:
        """The number of different words of each text."""
        return ragged.counts(~duplicate_mask(self.codes, self.owners), self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` words of one text begin."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

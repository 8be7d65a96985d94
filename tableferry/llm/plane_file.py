"""A file format that stores token ids as compressed planes and supports random-access range reads.

Ids are split into fixed-size blocks. Each block is transposed into planes, which hold the same bit or byte of
every id, and each plane is compressed independently with Zstandard. All integers are little-endian. File layout:

1. the compressed planes, block by block, least significant first;
2. the chunk index: the int64 start offset of every plane, plus the end offset of the last;
3. the int64 document ids, then their int64 token counts;
4. the ``Footer`` as seven uint64 values, and the magic bytes.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tableferry.llm.batches import sizes_to_offsets

_MAGIC = b"IDPLANE1"
_FOOTER = f"<7Q{len(_MAGIC)}s"


@dataclass(frozen=True)
class PlaneLayout:
    """``plane_bits`` is 1 for bit planes or 8 for byte planes. Smaller blocks make short reads cheaper."""

    plane_bits: int = 8
    block_ids: int = 2**17
    compression_level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "Planes have 1 or 8 bits, and a block has at least one id."
            )


class Footer(NamedTuple):
    """Metadata for locating each section of the file. The last ``n_unnamed`` documents have a null id."""

    plane_bits: int
    n_planes: int
    block_ids: int
    n_ids: int
    n_docs: int
    n_unnamed: int
    index_offset: int


def to_planes(ids: np.ndarray, plane_bits: int, n_planes: int) -> list[np.ndarray]:
    """Transpose a block of ids into its ``n_planes`` least significant planes."""
    id_bytes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    byte_planes = [
        id_bytes[:, byte].copy() for byte in range((n_planes * plane_bits + 7) // 8)
    ]
    if plane_bits == 8:
        return byte_planes
    return [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8)) for bit in range(n_planes)
    ]


def from_planes(planes: list[np.ndarray], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct ids from their planes. This is the inverse of ``to_planes``."""
    ids = np.zeros(n_ids, "<u4")
    for plane_index, plane in enumerate(planes):
        digits = plane if plane_bits == 8 else np.unpackbits(plane, count=n_ids)
        ids |= digits.astype("<u4") << plane_index * plane_bits
    return ids


class PlaneWriter:
    """Writes documents sequentially, buffering less than one block of token ids between calls."""

    def __init__(self, file: pa.NativeFile, layout: PlaneLayout, max_token_id: int):
        self._file, self._layout = file, layout
        self._n_planes = -(-max(max_token_id.bit_length(), 1) // layout.plane_bits)
        self._compressor = zstandard.ZstdCompressor(
            layout.compression_level, write_checksum=True
        )
        self._unwritten = np.empty(0, np.uint32)
        self._plane_sizes = []
        self._doc_ids = []
        self._doc_sizes = []

    def add(
        self, doc_ids: pa.Int64Array, sizes: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids. Null document ids must come last in the file."""
        # Copy the ids, because a slice would keep its whole batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._doc_sizes.append(sizes)
        self._unwritten = np.concatenate([self._unwritten, token_ids])
        while len(self._unwritten) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> Footer:
        """Write the last block, the indexes and the footer."""
        if len(self._unwritten):
            self._write_block()
        index = sizes_to_offsets(self._plane_sizes)
        doc_ids = pa.concat_arrays(self._doc_ids)
        sizes = np.concatenate(self._doc_sizes)
        for section in (index, doc_ids.fill_null(0).to_numpy(), sizes):
            self._file.write(section.astype("<i8").tobytes())
        counts = int(sizes.sum()), len(doc_ids), doc_ids.null_count
        footer = Footer(
            self._layout.plane_bits,
            self._n_planes,
            self._layout.block_ids,
            *counts,
            int(index[-1]),
        )
        self._file.write(struct.pack(_FOOTER, *footer, _MAGIC))
        return footer

    def _write_block(self) -> None:
        block, self._unwritten = np.split(self._unwritten, [self._layout.block_ids])
        for plane in to_planes(block, self._layout.plane_bits, self._n_planes):
            self._plane_sizes.append(self._file.write(self._compressor.compress(plane)))


class PlaneReader:
    """Reads a plane file via its indexes. The tokens of ``doc_ids[i]`` span ``doc_offsets[i]`` to the next offset."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(_FOOTER)
        footer_bytes = file.read_at(struct.calcsize(_FOOTER), max(footer_offset, 0))
        if footer_offset < 0 or not footer_bytes.endswith(_MAGIC):
            raise ValueError("The file is no whole file of token planes.")
        self.footer = footer = Footer(*struct.unpack(_FOOTER, footer_bytes)[:-1])
        metadata = np.frombuffer(
            file.read_at(footer_offset - footer.index_offset, footer.index_offset),
            "<i8",
        )
        self._index, doc_ids, sizes = np.split(
            metadata, [len(metadata) - n * footer.n_docs for n in (2, 1)]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.arange(footer.n_docs) >= footer.n_docs - footer.n_unnamed
        )
        self.doc_offsets = sizes_to_offsets(sizes)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the overlapping blocks."""
        block_size = self.footer.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        footer = self.footer
        offsets = self._index[block_index * footer.n_planes :][: footer.n_planes + 1]
        data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        chunks = (
            self._decompressor.decompress(data[start:stop])
            for start, stop in pairwise(offsets - offsets[0])
        )
        n_ids = min(footer.block_ids, footer.n_ids - block_index * footer.block_ids)
        return from_planes(
            [np.frombuffer(chunk, np.uint8) for chunk in chunks],
            footer.plane_bits,
            n_ids,
        )

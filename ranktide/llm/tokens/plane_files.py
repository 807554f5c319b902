"""Seekable file format for token ids, compressed by byte plane or bit plane.

Ids are split into fixed-size chunks. Each chunk is transposed into planes (byte shuffle or bit shuffle), where
plane ``p`` holds byte (or bit) ``p`` of every id, and each plane is stored as one zstandard frame. With a small
vocabulary, the high-order planes are nearly constant and compress very well. All numbers are little-endian::

    frames       chunk 0: plane 0, plane 1, ...; chunk 1: ...
    chunk index  uint64 file offset of every frame, plus the end offset of the last one
    footer       uint64 total id count, uint32 ids per chunk, uint32 bits per plane, b"IDPLANE1"
"""

import struct
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

ID_TYPE = np.dtype("<u4")
_POSITION_TYPE = np.dtype("<u8")
_FOOTER = struct.Struct("<QII8s")
_MAGIC = b"IDPLANE1"


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk layout: ``chunk_ids`` ids in 4 byte planes (``plane_bits=8``) or 32 bit planes (``plane_bits=1``)."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.chunk_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                f"A chunk needs at least one id, and a plane has 1 or 8 bits: {self}"
            )

    @property
    def planes(self) -> int:
        """The number of planes in a chunk."""
        return 8 * ID_TYPE.itemsize // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ids into one row of bytes per plane, least significant plane first."""
        matrix = (
            ids.astype(ID_TYPE, copy=False).view(np.uint8).reshape(-1, ID_TYPE.itemsize)
        )
        if self.plane_bits == 1:
            matrix = np.packbits(
                np.unpackbits(matrix, axis=1, bitorder="little"),
                axis=0,
                bitorder="little",
            )
        return np.ascontiguousarray(matrix.T)

    def from_planes(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct the original ``count`` ids from the output of ``to_planes``."""
        matrix = np.stack(planes, axis=1)
        if self.plane_bits == 1:
            bits = np.unpackbits(matrix, axis=0, count=count, bitorder="little")
            matrix = np.packbits(bits, axis=1, bitorder="little")
        return matrix.view(ID_TYPE).ravel()


class PlaneWriter:
    """Appends ids to a stream, buffering less than one chunk between calls."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, level: int = 3) -> None:
        self.count = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, ID_TYPE)
        self._positions = [0]

    def append(self, ids: np.ndarray) -> None:
        """Append ids to the buffer and write any complete chunks."""
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Write any remaining partial chunk, then the chunk index and the footer."""
        if len(self._waiting):
            self._write_chunk()
        self._stream.write(np.array(self._positions, _POSITION_TYPE).tobytes())
        self._stream.write(
            _FOOTER.pack(
                self.count, self._layout.chunk_ids, self._layout.plane_bits, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._positions.append(
                self._positions[-1]
                + self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Reads any range of ids from a seekable stream, decoding only the chunks that overlap the range."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        index_end = stream.seek(0, 2) - _FOOTER.size
        footer = self._bytes(max(index_end, 0), _FOOTER.size)
        if index_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of id planes")
        self.count, chunk_size, plane_bits, _ = _FOOTER.unpack(footer)
        self.layout = PlaneLayout(chunk_size, plane_bits)
        index_bytes = _POSITION_TYPE.itemsize * (
            -(-self.count // chunk_size) * self.layout.planes + 1
        )
        self._positions = np.frombuffer(
            self._bytes(index_end - index_bytes, index_bytes), _POSITION_TYPE
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        self._decoded: dict[int, np.ndarray] = {}

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids from position ``start``. Sequential reads decode each chunk only once."""
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"A file of {self.count} ids has no ids {start} to {start + count}"
            )
        chunk_size = self.layout.chunk_ids
        parts = [np.empty(0, ID_TYPE)]
        for offset in range(start - start % chunk_size, start + count, chunk_size):
            parts.append(
                self._chunk(offset // chunk_size)[
                    max(start - offset, 0) : start + count - offset
                ]
            )
        return np.concatenate(parts)

    def _chunk(self, index: int) -> np.ndarray:
        if index not in self._decoded:
            chunk_size = self.layout.chunk_ids
            num_planes = self.layout.planes
            offset, *frame_ends = self._positions[
                index * num_planes : (index + 1) * num_planes + 1
            ]
            frames = self._bytes(offset, frame_ends[-1] - offset)
            planes = [
                np.frombuffer(
                    self._decompressor.decompress(
                        frames[start - offset : end - offset]
                    ),
                    np.uint8,
                )
                for start, end in pairwise([offset, *frame_ends])
            ]
            self._decoded = {
                index: self.layout.from_planes(
                    planes, min(chunk_size, self.count - index * chunk_size)
                )
            }
        return self._decoded[index]

    def _bytes(self, offset: int, num_bytes: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(num_bytes)

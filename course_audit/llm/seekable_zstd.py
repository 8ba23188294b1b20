"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table regular decoders skip."""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Writes frames to a file. Each frame has its own checksum, so the seek table omits checksums."""

    def __init__(self, file: BinaryIO, level: int):
        self._file, self._entries = file, []
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Provides random access to the frames of a file finalized by `FrameWriter.finish`."""

    def __init__(self, file: BinaryIO):
        file.seek(-_FOOTER.size, os.SEEK_END)
        num_frames, flags, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a usable seek table")
        file.seek(-_FOOTER.size - num_frames * _ENTRY.size, os.SEEK_END)
        frame_sizes = (
            compressed_size
            for compressed_size, _ in _ENTRY.iter_unpack(
                file.read(num_frames * _ENTRY.size)
            )
        )
        self._file = file
        self._starts = list(accumulate(frame_sizes, initial=0))
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, index: int) -> bytes:
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )

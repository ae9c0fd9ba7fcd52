"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard tool can read the file as a plain stream.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_HEADER = "<II"
TABLE_ENTRY = "<II"
TABLE_FOOTER = "<IBI"


class FrameWriter:
    """Builds one file in memory. Records are never split, so a frame may exceed `frame_bytes`."""

    def __init__(self, frame_bytes: int, level: int):
        self._compress = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress
        self._frame_bytes = frame_bytes
        self._open_frame = bytearray()
        self._frames = bytearray()
        self._entries: list[bytes] = []

    @property
    def compressed_bytes(self) -> int:
        return len(self._frames)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytes:
        """Flush any open frame and return the file contents, including the seek table."""
        if self._open_frame:
            self._close_frame()
        footer = struct.pack(TABLE_FOOTER, len(self._entries), 0, SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        return b"".join(
            [
                self._frames,
                struct.pack(FRAME_HEADER, SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )

    def _close_frame(self) -> None:
        frame = self._compress(self._open_frame)
        self._entries.append(
            struct.pack(TABLE_ENTRY, len(frame), len(self._open_frame))
        )
        self._frames += frame
        self._open_frame.clear()


class FrameReader:
    """Provides random access to an open file, reading only the seek table and requested frames."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        footer_bytes = struct.calcsize(TABLE_FOOTER)
        file.seek(-footer_bytes, 2)
        n_frames, flags, magic = struct.unpack(TABLE_FOOTER, file.read(footer_bytes))
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError(
                "The file does not end in a Zstandard seek table without checksums."
            )
        table_bytes = n_frames * struct.calcsize(TABLE_ENTRY)
        file.seek(-footer_bytes - table_bytes, 2)
        entries = struct.iter_unpack(TABLE_ENTRY, file.read(table_bytes))
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress the frame at `index` and verify its checksum."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompress(self._file.read(end - start))

"""A bytewise reference PNG writer and reader, independent of the library's implementation."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

SIGNATURE = bytes([137, 80, 78, 71, 13, 10, 26, 10])


def encode_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def write(
    pixels: np.ndarray, filters: Sequence[int] = (0,), split: bool = False
) -> bytes:
    """Encode pixels as a PNG, cycling through `filters` by scanline.

    If `split` is true, add a tEXt chunk and split the image data across two IDAT chunks.
    """
    height, width, _ = pixels.shape
    raw, prev_scanline = bytearray(), bytes(3 * width)
    for row_index, row in enumerate(pixels):
        filter_type, scanline = filters[row_index % len(filters)], row.tobytes()
        raw.append(filter_type)
        raw.extend(
            (scanline[i] - _predict(filter_type, scanline, prev_scanline, i)) % 256
            for i in range(len(scanline))
        )
        prev_scanline = scanline
    compressed = zlib.compress(raw)
    body = encode_chunk(b"IDAT", compressed)
    if split:
        body = (
            encode_chunk(b"tEXt", b"Title\0tile")
            + encode_chunk(b"IDAT", compressed[:9])
            + encode_chunk(b"IDAT", compressed[9:])
        )
    header = encode_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    )
    return SIGNATURE + header + body + encode_chunk(b"IEND", b"")


def read(png: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit RGB PNG of any size into pixels, or return None for other input."""
    if not png or png[:8] != SIGNATURE:
        return None
    remaining, chunks = png[8:], []
    while len(remaining) >= 12:
        size = struct.unpack(">I", remaining[:4])[0]
        chunk_type, body = remaining[4:8], remaining[8 : 8 + size]
        if remaining[: 12 + size] != encode_chunk(chunk_type, body):
            return None
        chunks.append((chunk_type, body))
        remaining = remaining[12 + size :]
    if (
        remaining
        or not chunks
        or chunks[-1][0] != b"IEND"
        or chunks[0][1][8:] != bytes([8, 2, 0, 0, 0])
    ):
        return None
    width, height = struct.unpack(">II", chunks[0][1][:8])
    raw = zlib.decompress(
        b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
    )
    scanlines = [bytes(3 * width)]
    stride = 3 * width + 1
    for start in range(0, len(raw), stride):
        scanline = bytearray(raw[start + 1 : start + stride])
        for i in range(len(scanline) if raw[start] else 0):
            scanline[i] = (
                scanline[i] + _predict(raw[start], scanline, scanlines[-1], i)
            ) % 256
        scanlines.append(bytes(scanline))
    return np.frombuffer(b"".join(scanlines[1:]), np.uint8).reshape(height, width, 3)


def _predict(filter_type: int, scanline: bytes, prev_scanline: bytes, i: int) -> int:
    left, up, upper_left = (
        (scanline[i - 3], prev_scanline[i], prev_scanline[i - 3])
        if i >= 3
        else (0, prev_scanline[i], 0)
    )
    paeth = min(
        (left, up, upper_left), key=lambda value: abs(left + up - upper_left - value)
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]

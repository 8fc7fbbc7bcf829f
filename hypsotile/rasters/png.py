"""Encode and decode the two PNG formats used for tiles: 8-bit RGB and 4-bit indexed colour."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# (bit depth, colour type), as stored in the IHDR chunk.
_RGB = (8, 2)
_INDEXED = (4, 3)
_NUM_FILTER_TYPES = 5


def encode(pixels: np.ndarray) -> bytes:
    """Encode a byte array of shape (rows, columns, 3) as a lossless RGB PNG."""
    height, width, _ = pixels.shape
    return _assemble_png(
        {b"IHDR": _encode_header(width, height, _RGB)}, pixels.reshape(height, -1)
    )


def encode_indexed(indexes: np.ndarray, palette: np.ndarray) -> bytes:
    """Encode a 4-bit indexed PNG. Requires an even width and at most 16 colours."""
    height, width = indexes.shape
    chunks = {
        b"IHDR": _encode_header(width, height, _INDEXED),
        b"PLTE": palette.astype("u1").tobytes(),
    }
    return _assemble_png(chunks, indexes[:, 0::2] << 4 | indexes[:, 1::2])


def is_valid_png(png: bytes | None, side: int) -> bool:
    """Check for a complete, non-interlaced RGB PNG of the given size with valid checksums."""
    return _decompress_scanlines(_parse_chunks(png), side, _RGB, 3 * side) is not None


def decode_batch(pngs: Sequence[bytes | None], side: int) -> list[np.ndarray | None]:
    """Decode PNGs to pixels, returning None for invalid ones. Faster than decoding one by one."""
    images = [
        _decompress_scanlines(_parse_chunks(png), side, _RGB, 3 * side) for png in pngs
    ]
    filtered_indexes = [
        i
        for i, scanlines in enumerate(images)
        if scanlines is not None and scanlines[:, 0].any()
    ]
    pixels = [
        None if scanlines is None else scanlines[:, 1:].reshape(side, side, 3)
        for scanlines in images
    ]
    if filtered_indexes:
        for i, image in zip(
            filtered_indexes, _unfilter(np.stack([images[i] for i in filtered_indexes]))
        ):
            pixels[i] = image
    return pixels


def decode_indexed(png: bytes, side: int) -> np.ndarray:
    """Decode a PNG produced by `encode_indexed` to RGB pixels."""
    chunks = _parse_chunks(png)
    packed = _decompress_scanlines(chunks, side, _INDEXED, side // 2)[:, 1:]
    indexes = np.stack([packed >> 4, packed & 15], axis=-1).reshape(side, side)
    return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[indexes]


def _encode_header(width: int, height: int, pixel_format: tuple[int, int]) -> bytes:
    return struct.pack(">2I5B", width, height, *pixel_format, 0, 0, 0)


def _assemble_png(chunks: dict[bytes, bytes], scanlines: np.ndarray) -> bytes:
    unfiltered = np.zeros((len(scanlines), 1 + scanlines.shape[1]), np.uint8)
    unfiltered[:, 1:] = scanlines
    chunks = {**chunks, b"IDAT": zlib.compress(unfiltered), b"IEND": b""}
    return _SIGNATURE + b"".join(
        len(data).to_bytes(4)
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4)
        for chunk_type, data in chunks.items()
    )


def _parse_chunks(png: bytes | None) -> dict[bytes, bytes]:
    """Return chunk data concatenated by type, or an empty dict for a truncated or corrupt file."""
    if not png or not png.startswith(_SIGNATURE) or png[12:16] != b"IHDR":
        return {}
    chunks, start = {}, len(_SIGNATURE)
    while b"IEND" not in chunks:
        end = start + 8 + int.from_bytes(png[start : start + 4])
        type_and_data = png[start + 4 : end]
        if png[end : end + 4] != zlib.crc32(type_and_data).to_bytes(4):
            return {}
        chunks[type_and_data[:4]] = (
            chunks.get(type_and_data[:4], b"") + type_and_data[4:]
        )
        start = end + 4
    return chunks if start == len(png) else {}


def _decompress_scanlines(
    chunks: dict[bytes, bytes], side: int, pixel_format: tuple[int, int], row_bytes: int
) -> np.ndarray | None:
    """Return the decompressed scanlines with their leading filter bytes, or None if invalid."""
    if chunks.get(b"IHDR") != _encode_header(side, side, pixel_format):
        return None
    expected_size = side * (1 + row_bytes)
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(chunks.get(b"IDAT", b""), expected_size + 1)
    except zlib.error:
        return None
    if (
        len(raw) != expected_size
        or not decompressor.eof
        or max(raw[:: 1 + row_bytes]) >= _NUM_FILTER_TYPES
    ):
        return None
    return np.frombuffer(raw, np.uint8).reshape(side, -1)


def _unfilter(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters for a batch of RGB images.

    A pixel depends only on pixels above it and to its left, so each step reconstructs an entire
    anti-diagonal of every image.
    """
    num_images, side, _ = scanlines.shape
    filters = scanlines[:, :, 0].T[:, None, :]
    residuals = (
        scanlines[:, :, 1:].reshape(num_images, side, side, 3).transpose(1, 2, 3, 0)
    )
    pixels = np.zeros((side + 1, side + 1, 3, num_images), np.int16)
    for diagonal in range(2 * side - 1):
        r = np.arange(max(0, diagonal - side + 1), min(side, diagonal + 1))
        c = diagonal - r
        left, up, up_left = pixels[r + 1, c], pixels[r, c + 1], pixels[r, c]
        dist_left, dist_up, dist_up_left = (
            abs(left + up - up_left - value) for value in (left, up, up_left)
        )
        paeth = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(dist_left <= np.minimum(dist_up, dist_up_left), left, paeth)
        predictors = enumerate((left, up, (left + up) >> 1, paeth), start=1)
        prediction = sum(
            value * (filters[r] == filter_type) for filter_type, value in predictors
        )
        pixels[r + 1, c + 1] = (residuals[r, c] + prediction) & 255
    return pixels[1:, 1:].transpose(3, 0, 1, 2).astype(np.uint8, order="C")

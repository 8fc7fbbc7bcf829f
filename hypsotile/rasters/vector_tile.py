"""Encode contour lines as Mapbox Vector Tiles (version 2) for web map viewers."""

import numpy as np

from hypsotile.rasters.lines import Lines

EXTENT = 4096
LAYER_NAME = b"contours"

_LINE_STRING = 2
_MOVE_TO, _LINE_TO = 1, 2


def encode(lines: Lines, origin: complex, span: int) -> bytes:
    """Encode a tile covering ``span`` cells from ``origin``, with one feature per ``level``."""
    points = np.rint((lines.points - origin) * EXTENT / span)
    keep_mask = np.diff(points, prepend=0) != 0
    keep_mask[lines.firsts] = True
    snapped = lines._replace(points=points).keep_points(keep_mask)
    snapped = snapped.keep_lines(snapped.sizes > 1)

    layer = [
        _encode_field(15, 2),
        _encode_field(1, LAYER_NAME),
        _encode_field(3, b"level"),
        _encode_field(5, EXTENT),
    ]
    for index, level in enumerate(np.unique(snapped.levels).tolist()):
        geometry = _encode_geometry(snapped.keep_lines(snapped.levels == level))
        feature = (
            _encode_field(2, _encode_varints([0, index]))
            + _encode_field(3, _LINE_STRING)
            + _encode_field(4, geometry)
        )
        layer += [_encode_field(2, feature), _encode_field(4, _encode_field(5, level))]
    return _encode_field(3, b"".join(layer))


def _encode_geometry(lines: Lines) -> bytes:
    deltas = np.diff(lines.points, prepend=0).view(float).astype(np.int64)
    positions = np.stack([2 * lines.firsts, 2 * lines.firsts + 2], axis=1)
    commands = np.stack([np.ones_like(lines.sizes), lines.sizes - 1], axis=1) << 3
    commands |= np.array([_MOVE_TO, _LINE_TO])
    return _encode_varints(
        np.insert(
            deltas << 1 ^ deltas >> 63, positions.ravel(), commands.ravel()
        ).tolist()
    )


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    """Encode one field of a Protocol Buffers message."""
    if isinstance(value, bytes):
        return _encode_varints([field_number << 3 | 2, len(value)]) + value
    return _encode_varints([field_number << 3, value])


def _encode_varints(values: list[int]) -> bytes:
    encoded = bytearray()
    for value in values:
        while value > 127:
            encoded.append(value & 127 | 128)
            value >>= 7
        encoded.append(value)
    return bytes(encoded)

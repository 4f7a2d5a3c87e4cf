"""Convert Arrow batches of well-known binary (WKB) to well-known text (WKT) or geometry summaries."""

import io
import math
import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Geometry type codes and names from the OGC Simple Features standard.
_POINT = 1
_LINESTRING = 2
_POLYGON = 3
_MULTIPOINT = 4
_COLLECTION = 7
_TYPE_NAMES = {
    1: "POINT",
    2: "LINESTRING",
    3: "POLYGON",
    4: "MULTIPOINT",
    5: "MULTILINESTRING",
    6: "MULTIPOLYGON",
    7: "GEOMETRYCOLLECTION",
}
_MEMBER_TYPES = {4: _POINT, 5: _LINESTRING, 6: _POLYGON}

# ISO WKB encodes the Z/M dimensions in the thousands digit of the type code; extended WKB (EWKB) uses the high bits.
_ISO_AXES = ("", "Z", "M", "ZM")
_Z_FLAG = 0x80000000
_M_FLAG = 0x40000000
_SRID_FLAG = 0x20000000

_PLAIN_POINT_BYTES = 21
_PLAIN_POINT_HEADERS = {"<": (1, 1, 0, 0, 0), ">": (0, 0, 0, 0, 1)}

GEOMETRY_SUMMARY_TYPE = pa.struct(
    {
        "type": pa.string(),
        "n_vertices": pa.int64(),
        "x": pa.float64(),
        "y": pa.float64(),
    }
)


def _read_struct(source: io.BytesIO, fmt: str) -> tuple:
    return struct.unpack(fmt, source.read(struct.calcsize(fmt)))


def _header(source: io.BytesIO) -> tuple[str, int, str]:
    """Read the next geometry header and return its byte order, geometry type and Z/M dimensions."""
    order = "><"[_read_struct(source, "B")[0]]
    (type_code,) = _read_struct(source, f"{order}I")
    if type_code & _SRID_FLAG:
        _read_struct(source, f"{order}I")
    iso_axes, kind = divmod(type_code & ~(_Z_FLAG | _M_FLAG | _SRID_FLAG), 1000)
    return (
        order,
        kind,
        _ISO_AXES[iso_axes]
        or "Z" * bool(type_code & _Z_FLAG) + "M" * bool(type_code & _M_FLAG),
    )


def _format_number(value: float) -> str:
    shortest = repr(value)
    return (
        np.format_float_positional(value, trim="-")
        if "e" in shortest
        else shortest.removesuffix(".0")
    )


class _Vertices(NamedTuple):
    """Flattened coordinates of a point or linestring, with ``width`` values per vertex. Formatted lazily."""

    values: tuple[float, ...]
    width: int

    def __str__(self) -> str:
        coords = list(map(_format_number, self.values))
        return ", ".join(
            " ".join(coords[i : i + self.width])
            for i in range(0, len(coords), self.width)
        )


def _read_coordinates(
    source: io.BytesIO, order: str, kind: int, n_dims: int
) -> list[str | _Vertices]:
    """Read the coordinates of a point, linestring or polygon as WKT tokens, including parentheses."""
    count = 1 if kind == _POINT else _read_struct(source, f"{order}I")[0]
    if kind == _POLYGON:
        tokens = [
            token
            for _ in range(count)
            for token in (", ", *_read_coordinates(source, order, _LINESTRING, n_dims))
        ][1:]
    else:
        tokens = [_Vertices(_read_struct(source, f"{order}{count * n_dims}d"), n_dims)]
    is_empty = not count or (kind == _POINT and all(map(math.isnan, tokens[0].values)))
    return ["EMPTY"] if is_empty else ["(", *tokens, ")"]


def _read(source: io.BytesIO) -> list[str | _Vertices]:
    """Parse one geometry into WKT tokens. An explicit stack lets collections nest beyond the recursion limit."""
    tokens, parents, remaining_members = [], [], []
    while True:
        order, kind, axes = _header(source)
        parent_kind, parent_axes = parents[-1] if parents else (_COLLECTION, axes)
        if parent_kind == _COLLECTION:
            tokens.append(f"{_TYPE_NAMES[kind]} {axes}".strip() + " ")
        elif (kind, axes) != (_MEMBER_TYPES[parent_kind], parent_axes):
            raise ValueError("The member does not match its multi-geometry.")

        if kind <= _POLYGON:
            body = _read_coordinates(source, order, kind, 2 + len(axes))
            tokens += (body[1:-1] or body) if parent_kind == _MULTIPOINT else body
        elif count := _read_struct(source, f"{order}I")[0]:
            tokens.append("(")
            parents.append((kind, axes))
            remaining_members.append(count)
            continue
        else:
            tokens.append("EMPTY")

        while parents and remaining_members[-1] == 1:
            tokens.append(")")
            del parents[-1], remaining_members[-1]
        if not parents:
            return tokens
        remaining_members[-1] -= 1
        tokens.append(", ")


def _parse_or_none(value: bytes) -> list[str | _Vertices] | None:
    """Parse a WKB value into WKT tokens, or return None if it is malformed.

    Trailing bytes indicate a corrupt element count, so they are rejected just like truncated input.
    """
    source = io.BytesIO(value)
    try:
        tokens = _read(source)
    except (struct.error, LookupError, ValueError):
        return None
    return tokens if source.tell() == len(value) else None


def _decode_2d_points(values: pa.Array) -> list[pa.Array]:
    """Decode finite 2D points into x and y arrays using vectorised operations. All other values become null."""
    has_point_size = pc.equal(pc.binary_length(values), _PLAIN_POINT_BYTES)
    candidates = values.filter(has_point_size)
    indices = np.flatnonzero(has_point_size)
    raw = np.frombuffer(
        candidates.buffers()[2], np.uint8, len(candidates) * _PLAIN_POINT_BYTES
    ).reshape(-1, _PLAIN_POINT_BYTES)
    xy = np.full((len(values), 2), np.nan)
    for order, header in _PLAIN_POINT_HEADERS.items():
        matches = (raw[:, : len(header)] == header).all(axis=1)
        xy[indices[matches]] = np.ascontiguousarray(raw[matches, len(header) :]).view(
            f"{order}f8"
        )
    return [pa.array(axis, mask=~np.isfinite(xy).all(axis=1)) for axis in xy.T]


def _map_geometries(
    values: pa.Array,
    point_fn: Callable[..., pa.Array],
    fallback_fn: Callable[[list], object],
) -> pa.Array:
    """Apply the vectorised ``point_fn`` to 2D points, then ``fallback_fn`` to each valid geometry left null.

    Records often share a location, so the input is dictionary-encoded to parse each distinct value only once.
    """
    encoded = values.dictionary_encode()
    point_results = point_fn(*_decode_2d_points(encoded.dictionary))
    fallback_indices = np.flatnonzero(point_results.is_null())
    fallback_results = [
        tokens and fallback_fn(tokens)
        for tokens in map(
            _parse_or_none, encoded.dictionary.take(fallback_indices).to_pylist()
        )
    ]
    result_indices = np.arange(len(point_results))
    result_indices[fallback_indices] = len(point_results) + np.arange(
        len(fallback_indices)
    )
    return pa.concat_arrays(
        [point_results, pa.array(fallback_results, point_results.type)]
    ).take(pa.array(result_indices).take(encoded.indices))


def spell_batch(values: pa.Array) -> pa.Array:
    """Convert each WKB value to WKT, returning null for malformed values."""

    def format_points(x: pa.Array, y: pa.Array) -> pa.Array:
        wkt = pc.binary_join_element_wise(
            "POINT (", x.cast(pa.string()), " ", y.cast(pa.string()), ")", ""
        )
        return pc.if_else(pc.match_substring(wkt, "e"), None, wkt)

    return _map_geometries(
        values, format_points, lambda tokens: "".join(map(str, tokens))
    )


def describe_batch(values: pa.Array) -> pa.Array:
    """Summarise each WKB value as a ``GEOMETRY_SUMMARY_TYPE`` struct, returning null for malformed values."""

    def describe_points(x: pa.Array, y: pa.Array) -> pa.Array:
        fields = [pa.repeat("POINT", len(x)), pa.repeat(1, len(x)), x, y]
        return pa.StructArray.from_arrays(
            fields, fields=list(GEOMETRY_SUMMARY_TYPE), mask=x.is_null()
        )

    def describe_geometry(tokens: list[str | _Vertices]) -> tuple:
        type_name = tokens[0].split()[0]
        coord_seqs = [token for token in tokens if isinstance(token, _Vertices)]
        x, y, *_ = (
            coord_seqs[0].values
            if coord_seqs and type_name == "POINT"
            else (None, None)
        )
        return type_name, sum(len(seq.values) // seq.width for seq in coord_seqs), x, y

    return _map_geometries(values, describe_points, describe_geometry)

"""WKB test geometries, encoded independently of the library's decoder."""

import struct
from math import nan


def encode(
    type_code: int, body: bytes, order: str = "<", srid: int | None = None
) -> bytes:
    header = struct.pack(
        f"{order}BI", order == "<", type_code | (0 if srid is None else 0x20000000)
    )
    return header + (b"" if srid is None else struct.pack(f"{order}I", srid)) + body


def pack_doubles(*values: float, order: str = "<") -> bytes:
    return struct.pack(f"{order}{len(values)}d", *values)


def pack_with_count(*parts: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}I", len(parts)) + b"".join(parts)


def point(x: float, y: float, order: str = "<") -> bytes:
    return encode(1, pack_doubles(x, y, order=order), order)


LINE = encode(2, pack_with_count(pack_doubles(0, 0), pack_doubles(1, 1)))
RING = pack_with_count(
    pack_doubles(0, 0), pack_doubles(1, 0), pack_doubles(1, 1), pack_doubles(0, 0)
)
POLYGON = encode(3, pack_with_count(RING))

KNOWN_GEOMETRIES = {
    wkb.hex().upper(): wkt
    for wkb, wkt in [
        (point(1, 2), "POINT (1 2)"),
        (point(1, 2, ">"), "POINT (1 2)"),
        (point(72.5, -8.25), "POINT (72.5 -8.25)"),
        (point(nan, nan), "POINT EMPTY"),
        (encode(1, pack_doubles(1, 2), srid=4326), "POINT (1 2)"),
        (encode(1001, pack_doubles(1, 2, 3)), "POINT Z (1 2 3)"),
        (encode(2001, pack_doubles(1, 2, 3)), "POINT M (1 2 3)"),
        (encode(3001, pack_doubles(1, 2, 3, 4, order=">"), ">"), "POINT ZM (1 2 3 4)"),
        (encode(0x80000001, pack_doubles(1, 2, 3), srid=4326), "POINT Z (1 2 3)"),
        (encode(0xC0000001, pack_doubles(1, 2, 3, 4)), "POINT ZM (1 2 3 4)"),
        (LINE, "LINESTRING (0 0, 1 1)"),
        (encode(1002, pack_with_count()), "LINESTRING Z EMPTY"),
        (POLYGON, "POLYGON ((0 0, 1 0, 1 1, 0 0))"),
        (
            encode(3, pack_with_count(RING, RING)),
            "POLYGON ((0 0, 1 0, 1 1, 0 0), (0 0, 1 0, 1 1, 0 0))",
        ),
        (
            encode(4, pack_with_count(point(1, 2), point(3, 4, ">"))),
            "MULTIPOINT (1 2, 3 4)",
        ),
        (
            encode(4, pack_with_count(point(nan, nan), point(3, 4))),
            "MULTIPOINT (EMPTY, 3 4)",
        ),
        (
            encode(5, pack_with_count(LINE, LINE)),
            "MULTILINESTRING ((0 0, 1 1), (0 0, 1 1))",
        ),
        (encode(6, pack_with_count(POLYGON)), "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"),
        (encode(7, pack_with_count()), "GEOMETRYCOLLECTION EMPTY"),
        (
            encode(7, pack_with_count(point(nan, nan))),
            "GEOMETRYCOLLECTION (POINT EMPTY)",
        ),
        (
            encode(7, pack_with_count(encode(7, pack_with_count(point(1, 2))), LINE)),
            "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT (1 2)), LINESTRING (0 0, 1 1))",
        ),
    ]
}

import struct
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.geometries import (
    KNOWN_GEOMETRIES,
    LINE,
    pack_with_count,
    encode,
    pack_doubles,
    point,
)
from tests.helpers import rows
from tidesift.functions.wkb import describe_batch, spell_batch
from tidesift.operators.cleaning import geometry_to_wkt

finite_floats = st.floats(allow_nan=False, allow_infinity=False)
property_test_settings = settings(max_examples=300, deadline=None, database=None)


def convert_to_wkt(*wkb_values: bytes | None) -> list[str | None]:
    return spell_batch(pa.array(wkb_values, pa.binary())).to_pylist()


def test_converts_all_geometry_types_dimensions_and_byte_orders():
    assert convert_to_wkt(*map(bytes.fromhex, KNOWN_GEOMETRIES)) == list(
        KNOWN_GEOMETRIES.values()
    )


def test_truncated_wkb_or_trailing_bytes_return_null():
    for wkb in map(bytes.fromhex, KNOWN_GEOMETRIES):
        assert set(
            convert_to_wkt(wkb + b"\x00", *(wkb[:end] for end in range(len(wkb))))
        ) == {None}


def test_oversized_counts_unknown_types_and_invalid_members_return_null():
    oversized_counts = [
        encode(code, struct.pack("<I", 2**32 - 1) + bytes(16)) for code in range(2, 8)
    ]
    unknown_types = [encode(code, pack_doubles(1, 2)) for code in (0, 8, 99, 4001)]
    assert set(
        convert_to_wkt(
            None,
            *oversized_counts,
            *unknown_types,
            encode(4, pack_with_count(LINE)),
            b"\x07" + point(1, 2)[1:],
        )
    ) == {None}


def test_empty_and_all_null_batches():
    assert convert_to_wkt() == []
    assert convert_to_wkt(None, None) == [None, None]


def test_describe_batch_returns_vertex_counts_and_point_coordinates():
    line = encode(2, struct.pack("<I", 2) + pack_doubles(1, 2, 3, 4))
    expected = {
        point(1e-30, 2): ("POINT", 1, 1e-30, 2),
        encode(1001, pack_doubles(1, 2, 3)): ("POINT", 1, 1, 2),
        point(float("nan"), float("nan")): ("POINT", 0, None, None),
        encode(7, pack_with_count(line, point(1, 2))): (
            "GEOMETRYCOLLECTION",
            3,
            None,
            None,
        ),
        line[:-1]: None,
        None: None,
    }
    actual = describe_batch(pa.array(list(expected), pa.binary())).to_pylist()
    assert [
        description and tuple(description.values()) for description in actual
    ] == list(expected.values())


def test_converts_deeply_nested_geometry_collections():
    wkb = point(1, 2)
    for _ in range(3000):
        wkb = encode(7, pack_with_count(wkb))
    assert convert_to_wkt(wkb) == [
        "GEOMETRYCOLLECTION (" * 3000 + "POINT (1 2)" + ")" * 3000
    ]


@property_test_settings
@given(finite_floats, finite_floats)
def test_coordinates_use_shortest_plain_decimals_on_both_code_paths(x, y):
    expected = "POINT ({:f} {:f})".format(
        *(Decimal(repr(value)).normalize() for value in (x, y))
    )
    assert (
        convert_to_wkt(
            point(x, y), point(x, y, ">"), encode(1, pack_doubles(x, y), srid=4326)
        )
        == [expected] * 3
    )


@property_test_settings
@given(
    st.sampled_from(list(KNOWN_GEOMETRIES)), st.integers(0, 40), st.binary(max_size=6)
)
def test_corrupt_wkb_never_raises(wkb, offset, replacement):
    wkb = bytes.fromhex(wkb)
    assert (
        len(
            convert_to_wkt(
                wkb[:offset] + replacement + wkb[offset + len(replacement) :]
            )
        )
        == 1
    )


def test_hex_wkb_is_parsed_strictly(spark):
    hex_wkb = point(1, 2).hex()
    inputs = [hex_wkb, hex_wkb.upper(), hex_wkb[1:], f"{hex_wkb}\n", "not hex"]
    df = spark.createDataFrame(enumerate(inputs), "id int, geometry string")
    assert [wkt for _, wkt in rows(geometry_to_wkt(df))] == [
        "POINT (1 2)",
        "POINT (1 2)",
        None,
        None,
        None,
    ]

"""Small tables of edge-case values with skewed keys: for each kind of key, one hot key holds a third of the rows.

All data is synthetic, including the malformed text and bytes.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq

from tests.geometries import KNOWN_GEOMETRIES, point

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "plain",
        "  padded ",
        "a\r\nb",
        "\n",
        "tab\there",
        'say "hi"',
        '"',
        '""',
        '"open',
        "a,b",
        ",",
    ),
    *(
        "back\\slash",
        "\\",
        '\\"',
        "\\N",
        "NULL",
        "NaN",
        "#hash",
        "\ufeffmarked",
        "Ærø 潮 🐚",
        "a\u2028b\x85",
        "x" * 300,
    ),
]
NUMERIC_STRINGS = [
    None,
    "7",
    "07",
    " 7 ",
    "7.0",
    "+4",
    "-0",
    "1e1",
    "12.",
    ".5e1",
    "120e-1",
    "",
    "many",
    "1,000",
    "1d",
    "7\t",
]
LARGE_INTEGER_STRINGS = [
    "9007199254740993",
    "-9223372036854775808",
    "40000",
    "3000000000",
]
NON_BIGINT_STRINGS = ["2.5", "1e-30", "9223372036854775808", "1e400"]
LATITUDES = [
    None,
    nan,
    inf,
    0.0,
    -0.5,
    2.0,
    1.0,
    90.0,
    -90.0,
    120.0,
    999.0,
    0.0001,
    54.125,
    -8.25,
    2.0000005,
]
LONGITUDES = [
    None,
    nan,
    -inf,
    0.0,
    1.0,
    2.0,
    180.0,
    -180.0,
    72.5,
    359.0,
    -3.75,
    12345678.5,
]
GEOMETRIES = [
    None,
    "",
    "DEADBEEF",
    "010100000000000000",
    "0102000000FFFFFF7F",
    *KNOWN_GEOMETRIES,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T00:00:00",
    "2025-03-09 02:00:00",
    "2025-03-09T02:00:00Z",
    "2025-03-09T24:00:00",
]
BINARY_LABELS = [
    None,
    b"",
    b"a\xff\x00b",
    b"\xe6\xbd",
    b"two\r\nlines",
    b"\xed\xa0\x80",
    b"\xf0\x90\x80a",
    b"\xc0\xaf",
    b'q"',
]

# Just before New York's DST transition, when clocks jump from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1, 50)


def _generate_occurrences(
    rng: random.Random, schema: pa.Schema, n_rows: int
) -> list[dict]:
    def generate_value(field: pa.Field):
        inject_invalid = rng.random() < 0.006
        if field.name.endswith("id") or field.name in (
            "year",
            "month",
            "day",
            "individualCount",
        ):
            if field.type == pa.string():
                return rng.choice(
                    NON_BIGINT_STRINGS
                    if inject_invalid
                    else NUMERIC_STRINGS + LARGE_INTEGER_STRINGS
                )
            if field.type == pa.int32():
                return rng.choice([None, 0, 4, 99, 1500, 2024, 2024, 40000])
            return rng.choice(
                [1.5, inf, 2.0**63]
                if inject_invalid
                else [None, nan, 1.0, 2.0, 7.0, 7.0, 31.0, 2.0**62]
            )
        value_pools = {
            "decimalLatitude": LATITUDES,
            "decimalLongitude": LONGITUDES,
            "eventDate": [
                None,
                "2024-07-07",
                "2024-07-07T10:00",
                "0099-07-31",
                "2024",
                " 2024-07-07",
                "٢٠٢٤-07-07",
            ],
            "depth": [None, nan, inf, 1e-9, 12.5],
            "sst": [None, nan, 7.25],
            "absence": [None, True, False],
            "modified": [
                None,
                START_TIME,
                START_TIME + timedelta(minutes=30),
                START_TIME + timedelta(days=1, microseconds=1),
            ],
            "verbatimLabel": BINARY_LABELS,
            "keywords": [None, [], [None], ["a\x00", 'b"\n']],
            "measurement": [None, {}, {"kind": "a\x00\n", "amount": nan, "unit": ""}],
            "shoredistance": [None, 0, -5],
            "fieldNotes": [None],
        }
        return rng.choice(
            value_pools.get(field.name)
            or (["\x00", "nul\x00inside"] if inject_invalid else EDGE_CASE_STRINGS)
        )

    rows = []
    for index in range(n_rows):
        geometry = rng.choice(GEOMETRIES)
        if geometry is not None:
            is_string = schema.field("geometry").type == pa.string()
            geometry = (
                rng.choice([geometry, geometry.lower(), geometry[1:]])
                if is_string
                else bytes.fromhex(geometry)
            )
        row = {field.name: generate_value(field) for field in schema} | {
            "row_seq": (index - 20) * abs(index - 20) ** rng.choice([0, 0, 4]) * n_rows
            + index,
            "record_id": (
                1 if index % 3 == 0 else rng.randrange(2000 if n_rows > 200 else 300)
            ),
            "dataset_id": 4711 if index % 3 == 1 else rng.randrange(12),
            "geometry": geometry,
            "typeStatus": "holotype" if index % 20 == 0 else None,
            "lifeStage": "a\x00" if index % 50 == 0 else None,
        }
        # Adjacent rows share one of the two identifiers, creating chains of transitive matches.
        row["occurrenceID"] = rng.choice(
            [f"id-{index // 2}"] * 8 + [None, "", f"ID-{index // 2}"]
        )
        row["catalogNumber"] = rng.choice([f"id-{(index + 1) // 2}", None, ""])
        rows.append(row)
    return rows


def _generate_archive(rng: random.Random, table_kind: str) -> list[dict]:
    """Generate a 300-row delivery, or a heavily corrupted version of its target or quarantine table."""
    source_target_pairs = {
        "year": [
            ("1987", 1987),
            (" 1987.0", 1987),
            ("many", None),
            (None, None),
            ("1e3", 1000),
            ("19.5", None),
        ],
        "locality": [
            ("a\r\nb", "a  b"),
            ("", None),
            ('say "hi"', 'say "hi"'),
            (" x ", " x "),
            ("n\x00ul", "nul"),
        ],
        "geometry": [(None, None), (b"\x01", None), (point(1, 2), "POINT (1 2)")],
        "depth": [(nan, None), (inf, inf), (0.1, 0.1)],
        "individualCount": [(2**53 + 1, 2**53 + 1), (None, None)],
        "decimalLatitude": [(2.0, 2.0)] * 6 + [(nan, None), (-inf, -inf)],
    }
    rows, delivery_rng = [], random.Random(1)
    for index in range(300):
        row = {
            name: delivery_rng.choice(pool)[table_kind != "delivery"]
            for name, pool in source_target_pairs.items()
        }
        row |= {
            "row_seq": index**3 - 9,
            "record_id": index,
            "dataset_id": index % 3,
            "decimalLongitude": 1.0,
        }
        corruptions = [
            {"row_seq": 2**62 + index % 5},
            {"depth": nan},
            {"locality": ""},
            {"dataset_id": None},
            {"year": 0},
        ]
        n_copies = rng.choice(
            {
                "delivery": [1],
                "target": [1, 1, 1, 1, 0, 0, 3],
                "quarantine": [0, 0, 0, 1],
            }[table_kind]
        )
        rows += [
            (
                row
                if table_kind == "delivery" or rng.random() < 0.8
                else row | rng.choice(corruptions)
            )
        ] * n_copies
    return rows


def _generate_metrics_log(rng: random.Random) -> list[dict]:
    rows, timestamp = [], START_TIME
    for index in range(400):
        timestamp += timedelta(
            seconds=rng.choice([0, 0.25, 1, 20, 300, 300.000001, -301])
        )
        seconds = rng.choice([None, nan, inf, 0.0, -1.0, 0.5, 2.0, 4.0, 4.0])
        n_rows = rng.choice([None, 0, 100, 9000])
        row = {
            "timestamp": (
                rng.choice(INVALID_TIMESTAMPS)
                if rng.random() < 0.15
                else timestamp.isoformat()
            ),
            "processing_time": seconds,
            "rows_processed": n_rows,
            "rows_per_second": rng.choice(
                [
                    None,
                    nan,
                    0.0,
                    -1.0,
                    25.0,
                    50.0,
                    2250.0,
                    rng.uniform(1, 99),
                    rng.random(),
                ]
            ),
            "cpu_usage": rng.choice(
                [
                    None,
                    nan,
                    inf,
                    1e19,
                    -1.0,
                    0.0,
                    9.99,
                    40.0,
                    40.75,
                    100.0,
                    rng.uniform(0, 101),
                ]
            ),
            "batch_size": rng.choice([None, 1000, 10000]) if index else 7,
            "memory_mb": rng.choice(
                [None, nan, inf, 512.0, rng.uniform(1, 4096), rng.uniform(1, 4096)]
            ),
        }
        row_overrides = {50: dict.fromkeys(row), 90: row | {"rows_per_second": inf}}
        row = row_overrides.get(index) or (
            rows[5] if index > 5 and index % 3 == 1 else row
        )
        rows.append(row | {"seq": index**3 - 1000})
    return rows


def _generate_chunk_readings(rng: random.Random) -> list[dict]:
    rows = []
    for run_id, n_chunks in enumerate([150, 60, 40, 30, 12, 5, 2, 1, 1, 1], start=-1):
        for chunk_id in range(n_chunks):
            if n_chunks > 1 and (rng.random() < 0.15 or 70 <= chunk_id < 90):
                continue
            started_at = START_TIME + timedelta(
                seconds=40 * chunk_id + rng.choice([0, 0.5, -60])
            )
            ended_at = started_at + timedelta(
                seconds=rng.choice([0, -1, 1, 1, 1, 1.000001, 3, 3.000001, 50])
            )
            row = {
                "run_id": run_id,
                "chunk_id": chunk_id,
                "outcome": rng.choice(
                    ["loaded"] * 5
                    + ["failed", "failed", "misaligned", "empty", "Loaded", None]
                ),
                "started_at": rng.choice([started_at] * 9 + [None]),
                "ended_at": rng.choice([ended_at] * 9 + [None]),
                "rows_processed": rng.choice([None, 0, 10, 9999]),
                "batch_size": rng.choice([None, 10000]),
                "cpu_percent": rng.choice(
                    [None, nan, inf, 5.0, 60.0, 60.5, 61.0, 99.0]
                ),
                "memory_bytes": rng.choice([None, 2**30, 2**30 + chunk_id * 4096]),
            }
            rows += [row] * rng.choice([1, 1, 1, 2, 3])
    return rows


def _generate_task_events(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(400):
        if index % 4 == 0:
            job_group = rng.choice(
                [f"chunk-{index % 7}"] * 4
                + ["chunk-007", "chunk-", "chunk-1x", "Chunk-1", None]
            )
            properties = {"spark.jobGroup.id": job_group} if job_group else {}
            stage_ids = rng.sample(range(30), rng.randrange(3))
            event = {
                "Event": "SparkListenerJobStart",
                "Job ID": index,
                "Stage IDs": stage_ids,
                "Properties": properties,
            }
        else:
            event_type = rng.choice(
                ["SparkListenerTaskEnd"] * 9 + ["SparkListenerTaskEndless"]
            )
            event = {
                "Event": event_type,
                "Stage ID": rng.randrange(32),
                "Task Info": {"Task ID": index},
            }
            metrics = {
                "Executor Run Time": rng.choice([0, 9]),
                "Executor CPU Time": 10**6,
                "Peak Execution Memory": index,
            }
            event |= rng.choice(
                [
                    {},
                    {"Task Metrics": metrics},
                    {"Task Metrics": dict(list(metrics.items())[1:])},
                ]
            )
        line = json.dumps(event)
        line = rng.choice(
            [line] * 8
            + [line[:-1], line[: rng.randrange(len(line))], None, f"[{line}]"]
        )
        rows += [{"run_id": index % 3, "line": line}] * rng.choice([1, 1, 2])
    return rows


def _generate_failed_chunk_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(fields: list) -> str:
        csv.writer(buffer := io.StringIO(), lineterminator="").writerow(fields)
        return buffer.getvalue()

    single_line_texts = [
        text
        for text in EDGE_CASE_STRINGS
        if text is None or not set(text) & {"\r", "\n"}
    ]
    value_pools = {
        "record_id": [
            "1",
            "1",
            "1.0",
            "2",
            "3",
            "4",
            "5",
            " 6",
            "7",
            "8",
            "",
            "x",
            "2.5",
        ],
        **dict.fromkeys(
            ["dataset_id", "aphiaid", "individualCount"],
            [*NUMERIC_STRINGS, "2.5", "9007199254740993"],
        ),
        **dict.fromkeys(
            ["decimalLatitude", "decimalLongitude"],
            ["1.5", "-2", "1e1", "999"] * 4 + ["", "nan", "1d"],
        ),
        **dict.fromkeys(
            ["scientificName", "locality", "geometry", "extra, quoted"],
            single_line_texts,
        ),
    }
    file_names = [
        f"failed_chunk_{chunk}_202507{day:02d}_020000.csv"
        for chunk, day in [(1, 1), (1, 2), (10, 2), (7, 32)]
    ]
    rows = []
    for name in [
        *file_names,
        "failed_chunk_3_20250801_000000 (copy).csv",
        "headless.csv",
        "narrow.csv",
        "broken.csv",
    ]:
        header = rng.sample(
            list(value_pools), 4 if name == "narrow.csv" else len(value_pools)
        )
        lines = ['"open' if name == "broken.csv" else to_csv_line(header)]
        for _ in range(30):
            line = to_csv_line([rng.choice(value_pools[column]) for column in header])
            lines.append(
                rng.choice(
                    [line] * 6 + [line[: rng.randrange(len(line))], f"{line},more", ""]
                )
            )
        rows += [
            {"file_name": name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines)
        ]
    return [
        row for row in rows if (row["file_name"], row["line_no"]) != ("headless.csv", 0)
    ]


def write_edge_case_tables(output_dir: Path, like: Path, seed: int = 0) -> None:
    """Write every table to ``output_dir`` in random row order, using the schemas of the tables in ``like``."""
    rng = random.Random(seed)
    builders = {
        "occurrences": lambda schema: _generate_occurrences(rng, schema, 600),
        "occurrence_updates": lambda schema: _generate_occurrences(rng, schema, 200),
        "catalog_columns": lambda _: pq.read_table(
            like / "catalog_columns.parquet"
        ).to_pylist(),
        "metrics_log": lambda _: _generate_metrics_log(rng),
        "chunk_readings": lambda _: _generate_chunk_readings(rng),
        "task_events": lambda _: _generate_task_events(rng),
        "failed_chunk_lines": lambda _: _generate_failed_chunk_lines(rng),
        "archive_delivery": lambda _: _generate_archive(rng, "delivery"),
        "archive_target": lambda _: _generate_archive(rng, "target"),
        "archive_quarantine": lambda _: _generate_archive(rng, "quarantine"),
    }
    for name, build in builders.items():
        schema = ds.dataset(like / f"{name}.parquet").schema
        rows = build(schema)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )

"""Test audits and reports on small inputs against hand-calculated results."""

from datetime import datetime, timedelta
from math import inf, nan

import pytest

from tests.helpers import rows
from tidesift.audits.dates import event_date_audit
from tidesift.audits.drift import delivery_diff
from tidesift.audits.places import coordinate_audit, occurrence_grid
from tidesift.audits.rehearsal import chunk_size_tradeoff, reject_reason_summary
from tidesift.audits.taxonomy import taxon_lineage_conflicts, taxon_lineage_fill
from tidesift.monitoring import log_reports, run_reports
from tidesift.sources.metrics_log import LOGGED_FIELDS
from tidesift.vocabulary import MAIN_TAXONOMIC_RANKS

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
READINGS_SCHEMA = (
    "run_id bigint, chunk_id bigint, outcome string, rows_processed bigint"
)


def second(offset_seconds: float | None) -> datetime | None:
    return None if offset_seconds is None else JUNE + timedelta(seconds=offset_seconds)


def create_timed_readings_df(spark, readings: list[tuple]):
    """Build readings from (run, chunk, outcome, start, end, CPU) tuples. Each reports ten rows and is duplicated."""
    data = [
        (*key, 10, second(start), second(end), cpu)
        for *key, start, end, cpu in readings
    ]
    schema = f"{READINGS_SCHEMA}, started_at timestamp_ntz, ended_at timestamp_ntz, cpu_percent double"
    return spark.createDataFrame(data * 2, schema)


def metrics_log(spark, *row_overrides: dict):
    """Build a metrics log with one entry per dict of overrides, applied on top of valid defaults."""
    defaults = dict(
        zip(LOGGED_FIELDS.names, ["2025-06-01T00:00:00", 2.0, 10, 5.0, 50.0, 10, 64.0])
    )
    entries = [
        defaults | overrides | {"seq": seq}
        for seq, overrides in enumerate(row_overrides)
    ]
    return spark.createDataFrame(entries, f"seq bigint, {LOGGED_FIELDS.toDDL()}")


def create_lineage_df(spark, lineages: list[str]):
    data = [
        (seq, *(None if cell == "-" else float(cell) for cell in ids.split()))
        for seq, ids in enumerate(lineages)
    ]
    return spark.createDataFrame(
        data,
        ", ".join(
            ["row_seq bigint", *(f"{rank}id double" for rank in MAIN_TAXONOMIC_RANKS)]
        ),
    )


def test_delivery_diff(spark):
    def create_delivery_df(extra_ddl: str, defaults: dict, versions: list[tuple]):
        shared = {
            "decimalLatitude": 1.0,
            "decimalLongitude": None,
            "occurrenceRemarks": None,
            "scientificName": "A  b",
        }
        data = [
            {
                "row_seq": seq,
                "record_id": record_id,
                "modified": modified,
                **shared,
                **defaults,
                **overrides,
            }
            for seq, (record_id, modified, overrides) in enumerate(versions)
        ]
        key_ddl = "row_seq bigint, record_id bigint, modified timestamp_ntz"
        value_ddl = "decimalLatitude double, decimalLongitude double, occurrenceRemarks string, scientificName string"
        return spark.createDataFrame(data, f"{key_ddl}, {value_ddl}, {extra_ddl}")

    renamed = {"scientificName": "a  b"}
    reformatted = {
        "scientificName": "A\r\nb",
        "occurrenceRemarks": "",
        "decimalLongitude": nan,
    }
    dump = [
        *((record_id, JUNE, {}) for record_id in range(1, 7)),
        (1, MAY, renamed),
        (7, None, {}),
    ]
    update = [
        (0, JUNE, {}),
        (1, MAY, reformatted),
        (2, MAY, renamed),
        (3, None, {"decimalLatitude": None}),
        (4, JUNE, {"scientificName": "A  b ", "aphiaid": "6", "individualCount": 7.5}),
        *[(5, JUNE, renamed), (5, JUNE, {}), (5, None, renamed)],
        (7, None, {"occurrenceRemarks": " "}),
    ]
    actual = delivery_diff(
        create_delivery_df(
            "aphiaid double, individualCount string",
            {"aphiaid": 5.0, "individualCount": "7.0"},
            dump,
        ),
        create_delivery_df(
            "aphiaid string, individualCount double",
            {"aphiaid": "05", "individualCount": 7.0},
            update,
        ),
    )
    assert rows(actual) == [
        (0, "new", None),
        (1, "unchanged", ""),
        (2, "stale", "scientificName"),
        (3, "stale", "decimalLatitude"),
        (4, "changed", "aphiaid,individualCount,scientificName"),
        (5, "unchanged", ""),
        (7, "changed", "occurrenceRemarks"),
    ]


def test_event_date_audit(spark):
    cases = {
        "agrees": [
            (2024, "02", 29.0, "2024-02-29T1"),
            (9, "7.0", 1.0, "0009-07-01"),
            (1582, "10", 9.0, "1582-10-09"),
        ],
        "differs": [(2024, "7", 1.0, "2024-01-07"), (2024, "7", 1.0, "2024-13-45")],
        "impossible": [
            (1900, "2", 29.0, "1900-02-29"),
            (0, "1", 1.0, None),
            (10_000, "1", 1.0, ""),
            (1, "1", 0.0, ""),
        ],
        "incomplete": [
            (None, "7", 1.0, "2024-07-01"),
            (2024, "Jul", 1.0, None),
            (2024, "13", 1.5, None),
        ],
        "unchecked": [
            (2024, "7", 1.0, text)
            for text in (None, " 2024-07-01", "2024-7-1", "٢٠٢٤-07-01", "2024")
        ],
    }
    data = [
        (10 * i + j, 1, *row)
        for i, case_rows in enumerate(cases.values())
        for j, row in enumerate(case_rows)
    ]
    schema = "row_seq bigint, dataset_id bigint, year int, month string, day double, eventDate string"
    actual = event_date_audit(
        spark.createDataFrame([*data, (99, 2, *cases["agrees"][0])], schema)
    )
    expected = [
        (1, verdict, len(case_rows), 10 * i)
        for i, (verdict, case_rows) in enumerate(cases.items())
    ]
    assert rows(actual) == [*expected, (2, "agrees", 1, 99)]


def test_taxon_lineage_fill(spark):
    lineages = [
        "1 20 300 - - - -",
        "1 20 301 - - - -",
        "1 10 - - - - -",
        "1 - - - - - 7",
        "1 2.5 999 - - - -",
        "- - 300 4000 - - -",
        "2 - 301 - - - -",
        *["1 - 301 - - - -"] * 2,
    ]
    assert rows(taxon_lineage_fill(create_lineage_df(spark, lineages))) == [
        (0, 20, 300, 4000, None, None, None, 1),
        (3, 20, 300, 4000, None, None, 7, 3),
        (4, 20, 999, None, None, None, None, 1),
        (7, 20, 301, None, None, None, None, 1),
        (8, 20, 301, None, None, None, None, 1),
    ]


def test_metrics_runs(spark):
    def make_timestamp(*time_parts: int) -> datetime:
        return datetime(2025, 7, 1, *time_parts)

    times = [
        "10:05:00",
        "10:00:00",
        "25:00:00",
        "10:05:00",
        "10:10:00.000001",
        None,
        "10:04:59",
        "10:04:59",
    ]
    counts = [1, 2, 100, None, None, 100, 8, 8]
    entries = [
        (10 * seq, time and f"2025-07-01T{time}", count)
        for seq, (time, count) in enumerate(zip(times, counts))
    ]
    log = spark.createDataFrame(
        entries[::-1], "seq bigint, timestamp string, rows_processed bigint"
    )
    assert rows(log_reports.summarise_runs(log)) == [
        (0, 0, 30, 3, make_timestamp(10), make_timestamp(10, 5), 3),
        (1, 40, 40, 1, make_timestamp(10, 10, 0, 1), make_timestamp(10, 10, 0, 1), 0),
        (2, 60, 70, 2, make_timestamp(10, 4, 59), make_timestamp(10, 4, 59), 16),
    ]


def test_unloaded_chunk_ranges(spark):
    outcomes = {
        2: None,
        3: "failed",
        4: "misaligned",
        5: "empty",
        6: "failed",
        8: "Loaded",
        10: "loaded",
        11: "failed",
    }
    readings = [
        *((1, chunk_id, outcome, 0) for chunk_id, outcome in outcomes.items()),
        (2, 0, "loaded", 0),
    ]
    assert rows(
        run_reports.unloaded_chunk_ranges(
            spark.createDataFrame(readings * 2, READINGS_SCHEMA)
        )
    ) == [
        (1, 0, 2, "unknown", 3),
        (1, 3, 4, "quarantined", 2),
        (1, 6, 6, "quarantined", 1),
        (1, 7, 9, "unknown", 3),
        (1, 11, 11, "quarantined", 1),
    ]


def test_load_totals_and_running_total(spark):
    data = [
        ("loaded", 5),
        ("failed", 7),
        ("misaligned", 9),
        ("empty", 0),
        ("loaded", None),
        (None, 3),
        ("loaded", 1),
    ]
    readings = spark.createDataFrame(
        [(1, chunk_id, *row) for chunk_id, row in enumerate(data)] * 2, READINGS_SCHEMA
    )
    assert rows(run_reports.load_totals(readings)) == [(1, 7, 3, 1, 1, 1, 6, 16)]
    totals = run_reports.load_running_total(readings)
    assert rows(totals, "chunk_id", "total_so_far") == [(0, 5), (1, 5), (4, 5), (6, 6)]


def test_coordinate_audit_and_grid(spark):
    points = [(nan, 1.0), (120.0, 90.0), (120.0, 91.0), (0.0, -0.0)]
    points += [(90.0, 180.0), (89.5, 179.0), (-0.5, 0.0), (0.0, 1.0)]
    schema = [
        "row_seq",
        "dataset_id",
        "record_id",
        "speciesid",
        "decimalLatitude",
        "decimalLongitude",
    ]
    raw = spark.createDataFrame(
        [(seq, 1, seq // 2, seq, *point) for seq, point in enumerate(points)], schema
    )
    assert rows(coordinate_audit(raw), "first_row_seq", "verdict", "share") == [
        *zip(
            range(4), ["missing", "likely_swapped", "out_of_range", "zero"], [0.125] * 4
        ),
        (4, "valid", 0.5),
    ]
    single_row_cells = [(*cell, 1, 1, 1, 1) for cell in [(-1, 0), (0, 0), (0, 1)]]
    assert rows(occurrence_grid(raw)) == [*single_row_cells, (89, 179, 2, 1, 1, 2)]


def test_taxon_lineage_conflicts(spark):
    prefixes = ["1 20 300", "1 20 -", "1 10 301", "1 2.5 -", "2 10 300", "2 - 302"]
    actual = taxon_lineage_conflicts(
        create_lineage_df(spark, [f"{prefix} - - - -" for prefix in prefixes])
    )
    assert rows(actual) == [("genus", 10, 2, 300, 2, 1), ("species", 1, 2, 20, 3, 1)]


def test_reject_reasons_and_chunk_sizes(spark):
    data = [(1.0, "7", "a"), (1.0, "many", ""), (None, "2.5", "a"), (nan, "1", "a")]
    data += [
        (1.0, "2.5", "\x00"),
        (1.0, "1", "a"),
        (1.0, "1e30", None),
        (1.0, "1", "a"),
        (1.0, None, None),
    ]
    schema = [
        "row_seq",
        "dataset_id",
        "decimalLongitude",
        "decimalLatitude",
        "individualCount",
        "locality",
    ]
    raw = spark.createDataFrame(
        [(seq, 9, 1.0, *row) for seq, row in enumerate(data)], schema
    )
    expected_reasons = [
        (9, "individualCount", "unfit_integer", 2, 4),
        (9, "locality", "nul_character", 1, 4),
    ]
    assert rows(reject_reason_summary(raw)) == expected_reasons
    assert rows(chunk_size_tradeoff(raw, [2, 8, 16])) == [
        (2, 5, 1, 2, 3, 2),
        (8, 2, 0, 1, 1, 4),
        (16, 1, 0, 1, 0, 5),
    ]


def test_slow_chunks(spark):
    data = [
        ("loaded", 1),
        ("loaded", 1),
        ("failed", 1),
        ("loaded", 3),
        ("loaded", 6),
        ("failed", 6.000001),
    ]
    data += [("empty", 99), ("loaded", 0), ("loaded", None)]
    readings = create_timed_readings_df(
        spark,
        [
            (1, chunk, outcome, 0, end, None)
            for chunk, (outcome, end) in enumerate(data)
        ],
    )
    assert rows(run_reports.slow_chunks(readings)) == [(1, 5, 6.000001, 2, 10)]


def test_high_cpu_episodes(spark):
    cpu_by_chunk = {0: 61.0, 1: nan, 2: inf, 5: 99.0, 6: 60.0}
    readings = [
        *((1, i, None, i, i + 1, cpu) for i, cpu in cpu_by_chunk.items()),
        (1, 7, "empty", None, None, 70.0),
    ]
    actual = run_reports.high_cpu_episodes(create_timed_readings_df(spark, readings))
    assert rows(actual) == [
        (1, 0, 5, 2, 99, second(0), second(6)),
        (1, 7, 7, 1, 70, None, None),
    ]


def test_run_time_breakdown(spark):
    data = [
        (1, 0, "loaded", 0, 2),
        (1, 1, "loaded", 50, 40),
        (1, 2, "failed", 5, 10),
        (1, 3, "loaded", 9, 10),
    ]
    data += [
        (2, 0, "loaded", 3, 3),
        (3, 0, "loaded", None, 1),
        (4, 0, None, 0, 4),
        (4, 1, None, 1, 2),
    ]
    actual = run_reports.run_time_breakdown(
        create_timed_readings_df(spark, [(*reading, None) for reading in data])
    )
    assert rows(actual) == [
        (1, 10, 8, 3, 20, 2),
        (2, 0, 0, None, 10, 0),
        (4, 4, 5, -3, 0, 0),
    ]


def test_memory_growth_by_run(spark):
    readings = [
        (1, 2, 3 << 20),
        (1, 1, 8 << 20),
        (1, 1, 8 << 20),
        (1, 0, 1 << 20),
        (1, 3, None),
        (2, 0, 1 << 19),
    ]
    actual = run_reports.memory_growth_by_run(
        spark.createDataFrame(readings, ["run_id", "chunk_id", "memory_bytes"])
    )
    assert rows(actual) == [
        (1, 3, 1, 3, 8, pytest.approx(1)),
        (2, 1, 0.5, 0.5, 0.5, None),
    ]


def test_metrics_log_audit(spark):
    valid = [
        {},
        {"rows_per_second": 5.000001},
        {"processing_time": -1.0, "rows_per_second": 0.0},
    ]
    invalid = [
        {"rows_per_second": 5.0001},
        {"rows_per_second": inf},
        *[{"timestamp": None, "cpu_usage": nan}] * 2,
    ]
    assert rows(
        log_reports.metrics_log_audit(metrics_log(spark, *valid, *invalid))
    ) == [
        (3, "wrong_rate"),
        (4, "missing_value"),
        *(
            (seq, problem)
            for seq in (5, 6)
            for problem in ("bad_time", "missing_value")
        ),
        (6, "repeated"),
    ]


def test_metrics_hourly_series(spark):
    hour_end = {
        "timestamp": "2025-06-01T00:59:59.9",
        "rows_per_second": 20.0,
        "rows_processed": None,
        "memory_mb": inf,
    }
    next_hour = {"timestamp": "2025-06-01T01:00:00", "cpu_usage": nan}
    log = metrics_log(
        spark, {}, {}, hour_end, next_hour, {"rows_per_second": inf}, {"timestamp": ""}
    )
    assert rows(log_reports.metrics_hourly_series(log)) == [
        (JUNE, 3, 20, 5, 10, 20, 50, 64, 2),
        (second(3_600), 1, 10, 5, 5, 5, None, 64, 2),
    ]


def test_cpu_throughput_bands(spark):
    points = [
        (0.0, 2.0),
        (9.9, 6.0),
        (100.0, 4.0),
        (90.0, 1.0),
        (95.0, 10.0),
        (100.5, 9.0),
        (50.0, 0.0),
        (nan, 9.0),
    ]
    log = metrics_log(
        spark, *({"cpu_usage": cpu, "rows_per_second": rate} for cpu, rate in points)
    )
    assert rows(log_reports.cpu_throughput_bands(log)) == [
        (0, 2, 4, 4, True),
        (90, 3, 5, 4, False),
    ]

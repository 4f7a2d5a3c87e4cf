"""Validate approximations, samples and models against exact results and held-out data."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, coalesce, col, expr, lit, when

from tests.helpers import rows, values
from tidesift.audits import queries as audits
from tidesift.audits.sampling import inspection_sample
from tidesift.audits.species_ranges import implausible_locations
from tidesift.functions.geometry import describe_geometry
from tidesift.monitoring import queries as monitoring
from tidesift.monitoring.log_reports import PERCENTILE_METRICS
from tidesift.monitoring.regimes import FEATURE_COLUMNS, cluster_load_regimes
from tidesift.monitoring.time_model import (
    FEATURES,
    predict_batch_times,
    train_batch_time_model,
)
from tidesift.sources.tables import read_table


def filter_finite_rows(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    return pdf[np.isfinite(pdf[list(columns)]).all(axis=1)]


def test_approx_cardinality_is_within_five_percent(spark, any_dir):
    occurrences_pdf = pd.read_parquet(f"{any_dir}/occurrences.parquet").drop(
        columns=["keywords", "measurement"]
    )
    estimates = audits.approx_column_cardinality(spark, any_dir).collect()
    assert {
        row.column_name: row.n_filled for row in estimates
    } == occurrences_pdf.count().to_dict()
    for name, n_filled, n_distinct in estimates:
        exact = len(set(occurrences_pdf[name].dropna()))
        assert abs(n_distinct - exact) <= max(2, 0.05 * exact) and (
            n_distinct == 0
        ) == (n_filled == 0)


def test_approx_percentiles_are_within_rank_tolerance(spark, any_dir):
    log_pdf = (
        pd.read_parquet(f"{any_dir}/metrics_log.parquet")
        .query("rows_per_second > 0")
        .fillna({"batch_size": -1})
    )
    groups = (
        filter_finite_rows(log_pdf.melt("batch_size", PERCENTILE_METRICS), ["value"])
        .groupby(["batch_size", "variable"])
        .value
    )
    estimates = (
        monitoring.approx_metric_percentiles(spark, any_dir).fillna(-1).collect()
    )
    assert len(estimates) == groups.ngroups
    for batch_size, metric, n_values, *percentiles in estimates:
        sorted_values = np.sort(groups.get_group((batch_size, metric)))
        assert n_values == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert np.abs(ranks - quantile * n_values).min() <= 0.001 * n_values + 1


def test_sample_is_full_size_uniform_and_unmodified(spark, any_dir):
    located_pdf = pd.read_parquet(f"{any_dir}/occurrences.parquet").dropna(
        subset=["decimalLatitude", "decimalLongitude"]
    )
    datasets = located_pdf.groupby("dataset_id").row_seq
    located_pdf = located_pdf.assign(
        n_located=datasets.transform("size"), rank=datasets.rank()
    ).set_index("row_seq")
    sample_pdf = (
        audits.inspection_sample(spark, any_dir)
        .toArrow()
        .to_pandas()
        .set_index("row_seq")
        .sort_index()
    )
    expected_pdf = located_pdf.loc[sample_pdf.index]

    shared_columns = ["dataset_id", "n_located", "scientificName", "individualCount"]
    assert sample_pdf.index.is_unique and sample_pdf[shared_columns].equals(
        expected_pdf[shared_columns]
    )
    assert (
        sample_pdf.groupby("dataset_id").size().to_dict()
        == datasets.size().clip(upper=20).to_dict()
    )
    assert (
        sample_pdf.sample_no == sample_pdf.groupby("dataset_id").cumcount() + 1
    ).all()
    assert abs(
        ((expected_pdf["rank"] - 0.5) / expected_pdf.n_located).mean() - 0.5
    ) <= 1.5 / math.sqrt(len(sample_pdf))


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "occurrences")
    baseline = rows(inspection_sample(raw_df, []))
    assert (
        rows(inspection_sample(raw_df.repartition(7), []))
        == baseline
        != rows(inspection_sample(raw_df, [], seed=1))
    )


def test_time_model_is_no_worse_than_least_squares_on_held_out_rows(spark, any_dir):
    log_pdf = filter_finite_rows(
        pd.read_parquet(f"{any_dir}/metrics_log.parquet"),
        ["processing_time", *FEATURES],
    )
    log_pdf = log_pdf.query("processing_time > 0").sort_values("seq")
    held_out = (log_pdf.seq % 5 == 0).to_numpy()
    seconds = log_pdf.processing_time.to_numpy()
    design_matrix = np.c_[
        np.ones(len(log_pdf)),
        log_pdf[list(FEATURES)] / log_pdf[list(FEATURES)].abs().max(),
    ]
    baseline = (
        design_matrix
        @ np.linalg.lstsq(design_matrix[~held_out], seconds[~held_out], rcond=None)[0]
    )

    result_pdf = (
        monitoring.batch_time_model(spark, any_dir).toPandas().sort_values("seq")
    )
    assert (
        result_pdf.seq.tolist() == log_pdf.seq.tolist()
        and result_pdf.held_out.tolist() == held_out.tolist()
    )
    predicted = result_pdf.predicted_time.to_numpy()
    model_mae, baseline_mae = (
        np.abs(y_pred - seconds)[held_out].mean() for y_pred in (predicted, baseline)
    )
    assert model_mae <= 1.05 * baseline_mae


def test_held_out_labels_do_not_leak_into_saved_model(spark, data_dir, tmp_path):
    log_df = read_table(spark, data_dir, "metrics_log")
    trained = train_batch_time_model(log_df, str(tmp_path / "honest"))
    perturbed_df = log_df.withColumn(
        "processing_time",
        log_df.processing_time * ((log_df.seq % 5 == 0).cast("int") * 99 + 1),
    )
    train_batch_time_model(perturbed_df, str(tmp_path / "tampered"))

    scored_df = predict_batch_times(
        PipelineModel.load(str(tmp_path / "tampered" / "model")), log_df
    )
    expected, actual = (
        dict(rows(df, "seq", "predicted_time"))
        for df in (trained.predictions, scored_df)
    )
    assert {seq: actual[seq] for seq in expected} == pytest.approx(expected)
    quality = json.loads((tmp_path / "honest" / "quality.json").read_text())
    assert quality == {"held_out_mean_absolute_error": trained.held_out_error}


@pytest.mark.parametrize(
    "seqs, predicted", [([5, 10], None), ([1, 5], 2.0), ([1, 2, 3], 2.0)]
)
def test_time_model_handles_empty_and_tiny_training_sets(
    spark, tmp_path, seqs, predicted
):
    log_df = spark.createDataFrame(
        [(seq, 2.0, 10, 10, 5.0, 9.0) for seq in seqs],
        ["seq", "processing_time", *FEATURES],
    )
    predictions_df = train_batch_time_model(log_df, str(tmp_path / "model")).predictions
    assert values(predictions_df, "predicted_time") == [pytest.approx(predicted)] * len(
        seqs
    )


@pytest.mark.parametrize("n_training", [150, 999, 1_000])
def test_time_model_selection_depends_on_fit_not_training_size(
    spark, tmp_path, n_training
):
    rng = random.Random(n_training)
    batches = [
        (5 * index + 1, rng.randrange(10_000), rng.uniform(0, 100))
        for index in range(n_training)
    ]
    for name, contention, n_terms in [("additive", 0, 4), ("contended", 2, 6)]:
        data = [
            (
                seq,
                1 + n_rows / 1_000 * (1 + contention * cpu / 100) + rng.random(),
                n_rows,
                10_000,
                cpu,
                rng.random(),
            )
            for seq, n_rows, cpu in batches
        ]
        log_df = spark.createDataFrame(data, ["seq", "processing_time", *FEATURES])
        assert (
            train_batch_time_model(log_df, str(tmp_path / name))
            .model.stages[-1]
            .numFeatures
            == n_terms
        )


def test_regime_clusters_are_compact_ordered_and_saved(spark, any_dir, tmp_path):
    log_pdf = filter_finite_rows(
        pd.read_parquet(f"{any_dir}/metrics_log.parquet"), FEATURE_COLUMNS
    ).query("rows_per_second > 0")
    result_pdf = cluster_load_regimes(
        read_table(spark, any_dir, "metrics_log"), str(tmp_path / "summary")
    ).toPandas()
    features = result_pdf[list(FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result_pdf.regime).mean()
    nearest_centroid = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )

    assert sorted(result_pdf.seq) == sorted(log_pdf.seq)
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids.rows_per_second.is_monotonic_increasing
    )
    assert (nearest_centroid == result_pdf.regime).mean() >= 0.98
    summary_pdf = pd.read_parquet(tmp_path / "summary").sort_values("regime")
    assert (
        summary_pdf.n_batches.tolist() == result_pdf.groupby("regime").size().tolist()
    )
    assert summary_pdf.mean_memory_mb.tolist() == pytest.approx(
        result_pdf.groupby("regime").memory_mb.mean().tolist()
    )


@pytest.mark.parametrize("rates", [[], [3.0] * 5, [1.0] * 500 + [9.0, 2.0]])
def test_regime_count_is_capped_by_distinct_points(spark, tmp_path, rates):
    schema = "seq bigint, cpu_usage double, rows_per_second double, memory_mb double"
    log_df = spark.createDataFrame(
        [(seq, 0.1, rate, 7.0) for seq, rate in enumerate(rates)], schema
    )
    result_df = cluster_load_regimes(log_df, str(tmp_path / "summary"))
    assert sorted(set(rows(result_df, "regime", "rows_per_second"))) == list(
        enumerate(sorted(set(rates)))
    )


def test_injected_coordinate_errors_are_classified_without_false_positives(spark):
    rng = random.Random(10)
    range_centres = {
        1: [(45, -30)],
        2: [(-35, 179.5), (10, 60)],
        3: [(88, 0), (88, 120), (88, -120)],
    }
    inliers = [
        (species, min(90, rng.gauss(lat, 2)), (rng.gauss(lon, 2) + 180) % 360 - 180)
        for species, centres in range_centres.items()
        for lat, lon in centres
        for _ in range(150)
    ]
    rare_species_rows = [(4, 0.0, 0.0), (4, 50.0, 100.0)]
    errors = {
        (1, -30.0, 45.0): "swapped",
        (1, -45.0, -30.0): "latitude_sign",
        (2, 10.0, -60.0): "longitude_sign",
    }
    errors[3, 0.0, 0.0] = None
    unscored = [(None, 1.0, 1.0), (1, 91.0, 0.0), (1, None, 0.0), (1, math.nan, 0.0)]
    data = [
        *((species, float(lat), lon) for species, lat, lon in inliers),
        *rare_species_rows,
        *list(errors) * 200,
        *unscored,
    ]
    schema = "row_seq bigint, dataset_id bigint, speciesid bigint, decimalLatitude double, decimalLongitude double"
    raw_df = spark.createDataFrame(
        [(seq, int(row in rare_species_rows), *row) for seq, row in enumerate(data)],
        schema,
    )
    scored = implausible_locations(raw_df).collect()

    assert len(scored) == len(data) - len(unscored)
    assert {
        tuple(row[2:5]): row.likely_slip for row in scored if row.is_implausible
    } == errors
    assert (
        sorted(row[2:5] for row in scored if row.is_implausible is None)
        == rare_species_rows
    )


def test_injected_sign_errors_are_detected_even_in_rare_species_with_few_false_positives(
    spark, data_dir
):
    """Evaluate only rows whose geometry matches their coordinates. Each injected error moves a row by over 2,000 km."""
    raw_df = read_table(spark, data_dir, "occurrences")
    point = describe_geometry(raw_df.schema["geometry"])
    matches_geometry = (point.x == col("decimalLongitude")) & (
        point.y == col("decimalLatitude")
    )
    is_injected = expr("pmod(xxhash64(row_seq), 100) = 0 AND abs(decimalLatitude) > 10")
    corrupted_df = raw_df.withColumn(
        "decimalLatitude", when(is_injected, -1).otherwise(1) * col("decimalLatitude")
    )
    scored_df = implausible_locations(corrupted_df).join(
        raw_df.where(matches_geometry).select("row_seq"), "row_seq"
    )

    def compute_flag_rate(condition):
        return avg(when(condition, coalesce("is_implausible", lit(False)).cast("int")))

    conditions = [is_injected, is_injected & (col("n_sites") < 50), ~is_injected]
    recall, rare_species_recall, false_positive_rate = scored_df.agg(
        *map(compute_flag_rate, conditions)
    ).first()
    assert min(recall, rare_species_recall) > 0.8 and false_positive_rate < 0.01


def test_geometry_coordinate_mismatches_have_higher_outlier_scores(spark, data_dir):
    """Scoring does not use the geometry column, so a geometry/coordinate mismatch is an independent label."""
    scores_pdf = audits.implausible_locations(spark, data_dir).toPandas()
    mismatch_sql = "abs(point_y - decimalLatitude) > 20 OR abs(point_x - decimalLongitude) BETWEEN 20 AND 340"
    is_mismatch = scores_pdf.row_seq.isin(
        values(
            audits.geometry_coordinate_mismatch(spark, data_dir).where(mismatch_sql),
            "row_seq",
        )
    )
    assert (
        is_mismatch.sum() > 20
        and scores_pdf.score.rank(pct=True)[is_mismatch].mean() > 0.75
    )

"""Entry points that run each audit on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidesift.audits import (
    columns,
    dates,
    drift,
    duplicates,
    places,
    rehearsal,
    sampling,
    species_ranges,
    target_fit,
    taxonomy,
)
from tidesift.sources.tables import Tables, read_table


def failure_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows and the first invalid row of each chunk that would fail."""
    sample_columns = ["record_id", "scientificName", "individualCount"]
    return rehearsal.failure_sample(
        read_table(spark, data_dir, "occurrences"), sample_columns
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows by their outcome in a simulated chunked load."""
    return rehearsal.load_dry_run(read_table(spark, data_dir, "occurrences"))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by dataset, column and reject reason."""
    return rehearsal.reject_reason_summary(read_table(spark, data_dir, "occurrences"))


def chunk_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows that would be quarantined with failed chunks at each of four chunk sizes."""
    return rehearsal.chunk_size_tradeoff(read_table(spark, data_dir, "occurrences"))


def target_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery's columns align with each target table's schema."""
    tables = Tables(spark, data_dir)
    return target_fit.target_alignment_check(
        tables.deliveries(), tables.read("catalog_columns")
    )


def target_type_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in the dump that each target column would reject."""
    tables = Tables(spark, data_dir)
    return target_fit.target_type_fit(
        tables.read("occurrences"), tables.read("catalog_columns")
    )


def narrowest_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest column types, lengths and nullability that fit the cleaned dump."""
    return target_fit.narrowest_target(
        read_table(spark, data_dir, "occurrences"), "occurrence_fitted"
    )


def dataset_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's missing values and the values it would lose if sparse columns were dropped."""
    return columns.dataset_completeness(read_table(spark, data_dir, "occurrences"))


def text_hazard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile line breaks, tabs, quotes, NUL characters and lengths in each string column."""
    return columns.text_hazard_profile(read_table(spark, data_dir, "occurrences"))


def integer_coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that integer coercion keeps, sets to null or rejects in each column."""
    return columns.integer_coercion_audit(read_table(spark, data_dir, "occurrences"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each atomic column."""
    return columns.approx_column_cardinality(read_table(spark, data_dir, "occurrences"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, removed columns and type changes in the later delivery."""
    return drift.schema_drift_report(**Tables(spark, data_dir).deliveries())


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record-level changes that the later delivery would make."""
    return drift.delivery_diff(**Tables(spark, data_dir).deliveries())


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, swapped, out-of-range and zero coordinates per dataset."""
    return places.coordinate_audit(read_table(spark, data_dir, "occurrences"))


def geometry_coordinate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose point geometry does not match their coordinates."""
    return places.geometry_coordinate_mismatch(
        read_table(spark, data_dir, "occurrences")
    )


def geometry_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile geometry types, vertex counts and unparseable values per dataset."""
    return places.geometry_type_profile(read_table(spark, data_dir, "occurrences"))


def occurrence_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and species richness on a one-degree grid."""
    return places.occurrence_grid(read_table(spark, data_dir, "occurrences"))


def implausible_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each record's location is for its species."""
    return species_ranges.implausible_locations(
        read_table(spark, data_dir, "occurrences")
    )


def event_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per dataset, whether year, month and day form valid dates that match ``eventDate``."""
    return dates.event_date_audit(read_table(spark, data_dir, "occurrences"))


def taxon_lineage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taxa with more than one parent."""
    return taxonomy.taxon_lineage_conflicts(read_table(spark, data_dir, "occurrences"))


def taxon_lineage_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose missing taxonomic ranks can be imputed from other records."""
    return taxonomy.taxon_lineage_fill(read_table(spark, data_dir, "occurrences"))


def taxon_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record, species and dataset counts at every level from family to grand total."""
    return taxonomy.taxon_rollup(read_table(spark, data_dir, "occurrences"))


def duplicate_record_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate rows that are linked by shared identifiers."""
    return duplicates.duplicate_record_clusters(
        read_table(spark, data_dir, "occurrences")
    )


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty rows with coordinates from each dataset."""
    return sampling.inspection_sample(
        read_table(spark, data_dir, "occurrences"),
        ["scientificName", "individualCount"],
    )

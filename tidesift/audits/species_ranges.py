"""Spatial outlier detection based on species ranges estimated from the records themselves.

Ranges can have any shape and often span several seas, so they are modeled as counts of distinct sampling *sites* on a
grid rather than as a centre and a radius. Counting sites instead of rows prevents a heavily duplicated bad coordinate
from inflating its own density. The grid consists of 3D voxels, so the poles and antimeridian need no special handling.

Range estimates are unreliable for species with few sites, so counts are smoothed towards the sampling area of the
record's dataset, which acts as a prior with a weight of ``PRIOR_SITES`` sites. The prior at a location is the smaller
of the nearby fractions of the dataset's sites and of its ``finds`` (distinct species-site pairs). These pairs
distinguish a fixed station from a mistyped copy of its coordinates, since each counts as one site.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    cos,
    explode,
    floor,
    inline,
    least,
    lit,
    log10,
    radians,
    rint,
    sin,
    struct,
    transform,
    when,
)

from tidesift.audits.places import filter_valid_coordinates
from tidesift.operators.cleaning import coerce_integers
from tidesift.operators.joins import LookupTable
from tidesift.scratch import checkpoint
from tidesift.vocabulary import LATITUDE, LONGITUDE

NEIGHBOR_RADIUS_KM = 1_000
RARITY_THRESHOLD = 0.05
PRIOR_SITES = 10

_EARTH_RADIUS_KM = 6_371
_SITES_PER_DEGREE = 100
_VOXELS_PER_AXIS = 1 << 20
_MIN_CORRECTION_GAIN = 10
_ISOLATION_FACTOR = 10
_SITE_COORDINATES = ("site_lat", "site_lon")
_SITE_KEY = ("speciesid", "dataset_id", *_SITE_COORDINATES)
_VOXEL_COLUMNS = {
    error_type: f"{error_type or 'given'}_cube"
    for error_type in (None, "swapped", "latitude_sign", "longitude_sign")
}
_NO_VOXEL = -(1 << 63)
# A score depends on location only through its voxels, so sites that share this key are deduplicated and scored once.
_CASE_KEY = ("speciesid", "dataset_id", *_VOXEL_COLUMNS.values())
# For each count metric: the grouping key, then any other columns used with the coordinates for deduplication.
_COUNT_GROUP_KEYS = {
    "species": ["speciesid"],
    "area": ["dataset_id"],
    "finds": ["dataset_id", "speciesid"],
}


def implausible_locations(
    raw_df: DataFrame,
    radius_km: float = NEIGHBOR_RADIUS_KM,
    rarity_threshold: float = RARITY_THRESHOLD,
) -> DataFrame:
    """Compute a spatial outlier score for every row with a species ID and valid coordinates.

    ``n_nearby_sites`` is how many of the species' ``n_sites`` fall in the surrounding voxels, which cover at least
    ``radius_km``. ``score`` is the negative log10 of that fraction, smoothed and excluding the row's own site: 0 if all
    other sites are nearby, 2 if 1% are.

    When the fraction is at most ``rarity_threshold``, ``likely_slip`` names a data entry error whose correction would
    move the row into the species' range: ``swapped``, ``latitude_sign`` or ``longitude_sign``. A rare row is flagged
    ``is_implausible`` if such an error explains it or it is also isolated within its dataset; a small but genuine
    remote population is not. The flag is null when the species and dataset have too few sites for any location to be
    rare.
    """
    records_df = (
        coerce_integers(
            filter_valid_coordinates(raw_df).select(
                "row_seq", "dataset_id", "speciesid", LATITUDE, LONGITUDE
            )
        )
        .where(col("speciesid").isNotNull())
        .withColumn("site_lat", rint(col(LATITUDE) * _SITES_PER_DEGREE).cast("int"))
        .withColumn("site_lon", rint(col(LONGITUDE) * _SITES_PER_DEGREE).cast("int"))
    )
    site_scores_df = _score_sites(
        checkpoint(records_df.select(*_SITE_KEY).distinct()),
        radius_km,
        rarity_threshold,
    )
    scored_df = LookupTable(site_scores_df, _CASE_KEY).join(
        _with_voxels(records_df, radius_km), "inner", spread_by="row_seq"
    )
    return scored_df.select(
        *records_df.drop(*_SITE_COORDINATES).columns,
        *site_scores_df.drop(*_CASE_KEY).columns,
    )


def count_nearby_sites(
    sites_df: DataFrame, group_key: str, radius_km: float = NEIGHBOR_RADIUS_KM
) -> DataFrame:
    """Count sites per ``group_key``, both in total and within each voxel plus its 26 neighbors.

    Each window partition is bounded by the number of voxels in the grid.
    """
    neighbor_offsets = [
        (x * _VOXELS_PER_AXIS + y) * _VOXELS_PER_AXIS + z
        for x, y, z in product((-1, 0, 1), repeat=3)
    ]
    return (
        sites_df.groupBy(
            group_key,
            _cube(col("site_lat"), col("site_lon"), radius_km).alias("own_cube"),
        )
        .count()
        .withColumn("n_sites", F.sum("count").over(Window.partitionBy(group_key)))
        .withColumn("step", explode(lit(neighbor_offsets)))
        .groupBy(group_key, (col("own_cube") + col("step")).alias("cube"))
        .agg(F.max("n_sites").alias("n_sites"), F.sum("count").alias("n_nearby_sites"))
    )


def _cube(site_lat: Column, site_lon: Column, edge_km: float) -> Column:
    latitude = radians(site_lat / _SITES_PER_DEGREE)
    longitude = radians(site_lon / _SITES_PER_DEGREE)
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    x, y, z = (
        floor(component * (_EARTH_RADIUS_KM / edge_km)) for component in unit_vector
    )
    return (x * _VOXELS_PER_AXIS + y) * _VOXELS_PER_AXIS + z


def _with_voxels(sites_df: DataFrame, radius_km: float) -> DataFrame:
    """Replace the site coordinates with voxel IDs for the original location and each candidate correction."""
    lat, lon = col("site_lat"), col("site_lon")
    voxels = {
        None: _cube(lat, lon, radius_km),
        "swapped": when(
            F.abs(lon) <= 90 * _SITES_PER_DEGREE, _cube(lon, lat, radius_km)
        ),
        "latitude_sign": _cube(-lat, lon, radius_km),
        "longitude_sign": _cube(lat, -lon, radius_km),
    }
    non_null_voxels = {
        _VOXEL_COLUMNS[error_type]: coalesce(voxel, lit(_NO_VOXEL))
        for error_type, voxel in voxels.items()
    }
    return sites_df.withColumns(non_null_voxels).drop(*_SITE_COORDINATES)


def _build_location_candidates(sites_df: DataFrame, radius_km: float) -> DataFrame:
    """Explode each ``_CASE_KEY`` into its original and corrected voxels, joined to their species and dataset counts."""
    candidate_structs = [
        struct(lit(error_type).cast("string").alias("slip"), col(name).alias("cube"))
        for error_type, name in _VOXEL_COLUMNS.items()
    ]
    distinct_keys_df = checkpoint(_with_voxels(sites_df, radius_km).distinct())
    candidates_df = distinct_keys_df.select(
        "*", inline(array(*candidate_structs))
    ).where(col("cube") != _NO_VOXEL)
    counts = {
        metric: _count_sites_by_group(sites_df, metric, radius_km)
        for metric in _COUNT_GROUP_KEYS
    }
    species_lookup = LookupTable(counts["species"], ["speciesid", "cube"])
    dataset_lookup = LookupTable(
        counts["area"].join(counts["finds"], ["dataset_id", "cube"]),
        ["dataset_id", "cube"],
    )
    candidates_df = dataset_lookup.join(candidates_df, "left", spread_by="speciesid")
    return species_lookup.join(candidates_df, "left", spread_by="dataset_id").fillna(0)


def _count_sites_by_group(
    sites_df: DataFrame, metric: str, radius_km: float
) -> DataFrame:
    projected_df = sites_df.select(*_COUNT_GROUP_KEYS[metric], *_SITE_COORDINATES)
    distinct_df = (
        projected_df
        if len(projected_df.columns) == len(_SITE_KEY)
        else projected_df.distinct()
    )
    counts_df = count_nearby_sites(distinct_df, _COUNT_GROUP_KEYS[metric][0], radius_km)
    return counts_df.withColumnsRenamed(
        {"n_sites": f"all_{metric}", "n_nearby_sites": metric}
    )


def _smoothed_share(get_nearby_count: Callable[[str], Column]) -> Column:
    """Return the smoothed fraction of a species' sites near a location, given the nearby count for each metric."""
    dataset_prior = least(
        *(
            (get_nearby_count(metric) + 0.5) / col(f"all_{metric}")
            for metric in ("area", "finds")
        )
    )
    return (get_nearby_count("species") + PRIOR_SITES * dataset_prior) / (
        col("all_species") - 1 + PRIOR_SITES
    )


def _score_sites(
    sites_df: DataFrame, radius_km: float, rarity_threshold: float
) -> DataFrame:
    def score_correction(candidate: Column) -> Column:
        return struct(
            _smoothed_share(candidate.getField).alias("share"),
            candidate["slip"].alias("slip"),
        )

    is_original = col("slip").isNull()
    counts = struct(*_COUNT_GROUP_KEYS, "slip")
    share = _smoothed_share(lambda metric: col("given")[metric] - 1)
    best_correction = array_max(transform("repairs", score_correction))
    is_rare = share <= rarity_threshold
    is_correctable = (best_correction["share"] > rarity_threshold) & (
        best_correction["share"] >= _MIN_CORRECTION_GAIN * share
    )
    likely_error_type = when(is_rare & is_correctable, best_correction["slip"])
    is_isolated = col("given.area") - 1 <= rarity_threshold / _ISOLATION_FACTOR * col(
        "all_area"
    )
    has_enough_sites = _smoothed_share(lambda _: lit(0)) <= rarity_threshold
    return (
        _build_location_candidates(sites_df, radius_km)
        .groupBy(*_CASE_KEY)
        .agg(
            *(
                F.max(f"all_{metric}").alias(f"all_{metric}")
                for metric in _COUNT_GROUP_KEYS
            ),
            F.max(when(is_original, counts)).alias("given"),
            collect_list(when(~is_original, counts)).alias("repairs"),
        )
        .select(
            *_CASE_KEY,
            col("all_species").alias("n_sites"),
            col("given.species").alias("n_nearby_sites"),
            (-log10(share)).alias("score"),
            when(
                has_enough_sites,
                likely_error_type.isNotNull() | (is_rare & is_isolated),
            ).alias("is_implausible"),
            likely_error_type.alias("likely_slip"),
        )
    )

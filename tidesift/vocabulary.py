"""Well-known column names for occurrence records.

Deliveries have no fixed schema. Only the two coordinate columns are required; all other rules apply only when their
column is present. Column names are matched exactly and are case-sensitive.
"""

from pyspark.sql.types import StringType, StructField, StructType

LATITUDE = "decimalLatitude"
LONGITUDE = "decimalLongitude"
COORDINATES = (LATITUDE, LONGITUDE)
GEOMETRY = "geometry"

# Integer columns that often arrive as floats or strings: the taxon ID, its rank IDs from highest to lowest,
# the sampling date parts and the organism count.
INTEGER_COLUMNS = (
    "aphiaid",
    "kingdomid",
    "phylumid",
    "subphylumid",
    "superclassid",
    "classid",
    "subclassid",
    "superorderid",
    "orderid",
    "suborderid",
    "infraorderid",
    "subsectionid",
    "superfamilyid",
    "familyid",
    "subfamilyid",
    "genusid",
    "speciesid",
    "year",
    "month",
    "day",
    "individualCount",
)

# The main taxonomic ranks, from lowest to highest. Each rank's ID is stored in the "<rank>id" column.
MAIN_TAXONOMIC_RANKS = (
    "species",
    "genus",
    "family",
    "order",
    "class",
    "phylum",
    "kingdom",
)


def get_integer_fields(schema: StructType) -> list[StructField]:
    """Return the schema's fields that are listed in ``INTEGER_COLUMNS``, regardless of their data type."""
    return [field for field in schema if field.name in INTEGER_COLUMNS]


def get_string_fields(schema: StructType) -> list[StructField]:
    """Return all top-level string fields."""
    return [field for field in schema if isinstance(field.dataType, StringType)]


def get_text_fields(schema: StructType) -> list[StructField]:
    """Return the string fields that hold text, excluding string-encoded integer and geometry columns."""
    return [
        field
        for field in get_string_fields(schema)
        if field.name not in (*INTEGER_COLUMNS, GEOMETRY)
    ]

"""Export cleaned records for a database bulk loader."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidesift.operators.alignment import align_schema
from tidesift.operators.routing import LoadRules
from tidesift.sinks.bulk_files import export_tsv


def export_bulk_load_files(
    raw_df: DataFrame, output_dir: str, columns: Sequence[str] | None = None
) -> None:
    """Clean ``raw_df`` and write its valid rows as TSV files, with ``columns`` in the given order."""
    accepted_df = LoadRules().route_rows(raw_df).accepted
    export_tsv(align_schema(accepted_df, columns or raw_df.columns), output_dir)

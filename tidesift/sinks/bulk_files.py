"""Export files for a database's native bulk loader, which is much faster than JDBC inserts."""

from pyspark.sql import DataFrame

from tidesift import storage
from tidesift.operators.cleaning import to_delimited_values
from tidesift.sinks.loads import CSV_DIALECT


def export_tsv(df: DataFrame, folder: str) -> None:
    """Publish ``df`` to a new directory as UTF-8 TSV files with LF line endings and no header.

    Nulls and empty strings become empty fields. Only fields containing a tab or a double quote are quoted, and embedded
    quotes are doubled. Load the files into PostgreSQL with ``COPY ... WITH (FORMAT csv, DELIMITER E'\\t')``.
    """
    # The writer quotes a line that starts with its comment character, so use one that cannot occur in the data.
    writer = to_delimited_values(df).write.options(
        **CSV_DIALECT, sep="\t", comment="\0", extension="tsv"
    )
    storage.publish(df.sparkSession, folder, writer.csv)

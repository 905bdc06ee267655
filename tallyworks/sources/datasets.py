"""Writers for training datasets consumed by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyworks.operators.checks import require_empty
from tallyworks.operators.entities import find_malformed_bio_records
from tallyworks.sources.store import publish


def write_bio_dataset(
    dataset: DataFrame, location: str | None, file_format: str = "parquet"
) -> DataFrame:
    """Publish one record per document, as ``parquet`` or ``json`` lines, and return the stored records.

    The files are read back and validated before they replace the previous dataset.
    """
    with publish(dataset.sparkSession, location) as release:
        stored_df = release.write("bio_dataset", dataset, file_format=file_format)
        require_empty(
            find_malformed_bio_records(stored_df).drop("tokens", "tags"),
            "The dataset has malformed tags",
        )
    return stored_df

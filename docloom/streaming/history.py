"""Deduplication of a batch against an append-only table without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docloom.sources.store import Version


def filter_new_rows(
    version: Version, table: str, batch: DataFrame, position_col: str
) -> DataFrame:
    """Return the batch rows that are not yet in the table, matching on the stream position in ``position_col``.

    Positions increase over time, so Parquet statistics skip all but the recent files, regardless of table size.
    """
    if not version.parts(table):
        return batch
    recent_df = version.read(table).filter(
        col(position_col) >= batch.agg(F.min(position_col)).scalar()
    )
    return batch.join(recent_df, position_col, "left_anti")

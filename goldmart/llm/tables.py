"""Intermediate tables of long jobs, written to the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from goldmart.sources.storage import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    The lineage ends at the written files, so a lost executor repeats one step
    and not the whole job, and a table read several times is computed once.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

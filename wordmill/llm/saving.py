"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordmill.session import fresh_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows read back from a new Parquet table, so that they are computed once and survive lost executors."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

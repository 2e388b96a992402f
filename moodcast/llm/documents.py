"""Shared steps of the corpus operators: reading the tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodcast.session import fresh_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read to the shared work folder, and read it back.

    The written table replaces the lineage, so a lost executor costs no recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

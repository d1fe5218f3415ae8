"""Reading the corpus tables and other small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The six ASCII white-space characters; everything else belongs to a word.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (a Parquet file or folder) under ``root``, which may lie in any store Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key as text, modulo ``modulus``: a stable split of rows into folds."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(modulus))


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``df`` with result columns; one that has the name of an input column replaces it."""
    taken = {name.lower() for name in results}
    kept = [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in results.items()])

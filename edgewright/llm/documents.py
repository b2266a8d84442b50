"""Document join keys, so that results can omit the text and be joined back to their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup


def document_key() -> Column:
    """Return a document's `key`: a struct of its `doc_id` and a hash of its `text`.

    Struct equality is null-safe for fields, so results join back to the right row even when ids
    are null or duplicated.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def key_field_ddl(keyed_df: DataFrame) -> str:
    """Return the DDL schema fragment for the `key` column, preserving the id type."""
    return f"key {keyed_df.schema['key'].dataType.simpleString()}"


def exclude_keys(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join documents against the `key` column of `excluded_df`, preserving all columns."""
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    excluded_keys = materialize(excluded_df.select("key").distinct())
    return join_lookup(keyed_df, excluded_keys, "key", "anti").select("row.*")

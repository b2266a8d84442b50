"""Fuzzy matching of names that share a label and have an edit distance of 1.

Matching avoids an all-pairs comparison. Two distinct names are one edit apart if and only if
deleting a character from the longer gives the shorter, or deleting the same position from both
gives the same string. Each name is therefore keyed by its deletion variants, and names that share
a key are a match.

A name of n characters has n variants of n - 1 characters, which is too costly for very long names.
A blocking pass therefore deletes a whole segment at a time. Single-character variants are generated
for a segment only if another name matches on the text around it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    least,
    left,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    substr,
    xxhash64,
)

from edgewright.functions.text import fold, upper_label
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, join_expanding, join_lookup

MIN_NAME_LENGTH = 8


def find_one_edit_pairs(
    nodes: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return all pairs of normalized names with the same label and a Levenshtein distance of 1.

    Each name is reported with its minimum node id. Names shorter than `min_length` are excluded
    because they are too similar to match reliably.
    """
    normalized = nodes.select(
        upper_label("label").alias("label"), fold("name").alias("name"), "id"
    )
    deduplicated = normalized.groupBy("label", "name").agg(F.min("id").alias("node_id"))
    eligible = deduplicated.filter(F.length("name") >= min_length)
    names = materialize(eligible.withColumn("id", monotonically_increasing_id()))

    segments = _hash_name_segments(names)
    shared_keys = segments.groupBy("surroundings").count().filter(col("count") > 1)
    variants = materialize(
        _hash_deletion_variants(
            join_lookup(segments, shared_keys, "surroundings", "semi")
        )
    )
    matches = join_expanding(
        variants.toDF("src", "key"), variants.toDF("dst", "key"), "key"
    )
    candidates = (
        matches.filter(col("src") != col("dst")).select("src", "dst").distinct()
    )

    # Hashed keys can collide, so verify the edit distance on the actual names.
    pairs = join_endpoints(candidates, names).filter(
        (col("src_label") == col("dst_label"))
        & (col("src_name") < col("dst_name"))
        & (levenshtein("src_name", "dst_name", threshold=1) == 1)
    )
    result = pairs.select(
        "src_label", "src_name", "dst_name", "src_node_id", "dst_node_id"
    )
    return result.toDF("label", "name_a", "name_b", "id_a", "id_b")


def _hash_name_segments(names: DataFrame) -> DataFrame:
    """Split each name into segments and hash the text around each segment as its blocking key.

    Each name is split twice: once as is, and once as if a character had been deleted from the
    segment, so that it aligns with names that are one character longer.
    """
    length = col("length")
    width = col("width")
    start = col("start")
    segments = (
        names.withColumn("dropped", explode(array(lit(0), lit(1))))
        .withColumn("length", F.length("name") + col("dropped"))
        .filter(length > 0)
        .withColumn("width", ceil(least(length / 2, 4 * sqrt(length))).cast("int"))
        .withColumn("start", explode(sequence(lit(0), length - 1, width)))
    )
    segment_length = least(width, length - start) - col("dropped")
    return segments.select(
        "id",
        "dropped",
        substr("name", start + 1, segment_length).alias("stretch"),
        xxhash64(
            "label", length, start, _remove_substring("name", start, segment_length)
        ).alias("surroundings"),
    )


def _hash_deletion_variants(segments: DataFrame) -> DataFrame:
    """For each position in a segment, hash the name with that character deleted."""
    position = col("position")
    last_position = F.length("stretch") + col("dropped") - 1
    variant = _remove_substring("stretch", position, 1 - col("dropped"))
    positions = segments.withColumn(
        "position", explode(sequence(lit(0), last_position))
    )
    return positions.select(
        "id", xxhash64("surroundings", position, variant).alias("remainder")
    )


def _remove_substring(col_name: str, start: Column, length: Column) -> Column:
    return concat(left(col_name, start), substr(col_name, start + length + 1))

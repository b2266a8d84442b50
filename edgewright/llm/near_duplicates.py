"""Detect exact and near-duplicate documents with a Jaccard similarity self-join on word n-grams.

1. Deduplicate identical shingle sets, so exact duplicates add no further cost.
2. Generate candidate groups with chosen-path search, using only compact sketches.
3. Verify each candidate group by computing exact similarities from the texts.
4. Form clusters as the connected components of the verified links.

No step enumerates the pairs in a group. Texts are shuffled once, for step 3. The tables they are
joined with grow with the corpus and are therefore never broadcast, so a test run on a small corpus
uses the same query plan as a full run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    zeroifnull,
)

from edgewright.llm.chosen_path import SearchConfig, candidate_groups
from edgewright.llm.documents import document_key
from edgewright.llm.overlaps import ComparisonConfig, verify_groups
from edgewright.llm.shingles import sketch_texts
from edgewright.runtime.scratch import keeps_only_result, materialize
from edgewright.runtime.skew import HotKeys, find_hot_keys, join_lookup

SHINGLE_WORDS = 5


def cluster_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `class_id`, `class_size` and `n_links` per input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least
    `search.threshold`. There are no false positives, and `search.recall` bounds the probability of
    missing a link. `n_links` is the number of directly linked rows, and `class_id` is the minimum
    id in the row's connected component.

    Texts are lowercased and split on whitespace. A text shorter than one shingle only matches
    texts with the same words, so null, empty and blank texts form one cluster. Texts are never
    truncated. Repeated rows count as duplicates of each other, and null ids sort first. Other
    columns are ignored, and empty input produces empty output.
    """
    clusters = _assign_clusters(
        docs, search, ComparisonConfig(shingle_words, search.threshold)
    )
    return clusters.selectExpr(
        "key.doc_id", "leader.doc_id AS class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one row with the minimum id from each `cluster_near_duplicates` cluster.

    Ties on id are broken by content hash. All columns are preserved.
    """
    clusters = _assign_clusters(
        docs, search, ComparisonConfig(shingle_words, search.threshold)
    )
    key_counts = clusters.filter("class_size > 1").groupBy("key", "leader").count()
    duplicate_keys = materialize(
        key_counts.filter("key != leader OR count > 1").selectExpr(
            "key", "key = leader AS leads"
        )
    )
    keyed = docs.select(document_key(), struct("*").alias("row"))
    hot = find_hot_keys(clusters, ["key"])
    deduplicated = join_lookup(keyed, duplicate_keys.hint("merge"), "key", "anti", hot)
    if not duplicate_keys.filter("leads").isEmpty():
        tied_leaders = join_lookup(
            keyed, duplicate_keys.filter("leads"), "key", "semi", hot
        ).groupBy("key")
        deduplicated = deduplicated.unionByName(
            tied_leaders.agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


@keeps_only_result
def _assign_clusters(
    docs: DataFrame, search: SearchConfig, comparison: ComparisonConfig
) -> DataFrame:
    """Return each row's `key`, `leader` (its cluster's minimum key), `class_size` and `n_links`."""
    texts = docs.select(document_key(), "text")
    sketched = materialize(sketch_texts(texts, comparison.shingle_words))
    sets = materialize(
        sketched.groupBy("fingerprint", "n_shingles", "sketch")
        .agg(F.min("key").alias("key"), count("*").alias("n_docs"))
        .withColumn("id", monotonically_increasing_id())
    )
    candidates = _find_candidates(texts, find_hot_keys(sketched, ["key"]), sets, search)
    verified = verify_groups(candidates, comparison)
    duplicate_sets = sets.join(verified, "id", "left").filter(
        "n_docs > 1 OR n_linked > 0"
    )
    labeled_sets = materialize(
        duplicate_sets.select(
            "fingerprint",
            "key",
            "n_docs",
            coalesce("label", "id").alias("label"),
            (col("n_docs") - 1 + zeroifnull("n_linked")).alias("n_links"),
        )
    )
    clusters = labeled_sets.groupBy("label").agg(
        F.min("key").alias("leader"), F.sum("n_docs").alias("class_size")
    )
    set_clusters = join_lookup(labeled_sets.drop("key"), clusters, "label")
    doc_clusters = join_lookup(
        sketched.select("key", "fingerprint", F.hash("key").alias("lot")),
        set_clusters.select("fingerprint", "leader", "class_size", "n_links"),
        "fingerprint",
        "left",
    )
    return doc_clusters.select(
        "key",
        coalesce("leader", "key").alias("leader"),
        coalesce("class_size", lit(1)).alias("class_size"),
        zeroifnull("n_links").alias("n_links"),
    )


@keeps_only_result
def _find_candidates(
    texts: DataFrame, hot: HotKeys, sets: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the candidate near-duplicate sets, each with its `group` and one `text`."""
    candidates = candidate_groups(sets, search).join(
        sets.drop("fingerprint", "sketch"), "id"
    )
    # Duplicate rows share a key, and only one text per key is needed.
    with_texts = join_lookup(texts, candidates.hint("merge"), "key", hot=hot)
    return with_texts.dropDuplicates(["key"]).drop("key")

"""URL filtering with allow/block rules, falling back to gradient-boosted trees.

The model uses only lexical URL features. It is trained with MLlib and compiled to a single SQL
expression, so scoring a crawl requires only native Spark expressions and a suffix lookup.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    get,
    length,
    lit,
    log2,
    regexp_count,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from edgewright.llm.expressions import indexes, let, null_to_empty, safe_divide
from edgewright.llm.web import url_host, url_path, url_query
from edgewright.runtime.scratch import materialize, collect_metrics, stored_for_now
from edgewright.runtime.skew import join_lookup

ALLOW, BLOCK = "allow", "block"

MAX_EXAMPLES = 200_000

# Pseudocount for smoothing each suffix's block rate towards the global rate.
SUFFIX_SMOOTHING = 20

_EXAMPLES_PER_TASK = 10_000


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as `example.com/en/`."""
        return self.host + self.path


class UrlModel(NamedTuple):
    """SQL for the log-odds of blocking, statistics per `suffix`, and the global block rate."""

    log_odds: str
    suffixes: DataFrame
    block_rate: float


def entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def entropy_from_sorted(characters: Column) -> Column:
        total = size(characters)

        def entropy_from_run_ends(ends: Column) -> Column:
            probabilities = transform(
                ends, lambda end, i: (end - coalesce(get(ends, i - 1), lit(-1))) / total
            )
            return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

        def is_run_end(index: Column) -> Column:
            return ~characters[index].eqNullSafe(get(characters, index + 1))

        return let(F.filter(indexes(total), is_run_end), entropy_from_run_ends)

    return let(sort_array(F.split(text, "")), entropy_from_sorted)


def _suffix(url: Column) -> Column:
    """Extract the host's last label (top-level domain), without the port."""
    return substring_index(substring_index(url_host(url), ".", -1), ":", 1)


def _with_features(
    urls: DataFrame, suffixes: DataFrame, block_rate: float
) -> DataFrame:
    """Add `host`, `path` and a struct of lexical `features` to rows with a `url`."""
    url = null_to_empty("url")
    host = col("host")
    path = col("path")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    features = {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": safe_divide(count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": safe_divide(count_matches(host, "[0-9]"), length(host)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "n_parameters": count_matches(url_query(url), "[^&;]+"),
        "n_escapes": count_matches(url, "%"),
        "suffix_length": length("suffix"),
        "suffix_urls": zeroifnull("suffix_urls"),
        "suffix_block_rate": coalesce("suffix_block_rate", lit(block_rate)),
    }
    parsed = urls.withColumns(
        {"host": url_host(url), "path": url_path(url), "suffix": _suffix(url)}
    )
    vector = struct(
        *[value.cast("double").alias(name) for name, value in features.items()]
    )
    return join_lookup(parsed, suffixes, "suffix", "left").withColumn(
        "features", vector
    )


def train_url_model(
    urls: DataFrame,
    n_trees: int = 20,
    max_depth: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Train a classifier on `url` and the boolean label `blocked`, ignoring null labels.

    Suffix statistics use all labelled rows. The trees are fitted to a hash-based sample of at most
    `max_examples` distinct rows. If there is only one class, the model always predicts that class.
    If there are no labels, it allows every URL.
    """
    labelled = urls.selectExpr("url", "double(blocked) AS label").dropna(subset="label")
    block_rate = collect_metrics(labelled, rate=avg("label"))["rate"] or 0.0
    smoothed = (F.sum("label") + SUFFIX_SMOOTHING * block_rate) / (
        count("*") + SUFFIX_SMOOTHING
    )
    suffixes = materialize(
        labelled.groupBy(_suffix(null_to_empty("url")).alias("suffix")).agg(
            count("*").alias("suffix_urls"), smoothed.alias("suffix_block_rate")
        )
    )
    if block_rate in (0, 1):
        return UrlModel(
            "double('inf')" if block_rate else "double('-inf')", suffixes, block_rate
        )
    sample = (
        labelled.distinct().orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    )
    featurized = _with_features(sample, suffixes, block_rate).select(
        "label", "features.*"
    )
    with stored_for_now(featurized) as examples:
        return UrlModel(
            _train_gbt_as_sql(examples, n_trees, max_depth), suffixes, block_rate
        )


def _train_gbt_as_sql(examples: DataFrame, n_trees: int, max_depth: int) -> str:
    feature_cols = examples.drop("label").columns
    repartitioned = examples.repartition(
        math.ceil(examples.count() / _EXAMPLES_PER_TASK)
    )
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        repartitioned
    )
    model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(vectors)

    def node_to_sql(node: JavaObject, weight: float) -> str:
        if node.getClass().getSimpleName() == "LeafNode":
            return f"{weight * node.prediction()!r}D"
        split = node.split()
        condition = (
            f"features.{feature_cols[split.featureIndex()]} <= {split.threshold()!r}D"
        )
        left = node_to_sql(node.leftChild(), weight)
        right = node_to_sql(node.rightChild(), weight)
        return f"IF({condition}, {left}, {right})"

    # MLlib's margin is half the log-odds.
    trees = zip(model.trees, model.treeWeights)
    return " + ".join(
        node_to_sql(tree._java_obj.rootNode(), 2 * weight) for tree, weight in trees
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `block_probability` per input row.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches,
    the URL is blocked when its predicted probability exceeds `block_threshold`. A null URL, or one
    without `://`, has an empty host and path. URLs are never truncated. Duplicate rows get the same
    verdict, extra columns are ignored, and empty input produces empty output.
    """

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith("." + rule.host.lower())
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<name string, verdict string>")
    featurized = _with_features(
        pages.select("page_id", "url"), model.suffixes, model.block_rate
    )
    scored = featurized.withColumns(
        {
            "ruling": coalesce(*map(match_rule, longest_first), no_match),
            "block_probability": 1 / (1 + exp(-expr(model.log_odds))),
        }
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        col("ruling.name").alias("rule"),
        coalesce("ruling.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )

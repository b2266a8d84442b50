"""Mine association rules between the experimental contexts in the evidence."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from edgewright.functions.text import stated_value
from edgewright.runtime.scratch import materialize

RULE_COLUMNS = (
    "effect",
    "mechanism",
    "celllinename",
    "celltype",
    "organ",
    "organism",
    "tissue",
)


def association_rules(
    evidence: DataFrame,
    columns: Sequence[str] = RULE_COLUMNS,
    min_rows: int = 5,
    min_support_ratio: Fraction = Fraction(1, 1000),
    min_confidence: float = 0.3,
) -> DataFrame:
    """Return all single-consequent `column=value` rules that meet minimum support and confidence."""
    n_rows = evidence.count()
    min_support = max(min_rows, math.ceil(min_support_ratio * n_rows))
    frequent = materialize(
        _itemsets(evidence, columns).filter(col("n_support") >= min_support)
    )
    rules = frequent.withColumn("consequent", explode("items")).withColumn(
        "antecedent", array_except("items", array("consequent"))
    )
    singletons = frequent.filter(size("items") == 1).select(
        col("items")[0], "n_support"
    )
    with_support = rules.join(
        frequent.toDF("antecedent", "n_antecedent"), "antecedent"
    ).join(singletons.toDF("consequent", "n_consequent"), "consequent")
    confidence = col("n_support") / col("n_antecedent")
    return with_support.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "n_support",
        confidence.alias("confidence"),
        (confidence / (col("n_consequent") / n_rows)).alias("lift"),
    )


def _itemsets(evidence: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every non-empty itemset in the evidence as sorted `items`, with its `n_support`.

    A row has at most one item per column, so all its subsets can be counted in a single pass.
    Duplicate rows are aggregated first and only non-null items are expanded. On sparse evidence
    this yields a few subsets per row, whereas a cube would yield `2 ** len(columns)`.
    """
    items = {
        name: concat(lit(f"{name}="), lower(stated_value(name))) for name in columns
    }
    subsets = evidence.groupBy(*columns).count().withColumns(items)
    for name in columns:
        item_or_null = when(col(name).isNotNull(), array(name, lit(None)))
        subsets = subsets.withColumn(name, explode_outer(item_or_null))
    grouped = subsets.dropna(how="all", subset=columns).groupBy(*columns)
    return grouped.agg(F.sum("count").alias("n_support")).select(
        sort_array(array_compact(array(*columns))).alias("items"), "n_support"
    )

"""Entry points that train and apply the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from edgewright.graph.links import relations_to_links
from edgewright.learning.effects import predict_effects
from edgewright.learning.labels import predict_labels
from edgewright.learning.missing_links import backtest_link_predictions
from edgewright.learning.roles import node_roles
from edgewright.learning.rules import association_rules
from edgewright.operators.edges import build_projected_edges
from edgewright.runtime.scratch import keeps_only_result
from edgewright.sources.tables import TableFolder


@keeps_only_result
def predict_node_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a label for every node that has relations, using those relations as features."""
    tables = TableFolder(spark, data_dir)
    return predict_labels(tables.relations, tables.entities)


@keeps_only_result
def predict_missing_links(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Predict the top `k` missing links per node and evaluate them against held-out links."""
    return backtest_link_predictions(
        relations_to_links(TableFolder(spark, data_dir).relations), k
    )


@keeps_only_result
def predict_relation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each directed relation's probability of a positive effect, even if none is known."""
    return predict_effects(TableFolder(spark, data_dir).source)


@keeps_only_result
def cluster_node_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each node one of eight roles based on its distribution of relation types."""
    return node_roles(TableFolder(spark, data_dir).relations)


def context_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between experimental contexts, such as a tissue implying an organ."""
    return association_rules(TableFolder(spark, data_dir).evidence)

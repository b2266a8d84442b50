"""Registry of built-in queries by name: every public function that takes `(spark, data_dir)`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgewright.graph import queries as graph
from edgewright.learning import queries as learning
from edgewright.operators import queries as operators
from edgewright.operators import steps
from edgewright.plans import queries as plans
from edgewright.quality import queries as quality
from edgewright.sources import queries as sources
from edgewright.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        operators,
        quality,
        graph,
        learning,
        streaming,
        sources,
        steps,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

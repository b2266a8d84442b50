"""Enrichment analysis of cell processes for each disease, based on shared proteins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from edgewright.functions.sql_text import map_columns
from edgewright.functions.statistics import hypergeometric_tail
from edgewright.graph.links import symmetrize
from edgewright.operators.nodes import label_flags
from edgewright.runtime.ordering import (
    count_before,
    range_partition,
    min_after,
    with_running_aggregates,
)
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, join_expanding, join_lookup

MIN_SHARED = 2

# P-values and q-values below this threshold are reported as 0.
NEGLIGIBLE_P_VALUE = 1e-300

_COUNTS = ["n_disease", "n_process", "n_shared"]


def process_enrichment(links: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per disease-process pair that shares at least MIN_SHARED linked proteins.

    `p_value` is the hypergeometric tail probability, with all proteins as the background.
    `q_value` applies the Benjamini-Hochberg correction across the disease's tests against every
    other process linked to a protein.
    """
    flags = materialize(label_flags(entities, "protein", "disease", "cellprocess"))
    protein_arcs = materialize(
        join_endpoints(symmetrize(links), flags).filter("dst_protein")
    )
    diseases = protein_arcs.filter("src_disease").selectExpr(
        "src AS disease_id", "dst AS protein", "src_cellprocess AS is_process"
    )
    processes = protein_arcs.filter("src_cellprocess").selectExpr(
        "src AS process_id", "dst AS protein"
    )
    n_process = count("*").alias("n_process")
    process_sizes = materialize(processes.groupBy("process_id").agg(n_process))
    n_tests = process_sizes.count() - F.max("is_process").cast("int")
    disease_sizes = diseases.groupBy("disease_id").agg(
        count("*").alias("n_disease"), n_tests.alias("n_tests")
    )
    paths = join_expanding(diseases, processes, "protein").filter(
        "disease_id != process_id"
    )
    overlaps = paths.groupBy("disease_id", "process_id").agg(
        count("*").alias("n_shared")
    )
    pairs = materialize(overlaps.filter(col("n_shared") >= MIN_SHARED))
    tests = materialize(
        join_lookup(
            join_lookup(pairs, process_sizes, "process_id"), disease_sizes, "disease_id"
        )
    )
    # Most tests share the same few small counts, so compute one p-value per distinct combination.
    p_value = hypergeometric_tail(
        "n_shared", "n_disease", "n_process", flags.filter("protein").count()
    )
    p_value_lookup = materialize(
        tests.select(*_COUNTS).distinct().withColumn("p_value", p_value)
    )
    adjusted = _with_q_values(join_lookup(tests, p_value_lookup, _COUNTS))
    significance_columns = map_columns(
        ["p_value", "q_value"], f"IF({{0}} < {NEGLIGIBLE_P_VALUE}D, 0D, {{0}})"
    )
    return adjusted.select("disease_id", "process_id", *_COUNTS, *significance_columns)


def _with_q_values(tests: DataFrame) -> DataFrame:
    """Add `q_value`, the minimum of `p_value * n_tests / rank` over this and all later ranks.

    Tests without a row contribute a value of 1.
    """
    sort_keys = ["p_value", "process_id"]
    partitioned = range_partition(tests, ["disease_id", *sort_keys])
    ranked = with_running_aggregates(
        partitioned, "disease_id", sort_keys, n_smaller=count_before(lit(True))
    )
    scaled_p_value = expr("p_value * n_tests / (n_smaller + 1)")
    with_suffix_min = with_running_aggregates(
        ranked, "disease_id", sort_keys, least_later=min_after(scaled_p_value)
    )
    return with_suffix_min.withColumn(
        "q_value", least(scaled_p_value, "least_later", lit(1.0))
    )

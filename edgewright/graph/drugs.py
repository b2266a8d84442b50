"""Drug analyses: clinical trial summaries, target similarity and repurposing candidates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, upper, when

from edgewright.functions.text import PLACEHOLDER, stated_value
from edgewright.graph.links import directed_relations
from edgewright.graph.similarity import similar_sets
from edgewright.graph.two_step import top_two_hop_targets
from edgewright.operators.nodes import get_ids_with_label, label_flags
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, join_lookup

PHASES = (1, 2, 3, 4)
FIRST_LATE_PHASE = 3


def trial_summary(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the distinct trial count, highest phase and late-phase count per directed pair."""
    phase = greatest(
        *[when(col("phase").contains(str(number)), number) for number in PHASES]
    )
    trials = evidence.select(
        "id", upper(stated_value("nct_id")).alias("trial"), "phase"
    )
    pairs = directed_relations(relations).select("id", "src", "dst")
    return (
        join_lookup(trials.filter(col("trial") != PLACEHOLDER), pairs, "id")
        .groupBy("src", "dst", "trial")
        .agg(F.max(phase).alias("phase"))
        .groupBy("src", "dst")
        .agg(
            count("*").alias("n_trials"),
            F.max("phase").alias("max_phase"),
            count_if(col("phase") >= FIRST_LATE_PHASE).alias("n_late_trials"),
        )
    )


def drugs_sharing_targets(
    arcs: DataFrame,
    entities: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_shared: int = 3,
) -> DataFrame:
    """Return drug pairs whose target sets meet both the Jaccard `threshold` and `min_shared`."""
    targets = join_lookup(
        arcs.toDF("id", "item"), get_ids_with_label(entities, "Drug"), "id", "semi"
    )
    pairs = similar_sets(targets, threshold, min_shared=min_shared)
    return pairs.withColumnsRenamed({"id_a": "drug_a", "id_b": "drug_b"})


def repurposing_candidates(
    arcs: DataFrame, entities: DataFrame, k: int = 10
) -> DataFrame:
    """Return each drug's top `k` diseases by connecting proteins, excluding direct neighbours."""
    flags = label_flags(entities, "drug", "protein", "disease")
    labelled_arcs = materialize(join_endpoints(arcs, flags))

    def select_arcs(src_label: str, dst_label: str) -> DataFrame:
        return labelled_arcs.filter(
            col(f"src_{src_label}") & col(f"dst_{dst_label}")
        ).select("src", "dst")

    known_pairs = select_arcs("drug", "disease").union(
        select_arcs("disease", "drug").select("dst", "src")
    )
    self_pairs = flags.filter(col("drug") & col("disease")).select("id", "id")
    top_candidates = top_two_hop_targets(
        first=select_arcs("drug", "protein").toDF("source", "middle"),
        second=select_arcs("protein", "disease")
        .toDF("middle", "target")
        .withColumn("weight", lit(1)),
        excluded=known_pairs.union(self_pairs).toDF("source", "target"),
        k=k,
    )
    return top_candidates.toDF("drug_id", "place", "disease_id", "n_proteins")

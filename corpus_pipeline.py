"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` contains the `labels` and `benchmark` tables. All stages but the last return only the
`documents` columns. Empty input produces empty output. See each stage's underlying operator for
how it handles nulls, empty and long texts, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from edgewright.llm import mixing
from edgewright.llm.boilerplate import drop_boilerplate
from edgewright.llm.decontamination import drop_contaminated
from edgewright.llm.near_duplicates import drop_near_duplicates
from edgewright.llm.quality_classifier import select_by_grade, train_quality_model
from edgewright.llm.queries import MIX_CONFIG, SOURCE_WEIGHTS
from edgewright.llm.tables import CLEAN_PROSE, DOCUMENT_COLUMNS, CorpusFolder
from edgewright.runtime.scratch import scratch_folder, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic. Keep all rows if there are no labels."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    corpus = CorpusFolder(spark, sf_dir)
    model = train_quality_model(corpus.documents, corpus.ratings)
    return select_by_grade(docs, model, min_grade=CLEAN_PROSE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute `n_chars`. No rows are dropped."""
    cleaned = drop_boilerplate(docs.select(*DOCUMENT_COLUMNS), site="source")
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), CorpusFolder(spark, sf_dir).benchmark
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text chunks for each slot of the mix. Texts with no words produce no chunks."""
    mix = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    return mixing.extract_chunk_texts(mix, docs)


STAGES = [
    ("quality_classifier", keep_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the training mix.

    Each stage's output is written as Parquet to a new directory `<out_dir>/<stage>` and read back,
    so losing an executor recomputes at most part of one stage. If `out_dir` is not set, output
    goes to the checkpoint directory.
    """
    base_dir = out_dir or scratch_folder(spark, "corpus")
    docs = CorpusFolder(spark, sf_dir).documents
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs

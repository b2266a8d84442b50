"""Corpus queries that run the operators on a table folder with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, length

from edgewright.llm import boilerplate, mixing, warc
from edgewright.llm.decontamination import flag_contamination
from edgewright.llm.license_templates import LICENSE_NAMES, TEMPLATES
from edgewright.llm.licenses import scan_licenses, summarize_licenses
from edgewright.llm.near_duplicates import cluster_near_duplicates
from edgewright.llm.quality_classifier import grade_documents, train_quality_model
from edgewright.llm.quality_rules import evaluate_quality
from edgewright.llm.tables import CLEAN_PROSE, CorpusFolder
from edgewright.llm.web import url_host, extract_visible_text
from edgewright.runtime.scratch import materialize, scratch_folder

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(total_share=1.5, max_epochs=2)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against adaptive quality thresholds for its language and source."""
    evaluated = evaluate_quality(CorpusFolder(spark, data_dir).documents)
    return evaluated.withColumn("unusual", array_join("unusual", ","))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and keep documents predicted to be clean prose."""
    corpus = CorpusFolder(spark, data_dir)
    model = train_quality_model(corpus.documents, corpus.ratings)
    return grade_documents(corpus.documents, model, min_grade=CLEAN_PROSE)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text and remove boilerplate lines repeated within its host."""
    texts = CorpusFolder(spark, data_dir).pages.select(
        "page_id",
        url_host("url").alias("host"),
        extract_visible_text("html").alias("text"),
    )
    with_lengths = materialize(texts).withColumn(
        "chars_before", length("text").cast("bigint")
    )
    cleaned = boilerplate.drop_boilerplate(with_lengths, site="host")
    return cleaned.withColumn("chars_after", length("text").cast("bigint"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read, verify and index them."""
    folder = out_dir or scratch_folder(spark, "archives")
    warc.write_archives(CorpusFolder(spark, data_dir).pages, folder)
    return warc.build_page_index(warc.read_archives(spark, folder, with_payload=False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing sources to their target weights."""
    docs = CorpusFolder(spark, data_dir).documents
    weights = mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.count_sampled_words(mixing.plan_mix(docs, weights, MIX_CONFIG))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions, notices and restrictions."""
    scanned = scan_licenses(CorpusFolder(spark, data_dir).documents)
    return summarize_licenses(
        scanned, [TEMPLATES.index(name) for name in LICENSE_NAMES]
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates and its similar-document count."""
    return cluster_near_duplicates(CorpusFolder(spark, data_dir).documents)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    corpus = CorpusFolder(spark, data_dir)
    return flag_contamination(corpus.documents, corpus.benchmark)

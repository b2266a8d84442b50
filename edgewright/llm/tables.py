"""Parquet readers and explicit schemas for the corpus tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from edgewright.sources.tables import TableFolder

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Grades derived from a label's `quality` and `toxic` flags, ordered from worst to best.
JUNK, TOXIC_PROSE, CLEAN_PROSE = range(3)


@dataclass(frozen=True)
class CorpusFolder:
    """A directory that stores each table as a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def _read(self, table: str, schema: str) -> DataFrame:
        return TableFolder(self.spark, self.path).read(table, schema)

    @property
    def documents(self) -> DataFrame:
        """Plain-text documents with their language and source."""
        return self._read("documents", DOCUMENT_SCHEMA)

    @property
    def pages(self) -> DataFrame:
        """Raw crawled web pages."""
        return self._read("pages", PAGE_SCHEMA)

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data."""
        return self._read("benchmark", BENCHMARK_SCHEMA)

    @property
    def turns(self) -> DataFrame:
        """One row per conversation turn."""
        return self._read("conversations", TURN_SCHEMA)

    @property
    def ratings(self) -> DataFrame:
        """The `grade` of each labelled `doc_id`, or null if a flag needed to derive it is missing."""
        well_formed = col("quality") == 1
        grade = (
            when(~well_formed, JUNK)
            .when(well_formed & (col("toxic") == 1), TOXIC_PROSE)
            .when(well_formed & (col("toxic") == 0), CLEAN_PROSE)
        )
        return self._read("labels", LABEL_SCHEMA).select("doc_id", grade.alias("grade"))

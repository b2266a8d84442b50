"""Stage checkpoints that let an interrupted job resume without recomputing completed stages."""

import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from edgewright.operators.tables import union_with_source_label
from edgewright.runtime import files
from edgewright.runtime.scratch import save_table

COMPLETION_MARKER = "_FINISHED"


class Stage(NamedTuple):
    """A stage's saved result and whether it was reused from a previous run."""

    name: str
    rows: DataFrame
    reused: bool


class StageStore:
    """A checkpoint directory with one typed table per stage.

    A completion marker is written to the table's directory after the data. A table with no marker
    is incomplete, and one whose marker records different inputs is stale; both are recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of a stage's table."""
        return f"{self.folder}/{name}"

    def run(
        self, name: str, input_fingerprint: str, compute: Callable[[], DataFrame]
    ) -> Stage:
        """Reuse the completed result if `input_fingerprint` matches, or compute and save it."""
        return self.load(name, input_fingerprint) or self.save(
            name, input_fingerprint, compute()
        )

    def load(self, name: str, input_fingerprint: str) -> Stage | None:
        """Load the stage's completed result for these inputs, or return None if there is none."""
        metadata = self._read_receipt(name)
        if metadata.get("inputs") != input_fingerprint:
            return None
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return Stage(name, reader.parquet(self.path(name)), reused=True)

    def save(self, name: str, input_fingerprint: str, df: DataFrame) -> Stage:
        """Save a stage's result and write its completion marker."""
        saved_df = save_table(df, self.path(name))
        metadata = {"inputs": input_fingerprint, "schema": df.schema.jsonValue()}
        files.write_text(
            self.spark, f"{self.path(name)}/{COMPLETION_MARKER}", json.dumps(metadata)
        )
        return Stage(name, saved_df, reused=False)

    def _read_receipt(self, name: str) -> dict:
        path = f"{self.path(name)}/{COMPLETION_MARKER}"
        if not files.exists(self.spark, path):
            return {}
        try:
            return json.loads(files.read_text(self.spark, path))
        except json.JSONDecodeError:
            return {}


def stage_report(stages: Iterable[Stage]) -> DataFrame:
    """Return one row per `stage`, with its row count as `n_rows` and a `reused` flag."""
    n_rows = count("*").alias("n_rows")
    counts_by_stage = {
        stage.name: stage.rows.agg(n_rows, lit(stage.reused).alias("reused"))
        for stage in stages
    }
    return union_with_source_label(counts_by_stage, "stage")

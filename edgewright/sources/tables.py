"""Read the input tables from Parquet with explicit schemas."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgewright import schemas
from edgewright.runtime.jobs import attempt


class Source(NamedTuple):
    """The three tables that a graph is built from."""

    relations: DataFrame
    evidence: DataFrame
    entities: DataFrame


@dataclass(frozen=True)
class TableFolder:
    """A directory containing each table as a Parquet file or directory named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read a table with the given schema, without schema inference."""
        with attempt(f"read the table {table_name} in {self.path}"):
            return self.spark.read.schema(schema).parquet(
                f"{self.path}/{table_name}.parquet"
            )

    @property
    def relations(self) -> DataFrame:
        """One row per relation, with its key arrays, its types and a stored evidence count."""
        return self.read("kg_control", schemas.RELATION_SCHEMA)

    @property
    def evidence(self) -> DataFrame:
        """One row per piece of evidence; `id` is a foreign key to the relation it supports."""
        return self.read("kg_reference", schemas.EVIDENCE_SCHEMA)

    @property
    def entities(self) -> DataFrame:
        """The proteins, drugs, diseases and other entities that relations connect."""
        return self.read("kg_node", schemas.ENTITY_SCHEMA)

    @property
    def source(self) -> Source:
        """Relations, evidence and entities, with each property read from the table storing it."""
        return Source(
            self._with_stored_properties("kg_control", schemas.RELATION_SCHEMA),
            self._with_stored_properties("kg_reference", "id bigint"),
            self.entities,
        )

    def _with_stored_properties(self, table_name: str, schema: str) -> DataFrame:
        with attempt(f"read the table {table_name} in {self.path}"):
            stored_columns = self.spark.read.parquet(
                f"{self.path}/{table_name}.parquet"
            ).columns
        return self.read(table_name, schemas.with_properties(schema, stored_columns))

    @property
    def relation_changes(self) -> DataFrame:
        """Inserts, updates and deletes of relations."""
        return self.read("control_changes", schemas.RELATION_CHANGE_SCHEMA)

    @property
    def entity_changes(self) -> DataFrame:
        """Inserts, updates and deletes of entities."""
        return self.read("node_changes", schemas.ENTITY_CHANGE_SCHEMA)

    @property
    def evidence_feed(self) -> DataFrame:
        """New evidence events, with their `found_at` and `logged_at` timestamps."""
        return self.read("evidence_feed", schemas.EVIDENCE_EVENT_SCHEMA)

    @property
    def node_dump_lines(self) -> DataFrame:
        """Raw lines from unquoted node files."""
        return self.read("node_dump_lines", schemas.DUMP_LINE_SCHEMA)

    def raw_records(self, dataset: str) -> DataFrame:
        """Read the unparsed records of one raw extract: directed, undirected, attribute or node."""
        return self.read(f"raw_{dataset}", schemas.RAW_RECORD_SCHEMA)

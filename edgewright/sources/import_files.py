"""Graph bulk import files: headerless data plus a one-line header file that defines its schema.

A header entry is `name` or `name:kind`. The kind is either a role (`ID`, `START_ID`, `END_ID`,
`TYPE`, `LABEL`) or a property data type.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from edgewright.functions.records import SEPARATOR
from edgewright.runtime import files
from edgewright.runtime.jobs import JobError, attempt
from edgewright.schemas import EDGE_COLUMNS, NODE_COLUMNS
from edgewright.sources.delimited import LINE_END, read_quoted, write_quoted

# Header entries for columns that are not exported under their own name.
HEADER_ENTRIES = {
    "rel_id": "msrc_id",
    "src": ":START_ID",
    "rel_type": "type:TYPE",
    "ref_count": "ref_count:int",
    "dst": ":END_ID",
    "id": ":ID",
    "label": ":LABEL",
}

_ROLE_FIELDS = {
    "ID": StructField("id", LongType()),
    "START_ID": StructField("src", LongType()),
    "END_ID": StructField("dst", LongType()),
    "TYPE": StructField("rel_type", StringType()),
    "LABEL": StructField("label", StringType()),
}
_PROPERTY_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


@dataclass(frozen=True)
class ImportFile:
    """An import file definition: a data directory `<name>` and a header file `<name>_header`."""

    name: str
    columns: tuple[str, ...]
    required_roles: tuple[str, ...]

    @property
    def header_name(self) -> str:
        """The name of the header file."""
        return f"{self.name}_header"

    @property
    def header(self) -> list[str]:
        """The header entries, in column order."""
        return [HEADER_ENTRIES.get(column, column) for column in self.columns]

    def write(
        self, rows: DataFrame, directory: str, inline_header: bool = False
    ) -> None:
        """Write the data and its header file.

        An importer that uses the header file treats inline headers as data, so set `inline_header`
        only if the part files will be read on their own.
        """
        header = self.header if inline_header else None
        write_quoted(rows.select(*self.columns), f"{directory}/{self.name}", header)
        self.write_header(rows.sparkSession, directory)

    def write_header(self, spark: SparkSession, directory: str) -> None:
        """Write the one-line header file."""
        path = f"{directory}/{self.header_name}"
        with attempt(f"write {path}"):
            files.write_text(spark, path, SEPARATOR.join(self.header) + LINE_END)

    def read(
        self, spark: SparkSession, directory: str, inline_header: bool = False
    ) -> DataFrame:
        """Read the data using the column order, roles and types defined in its header file."""
        path = f"{directory}/{self.header_name}"
        with attempt(f"read {path}"):
            schema = self.parse_header(files.read_text(spark, path))
        return read_quoted(spark, f"{directory}/{self.name}", schema, inline_header)

    def parse_header(self, line: str) -> StructType:
        """Parse a header line into a schema. Each required role must occur exactly once."""
        entries = line.strip().split(SEPARATOR)
        for role in self.required_roles:
            if sum(entry.endswith(f":{role}") for entry in entries) != 1:
                raise JobError(
                    f"The {self.name} header needs exactly one :{role} column"
                )
        return StructType([_header_field(entry) for entry in entries])


def _header_field(entry: str) -> StructField:
    name, _, kind = entry.partition(":")
    if kind in _ROLE_FIELDS:
        return _ROLE_FIELDS[kind]
    if name == HEADER_ENTRIES["rel_id"]:
        return StructField("rel_id", LongType())
    data_type = _PROPERTY_TYPES.get(kind or "string")
    if not name or data_type is None:
        raise JobError(
            f"The header entry {entry!r} names no known role or typed property"
        )
    return StructField(name, data_type)


EDGE_FILE = ImportFile("relations", EDGE_COLUMNS, ("START_ID", "END_ID", "TYPE"))
NODE_FILE = ImportFile("nodes", NODE_COLUMNS, ("ID",))

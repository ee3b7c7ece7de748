"""Schema registry snapshot: which Avro schema each written id names.

The registry is configuration, not data: a few rows per topic subject that
do not grow with the message volume.  It is read once on the driver (with a
row-count guard) so decoding and encoding can be planned as column
expressions; nothing of the message data passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from plantline.functions.avro import Leaf, leaves
from plantline.sources.tables import SCHEMAS, read_table

# A registry larger than this is not a registry snapshot; refuse to plan from it.
MAX_SCHEMAS = 100_000


@dataclass(frozen=True)
class SchemaEntry:
    schema_id: int
    subject: str
    version: int
    schema: str

    @cached_property
    def fields(self) -> tuple[Leaf, ...]:
        """The schema's values in wire order; fails for types that cannot be read, but only once they are needed."""
        return tuple(leaves(self.schema))


@dataclass
class Registry:
    entries: dict[int, SchemaEntry]

    def subject(self, subject: str) -> list[SchemaEntry]:
        return sorted((e for e in self.entries.values() if e.subject == subject), key=lambda e: e.version)

    def latest(self, subject: str) -> SchemaEntry:
        versions = self.subject(subject)
        if not versions:
            raise KeyError(f"no schema registered for subject {subject!r}")
        return versions[-1]

    def for_subjects(self, subjects) -> dict[int, SchemaEntry]:
        wanted = set(subjects)
        return {i: e for i, e in self.entries.items() if e.subject in wanted}


def registry_from_rows(rows) -> Registry:
    entries = {}
    for r in rows:
        entries[int(r["schema_id"])] = SchemaEntry(int(r["schema_id"]), r["subject"], int(r["version"]), r["schema"])
    return Registry(entries)


def load_registry(spark: SparkSession, data_dir: str, table: str = SCHEMAS) -> Registry:
    df = read_table(spark, data_dir, table).select("schema_id", "subject", "version", "schema")
    rows = df.limit(MAX_SCHEMAS + 1).collect()
    if len(rows) > MAX_SCHEMAS:
        raise ValueError(f"schema registry has more than {MAX_SCHEMAS} rows")
    return registry_from_rows(rows)

"""Tables that readers see change all at once, with the runs that made them.

Every run writes into a folder of its own. A table is a short list of parts: the
folders of one or more runs, each with the rows that still count. Publishing a run adds
one line to the list of runs, and the last line is what readers get. A run that breaks
off leaves no line, so the tables stay as they were, and any earlier run can be
published again without building anything.

Later runs can replace some months or the lines of some suppliers. The files that hold
the other rows stay where they are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marginkit.sources.storage import read_table_if_present

MONTH = "invoice_month"
RUN_SCHEMA = """
    number long, run string, finished_at timestamp_ntz, note string,
    parts array<struct<relation: string, path: string, from_month: date, until_month: date,
                       without_suppliers: array<string>>>
"""


@dataclass(frozen=True)
class Part:
    """Rows of ``relation`` under ``path``: months in [from_month, until_month), some suppliers left out."""

    relation: str
    path: str
    from_month: dt.date | None = None
    until_month: dt.date | None = None
    without_suppliers: tuple[str, ...] = ()

    def until(self, month: dt.date) -> "Part":
        return replace(self, until_month=min(month, self.until_month or month))

    def without(self, suppliers: list[str]) -> "Part":
        return replace(self, without_suppliers=tuple(sorted({*self.without_suppliers, *suppliers})))


@dataclass(frozen=True)
class Run:
    """A complete run: its name, when it was published, a note (such as its policy) and its tables."""

    number: int
    run: str
    finished_at: dt.datetime
    note: str | None
    parts: tuple[Part, ...]


def full_name(spark: SparkSession, table: str) -> str:
    """``table`` with its catalog and schema, so that no temporary view can stand in for it."""
    names = table.split(".")
    places = [spark.catalog.currentCatalog(), spark.catalog.currentDatabase()][: max(0, 3 - len(names))]
    return ".".join(f"`{name}`" for name in [*places, *names])


class UnknownRunError(KeyError):
    """No complete run has this name."""


class PublishedTables:
    """The tables published under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    # -- runs ------------------------------------------------------------------

    @property
    def _list(self) -> str:
        return f"{self.root}/runs"

    def runs(self) -> DataFrame:
        """Every publication in order: (number, run, finished_at, note, parts)."""
        found = read_table_if_present(self.spark, self._list, T.StructType.fromDDL(RUN_SCHEMA))
        return self.spark.createDataFrame([], RUN_SCHEMA) if found is None else found

    def current(self, run: str | None = None) -> Run | None:
        """The last publication, or the last one of the run named."""
        listed = self.runs() if run is None else self.runs().filter(F.col("run") == run)
        row = listed.orderBy(F.desc("number")).first()
        if row is None:
            return None
        parts = [Part(**{**part.asDict(), "without_suppliers": tuple(part.without_suppliers)}) for part in row.parts]
        return Run(row.number, row.run, row.finished_at, row.note, tuple(parts))

    def current_or_none(self) -> Run | None:
        """The last publication; starts the list of runs if there is none."""
        self.spark.createDataFrame([], RUN_SCHEMA).write.mode("ignore").parquet(self._list)
        return self.current()

    def new_run(self) -> str:
        return uuid.uuid4().hex

    def folder(self, run: str) -> str:
        return f"{self.root}/data/{run}"

    def part(self, run: str, relation: str, folder: str) -> Part:
        """All rows of ``relation`` that a run wrote into ``folder`` below its own."""
        return Part(relation, f"data/{run}/{folder}")

    def publish(self, run: str, parts: list[Part], note: str | None = None) -> None:
        """Make ``parts`` the published tables, in one step."""
        last = self.current_or_none()
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [{**asdict(part), "without_suppliers": list(part.without_suppliers)} for part in parts]
        line = (last.number + 1 if last else 1, run, now, note, rows)
        self.spark.createDataFrame([line], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(self._list)

    def replace(self, relation: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace one table as a whole and read it back; the others stay as they are."""
        run = self.new_run()
        df.write.partitionBy(*partition_by).parquet(f"{self.folder(run)}/{relation}")
        current = self.current_or_none()
        others = [part for part in (current.parts if current else ()) if part.relation != relation]
        self.publish(run, [*others, self.part(run, relation, relation)], f"{relation} replaced")
        return self.read(relation, df.schema)

    def return_to(self, run: str) -> None:
        """Publish the tables of an earlier run again, as that run stored them."""
        wanted = self.current(run)
        if wanted is None:
            raise UnknownRunError(run)
        if wanted.parts != self.current().parts:
            self.publish(run, list(wanted.parts), wanted.note)

    # -- tables ----------------------------------------------------------------

    def read(self, relation: str, schema: T.StructType) -> DataFrame:
        """A published table in the given columns; one that holds no row is empty."""
        current = self.current()
        parts = [part for part in current.parts if part.relation == relation] if current else []
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, [self._rows(part, schema) for part in parts])

    def _rows(self, part: Part, schema: T.StructType) -> DataFrame:
        known = T.StructType([*schema.fields, T.StructField(MONTH, T.DateType())])
        rows = self.spark.read.schema(known).parquet(f"{self.root}/{part.path}")
        if part.from_month:
            rows = rows.filter(F.col(MONTH) >= F.lit(part.from_month))
        if part.until_month:
            rows = rows.filter(F.col(MONTH) < F.lit(part.until_month))
        if part.without_suppliers:
            replaced = F.col("supplier").isin(list(part.without_suppliers))
            rows = rows.filter(~F.coalesce(replaced, F.lit(False)))
        return rows.select(*schema.fieldNames())

    def name(self, table: str, relation: str, schema: T.StructType) -> str:
        """Let SQL users read a published table as ``table``, and return its full name.

        The name is a view, which switches to the new files in one step. A stored table
        that already has the name is kept under another one.
        """
        full, catalog = full_name(self.spark, table), self.spark.catalog
        if catalog.tableExists(full) and catalog.getTable(full).tableType != "VIEW":
            database, name = full.split(".")[-2:]
            self.spark.sql(f"ALTER TABLE {full} RENAME TO {database}.{name[:-1]}_before_{uuid.uuid4().hex[:8]}`")
        columns = ", ".join(f"`{column}`" for column in schema.fieldNames())
        parts = [part for part in self.current().parts if part.relation == relation]
        if any(part != Part(relation, part.path) for part in parts) or not parts:
            raise ValueError(f"only the {relation} of a full build can be given a name")
        rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{self.root}/{part.path}`" for part in parts)
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {rows}")
        return full

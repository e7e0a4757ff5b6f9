"""Access to input tables backed by files, a catalog or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tvmeasure.sources.schemas import FEEDS, SCHEMAS
from tvmeasure.sources.storage import Output


@dataclass(frozen=True)
class Tables:
    """Lazily loaded input tables, accessed by name as in ``tables["ad_delivery"]``.

    ``read`` loads a table. ``stored_schema`` returns its physical schema, which reading with a
    declared schema would mask by filling missing columns with nulls.
    """

    spark: SparkSession
    read: Callable[[str], DataFrame]
    stored_schema: Callable[[str], StructType]
    location: str = ""
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Tables:
        """Open a directory of ``<name>.parquet`` datasets, or return a ``Tables`` source as is."""
        if isinstance(source, Tables):
            return source
        return cls(
            spark,
            read=lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{source}/{name}.parquet"
            ),
            stored_schema=lambda name: spark.read.parquet(
                f"{source}/{name}.parquet"
            ).schema,
            location=str(source),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> Tables:
        """Resolve inputs to the tables or views of the same name in the session catalog."""

        def read_table(name: str) -> DataFrame:
            return spark.table(f"{database}.{name}" if database else name)

        location = f"catalog {database or spark.catalog.currentDatabase()}"
        return cls(spark, read_table, lambda name: read_table(name).schema, location)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._opened:
            self._opened[name] = self.read(name)
        return self._opened[name]

    def declared(self, name: str) -> DataFrame:
        """Select a table's declared columns, dropping extras such as storage partition columns."""
        return self[name].select(*StructType.fromDDL(SCHEMAS[name]).names)

    def using(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown_tables = sorted(set(overrides) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        return replace(self, overrides={**self.overrides, **overrides})

    def with_landed_feeds(self, landing_dir: str) -> Tables:
        """Return a copy that reads the four feeds from a ``feed_partition_load`` output directory.

        Quarantined rows are included, since some reports count rows that others cannot use.
        """
        landing_output = Output(self.spark, landing_dir)
        return self.using(
            **{n: landing_output.table(n).read().drop("state", "reason") for n in FEEDS}
        )

    def origin(self) -> str:
        """Return a source identifier built from the location and each override's semantic hash."""
        override_hashes = (
            f"{name}={df.semanticHash()}" for name, df in self.overrides.items()
        )
        return " ".join([self.location, *sorted(override_hashes)])

    def validate(self, names: Iterable[str]) -> None:
        """Raise ``ValueError`` listing all declared columns that are missing or of the wrong type."""
        errors = []
        for name in names:
            schema = (
                self[name].schema
                if name in self.overrides
                else self.stored_schema(name)
            )
            actual_types = {
                column.name.lower(): column.dataType.simpleString() for column in schema
            }
            for column in StructType.fromDDL(SCHEMAS[name]):
                expected = column.dataType.simpleString()
                actual = actual_types.get(column.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{column.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise ValueError("; ".join(errors))


Source = str | Tables

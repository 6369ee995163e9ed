"""Read a job's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tradeloom.sources.schemas import TABLE_SCHEMAS

_CATALOG_PREFIX = "catalog:"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


class Tables:
    """Expose the input tables as attributes, in the form ``tables.NAME``.

    ``input_dir`` contains a ``NAME.parquet`` file or directory for each table. Pass ``"catalog:NAMESPACE"`` to read
    from that namespace instead, regardless of the underlying format or database. Keyword arguments override
    individual tables. A table's files are listed on first access, so a job sees a consistent snapshot of it.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._namespace = (
            self.folder.removeprefix(_CATALOG_PREFIX)
            if self.folder.startswith(_CATALOG_PREFIX)
            else None
        )
        self._frames = overrides

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(f"There is no input table named {name!r}.")
        if name not in self._frames:
            self._frames[name] = self._declared(name)
        return self._frames[name]

    def using(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden, for example to replace the inbox with one micro-batch."""
        return Tables(self.spark, self.folder, **{**self._frames, **overrides})

    def verify(self, *names: str) -> None:
        """Raise ``SchemaMismatchError`` unless the stored tables have every declared column with the expected type.

        Reading with a declared schema alone would silently fill a missing column with nulls. Extra columns are allowed.
        """
        mismatches = [
            mismatch
            for name in names
            for mismatch in _find_schema_mismatches(
                name, TABLE_SCHEMAS[name], self._stored(name).schema
            )
        ]
        if mismatches:
            raise SchemaMismatchError("; ".join(mismatches))

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest files first. Files are never skipped because of their age."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if self._namespace:
            return reader.table(f"{self._namespace}.{name}").to(TABLE_SCHEMAS[name])
        # The file source rejects a path to a single file but accepts a glob pattern that matches one.
        return reader.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def _declared(self, name: str) -> DataFrame:
        if self._namespace:
            return self._stored(name).to(TABLE_SCHEMAS[name])
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _stored(self, name: str) -> DataFrame:
        if self._namespace:
            return self.spark.table(f"{self._namespace}.{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    f"{path}.{field.name}", field.dataType, actual[field.name].dataType
                )
            else:
                yield f"{path}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            f"{path}[]", expected.elementType, actual.elementType
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"

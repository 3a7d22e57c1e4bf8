"""Read tables and enforce their declared schemas."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import copy
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, raise_error, regexp_replace, when
from pyspark.sql.types import DataType, NumericType, StructField, TimestampType

from wardledger.functions.periods import to_utc_timestamp_ntz
from wardledger.schemas import BILLING_SCHEMAS, SCHEMAS
from wardledger.sources.files import exists, join_path
from wardledger.sources.manifests import MANIFEST, IncompleteDataset, read_manifest


class SchemaError(ValueError):
    """Raised when a declared table or column is missing, or a column cannot be cast to its declared type."""


def collation_keys(column: str, collation: str) -> list[Column]:
    """Return grouping keys that compare letters under ``collation`` and all other characters exactly."""
    # The collation alone would also ignore control characters and treat different kinds of space as equal.
    non_letters = regexp_replace(column, r"[\p{L}\p{M}]", "")
    return [
        collate(column, collation).alias(f"_{column}_letters"),
        non_letters.alias(f"_{column}_others"),
    ]


class BillingTables(Mapping[str, DataFrame]):
    """A lazily loaded mapping of the six billing tables, keyed by name.

    Args:
        load_table: Returns the named table with its declared schema.
        sites: For multi-site data, one row per site; every table then includes these site key columns.
            Reports add them to every grouping and join key, so all sites are computed in one
            plan and stay isolated even though their ids overlap.
        unique_ids: Whether ids are unique in patient, person and services, which a database
            enforces but a dump does not. This affects the reports' join strategy, never their results.
        collation: Collation for grouping names, genders and price types, such as ``UNICODE_CI_AI``
            to match a case- and accent-insensitive database. By default they are compared exactly.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        sites: DataFrame | None = None,
        unique_ids: bool = True,
        collation: str | None = None,
    ):
        self._open_table = cache(load_table)
        self._sums: dict[str, DataFrame] = {}
        self.sites = sites
        self.site_keys = [] if sites is None else sites.columns
        self.unique_ids = unique_ids
        self.collation = collation

    def __getitem__(self, name: str) -> DataFrame:
        if name not in BILLING_SCHEMAS:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(BILLING_SCHEMAS)

    def __len__(self) -> int:
        return len(BILLING_SCHEMAS)

    def by(self, *keys: Column | str) -> list[Column | str]:
        """Return ``keys`` with the site key columns prepended."""
        return [*self.site_keys, *keys]

    def grouped(
        self,
        df: DataFrame,
        keys: Sequence[str],
        string_keys: Sequence[str],
        *aggregates: Column,
    ) -> DataFrame:
        """Aggregate ``df`` by site and ``keys``, comparing those in ``string_keys`` under the collation.

        Strings that are equal under the collation are represented by their minimum value.
        """
        if self.collation is None:
            return df.groupBy(self.by(*keys)).agg(*aggregates)
        exact_keys = [key for key in keys if key not in string_keys]
        collated_keys = [
            key
            for column in string_keys
            for key in collation_keys(column, self.collation)
        ]
        aggregated_df = df.groupBy(self.by(*exact_keys, *collated_keys)).agg(
            *[F.min(column).alias(column) for column in string_keys], *aggregates
        )
        return aggregated_df.select(
            self.by(*keys, *aggregated_df.columns[-len(aggregates) :])
        )

    def with_sums(self, partial_sums: Mapping[str, DataFrame]) -> "BillingTables":
        """Return a copy with materialized partial sums that several reports can reuse."""
        tables = copy(self)
        tables._sums = dict(partial_sums)
        return tables

    def summed(self, name: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Return the named partial sums if materialized, or else the unaggregated rows from ``fallback``."""
        return self._sums[name] if name in self._sums else fallback()

    def padded(self, df: DataFrame) -> DataFrame:
        """Append one row of nulls per site, so that every site appears in grouped results."""
        sites = (
            df.sparkSession.range(1, numPartitions=1).select()
            if self.sites is None
            else self.sites
        )
        return df.unionByName(sites, allowMissingColumns=True)

    def per_site(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per site, including sites with no rows. ``aggregates`` must ignore nulls."""
        if self.sites is None:
            return df.agg(*aggregates)
        return self.padded(df).groupBy(self.site_keys).agg(*aggregates)


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path from the manifest, or ``<folder>/<name>.parquet`` if there is no manifest.

    Raises `IncompleteDataset` if the manifest is not complete, and `SchemaError` if there is no such table.
    """
    path = join_path(folder, f"{name}.parquet")
    if exists(spark, join_path(folder, MANIFEST)):
        manifest = read_manifest(spark, folder)
        if manifest is None:
            raise IncompleteDataset(
                f"the data set in {folder} was not written to its end"
            )
        entries = manifest["tables"] if manifest.get("format") == "parquet" else {}
        path = join_path(folder, entries[name]["path"]) if name in entries else None
    if path is None or not exists(spark, path):
        raise SchemaError(f"the table {name} is missing from {folder}")
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` and conform it to its declared schema. No rows are filtered out."""
    return conform_to_schema(
        spark.read.parquet(resolve_table_path(spark, folder, name)), name
    )


def read_billing_tables(
    spark: SparkSession, folder: str, collation: str | None = None
) -> BillingTables:
    """Read the billing tables of one hospital. See `BillingTables` for ``collation``."""
    return BillingTables(
        lambda name: read_table(spark, folder, name), collation=collation
    )


def read_backup_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read ``backup_files`` and ``dump_lines``, which describe the backup folders of multiple sites."""
    return read_table(spark, folder, "backup_files"), read_table(
        spark, folder, "dump_lines"
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types, dropping the rest.

    A missing column or an unsupported cast raises `SchemaError` immediately. An individual value that
    cannot be cast fails the job at execution time. Both errors name the table and the column.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    columns = []
    for field in SCHEMAS[table]:
        if field.name not in source_types:
            raise SchemaError(f"{table}.{field.name} is missing")
        cast_col = _cast_column(df, table, field, source_types[field.name])
        columns.append(cast_col.alias(field.name))
    return df.select(columns)


def _cast_column(
    df: DataFrame, table: str, target_field: StructField, source_type: DataType
) -> Column:
    source_col = col(target_field.name)
    if source_type == target_field.dataType:
        return source_col
    if isinstance(source_type, TimestampType):
        source_col = to_utc_timestamp_ntz(source_col)

    error_message = (
        f"{table}.{target_field.name} is stored as {source_type.simpleString()} "
        f"and cannot take the type {target_field.dataType.simpleString()}"
    )
    cast_col = source_col.try_cast(target_field.dataType)
    try:
        df.select(cast_col)
    except AnalysisException as error:
        raise SchemaError(error_message) from error
    # Numeric casts can silently lose precision, so the value must also round-trip to its source type.
    is_numeric = isinstance(source_type, NumericType)
    is_valid = (
        cast_col.try_cast(source_type) == source_col
        if is_numeric
        else cast_col.isNotNull()
    )
    return when(source_col.isNull() | is_valid, cast_col).otherwise(
        raise_error(error_message)
    )

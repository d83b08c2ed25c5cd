"""Access to the input tables of a run."""

from pyspark.sql import DataFrame, SparkSession

from wellbook.sources.csv_folder import read_csv_folder
from wellbook.sources.documents import read_page_folder
from wellbook.sources.formats import read_group_seed
from wellbook.sources.schemas import SCHEMAS
from wellbook.sources.sheet_folder import read_sheet_folder
from wellbook.storage import files

# Tables that may be stored in their raw source format instead of Parquet.
_RAW_SOURCE_READERS = {
    "source_lines": ("downloads", read_csv_folder),
    "price_pages": ("pages", read_page_folder),
    "map_layers": ("sheets", read_sheet_folder),
    "company_groups": ("company_groups.csv", read_group_seed),
}


class Tables:
    """Input tables by name, read from ``NAME.parquet`` in a folder or overridden by DataFrames.

    Tables are loaded lazily, so the folder only needs to contain the ones a job reads. Downloaded
    or manually maintained text sources fall back to their raw files if the Parquet is missing.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._opened = overrides
        self._given = set(overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy of these inputs with the given tables overridden."""
        return Tables(self.spark, self._folder, **{**self._opened, **overrides})

    def original(self, name: str) -> str | None:
        """Return the table's raw source path, or ``None`` if it isn't read from raw files."""
        if (
            name in self._given
            or name not in _RAW_SOURCE_READERS
            or self._folder is None
        ):
            return None
        path = f"{self._folder}/{_RAW_SOURCE_READERS[name][0]}"
        has_parquet = files.exists(self.spark, f"{self._folder}/{name}.parquet")
        return path if not has_parquet and files.exists(self.spark, path) else None

    def _open(self, name: str) -> DataFrame:
        if self._folder is None:
            raise KeyError(
                f"table {name} was not given, and there is no folder to read"
            )
        path = f"{self._folder}/{name}.parquet"
        if files.exists(self.spark, path):
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        if raw_path := self.original(name):
            return _RAW_SOURCE_READERS[name][1](self.spark, raw_path)
        raise FileNotFoundError(f"the input table {path} is missing")


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a stored table before expensive parsing if it has fewer partitions than cores.

    An input with at least one partition per core is returned as is, avoiding a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, *partition_cols)
    )

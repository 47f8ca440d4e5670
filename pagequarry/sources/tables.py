"""Read input tables and validate their schemas before processing starts."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from pagequarry.schemas import DIMENSION, Table
from pagequarry.sources.filesystem import Location
from pagequarry.sources.publishing import Published, TableError

# A job input: a Parquet file or folder, another job's published location, or a DataFrame.
Input = str | DataFrame


def table_path(folder: str, table: Table) -> str:
    """Return the path of ``table`` in a folder of plain Parquet tables."""
    return f"{folder.rstrip('/')}/{table.name}.parquet"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name. Raises ``TableError`` if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in table.schema
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise TableError(f"{table.name} has another schema: {'; '.join(mismatches)}")
    return df if df.columns == table.columns else df.select(*table.columns)


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or folder and validate it against the schema of ``table``."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise TableError(f"{table.name} is missing at {path}") from error
    except (PySparkException, Py4JJavaError) as error:
        raise TableError(f"{table.name} is unreadable at {path}") from error
    return conform_to_schema(df, table)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``table`` from a folder of plain Parquet tables."""
    return read_parquet(spark, table_path(folder, table), table)


def load(spark: SparkSession, source: Input, table: Table) -> DataFrame:
    """Load a job input from a DataFrame, a published location or a Parquet path."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, table)
    published = Published.open(spark, source)
    return (
        conform_to_schema(published.read(table.name), table)
        if published.version
        else read_parquet(spark, source, table)
    )


def get_vector_dimension(spark: SparkSession, source: Input) -> int:
    """Return the vector dimension recorded by the input's publishing job, defaulting to ``DIMENSION``."""
    return (
        Published.open(spark, source).notes.get("dimension", DIMENSION)
        if isinstance(source, str)
        else DIMENSION
    )


def get_embedder_name(spark: SparkSession, source: Input) -> str | None:
    """Return the embedder name recorded by the input's publishing job, or None for a plain table."""
    return (
        Published.open(spark, source).notes.get("embedder")
        if isinstance(source, str)
        else None
    )


def load_stream(
    spark: SparkSession, source: Input, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream with the table's declared schema."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, table)
    if Location(spark, source).is_file():
        # The file source requires a folder or a glob, so wrap the file name in a single-alternative glob.
        folder, separator, file_name = source.rpartition("/")
        source = f"{folder}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)

"""Access to a folder of input tables, with scratch copies of its store and index for jobs that modify them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagequarry.operators.requests import (
    filter_accepted,
    parse_requests,
    valid_questions,
)
from pagequarry.plans.store import adopt_store
from pagequarry.runtime import new_scratch_location
from pagequarry.schemas import API_REQUESTS, QUESTIONS, STORED_FILES, Table
from pagequarry.sources.index import SearchIndex, adopt_index, open_index
from pagequarry.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Folder:
    """A folder of tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    location: str

    def path(self, table: Table) -> str:
        return table_path(self.location, table)

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.location, table)

    def index(self) -> SearchIndex:
        return open_index(self.spark, self.location)

    def questions(self) -> DataFrame:
        """Return the questions that are valid for search with their stored embeddings."""
        return valid_questions(self.read(QUESTIONS))

    def requests(self, *endpoints: str) -> DataFrame:
        """Parse the requests to the given endpoints and return the accepted ones."""
        return filter_accepted(parse_requests(self.read(API_REQUESTS), *endpoints))

    def output(self) -> str:
        """Return a new scratch location for job output."""
        return new_scratch_location(self.spark, "output")

    def writable_store(self) -> str:
        """Create a scratch store initialized from this folder's store and return its location."""
        return adopt_store(self.spark, self.path(STORED_FILES), self.output()).location

    def writable_index(self) -> str:
        """Create a scratch index initialized from this folder's index and return its location."""
        return adopt_index(self.spark, self.location, self.output()).location

"""Query, replace, delete from and drop the tables in an output directory.

All state is stored in the directory, so later sessions see the same tables without a metastore.
Every change writes and publishes a new version; see ``publishing``.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import quoted
from parcelworks.operators.metrics import RowCounter
from parcelworks.sources import filesystem
from parcelworks.sources.outputs import (
    register_table,
    replace_parquet,
    unregister_table,
)
from parcelworks.sources.publishing import PLAIN_NAME, find_current_path, unpublish

logger = logging.getLogger(__name__)


class SavedTables:
    """Exposes each Parquet output in ``folder`` as a table named after its directory.

    ``params`` are bound to the ``?`` placeholders of a statement or condition, never interpolated.
    A DataFrame read from a table is valid only until that table is next modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, name: str) -> str | None:
        path = find_current_path(self.spark, self.folder, name)
        is_table = path and filesystem.find_part_file(self.spark, path).endswith(
            ".parquet"
        )
        return path if is_table else None

    def __contains__(self, name: str) -> bool:
        return self._path(name) is not None

    def names(self) -> list[str]:
        """List the names of all tables, including empty ones."""
        entries = filesystem.list_names(self.spark, self.folder)
        staged_entries = filesystem.list_names(self.spark, f"{self.folder}/_staging")
        candidates = {
            *entries,
            *(entry.removesuffix("-ready") for entry in staged_entries),
        }
        return sorted(
            name
            for name in candidates
            if re.fullmatch(PLAIN_NAME, name) and name in self
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        if (path := self._path(name)) is None:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return self.spark.read.parquet(path)

    def session(self) -> SparkSession:
        """Create an isolated session with every table registered as a read-only view."""
        session = self.spark.newSession()
        session_tables = SavedTables(session, self.folder)
        for name in self.names():
            # Add a no-op filter, because a view directly over the files would accept an INSERT.
            session_tables.read(name).filter(F.lit(True)).createTempView(quoted(name))
        return session

    def sql(self, statement: str, params: Sequence[object] = ()) -> DataFrame:
        """Run a SQL query against the tables."""
        return self.session().sql(statement, args=list(params))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, register it in the catalog and return it.

        ``df`` may read from the table being replaced. If the write fails, the error propagates and
        the table is left unchanged.
        """
        path = replace_parquet(df, self.folder, name)
        return register_table(self.spark, name, path, df.schema)

    def replace_with(
        self, name: str, statement: str, params: Sequence[object] = ()
    ) -> DataFrame:
        """Replace a table with the result of a query on any of the tables, including itself."""
        return self.replace(name, self.sql(statement, params))

    def delete(
        self,
        name: str,
        condition: str,
        params: Sequence[object] = (),
        *,
        save_as: str | None = None,
    ) -> int:
        """Delete the rows matching a SQL condition and return the number deleted.

        As with SQL ``DELETE``, rows are kept if the condition evaluates to null. The condition may
        query other tables. With ``save_as``, it must be deterministic: the matching rows overwrite
        that table first, so a failure between the writes leaves them in both tables, never lost.
        """
        if name not in self:
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        if save_as == name:
            raise ValueError(
                "deleted rows cannot be saved as the table that they leave"
            )
        flagged_df = self.sql(
            f"SELECT struct(*) AS row, ({condition}\n) IS TRUE AS doomed FROM {quoted(name)}",
            params,
        )
        should_delete = F.col("doomed")
        if save_as:
            self.replace(save_as, flagged_df.filter(should_delete).select("row.*"))
        counter = RowCounter(flagged_df, should_delete)
        self.replace(name, counter.rows.filter(~should_delete).select("row.*"))
        total_count, deleted_count = counter.counts()
        logger.info("deleted %d of the %d rows of %s", deleted_count, total_count, name)
        return deleted_count

    def drop(self, name: str) -> str | None:
        """Drop a table if it exists, so that no session can query it.

        The data is deleted if this run wrote it. Otherwise the files are archived and the archive
        path is returned so that their owner can remove them.
        """
        if name not in self:
            return None
        archive_path = unpublish(self.spark, self.folder, name)
        if self._is_in_catalog(name):
            unregister_table(self.spark, name)
        return archive_path

    def _is_in_catalog(self, name: str) -> bool:
        """Check whether the catalog entry for ``name`` points to the table in this directory."""
        if not self.spark.catalog.tableExists(name):
            return False
        details = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", args=[name]
        ).collect()
        locations = (row.data_type for row in details if row.col_name == "Location")
        expected_path = filesystem.qualify_path(self.spark, f"{self.folder}/{name}")
        return any(
            filesystem.qualify_path(self.spark, path) == expected_path
            for path in locations
        )

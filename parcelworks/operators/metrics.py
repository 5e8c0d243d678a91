"""Row and null count metrics collected during a job's writes, avoiding extra scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelworks.functions import as_column, nan_to_null, columns_except
from parcelworks.operators.frames import create_small_dataframe

_REPORT_SCHEMA = "stage string, column_name string, row_count bigint, null_count bigint"


class RowCounter:
    """Counts all rows of ``df``, and those matching each predicate, during an action on ``rows``.

    Do not shuffle between ``rows`` and the write. Spark counts result-stage tasks once regardless
    of retries, but double-counts an earlier stage that is recomputed after executor loss.
    """

    def __init__(self, df: DataFrame, *predicates: Column):
        self._observation = Observation()
        self._size = 1 + len(predicates)
        counts = F.array(F.count("*"), *map(F.count_if, predicates))
        self.rows = df.observe(self._observation, counts.alias("counts"))

    def counts(self) -> list[int]:
        """Wait for the first action on ``rows``; return the total, then each predicate's count."""
        # Spark reports no metrics when it can tell the result is empty without running a task.
        if not self._observation._jo.getRow().size():
            return [0] * self._size
        return list(self._observation.get["counts"])


class RunMetrics:
    """Tracks row counts and per-column null counts for the named stages of a job run."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._stages: dict[str, tuple[RowCounter, list[str]]] = {}

    def watch(self, stage: str, df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
        """Return ``df`` with null/NaN counters on columns not in ``ignore``; see ``RowCounter``."""
        columns = columns_except(df, ignore)
        dtypes = dict(df.dtypes)
        values = (
            (
                nan_to_null(name)
                if dtypes[name] in ("float", "double")
                else as_column(name)
            )
            for name in columns
        )
        counter = RowCounter(df, *(value.isNull() for value in values))
        self._stages[stage] = counter, columns
        return counter.rows

    def row_count(self, stage: str) -> int:
        """Block until the stage is written, then return its row count."""
        return self._stages[stage][0].counts()[0]

    def null_counts(self, stage: str) -> dict[str, int]:
        """Block until the stage is written, then return its null/NaN count per column."""
        counter, columns = self._stages[stage]
        return dict(zip(columns, counter.counts()[1:]))

    def report(self) -> DataFrame:
        """Return ``stage, column_name, row_count, null_count`` once all stages are written."""
        records = []
        for stage in self._stages:
            num_rows = self.row_count(stage)
            records += [
                (stage, name, num_rows, num_nulls)
                for name, num_nulls in self.null_counts(stage).items()
            ]
        return create_small_dataframe(self._spark, _REPORT_SCHEMA, records)

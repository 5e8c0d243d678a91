"""Five-stage pipeline that builds a training data mixture from raw documents.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the ``documents``, ``benchmark`` and ``labels`` tables. Each stage reads the
previous stage's full output from Parquet on shared storage, so losing an executor never recomputes
an earlier stage. Every stage processes the full text, passes extra columns through, and returns
empty output for empty input. Nulls in columns other than ``text`` never cause a row to be dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.decontamination import drop_contaminated
from parcelworks.llm.language import fit_profiles, keep_languages
from parcelworks.llm.line_templates import drop_recurring_lines
from parcelworks.llm.mixing import (
    TRAINING_MIXTURE,
    fit_domain_classifier,
    resample_to_mixture,
    training_domains,
)
from parcelworks.llm.near_duplicates import drop_near_duplicates
from parcelworks.workspace import SETTINGS, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return keep_languages(docs, fit_profiles(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate recurring lines, keeping the first occurrence, and drop documents left empty.

    Recomputes ``n_chars`` if the column is present.
    """
    deduped_df = drop_recurring_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (similarity threshold 0.8), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target mixture, adding ``rate`` and ``copy`` columns.

    On a name collision, the existing column is preserved and the new one gets a ``_`` suffix.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return resample_to_mixture(
        docs,
        fit_domain_classifier(docs, training_domains(docs, labels)),
        TRAINING_MIXTURE,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus-pipeline")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    run(session, arguments.data_dir).write.parquet(arguments.output_dir)

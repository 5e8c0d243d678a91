"""Language identification using rank-order profiles (based on Cavnar and Trenkle, SDAIR 1994).

A *profile* ranks the most frequent character n-grams of length one to three. Each text is assigned
the language whose profile has the smallest out-of-place distance from its own. Text is lowercased,
and each run of non-letters is collapsed to a single space. Frequency ties are broken by n-gram
length, then by code point order.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    flat_map_texts,
    make_text_udf,
    to_struct_array,
    unique_column_name,
)
from parcelworks.workspace import SETTINGS, stored

UNDETERMINED = "und"
# Profiles are sent to every task, so their number is capped. Fitting fails above this limit.
MAX_LANGUAGES = 2_000

_BLANK = ord(" ")
_CODE_POINT_BITS = 21
_SLAB_CHARACTERS = 2**19


def _to_code_points(text: str) -> np.ndarray:
    """Return code points for the lowercased, space-padded words; empty if there are no words."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = is_letter.any()
    return np.where(is_letter, code_points, _BLANK)[keep_mask]


def _count_ngrams_by_chunk(
    code_points: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count n-grams one chunk at a time to bound memory usage on long texts."""
    for start in range(0, max(len(code_points), 1), _SLAB_CHARACTERS):
        unigrams = code_points[start : start + _SLAB_CHARACTERS + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        unigrams = unigrams[:_SLAB_CHARACTERS]
        bigrams = bigrams[:_SLAB_CHARACTERS]
        yield np.unique(
            np.concatenate([unigrams[unigrams != _BLANK], bigrams, trigrams]),
            return_counts=True,
        )


def _merge_ngram_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial ``(ngrams, counts)`` pairs. Inputs and output are sorted by n-gram."""
    if len(parts) == 1:
        return parts[0]
    ngrams, counts = map(np.concatenate, zip(*parts))
    encoded = pa.array(ngrams).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    order = ngrams.argsort()
    return (
        ngrams[order],
        np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)[order],
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, packed as integers in ascending order, and their counts."""
    return _merge_ngram_counts(list(_count_ngrams_by_chunk(_to_code_points(text))))


@dataclass(frozen=True)
class LanguageProfiles:
    """All profiles as parallel arrays sorted by ``grams``; ``owners`` indexes ``languages``."""

    languages: tuple[str, ...]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: Column, max_ngrams: int = 400) -> Column:
        """Return a ``lang_pred, score, margin`` struct from a text's top ``max_ngrams`` n-grams.

        Each n-gram's penalty is its rank difference between the two profiles, or the profile size
        if the language lacks it. ``score`` is 1 - mean penalty / profile size, and ``margin`` is
        the gap to the second-best score. Ties go to the first language in code point order.
        If there is no text, no letter or no profile, return ``und`` with a score and margin of 0.
        """

        def identify_batch(texts: pa.Array) -> pa.StructArray:
            predictions = [
                self._nearest(text or "", max_ngrams) for text in texts.to_pylist()
            ]
            languages, scores, margins = zip(*predictions)
            return to_struct_array(lang_pred=languages, score=scores, margin=margins)

        return make_text_udf(
            identify_batch, "lang_pred string, score double, margin double"
        )(text)

    def _nearest(self, text: str, max_ngrams: int) -> tuple[str, float, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        top_ngrams = ngrams[
            np.argsort(-counts, kind="stable")[: min(max_ngrams, self.size)]
        ]
        # Look up matching profile entries; each match offsets part of the missing n-gram penalty.
        starts = self.grams.searchsorted(top_ngrams)
        n_matches = self.grams.searchsorted(top_ngrams, "right") - starts
        text_ranks = np.repeat(np.arange(len(top_ngrams)), n_matches)
        match_indices = (starts - n_matches.cumsum() + n_matches)[
            text_ranks
        ] + np.arange(len(text_ranks))
        similarities = self.size - np.abs(self.ranks[match_indices] - text_ranks)
        scores = np.bincount(
            self.owners[match_indices], similarities, len(self.languages) + 1
        )
        scores = scores / (len(top_ngrams) * self.size)
        best, second_best = np.argsort(-scores, kind="stable")[:2]
        return self.languages[best], scores[best], scores[best] - scores[second_best]


def _count_by_language(batch: pa.RecordBatch) -> dict:
    """Pre-aggregate a batch's n-gram counts by language to reduce shuffle volume."""
    counts_by_language = {}
    for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        counts_by_language.setdefault(language, []).append(_count_ngrams(text))
    ngrams, counts = zip(*map(_merge_ngram_counts, counts_by_language.values()))
    language_ids = np.repeat(np.arange(len(counts_by_language)), [*map(len, ngrams)])
    languages = pa.array(list(counts_by_language)).take(language_ids)
    return {
        "lang": languages,
        "gram": np.concatenate(ngrams),
        "uses": np.concatenate(counts),
    }


def fit_profiles(labelled_docs: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Rank each language's ``size`` most frequent n-grams, counted over all texts in full.

    ``labelled_docs`` must have ``text`` and ``lang`` columns. Rows with a null in either are
    ignored, and duplicate rows are counted each time. Empty input produces no profiles.
    """
    examples = labelled_docs.select(
        F.col("lang").alias("lang"), F.col("text").alias("text")
    ).dropna()
    counts = flat_map_texts(
        examples, _count_by_language, "lang string, gram long, uses long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    ranked = stored(
        counts.groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("rank"))
        .filter(F.col("rank") <= size)
    )
    if ranked.filter(F.col("rank") == 1).count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    table = ranked.toArrow().sort_by("gram")
    languages, language_ids = np.unique(table["lang"].to_numpy(), return_inverse=True)
    ngrams = table["gram"].to_numpy()
    ranks = table["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, language_ids, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id, lang_pred, score, margin`` for each row, based only on its full text.

    IDs are passed through, so they may be null or duplicated. Extra columns are ignored regardless
    of name. Empty input produces empty output.
    """
    prediction = profiles.identify(docs["text"]).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def keep_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: tuple[str, ...] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Filter to rows predicted to be in ``languages`` (default: any language with a profile).

    Drop texts that have no letters or score below ``min_score``, such as those in an unknown
    script. If there are no profiles, drop only texts without letters.
    """
    if not profiles.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "verdict")
    is_allowed = F.col(prediction_col)["lang_pred"].isin(
        [*(profiles.languages if languages is None else languages)]
    )
    scored_docs = docs.withColumn(prediction_col, profiles.identify(docs["text"]))
    return scored_docs.filter(
        is_allowed & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


# Job entry points that read tables from a data directory.


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def main(data_dir: str, output_dir: str) -> None:
    """Write the language predictions as Parquet. The output directory must not already exist."""
    spark = SparkSession.builder.appName("language").config(map=SETTINGS).getOrCreate()
    document_languages(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])

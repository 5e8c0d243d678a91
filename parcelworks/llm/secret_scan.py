"""Scanning texts for credentials, with a random forest that removes the false positives.

Two generous patterns propose *candidates*: any long unbroken token, and any value assigned to a
name such as ``password``. Most are words, numbers, hashes or placeholders. The forest learns to
tell them from secrets by length, character transitions, dictionary coverage, the file's path and
the neighbouring words, from findings that someone has labelled.
"""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    NOT_ALPHANUMERIC,
    top_k_rows,
    flat_map_texts,
    sample_by_hash,
    make_text_udf,
    row_key,
    split_words,
    unique_column_name,
)
from parcelworks.workspace import SETTINGS, new_scratch_path, stored

CONTEXT_CHARACTERS = 48

# Substrings that indicate a credential name, a harmless identifier, or an informative file path.
SECRET_HINTS = ("pass", "pwd", "secret", "token", "key", "auth", "bearer", "credential")
HARMLESS_HINTS = (
    "sha",
    "md5",
    "hash",
    "commit",
    "checksum",
    "digest",
    "uuid",
    "version",
)
PATH_HINTS = (
    "test",
    "example",
    "sample",
    "doc",
    "lock",
    "vendor",
    "env",
    "conf",
    "secret",
)

_LONG_TOKEN = re.compile(r"(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?", re.ASCII)
_ASSIGNMENT = re.compile(
    r"[=:](?=[ \t]{0,8}[\"']?(?:Bearer |Basic )?+([^\s\"'=:][^\s\"']{5}))"
)
_VALUE = re.compile(r"[^\s\"']+")
_SECRET_NAME = re.compile(
    rf"(?:{'|'.join(SECRET_HINTS)})\w*[\"']?[ \t]*\Z", re.IGNORECASE
)
_NEIGHBOUR = re.compile(r"[^\W_]+")
_CHAR_CLASSES = {
    c: i
    for i, charset in enumerate((ascii_lowercase, ascii_uppercase, digits))
    for c in charset
}
_OTHER, _N_CLASSES, _NEIGHBOUR_BUCKETS = 3, 4, 16

_FINDING_COLUMNS = "candidate", "before", "after", "path"


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted candidate spans, merging any that overlap."""
    spans = [match.span() for match in _LONG_TOKEN.finditer(text)]
    last_end = 0
    for match in _ASSIGNMENT.finditer(text):
        sep_pos = match.start()
        if sep_pos >= last_end and _SECRET_NAME.search(
            text, max(sep_pos - CONTEXT_CHARACTERS, 0), sep_pos
        ):
            spans.append(_VALUE.match(text, match.start(1)).span())
            last_end = spans[-1][1]
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            start = merged[-1][0]
            end = max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


def _candidates(batch: pa.RecordBatch) -> dict:
    row_indices, columns = [], {
        name: [] for name in ("start", "end", "candidate", "before", "after")
    }
    for row_index, text in enumerate(batch["text"].to_pylist()):
        for start, end in _find_candidate_spans(text or ""):
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            values = (
                start,
                end,
                text[start:end],
                before,
                text[end : end + CONTEXT_CHARACTERS],
            )
            row_indices.append(row_index)
            for column, value in zip(columns.values(), values):
                column.append(value)
    row_indices = pa.array(row_indices, pa.int64())
    return {
        name: batch[name].take(row_indices) for name in ("doc_id", "key", "path")
    } | columns


def find_candidates(docs: DataFrame, path: Column | None = None) -> DataFrame:
    """Return ``doc_id, key, path, start, end, candidate, before, after`` for every candidate.

    Add a boolean ``is_secret`` label to use these rows as training data for ``fit_secret_filter``.
    Offsets are zero-based character positions, and ``key`` identifies the document's row.
    """
    path = F.lit(None) if path is None else path
    texts = docs.select(
        docs["doc_id"].cast("long"), row_key(docs), path.cast("string"), "text"
    )
    schema = (
        "doc_id long, key long, path string, start int, end int, "
        "candidate string, before string, after string"
    )
    return flat_map_texts(
        texts.toDF("doc_id", "key", "path", "text"), _candidates, schema
    )


def _word_counts(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"], NOT_ALPHANUMERIC)
    return {"word": words.vocabulary, "uses": np.bincount(words.ids)}


def find_common_words(docs: DataFrame, size: int = 20_000) -> tuple[str, ...]:
    """Return the ``size`` most frequent words of 3 to 20 ASCII letters in the corpus."""
    counts = flat_map_texts(
        docs.select("text").toDF("text"), _word_counts, "word string, uses long"
    )
    by_word = counts.filter(F.col("word").rlike("^[a-z]{3,20}$")).groupBy("word")
    totals = stored(by_word.agg(F.sum("uses").alias("uses")))
    rarity_bucket = -F.floor(F.log2("uses"))
    top_words = top_k_rows(totals, rarity_bucket, [F.desc("uses"), "word"], size)
    return tuple(row.word for row in top_words.collect())


def _shape_features(candidate: str) -> list[float]:
    """Compute length, entropy, and character class and class transition frequencies."""
    length = max(len(candidate), 1)
    char_probs = np.array([*Counter(candidate).values()]) / length
    classes = np.array(
        [_CHAR_CLASSES.get(character, _OTHER) for character in candidate], np.int64
    )
    transitions = np.bincount(
        classes[:-1] * _N_CLASSES + classes[1:], minlength=_N_CLASSES**2
    )
    return [
        len(candidate),
        -char_probs @ np.log2(char_probs),
        sum(character in hexdigits for character in candidate) / length,
        sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(candidate)) / length,
        (classes[:-1] != classes[1:]).sum() / length,
        *np.bincount(classes, minlength=_N_CLASSES) / length,
        *transitions / length,
    ]


def _dictionary_features(
    candidate: str, dictionary: ahocorasick.Automaton
) -> list[float]:
    """Return the fraction of characters covered by any dictionary match and by the longest one."""
    lowered = candidate.lower()
    covered = np.zeros(max(len(lowered), 1), bool)
    max_match_len = 0
    for end_index, match_len in dictionary.iter(lowered) if len(dictionary) else ():
        covered[end_index + 1 - match_len : end_index + 1] = True
        max_match_len = max(max_match_len, match_len)
    return [covered.mean(), max_match_len / len(covered)]


def _context_features(before: str, after: str, path: str) -> list[float]:
    """Encode hints in the two preceding words, punctuation, hashed neighbours and path hints."""
    prev_words = _NEIGHBOUR.findall(before.lower())[-2:]
    next_words = _NEIGHBOUR.findall(after.lower())[:1]
    name, path = " ".join(prev_words), path.lower()
    buckets = {
        xxhash.xxh32_intdigest(word.encode()) % _NEIGHBOUR_BUCKETS
        for word in prev_words + next_words
    }
    return [
        any(hint in name for hint in SECRET_HINTS),
        any(word.startswith(HARMLESS_HINTS) for word in prev_words),
        before.rstrip(" \t\"'").endswith(("=", ":")),
        before.endswith(('"', "'")),
        after.startswith(("@", ".", "=", "(")),
        *(bucket in buckets for bucket in range(_NEIGHBOUR_BUCKETS)),
        *(hint in path for hint in PATH_HINTS),
    ]


def _build_feature_vector(words: tuple[str, ...]) -> Column:
    dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in words:
        dictionary.add_word(word)
    dictionary.make_automaton()

    def extract_features(*columns: pa.Array) -> pa.ListArray:
        rows = [
            np.array(
                [
                    *_shape_features(candidate),
                    *_dictionary_features(candidate, dictionary),
                    *_context_features(*context),
                ],
                float,
            )
            for candidate, *context in zip(*(column.to_pylist() for column in columns))
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    columns = (F.coalesce(name, F.lit("")) for name in _FINDING_COLUMNS)
    return array_to_vector(make_text_udf(extract_features, "array<double>")(*columns))


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a real secret, to ``find_candidates``-style rows."""
        predictions = self.forest.transform(
            findings.withColumn("features", _build_feature_vector(self.dictionary))
        )
        return predictions.select(
            *findings.columns, vector_to_array("probability")[1].alias("score")
        )


def fit_secret_filter(
    findings: DataFrame,
    dictionary: tuple[str, ...],
    max_examples: int = 20_000,
    n_trees: int = 60,
) -> SecretFilter:
    """Train on a hash-based sample of at most ``max_examples`` distinct labelled findings.

    ``findings`` has ``candidate, before, after, path, is_secret``. Unlabelled rows are ignored and
    other nulls are treated as empty strings. Raises ``ValueError`` unless the sample contains both
    secrets and false positives.
    """
    columns = [*_FINDING_COLUMNS, "is_secret"]
    labelled = findings.select(columns).dropna(subset="is_secret").distinct()
    sample = sample_by_hash(labelled, F.xxhash64(*columns), max_examples)
    label = F.col("is_secret").cast("int").alias("label")
    examples = stored(
        sample.select(_build_feature_vector(dictionary).alias("features"), label)
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError(
            "the labelled findings must include secrets and false positives"
        )
    # Reload to drop the training summary, which would serialize the SparkSession into every task.
    model_path = new_scratch_path(findings.sparkSession, "secret-filter")
    RandomForestClassifier(numTrees=n_trees, maxDepth=10, seed=0).fit(examples).save(
        model_path
    )
    return SecretFilter(RandomForestClassificationModel.load(model_path), dictionary)


def scan_for_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, start, end, sha256, score, is_secret`` for every candidate, never its text.

    Texts are scanned in full. Null or empty text produces no rows, a null path is treated as empty,
    and ``min_score`` is inclusive. IDs may be null, and duplicates are reported separately. Other
    columns are ignored regardless of their names. Empty input returns no rows.
    """
    return model.score(find_candidates(docs, path)).select(
        "doc_id",
        "start",
        "end",
        F.sha2("candidate", 256).alias("sha256"),
        "score",
        (F.col("score") >= min_score).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: Column | None = None,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace the secrets ``scan_for_secrets`` flags with ``mask``, keeping all rows and columns."""

    def redact(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        redacted = texts.to_pylist()
        for i, (span_starts, span_ends) in enumerate(
            zip(starts.to_pylist(), ends.to_pylist())
        ):
            if span_starts:
                gaps = zip([0, *span_ends], [*span_starts, None])
                redacted[i] = mask.join(redacted[i][start:end] for start, end in gaps)
        return pa.array(redacted, pa.string())

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    secrets = model.score(find_candidates(docs, path)).filter(
        F.col("score") >= min_score
    )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        spans_col
    )
    spans_by_key = stored(
        secrets.groupBy(F.col("key").alias(key_col)).agg(sorted_spans)
    )
    redacted_text = make_text_udf(redact, "string")(
        "text", F.col(spans_col)["start"], F.col(spans_col)["end"]
    )
    joined = docs.join(spans_by_key, row_key(docs) == F.col(key_col), "left")
    return joined.withColumn("text", redacted_text).drop(key_col, spans_col)


def main(data_dir: str, output_dir: str) -> None:
    """Train on the labelled ``findings`` table and write ``documents`` with secrets redacted."""
    spark = (
        SparkSession.builder.appName("secret-scan").config(map=SETTINGS).getOrCreate()
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    findings = spark.read.parquet(f"{data_dir}/findings.parquet")
    model = fit_secret_filter(findings, find_common_words(docs))
    redact_secrets(docs, model, path=docs["source"]).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])

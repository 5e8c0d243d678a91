"""Token counts per field or section, computed by encoding each document once.

Encoding sections separately would miscount, because tokens can cross section boundaries. Instead,
the full text is encoded, each token is mapped to its character span, and the spans are
interval-joined to the sections. A token that overlaps several sections is allocated using one of
``ALLOCATION_STRATEGIES``:

- ``majority``: to the section with most of its characters, with ties going to the earlier one
- ``first``, ``last``: to the section containing its first or last character
- ``proportional``: to each section in proportion to the character overlap

The join runs inside the task that encodes the document, so tokens are never shuffled.
"""

import base64
import os
import sys
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    sizes_to_offsets,
    to_list_array,
    make_text_udf,
    to_struct_array,
)
from parcelworks.workspace import SETTINGS

ALLOCATION_STRATEGIES = ("majority", "first", "last", "proportional")
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing_tokens long, "
    "sections array<struct<name: string, start: int, end: int, n_tokens: double>>"
)


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a rank file, by default from ``TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks. Special token strings are
    encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, pattern: str = SPLIT_PATTERN) -> None:
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a rank file, or set TOKENIZER_DIR to hold {DEFAULT_VOCABULARY}"
            )
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._file = rank_file.read_bytes()
        self._pattern = pattern
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encodings": {}}

    def _encode(self, text: str, pattern: str) -> np.ndarray:
        if pattern not in self._encodings:
            entries = map(bytes.split, filter(None, self._file.splitlines()))
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._sizes[list(ranks.values())] = [*map(len, ranks)]
            self._encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encodings[pattern].encode_to_numpy(text, disallowed_special=())

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's first and last character index. Tokens may share a character."""
        try:
            tokens = self._encode(text, self._pattern)
        except ValueError:
            # tiktoken's pre-tokenizer overflows its stack on a million spaces; `regex` does not.
            chunks = regex.findall(self._pattern, text)
            tokens = np.concatenate(
                [self._encode(chunk, r"(?s).+") for chunk in chunks]
            )
        byte_offsets = sizes_to_offsets(self._sizes[tokens])
        continuation_idx = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
        )
        first = byte_offsets[:-1]
        last = byte_offsets[1:] - 1
        return tuple(
            pos - continuation_idx.searchsorted(pos, "right") for pos in (first, last)
        )


def _make_section(name: Column, text: Column) -> Column:
    return F.struct(name.cast("string").alias("name"), F.length(text).alias("length"))


def line_sections(text: Column) -> Column:
    """Return one section per line, including its newline: ``title`` first, then ``body``."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[^\n]*+\n|[^\n]+"), 0),
        lambda line, i: _make_section(F.when(i == 0, "title").otherwise("body"), line),
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate ``fields``, treating nulls as empty, and return the text and its sections."""
    parts = []
    for name in fields:
        parts += [
            (F.lit(None), F.lit(separator)),
            (F.lit(name), F.coalesce(name, F.lit(""))),
        ]
    return F.concat(*(text for _, text in parts[1:])), F.array(
        *(_make_section(*p) for p in parts[1:])
    )


def _allocate_tokens(
    first_char: np.ndarray, last_char: np.ndarray, offsets: np.ndarray, allocation: str
) -> tuple[np.ndarray, int]:
    """Return the token count per section of ``offsets`` and the number of crossing tokens."""
    first_section, last_section = (
        offsets.searchsorted(pos, "right") - 1 for pos in (first_char, last_char)
    )
    crossing_tokens = np.flatnonzero(first_section != last_section)
    assigned_section = last_section if allocation == "last" else first_section
    counts = np.bincount(assigned_section, minlength=len(offsets) - 1).astype(float)
    if allocation in ("majority", "proportional"):
        for token in crossing_tokens:
            sections = slice(first_section[token], last_section[token] + 1)
            clipped_offsets = np.clip(
                offsets[sections.start : sections.stop + 1],
                first_char[token],
                last_char[token] + 1,
            )
            overlaps = np.diff(clipped_offsets)
            counts[sections.start] -= 1
            if allocation == "majority":
                counts[sections.start + overlaps.argmax()] += 1
            else:
                counts[sections] += overlaps / overlaps.sum()
    return counts, len(crossing_tokens)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sections: Column | None = None,
    allocation: str = "majority",
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_crossing_tokens, sections`` for each row.

    ``sections`` is an array of ``name, length`` structs, contiguous from the start of the text, and
    defaults to ``line_sections``. Each is returned as ``name, start, end, n_tokens`` with
    zero-based character offsets, and the section counts sum to the document's ``n_tokens``. A null
    name marks a gap such as a separator; text after the last section is also returned as a gap.
    Sections are truncated at the end of the text, and a null or negative length is treated as zero.

    Null or empty texts have no tokens; long texts are encoded in full. IDs may be null or
    duplicated. Other columns are ignored regardless of name, and empty input yields no rows.
    """
    if allocation not in ALLOCATION_STRATEGIES:
        raise ValueError(f"allocation must be one of {ALLOCATION_STRATEGIES}")

    def count_batch(
        texts: pa.Array, names: pa.Array, lengths: pa.Array
    ) -> pa.StructArray:
        rows = []
        for text, labels, sizes in zip(
            texts.to_pylist(), names.to_pylist(), lengths.to_pylist()
        ):
            text, labels = text or "", labels or []
            offsets = np.minimum(
                sizes_to_offsets([max(size or 0, 0) for size in sizes or ()]), len(text)
            )
            if offsets[-1] < len(text):
                offsets, labels = np.append(offsets, len(text)), [*labels, None]
            first_char, last_char = tokenizer.spans(text)
            counts, n_crossing = _allocate_tokens(
                first_char, last_char, offsets, allocation
            )
            rows.append(
                (len(first_char), n_crossing, labels, offsets[:-1], offsets[1:], counts)
            )
        totals, crossing_counts, labels, *columns = zip(*rows)
        start, end, counts = map(np.concatenate, columns)
        name = pa.array([label for row in labels for label in row], pa.string())
        section_counts = to_struct_array(
            name=name, start=start, end=end, n_tokens=counts
        )
        section_counts = to_list_array(
            sizes_to_offsets([*map(len, labels)]), section_counts
        )
        return to_struct_array(
            n_tokens=totals, n_crossing_tokens=crossing_counts, sections=section_counts
        )

    sections = line_sections(docs["text"]) if sections is None else sections
    counts = make_text_udf(count_batch, _COUNTS_SCHEMA)(
        "text", "sections.name", "sections.length"
    )
    sectioned_docs = docs.select("doc_id", "text", sections.alias("sections"))
    return sectioned_docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


# Job entry points.


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and per-line token counts for each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs, Tokenizer())


def main(data_dir: str, output_dir: str) -> None:
    """Write the token counts as Parquet to ``output_dir``, which must not already exist."""
    spark = (
        SparkSession.builder.appName("token-counts").config(map=SETTINGS).getOrCreate()
    )
    line_token_counts(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])

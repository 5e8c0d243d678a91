"""Match criteria for repeated passages, and verification of excerpt pairs against them.

An *excerpt* is the ``text`` from byte ``start`` to byte ``end`` of the row ``doc_id, key``. A
*candidate* references two excerpts by ids and offsets only, so no text is shuffled until
verification.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    Words,
    sizes_to_offsets,
    distinct,
    to_list_array,
    make_text_udf,
    mix64,
    split_words,
    to_struct_array,
)

EXCERPT_COLUMNS = ["doc_id", "start", "end"]
SOURCE_COLUMNS = ["source_id", "source_start", "source_end"]
# A repeat is a byte range in a row, together with the source document it duplicates.
REPEAT_COLUMNS = ["key", "start", "end", "source_id", "similarity"]

_PASSAGES_TYPE = "array<struct<start: int, end: int, similarity: double>>"
_ALIGNMENT_DTYPE = np.dtype(
    [("first", np.int64), ("last", np.int64), ("similarity", np.float64)]
)
_LOW_32_MASK = 2**32 - 1


def compute_run_digests(
    hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and digest of each run of ``size`` hashes within a single text."""
    prefix_sums = np.append(np.uint64(0), hashes.cumsum())
    end_text_indices = text_indices[size - 1 :]
    starts = np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)
    return starts, (prefix_sums[starts + size] - prefix_sums[starts]).view(np.int64)


def byte_ranges(
    words: Words, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to byte offsets, clipping each range to the bounds of its text."""
    starts = np.maximum(starts, words.bounds[text_indices])
    return (
        words.starts[starts],
        words.ends[np.minimum(stops, words.bounds[text_indices + 1]) - 1],
    )


@dataclass(frozen=True)
class PassageMatch:
    """Match criteria and MinHash LSH settings for finding repeated passages.

    A passage repeats another if both have at least ``min_words`` words, their sets of shingles
    (``shingle_words`` words each) have a Jaccard similarity of at least ``threshold``, and it
    starts and ends with a shared shingle. Gaps in between may have any length. Two windows are
    candidates if they agree on all ``band_hashes`` min-hashes in one of the ``bands``. Identical
    windows always do, and with the defaults so do 95% of those exactly at the threshold. A longer
    passage can be detected through any of its windows.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 3
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "a shingle must fit a passage, and threshold lie between 0 and 1"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a window of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1

    @property
    def stakes(self) -> tuple[int, int]:
        """The gain per shared shingle and cost per unshared one; a repeat scores at least zero."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ratio.denominator - ratio.numerator, ratio.numerator

    @property
    def min_common(self) -> int:
        """The fewest shingles two passages must share, assuming neither has duplicate shingles."""
        gain, cost = self.stakes
        return math.ceil(Fraction(2 * cost * self.width, 2 * cost + gain))

    def verify(self, excerpts: pa.Array, sources: pa.Array) -> pa.ListArray:
        """Return each excerpt's passages that repeat its source, as byte ranges in the excerpt."""
        size = self.shingle_words
        words = split_words(pa.concat_arrays([excerpts, sources]))
        bounds = words.shingle_bounds(size)
        first_words = words.shingle_starts(size)
        alignments = np.array(
            _PairBatch(words.shingle_ids(size), bounds, self).repeats(),
            _ALIGNMENT_DTYPE,
        )
        passages = to_struct_array(
            start=words.starts[first_words[alignments["first"]]],
            end=words.ends[first_words[alignments["last"]] + size - 1],
            similarity=alignments["similarity"],
        )
        return to_list_array(
            alignments["first"].searchsorted(bounds[: len(excerpts) + 1]), passages
        )


class _PairBatch:
    """The shingles of a batch of excerpts, followed by those of their sources.

    ``own`` holds the positions of shared shingles in the excerpts, and ``theirs`` the matching
    positions in the sources.
    """

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, match: PassageMatch):
        n_pairs = len(bounds) // 2
        self.bounds = bounds
        self.middle = bounds[n_pairs]
        self.width = match.width
        self.gain, self.cost = match.stakes
        self.owners = np.repeat(np.arange(2 * n_pairs), np.diff(bounds))
        # Key each shingle by its pair index so that it only matches within its own source.
        shingle_keys = pa.array(self.owners % n_pairs << 32 | shingles)
        self.ids = ids = (
            shingle_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        source_counts = np.bincount(ids[self.middle :], minlength=len(ids))
        self.own = np.flatnonzero(source_counts[ids[: self.middle]])
        self.opens_pair = np.diff(self.owners[self.own], prepend=-1) > 0
        self.theirs = self._counterparts(source_counts)

    def _counterparts(self, source_counts: np.ndarray) -> np.ndarray:
        """Map each shared shingle to its next source position after the last unambiguous match."""
        ids, shared_ids = self.ids, self.ids[self.own]
        source_keys = np.sort(
            ids[self.middle :] << 32 | np.arange(self.middle, len(ids))
        )
        low = sizes_to_offsets(source_counts)[shared_ids]
        high = low + source_counts[shared_ids] - 1
        anchors = np.maximum.accumulate(
            np.arange(len(low)) * ((low == high) | self.opens_pair)
        )
        search_keys = shared_ids << 32 | source_keys[low[anchors]] & _LOW_32_MASK
        return (
            source_keys[source_keys.searchsorted(search_keys).clip(low, high)]
            & _LOW_32_MASK
        )

    def _balance(self) -> np.ndarray:
        """Return the running score at each shared shingle, net of gap penalties on both sides."""
        is_new = np.diff(np.maximum.accumulate(self.ids), prepend=-1) > 0
        is_new[self.own] = False
        n_unshared = is_new.cumsum()
        gaps = sum(
            np.abs(np.diff(n_unshared[side], prepend=0))
            for side in (self.own, self.theirs)
        )
        # The penalty for crossing into the next pair exceeds the maximum possible score.
        penalties = np.where(
            self.opens_pair, self.gain * len(gaps) + 1, self.cost * gaps
        )
        return np.cumsum(self.gain - penalties)

    def _stretches(
        self, scores: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a small set of shared-shingle segments that covers all potential repeats."""
        scores = scores[start:stop]
        positions = self.own[start:stop]
        reversed_suffix_max = np.maximum.accumulate(scores[::-1])
        ends = len(scores) - 1 - reversed_suffix_max.searchsorted(scores - self.gain)
        is_maximal = np.diff(np.maximum.accumulate(ends), prepend=-1) > 0
        starts = np.flatnonzero(
            is_maximal & (positions[ends] - positions + 1 >= self.width)
        )
        covered_end = -1
        for segment_start, next_start in pairwise([*starts.tolist(), len(scores)]):
            if next_start > covered_end:
                covered_end = ends[segment_start]
                yield start + segment_start, start + covered_end + 1

    def _overlap(self, start: int, stop: int) -> tuple[int, int]:
        """Return a segment's Jaccard similarity to its source as (numerator, denominator)."""
        excerpt_positions = self.own[start:stop]
        source_positions = self.theirs[start:stop]
        passage = self.ids[excerpt_positions[0] : excerpt_positions[-1] + 1]
        low = source_positions.min()
        high = source_positions.max() + 1
        if np.array_equal(passage, self.ids[low:high]):
            return 1, 1
        source = self.owners[low]
        high = max(high, min(low + self.width, self.bounds[source + 1]))
        low = min(low, high - self.width)
        if low < self.bounds[source]:
            return 0, 1
        return len(distinct(self.ids[excerpt_positions])), len(
            distinct(np.append(passage, self.ids[low:high]))
        )

    def _alignments(self) -> Iterator[tuple[int, int, float]]:
        """Verify candidate segments by exact Jaccard similarity, starting with the maximal ones.

        The score is an overestimate only where a text is internally repetitive. A segment that
        fails is split at a wide gap near its middle, and both parts are searched again.
        """
        scores = self._balance()
        stack = [(0, len(self.own))]
        while stack:
            for start, stop in self._stretches(scores, *stack.pop()):
                intersection, union = self._overlap(start, stop)
                if self.gain * intersection >= self.cost * (union - intersection):
                    yield self.own[start], self.own[stop - 1], intersection / union
                elif len(split_points := np.arange(start + 1, stop)):
                    gap_weights = self.gain + 1 - np.diff(scores[start:stop])
                    split = split_points[
                        (
                            gap_weights
                            * np.minimum(split_points - start, stop - split_points)
                        ).argmax()
                    ]
                    stack += [(start, split), (split, stop)]

    def repeats(self) -> list[tuple[int, int, float]]:
        """Return the first shingle, last shingle and similarity of each repeat, sorted by position.

        A window that occurs verbatim in the source is always covered, even if its shingles align
        ambiguously.
        """
        alignments = list(self._alignments())
        is_covered = np.zeros(len(self.ids), bool)
        for first, last, _ in alignments:
            is_covered[first : last - self.width + 2] = True
        starts, digests = compute_run_digests(
            mix64(self.ids.view(np.uint64)), self.owners, self.width
        )
        is_unmatched = (starts < self.middle) & ~is_covered[starts]
        is_exact_match = pc.is_in(
            digests[is_unmatched], pa.array(digests[starts >= self.middle])
        )
        exact_starts = starts[is_unmatched][
            is_exact_match.to_numpy(zero_copy_only=False)
        ]
        return sorted(
            alignments
            + [(first, first + self.width - 1, 1.0) for first in exact_starts]
        )


def with_overlap_start(
    ranges: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add the start offset of the group of overlapping ranges that each range belongs to.

    Each partition by ``keys`` must lie within one text, so that text length bounds a task's work.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col(start_col) > prev_max_end), F.col(start_col)
    )
    return ranges.withColumn(output_col, group_start).withColumn(
        output_col, F.max(output_col).over(window)
    )


def merge_overlapping_ranges(
    ranges: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping ``start, end`` ranges that have the same ``keys``."""
    labeled = with_overlap_start(ranges, keys, "start", "end", "opening")
    merged = labeled.groupBy(*keys, "opening").agg(
        F.max("end").alias("end"), *aggregates
    )
    return merged.withColumnRenamed("opening", "start")


def excerpt_text(base_offset: Column | int = 0) -> Column:
    """Extract bytes ``start`` to ``end`` from a ``text`` that begins at ``base_offset``."""
    start, end = F.col("start"), F.col("end")
    return F.substring(
        F.col("text").cast("binary"), start - base_offset + 1, end - start
    )


def fetch_excerpts(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch excerpts for distinct ``doc_id, start, end`` ranges, deduplicating repeated rows."""
    # Build the hash table on the narrow side to avoid sorting the texts.
    joined = texts.join(ranges.hint("shuffle_hash"), "doc_id")
    return joined.withColumn("text", excerpt_text()).distinct()


def verified(
    candidates: DataFrame, excerpts: DataFrame, match: PassageMatch
) -> DataFrame:
    """Verify candidate pairs and return the repeated ranges, each with its earliest source."""
    sources = excerpts.select(*EXCERPT_COLUMNS, "text").toDF(*SOURCE_COLUMNS, "source")
    pairs = candidates.join(sources, SOURCE_COLUMNS).join(
        excerpts.select(*EXCERPT_COLUMNS, "key", "text"), EXCERPT_COLUMNS
    )
    passages = make_text_udf(match.verify, _PASSAGES_TYPE)("text", "source")
    repeats = pairs.select(
        "key", "source_id", F.col("start").alias("origin"), F.inline(passages)
    )
    absolute_offsets = {
        col_name: F.col("origin") + F.col(col_name) for col_name in ("start", "end")
    }
    by_range = repeats.withColumns(absolute_offsets).groupBy("key", "start", "end")
    return by_range.agg(F.min("source_id"), F.min("similarity")).toDF(*REPEAT_COLUMNS)

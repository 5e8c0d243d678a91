"""Exact search for repeats among excerpts whose signatures occur in many documents.

Such an excerpt has only been compared with the earliest document that has its signature, which may
share just a phrase with it and so mask its true source. Comparing all pairs would be quadratic.
Longer join keys avoid that without dropping a pair that could match:

1. Every edit changes several shingles, so a repeat has few edits and a long unedited run, a *seed*
   (22 words by default). Keep only the text around seeds that are uncut in one document and may
   occur in an earlier one. This can miss a repeat only if the passage is internally repetitive.
2. Find windows that occur verbatim in an earlier document by joining on their digests.
3. In the remaining text, a prefix filter selects the rarest seeds and shingles, at least one of
   which any source must contain. Their posting lists are probed in growing ranges of blocks until
   the rest of the excerpt cannot contain a repeat or the lists are exhausted. Only new pairs that
   share enough seeds are verified.

The *pool* is a DataFrame of non-overlapping excerpts. Each has its ``cuts``, the ranges already
marked for removal.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.compact_windows import compact_windows
from parcelworks.llm.passage_pairs import (
    EXCERPT_COLUMNS,
    REPEAT_COLUMNS,
    SOURCE_COLUMNS,
    PassageMatch,
    byte_ranges,
    excerpt_text,
    merge_overlapping_ranges,
    compute_run_digests,
    verified,
)
from parcelworks.llm.texts import (
    sizes_to_offsets,
    distinct,
    flat_map_texts,
    to_list_array,
    make_text_udf,
    mix64,
    split_words,
    to_struct_array,
)
from parcelworks.operators.frames import first_per_key
from parcelworks.workspace import stored

_EXCERPT = ["key", "start"]
_CUTS = "array<struct<start: int, end: int, source_id: long, similarity: double>>"
_RUNS = "digest long, doc_id long, key long, origin int, start int, end int, is_open boolean"
_TOKENS = "token long, doc_id long, key long, start int, end int"

# Approximate postings per block, and the growth factor of the block limit between rounds.
_BLOCK = 8


def seed_bounds(match: PassageMatch) -> tuple[int, int]:
    """Return the seed size in shingles and the fewest seeds a repeat shares with its source.

    It takes ``shingles_per_edit`` shared shingles to offset one edit. With e edits, the shared
    shingles form e + 1 runs, and all but the last ``seed_size - 1`` of each run start a seed.
    """
    (gain, cost), min_common = match.stakes, match.min_common
    if not gain:
        return match.width, 1
    shingles_per_edit = 2 * (match.shingle_words - 1) * cost // gain
    seed_size = max(
        math.ceil(min_common * shingles_per_edit / (min_common + shingles_per_edit)), 1
    )
    seed_counts = (
        max(min_common, shingles_per_edit * e) - (e + 1) * (seed_size - 1)
        for e in range(min_common + 1)
    )
    return seed_size, min(seed_counts)


class _ExcerptBatch:
    """Shingles for a batch of pool excerpts, tracking which words are already cut."""

    def __init__(
        self,
        texts: pa.Array,
        origins: pa.Array,
        cuts: pa.ListArray,
        match: PassageMatch,
    ):
        self.match = match
        self.words = split_words(texts)
        self.origins = origins.to_numpy()
        self.hashes = self.words.shingle_hashes(match.shingle_words)
        self.first_words = self.words.shingle_starts(match.shingle_words)
        self.owners = self.words.owners()[self.first_words]

        # Word i maps to slot 2i, and the whitespace after it to slot 2i + 1.
        word_positions = self.words.owners() << 32 | self.words.starts
        rows = np.repeat(np.arange(len(texts)), pc.list_value_length(cuts).to_numpy())
        starts, stops = (
            2
            * word_positions.searchsorted(
                rows << 32 | (offsets.to_numpy() - self.origins[rows]).clip(0)
            )
            for offsets in cuts.flatten().flatten()[:2]
        )
        start_counts, end_counts = (
            np.bincount(slots[starts < stops], minlength=2 * len(word_positions))
            for slots in (starts, stops - 1)
        )
        self._cut_before = sizes_to_offsets(np.cumsum(start_counts - end_counts) > 0)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and digest of each run of ``size`` shingles."""
        return compute_run_digests(self.hashes, self.owners, size)

    def share_cut(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the fraction of each run of shingles that is already cut."""
        slots = 2 * self.first_words[starts]
        n_slots = 2 * (sizes + self.match.shingle_words) - 3
        return (self._cut_before[slots + n_slots] - self._cut_before[slots]) / n_slots

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        """Return the start index, digest and size in shingles of each window."""
        return *self.runs(self.match.width), self.match.width

    def seed_groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
        """Like ``windows``, but for compact windows of seeds; equal seeds get the same digest."""
        seed_size, _ = seed_bounds(self.match)
        part_size = math.ceil(2 * seed_size / 3)
        starts, part_digests = self.runs(part_size)
        bounds = self.owners[starts].searchsorted(np.arange(len(self.origins) + 1))
        hashes = mix64(part_digests.view(np.uint64))
        roots, first, last = compact_windows(hashes, bounds, seed_size - part_size + 1)
        return starts[first], part_digests[roots], last - first + seed_size

    def within_reach(
        self,
        is_shared: np.ndarray,
        is_seed_start: np.ndarray,
        is_first_occurrence: np.ndarray,
    ) -> np.ndarray:
        """Return indices of shingles that could be in a repeat if one source had all shared ones.

        A repeat must span a window and a seed, and its score must cover its gap penalties. These
        count the distinct unshared shingles in the excerpt and, as a lower bound for the source,
        the shingles that straddle the same edit.
        """
        match = self.match
        (gain, cost), (seed_size, _) = match.stakes, seed_bounds(match)
        shared = np.flatnonzero(is_shared)
        seed_starts = np.flatnonzero(np.append(is_seed_start, True))
        ranks = np.arange(len(shared))
        gaps = np.diff(np.cumsum(is_first_occurrence & ~is_shared)[shared], prepend=0)
        # Two gaps may count as one edit, at the cost of the shingles between them.
        edits = np.flatnonzero(gaps)
        n_straddling = np.minimum(gaps[edits], np.diff(edits, prepend=0))
        gaps[edits] += np.minimum(n_straddling, match.shingle_words - 1)
        # The penalty for crossing into the next excerpt exceeds the maximum possible score.
        scores = np.cumsum(gain - cost * gaps) - self.owners[shared] * (
            gain * len(shared) + 1
        )
        suffix_max = np.append(np.maximum.accumulate(scores[::-1])[::-1], -np.inf)
        stops = np.maximum(
            shared + match.width,
            seed_starts[seed_starts.searchsorted(shared)] + seed_size,
        )
        earliest_ends = np.maximum(
            shared.searchsorted(stops - 1), ranks + match.min_common - 1
        )
        can_start = suffix_max.take(earliest_ends, mode="clip") >= scores - gain
        prefix_min = np.minimum.accumulate(np.where(can_start, scores - gain, np.inf))
        return shared[suffix_max[:-1] >= prefix_min]

    def probes(self, shared_tokens: pa.ListArray) -> pa.ListArray:
        """Return the indices of rare tokens to probe, at least one of which any source must have.

        ``shared_tokens`` lists each excerpt's shingles and seeds that a source may contain, rarest
        first. A source with none of the selected tokens shares no repeat with the uncut text, even
        if it has all the others. Seeds are rarer, but all of them may be needed, whereas one or two
        shingles suffice for a passage that can barely reach the threshold. The selection with
        fewer postings is used.
        """
        sizes = pc.list_value_length(shared_tokens).to_numpy()
        tokens = shared_tokens.flatten()
        bounds = sizes_to_offsets(sizes)
        rows = np.repeat(np.arange(len(shared_tokens)), sizes)
        token_keys = pa.array(tokens.field("token").to_numpy() + rows)
        shingles, seeds = np.full((2, len(self.owners)), -1)
        for ranks, size in ((shingles, 1), (seeds, seed_bounds(self.match)[0])):
            starts, digests = self.runs(size)
            token_indices = (
                pc.index_in(digests + self.owners[starts], token_keys)
                .fill_null(-1)
                .to_numpy()
            )
            ranks[starts] = np.where(
                self.share_cut(starts, size) > 0, -1, token_indices
            )

        seeds_last = np.where(seeds < 0, -1, len(rows))
        prefix_masks = [
            self._prefix(shingles, seed_ranks, bounds)
            for seed_ranks in (seeds, seeds_last)
        ]
        frequencies = tokens.field("holders").to_numpy()
        posting_counts = [
            np.bincount(rows, frequencies * mask, len(shared_tokens))
            for mask in prefix_masks
        ]
        selected = np.flatnonzero(
            np.where((posting_counts[0] <= posting_counts[1])[rows], *prefix_masks)
        )
        return to_list_array(
            selected.searchsorted(bounds), selected - bounds[rows[selected]]
        )

    def _prefix(
        self, shingles: np.ndarray, seeds: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Mark the relevant tokens in the shortest prefixes whose removal rules out any repeat."""
        is_first_occurrence = np.zeros(len(self.owners), bool)
        is_first_occurrence[
            np.unique(self.hashes.view(np.int64) + self.owners, return_index=True)[1]
        ] = True

        def find_matchable_shingles(prefix_ends: np.ndarray) -> np.ndarray:
            min_rank = prefix_ends[self.owners]
            return self.within_reach(
                shingles >= min_rank, seeds >= min_rank, is_first_occurrence
            )

        low, high = bounds[:-1], bounds[1:]
        matchable = find_matchable_shingles(low)
        while (low < high).any():
            middle = (low + high) // 2
            is_too_short = (
                np.bincount(
                    self.owners[find_matchable_shingles(middle)], minlength=len(low)
                )
                > 0
            )
            low = np.where(is_too_short, middle + 1, low)
            high = np.where(is_too_short, high, middle)
        is_selected = np.zeros(bounds[-1], bool)
        for ranks in (shingles[matchable], seeds[matchable]):
            is_selected[ranks[(ranks >= 0) & (ranks < low[self.owners[matchable]])]] = (
                True
            )
        return is_selected


def _extract_runs(
    pool: DataFrame,
    kind: Callable[[_ExcerptBatch], tuple],
    margin: int,
    match: PassageMatch,
) -> DataFrame:
    """Return runs with byte ranges padded by ``margin`` words; ``is_open`` means not fully cut."""

    def extract_batch_runs(batch: pa.RecordBatch) -> dict:
        excerpts = _ExcerptBatch(batch["text"], batch["start"], batch["cuts"], match)
        starts, digests, sizes = kind(excerpts)
        rows = excerpts.owners[starts]
        first_words = excerpts.first_words[starts]
        stops = first_words + sizes + match.shingle_words - 1
        start, end = byte_ranges(
            excerpts.words, rows, first_words - margin, stops + margin
        )
        return {
            "digest": digests,
            "doc_id": batch["doc_id"].take(rows),
            "key": batch["key"].take(rows),
            "origin": excerpts.origins[rows],
            "start": excerpts.origins[rows] + start,
            "end": excerpts.origins[rows] + end,
            "is_open": excerpts.share_cut(starts, sizes) < 1,
        }

    return flat_map_texts(pool, extract_batch_runs, _RUNS)


def _find_candidate_digests(runs: DataFrame) -> DataFrame:
    """Materialize digests that open runs share with earlier documents, with the earliest's id."""
    last_open = F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_open")
    digest_stats = runs.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), last_open
    )
    return stored(
        digest_stats.filter(F.col("source_id") < F.col("last_open")).drop("last_open")
    )


def _overlaps(cut: Column) -> Column:
    return (cut["start"] < F.col("end")) & (cut["end"] > F.col("start"))


def _covers(cut: Column) -> Column:
    return (cut["start"] <= F.col("start")) & (cut["end"] >= F.col("end"))


def _with_cuts(pool: DataFrame, repeats: DataFrame) -> DataFrame:
    """Append repeats to the ``cuts`` of the excerpts they overlap, and list them in ``added``."""
    cuts = repeats.select("key", F.struct(*REPEAT_COLUMNS[1:]).alias("cut"))
    overlapping_cuts = (
        pool.select(*_EXCERPT, "end").join(cuts, "key").filter(_overlaps(F.col("cut")))
    )
    new_cuts = overlapping_cuts.groupBy(_EXCERPT).agg(
        F.collect_list("cut").alias("added")
    )
    all_cuts = F.coalesce(F.concat("cuts", "added"), "cuts")
    return (
        pool.drop("added").join(new_cuts, _EXCERPT, "left").withColumn("cuts", all_cuts)
    )


def _update_pool(pool: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add cuts, then deduplicate fully cut excerpts by text, since they only serve as sources."""
    pool = _with_cuts(pool, repeats).drop("added")
    excerpt_id = F.concat_ws(" ", *_EXCERPT)
    dedup_key = F.when(F.exists("cuts", _covers), F.md5("text")).otherwise(excerpt_id)
    deduplicated = first_per_key(
        pool.withColumn("identity", dedup_key), ["identity"], [*EXCERPT_COLUMNS, "key"]
    )
    return deduplicated.drop("identity")


def _narrow_to_seed_context(pool: DataFrame, match: PassageMatch) -> DataFrame:
    """Keep only the text within one window length of each occurrence of a candidate seed."""
    seeds = _extract_runs(pool, _ExcerptBatch.seed_groups, match.width, match)
    candidate_seeds = seeds.join(
        _find_candidate_digests(seeds).hint("shuffle_hash"), "digest", "left_semi"
    )
    full_excerpts = pool.drop("end").withColumnRenamed("start", "origin")
    contexts = merge_overlapping_ranges(candidate_seeds, ["key", "origin"]).join(
        full_excerpts, ["key", "origin"]
    )
    narrowed_columns = {
        "text": excerpt_text(F.col("origin")),
        "cuts": F.filter("cuts", _overlaps),
    }
    return contexts.withColumns(narrowed_columns).select(pool.columns)


def _find_exact_repeats(pool: DataFrame, match: PassageMatch) -> DataFrame:
    windows = _extract_runs(pool, _ExcerptBatch.windows, 0, match)
    matched_windows = windows.filter(F.col("is_open")).join(
        _find_candidate_digests(windows), "digest"
    )
    repeats = merge_overlapping_ranges(
        matched_windows.filter(F.col("source_id") < F.col("doc_id")),
        ["key", "source_id"],
    )
    return repeats.withColumn("similarity", F.lit(1.0)).select(REPEAT_COLUMNS)


def _extract_tokens(
    pool: DataFrame, match: PassageMatch, *, uncut: bool = False
) -> DataFrame:
    """Return each excerpt's distinct shingles and seeds, optionally from ``uncut`` windows only."""

    def extract_batch_tokens(batch: pa.RecordBatch) -> dict:
        excerpts = _ExcerptBatch(batch["text"], batch["start"], batch["cuts"], match)
        starts, digests = map(
            np.append, excerpts.runs(1), excerpts.runs(seed_bounds(match)[0])
        )
        if uncut:
            windows, _ = excerpts.runs(match.width)
            windows = windows[excerpts.share_cut(windows, match.width) == 0]
            n_started, n_ended = (
                windows.searchsorted(starts - n, "right") for n in (0, match.width)
            )
            starts, digests = starts[n_started > n_ended], digests[n_started > n_ended]
        _, unique_indices = np.unique(
            digests + excerpts.owners[starts], return_index=True
        )
        rows = batch.select(["doc_id", "key", "start", "end"]).take(
            excerpts.owners[starts[unique_indices]]
        )
        return {"token": digests[unique_indices]} | dict(
            zip(rows.column_names, rows.columns)
        )

    return flat_map_texts(
        pool.select(*EXCERPT_COLUMNS, "key", "text", "cuts"),
        extract_batch_tokens,
        _TOKENS,
    )


def _with_seeds(pool: DataFrame, match: PassageMatch) -> DataFrame:
    """Add ``seeds`` (32-bit seed digests) and ``min_seeds`` (how many a source must share)."""
    seed_size, min_seeds = seed_bounds(match)

    def compute_seeds(
        texts: pa.Array, origins: pa.Array, cuts: pa.Array
    ) -> pa.StructArray:
        excerpts = _ExcerptBatch(texts, origins, cuts, match)
        starts, digests = excerpts.runs(seed_size)
        seed_keys = distinct(excerpts.owners[starts] << 32 | digests.astype(np.uint32))
        bounds = seed_keys.searchsorted(np.arange(len(texts) + 1) << 32)
        n_duplicates = np.bincount(
            excerpts.owners[starts], minlength=len(texts)
        ) - np.diff(bounds)
        n_required = np.maximum(min_seeds - n_duplicates, 1)
        return to_struct_array(
            seeds=to_list_array(bounds, seed_keys.astype(np.int32)),
            min_seeds=n_required,
        )

    seed_info = make_text_udf(compute_seeds, "seeds array<int>, min_seeds int")(
        "text", "start", "cuts"
    )
    return pool.withColumn("described", seed_info).select(*pool.columns, "described.*")


def _with_shared_tokens(pool: DataFrame, match: PassageMatch) -> DataFrame:
    """Keep excerpts sharing uncut tokens with earlier ones; list those in ``known``, rarest first.

    ``holders`` is the number of excerpts containing a token. Tokens with identical posting lists
    get the same ``crowd`` hash, so each list is looked up only once.
    """
    by_token = _extract_tokens(pool, match).groupBy("token")
    token_stats = by_token.agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64(*_EXCERPT)).alias("crowd"),
        F.min("doc_id").alias("first_id"),
    )
    recurring_tokens = stored(token_stats.filter(F.col("holders") > 1))
    shared_tokens = _extract_tokens(pool, match, uncut=True).join(
        recurring_tokens, "token"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "crowd", "token")))
    by_excerpt = shared_tokens.filter(F.col("first_id") < F.col("doc_id")).groupBy(
        _EXCERPT
    )
    return by_excerpt.agg(rarest_first.alias("known")).join(pool, _EXCERPT)


def _with_probes(pending: DataFrame, match: PassageMatch) -> DataFrame:
    def select_probes(
        texts: pa.Array, origins: pa.Array, cuts: pa.Array, shared_tokens: pa.Array
    ) -> pa.Array:
        return _ExcerptBatch(texts, origins, cuts, match).probes(shared_tokens)

    probe_indices = make_text_udf(select_probes, "array<int>")(
        "text", "start", "cuts", "known"
    )
    probe_tokens = F.transform("probes", lambda index: F.col("known")[index])
    return pending.withColumn("probes", probe_indices).withColumn(
        "probes", probe_tokens
    )


def _bucket_postings(
    pool: DataFrame, pending: DataFrame, match: PassageMatch
) -> DataFrame:
    """Bucket each probed posting list into blocks, using one hash per excerpt across all lists."""
    probed = pending.select(F.inline("probes")).groupBy("crowd", "holders")
    postings = _extract_tokens(pool, match).join(
        probed.agg(F.min("token").alias("token")), "token"
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*_EXCERPT), 32) / 2**32
    block = F.floor(hash_fraction * F.col("holders") / _BLOCK)
    return postings.select(*EXCERPT_COLUMNS, "crowd", block).toDF(
        *SOURCE_COLUMNS, "crowd", "block"
    )


def _generate_candidate_pairs(
    pending: DataFrame, holders: DataFrame, blocks_searched: int, until: int
) -> DataFrame:
    """Pair excerpts with earlier ones first matched in blocks ``[blocks_searched, until)``."""
    last_block = F.least(F.ceil(F.col("holders") / _BLOCK), F.lit(until)) - 1
    return (
        pending.select(*EXCERPT_COLUMNS, F.inline("probes"))
        .drop("token")
        .distinct()
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
        .join(holders.filter(F.col("block") < until), ["crowd", "block"])
        .filter(F.col("source_id") < F.col("doc_id"))
        .groupBy(*EXCERPT_COLUMNS, *SOURCE_COLUMNS)
        .agg(F.min("block").alias("block"))
        .filter(F.col("block") >= blocks_searched)
    )


def _iter_near_repeats(pool: DataFrame, match: PassageMatch) -> Iterator[DataFrame]:
    """Yield the repeats each round finds in the uncut text. ``pool`` must have its seed columns."""

    def filter_pending(excerpts: DataFrame, blocks_searched: int) -> DataFrame:
        return excerpts.filter(F.array_max("probes.holders") > blocks_searched * _BLOCK)

    pending, blocks_searched = (
        filter_pending(
            stored(_with_probes(_with_shared_tokens(pool, match), match)), 0
        ),
        0,
    )
    if pending.isEmpty():
        return
    postings = stored(_bucket_postings(pool, pending, match))
    source_seeds = pool.select(*EXCERPT_COLUMNS, "seeds").toDF(
        *SOURCE_COLUMNS, "source_seeds"
    )
    shares_enough_seeds = F.size(F.array_intersect("seeds", "source_seeds")) >= F.col(
        "min_seeds"
    )
    while not pending.isEmpty():
        until = max(blocks_searched * _BLOCK, 1)
        pairs = _generate_candidate_pairs(
            pending, postings, blocks_searched, until
        ).join(source_seeds, SOURCE_COLUMNS)
        candidates = pairs.join(
            pending.select(*EXCERPT_COLUMNS, "seeds", "min_seeds"), EXCERPT_COLUMNS
        ).filter(shares_enough_seeds)
        repeats = verified(
            candidates.select(*EXCERPT_COLUMNS, *SOURCE_COLUMNS), pool, match
        )
        updated = stored(_with_probes(_with_cuts(pending, repeats), match))
        yield updated.select("key", F.inline("added"))
        pending, blocks_searched = filter_pending(updated, until), until


def find_missed_repeats(
    excerpts: DataFrame, known_repeats: DataFrame, match: PassageMatch
) -> list[DataFrame]:
    """Return the repeats among ``excerpts`` that ``known_repeats`` does not already cover.

    Together they cover every window that occurs verbatim in an earlier excerpt, and the remaining
    text contains no repeat of an earlier excerpt.
    """
    pool = stored(
        _update_pool(excerpts.withColumn("cuts", F.array().cast(_CUTS)), known_repeats)
    )
    pool = stored(_narrow_to_seed_context(pool, match))
    if pool.isEmpty():
        return []
    exact_repeats = stored(_find_exact_repeats(pool, match))
    return [
        exact_repeats,
        *_iter_near_repeats(
            stored(_with_seeds(_update_pool(pool, exact_repeats), match)), match
        ),
    ]

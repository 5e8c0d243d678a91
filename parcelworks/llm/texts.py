"""What the text operators share: row keys, Arrow batches of bounded size, words and shingles."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from parcelworks.workspace import stored

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in slices of about this size. A longer text is a slice of its own.
SLICE_BYTES = 2**21
_OUTPUT_ROWS = 10_000
_TEXT_TYPES = pa.string(), pa.binary(), pa.large_string(), pa.large_binary()

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


# Column expressions shared by the text operators.


def row_key(docs: DataFrame) -> Column:
    """Identify a row by a 64-bit hash of its id and text, since an id may be null or repeated."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Reduce documents to ``doc_id, key, text``."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return docs.select(doc_id, row_key(docs).alias("key"), docs["text"].alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Lengthen ``name`` until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` and its array lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sample_by_hash(rows: DataFrame, lot: Column, size: int) -> DataFrame:
    """Keep the ``size`` rows with the smallest ``lot``, a 64-bit hash; ties go by their values.

    A plain top-k would send that many rows from every partition to one task. So a histogram of the
    hashes' leading bits first finds the bound below which enough of them lie.
    """
    rows = stored(rows)
    level = F.floor(F.log2(lot.cast("double") + 2.0**63 + 1))
    return top_k_rows(rows, level, [lot, *rows.columns], size)


def top_k_rows(
    rows: DataFrame, level: Column, order: list[Column | str], size: int
) -> DataFrame:
    """Keep the first ``size`` rows in ``order``, with which the few values of ``level`` rise."""
    histogram = sorted(rows.groupBy(level).count().collect())
    reached = zip(histogram, accumulate(count for _, count in histogram))
    last = next((value for (value, _), total in reached if total >= size), None)
    return (
        (rows if last is None else rows.where(level <= last))
        .orderBy(*order)
        .limit(size)
    )


# Running NumPy code inside tasks on pieces of bounded size.


def _iter_slices(*columns: pa.Array) -> Iterator[slice]:
    texts = (column for column in columns if column.type in _TEXT_TYPES)
    sizes = sum(pc.fill_null(pc.binary_length(text), 0).to_numpy() for text in texts)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def make_text_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Make a column function of one that maps Arrow arrays, texts first, to one value per text.

    It is declared non-deterministic only so that Spark does not run it again for a later filter.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            function(*(column[part] for column in columns))
            for part in _iter_slices(*columns)
        )
        return pa.concat_arrays([part.cast(kind) for part in parts])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, returns).asNondeterministic()


def flat_map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Turn slices of rows with a ``text`` into any number of rows, given as a dict of columns."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _iter_slices(batch["text"]):
                yield pa.record_batch(function(batch[part])).cast(fields)

    apply.__name__ = function.__name__
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame, key: str, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Turn each group of rows with one long ``key`` into a dict of columns.

    The caller bounds the size of the groups. Unlike ``applyInArrow``, this sends many small
    groups to Python in one batch.
    """
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            for start, stop in pairwise([0, *cuts.tolist(), len(keys)]):
                yield keys[start], batch[start:stop]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, rows = [], 0
        for _, group in groupby(pieces(batches), itemgetter(0)):
            whole = pa.concat_batches([piece for _, piece in group])
            results.append(pa.record_batch(function(whole), fields))
            rows += len(results[-1]) + 1
            if rows >= _OUTPUT_ROWS:
                yield pa.concat_batches(results)
                results, rows = [], 0
        if results:
            yield pa.concat_batches(results)

    apply.__name__ = function.__name__
    return df.repartition(key).sortWithinPartitions(key).mapInArrow(apply, schema)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip equally long arrays into one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Cut ``values`` into the lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Give where each of consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


# The words and word shingles of many texts at once, as flat NumPy arrays.


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Permute unsigned 64-bit integers; each seed gives an unrelated permutation."""
    values = values + np.uint64(GOLDEN_GAMMA * (seed + 1) % 2**64)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and drop repeats, several times faster than ``np.unique`` does."""
    ordered = np.sort(values)
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_new]


@dataclass(frozen=True)
class Words:
    """Words in text order; those of text ``i`` have the indices ``bounds[i]:bounds[i + 1]``.

    ``ids`` point into ``vocabulary``. ``starts`` and ``ends`` are byte offsets in the word's text.
    """

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        """Give the number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Give the index of each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Give each word a 64-bit hash that is the same in every task."""
        spellings = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[
            self.ids
        ]

    def padded(self, width: int) -> "Words":
        """Fill up texts that have some words, but fewer than ``width``, with empty words."""
        counts = self.counts()
        at = np.repeat(
            self.bounds[1:], np.where(counts > 0, np.maximum(width - counts, 0), 0)
        )
        return Words(
            pa.concat_arrays([self.vocabulary, pa.array([b""], pa.large_binary())]),
            np.insert(self.ids, at, len(self.vocabulary)),
            self.bounds + np.searchsorted(at, self.bounds, "right"),
            np.insert(self.starts, at, self.ends[at - 1]),
            np.insert(self.ends, at, self.ends[at - 1]),
        )

    def shingle_bounds(self, width: int) -> np.ndarray:
        """Like ``bounds``, for the runs of ``width`` words that lie within one text."""
        return sizes_to_offsets(np.maximum(self.counts() - width + 1, 0))

    def shingle_starts(self, width: int) -> np.ndarray:
        """Give the index of the first word of each shingle."""
        bounds = self.shingle_bounds(width)
        return np.arange(bounds[-1]) + np.repeat(
            (self.bounds - bounds)[:-1], np.diff(bounds)
        )

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Give each shingle a 64-bit hash that is the same in every task."""
        hashes = self.hashes()
        rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            rolled *= np.uint64(GOLDEN_GAMMA)
            rolled += hashes[offset : offset + len(rolled)]
        return mix64(rolled[self.shingle_starts(width)])

    def shingle_ids(self, width: int) -> np.ndarray:
        """Number the shingles densely, alike exactly if their words are equal; no hash decides."""
        rows = self.ids[self.shingle_starts(width)[:, None] + np.arange(width)]
        kind = pa.binary(rows.itemsize * width)
        packed = pa.Array.from_buffers(
            kind, len(rows), [None, pa.py_buffer(rows.ravel())]
        )
        return packed.dictionary_encode().indices.to_numpy()


def _find_word_offsets(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Give the texts' bytes end to end, their edges, and the words' starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    raw = data[edges[0] : edges[-1]].to_pybytes()
    edges = edges - edges[0]

    inside = np.frombuffer(
        raw.translate(bytes(c not in separators for c in range(256))), bool
    )
    continues = np.zeros(len(raw) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[edges] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    return raw, edges, starts, np.flatnonzero(inside & ~continues[1:]) + 1


def count_words(texts: pa.Array) -> pa.Array:
    """Count the runs of anything but ASCII white space. Null has none."""
    _, edges, starts, _ = _find_word_offsets(texts, WHITE_SPACE)
    return pa.array(np.diff(np.searchsorted(starts, edges)))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> Words:
    """Split texts at the bytes ``separators``, by default lower-casing A to Z. Null is empty."""
    raw, edges, starts, ends = _find_word_offsets(texts, separators)
    letters = (raw.lower() if lower else raw).translate(None, separators)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts)),
        pa.py_buffer(letters),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, edges)
    origins = np.repeat(edges[:-1], np.diff(bounds))
    ids = encoded.indices.to_numpy()
    return Words(encoded.dictionary, ids, bounds, starts - origins, ends - origins)

"""Store texts as independent zstandard frames for random access without full decompression.

Each frame records the cumulative number of *units*, characters and bytes up to its end. Seeking
therefore decompresses only one frame, segments can be reordered without recompressing their
frames, and hashing needs only one frame in memory at a time. A unit is either a character or a
line including its line feed, which is optional on the last line.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import attrgetter
from typing import Literal, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from parcelworks.llm.texts import make_text_udf

FRAMES_TYPE = "array<struct<units: long, chars: long, size: long, data: binary>>"

_BATCH_ROWS = 256


class Frame(NamedTuple):
    """Compressed ``data`` with cumulative unit, character and byte (``size``) counts at its end."""

    units: int
    chars: int
    size: int
    data: bytes


EMPTY_FRAME = Frame(0, 0, 0, b"")


def get_last_frame(frames: list[Frame]) -> Frame:
    """Return the last frame, which holds the text's totals, or ``EMPTY_FRAME`` if there is none."""
    return frames[-1] if frames else EMPTY_FRAME


def concat_frames(chunks: Iterable[Frame]) -> list[Frame]:
    """Concatenate frames into one text, converting per-frame counts to cumulative counts."""
    frames = []
    for chunk in chunks:
        units, chars, size, _ = get_last_frame(frames)
        frames.append(
            Frame(
                units + chunk.units, chars + chunk.chars, size + chunk.size, chunk.data
            )
        )
    return frames


@dataclass(frozen=True)
class Framing:
    """The unit to count and the maximum number of uncompressed bytes per frame."""

    unit: Literal["line", "character"] = "line"
    frame_bytes: int = 2**15

    def __post_init__(self) -> None:
        if self.unit not in ("line", "character") or self.frame_bytes < 4:
            raise ValueError(
                "units are lines or characters, and any character must fit a frame"
            )


class Codec:
    """Encodes and decodes frames within a single task."""

    def __init__(self, framing: Framing):
        self._framing = framing
        self._compress = zstandard.ZstdCompressor().compress
        self._decompress = zstandard.ZstdDecompressor().decompress

    def piece(self, raw: bytes) -> Frame:
        """Compress whole characters into one frame with non-cumulative counts.

        Only lines terminated by a line feed are counted.
        """
        chars = len(raw) if raw.isascii() else len(raw.decode(errors="surrogateescape"))
        units = raw.count(b"\n") if self._framing.unit == "line" else chars
        return Frame(units, chars, len(raw), self._compress(raw))

    def assemble(self, chunks: Iterable[Frame]) -> list[Frame]:
        """Concatenate chunks into one text, counting the last line even without a line feed."""
        frames = concat_frames(chunks)
        if self._framing.unit == "line" and frames:
            is_unterminated = not self._decompress(frames[-1].data).endswith(b"\n")
            frames[-1] = frames[-1]._replace(units=frames[-1].units + is_unterminated)
        return frames

    def encode(self, raw: bytes) -> list[Frame]:
        """Split UTF-8 text into frames at character boundaries. A long line may span frames."""
        offsets = [0]
        while offsets[-1] < len(raw):
            end = limit = min(offsets[-1] + self._framing.frame_bytes, len(raw))
            while limit - 3 < end < len(raw) and raw[end] & 0xC0 == 0x80:
                end -= 1
            offsets.append(end)
        return self.assemble(
            self.piece(raw[start:stop]) for start, stop in pairwise(offsets)
        )

    def stream(self, frames: list[Frame]) -> Iterator[bytes]:
        """Yield the decompressed bytes in order, one frame at a time."""
        return (self._decompress(frame.data) for frame in frames)

    def digest(self, frames: list[Frame]) -> str:
        """Return the text's SHA-256 digest as lowercase hex."""
        hasher = hashlib.sha256()
        for raw in self.stream(frames):
            hasher.update(raw)
        return hasher.hexdigest()

    def seek(self, frames: list[Frame], units: int) -> int:
        """Return the byte offset after the first ``units``, decompressing at most one frame."""
        if not units:
            return 0
        if units == get_last_frame(frames).units:
            return get_last_frame(frames).size
        index = bisect_left(frames, units, key=attrgetter("units"))
        prev_frame = get_last_frame(frames[:index])
        raw = self._decompress(frames[index].data)
        if self._framing.unit == "line":
            return frames[index].size - len(
                raw.split(b"\n", units - prev_frame.units)[-1]
            )
        prefix = raw.decode(errors="surrogateescape")[: units - prev_frame.units]
        return prev_frame.size + len(prefix.encode(errors="surrogateescape"))

    def between(self, frames: list[Frame], start: int, stop: int) -> list[Frame]:
        """Return a byte range as frames with non-cumulative counts.

        Only partially covered frames and the text's last frame need to be decompressed.
        """
        chunks = []
        for prev_frame, frame in pairwise([EMPTY_FRAME, *frames]):
            low = max(start, prev_frame.size)
            high = min(stop, frame.size)
            if (low, high) == (prev_frame.size, frame.size) and frame is not frames[-1]:
                counts = (
                    frame.units - prev_frame.units,
                    frame.chars - prev_frame.chars,
                    high - low,
                )
                chunks.append(Frame(*counts, frame.data))
            elif low < high:
                raw = self._decompress(frame.data)
                chunks.append(
                    self.piece(raw[low - prev_frame.size : high - prev_frame.size])
                )
        return chunks

    def find(self, frames: list[Frame], needles: Iterable[bytes]) -> list[int]:
        """Return each needle's first byte offset, or -1 if not found. Matches may span frames."""
        offsets = dict.fromkeys(needles, -1)
        overlap, window = max(map(len, offsets)), b""
        for frame, raw in zip(frames, self.stream(frames)):
            window = window[-overlap:] + raw
            for needle, offset in offsets.items():
                if offset < 0 and (match_pos := window.find(needle)) >= 0:
                    offsets[needle] = frame.size - len(window) + match_pos
        return list(offsets.values())


def _iter_frame_lists(texts: pa.ListArray) -> Iterator[list[Frame]]:
    frames = list(
        map(Frame, *(field.to_pylist() for field in texts.flatten().flatten()))
    )
    offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
    return (frames[start:stop] for start, stop in pairwise(offsets.tolist()))


def make_framed_text_udf(
    function: Callable[..., object], return_type: str, framing: Framing = Framing()
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that takes a ``Codec``, a text's frames and extra values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        codec = Codec(framing)
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _BATCH_ROWS):
            texts, *extra_columns = (
                column.slice(start, _BATCH_ROWS) for column in columns
            )
            rows = zip(
                _iter_frame_lists(texts),
                *(column.to_pylist() for column in extra_columns),
            )
            results.append(
                pa.array([function(codec, *row) for row in rows], arrow_type)
            )
        return pa.concat_arrays(results)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type).asNondeterministic()


def compress_text(text: Column, framing: Framing = Framing()) -> Column:
    """Compress a text column into frames. Null or empty text produces an empty array."""
    arrow_type = to_arrow_type(DataType.fromDDL(FRAMES_TYPE))

    def compress(texts: pa.Array) -> pa.Array:
        codec = Codec(framing)
        return pa.array(
            [codec.encode(raw or b"") for raw in texts.to_pylist()], arrow_type
        )

    return make_text_udf(compress, FRAMES_TYPE)(text.cast("binary"))


def decompress_text(frames: Column) -> Column:
    """Decompress a column of frames back into text."""

    def decompress(codec: Codec, text_frames: list[Frame]) -> bytes:
        return b"".join(codec.stream(text_frames))

    return make_framed_text_udf(decompress, "binary")(frames).cast("string")


def total(frames: Column, field: Literal["units", "chars", "size"]) -> Column:
    """Read a text's total for ``field`` from its last frame, without decompressing anything."""
    return F.zeroifnull(F.try_element_at(frames[field], F.lit(-1)))


def frame_documents(
    docs: DataFrame, framing: Framing = Framing(), **extra: Column
) -> DataFrame:
    """Return ``doc_id, frames`` and the ``extra`` columns for each row."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        compress_text(docs["text"], framing).alias("frames"),
        *(column.alias(name) for name, column in extra.items()),
    )

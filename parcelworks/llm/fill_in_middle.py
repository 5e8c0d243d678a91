"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) from compressed frames.

Each text is split at two points and its middle segment is moved to the end, with a sentinel before
each segment: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``). Texts use the
``seekable_texts`` format, so only frames containing a split point are decompressed; the rest are
copied unchanged. The split points and form are derived from a hash of the document ID, so reruns
and task retries after executor loss produce the same examples. No shuffle is required.
"""

import sys
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.seekable_texts import (
    FRAMES_TYPE,
    Codec,
    Frame,
    Framing,
    compress_text,
    decompress_text,
    get_last_frame,
    frame_documents,
    make_framed_text_udf,
    total,
)
from parcelworks.workspace import SETTINGS, stored

PREFIX, MIDDLE, SUFFIX = range(3)
SEGMENT_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_EXAMPLE_SCHEMA = f"prefix_chars long, middle_chars long, output {FRAMES_TYPE}"


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transformation.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first.
    ``sentinels`` mark the start of the prefix, middle and suffix; a sentinel must not be able to
    overlap itself or another. Split points fall on the unit boundaries defined by ``framing``.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    framing: Framing = Framing()

    def __post_init__(self) -> None:
        suffixes = [
            sentinel[i:]
            for sentinel in self.sentinels
            for i in range(len(sentinel) or 1)
        ]
        overlaps = sum(
            sentinel.startswith(suffix) or suffix.startswith(sentinel)
            for sentinel in self.sentinels
            for suffix in suffixes
        )
        if len(self.sentinels) != 3 or overlaps != 3:
            raise ValueError(
                "name three sentinels that cannot overlap themselves or one another"
            )

    def has_sentinel(self, text: Column) -> Column:
        """Check for a sentinel in the text, which would make FIM irreversible. False for null."""
        return reduce(or_, map(text.contains, self.sentinels)).eqNullSafe(True)

    def choice(self, doc_id: Column, n_units: Column, has_sentinel: Column) -> Column:
        """Sample a text's ``form`` and its two split points (``cuts``), as sorted unit offsets."""
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        cut_a, cut_b, sample_hash, form_hash = (
            F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
            for i in range(4)
        )
        is_sampled = (n_units > 0) & ~has_sentinel & (sample_hash % 100 < self.percent)
        form = F.when(form_hash % 100 < self.spm_percent, "spm").otherwise("psm")
        return F.struct(
            F.when(is_sampled, form).otherwise("plain").alias("form"),
            F.sort_array(F.array(cut_a % (n_units + 1), cut_b % (n_units + 1))).alias(
                "cuts"
            ),
        )

    def rearrange(self, codec: Codec, frames: list[Frame], choice: dict) -> tuple:
        """Return the prefix and middle lengths in characters, and the reordered frames."""
        if choice["form"] not in SEGMENT_ORDERS:
            return None, None, frames
        offsets = [
            0,
            *(codec.seek(frames, cut) for cut in choice["cuts"]),
            get_last_frame(frames).size,
        ]
        segments = [
            codec.between(frames, start, stop) for start, stop in pairwise(offsets)
        ]
        output = codec.assemble(
            piece
            for segment_id in SEGMENT_ORDERS[choice["form"]]
            for piece in (
                codec.piece(self.sentinels[segment_id].encode()),
                *segments[segment_id],
            )
        )
        prefix_chars, middle_chars, _ = (
            sum(piece.chars for piece in segment) for segment in segments
        )
        return prefix_chars, middle_chars, output

    def restore(self, codec: Codec, output: list[Frame], form: str) -> list[Frame]:
        """Reconstruct the original text from an example and its form by locating the sentinels."""
        if form not in SEGMENT_ORDERS:
            return output
        sentinels = [
            self.sentinels[segment_id].encode() for segment_id in SEGMENT_ORDERS[form]
        ]
        offsets = codec.find(output, sentinels)
        if offsets[0] != 0 or offsets != sorted(offsets):
            raise ValueError(f"the text is not in the form {form}")
        stops = [*offsets[1:], get_last_frame(output).size]
        starts = (
            offset + len(sentinel) for offset, sentinel in zip(offsets, sentinels)
        )
        return codec.assemble(
            piece
            for _, start, stop in sorted(zip(SEGMENT_ORDERS[form], starts, stops))
            for piece in codec.between(output, start, stop)
        )


def build_infilling_examples(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id, n, form, prefix_chars, middle_chars, output`` for each row.

    ``n`` is the number of units in the text, and ``output`` holds the example's compressed frames;
    decode it with ``decompress_text``. Texts that are empty, contain a sentinel, are not sampled or
    have a null ID pass through unchanged, with form ``plain`` and null lengths. Null text is
    treated as empty. Equal split points produce an empty middle. Texts are never truncated,
    duplicate rows get identical results, and extra columns are ignored regardless of name. Empty
    input produces empty output.
    """
    has_sentinel = config.has_sentinel(docs["text"])
    framed_docs = stored(
        frame_documents(docs, config.framing, has_sentinel=has_sentinel)
    )
    choice = config.choice(F.col("doc_id"), F.col("n"), F.col("has_sentinel"))
    rearrange_udf = make_framed_text_udf(
        config.rearrange, _EXAMPLE_SCHEMA, config.framing
    )
    return (
        framed_docs.withColumn("n", total(F.col("frames"), "units"))
        .withColumn("choice", choice)
        .withColumn("example", rearrange_udf("frames", "choice"))
        .select("doc_id", "n", "choice.form", "example.*")
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id, form, text`` for each row, with the decompressed FIM example as ``text``."""
    text = decompress_text(F.col("output")).alias("text")
    return build_infilling_examples(docs, config).select("doc_id", "form", text)


def restored(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert ``fill_in_middle``. The query fails if a text lacks the sentinels for its form."""
    restore_udf = make_framed_text_udf(config.restore, FRAMES_TYPE, config.framing)
    return decompress_text(restore_udf(compress_text(text, config.framing), form))


def with_digests(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace ``output`` with its ``output_sha256`` and the restored text's ``restored_sha256``."""

    def compute_digests(
        codec: Codec, output: list[Frame], form: str
    ) -> tuple[str, str]:
        return codec.digest(output), codec.digest(config.restore(codec, output, form))

    digests_udf = make_framed_text_udf(
        compute_digests, "output_sha256 string, restored_sha256 string", config.framing
    )
    hashed_examples = examples.withColumn("output", digests_udf("output", "form"))
    return hashed_examples.select(*examples.drop("output").columns, "output.*")


# Job entry points that read tables from a data directory.


def infilling_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-aligned split, with digests of the example and restored text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return with_digests(build_infilling_examples(docs))


def main(data_dir: str, output_dir: str) -> None:
    """Write the FIM examples as Parquet. The output directory must not already exist."""
    spark = (
        SparkSession.builder.appName("fill-in-middle")
        .config(map=SETTINGS)
        .getOrCreate()
    )
    fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(
        output_dir
    )


if __name__ == "__main__":
    main(*sys.argv[1:])

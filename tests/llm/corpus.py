"""Small synthetic corpora for testing the text operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import functions as F

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMNS = (
    "key KEY_ digest count verdict score margin lang_pred kept gone n_dropped_lines n_words start "
    "end sections counts features terms probability posteriors draw spans host path rule a.b "
    "frames output form n choice has_sentinel dimensions shard node rank query_id point "
    "cluster distance lot rate copy"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def table(spark, rows, schema="doc_id long, text string"):
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_embeddings_df(spark, rows, dtype=pa.float32()):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array(
        [None if v is None else list(v) for _, v in rows], pa.list_(dtype)
    )
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def with_colliding_columns(df):
    return df.select("*", *(F.lit("theirs").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(result, docs):
    assert result.columns == docs.columns
    assert {row[name] for row in result.collect() for name in COLLIDING_COLUMNS} == {
        "theirs"
    }


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def text(*parts):
    return " ".join(word for part in parts for word in part)


def edit_words(words, *positions, tag="x"):
    return [f"{word}{tag}" if i in positions else word for i, word in enumerate(words)]


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_LOWER))


def word_ngrams(words, n):
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def word_shingles(text):
    words = words_of(text)
    return set(word_ngrams(words, min(len(words), 5))) if words else set()


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

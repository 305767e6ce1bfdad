"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size score count band draw position shard fingerprint bucket spans bytes strength "
    "sections start ids group features found signature target copies quality queue"
).split()

_SYLLABLES = [onset + vowel for onset in "bdgklmnprst" for vowel in "aeiou"]


def generate_prose(seed, num_words, syllables=_SYLLABLES):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words)


def documents(texts, first_id=0, lang="xx", source="web"):
    return [row(first_id + n, text, lang, source) for n, text in enumerate(texts)]


def row(doc_id, text, lang="xx", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


EDGE_CASE_ROWS = [
    row(-(2**63), None, None, None),
    row(-5, ""),
    row(-4, " \t\n\x0b\f\r", source=None),
    row(-3, "123 !?", lang=None),
    row(-2, "Ünï cödé 字 \U0001f600 \x00 <|endoftext|> it's\n\n  Two  "),
    row(-1, generate_prose("long", 30_000)),
    row(None, generate_prose("no id", 60)),
    row(None, generate_prose("no id either", 60)),
    row(10**6, generate_prose("twice", 70)),
    row(10**6, generate_prose("twice", 70)),
    row(10**6 + 1, generate_prose("one id", 50)),
    row(10**6 + 1, generate_prose("another text", 50)),
    row(2**63 - 1, "one"),
]


def create_corpus_df(spark, rows):
    """Create a corpus DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    return create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns)


def assert_keeps_columns(result_df, docs_df):
    assert result_df.dtypes == docs_df.dtypes
    assert result_df.select(*CONFLICTING_COLUMNS).distinct().collect() in (
        [],
        [tuple(CONFLICTING_COLUMNS)],
    )


def write_corpus(output_dir, rows, labels=()):
    def write_table(name, column_types, records):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, record)) for record in records],
            pa.schema(column_types),
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")

    long_type, string_type = pa.int64(), pa.string()
    write_table(
        "documents",
        dict(
            doc_id=long_type,
            text=string_type,
            lang=string_type,
            source=string_type,
            n_chars=long_type,
        ),
        rows,
    )
    write_table("labels", dict(doc_id=long_type, quality=pa.int32()), labels)

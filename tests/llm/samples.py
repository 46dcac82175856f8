"""Small test corpora. All text, names, numbers and insults are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu çé ñá öß".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "digest row node size start end count label score spans found features tokens key Length "
    "_key _fields _found _spans _identity _number _stays _outcome a.b"
).split()


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_text(seed, n_words=60):
    return " ".join(words(seed, n_words))


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, empty and long texts, and duplicate ids and texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "?!"),
        (None, make_text("no id")),
        (None, make_text("no id either")),
        (None, None),
        (9005, make_text("twice")),
        (9005, make_text("twice")),
        (9006, make_text("twice")),
        (9007, make_text("one id")),
        (9007, make_text("two texts")),
        (-3, "Ünï 😀 漢字\u00a0\u2003 \x00 it's <|endoftext|>  x"),
        (2**62, make_text("long", 30_000)),
        (9008, "x" * 20_000),
    ]


def documents(spark, rows, add_conflicting_columns=True):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(3)
    return with_conflicting_columns(docs) if add_conflicting_columns else docs


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df, input_df, added=()):
    """Assert that input columns come first and, unless listed in ``added``, keep their values."""
    assert result_df.columns == input_df.columns + [
        x for x in added if x not in input_df.columns
    ]
    rows = result_df.select(
        [f"`{name}`" for name in CONFLICTING_COLUMNS if name not in added]
    ).collect()
    assert {value for row in rows for value in row} == {"mine"}


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))

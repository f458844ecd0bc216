"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tests.builders import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for intermediate columns.
COLLIDING_COLUMNS = "key row count size node seed spans lines length offset score rank cell keep host _salt a.b".split()

_SYLLABLES = "ka lo mi nu pe ra si to vu ze ña ché ßu an er".split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(seed, count):
    return " ".join(words(seed, count))


def apply_random_edits(original, seed, num_edits):
    """Return a copy of `original` with `num_edits` random word substitutions, insertions or deletions."""
    rng, edited = random.Random(seed), list(original)
    for i in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{i}"], [f"new{seed}x{i}", edited[pos]], []]
        )
    return edited


def make_doc(doc_id, text, source="site", lang="en"):
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_DOCS = [
    make_doc(9001, None),
    make_doc(9002, ""),
    make_doc(9003, " \n\t ", None, None),
    make_doc(None, make_prose("unnamed", 70)),
    make_doc(None, None, None, None),
    *[make_doc(9004, make_prose("repeated", 70))] * 2,
    make_doc(9005, make_prose("one id", 70)),
    make_doc(9005, make_prose("two texts", 70)),
    make_doc(
        -(2**63),
        "İstanbul ΟΔΟΣ 要再確認 🧬 é ́x <s> <|endoftext|> a\x00b\r\nit's 12.5%",
    ),
    make_doc(2**63 - 1, make_prose("long", 60_000)),
    make_doc(9006, "x" * 20_000),
]


def with_colliding_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))


def make_corpus(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns to test for name collisions."""
    return with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3))


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts(data_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }

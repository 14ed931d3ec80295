"""Small test corpora. All texts are synthetic, including the toxic and corrupted ones."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka ri mo ta shi nu ke yo".split(),
    "bb": "sch ung ver lich keit zu pf ach".split(),
    "cc": "да ни ко ст ры же му ло".split(),
}
INSULTS = ("blockhead", "nitwit", "dunce")

# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = (
    "score digest kept row identity ids label node held_out found draw _salt _ways start total "
    "pool position load signature size id vector keep_id class_id with.dot"
).split()

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def random_words(seed, n_words, lang="aa"):
    """Generate random words in the given language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(seed, n_words, lang="aa"):
    """Generate random text in the given language."""
    return " ".join(random_words(seed, n_words, lang))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12 345 !!!",
    "it's  two spaces, \n\n and trailing ones  ",
    "no-break  space　 wide  line \x85 next \x1c \x00 nul",
    "<|endoftext|> is plain text",
    "İstanbul STRAẞE é 😀👍🏽 日本語のテキスト。漢字、",
    "a" * 5_000,
]
LONG_TEXT = random_text("long", 150_000)


def write_data_dir(data_dir, **tables):
    """Write the tables with conflicting columns added. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_col in CONFLICTING_COLUMNS:
            table = table.append_column(
                extra_col, pa.array([extra_col] * len(rows), pa.string())
            )
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def edge_case_tables():
    """Build tables of regular rows (ids below 200) followed by edge-case rows."""
    documents, labels = [], []
    for doc_id in range(200):
        lang = "aa" if doc_id % 2 else "bb"
        is_toxic = doc_id % 5 == 0
        is_high_quality = doc_id % 7 > 0
        words = random_words(doc_id, 60, lang) + [INSULTS[doc_id % 3]] * is_toxic
        documents.append(
            (doc_id, (" " if is_high_quality else " $$$ ").join(words), lang)
        )
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    documents += [(1_000 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    documents += [
        (2_000, LONG_TEXT, "aa"),
        (2_001, documents[1][1], "aa"),
        (2_002, documents[3][1] + " kari", "aa"),
        *[(2_003, random_text("repeated row", 40), "aa")] * 3,
        (2_004, random_text("one id", 40), "aa"),
        (2_004, random_text("two texts", 40), "aa"),
        *[(None, random_text("no id", 40), "aa")] * 2,
        (None, documents[9][1], "aa"),
        (None, None, None),
        (-(2**63), random_text("lowest id", 40), "aa"),
    ]
    labels += [
        (None, 1, 1),
        (1_000, None, None),
        (1_001, 7, -1),
        (9_999, 0, 1),
        labels[1],
    ]
    rng = random.Random(0)
    embeddings = [(vec_id, [rng.gauss(0, 1) for _ in range(8)]) for vec_id in range(50)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] + [1.0] * 7,
        [float("nan")] * 8,
        [float("inf")] * 8,
    ]
    embeddings += [(100 + 20 * i, vector) for i, vector in enumerate(invalid_vectors)]
    embeddings += [
        (None, [9.0] * 8),
        embeddings[0],
        (300, [1.0, 2.0]),
        (301, [3.0, 4.0]),
    ]
    return {"documents": documents, "labels": labels, "embeddings": embeddings}


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    table = pa.table({"doc_id": pa.array(range(len(texts)), pa.int64())})
    return spark.createDataFrame(
        table.append_column("text", pa.array(texts, pa.string()))
    )


def apply(spark, texts, expr):
    """Evaluate a column expression over ``text`` and return the values in input order."""
    result = (
        make_documents_df(spark, texts).select("doc_id", expr.alias("value")).toArrow()
    )
    return result.sort_by("doc_id")["value"].to_pylist()

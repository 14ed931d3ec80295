"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Both models are
trained on that directory's ``documents`` and ``labels`` tables. All stages except the last preserve
the input schema, and empty input produces empty output.

    python corpus_pipeline.py run --sf-dir data --output corpus
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.cli import main
from matinee.llm import jobs, near_dedup
from matinee.llm.exact_dedup import DigestIndex
from matinee.llm.verdicts import filter_retained_documents
from matinee.sources.published import publishing, write_table
from matinee.workspace import output_folder, spread

# Low enough to keep a text that is split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, treating null text as empty."""
    score = jobs.train_toxicity_model(spark, sf_dir).score("text")
    return spread(docs).filter(score < jobs.TOXIC_FROM)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written largely in one language that the model was trained on.

    Texts that are null, contain no letters or use an unsupported script are dropped.
    """
    prediction = jobs.train_language_model(spark, sf_dir).identify("text")
    return spread(docs).filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    index = DigestIndex(spark, output_folder(spark, None, "digest-index"))
    return filter_retained_documents(docs, index.add(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return filter_retained_documents(
        docs, near_dedup.cluster_near_duplicates(spread(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 2,048-token sequences, returning one row per piece."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage's output is written as Parquet under the stage name and read back by the next
    stage. All outputs are published together as a new version of ``output``.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    with publishing(spark, output_folder(spark, output, "corpus")) as version_dir:
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), version_dir, name)
    return docs


if __name__ == "__main__":
    main(
        jobs={"run": run}, purpose="Turn raw documents into packed training sequences."
    )

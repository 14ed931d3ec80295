"""Corpus preparation jobs. Each reads full tables from a data directory and returns a DataFrame.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``). If no vocabulary file is
given, jobs load a default from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, exp, expr, lower, sha2, try_divide

from matinee.llm import (
    language,
    near_dedup,
    packed,
    packing,
    pseudo_likelihood,
    quality,
    shards,
    toxicity,
    vector_search,
)
from matinee.llm.byte_bpe import ByteCodec
from matinee.llm.exact_dedup import DigestIndex
from matinee.llm.learning import in_fold, join_labels
from matinee.llm.word_encoder import WordEncoder
from matinee.sources.tables import table_path
from matinee.workspace import materialize, output_folder, spread

__all__ = [
    "exact_duplicates",
    "near_duplicates",
    "quality_scores",
    "toxicity_scores",
    "languages",
    "likelihood_scores",
    "token_round_trip",
    "packed_pieces",
    "training_shards",
    "nearest_vectors",
]

GOOD_FROM = 0.5
TOXIC_FROM = 0.3

# (number of folds, held-out fold) for each model.
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def _with_hex_digest(dedup_results: DataFrame) -> DataFrame:
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def _predict_held_out(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def exact_duplicates(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Flag exact duplicates, retaining the largest id for each text.

    If an ``index`` path is given, texts seen in earlier runs also count as duplicates, and new
    texts are added to the index.
    """
    digest_index = DigestIndex(spark, output_folder(spark, index, "digest-index"))
    return _with_hex_digest(digest_index.add(read_table(spark, data_dir, "documents")))


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, retaining the smallest id per cluster."""
    config = near_dedup.SimilarityConfig(threshold, shingle_words)
    return _with_hex_digest(
        near_dedup.cluster_near_duplicates(_read_documents(spark, data_dir), config)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 30_000
) -> DataFrame:
    """Train a quality model, holding out a third of the labels, and score every document."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(*QUALITY_FOLD)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    word_vectors = quality.build_word_vectors(documents)
    model = quality.fit(
        join_labels(documents, labels, "quality"), word_vectors, max_examples
    )
    return _predict_held_out(documents, held_out, model.score("text"), GOOD_FROM)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_FOLD))
    examples = join_labels(_read_documents(spark, data_dir), labels, "toxic")
    return toxicity.fit(examples, max_examples=max_examples)


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Train a toxicity model, holding out a quarter of the labels, and score every document."""
    score = train_toxicity_model(spark, data_dir, max_examples).score("text")
    return _predict_held_out(
        _read_documents(spark, data_dir), in_fold(*TOXICITY_FOLD), score, TOXIC_FROM
    )


def train_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Train a language identification model on the documents, holding out a quarter of them."""
    return language.fit(
        _read_documents(spark, data_dir).filter(~in_fold(*LANGUAGE_FOLD))
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and the language of each of its spans."""
    prediction = train_language_model(spark, data_dir).identify("text").alias("found")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), prediction)
        .selectExpr(
            "doc_id",
            "held_out",
            "found.lang AS lang_pred",
            "found.score",
            "found.spans",
        )
    )


def likelihood_scores(spark: SparkSession, data_dir: str, passes: int = 1) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one.

    High ``perplexity`` indicates unusual text. It is null for documents with no tokens.
    """
    documents = _read_documents(spark, data_dir)
    score = pseudo_likelihood.fit(documents, passes=passes).score("text")
    scored = documents.select("doc_id", score.alias("score")).select(
        "doc_id", "score.*"
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both forms."""
    codec = ByteCodec.from_file(
        _resolve_vocabulary_path(rank_file, "byte_bpe_multi_50k.tiktoken")
    )
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2_048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenise and pack documents, returning each piece with its token ids and their checksum."""
    encoder = WordEncoder.from_file(
        _resolve_vocabulary_path(tokenizer_file, "byte_bpe_50k.json")
    )
    tokens = spread(documents).select(
        "doc_id", encoder.encode("text", end_id).alias("ids")
    )
    return packing.pack(
        tokens, packing.estimate_max_tokens(documents), capacity, encoder.id_bytes
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 2_048,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into cost-balanced sequences and return the placement of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_file, capacity, end_id).drop("ids")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rank_file: str | None = None,
    key: str = "epoch-0",
    sequence_length: int = 2_048,
    shard_sequences: int = 16_384,
) -> DataFrame:
    """Write all documents as shuffled binary shards, and list the sequences read back from them.

    The first id beyond the vocabulary is the end-of-document token and also pads the last sequence.
    """
    codec = ByteCodec.from_file(
        _resolve_vocabulary_path(rank_file, "byte_bpe_50k.tiktoken")
    )
    end_id = codec.n_ids
    id_bytes = packed.get_id_width(codec.n_ids + 1)
    layout = shards.ShardLayout(
        key, sequence_length, shard_sequences, id_bytes, pad_id=end_id
    )
    documents = read_table(spark, data_dir, "documents")
    output = output_folder(spark, output, "shards")
    shards.write_shards(
        documents, codec.encode("text", end_id, id_bytes), output, layout
    )
    sequences = shards.ShardReader.open(spark, output).sequences(spark)
    return sequences.withColumn("bytes_crc32", crc32("ids")).drop("ids")


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the top-k vectors by inner product for each id divisible by ``query_every``.

    All vectors are indexed. Recall is measured against a brute-force search and logged.
    """
    vectors = materialize(
        vector_search.get_valid_vectors(read_table(spark, data_dir, "embeddings"))
    )
    queries = vectors.filter(col("id") % query_every == 0)
    index = vector_search.build_index(vectors)
    neighbours = materialize(vector_search.search(index, queries, k, recall))
    log.info("recall %.3f", vector_search.measure_recall(index, queries, neighbours, k))
    return neighbours

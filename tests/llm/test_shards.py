"""Tests for the sequence permutation and the shard write/read round trip."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import encode

from matinee.llm import jobs
from matinee.llm.byte_bpe import ByteCodec
from matinee.llm.permutation import Permutation
from matinee.llm.shards import ShardLayout, ShardReader, write_shards
from matinee.sources.published import read_table
from tests.llm.corpora import make_documents_df, random_text


def read_shard_files(output_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(output_dir).glob("v*/shard-*"))
    }


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    indices = np.arange(size)
    permutation = Permutation(size, "key")
    assert sorted(permutation.apply(indices)) == list(indices)
    assert (permutation.invert(permutation.apply(indices)) == indices).all()


def test_permutation_shuffles_large_ranges_by_key_and_checks_bounds():
    indices = np.arange(5_000)
    permuted_a, permuted_b = (Permutation(10**15, key).apply(indices) for key in "ab")
    assert (
        np.abs(np.corrcoef([indices, permuted_a, permuted_b]) - np.eye(3)).max() < 0.05
    )
    assert (Permutation(10**15, "a").invert(permuted_a) == indices).all()
    with pytest.raises(ValueError):
        Permutation(5, "a").apply([5])


def test_shards_decode_to_source_documents(
    spark, odd_corpus, odd_documents, vocabulary, tmp_path
):
    output_dir = str(tmp_path / "with space")
    rows = jobs.training_shards(
        spark, odd_corpus, output_dir, shard_sequences=40
    ).collect()
    files = read_shard_files(output_dir)
    reader = ShardReader.open(spark, output_dir)
    assert {len(content) for content in list(files.values())[:-1]} == {40 * 4_096}
    manifest = {
        row.file: row.sha256
        for row in read_table(spark, output_dir, "manifest").collect()
    }
    assert manifest == {
        name: hashlib.sha256(raw).hexdigest() for name, raw in files.items()
    }
    assert sorted(row.slot for row in rows) == list(range(reader.layout.n_sequences))

    token_ids = []
    for row in sorted(rows, key=lambda row: row.sequence_id):
        raw = files[f"shard-{row.shard:08d}.bin"][
            row.byte_offset : row.byte_offset + 4_096
        ]
        assert zlib.crc32(raw) == row.bytes_crc32
        token_ids += np.frombuffer(raw, "<u2")[: row.n_tokens].tolist()
    ranks = ByteCodec.from_file(vocabulary("byte_bpe_50k.tiktoken")).ranks
    id_to_token = {rank: token for token, rank in ranks.items()} | {
        len(ranks): b"<end>"
    }
    decoded = [
        (
            row.doc_id,
            b"".join(
                map(id_to_token.get, token_ids[row.position :][: row.n_tokens])
            ).decode(),
        )
        for row in read_table(spark, output_dir, "documents").collect()
    ]
    expected = [(doc_id, f"{text or ''}<end>") for doc_id, text, _ in odd_documents]
    assert sorted(decoded, key=repr) == sorted(expected, key=repr)

    resumed = b"".join(chunk.tobytes() for chunk in reader.read(55))
    assert resumed == b"".join(files.values())[55 * 4_096 :]
    assert (
        b"".join(row.ids for row in sorted(reader.sequences(spark, 55).collect()))
        == resumed
    )


def test_shards_depend_on_key_but_not_on_partition_or_wave_count(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents_df = make_documents_df(
        spark, [random_text(seed, seed % 30) for seed in range(80)] + [None]
    )
    ids = encode("text", "UTF-16LE")
    layout = ShardLayout(sequence_length=50, shard_sequences=32)
    write_shards(documents_df, ids, f"{tmp_path}/a", layout, waves=1)
    write_shards(
        documents_df, ids, f"{tmp_path}/c", layout._replace(key="other"), waves=1
    )
    settings({"spark.sql.shuffle.partitions": 3})
    write_shards(documents_df.repartition(5), ids, f"{tmp_path}/b", layout, waves=2)
    assert (
        read_shard_files(tmp_path / "a")
        == read_shard_files(tmp_path / "b")
        != read_shard_files(tmp_path / "c")
    )

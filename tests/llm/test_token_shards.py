import os
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyworks.llm import subwords
from tallyworks.llm.queries import token_export
from tallyworks.llm.token_shards import (
    read_token_shards,
    token_manifest,
    write_token_shards,
)
from tallyworks.session import session_settings
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_DOCUMENTS, generate_text
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan


def vocabulary(name=subwords.DEFAULT_VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [subwords.DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(subwords, "_SLOTS", 256)
    monkeypatch.setattr(subwords, "_REMEMBERED_IDS", 5_000)
    encoder = subwords.SubwordEncoder(vocabulary(name))
    tokenizer = Tokenizer.from_file(vocabulary(name))
    texts = [text[:5_000] for _, text in EDGE_CASE_DOCUMENTS if text is not None] + [
        "Ok. ok, OK.. 'll. x.'s 7. é, é. ,"
    ]
    for batch in (texts, texts[::-1], *([text] for text in texts)):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in batch
        ]
        assert encoder.encode(pa.array(batch), 2).to_arrow().to_pylist() == expected


def test_latin_words_use_fast_path_and_match_reference_tokenizer(monkeypatch):
    encoder = subwords.SubwordEncoder(vocabulary())
    tokenizer = Tokenizer.from_file(vocabulary())
    slow_path_words = []
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: slow_path_words.extend(words.tolist()) or encode_words(words),
    )
    texts = [
        f"{c} {c}{c}s the{c} Straße Été it's e\u0301" for c in map(chr, range(0x300))
    ]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]

    assert encoder.encode(pa.array(texts), 2).to_arrow().to_pylist() == expected
    assert set(slow_path_words) & {"them", "straße", "Été", "it's", "e\u0301"} == {
        "it's",
        "e\u0301",
    }


def test_sample_corpus_round_trips_through_multiple_shards(
    spark, sample, sample_documents, as_if_large
):
    assert_rows(
        token_export(spark, sample),
        plain.token_manifest(sample_documents, Tokenizer.from_file(vocabulary())),
    )


def test_edge_case_rows_are_written_contiguously_with_null_ids_last(
    spark, odd_documents, encoder, tmp_path
):
    write_token_shards(odd_documents, str(tmp_path), encoder, 2)
    rows = sorted(
        token_manifest(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = plain.token_manifest(
        EDGE_CASE_DOCUMENTS, Tokenizer.from_file(vocabulary())
    )

    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert Counter((row[0], *row[2:]) for row in rows) == Counter(
        (row[0], *row[2:]) for row in expected
    )


def test_empty_input_writes_empty_export_and_overwrite_raises(
    spark, no_documents, encoder, tmp_path
):
    write_token_shards(no_documents, str(tmp_path), encoder, 2)
    assert token_manifest(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(no_documents, str(tmp_path), encoder, 2)


def rows_scanned(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_orc_stripes_are_read_in_parallel_and_indexes_prune_row_groups(
    spark, documents, encoder, tmp_path
):
    docs = documents((2 * i, generate_text(i, 40)) for i in range(5_000))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_shards(docs, str(tmp_path), encoder, 2, stripe_bytes=2**16)
    (orc_path,) = (tmp_path / "documents").glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 1

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        shards = read_token_shards(spark, str(tmp_path))
        assert shards.select(F.spark_partition_id()).distinct().count() > 1
        assert "EqualTo(doc_id,500)" in physical_plan(shards.filter("doc_id = 500"))
        assert rows_scanned(shards.filter("doc_id = 500")) == 1_000
        # This id is within a row group's min/max range, so only the Bloom filter can rule it out.
        assert rows_scanned(shards.filter("doc_id = 501")) == 0

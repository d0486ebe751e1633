"""Stages from raw documents to packed sequences, on small invented rows."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tributary.llm import jobs, packing


def test_unlike_documents_without_an_id_or_with_the_same_stay(spark):
    one, two, three, four = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, one), (None, one + " more"), (None, two), (5, three), (5, four), (5, four), (8, three + " more"),
            (None, None), (None, ""), (None, ""), (9, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len([r for r in got if r[0] is None and r[1] in (one, one + " more")]) == 1
    assert [got.count(r) for r in ((None, two), (5, three), (5, four), (9, " "), (None, ""), (None, None))] == [1, 1, 1, 1, 2, 1]
    assert len(got) == 8


def test_sequences_hold_the_token_ids(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in corpus_pipeline.pack(spark, docs, "").collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert got == {1: library.encode("a few words", add_special_tokens=False).ids + [0], 2: [0]}


def test_packing_job_digests_the_ids_it_has_written(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    packed, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda *a: packed.append(pack(*a)) or packed[-1])
    got = jobs.packed_sequences(spark, str(tmp_path))
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert "ids" in packed[0].columns
    assert {(r.doc_id, r.ids_crc32) for r in got.collect()} == {(r.doc_id, r.ids_crc32) for r in packed[0].collect()}

"""Chunking covers the text exactly, respects the size and the overlap."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.text import chunk_documents, collapse_newlines, split_spans
from tributary.plans.documents import book_embeddings

TEXT = st.text(alphabet=st.sampled_from(list("ab c\n")), max_size=600)


@settings(max_examples=200, deadline=None)
@given(TEXT, st.integers(5, 60), st.integers(0, 20))
def test_spans_cover_text_within_limits(text, size, overlap):
    spans = split_spans(text, size, overlap)
    if not text:
        assert spans == []
        return
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    for (s, e) in spans:
        assert 0 < e - s <= size
    for (s1, e1), (s2, e2) in zip(spans, spans[1:]):
        assert s2 <= e1, "chunks leave no gap"
        assert e1 - s2 <= overlap, "overlap is bounded"
        assert s2 > s1 and e2 > e1


def test_chunks_prefer_paragraphs(spark):
    text = ("x" * 30 + "\n\n") * 3
    df = spark.createDataFrame([(1, text)], "id long, text string")
    chunks = [r["chunk"] for r in chunk_documents(df, "id", "text", size=70, overlap=0).collect()]
    assert chunks == ["x" * 30 + "\n\n" + "x" * 30 + "\n\n", "x" * 30 + "\n\n"]


def test_collapse_newlines(spark):
    df = spark.createDataFrame([("a\n\n\nb\r\n\r\nc\n",)], "t string")
    assert df.select(collapse_newlines(F.col("t"))).first()[0] == "a\nb\r\n\r\nc\n"


def test_hashed_embedding_is_unit_length_and_shares_words(spark):
    import numpy as np
    from tributary.operators.text import hashed_embedding
    df = spark.createDataFrame([(1, "the red fox"), (2, "The red fox!"), (3, "quite different words"),
                                (4, None)], "id long, t string")
    v = {r["id"]: np.array(r["embedding"]) for r in hashed_embedding(df, "t", dim=64).collect()}
    assert abs(np.linalg.norm(v[1]) - 1) < 1e-9 and np.allclose(v[1], v[2])
    assert v[1] @ v[3] < 0.5 and np.linalg.norm(v[4]) == 0


def test_book_embeddings_equal_a_plain_walk_over_the_documents(spark, tmp_path):
    long = "\n\n".join(f"part {i} " + "words of a book " * 40 for i in range(12))
    books = [(1, "shelf", long), (2, None, "One short text."), (3, "shelf", None), (4, "shelf", ""),
             (5, "shelf", "One short text."), (6, "shelf", "?!"), (6, "shelf", "?!")]
    spark.createDataFrame(books, "doc_id long, source string, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    want = []
    for doc, source, text in books:
        link = f"{source}/{doc}" if source else str(doc)
        text = re.sub("\n{2,}", "\n", text or "")
        for i, (start, end) in enumerate(split_spans(text)):
            want.append((doc, i, hashlib.sha256(link.encode()).hexdigest(),
                         hashlib.sha256(f"{link}#{i}".encode()).hexdigest(), text[start:end]))
    got = book_embeddings(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    assert sum(doc == 1 for doc, *_ in want) > 2  # the long text has several chunks
    vectors = {(r.doc_id, r.chunk_index): np.array(r.embedding) for r in got}
    for (doc, _), v in vectors.items():
        assert np.linalg.norm(v) == pytest.approx(0 if doc == 6 else 1)  # no word, no direction
    assert np.allclose(vectors[2, 0], vectors[5, 0])
    # an encoder of one's own sees the same chunks
    sized = book_embeddings(spark, str(tmp_path), lambda texts: [np.array([len(t)]) for t in texts])
    assert all(r.embedding == [len(r.chunk)] for r in sized.collect())

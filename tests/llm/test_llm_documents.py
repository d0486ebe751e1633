"""Tokens, files, packing, mixing and classifiers on small invented rows, odd ones included."""

import hashlib
import os
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import encoding, mixing, packing, quality, token_counts, token_files, toxicity, warc, words
from tributary.llm.encoding import Encoder
from tributary.llm.storage import new_folder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "  two  spaces ", "line\n\nline", "ﬁ İ. Σς é 中文", "<|endoftext|> </s>", "a\x00b", "word " * 5000]


def read(name):
    with open(os.path.join(FOLDER, name), "rb") as f:
        return f.read()


def noise(seed, n):
    """Made-up strings of letters, marks, spaces and special strings."""
    rng = random.Random(seed)
    parts = [*"ab  \n\t.,'é中😀</0 1É²\x1c\x85", "<|endoftext|>", "ing", "\r\n", "the", "İ"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    texts = [t or "" for t in ODD] + noise(1, 3000)
    ids, at = Encoder(read(name).decode()).encode(pa.array(texts))
    library = Tokenizer.from_str(read(name).decode())
    for text, a, b in zip(texts, at[:-1], at[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together_and_only_once(name, monkeypatch):
    asked = []
    library = Encoder._library
    monkeypatch.setattr(Encoder, "_library", lambda self, texts: asked.extend(texts) or library(self, texts))
    rng = random.Random(4)
    text = pa.array([" ".join("".join(rng.choices("aeinrst", k=9)) for _ in range(5000))])
    encoder = Encoder(read(name).decode())
    first = encoder.encode(text)[0]
    assert len(asked) < 100
    asked.clear()
    assert encoder.encode(text)[0].tolist() == first.tolist() and not asked


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_stay_right_when_words_are_forgotten(name, monkeypatch):
    monkeypatch.setattr(encoding, "KNOWN_WORDS", 60)
    encoder, library = Encoder(read(name).decode()), Tokenizer.from_str(read(name).decode())
    parts = ["The", "the,", "é.", "×.", "<S>", "end...", "10", "0", "a.b.", "ÅB,", "x" * 99, *noise(5, 200)]
    rng = random.Random(6)
    for _ in range(60):
        texts = [" ".join(rng.choices(parts, k=12)) for _ in range(5)]
        ids, at = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, at[:-1], at[1:]):
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert len(encoder.known) < 200


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_without_words_have_no_ids(name):
    for texts in ([""], ["", ""], []):
        ids, at = Encoder(read(name).decode()).encode(pa.array(texts, pa.string()))
        assert not len(ids) and at.tolist() == [0] * (len(texts) + 1)


def test_counts_equal_the_library():
    texts = [t or "" for t in ODD] + noise(2, 3000)
    model = read("piece_bpe_32k.model")
    want = [len(x) for x in sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)]
    assert token_counts.MergeCounter(model).count_texts(pa.array(texts)).tolist() == want


def documents(spark, texts, sources=("b", "a", None)):
    rows = [(i, t, sources[i % len(sources)], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_token_store_round_trip(spark):
    texts = ODD + noise(3, 60)
    docs, store = documents(spark, texts), new_folder(spark, "test-store")
    definition = read("byte_bpe_50k.json").decode()
    index = token_files.write_token_ids(docs, store, definition, end_id=2)
    library, start = Tokenizer.from_str(definition), 0
    got = {r.doc_id: r for r in token_files.read_token_ids(index, store).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == want and got[i].start == start
        start += len(want)
    one = token_files.read_token_ids(index.where("doc_id = 7"), store).collect()
    assert [bytes(r.ids) for r in one] == [bytes(got[7].ids)]
    empty = new_folder(spark, "test-store")
    assert token_files.read_token_ids(token_files.write_token_ids(docs.limit(0), empty, definition, 2), empty).count() == 0


def test_packing_loses_nothing_and_leaves_no_gap(spark):
    docs = documents(spark, ODD + noise(4, 200))
    rows = packing.pack(packing.encoded_pieces(docs, read("word_bpe_49k.json").decode(), 0, 64, keep_ids=True), 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and len(r.ids) == 4 * r.length
    library = Tokenizer.from_str(read("word_bpe_49k.json").decode())
    for d in docs.collect():
        parts = sorted(by_doc[d.doc_id], key=lambda r: r.piece)
        want = library.encode(d.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(bytes(r.ids) for r in parts), "<u4").tolist() == want
        assert all(r.length == 64 for r in parts[:-1])
    for members in by_sequence.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 64 + 2
    assert packing.pack(packing.encoded_pieces(docs.limit(0), read("word_bpe_49k.json").decode(), 0, 64), 64).count() == 0


def test_mix_stops_at_the_limit_and_meets_targets(spark):
    texts = [None, ""] + ["w " * random.Random(i).randint(1, 9) for i in range(600)]
    docs = documents(spark, texts, ("big", "big", "big", "big", "small", None))
    weights = spark.createDataFrame([("big", 1), ("small", 9), (None, 2)], "source string, weight int")
    mix = mixing.mix_sources(docs, weights, F.regexp_count("text", F.lit(r"\S+"))).cache()
    rows = mix.groupBy("doc.source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                         F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.max("repeats").alias("most"))
    got = {r.source: r for r in rows.collect()}
    total = sum(r.size for r in got.values())
    assert got["small"].target == 3 * got["small"].size == got["small"].taken
    assert got[None].target == pytest.approx(2 * got["big"].target)
    assert sum(r.target for r in got.values()) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 9 and r.most <= 3 for r in got.values())
    again = mixing.mix_sources(docs.repartition(7), weights, F.regexp_count("text", F.lit(r"\S+")))
    key = ["doc.doc_id", "repeats"]
    assert sorted(mix.select(*key).collect()) == sorted(again.select(*key).collect())
    assert mixing.repeated(mix).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), weights, F.length("text")).count() == 0


def test_archives_round_trip(spark):
    body = "é" * 60
    rows = [(3, "u3", body), (1, "u1\r\nX: y", body), (2, None, body), (4, "u4", "short"), (5, "u5", "short"),
            (6, "u6", None), (7, "u7", "long " * 9999), (None, "u8", body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_warc(pages, new_folder(spark, "test-warc"))
    got = {r.page_id: r for r in warc.read_warc(index).collect()}
    for i, _, html in rows:
        raw = (html or "").encode()
        first = 1 if html == body and i != 1 else None
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].refers_to) == (
            len(raw), hashlib.sha256(raw).hexdigest(), first)
        assert got[i].record_type == ("revisit" if first else "response")
        assert got[i].payload is None if first else bytes(got[i].payload) == raw
    assert warc.read_warc(index.where("page_id = 7")).count() == 1
    assert warc.read_warc(warc.write_warc(pages.limit(0), new_folder(spark, "test-warc"))).count() == 0


def test_terms_equal_a_plain_count_and_each_form_is_hashed_once(monkeypatch):
    texts = ["Running runner, RUN! run", "", "!!! ...", "na\u00efve Na\u00efvet\u00e9 \t running running"]

    def plain(text):
        cores = [w.strip(string.punctuation).lower() for w in text.split()]
        return Counter((xxhash.xxh3_64_intdigest((c[:n] if n else c).encode()) + n) * int(words.MIX) % 2**64 >> 64 - toxicity.BITS
                       for c in cores for n in (0, *toxicity.STEMS))

    def found(*used):
        starts, ids, counts = toxicity.terms(pa.array(texts), *used)
        return [dict(zip(ids[a:b].tolist(), counts[a:b].tolist())) for a, b in zip(starts[:-1], starts[1:])]

    hashed, hashes = [], words.hashes
    monkeypatch.setattr(words, "hashes", lambda forms: hashed.append(forms.to_pylist()) or hashes(forms))
    expected = [plain(t) for t in texts]
    assert found() == expected
    assert all(len(forms) == len(set(forms)) for forms in hashed)
    used = np.arange(1 << toxicity.BITS) % 2 == 0
    assert found(used) == [{k: n for k, n in e.items() if k % 2 == 0} for e in expected]
    assert found(np.zeros_like(used)) == [{}] * len(texts)


@pytest.mark.parametrize("fit, score, bad", [
    (quality.fit_quality, quality.quality_score, lambda rng: f"{rng.randint(0, 9**6)} | " * 30),
    (toxicity.fit_toxicity, toxicity.toxicity_score, lambda rng: rng.choice(["blarg", "Snirk,"]) + " and more"),
])
def test_classifiers_on_held_out_texts(spark, fit, score, bad):
    """The marks and the insults are made up for this test."""
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("all is well here today my friend".split(), k=20)) + (" " + bad(rng)) * (i % 4 == 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows + [(9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)],
                                   "doc_id long, label int")
    got = {r.doc_id: r.score for r in docs.select("doc_id", score(F.col("text"), fit(docs, labels)).alias("score")).collect()}
    assert np.mean([(got[i] > 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert 0 <= got[9001] == got[9002] <= 1
    nothing = fit(docs.limit(0), labels)
    assert docs.select(score(F.col("text"), nothing).alias("s")).where("s = 0.5").count() == docs.count()

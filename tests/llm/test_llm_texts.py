"""Byte-pair encoding, periodic runs and the filter audit against plain computations on small made-up rows."""

import hashlib
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import byte_pairs, filter_audit, jobs, periodic

ODD = [None, "", " ", "  two  spaces ", "ﬁ İ. Σς é 中文", "<|endoftext|>the<|startoftext|> end", "a\x00b", "word " * 3000, "x" * 5000]


def documents(spark, texts):
    rows = [(i, t, ("en", "de", None, "")[i % 4], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library_and_decodes(spark, name):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("aaabcdefgit'heri nés\n", k=rng.randint(1, 60))) for _ in range(2000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    encoded = documents(spark, texts).select("doc_id", byte_pairs.encode(F.col("text"), definition).alias("code"))
    for row in encoded.withColumn("back", byte_pairs.decode(F.col("code"), definition)).collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.code, "<u4").tolist() == want
        assert row.back == library.decode(want, skip_special_tokens=False)
    assert encoded.limit(0).count() == 0


def test_merges_out_of_order_are_refused():
    vocab = {c + end: 2 * b + bool(end) for c, b in byte_pairs.byte_characters().items() for end in ("", "</w>")}
    model = {"vocab": vocab | {"ab": 600, "abc": 601}, "merges": ["ab c", "a b"], "end_of_word_suffix": "</w>"}
    with pytest.raises(ValueError):
        byte_pairs.PairTrie(model)


def plain_runs(words):
    """All maximal runs by extending every repeat of every period."""
    out, n = [], len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if j > i and len(run) >= max(6, 4 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                out.append((i, len(run), p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_a_plain_search(spark):
    rng, texts = random.Random(2), list(ODD)
    for _ in range(1500):
        words = []
        for _ in range(rng.randint(0, 5)):
            unit = rng.choices("abc", k=rng.randint(1, 4))
            words += unit * rng.randint(1, 9) + unit[:rng.randint(0, 3)] + rng.choices("abcdef", k=rng.randint(0, 4))
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    docs = documents(spark, texts)
    found = {r.doc_id: r.f for r in docs.select("doc_id", periodic.periodic_runs(F.col("text")).alias("f")).collect()}
    digests = {r.doc_id: r for r in jobs.run_digests(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == want
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert found[i].collapsed == kept
        row = digests[i]
        top = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(want), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if want else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in want)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert jobs.run_digests(docs.limit(0)).count() == 0


def test_filter_orders_equal_a_replay_of_every_order(spark, tmp_path):
    rng = random.Random(3)
    pool = [None, "", "UPPER CASE", "one # sign", "plain few words", " ".join(f"w{i}" for i in range(120)), "same " * 150,
            " ".join(f"W{i} & x" for i in range(90))]
    texts = [rng.choice(pool) for _ in range(90)] + [f"text {i} " * rng.randint(1, 90) for i in range(40)]
    docs = documents(spark, texts)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 130, 2)] + [(None, 1, 1), (0, 0, 0)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))

    fails, seen = {}, set()
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": text in seen}.items() if bad}
        seen.add(text)
    want, shares = {}, {}
    for part in ("en", "de", ""):
        ids = [i for i in fails if (("en", "de", None, "")[i % 4] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in ids) - len(gone)
                left -= gone
                want[part, order, step] = (len(left), len(gone), redundant, sum(fails[i] == {name} for i in ids),
                                           len(gone & good), len(gone & toxic))
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    rows = jobs.filter_orders(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in rows} == want and len(rows) == len(want)
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_audit_of_no_rows_and_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None), (None, "")], "doc_id long, text string")
    counts = filter_audit.failure_counts(filter_audit.failures(rows, "text", [], F.lit("all")), 0)
    assert {r.failed: r.docs for r in counts.collect()} == {0: 2, 1: 3}
    assert filter_audit.order_report(counts.where("false"), "AB").count() == 0

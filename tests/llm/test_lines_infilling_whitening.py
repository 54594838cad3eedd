"""Line dedup, fill-in-middle and whitening against plain single-machine versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import graph, infilling, lines, whitening

BLANKS = " \t\n\x0b\x0c\r"
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made up for the test: menus, copies, blank lines, multibyte characters and marks.
TEXTS = [
    (1, "Home | About us | Contact\nA first story.\n\nSubscribe to our letter"),
    (2, "  HOME | about us | contact\t\nAnother story\r\nsubscribe to our letter\n"),
    (3, "Home | About us | Contact"),
    (4, None), (5, ""), (6, "\n\n"), (7, " \t "), (8, "short\nshort"), (9, "short"),
    (10, "ÜBER UNS Öffnung\nzehn 😀 Zeichen\nÜBER uns Öffnung"), (11, "ÜBER uns öffnung\nÜber UNS Öffnung"),
    (12, "a <P> mark inside a text that is long enough"), (13, "x" * 200_000 + " 漢字" * 5_000),
    (14, "one\ntwenty times the same\ntwenty times the same"), (None, "Home | About us | Contact\nmine"),
    (15, "漢字 ascii é 😀😀  end \n"),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "other", 1) for i, t in TEXTS],
                                 "doc_id long, text string, n_lines string, key int")


def _lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def kept_lines(rows: list[tuple[int | None, str | None]]) -> dict:
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(BLANKS))].add(doc)
    out = {}
    for doc, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if len(key := _lower(line.strip(BLANKS))) < 10
                or len(holders[key]) < 2 or doc == min(d for d in holders[key] if d is not None)]
        out[doc] = ("\n".join(kept), len(every), len(every) - len(kept))
    return out


def test_line_dedup_equals_brute_force(texts):
    got = {r[0]: tuple(r)[1:] for r in lines.drop_repeated_lines(texts).collect()}
    assert got == kept_lines(TEXTS)
    assert got[3] == ("", 1, 1) and got[14][2] == 0


def test_line_dedup_of_the_tables(spark, sf_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet")
            .select("doc_id", "text").collect()]
    want = {doc: (n, dropped, hashlib.sha256(text.encode()).hexdigest())
            for doc, (text, n, dropped) in kept_lines(rows).items()}
    assert {r[0]: tuple(r)[1:] for r in lines.line_dedup_job(spark, sf_dir).collect()} == want
    assert any(dropped for _, dropped, _ in want.values())


def test_line_dedup_looks_up_frequent_and_joins_rare_lines(spark, texts, monkeypatch):
    monkeypatch.setattr(graph, "FREQUENT_KEYS", 4)
    assert {r[0]: tuple(r)[1:] for r in lines.drop_repeated_lines(texts).collect()} == kept_lines(TEXTS)


def test_line_dedup_of_repeated_rows_and_nothing(spark, texts):
    twice = lines.drop_repeated_lines(texts.union(texts))
    once = lines.drop_repeated_lines(texts)
    assert twice.exceptAll(once.union(once)).isEmpty() and twice.count() == 2 * once.count()
    assert lines.drop_repeated_lines(texts.limit(0)).count() == 0


def test_exception_index_converts_both_ways():
    text = "aé漢😀 b́😀c"
    index = infilling.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    for chars in range(len(text) + 1):
        at = len(text[:chars].encode())
        assert index.to_bytes(chars) == at and index.to_chars(at) == chars


@pytest.mark.parametrize("unit", ["token", "char"])
def test_infilling_equals_plain_version_and_restores(texts, unit):
    made = infilling.fill_in_middle(texts, unit=unit)
    got = {r["doc_id"]: r for r in made.withColumn(
        "restored", infilling.restore(F.col("text"), F.col("form"))).collect()}
    assert len(got) == len(TEXTS)
    for doc, text in TEXTS:
        text, row = text or "", got[doc]
        digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        units = TOKEN.findall(text) if unit == "token" else list(text)
        a, b = sorted(v % (len(units) + 1) for v in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or "<P>" in text or h[2] % 100 >= 50:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n"], row["restored"]) == (len(units), text)
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["text"]) == want


def test_infilling_all_texts_takes_every_form(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    made = infilling.fill_in_middle(docs, infill_percent=100)
    assert {r[0] for r in made.select("form").distinct().collect()} == {"psm", "spm"}
    digests = infilling.fill_in_middle_job(spark, sf_dir).join(docs, "doc_id")
    assert digests.where(F.col("restored_sha256") != F.sha2("text", 256)).isEmpty()
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def _whitened(frame) -> dict:
    return {r["vec_id"]: r for r in frame.collect()}


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 5
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), 1) for i in range(400)]  # one vector, many times
    odd = [(2000, None), (2001, [None] * 12), (2002, [float("nan")] + [0.0] * 11),
           (2003, [float("inf")] + [0.0] * 11), (2004, []), (2005, [1.0, 2.0])]
    frame = spark.createDataFrame(rows + [(i, v, 1) for i, v in odd],
                                  "vec_id long, embedding array<double>, n int")
    x = frame.select("vec_id", "n", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("x"))
    got = _whitened(whitening.whiten(x, components=8))
    assert set(got) == {r[0] for r in rows}

    whole = np.floor(64 * vectors) + 1_000_000
    covariance = np.cov(np.unique(whole, axis=0), rowvar=False, bias=True)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:8], axes[:, ::-1][:, :8]
    want = (whole - np.unique(whole, axis=0).mean(axis=0)) @ axes / np.sqrt(variance)
    ours = np.array([got[i]["whitened"] for i in range(300)])
    np.testing.assert_allclose(np.abs(ours), np.abs(want), rtol=1e-6, atol=1e-6)
    np.testing.assert_allclose(got[0]["explained"], variance / np.trace(covariance), rtol=1e-9)
    sums = [sum(int(v) for v in col) for col in whole.T]
    assert got[7]["n"] == 300 and got[7]["identity_error"] < 1e-9
    assert int(got[7]["deviation"]) == sum((300 * int(v) - s) ** 2 for v, s in zip(whole[7], sums))
    assert got[1000]["whitened"] == pytest.approx(got[0]["whitened"])


def test_whitening_stays_exact_for_huge_values_and_flat_data(spark):
    big = 2 ** 44
    rows = [(i, [big + i, -big, 7 * i]) for i in range(5)]
    got = _whitened(whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")))
    assert len(got[0]["whitened"]) == 1  # all on one line
    assert [int(got[i]["deviation"]) for i in range(5)] == [25 * 50 * (i - 2) ** 2 for i in range(5)]
    spread = [(0, [big, 0]), (1, [-big, 0])]
    far = _whitened(whitening.whiten(spark.createDataFrame(spread, "vec_id long, x array<long>")))
    assert int(far[0]["deviation"]) == 4 * big ** 2
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    assert [r["whitened"] for r in whitening.whiten(same).collect()] == [[], []]
    assert whitening.whiten(same.limit(0)).count() == 0


def test_every_embedding_has_16_components(spark, data_root):
    rows = whitening.embedding_whitening_job(spark, f"{data_root}/odd")
    usable = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").where("embedding is not null")
    assert rows.count() == 16 * usable.count()
    assert rows.agg(F.max("identity_error")).first()[0] < 1e-9

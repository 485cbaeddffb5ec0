"""Tokens, secrets, packing, fingerprints, licences and addresses on small rows."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsmith.llm import fingerprints, licenses, neighbours, packing, redirects, secrets, unigram, vocabulary

ODD = [None, "", " ", "a", "  two  spaces ", "\n\n x\ty\r\n", "é" * 300, "ab" * 3000, "日本語 🎉🎉 x", "x" + " " * 50, "end <|endoftext|> mark", "▁ x".replace("▁", "_")]


@pytest.fixture(scope="module")
def texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return ODD + [r.text for r in docs.select("text").collect()]


def test_word_ids_equal_the_tokenizer(texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = vocabulary.WordIds(vocabulary.byte_pairs(), limit=500)
    for text in filter(None, texts):
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip_and_count(texts):
    v = unigram.load()
    words, counts = unigram.WordPieces(v, limit=500), unigram.PieceCounts(v, limit=2000)
    for text in filter(None, texts):
        ids = words.of(text).tolist()
        assert unigram.decode(ids, v) == text
        assert counts.of(text) == len(ids)
        parts = iter([unigram.SPACE + text[:7].replace(" ", unigram.SPACE), text[7:].replace(" ", unigram.SPACE)])
        assert [i for part in unigram.stream(parts, v) for i in part] == ids


def test_stream_finds_the_best_total():
    v = unigram.load()
    for text in ["▁transmission", "▁zzzqé", "▁aaaaaaaaaaaa"]:
        best = [0.0]
        for end in range(1, len(text) + 1):
            ways = [best[s] + v.pieces[text[s:end]][0] for s in range(end) if v.pieces.get(text[s:end])]
            best.append(max(ways + [best[-1] + v.unknown] * (not v.pieces.get(text[end - 1]))))
        ids = [i for part in unigram.stream(iter(text), v) for i in part]
        score = {i: s for s, i in filter(None, v.pieces.values())}
        spelled = sum(len(c.encode()) > 0 and not v.pieces.get(c) for c in text)
        assert sum(score.get(i, 0.0) for i in ids) + spelled * v.unknown == best[-1]


# the credentials below are made up for these tests
SECRETS = [
    ("API_KEY: 'abcdef'", [("assign", 0, 16)]),
    ("token=a secret:token:abcdef", []),
    ("x AKIA" + "A1" * 8 + " y", [("access", 2, 22)]),
    ("AKIA" + "A1" * 7, []),
    ("é " + "0123456789abcdef" * 2, [("hex", 2, 34)]),
    ("key Zq8Xw3Lk0Vb7Rt5Np2Jd9Hf4 end", [("random", 4, 28)]),
    ("123e4567-e89b-12d3-a456-426614174000", []),
    ("internationalization_of_configuration_2024", []),
    ("/services/webhooks/incoming/notifications/organization/history/Zq8Xw3Lk0Vb7Rt5Np2Jd9Hf4", [("random", 63, 87)]),
    ("key qzxwvkjhgfpbtdmrclnsyqxzvkwjhpgf end", [("random", 4, 36)]),
    ("AKIA" + "A1" * 8 + "/Zq8Xw3Lk0Vb7Rt5Np2Jd9Hf4", [("access", 0, 20), ("random", 20, 45)]),
    ("/services/webhooks/incoming/notifications/organization/history/Zq8Xw3Lk0Vb/7Rt5Np2Jd9Hf4", [("random", 63, 88)]),
    ("Donaudampfschifffahrtsgesellschaft ACGTTGCAACGGTTACGATCCGATAC", []),
]


def test_secrets(spark):
    rows = [(i, t) for i, (t, _) in enumerate(SECRETS)] + [(98, None), (99, "")]
    found = spark.createDataFrame(rows, "id int, text string").select("id", "text", secrets.secrets(F.col("text")).alias("s"), secrets.redacted(F.col("text")).alias("clean")).collect()
    for row in found:
        want = SECRETS[row.id][1] if row.id < 98 else []
        assert [(s.kind, s.start, s.end) for s in row.s] == want
        if not want:
            assert row.clean == row.text
        for kind, start, end in want:
            assert f"[{kind}]" in row.clean and row.text[start:end] not in row.clean


def test_packing(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, None), (None, "x")], "doc_id long, text string")
    rows = packing.pack(docs, packing.PackingSettings(size=256, part=40)).toPandas()
    words = vocabulary.WordIds(vocabulary.byte_pairs())
    for i, text in enumerate(texts[1:], 1):
        ids, at = words.of(text or "") + bytes(4), 0
        for p in rows[rows["doc_id"] == i].sort_values("piece").itertuples():
            assert p.start == at and (p.length == 256 or p.piece == 0)
            assert p.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(ids)
    for _, inside in rows.sort_values("offset").groupby("sequence_id"):
        assert inside["offset"].tolist() == [0, *np.cumsum(inside["length"])[:-1]]
        assert inside["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 256 + 1
    assert packing.pack(docs.limit(0)).count() == 0


def test_bound_and_best_fit():
    lengths = np.array([6, 6, 6, 5, 5, 4, 4, 3, 2, 1])
    bins = packing.best_fit(lengths, 10)
    assert np.bincount(bins, lengths).max() <= 10
    assert packing.bound(lengths, 10) == bins.max() + 1 == 5
    assert packing.bound(np.full(7, 6), 10) == 7  # more than the total length alone says


def test_fingerprints(spark):
    docs = [(1, "a b c d " * 20), (5, "w x y z " * 20), (2, "A  b c d " * 20), (9, None), (10, ""), (12, "é" * 7)]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(spark.createDataFrame(docs, "doc_id long, text string"), fingerprints.FingerprintSettings(block=2)).collect()}
    ids = sorted(rows)
    texts = {i: t or "" for i, t in docs}
    import hashlib

    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[: len(text) - half] + texts[after][:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1
    assert rows[2].near_next == 0 and 0.2 < rows[2].near_edited < 0.95
    assert rows[9].near_next == 1 and rows[9].fingerprint == "" and rows[10].near_next == 0


def test_licenses(spark):
    docs = [(1, "x\nlicensed under the APACHE license version 2.0!\ny"), (2, "Released under the MIT License"), (3, None), (4, "the license of the word"), (5, "")]
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = licenses.scan(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()
    assert sorted((r.doc_id, r.line, r.license, r.dice) for r in found) == [(1, 2, "Apache-2.0", 1.0), (2, 1, "MIT", 1.0)]


def test_license_passages(spark):
    """Wrapped, inside a paragraph, twice in a row with a change, and whole conditions."""
    texts = dict(licenses.NOTICES[::-1])
    mit = [t for k, t in licenses.NOTICES if k == "MIT"][-1]
    bsd = [t for k, t in licenses.NOTICES if k == "BSD-3-Clause"][-1].replace("the copyright holder", "Example Inc.")
    gpl = "This program is free software: " + texts["GPL-3.0-or-later"] + " It comes without any warranty."
    wrapped = "\n * ".join(" ".join(mit.split()[i : i + 9]) for i in range(0, len(mit.split()), 9))
    docs = [
        (1, "a\n\nThis work is\nlicensed under the GNU General\nPublic License,\nversion 3."),
        (2, "word " * 300 + "Released under the MIT License. " + "word " * 300),
        (3, "Copyright\n\n * " + wrapped), (4, "x\n" + bsd), (5, gpl), (6, "Released under the MIT License.\n" * 3), (7, "the software and the license of the work " * 50),
    ]
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    found = licenses.scan(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (1, 3, "GPL-3.0-only"), (2, 1, "MIT"), (3, 3, "MIT"), (4, 2, "BSD-3-Clause"), (5, 1, "GPL-3.0-or-later"), (6, 1, "MIT"), (6, 2, "MIT"), (6, 3, "MIT"),
    ]


def test_addresses(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://A.Example.net/en/1?x", None), (2, "http://a.example.net/de/1", ""), (3, "https://b.net", None), (4, None, None), (5, "b.net/x", None),
        (6, "http://copy.org/1", link("http://a.example.net/de/1")), (7, "http://copy.org/2", '<meta http-equiv="refresh" content="0; url=/1">'),
        (8, "http://other.org/1", link("http://a.example.net/en/1")), (9, "http://other.org/1", link("http://a.example.net/de/1")), (10, "http://free.org/z", None),
        (11, "http://q.org/1", link("//r.net/1")), (12, "http://r.net/1", None),
    ]
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    rows = {r.page_id: r for r in redirects.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert (rows[2].rule, rows[2].verdict) == ("net/", "block")
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in (3, 4, 5)] == [("b.net", "", None), ("", "", None), ("", "", None)]
    # 6 and 7 lead to 2, which other.org also calls canonical beside an allowed page
    assert {rows[i].verdict for i in (6, 7, 8, 9, 10)} == {"allow"}
    assert (rows[11].rule, rows[11].verdict) == (None, "block")


def test_relative_links_start_from_the_folder(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "http://a.org/dir/p1", link("p2")), (2, "http://a.org/dir/p3?x", link("../up/./p4?y=../z")), (3, "http://b.org", link("p5")), (4, "http://c.org/d/", link("../../../p6"))]
    rows = redirects.links_of(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(r.b for r in rows) == ["a.org/dir/p2", "a.org/up/p4?y=../z", "b.org/p5", "c.org/p6"]


def test_long_words_are_not_remembered():
    words = vocabulary.WordIds(vocabulary.byte_pairs())
    text = "x " + "中文字符abc" * 50 + " y"
    assert words.of(text) == np.array(words.encoding.encode_ordinary(text), "<u4").tobytes() and list(words) == ["y"]


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (3, [1.0, 0.5]), (4, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 1"), neighbours.NeighbourSettings(k=3)).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 2), (2, 3), (3, 4)]


def test_addresses_with_queries(spark):
    """Pages that differ in their query are no aliases, nor are pages without an address."""
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://a.org/index.php?id=1", link("http://bad.net/1")), (2, "http://a.org/index.php?id=2", link("http://good.org/2")), (3, "http://good.org/2", None),
        (4, None, link("http://bad.net/1")), (5, "no address", link("http://good.org/3")), (6, "http://good.org/3", None),
        (7, "http://a.org/index.php?utm_source=x&id=1", None), (8, "http://a.org/index.php?id=3&x=1", link("?id=1&amp;fbclid=2")),
    ]
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    rows = redirects.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {1, 7, 8} and len(rows) == len(pages)


def test_the_sign_for_a_space_survives(spark):
    texts = ["a▁b ▁ c▁", "▁", "", None, "plain text"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r.doc_id: r.n for r in rows.select("doc_id", unigram.piece_count(F.col("text")).alias("n")).collect()}
    for most in (1, 1 << 20):
        got = unigram.encoded(rows, most=most)
        assert {r.doc_id: len(r.ids) for r in got.collect()} == counts and got.where("exact").count() == len(texts)
        back = got.select("doc_id", unigram.decoded(F.col("ids")).alias("text")).collect()
        assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(texts)}
    assert unigram.encoded(rows.limit(0)).count() == 0


def test_unspaced_text_is_counted_as_encoded():
    v = unigram.load()
    text = "中文字符abcthe" * 3000
    words = unigram.WordPieces(v)
    assert unigram.PieceCounts(v).of(text) == len(words.of(text))
    assert not words  # long words are not remembered


def test_dates_paths_and_versions_are_no_secrets():
    encoding = vocabulary.byte_pairs()
    ordinary = ["backup_2024-01-01T00-00-00Z", "/de/2024/05/01/a-b-c-d-1-2-3", "v1-2-3-rc4-linux-x86_64", "IMG_20240501_103022_HDR"]
    assert [secrets.find(text, encoding, 1.9) for text in ordinary] == [[]] * 4
    # keys made up for this test
    for key in ("q7Zx9LpV2mKc8RtW4nBd6YhJ", "hT5+vR8qK2/mX9zL4wPc7NbY6dFg3sJ", "Zk3wQ8vX1rT6_yB9mN4cL7pD2-hF5jG0s"):
        found = secrets.find(f"see {key} there", encoding, 1.9)
        assert [(kind, end - start >= 20) for start, end, kind in found] == [("random", True)]

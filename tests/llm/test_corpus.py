"""Corpus operators against plain-Python versions, on small invented texts with odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martworks.llm import (contamination, licences, pieces, prefix_bpe, quality_rules, resampling,
                           token_records, toxicity, url_rules, web_archive)

RANDOM = random.Random(5)
WORDS = [a + b for a in "ba ke lo mi nu so te".split() for b in "ran dil mok ves".split()]


def prose(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


BASE = prose(80)
ODD = [None, "", " \n\t", "One", "two words", "É ß Σ don't  it's\n\n12 ½ <|endoftext|> x", BASE, BASE, BASE.upper(),
       BASE.replace("baran", "kevesx", 1), BASE + " " + prose(6), prose(3000), "a b c " * 40 + "\n" + "a b c " * 40, "*** $$$ | " * 60]


def documents(spark, texts=ODD):
    """Texts with ids from 0 and columns whose names also occur inside the operators."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, component long, measures int").repartition(3)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_records_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_records.write_token_records(documents(spark), path, f"file://{tmp_path}/r", end_id=2)
    index = token_records.read_index(spark, f"file://{tmp_path}/r")
    found = by_id(token_records.read_token_records(index.orderBy("length"), f"file://{tmp_path}/r"))
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_damaged_record_is_noticed():
    record = token_records.frame(7, np.array([1, 70_000], np.uint32))
    assert token_records.unframe(record)[1].tolist() == [1, 70_000]
    for at in (0, 9, 20, len(record) - 1):
        with pytest.raises(ValueError):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])
    assert token_records.masked(b"x") != zlib.crc32(b"x").to_bytes(4, "little")


def test_prefix_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    signs = ["'", "'s", "'re", " ", "  ", "\n", "a", "The", "we'll", "É", "ΑΣ ", "İ", "12", "½", "!", "中文", "😀", "\xa0",
             "<|endoftext|>", "hello", "a" * 30]
    texts = ODD + ["".join(RANDOM.choices(signs, k=RANDOM.randint(0, 20))) for _ in range(300)]
    for i, row in by_id(prefix_bpe.encode_documents(documents(spark, texts), path)).items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False)), texts[i]


def test_piece_table_survives_a_restart():
    table = pieces.PieceTable(lambda found: [[len(p), ord(p[0])] for p in found], limit=3)
    once = pieces.encode_texts(["ab cd ef gh", "ab"], table, True)
    again = pieces.encode_texts(["ab cd ef gh", "ab"], table, True)
    assert once[0].tolist() == again[0].tolist() and once[1].tolist() == [0, 8, 10]


def test_quality_measures_and_policies(spark):
    docs = documents(spark)
    found = by_id(quality_rules.ledger(docs))
    for i, text in enumerate(ODD):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = collections.Counter(tuple(own[k : k + 3]) for k in range(len(own) - 2))
        covered = {k + j for k in range(len(own) - 2) if grams[tuple(own[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words, found[i].n_dup_lines) == (
            len(own), sum(map(len, own)), len(covered), len(lines) - len(set(lines)))
        assert bool(found[i].failures & 1) == (len(own) < 50)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.failures == 0} == {6, 7, 8, 9, 10, 11}
    report = {(r.version, r.rule): (r.failed, r.only) for r in quality_rules.ablation(quality_rules.ledger(docs)).collect()}
    assert report["base", "few_words"] == (6, 6)


def groups_by_hand(texts):
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    top = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and top[i] != top[j]:
                a, b = sorted((top[i], top[j]))
                top = [a if t == b else t for t in top]
    return {i: (len(s), top[i]) for i, s in enumerate(sets)}


def test_toxicity_finds_disguised_words(spark):
    # made-up insult and labels, for the test only
    texts = [prose(60) + (" you vekrun " + prose(20) if i % 4 == 0 else "") for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    texts[100], texts[104] = BASE + " v3krun", BASE + " v e k r u n"
    scores = by_id(toxicity.score_toxicity(documents(spark, texts + [None, ""]), labels))
    assert all((scores[i].score >= 0.3) == (i % 4 == 0) for i in range(100, 120))
    assert scores[120].score == scores[121].score < 0.3


def test_rare_insult_counts_among_many_toxic_texts(spark):
    # the insults are made up for the test; zorgolin stands in 5 of 200 toxic texts
    texts = [prose(8) + (" zorgolin" if i < 20 else " vumpatz") * (i % 4 == 0) for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scores = by_id(toxicity.score_toxicity(documents(spark, texts + [prose(8) + " zorgolin", prose(8)]), labels))
    assert scores[800].score > 0.5 > 0.3 > scores[801].score


def test_licence_phrases(spark):
    texts = ODD + ["x CC-BY 4 General Public\nLicense all rights all Rights reserved", "Released under the MIT License. cc by",
                   "general public", "license"]
    phrases = {tuple(p.split()): label for label, p, _ in licences.PHRASES}
    for i, row in by_id(licences.scan_licences(documents(spark, texts))).items():
        own = words(texts[i], ALNUM)
        places = sorted((k, v) for k in range(len(own)) for p, v in phrases.items() if tuple(own[k : k + len(p)]) == p)
        assert row.n_words == len(own)
        assert [(n.word, n.label) for n in row.notices if n.label in phrases.values()] == places
        assert ("mit" in {n.label for n in row.notices}) == (i == len(ODD) + 1)


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.example.NET/en/x?y", "https://example.net/de", "http://x.org/fr/", "http://xorg/fr/",
            "http://a.example.com/de/?q", "http://free-bets.example.org/en", "http://notexample.com/de/", "http://b.net", "http://b.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_rules.judge_urls(pages, url_rules.rule_table(spark)), "page_id")
    assert [found[i].rule for i in range(len(urls))] == [
        None, None, None, "example.net/en/", "net/", "org/fr/", None, "example.com/de/", None, None, None, None]
    assert found[8].verdict == "block" and found[0].verdict == "allow" and (found[3].host, found[3].path) == ("a.example.net", "/en/x")


def test_unwanted_hosts_by_category(spark):
    # made-up hosts
    blocked = ["http://best-pharmacy.example/x", "http://ads.shop.example", "https://a.poker-room.example:80/", "http://x.porn", "http://Spam.example/"]
    allowed = ["http://pillsbury.example/", "http://shop.example/ads/poker", "http://essex.example/", "http://roads.example/"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    found = by_id(url_rules.judge_urls(pages, url_rules.rule_table(spark)), "page_id")
    assert [found[i].verdict for i in range(9)] == ["block"] * 5 + ["allow"] * 4
    own = spark.createDataFrame([("shops", "Shop.example"), ("shops", None)], "category string, word string")
    found = by_id(url_rules.judge_urls(pages, url_rules.rule_table(spark, host_words=own)), "page_id")
    assert [i for i in range(9) if found[i].verdict == "block"] == [1, 6]


def test_contamination_spans(spark):
    item = prose(14)
    items = spark.createDataFrame([(1, item), (2, "only three words"), (3, None), (4, ""), (10, item)], "item_id long, text string")
    texts = ODD + [f"{prose(5)} {item.upper()}, {prose(5)}", "So: only three, words!", " ".join(item.split()[:9])]
    docs = documents(spark, texts)
    found = by_id(contamination.contamination(docs, items))
    n = len(ODD)
    assert [(found[i].spans, found[i].items) for i in (n, n + 1, n + 2)] == [([[5, 19]], ["1", "10"]), ([[1, 4]], ["2"]), ([], [])]
    assert all(not found[i].spans and found[i].n_words == len(words(ODD[i], ALNUM)) for i in range(n))
    assert contamination.drop_contaminated(docs, items).count() == len(texts) - 2


def test_resampling_prefers_target_like_texts(spark):
    texts = [prose(100) if i % 3 else "### " + " ### ".join(prose(50).split()) for i in range(150)] + [None, ""]
    target = spark.createDataFrame([(i,) for i in range(90) if i % 3], "doc_id long")
    found = by_id(resampling.resample(documents(spark, texts), target))
    assert all(found[i].kept for i in range(150) if i % 3)
    assert max(found[i].log_weight for i in range(0, 150, 3)) < min(found[i].log_weight for i in range(150) if i % 3)
    assert sum(r.kept for r in resampling.resample(documents(spark, texts), target, k=10).collect()) == 10


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>one</p>\r\n\r\nx", None, "", "<p>one</p>\r\n\r\nx", "é" * 5000, "<p>one</p>\r\n\r\nx"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    web_archive.write_archive(pages.repartition(2), f"file://{tmp_path}/w")
    found = {r.metadata.page_id: r for r in web_archive.read_archive(spark, f"file://{tmp_path}/w").collect()}
    assert [found[i].metadata.refers_to for i in range(6)] == [None, None, 1, 0, None, 0]
    for i, text in enumerate(html):
        body = (text or "").encode()
        assert found[i].response.payload_digest == web_archive.payload_digest(body)
        assert found[i].metadata.payload_bytes == len(body) and found[i].request.url == f"http://h/{i}"
        assert found[i].response.payload == (None if found[i].metadata.refers_to is not None else bytearray(body))

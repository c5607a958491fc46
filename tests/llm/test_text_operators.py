"""Corpus operators against brute force and exact round trips, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.llm import bpe, chat, decontamination, mixing, page_text, quality_model, quality_rules, secret_scan, simhash, warc

PROSE = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(40)) for i in range(12)]
TEXTS = [None, "", " \n\t", "one", *PROSE, PROSE[0], PROSE[1] + " tail", "a b c d e " * 3, "x y\nx y\nz", "é日本 😀 ###", "long " * 30_000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, print string, label int").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("false")


def test_statistics_equal_counting_by_hand(documents):
    for row in quality_rules.text_statistics(documents, "text", "doc_id").collect():
        text = TEXTS[row["doc_id"]] or ""
        words = text.split()
        windows = list(zip(*(words[k:] for k in range(5))))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert tuple(row[c] for c in quality_rules.STATISTICS[:5]) == expected


def test_rules_recognise_marked_texts_and_leave_the_rest(spark):
    good, bad = "plain words in a sentence of some length number", "many # signs # in # this # text # here # and # there"
    rows = [(i, f"{bad if i % 4 == 0 else good} {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(150)] + [(151, None)], "doc_id long, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(docs, labels).collect()}
    assert judged == {i: i % 4 != 0 for i in range(200)}
    assert quality_rules.judge_documents(docs.where("false"), labels).count() == 0


def test_near_duplicates_equal_comparing_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = [int(x) for x in draw.integers(-(2**63), 2**63, 60)]
    prints = set(base)
    for p in base[:30]:
        for _ in range(4):
            for bit in draw.choice(64, draw.integers(1, 5), replace=False).tolist():
                p ^= simhash._signed(1 << bit)
            prints.add(p)
    prints = sorted(prints)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                group[max(root(a), root(b))] = min(root(a), root(b))
    links = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 3)
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)).bit_count() <= 3 for r in links.collect())
    found = {r["node"]: r["component"] for r in simhash.connected_components(links, "a", "b").collect()}
    assert {p: found.get(p, p) for p in prints} == {p: root(p) for p in prints}


def test_copies_and_wordless_texts_share_a_group(documents, nothing):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents).collect()}
    assert len(found) == len(TEXTS)
    assert [found[i] for i in range(3)] == [0, 0, 0]
    assert found[TEXTS.index(PROSE[0], 5)] == TEXTS.index(PROSE[0])
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(found.values()))
    assert simhash.near_duplicates(nothing).count() == 0


def test_matches_equal_searching_every_window(spark, documents, nothing):
    items = [("1", " ".join(PROSE[0].upper().split()[5:30])), ("2", "x, Y"), ("3", None), ("4", PROSE[3] + " unseen"), ("5", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    for block in (32_000_000, 100):
        for row in decontamination.benchmark_overlap(documents, benchmark, block_bytes=block).collect():
            own, hit, of = words(row["text"]), set(), set()
            for item, text in items:
                told = words(text)
                for w in {tuple(told[i : i + 13]) for i in range(max(1, len(told) - 12))} if told else ():
                    for i in range(len(own) - len(w) + 1) if len(own) < 1000 else ():
                        if tuple(own[i : i + len(w)]) == w:
                            hit.update(range(i, i + len(w)))
                            of.add(item)
            found = row["overlap"]
            assert (found["n_words"], found["n_hit"], {m["item_id"] for m in found["matches"]}) == (len(own), len(hit), of)
            assert found["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert decontamination.benchmark_overlap(nothing, benchmark).count() == 0
    assert decontamination.benchmark_overlap(documents, benchmark.where("false")).where("overlap.contaminated").count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns full of the template's own marks.
    rows = [
        (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "\\\\</turn>\n</turn>\n### x: "), (1, 1, "assistant", "\\\\</turn>\n</turn>\n### x: "),
        (2, None, None, None), (2, 3, "a: b\n%", "é😀\\"), (None, 1, "assistant", ""),
    ]
    schema = "conv_id long, turn int, role string, text string"
    formatted = chat.format_conversations(spark.createDataFrame(rows, schema))
    found = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    for conversation in (1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conversation]
        learned = "".join(t for r, t in turns if r == "assistant")
        row = found[conversation]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(learned))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    plain = chat.format_conversations(spark.createDataFrame([(1, 0, "user", "# hi \\ there")], schema)).first()["formatted"]
    assert plain == "### user: # hi \\ there\n</turn>\n"


def test_token_ids_equal_the_tokenizers_library(spark, documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["<|endoftext|>a<|endoftext|>", "it's  \r\n\x1c\x85 x", "aaaaaaaaa" * 9, "²Ⅷ٣ ´´", "  lead", "trail  "]
    texts = documents.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    codec = bpe.Codec(spark)
    for row in texts.withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids"))).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_archive_gives_back_every_payload(spark):
    tricky = "é" * 200 + "WARC/1.1\r\nWARC/1.1\r\n\r\n\r\n" + "z" * 900 + "\r\n"
    rows = [(1, "http://a b\n", tricky, 0), (2, None, None, 0), (3, "u", tricky, 0), (4, "u", "\r\n\r\n", 0), (5, "u", "WARC/1.", 0), (6, "u", "WARC/1.", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    for chunk_chars in (100, 1 << 20):
        for row in warc.archive_round_trip(pages, chunk_chars=chunk_chars).collect():
            data = (rows[row["page_id"] - 1][2] or "").encode()
            assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
            assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if row["page_id"] == 3 else ("response", None))
    assert warc.archive_round_trip(pages.where("false")).count() == 0


def test_word_scores_equal_counting_and_the_model_prefers_known_texts(documents, nothing):
    learned = F.col("doc_id") % 5 != 2
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, t in tokens.items() if i % 5 != 2 for w in t)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in mixing.score_texts(documents, learned).collect()}
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        row = rows[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert rows[4]["bits_per_byte"] < rows[TEXTS.index("é日本 😀 ###")]["bits_per_byte"]
    assert mixing.score_texts(nothing, learned).count() == 0


def test_scores_do_not_depend_on_how_many_words_tasks_hold(documents, monkeypatch):
    learned = F.col("doc_id") % 5 != 2
    scores = lambda: [r["score"] for r in mixing.score_texts(documents, learned).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(mixing, "MAX_SHARED_WORDS", 3)
    assert np.allclose(scores(), whole, rtol=1e-6)


def test_what_every_task_holds_does_not_grow_with_the_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SHARED_WORDS", 3)
    held = []
    for n in (50, 500):
        documents = spark.createDataFrame([(f"word{i:04d}",) for i in range(n)], "text string")
        held.append([len(codes) for codes, _ in mixing._model(mixing.count_words(documents))["tables"]][-1])
    assert held[0] == held[1]


def test_contexts_stay_apart_however_many_there_are():
    words = [f"{a:x}{b:x}{'zq'[(a + b) % 2]}".encode() for a in range(256) for b in range(256)]
    codes, n = np.unique(mixing._codes(words, 6), return_counts=True)
    table = mixing._opinions(codes, n)
    last = lambda end: mixing._said(table, mixing._codes([b"a1b2" + end], 6))[4]
    assert (last(b"z") > 0).all() != (last(b"q") > 0).all()


def test_spelling_learns_from_word_to_word():
    words = [b"abcab", b"bcabc", b"cabca"]
    tables = [mixing._opinions(*np.unique(mixing._codes(words * 9, k), return_counts=True)) for k in mixing.ORDERS]
    first, after = mixing.spell(tables, words, [np.array([0]), np.array([1, 2, 0])])[[0, 3]]
    assert after > first


def test_every_word_of_a_text_is_spelled_where_it_stands(spark):
    # Made-up texts of one frequent word: each repeat is predicted with the weights learned so far.
    documents = spark.createDataFrame([(i, "word " * (i + 1)) for i in range(60)], "doc_id long, text string")
    rows = mixing.score_texts(documents, F.lit(True)).orderBy("doc_id").collect()
    model = mixing._model(mixing.count_words(documents))
    words = [b"word", mixing.END]
    for n in (1, 2, 60):
        spelled = mixing.spell(model["tables"], words, [np.array([0] * n + [1])])
        assert math.isclose(rows[n - 1]["score"], spelled.sum() / math.log(10), rel_tol=1e-6)
        assert len(set(spelled[:n])) == n


PAGE = """<html><head><title>t</title></head><body><div id="cookie-notice">We use cookies</div><header>Site {i}</header>
<ul class="menu"><li>Home</ul><{tag} class="{name}"><h1>Title {i} &amp; more</h1><p>One <b>t</b>wo<br>three {i}<form>send</form>
<div class="ad-slot">buy</div><ul><li>a<li>b</ul><p>1 < 2</p><div class="comments"><p>nice!</p></div></{tag}><aside>side</aside>
<div>All rights kept</div><script>var x = "</p>";</script><footer>end</footer>"""


def test_articles_are_taken_out_of_their_template(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(i=i, tag="article", name=""), 0) for i in range(5)]
    rows += [(10 + i, f"https://b.example/{i}", PAGE.format(i=10 + i, tag="div", name="x"), 0) for i in range(5)]
    rows += [(20, None, None, 0), (21, "u", "", 0), (22, "u", "just text &am", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    for i in range(5):
        assert found[i] == f"Title {i} & more\nOne two three {i}\na\nb\n1 < 2"
        assert found[10 + i].startswith(f"Title {10 + i} & more\nOne two three {10 + i}") and "All rights" not in found[10 + i]
    assert (found[20], found[21], found[22]) == ("", "", "just text &am")


def test_names_of_wrappers_and_article_parts_lose_no_text():
    """Made-up pages."""
    body = '<article><p>Story</p><div class="{}"><p>Part</p></div></article>'
    for wrapper in ("site has-sidebar", "no-sidebar", "sidebar", "widget"):
        assert page_text.main_text(f'<div class="{wrapper}">{body.format("x")}</div>', {}) == "Story\nPart"
    assert page_text.main_text(f"<form>{body.format('x')}</form>", {}) == "Story\nPart"
    for name in ("recipe-menu", "social-history"):
        assert page_text.main_text(body.format(name), {}) == "Story\nPart"
    for name in ("ad-slot", "share-buttons", "x comments"):
        assert page_text.main_text(body.format(name), {}) == "Story"
    teaser = '<div class="related"><article>Teaser</article></div>'
    assert page_text.main_text(f"<main><p>Story</p>{teaser}</main>", {}) == "Story"


def test_text_that_all_stories_share_stays(spark):
    """Made-up pages without an article element: stories with one closing paragraph, and copies of one page."""
    page = '<body><div class="x"><p>Town paper</p></div><div class="y"><p>Story {i}</p><p>Thanks for reading.</p></div><div class="z">Since 1901</div></body>'
    rows = [(i, f"http://a.example/{i}", page.format(i=i), "own") for i in range(4)]
    rows += [(10 + i, f"http://copies.example/{i}", "<body><p>Only story</p></body>", "own") for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _host string")
    found = {r["page_id"]: (r["text"], r["_host"]) for r in page_text.extract_main_text(pages).collect()}
    assert found == {i: (f"Story {i}\nThanks for reading.", "own") for i in range(4)} | {10 + i: ("Only story", "own") for i in range(3)}
    assert page_text.main_text(page.format(i=1), {}) == "Town paper\nStory 1\nThanks for reading.\nSince 1901"
    assert page_text.extract_main_text(pages.where("false")).count() == 0


def test_classes_must_keep_their_order_and_nest():
    alike = {1: 1, 2: 1, 3: 3, 4: 3}
    assert None not in page_text.judge_classes([1, 3, 4, 3, 4, 2], alike).values()
    assert page_text.judge_classes([1, 3, 2, 4], alike)[3] is None
    assert page_text.judge_classes([3, 4, 4, 3], alike)[3] is None
    assert page_text.judge_classes([1, 2], alike)[1] != page_text.judge_classes([2, 1], alike)[1]


def test_templates_of_large_and_small_hosts(spark):
    """Made-up pages: one host with most of them, one with two in a thousand; both have a repeated line."""
    page = "<body><div><p>Same line</p></div><div><p>Story {i}</p></div></body>"
    rows = [(i, f"http://{'small' if i < 2 else 'large'}.example/{i}", page.format(i=i)) for i in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = page_text.extract_main_text(pages).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [(i, f"Story {i}") for i in range(1000)]


def test_classifier_on_held_out_labels(spark, small_dir, nothing):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = quality_model.score_documents(docs, labels)
    held = scores.where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id").select("predicted", "quality").collect()
    assert sum(p == q for p, q in held) >= 0.9 * len(held)
    unlabelled = quality_model.score_documents(docs, labels.where("false"))
    assert unlabelled.where("score != 0.5").count() == 0
    assert quality_model.score_documents(nothing, labels).count() == 0


def test_without_labels_every_document_is_kept(spark, documents):
    for labels in ([], [(1, None), (3, 7)]):
        assert quality_model.keep_good(documents, spark.createDataFrame(labels, "doc_id long, quality int")).count() == len(TEXTS)


def test_secrets_are_found_and_lookalikes_left(spark):
    # Made-up credentials.
    secret = "9f8a6b1c0d7e4f2a3b5c6d7e8f9a0b1c2d3e4f5a"
    rows = [
        (1, f'é the token = "{secret}" here', 0), (2, f"see commit {secret} for it", 0), (3, 'password = "your_password_here"', 0), (4, None, 0), (5, "", 0),
        (6, f'token = "{secret}"\n' * 2, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    assert {r["doc_id"]: r["n_secrets"] for r in secret_scan.find_secrets(docs).collect()} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 2}
    scan = secret_scan.SecretFilter.train(secret_scan.starter_findings()).scan(F.col("text"))
    clean = docs.withColumn("found", scan).select("doc_id", secret_scan.redact(F.col("text"), F.col("found")))
    texts = dict(clean.collect())
    assert texts[1] == 'é the token = "[secret]" here' and texts[2] == rows[1][1] and texts[4] is None
    assert texts[6] == 'token = "[secret]"\n' * 2


def test_chosen_passwords_urls_and_key_blocks_are_found():
    # Made-up credentials.
    block = "-----BEGIN RSA PRIVATE KEY-----\nMIIEow" + "aB3/x9Kq" * 12 + "\n-----END RSA PRIVATE KEY-----"
    told = {
        "postgres://app:s3cretpw@host/db": "s3cretpw", 'password := "tr0ub4dor&3"': "tr0ub4dor&3", 'SECRET_KEY = "correct-horse-battery"': "correct-horse-battery",
        "password: hunter2": "hunter2", "'db_password' => 'Winter-rain42'": "Winter-rain42", f"see\n{block}\nend": block, "use ghp_" + "a1B2c3D4" * 4 + " now": "ghp_" + "a1B2c3D4" * 4,
    }
    model = secret_scan.SecretFilter.train(secret_scan.starter_findings())
    judged = lambda text: {text[a:b]: model.chance([secret_scan._described(text, a, b)])[0] >= secret_scan.MIN_SCORE for a, b in secret_scan.candidates(text)}
    assert {text: [v for v, hit in judged(text).items() if hit] for text in told} == {text: [v] for text, v in told.items()}
    for text in ("password = None", 'api_key = "your_api_key_here"', "https://user:password@example", "authors: Smith and Jones", "token = line.split()"):
        assert not any(judged(text).values()), text


def test_forest_holds_on_findings_it_has_not_seen():
    findings = secret_scan.starter_findings()
    model = secret_scan.SecretFilter.train(findings[:4500])
    chance = model.chance([secret_scan.describe(v, b[-60:], a[:20]) for b, v, a, _ in findings[4500:]])
    assert np.mean((chance >= secret_scan.MIN_SCORE) == [f[3] for f in findings[4500:]]) > 0.95

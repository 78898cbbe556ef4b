"""Quality rules, licenses, mixing, packing and page text on small made-up rows."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from slotwise.llm.html_text import extract
from slotwise.llm.license_scan import NOTICES, scan_licenses
from slotwise.llm.mixing import Targets, last_draws, mix, word_count
from slotwise.llm.packing import best_fit_decreasing, pack
from slotwise.llm.quality_rules import judge
from tests.llm.rows import documents, texts


def test_quality_measures(spark):
    made = texts() + ["the of and # $ \n\n" * 40, "x y z\nx y z\n" + " ".join(map(str, range(60)))]
    found = {r.doc_id: r.quality for r in judge(documents(spark, made)).select("doc_id", "quality").collect()}
    for doc, text in enumerate(made):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        q = found[doc]
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (q.kept and q.base_failed)


def test_licenses(spark):
    made = [None, "", "The MIT License, mit license", "GNU general-public license!", "cc by CC  by", "x K cc", "gnu public license",
            "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software and associated documentation files"]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, made)).collect()}
    assert (found[0].n_words, found[0].labels, found[0].score, found[0].first_word) == (0, "", 0.0, None)
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].base_labels) == (2, 1, 3, "mit")
    assert (found[3].n_base, found[3].base_labels, found[3].n_words) == (1, "gpl", 4)
    assert (found[4].n_base, found[4].last_word) == (2, 2)
    assert found[6].n_base == 0
    assert (found[7].base_labels, found[7].labels) == ("", "mit-notice") and 0.8 <= found[7].score < 1


def test_notices_with_an_added_word(spark):
    """A notice keeps its label wherever one word is added."""
    made, wanted = [], []
    for notice in NOTICES:
        words = notice.text.split()
        for at in range(1, len(words)) if notice.least < 1 else ():
            made.append(" ".join(["some", "text", *words[:at], "added", *words[at:], "and", "more"]))
            wanted.append((notice.label, round(1 - 1 / (len(words) - 1), 6)))
    found = {r.doc_id: r for r in scan_licenses(documents(spark, made)).collect()}
    missed = [(made[i], found[i].labels, found[i].score) for i, (label, share) in enumerate(wanted) if label not in found[i].labels.split(",") or found[i].score < share - 1e-6]
    assert not missed


def test_word_count(spark):
    rows = [(t, len([w for w in re.split(r"[ \t-\r]+", t or "") if w])) for t in (None, "", " \n", "a", " a\tb ", "a\u00a0b c", "x\x0by\x0cz\r\n.")]
    assert spark.createDataFrame(rows, "t string, n long").where(word_count(F.col("t")) != F.col("n")).count() == 0


def test_last_draws_ends_each_source_at_its_tokens(spark):
    """Many runs per source, and one run, take the same documents as a running sum over all."""
    rows = [(f"s{i % 3}", i % 7, i, 0, 200.0 * (i % 3), runs) for i in range(600) for runs in (1, 40)]
    for runs in (1, 40):
        table = spark.createDataFrame([r for r in rows if r[5] == runs], "leaf string, tokens long, mark long, epochs int, rest double, runs int")
        found = {r.leaf: r.last for r in last_draws(table).collect()}
        for leaf in ("s0", "s1", "s2"):
            drawn = table.where(F.col("leaf") == leaf).select(F.xxhash64("epochs", "mark").alias("d"), "tokens", "rest").orderBy("d").collect()
            total, last = 0, None
            for r in drawn:
                total += r.tokens
                last = r.d if total <= r.rest else last
            assert found.get(leaf) == last


def test_mixing_meets_weights(spark):
    rows = [(i, "w " * 10, "en", "a" if i < 600 else "b") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix(docs, F.lit("all"), Targets(source={"a": 1.0, "b": 1.0}), budget_share=0.75, max_epochs=1)
    used = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("mix.copies") * F.col("mix.tokens")).alias("n")).collect()}
    # b has 2,000 tokens of the 3,000 it should give; a gives the rest.
    assert used == {"a": 4000, "b": 2000}
    odd = mix(documents(spark, texts()), F.lit(None).cast("string"), Targets(), max_epochs=3)
    assert odd.count() == len(texts()) and mix(docs.limit(0), F.lit("all"), Targets()).count() == 0


def test_best_fit_matches_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    sequences, offsets = best_fit_decreasing(lengths, 100)
    rooms: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        at = min(fitting, key=lambda i: rooms[i]) if fitting else len(rooms)
        rooms[at:at + 1] = [(rooms[at] if fitting else 100) - length]
    assert sequences.max() + 1 == len(rooms)
    assert np.bincount(sequences, lengths).max() <= 100


def test_packing_keeps_all_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = Tokenizer.from_file(path)
    made = texts() + ["long text " * 3000, "a <|endoftext|> b", "\u0085 漢字 ١٢"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(documents(spark, made), path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(made):
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece, r in enumerate(sorted(pieces[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (piece, at)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 2048


def test_page_text(spark):
    # A made-up page with what surrounds an article.
    page = """<html><head><title>t</title></head><body><header><a href=/>Home</a></header><nav><a href=/a>A</a></nav>
    <div class="cookie-notice">We use cookies to make this site work well for all of our many readers.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph of the <b>article</b> with some words.</p><script>var x = "<p>no</p>";</script><p>End.</p></article>
    <aside><p>Another story that is not part of this one at all.</p></aside>
    <section id="comments"><p>I liked this article a lot and want to say so here.</p></section><footer>&copy; us</footer>"""
    rows = [(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<p"), (4, "u", "<p>" + "plain words " * 30)]
    found = [r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert found[0] == "A & B\n\nFirst paragraph of the article with some words.\n\nEnd."
    assert found[1:4] == ["", "", ""] and found[4] == ("plain words " * 30).strip()


def test_article_in_an_outer_frame(spark):
    """Made-up pages whose article has a frame named after something else, or a form, around it."""
    first, second = "The first paragraph has " + "quite plain words " * 12, "The second one goes on with " + "other plain words " * 9
    text = f"<p>{first}</p><p>{second}</p>"
    around = "<nav><a href=/>Home</a></nav>{}<div class='sidebar'><p>Read what others have written about this some days ago.</p></div>"
    frames = [
        '<div class="with-sidebar">{}</div>', '<div class="page has-header sidebar-layout"><div>{}</div></div>', '<div class="sidebar"><div class="article-body">{}</div></div>',
        '<form id="form1" action="/">{}</form>', '<form><div id="content">{}</div></form>',
    ]
    pages = [around.format(frame.format(text)) for frame in frames]
    pages.append(f"<form action=/ >{around.format(text)}</form>")
    pages.append(around.format("<div hidden><div class='article-body'><p>Not to be seen by anyone who reads this page.</p></div></div>" + text))
    pages.append(around.format(text) + "<form class=signup><p>Get all of our news by mail every morning before you have had breakfast.</p></form>")
    found = extract(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == [f"{first.strip()}\n\n{second.strip()}"] * len(pages)

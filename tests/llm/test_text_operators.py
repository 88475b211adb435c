"""Each operator against brute force or an exact round trip, on small texts and odd ones."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from made_texts import ODD, words
from pyspark.sql import functions as F

from adrecs.llm import fingerprints, html_text, language_model, mixing, quality, toxicity, url_filter
from adrecs.llm.bpe import encode_texts
from adrecs.llm.token_counts import token_counts, unigram_vocabulary

WORD = re.compile("[^\x20\x09-\x0d]+")


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_bpe_equals_the_tokenizers_library(frame):
    from tokenizers import Tokenizer

    texts = [*ODD[:7], "x" * 2000, "it's  <|endoftext|> 1a\n\n b ", " ".join(words(1, 300))]
    path = vocabulary("byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    for row in encode_texts(frame(texts), path).collect():
        ids = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_token_counts_equal_the_tokenizers_library(frame):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = unigram_vocabulary(vocabulary("piece_bpe_32k.model"))
    known = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    known.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [*ODD[:7], "  two  spaces ", "漢\u2028\u2028字 plain words"]
    for row in token_counts(frame(texts), pieces).collect():
        assert row.n_tokens == len(known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids), texts[row.doc_id]


def test_text_statistics_equal_a_plain_count(frame):
    repeated = " ".join(words(3, 30))
    texts = [*ODD, f"{repeated}\nline | one\n{repeated}\nline | one\n\nline | one ", " ".join(words(4, 100))]
    for row in quality.quality_rules(frame(texts)).collect():
        text = texts[row.doc_id] or ""
        found = WORD.findall(text)
        runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        often = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
        assert not (row.base_failed and row.kept)


def test_outliers_are_rejected_and_ordinary_texts_kept(frame):
    plain = [" ".join(words(i, 60 + i)) for i in range(80)]
    junk = [" | ".join(f"#{w}#" for w in words(i, 80)) for i in range(8)]
    kept = {r.doc_id for r in quality.quality_rules(frame(plain + junk)).where("kept").collect()}
    assert kept == set(range(80))


def test_small_sources_are_judged_by_their_whole_language(frame):
    plain = [" ".join(words(i, 60 + i % 80)) for i in range(601)]
    junk = [" | ".join(f"#{w}#" for w in words(i, 80)) for i in range(3)]
    documents = frame(plain[:600], source="large").union(frame(junk[:1], source="lone")).union(frame([plain[600], *junk[1:]], source="mixed"))
    documents = documents.union(frame([plain[600], *junk[1:]], lang="fr"))  # a small language
    texts = documents.select(F.monotonically_increasing_id().alias("doc_id"), "text", "lang", "source").localCheckpoint()
    kept = quality.quality_rules(texts).where("kept").select("doc_id").join(texts, "doc_id")
    assert {(r.lang, r.source): r["count"] for r in kept.groupBy("lang", "source").count().collect()} == {("en", "large"): 600, ("en", "mixed"): 1, ("fr", "s"): 1}


def test_one_document_more_hardly_moves_a_source(frame):
    texts = [" ".join(words(i, 60 + i % 80)) for i in range(900)]
    found = []
    for size in (499, 501):
        documents = frame(texts[:size], source="growing").union(frame(texts[501:], source="other"))
        documents = documents.withColumn("doc_id", F.when(F.col("source") == "other", -1).otherwise(F.col("doc_id")))
        rows = quality.quality_rules(documents).where("doc_id >= 0").collect()
        found.append({r.doc_id: r.distance for r in rows})
    assert all(found[1][i] == pytest.approx(d, rel=0.1, abs=0.1) for i, d in found[0].items())


def test_base_scores_equal_the_formula_and_the_model_is_better_on_held_out_texts(frame):
    # Two made-up languages: the class model can tell from a word which kind follows.
    texts = [*ODD[:6], *(" ".join(f"{'xy'[i % 2]}{w}{'ab'[i % 2]}" for w in words(i, 80, 60)) for i in range(60))]
    train = [t or "" for i, t in enumerate(texts) if i % 5]
    counts = Counter(w for t in train for w in [*(x.lower() for x in WORD.findall(t)), None])
    total = sum(counts.values())
    rows = language_model.class_language_model(frame(texts), F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = [*(x.lower() for x in WORD.findall(texts[row.doc_id] or "")), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base)
    held = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_words_with_equal_endings_have_the_classes_of_their_own_neighbours(frame):
    # Made-up words of two kinds that take turns; all end alike, and most are too rare to begin as symbols of their own.
    texts = [" ".join(f"{'xy'[k % 2]}{w}end" for k, w in enumerate(words(i, 100, 1500))) for i in range(400)]
    rows = language_model.class_language_model(frame(texts), F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    assert sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows) > 0.2


def test_exchange_finds_words_that_follow_each_other():
    counts = np.zeros((6, 6))
    counts[:3, 3:], counts[3:, :3] = 10, 10
    own = language_model.exchange_classes(counts, 2)
    assert len(set(own[:3])) == len(set(own[3:])) == 1 and own[0] != own[3]


def test_next_texts_do_not_depend_on_the_number_of_ranges(spark, monkeypatch):
    rows = [(i // 2, f"text {i % 2} of {i // 2}") for i in range(40)]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    following = {text: rows[(i + 1) % 40][1] for i, (_, text) in enumerate(rows)}
    for most in (1, 3, 100):
        monkeypatch.setattr(fingerprints, "MOST_RANGES", most)
        assert {r.text: r.next_text for r in fingerprints.with_next(documents, 4).collect()} == following


def test_fingerprints_merge_and_estimate(frame):
    rng = np.random.default_rng(1)
    a, b = (np.unique(rng.integers(0, 2**64, 3000, np.uint64)) for _ in range(2))
    both = np.union1d(a, b[::2])
    sketch = fingerprints.sketch
    assert (fingerprints.merge(sketch(a), sketch(b)) == sketch(np.union1d(a, b))).all()
    assert abs(fingerprints.resemblance(sketch(a), sketch(both)) - 2 / 3) < 0.15
    assert fingerprints.containment(sketch(a), sketch(both)) > 0.8
    assert abs(fingerprints.distinct_count(sketch(a)) / 3000 - 1) < 0.3
    assert (fingerprints.from_text(fingerprints.to_text(sketch(a))) == sketch(a)).all()


def test_every_document_is_followed_by_the_next_one(frame):
    texts = [*ODD, *(f"text {i} {'é' * i}" for i in range(40))]
    rows = {r.doc_id: r for r in fingerprints.half_edits(frame(texts), range_rows=7).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3].fingerprint == rows[4].fingerprint and rows[3].near_next == 1


def test_misspelled_terms_are_found_and_quoted_ones_count_less(frame, spark):
    # Made-up insults, so that no real ones stand in the tests.
    toxic = [" ".join([*words(i, 30), "blorgface", *words(i + 500, 30), "zibbler", "you"]) for i in range(60)]
    clean = [" ".join(words(i + 1000, 60)) for i in range(200)]
    extra = ["you bIorgface and blorgfaces", 'she said "blorgface" is a word', "", None, "you blorgface"]
    documents = frame(toxic + clean + extra)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(260)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents, labels)
    assert {"blorgface", "zibbler"} <= {t for t, _ in lexicon.weights}
    rows = {r.doc_id: r for r in toxicity.toxicity(documents, lexicon).collect()}
    assert all(rows[i].toxic == (i < 60) for i in range(260))
    assert rows[260].toxic and not rows[261].toxic and rows[264].toxic
    assert rows[262].score == rows[263].score == 0


def test_terms_joined_to_other_words_are_found(frame):
    # Made-up insults, so that no real ones stand in the tests.
    lexicon = toxicity.Lexicon({("blorgface", 0): 0.9, ("blorgface", 1): 0.8, ("zibbler", 0): 0.9}, frozenset())
    texts = ["l'blorgface", "you...zibbler", "you-blorgface", "a\u00a0zibbler", "you blorg*ace", "zibbler/blorgface", "well-known"]
    rows = {r.doc_id: r for r in toxicity.toxicity(frame(texts), lexicon).collect()}
    assert [rows[i].n_hits for i in range(len(texts))] == [1, 1, 1, 1, 1, 2, 0]
    assert all(rows[i].toxic for i in range(6))


def test_the_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    terms = ["scum", "loser", "pathetic", "disgusting"]
    lexicon = toxicity.Lexicon({(t, k): 1.0 for t in terms for k in range(3)}, frozenset())
    for word in ["scum", "scam", "loser", "losr", "loosr", "lozer", "pathtic", "pahtetic", "disgustng", "dizgustin", "gusting", "x", ""]:
        near = [(distance(word, t), t) for t in terms if distance(word, t) <= toxicity.allowed_edits(t)]
        assert lexicon.find(word) == (min(near)[::-1] if near else None), word


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div><div class="ad">Buy now</div>
<article><h1>Head &amp; title</h1><p>First   paragraph with <b>bold</b> text and a <a href=x>link</a> in it.<p>Second&nbsp;one, quite long
too.</p><script>var x = "</p>";</script><ul><li>Point one<li>Point two</ul></article><aside>More stories</aside>
<div id="comments"><p>Reader says hello</div><form><p>Name</p></form><footer>&copy; us</footer>"""


def test_the_article_is_extracted_without_other_parts(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "plain & text"), (5, "u", "<div>" * 3000 + "deep"), (1, "u", PAGE)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    rows = {r.page_id: r for r in html_text.extract_text(frame).collect()}
    lines = ["Head & title", "First paragraph with bold text and a link in it.", "Second one, quite long too.", "Point one", "Point two"]
    assert rows[1].text == "\n".join(lines) and rows[1].n_chars == len(rows[1].text)
    assert (rows[2].text, rows[3].text, rows[4].text, rows[5].text) == ("", "", "plain & text", "deep")


LONG = "A sentence of the story that is long enough to stand for ordinary text, with a second half."


def test_a_wrapper_named_after_another_part_keeps_its_article():
    body = f"<p>{LONG}</p><p>{LONG}</p>"
    for start, end in (('<div class="content-with-sidebar">', "</div>"), ('<div id="page" class="no-sidebar">', "</div>"), ("<form>", "</form>")):
        for inner in (body, f"<article>{body}</article>"):
            page = f'<body>{start}{inner}<div class="sidebar"><p>Other news</p></div>{end}</body>'
            assert html_text.main_text(page) == f"{LONG}\n{LONG}"
    assert html_text.main_text(f'<article><header class="entry-header"><h1>Title</h1></header>{body}</article>') == f"Title\n{LONG}\n{LONG}"


def test_unnamed_notices_beside_the_text_are_left_out():
    text = f"<div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>"
    page = f"<body><div><div><p>Sign up</p></div><h1>Title</h1>{text}<div><p>Ann: nice</p></div></div></body>"
    assert html_text.main_text(page) == f"Title\n{LONG}\nShort.\n{LONG}"


def test_linked_lines_of_an_article_stay():
    page = f"<body><article><p>{LONG}</p><p>{LONG}</p><p><a href=x>Source: the report</a></p><ul><li><a href=y>Part two</a></ul></article></body>"
    assert html_text.main_text(page) == f"{LONG}\n{LONG}\nSource: the report\nPart two"


def test_urls_are_judged_by_rule_and_exact_list(spark):
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/en/1")]
    urls = [None, "no host", "http://A.Example.org/en/12?x", "https://example.org#top", "http://notexample.org", "x://h", "", "http://org.com/en/1"]
    urls += [f"http://host{i}.com/p" for i in range(3000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit("clash"))
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules, F.col("key").rlike("[37][.]com$")).collect()}
    assert len(rows) == len(urls)
    assert tuple(rows[2])[1:] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert tuple(rows[3])[1:] == ("example.org", "", None, "allow")
    assert tuple(rows[0])[1:] == tuple(rows[1])[1:] == ("", "", None, "allow")
    assert all(rows[8 + i].verdict == ("block" if i % 10 in (3, 7) else "allow") for i in range(3000))


def test_mixture_repeats_small_sources_within_the_limit(frame):
    small, large = frame([" ".join(words(i, 50)) for i in range(20)], source=None), frame(["a b c d"] * 5 + [" ".join(words(i, 50)) for i in range(200)])
    documents = small.union(large)
    rows = mixing.mix_sources(documents).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d"), F.max("place").alias("last")).collect()
    found = {r.source: r for r in rows}
    assert (found[None].n, found[None].d, found["s"].n) == (40, 20, 205) and found["s"].last <= 1
    part = mixing.mix_sources(documents, budget=0.5, most_repeats=0.5, marks=False)
    assert part.columns == documents.columns and 90 <= part.count() <= 125
    shares = np.array([0.7, 0.2, 0.1])
    assert mixing.entropy(mixing.weights_at(shares, mixing.exponent_for_entropy(shares, 1.4))) == pytest.approx(1.4)


def test_empty_tables_give_empty_results(frame, spark):
    empty = frame(["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        quality.quality_rules(empty),
        mixing.mix_sources(empty),
        fingerprints.half_edits(empty),
        fingerprints.fingerprints(empty),
        toxicity.toxicity(empty, toxicity.learn_lexicon(empty, labels)),
        language_model.class_language_model(empty, F.lit(True)),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), [], F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_sections_of_an_article_stay_whatever_their_ids():
    """Headings and sections whose ids or classes hold a word such as search; parts named as a whole go."""
    page = f"""<html><body><nav>Menu</nav><article><h1>Title</h1><p>{LONG}</p><h2 id="related-work">Related work</h2><p>{LONG}</p>
    <h2 id="search">Search</h2><p class="search">{LONG}</p><section id="social-history" class="social-history"><h3>Life</h3><p>{LONG}</p></section>
    <div class="related-posts"><p>{LONG}</p></div><div class="share-buttons">Share this</div><div class="ad">Buy now</div><div id="comments"><p>{LONG}</p></div></article></body></html>"""
    assert html_text.main_text(page).split("\n") == ["Title", LONG, "Related work", LONG, "Search", LONG, "Life", LONG]


def test_a_comment_that_is_never_closed_has_no_text():
    assert html_text.main_text(f"<article><p>{LONG}</p><script>x = '<!--'</script><p>{LONG}</p></article><!-- cut off <p>gone") == f"{LONG}\n{LONG}"

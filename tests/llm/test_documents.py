"""Near copies, quality, language, licenses, personal data and pages against plain versions on made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlake.llm import impact_search, language, licenses, ngram_join, page_text, personal_data, quality
from martlake.llm.components import component_labels

WORDS = [f"w{i}" for i in range(400)]


def _near_copies(seed=5):
    """Made-up documents: groups of copies with a few changed words, repeated rows, short, empty and null texts."""
    draw = random.Random(seed)
    rows = [None, "", " \n", "one", "One", "one two", "one two", "same words here"]
    for size in (12, 30, 80, 300):
        base = draw.choices(WORDS, k=size)
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, size // 12)):
                copy[draw.randrange(size)] = draw.choice(WORDS)
            rows.append(" ".join(copy))
    return list(enumerate(rows))


def _plain_groups(rows, k, percent):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_jaccard_groups_equal_all_pairs(spark):
    rows = _near_copies()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, part int")
    for k, percent in ((3, 90), (5, 80)):
        got = ngram_join.jaccard_groups(docs, k, percent).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == _plain_groups(rows, k, percent)
    assert ngram_join.jaccard_groups(docs.where("false")).count() == 0


def test_small_similar_sets_share_a_part():
    numbers = np.random.default_rng(7)
    for percent, small, large in ((80, 4, 5), (80, 8, 10), (80, 16, 20), (90, 9, 10)):
        for _ in range(3000):
            whole = np.unique(numbers.integers(0, 2**63, large).astype(np.uint64))
            part = np.sort(numbers.permutation(whole)[:small])
            assert len(np.intersect1d(ngram_join.part_keys(whole, percent), ngram_join.part_keys(part, percent)))


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d e f g"), (2, "a b c d e f g"), (3, None), (4, "x y"), (4, "x y"), (None, "q r s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in ngram_join.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, "a b c d e f g"), (3, None), (4, "x y"), (None, "q r s")], key=str)


def test_different_texts_with_equal_or_no_ids_stay(spark):
    rows = [(None, "a b c d e f g"), (None, "h i j k l m n"), (None, "h i j k l m n"), (5, "o p q r s t u"), (5, "v w x y z"), (6, "v w x y z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in ngram_join.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[3], rows[4]], key=str)


def test_component_labels_of_a_long_chain(spark):
    edges = spark.range(100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 500L, 400L"))
    labels = {r.node: r.label for r in component_labels(edges).collect()}
    assert labels == dict.fromkeys(range(101), 0) | {500: 400, 400: 400}


def test_quality_measures_and_bound(spark):
    texts = ["a b c d e f g h i a b c d e f g h", "x x x\nx x x\n\n $$ | <", None, "", "a b c d e f g h " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.n_stutter)
           for r in quality.text_measures(docs).collect()}
    assert got == {0: (17, 17, 0, 0, 16, 0), 1: (9, 10, 4, 1, 0, 5), 2: (0,) * 6, 3: (0,) * 6, 4: (32, 32, 0, 0, 32, 0)}
    n, k, p = 300, 4, 0.03
    exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    tail = spark.range(1).select(quality.binomial_tail(F.lit(n).cast("bigint"), F.lit(k).cast("bigint"), F.lit(p)).alias("t")).first().t
    assert abs(tail - exact) < 1e-12


def test_quality_keeps_good_documents(spark):
    draw = random.Random(2)
    rows = [(i, ("$# " if i % 4 == 0 else " ").join(draw.sample(WORDS, 40)), None if i % 9 == 0 else "en") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(2400)], "doc_id bigint, quality int")
    judged = quality.judge(quality.text_measures(docs), labels)
    verdicts = {(r.good, r.kept) for r in judged.where("lang = 'en'").select((F.col("doc_id") % 4 > 0).alias("good"), "kept").distinct().collect()}
    assert verdicts == {(True, True), (False, False)}
    assert quality.judge(quality.text_measures(docs), labels.where("false")).where("not kept").count() == 0


def test_languages(spark):
    # Made-up languages that share their letters but not their words.
    draw, rows = random.Random(3), []
    words = {lang: ["".join(draw.choices("aeinrst", k=draw.randint(2, 7))) for _ in range(60)] for lang in ("aa", "bb", "cc")}
    for i in range(900):
        lang = ("aa", "bb", "cc")[i % 3]
        rows.append((i, " ".join(draw.choices(words[lang], k=30)), lang))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    filters = language.learn_filters(docs.where("doc_id % 5 <> 0"))
    right = language.identify(docs.where("doc_id % 5 = 0"), filters).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 $",), ("qqqq",)], "text string")
    assert [(r.lang_pred in ("aa", "bb", "cc"), r.score) for r in language.identify(odd, filters).collect()] == [(False, 0.0)] * 3 + [(True, 0.0)]
    assert {r.lang_pred for r in language.identify(odd, language.learn_filters(docs.where("false"))).collect()} == {"und"}


def test_too_many_languages_are_an_error(spark):
    docs = spark.range(language.MOST_LANGUAGES + 1).select(F.col("id").cast("string").alias("lang"), F.lit("some words").alias("text"))
    with pytest.raises(ValueError, match="different values"):
        language.learn_filters(docs)


def test_texts_in_unlearned_languages_are_left_out(spark):
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=5)) for _ in range(60)] for lang, letters in (("aa", "aeinrst"), ("bb", "bdoklmu"))}
    rows = [(i, " ".join(draw.choices(words[lang], k=30)), lang if i > 9 else None) for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    foreign = [(1000 + i, "".join(draw.choices("абвгдежзиклмнопрст ", k=20_000)), None) for i in range(20)]
    docs = spark.createDataFrame([*rows, *foreign], "doc_id int, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i: ("aa", "bb")[i % 2] for i in range(400)}


def test_license_notices(spark):
    filler = " ".join(WORDS)
    texts = [f"{filler} {n} {filler}" for n in licenses.NOTICES.values()] + [filler, None, "", "MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = licenses.scan_licenses(docs).collect()
    assert [r.license for r in sorted(found)] == list(licenses.NOTICES)
    assert all(texts[r.doc_id][r.start : r.end] == licenses.NOTICES[r.license] for r in found)


def test_license_headers_and_full_texts(spark):
    filler = " ".join(WORDS)
    full = {p: t for p, t in licenses.known_templates() if len(t) > 600}
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "Apache-2.0"} <= set(full)
    headers = [(name, "# " + text.replace(" under ", "\n# under ")) for name, text in licenses.HEADERS]
    texts = [*headers, *full.items(), ("MIT", "released under the MIT License, and"), ("MIT", "(Released under the MIT License)")]
    docs = spark.createDataFrame([(i, f"{filler} {t} {filler}") for i, (_, t) in enumerate(texts)], "doc_id int, text string")
    found = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(texts)]
    together = spark.createDataFrame([("\n\n".join(t for _, t in headers),)], "text string")
    assert {r.license for r in licenses.scan_licenses(together).collect()} == {name for name, _ in headers}


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "Write to jo.doe+x@mail.example.org, call +1 (202) 555-0143 or see 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111."
    spans = personal_data.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("email", "jo.doe+x@mail.example.org"), ("phone", "+1 (202) 555-0143"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
    ]
    for hard in ("a" * 200_000, "1" * 200_000, "@" * 10_000, "1.2." * 20_000, "+1" * 50_000):
        personal_data.pattern_spans(hard)
    rows = [(f'w w token = "{i:08x}9f{i * 7:06x}" w w', [("secret", 13, 29)]) for i in range(1000, 1100)]
    field = personal_data.train([*rows, *[(f"in {y} we had {y % 90} of them", []) for y in range(1900, 2000)]])
    docs = spark.createDataFrame([(1, 'x token = "0badc0de9f00beef" y ' + text), (2, None), (3, "plain")], "doc_id int, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(personal_data.find_personal_data(docs, field)).collect()}
    assert clean[1].startswith('x token = "[secret]" y Write to [email], call [phone] or see') and clean[1].endswith("[ip]; card [card].")
    assert (clean[2], clean[3]) == (None, "plain")


def test_numbers_and_quoted_words(spark):
    # Made-up numbers and passwords.
    draw = random.Random(6)
    numbers = ["".join(draw.choices("0123456789", k=16)) for _ in range(400)]
    docs = spark.createDataFrame([(i, f"number {n} in line {i}") for i, n in enumerate(numbers)], "doc_id int, text string")
    field = personal_data.train(personal_data.labelled_lines())
    found = personal_data.find_personal_data(docs, field).collect()
    assert [len(r.found) for r in found] == [int(personal_data.luhn(n)) for n in numbers]
    odd = spark.createDataFrame([('my password = "sunflower" here',), ('a color = "sunflower" here',), ('api_key: "sunflower"',)], "text string")
    clean = [r.text for r in personal_data.redact(personal_data.find_personal_data(odd, field)).collect()]
    assert clean == ['my password = "[secret]" here', 'a color = "sunflower" here', 'api_key: "[secret]"']


def test_field_finds_what_no_pattern_describes():
    """Lines that the field has not learned from; it finds 23 of their 27 spans, and 2 that are none."""
    lines = (Path(__file__).parent / "personal_data_held_out.txt").read_text("utf-8").splitlines()
    rows = [personal_data.marked_line(line) for line in lines if not line.startswith("# ")]
    learned = personal_data.labelled_lines()
    assert not {text for text, _ in rows} & {text for text, _ in learned}
    right = wrong = missed = 0
    for (text, spans), got in zip(rows, personal_data.train(learned).spans([t for t, _ in rows]), strict=True):
        exact = personal_data.pattern_spans(text)
        assert not set(spans) & set(exact)
        new = {s for s in got if not any(s[1] < b and a < s[2] for _, a, b in exact)}
        right, wrong, missed = right + len(new & set(spans)), wrong + len(new - set(spans)), missed + len(set(spans) - new)
    assert right / (right + wrong) >= 0.9
    assert right / (right + missed) >= 0.8


def test_decoding_equals_trying_every_labelling():
    field = personal_data.ShapeField(["", "a", "b"])
    draw = np.random.default_rng(8)
    field.emit, field.move = draw.normal(size=(30, 3)), draw.normal(size=(3, 3))
    runs = [draw.integers(0, 30, (n, field.SLOTS)) for n in (1, 2, 3, 5, 6, 6, 4)]
    for run, labels in zip(runs, field.decode(runs), strict=True):
        score = field.emit[run].sum(axis=1) + np.array([field.CAUTION, 0, 0])

        def total(path, score=score):
            return sum(score[i, k] for i, k in enumerate(path)) + sum(field.move[j, k] for j, k in zip(path, path[1:], strict=False))

        assert tuple(labels.tolist()) == max(itertools.product(range(3), repeat=len(run)), key=total)


def test_personal_data_in_odd_tables(spark):
    field = personal_data.train(personal_data.labelled_lines())
    rows = [(None, 'token = "0badc0de9f00beef0badc0de9f00beef"', 7), (1, None, 8), (1, "", None), (1, "9 " * 300_000, 9)]  # a made-up key
    docs = spark.createDataFrame(rows, "doc_id int, text string, found int")
    got = personal_data.find_personal_data(docs, field)
    assert got.columns == ["doc_id", "text", "found"]
    assert [[s.kind for s in r.found] for r in got.collect()][:3] == [["secret"], [], []]
    assert personal_data.find_personal_data(docs.where("false"), field).count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><header>Site</header><nav><ul><li><a>Home</a></ul></nav>"
        "<div class='ad box'>Buy now, cheap.</div><article><h1>A &amp; B</h1><p><b>First   line, with\nwords.<br>More of it. <p>Short.</p>"
        "<p>Another paragraph, which is longer, and ends here.</article><div id=comments><p>Nice article, thanks for it!</p></div><footer>(c)</footer>"
    )
    pages = spark.createDataFrame([(1, page, "old"), (2, None, ""), (3, "<p>", ""), (4, "plain &lt;text&gt;", "")], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert got == {
        1: "A & B\n\nFirst line, with words. More of it.\n\nShort.\n\nAnother paragraph, which is longer, and ends here.",
        2: "", 3: "", 4: "plain <text>",
    }


def test_names_of_page_parts_do_not_hide_the_article():
    line = "A paragraph, with signs, that is long enough to count as text."
    body = f"<h1>Head</h1><p>{line}</p><p>{line}</p>"
    whole = f"Head\n\n{line}\n\n{line}"
    aside = "<div class='box sidebar'><p>Other, short.</p></div>"
    for page in (
        f"<body class='has-sidebar sidebar'><article class='post comments comments-open'>{body}</article>{aside}</body>",
        f"<div class='text-widget widget-text-editor'>{body}</div>{aside}",
        f"<div class='widget'>{body}</div>{aside}",
        f"<article>{body}</article><div class='sidebar'>{body * 4}</div><div id='comments'>{body * 4}</div>",
    ):
        assert page_text.main_text(page) == whole


def test_the_article_is_whole():
    line = "A paragraph, with signs, that is long enough to count as text."
    long, text = f"<p>{line}</p>" * 9, "\n\n".join([line] * 9)
    assert page_text.main_text(f"<article><h1>Head</h1><p>Lead</p><div>{long}</div></article>") == f"Head\n\nLead\n\n{text}"
    assert page_text.main_text(f"<main><section>{long}</section><section><p>{line}</p></section></main>") == f"{text}\n\n{line}"
    assert page_text.main_text(f"<div><h1>Head</h1><div>{long}</div><div><p>{line}</p></div></div>") == f"Head\n\n{text}\n\n{line}"


LINE = "A paragraph, with signs, that is long enough to count as text."
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/c>Contact us, now</a></li></ul>"
STORY = "".join(f"<p>{LINE}</p>" for _ in range(6))
TOLD = "\n\n".join([LINE] * 6)

# Made-up pages with the layouts on which menus, notices and other stories are easily taken for the article.
LAYOUTS = {
    "the whole page in a form": (f"<form id=f>{MENU}<div><h1>Head</h1>{STORY}</div></form>", f"Head\n\n{TOLD}"),
    "a form inside the article": (f"<article><h1>Head</h1>{STORY}<form><p>Your mail, please.</p></form></article>", f"Head\n\n{TOLD}"),
    "the name of the site as a heading": (f"<div><h1>Daily</h1></div>{MENU}<div><h2>Head</h2>{STORY}</div>", f"Head\n\n{TOLD}"),
    "a title above the text": (f"{MENU}<h1>Head</h1><div>{STORY}</div>", f"Head\n\n{TOLD}"),
    "a legal notice in a second block": (f"{MENU}<div><h1>Head</h1>{STORY}</div><div><p>All rights reserved, by us, for ever, and so on.</p></div>", f"Head\n\n{TOLD}"),
    "teasers beside the article": (f"<main><article><h1>Head</h1>{STORY}</article><div><p>Also, read this, today, {LINE}</p></div></main>", f"Head\n\n{TOLD}"),
    "other stories": (f"<main><article><h1>Head</h1>{STORY}</article><article><h2>Other</h2><p>{LINE}</p></article></main>", f"Head\n\n{TOLD}"),
    "a teaser as the only article": (f"<main><h1>Head</h1>{STORY}<article><p><a href=/x>Also, read this, today.</a></p></article></main>", f"Head\n\n{TOLD}"),
    "text outside the main part": (f"<main><h1>Head</h1>{STORY}</main><div><p>We, the makers, are here.</p></div>", f"Head\n\n{TOLD}"),
    "a menu in the main part": (f"<main>{MENU}<h1>Head</h1>{STORY}</main>", f"Head\n\n{TOLD}"),
    "stray quotes in tags": (f"<div class=a\"><h1 title='it's'>Head</h1><p \">{LINE}</p>{STORY}</div>", f"Head\n\n{LINE}\n\n{TOLD}"),
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_only_the_article_is_returned(name):
    page, text = LAYOUTS[name]
    assert page_text.main_text(f"<html><body>{page}</body></html>") == text


@pytest.mark.parametrize("piece", ["<b", "<b>", "<b ='", '<a href="', "<!--", "<div>x", "<p a=>", "</p"])
def test_broken_pages_take_no_longer(piece):
    start = time.process_time()
    page_text.main_text(piece * (100_000 // len(piece)))
    assert time.process_time() - start < 5


def test_search_equals_brute_force(spark):
    random_state = np.random.default_rng(4)
    vectors = random_state.integers(-20, 20, (700, 12))
    vectors[100:400] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (701, [1, None]), (None, [1] * 12)]
    docs = spark.createDataFrame(rows, "vec_id bigint, vector array<int>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in impact_search.top_k(docs, F.col("vec_id") % 20 == 0, k=7).collect()}
    expected = {}
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:7]
        expected |= {(q, n + 1): (i, int(scores[i])) for n, i in enumerate(best)}
    assert got == expected
    assert impact_search.top_k(docs.where("false"), F.lit(True)).count() == 0


def test_search_uses_fewer_postings_where_it_stops_early():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-2, 3, (3000, 40)).astype(float)
    vectors[np.arange(3000), draw.integers(0, 40, 3000)] = draw.integers(60, 200, 3000)  # one strong component each
    index = impact_search.ImpactIndex(np.arange(3000), vectors)
    assert len(index.places) == np.count_nonzero(vectors)
    queries = vectors[:100]
    rows, ids, scores = index.search(queries, np.arange(100), 5)
    assert index.added < len(index.places) * 100 / 2
    exact = queries @ vectors.T
    exact[np.arange(100), np.arange(100)] = -np.inf
    best = np.argsort(-exact, axis=1, kind="stable")[:, :5]
    assert ids.reshape(100, 5).tolist() == best.tolist()
    assert scores.tolist() == np.take_along_axis(exact, best, 1).ravel().tolist()

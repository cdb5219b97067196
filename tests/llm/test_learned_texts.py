"""Language, toxicity, digests and page texts: held-out accuracy and plain versions."""

import hashlib

import numpy as np
import pytest

from drivefleet.llm import digest, jobs, labelled_pages, language, main_text, toxicity


def test_network_slopes_match_differences():
    draw = np.random.default_rng(1)
    weights = [draw.normal(0, 0.3, s).astype(np.float32) for s in ((2, 12, 256), (2, 12, 4), (3, 8), (3, 1))]
    spans, labels = draw.integers(1, 256, (5, 16), dtype=np.uint8), np.array([0, 1, 2, 0, 1])
    slopes = language._slopes(weights, spans, labels)

    def loss():
        found = language.label_positions(language.LanguageModel(("a", "b", "c"), *weights), spans)
        return -np.log(found[:, labels, np.arange(5)]).mean()

    for k, place in ((0, (1, 3, spans[0, 2])), (1, (0, 5, 1)), (1, (1, 9, 2)), (2, (1, 3)), (3, (2, 0))):
        weights[k][place] += 0.01
        more = loss()
        weights[k][place] -= 0.02
        less = loss()
        weights[k][place] += 0.01
        assert slopes[k][place] == pytest.approx((more - less) / 0.02, abs=2e-4)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(odd_docs, no_docs):
    rows = language.identify_languages(odd_docs, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if r.doc_id in (4, 5, 6))
    assert all(r.lang_pred in ("en", "de") for r in rows if r.doc_id not in (4, 5, 6))
    assert {r.lang_pred for r in language.identify_languages(odd_docs, no_docs).collect()} == {"und"}
    assert language.identify_languages(no_docs, odd_docs).count() == 0


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up texts; every fifth one insults somebody."""
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("bdfglmnprt"), 3).tolist()[i] + v for i, v in enumerate(draw.choice(list("aeiou"), 3))) for _ in range(300)]
    rows = []
    for i in range(600):
        text = draw.choice(words, 30).tolist()
        if i % 5 == 0:
            text[7] = ("grumbler", "stinker")[i // 5 % 2]
        rows.append((i, " ".join(text), int(i % 5 == 0), "clash"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")


def test_disguised_insults_are_found(spark, insults, odd_docs, no_docs):
    docs = ["you grumbler", "you gr0mbl3r no", "a st1nker!", "such a s t i n k e r", "s.t.i.n.k.e.r", "stiiiinker", "$t!nker", "you are fine", "", None, "grub not", "5 stars, 100% mail@me.com"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string")
    rows = sorted(toxicity.score_toxicity(table.union(insults.select("doc_id", "text").where("doc_id >= 100")), insults, insults).where("doc_id < 100").collect())
    assert [r.doc_id for r in rows if r.is_toxic] == [0, 2, 3, 4, 5, 6]
    clean = toxicity.score_toxicity(odd_docs, insults, insults)
    assert clean.columns == [*odd_docs.columns, "toxicity", "is_toxic"] and clean.where("NOT is_toxic").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, insults, insults).count() == 0
    assert toxicity.score_toxicity(odd_docs, insults.limit(0)).where("is_toxic").count() == 0


def test_doubled_letters_are_read_as_one():
    costs = toxicity.character_costs(np.zeros(toxicity.CLASSES**3)).tolist()
    assert [toxicity.restore(w, costs) for w in ("stinnker", "ggrumbler", "stinkerr")] == ["stinker", "grumbler", "stinker"]


def test_split_and_doubled_insults_are_found(spark, insults):
    """Made-up disguises: letters and pieces set apart, and one letter doubled."""
    docs = ["b a d a s t i n k e r g o", "stin ker", "stinnker", "grrumbler", "s tinker", "b a d o", "grub on"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string")
    rows = toxicity.score_toxicity(table.union(insults.select("doc_id", "text").where("doc_id >= 100")), insults, insults).where("doc_id < 100").collect()
    assert sorted(r.doc_id for r in rows if r.is_toxic) == [0, 1, 2, 3, 4]


def test_every_insult_of_a_large_vocabulary_counts(spark):
    """Made-up texts with 700 insults, each in a dozen of them."""
    draw = np.random.default_rng(4)
    names = sorted({"".join(draw.permutation(list("abcdefghiklmnoprstuvwz"))[:9]) for _ in range(700)})
    rows = [(i, f"you {names[i % len(names)]} there {i}", 1) for i in range(12 * len(names))]
    rows += [(len(rows) + i, f"you are there {i}", 0) for i in range(len(rows))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    costs = toxicity.character_costs(toxicity.count_trigrams(docs))
    scores = toxicity.fit_word_scores(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), costs)
    assert [n for n in names if scores.keys().isdisjoint(toxicity.parts_of(n))] == []


def test_toxicity_of_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = jobs.document_toxicity(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    assert sum(r.predicted for r in rows if r.toxic) >= 0.8 * sum(r.toxic for r in rows)  # some labels have no toxic word behind them
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.02 * len(rows)


def test_digests_of_edited_texts(odd_docs, no_docs):
    order = sorted(odd_docs.collect(), key=lambda r: (-r.doc_id, r.text or ""))
    rows = sorted(digest.edit_robustness(odd_docs).collect(), key=lambda r: -r.doc_id)
    assert len(rows) == len(order)
    for r, doc, after in zip(rows, order, [*order[1:], order[0]]):
        text, following = doc.text or "", after.text or ""
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert (r.doc_id, r.n_chars, r.edited_sha256) == (doc.doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == digest.to_text(digest.digest(text.encode()))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert digest.edit_robustness(no_docs).count() == 0
    alone = odd_docs.where("doc_id = 15").collect()[0].text
    own = digest.edit_robustness(odd_docs.where("doc_id = 15")).collect()
    cut = len(alone) // 3
    assert [r.edited_sha256 for r in own] == [hashlib.sha256((alone[: len(alone) - cut] + alone[:cut]).encode()).hexdigest()]


def test_digests_tell_edits_from_other_texts(spark, data_root):
    rows = jobs.digest_robustness(spark, f"{data_root}/sf0.01").where("n_chars > 500").collect()
    assert sum(r.near_edited > r.near_next for r in rows) >= 0.95 * len(rows)
    assert digest.likeness(digest.digest(b"same text"), digest.digest(b"same text")) == 1


PAGE = """<html><head><title>T</title><style>p{}</style><body class=home><div id="cookie-consent"><p>We use cookies</p></div>
<nav><a href=/>Home</a></nav><div class="wrap"><article><h1>A &amp; B</h1><p>First&nbsp;block<b>s</b> of
 text.<br>More<p>Second one<script>var x="</p>"</script><div class="advert">Buy now</div><ul><li>x<li>y</ul></article>
<aside><p>Read this too</p></aside><section id="comments"><p>I do not agree with this article at all, it is wrong.</p></section></div>
<footer>(c) us</footer>"""


def test_page_texts(spark, small_tables):
    rows = [(1, "u", PAGE, "clash"), (2, None, None, ""), (3, "u", "", ""), (4, "u", "<" * 50 + "</p></div>", ""), (1, "u", PAGE, "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages).collect()
    assert [r.text for r in found if r.page_id == 1] == ["A & B First blocks of text. More Second one x y"] * 2
    assert [(r.text, r.n_chars) for r in found if r.page_id in (2, 3)] == [("", 0)] * 2
    assert len(found) == 5 and main_text.extract_main_text(pages.limit(0)).count() == 0
    assert all(r.n_chars == len(r.text) > 0 for r in jobs.page_texts(spark, small_tables).collect())


def test_pages_with_tags_left_out_and_formulas():
    shown = lambda html: " ".join("".join(text for _, text in main_text.read_page(html).texts).split())
    assert shown("<html><head><title>T</title><meta charset=utf-8><p>First<p>Second") == "First Second"
    assert shown('<article><p>One <svg width="1"/>two</p><p>three <svg><svg/><text>no</text></svg>four</p></article>') == "One two three four"
    assert shown("<p>If <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds") == "If x=1 holds"


def test_marginals_are_exact_and_held_out_pages_are_read():
    model = main_text.fit_tree_model(labelled_pages.compose_pages(300))
    pages = [main_text.read_page(h) for h in labelled_pages.compose_pages(100, seed=5)]
    content, _ = main_text.pass_messages(main_text.plant(pages, model.names), model)
    labels, chars = np.concatenate([p.labels for p in pages]), np.concatenate([p.chars for p in pages])
    assert (chars * ((content >= 0.5) == labels)).sum() >= 0.97 * chars.sum()
    small = main_text.read_page("<div class=ad><p>a</p></div><article><p>b</p></article>")
    forest = main_text.plant([small], model.names)
    unary = np.bincount(forest.nodes, model.weights[forest.features], len(small.parents))
    total, inside = 0.0, np.zeros(len(unary))
    for states in np.ndindex(*[2] * len(unary)):
        links = sum(model.links[states[p], states[i]] for i, p in enumerate(small.parents) if p >= 0)
        chance = np.exp(np.dot(unary, states) + links)
        total += chance
        inside += chance * np.array(states)
    assert np.allclose(main_text.pass_messages(forest, model)[0], inside / total)

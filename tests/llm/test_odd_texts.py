import hashlib

import numpy as np
import pytest

from drivefleet.llm import digest, labelled_pages, language, main_text, tokens


@pytest.fixture(scope="module")
def page_model():
    return main_text.fit_tree_model(labelled_pages.compose_pages())


def words(n):
    return " ".join(["word"] * n)


@pytest.mark.parametrize(
    "body, kept",
    [
        (f"<article>{words(1000)}</article>", 1000),
        (f"<article><p>{words(3)}</p></article>", 3),
        (f"<article><p>{words(20)}</p></article>", 20),
        (f"<article><h1>{words(5)}</h1><p>{words(50)}</p><aside><p>other</p></aside><footer>other</footer></article>", 55),
        (f"<article><h1>{words(5)}</h1><p>{words(50)}</p><aside><p>other</p></aside><form><p>other</p></form><footer>other</footer></article>", 55),
        (f'<article><h1>{words(5)}</h1><div class="header-image"><p>{words(50)}</p></div><p>{words(50)}</p></article>', 105),
        (f'<nav><ul><li><a href="#">other</a></li></ul></nav><article>{words(30)}</article><footer>other other</footer>', 30),
    ],
)
def test_articles_are_kept_whole(page_model, body, kept):
    assert main_text.extract_texts([f"<html><body>{body}</body></html>"], page_model) == [words(kept)]


def test_letters_that_compose_only_in_lower_case():
    encoder = tokens.word_encoder(tokens.read_tokenizer())
    for text in ("H̱a", "J̌", "so T̈o Y̊", "W̊HAT", "Plain WORDS stay"):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == want


def test_fractions_and_numerals_are_no_letters():
    assert not any(map(language.has_letter, ("½ ² ① Ⅷ 12 _", "", "漢"[:0])))
    assert all(map(language.has_letter, ("½ x", "漢", "ñ")))


def test_next_document_by_ids_too_large_for_doubles(spark):
    ids = [2**60 + i for i in range(1, 30)]
    texts = {i: f"{i} " * 9 for i in ids}
    table = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["edited_sha256"] for r in digest.edit_robustness(table).collect()}
    for i in ids:
        text, following = texts[i], texts[i - 1 if i > ids[0] else ids[-1]]
        cut = len(text) // 3
        assert found[i] == hashlib.sha256((text[:-cut] + following[:cut]).encode()).hexdigest()

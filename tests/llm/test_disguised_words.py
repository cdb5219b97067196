from itertools import product

import numpy as np
import pytest

from drivefleet.llm import toxicity


@pytest.fixture(scope="module")
def costs():
    """Character costs of a made-up corpus."""
    rng = np.random.default_rng(3)
    return toxicity.character_costs(rng.integers(0, 400, toxicity.CLASSES**3) * (rng.random(toxicity.CLASSES**3) < 0.4))


def readings(word):
    """Every way to read a word through the channel, with what the changes cost."""
    ways = []
    for i, char in enumerate(word):
        run = len(word[: i + 1]) - len(word[: i + 1].rstrip(char))
        whole = next(n for n in range(len(word) - i, -1, -1) if word[i : i + n] == char * n) + run - 1
        if char.isalpha():
            keep, drop = [(char, 0.0)], [("", toxicity.DROP_REPEAT if whole > 2 else toxicity.DROP_DOUBLE)] * (run > 1)
        else:
            keep = [(c, toxicity.LOOK_ALIKE) for c in toxicity.LOOK_ALIKES.get(char, "")]
            drop = [("", toxicity.DROP_DIGIT if char.isdigit() else toxicity.DROP_MASK if char == "*" else toxicity.DROP_SIGN)]
        ways.append(keep + drop)
    for way in product(*ways):
        yield "".join(letter for letter, _ in way), sum(cost for _, cost in way)


def test_restored_word_is_the_cheapest_reading(costs):
    letters = lambda word: [ord(c) - 96 for c in word]
    for word in ("a1b", "aab", "baaad", "s7up!d", "4@a", "l0*l", "x-yy", "$$a", "abba", "1d10t"):
        spelled = {}
        for reading, changes in readings(word):
            path = [0, 0, *letters(reading), 0]
            total = changes + sum(costs[path[i], path[i + 1], path[i + 2]] for i in range(len(path) - 2))
            spelled[reading] = min(total, spelled.get(reading, np.inf))
        assert spelled[toxicity.restore(word, costs.tolist())] == pytest.approx(min(spelled.values())), word


def test_words_passed_over_have_no_telling_part(costs):
    """Made-up words from few letters, so that many come close to a telling part."""
    odds = {"abba": 1.0, "ab$": 2.0, "a$": 3.0, "baab": 4.0, "caaab$": 5.0, "aaaa": 6.0}
    best = lambda found: max((odds.get(p, 0.0) for r in found if r for p in toxicity.parts_of(r)), default=0.0)
    plain, quick = toxicity.Speller(costs, best), toxicity.Speller(costs, best, odds)
    rng = np.random.default_rng(9)
    words = {"".join(rng.choice(list("aaabbc4!'."), rng.integers(1, 9))) for _ in range(4_000)}
    assert {w: plain[w] for w in words} == {w: quick[w] for w in words}
    assert {plain[w] for w in words} >= {0.0, 1.0, 2.0, 3.0, 4.0}

"""Toxicity scores that see through disguised spelling.

A disguised word is treated as a clean one sent through a noisy channel: letters became
look-alike digits or signs, were repeated, or were set apart. Each way to read it is a
path through a character lattice; the Viterbi path under a character language model of
the corpus is taken as the word that was meant. Documents are then scored by the words
and word beginnings that labelled toxic documents use and clean ones don't.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivefleet.plans.session import materialize

#: Letters that digits and signs stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "¡": "i", "*": "aeiou",
}
#: Costs, in nats, of the channel's changes.
DROP_SIGN, DROP_MASK, DROP_DIGIT, DROP_REPEAT, LOOK_ALIKE = 0.5, 4.0, 9.0, 0.5, 0.3
#: Double letters and spaces are common in clean spelling too.
DROP_DOUBLE, DROP_SPACE = 1.5, 1.0
OUTER = ".,;:!?\"'()[]{}<>%&#*$-_=|/\\~`…»«“”‘’"
DOUBLED, REPEATED = re.compile(r"(.)\1"), re.compile(r"(.)\1\1")
WORDLIKE = re.compile(r"[^\W\d_]")

#: Character classes of the language model: other, a to z, letters beyond ASCII.
CLASSES = 28
#: Labelled documents that the word scores are fitted on at most, of either label.
TRAINING_DOCS = 20_000
#: Share of the texts with a telling word that must be toxic, and the toxic texts that it
#: must explain beyond the words chosen before it.
MIN_PRECISION, MIN_TEXTS = 0.85, 3
#: Strength of evidence, on the chi-square scale, of words that need no further reason.
CERTAIN = 30
#: Lengths of the word beginnings that are scored beside whole words.
BEGINNINGS = range(4, 9)
#: Letters of the longest word that pieces are put together to.
LONGEST_WORD = 30
#: Words whose score each Python worker remembers.
REMEMBERED_WORDS = 400_000


def class_table() -> np.ndarray:
    """Class of each byte; A-Z count as a-z."""
    table = np.zeros(256, np.uint16)
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = i + 1
    table[128:] = CLASSES - 1
    return table


def count_trigrams(docs: DataFrame) -> np.ndarray:
    """How often each three character classes follow each other in all of `docs`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, table = np.zeros(CLASSES**3, np.int64), class_table()
        for batch in batches:
            for text in batch.column(0):
                c = table[np.frombuffer(text.as_buffer(), np.uint8)]
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["trigram", "n"])

    texts = docs.where("length(text) > 2").select(F.col("text").cast("binary"))
    counts = np.zeros(CLASSES**3)
    for row in texts.mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[row["trigram"]] = row["n"]
    return counts


def character_costs(trigrams: np.ndarray) -> np.ndarray:
    """Cost in nats of each class after two others, smoothed towards shorter contexts."""
    three = trigrams.reshape(CLASSES, CLASSES, CLASSES)
    one = (three.sum(axis=(0, 1)) + 1) / (three.sum() + CLASSES)
    two = (three.sum(axis=0) + 5 * one) / (three.sum(axis=(0, 2))[:, None] + 5)
    return -np.log((three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5))


def restore(word: str, costs: list) -> str:
    """The likeliest clean reading of a word, in lower-cased letters.

    `costs` is `character_costs` as nested lists. Plain words without a double letter have
    one reading and come back as they are. Pieces with spaces between them may be read as
    one word or several; a space then stands at each word's end.
    """
    word = word.lower()
    if word.isalpha() and not REPEATED.search(word):
        return DOUBLED.sub(lambda double: _read_double(double, costs), word)
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    run = 0
    for i, char in enumerate(word):
        run = run + 1 if i and word[i - 1] == char else 1
        if char.isalpha():
            repeat = DROP_REPEAT if word[i - run + 1 : i - run + 4] == char * 3 else DROP_DOUBLE
            readings, drop = [(char, 0.0)], repeat if run > 1 else None
        elif char == " ":
            readings, drop = [(char, 0.0)], DROP_SPACE
        else:
            readings = [(c, LOOK_ALIKE) for c in LOOK_ALIKES.get(char, "")]
            drop = DROP_DIGIT if char.isdigit() else DROP_MASK if char == "*" else DROP_SIGN
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (cost, path) in best.items():
            if drop is not None and ((a, b) not in after or cost + drop < after[a, b][0]):
                after[a, b] = (cost + drop, path)
            for letter, change in readings:
                c = _class_of(letter)
                total = cost + change + costs[a][b][c]
                if (b, c) not in after or total < after[b, c][0]:
                    after[b, c] = (total, (path, letter))
        best = after
    path = min((cost + costs[a][b][0], path) for (a, b), (cost, path) in best.items())[1]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def _class_of(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter in " " else CLASSES - 1


def _read_double(double: re.Match, costs: list) -> str:
    """One or both of two equal letters. With only letters around them, the lattice's best
    path depends on their neighbours alone."""
    word, (start, end) = double.string, double.span()
    a, b, c = (_class_of(word[i:j]) for i, j in ((max(start - 1, 0), start), (start, start + 1), (end, end + 1)))
    return double[1] if DROP_DOUBLE + costs[a][b][c] < costs[a][b][b] + costs[b][b][c] else double[0]


def doubtful_spaces(costs: np.ndarray) -> np.ndarray:
    """Whether a space is likelier to split a word than to end one, by the classes of the
    two characters before it and the two after it."""
    a, b, c, d = np.ogrid[:CLASSES, :CLASSES, :CLASSES, :CLASSES]
    doubtful = DROP_SPACE + costs[a, b, c] + costs[b, c, d] < costs[a, b, 0] + costs[b, 0, c] + costs[0, c, d]
    doubtful[:, 0] = doubtful[:, :, 0] = False  # signs end words
    return doubtful


def parts_of(word: str) -> list[str]:
    """A restored word and its beginnings, as the scores know them."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def possible_starts(parts: Iterable[str]) -> set[str]:
    """First three letters, as written, of all words of letters that may be read as one of
    the parts: reading such a word only drops repeated letters."""
    stretch = lambda p, times: "".join(letter * n for letter, n in zip(p, times))[:3]
    return {stretch(p.rstrip("$"), times) for p in parts for times in product((1, 2, 3), repeat=3)}


class Speller(dict):
    """Remembers a value for each word as written, worked out from the restored word.

    If only some `parts` give a value, words that can't be read as any of them are not
    restored; they have the value of no reading. Up to `pieces` pieces are read as one word.
    """

    def __init__(self, costs: np.ndarray, value, parts: Iterable[str] | None = None, pieces: int = 3):
        super().__init__()
        self.pieces = pieces
        self.costs, self.value = costs.tolist(), value
        self.starts, self.nothing = None if parts is None else possible_starts(parts), value(())
        self.doubtful, self.classes = doubtful_spaces(costs), class_table()

    def __missing__(self, word: str):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word.isalpha():
            if self.starts is not None and word[:3] not in self.starts:
                self[word] = self.nothing
                return self.nothing
            self[word] = found = self.value({word, restore(word, self.costs)})  # a double letter may be meant
            return found
        core = word.strip(OUTER)
        if core.isalpha() and word.startswith(core):
            self[word] = found = self[core]
            return found
        read = restore(core, self.costs).split() if WORDLIKE.search(core) else []
        # words end in doubt within a run of letters, so pieces are also read as one
        readings = {joined for i in range(len(read)) for joined in accumulate(read[i : i + self.pieces]) if len(joined) <= LONGEST_WORD or joined == read[i]}
        if core.isalpha():
            readings.add(core)
        if core != word and (word[0] in LOOK_ALIKES or word[-1] in LOOK_ALIKES) and WORDLIKE.search(word) and not word.startswith(core):
            readings.add(restore(word, self.costs))
        self[word] = found = self.value(readings)
        return found

    def words(self, text: str) -> set[str]:
        """The words of a text, and the runs of pieces that words may have been split into."""
        words = text.lower().split()
        found = set(words)
        if len(words) < 2:
            return found
        single = np.fromiter(map(len, words), np.int64, len(words)) == 1
        held = np.frombuffer(f"  {' '.join(words)}  ".encode(), np.uint8)
        spaces = np.flatnonzero(held[2:-2] == 32) + 2
        around = self.classes[held]
        split = self.doubtful[around[spaces - 2], around[spaces - 1], around[spaces + 1], around[spaces + 2]] | (single[1:] & single[:-1])
        found.update([words[i] + words[i + 1] for i in np.flatnonzero(split).tolist()])
        edges = np.flatnonzero(np.diff(split, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        longer = ends - starts > 1
        for start, end in zip(starts[longer].tolist(), ends[longer].tolist()):
            # only among single letters does one space depend on the next
            between = " " if (single[start:end] & single[start + 1 : end + 1]).any() else ""
            found.add(between.join(words[start : end + 1]))
        return found


def fit_word_scores(docs: DataFrame, labels: DataFrame, costs: np.ndarray, max_docs: int = TRAINING_DOCS) -> dict[str, float]:
    """Weight of evidence, in nats, of the words and beginnings that toxic texts prefer.

    `docs` has doc_id and text, `labels` doc_id and toxic (0 or 1). At most `max_docs`
    documents of each label are used, drawn by hash. Parts that toxic texts prefer are
    candidates. Those that clean texts all but avoid, far beyond chance, are taken. The
    others must explain toxic texts that no earlier choice does: ordinary words that
    merely occur in toxic texts explain nothing new.
    """
    sample = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for label in (0, 1)]
    chosen = sample[0].union(sample[1]).select(F.col("doc_id").alias("chosen_id"), "toxic")
    # at most twice max_docs ids are sent to where the texts are; no text is shuffled for it
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("text", "toxic")
    # copies of a text share the three long words with the least hashes; one copy is enough
    long_words = F.array_distinct(F.filter(F.split(F.lower("text"), r"\s+"), lambda w: F.length(w) > 7))
    rarest = F.slice(F.array_sort(F.transform(long_words, lambda w: F.xxhash64(w))), 1, 3)
    texts = texts.withColumn("copy_of", F.when(F.size(rarest) == 3, F.xxhash64(rarest)).otherwise(F.xxhash64("text")))
    texts = materialize(texts.dropDuplicates(["copy_of", "toxic"]).drop("copy_of"), "toxicity-training")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(costs, lambda readings: [p for r in readings if r for p in parts_of(r)])
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1)):
                seen[toxic.as_py()].update({p for w in speller.words(text.as_py()) for p in speller[w]})
            parts = list(seen[0] | seen[1])
            columns = [pa.array(parts, pa.string()), *(pa.array([s[p] for p in parts], pa.int64()) for s in seen)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "clean", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    parts = texts.mapInArrow(count, "part string, clean long, toxic long").groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = F.lit(sizes[1] / (sizes[0] + sizes[1]))
    n = F.col("clean") + F.col("toxic")
    surprise = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    strength = 2 * (surprise(F.col("toxic"), n * share) + surprise(F.col("clean"), n * (1 - share)))
    odds = F.log((F.col("toxic") / sizes[1]) / ((F.col("clean") + 0.5) / sizes[0]))
    # 15 on the chi-square scale: about one part in ten thousand gets there by chance
    preferred = parts.where((F.col("toxic") / (n + 0.5) > MIN_PRECISION) & (strength > 15))
    found = preferred.select("part", "clean", "toxic", odds.alias("odds"), strength.alias("strength")).collect()
    found.sort(key=lambda r: (-r["strength"], r["part"]))
    place = {r["part"]: i for i, r in enumerate(found)}

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(costs, lambda readings: [place[p] for r in readings if r for p in parts_of(r) if p in place], place)
        for batch in batches:
            held = [sorted({p for w in speller.words(t.as_py()) for p in speller[w]}) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32()))], ["held"])

    clean = np.array([r["clean"] for r in found])
    certain = {i for i, r in enumerate(found) if r["strength"] > CERTAIN and r["toxic"] > 50 * r["clean"]}
    scores = {found[i]["part"]: found[i]["odds"] for i in certain}
    held = [r["held"] for r in texts.where("toxic = 1").select("text").mapInArrow(locate, "held array<int>").toLocalIterator()]
    unexplained = {i: np.array(h, np.int64) for i, h in enumerate(held) if h and certain.isdisjoint(h)}
    holders, gain = defaultdict(list), np.zeros(len(found), np.int64)
    for i, parts in unexplained.items():
        gain[parts] += 1
        for part in parts.tolist():
            holders[part].append(i)
    while len(found):
        useful = (gain >= MIN_TEXTS) & (gain > MIN_PRECISION * (gain + clean))
        if not useful.any():
            break
        best = int(np.argmax(np.where(useful, gain - 5 * clean, -np.inf)))
        scores[found[best]["part"]] = found[best]["odds"]
        for i in holders[best]:
            gain[unexplained.pop(i, [])] -= 1
    return scores


def score_text(words: Iterable[str], speller: Speller, prior: float) -> float:
    """Chance that any of the words makes its text toxic."""
    clean = 1 - prior / 4
    for odds in map(speller.__getitem__, words):
        if odds:
            clean *= 1 / (1 + np.exp(odds) * prior / (1 - prior))
    return 1 - clean


def score_toxicity(docs: DataFrame, labels: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """`docs` with the columns toxicity (0 to 1) and, from 0.5 on, is_toxic.

    Learns from `labels` (doc_id, toxic) and the texts of `training`, by default `docs`;
    rows with a null are left out, and scores see the text alone. Null and empty texts get
    the low score of a text without any telling word. Without labels of both kinds no text
    is toxic. Rows keep their other columns, whatever their names; repeated rows are
    scored alike.
    """
    return _score(docs, labels, training).toDF(*docs.columns, "toxicity", "is_toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the rows that `score_toxicity` finds toxic; same columns."""
    return _score(docs, labels, None).where("NOT is_toxic").drop("toxicity", "is_toxic").toDF(*docs.columns)


def _score(docs: DataFrame, labels: DataFrame, training: DataFrame | None) -> DataFrame:
    """The columns of `docs`, numbered, and the scores."""
    labels = labels.dropna(subset=["doc_id", "toxic"]).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    costs = character_costs(count_trigrams(docs))
    odds = fit_word_scores(docs if training is None else training, labels, costs)
    rate = labels.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    prior = min(max(rate, 0.01), 0.5)
    shared = docs.sparkSession.sparkContext.broadcast((costs, odds))
    at = docs.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs, odds = shared.value
        best = lambda readings: max((odds.get(p, 0.0) for r in readings if r for p in parts_of(r)), default=0.0)
        speller = Speller(costs, best, odds, pieces=LONGEST_WORD)  # a word may be cut anywhere
        for batch in batches:
            scores = [score_text(speller.words(t.as_py() or ""), speller, prior) for t in batch.column(at)]
            columns = [*batch.columns, pa.array(scores, pa.float64()), pa.array([s >= 0.5 for s in scores], pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, [*(f"c{i}" for i in range(len(batch.columns))), "toxicity", "is_toxic"])

    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    schema = ", ".join(f"{c} {kind}" for c, kind in numbered.dtypes) + ", toxicity double, is_toxic boolean"
    return numbered.mapInArrow(score, schema)

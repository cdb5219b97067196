"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, gives every byte a probability per
language, and averages them over the document. It is trained here, in numpy, by
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that one run of the network reads; longer texts are read in several runs.
SPAN = 64
HIDDEN = 8
#: Training documents per language, and spans of training text per document, at most.
TRAINING_DOCS = 400
TRAINING_SPANS = 6
#: Spans that the network reads side by side.
BATCH = 2048
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Weights per direction (forward, backward) and of the output layer."""

    languages: tuple[str, ...]
    inputs: np.ndarray  # (2, 3 * hidden, 256): reset, update and candidate, for each byte
    states: np.ndarray  # (2, 3 * hidden, hidden)
    outputs: np.ndarray  # (languages, 2 * hidden)
    bias: np.ndarray  # (languages, 1)


def label_positions(model: LanguageModel, spans: np.ndarray) -> np.ndarray:
    """Probability of each language at every byte: (positions, languages, spans)."""
    span, n = spans.shape[1], len(spans)
    hidden = model.states.shape[2]
    scores = np.empty((span, len(model.languages), n), np.float32)
    for way, steps in enumerate((range(span), range(span - 1, -1, -1))):
        output = model.outputs[:, way * hidden : (way + 1) * hidden]
        h = np.zeros((hidden, n), np.float32)
        for t in steps:
            h = _step(model.inputs[way], model.states[way], spans[:, t], h)[0]
            if way:
                scores[t] += output @ h
            else:
                scores[t] = output @ h + model.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def document_probabilities(model: LanguageModel, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean over its bytes of each language's probability, per document.

    `data` holds the documents' bytes one after another, `ends` where each one ends.
    Every document needs at least one byte.
    """
    sizes = np.diff(ends, prepend=0)
    spans = -(-sizes // SPAN)
    doc = np.repeat(np.arange(len(ends)), spans)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(spans) - spans, spans)
    start = (ends - sizes)[doc] + number * SPAN
    length = np.minimum(ends[doc] - start, SPAN)
    padded = np.append(data, np.zeros(SPAN, np.uint8))
    total = np.zeros((len(ends), len(model.languages)))
    for at in range(0, len(doc), BATCH):
        own = slice(at, at + BATCH)
        inside = np.arange(SPAN) < length[own, None]
        window = np.where(inside, padded[start[own, None] + np.arange(SPAN)], 0).astype(np.uint8)
        found = label_positions(model, window)
        pooled = np.einsum("tln,nt->nl", found, inside.astype(np.float32))
        np.add.at(total, doc[own], pooled)
    return total / sizes[:, None]


def fit_language_model(spans: np.ndarray, labels: np.ndarray, languages: tuple[str, ...], hidden: int = HIDDEN, steps: int = 400, batch: int = 192, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train on byte spans (n, SPAN) with a language index each, by Adam."""
    draw = np.random.default_rng(seed)
    weights = [
        draw.normal(0, 0.3, (2, 3 * hidden, 256)), draw.normal(0, hidden**-0.5, (2, 3 * hidden, hidden)),
        draw.normal(0, 0.3, (len(languages), 2 * hidden)), np.zeros((len(languages), 1)),
    ]
    weights = [w.astype(np.float32) for w in weights]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(spans), batch)
        slopes = _slopes(weights, spans[rows], labels[rows])
        pace = rate * min(1, step / 20) * (1 - 0.9 * step / steps)
        for w, g, m, s in zip(weights, slopes, mean, square):
            np.clip(g, -1, 1, out=g)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, *weights)


def has_letter(text: str) -> bool:
    """Whether a text has any letter; fractions, raised digits and numerals are none."""
    return any(map(str.isalpha, text))


def training_spans(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray, tuple[str, ...]]:
    """Spans of labelled text: at most `max_docs` documents per language, drawn by hash.

    Each gives up to TRAINING_SPANS spans, from anywhere in its text.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # a draw that surely holds enough documents keeps common languages small before the ranking
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = labelled.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(4.0 * max_docs * (1 << 30)) / F.col("size"))
    chosen = drawn.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= max_docs)
    chosen = chosen.select(F.col("doc_id").alias("chosen_id")).distinct()
    room = F.greatest(F.char_length("text") - SPAN, F.lit(1))
    cuts = F.transform(F.sequence(F.lit(1), F.lit(TRAINING_SPANS)), lambda i: F.substring("text", F.pmod(F.xxhash64("doc_id", i), room).cast("int") + 1, F.lit(SPAN)))
    rows = labelled.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id")).select("lang", cuts.alias("cuts")).collect()
    languages = tuple(sorted({r["lang"] for r in rows}))
    pairs = sorted((r["lang"], cut) for r in rows for cut in r["cuts"] if has_letter(cut))
    spans = np.zeros((len(pairs), SPAN), np.uint8)
    for i, (_, cut) in enumerate(pairs):
        data = np.frombuffer(cut.encode()[:SPAN], np.uint8)
        spans[i, : len(data)] = data
    return spans, np.array([languages.index(lang) for lang, _ in pairs], np.int64), languages


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The language of every whole text of `docs`, learned from `training`.

    `training` has doc_id, text and lang; predictions see the text alone. Null texts and
    texts without a letter get `und` and score 0. If no training text has a language,
    every text does. Repeated rows give one row each. An empty table gives no rows.

    Returns doc_id, lang_pred and score, the mean probability of that language.
    """
    spans, labels, languages = training_spans(training)
    model = fit_language_model(spans, labels, languages) if len(spans) else None
    shared = docs.sparkSession.sparkContext.broadcast(model and tuple(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value and LanguageModel(*shared.value)
        for batch in batches:
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            texts = batch.column(1)
            known = [i for i, t in enumerate(texts) if own and t.is_valid and has_letter(t.as_py())]
            if known:
                parts = [np.frombuffer(texts[i].as_buffer(), np.uint8) for i in known]
                found = document_probabilities(own, np.concatenate(parts), np.cumsum([len(p) for p in parts]))
                names[known] = np.array(own.languages, object)[found.argmax(axis=1)]
                scores[known] = np.clip(found.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _step(inputs: np.ndarray, states: np.ndarray, data: np.ndarray, h: np.ndarray) -> tuple:
    """One gated step: the next state, and what its slopes need."""
    hidden = len(h)
    given, kept = inputs.take(data, axis=1), states @ h
    gates = given[: 2 * hidden] + kept[: 2 * hidden]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    reset, update = gates[:hidden], gates[hidden:]
    candidate = reset * kept[2 * hidden :]
    candidate += given[2 * hidden :]
    np.tanh(candidate, out=candidate)
    after = h - candidate
    after *= update
    after += candidate
    return after, reset, update, candidate, kept[2 * hidden :]


def _slopes(weights: list[np.ndarray], spans: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross-entropy over all positions, through time."""
    inputs, states, outputs, bias = weights
    n, span = spans.shape
    hidden = states.shape[2]
    orders = (range(span), range(span - 1, -1, -1))
    trace, reached = ([], []), np.empty((span, 2 * hidden, n), np.float32)
    for way, order in enumerate(orders):
        h = np.zeros((hidden, n), np.float32)
        for t in order:
            after, *seen = _step(inputs[way], states[way], spans[:, t], h)
            trace[way].append((t, h, *seen))
            reached[t, way * hidden : (way + 1) * hidden] = h = after
    scores = outputs @ reached + bias
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    error = scores / scores.sum(axis=1, keepdims=True)
    error[:, labels, np.arange(n)] -= 1
    error *= (spans.T != 0)[:, None]
    error /= max(1, np.count_nonzero(spans))
    slopes = [np.zeros_like(w) for w in weights]
    slopes[2] = np.einsum("tln,thn->lh", error, reached)
    slopes[3] = error.sum(axis=(0, 2))[:, None]
    back = outputs.T @ error
    for way in range(2):
        onward = np.zeros((hidden, n), np.float32)
        pushed = np.empty((span, 3 * hidden, n), np.float32)
        for t, h, reset, update, candidate, kept in reversed(trace[way]):
            slope = onward + back[t, way * hidden : (way + 1) * hidden]
            to_candidate = slope * (1 - update) * (1 - candidate**2)
            to_update = slope * (h - candidate) * update * (1 - update)
            to_reset = to_candidate * kept * reset * (1 - reset)
            pushed[t] = np.concatenate([to_reset, to_update, to_candidate])
            inner = np.concatenate([to_reset, to_update, to_candidate * reset])
            slopes[1][way] += inner @ h.T
            onward = slope * update + states[way].T @ inner
        each = pushed.transpose(1, 0, 2).reshape(3 * hidden, -1)
        data = spans.T.ravel()
        for row in range(3 * hidden):
            slopes[0][way, row] = np.bincount(data, each[row], 256)
    return slopes

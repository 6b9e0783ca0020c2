"""Toxic documents, found by a support vector machine over a subsequence string kernel.

The kernel compares two words by the letter triples they share in order, also
with other letters in between: a triple counts less the wider it is spread.  So
a misspelt, stretched or punctuated insult stays close to the plain one.  A few
landmark words span the space (Nyström), which makes the machine a linear one;
folded back over the landmarks it becomes one weight per letter triple, so any
new word is judged by a table look-up.

Labels belong to documents, and most sentences of a toxic document are
harmless.  A toxic sentence is therefore represented by the word that speaks
most for toxicity, first by how much more often it occurs in toxic documents,
then by the machine's own judgement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.samples import drawn_passages
from snapdiff.llm.staging import CACHE_LIMIT, LONGEST_CACHED, process_cache
from snapdiff.llm.word_features import ALPHABET, EDGE, letter_codes

TRAIN_DOCS = 1_000
TRAIN_CHARS = 100_000
LANDMARKS = 640
DECAY = 0.6
SPREAD = 5
THRESHOLD = 0.7
ROUNDS = 3
HARD_WORDS = 3_000
CLEARLY = 0.8

NOT_LETTERS = re.compile(r"[\W\d_]+")
SPELT_OUT = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){3,}(?!\w)")
SENTENCE = re.compile(r"[.!?\n]+")


def text_words(text: str) -> list[str]:
    """Lower-case words between white space; words spelt out letter by letter are joined."""
    if SPELT_OUT.search(text):
        text = SPELT_OUT.sub(lambda m: NOT_LETTERS.sub("", m[0]), text)
    return text.lower().split()


def spreads(codes: np.ndarray, edges: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, float]]:
    """For every way to spread three letters: the first letter's places, the triple there, if it is one, and its weight."""
    word = np.repeat(np.arange(len(edges), dtype=np.int32), np.diff(edges, append=len(codes)))
    letter = codes != EDGE
    for far in range(2, min(SPREAD + 1, len(codes))):
        inside = (word[:-far] == word[far:]) & letter[:-far]
        for mid in range(1, far):
            triple = (codes[:-far] * ALPHABET + codes[mid : mid - far]) * ALPHABET + codes[far:]
            yield slice(0, len(codes) - far), triple, inside, DECAY ** (far - 2)


def word_norms(edges: np.ndarray) -> np.ndarray:
    """Length of each word's feature vector if no triple repeats, from the number of its letters."""
    letters = np.diff(edges) - 1
    square = sum((far - 1) * np.maximum(letters - far, 0) * DECAY ** (2 * far - 4) for far in range(2, SPREAD + 1))
    return np.sqrt(np.maximum(square, 1e-9))


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(word, triple, weight)`` of every letter triple of every word, scaled to about one unit per word."""
    codes, edges = letter_codes(words)
    owner = np.repeat(np.arange(len(edges)), np.diff(edges, append=len(codes)))
    found = [(owner[at][real], triple[real], np.full(real.sum(), weight)) for at, triple, real, weight in spreads(codes, edges)]
    word, triple, weight = (np.concatenate(column) for column in zip(*found, strict=True))
    return word, triple, weight / word_norms(edges)[word]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word to each landmark, between 0 and 1."""
    word, triple, weight = triples(landmarks)
    table = np.zeros((ALPHABET**3, len(landmarks)), np.float32)
    np.add.at(table, (triple, word), weight)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 250):
        word, triple, weight = triples(words[start : start + 250])
        if len(word):
            used, place = np.unique(triple, return_inverse=True)
            own = np.bincount(word * len(used) + place, weight, (word.max() + 1) * len(used)).reshape(-1, len(used))
            out[start : start + len(own)] = own.astype(np.float32) @ table[used]
    return out


def fit_svm(features: np.ndarray, sign: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, solved exactly over the rows inside the margin."""
    weights = np.zeros(features.shape[1])
    for _ in range(8):
        inside = sign * (features @ weights) < 1
        root = np.sqrt(cost[inside]).astype(np.float32)
        rows = features[inside] * root[:, None]
        solved = np.linalg.solve(rows.T @ rows + np.eye(features.shape[1]) * 0.02, rows.T @ (root * sign[inside]))
        if np.allclose(solved, weights, atol=1e-8):
            break
        weights = solved
    return weights


@dataclass(frozen=True)
class ToxicWords:
    """A weight per letter triple, the machine's offset, and the scale of the final probability."""

    weights: np.ndarray
    offset: float
    scale: tuple[float, ...]

    def judge(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the border; positive is toxic."""
        codes, edges = letter_codes(words)
        total = np.zeros(len(codes), np.float32)
        for at, triple, real, weight in spreads(codes, edges):
            total[at] += self.weights[triple] * real * weight
        return np.add.reduceat(total, edges)[:-1] / word_norms(edges) + self.offset

    def evidence(self, texts: list[str | None], seen: dict[str, float]) -> np.ndarray:
        """Per text the logarithm of how many words are clearly toxic, and their share of all words."""
        found = [text_words(text or "") for text in texts]
        new = list(set().union(*found).difference(seen))
        if new:
            seen.update(zip(new, self.judge(new).tolist(), strict=True))
        toxic = np.array([sum(seen[w] > CLEARLY for w in words) for words in found])
        for word in new:
            if len(word) > LONGEST_CACHED:
                del seen[word]
        return np.column_stack([np.log1p(toxic), toxic / np.maximum([len(words) for words in found], 1)])

    def score(self, texts: list[str | None], seen: dict[str, float]) -> np.ndarray:
        """Probability that each text is toxic."""
        at = self.scale[0] + self.evidence(texts, seen) @ self.scale[1:]
        return 1 / (1 + np.exp(-np.clip(at, -50, 50)))


HARMLESS = ToxicWords(np.zeros(ALPHABET**3), -1.0, (-4.0, 1.0, 0.0))


def learn_words(texts: list[str], labels: np.ndarray) -> ToxicWords:
    """Weights that tell the words of toxic documents; without both labels, or telling words, all are harmless."""
    if labels.all() or not labels.any():
        return HARMLESS
    vocabulary: dict[str, int] = {}
    number = lambda sentence: np.array(sorted({vocabulary.setdefault(NOT_LETTERS.sub("", w), len(vocabulary)) for w in text_words(sentence)}), np.int32)
    sentences = [[number(s) for s in SENTENCE.split(text) if s.strip()] for text in texts]
    count, total = np.zeros((2, len(vocabulary))), np.zeros(2)
    for label, sentence in {(int(label), s.tobytes()) for doc, label in zip(sentences, labels, strict=True) for s in doc}:
        count[label, np.frombuffer(sentence, np.int32)] += 1
        total[label] += 1
    telling = np.log((count[1] + 0.5) / total[1]) - np.log((count[0] + 0.5) / total[0])
    words = np.array(list(vocabulary), object)
    clean = np.flatnonzero(count[0] > 0)
    common = clean[np.argsort(-count[0][clean], kind="stable")][:3_000]
    rng = np.random.default_rng(7)
    negative = np.union1d(common, rng.choice(clean, min(len(clean), 8_000), replace=False))
    least = max(3, 0.004 * labels.sum())
    seeds = np.flatnonzero((count[1] >= least) & (count[0] <= 0.02 * count[1]))
    witnesses = seeds[np.argsort(-telling[seeds] * np.log1p(count[1][seeds]), kind="stable")][:600]
    if not len(witnesses):
        return HARMLESS
    model = HARMLESS
    for _ in range(ROUNDS):
        half = min(len(witnesses), LANDMARKS * 2 // 3)
        landmarks = [*words[witnesses[:half]], *words[rng.choice(negative, min(len(negative), LANDMARKS - half), replace=False)]]
        among = kernel(landmarks, landmarks)
        values, vectors = np.linalg.eigh(among + np.eye(len(landmarks)) * 1e-3)
        root = vectors / np.sqrt(np.maximum(values, 1e-6))
        rows = np.concatenate([witnesses, negative])
        features = np.column_stack([kernel(list(words[rows]), landmarks) @ root.astype(np.float32), np.ones(len(rows), np.float32)])
        sign = np.where(np.arange(len(rows)) < len(witnesses), 1.0, -1.0)
        often = np.sqrt(count[1][witnesses])
        cost = np.concatenate([often / often.sum() * len(negative) / 4, np.ones(len(negative))])
        solved = fit_svm(features, sign, cost)
        del features
        word, triple, weight = triples(landmarks)
        folded = np.bincount(triple, (root @ solved[:-1])[word] * weight, ALPHABET**3)
        model = ToxicWords(folded, float(solved[-1]), (0.0, 1.0, 0.0))
        judged = np.concatenate([model.judge(list(words[at : at + 20_000])) for at in range(0, len(words), 20_000)])
        negative = np.union1d(negative, clean[np.argsort(-judged[clean], kind="stable")][:HARD_WORDS])
        more = []
        for doc, label in zip(sentences, labels, strict=True):
            for sentence in doc if label else ():
                best = sentence[judged[sentence].argmax()]
                if judged[best] > 0 and count[0][best] == 0 and count[1][best] > 1:
                    more.append(best)
        kept, times = np.unique([*more, *witnesses], return_counts=True)
        witnesses = kept[np.argsort(-times, kind="stable")][:1_500]
    return ToxicWords(model.weights.astype(np.float32), model.offset, HARMLESS.scale)


def fit_scale(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Turns evidence into a probability; more evidence never lowers it, so weights below zero are left out."""
    used = [0, 1, 2]
    while True:
        design, scale = np.column_stack([np.ones(len(evidence)), evidence])[:, used], np.zeros(len(used))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(design @ scale, -30, 30)))
            hessian = (design * (p * (1 - p))[:, None]).T @ design + np.eye(len(used)) * 0.002
            scale = scale + np.linalg.solve(hessian, design.T @ (labels - p) - 0.002 * scale)
        lowest = min(range(1, len(used)), key=lambda i: scale[i], default=0)
        if not lowest or scale[lowest] >= 0:
            return tuple(float(scale[used.index(i)]) if i in used else 0.0 for i in range(3))
        del used[lowest]


def train(texts: list[str], toxic: list[int]) -> ToxicWords:
    """Fit on labelled documents; without both labels every text is judged harmless.

    The probability's scale comes from a third of the documents, judged by the
    words of the others: documents that chose the words would look too clear.
    """
    labels = np.array(toxic, bool)
    model = learn_words(texts, labels)
    if model is HARMLESS:
        return model
    rank = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    aside = rank % 3 == 0
    judge = learn_words([t for t, a in zip(texts, aside, strict=True) if not a], labels[~aside])
    if judge is HARMLESS or not labels[aside].any():
        judge, aside = model, np.ones(len(texts), bool)
    apart, seen = [t for t, a in zip(texts, aside, strict=True) if a], {}
    evidence = np.concatenate([judge.evidence(apart[at : at + 100], seen) for at in range(0, len(apart), 100)])
    return replace(model, scale=fit_scale(evidence, labels[aside]))


def train_on(docs: DataFrame, labels: DataFrame, max_docs: int = TRAIN_DOCS, max_chars: int = TRAIN_CHARS) -> ToxicWords:
    """Fit on up to ``max_docs`` documents of each label, drawn by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; others are ignored).  Of documents longer than ``max_chars``,
    sentences from all over the text are learned from.  The sample's size does
    not depend on the tables'.
    """
    drawn = [labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for label in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]).dropDuplicates(["doc_id"]))  # at most 2 * max_docs ids
    labelled = docs.filter("text is not null").join(sample, "doc_id").select("doc_id", drawn_passages(F.col("text"), max_chars).alias("text"), "toxic")
    rows = labelled.orderBy("doc_id").collect()
    return train([row.text for row in rows], [row.toxic for row in rows])


def toxicity(text: Column, model: ToxicWords) -> Column:
    """Probability that a text is toxic; NULL and empty texts get that of a text without words."""
    key = hash((model.weights.tobytes(), model.offset))

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        seen = process_cache(key)
        if len(seen) > CACHE_LIMIT:
            seen.clear()
        parts = [model.score(texts[at : at + 256].to_pylist(), seen) for at in range(0, len(texts), 256)]
        return pa.array(np.concatenate([*parts, np.empty(0)]), pa.float64())

    return scores(text)

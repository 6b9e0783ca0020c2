"""Language of documents, word by word, with a linear-chain conditional random field.

Each word speaks for languages through its letter pairs and triples (with edge
marks, so that prefixes and suffixes count separately) and, if the word was
common in training, through the word itself.  Learned transitions tie
neighbouring words together, so a foreign name does not switch the language
but a foreign sentence does.  Forward-backward gives every word's
probabilities; a document's language is the one most of its words speak.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.llm.samples import drawn_passages
from snapdiff.llm.staging import CACHE_LIMIT, LONGEST_CACHED, process_cache
from snapdiff.llm.word_features import ALPHABET, letter_codes

UNKNOWN = "und"
TRAIN_DOCS = 250
TRAIN_CHARS = 2_600
LEXICON = 4_000
CHAIN = 64
STEPS = 60
TEXTS_AT_ONCE = 128
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, a weight row per letter pair and triple, one per lexicon word, and the transition factors."""

    languages: tuple[str, ...]
    grams: np.ndarray
    lexicon: dict[str, np.ndarray]
    transitions: np.ndarray

    def emissions(self, words: list[str]) -> np.ndarray:
        """Factor of each language for each word."""
        known = np.array([self.lexicon.get(w, self.lexicon[""]) for w in words])
        return softmax(gram_sums(words, self.grams) + known)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return (powers / powers.sum(axis=-1, keepdims=True)).astype(np.float32)


def gram_ids(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At each letter or edge mark, the triple and the pair that start there; the last places wrap to the edge."""
    one, two = np.roll(codes, -1), np.roll(codes, -2)
    return (codes * ALPHABET + one) * ALPHABET + two, ALPHABET**3 + codes * ALPHABET + one


def gram_sums(words: list[str], grams: np.ndarray) -> np.ndarray:
    codes, edges = letter_codes(words)
    triple, pair = gram_ids(codes)
    total = np.add.reduceat(grams[triple] + grams[pair], edges, axis=0)[:-1]
    return total / np.sqrt(np.diff(edges))[:, None]


def forward_backward(factors: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities and summed transition probabilities of chains ``factors[step, chain, language]``.

    Steps after a chain's end have equal factors, which leave the others untouched.
    """
    steps = len(factors)
    ahead, behind = np.empty_like(factors), np.empty_like(factors)
    ahead[0] = factors[0] / factors[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (ahead[t - 1] @ transitions) * factors[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    behind[-1] = 1
    pairs = np.zeros_like(transitions)
    for t in range(steps - 1, 0, -1):
        right = factors[t] * behind[t]
        now = right @ transitions.T
        scale = (ahead[t - 1] * now).sum(axis=1, keepdims=True)
        pairs += (ahead[t - 1] / scale).T @ right * transitions
        behind[t - 1] = now / now.sum(axis=1, keepdims=True)
    words = ahead * behind
    return words / words.sum(axis=2, keepdims=True), pairs


def train(texts: list[str], langs: list[str]) -> LanguageModel:
    """Fit on documents of known language, by gradient steps on code-switched chains made of their passages."""
    languages = tuple(sorted(set(langs)))
    if not languages:
        return LanguageModel((UNKNOWN,), np.zeros((ALPHABET**3 + ALPHABET**2, 1)), {"": np.zeros(1)}, np.ones((1, 1)))
    rng = np.random.default_rng(5)
    passages: list[tuple[list[str], int]] = []
    for text, lang in zip(texts, langs, strict=True):
        words = text.lower().split()
        at = 0
        while at < len(words):
            size = int(rng.integers(4, 40))
            passages.append((words[at : at + size], languages.index(lang)))
            at += size
    rng.shuffle(passages)
    tokens = [w for words, _ in passages for w in words]
    labels = np.repeat([label for _, label in passages], [len(words) for words, _ in passages])
    chains = len(tokens) // CHAIN
    if not chains:
        tokens, labels, chains = (tokens * CHAIN)[:CHAIN], np.tile(labels, CHAIN)[:CHAIN], 1
    tokens, labels = tokens[: chains * CHAIN], labels[: chains * CHAIN]
    common = [w for w, _ in Counter(tokens).most_common(LEXICON)]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys([*common, *tokens]))}
    ids = np.array([vocabulary[w] for w in tokens])
    codes, edges = letter_codes(list(vocabulary))
    owner = np.repeat(np.arange(len(edges)), np.diff(edges, append=len(codes)))
    triple, pair = gram_ids(codes)
    inside = owner < len(vocabulary)
    grams = np.zeros((ALPHABET**3 + ALPHABET**2, len(languages)))
    known = np.zeros((len(common), len(languages)))
    steer = np.zeros((len(languages), len(languages)))
    scale = 1 / np.sqrt(np.diff(edges))[:, None]
    truth = np.eye(len(languages))[labels]
    by_step = lambda values: values.reshape(chains, CHAIN, -1).swapaxes(0, 1)
    switches = by_step(truth)
    seen_pairs = np.einsum("tci,tcj->ij", switches[:-1], switches[1:])
    squares = [np.full_like(w, 1e-6) for w in (grams, known, steer)]
    for _ in range(STEPS):
        scores = np.add.reduceat(grams[triple] + grams[pair], edges, axis=0)[:-1] * scale
        scores[: len(common)] += known
        probabilities, pairs = forward_backward(by_step(softmax(scores)[ids]), np.exp(steer))
        miss = truth - probabilities.swapaxes(0, 1).reshape(len(ids), -1)
        by_word = np.column_stack([np.bincount(ids, column, len(vocabulary)) for column in miss.T])
        spread = (by_word * scale)[owner[inside]]
        slope = np.column_stack(
            [np.bincount(triple[inside], c, len(grams)) + np.bincount(pair[inside], c, len(grams)) for c in spread.T]
        )
        slopes = (slope / len(ids) - 1e-7 * grams, by_word[: len(common)] / len(ids) - 1e-6 * known, (seen_pairs - pairs) / len(ids) - 1e-5 * steer)
        for weights, step, square in zip((grams, known, steer), slopes, squares, strict=True):
            square *= 0.9
            square += 0.1 * step**2
            weights += 0.1 * step / np.sqrt(square + 1e-12)
    lexicon = {"": np.zeros(len(languages))} | {w: known[i] for i, w in enumerate(common)}
    return LanguageModel(languages, grams.astype(np.float32), lexicon, np.exp(steer).astype(np.float32))


def train_on(docs: DataFrame, max_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Fit on up to ``max_docs`` documents per language, drawn by a hash of their ids; ``docs`` has ``text`` and ``lang``.

    Of each drawn document some hundred words from all over the text are learned from.
    """
    usable = docs.filter("lang is not null and text is not null")
    ids = usable.select("doc_id", "lang", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")).alias("n"))
    drawn = F.broadcast(ids.filter(F.col("n") <= max_docs).select("doc_id").distinct())
    chosen = usable.join(drawn, "doc_id", "left_semi").select("doc_id", drawn_passages(F.col("text"), TRAIN_CHARS).alias("text"), "lang")
    rows = chosen.orderBy("doc_id").collect()
    return train([row.text for row in rows], [row.lang for row in rows])


def language_spans(labels: np.ndarray, sizes: np.ndarray, languages: tuple[str, ...]) -> pa.Array:
    """Runs of words with the same label in each text; ``sizes`` has the number of labelled words of each."""
    ends = np.cumsum(sizes)
    begins = ends - sizes
    first = np.zeros(len(labels) + 1, bool)
    first[begins] = first[-1] = True
    first[1:-1] |= labels[1:] != labels[:-1]
    at = np.flatnonzero(first)
    offsets = np.searchsorted(at, np.append(begins, len(labels)))
    base = np.repeat(begins, np.diff(offsets))
    start, end = at[:-1] - base, at[1:] - base
    fields = [pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(languages).take(pa.array(labels[at[:-1]]))]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(SPANS.value_type)))


def judge_texts(
    model: LanguageModel, texts: list[str | None], seen: dict[str, int], table: list[np.ndarray]
) -> tuple[list[str], np.ndarray, pa.Array]:
    """Language, certainty and language spans of each text; ``seen`` and ``table`` remember the factors of words."""
    words = [(text or "").lower().split() for text in texts]
    new = list(set().union(*words).difference(seen))
    if new:
        known = len(table[0]) if table else 0
        seen.update(zip(new, range(known, known + len(new)), strict=True))
        grown = np.concatenate([*table, model.emissions(new)])
        table[:] = [grown]
    sizes = np.array([len(w) for w in words])
    ids = np.fromiter((i for doc in words for i in map(seen.__getitem__, doc)), np.int64, int(sizes.sum()))
    total = np.zeros((len(texts), len(model.languages)))
    labels = np.zeros(0, np.int64)
    if len(ids):
        # chains of bounded length: long texts are several, and a chain may end early
        pieces = -(-sizes // CHAIN)
        owner = np.repeat(np.arange(len(texts)), pieces)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(np.cumsum(sizes) - sizes, pieces) + place * CHAIN
        length = np.minimum(CHAIN, sizes[owner] - place * CHAIN)
        at = np.arange(CHAIN)[:, None]
        real = at < length
        factors = np.where(real[:, :, None], table[0][ids[np.minimum(start + at, len(ids) - 1)]], np.float32(1))
        probabilities, _ = forward_backward(factors, model.transitions)
        np.add.at(total, owner, (probabilities * real[:, :, None]).sum(axis=0))
        labels = probabilities.argmax(axis=2).T[real.T]
    for word in new:
        if len(word) > LONGEST_CACHED:
            del seen[word]
    share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
    letters = np.array([any(map(str.isalpha, text or "")) for text in texts], bool)
    best = share.argmax(axis=1)
    langs = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
    spans = language_spans(labels[np.repeat(letters, sizes)], np.where(letters, sizes, 0), model.languages)
    return langs, np.where(letters, np.clip(share.max(axis=1), 0, 1), 0.0), spans


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """``(doc_id, lang_pred, score, spans)`` for every row, from the text alone.

    ``spans`` tells which language is spoken where: runs of words (counted from
    0, end exclusive), which cover the text.  ``lang_pred`` is the language that
    most words speak.  NULL texts and texts without a letter are ``und`` with
    score 0 and no spans.
    """
    key = hash(model.grams.tobytes())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = process_cache(key, lambda: {"seen": {}, "table": []})
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                if cache["table"] and len(cache["table"][0]) > CACHE_LIMIT:
                    cache["seen"].clear()
                    cache["table"].clear()
                langs, scores, spans = judge_texts(model, part.column(1).to_pylist(), cache["seen"], cache["table"])
                columns = [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), spans]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])

    rows = docs.select(F.col(id_column).alias("doc_id"), "text")
    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")

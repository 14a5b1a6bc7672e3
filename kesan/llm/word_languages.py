"""The language of every word of a text, and of the text, by a linear-chain conditional random field.

A word's features are its letter n-grams, its first and last letters, itself, and what
the lexicon says: the language that nearly always uses it. Each feature has a weight
for each language, and each pair of languages has one for following one another. The
forward-backward algorithm gives every word the chance of each language in view of
all words around it, so that a sentence in another language inside a text is told from
a single foreign-looking word.

Labels are known for whole documents only. To learn how text changes between
languages, training shuffles passages of labelled documents into one long text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kesan.llm.shingles import mix
from kesan.session import materialize

#: Texts are handled in blocks of about this many characters; a longer one makes its own.
BLOCK_CHARS = 1_000_000
UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """Parameters of features and training.

    most_rows bounds the documents of each language that a fit uses; where there are
    more, those with the smallest hashes of their ids are taken. A word enters the
    lexicon if one language has `purity` of its at least `seen` uses in these.
    """

    bits: int = 18
    most_rows: int = 400
    shares: int = 4
    seen: int = 5
    purity: float = 0.9
    passage: int = 30
    batch: int = 20_000
    passes: int = 3
    rate: float = 0.2


@dataclass(frozen=True)
class Model:
    """Weights of features (hash, language), of the lexicon's answers (language or none, language) and of changes (before, after)."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    features: np.ndarray
    answers: np.ndarray
    changes: np.ndarray


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter, or 0 if it is no letter."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in chars], np.uint64)


def _hashed(salt: int, bits: int, *letters: np.ndarray) -> np.ndarray:
    key = np.full(len(letters[0]), salt, np.uint64)
    with np.errstate(over="ignore"):
        for x in letters:
            key = (key ^ x) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
    return (key >> np.uint64(64 - bits)).astype(np.int64)


class Words:
    """All words of some texts, as features."""

    def __init__(self, texts: list[str], bits: int):
        codes = _letters()[np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = np.cumsum([len(t) + 1 for t in texts])
        is_letter = codes > 0
        begins = np.flatnonzero(is_letter & ~np.concatenate([[False], is_letter[:-1]]))
        self.texts_from = np.concatenate([[0], np.searchsorted(begins, ends)])
        letter = codes[is_letter]
        self.first = np.searchsorted(np.flatnonzero(is_letter), begins)
        self.length = np.diff(np.append(self.first, len(letter)))
        last = self.first + self.length - 1
        # Letters after and before each one within its word, 0 beyond.
        after, before = np.append(letter[1:], 0)[:len(letter)].astype(np.uint64), np.append(0, letter[:-1])[:len(letter)].astype(np.uint64)
        after[last], before[self.first] = 0, 0
        after2, before2 = np.append(after[1:], 0)[:len(letter)].astype(np.uint64), np.append(0, before[:-1])[:len(letter)].astype(np.uint64)
        after2[last], before2[self.first] = 0, 0
        self.grams = [_hashed(1, bits, letter, after), _hashed(2, bits, letter, after, after2)]
        place = np.arange(len(letter)) - np.repeat(self.first, self.length)
        with np.errstate(over="ignore"):
            whole = np.add.reduceat(mix(letter) * (mix(place.astype(np.uint64)) | np.uint64(1)), self.first) if len(begins) else letter
        self.whole = _hashed(3, bits, whole)
        at = lambda salt, where, *x: _hashed(salt, bits, *(y[where] for y in x))
        self.marks = [self.whole, at(4, self.first, letter, after), at(5, self.first, letter, after, after2),
                      at(6, last, letter, before), at(7, last, letter, before, before2)]

    def scores(self, model: Model) -> np.ndarray:
        """Each word's score for each language, from its own features."""
        if not len(self.first):
            return np.zeros((0, len(model.languages)))
        inner = np.add.reduceat(model.features[self.grams[0]] + model.features[self.grams[1]], self.first)
        total = inner / np.sqrt(self.length)[:, None] + model.answers[model.lexicon[self.whole]]
        for x in self.marks:
            total += model.features[x]
        return total


def chances(scores: np.ndarray, changes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward vectors of each word and its exponentiated scores.

    begins: whether a word begins a text. Their product, scaled to a sum of one, is the
    chance of each language. The words are cut into equal runs that advance together:
    first each run's effect as a whole, then the vectors where runs meet, then all.
    """
    n, languages = scores.shape
    length = max(1, int(np.sqrt(n / 4)))
    runs = -(-n // length)
    own = np.ones((runs * length, languages))
    own[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    fresh = np.ones(runs * length, bool)
    fresh[:n] = begins
    own, fresh = own.reshape(runs, length, languages), fresh.reshape(runs, length)
    step = np.exp(changes)

    def forward(vectors: np.ndarray, k: int) -> np.ndarray:
        """(runs, rows, languages) after each run's word k."""
        moved = np.where(fresh[:, k, None, None], vectors.sum(axis=2, keepdims=True), vectors @ step) * own[:, k, None]
        return moved / moved.sum(axis=(1, 2), keepdims=True)

    def backward(vectors: np.ndarray, k: int) -> np.ndarray:
        """(runs, languages) before each run's word k."""
        seen = vectors * own[:, k]
        moved = np.where(fresh[:, k, None], seen.sum(axis=1, keepdims=True), seen @ step.T)
        return moved / moved.sum(axis=1, keepdims=True)

    effect = np.broadcast_to(np.eye(languages), (runs, languages, languages))
    for k in range(length):
        effect = forward(effect, k)
    entry, leave = np.ones((runs, languages)), np.ones((runs, languages))
    for k in range(1, runs):
        entry[k] = entry[k - 1] @ effect[k - 1]
        entry[k] /= entry[k].sum()
        leave[-k - 1] = effect[-k] @ leave[-k]
        leave[-k - 1] /= leave[-k - 1].sum()
    ahead, behind = np.empty_like(own), np.empty_like(own)
    vectors = entry[:, None]
    for k in range(length):
        vectors = forward(vectors, k)
        ahead[:, k] = vectors[:, 0]
    for k in range(length - 1, -1, -1):
        behind[:, k] = leave
        leave = backward(leave, k)
    return tuple(x.reshape(-1, languages)[:n] for x in (ahead, behind, own))


def _shared(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _train(part: pd.DataFrame, languages: tuple[str, ...], lexicon: np.ndarray, settings: Settings) -> Model:
    """Weights after `passes` passes over the shuffled passages of these documents."""
    part = part.sort_values(["order", "text"])
    words = Words(part["text"].tolist(), settings.bits)
    truth = np.repeat([languages.index(x) for x in part["lang"]], np.diff(words.texts_from))
    model = Model(languages, lexicon, *(np.zeros((n, len(languages))) for n in (1 << settings.bits, len(languages) + 1, len(languages))))
    squares = [np.full_like(x, 1e-2) for x in (model.features, model.answers, model.changes)]
    passage = np.arange(len(truth)) // settings.passage
    for turn in range(settings.passes):
        order = np.argsort(np.random.default_rng(turn).permutation(passage.max(initial=0) + 1)[passage], kind="stable")
        for a in range(0, len(order), settings.batch):
            at = order[a:a + settings.batch]
            lengths = words.length[at]
            letters = np.repeat(words.first[at] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            some = Words.__new__(Words)
            some.first, some.length, some.whole = np.cumsum(lengths) - lengths, lengths, words.whole[at]
            some.grams, some.marks = [x[letters] for x in words.grams], [x[at] for x in words.marks]
            begins = np.arange(len(at)) == 0
            ahead, behind, own = chances(some.scores(model), model.changes, begins)
            miss = np.eye(len(languages))[truth[at]] - _shared(ahead * behind)
            pairs = ahead[:-1, :, None] * np.exp(model.changes) * (own * behind)[1:, None]
            change = -(pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            np.add.at(change, (truth[at[:-1]], truth[at[1:]]), 1)
            answer = np.zeros_like(model.answers)
            np.add.at(answer, lexicon[some.whole], miss)
            inner = np.repeat(miss / np.sqrt(lengths)[:, None], lengths, axis=0)
            where = np.concatenate([*some.grams, *some.marks])
            slope = np.stack([np.bincount(where, np.concatenate([inner[:, k]] * 2 + [miss[:, k]] * len(some.marks)), 1 << settings.bits)
                              for k in range(len(languages))], axis=1)
            for weights, gradient, square in zip((model.features, model.answers, model.changes), (slope, answer, change), squares):
                gradient = gradient / np.sqrt(len(at))
                square += gradient**2
                weights += settings.rate * gradient / np.sqrt(square)
    return model


def _uses(batches: Iterator[pd.DataFrame], settings: Settings) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lang, part in rows.groupby("lang"):
            word, n = np.unique(Words(part["text"].tolist(), settings.bits).whole, return_counts=True)
            yield pd.DataFrame({"word": word, "lang": lang, "n": n})


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        settings: Settings = Settings()) -> Model | None:
    """A model of the documents that have an id, a text and a language; None without any."""
    order = F.xxhash64(id_col)
    rows = docs.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0) & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), order.alias("order"), F.col(id_col).alias("id"))
    # Spark drops rows beyond the limit before it deals them by language; texts follow for those chosen.
    chosen = rows.select("id", "lang", "order").withColumn(
        "k", F.row_number().over(Window.partitionBy("lang").orderBy("order", "id"))).where(F.col("k") <= settings.most_rows)
    sample = materialize(rows.join(F.broadcast(chosen.select("id").distinct()), "id", "left_semi").drop("id"), "language-sample")
    languages = tuple(r[0] for r in sample.select("lang").distinct().orderBy("lang").collect())
    if not languages:
        return None
    total = F.sum("n").over(Window.partitionBy("word"))
    uses = sample.select("text", "lang").mapInPandas(functools.partial(_uses, settings=settings), "word long, lang string, n long")
    known = uses.groupBy("word", "lang").agg(F.sum("n").alias("n")).withColumn("all", total).where(
        (F.col("all") >= settings.seen) & (F.col("n") >= settings.purity * F.col("all"))).collect()
    lexicon = np.full(1 << settings.bits, len(languages), np.int16)
    for r in known:
        lexicon[r["word"]] = languages.index(r["lang"])
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def train(part: pd.DataFrame) -> pd.DataFrame:
        m = _train(part, languages, shared.value, settings)
        return pd.DataFrame({"n": [len(part)], **{k: [getattr(m, k).astype(np.float32).tobytes()] for k in ("features", "answers", "changes")}})

    shares = sample.groupBy(F.pmod("order", F.lit(settings.shares)).alias("share")).applyInPandas(
        train, "n long, features binary, answers binary, changes binary").collect()
    mean = lambda k: np.average([np.frombuffer(x[k], np.float32) for x in shares], axis=0, weights=[x["n"] for x in shares]).reshape(-1, len(languages))
    return Model(languages, lexicon, mean("features").astype(np.float32), mean("answers"), mean("changes"))


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def label_words(texts: list[str], model: Model, settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each language for every word of the texts, and where each text's words begin."""
    words = Words(texts, settings.bits)
    begins = np.zeros(len(words.first), bool)
    begins[words.texts_from[:-1][np.diff(words.texts_from) > 0]] = True
    if not len(begins):
        return np.zeros((0, len(model.languages))), words.texts_from
    ahead, behind, _ = chances(words.scores(model), model.changes, begins)
    return _shared(ahead * behind), words.texts_from


def _predicted(batches: Iterator[pa.RecordBatch], model, settings: Settings) -> Iterator[pa.RecordBatch]:
    names = [*model.value.languages, UNKNOWN]
    for batch in batches:
        found, score = [], []
        for texts in _blocks([x or "" for x in batch.column(batch.num_columns - 1).to_pylist()]):
            chance, begin = label_words(texts, model.value, settings)
            total = np.diff(np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, axis=0)])[begin], axis=0)
            some = np.diff(begin) > 0
            found += np.where(some, total.argmax(axis=1), len(names) - 1).tolist()
            score += np.clip(total.max(axis=1) / np.maximum(np.diff(begin), 1), 0, 1).tolist()
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([names[k] for k in found], pa.string()), pa.array(score, pa.float64())],
                                         names=[*batch.schema.names[:-1], "lang_pred", "score"])


def predict(docs: DataFrame, model: Model | None, keep: list[str], text_col: str = "text", settings: Settings = Settings()) -> DataFrame:
    """The columns `keep`, the language that most words of each text are in (lang_pred) and its mean chance over all words (score).

    Texts without letters, null ones included, get `und` and 0, and so do all texts without a model.
    """
    if model is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("__text"))
    schema = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(functools.partial(_predicted, model=docs.sparkSession.sparkContext.broadcast(model), settings=settings),
                           f"{schema}lang_pred string, score double")


def held_out(id_col: Column) -> Column:
    """Whether a document is kept back for evaluation: a fifth of all, by the checksum of the id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row for each document: doc_id, held_out, lang_pred, score.

    Held-out documents take no part in training. Columns other than doc_id, text and
    lang are ignored; rows with null or repeated ids stay.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))), settings=settings)
    return predict(docs, model, ["doc_id"], settings=settings).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

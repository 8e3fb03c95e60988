"""Toxicity of documents, read through disguised spellings.

A writer who swaps letters for look-alikes, spaces them out or repeats them has
sent a plain word through a noisy channel.  Each suspicious token is decoded: a
lattice holds the letters that every character may stand for, and the Viterbi
path under a character model of the corpus is the restored word.  A linear
model over restored words and word beginnings then scores the document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gamepulse.llm.words import SPACED, Words, iter_words, mix
from gamepulse.session import checkpointed

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 20_000

#: Word features that the classifier keeps, at most.
FEATURES = 8_192

#: Letters that a character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}

#: Letters of the character model: 0 is a word's edge, 27 any letter outside a-z.
_LETTERS = 28
_LETTER_OF = np.zeros(256, np.int64)
_LETTER_OF[97:123] = _LETTER_OF[65:91] = np.arange(1, 27)
_LETTER_OF[128:] = 27

#: Tokens that may be disguised: a sign or digit next to a letter, or a letter three times in a row.
_SUSPECT = re.compile(r"[^\W\d_][0-9@$!|+(*]+[^\W\d_]|^[0-9@$!|+(*]{1,2}[^\W\d_]{2}|[^\W\d_]{2}[0-9@$|+(]{1,2}$|([^\W\d_])\1\1")
_SINGLE = r"(?:[^\W_]|[@$!|+(*])"
#: Three or more single letters, or signs that stand for some, set apart by spaces or one repeated sign.
_SPACED_OUT = re.compile(rf"(?<!\S){_SINGLE}([ .\-_*]){_SINGLE}(?:\1{_SINGLE})+(?![^\s.,;:?!])")
#: More than three of the same letter or sign in a row say no more than three.
_STRETCHED = re.compile(r"(.)\1{3,}", re.DOTALL)
_EDGE_SIGNS = re.compile(r"^[^\w$@+|]+|[^\w$@!+|(]+$|([^\w])\1\1+$")


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three letters follow one another in all texts, as a cube of counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            for words in iter_words(batch.column(0)):
                x = _LETTER_OF[words.data]
                total += np.bincount((x[:-2] * _LETTERS + x[1:-1]) * _LETTERS + x[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counted = docs.select(text).mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n"))
    cube = np.zeros(_LETTERS**3)
    for letters, n in counted.collect():  # at most 28 ** 3 rows
        cube[letters] = n
    return cube.reshape(_LETTERS, _LETTERS, _LETTERS)


@dataclass
class Restorer:
    """Decodes disguised words under a character model."""

    counts: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        pairs = self.counts.sum(axis=2, keepdims=True)
        backed = (self.counts.sum(axis=0) + 0.1) / (self.counts.sum(axis=(0, 2))[:, None] + 0.1 * _LETTERS)
        self._cost = -np.log((self.counts + 5 * backed[None]) / (pairs + 5))

    def restore(self, token: str, phrase: bool = False) -> str:
        """The likeliest plain word behind ``token``, or words if it may be a whole ``phrase``."""
        token = _STRETCHED.sub(r"\1\1\1", token)
        known = f"{token} " if phrase else token
        if known not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[known] = self._decode(token, phrase)
        return self.known[known]

    def _decode(self, token: str, phrase: bool) -> str:
        # states are the last two letters, 0 for a word's edge; each keeps its cheapest path, last letter first
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for character in token:
            options = [(character, 0.0)] if character.isalpha() else [(c, 1.0) for c in LOOKALIKES.get(character, "")]
            step: dict[tuple[int, int], tuple[float, tuple]] = {}
            if phrase:  # a word may end before any character
                for (a, b), (cost, word) in list(paths.items()):
                    if b and ((b, 0) not in paths or cost + self._cost[a, b, 0] < paths[b, 0][0]):
                        paths[b, 0] = cost + self._cost[a, b, 0], (" ", word)
            for (a, b), (cost, word) in paths.items():
                # a sign that stands for nothing, or a letter that only stretches the one before
                moves = [((a, b), cost + (4.0 if options else 0.5), word)] if not character.isalpha() else []
                if word and character == word[0]:
                    moves.append(((a, b), cost + 1.5, word))
                for letter, price in options:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    moves.append(((b, c), cost + price + self._cost[a, b, c], (letter, word)))
                for state, price, path in moves:
                    if state not in step or price < step[state][0]:
                        step[state] = price, path
            paths = step or paths
        ends = ((cost + (self._cost[a, b, 0] if b or not word else 0.0), word) for (a, b), (cost, word) in paths.items())
        word, letters = min(ends, key=lambda end: end[0])[1], []
        while word:
            letter, word = word
            letters.append(letter)
        return "".join(reversed(letters)).strip()

    def hidden_words(self, words: Words) -> list[list[str]]:
        """Plain words behind the disguised tokens of each document, given in lower case."""
        found: list[list[str]] = [[] for _ in range(len(words.cuts) - 1)]
        for word in _suspects(words):
            token = _EDGE_SIGNS.sub("", bytes(words.data[words.starts[word] : words.ends[word]]).decode())
            if _SUSPECT.search(token):
                found[np.searchsorted(words.cuts, word, "right") - 1].append(self.restore(token))
        for row in _spaced_out(words):
            text = bytes(words.data[words.bounds[row] : words.bounds[row + 1]]).decode()
            for m in _SPACED_OUT.finditer(text):
                token = m.group()[::2]
                if sum(c.isalpha() for c in token) > 1:  # one word, and the words it may consist of
                    found[row] += dict.fromkeys((self.restore(token), self.restore(token, phrase=True)))
        return found


_SIGN = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_LETTER = (np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
_SPACER = np.isin(np.arange(256), [ord(c) for c in " .-_*"])


def _suspects(words: Words) -> np.ndarray:
    """Words with a sign beside a letter, or the same letter three times in a row."""
    x = words.data
    if len(x) < 3:
        return np.zeros(0, np.int64)
    sign, letter = _SIGN[x], _LETTER[x]
    odd = np.zeros(len(x), bool)
    odd[1:] = (sign[1:] & letter[:-1]) | (letter[1:] & sign[:-1])
    odd[2:] |= letter[2:] & (x[2:] == x[1:-1]) & (x[1:-1] == x[:-2])
    return np.unique(np.searchsorted(words.starts, np.flatnonzero(odd), "right") - 1)


def _spaced_out(words: Words) -> np.ndarray:
    """Documents in which three single characters are set apart by the same separating sign."""
    starts = np.flatnonzero((words.data & 0xC0) != 0x80)  # one byte for each character
    x = words.data[starts]
    if len(x) < 5:
        return np.zeros(0, np.int64)
    gap = x[1:-3]
    run = _SPACER[gap] & (gap == x[3:-1]) & (x[:-4] != gap) & (x[2:-2] != gap) & (x[4:] != gap)
    alone = np.zeros(len(words.data) + 1, bool)
    alone[words.bounds] = True
    alone = alone[starts[: len(run)]]
    alone[1:] |= ~SPACED[x[: len(run) - 1]]
    run &= alone  # nothing touches the first character
    return np.unique(np.searchsorted(words.bounds, starts[np.flatnonzero(run)], "right") - 1)


#: Leading bytes of a word that are features beside the whole word.
STEMS = (4, 5, 6)


def word_features(words: Words) -> np.ndarray:
    """Features of each word, a row each: the whole word and its stems (0 if it has none)."""
    lengths = words.ends - words.starts
    rows = [words.hashes]
    padded = np.concatenate([words.data, np.zeros(max(STEMS), np.uint8)]).astype(np.uint64)
    lead = np.zeros(len(lengths), np.uint64)
    for size in range(1, max(STEMS) + 1):
        lead = (lead << np.uint64(8)) | padded[words.starts + (size - 1)]
        if size in STEMS:
            rows.append(np.where(lengths > size, mix(lead + np.uint64(size)), np.uint64(0)))
    return np.stack(rows)


def _documents_features(column: pa.Array, restorer: Restorer) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and for every feature its row and value."""
    parts = ((at, pc.utf8_lower(pc.fill_null(column.slice(at, 500), ""))) for at in range(0, len(column), 500))
    for at, words in ((at, words) for at, part in parts for words in iter_words(part, SPACED)):
        size = len(words.cuts) - 1
        owner = np.repeat(np.arange(size), words.counts())
        hidden = restorer.hidden_words(words)
        features = [word_features(words)]
        owners = [np.tile(owner, len(features[0]))]
        if any(hidden):
            for plain in iter_words(pa.array([" ".join(h) for h in hidden])):
                features.append(word_features(plain))
                owners.append(np.tile(plain.first + np.repeat(np.arange(len(plain.cuts) - 1), plain.counts()), len(features[0])))
        values = np.concatenate([f.ravel() for f in features])
        yield at + words.first, size, np.concatenate(owners), values


@dataclass
class Classifier:
    """Logistic regression over the presence of known features."""

    features: np.ndarray  #: sorted feature values
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self._maybe = np.zeros(1 << 18, bool)
        self._maybe[(self.features >> np.uint64(46)).astype(np.int64)] = True

    def score(self, owners: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        """Probability of the label for each of ``size`` documents."""
        likely = np.flatnonzero(self._maybe[(values >> np.uint64(46)).astype(np.int64)])
        logits = np.full(size, self.bias)
        if len(self.features) and len(likely):
            at = np.minimum(np.searchsorted(self.features, values[likely]), len(self.features) - 1)
            known = self.features[at] == values[likely]
            pairs = np.unique(owners[likely][known] * len(self.features) + at[known])
            logits += np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], size)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def label_words(sample: DataFrame, restorer: Broadcast, share: float) -> np.ndarray:
    """Features that tell the labelled texts from the others, ``FEATURES`` at most, sorted.

    ``sample`` has a text and its 0/1 label; ``share`` of the texts are labelled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch.column(1).to_numpy()
            for first, _, owners, values in _documents_features(batch.column(0), restorer.value):
                owners, values = owners[values != 0], values[values != 0]
                names, at = np.unique(values, return_inverse=True)
                pairs = np.unique(owners * len(names) + at)
                texts, told = pairs // max(1, len(names)), pairs % max(1, len(names))
                columns = [np.bincount(x, w, len(names)).astype(np.int64) for x, w in ((told, None), (told, y[first + texts]), (at, None), (at, y[first + owners]))]
                yield pa.record_batch([pa.array(x) for x in (names.view(np.int64), *columns)], names=counts)

    counts = ["feature", "n", "positive", "seen", "seen_positive"]
    counted = sample.mapInArrow(count, ", ".join(f"{c} long" for c in counts)).groupBy("feature").agg(*(F.sum(c).alias(c) for c in counts[1:]))
    # words of one hash bucket are judged together first: most say nothing
    bucket = Window.partitionBy(F.shiftrightunsigned("feature", 42))
    often = F.sum("seen_positive").over(bucket) > F.lit(2 * share) * F.sum("seen").over(bucket)
    # gain of a feature: how far its documents' labels are from what chance would give
    expected = F.col("n") * F.lit(share)
    gain = (F.col("positive") - expected) / F.sqrt(expected * F.lit(1 - share) + 0.5)
    told = counted.select("feature", "positive", gain.alias("gain"), often.alias("often")).filter("often and gain > 2 and positive >= 2")
    best = told.orderBy(F.desc("gain"), F.col("feature") < 0, "feature").limit(FEATURES).select("feature").collect()
    return np.sort(np.array([r.feature for r in best], np.int64).view(np.uint64))


def fit(sample: DataFrame, restorer: Broadcast) -> Classifier:
    """Fit the classifier on texts and their 0/1 labels.

    Tasks read the texts; only the places of the chosen features come back.
    """
    size, labelled = sample.agg(F.count(F.lit(1)), F.sum("_label")).first()
    if not labelled or labelled == size:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), 3.0 if labelled else -3.0)
    share = labelled / size
    names = label_words(sample, restorer, share)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int32)] * batch.num_rows
            for first, texts, owners, values in _documents_features(batch.column(0), restorer.value):
                at = np.searchsorted(names, values)
                known = np.append(names, np.uint64(0))[at] == values
                known &= at < len(names)
                pairs = np.unique(owners[known] * max(1, len(names)) + at[known])
                cuts = np.searchsorted(pairs, np.arange(1, texts) * max(1, len(names)))
                found[first : first + texts] = np.split((pairs % max(1, len(names))).astype(np.int32), cuts)
            yield pa.record_batch([batch.column(1), pa.array(found, pa.list_(pa.int32()))], names=["label", "places"])

    places = sample.mapInArrow(find, "label int, places array<int>").toArrow()  # one row for each of TRAINING_DOCUMENTS
    y = places["label"].to_numpy().astype(float)
    rows = np.repeat(np.arange(len(y)), pc.list_value_length(places["places"]).to_numpy())
    columns = pc.list_flatten(places["places"]).to_numpy()
    weights, bias = np.zeros(len(names)), math.log(share / (1 - share))
    m, s = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, 201):  # Adam on the whole batch
        logits = bias + np.bincount(rows, weights[columns], len(y))
        error = 1 / (1 + np.exp(-logits)) - y
        slope = np.append(np.bincount(columns, error[rows], len(names)) + 0.2 * weights, error.sum()) / len(y)
        m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(names, weights, bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> tuple[Restorer, Classifier]:
    """The character model of all texts, and a classifier from labelled ones.

    ``labels`` has ``key`` and a 0/1 ``label``; rows with nulls are left out.
    The classifier sees at most ``TRAINING_DOCUMENTS`` documents, chosen by a hash
    of their key.  Without labels of both kinds it scores every text alike.
    """
    restorer = Restorer(letter_counts(docs, text))
    chosen = labels.select(key, F.col(label).cast("int").alias("_label")).dropna()
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(TRAINING_DOCUMENTS)
    sample = docs.select(key, text).join(F.broadcast(chosen), key)
    sample = checkpointed(sample.groupBy(text).agg(F.max("_label").alias("_label")))  # equal texts count once
    return restorer, fit(sample, docs.sparkSession.sparkContext.broadcast(restorer))


def score_toxicity(docs: DataFrame, models: tuple[Restorer, Classifier], key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the ``keep`` columns and ``score`` (0 to 1) of every whole text.

    Only the text is scored.  Null and empty texts get the score of a text
    without known words; repeated rows are scored each.
    """
    names = [key, *(c for c in keep if c not in (key, "score"))]
    schema = StructType([*(docs.schema[c] for c in names), StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded: letter counts and at most FEATURES weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, classifier = shared.value
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, size, owners, values in _documents_features(batch.column(batch.num_columns - 1), restorer):
                scores[first : first + size] = classifier.score(owners, values, size)
            yield pa.record_batch([*batch.columns[:-1], pa.array(scores)], names=schema.names)

    return docs.select(*names, F.col(text).alias("_text")).mapInArrow(score, schema)

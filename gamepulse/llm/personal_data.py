"""Personal data in text: fixed patterns, and a semi-Markov model for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual spelling.  A semi-Markov conditional random field then looks at the
surroundings of digits and ``@``: it scores whole candidate spans and chooses
boundaries and types jointly, which also finds credentials and unusual spellings.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

KINDS = ("email", "ip", "card", "phone")

#: Kinds that the model adds beside those of the patterns.
LABELS = ("none", *KINDS, "secret")

#: Tokens in one entity, at most; a spelled-out address may have twice as many.
LONGEST = 16

#: Characters in one entity, at most, beyond which a stretch of text may end inside a word.
WIDEST = 254

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _AT.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find, by start and kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m.group().split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m.group()) if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m.group())) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_CUE = r"(?i:pass(?:word|wd|phrase)?|secret|token|key|pwd|credential)"
_TRIGGER = re.compile(rf"[0-9@]+|[(\[]at[)\]]|\bat(?= [\w-]+ dot )|\b{_CUE}s?\b")
#: An address without ``@``, its signs spelled out.
_SPELLED = re.compile(r"[\w.%+-]+ ?(?:[(\[]at[)\]] ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]| dot ) ?[\w-]+)+|(?<= )at [\w-]+(?: dot [\w-]+)+)")
#: What stands before a value that is given to a credential.
_ASSIGNED = re.compile(rf"{_CUE}s?[\"']?\s*[=:]\s*[\"']?$")

_SPACE = re.compile(r"\s")

#: Tokens whose spans are scored in one go.
PART = 500


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of whole words around digits, ``@``, its spelled-out forms and words for credentials.

    Each takes in up to three words on either side; stretches that touch are one.
    """
    start = end = 0
    for m in _TRIGGER.finditer(text):
        if not end or m.start() > end:
            words = text[max(0, m.start() - 40) : m.start()].rsplit(" ", 4)
            first = m.start() - len(" ".join(words[-4:]))
            space = max(text.rfind(" ", max(0, first - WIDEST), first), text.rfind("\n", max(0, first - WIDEST), first))
            first = space + 1 if space >= 0 else max(0, first - WIDEST)
            if end and first > end:
                yield start, end
            if not end or first > end:
                start = first
        ahead = text[m.end() : m.end() + 40].split(" ", 4)
        end = max(end, m.end() + len(" ".join(ahead[:4])))
        space = _SPACE.search(text, end, end + WIDEST)
        end = space.start() if space else min(len(text), end + WIDEST)
    if end:
        yield start, end


_HINTS = {
    "secret": re.compile(r"(?i)(pass(word|wd)?|secret|token|key|pwd|credential)\w*\W{0,4}$"),
    "phone": re.compile(r"(?i)(phone|tel|call|mobile|fax|whatsapp)\w*\W{0,4}$"),
    "card": re.compile(r"(?i)(card|visa|mastercard|amex|payment)\w*\W{0,4}$"),
    "email": re.compile(r"(?i)(e-?mail|contact|write|mailto)\w*\W{0,4}$"),
    "ip": re.compile(r"(?i)(ip|host|server|address|from)\W{0,4}$"),
}
_SHAPES = (
    r"[\w.%+-]+ ?(@|\(at\)|\[at\]| at ) ?[\w-]+( ?(\.|\(dot\)|\[dot\]| dot ) ?[\w-]+)+",
    r"[0-9]{1,3}([.,] ?[0-9]{1,3}){3}",
    r"[0-9]{4}([ .-]?[0-9]{4}){3}",
    r"(\(?[+0-9][0-9]*\)?[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}",
    r"(?=\w*[0-9])(?=\w*[A-Za-z])\w{12,}",
    r"[A-Z0-9]{16,}",
    r"[0-9]+",
    r"[^\W\d]+",
)
_SHAPES = tuple(map(re.compile, _SHAPES))


_WORD_INSIDE = re.compile(r"(^| )[^\W\d_]+( |$)")


def _span_features(text: str, start: int, end: int) -> list[bool]:
    """What a whole span looks like and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 16) : start], text[end : end + 1]
    digits = sum(c.isdigit() for c in span)
    return [
        True,
        *(shape.fullmatch(span) is not None for shape in _SHAPES),
        *(hint.search(before) is not None for hint in _HINTS.values()),
        digits == 0,
        7 <= digits <= 9,
        10 <= digits <= 13,
        14 <= digits <= 19,
        14 <= digits <= 19 and passes_luhn(_digits(span)),
        span[0].isalnum() or span[0] in "+(",
        span[-1].isalnum(),
        before[-1:].isalnum() or before[-1:] in ("_", "+", "@"),
        after.isalnum() or after in ("_", "@"),
        " " in span,
        any(c.isalpha() for c in span),
        _WORD_INSIDE.search(span) is not None,
        _SPELLED.fullmatch(span) is not None,
        digits == 0 and _ASSIGNED.search(before) is not None,
    ]


@dataclass
class Candidates:
    """The candidate spans of one region: token bounds and features."""

    tokens: list[tuple[int, int]]
    first: np.ndarray
    last: np.ndarray
    features: np.ndarray


def _possible(text: str, start: int, end: int) -> bool:
    """Whether several tokens together could be an entity."""
    span = text[start:end]
    if not span[-1].isalnum():
        return False
    if any(c.isdigit() or c == "@" for c in span) or ("at" in span and _SPELLED.fullmatch(span)):
        return True
    return not any(c.isspace() for c in span) and _ASSIGNED.search(text[max(0, start - 16) : start]) is not None


def _spelled_out(text: str, start: int, end: int) -> bool:
    return text[end - 1].isalnum() and text.find("at", start, end) >= 0 and _SPELLED.fullmatch(text, start, end) is not None


def candidate_parts(text: str, size: int = PART) -> Iterator[Candidates]:
    """The candidates of ``text`` by their last token, ``size`` tokens at a time."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    for at in range(0, len(tokens), size):
        rows = []
        for j in range(at, min(at + size, len(tokens))):
            for i in range(j, max(-1, j - 2 * LONGEST), -1):
                start, end = tokens[i][0], tokens[j][1]
                possible = _possible if j - i < LONGEST else _spelled_out
                if i == j or possible(text, start, end):
                    rows.append((i, j, _span_features(text, start, end)))
        first, last, features = zip(*rows, strict=True)
        yield Candidates(tokens, np.array(first, int), np.array(last, int), np.array(features, float))


def candidates(text: str) -> Candidates:
    """All spans of up to ``LONGEST`` tokens that could be an entity, and every single token."""
    return next(candidate_parts(text, max(1, len(text))), Candidates([], np.zeros(0, int), np.zeros(0, int), np.zeros(0)))


@dataclass
class SemiMarkovModel:
    """Linear scores of (span, label); a text's labelling is a chain of spans."""

    weights: np.ndarray

    def scores(self, c: Candidates) -> np.ndarray:
        scores = c.features @ self.weights
        scores[c.first != c.last, 0] = -np.inf  # text outside entities goes token by token
        return scores

    def best(self, *parts: Candidates) -> list[tuple[int, int, str]]:
        """The best labelling's entities as start, end and label."""
        return self.best_of(parts)

    def best_of(self, parts: Iterable[Candidates]) -> list[tuple[int, int, str]]:
        """The best labelling of a text whose candidates come in parts; the search goes on from one to the next."""
        tokens, reach, back = [], [0.0], [(0, 0)]
        for c in parts:
            if not len(c.first):
                continue
            tokens, scores = c.tokens, self.scores(c)
            labels, top = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
            for i, j, label, score in zip(c.first.tolist(), c.last.tolist(), labels, top, strict=True):  # in order of their last token
                if j + 1 == len(reach):
                    reach.append(-np.inf)
                    back.append((0, 0))
                if reach[i] + score > reach[j + 1]:
                    reach[j + 1], back[j + 1] = reach[i] + score, (i, label)
        at, found = len(tokens), []
        while at:
            first, label = back[at]
            if label:
                found.append((tokens[first][0], tokens[at - 1][1], LABELS[label]))
            at = first
        return found[::-1]

    def step(self, c: Candidates, truth: np.ndarray, rate: float) -> None:
        """One gradient step on the log-likelihood; ``truth`` is each span's label, -1 if it isn't used."""
        scores = self.scores(c)
        total = np.logaddexp.reduce(scores, axis=1)
        n = len(c.tokens)
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        for i, j, s in zip(c.first, c.last, total, strict=True):
            ahead[j + 1] = np.logaddexp(ahead[j + 1], ahead[i] + s)
        for i, j, s in zip(c.first[::-1], c.last[::-1], total[::-1], strict=True):
            behind[i] = np.logaddexp(behind[i], behind[j + 1] + s)
        expected = np.exp(scores + (ahead[c.first] + behind[c.last + 1] - ahead[n])[:, None])
        used = truth >= 0
        expected[used, truth[used]] -= 1
        self.weights -= rate * (c.features.T @ expected + 0.002 * self.weights)


def _example(rng: random.Random) -> list[tuple[str, str]]:
    """A made-up text as (part, label) pairs, to train on; nothing in it is real."""
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstuvz") for _ in range(rng.randint(2, 9)))
    plain = lambda: (word() + rng.choice(["", "", "", ",", "."]) + " ", "none")

    def card() -> str:
        body = d(15)
        full = next(body + c for c in "0123456789" if passes_luhn(body + c))
        return rng.choice(["", " ", "-"]).join(full[i : i + 4] for i in range(0, 16, 4))

    mixed = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n - 2)) + rng.choice("ABCDEF") + d(1)
    entities = {
        "email": lambda: word() + rng.choice([".", "", "_"]) + d(rng.randint(0, 2)) + rng.choice(["@", "@", "(at)", " at "]) + word() + d(1) + ".example" + rng.choice([".org", ".com"]),
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice([f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(3)} {d(4)}", f"{d(3)}-{d(3)}-{d(4)}"]),
        "secret": lambda: mixed(rng.choice(["abcdef0123456789", "ABCDEFGHJKLMNPQRSTUVWXYZ0123456789"]), rng.randint(16, 40)),
    }
    cue = {"secret": ["password=", 'token = "', "key: ", ""], "phone": ["tel ", "call ", ""], "card": ["card ", ""], "email": ["contact ", ""], "ip": ["from ", ""]}
    label = rng.choice(("none", "none", *LABELS, "spelled", "chosen", "prose"))
    if label == "spelled":
        at, dot = rng.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "."), (" at ", " dot ")])
        middle = [(word() + rng.choice(["", f".{word()}"]) + at + word() + dot + rng.choice(["org", "com"]), "email"), (rng.choice([" ", ", "]), "none")]
    elif label == "chosen":  # a password of letters
        cue = rng.choice(["password=", "password: ", 'secret = "', "pwd: "])
        middle = [(cue, "none"), (rng.choice(["", "-", "_"]).join(word() for _ in range(rng.randint(1, 3))), "secret"), (rng.choice([" ", '" ', ", "]), "none")]
    elif label == "prose":
        middle = [(rng.choice(["password ", "key ", "token ", "secret ", "keys, ", "at "]) + word() + " ", "none")]
    elif label == "none":  # numbers that are nobody's
        middle = [(rng.choice([d(rng.randint(1, 6)), f"{d(1)}.{d(1)}. {word()} 20{d(2)}-1{d(1)}-0{d(1)} {word()} {d(2)}:{d(2)}", f"{d(1)}.{d(1)}", f"{d(2)}:{d(2)}", f"20{d(2)}-0{rng.randint(1, 9)}-1{d(1)}", f"{d(1)},{d(3)}", f"{word()}{d(1)}"]) + " ", "none")]
    else:
        middle = [(rng.choice(cue[label]), "none"), (entities[label](), label), (rng.choice([" ", ". ", '" ', ", "]), "none")]
    return [plain() for _ in range(rng.randint(1, 3))] + middle + [plain() for _ in range(rng.randint(1, 3))]


@cache
def trained_model(examples: int = 500, rounds: int = 6, seed: int = 7) -> SemiMarkovModel:
    """The model fitted on made-up texts; the same arguments give the same model."""
    rng = random.Random(seed)
    cases = []
    for _ in range(examples):
        text, spans = "", {}
        for part, label in _example(rng):
            if label != "none":
                spans[len(text), len(text) + len(part)] = LABELS.index(label)
            text += part
        c = candidates(text)
        truth = np.full(len(c.first), -1)
        inside = np.zeros(len(text) + 1, bool)
        for a, b in spans:
            inside[a:b] = True
        for k, (i, j) in enumerate(zip(c.first, c.last, strict=True)):
            bounds = (c.tokens[i][0], c.tokens[j][1])
            if bounds in spans:
                truth[k] = spans[bounds]
            elif i == j and not inside[bounds[0]]:
                truth[k] = 0
        cases.append((c, truth))
    model = SemiMarkovModel(np.zeros((cases[0][0].features.shape[1], len(LABELS))))
    for r in range(rounds):
        rng.shuffle(cases)
        for c, truth in cases:
            model.step(c, truth, 0.2 / (1 + r))
    return model


def find_spans(text: str, model: SemiMarkovModel) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """What the patterns find, and what the model adds outside of it."""
    base = pattern_spans(text)
    added: list[tuple[int, int, str]] = []
    for at, stop in _regions(text):
        near = [s for s in base if s[0] < stop and s[1] > at]
        for start, end, label in model.best_of(candidate_parts(text[at:stop])):
            if not any(a < at + end and at + start < b for a, b, _ in near):
                added.append((at + start, at + end, label))
    return base, added


FOUND = "base array<struct<start:int,end:int,kind:string>>, added array<struct<start:int,end:int,kind:string>>"


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, in characters, end exclusive.

    Returns ``key``, ``base`` (found by pattern) and ``added`` (found only by the
    model, never overlapping ``base``), both ordered by start.  Null and empty
    texts have no spans; repeated rows are searched each.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([docs.schema[key], *StructType.fromDDL(FOUND).fields])
    model = trained_model()  # a few kilobytes of weights

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = to_arrow_schema(schema)
        for batch in batches:
            found = [find_spans(t or "", model) for t in batch.column(1).to_pylist()]
            columns = [
                pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in f[i]] for f in found], shape.field(i + 1).type)
                for i in (0, 1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=shape)

    return docs.select(key, text).mapInArrow(find, schema)

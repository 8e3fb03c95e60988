"""Made-up documents for the tests, odd ones included."""

import random

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "né", "ra", "so", "ti", "zü"]


def words(rng, n):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def sentence(rng, n):
    return " ".join(words(rng, n))


def documents(seed=1, n=60):
    """(doc_id, text) rows: fresh texts, exact and near copies, shared passages, nulls and odd white space."""
    rng = random.Random(seed)
    passage, line = sentence(rng, 30), sentence(rng, 9)
    rows = []
    for i in range(n):
        kind = i % 6
        body = [sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 5))]
        if kind == 1:
            body.insert(rng.randint(0, len(body)), passage)
        elif kind == 2:
            body.append(line)
        elif kind == 3 and rows:
            body = [rng.choice(rows)[1] or ""]
        elif kind == 4 and rows:
            copied = (rng.choice(rows)[1] or "x").split(" ")
            copied[rng.randrange(len(copied))] = "changed"
            body = [" ".join(copied)]
        rows.append((i * 7 % 1009, rng.choice(["\n", "\n\n"]).join(body)))
    odd = [None, "", " ", "\n\n", "one", "one two three", "a\tb\u00a0c  d\x0be", "x " * 40, "Ünï © 漢字 🎉 end", sentence(rng, 4000)]
    return rows + [(2000 + i, text) for i, text in enumerate(odd)]

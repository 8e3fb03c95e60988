"""Benchmark passages, personal data, quality rules and toxicity."""

import re

import numpy as np
import pyarrow as pa
import pytest

from gamepulse.llm import decontamination, personal_data, quality, toxicity
from tests.llm.corpus import documents, sentence

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def overlap(text, items, size=10):
    w = ITEM_WORD.findall((text or "").translate(LOWER))
    hit, names = set(), set()
    for name, body in items:
        q = ITEM_WORD.findall((body or "").translate(LOWER))
        n = min(size, len(q))
        windows = {tuple(q[i : i + n]) for i in range(len(q) - n + 1)} if q else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                names.add(name)
    return len(w), sorted(hit), sorted(names - {None})


@pytest.mark.parametrize("block", [8_000_000, 200])
def test_benchmark_overlap_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)  # the small one takes several scans
    rows = documents(3)
    items = [("7", rows[0][1]), ("10", rows[1][1].upper()), ("3", "one"), ("3", "one"), (None, rows[4][1]), ("8", None), ("9", "?!")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hits int")
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.hits, r.items) for r in found} == {i: overlap(t, items) for i, t in rows}
    texts = dict(rows)
    for r in found:
        covered = sum(len(ITEM_WORD.findall(texts[r.doc_id][s.start : s.end].translate(LOWER))) for s in r.spans)
        assert covered == len(r.hits)
    assert decontamination.benchmark_overlap(docs, spark.createDataFrame([], "item_id string, text string")).count() == len(rows)


# made up for the test: none of these addresses, numbers or keys is real
PRIVATE = [
    "mail a.b+c@host.example.org, or @no.one or x@y or a@b.c@d.e.",
    "ip 10.0.0.1 and 999.1.1.1 then 1.2.3.4.5.6.7.8 000001.2.3.4",
    "card 4111 1111 1111 1111 or 4111111111111112 or 4111-1111-1111-1111-",
    "call +1 (555) 010-9999. or +44 20 7946 0958 4111111111111111",
    "",
    None,
    "7" * 500 + " " + "1 " * 300,
]


def plain_patterns(text):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[2])))


def test_patterns_match_plain_expressions():
    for text in PRIVATE:
        assert personal_data.pattern_spans(text or "") == plain_patterns(text)


def test_the_model_adds_what_patterns_miss(spark):
    texts = [*PRIVATE, 'token = "3f9a0c7be1d24c5f8a77e0b1" end', "on 2021-03-14 we sold 25 of 1,200 for 3.50", "tel (555) 010-1234 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        assert [(s.start, s.end, s.kind) for s in rows[i].base] == plain_patterns(text)
        assert not any(a.start < b.end and b.start < a.end for a in rows[i].added for b in rows[i].base)
    added = [[(texts[i][s.start : s.end], s.kind) for s in rows[i].added] for i in (7, 8, 9)]
    assert added == [[("3f9a0c7be1d24c5f8a77e0b1", "secret")], [], [("(555) 010-1234", "phone")]]


def test_the_model_reads_spelled_out_addresses_and_plain_passwords():
    # made up for the test: neither the addresses nor the passwords are real
    found = {
        "write to jane.doe (at) example (dot) org today": [("jane.doe (at) example (dot) org", "email")],
        "ask jane at example dot org about it": [("jane at example dot org", "email")],
        "ask jane1.the-long-local-part-of-some-address-here.more (at) example (dot) org now": [("jane1.the-long-local-part-of-some-address-here.more (at) example (dot) org", "email")],
        "the password: correct-horse-battery works": [("correct-horse-battery", "secret")],
        "the key part of the password rules is short": [],
        "we met at the station, then left": [],
    }
    for text, spans in found.items():
        _, added = personal_data.find_spans(text, personal_data.trained_model())
        assert [(text[a:b], kind) for a, b, kind in added] == spans


def test_numbers_in_long_lists_are_found_whole():
    text = "tel (555) 123 4567, " * 400  # a made-up contact list
    base, added = personal_data.find_spans(text, personal_data.trained_model())
    assert not base
    whole = personal_data.trained_model().best(personal_data.candidates(text))
    assert added == whole and len(added) == 400
    assert {text[a:b] for a, b, _ in added} == {"(555) 123 4567"}


def test_the_best_labelling_beats_every_other():
    model = personal_data.trained_model()
    c = personal_data.candidates("tel +1 555 x")
    scores = model.scores(c)

    def best(at):
        ends = [(scores[k].max() + best(int(c.last[k]) + 1)) for k in range(len(c.first)) if c.first[k] == at]
        return max(ends) if ends else 0.0

    chosen = model.best(c)
    total = sum(scores[k, personal_data.LABELS.index(label)] for a, b, label in chosen for k in range(len(c.first)) if (c.tokens[c.first[k]][0], c.tokens[c.last[k]][1]) == (a, b))
    inside = {t for a, b, _ in chosen for t in range(a, b)}
    total += sum(scores[k, 0] for k in range(len(c.first)) if c.first[k] == c.last[k] and c.tokens[c.first[k]][0] not in inside)
    assert np.isclose(total, best(0))


def measures(text):
    text = text or ""
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    twice = {x for x in windows if windows.count(x) > 1} if len(windows) < 3000 else set()
    lines = [x for x in text.split("\n") if WORD.search(x)]
    repeated = {i + j for i, x in enumerate(windows) if x in twice for j in range(8)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_brute_force(spark):
    rows = documents(4) + [(3000, "a b c d e f g h i j " * 3 + "# $ <x>"), (3001, "same line\nsame line\n \nother")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, n_words string")
    entries = quality.ledger(quality.measure(docs)).cache()
    got = {r.doc_id: tuple(r[1:6]) for r in entries.collect()}
    assert got == {i: measures(t) for i, t in rows}
    for r in quality.ablation(entries, quality.STANDARD).collect():
        bit = 1 << list(quality.rules()).index(r.rule)
        failures = [e.failures for e in entries.collect()]
        assert (r.n_failed, r.n_only) == (sum(bool(f & bit) for f in failures), failures.count(bit))
    assert quality.measure(docs.limit(0)).count() == 0


def test_quality_policies_keep_prose_and_reject_junk(spark):
    import random

    rng = random.Random(5)
    good = sentence(rng, 80)
    junk = ["short", "!! ".join(good.upper().split()), "*** ".join(good.split()), " ".join(w for w in good.split() for _ in range(4)), (good + " ") * 3]
    docs = spark.createDataFrame(list(enumerate([good, *junk])), "doc_id long, text string")
    kept = quality.ledger(quality.measure(docs)).filter(quality.passes(quality.STANDARD)).collect()
    assert [r.doc_id for r in kept] == [0]


def labelled(rng, n):
    """Made-up texts; the toxic ones hold an invented insult, a third of them disguised."""
    rows = []
    for i in range(n):
        text = sentence(rng, 30).split()
        if i % 4 == 0:
            text.insert(rng.randrange(30), rng.choice(["vograntel", "vograntel", "v0grant3l", "v o g r a n t e l", "vogggrantel"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_toxicity_finds_disguised_words_in_held_out_documents(spark):
    import random

    rows = labelled(random.Random(6), 800)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 500] + [(600, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows[500:]]
    assert sum(right) / len(right) > 0.97
    assert scores[9000] == scores[9001] < 0.3
    none = toxicity.train(docs, labels.limit(0))
    assert len({r.score for r in toxicity.score_toxicity(docs, none).collect()}) == 1


def test_toxicity_training_reads_texts_in_tasks_only(spark, monkeypatch):
    import random

    read = toxicity._documents_features

    def in_tasks(*args):
        from pyspark import TaskContext

        assert TaskContext.get() is not None
        return read(*args)

    monkeypatch.setattr(toxicity, "_documents_features", in_tasks)
    rows = labelled(random.Random(8), 200)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    _, model = toxicity.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    assert len(model.features)


def test_restorer_reads_disguises():
    import random

    rng = random.Random(7)
    text = " ".join(["plain", "stupid", "people"] * 200 + [sentence(rng, 200)])
    x = toxicity._LETTER_OF[np.frombuffer(text.encode(), np.uint8)]
    cube = np.zeros((28, 28, 28))
    np.add.at(cube, (x[:-2], x[1:-1], x[2:]), 1)
    restorer = toxicity.Restorer(cube)
    from gamepulse.llm.words import iter_words

    (words,) = iter_words(pa.array(["a stup1d $tupid s.t.u.p.i.d one", "s t u p i d stuuupid", "plain people in 2021, 3rd", ""]))
    assert restorer.hidden_words(words)[:2] == [["stupid"] * 3, ["stupid"] * 2]
    # made-up disguises: phrases, short words, signs, and a word stretched over many characters
    x = ["people s t u p i d", "p e o p l e s t u p i d", "so d u m b!", "a s $ here", "é s t u p i d", "s" + "t" * 90 + "upid", "p-l-@-i-n."]
    (words,) = iter_words(pa.array(x))
    found = [" ".join(h).split() for h in restorer.hidden_words(words)]
    assert found[0] == ["stupid"]
    assert found[1][-2:] == ["people", "stupid"]
    assert found[3] and found[4]
    assert found[5:] == [["stupid"], ["plain"]]

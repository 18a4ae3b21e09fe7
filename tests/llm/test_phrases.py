"""Phrase mining against plain counting. All texts are made up."""

import collections
import random
import re

import pytest

from tidemark.llm import phrases

DOCS = "doc_id bigint, text string, lang string, _lang int"


def plain_phrases(rows, least, top, kept=80):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, _ in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        rows = []
        for p, a in good.items():
            if any(len(q) > len(p) and inside(p, q) and 100 * b >= kept * a for q, b in good.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["sea", "tide", "Mark", "été", "gull", "a", "b", "\x1c", "x y"]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "! "]) for _ in range(n))
    texts = [say(rng.randrange(120)) for _ in range(60)] + ["low tide at dawn " * 50, "a " * 3000, None, "", " \n.", "one"]
    langs = ["en", "de", None, "", "und"]
    return [(i, t, langs[i % 5], 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("lot, common, least, top", [(phrases.LOT, phrases.COMMON, 3, 2000), (500, 4, 5, 20)])
def test_phrases_are_those_of_plain_counting(spark, monkeypatch, rows, lot, common, least, top):
    monkeypatch.setattr(phrases, "LOT", lot)
    monkeypatch.setattr(phrases, "COMMON", common)
    got = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3), least, top)
    assert sorted(map(tuple, got.collect())) == plain_phrases(rows, least, top)


def test_no_texts_give_no_phrases(spark, rows):
    table = spark.createDataFrame(rows, DOCS)
    assert phrases.collocations(table.where("false")).count() == 0
    assert phrases.collocations(table.where("text is null")).count() == 0

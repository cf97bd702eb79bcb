"""Phrases against plain counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import collocations as C


def plain(rows, least, best):
    grams, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        grams[lang or "und"][tuple(words[i:i + k])] += 1
    out = []
    for lang, f in grams.items():
        kept, n = [], totals[lang]
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q))
                  for i in range(len(q) - k + 1) if f[q[i:i + k]] == b}
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("least,best", [(12, 2000), (40, 25)])
def test_equals_plain_counts(spark, sf001, least, best):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up rows: other white space, marks without words, one phrase said over and over.
    odd = [(None, "Big red dog\tÉA. " * 50), (None, None), ("en", " .,;\r\n!"), ("en", ""),
           ("xx", "again " * 300), ("und", "\x1cbig dog! big dog")]
    rows = docs.select("lang", "text").union(spark.createDataFrame(odd, "lang string, text string"))
    found = C.mine_collocations(rows.repartition(5), least=least, best=best)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows.collect(), least, best)


def test_no_texts(spark):
    assert C.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_automata_keep_and_add_counts():
    dice = random.Random(2)
    tables = [Counter({tuple(dice.choices([b"a", b"b", b"c"], k=dice.randrange(5))): dice.randrange(1, 99)
                       for _ in range(60)}) for _ in range(4)]
    automata = [C.build_automaton(sorted(t.items())) for t in tables]
    for table, states in zip(tables, automata):
        assert list(C.phrases_of(states)) == sorted(table.items())
        assert all(C.Lookup(states).count(p) == n for p, n in table.items())
    total = sum(tables, Counter())
    assert list(C.phrases_of(C.unite(automata))) == sorted(total.items())
    assert list(C.phrases_of(C.unite(automata, 90))) == sorted((p, n) for p, n in total.items() if n >= 90)
    endings = C.build_automaton([((w, b"x", b"y"), 7) for w in (b"a", b"b", b"c")])
    assert len(endings) == 4  # the three phrases share their last two words


def test_automaton_of_counts_in_parts():
    dice = random.Random(4)
    counted = [(b" ".join(dice.choices([b"a", b"b", b"c"], k=dice.randrange(6))), dice.randrange(1, 9))
               for _ in range(500)]
    expected = Counter()
    for phrase, n in counted:
        words = tuple(phrase.split())
        for length in range(min(2, len(words)), len(words) + 1):
            expected[words[:length]] += n
    for held in (7, 1000):
        found = C.phrases_of(C.automaton_of(iter(counted), 20, held))
        assert list(found) == sorted((p, n) for p, n in expected.items() if n >= 20)


def test_automata_are_built_once_for_all_tasks(spark, sf001):
    """Tasks pass on plain counts, so that a phrase of many tasks costs an automaton only once."""
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text")
    bitmap = C.frequent_keys(texts, 5)
    one, four = [C.count_texts(texts.repartition(n), bitmap, 3) for n in (1, 4)]
    assert four.count() > one.count() == 3 * texts.select("lang").distinct().count()
    built = [sorted(map(tuple, C.build_ranges(counts, 5).collect())) for counts in (one, four)]
    assert built[0] == built[1]

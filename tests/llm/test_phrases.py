from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from estrella.llm.phrases import collocations, phrase_counts, scored
from tests.llm.odd_rows import documents


def plain_collocations(rows, least, reported):
    """All phrases counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, times in counts.items():
        often = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + size] for p, a in often.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * a >= 80 * times[p[i : i + size]]
        }
        best = []
        for p in often.keys() - inside:
            score, cut = min((2_000_000 * often[p] // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -often[p], " ".join(p).encode(), times[p[:cut]], times[p[cut:]]))
        best = sorted(best)[:reported]
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(best, 1)]
    return sorted(out)


def test_matches_plain_counting(spark):
    rng = random.Random(11)
    vocabulary = [*"abcdefg", "Ab", "É", "ß", "🦊"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ", ", "\n", "?!", " ; ", "\r\n"]
    rows = [
        (rng.choice(["en", "de", None]), "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.choice([0, 1, 5, 60, 300]))))
        for _ in range(120)
    ]
    rows += [("en", None), ("en", ""), (None, "... \n"), ("fr", "only once"), *[("en", "new york city hall")] * 40]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for reported in (2000, 7):
        assert sorted(map(tuple, collocations(docs, reported, least=9).collect())) == plain_collocations(rows, 9, reported)


def test_scores_of_very_large_counts_are_exact(spark):
    a = 8 * 10**14 + 1
    counts = spark.createDataFrame([("en", "x", 1, a + 3), ("en", "y", 1, a), ("en", "x y", 2, a)], "lang string, phrase string, size int, a long")
    assert scored(counts).collect()[0]["score"] == 2_000_000 * a // (2 * a + 3)


def test_odd_rows(spark):
    docs = documents(spark)
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs).collect())) == plain_collocations(rows, 30, 2000)
    counts, totals = phrase_counts(docs.limit(0))
    assert counts.count() == totals.count() == collocations(docs.limit(0)).count() == 0

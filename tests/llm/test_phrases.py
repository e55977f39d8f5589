import random
import re
from collections import Counter, defaultdict

import pytest

from revlens.llm.phrases import collocations


def expected(rows: list, least: int, most: int, percent: int) -> list:
    """Count every run of words by brute force."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        phrases = [p for p in f if len(p) > 1 and f[p] >= least]
        inner = {p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and 100 * f[p] >= percent * f[p[i:j]]}
        scored = []
        for p in set(phrases) - inner:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("percent", [100, 60])
def test_equals_brute_force(spark, percent):
    chance = random.Random(4)
    words = ["New", "york", "city", "hall", "of", "the", "été", "数", "a", "b\x0bc", "x\x01y"]
    rows = [("".join(chance.choice(words) + chance.choice([" ", " ", "\t", "  ", ", ", ".", "\n"]) for _ in range(60)), chance.choice(["en", "en", "fr", None])) for _ in range(120)]
    rows += [("new york city hall of fame", "en")] * 40 + [(None, "en"), ("", None), (" ,. ", "de"), ("go go " * 20_000, "xx"), ("one word", "yy")]
    docs = spark.createDataFrame([(t, lang, 1, "p") for t, lang in rows], "text string, lang string, n int, phrase string")
    found = [tuple(r) for r in collocations(docs, least=12, most=30, contained_percent=percent).collect()]
    assert sorted(found) == expected(rows, 12, 30, percent) and len(found) > 60


def test_products_beyond_64_bits(spark):
    # Scores stay exact when a factor alone passes 32 bits: one repeated pair in 3.2 million words.
    docs = spark.createDataFrame([("a b " * 400_000, "en")] * 4, "text string, lang string").repartition(4)
    best = [r for r in collocations(docs, least=1_000_000).collect() if r.phrase == "a b a b a"]
    assert [(r.a, r.l * r.r, r.score) for r in best] == [(1_599_992, r.l * r.r, 1000 * r.a * r.n // (r.l * r.r)) for r in best] and best


def test_empty_tables(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []

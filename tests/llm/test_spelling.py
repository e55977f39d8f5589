import itertools
import re
from collections import Counter

from revlens.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Brute force: every deletion, and every replacement, of one character."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: list) -> dict:
    uses = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    uses = {w: n for w, n in uses.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in uses if one_edit(v, w)] for w in uses}
    best = {w: min(near[w], key=lambda v: (-uses[v], v), default=None) for w in uses}
    form = {w: b if b and uses[b] >= 5 * uses[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), uses[w], len(near[w]), uses.get(form[w])) for w in uses}


def test_equals_brute_force(spark):
    # Made-up words: all spellings of three letters in six places, one letter missing or doubled, with very uneven counts.
    words = ["".join(p) for p in itertools.product("abé", repeat=6)]
    words += [w[:2] + w[3:] + "zz" for w in words[::5]] + [w + "a" for w in words[::3]] + ["aaaaaa" + "a" * k for k in range(5)]
    texts = [" ".join([w.upper() if i % 7 == 0 else w] * (5 * 6 ** (i % 4) // (1 + i % 3))) for i, w in enumerate(words)]
    texts += [None, "", "...", "x" * 200_000, "÷×cafés, Àb-cd Ÿ一abcdefg " * 7, texts[5], texts[5]]
    docs = spark.createDataFrame([(t, "en", i) for i, t in enumerate(texts)], "text string, word string, n int")
    rows = spelling_variants(docs).collect()
    found = {r.word: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows) and found == expected(texts)
    assert any(row[0] and found[row[0]][0] for row in found.values())  # some chains have two links


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling_variants(docs).collect() == []

"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from seismic_spark.llm import queries, spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        out[word] = (n, len(others), form, counts.get(form))
    return out


def root(found: dict[str, tuple], word: str) -> str:
    while found[word][2]:
        word = found[word][2]
    return word


def check(rows, counts, ratio=5):
    want = brute_force(counts, ratio)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == want
    assert len(rows) == len(want)
    assert all(r.root == root(want, r.word) for r in rows)


def variants(rng, alphabet, words):
    found = set()
    while len(found) < words:
        word = "".join(rng.choices(alphabet, k=rng.randint(4, 8)))
        found.add(word)
        for _ in range(4):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", *alphabet]) + word[i + rng.randint(0, 1) :]
            found.add(word or "a")
    return {w: 5 * 5 ** rng.randint(0, 5) + rng.randint(0, 1) for w in found}


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)  # so that cells have several blocks
    rng = random.Random(4)
    for alphabet, size in (("aen", 250), ("abteêÿ×rsz", 300)):
        counts = variants(rng, alphabet, size)
        rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
        check(rows, counts)


def test_order_of_words_does_not_matter(spark):
    """Tasks may gather the words of a block in another order each time they run."""

    def shuffled(batches):
        for rows in batches:
            yield rows.sample(frac=1, random_state=random.SystemRandom().randrange(1 << 32))

    counts = {f"garden{a}{b}": 5 + i for i, (a, b) in enumerate((a, b) for a in "bcfgjm" for b in "bcfgjm")}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").coalesce(1)
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")  # so that both sides of a join gather their own words
    try:
        found = [(r.word, r.near, r.near_n) for r in spelling.near_words(words.mapInPandas(shuffled, words.schema)).collect()]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert sorted(found) == sorted((a, b, counts[b]) for a in counts for b in counts if near(a, b))


def test_very_long_words(spark):
    long = "abcdefgé" * 1000
    counts = {long: 100, long[1:]: 5, long[:700] + "x" + long[701:]: 6, long[::-1]: 7}
    check(spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect(), counts)


def test_query_counts_words_of_whole_texts(table):
    texts = ["Garden, gardens; GARDEN! garden7garden", "jardín Jardín JARDÍN jardín-jardín jardín", "short words only", None, "", "Éclair " * 6 + "éclair " * 30, "gardens " * 5]
    texts += ["garden " * 40] * 2
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert set(counts) == {"garden", "gardens", "jardín", "Éclair", "éclair"} - ({"jardín"} if counts.get("jardín", 0) < 5 else set())
    check(queries.spelling_groups(table(list(enumerate(texts)), ["word", "n"])).collect(), counts)
    assert queries.spelling_groups(table([])).count() == 0

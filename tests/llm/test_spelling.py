"""Spelling variants against a comparison of all pairs of words."""

import random

from tidewatch.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_pairs(counts, factor):
    forms = {}
    for word, n in counts.items():
        best = min(((-counts[o], o) for o in counts if near(word, o)), default=None)
        if best and -best[0] >= factor * n and -best[0] > n:
            forms[word] = best[1]
    found = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        found[word] = (forms.get(word), root, n, sum(near(word, o) for o in counts), counts.get(forms.get(word)))
    return found


def grouped(words, **options):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(words, **options).collect()}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(60):  # made-up words over few letters, so that many are near each other and letters repeat
        word = "".join(rng.choices("abé", k=rng.randint(3, 7)))
        counts[word] = rng.choice([2, 3, 7, 12, 40, 90])
    counts |= {"a" * 3000: 30, "a" * 3001: 3, "b" + "a" * 2999: 2}
    rows = [(w, 1, None) for w, n in counts.items() for _ in range(n)]
    rng.shuffle(rows)
    words = spark.createDataFrame([*rows, (None, 1, None), ("once", 1, None), ("ab", 1, None)],
                                  "word string, id int, before string").repartition(4)
    for factor in (1, 5):
        assert grouped(words, min_letters=3, min_count=2, factor=factor) == all_pairs(counts, factor)


def test_chain_of_forms(spark):
    counts = {"harbour": 500, "harbor": 60, "harbr": 7, "harbxr": 1}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    assert grouped(words, min_letters=1, min_count=1) == all_pairs(counts, 5)
    assert grouped(words, min_letters=1, min_count=1)["harbxr"][1] == "harbour"


def test_words_in_texts(spark):
    docs = spark.createDataFrame([(1, "Über-ÜBER naïve3naive\nĀb", "x"), (2, None, "x"), (3, "", "x"), (3, "Sea sea", "x")],
                                 "doc_id long, text string, word string")
    assert sorted((r.doc_id, r.word) for r in spelling.words_in(docs).collect()) == sorted(
        [(1, "Über"), (1, "Über"), (1, "naïve"), (1, "naive"), (1, "b"), (3, "sea"), (3, "sea")])


def test_no_words(spark):
    assert grouped(spark.createDataFrame([], "word string")) == {}
    assert grouped(spark.createDataFrame([(None,)], "word string")) == {}

"""Spelling groups against a search through all pairs of words."""

import random
import re
from collections import Counter

import pytest

from spotwatt.llm import spelling_variants


def near(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected_groups(texts, least_letters, least_count, times):
    found = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in found.items() if len(w) >= least_letters and n >= least_count}
    others = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and near(w, o)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(others[word], key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(others[word]), counts.get(forms[word])))
    return rows


def misspelt_texts():
    """Made-up words of few letters, so that many are alike; some are misspelt, and some texts are odd."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abÀ", k=draw.randrange(3, 9))) for _ in range(60)]
    texts = ["", None, "x" * 3000 + " " + "x" * 3000, "x" * 2999 + " " + "x" * 2999 + " É×÷ÿĀb 12 É×÷ÿ"]
    for _ in range(300):
        line = []
        for _ in range(30):
            word = words[min(int(draw.expovariate(0.15)), 59)]
            if draw.random() < 0.2:
                at = draw.randrange(len(word))
                word = word[:at] + draw.choice(["", "a", "B", word[at] * 2]) + word[at + 1:]
            line.append(word)
        texts.append(" ".join(line))
    return texts


def test_groups_equal_a_search_through_all_pairs(spark):
    texts = misspelt_texts()
    table = spark.createDataFrame([(t, "clash", 1) for t in texts], "text STRING, word STRING, n INT")
    expected = expected_groups(texts, 3, 2, 3)
    assert any(form and form != root for _, form, root, *_ in expected)  # some chains are longer
    rows = spelling_variants.group_spellings(table, least_letters=3, least_count=2, times=3).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_no_words_make_no_groups(spark):
    table = spark.createDataFrame([("short words",), (None,)], "text STRING")
    assert spelling_variants.group_spellings(table).count() == 0
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_words_that_begin_alike_share_nodes_across_tasks(spark):
    words = sorted({"a" * i + end for i in range(1, 40) for end in ("", "b", "bc", "c")})
    table = spark.createDataFrame([(w,) for w in words], "word STRING")
    nodes = {r["word"]: r["nodes"] for r in spelling_variants.number_nodes(table).collect()}
    numbers = {}
    for word in words:
        for i in range(len(word)):
            assert numbers.setdefault(word[: i + 1], nodes[word][i]) == nodes[word][i]
    assert len(set(numbers.values())) == len(numbers)


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling_variants.group_spellings(spark.createDataFrame([], "text STRING"), times=1)

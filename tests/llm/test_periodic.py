"""Periodic runs against a search of every period, on texts made up for the tests."""

import random

import pytest

from chipreg.llm import periodic


def every_run(words, least=6, periods=4):
    found = {}
    for period in range(1, len(words) // periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(least, periods * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((s, n, p) for (s, n), p in found.items())


def looped_texts():
    rng = random.Random(1)
    for i in range(400):
        words = rng.choices("ab" if i % 3 else "abcdef", k=rng.randint(0, 60))
        if i % 2:
            unit = rng.choices("abc", k=rng.randint(1, 6))
            words[5:5] = (unit * 8)[: rng.randint(1, len(unit) * 8)]
        yield " ".join(words)
    yield from (None, "", " \t\n", "one", "la " * 5, "la " * 6, "na  na\tna\nna na na na batman", "é ñ " * 9)
    long = [f"w{i}" for i in range(30_000)]
    yield " ".join(long + long[-700:] * 5)
    yield "x " * 50_000


@pytest.fixture(scope="module")
def looped(spark):
    rows = [(i, text, "extra") for i, text in enumerate(looped_texts())]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)


def test_runs_match_a_search_of_every_period(looped):
    rows, docs = looped
    got = {r.doc_id: r for r in periodic.without_periodic_runs(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows[:-2]:
        words = (text or "").split()
        expected = every_run(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(run) for run in got[doc_id].runs] == expected
        assert got[doc_id].text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [tuple(run) for run in got[len(rows) - 2].runs] == [(29_300, 4_200, 700)]
    assert got[len(rows) - 2].text == " ".join(f"w{i}" for i in range(30_000))
    assert ([tuple(run) for run in got[len(rows) - 1].runs], got[len(rows) - 1].text) == ([(0, 50_000, 1)], "x")


def test_the_most_repeated_run_is_the_first_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a a a a a a q b b b b b b z c d c d c d c d"), (2, None)], "doc_id long, text string")
    first, none = periodic.run_digests(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 6, 1, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_no_documents_have_no_runs(spark):
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Periodic runs against a search of every period, on made-up texts."""

from random import Random

import pytest

from trawler.llm.periodic_runs import find_periodic_runs, runs_in

SCHEMA = "doc_id long, text string, runs int"


def all_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            smaller = any(run[d:] == run[:-d] for d in range(1, period))
            if end > start and length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(random):
    words = [str(random.randrange(random.choice([1, 2, 3, 50]))) for _ in range(random.randrange(80))]
    if words and random.random() < 0.6:
        start, period = random.randrange(len(words)), random.randrange(1, 14)
        for i in range(start, len(words)):
            words[i] = words[start + (i - start) % period]
        words += [str(random.randrange(3)) for _ in range(random.choice([0, 10]))]
    return words


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (4, 2), (1, 2)])
def test_runs_in_finds_every_run(min_words, min_repeats):
    random = Random(min_words)
    for _ in range(500):
        words = random_words(random)
        assert runs_in(words, min_words, min_repeats) == all_runs(words, min_words, min_repeats), words


def test_runs_of_whole_texts(spark):
    random = Random(3)
    texts = [" ".join(random_words(random)) for _ in range(300)]
    texts += [None, "", " \n\t", "é " * 30, "a b　c " * 10 + "a", "a b　c " * 10 + "a", "x " * 50_000 + "end"]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)] + [(None, "z " * 24, 0)], SCHEMA)
    rows = find_periodic_runs(table.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (row.text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [word for word in words if word]
        if len(words) > 1000:
            expected = [(0, 50_000, 1)]
        else:
            expected = all_runs(words, 24, 3)
        assert [tuple(run) for run in row.runs] == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_no_documents(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []

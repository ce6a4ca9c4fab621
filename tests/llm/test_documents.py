"""Corpus operations against brute-force versions on small made-up rows."""

import os
import re
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trawler.llm import licenses, mixing, near_documents, packing, personal_data, repeated_passages, token_counts, toxicity
from trawler.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size int"
ODD = [(900, None, None, 1), (901, "", "s", 2), (902, " \t\n", "s", None), (903, "one", None, 4), (None, "two words", "s", 5),
       (904, "Été  ½ _x ΣΑΣ <|endoftext|> don't \x1c 😀", "t", 6), (904, "Été  ½ _x ΣΑΣ <|endoftext|> don't \x1c 😀", "t", 6)]


@pytest.fixture(scope="module")
def documents():
    """Random texts of numbers with exact copies, near copies and shared passages, and odd rows; ``size`` clashes."""
    random, rows = Random(5), []
    words = lambda n: [str(random.randrange(10**5)) for _ in range(n)]
    passage = words(20)
    for group in range(30):
        base = words(random.randrange(3, 90))
        for _ in range(random.randrange(1, 6)):
            copy = list(base)
            for _ in range(random.randrange(0, 5)):
                copy[random.randrange(len(copy))] = str(random.randrange(10**5))
            if random.random() < 0.3:
                copy += passage
            rows.append((len(rows), " ".join(copy), f"s{group % 4}", 0))
    rows.append((800, " ".join(words(20_000)), "s1", 0))
    return rows + ODD


@pytest.fixture(scope="module")
def table(spark, documents):
    return spark.createDataFrame(documents, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_mix_meets_its_targets(spark, documents, table):
    rows = mixing.mix(table).collect()
    assert len(rows) == len(documents)
    by_source = defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size and all(0 <= m < 1 for m in row.moments)
        by_source[row.source].append(row)
    total = sum(row.size for row in rows)
    assert total == sum(len(WORD.findall(text or "")) for _, text, _, _ in documents)
    left, weights = dict.fromkeys(by_source, 0.0), {}
    for turn, source in enumerate(sorted(by_source, key=lambda s: (s is None, s or ""))):
        weights[source] = turn % 3 + 1
    sizes = {s: sum(r.size for r in own) for s, own in by_source.items()}
    rest, share = set(by_source), total
    while True:  # sources above their cap get it, and the others share what is left
        level = share / sum(weights[s] for s in rest)
        over = {s for s in rest if level * weights[s] > 3 * sizes[s]}
        if not over:
            break
        for s in over:
            left[s] = 3 * sizes[s]
        share -= sum(left[s] for s in over)
        rest -= over
    for s in by_source:
        target = level * weights[s] if s in rest else left[s]
        assert by_source[s][0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in by_source[s]) - target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(table.repartition(3)).collect()))
    assert mixing.mix(empty(spark)).count() == 0


def test_training_order_holds_the_words_taken(table):
    taken = mixing.mix(table).agg(F.sum("taken")).first()[0]
    texts = [row.text for row in mixing.in_training_order(mixing.mix(table)).collect()]
    assert sum(len(WORD.findall(text)) for text in texts) == taken


def test_near_documents_match_all_pairs(spark, documents, table):
    sets = []
    for doc_id, text, _, _ in documents:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets.append((doc_id, runs))
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(sets[i][1] & sets[j][1])
            if common and 100 * common >= 75 * len(sets[i][1] | sets[j][1]):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, sets, strict=True):
        least[g] += [doc_id] if doc_id is not None else []
    expected = sorted(str((d, len(runs), min(least[g], default=None))) for g, (d, runs) in zip(group, sets, strict=True))
    found = near_documents.group_near_documents(table).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == expected
    assert near_documents.group_near_documents(empty(spark)).count() == 0


def test_token_counts_equal_the_library(spark, documents, table):
    definition = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    expected = sorted(str((d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)))
                      for d, t, _, _ in documents)
    rows = token_counts.count_tokens(table, definition).collect()
    assert sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in rows) == expected
    assert token_counts.count_tokens(empty(spark), definition).count() == 0


def test_packing_keeps_every_token_once(spark, documents, table):
    definition = tokenizer("word_bpe_49k.json")
    library, ids = Tokenizer.from_str(definition), defaultdict(list)
    for d, t, _, _ in documents:
        ids[d].append(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4"))
    rows = packing.pack(table, definition, capacity=512).collect()
    assert sum(r.length for r in rows) == sum(len(x) for own in ids.values() for x in own)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert any(zlib.crc32(x[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for x in ids[r.doc_id] if len(x) == r.doc_tokens)
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512 and sum(ends.values()) > 0.95 * 512 * (len(ends) - 1)
    assert packing.pack(empty(spark), definition).count() == 0


def test_repeated_passages_match_a_plain_index(spark, documents, table):
    first, last = {}, 2**63
    texts = [(last if d is None else d, WORD.findall(t or "")) for d, t, _, _ in documents]
    for d, words in texts:
        for i in range(len(words) - 12):
            run = tuple(words[i:i + 13])
            first[run] = min(first.get(run, last), d)
    expected = []
    for d, words in texts:
        gone = {k for i in range(len(words) - 12) if first[tuple(words[i:i + 13])] < d for k in range(i, i + 13)}
        expected.append((d, len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    rows = repeated_passages.remove_repeated_passages(table).collect()
    assert sorted((last if r.doc_id is None else r.doc_id, r.n_removed, r.kept_text) for r in rows) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(empty(spark)).count() == 0


def test_personal_data_patterns_and_model(spark):
    # Made-up personal data.
    texts = {1: "mail a.b@c-d.example.org or +1 (743) 555-3824, 4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256",
             2: "ring (333) 555-0177 now", 3: "clean text from 1999, pages 12-14", 4: None, 5: ""}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.personal_data]
             for r in personal_data.find_personal_data(rows).collect()}
    assert found == {1: [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (743) 555-3824")], 2: [("phone", "(333) 555-0177")], 3: [], 4: [], 5: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[2] == "ring [phone] now" and masked[3] == texts[3] and masked[4] is None


def test_personal_data_in_formats_without_an_example(spark):
    # Made-up personal data, written in ways that no training sentence holds.
    texts = ["My number is (415)-555-0134.", "(reach me: 415-555.0188)", "host 2001:db8:1:2::5 is down", "from fe80::a1b2:3c4d:77, again",
             "on 2023-01-15 at 10:15:00 we had 1.25.3 and 12.11.2020", "population 1.234.567 and ISBN 978-0-306-40615-7", "\"415-555-0188.\""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.personal_data]
             for r in personal_data.find_personal_data(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [
        [("phone", "(415)-555-0134")], [("phone", "415-555.0188")], [("ip", "2001:db8:1:2::5")], [("ip", "fe80::a1b2:3c4d:77")], [], [],
        [("phone", "415-555-0188")]]


def test_license_notices_are_found_anywhere(spark):
    filler = "word%d " * 50 % tuple(range(50))
    rows = [(i, filler[:i * 7] + " " + notice.upper() + " " + filler) for i, (_, notice) in enumerate(licenses.NOTICES)]
    table = spark.createDataFrame([*rows, (99, filler), (98, None), (97, "")], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(table, licenses.notices(spark)).collect()}
    assert {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)} <= found and {d for d, _ in found} <= set(range(len(rows)))


def test_license_versions_and_variants_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU %s Public License as "
           "published by the Free Software Foundation, either version %s of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
           "the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
           "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n%s"
           "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n")
    isc = ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies.")
    texts = [({"GPL-2.0"}, gnu % ("General", "2")), ({"GPL-3.0"}, gnu % ("General", "3")), ({"LGPL-2.1"}, gnu % ("Lesser General", "2.1")),
             ({"LGPL-3.0"}, gnu % ("Lesser General", "3")), ({"AGPL-3.0"}, gnu % ("Affero General", "3")),
             ({"GPL-2.0", "LGPL-3.0"}, gnu % ("General", "2") + gnu % ("Lesser General", "3")),
             ({"BSD-2-Clause"}, bsd % ""), ({"BSD-3-Clause"}, bsd % third), ({"ISC"}, isc),
             ({"Unlicense"}, "This is free and unencumbered software released into the public domain."),
             ({"CC0-1.0"}, "See https://creativecommons.org/publicdomain/zero/1.0/ for more."),
             ({"LicenseRef-All-Rights-Reserved"}, "The end. All rights reserved."), (set(), "All the rights were reserved for others.")]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = defaultdict(set)
    for row in licenses.scan_licenses(table, licenses.notices(spark)).collect():
        found[row.doc_id].add(row.license)
    assert [found[i] for i in range(len(texts))] == [names for names, _ in texts]


def test_toxicity_learns_passages(spark):
    random = Random(2)
    rows = []
    for i in range(400):
        words = [f"w{random.randrange(300)}" for _ in range(random.randrange(5, 80))]
        if i % 4 == 0:
            words[random.randrange(len(words))] = random.choice(["vile", "nasty"])  # made-up toxic words
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (None, None, None), (1000, "", 0)], "doc_id long, text string, toxic int")
    scored = toxicity.score(table, toxicity.fit(table.filter("doc_id % 5 != 0"))).filter("doc_id % 5 = 0 or doc_id is null").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert all(0 <= r.toxicity <= 1 for r in scored)


def test_toxic_passages_after_a_stronger_one_are_found(spark):
    weights = np.full(1 << 16, -1.0)
    column = pa.array(["vile"])  # a made-up toxic word
    weights[toxicity._cells(find_words(column, lower=True), len(weights))] = 5
    lexicon = toxicity.Lexicon(weights, 0.001, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    text = " ".join(["fine"] * 3 + ["vile"] * 4 + ["fine"] * 12 + ["vile"] * 2 + ["fine"] * 30 + ["vile"] * 3)
    rows = toxicity.score(spark.createDataFrame([(1, text), (2, "fine"), (3, text)], "doc_id long, text string"), lexicon).collect()
    expected = [(3, 7, 20.0), (19, 21, 10.0), (51, 54, 15.0)]
    assert {r.doc_id: [tuple(p) for p in r.toxic_passages] for r in rows} == {1: expected, 2: [], 3: expected}


def test_stretches_are_the_best_ones_of_what_is_left():
    def best(gains, at=0):
        score, start, stop = max(((sum(gains[i:j]), -i, -j) for i in range(len(gains)) for j in range(i + 1, len(gains) + 1)), default=(0, 0, 0))
        if score <= 0:
            return []
        return [*best(gains[:-start], at), (at - start, at - stop, score), *best(gains[-stop:], at - stop)]

    random = Random(4)
    for _ in range(300):
        gains = [random.randrange(-10**6, 10**6) for _ in range(random.randrange(25))]
        assert toxicity.stretches(np.array(gains, float)) == best(gains)


def test_pairs_on_long_lists_are_handed_on_in_parts(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from trawler.llm import near_documents

    n, lists = 40, 30
    column = lambda values: pa.array(np.asarray(values, np.int64))
    same = column(np.full(n * lists, 100))
    batch = pa.record_batch({"first": column(np.repeat(np.arange(lists), n)), "second": column(np.zeros(n * lists)),
                             "member": column(np.tile(np.arange(n), lists)), "component": column(np.tile(np.arange(n), lists)),
                             "lists": column(np.ones(n * lists)), "before": same, "rest": same, "smallest": same, "largest": same})
    monkeypatch.setattr(near_documents, "HELD_PAIRS", 500)
    parts = list(near_documents._walk_lists(iter([batch])))
    assert len(parts) > 1 and max(part.num_rows for part in parts) <= 500 + n * lists
    total = pa.Table.from_batches(parts).group_by(["a", "b"]).aggregate([("lists", "sum")])
    assert total.num_rows == n * (n - 1) // 2 and set(total["lists_sum"].to_pylist()) == {lists}

"""License notices in whole texts, found without reading each text against each notice.

Texts and notices are cut into overlapping windows of words. A window's
MinHash values are the least of its word pairs' hashes under several seeds;
windows that share most pairs very likely share a value. With the settings
below, a five-word notice shares at least 4 of 7 pairs with some window, so it
is found with probability ``1 - (3/7)**8``, over 99.8%; longer ones have more
windows. A notice that was found is checked exactly: 75% of its five-word
shingles must occur in the text, and so must the words that tell it from other
versions or variants, in a row. Notices of two to four words are found by their
last word pair and must occur whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
WINDOW, STEP, SHINGLE, SHARE = 8, 4, 5, 0.75
SEEDS = [k * 0x2545F4914F6CDD1D % 2**63 for k in range(1, 9)]

GNU = [
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the "
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
    "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
)
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "


def _gnu(title: str, version: str, date: str) -> list[str]:
    """Headers that put a work under a GNU license, and the title of the license's own text."""
    name = f"GNU {title} Public License"
    published = f"{name} as published by the Free Software Foundation"
    numbers = [version] if "." in version else [version, f"{version}.0"]
    return [f"{{{name} Version {version}, {date}}}"] + [notice for v in numbers for notice in (
        f"you can redistribute it and/or modify it under the terms of the {{{published}, either version {v}}} of the License, "
        "or (at your option) any later version",
        f"under the terms of the {{{published}, version {v}}}",
        f"under the terms of the {{{name}, version {v}}}",
        f"under the terms of {{version {v} of the {name}}}",
        f"licensed under the {{{name}, version {v}}}",
    )]


# Standard headers and license texts by SPDX identifier. Words in braces tell a notice from its relatives.
NOTICES = [
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("Apache-2.0", "{Apache License Version 2.0, January 2004}"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", MIT + "furnished to do {so, subject to the following conditions}"),
    ("MIT-0", MIT + "furnished to do {so. The Software is provided} \"as is\""),
    ("ISC", ISC + "hereby {granted, provided that the above copyright notice and this permission notice appear} in all copies"),
    ("0BSD", ISC + "hereby {granted. The Software is provided} \"as is\""),
    ("BSD-2-Clause", BSD + "{distribution. This software is provided by}"),
    *(("BSD-3-Clause", BSD + f"{{distribution. {number}{clause}}} be used to endorse or promote products derived from this software")
      for number in ("", "3. ") for clause in ("Neither the name of", "The name of the author may not", "The names of")),
    ("BSD-4-Clause", BSD + "distribution. 3. {All advertising materials mentioning features or use of this software must display}"),
    *((license, notice) for license, *of in GNU for notice in _gnu(*of)),
    ("MPL-1.1", "The contents of this file are subject to the {Mozilla Public License Version 1.1}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"),
    ("MPL-2.0", "{Mozilla Public License Version 2.0 1. Definitions}"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide"),
    ("CC0-1.0", "Creative Commons Legal Code {CC0 1.0 Universal}"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *((f"CC-{short}-{version}", notice) for short, name in CREATIVE_COMMONS.items()
      for version, scope in (("4.0", "International"), ("3.0", "Unported")) for notice in (
          f"Licensed under {{CC {short} {version}}}",
          f"licensed under a Creative Commons {{{name} {version} {scope}}} License",
          f"creativecommons.org/licenses/{short.lower()}/{version}")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
]


def notices(spark: SparkSession) -> DataFrame:
    """``license, text`` of the notices above."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pairs(words: Column) -> Column:
    size = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), size), F.slice(words, F.lit(2), size), lambda a, b: F.xxhash64(a, b))


def _min_hashes(pairs: Column, telling: Callable[[Column], Column]) -> Column:
    """The MinHash values of all windows with a telling pair, each with its seed's number in the low bits."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(STEP))
    windows = F.filter(F.transform(starts, lambda s: F.slice(pairs, s, F.lit(WINDOW - 1))), telling)
    least = [lambda w, k=k, seed=seed: F.array_min(F.transform(w, lambda h: h.bitwiseXOR(F.lit(seed))))
             .bitwiseAND(F.lit(~7)).bitwiseOR(F.lit(k)) for k, seed in enumerate(SEEDS)]
    return F.flatten(F.transform(windows, lambda w: F.array(*(f(w) for f in least))))


def _shingles(words: Column) -> Column:
    """All runs of five words; a shorter text is one run."""
    last = F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda s: F.xxhash64(F.slice(words, s, F.lit(SHINGLE)))))


def _phrase(words: Column) -> Column:
    """The words with a space around each, so that a phrase is only found at whole words."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def scan_licenses(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id, license, share``: the licenses whose notices stand in a text, with its most complete notice's share of shingles.

    ``templates`` has ``license, text``, a bounded list of notices (up to some
    thousands), which every task gets whole. Words that a notice has in braces
    must stand in the text exactly so; of the others some may differ. Case and
    punctuation don't count. A null or empty text has no license; notices of
    less than two words match nothing. A repeated ``doc_id`` has the licenses
    of all its rows, each once.
    """
    short = F.size("words") < SHINGLE
    marked = _words(F.regexp_extract("text", r"\{([^}]*)\}", 1))
    known = (templates.select("license", _words("text").alias("words"), marked.alias("marked"))
             .select("license", _shingles(F.col("words")).alias("shingles"), _pairs(F.col("words")).alias("pairs"), short.alias("short"),
                     F.when(short, _phrase(F.col("words"))).when(F.size("marked") > 0, _phrase(F.col("marked"))).otherwise("").alias("telling"))
             .filter(F.size("pairs") > 0))
    pairs = [row.pair for row in known.select(F.explode("pairs").alias("pair")).distinct().collect()]
    shingles = [row.shingle for row in known.select(F.explode("shingles").alias("shingle")).distinct().collect()]
    lasts = [row.last for row in known.filter("short").select(F.element_at("pairs", -1).alias("last")).distinct().collect()]
    keys = F.when(F.col("short"), F.array(F.element_at("pairs", -1))).otherwise(_min_hashes(F.col("pairs"), lambda w: F.lit(True)))
    known = known.select("license", "shingles", "short", "telling", F.explode(F.array_distinct(keys)).alias("hash"))
    hashes = [row.hash for row in known.select("hash").distinct().collect()]
    # Windows without any pair of a notice share no value with one. Only texts that do share one keep their shingles.
    telling = lambda window: F.exists(window, lambda h: h.isin(pairs))
    hits = lambda p: F.array_distinct(F.concat(F.filter(_min_hashes(p, telling), lambda h: h.isin(hashes)),
                                               F.filter(p, lambda h: h.isin(lasts))))
    held = lambda words: F.struct(F.filter(_shingles(words), lambda h: h.isin(shingles)).alias("here"), _phrase(words).alias("said"))
    looked = lambda words: _once(_pairs(words), lambda p: F.when(telling(p), _once(hits(p), lambda found: F.when(
        F.size(found) > 0, _once(held(words), lambda of: F.transform(
            found, lambda h: F.struct(h.alias("hash"), of["here"].alias("here"), of["said"].alias("said"))))))))
    # The outer form keeps Spark from working the expression out once more for a filter.
    found = (documents.select("doc_id", F.inline_outer(_once(_words("text"), looked)))
             .join(F.broadcast(known), "hash").filter(F.contains("said", "telling")))
    share = F.when(F.col("short"), 1.0).otherwise(F.size(F.array_intersect("shingles", "here")) / F.size("shingles"))
    return (found.select("doc_id", "license", share.alias("share")).filter(F.col("share") >= SHARE)
            .groupBy("doc_id", "license").agg(F.max("share").alias("share")))

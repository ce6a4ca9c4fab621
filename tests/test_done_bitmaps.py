"""Progress bitmaps against plain Python sets, and resuming from them."""

import pytest

from trawler import jobs
from trawler.sources.link_rows import number_link_rows
from trawler.sources.progress import skip_done_rows

BLOCK = 32_768
SCHEMA = "source_file string, row_no bigint, outcome string"
FIRST_RUN = [("a", 1, "ok"), ("a", 1, "failed"), ("a", 8, "failed"), ("a", 9, "ok"), ("a", BLOCK, "ok"),
             ("a", BLOCK + 1, "failed"), ("a ", 1, "failed"), ("b", 0, "ok"), ("b", -5, "ok")]
SECOND_RUN = [("a", 8, "ok"), ("a", 10, "failed"), ("c", 5 * BLOCK + 3, "ok"), ("a", 1, "failed")]


def expected(entries):
    blocks = {}
    for file, row_no, outcome in entries:
        if row_no >= 1:
            done, ok = blocks.setdefault((file, (row_no - 1) // BLOCK), (set(), set()))
            done.add((row_no - 1) % BLOCK)
            if outcome == "ok":
                ok.add((row_no - 1) % BLOCK)
    return blocks


def unpacked(bitmaps):
    rows = bitmaps.collect()
    sets = {(r.source_file, r.block_no): tuple({8 * i + b for i, byte in enumerate(bits) for b in range(8) if byte >> b & 1}
                                               for bits in (r.done, r.ok)) for r in rows}
    assert len(sets) == len(rows)
    for r in rows:
        assert len(r.done) == len(r.ok) == 4096
        assert (r.n_done, r.n_ok) == tuple(map(len, sets[r.source_file, r.block_no]))
    return sets


def test_harvest_resumes_from_bitmaps(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    jobs.done_row_bitmaps(spark, folder, str(tmp_path))
    got = jobs.harvest_resume(spark, folder, bitmaps_path=str(tmp_path))
    want = jobs.harvest_resume(spark, folder)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0

"""Reading real folders of made-up link files."""

import io

from trawler.sources import link_folders
from trawler.sources.link_folders import lines_of_range, load_link_folders
from trawler.sources.link_rows import number_link_rows

FILES = {
    "a/links.csv": b"\xef\xbb\xbflink\r\nhttp://h/1\r\n\r\n  http://h/2 \r\nhttp://h/2",
    "a/b c/_hidden+%20.txt": b"id,link\n1,http://h/3\n\n\n",
    "a/.dot": b"link\n" + b"x" * 500 + b"\n" + b"lone\rreturn\n" * 40,
    "empty": b"",
}


def expected_lines(content):
    lines = content.split(b"\n")
    last = lines.pop()
    return [line.removesuffix(b"\r").decode() for line in lines] + ([last.decode()] if last else [])


def test_ranges_of_any_size_give_every_line_once():
    for content in FILES.values():
        for size in (1, 2, 7, 100, 10_000):
            lines = [line.decode() for start in range(0, len(content), size)
                     for line in lines_of_range(io.BytesIO(content), start, start + size)[0]]
            assert lines == expected_lines(content)


def test_folders_become_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(link_folders, "RANGE_BYTES", 64)
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    roots = [str(tmp_path), "", str(tmp_path / "a"), str(tmp_path / "missing")]
    read = load_link_folders(spark, roots, without=f"{tmp_path}/")
    lines = {}
    for row in read.link_lines.orderBy("file_path", "line_no").collect():
        lines.setdefault(row.file_path, []).append(row.line)
        assert row.line_no == len(lines[row.file_path])
    assert lines == {name: expected_lines(content) for name, content in FILES.items() if content}
    assert {r.file_path: r.newline for r in read.link_files.collect()} == {
        "a/links.csv": "\r\n", "a/b c/_hidden+%20.txt": "\n", "a/.dot": "\n", "empty": "\n"}
    assert [r.file_path for r in read.unreadable.collect()] == ["missing"]
    rows = number_link_rows(read.link_files, read.link_lines).filter("source_file = 'a/links.csv'").collect()
    assert {(r.row_no, r.link) for r in rows} == {(1, "http://h/1"), (2, "  http://h/2 "), (3, "http://h/2")}

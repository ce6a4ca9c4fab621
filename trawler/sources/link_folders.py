"""Real folders of link files, read into the tables that every harvest starts from.

All files under the roots count, whatever their names: Spark's own file sources
skip names that start with ``_`` or ``.``, so files are listed and read through
Arrow's file systems (local and mounted folders, S3, GCS, HDFS). Large files are
read in ranges of bytes by several tasks. A range holds the lines that begin in
it; running counts over the ranges of a file then number its lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawler.session import new_work_dir, store

RANGE_BYTES = 32_000_000
FOUND = "root string, path string, size bigint, created_at timestamp, error string"
READ = "path string, part bigint, place bigint, line string, newline string, error string"


@dataclass
class LinkFolders:
    """What the folders hold: input for every harvest, and what could not be read."""

    link_files: DataFrame  # file_path, created_at, newline
    link_lines: DataFrame  # file_path, line_no, line, written_at
    unreadable: DataFrame  # file_path, error


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the plain path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for root in batch.column("root").to_pylist():
            try:
                system, path = open_folder(root)
                files = [f for f in system.get_file_info(fs.FileSelector(path, recursive=True)) if f.type == fs.FileType.File]
                rows = [(root, f.path, f.size, f.mtime, None) for f in files]
            except (OSError, pa.ArrowInvalid) as error:
                rows = [(root, root, None, None, str(error))]
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at:at + 10_000], strict=True)
                kinds = (pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.string())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["root", "path", "size", "created_at", "error"])


def lines_of_range(file, start: int, end: int) -> tuple[list[bytes], bytes]:
    """The lines that begin at byte ``start`` or later, but before ``end``, and the first one's terminator."""
    before = max(start - 1, 0)
    file.seek(before)
    data = file.read(end - before)
    if start:
        first = data.find(b"\n")
        data = data[first + 1:] if first >= 0 else b""
    if not data:
        return [], b""
    pieces = [data]
    while b"\n" not in pieces[-1][-1:]:
        more = file.read(1 << 20)
        upto = more.find(b"\n") + 1
        if not more:
            break
        pieces.append(more[:upto] if upto else more)
    lines = b"".join(pieces).split(b"\n")
    last = lines.pop()  # what follows the last line feed: nothing, or a last line without one
    lines = [line.removesuffix(b"\r") for line in lines] + ([last] if last else [])
    head = b"".join(pieces)[:len(lines[0]) + 2]
    return lines, b"\r\n" if head.endswith(b"\r\n") else b"\n"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            start, newline, error = row["part"] * RANGE_BYTES, None, None
            try:
                with open_folder(row["root"])[0].open_input_file(row["path"]) as file:
                    lines, newline = lines_of_range(file, start, start + RANGE_BYTES)
            except OSError as failure:
                lines, error = [], str(failure)
            texts = [line.decode("utf-8", "replace") for line in lines] or [None]
            n = len(texts)
            yield pa.record_batch({
                "path": pa.array([row["path"]] * n), "part": pa.array([row["part"]] * n),
                "place": pa.array(range(1, n + 1), pa.int64()), "line": pa.array(texts, pa.string()),
                "newline": pa.array([newline.decode() if newline and not row["part"] else None] * n, pa.string()),
                "error": pa.array([error] * n, pa.string())})


def load_link_folders(spark: SparkSession, roots: Sequence[str], without: str = "") -> LinkFolders:
    """Read every file under ``roots``, at any depth and each once; empty roots are ignored.

    Lines end at LF or CR LF, and nothing else is removed from them. Bytes that
    are not UTF-8 become U+FFFD. Paths are given without the prefix ``without``.
    A file's ``newline`` is that of its first line, or LF. A missing root or
    an unreadable file is reported, and all others carry on.
    """
    work = new_work_dir(spark, "link-folders")
    given = spark.createDataFrame([(root,) for root in dict.fromkeys(roots) if root], "root string")
    found = given.repartition("root").mapInArrow(_list, FOUND)
    found = store(found.groupBy("path").agg(*(F.min(F.struct("root", "size", "created_at", "error"))[c].alias(c)
                                              for c in ("root", "size", "created_at", "error"))), f"{work}/files")
    last_part = F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / RANGE_BYTES)
    ranges = found.filter("size > 0").select("root", "path", F.explode(F.sequence(F.lit(0).cast("long"), last_part)).alias("part"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    read = store(ranges.repartition(tasks, "path", "part").mapInArrow(_read, READ), f"{work}/lines")

    lines = read.filter("line is not null")
    so_far = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("path", "part").count()
             .select("path", "part", F.coalesce(F.sum("count").over(so_far), F.lit(0)).alias("before")))
    name = F.substring(F.col("path"), len(without) + 1, 1 << 30) if without else F.col("path")
    file_path = F.when(F.startswith("path", F.lit(without)), name).otherwise(F.col("path")).alias("file_path")
    times = found.select("path", F.col("created_at").alias("written_at"))
    newlines = read.filter("part = 0 and place = 1").select("path", "newline")
    broken = read.filter("error is not null").select("path", "error").union(found.filter("error is not null").select("path", "error"))
    return LinkFolders(
        found.filter("error is null").join(newlines, "path", "left")
        .select(file_path, "created_at", F.coalesce("newline", F.lit("\n")).alias("newline")),
        lines.join(parts, ["path", "part"]).join(times, "path")
        .select(file_path, (F.col("before") + F.col("place")).alias("line_no"), "line", "written_at"),
        broken.groupBy("path").agg(F.min("error").alias("error")).select(file_path, "error"))

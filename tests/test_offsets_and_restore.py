"""Lines by byte offset against a plain reading, and files restored from archives.  All files are made up for the tests."""

import os
import random
import re

import pytest

from sparktally.plans import packing
from sparktally.sources import archives, folders, offsets

PIECES = [b"\n", b"\r\n", b"\r", b"\n\r", b"word", b" ", b"\xe2\x82", "\u00e9\ufeff\u3000".encode(), b"x" * 70, b"\x00"]


def make_files(root):
    rng = random.Random(7)
    files = {("/", "empty"): b"", ("/", "mark"): b"\xef\xbb\xbf", ("/", "mark and end"): b"\xef\xbb\xbf\n", ("/a", "cr"): b"\r" * 40,
             ("/a", "crlf"): b"\r\n" * 40, ("/a/b", "one long line"): b"y" * 300_000, ("/a/b", "50%+1"): b"\xef\xbb\xbf\xef\xbb\xbfa\r\nb"}
    for i in range(25):
        files["/r", f"{i}.txt"] = b"".join(rng.choices(PIECES, k=rng.randint(1, 150)))
    for (folder, name), content in files.items():
        os.makedirs(root + folder, exist_ok=True)
        with open(f"{root}{folder}/{name}", "wb") as out:
            out.write(content)
    return files


def plain_lines(content):
    """Every line with its ending, by one regular expression over the whole file."""
    if content == b"\xef\xbb\xbf":
        return
    for number, found in enumerate(re.finditer(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", content), 1):
        text = re.sub(rb"[\r\n]+$", b"", found[0])
        text = text.removeprefix(b"\xef\xbb\xbf") if number == 1 else text
        yield found.start(), number, len(found[0]), text.decode("utf-8", "replace")


@pytest.mark.parametrize("split_bytes", [7, 64, 1 << 20])
def test_line_offsets_do_not_depend_on_splits(spark, scratch, split_bytes):
    files = make_files(scratch)
    if split_bytes == 7:  # a line over very many splits would only repeat the same case
        files.pop(("/a/b", "one long line"))
    listed = folders.list_files(spark, scratch).where(f"length < 100000 or {split_bytes} > 7")
    index = offsets.line_offsets(listed, scratch, split_bytes).cache()
    want = sorted((*path, *line) for path, content in files.items() for line in plain_lines(content))
    assert sorted(map(tuple, index.collect())) == want
    fetched = offsets.fetch_lines(index.where("line_no % 3 = 1"), scratch)
    assert sorted(map(tuple, fetched.collect())) == [(d, f, at, line) for d, f, at, no, _, line in want if no % 3 == 1]


def test_restored_files_are_compared_by_bytes(spark, scratch):
    contents = {"a.txt": b"one\r\n", "b b.txt": "\ufeff\u00e9".encode(), "empty": b"", "bad": b"\xff", ".hidden": b"h"}
    rows = [("/d/e", name, bytearray(content)) for name, content in contents.items()]
    originals = spark.createDataFrame(rows + rows[:1], "dir_path string, file_name string, content binary")
    packed = [(d, n, bytes(c).decode("utf-8", "replace")) for d, n, c in rows if n != ".hidden"]
    records = spark.createDataFrame(packed, "dir_path string, file_name string, content string")
    archives.write_archives(records, f"{scratch}/packed")
    packing.restore_job(spark, f"{scratch}/packed", f"{scratch}/back")
    found = {r["file_name"]: (r["original_bytes"], r["restored_bytes"], r["state"]) for r in packing.restored_files(spark, originals, f"{scratch}/back").collect()}
    assert found == {"a.txt": (5, 5, "same"), "b b.txt": (5, 5, "same"), "empty": (0, 0, "same"), "bad": (1, 3, "changed"), ".hidden": (1, None, "missing")}


@pytest.mark.parametrize("folder,name", [("/d", "../x"), ("/d/../..", "x"), ("/d", "..")])
def test_names_that_lead_elsewhere_are_not_restored(spark, scratch, folder, name):
    records = spark.createDataFrame([(folder, name, "x")], "dir_path string, file_name string, content string")
    with pytest.raises(Exception, match="no plain file name"):
        folders.write_files(records, f"{scratch}/back")

"""Readers and writers: key/value text, small-file folders, archives, the incremental store."""

import os
from glob import glob

import pytest
from pyspark.sql import functions as F

from sparktally.operators import tokens
from sparktally.plans import incremental, packing
from sparktally.sources import archives
from sparktally.sources.lines import read_kv_text, read_lines, write_kv_text
from sparktally.sources.small_files import file_lines, file_records, read_small_files


def test_read_lines_handles_all_line_endings(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "wb") as f:
        f.write(b"a b\r\nc\rd\n\ne")
    assert [r["line"] for r in read_lines(spark, path).collect()] == ["a b", "c", "d", "", "e"]


def test_kv_text_round_trip_unquoted(spark, scratch):
    out = os.path.join(scratch, "kv")
    df = spark.createDataFrame([("", 1), ('a"b', 2)], "word string, cnt long")
    write_kv_text(df, out, "word", "cnt")
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part"))
    assert text == '\t1\na"b\t2\n'
    assert sorted(map(tuple, read_kv_text(spark, out).collect())) == [("", 1), ('a"b', 2)]
    with pytest.raises(Exception):
        write_kv_text(df, out, "word", "cnt")
    write_kv_text(df, out, "word", "cnt", mode="overwrite")


def test_kv_text_sets_unsafe_keys_aside_and_keeps_a_leading_mark(spark, scratch):
    out = os.path.join(scratch, "kv")
    rows = [("\ufeff", 1), ("\ufeffb", 2), ("a\nb", 3), ("c\rd", 4), ("e\tf", 5)]
    write_kv_text(spark.createDataFrame(rows, "word string, cnt long"), out, "word", "cnt", num_partitions=1)
    assert sorted(map(tuple, read_kv_text(spark, out).collect())) == rows[:2]
    assert sorted(map(tuple, spark.read.parquet(f"{out}/_unsafe_keys").collect())) == rows[2:]


def test_kv_text_extra_fields_and_missing_counts(spark, scratch):
    good = os.path.join(scratch, "good.txt")
    with open(good, "w") as f:
        f.write("k\t3\textra\n")
    assert [tuple(r) for r in read_kv_text(spark, good).collect()] == [("k", 3)]
    for bad_text in ("k\n", "k\t\n"):
        bad = os.path.join(scratch, f"bad{len(bad_text)}.txt")
        with open(bad, "w") as f:
            f.write(bad_text)
        with pytest.raises(Exception):
            read_kv_text(spark, bad).collect()


def _awkward_folder(root):
    os.makedirs(os.path.join(root, "sub"))
    files = {"00 bad.txt": b"a\xffb", "10.txt": b"x", "2.txt": b"x", "empty.txt": b"",
             "_SUCCESS": b"x", ".hidden": b"x", "sub/x.txt": b"x", "a+b.txt": b"plus"}
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)


def test_read_small_files_folder(spark, scratch):
    _awkward_folder(scratch)
    got = sorted(map(tuple, read_small_files(spark, scratch).collect()))
    assert got == [("00 bad.txt", "a\ufffdb"), ("10.txt", "x"), ("2.txt", "x"), ("a+b.txt", "plus"),
                   ("empty.txt", "")]


def _records(spark, rows):
    return spark.createDataFrame(rows, "dir_path string, file_name string, content string, length long")


@pytest.mark.parametrize("kind", [archives.SEQUENCE, archives.INDEXED])
def test_archive_round_trip(spark, scratch, kind):
    rows = [("/d1", "a.txt", "hello you", 9), ("/d1", "b.txt", "hello me", 8), ("/d1", "b.txt", "hello me", 8),
            ("/d2", "10.txt", "x", 1), ("/d2", "2.txt", "y\nz", 3), ("/d2", "Z.txt", "", 0),
            ("/d2", "a.txt", "other dir", 9)]
    root = os.path.join(scratch, "arch")
    back = packing.pack_job(spark, _records(spark, rows), root, kind, target_part_bytes=8)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(set((d, f, c) for d, f, c, _ in rows))
    if kind == archives.INDEXED:
        assert [g[:3] for g in got] == want
        pos = {(r["dir_path"], r["file_name"]): r["pos"] for r in back.collect()}
        assert [pos[("/d2", n)] for n in ("10.txt", "2.txt", "Z.txt", "a.txt")] == [1, 2, 3, 4]
    else:
        assert got == want
    # The newest version of the root is read; a second pack adds a version and replaces nothing.
    packing.pack_job(spark, _records(spark, rows[:2]), root, kind)
    assert archives.read_archives(spark, root).count() == 2


def test_indexed_archive_part_directory_gives_data_only(spark, scratch):
    rows = [("/d", f"f{i:03d}", "c" * 50, 50) for i in range(40)]
    version = archives.write_archives(_records(spark, rows), os.path.join(scratch, "idx"), archives.INDEXED,
                                      target_part_bytes=500)
    parts = sorted(p for p in os.listdir(version.replace("file:", "")) if p.startswith("part-"))
    assert len(parts) >= 2
    total = 0
    for p in parts:
        assert os.path.exists(os.path.join(version.replace("file:", ""), p, "index"))
        recs = archives.read_archives(spark, f"{version}/{p}").collect()
        keys = [r["file_name"] for r in recs]
        assert keys == sorted(keys)
        total += len(recs)
    assert total == 40


def test_parts_of_a_directory_form_one_key_order(spark, scratch):
    names = [f"{i}.txt" for i in range(30)] + ["\u00e9.txt", "Z.txt"]
    rows = [("/d", n, "c" * 20, 20) for n in names] + [("/e", "a", "x", 1)]
    root = os.path.join(scratch, "order")
    version = archives.write_archives(_records(spark, rows), root, archives.INDEXED, target_part_bytes=100)
    in_order = []
    for part in sorted(p for p in os.listdir(version) if p.startswith("part-")):
        in_order += [tuple(r)[:2] for r in archives.read_archives(spark, f"{version}/{part}").collect()]
    assert in_order == [("/d", n) for n in sorted(names, key=str.encode)] + [("/e", "a")]
    got = {(r["dir_path"], r["file_name"]): r["pos"] for r in archives.read_archives(spark, root, positions=True).collect()}
    assert got == {("/d", n): i for i, n in enumerate(sorted(names, key=str.encode), 1)} | {("/e", "a"): 1}


def test_only_names_of_large_directories_are_put_in_order(spark, scratch, monkeypatch):
    """Rows without a directory or name are left out; "/full" reaches the target exactly, so its empty last file starts a part."""
    rows = [("/small", "b", "B", 1), ("/small", "a", "A", 1), ("/small", "a", "A", 1), ("/small", None, "x", 1), (None, "a", "x", 1), ("/empty", "e", "", 0)]
    ordered, number = [], archives.number_rows
    monkeypatch.setattr(archives, "number_rows", lambda df, *a, **k: ordered.extend(map(tuple, df.select("dir_path", "file_name").collect())) or number(df, *a, **k))

    def packed(rows):
        version = archives.write_archives(_records(spark, rows), scratch, archives.INDEXED, target_part_bytes=4)
        found = archives.read_archives(spark, version, positions=True).select("dir_path", "file_name", "content", "pos")
        return sorted(map(tuple, found.collect())), sorted(r[0] for r in spark.read.parquet(f"{version}/_manifest").select("dir_path").collect())

    small = [("/empty", "e", "", 1), ("/small", "a", "A", 1), ("/small", "b", "B", 2)]
    assert packed(rows) == (small, ["/empty", "/small"]) and not ordered
    full = [("/full", "p", "1234", 4), ("/full", "q", "", 0)]
    assert packed(rows + full) == (sorted([*small, ("/full", "p", "1234", 1), ("/full", "q", "", 2)]), ["/empty", "/full", "/full", "/small"])
    assert sorted(ordered) == [("/full", "p"), ("/full", "q")]


def test_import_of_archives_without_a_manifest(spark, scratch):
    text, out = "org.apache.hadoop.io.Text", "org.apache.hadoop.mapreduce.lib.output."
    save = lambda rows, path, fmt, n=1: spark.sparkContext.parallelize(rows, n).saveAsNewAPIHadoopFile(
        path, out + fmt, keyClass=text, valueClass=text)
    root = os.path.join(scratch, "foreign")
    save([("a", "1"), ("b", "")], f"{root}/x/plain", "SequenceFileOutputFormat")
    save([("a", "2"), ("b", "line\nend")], f"{root}/x/maps", "MapFileOutputFormat", 2)
    save([("k", "3")], f"{scratch}/one", "MapFileOutputFormat")
    os.makedirs(f"{root}/y")
    os.rename(f"{scratch}/one/part-r-00000", f"{root}/y/single map")
    save([("s", "4")], f"{scratch}/two", "SequenceFileOutputFormat")
    os.rename(f"{scratch}/two/part-r-00000", f"{root}/y/file")
    want = [("/x/maps", "a", "2"), ("/x/maps", "b", "line\nend"), ("/x/plain", "a", "1"), ("/x/plain", "b", ""),
            ("/y/file", "s", "4"), ("/y/single map", "k", "3")]
    assert sorted(map(tuple, archives.read_archives(spark, root).collect())) == want
    assert [tuple(r) for r in archives.read_archives(spark, f"{root}/y/single map").collect()] == [("/", "k", "3")]


@pytest.mark.parametrize("kind", [archives.SEQUENCE, archives.INDEXED])
def test_versions_are_read_by_their_files_without_listing_folders(spark, scratch, monkeypatch, kind):
    rows = [("/d1", "a", "A", 1), ("/d2", "b", "B", 1)]
    versions = [archives.write_archives(_records(spark, part), f"{scratch}/{i}", kind) for i, part in enumerate(([], rows[:1], rows[1:]))]
    asked, read = [], archives._stored_records
    monkeypatch.setattr(archives, "_stored_records", lambda s, paths, *a, **k: asked.extend(paths.split(",")) or read(s, paths, *a, **k))
    assert sorted(map(tuple, archives.read_archive_versions(spark, versions).collect())) == [r[:3] for r in rows]
    found = [f for pattern in asked for f in glob(pattern)]
    assert len(found) == 2 and all(map(os.path.isfile, found))


def test_archive_of_no_records(spark, scratch):
    root = os.path.join(scratch, "none")
    archives.write_archives(_records(spark, []), root)
    assert archives.read_archives(spark, root).collect() == []


def test_archive_lookup_hits_and_misses(spark, scratch):
    rows = [("/d1", "a.txt", "A", 1), ("/d2", "a.txt", "B", 1), ("/d2", "e", "", 0)]
    root = os.path.join(scratch, "lk")
    archives.write_archives(_records(spark, rows), root, archives.INDEXED)
    probes = spark.createDataFrame([("/d1", "a.txt"), ("/d2", "a.txt"), ("/d2", "e"), ("/d1", "a.txt~x"),
                                    ("/d3", "a.txt")], "dir_path string, file_name string")
    got = sorted(tuple(r) for r in archives.lookup(spark, root, probes).collect())
    assert got == [("/d1", "a.txt", True, "A"), ("/d1", "a.txt~x", False, None), ("/d2", "a.txt", True, "B"),
                   ("/d2", "e", True, ""), ("/d3", "a.txt", False, None)]


def test_packed_word_count_keeps_newlines_in_tokens(spark, scratch):
    rows = [("/d", "a.txt", "hello you\nhello me", 18)]
    counts = packing.packed_word_count_job(spark, _records(spark, rows), os.path.join(scratch, "a"),
                                           os.path.join(scratch, "o"))
    assert sorted(map(tuple, counts.collect())) == [("hello", 1), ("me", 1), ("you\nhello", 1)]
    two = [("/d", "a.txt", "hello you", 9), ("/d", "b.txt", "hello me", 8)]
    counts = packing.packed_word_count_job(spark, _records(spark, two), os.path.join(scratch, "b"),
                                           os.path.join(scratch, "p"))
    assert sorted(map(tuple, counts.collect())) == [("hello", 2), ("me", 1), ("you", 1)]


def test_file_records_and_lines_from_listing(spark):
    listing = spark.createDataFrame(
        [(1, "/d", "a.txt", False, 11, b"\xef\xbb\xbfx\r\ny\rz\n"), (1, "/d", "a.txt", False, 11, b"\xef\xbb\xbfx\r\ny\rz\n"),
         (2, "/d", "_SUCCESS", False, 0, b""), (3, "/d", "sub", True, 0, None), (4, "/d", "e", False, 0, b"")],
        "file_id long, dir_path string, file_name string, is_dir boolean, length long, content binary")
    recs = sorted(tuple(r) for r in file_records(listing).collect())
    assert recs == [("/d", "a.txt", "\ufeffx\r\ny\rz\n", 11), ("/d", "e", "", 0)]
    lines = sorted(tuple(r) for r in file_lines(file_records(listing)).collect())
    assert lines == [("/d", "a.txt", 1, "x"), ("/d", "a.txt", 2, "y"), ("/d", "a.txt", 3, "z")]


def test_incremental_store_skips_replayed_batches(spark, scratch):
    store = os.path.join(scratch, "store")
    b1 = spark.createDataFrame([("a", 1), ("b", 2)], "key string, cnt long")
    b2 = spark.createDataFrame([("a", 5), ("c", 1)], "key string, cnt long")
    assert incremental.apply_batch(spark, store, "day1", b1)
    assert incremental.apply_batch(spark, store, "day2", b2)
    assert not incremental.apply_batch(spark, store, "day1", b1)
    final = incremental.current_table(spark, store)
    assert sorted(map(tuple, final.collect())) == [("a", 6), ("b", 2), ("c", 1)]
    b3 = spark.createDataFrame([("c", 2)], "key string, cnt long")
    final = incremental.merge_batches(spark, store, [("day2", b2), ("day3", b3)], compact_every=1)
    assert sorted(map(tuple, final.collect())) == [("a", 6), ("b", 2), ("c", 3)]
    assert not incremental.apply_batch(spark, store, "day3", b3)
    assert sorted(map(tuple, incremental.current_table(spark, store).collect())) == [("a", 6), ("b", 2), ("c", 3)]


def test_word_count_job_fails_on_existing_output(spark, scratch):
    from sparktally.plans import jobs

    lines = spark.createDataFrame([("hello you",), ("hello me",)], "line string")
    out = os.path.join(scratch, "wc")
    counts = jobs.word_count_job(spark, lines, out)
    assert sorted(map(tuple, counts.collect())) == [("hello", 2), ("me", 1), ("you", 1)]
    with pytest.raises(Exception):
        jobs.word_count_job(spark, lines, out)


def test_key_count_job_layout(spark, scratch):
    from sparktally.plans import jobs

    lines = spark.createDataFrame([(f"k{i % 23} x",) for i in range(300)] + [("   ",), (None,)], "line string")
    out = os.path.join(scratch, "kc")
    counts = jobs.key_count_job(spark, lines, out, num_partitions=3)
    assert counts.count() == 23
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    seen = set()
    for p in parts:
        keys = [line.split("\t")[0] for line in open(os.path.join(out, p)).read().splitlines()]
        assert keys == sorted(keys) and not (set(keys) & seen)
        seen |= set(keys)
    assert len(seen) == 23
    assert spark.read.parquet(os.path.join(out, "_rejected")).count() == 1


def test_incremental_store_resumes_at_the_first_unapplied_batch(spark, scratch):
    schema = "day string, key string, cnt long"
    rows = spark.createDataFrame([("d1", "a", 2), ("d2", "a", 3), ("d3", "b", 2), (None, "c", 1)], schema)
    seen = []

    def count(batch):
        seen.append(sorted(r["day"] or "" for r in batch.collect()))
        if len(seen) == 2:
            raise RuntimeError("stopped")
        return batch.select("key", "cnt")

    with pytest.raises(RuntimeError):
        incremental.CountStore(spark, scratch).apply_pending(rows, "day", count, at_once=2)
    assert sorted(map(tuple, incremental.current_table(spark, scratch).collect())) == [("a", 2), ("c", 1)]
    assert incremental.CountStore(spark, scratch).apply_pending(rows, "day", count, at_once=2) == 2
    assert incremental.CountStore(spark, scratch).apply_pending(rows, "day", count) == 0
    more = rows.union(spark.createDataFrame([("d0", "b", 5)], schema))
    assert incremental.CountStore(spark, scratch).apply_pending(more, "day", count) == 1
    assert seen == [["", "d1"], ["d2", "d3"], ["d2", "d3"], ["d0"]]
    assert sorted(map(tuple, incremental.current_table(spark, scratch).collect())) == [("a", 5), ("b", 7), ("c", 1)]



def test_damaged_log_is_not_an_empty_store(spark, scratch):
    import glob

    from sparktally.plans.incremental import LOG, LOG_SCHEMA, CountStore

    assert CountStore(spark, scratch + "/none").entries == []
    spark.createDataFrame([(1, "b", "delta", "p")], LOG_SCHEMA).write.parquet(f"{scratch}/{LOG}")
    for path in glob.glob(f"{scratch}/{LOG}/part-*") + glob.glob(f"{scratch}/{LOG}/.part-*"):
        with open(path, "wb") as f:
            f.write(b"deliberately damaged for this test")
    with pytest.raises(Exception):
        CountStore(spark, scratch)


def test_dedupe_rerun_adds_only_new_ids(spark, scratch):
    from sparktally.plans.jobs import dedupe_lines_job

    rows = lambda *ids: spark.createDataFrame([(i, f"line {i}") for i in ids], "line_id long, line string")
    dedupe_lines_job(spark, rows(1, 1, 2), scratch + "/out")
    again = dedupe_lines_job(spark, rows(2, 3), scratch + "/out")
    assert sorted(r["line_id"] for r in again.collect()) == [1, 2, 3]


def test_real_folders_are_packed_with_hidden_and_empty_files(spark, scratch):
    """Made-up files with odd names, nested folders and bytes that are no UTF-8."""
    files = {"/": {"a.txt": b"one\r\n", ".hidden": b"h"}, "/x": {"_SUCCESS": b"", "50% of it+1.txt": b"\xff\xfeok", "ünï cöde": "﻿é".encode()},
             "/x/.y": {"10": b"ten", "2": b"two" * 1000}}
    for folder, held in files.items():
        os.makedirs(f"{scratch}/in{folder}", exist_ok=True)
        for name, content in held.items():
            with open(f"{scratch}/in{folder}/{name}", "wb") as out:
                out.write(content)
    want = sorted((d, n, c.decode("utf-8", "replace")) for d, held in files.items() for n, c in held.items())
    for _ in range(2):  # the second run replaces what the first one wrote
        found = packing.folder_pack_job(spark, f"{scratch}/in", f"{scratch}/out")
        assert sorted(map(tuple, found.collect())) == want
        assert len(os.listdir(f"{scratch}/out")) == 1


def test_archives_of_other_runs_are_never_removed(spark, scratch):
    records = spark.createDataFrame([("/d", "a", "1")], "dir_path string, file_name string, content string")
    os.makedirs(f"{scratch}/v-20200101T000000000000-other")
    for _ in range(2):
        archives.write_archives(records, scratch, mode="overwrite")
    assert len(os.listdir(scratch)) == 2 and os.path.isdir(f"{scratch}/v-20200101T000000000000-other")


def test_parts_hold_about_equal_bytes(spark, scratch):
    """Sizes made up for the test: many small files first, large ones last."""
    sizes = [1] * 200 + [90] * 20 + [0, 350, 5]
    data = [("/d" if i % 3 else "/e", f"{i:03}", "x" * n) for i, n in enumerate(sizes)]
    records = spark.createDataFrame(data, "dir_path string, file_name string, content string").repartition(5)
    found = packing.balanced_pack_job(spark, records, f"{scratch}/all", 100).collect()
    assert sorted(tuple(r)[1:] for r in found) == sorted(data)
    held = {}
    for r in found:
        held.setdefault(r["archive_no"], []).append(len(r["content"]))
    assert len(held) <= sum(sizes) / 100 + 1 and all(sum(h) <= 100 + max(h) for h in held.values())
    version = archives.write_archives(records, f"{scratch}/each", archives.INDEXED, target_part_bytes=100)
    read = archives.read_archives(spark, version, positions=True).collect()
    assert sorted((r["dir_path"], r["file_name"]) for r in read) == sorted(d[:2] for d in data)
    ranges = spark.read.parquet(f"{version}/{archives.MANIFEST}").collect()
    for part in ranges:
        inside = [len(c) for d, n, c in data if d == part["dir_path"] and part["first_name"] <= n <= part["last_name"]]
        assert sum(inside) <= 100 + max(inside)


def test_backlog_of_many_batches_reads_its_input_a_fixed_number_of_times(spark, scratch):
    from sparktally.plans.incremental import MOST_MERGES, CountStore

    rows = spark.range(3000).selectExpr("concat('b', id % 1000) AS day", "concat('k', id % 7) AS key", "1L AS cnt")
    merges = []
    count = lambda batch: merges.append(1) or batch.select("key", "cnt")
    assert CountStore(spark, scratch).apply_pending(rows, "day", count) == 1000
    assert len(merges) == MOST_MERGES
    assert CountStore(spark, scratch).apply_pending(rows, "day", count) == 0
    assert not CountStore(spark, scratch).apply("b17", rows.select("key", "cnt"))
    want = sorted((f"k{k}", len(range(k, 3000, 7))) for k in range(7))
    assert sorted(map(tuple, incremental.current_table(spark, scratch).collect())) == want


def test_merge_into_stored_totals_shuffles_only_the_new_counts(spark, scratch):
    from sparktally.plans.incremental import CountStore

    rows = spark.createDataFrame([("d1", "a", 2), ("d1", None, 3), ("d1", "it's", 1)], "day string, key string, cnt long")
    store = CountStore(spark, scratch + "/it's here", buckets=3)
    store.apply_pending(rows, "day", lambda batch: batch)
    merged = store.merged(rows.select("key", "cnt"))
    plan = merged._jdf.queryExecution().sparkPlan().toString() + merged._jdf.queryExecution().executedPlan().toString()
    stored = plan[plan.rindex("Union"):].split("Exchange")[0]
    assert "Bucketed: true" in stored and "Exchange" not in plan[plan.rindex("AdaptiveSparkPlan"):plan.rindex("Union")]
    assert sorted(map(str, merged.collect())) == sorted(map(str, spark.createDataFrame(
        [("a", 4), (None, 6), ("it's", 2)], "key string, cnt long").collect()))
    wider = CountStore(spark, store.store, buckets=5)  # another number of buckets gives the same totals
    wider.apply("d2", rows.select("key", "cnt"))
    wider.compact()
    assert {r["key"]: r["cnt"] for r in CountStore(spark, store.store).table().collect()} == {"a": 4, None: 6, "it's": 2}


def test_key_value_text_computes_its_input_once(spark, scratch):
    rows = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    safe = spark.range(10).selectExpr("concat('k', id) AS key", "id AS cnt").mapInArrow(passed, "key string, cnt long")
    write_kv_text(safe, scratch + "/safe", "key", "cnt")
    assert rows.value == 10 and spark.read.parquet(scratch + "/safe/_unsafe_keys").count() == 0
    write_kv_text(safe.selectExpr("if(cnt = 3, 'a\\tb', key) AS key", "cnt"), scratch + "/mixed", "key", "cnt")
    assert [tuple(r) for r in spark.read.parquet(scratch + "/mixed/_unsafe_keys").collect()] == [("a\tb", 3)]
    write_kv_text(safe.where("false"), scratch + "/none", "key", "cnt")
    assert read_kv_text(spark, scratch + "/none").count() == 0

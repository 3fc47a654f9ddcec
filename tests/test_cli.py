"""The command-line entry point: argument checks, exit status, options that do not change rows."""

import os

import pytest

from sparktally.plans import cli


def test_fewer_than_two_paths_is_an_error():
    with pytest.raises(SystemExit) as exc:
        cli.parse_args(["only-input"])
    assert exc.value.code == 2


def test_options_are_parsed():
    args = cli.parse_args(["in", "out", "-D", "spark.yarn.queue=batch", "-D", "a.b=c=d"])
    assert args.conf == {"spark.yarn.queue": "batch", "a.b": "c=d"}
    with pytest.raises(SystemExit):
        cli.parse_args(["in", "out", "-D", "novalue"])


def test_run_with_options_gives_the_plain_count(spark, scratch):
    src = os.path.join(scratch, "in.txt")
    with open(src, "w") as f:
        f.write("hello you\nhello me\n")
    out = os.path.join(scratch, "out")
    counts = cli.run(spark, [src, out, "-D", "spark.yarn.queue=batch",
                                        "-D", "spark.sql.shuffle.partitions=3"])
    assert sorted(map(tuple, counts.collect())) == [("hello", 2), ("me", 1), ("you", 1)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with pytest.raises(Exception):
        cli.run(spark, [src, out])


def test_number_of_values_and_parts_from_the_command_line(spark, scratch):
    src = os.path.join(scratch, "numbers.txt")
    with open(src, "w") as f:
        f.write("3 9\n7 7\n1\n")
    top = cli.run(spark, [src, f"{scratch}/top", "--job", "top-n", "-n", "3"])
    assert [r["value"] for r in top.orderBy("pos").collect()] == [9, 7, 7]
    written = [f for f in os.listdir(f"{scratch}/top") if f.startswith("part-")]
    assert [open(f"{scratch}/top/{f}").read() for f in written] == ["9\n7\n7\n"]
    keys = os.path.join(scratch, "keys.txt")
    with open(keys, "w") as f:
        f.write("".join(f"k{i % 40} x\n" for i in range(80)) + "5 y\n" * 30)
    for job in ("key-count", "salted-stage1", "salted-count"):
        cli.run(spark, [keys, f"{scratch}/{job}", "--job", job, "-r", "3"])
        assert len([f for f in os.listdir(f"{scratch}/{job}") if f.startswith("part-")]) == 3
    merged = cli.run(spark, [f"{scratch}/salted-stage1", f"{scratch}/merged", "--job", "salted-stage2"])
    assert dict(map(tuple, merged.collect())) == {f"k{i}": 2 for i in range(40)} | {"5": 30}


@pytest.mark.parametrize("extra", [["--job", "top-n", "-n", "0"], ["-n", "3"], ["--job", "top-n", "-r", "2"]])
def test_options_that_make_no_sense_are_errors(extra):
    with pytest.raises(SystemExit) as exc:
        cli.parse_args(["in", "out", *extra])
    assert exc.value.code == 2


def test_exit_status_of_a_failed_job(spark, scratch):
    assert cli.main([f"{scratch}/missing.txt", f"{scratch}/never"]) == 1
    with pytest.raises(Exception):
        cli.run(spark, [scratch, f"{scratch}/never", "-D", "spark.sql.shuffle.partitions=abc"])

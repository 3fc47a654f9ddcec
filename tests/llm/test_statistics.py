"""Manifest, quality rules and collocations against brute-force versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparktally.llm import collocations, language_id, manifest, quality, repeats

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree string, words string, phrase string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y", "z") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "a", "of", "é", "#x", "red", "fox", "jumps,", "end.", "||", "New", "York"])
    rows = [(None, None, None, None, None), (0, "", "en", 0, ""), (1, "b", None, 3, " \t\n"), (2, "b", "en", 1, "one"), (2, "b", "en", 1, "one"), (3, "é", "de", 5, "a a a a a")]
    for i in range(4, 150):
        text = "".join(word() + rng.choice([" ", " ", " ", "  ", "\t", "\n"]) for _ in range(rng.randint(1, 130)))
        rows.append((i, rng.choice(["big", "big", "big", "b", None, f"s{i % 9}"]), rng.choice(["en", "de", None]), len(text), text))
    return rows


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(digests, fanout):
    found = [digests]
    while len(found[-1]) > 1:
        found.append([digest(found[-1][i:i + fanout]) for i in range(0, len(found[-1]), fanout)])
    return found


def siblings(tree, i, fanout):
    for level in tree[:-1]:
        start = i - i % fanout
        yield from (d for k, d in enumerate(level[start:start + fanout], start) if k != i)
        i //= fanout


@pytest.mark.parametrize("fanout,block_levels", [(2, 1), (3, 2), (16, 3)])
def test_manifest(spark, rows, fanout, block_levels):
    leaf = lambda r: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r)
    by_source = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        by_source[r[1]].append(leaf(r))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels(by_source[s], fanout) for s in sources}
    top = levels([trees[s][-1][0] for s in sources], fanout)
    want = Counter((d, trees[s][-1][0], top[-1][0], digest([*siblings(trees[s], i, fanout), *siblings(top, k, fanout)]), True)
                   for k, s in enumerate(sources) for i, d in enumerate(by_source[s]))
    found = manifest.manifest(table(spark, rows), fanout=fanout, block_levels=block_levels)
    assert Counter(tuple(r) for r in found.select("leaf", "subroot", "root", "proof_sha256", "verified").collect()) == want


def test_manifest_finds_changed_rows_and_gives_proofs(spark, rows):
    changed = F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    received = manifest.row_digest("doc_id", "source", "lang", "n_chars", changed)
    for r in manifest.manifest(table(spark, rows), received=received, proofs=True, fanout=4, block_levels=1).collect():
        assert r["verified"] == (r["doc_id"] is None or r["doc_id"] % 7 > 0)
        assert manifest.folded(r["leaf"], [(p["at"], p["digests"]) for p in r["proof"]]) == r["root"]


def test_quality_counts(spark, rows):
    def counts(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip()]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in (i, i + 1, i + 2)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed

    found = quality.quality_rules(table(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, found.collect())) == Counter((r[0], *counts(r[4])) for r in rows)


def test_quality_keeps_clean_documents_and_drops_other_writing(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    prose = "the of and that with for this is it as by on at an in to or are be the and "
    odd = spark.createDataFrame([(-1, "0x7F 99 1234 5678 " * 5 + " ".join(f"{i}:{i * i} A{i}B" for i in range(300)), "en"),
                                 (-2, " ".join(f"{w}{i % 3}" for i, w in enumerate((prose * 20).upper().split())), "en")], "doc_id long, text string, lang string")
    found = quality.quality_rules(docs.select(odd.columns).union(odd))
    assert found.filter("doc_id < 0 and kept").count() == 0
    good = found.join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter("quality = 1"), "doc_id").filter("not base_failed")
    assert good.count() > 100 and good.filter("kept").count() >= 0.99 * good.count()


@pytest.mark.parametrize("least,top,spread", [(2, 10_000, False), (20, 7, False), (2, 10_000, True), (20, 7, True)])
def test_collocations(spark, rows, least, top, spread, monkeypatch):
    if spread:  # many buckets, and every pair found in some of the rows is spread by its third word
        monkeypatch.setattr(repeats, "WINDOWS_PER_BUCKET", 64)
        monkeypatch.setattr(collocations, "SPREAD_SHARE", 0)
    counts, total = defaultdict(Counter), Counter()
    for *_, lang, _, text in rows:
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = []
    for lang, n in counts.items():
        candidates = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        held = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= n[p[i:i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in held:
                score, k = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        want += [(lang, i, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    found = collocations.collocations(table(spark, rows).repartition(4), least, top)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_empty_tables(spark):
    none = table(spark, [])
    assert manifest.manifest(none).count() == quality.quality_rules(none).count() == collocations.collocations(none).count() == 0


def test_each_kind_of_evidence_decides_where_the_text_does_not(spark):
    """Made-up languages and pages; the texts in question have no trigram of either language."""
    texts = {"one": "kalo mira tuno sela kalo runi", "two": "zuvy begh shop wyth zuvy gebh"}
    model = language_id.fit(spark.createDataFrame([(t, name) for name, t in texts.items()] * 50, "text string, lang string"))
    kinds = ("declared", "suffix", "host", "site")
    pages = [(-i, text, *(f"{kind}-{name}" for kind in kinds)) for name, text in texts.items() for i in range(1, 41)]
    asked = [(kind, name) for kind in kinds for name in texts]
    pages += [(i, "qqq jjj", *(f"{k}-{name}" if k == kind else None for k in kinds)) for i, (kind, name) in enumerate(asked)]
    found = language_id.identify(spark.createDataFrame(pages, "page_id long, text string, declared string, suffix string, host string, site string"), model)
    assert {asked[r["id"]]: r["language"] for r in found.filter("id >= 0").collect()} == {(kind, name): name for kind, name in asked}

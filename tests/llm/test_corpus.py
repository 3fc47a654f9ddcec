"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparktally.llm import (bpe, byte_dedup, embedding_dedup, exact_dedup, language_id, licences, minhash_dedup,
                            packing, repeats, substring_dedup, warc_audit)

SCHEMA = "doc_id long, text string, lang string, kept string, part string, id string"  # names that the operators use themselves
VOCABULARY = os.environ.get("TOKENIZER_DIR", "")


def corpus() -> dict[int, str | None]:
    """Texts with exact and near copies, shared passages, one word repeated, and odd ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    passage = " ".join(word() for _ in range(60))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one two", 5: "a " * 90, 6: "x" * 700, 7: "one  two\n"}
    for i in range(8, 60):
        words = [word() for _ in range(rng.randint(5, 80))]
        kind = i % 5
        if kind == 1:
            words = texts[i - 1].split()
            words[rng.randrange(len(words))] = "changed"
        elif kind == 2:
            words[3:3] = passage.split()
        texts[i] = texts[i - 1] if kind == 3 else " ".join(words)
    return texts


@pytest.fixture(scope="module")
def texts():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in texts.items()], SCHEMA).repartition(5)


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def groups(links, ids):
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_exact_dedup(docs, texts):
    plain = {i: " ".join((t or "").replace("\n", " ").replace("\t", " ").split(" ")) for i, t in texts.items()}
    squeezed = {i: __import__("re").sub(" +", " ", t) for i, t in plain.items()}
    same = defaultdict(list)
    for i, t in squeezed.items():
        same[t].append(i)
    want = {i: (min(same[t]), len(same[t]), i == min(same[t])) for i, t in squeezed.items()}
    assert rows(exact_dedup.exact_dedup(docs), "doc_id", "keep_id", "group_size", "kept") == want


def test_exact_dedup_keeps_one_of_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (None, "a")], "doc_id long, text string")
    found = exact_dedup.exact_dedup(df).collect()
    assert len(found) == 4 and sum(r["kept"] for r in found) == 1 and {r["keep_id"] for r in found} == {1}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = groups(links, sets)
    found = rows(minhash_dedup.near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_repeated_passages(docs, texts):
    width, first, want = 13, {}, {}
    for i, t in sorted(texts.items()):
        words = (t or "").split()
        gone = set()
        for k in range(len(words) - width + 1):
            if first.setdefault(tuple(words[k:k + width]), i) < i:
                gone |= set(range(k, k + width))
        parts = re.split(r"(\s+)", (t or "").strip())  # words at even places, the white space between them at odd ones
        kept = "".join(p for k, p in enumerate(parts) if not (k // 2 in gone and (k % 2 == 0 or k // 2 + 1 in gone)))
        want[i] = (len(words), len(gone), kept if gone else t or "")
    assert rows(substring_dedup.drop_repeats(docs), "doc_id", "n_words", "n_removed", "text") == want


def patterned_words(n: int) -> tuple[str, str]:
    """Two words of n letters that polynomial hashes modulo a power of two can't tell apart."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(n))
    return one, one.translate({97: "b", 98: "a"})


def test_patterned_words_are_told_apart(spark):
    one, other = patterned_words(1024)
    df = spark.createDataFrame([(1, one), (2, other), (3, f"{one} " * 13), (4, f"{other} " * 13)], "doc_id long, text string")
    assert minhash_dedup.near_duplicates(df).filter("not kept").count() == 0
    assert substring_dedup.drop_repeats(df).agg(F.sum("n_removed")).first()[0] == 0


def test_rows_that_share_an_id_or_have_none(spark):
    passage = " ".join(f"word{i}" for i in range(40))
    data = [(1, f"{passage} " * 3), (1, "short"), (1, f"{passage} end"), (None, passage), (None, "other text"), (None, "other text"), (0, None)]
    df = spark.createDataFrame(data, "doc_id long, text string")
    found = substring_dedup.drop_repeats(df).collect()
    assert sorted((r["doc_id"] is None, r["n_words"]) for r in found) == sorted((i is None, len((t or "").split())) for i, t in data)
    assert sum(r["n_removed"] == 40 for r in found) + sum(r["n_removed"] == 120 for r in found) == 2  # all but the first holder of the passage
    assert {r["text"] for r in found if r["n_words"] < 3} == {"short", "other text", ""}
    cut = byte_dedup.drop_repeats(df).collect()
    assert sorted((r["doc_id"] is None, r["n_bytes"]) for r in cut) == sorted((i is None, len(t or "")) for i, t in data)
    assert {r["n_removed"] for r in cut if r["n_bytes"] > 200} == {len(t) for _, t in data if t and len(t) > 200} - {len(passage) + 4} | {len(passage) + 1}


def test_cutting_a_passage_keeps_the_layout(spark):
    passage = " ".join(f"word{i}" for i in range(13))
    code = "def f():\n\treturn  1\n\n{}\n    indented   text\n"
    df = spark.createDataFrame([(1, passage), (2, code.format(passage.replace(" ", "\n")))], "doc_id long, text string")
    assert rows(substring_dedup.drop_repeats(df), "doc_id", "n_removed", "text") == {1: (0, passage), 2: (13, code.format(""))}


def test_windows_are_told_apart_by_all_bits_of_their_prints(spark):
    one = np.array([5], np.int64)
    prints = {1: 77, 2: 77 + (1 << 60), 3: 77}
    blocks = [repeats.packed(one, np.array([p], np.uint64), one * 0 + doc, one, earlier_only=True) for doc, p in prints.items()]
    table = spark.createDataFrame([tuple(r.values()) for b in blocks for r in b.to_pylist()], repeats.PACKED)
    assert [r["doc_id"] for r in repeats.settled(table, 1, earlier_only=True).collect()] == [3]


def test_repeated_bytes(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    want = {}
    for i, d in data.items():
        gone = {b for k in range(len(d) - 199) if seen[d[k:k + 200]] > 1 for b in range(k, k + 200)}
        want[i] = (len(d), len(gone), sum(b - 1 not in gone for b in gone), bytes(c for k, c in enumerate(d) if k not in gone))
    assert rows(byte_dedup.drop_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept") == want


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 8))
    data = [(i, (base[i % 6] + rng.standard_normal(8) * 0.12 * (i % 3)).tolist(), i % 2) for i in range(120)]
    data += [(200, None, 1), (201, [0.0] * 8, 1), (202, [1.0, None], 1), (203, [float("nan")] * 8, 1), (204, data[0][1], None), (205, [], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data[:120]}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    least = groups(links, [i for i, _, _ in data])
    n = Counter(x for pair in links for x in pair)
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    assert rows(embedding_dedup.near_vectors(df), "vec_id", "n_links", "component_id") == {i: (n[i], least[i]) for i in least}


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARY, "byte_bpe_50k.json")
    ids = {i: [*e.ids, 2] for i, e in zip(texts, Tokenizer.from_file(path).encode_batch([t or "" for t in texts.values()], add_special_tokens=False))}
    placed, whole = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, 2, capacity=64).collect():
        placed[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append((r["start"], np.frombuffer(r["tokens"], "<u4").tolist()))
    assert {i: sum((t for _, t in sorted(p)), []) for i, p in whole.items()} == ids
    for pieces in placed.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_plan_reaches_the_optimum():
    plan = packing.pack_lengths({6: 2, 5: 2, 4: 2, 3: 2, 2: 2}, 10)  # 40 in all
    assert sum(times for times, _ in plan) == 4


def test_plans_are_optimal_and_never_worse_than_best_fit():
    def fewest(items, capacity):
        """Exact, over all subsets: the fewest sequences and the least used of the last one."""
        best = [(0, capacity)] + [(99, 0)] * (2 ** len(items) - 1)
        for chosen, (n, used) in enumerate(best):
            for i, size in enumerate(items):
                if not chosen >> i & 1:
                    best[chosen | 1 << i] = min(best[chosen | 1 << i], (n, used + size) if used + size <= capacity else (n + 1, size))
        return best[-1][0]

    rng = random.Random(1)
    cases = [([3, 5, 11, 13, 14, 21, 22, 26, 34, 49], 50)]
    cases += [([rng.randint(1, c if rng.random() < 0.7 else c // 3) for _ in range(rng.randint(1, 8))], c) for c in rng.choices([9, 20, 50, 100], k=2000)]
    for items, capacity in cases:
        plan = packing.pack_lengths(dict(Counter(items)), capacity)
        assert sorted(n for times, filling in plan for n in filling * times) == sorted(items) and max(sum(f) for _, f in plan) <= capacity
        assert sum(times for times, _ in plan) == fewest(items, capacity)


def test_plan_of_very_many_empty_texts():
    plan = packing.pack_lengths({1: 2000}, 1024)  # an empty text is one token long
    assert sum(times * len(filling) for times, filling in plan) == 2000
    assert sum(times for times, _ in plan) == 2


def test_bpe(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = rows(bpe.encode_decode(docs, path), "doc_id", "ids", "decoded")
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i][0], "<u4").tolist() == ids
        assert found[i][1] == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_and_short_words_merge_alike():
    ranks = {("a", "b"): 1, ("ab", "ab"): 0, ("b", "a"): 2, ("ab", "a"): 3}
    rng = random.Random(2)
    for _ in range(200):
        word = [rng.choice("ab") for _ in range(rng.randint(1, 30))]
        assert bpe.merge_short(word, ranks) == bpe.merge_long(word, ranks)


def test_licences(spark):
    df = spark.createDataFrame([(1, "CC-BY, and cc by."), (2, "The General Public\nLicense"), (3, None), (4, "by cc"), (5, "general license")], "doc_id long, text string")
    found = rows(licences.licence_scan(df), "doc_id", "n_words", F.col("places.start"), "labels")
    assert found == {1: (5, [0, 3], ["cc-by"]), 2: (4, [1], ["gpl"]), 3: (0, [], []), 4: (2, [], []), 5: (2, [], [])}


def test_licence_texts_with_changed_words(spark):
    mit = next(t for t in licences.TEXTS if t.label == "mit").text.split()
    changed = [" ".join("other" if k == i else w for k, w in enumerate(mit)) for i in range(len(mit))]
    df = spark.createDataFrame(list(enumerate(changed)), "doc_id long, text string")
    key = {2, 3, 4, 5, 6}  # "hereby granted free of charge" has to stand
    assert rows(licences.licence_scan(df), "doc_id", "labels") == {i: ([] if i in key else ["mit"],) for i in range(len(mit))}


def test_licences_against_every_place_tried(spark):
    """Texts made up of pieces of licences, some with changed, lost or added words."""
    rng, templates = random.Random(8), [(t, t in licences.PHRASES) for t in (*licences.PHRASES, *licences.TEXTS)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "by", 3: "cc by cc by by"}
    for i in range(4, 120):
        words = []
        for template, _ in rng.choices(templates, k=rng.randint(1, 5)):
            piece = list(template.words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                piece[rng.randrange(len(piece))] = rng.choice(["the", "by", "license", "other"])
            words += piece[rng.choice([0, 0, 0, 1]):] + rng.choice([[], ["by"], ["of", "é"]])
        texts[i] = "".join(w.upper() * (rng.random() < 0.2) or w for w in " ".join(words).replace(" ", rng.choice([" ", ", ", "\n"])))
    want = {}
    for i, text in texts.items():
        words, places = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set()
        for template, phrase in templates:
            at, key = template.key_words
            for start in range(len(words)):
                score = sum(a == b for a, b in zip(words[start:], template.words)) / len(template.words)
                if words[start + at:start + at + len(key)] == key and score >= template.least:
                    places.add((template.label, start, score, phrase))
        want[i] = (len(words), sorted(places))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], [tuple(p) for p in r["places"]]) for r in licences.licence_scan(df).collect()}
    assert found == want and len({p[0] for _, places in want.values() for p in places}) == len(templates)


def test_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1").withColumn("source", F.lit(None).cast("string"))
    found = language_id.identify(language_id.document_evidence(held_out.withColumn("lang", F.lit(None).cast("string"))), model, "doc_id")
    joined = found.join(held_out.select(F.col("doc_id").alias("id"), "lang"), "id")
    assert joined.filter(F.col("language") == F.col("lang")).count() >= 0.97 * joined.count()


def test_pipeline_keeps_documents_without_language_labels(spark, scratch):
    texts = ["The first of these documents.", "Ein anderer Text, auf Deutsch.", "Третий документ.", "12 - 34", "", None]  # made up for the test
    rows_in = [(i, t, None, None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows_in, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()} == {0, 1, 2}


def test_pipeline_keeps_rows_that_share_an_id_or_have_none(spark, scratch):
    """Made-up rows: every different text is packed once, whatever its id."""
    texts = ["The first of these documents is about the weather.", "Something else was written in the second one.", "A third text that has an id of its own.",
             "No id was given to this one.", "Nor was any given to that other one here.", "Der letzte Text ist auf Deutsch geschrieben."]
    ids = [5, 5, 7, None, None, 9]
    rows_in = [(i, t, "de" if "Der" in t else "en", "s", len(t)) for i, t in zip(ids, texts)] * 2
    spark.createDataFrame(rows_in, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert Counter(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()) == Counter(ids)


def test_texts_that_fit_no_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.fit(docs.filter("doc_id % 2 = 0"))
    junk = ["★★★★ ——— ★★★", "xqzj kwvq zzxq jqkx vvqz wxkj qqzv", "ok"]  # made up for the test
    odd = spark.createDataFrame([(-i, t, None, None) for i, t in enumerate(junk, 1)], "doc_id long, text string, lang string, source string")
    clean = docs.filter("doc_id % 2 = 1").filter(language_id.has_letters("text")).select(odd.columns)
    found = language_id.identify(language_id.document_evidence(clean.union(odd)), model, "doc_id")
    assert {r["id"] for r in found.filter("language is null").collect()} == {-1, -2}


def test_rare_languages_are_learnt(spark):
    english = "the weather was fine and we went down to the river with the children number "  # made up for the test, as is the Finnish
    finnish = "sää oli kaunis ja menimme lasten kanssa joelle uimaan koko päiväksi "
    docs = spark.createDataFrame([(english * 3 + str(i), "en") for i in range(600)] + [(finnish * 3, "fi")] * 3, "text string, lang string")
    model = language_id.fit(docs)
    assert model.languages == ("en", "fi")
    page = spark.createDataFrame([(1, "http://a.example/", "<p>menimme joelle uimaan, sää oli kaunis"), (2, "http://b.example/", "<p>we went to the river")], "page_id long, url string, html string")
    assert rows(language_id.identify(language_id.page_evidence(page), model), "id", "language") == {1: ("fi",), 2: ("en",)}


def test_audit_finds_only_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "p" * (i * 37 % 5000)) for i in range(900)] + [(901, None, None)], "page_id long, url string, html string")
    records = warc_audit.as_records(pages)
    at = records.orderBy("file", "offset").limit(40).collect()
    bad, lost = at[7], at[21]
    here = lambda r: (F.col("file") == r["file"]) & (F.col("offset") == r["offset"])
    copy = records.filter(~here(lost)).withColumn("record", F.when(here(bad), F.lit(b"?")).otherwise(F.col("record")))
    found = {(r["file"], r["offset"]): r["state"] for r in warc_audit.audit(records, copy).collect()}
    assert found == {(bad["file"], bad["offset"]): "changed", (lost["file"], lost["offset"]): "missing"}
    assert warc_audit.audit(records, records).count() == 0


def test_audit_reads_each_replica_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = spark.createDataFrame([("f", i * 300_000, b"r%d" % i) for i in range(40)], "file string, offset long, record binary")
    assert warc_audit.audit(records.mapInArrow(counted, records.schema), records).count() == 0
    assert read.value == 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.exact_dedup, minhash_dedup.near_duplicates, substring_dedup.drop_repeats, byte_dedup.drop_repeats, licences.licence_scan,
                     lambda d: packing.pack(d, os.path.join(VOCABULARY, "byte_bpe_50k.json"), 2), lambda d: bpe.encode_decode(d, os.path.join(VOCABULARY, "word_bpe_49k.json"))):
        assert operator(none).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert language_id.identify(language_id.page_evidence(pages), language_id.fit(none)).count() == 0
    assert warc_audit.audit(warc_audit.as_records(pages), warc_audit.as_records(pages)).count() == 0

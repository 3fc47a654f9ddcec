"""Quality rules for documents, and how far a document diverges from its own language.

Every language has two reference histograms, summed over all of its documents:
the kinds of characters, and its most common short words against all others.
A document is compared with them by the Jensen-Shannon distance, which is 0 for
equal histograms and 1 for ones without anything in common.  Short documents
and languages with little text are not judged by distance.  Everything is one
expression per document, evaluated by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.common import broadcast_if_small, stored

WHITE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 16  # of a language
COMMON_LETTERS = 5  # no common word is longer
LEAST_WORDS = 50  # of a document; a shorter one fails
LEAST_COMPARED = 100  # words of a document from which on its words are compared
LEAST_REFERENCE = 5000  # words of a language
FARTHEST_CHARACTERS = 0.3
FARTHEST_WORDS = 0.6


def words_of(text: str) -> Column:
    spaced = F.regexp_replace(text, r"[\x09-\x0D]+", " ")  # few places, after which Java splits at one plain character
    return F.array_remove(F.split(spaced, " "), "")


def character_kinds(docs: DataFrame) -> DataFrame:
    """Add ``n_symbols``, ``word_chars`` and ``kinds`` to (text, words): numbers of capitals, digits, symbols, characters
    beyond ASCII, white space, and all others."""
    # Small letters and common marks go first, in long runs; little text is left to look through for each kind.
    found = docs.withColumn("_marks", F.regexp_replace("text", rf"[^A-Z0-9{SYMBOLS}\x80-\x{{10FFFF}}]+", ""))
    kinds = {"capitals": "[A-Z]+", "digits": "[0-9]+", "symbols": f"[{SYMBOLS}]+", "beyond": r"[^\x00-\x7F]+"}
    for name, kind in kinds.items():
        found = found.withColumn(f"_{name}", F.length("_marks") - F.length(F.regexp_replace("_marks", kind, "")))
    found = found.withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
    counts = [F.col(f"_{name}") for name in kinds] + [F.length("text") - F.col("word_chars"), F.col("word_chars") - F.length("_marks")]
    found = found.withColumn("n_symbols", F.col("_symbols").cast("long"))
    return found.withColumn("kinds", F.array(*(c.cast("double") for c in counts))).drop("_marks", *(f"_{name}" for name in kinds))


def repeated_lines(text: str) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: of ``words`` those inside a run of three that the text holds more than once."""
    size = F.size("words")
    found = docs.withColumn("_names", F.transform("words", lambda w: F.xxhash64(w)))
    prints = F.transform("_names", lambda x, i: F.xxhash64(x, F.get("_names", i + 1), F.get("_names", i + 2)))
    found = found.withColumn("_prints", F.slice(prints, 1, F.greatest(size - 2, F.lit(0))))
    found = found.withColumn("_sorted", F.sort_array("_prints"))
    pairs = F.arrays_zip(F.col("_sorted").alias("x"), F.slice("_sorted", 2, size).alias("y"))
    found = found.withColumn("_twice", F.array_distinct(F.filter(pairs, lambda p: p["x"] == p["y"])["x"]))
    # Runs whose print occurs once are done; the others are compared word by word.
    places = F.filter(F.transform("_prints", lambda x, i: F.when(F.array_contains("_twice", x), i)), lambda i: i.isNotNull())
    found = found.withColumn("_placed", F.when(F.size("_twice") > 0, F.sort_array(
        F.transform(places, lambda i: F.struct(F.slice("words", i + 1, 3).alias("run"), i.alias("at"))))))

    def twin(run: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1)["run"], F.get("_placed", i + 1)["run"]
        return F.when(run["run"].eqNullSafe(before) | run["run"].eqNullSafe(after), F.array(run["at"], run["at"] + 1, run["at"] + 2))

    covered = F.array_distinct(F.flatten(F.filter(F.transform("_placed", twin), lambda x: x.isNotNull())))
    counted = found.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
    return counted.drop("_names", "_prints", "_sorted", "_twice", "_placed")


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms with the same bins; null if either is null or empty."""
    summed = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)
    part = lambda p, both: F.when(p > 0, p * F.log2(2 * p / both)).otherwise(0.0)
    shares = lambda h: F.transform(F.array(F.struct(h.alias("h"), summed(h).alias("n"))), lambda x: F.transform(x["h"], lambda v: v / x["n"]))[0]
    terms = F.zip_with(shares(counts), shares(reference), lambda p, q: part(p, p + q) + part(q, p + q))
    return F.when((summed(counts) > 0) & (summed(reference) > 0), F.sqrt(F.greatest(summed(terms) / 2, F.lit(0.0))))


def language_references(texts: DataFrame) -> DataFrame:
    """One row per language of (lang, text, words): ref_kinds, common (words), ref_words (their counts, then all others'), ref_size."""
    kinds = character_kinds(texts).select("lang", *(F.get("kinds", i).alias(f"k{i}") for i in range(6)))
    kinds = kinds.groupBy("lang").agg(F.array(*(F.sum(f"k{i}") for i in range(6))).alias("ref_kinds"))
    words = texts.select("lang", F.explode("words").alias("word"))
    short = F.when(F.length("word") <= COMMON_LETTERS, F.col("word"))  # longer ones are counted together, under null
    counts = words.groupBy("lang", short.alias("word")).count()
    order = Window.partitionBy("lang").orderBy(F.col("word").isNull(), F.col("count").desc(), "word")
    ranked = counts.withColumn("place", F.when(F.col("word").isNotNull(), F.row_number().over(order)))
    is_common = F.coalesce(F.col("place") <= COMMON_WORDS, F.lit(False))
    per_lang = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.when(is_common, F.struct("place", "word", F.col("count").cast("double").alias("n"))))).alias("top"),
        F.sum(F.when(~is_common, F.col("count")).otherwise(0)).cast("double").alias("others"), F.sum("count").alias("ref_size"))
    return kinds.join(per_lang, "lang").select(
        "lang", "ref_kinds", F.col("top.word").alias("common"), F.concat(F.col("top.n"), F.array("others")).alias("ref_words"), "ref_size")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, character_distance,
    word_distance, base_failed, kept.

    Words are parted by ASCII white space.  A document fails with fewer than 50 words, or if over half of them stand in
    runs of three words that it holds twice or more.  Of the others those stay whose histograms are not too far from
    their language's.  A distance is null where it is not judged: documents of under 50 words (their words: under 100)
    and languages of under 5,000 words.  Rows with a null language are compared with each other.  Null and empty texts
    have no words.  Repeated rows are judged each by itself.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"))
    texts = texts.withColumn("words", words_of("text"))
    references = broadcast_if_small(stored(language_references(texts.drop("doc_id")), "language-references"))
    found = character_kinds(texts).withColumn("n_dup_lines", repeated_lines("text")).drop("text")
    found = repeated_words(found.withColumn("n_words", F.size("words").cast("long"))).join(references, "lang", "left")

    judged = (F.col("n_words") >= LEAST_WORDS) & (F.col("ref_size") >= LEAST_REFERENCE)
    found = found.withColumn("_held", F.when(judged & (F.col("n_words") >= LEAST_COMPARED), F.filter("words", lambda w: F.array_contains("common", w))))
    held = F.transform("common", lambda c: (F.size("_held") - F.size(F.array_remove("_held", c))).cast("double"))
    found = found.withColumn("_held", F.when(F.col("_held").isNotNull(), F.concat(held, F.array((F.col("n_words") - F.size("_held")).cast("double")))))
    found = found.withColumn("_kinds", F.when(judged, F.col("kinds")))
    found = found.withColumn("character_distance", divergence(F.col("_kinds"), F.col("ref_kinds")))
    found = found.withColumn("word_distance", divergence(F.col("_held"), F.col("ref_words")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.coalesce("character_distance", F.lit(0.0)) <= FARTHEST_CHARACTERS) & (F.coalesce("word_distance", F.lit(0.0)) <= FARTHEST_WORDS)
    found = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "character_distance",
                         "word_distance", failed.alias("base_failed"), (~failed & near).alias("kept"))
    # A caller's filter on a column would be pushed below these expressions and repeat them many times over.
    return stored(found, "document-quality")

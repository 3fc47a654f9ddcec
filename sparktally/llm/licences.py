"""Licence mentions and licence texts in documents, from a positional index on rare words.

The templates' words are ranked by how few documents hold them.  Each template
is looked up by the two rarest words of its key phrase, which no place of it can
lack.  Where a document has one of them, the template's start is known from its
place; only starts that both words give are looked at, and the key phrase
must be there in full.  The share of the template's
words that stand where they should is the score.  Everything is one
expression per document, evaluated by Spark itself, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """Words of a licence, and the phrase in them without which nothing counts as that licence."""

    label: str
    text: str
    key: str = ""
    least: float = 1.0  # share of the words that must stand at their place

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> tuple[int, list[str]]:
        """Where the key phrase starts, and its words; without one, the whole text."""
        key = (self.key or self.text).split()
        return next(i for i in range(len(self.words)) if self.words[i:i + len(key)] == key), key


PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
TEXTS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge", 0.8),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license", "apache license version 2 0", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms", 0.8),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "copy modify and or distribute", 0.8),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
             "terms of the gnu general public license", 0.8),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
             "gnu lesser general public license", 0.8),
    Template("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
             "gnu affero general public license", 0.8),
    Template("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
             "person or organization obtaining a copy", 0.8),
    Template("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages", "will the authors be held liable", 0.8),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain", 0.8),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license", 0.8),
)


def words_of(text: str) -> Column:
    """ASCII letters lower-cased; words of letters, digits and everything beyond ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), UPPER, LOWER), SEPARATORS), "")


def document_counts(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Number of documents that hold each word of ``vocabulary``: one row per such word comes back."""
    held = words.select(F.explode(F.array_intersect("words", F.lit(list(vocabulary)))).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def licence_scan(docs: DataFrame, phrases: Sequence[Template] = PHRASES, texts: Sequence[Template] = TEXTS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, places, labels, score.

    ``places`` lists (label, start, score, phrase) by word position from 0, with ``phrase``
    true for a place of one of ``phrases``.  ``labels`` are the distinct labels found, sorted.
    ``score`` is the best place's share of matching words, 0 without any.
    Null texts are empty.  Repeated rows are judged each by itself.  Other columns are ignored.
    """
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), words_of(text_col).alias("words"))
    templates = [(t, i < len(phrases)) for i, t in enumerate([*phrases, *texts])]
    held = document_counts(words, sorted({w for t, _ in templates for w in t.key_words[1]}))
    rarest = [_rarest(t, held) for t, _ in templates]
    rare_words = sorted({t.words[i] for (t, _), places in zip(templates, rarest) for i in places})
    postings = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare_words), F.struct(w.alias("word"), i.alias("at")))), lambda p: p.isNotNull())
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", postings.alias("postings"))

    def places_of(template: Template, phrase: bool, places: list[int]) -> Column:
        starts = reduce(F.array_intersect, (
            F.transform(F.filter("postings", lambda p: p["word"] == template.words[i]), lambda p: p["at"] - i) for i in places))
        return F.filter(F.transform(starts, lambda start: _match(template, start, phrase)), lambda m: m.isNotNull())

    places = F.array_sort(F.array_distinct(F.concat(*(places_of(t, phrase, at) for (t, phrase), at in zip(templates, rarest)))))
    return found.select("doc_id", "n_words", places.alias("places")).select(
        "*", F.array_sort(F.array_distinct(F.col("places.label"))).alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))


def _rarest(template: Template, held: dict[str, int], n: int = 2) -> list[int]:
    """Where in the template the ``n`` words of its key phrase stand that the fewest documents hold."""
    at, key = template.key_words
    return [at + i for i in sorted(range(len(key)), key=lambda i: (held.get(key[i], 0), key[i], i))[:n]]


def _match(template: Template, start: Column, phrase: bool) -> Column:
    """The place (label, start, score, phrase) if the template stands at ``start``, else null."""
    words = template.words
    at, key = template.key_words
    here = F.slice("words", F.greatest(start, F.lit(0)) + 1, len(words))
    right = F.size(F.filter(F.zip_with(here, F.lit(words), lambda a, b: a.eqNullSafe(b)), lambda same: same))
    score = right / len(words)
    stands = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + at + 1, len(key)) == F.lit(key)) & (score >= template.least)
    return F.when(stands, F.struct(F.lit(template.label).alias("label"), start.cast("int").alias("start"),
                                   score.cast("double").alias("score"), F.lit(phrase).alias("phrase")))

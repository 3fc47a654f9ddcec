"""Token operators: split lines, emit tokens and count them.

All of them are narrow projections or hash aggregations.  Counting runs a
partial aggregate in every map task before the shuffle, so a token that makes
up a large share of the text reaches the reducers as one row per map task,
not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.tokens import split_tokens

# Spark's setting for grouping rows that are sorted already without collecting and sorting them again.
GROUP_SORTED_ROWS = "spark.sql.execution.replaceHashWithSortAgg"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_tokens(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """One row per non-NULL line: ``(id, tokens, n_tokens)``."""
    tokens = split_tokens(line_col)
    return (
        lines.where(F.col(line_col).isNotNull())
        .select(F.col(id_col), tokens.alias("tokens"))
        .withColumn("n_tokens", F.size("tokens").cast("int"))
    )


def emit_tokens(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One ``(word, 1)`` row per token occurrence, without summing.

    This is a narrow plan: scan, filter, generate, project.  No shuffle.
    """
    keep = keep or []
    return (
        lines.where(F.col(line_col).isNotNull())
        .select(*keep, F.explode(split_tokens(line_col)).alias("word"))
        .withColumn("cnt", F.lit(1).cast("bigint"))
    )


def word_count(lines: DataFrame, line_col: str = "line", by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct token: ``(*by, word, cnt)``.

    NULL lines are skipped, lines made only of spaces contribute nothing,
    repeated rows count again.  Tokens compare as exact strings.
    """
    by = by or []
    words = lines.where(F.col(line_col).isNotNull()).select(
        *by, F.explode(split_tokens(line_col)).alias("word")
    )
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens: ``(pos, word, cnt)``.

    Ordered by count descending, ties by word in UTF-8 byte order.  The limit
    plans as a bounded top-k in every task, so no more than ``n`` rows per
    task reach the final merge.
    """
    n = max(int(n), 0)
    order = [F.col("cnt").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    from sparktally.operators.ordering import number_small

    return number_small(top, order).select("pos", "word", "cnt")


def next_tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each pair of neighbouring tokens in a line: ``(word, next_word, cnt)``."""
    words = lines.select(split_tokens(line_col).alias("t")).where(F.size("t") > 1)
    followers = F.arrays_zip(F.expr("slice(t, 1, size(t) - 1)").alias("word"), F.expr("slice(t, 2, size(t) - 1)").alias("next_word"))
    pairs = words.select(F.inline(followers).alias("word", "next_word"))
    return pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))


def with_share(pairs: DataFrame) -> DataFrame:
    """Add each follower's ``share`` among all followers of its word.  The totals are joined, so a frequent word is not one task."""
    totals = pairs.groupBy("word").agg(F.sum("cnt").alias("_all"))
    return pairs.join(totals, "word").select("word", "next_word", "cnt", (F.col("cnt") / F.col("_all")).alias("share"))


def line_index(lines: DataFrame) -> DataFrame:
    """The lines of each file that hold a token: ``(word, file_path, line_nos)``, ascending and each once.

    Rows come in ranges of ``(word, file_path)``.  Before that shuffle, line
    numbers are grouped within one Arrow batch of lines at a time.  Spark's own
    grouping would keep and sort every token of the task's input there, while
    a frequent token must not be shuffled once per line.  After it the rows are
    sorted, so :data:`GROUP_SORTED_ROWS` lets Spark group them one after another.
    """

    # Defined here, so it travels to Python workers by value.
    def grouped(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            row = pc.list_parent_indices(batch["words"])
            words = pa.table({"word": pc.list_flatten(batch["words"]), "file_path": batch["file_path"].take(row), "line_no": batch["line_no"].take(row)})
            groups = words.group_by(["word", "file_path"], use_threads=False).aggregate([("line_no", "distinct", pc.CountOptions(mode="only_valid"))])
            yield from groups.select(["word", "file_path", "line_no_distinct"]).rename_columns(["word", "file_path", "line_nos"]).to_batches()

    words = lines.where(F.col("line").isNotNull()).select("file_path", "line_no", split_tokens("line").alias("words"))
    number = lines.schema["line_no"].dataType.simpleString()
    parts = words.mapInArrow(grouped, f"word string, file_path string, line_nos array<{number}>")
    parts = parts.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path")
    line_nos = F.array_distinct(F.flatten(F.collect_list("line_nos")))
    return parts.groupBy("word", "file_path").agg(F.sort_array(line_nos).alias("line_nos"))


def word_weights(counts: DataFrame, by: str) -> DataFrame:
    """How characteristic every word is of its document: ``(by, word, cnt, n_files, weight)``.

    ``counts`` holds ``(by, word, cnt)`` once per document and word; it is read three times, so pass a stored table.
    ``weight`` is ``cnt * ln(F / n_files)`` for a word that stands in ``n_files`` of the ``F`` documents with a token.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = F.broadcast(counts.agg(F.count_distinct(by).alias("_total")))  # one row
    weight = F.col("cnt") * F.log(F.col("_total") / F.col("n_files"))
    return counts.join(spread, "word").join(total).select(by, "word", "cnt", "n_files", weight.alias("weight"))

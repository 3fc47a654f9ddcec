"""The library's jobs bound to a folder of input tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per input (``corpus_lines``, ``number_lines``, ``pair_lines``,
``partial_lines``, ``small_files``, ``fs_listing``), reads only the columns
it needs, runs one job over the whole tables and returns its result.  Jobs
that write files write them to a fresh folder under the session's working
folder (see :mod:`sparktally.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.tokens import split_tokens
from sparktally.operators import blocks, keys, lateness, numbers, ordering, partials, search, sketches, tokens
from sparktally.plans import incremental, jobs, packing
from sparktally.session import new_work_dir
from sparktally.sources import archives, small_files
from sparktally.sources.lines import parse_kv_lines, read_lines, write_kv_text
from sparktally.sources.tables import drop_redelivered, read_table, write_table

# The hot first token of the corpus and the number of salt buckets it is spread over.
HOT_KEYS = ["5"]
SALT_BUCKETS = 10


def _corpus(spark, tables_dir, columns=("line",)):
    return read_table(spark, tables_dir, "corpus_lines", list(columns))


def _utc_day(time_col):
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col).cast("timestamp")) / 86400).cast("int"))


# ---------------------------------------------------------------- token counts

def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over all corpus lines, written as ``word<TAB>count`` part files."""
    return jobs.word_count_job(spark, _corpus(spark, tables_dir), new_work_dir(spark, "word-count-out"))


def word_count_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count launched through the command-line entry point with engine options."""
    from sparktally.plans.cli import run

    out = new_work_dir(spark, "word-count-cli-out")
    src = f"{tables_dir.rstrip('/')}/corpus_lines.parquet"
    return run(
        spark,
        [src, out, "--input-format", "parquet", "-D", "spark.yarn.queue=batch",
         "-D", "spark.sql.shuffle.partitions=16"],
    )


def token_emit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per token occurrence, written without any shuffle."""
    return jobs.token_emit_job(spark, _corpus(spark, tables_dir), new_work_dir(spark, "token-emit-out"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus line with its tokens and token count."""
    return tokens.line_tokens(_corpus(spark, tables_dir, ("line_id", "line")))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return tokens.top_words(tokens.word_count(_corpus(spark, tables_dir)), 100)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per source file."""
    return tokens.word_count(_corpus(spark, tables_dir, ("file_path", "line")), by=["file_path"])


def word_weight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How characteristic every token is of each file that holds it, for ranking the files that a search finds."""
    counts = write_table(word_count_by_file(spark, tables_dir), new_work_dir(spark, "file-words"))
    return tokens.word_weights(counts, "file_path")


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per day of arrival in UTC, the increments that the stored count table merges."""
    lines = _corpus(spark, tables_dir, ("read_at", "line")).select(_utc_day("read_at").alias("day"), "line")
    return tokens.word_count(lines, by=["day"]).select("day", "word", "cnt")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return sketches.approx_distinct(jobs.tokens_of(_corpus(spark, tables_dir)))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all occurrences, with their counts."""
    return sketches.heavy_hitters(jobs.tokens_of(_corpus(spark, tables_dir)), 0.001)


def kv_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts written as key/value text and read back as ``(key, cnt)``.

    Tokens holding a tab, LF or CR cannot survive the format; they are
    written to a side table instead of the text.
    """
    counts = write_table(tokens.word_count(_corpus(spark, tables_dir)), new_work_dir(spark, "kv-counts"))
    out = new_work_dir(spark, "kv-text")
    write_kv_text(counts, out, "word", "cnt")
    return parse_kv_lines(read_lines(spark, out), "line", strict=True)


# ---------------------------------------------------------------- first-token keys

def first_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first token of every keyed corpus line."""
    return keys.keyed_lines(_corpus(spark, tables_dir, ("line_id", "line")), keep=["line_id"])


def validate_key_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows without a first token, with the reason."""
    corpus = _corpus(spark, tables_dir, ("line_id", "file_path", "line_no", "line"))
    return keys.key_line_problems(corpus)


def key_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first token, written as four part files, each key in one part."""
    corpus = _corpus(spark, tables_dir, ("line_id", "file_path", "line_no", "line"))
    return jobs.key_count_job(spark, corpus, new_work_dir(spark, "key-count-out"), num_partitions=4,
                              keep=["line_id", "file_path", "line_no"])


def salt_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable salt buckets for lines of the hot key."""
    keyed = keys.keyed_lines(_corpus(spark, tables_dir, ("line_id", "line")), keep=["line_id"])
    return keys.salt_hot_keys(keyed, "key", HOT_KEYS, SALT_BUCKETS, salt_by="line_id").select(
        "line_id", "key", "salt"
    )


def salted_partial_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-one partial counts per first token and repeatable salt."""
    keyed = keys.keyed_lines(_corpus(spark, tables_dir, ("line_id", "line")), keep=["line_id"])
    return keys.salted_partial_count(keyed, HOT_KEYS, SALT_BUCKETS, salt_by="line_id")


def salted_count_stage1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one with a random salt per hot-key line, written as ``key_salt<TAB>count``."""
    corpus = _corpus(spark, tables_dir, ("line_id", "file_path", "line_no", "line"))
    return jobs.salted_count_stage1_job(spark, corpus, new_work_dir(spark, "salted-stage1-out"),
                                        HOT_KEYS, SALT_BUCKETS, num_partitions=4,
                                        keep=["line_id", "file_path", "line_no"])


def salted_count_stage2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two over stored partial-count lines, cutting every key at its first underscore."""
    stored = read_table(spark, tables_dir, "partial_lines", ["line_id", "file_path", "line"])
    return jobs.salted_count_stage2_job(spark, stored, new_work_dir(spark, "salted-stage2-out"),
                                        num_partitions=4, keep=["line_id", "file_path"])


def salted_key_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both salted stages chained, salt held apart from the key."""
    corpus = _corpus(spark, tables_dir, ("line_id", "file_path", "line_no", "line"))
    return jobs.salted_key_count_job(spark, corpus, new_work_dir(spark, "salted-count-out"),
                                     HOT_KEYS, SALT_BUCKETS, keep=["line_id", "file_path", "line_no"])


def salted_vs_plain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the plain count next to the two-stage salted count."""
    corpus = _corpus(spark, tables_dir)
    plain = keys.key_count(corpus)
    salted = keys.merge_partial_counts(
        keys.salted_partial_count(keys.keyed_lines(corpus), HOT_KEYS, SALT_BUCKETS)
    )
    return keys.compare_counts(plain, salted)


def hot_keys_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First tokens holding at least 5% of keyed lines."""
    return keys.hot_keys_exact(keys.keyed_lines(_corpus(spark, tables_dir)), 0.05)


def hot_keys_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot first tokens estimated from a sample of lines."""
    return keys.hot_keys_sampled(_corpus(spark, tables_dir), threshold=0.05)


# ---------------------------------------------------------------- stored partial counts

def _partials(spark, tables_dir, columns=("line_id", "file_path", "line")):
    return read_table(spark, tables_dir, "partial_lines", list(columns))


def partial_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good stored partial-count lines as ``(line_id, key, cnt)``."""
    return partials.partial_count_records(_partials(spark, tables_dir, ("line_id", "line")))


def validate_partial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial-count lines the merge cannot read, with the reason."""
    return partials.partial_line_problems(_partials(spark, tables_dir))


def unsalt_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored key next to its key cut at the first underscore."""
    return partials.unsalt_keys(_partials(spark, tables_dir, ("line_id", "line")))


def merge_partial_counts_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two removing salts only from the hot key."""
    return partials.merge_stored_partials(_partials(spark, tables_dir, ("line",)), hot_keys=HOT_KEYS)


# ---------------------------------------------------------------- numbers and pairs

def _numbers(spark, tables_dir, columns=("line_id", "file_path", "line")):
    return read_table(spark, tables_dir, "number_lines", list(columns))


def _pairs(spark, tables_dir, columns=("line_id", "file_path", "line")):
    return read_table(spark, tables_dir, "pair_lines", list(columns))


def number_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every number of the valid number lines with its position."""
    return numbers.number_tokens(_numbers(spark, tables_dir, ("line_id", "line")))


def validate_number_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number lines that cannot be parsed, with the reason."""
    return numbers.number_line_problems(_numbers(spark, tables_dir))


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiplicity of each number."""
    return ordering.value_frequencies(numbers.parse_numbers(_numbers(spark, tables_dir, ("line",))))


def top_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest numbers, written one per line."""
    return jobs.top_n_job(spark, _numbers(spark, tables_dir), new_work_dir(spark, "top-n-out"), 5,
                          keep=["line_id", "file_path"])


def top_n_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five by whole groups of equal values."""
    return jobs.top_n_groups_job(spark, _numbers(spark, tables_dir), new_work_dir(spark, "top-n-groups-out"),
                                 5, keep=["line_id", "file_path"])


def top_n_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest numbers of each source file."""
    values = numbers.parse_numbers(_numbers(spark, tables_dir, ("file_path", "line")), keep=["file_path"])
    return ordering.top_n_per_group(values, "file_path", 5)


def int_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two tokens of each valid pair line as 32-bit integers."""
    return numbers.int_pairs(_pairs(spark, tables_dir, ("line_id", "line")))


def validate_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair lines with a malformed first or second token, with the reason."""
    return numbers.pair_line_problems(_pairs(spark, tables_dir))


def distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct integer pairs with the number of lines giving each."""
    return ordering.distinct_pairs(numbers.int_pairs(_pairs(spark, tables_dir, ("line",)), keep=[]))


def pair_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pairs in one total order, written as ``a->b`` lines."""
    return jobs.pair_sort_job(spark, _pairs(spark, tables_dir), new_work_dir(spark, "pair-sort-out"),
                              keep=["line_id", "file_path"])


# ---------------------------------------------------------------- file-system listing

def _listed_files(spark, tables_dir):
    listing = read_table(spark, tables_dir, "fs_listing", ["entry_id", "path", "is_dir", "length", "block_size"])
    return blocks.listed_files(listing)


def block_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every storage block of every listed file."""
    return blocks.file_blocks(_listed_files(spark, tables_dir))


def directory_block_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, small files, bytes and blocks per directory."""
    return blocks.directory_usage(_listed_files(spark, tables_dir))


def compaction_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories worth packing, with the blocks packing would save."""
    return blocks.compaction_candidates(_listed_files(spark, tables_dir))


# ---------------------------------------------------------------- corpus maintenance

def dedupe_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus lines written once each."""
    corpus = read_table(spark, tables_dir, "corpus_lines")
    return jobs.dedupe_lines_job(spark, corpus, new_work_dir(spark, "corpus-clean"))


# ---------------------------------------------------------------- small files and archives

def _small_file_records(spark, tables_dir, dedupe=True):
    listing = read_table(spark, tables_dir, "small_files",
                         ["file_id", "dir_path", "file_name", "is_dir", "length", "content"])
    return small_files.file_records(listing, dedupe=dedupe)


def _packing_records(spark, tables_dir):
    # Copies of a listing entry share directory and name, so the archive writer
    # stores them once while sorting; deduplicating first would shuffle every
    # file's content one more time.
    return _small_file_records(spark, tables_dir, dedupe=False)


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every listed small text file."""
    return small_files.file_lines(_small_file_records(spark, tables_dir))


def packed_line_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over the small files taken line by line."""
    lines = small_files.file_lines(_small_file_records(spark, tables_dir))
    return tokens.word_count(lines)


def sequence_pack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sequence archive per directory, returned as the records read back."""
    return packing.pack_job(spark, _packing_records(spark, tables_dir),
                            new_work_dir(spark, "sequence-archives"), archives.SEQUENCE)


def sequence_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the small files, then scan every record of the archive root."""
    root = new_work_dir(spark, "sequence-archives")
    archives.write_archives(_packing_records(spark, tables_dir), root, archives.SEQUENCE)
    return packing.dump_job(spark, root, archives.SEQUENCE)


def indexed_pack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One key-ordered indexed archive per directory, read back with positions."""
    return packing.pack_job(spark, _packing_records(spark, tables_dir),
                            new_work_dir(spark, "indexed-archives"), archives.INDEXED)


def indexed_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the small files into indexed archives, then scan the archive root in key order."""
    root = new_work_dir(spark, "indexed-archives")
    archives.write_archives(_packing_records(spark, tables_dir), root, archives.INDEXED)
    return packing.dump_job(spark, root, archives.INDEXED)


def balanced_pack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The small files of all directories in archives of about 256 KiB; a second run replaces the first one's."""
    records = write_table(_packing_records(spark, tables_dir), new_work_dir(spark, "small-file-records"))
    return packing.balanced_pack_job(spark, records, new_work_dir(spark, "balanced-archives"), 262_144)


def archive_restore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the small files, unpack the archives into real files and compare these with the originals."""
    packed, restored = new_work_dir(spark, "sequence-archives"), new_work_dir(spark, "restored").removeprefix("file:")
    archives.write_archives(_packing_records(spark, tables_dir), packed, archives.SEQUENCE)
    packing.restore_job(spark, packed, restored)
    listing = read_table(spark, tables_dir, "small_files", ["dir_path", "file_name", "is_dir", "content"])
    return packing.restored_files(spark, listing.where(~F.col("is_dir")), restored)


def packed_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the small files, then count tokens with each whole file as one record."""
    return packing.packed_word_count_job(
        spark, _packing_records(spark, tables_dir),
        new_work_dir(spark, "packed-archives"), new_work_dir(spark, "packed-word-count-out"),
    )


def archive_block_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per directory before and after packing the small files."""
    records = write_table(_small_file_records(spark, tables_dir), new_work_dir(spark, "small-file-records"))
    version = archives.write_archives(records, new_work_dir(spark, "block-archives"), archives.SEQUENCE)
    return packing.archive_block_report(spark, records, version)


# ---------------------------------------------------------------- incremental merges

def incremental_word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts kept in a stored table, into which each UTC day of arrivals (by read_at) is merged.

    The merge is run twice: the second run finds every day in the store's log
    and changes nothing, as a restart or a replayed batch must not.
    """
    corpus = _corpus(spark, tables_dir, ("line", "read_at"))
    tz = spark.conf.get("spark.sql.session.timeZone")
    dated = corpus.withColumn("day", F.date_format(F.to_utc_timestamp(F.col("read_at"), tz), "yyyy-MM-dd"))
    store = new_work_dir(spark, "word-count-store")
    for _ in range(2):
        incremental.CountStore(spark, store).apply_pending(
            dated, "day", lambda lines: tokens.word_count(lines).withColumnRenamed("word", "key"))
    return incremental.current_table(spark, store).select(F.col("key").alias("word"), "cnt")


def partial_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial-count files merged in path order into running per-key totals.

    Good lines are unsalted and summed per key; malformed lines are set aside.
    Files already in the store's log are not read again.
    """
    stored = _partials(spark, tables_dir)
    store = new_work_dir(spark, "partial-count-store")

    def unsalted(lines: DataFrame) -> DataFrame:
        good = partials.parse_partial_lines(lines).where(F.col("reason").isNull())
        return good.select(F.substring_index("key", "_", 1).alias("key"), "cnt")

    incremental.CountStore(spark, store).apply_pending(stored, "file_path", unsalted)
    partials.partial_line_problems(stored).write.parquet(f"{store}/_rejected")
    return incremental.current_table(spark, store).select("key", "cnt")


def archive_version_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive versions that a newer complete one supersedes, for an owner to remove."""
    files = drop_redelivered(read_table(spark, tables_dir, "archive_files", ["file_id", "archive_path", "version", "file_name", "length"]), "file_id")
    return blocks.superseded_versions(files)


# ---------------------------------------------------------------- indexes and reports

def next_token_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each token directly follows another, with its share among all followers."""
    pairs = write_table(tokens.next_tokens(_corpus(spark, tables_dir)), new_work_dir(spark, "next-tokens"))
    return tokens.with_share(pairs)


def inverted_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files and lines holding each token, written for lookups by word."""
    return jobs.line_index_job(_corpus(spark, tables_dir, ("file_path", "line_no", "line")), new_work_dir(spark, "line-index"))


def salted_key_count_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first token, salting the hot keys that a sample of the lines shows."""
    corpus = _corpus(spark, tables_dir, ("line_id", "file_path", "line_no", "line"))
    return jobs.salted_key_count_auto_job(spark, corpus, new_work_dir(spark, "salted-auto-out"),
                                          keep=["line_id", "file_path", "line_no"])


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that an hourly count with a one-hour watermark drops as late."""
    return lateness.late_lines(_corpus(spark, tables_dir, ("line_id", "line", "written_at", "read_at")))


def storage_usage_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes below every directory of the listing, at every depth."""
    listing = read_table(spark, tables_dir, "fs_listing", ["entry_id", "path", "is_dir", "length", "replication"])
    return blocks.usage_tree(blocks.listed_files(listing))


def phrase_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that holds the whole token list of some line of two to four tokens, with the places where it begins."""
    lines = drop_redelivered(_corpus(spark, tables_dir, ("line_id", "file_path", "line_no", "line")), "line_id")
    return search.phrase_places(lines, search.short_lines(lines), keep=["line_id", "file_path", "line_no"])


def key_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each first token in sessions parted by pauses of more than 30 minutes between their times of writing."""
    return keys.key_sessions(keys.keyed_lines(_corpus(spark, tables_dir, ("line", "written_at")), keep=["written_at"]), "written_at")


def number_quantile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of the numbers per file, per day and overall, all from one stored summary per file and day."""
    dated = _numbers(spark, tables_dir, ("file_path", "written_at", "line")).withColumn("day", _utc_day("written_at"))
    values = numbers.parse_numbers(dated, keep=["file_path", "day"])
    stored = write_table(sketches.value_summaries(values, ["file_path", "day"]), new_work_dir(spark, "number-summaries"))
    found = [sketches.quantiles(stored, by, [5, 25, 50, 75, 95]) for by in (["file_path"], ["day"], [])]
    every = found[0].unionByName(found[1], allowMissingColumns=True).unionByName(found[2], allowMissingColumns=True)
    return every.select("file_path", "day", "percent", "n", "value")


def shared_words_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens that any two days of arrival have in common, from one stored summary per day."""
    lines = _corpus(spark, tables_dir, ("read_at", "line")).withColumn("day", _utc_day("read_at"))
    words = lines.select("day", F.explode(split_tokens("line")).alias("word"))
    stored = write_table(sketches.token_summaries(words, "day"), new_work_dir(spark, "token-summaries"))
    return sketches.shared_tokens(stored, "day")

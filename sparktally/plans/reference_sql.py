"""DuckDB SQL that states what the table jobs return, for checking them.

Each ``sql/<name>.sql`` file reads the input tables as views named after the
tables (``corpus_lines``, ``number_lines`` ...).  They restate the single-space
tokenizing rule and the strict integer rule in DuckDB's own functions, so a
disagreement points at one side's reading of the rules.
"""

from __future__ import annotations

from importlib import resources

# Table job -> reference SQL file (without .sql) stating its rows.
JOB_SQL = {
    "word_count_job": "word_count",
    "word_count_options_job": "word_count",
    "token_emit_job": "token_emit",
    "line_tokens": "line_tokens",
    "top_words": "top_words",
    "word_count_by_file": "word_count_by_file",
    "word_weight_job": "word_weights",
    "kv_text_round_trip": "kv_round_trip",
    "first_tokens": "first_tokens",
    "validate_key_lines": "key_line_problems",
    "key_count_job": "key_count",
    "salt_assignment": "salt_assignment",
    "salted_partial_count": "salted_partial_count",
    "salted_count_stage2_job": "merge_stored_partials",
    "salted_key_count_job": "key_count",
    "salted_vs_plain_check": "salted_vs_plain_check",
    "hot_keys_exact": "hot_keys_exact",
    "partial_count_records": "partial_count_records",
    "validate_partial_lines": "partial_line_problems",
    "unsalt_keys": "unsalt_keys",
    "merge_partial_counts_hot": "merge_stored_partials_hot",
    "number_tokens": "number_tokens",
    "validate_number_lines": "number_line_problems",
    "value_frequencies": "value_frequencies",
    "top_n_job": "top_n",
    "top_n_groups_job": "top_n_groups",
    "top_n_per_file": "top_n_per_file",
    "int_pairs": "int_pairs",
    "validate_pair_lines": "pair_line_problems",
    "distinct_pairs": "distinct_pairs",
    "pair_sort_job": "sort_pairs",
    "block_inventory_job": "file_blocks",
    "directory_block_usage": "directory_usage",
    "compaction_candidates": "compaction_candidates",
    "dedupe_corpus_lines": "dedupe_lines",
    "incremental_word_count_merge": "word_count",
    "partial_count_upsert": "merge_stored_partials",
    "word_count_by_day": "word_count_by_day",
    "archive_version_prune": "superseded_versions",
    "next_token_job": "next_tokens",
    "inverted_index_job": "line_index",
    "late_line_report": "late_lines",
    "storage_usage_tree": "usage_tree",
}


def load(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("sparktally.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def job_sql(job: str) -> str:
    return load(JOB_SQL[job])

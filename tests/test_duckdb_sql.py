"""Jobs compared with their DuckDB SQL over the same tables (order-insensitive)."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from postlake import jobs, duckdb_sql

TABLES = ["raw_posts", "canonical_posts", "post_stream", "language_samples", "offensive_terms"]

CASES = {
    "unify_post_content": (jobs.unify_post_content, duckdb_sql.UNIFIED_POST_CONTENT_SQL),
    "normalize_post_authors": (jobs.normalize_post_authors, duckdb_sql.AUTHOR_USER_IDS_SQL),
    "clean_post_text": (jobs.clean_post_text, duckdb_sql.CLEANED_POST_TEXT_SQL),
    "collapse_post_whitespace": (jobs.collapse_post_whitespace, duckdb_sql.COLLAPSED_CANONICAL_CONTENT_SQL),
    "harmonize_post_counters": (jobs.harmonize_post_counters, duckdb_sql.HARMONIZED_COUNTERS_SQL),
    "resolve_post_hashtags": (jobs.resolve_post_hashtags, duckdb_sql.RESOLVED_HASHTAGS_SQL),
    "resolve_post_mentions": (jobs.resolve_post_mentions, duckdb_sql.RESOLVED_MENTIONS_SQL),
    "parse_event_times": (jobs.parse_event_times, duckdb_sql.EVENT_TIMES_SQL),
    "stage_raw_posts": (jobs.stage_raw_posts, duckdb_sql.STAGED_POSTS_SQL),
    "validate_raw_posts": (jobs.validate_raw, duckdb_sql.RAW_RULE_VIOLATIONS_SQL),
    "quarantine_raw_posts": (jobs.quarantine_raw, duckdb_sql.QUARANTINED_RAW_ROWS_SQL),
    "duplicate_post_audit": (jobs.duplicate_audit, duckdb_sql.RAW_REPEATS_PER_PLATFORM_SQL),
    "partitions_touched_by_landing": (jobs.partitions_touched, duckdb_sql.LANDING_PARTITION_SPREAD_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float | decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, list | tuple):
        return tuple(norm(x) for x in v)
    return v


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Bogota'")  # results must not depend on the session zone
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    df = job(spark, folder)
    expected, columns = duck(folder, sql)
    assert columns == df.columns
    assert rows(df.collect()) == rows(expected)

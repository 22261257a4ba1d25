"""DuckDB SQL that states what some jobs of ``postlake.jobs`` return, used by the tests.

Each constant is one query over the input tables registered as views under their names
(raw_posts, canonical_posts, ...). Only jobs whose result is fixed by their input have one:
after deduplication the surviving copy of a post is open, and labels come from a learned model.
"""

# White space as the cleaner understands it (RE2 syntax).
_WS = r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}"

def _trim(x: str) -> str:
    """Spaces (U+0020 only) removed at both ends, as Spark's trim does."""
    return f"regexp_replace({x}, '^ +| +$', '', 'g')"


_CONTENT = "coalesce(caption, texto, coalesce(titulo, '') || ' ' || coalesce(body, ''))"


def _clean(t: str) -> str:
    """SQL of the cleaner applied to the expression ``t``."""
    steps = [
        (r"[\x{10000}-\x{10FFFF}\x{2600}-\x{27BF}\x{FE00}-\x{FE0F}]+", ""),
        ("[^\\p{L}\\p{N}_" + _WS + ".,;:\\-''\"?!#@]", " "),
        (r"([!?.])[!?.]+", r"\1"),
        ("[" + _WS + "]{2,}", " "),
        (r"\A[" + _WS + r"]+|[" + _WS + r"]+\z", ""),
    ]
    sql = t
    for pattern, replacement in steps:
        sql = f"regexp_replace({sql}, '{pattern}', '{replacement}', 'g')"
    return f"nullif({sql}, '')"


_ISO_TIME = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _event_time(t: str) -> str:
    """SQL of the event-time parser applied to the expression ``t``: an instant (TIMESTAMPTZ) or NULL."""
    zoned = f"CASE WHEN regexp_matches({t}, '{_ZONE}') THEN {t} ELSE {t} || 'Z' END"
    return f"CASE WHEN regexp_full_match({t}, '{_ISO_TIME}') THEN try_cast({zoned} AS TIMESTAMPTZ) END"


def _utc_date(ts: str) -> str:
    return f"CAST(({ts} AT TIME ZONE 'UTC') AS DATE)"


def _words_after(sign: str, text: str) -> str:
    return (f"coalesce(list_sort(list_distinct(list_transform(regexp_extract_all({text}, "
            rf"'{sign}([\p{{L}}\p{{N}}_]+)', 1), lambda x: lower(x)))), [])")


def _resolved(supplied: str, sign: str, text: str) -> str:
    return (f"CASE WHEN {supplied} IS NOT NULL THEN list_transform({supplied}, lambda x: lower({_trim('x')})) "
            f"ELSE {_words_after(sign, text)} END")


def _safe(col: str) -> str:
    return f"CASE WHEN {col} >= 0 THEN {col} END"


UNIFIED_POST_CONTENT_SQL = f"""
SELECT id, lower({_trim('red_social')}) AS platform, {_CONTENT} AS content_raw
FROM raw_posts
"""

AUTHOR_USER_IDS_SQL = f"""
SELECT usuario, lower({_trim("regexp_replace(coalesce(usuario, ''), '^(u/|@)', '')")}) AS user_id,
       count(*) AS raw_rows
FROM raw_posts
GROUP BY usuario
"""

CLEANED_POST_TEXT_SQL = f"""
SELECT id, content_raw, {_clean('content_raw')} AS content_clean
FROM (SELECT id, {_CONTENT} AS content_raw FROM raw_posts)
"""

_ASCII_RUNS = r"regexp_replace(content, '[ \t\n\x{0B}\f\r]+', ' ', 'g')"

COLLAPSED_CANONICAL_CONTENT_SQL = f"""
SELECT post_id, content, {_trim(_ASCII_RUNS)} AS content_clean
FROM canonical_posts
"""

HARMONIZED_COUNTERS_SQL = f"""
SELECT id, lower({_trim('red_social')}) AS platform,
       coalesce({_safe('likes')}, {_safe('upvotes')}) AS likes,
       coalesce({_safe('comentarios')}, {_safe('num_comentarios')}) AS comments,
       {_safe('seguidores')} AS followers, {_safe('impresiones')} AS impressions,
       {_safe('alcance')} AS reach, {_safe('guardados')} AS saves
FROM raw_posts
"""

RESOLVED_HASHTAGS_SQL = f"""
SELECT id, tags AS hashtags, CAST(len(tags) AS INTEGER) AS hashtag_count
FROM (SELECT id, {_resolved('hashtags', '#', _CONTENT)} AS tags FROM raw_posts)
"""

RESOLVED_MENTIONS_SQL = f"""
SELECT id, tags AS mentions, CAST(len(tags) AS INTEGER) AS mention_count
FROM (SELECT id, {_resolved('menciones', '@', _CONTENT)} AS tags FROM raw_posts)
"""

EVENT_TIMES_SQL = f"""
SELECT id, "timestamp", ts AS event_timestamp, {_utc_date('ts')} AS event_date,
       CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day
FROM (SELECT id, "timestamp", {_event_time('"timestamp"')} AS ts FROM raw_posts)
"""

# Every raw row with the values the checks and the staging layer need.
_CHECKED = f"""
SELECT *, lower({_trim('red_social')}) AS _platform, {_clean(_CONTENT)} AS _clean,
       {_event_time('"timestamp"')} AS _ts
FROM raw_posts
"""

STAGED_POSTS_SQL = f"""
SELECT id AS post_id, _platform AS platform,
       lower({_trim("regexp_replace(coalesce(usuario, ''), '^(u/|@)', '')")}) AS user_id,
       nombre_completo AS display_name, {_CONTENT} AS content_raw, _clean AS content_clean,
       CAST(length(_clean) AS INTEGER) AS text_length,
       coalesce({_safe('likes')}, {_safe('upvotes')}) AS likes,
       coalesce({_safe('comentarios')}, {_safe('num_comentarios')}) AS comments,
       {_safe('seguidores')} AS followers, {_safe('impresiones')} AS impressions,
       {_safe('alcance')} AS reach, {_safe('guardados')} AS saves,
       {_resolved('hashtags', '#', _CONTENT)} AS hashtags,
       {_resolved('menciones', '@', _CONTENT)} AS mentions,
       CAST(len({_resolved('hashtags', '#', _CONTENT)}) AS INTEGER) AS hashtag_count,
       CAST(len({_resolved('menciones', '@', _CONTENT)}) AS INTEGER) AS mention_count,
       _ts AS "timestamp", cuenta_verificada, es_patrocinado, tipo_contenido, ubicacion, filtro_usado
FROM ({_CHECKED})
WHERE id IS NOT NULL AND coalesce(length(_clean), 0) > 2
"""

RAW_RULE_VIOLATIONS_SQL = f"""
WITH c AS ({_CHECKED}),
counts AS (
  SELECT count(*) AS checked_rows,
         count(*) FILTER (WHERE id IS NULL) AS missing_id,
         count(*) FILTER (WHERE usuario IS NULL) AS missing_author,
         count(*) FILTER (WHERE _clean IS NULL OR length(_clean) <= 2) AS short_content,
         count(*) FILTER (WHERE _ts IS NULL) AS bad_timestamp,
         count(*) FILTER (WHERE coalesce(likes < 0, false) OR coalesce(upvotes < 0, false)
                          OR coalesce(comentarios < 0, false) OR coalesce(num_comentarios < 0, false)
                          OR coalesce(seguidores < 0, false) OR coalesce(impresiones < 0, false)
                          OR coalesce(alcance < 0, false) OR coalesce(guardados < 0, false)) AS negative_counter,
         count(*) FILTER (WHERE NOT coalesce(_platform IN ('x', 'twitter', 'reddit', 'instagram'), false))
           AS unknown_platform,
         count(id) - count(DISTINCT id) AS repeated_id
  FROM c)
SELECT rule, CAST(failed_rows AS BIGINT) AS failed_rows, CAST(checked_rows AS BIGINT) AS checked_rows
FROM counts UNPIVOT (failed_rows FOR rule IN (missing_id, missing_author, short_content, bad_timestamp,
                                              negative_counter, unknown_platform, repeated_id))
"""

QUARANTINED_RAW_ROWS_SQL = f"""
SELECT id, landed_at, source_file, platform, reason FROM (
  SELECT id, landed_at, source_file, _platform AS platform,
         CASE WHEN id IS NULL THEN 'missing_id'
              WHEN _clean IS NULL OR length(_clean) <= 2 THEN 'short_content'
              WHEN _ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM ({_CHECKED}))
WHERE reason IS NOT NULL
"""

RAW_REPEATS_PER_PLATFORM_SQL = f"""
WITH r AS (SELECT *, lower({_trim('red_social')}) AS _platform FROM raw_posts),
ids AS (
  SELECT _platform, count(*) AS raw_rows, count(*) FILTER (WHERE id IS NULL) AS null_id_rows,
         count(id) AS id_rows, count(DISTINCT id) AS distinct_ids
  FROM r GROUP BY _platform),
rows_ AS (
  SELECT _platform, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * EXCLUDE (landed_at, source_file) FROM r WHERE id IS NOT NULL)
  GROUP BY _platform)
SELECT ids._platform AS platform, raw_rows, null_id_rows, distinct_ids, id_rows - distinct_ids AS repeated_rows,
       id_rows - coalesce(distinct_rows, 0) AS exact_copies
FROM ids LEFT JOIN rows_ ON ids._platform IS NOT DISTINCT FROM rows_._platform
"""

LANDING_PARTITION_SPREAD_SQL = f"""
SELECT {_utc_date('landed_at')} AS landed_date, {_utc_date('_ts')} AS event_date,
       _platform AS platform, count(*) AS posts
FROM ({_CHECKED})
WHERE id IS NOT NULL AND _clean IS NOT NULL AND length(_clean) > 2 AND _ts IS NOT NULL
GROUP BY ALL
"""

"""Declared schemas of every layer.

Raw posts come in three producer shapes (X, Reddit, Instagram). The raw schema is their union,
every field nullable, so a batch holding only one platform still has every column (absent fields
are typed NULLs) and no schema has to be inferred from the data.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Union of the three producer shapes, in producer field names.
RAW_POST_DDL = (
    "id string, red_social string, usuario string, timestamp string, "
    # X
    "texto string, display_name string, idioma string, usuario_original string, url_media string, "
    "hashtags array<string>, menciones array<string>, likes bigint, retweets bigint, replies bigint, "
    "views bigint, seguidores_cuenta bigint, es_retweet boolean, es_reply boolean, verificado boolean, "
    "coordenadas struct<lat:double,lon:double>, "
    # Reddit
    "titulo string, body string, subreddit string, tipo_post string, flair string, url_externa string, "
    "url_imagen string, upvotes bigint, num_comentarios bigint, downvotes bigint, score bigint, "
    "karma_usuario bigint, upvote_ratio double, premios array<string>, crosspost_subreddits array<string>, "
    "nsfw boolean, spoiler boolean, editado boolean, "
    "comentarios_top array<struct<usuario:string,texto:string,karma:bigint,timestamp:string>>, "
    # Instagram
    "caption string, nombre_completo string, tipo_contenido string, ubicacion string, stories_link string, "
    "filtro_usado string, comentarios bigint, guardados bigint, alcance bigint, impresiones bigint, "
    "seguidores bigint, siguiendo bigint, num_imagenes bigint, es_patrocinado boolean, "
    "cuenta_verificada boolean, musica struct<artista:string,cancion:string,duracion_seg:bigint>"
)

# Landing metadata that the raw zone adds to each record.
LANDING_DDL = "landed_at timestamp, source_file string"

# Optional staging columns copied from the raw record when present.
OPTIONAL_STAGING_COLUMNS = ["cuenta_verificada", "es_patrocinado", "tipo_contenido", "ubicacion", "filtro_usado"]

STAGING_DDL = (
    "post_id string, platform string, user_id string, display_name string, content_raw string, "
    "content_clean string, text_length int, likes bigint, comments bigint, followers bigint, "
    "impressions bigint, reach bigint, saves bigint, hashtags array<string>, mentions array<string>, "
    "hashtag_count int, mention_count int, timestamp timestamp, cuenta_verificada boolean, "
    "es_patrocinado boolean, tipo_contenido string, ubicacion string, filtro_usado string"
)

CURATED_DDL = (
    "post_id string, platform string, user_id string, display_name string, content_raw string, "
    "content string, text_length int, likes bigint, comments bigint, followers bigint, "
    "impressions bigint, reach bigint, saves bigint, hashtags array<string>, mentions array<string>, "
    "hashtag_count int, mention_count int, cuenta_verificada boolean, es_patrocinado boolean, "
    "tipo_contenido string, ubicacion string, filtro_usado string, event_timestamp timestamp, "
    "event_date date, ingestion_timestamp timestamp, detected_language string"
)

FEATURES_DDL = (
    "post_id string, platform string, detected_language string, event_date date, hour_of_day int, "
    "user_id string, engagement_rate double, virality_score double, is_trending boolean, "
    "hashtag_count int, avg_hashtag_rank double, best_hashtag_rank int, total_posts_by_user int, "
    "active_days int, posting_frequency float, avg_engagement_per_user double, toxicity_score float, "
    "is_toxic boolean, ingestion_timestamp timestamp"
)

# Posts an upstream feed already mapped to the canonical shape (direct variant input).
CANONICAL_POST_DDL = (
    "post_id string, platform string, user_id string, content string, timestamp string, "
    "likes bigint, comments bigint, saves bigint, followers bigint, impressions bigint, "
    "reach bigint, hashtags array<string>"
)

CANONICAL_CURATED_DDL = (
    "post_id string, platform string, user_id string, content string, likes bigint, comments bigint, "
    "saves bigint, followers bigint, impressions bigint, reach bigint, hashtags array<string>, "
    "event_timestamp timestamp, event_date date, ingestion_timestamp timestamp, "
    "detected_language string, content_clean string"
)

SIMPLE_FEATURES_DDL = (
    "post_id string, platform string, detected_language string, event_date date, hour_of_day int, "
    "user_id string, engagement_rate float, virality_score float, is_trending boolean, "
    "hashtag_count int, avg_hashtag_rank double, best_hashtag_rank int, total_posts_by_user bigint, "
    "active_days bigint, posting_frequency float, avg_engagement_per_user double, toxicity_score float, "
    "is_toxic boolean, ingestion_timestamp timestamp"
)

# One record of the post stream as delivered.
POST_STREAM_DDL = "seq_no bigint, shard_key string, arrived_at timestamp, payload string"

# One record of the raw zone written by the landing stream.
LANDED_RECORD_DDL = "seq_no bigint, shard_key string, arrived_at timestamp, payload string, arrival_date date"


@lru_cache(maxsize=None)
def struct_of(ddl: str) -> T.StructType:
    """The ``StructType`` of a DDL string (parsed by Spark, so a session must be active)."""
    return T._parse_datatype_string(ddl)


def conform(df: DataFrame, ddl: str, keep_extra: bool = False) -> DataFrame:
    """Project ``df`` onto the schema ``ddl``: present columns are cast, absent ones become typed NULLs.

    With ``keep_extra`` the columns outside the schema are kept after the declared ones.
    """
    schema = struct_of(ddl)
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    if keep_extra:
        declared = set(schema.fieldNames())
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)

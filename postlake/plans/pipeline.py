"""Layer pipelines: each layer is written, then read back by the next, in one Spark application.

A layer that fails is retried (``retries`` times) and then fails the run; later layers are not
written. Every run rebuilds each layer from its whole input, so a rerun after a stop gives the
same rows and appends nothing twice. Row counts are observed while the layers are written, with
no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postlake.operators.curate import curate_canonical_posts, curate_posts
from postlake.operators.features import build_post_features, build_simple_features
from postlake.operators.language import fit_language_profiles
from postlake.operators.staging import stage_posts
from postlake.plans import reports
from postlake.schemas import CANONICAL_CURATED_DDL, CURATED_DDL, FEATURES_DDL, SIMPLE_FEATURES_DDL, STAGING_DDL
from postlake.session import run_folder, use_utc
from postlake.sources.layers import CSV_OPTIONS, export_csv, overwrite_partitions, read_partitioned, register_table, stored
from postlake.sources.layers import write_layer

FEATURES_VIEW = "features_social_posts"
DATE_PLATFORM = ["event_date", "platform"]


@dataclass
class LayerRun:
    """Where a run wrote its layers, and the row counts observed on the way."""

    root: str
    paths: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def _with_retries(step: Callable[[], None], retries: int) -> None:
    for attempt in range(retries + 1):
        try:
            step()
            return
        except Exception:
            if attempt == retries:
                raise


def run_post_layers(spark: SparkSession, raw: DataFrame, samples: DataFrame, lexicon: DataFrame, out_root: str,
                    retries: int = 2, aliases: dict[str, list[str]] | None = None,
                    thresholds: dict[str, float] | None = None, until: str = "features") -> LayerRun:
    """Main variant: staging, curated and features layers under ``out_root``, in order.

    Staging is partitioned by platform and replaced; curated by (event_date, platform) and
    replaced; features by (event_date, platform), replacing only the partitions present, and
    registered as ``features_social_posts``. ``until`` names the last layer to build.
    """
    use_utc(spark)
    run = LayerRun(out_root, {name: f"{out_root}/{name}" for name in ("staging", "curated", "features")})

    def staging() -> None:
        seen, kept = Observation("raw"), Observation("staged")
        staged = stage_posts(raw.observe(seen, F.count(F.lit(1)).alias("rows")), aliases)
        write_layer(staged.observe(kept, F.count(F.lit(1)).alias("rows")), run.paths["staging"], ["platform"])
        run.counts["raw"], run.counts["staged"] = seen.get["rows"], kept.get["rows"]

    def curated() -> None:
        complete, out = Observation("complete"), Observation("curated")
        staged = read_partitioned(spark, run.paths["staging"], STAGING_DDL).observe(
            complete, F.count_if(F.col("post_id").isNotNull() & F.col("content_clean").isNotNull()
                                 & F.col("timestamp").isNotNull()).alias("rows"))
        layer = curate_posts(staged, fit_language_profiles(samples))
        write_layer(layer.observe(out, F.count(F.lit(1)).alias("rows")), run.paths["curated"], DATE_PLATFORM)
        run.counts["complete"], run.counts["curated"] = complete.get["rows"], out.get["rows"]

    def features() -> None:
        out = Observation("features")
        layer = build_post_features(read_partitioned(spark, run.paths["curated"], CURATED_DDL), lexicon, thresholds)
        overwrite_partitions(layer.observe(out, F.count(F.lit(1)).alias("rows")), run.paths["features"],
                             DATE_PLATFORM)
        run.counts["features"] = out.get["rows"]
        register_table(spark, run.paths["features"], FEATURES_VIEW, FEATURES_DDL)

    steps = {"staging": staging, "curated": curated, "features": features}
    for name, step in steps.items():
        _with_retries(step, retries)
        if name == until:
            break
    run.counts["dropped_at_staging"] = run.counts["raw"] - run.counts["staged"]
    return run


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, FEATURES_DDL)


def run_direct_layers(spark: SparkSession, canonical: DataFrame, samples: DataFrame, lexicon: DataFrame,
                      out_root: str, retries: int = 2, until: str = "features") -> LayerRun:
    """Direct variant: curated and simple-features layers, each replacing its whole layer.

    ``until`` names the last layer to build.
    """
    use_utc(spark)
    run = LayerRun(out_root, {name: f"{out_root}/{name}" for name in ("curated", "features")})

    def curated() -> None:
        write_layer(curate_canonical_posts(canonical, fit_language_profiles(samples)), run.paths["curated"],
                    DATE_PLATFORM)

    def features() -> None:
        layer = build_simple_features(read_partitioned(spark, run.paths["curated"], CANONICAL_CURATED_DDL), lexicon)
        write_layer(layer, run.paths["features"], DATE_PLATFORM)

    for name, step in {"curated": curated, "features": features}.items():
        _with_retries(step, retries)
        if name == until:
            break
    return run


def read_simple_features(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SIMPLE_FEATURES_DDL)


def features_for_dates(spark: SparkSession, path: str, first: str, last: str,
                       platforms: list[str] | None = None) -> DataFrame:
    """Feature rows of event dates ``first``..``last`` (inclusive) and optionally some platforms.

    The predicates are on partition columns, so only those partitions are listed and read.
    """
    df = read_features(spark, path).where(F.col("event_date").between(F.lit(first).cast("date"),
                                                                      F.lit(last).cast("date")))
    if platforms is not None:
        df = df.where(F.col("platform").isin(*platforms))
    return df


def features_as_of_landing(spark: SparkSession, raw: DataFrame, samples: DataFrame, lexicon: DataFrame,
                           cutoff: str, path: str) -> DataFrame:
    """Features as they stand once every post landed at or before ``cutoff`` is in, written at ``path``.

    The layer is rebuilt from all posts landed by then and replaces the previous one, so a late
    post reaches its own event-date partition and the tag ranks and author totals of earlier
    posts, and nothing from an earlier cutoff lingers. Rows landed later have no influence.
    """
    use_utc(spark)
    landed = raw.where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
    curated = stored(curate_posts(stage_posts(landed), fit_language_profiles(samples)),
                     f"{run_folder(spark, 'curated_as_of_landing')}/curated", CURATED_DDL)
    write_layer(build_post_features(curated, lexicon), path, DATE_PLATFORM)
    return read_features(spark, path)


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "platform_trends": reports.platform_trends,
    "hashtag_rank_summary": reports.hashtag_rank_summary,
    "daily_evolution": reports.daily_evolution,
    "active_users": reports.active_users,
    "language_breakdown": reports.language_breakdown,
}


def publish_reports(spark: SparkSession, features_path: str, out_dir: str) -> DataFrame:
    """Register the features layer for SQL and export the five reports as CSV files.

    Returns one row per report: its name, the folder of its CSV file, and its rows as read back.
    """
    features = register_table(spark, features_path, FEATURES_VIEW, FEATURES_DDL)
    summaries = []
    for name, build in REPORTS.items():
        target = f"{out_dir}/{name}"
        export_csv(build(features), target)
        summaries.append(spark.read.options(**CSV_OPTIONS).csv(target).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(target).alias("path"), "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out

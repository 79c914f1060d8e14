"""Run each report over a folder of ``<name>.parquet`` tables.

Every runner takes ``(spark, root)`` and returns a lazy DataFrame over the
whole tables in ``root``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.operators import (
    acquisition,
    articles,
    audience,
    calendar,
    disclosure,
    enrichment,
    models,
    parse,
    publication,
    ranking,
    sessions,
    sketches,
    traffic,
    visitors,
)
from viewtally.plans import privacy
from viewtally.schema import PAGE_VIEW
from viewtally.sinks.pageview_store import replace_slices
from viewtally.sources.feed import feed_quality, read_demographic_feed
from viewtally.sources.fs import work_dir
from viewtally.sources.tables import read_page_views, read_slices, read_table, table_path


def page_views(spark: SparkSession, root: str) -> DataFrame:
    return read_page_views(spark, root)


def demographic_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_demographic_feed(spark, table_path(root, "demographic_views"))


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_log_lines").select(
        "device", "log_date", "file_path", "line_no", "value"
    )


def run_traffic_overview(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_overview(page_views(spark, root))


def run_traffic_by_browser(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_browser(page_views(spark, root))


def run_traffic_by_os(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_os(page_views(spark, root))


def run_traffic_by_time_frame(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_time_frame(page_views(spark, root))


def run_traffic_by_location(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_location(page_views(spark, root))


def run_location_by_device(spark: SparkSession, root: str) -> DataFrame:
    return traffic.location_by_device(page_views(spark, root))


def run_traffic_by_browser_os(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_browser_os(page_views(spark, root))


def run_traffic_by_category(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_category(page_views(spark, root))


def run_traffic_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_by_domain(page_views(spark, root))


def run_audience_by_age(spark: SparkSession, root: str) -> DataFrame:
    return audience.audience_by_age(demographic_feed(spark, root))


def run_audience_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return audience.audience_by_gender(demographic_feed(spark, root))


def run_audience_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    return audience.audience_by_age_gender(demographic_feed(spark, root))


def run_audience_by_age_location(spark: SparkSession, root: str) -> DataFrame:
    return visitors.audience_by_age_location(page_views(spark, root), demographic_feed(spark, root))


def run_parse_raw_logs(spark: SparkSession, root: str) -> DataFrame:
    return parse.parse_lines(raw_lines(spark, root), keep=["file_path", "line_no", "device", "log_date"])


def run_quarantine_bad_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse.quarantine_lines(raw_lines(spark, root))


def run_ingest_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return parse.ingest_quality(raw_lines(spark, root))


def run_duplicate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse.duplicate_lines(raw_lines(spark, root))


def prior_published_traffic(spark: SparkSession, root: str) -> DataFrame:
    return publication.published_traffic(read_table(spark, root, "prior_overview"), read_table(spark, root, "prior_reports"))


def computed_traffic(spark: SparkSession, root: str) -> DataFrame:
    """The five traffic reports over all page views, in the long form."""
    from viewtally.plans.jobs import traffic_long

    return traffic_long(page_views(spark, root))


def run_published_drift(spark: SparkSession, root: str) -> DataFrame:
    return publication.published_drift(computed_traffic(spark, root), prior_published_traffic(spark, root))


def run_report_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return publication.report_consistency(read_table(spark, root, "prior_overview"), read_table(spark, root, "prior_reports"))


def run_weekly_users(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weekly_users(page_views(spark, root))


def run_monthly_users(spark: SparkSession, root: str) -> DataFrame:
    return calendar.monthly_users(page_views(spark, root))


def run_rolling_seven_day_users(spark: SparkSession, root: str) -> DataFrame:
    return calendar.rolling_seven_day_users(page_views(spark, root))


def run_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    return calendar.day_over_day_change(page_views(spark, root))


def run_peak_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    return calendar.peak_hour_per_day(page_views(spark, root))


def run_hourly_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    return calendar.hourly_traffic_share(page_views(spark, root))


def run_late_rows_by_folder_day(spark: SparkSession, root: str) -> DataFrame:
    return calendar.late_rows_by_folder_day(page_views(spark, root))


def run_unparsed_guid_share(spark: SparkSession, root: str) -> DataFrame:
    return calendar.unparsed_guid_share(page_views(spark, root))


def run_cross_device_users(spark: SparkSession, root: str) -> DataFrame:
    return visitors.cross_device_users(page_views(spark, root))


def run_new_vs_returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    return visitors.new_vs_returning_visitors(page_views(spark, root))


def run_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return visitors.retention_cohorts(page_views(spark, root))


def run_views_per_user_histogram(spark: SparkSession, root: str) -> DataFrame:
    return visitors.views_per_user_histogram(page_views(spark, root))


def run_visitor_profiles(spark: SparkSession, root: str) -> DataFrame:
    return visitors.visitor_profiles(page_views(spark, root))


def run_crawler_guids(spark: SparkSession, root: str) -> DataFrame:
    return visitors.crawler_guids(page_views(spark, root))


def run_traffic_overview_without_crawlers(spark: SparkSession, root: str) -> DataFrame:
    return traffic.traffic_overview(visitors.without_crawlers(page_views(spark, root)))


def run_sample_page_views_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    return visitors.sample_by_visitor(page_views(spark, root))


def run_demographic_coverage(spark: SparkSession, root: str) -> DataFrame:
    return visitors.demographic_coverage(page_views(spark, root), demographic_feed(spark, root))


def run_audience_age_by_category(spark: SparkSession, root: str) -> DataFrame:
    return visitors.audience_age_by_category(page_views(spark, root), demographic_feed(spark, root))


def run_top_paths_per_day(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_paths_per_day(page_views(spark, root))


def run_top_locations_per_day(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_locations_per_day(page_views(spark, root))


def run_sessionize_views(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize_views(page_views(spark, root))


def run_session_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_stats_daily(page_views(spark, root))


def run_session_entry_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_entry_exit_pages(page_views(spark, root))


def run_path_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.path_transitions(page_views(spark, root))


def run_path_rank(spark: SparkSession, root: str) -> DataFrame:
    return sessions.path_rank(sessions.path_transitions(page_views(spark, root)))


def run_validate_demographic_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed_quality(demographic_feed(spark, root))


def run_approx_hourly_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_hourly_users(page_views(spark, root))


def run_approx_daily_users_by_browser(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_users_by_browser(page_views(spark, root))


def run_approx_weekly_users_from_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Daily sketches are stored as a table in the shared work folder, then
    merged into weeks from that table alone."""
    folder = work_dir(spark, "daily-sketches")
    sketches.daily_sketches(page_views(spark, root)).write.parquet(f"{folder}/sketches")
    return sketches.weekly_from_sketches(spark.read.parquet(f"{folder}/sketches"))


def run_approx_top_paths(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_paths(page_views(spark, root))


def run_approx_views_per_user_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_views_per_user_quantiles(page_views(spark, root))


def run_predict_unknown_age(spark: SparkSession, root: str) -> DataFrame:
    """Predictions; the held-out accuracy is stored as ``quality`` in a new work folder."""
    found = models.predict_unknown_age(page_views(spark, root), demographic_feed(spark, root))
    found.write_quality(f"{work_dir(spark, 'predict-age')}/quality")
    return found.predictions


def run_predict_unknown_gender(spark: SparkSession, root: str) -> DataFrame:
    """Predictions; the held-out accuracy is stored as ``quality`` in a new work folder."""
    interests = read_table(spark, root, "visitor_interests")
    found = models.predict_unknown_gender(page_views(spark, root), demographic_feed(spark, root), interests)
    found.write_quality(f"{work_dir(spark, 'predict-gender')}/quality")
    return found.predictions


def run_visitor_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.visitor_clusters(page_views(spark, root), demographic_feed(spark, root))


def run_forecast_hourly_views(spark: SparkSession, root: str) -> DataFrame:
    return models.forecast_hourly_views(page_views(spark, root), "2025-11-10")


def run_detect_hourly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return models.detect_hourly_anomalies(page_views(spark, root))


def run_traffic_by_referrer_domain(spark: SparkSession, root: str) -> DataFrame:
    return parse.traffic_by_referrer(read_table(spark, root, "referrer_log_lines"))


def run_site_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    return visitors.site_audience_overlap(page_views(spark, root))


def run_predict_returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_returning_visitors(page_views(spark, root), "2025-11-09")


def run_related_articles(spark: SparkSession, root: str) -> DataFrame:
    return articles.related_articles(page_views(spark, root))


def run_attribute_visits_to_sources(spark: SparkSession, root: str) -> DataFrame:
    return acquisition.visits_by_source(read_table(spark, root, "referrer_log_lines"))


def run_disclosure_safe_traffic(spark: SparkSession, root: str) -> DataFrame:
    return disclosure.disclosure_safe_traffic(page_views(spark, root))


def run_enrich_page_views(spark: SparkSession, root: str) -> DataFrame:
    """The enriched views, stored as slices per device and arrival day in a new work folder and read from there."""
    store = work_dir(spark, "enriched-views")
    pv = page_views(spark, root)
    slices = [tuple(r) for r in pv.select("device", "log_date").distinct().collect()]
    rows = enrichment.with_audience(pv, demographic_feed(spark, root))
    # Even files per slice, however many rows a slice has.
    replace_slices(rows.hint("rebalance", F.col("device"), F.col("log_date")), store, slices)
    return read_slices(spark, store, T.StructType([*PAGE_VIEW.fields, *(T.StructField(c, T.IntegerType()) for c in enrichment.KNOWN)]))


def run_estimate_audience_by_age(spark: SparkSession, root: str) -> DataFrame:
    """The estimate; each panel visitor's weight is stored as ``weights`` in a new work folder."""
    folder = work_dir(spark, "audience-weights")
    enrichment.panel_weights(page_views(spark, root), demographic_feed(spark, root)).write.parquet(f"{folder}/weights")
    return enrichment.audience_estimate(spark.read.parquet(f"{folder}/weights"))


def run_export_visitor_records(spark: SparkSession, root: str) -> DataFrame:
    """Everything held about the visitors of one day's survey."""
    held = ["page_views", "raw_log_lines", "referrer_log_lines", "demographic_views", "visitor_interests"]
    surveyed = read_table(spark, root, "demographic_views").filter("source = 'survey' AND log_date = '2025-11-16'")
    return privacy.visitor_records(surveyed.select("guid"), {name: read_table(spark, root, name) for name in held})

"""The daily jobs: ingest, traffic reports, demographic reports, and the
runs built from them (daily entry point, backfill, restatement).

Slices are chosen by partition columns, so only the requested day folders are
read.  Every needed slice is checked to exist before any output is written: a
filter on an absent slice would otherwise quietly yield no rows.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions import event_day
from viewtally.operators import audience
from viewtally.operators.audit import audit_views
from viewtally.operators.parse import parse_lines, to_page_views
from viewtally.schema import (
    AGE,
    AUDIENCE_TABLES,
    DEVICES,
    GENDER,
    LOCATION,
    PUBLISHED_KEY,
    TRAFFIC_TABLES,
    ReportTable,
)
from viewtally.sinks.checkpoint import materialize
from viewtally.sinks.pageview_store import (
    completed_slices,
    file_budget,
    mark_complete,
    replace_slices,
    write_slices,
)
from viewtally.sinks.published import PublishedStore, to_long
from viewtally.sources import fs
from viewtally.sources.feed import normalize_feed
from viewtally.sources.logs import (
    MissingSliceError,
    default_day,
    file_counts,
    read_log_lines,
    select_devices,
)
from viewtally.sources.tables import read_page_view_store, stored_slices

log = logging.getLogger(__name__)

FEED_FOLDERS = {"PC": "pc", "MB": "mob"}


# ---------------------------------------------------------------- ingest


@dataclass
class IngestResult:
    slices: list[tuple[str, str]]
    skipped: list[tuple[str, str]] = field(default_factory=list)
    input_files: dict = field(default_factory=dict)


def ingest_run_id(log_root: str, slices: Iterable[tuple[str, str]]) -> str:
    text = log_root + "|" + ",".join(f"{d}/{day}" for d, day in sorted(set(slices)))
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def ingest(
    spark: SparkSession,
    log_root: str,
    store: str,
    slices: Iterable[tuple[str, str]],
    quarantine_store: str | None = None,
    ratio: int = 100,
    slices_per_job: int | None = None,
    resume: bool = False,
) -> IngestResult:
    """Turn raw logs of the given (device, day) slices into page-view slices.

    Every file under a day folder is read at any depth; unreadable files are
    skipped.  A missing or empty day folder fails the run before anything is
    written.  Each slice is replaced whole, so re-running gives the same
    table.  With ``resume``, slices this same run (same logs and slices)
    already committed are skipped, so a stopped run can be restarted without
    losing or doubling rows; progress is recorded after each job.
    """
    chosen = sorted(set(slices))
    counts = file_counts(spark, log_root, chosen)
    missing = [s for s in chosen if s not in counts]
    if missing:
        raise MissingSliceError(f"no log lines for slices {missing}")
    run_id = ingest_run_id(log_root, chosen)
    done = completed_slices(spark, store, run_id) if resume else set()
    todo = [s for s in chosen if s not in done]
    step = slices_per_job or max(1, len(todo))
    for i in range(0, len(todo), step):
        batch = todo[i : i + step]
        lines = read_log_lines(spark, log_root, batch)
        parsed = to_page_views(parse_lines(lines, keep=["log_date"]))
        write_slices(parsed, store, {s: file_budget(counts[s], ratio) for s in batch})
        if quarantine_store:
            write_quarantine(lines, quarantine_store, batch)
        mark_complete(spark, store, batch, run_id)
    return IngestResult(chosen, sorted(done), counts)


def audit_ingest(spark: SparkSession, log_root: str, store: str, slices: Iterable[tuple[str, str]]) -> DataFrame:
    """Per slice, page views that its raw logs lead to but the store lacks, and stored ones without a line."""
    chosen = sorted(set(slices))
    expected = to_page_views(parse_lines(read_log_lines(spark, log_root, chosen), keep=["log_date"]))
    return audit_views(expected, read_page_view_store(spark, store, chosen, require=False, skip_corrupt=False))


def write_quarantine(lines: DataFrame, quarantine_store: str, slices: Iterable[tuple[str, str]]) -> None:
    """Store the dropped and fallback lines beside the ingested slices, one
    folder per slice, replaced on re-ingest like the slice itself, also when
    the corrected logs have no such lines left."""
    from viewtally.operators.parse import quarantine_lines

    replace_slices(quarantine_lines(lines), quarantine_store, slices)


# ---------------------------------------------------------------- reports


def traffic_long(
    rows: DataFrame, devices=None, with_location: bool = True, extra: tuple = ()
) -> DataFrame:
    """The five traffic reports in the long form, from one scan of ``rows``.

    Per-device reports count the rows of ``devices`` (all when None); the
    location report counts every row given, both devices together, and is
    left out when ``with_location`` is off.
    """
    from viewtally.operators.report_keys import TRAFFIC_REPORTS, traffic_figures

    reports = [r for r in TRAFFIC_REPORTS if with_location or r != "location"]
    return traffic_figures(rows, reports, devices, extra)


def audience_long(feed: DataFrame, extra: tuple = ()) -> DataFrame:
    return to_long(AGE, audience.audience_by_age(feed, extra), extra).unionByName(
        to_long(GENDER, audience.audience_by_gender(feed, extra), extra)
    )


def latest_arrival(long_by_day: DataFrame) -> DataFrame:
    """Per published key, the figures of the latest arrival day.

    Equal to publishing each arrival day in ascending order, since a later
    day's row replaces an earlier one with the same key; done as one
    aggregation instead of one upsert per day.
    """
    latest = F.max_by(F.struct("user", "view"), "log_date")
    return (
        long_by_day.groupBy(*PUBLISHED_KEY)
        .agg(latest.alias("_f"))
        .select(*PUBLISHED_KEY, F.col("_f.user").alias("user"), F.col("_f.view").alias("view"))
    )


@dataclass
class PublishResult:
    tables: list[str]
    rejected: int
    reject_path: str | None


def publish(
    spark: SparkSession,
    published: PublishedStore,
    computed: DataFrame,
    tables: Sequence[ReportTable],
) -> PublishResult:
    """Reject NULL-key groups, then upsert each table once.

    The computed reports are checkpointed first (to the shared checkpoint
    folder), so the rejection check and the upserts read them once instead
    of recomputing them from the page views.
    """
    from viewtally.sinks.published import from_long, null_key

    rows = materialize(computed)
    reject_frames = [from_long(t, rows).filter(null_key(t)).select(F.lit(t.report).alias("report"), "*") for t in tables]
    rejected = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reject_frames)
    n_rejected = rejected.count()
    reject_path = None
    if n_rejected:
        reject_path = f"{published.root}/_rejected/{fs.work_dir(spark, 'reject').rsplit('/', 1)[-1]}"
        rejected.write.mode("errorifexists").json(reject_path)
        log.warning("rejected %d report groups with a NULL key; see %s", n_rejected, reject_path)
    for t in tables:
        published.upsert(t, from_long(t, rows))
    return PublishResult([t.table for t in tables], n_rejected, reject_path)


def _slices(days: Iterable[str], devices: Iterable[str]) -> list[tuple[str, str]]:
    return sorted({(d, day) for day in days for d in devices})


def traffic_job(
    spark: SparkSession,
    store: str,
    published: PublishedStore,
    days: Iterable[str],
    devices: Iterable[str] = DEVICES,
    per_arrival_day: bool = True,
) -> PublishResult:
    """Compute the traffic reports for arrival days and upsert them.

    With ``per_arrival_day`` the result equals running the daily job once
    per day in ascending order (late rows in folder D replace earlier figures
    of their event day).  Without it, the days are counted together, which
    completes rather than replaces figures (a backfill).  The location report
    spans both devices and is refreshed only when desktop is processed.
    """
    days = sorted(set(days))
    devices = [d for d in DEVICES if d in set(devices)]
    with_location = "PC" in devices
    read_devices = DEVICES if with_location else devices
    pv = read_page_view_store(spark, store, _slices(days, read_devices))
    extra = ("log_date",) if per_arrival_day else ()
    computed = traffic_long(pv, devices, with_location, extra)
    if per_arrival_day:
        computed = latest_arrival(computed)
    tables = [t for t in TRAFFIC_TABLES if with_location or t is not LOCATION]
    return publish(spark, published, computed, tables)


def feed_slice_folder(feed_root: str, device: str, day: str) -> str:
    return f"{feed_root.rstrip('/')}/{FEED_FOLDERS[device]}/{day}"


def read_feed_slices(spark: SparkSession, feed_root: str, slices: Iterable[tuple[str, str]]) -> DataFrame:
    """Read the outside feed for the given slices (``<root>/<pc|mob>/<day>``)
    in one pass: one schema merge over all folders, corrupt files skipped,
    the schema validated, and device and day taken from each file's folder."""
    chosen = sorted(set(slices))
    folders = [feed_slice_folder(feed_root, d, day) for d, day in chosen]
    for folder in folders:
        if not fs.is_dir(spark, folder):
            raise MissingSliceError(f"demographic feed folder missing: {folder}")
    raw = spark.read.option("mergeSchema", True).option("ignoreCorruptFiles", True).parquet(*folders)
    by_folder = {v: k for k, v in FEED_FOLDERS.items()}
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(path, r"/([^/]+)/([^/]+)/[^/]+\z", 1)
    device = F.element_at(F.create_map(*[F.lit(x) for kv in by_folder.items() for x in kv]), folder)
    day = F.regexp_extract(path, r"/([^/]+)/([^/]+)/[^/]+\z", 2)
    return normalize_feed(raw).select(
        "dt", "guid", "age", "gender", device.alias("device"), day.alias("log_date")
    )


def demographics_job(
    spark: SparkSession,
    feed_root: str,
    published: PublishedStore,
    days: Iterable[str],
    devices: Iterable[str] = DEVICES,
) -> PublishResult:
    """Age and gender reports per arrival day, upserted (latest day wins)."""
    days = sorted(set(days))
    devices = [d for d in DEVICES if d in set(devices)]
    feed = read_feed_slices(spark, feed_root, _slices(days, devices))
    computed = latest_arrival(audience_long(feed, ("log_date",)))
    return publish(spark, published, computed, AUDIENCE_TABLES)


def daily_run(
    spark: SparkSession,
    log_root: str,
    store: str,
    feed_root: str,
    published: PublishedStore,
    day: str | None = None,
    device: str | None = None,
    today: _dt.date | None = None,
    quarantine_store: str | None = None,
) -> list[PublishResult]:
    """One day's run: ingest, then traffic reports, then demographic reports.

    Arguments mirror the command line ``[day [device]]``: no day means
    yesterday; ``pc`` or ``mb`` picks one device, anything else both.  Every
    input the run needs is checked first, so a missing folder fails the run
    before anything is written or published.  Bad lines go to
    ``quarantine_store``, by default a folder beside the page-view store.
    """
    day = day or default_day(today)
    devices = select_devices(device)
    needed_logs = _slices([day], devices)
    for d, dd in needed_logs:
        if not fs.is_dir(spark, feed_slice_folder(feed_root, d, dd)):
            raise MissingSliceError(f"demographic feed folder missing: {feed_slice_folder(feed_root, d, dd)}")
    if "PC" in devices and "MB" not in devices and ("MB", day) not in stored_slices(spark, store):
        raise MissingSliceError(f"location report needs the MB slice of {day}")
    ingest(spark, log_root, store, needed_logs, quarantine_store or f"{store.rstrip('/')}_quarantine")
    return [
        traffic_job(spark, store, published, [day], devices),
        demographics_job(spark, feed_root, published, [day], devices),
    ]


def day_range(first: str, last: str) -> list[str]:
    a, b = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    if b < a:
        raise ValueError(f"empty day range {first}..{last}")
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def backfill(
    spark: SparkSession,
    store: str,
    published: PublishedStore,
    first_day: str,
    last_day: str,
    devices: Iterable[str] = DEVICES,
) -> PublishResult:
    """Recompute the traffic reports over a range of arrival days together and
    publish them, so late rows complete their event day's figures."""
    return traffic_job(spark, store, published, day_range(first_day, last_day), devices, per_arrival_day=False)


@dataclass
class RestateResult:
    days: DataFrame
    slices: list[tuple[str, str]]
    publish: PublishResult | None


def restate_late_days(
    spark: SparkSession, store: str, published: PublishedStore, arrival_days: Iterable[str] | None = None
) -> RestateResult:
    """Recompute every event day that has rows in another day's folder.

    The daily job publishes each arrival day on its own, so a few late rows
    for day E in folder E+1 replace E's full figures.  This finds every such
    E, reads every slice holding rows of E (E's own folders and the folders
    its late rows arrived in), recomputes the five reports over all of E's
    rows and upserts them.  Only the small set of (device, folder) slices
    reaches the driver, never the rows.  ``arrival_days`` repairs only the
    event days with late rows in those folders (e.g. of the last few days);
    their figures still count the rows of every folder.  The restated days
    are listed in a new folder below ``<published>/_restated``.
    """
    pv = read_page_view_store(spark, store)
    ev = event_day(F.col("time"))
    late = pv.filter(ev != F.col("log_date")).select(ev.alias("event_day"), "device", "log_date").distinct()
    late = materialize(late)
    chosen = late if arrival_days is None else late.filter(F.col("log_date").isin(sorted(set(arrival_days))))
    late_days = materialize(chosen.select("event_day").distinct())
    late_days.write.json(f"{published.root}/_restated/{fs.work_dir(spark, 'restate').rsplit('/', 1)[-1]}")
    late = late.join(late_days, "event_day", "left_semi")
    known = stored_slices(spark, store)
    known_days = sorted({d for _, d in known})
    own = {r[0] for r in late_days.filter(F.col("event_day").isin(known_days)).collect()}
    slices = sorted({(r[0], r[1]) for r in late.select("device", "log_date").distinct().collect()})
    slices = sorted(set(slices) | {s for s in known if s[1] in own})
    if not slices:
        return RestateResult(late_days, [], None)
    rows = read_page_view_store(spark, store, slices).join(
        late_days, ev == F.col("event_day"), "left_semi"
    )
    computed = traffic_long(rows)
    return RestateResult(late_days, slices, publish(spark, published, computed, TRAFFIC_TABLES))

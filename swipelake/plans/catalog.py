"""Registry of the jobs exposed by the CLI, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from swipelake.plans.ingest import drills, layers, parsing, positions, publishing
from swipelake.plans.maintenance import files, merges, replay
from swipelake.plans.models import anomalies, declines, forecast, segments
from swipelake.plans.monitoring import (
    audits,
    capacity,
    lateness,
    offsets,
    partitions,
    progress,
)
from swipelake.plans.quality import corrections, messages, values
from swipelake.plans.realtime import activity, alerts, gold, retries
from swipelake.plans.reports import estimates, spend, totals
from swipelake.plans.risk import hotspots, networks, rules, velocity

Job = Callable[..., DataFrame]

JOBS: dict[str, tuple[Job, ...]] = {
    "ingest": (
        layers.medallion_stream_job,
        layers.bronze_ingest,
        layers.quarantine_ingest,
        layers.silver_ingest,
        layers.gold_card_minute,
        layers.csv_mirror_export,
        layers.silver_preview,
        layers.live_topic_ingest,
        parsing.parse_messages,
        parsing.parse_event_time,
        positions.stream_start_latest,
        positions.stream_resume_after_loss,
        positions.stream_ingest_cap,
        publishing.keyed_publish,
        publishing.stream_outbox_publish,
        publishing.publish_to_gold,
        drills.medallion_restart,
        drills.sink_batch_retry,
        drills.lake_replay_repair,
    ),
    "maintenance": (
        files.sink_retention,
        files.silver_compaction,
        files.csv_mirror_read,
        replay.bronze_replay_silver,
        replay.bronze_replay_gold,
        replay.quarantine_recovery,
        replay.quarantine_redrive,
        replay.stream_recovery_loop,
        replay.silver_new_field_backfill,
        merges.bronze_backfill_merge,
        merges.silver_upsert_latest,
        merges.gold_late_correction_merge,
    ),
    "monitoring": (
        offsets.bronze_offset_audit,
        offsets.bronze_offset_gaps,
        partitions.record_key_audit,
        partitions.partition_key_skew,
        partitions.partition_stalls,
        lateness.layer_reconciliation,
        lateness.watermark_delay_sweep,
        lateness.ingest_lag_profile,
        capacity.trigger_interval_sweep,
        audits.gold_completeness_audit,
        audits.gold_history_audit,
        audits.csv_mirror_audit,
        progress.stream_progress_log,
    ),
    "quality": (
        messages.quarantine_reasons,
        messages.payload_schema_drift,
        messages.event_time_formats,
        messages.repeated_txn_report,
        values.silver_column_profile,
        values.silver_value_checks,
        corrections.payment_corrections,
    ),
    "realtime": (
        gold.gold_late_data,
        gold.gold_by_currency_status,
        gold.gold_future_time_guard,
        gold.stream_dedup_gold,
        gold.stream_gold_live_upsert,
        activity.stream_card_sessions,
        activity.stream_card_running_totals,
        activity.stream_approx_active_cards,
        alerts.stream_sliding_velocity,
        alerts.stream_merchant_decline_alerts,
        alerts.stream_new_country_alerts,
        retries.stream_decline_retry_pairs,
    ),
    "reports": (
        totals.gold_rollup,
        totals.gold_usd_normalized,
        spend.top_cards_daily,
        spend.merchant_daily_summary,
        spend.spend_cube,
        spend.card_profile,
        estimates.approx_active_cards,
        estimates.approx_amount_quantiles,
        estimates.approx_heavy_hitters,
    ),
    "risk": (
        velocity.card_velocity,
        rules.impossible_travel,
        rules.decline_streaks,
        rules.double_charges,
        rules.amount_outliers,
        networks.card_user_groups,
        networks.decline_risk_spread,
        hotspots.payment_hotspots,
    ),
    "models": (
        declines.decline_model,
        declines.stream_decline_scoring,
        anomalies.gold_anomaly_scores,
        segments.card_segments,
        forecast.traffic_forecast,
    ),
}


def list_jobs() -> list[Job]:
    """Return all registered jobs."""
    return [job for jobs in JOBS.values() for job in jobs]


def find_job(name: str) -> Job:
    """Look up a job by name."""
    for job in list_jobs():
        if job.__name__ == name:
            return job
    raise ValueError(f"there is no job named {name!r}")


def describe_job(job: Job) -> str:
    """Return the summary line of a job's docstring."""
    return job.__doc__.splitlines()[0]

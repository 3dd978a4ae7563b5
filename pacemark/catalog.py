"""Registry of the jobs available from the CLI, keyed by name."""

from pacemark.models import (
    forecast,
    lapses,
    midday,
    partner,
    rule_effects,
    segments,
    spoofing,
)
from pacemark.plans import (
    awards,
    cover,
    customers,
    incremental,
    messages,
    networks,
    publishing,
    reports,
    sketches,
    steps,
    tariffs,
    upkeep,
)
from pacemark.sources.schemas import MESSAGES
from pacemark.streaming import (
    awarding,
    enrolment,
    ingest,
    live,
    monitors,
    service,
    subscription,
    totals,
)

BATCH_JOBS = {
    job.__name__: job
    for job in (
        awards.daily_points,
        awards.daily_tiers,
        awards.awards_changelog,
        awards.awards_replay,
        awards.awards_capped,
        awards.awards_on_change,
        awards.gate_audit,
        awards.award_day_latest,
        awards.points_ledger,
        awards.points_restatement,
        customers.persons_current,
        customers.member_policy_current,
        customers.customers_current,
        customers.customer_history,
        customers.policy_roster_changes,
        customers.stale_customers,
        customers.unmatched_parties,
        cover.overlapping_cover,
        cover.points_outside_cover,
        steps.steps_enriched,
        steps.steps_enriched_asof,
        steps.daily_steps,
        steps.running_steps,
        steps.late_steps,
        steps.clock_jumps,
        steps.step_funnel,
        steps.resend_inflation,
        steps.grace_sensitivity,
        incremental.daily_points_incremental,
        incremental.merge_new_steps,
        messages.decode_entities,
        messages.decode_policies,
        messages.decode_steps,
        messages.decode_rules,
        messages.quarantine_messages,
        messages.strict_feed_check,
        messages.payload_field_drift,
        messages.daily_points_from_messages,
        messages.quarantine_redrive,
        messages.strict_load,
        publishing.publish_metadata_feeds,
        publishing.publish_steps_feed,
        publishing.awards_json_export,
        publishing.decode_awards,
        upkeep.key_id_mismatches,
        upkeep.compact_metadata_feeds,
        upkeep.erase_tombstoned_keys,
        tariffs.rule_history,
        tariffs.tier_coverage,
        tariffs.near_miss_days,
        tariffs.draft_rules_impact,
        tariffs.tier_budget_shift,
        reports.policy_monthly_statement,
        reports.member_weekly_balance,
        reports.policy_leaderboard,
        reports.earning_streaks,
        reports.rolling_steps,
        reports.points_by_demographics,
        reports.cohort_retention,
        reports.unusual_days,
        reports.award_audit_sample,
        networks.policy_networks,
        networks.principal_chains,
        networks.shared_device_pairs,
        networks.device_sharing_rings,
        sketches.active_keys_approx,
        sketches.hot_keys_approx,
        sketches.upload_delay_quantiles,
        sketches.daily_steps_quantiles,
        segments.activity_segments,
        forecast.daily_steps_forecast,
        lapses.lapse_risk,
        midday.midday_award_chance,
        spoofing.step_spoofing_scores,
        rule_effects.rule_change_effect,
        partner.partner_fraud_risk,
        partner.partner_rule_effect,
    )
}

STREAM_JOBS = {
    "activity_points_service": service.ActivityPointsService,
    "live_topics_service": service.LiveTopicsService,
    "award_feed_subscription": subscription.AwardFeed,
    "stream_live_awards": live.LiveAwards,
    "stream_award_messages": live.LiveAwardMessages,
    "awards_stream": awarding.Awards,
    "stream_gate_awards": awarding.GatedAwards,
    "stream_policy_balances": awarding.PolicyBalances,
    "stream_points_ledger": awarding.Ledger,
    "stream_daily_steps": totals.DailySteps,
    "stream_running_steps": totals.RunningSteps,
    "stream_closed_days": totals.ClosedDays,
    "stream_customers": enrolment.Customers,
    "stream_parked_steps": enrolment.ParkedSteps,
    "stream_ingest_topics": ingest.IngestTopics,
    "stream_dedup_steps": ingest.DedupSteps,
    "stream_feed_health": monitors.FeedHealth,
    "stream_silence_alerts": monitors.SilenceAlerts,
}

# Unlike a message capture, Kafka has no ordering across topics, so on Kafka the service reads them in parallel.
KAFKA_JOBS = {
    name: job for name, job in STREAM_JOBS.items() if MESSAGES not in job.streamed
}
KAFKA_JOBS["activity_points_service"] = service.LiveTopicsService

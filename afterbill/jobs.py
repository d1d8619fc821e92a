"""Registry of the jobs that run on the source tables, keyed by name."""

from afterbill.plans.audit.coverage import audit_coverage
from afterbill.plans.audit.employers import (
    employer_report_folders,
    override_employer_by_partner,
)
from afterbill.plans.audit.flags import (
    active_control_flags,
    flag_verdicts,
    late_flag_withdrawals,
)
from afterbill.plans.audit.lines import (
    committed_lines,
    latest_line_by_member,
    latest_line_by_student,
    lines_by_payment_reason,
)
from afterbill.plans.audit.overrides import (
    override_listing,
    override_verdicts,
    suppressed_overrides,
    suppression_by_payment_reason,
)
from afterbill.plans.audit.people import committed_people
from afterbill.plans.audit.reports import (
    audit_run,
    late_flag_report,
    late_override_report,
    unmatched_flag_report,
)
from afterbill.plans.audit.unmatched import unmatched_flag_causes, unmatched_overrides
from afterbill.plans.history.decisions import (
    decision_changes_after_commit,
    member_employer_history,
)
from afterbill.plans.history.overrides import (
    late_key_timelines,
    line_state_at_override,
    recommits_after_override,
)
from afterbill.plans.history.states import (
    daily_lines_by_state,
    line_state_intervals,
    state_transition_stats,
    sync_delay_profile,
)
from afterbill.plans.history.survival import time_to_commit_curve
from afterbill.plans.identity.persons import (
    member_identity_clusters,
    overrides_matched_by_identity,
)
from afterbill.plans.identity.typos import near_miss_student_ids
from afterbill.plans.incremental.ledger import late_case_ledger
from afterbill.plans.incremental.verdicts import store_verdicts
from afterbill.plans.insights.cases import support_case_summary
from afterbill.plans.insights.money import (
    annual_cap_breaches,
    flag_amount_reconciliation,
    invoices_to_reopen,
    late_flag_exposure,
)
from afterbill.plans.insights.rates import (
    late_rate_rollup,
    lateness_aging,
    staff_late_ranking,
    weekly_late_spikes,
)
from afterbill.plans.loads.payloads import decision_payload_extract
from afterbill.plans.models.commit_chance import commit_probability_by_state
from afterbill.plans.models.commit_delay import commit_delay_model
from afterbill.plans.models.forecast import late_volume_forecast
from afterbill.plans.models.late_risk import late_override_risk_model
from afterbill.plans.models.reasons import override_reason_classifier
from afterbill.plans.models.staff_anomalies import staff_anomaly_scores
from afterbill.plans.models.topics import late_comment_topics
from afterbill.plans.quality.entries import (
    duplicate_entries,
    overlapping_flag_periods,
    overlapping_flags,
)
from afterbill.plans.quality.lines import (
    ambiguous_latest_lines,
    cross_system_double_billing,
    line_state_mismatches,
    student_key_collisions,
)
from afterbill.plans.quality.payloads import payload_field_drift
from afterbill.plans.quality.rules import (
    allow_list_corrections,
    permitted_key_usage,
    rule_variant_impact,
)
from afterbill.plans.quality.rulings import (
    conflicting_overrides,
    ignored_rulings,
    lines_to_fix_before_commit,
    rebilling_worklist,
)
from afterbill.plans.quality.sources import orphan_references, source_validation
from afterbill.plans.sketches.estimates import (
    approx_distinct_members,
    approx_hot_lines,
    approx_key_screen,
    approx_lateness_quantiles,
    approx_system_overlap,
)
from afterbill.plans.sketches.samples import monetary_unit_sample, review_sample
from afterbill.streaming.commit_windows import stream_commit_windows
from afterbill.streaming.ingest import stream_state_ingest
from afterbill.streaming.line_states import (
    stream_current_line_state,
    stream_stalled_lines,
)
from afterbill.streaming.races import stream_overrides_near_commit
from afterbill.streaming.sessions import stream_staff_sessions
from afterbill.streaming.verdicts import (
    stream_flag_verdicts,
    stream_late_override_alerts,
)

JOBS = {
    job.__name__: job
    for job in [
        committed_lines,
        latest_line_by_student,
        latest_line_by_member,
        lines_by_payment_reason,
        committed_people,
        active_control_flags,
        flag_verdicts,
        late_flag_withdrawals,
        override_listing,
        override_verdicts,
        suppressed_overrides,
        unmatched_overrides,
        unmatched_flag_causes,
        suppression_by_payment_reason,
        override_employer_by_partner,
        employer_report_folders,
        late_override_report,
        late_flag_report,
        unmatched_flag_report,
        audit_run,
        audit_coverage,
        decision_payload_extract,
        source_validation,
        orphan_references,
        ambiguous_latest_lines,
        student_key_collisions,
        line_state_mismatches,
        cross_system_double_billing,
        conflicting_overrides,
        ignored_rulings,
        rebilling_worklist,
        lines_to_fix_before_commit,
        duplicate_entries,
        overlapping_flags,
        overlapping_flag_periods,
        rule_variant_impact,
        permitted_key_usage,
        allow_list_corrections,
        payload_field_drift,
        member_identity_clusters,
        overrides_matched_by_identity,
        near_miss_student_ids,
        line_state_intervals,
        state_transition_stats,
        daily_lines_by_state,
        sync_delay_profile,
        line_state_at_override,
        recommits_after_override,
        late_key_timelines,
        decision_changes_after_commit,
        member_employer_history,
        time_to_commit_curve,
        late_rate_rollup,
        lateness_aging,
        staff_late_ranking,
        weekly_late_spikes,
        late_flag_exposure,
        invoices_to_reopen,
        annual_cap_breaches,
        flag_amount_reconciliation,
        support_case_summary,
        approx_distinct_members,
        approx_system_overlap,
        approx_lateness_quantiles,
        approx_hot_lines,
        approx_key_screen,
        review_sample,
        monetary_unit_sample,
        commit_probability_by_state,
        late_override_risk_model,
        override_reason_classifier,
        commit_delay_model,
        late_volume_forecast,
        late_comment_topics,
        staff_anomaly_scores,
        late_case_ledger,
        stream_state_ingest,
        stream_current_line_state,
        stream_stalled_lines,
        stream_commit_windows,
        stream_late_override_alerts,
        stream_flag_verdicts,
        stream_overrides_near_commit,
        stream_staff_sessions,
        store_verdicts,
    ]
}

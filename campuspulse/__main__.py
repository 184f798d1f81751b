"""Run one job from the command line.

    python -m campuspulse <job> <tables-folder> [--out <folder>] [--show <n>]

The job reads the folder of tables, and its result is either written to ``--out`` as Parquet or its first rows are
printed. ``python -m campuspulse --list`` shows the available jobs.
"""

from __future__ import annotations

import argparse

from campuspulse.plans import activity, checks, definitions, erasure, exports, membership, recovery, reports, retention, sync
from campuspulse.session import build_session

JOBS = {
    "class_summary_report": reports.class_summary_report,
    "top_classes_report": reports.top_classes_report,
    "class_campaign_report": reports.class_campaign_report,
    "deployment_report_batch": reports.deployment_report_batch,
    "campaign_leaderboard": reports.campaign_leaderboard_report,
    "campaign_participation": reports.campaign_participation_report,
    "class_participation": reports.class_participation_report,
    "privacy_totals": reports.privacy_totals_job,
    "class_response_stats": reports.class_response_stats_job,
    "class_enrolment": reports.class_enrolment_job,
    "class_activity": reports.class_activity_job,
    "campaign_response_counts": reports.campaign_response_counts_job,
    "class_response_trend": activity.class_response_trend_job,
    "prompt_skip_rates": activity.prompt_skip_rates_job,
    "campaign_completion": activity.campaign_completion_job,
    "observer_daily_points": activity.observer_daily_points_job,
    "observer_provider_mix": activity.observer_provider_mix_job,
    "audit_request_latency": activity.audit_request_latency_job,
    "response_scan": checks.response_scan,
    "response_integrity_check": checks.response_integrity_check,
    "approx_campaign_active_users": checks.approx_campaign_active_users,
    "malformed_definition_audit": definitions.malformed_definition_audit,
    "photo_campaigns": definitions.photo_campaigns_job,
    "response_export": exports.response_export,
    "photo_export": exports.photo_export,
    "class_roster": membership.class_roster_job,
    "class_role_list": membership.class_role_list_job,
    "policy_accounts": membership.policy_accounts_job,
    "pseudonymise_classes": membership.pseudonymise_classes_job,
    "sync_candidates": sync.sync_candidates_job,
    "campaign_dump": recovery.campaign_dump,
    "incremental_recovery_dump": recovery.incremental_recovery_dump,
    "recovery_probe": recovery.recovery_probe_job,
    "audit_tail_counts": recovery.audit_tail_counts_job,
    "retention_sweep": retention.retention_sweep,
    "account_erasure": erasure.account_erasure,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m campuspulse", description="Run one job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = build_session(app_name=f"campuspulse-{args.job}")
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Re-exports all jobs from a single module: ``from flowtrace import jobs``."""

from flowtrace.plans.dashboard.flows import bank_flow, flow_edges, top_flagged_flows
from flowtrace.plans.dashboard.ledgers import (
    account_history,
    attack_drilldown,
    high_risk_ledger,
    orphan_transactions,
)
from flowtrace.plans.dashboard.lookups import (
    investigate_account,
    investigate_transaction,
)
from flowtrace.plans.dashboard.served import serve_dashboard
from flowtrace.plans.dashboard.summaries import (
    account_leg_totals,
    dashboard_summary,
    report_month_scan,
    typology_rollup,
)
from flowtrace.plans.dashboard.views import payment_attacks_view
from flowtrace.plans.exposure.attacks import attack_overlaps, attack_profiles
from flowtrace.plans.exposure.cases import case_statements
from flowtrace.plans.exposure.currencies import (
    implied_exchange_rates,
    monthly_account_balances,
)
from flowtrace.plans.exposure.parties import account_attack_exposure, entity_exposure
from flowtrace.plans.exposure.rates import bank_risk_ranking, orphan_gap
from flowtrace.plans.incremental.descriptions import typology_description_upsert
from flowtrace.plans.incremental.ledger import (
    account_totals_update,
    monthly_batch_merge,
)
from flowtrace.plans.incremental.master import account_master_upsert
from flowtrace.plans.ingestion.landing import land_raw_files
from flowtrace.plans.ingestion.records import (
    read_account_files,
    read_ledger_files,
    rejected_file_lines,
)
from flowtrace.plans.learning.discovery import discover_new_typologies
from flowtrace.plans.learning.orphans import (
    orphan_ring_typologies,
    orphan_typology_clusters,
)
from flowtrace.plans.learning.payments import laundering_classifier
from flowtrace.plans.learning.typologies import typology_classifier
from flowtrace.plans.networks.centrality import account_flow_rank
from flowtrace.plans.networks.export import export_account_graph
from flowtrace.plans.networks.groups import (
    account_communities,
    circular_flow_groups,
    laundering_rings,
    linked_entities,
)
from flowtrace.plans.quality.checks import column_checks, failing_check_rows
from flowtrace.plans.quality.coverage import account_master_coverage
from flowtrace.plans.quality.ledger import (
    duplicate_payments,
    ledger_reconciliation,
    raw_ledger_profile,
    shared_transaction_ids,
)
from flowtrace.plans.quality.logs import pattern_log_blocks, unmatched_log_entries
from flowtrace.plans.sketches.estimates import (
    approx_account_reach,
    approx_amount_quantiles,
    approx_bank_counterparties,
    heavy_hitter_accounts,
)
from flowtrace.plans.tracing.amounts import trace_funds_by_amount
from flowtrace.plans.tracing.attacks import (
    attack_layering_depth,
    illicit_share_spread,
    orphan_distance_to_attack,
)
from flowtrace.plans.tracing.funds import (
    fund_trails,
    trace_fund_sources,
    trace_funds,
    trace_funds_in_time,
)
from flowtrace.plans.warehouse.opening import reopen_warehouse
from flowtrace.plans.warehouse.raw_tables import (
    declare_raw_inputs,
    flatten_pattern_logs,
)
from flowtrace.plans.warehouse.refresh import daily_full_refresh, resume_stopped_refresh
from flowtrace.plans.warehouse.report import all_transactions
from flowtrace.plans.warehouse.staging import (
    ref_attack_patterns,
    stg_accounts,
    stg_attacks,
    stg_patterns,
    stg_trans,
)
from flowtrace.streaming.detectors import (
    stream_activity_bursts,
    stream_fan_out_alerts,
    stream_pass_through,
)
from flowtrace.streaming.ledger import (
    stream_account_totals,
    stream_high_alerts,
    stream_stage_payments,
)
from flowtrace.streaming.monitors import stream_feed_lateness, stream_hourly_bank_flow
from flowtrace.streaming.pattern_log import stream_pattern_log

__all__ = [
    # Warehouse
    "daily_full_refresh",
    "resume_stopped_refresh",
    "reopen_warehouse",
    "flatten_pattern_logs",
    "declare_raw_inputs",
    "stg_patterns",
    "stg_attacks",
    "ref_attack_patterns",
    "stg_trans",
    "stg_accounts",
    "all_transactions",
    # File ingestion and incremental updates
    "land_raw_files",
    "read_ledger_files",
    "read_account_files",
    "rejected_file_lines",
    "monthly_batch_merge",
    "account_totals_update",
    "account_master_upsert",
    "typology_description_upsert",
    # Data quality
    "column_checks",
    "failing_check_rows",
    "raw_ledger_profile",
    "duplicate_payments",
    "shared_transaction_ids",
    "ledger_reconciliation",
    "account_master_coverage",
    "pattern_log_blocks",
    "unmatched_log_entries",
    # Dashboard
    "dashboard_summary",
    "report_month_scan",
    "typology_rollup",
    "high_risk_ledger",
    "orphan_transactions",
    "attack_drilldown",
    "account_history",
    "account_leg_totals",
    "flow_edges",
    "bank_flow",
    "top_flagged_flows",
    "payment_attacks_view",
    "serve_dashboard",
    "investigate_transaction",
    "investigate_account",
    # Exposure
    "orphan_gap",
    "bank_risk_ranking",
    "attack_profiles",
    "attack_overlaps",
    "account_attack_exposure",
    "entity_exposure",
    "case_statements",
    "monthly_account_balances",
    "implied_exchange_rates",
    # Tracing
    "trace_funds",
    "trace_fund_sources",
    "fund_trails",
    "trace_funds_in_time",
    "trace_funds_by_amount",
    "orphan_distance_to_attack",
    "attack_layering_depth",
    "illicit_share_spread",
    # Networks
    "laundering_rings",
    "circular_flow_groups",
    "account_communities",
    "linked_entities",
    "account_flow_rank",
    "export_account_graph",
    # Approximate aggregations
    "approx_bank_counterparties",
    "approx_amount_quantiles",
    "approx_account_reach",
    "heavy_hitter_accounts",
    # Machine learning
    "laundering_classifier",
    "typology_classifier",
    "orphan_ring_typologies",
    "orphan_typology_clusters",
    "discover_new_typologies",
    # Streaming
    "stream_stage_payments",
    "stream_account_totals",
    "stream_high_alerts",
    "stream_hourly_bank_flow",
    "stream_feed_lateness",
    "stream_fan_out_alerts",
    "stream_pass_through",
    "stream_activity_bursts",
    "stream_pattern_log",
]

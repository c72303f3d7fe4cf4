"""Table lineage for the daily runs, and the step names used in reporting."""

# Includes both stored tables and raw inputs. A step is skipped if none of its sources has changed.
UPSTREAM_TABLES = {
    table: sources.split()
    for table, sources in {
        "calendar": "market_holidays macro_events",
        "chain": "option_quotes chain_documents",
        "contract_facts": "chain spot_fallbacks warrant_positions",
        "month_end_facts": "contract_facts",
        "strike_gex": "contract_facts",
        "daily_snapshot": "contract_facts",
        "gex_trend": "daily_snapshot",
        "gex_flip_alert": "gex_trend",
        "atm_iv": "contract_facts",
        "iv_percentile": "atm_iv",
        "flow_pressure": "contract_facts",
        "flow_summary": "flow_pressure",
        "pull_findings": "chain contract_facts flow_pressure",
        "position_monitor": "daily_snapshot iv_percentile warrant_positions",
        "position_mtm": "contract_facts warrant_positions",
        "position_lifecycle": "daily_snapshot warrant_positions",
        "dashboard": """contract_facts daily_snapshot gex_trend gex_flip_alert iv_percentile
            flow_summary warrant_positions""",
        "latest_days": "gex_trend flow_summary",
        "options_test_results": """calendar pull_findings daily_snapshot gex_trend gex_flip_alert
            iv_percentile flow_summary position_monitor instruments market_holidays macro_events""",
        "bars": "vendor_bars",
        "bar_facts": "bars",
        "bar_regime": "bar_facts",
        "bar_test_results": "calendar bars bar_facts bar_regime instruments",
    }.items()
}

_LAYERS = """
    contract_facts strike_gex daily_snapshot gex_trend gex_flip_alert iv_percentile flow_pressure
    flow_summary position_monitor position_mtm position_lifecycle dashboard bar_facts bar_regime
""".split()

# Maps consumer-facing tables to their step names. All other tables are internal to the pipeline.
PUBLISHED = {
    "calendar": "trading_calendar",
    "chain": "chain_load",
    "bars": "bar_load",
    **{name: name for name in _LAYERS},
}
STEP_NAMES = {
    **PUBLISHED,
    "options_test_results": "options_mart_tests",
    "bar_test_results": "bar_mart_tests",
}

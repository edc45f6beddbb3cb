"""Registry of CLI commands that run jobs on table paths. Each parameter becomes a CLI option."""

from stakeline.commands import assistant, loading, reporting, streams, upkeep
from stakeline.plans.answering import compact_cache
from stakeline.plans.erasure import erase_users
from stakeline.plans.landing import quarantine_null_keys, replay_dead_letters
from stakeline.plans.nightly import raise_alert, restore_landing, snapshot_and_check
from stakeline.sources.tables import publish

COMMANDS = {
    "create-table": loading.create_table,
    "publish-table": publish,
    "publish": loading.publish,
    "ingest": loading.ingest,
    "replay-dead-letters": replay_dead_letters,
    "backfill": loading.load_backfill,
    "validate-backfill": loading.validate_backfill,
    "merge-backfill": loading.merge_backfill,
    "nightly": snapshot_and_check,
    "alert": raise_alert,
    "catch-up-snapshots": upkeep.catch_up_snapshots,
    "restore": restore_landing,
    "erase-users": erase_users,
    "quarantine": quarantine_null_keys,
    "compact": upkeep.compact,
    "dedupe": upkeep.dedupe,
    "status-history": upkeep.status_history,
    "update-totals": upkeep.update_totals,
    "pseudonymize": upkeep.pseudonymize,
    "run-all": upkeep.run_all,
    "follow-bets": streams.follow_bets,
    "follow-feed": streams.follow_feed,
    "monitor-quality": streams.monitor_quality,
    "report": reporting.report,
    "explore": reporting.explore,
    "query": reporting.query,
    "index-documents": assistant.index_documents,
    "index-cells": assistant.index_cells,
    "answer": assistant.answer,
    "ask": assistant.ask,
    "compact-cache": compact_cache,
    "evict-stale-answers": assistant.evict_stale_answers,
}

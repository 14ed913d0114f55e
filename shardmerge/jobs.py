"""Registry of the named jobs, for the command line and for tests.

Every job takes ``(spark, location)`` and returns a DataFrame.
"""

from __future__ import annotations

from shardmerge.plans import audits, database, groups, pairs, reports
from shardmerge.streaming import routes

JOBS = {
    "merge_players": pairs.merge_players,
    "merge_players_collated": pairs.merge_players_collated,
    "duplicate_player_names": pairs.duplicate_player_names,
    "players_to_rename": pairs.players_to_rename,
    "leftover_duplicate_names": pairs.leftover_duplicate_names,
    "merge_guilds": pairs.merge_guilds,
    "guild_name_collisions": pairs.guild_name_collisions,
    "owner_name_collisions": pairs.owner_name_collisions,
    "leftover_duplicate_guild_names": pairs.leftover_duplicate_guild_names,
    "guild_rename_letters": pairs.guild_rename_letters,
    "notify_guild_collisions": pairs.notify_guild_collisions,
    "merge_letters": pairs.merge_letters,
    "merge_inbox": pairs.merge_inbox,
    "fold_prize_pool": pairs.fold_prize_pool,
    "unfolded_prize_pools": pairs.unfolded_prize_pools,
    "merge_master_relations": pairs.merge_master_relations,
    "merge_master_targets": pairs.merge_master_targets,
    "offset_reference_check": pairs.offset_reference_check,
    "merge_title_fight": pairs.merge_title_fight,
    "title_fight_key_clashes": pairs.title_fight_key_clashes,
    "merge_wealth": pairs.merge_wealth,
    "merge_fashion": pairs.merge_fashion,
    "merge_fashion_cleaned": pairs.merge_fashion_cleaned,
    "merge_accounts": pairs.merge_accounts,
    "reconcile_gold_totals": pairs.reconcile_gold_totals,
    "key_conflicts": reports.key_conflicts,
    "column_mismatch_check": reports.column_mismatch_check,
    "false_parent_report": reports.false_parent_report,
    "reconcile_row_counts": reports.reconcile_row_counts,
    "merge_readiness_report": reports.merge_readiness_report,
    "resolve_merge_targets": groups.resolve_merge_targets,
    "merge_plan_validation": groups.merge_plan_validation,
    "group_player_names": groups.group_player_names,
    "rebuild_power_ranking": groups.rebuild_power_ranking,
    "group_guild_names": groups.group_guild_names,
    "group_prize_pool_fold": groups.group_prize_pool_fold,
    "group_prize_pool_skips": groups.group_prize_pool_skips,
    "group_relation_id_conflicts": groups.group_relation_id_conflicts,
    "group_key_conflicts": groups.group_key_conflicts,
    "approx_distinct_names_by_group": groups.approx_distinct_names_by_group,
    "approx_active_players_by_group": groups.approx_active_players_by_group,
    "staged_guild_names": groups.staged_guild_names,
    "latest_prize_row": audits.latest_prize_row,
    "id_offset_headroom": audits.id_offset_headroom,
    "rekey_wealth": audits.rekey_wealth,
    "rekey_wealth_check": audits.rekey_wealth_check,
    "rekey_ambiguity_check": audits.rekey_ambiguity_check,
    "clean_fashion_orphans": audits.clean_fashion_orphans,
    "orphan_report": audits.orphan_report,
    "repeated_row_report": audits.repeated_row_report,
    "inbox_fanout_by_letter": audits.inbox_fanout_by_letter,
    "prize_info_validation": audits.prize_info_validation,
    "invalid_prize_info": audits.invalid_prize_info,
    "cleaning_profile": audits.cleaning_profile,
    "cleaning_quarantine": audits.cleaning_quarantine,
    "stale_server_players": audits.stale_server_players,
    "owner_name_drift": audits.owner_name_drift,
    "scan_shards": audits.scan_shards,
    "table_policy_map": audits.table_policy_map,
    "merge_servers": database.merge_servers,
    "publish_merge": database.publish_merge,
    "resume_merge": database.resume_merge,
    "merge_further_tables": database.merge_further_tables,
    "merge_server_group": database.merge_server_group,
    "stream_wealth_to_root": routes.stream_wealth_to_root,
    "stream_inbox_to_root": routes.stream_inbox_to_root,
    "stream_wealth_id_conflicts": routes.stream_wealth_id_conflicts,
}

"""Reference SQL for DuckDB, keyed by the job it checks.

Each statement runs over DuckDB views named after the Parquet tables of a
data folder (``listing``, ``social``, ``website``, ``alias_map``, ...), some
also over ``linked_candidates`` or ``strict_links``, the linked rows.  The
statements live next to the operators they describe; this module only
gathers them so tests and tools can iterate over them.
"""

from __future__ import annotations

from entitymerge.operators import aliases, enrich, merge, profiling, quality
from entitymerge.streaming import changes as stream_changes

_GOLDEN = merge.GOLDEN_RECORDS_SQL
_CANDIDATES = merge.LINKED_SQL

REFERENCE_SQL: dict[str, str] = {
    "golden_records": merge.GOLDEN_RECORDS_SQL,
    "field_provenance": merge.FIELD_PROVENANCE_SQL,
    "resolve_conflicts": merge.RESOLVE_CONFLICTS_SQL,
    "category_list": merge.CATEGORY_LIST_SQL,
    "match_class_counts": merge.MATCH_CLASS_COUNTS_SQL,
    "strict_golden_records": merge.STRICT_GOLDEN_RECORDS_SQL,
    "completeness_merge": merge.COMPLETENESS_MERGE_SQL,
    "source_overlap": quality.SOURCE_OVERLAP_SQL,
    "source_differences": quality.SOURCE_DIFFERENCES_SQL,
    "reconciliation": quality.RECONCILIATION_SQL,
    "name_recheck": quality.NAME_RECHECK_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "duplicate_rows": profiling.DUPLICATE_ROWS_SQL,
    "source_coverage": profiling.SOURCE_COVERAGE_SQL,
    "top_domains": profiling.TOP_DOMAINS_SQL,
    "multi_location_domains": profiling.MULTI_LOCATION_DOMAINS_SQL,
    "domain_normalize": profiling.DOMAIN_NORMALIZE_SQL,
    "phone_normalize": profiling.PHONE_NORMALIZE_SQL,
    "shared_phones": profiling.SHARED_PHONES_SQL,
    "country_name_variants": profiling.COUNTRY_NAME_VARIANTS_SQL,
    "domain_country_conflicts": profiling.DOMAIN_COUNTRY_CONFLICTS_SQL,
    "candidate_fanout": profiling.CANDIDATE_FANOUT_SQL,
    "link_key_coverage": profiling.LINK_KEY_COVERAGE_SQL,
    "city_name_variants": profiling.CITY_NAME_VARIANTS_SQL,
    "golden_completeness": profiling.golden_completeness_sql(_GOLDEN),
    "fill_country_codes": enrich.FILL_COUNTRY_CODES_SQL,
    "fill_region_codes": enrich.FILL_REGION_CODES_SQL,
    "frequent_address": enrich.FREQUENT_ADDRESS_SQL,
    "address_aliases": aliases.ADDRESS_ALIASES_SQL,
    "phone_links": enrich.PHONE_LINKS_SQL,
    "alias_canonicalize": enrich.alias_canonicalize_sql(_GOLDEN),
    "category_rollup": enrich.category_rollup_sql(_GOLDEN),
    "category_crosswalk": enrich.category_crosswalk_sql(_CANDIDATES),
    "all_values_merge": enrich.all_values_merge_sql(_CANDIDATES),
    "stream_dedup_changes": stream_changes.STREAM_DEDUP_CHANGES_SQL,
    "stream_late_changes": stream_changes.STREAM_LATE_CHANGES_SQL,
    "stream_change_counts": stream_changes.STREAM_CHANGE_COUNTS_SQL,
    "stream_latest_records": stream_changes.STREAM_LATEST_RECORDS_SQL,
    "stream_golden_upsert": stream_changes.STREAM_GOLDEN_UPSERT_SQL,
}

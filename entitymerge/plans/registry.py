"""Every job by name, for tools and the command line.

Each entry is a function of ``(spark, data_dir)`` returning a DataFrame over
the Parquet tables of ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from entitymerge.plans import jobs, land_folder, merge_job, sql
from entitymerge.streaming import changes

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
        "golden_records": jobs.golden_records,
        "link_candidates": jobs.link_candidates,
        "domains": jobs.domains,
        "companies": jobs.companies,
        "source_overlap": jobs.source_overlap,
        "regions": jobs.regions,
        "countries": jobs.countries,
        "field_scores": jobs.field_scores,
        "reconciliation": jobs.reconciliation,
        "name_recheck": jobs.name_recheck,
        "strict_link_scores": jobs.strict_link_scores,
        "strict_golden_records": jobs.strict_golden_records,
        "address_provenance": jobs.address_provenance,
        "source_differences": jobs.source_differences,
        "normalize_text": jobs.normalize_text,
        "resolve_conflicts": jobs.resolve_conflicts,
        "category_list": jobs.category_list,
        "match_class_counts": jobs.match_class_counts,
        "conflict_rates": jobs.conflict_rates,
        "conflict_review": jobs.conflict_review,
        "null_profile": jobs.null_profile,
        "duplicate_rows": jobs.duplicate_rows,
        "source_coverage": jobs.source_coverage,
        "golden_completeness": jobs.golden_completeness,
        "top_domains": jobs.top_domains,
        "multi_location_domains": jobs.multi_location_domains,
        "domain_normalize": jobs.domain_normalize,
        "phone_normalize": jobs.phone_normalize,
        "shared_phones": jobs.shared_phones,
        "country_name_variants": jobs.country_name_variants,
        "domain_country_conflicts": jobs.domain_country_conflicts,
        "candidate_fanout": jobs.candidate_fanout,
        "fill_country_codes": jobs.fill_country_codes,
        "fill_region_codes": jobs.fill_region_codes,
        "frequent_address": jobs.frequent_address,
        "alias_canonicalize": jobs.alias_canonicalize,
        "category_rollup": jobs.category_rollup,
        "phone_links": jobs.phone_links,
        "category_crosswalk": jobs.category_crosswalk,
        "cross_source_name_agreement": jobs.cross_source_name_agreement,
        "completeness_merge": jobs.completeness_merge,
        "all_values_merge": jobs.all_values_merge,
        "extract_listing": jobs.extract_listing,
        "extract_social": jobs.extract_social,
        "extract_website": jobs.extract_website,
        "merge_job": merge_job.merge_job,
        "merge_landed_files": merge_job.merge_landed_files,
        "displaced_companies": jobs.displaced_companies,
        "score_thresholds": jobs.score_thresholds,
        "sql_views": sql.sql_views,
        "sql_functions": sql.sql_functions,
        "upsert_source_records": jobs.upsert_source_records,
        "incremental_golden_records": jobs.incremental_golden_records,
        "golden_diff": jobs.golden_diff,
        "stream_dedup_changes": changes.stream_dedup_changes,
        "stream_late_changes": changes.stream_late_changes,
        "stream_change_counts": changes.stream_change_counts,
        "stream_latest_records": changes.stream_latest_records,
        "stream_golden_upsert": changes.stream_golden_upsert,
        "similarity_scores": jobs.similarity_scores,
        "learned_match_train": jobs.learned_match_train,
        "learned_match_apply": jobs.learned_match_apply,
        "entity_components": jobs.entity_components,
        "approx_distinct_domains": jobs.approx_distinct_domains,
        "approx_top_domains": jobs.approx_top_domains,
        "arrival_lag_quantiles": jobs.arrival_lag_quantiles,
        "similar_name_pairs": jobs.similar_name_pairs,
        "normalized_golden_records": jobs.normalized_golden_records,
        "field_provenance": jobs.field_provenance,
        "link_key_coverage": jobs.link_key_coverage,
        "city_name_variants": jobs.city_name_variants,
        "company_master": jobs.company_master,
        "golden_history": jobs.golden_history,
        "source_trust": jobs.source_trust,
        "unlabelled_match": jobs.unlabelled_match,
        "address_aliases": jobs.address_aliases,
        "missed_links": jobs.missed_links,
        "column_rules": jobs.column_rules,
        "warehouse_load": jobs.warehouse_load,
        "land_folder": land_folder.land_deliveries,
}

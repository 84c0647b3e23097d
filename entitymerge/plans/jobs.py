"""Runnable jobs over a folder of Parquet tables.

Every function here takes a ``SparkSession`` and the folder holding the
tables (``listing.parquet``, ``social.parquet``, ``website.parquet`` and the
others) and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitymerge.operators import (
    aliases,
    changes,
    dimensions,
    duplicates,
    enrich,
    graph,
    history,
    linkage,
    master,
    matching,
    merge,
    misspelt,
    profiling,
    quality,
    rules,
    sketches,
    trust,
    unlabelled,
)
from entitymerge.session import new_work_dir
from entitymerge.sinks.warehouse import load_warehouse, read_warehouse
from entitymerge.sinks.writers import write_table
from entitymerge.sources.schemas import LISTING, SOCIAL, WEBSITE, bind_schema, read_source, read_sources, read_table


def link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-by-side candidate rows linking the three sources."""
    return linkage.link_candidates(*read_sources(spark, data_dir))


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged company records."""
    return merge.golden_records(*read_sources(spark, data_dir))


def domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain cross-reference driven by the listing source."""
    return linkage.domains(*read_sources(spark, data_dir))


def companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named company row of every source."""
    return dimensions.companies(*read_sources(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows lower-cased for case-blind comparison."""
    return dimensions.normalize_companies(companies(spark, data_dir))


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct region code and name pairs."""
    g, f, _ = read_sources(spark, data_dir)
    return dimensions.regions(g, f)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country code, name and city triples."""
    return dimensions.countries(*read_sources(spark, data_dir))


def address_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources reported each distinct company address record."""
    return dimensions.address_provenance(*read_sources(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overlap report of the sources' company tuples."""
    return quality.source_overlap(*read_sources(spark, data_dir))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company tuples one source has and another lacks."""
    return quality.source_differences(*read_sources(spark, data_dir))


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input companies missing from the merge, and the reverse."""
    srcs = read_sources(spark, data_dir)
    return quality.reconciliation(dimensions.companies(*srcs), merge.golden_records(*srcs))


def displaced_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input companies whose name the merge dropped, with the names kept instead."""
    srcs = read_sources(spark, data_dir)
    merged = os.path.join(new_work_dir(spark, "displaced"), "golden_records")
    write_table(merge.golden_records(*srcs), merged, "parquet")  # read twice below
    return quality.displaced_companies(dimensions.companies(*srcs, tagged=True), spark.read.parquet(merged))


def name_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows whose name does not come back among the merged records."""
    srcs = read_sources(spark, data_dir)
    return quality.name_recheck(dimensions.companies(*srcs), merge.merged_counts(*srcs), weight="n")


def field_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates with seven agreement scores."""
    return merge.field_scores(link_candidates(spark, data_dir))


def resolve_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-banded conflict picking on every scored candidate."""
    return merge.resolve_conflicts(field_scores(spark, data_dir))


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All category labels of a candidate, slash-separated."""
    return merge.category_list(link_candidates(spark, data_dir))


def match_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates per combination of taking-part sources."""
    return merge.match_class_counts(linkage.link_candidates(*read_sources(spark, data_dir), with_presence=True))


def conflict_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listing disagrees with another source, per compared field."""
    return merge.conflict_rates(link_candidates(spark, data_dir))


def conflict_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked fields with clearly different values, for review."""
    return merge.conflict_review(field_scores(spark, data_dir))


def strict_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-strict linkage with agreement scores."""
    return merge.strict_scores(linkage.strict_link(*read_sources(spark, data_dir)))


def strict_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rows of the region-strict linkage."""
    return merge.strict_golden_records(linkage.strict_link(*read_sources(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty, blank and padded values per source column."""
    return profiling.null_profile(*read_sources(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once per source."""
    return profiling.duplicate_rows(*read_sources(spark, data_dir))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, domains and phones per source and country."""
    return profiling.source_coverage(*read_sources(spark, data_dir))


def golden_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records by number of filled contact fields."""
    return profiling.golden_completeness(golden_records(spark, data_dir))


def top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest domains per source."""
    return profiling.top_domains(*read_sources(spark, data_dir))


def multi_location_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing domains at several locations."""
    return profiling.multi_location_domains(read_source(spark, data_dir, LISTING))


def domain_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw domain spellings and their normalised forms."""
    return profiling.domain_normalize(*read_sources(spark, data_dir))


def phone_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw phone spellings and their digits."""
    return profiling.phone_normalize(*read_sources(spark, data_dir))


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones used under several domains."""
    return profiling.shared_phones(*read_sources(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes spelled with several country names."""
    return profiling.country_name_variants(read_source(spark, data_dir, LISTING), read_source(spark, data_dir, SOCIAL))


def domain_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains placed in several countries."""
    return profiling.domain_country_conflicts(*read_sources(spark, data_dir))


def candidate_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link keys that multiply into many candidates."""
    return profiling.candidate_fanout(*read_sources(spark, data_dir))


def fill_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website rows with an inferred country code."""
    return enrich.fill_country_codes(*read_sources(spark, data_dir))


def fill_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Website rows with an inferred region code."""
    return enrich.fill_region_codes(*read_sources(spark, data_dir))


def frequent_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most reported address per company location."""
    return enrich.frequent_address(read_source(spark, data_dir, LISTING), read_source(spark, data_dir, SOCIAL))


def alias_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records with canonical category and country."""
    return enrich.alias_canonicalize(golden_records(spark, data_dir), read_table(spark, data_dir, "alias_map"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records per canonical country and category."""
    return enrich.category_rollup(alias_canonicalize(spark, data_dir))


def phone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and social rows sharing a phone across different domains."""
    return enrich.phone_links(read_source(spark, data_dir, LISTING), read_source(spark, data_dir, SOCIAL))


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing category co-occurrence with other sources' labels."""
    return enrich.category_crosswalk(link_candidates(spark, data_dir))


def cross_source_name_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How linked sources agree on company names."""
    return enrich.cross_source_name_agreement(link_candidates(spark, data_dir))


def completeness_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates merged from their most complete source record."""
    return enrich.completeness_merge(linkage.link_candidates(*read_sources(spark, data_dir), with_presence=True))


def all_values_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All distinct values per field for each linked location."""
    return enrich.all_values_merge(link_candidates(spark, data_dir))



def extract_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing source bound to its declared 15-column schema."""
    return bind_schema(read_table(spark, data_dir, "listing"), LISTING)


def extract_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """The social source bound to its declared 16-column schema."""
    return bind_schema(read_table(spark, data_dir, "social"), SOCIAL)


def extract_website(spark: SparkSession, data_dir: str) -> DataFrame:
    """The website source bound to its declared 11-column schema."""
    return bind_schema(read_table(spark, data_dir, "website"), WEBSITE)


def apply_change_feed(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Apply the change feed to the sources and write the new source tables.

    Writes ``records`` (common shape, partitioned by source) and the
    ``listing``, ``social`` and ``website`` tables rebuilt from them under
    ``output_dir``, replacing earlier contents, so a rerun on the same inputs
    leaves the same state.  Returns the written common-shape records.
    """
    base = changes.base_records(*read_sources(spark, data_dir))
    current = changes.apply_changes(base, read_table(spark, data_dir, "record_changes"))
    records_path = os.path.join(output_dir, "records")
    write_table(current, records_path, "parquet", partition_by=["source"])
    records = spark.read.parquet(records_path).select(*changes.COMMON_COLUMNS)
    for name, df in zip(("listing", "social", "website"), changes.split_by_source(records)):
        write_table(df, os.path.join(output_dir, f"{name}.parquet"), "parquet")
    return records


def upsert_source_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current common-shape source records after applying the change feed."""
    return apply_change_feed(spark, data_dir, output_dir or new_work_dir(spark, "changed-sources"))


def incremental_golden_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merged records recomputed over the changed sources, written as a table."""
    out = output_dir or new_work_dir(spark, "incremental-golden")
    apply_change_feed(spark, data_dir, os.path.join(out, "sources"))
    changed = [read_source(spark, os.path.join(out, "sources"), spec) for spec in (LISTING, SOCIAL, WEBSITE)]
    write_table(merge.golden_records(*changed), os.path.join(out, "golden_records"), "parquet")
    return spark.read.parquet(os.path.join(out, "golden_records"))


def golden_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records the change feed adds or removes."""
    return changes.golden_diff(golden_records(spark, data_dir), incremental_golden_records(spark, data_dir))


def similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field similarity of every labelled record pair."""
    return matching.similarity_scores(read_table(spark, data_dir, "pair_labels"))


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each similarity score at every threshold."""
    return matching.score_thresholds(read_table(spark, data_dir, "pair_labels"))


HOLDOUT_MODULUS = 5


def learned_match_train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the matcher on pairs with pair_id % 5 != 0, predict the rest, save the model."""
    pairs = read_table(spark, data_dir, "pair_labels")
    holdout = (F.col("pair_id") % HOLDOUT_MODULUS) == 0
    model = matching.train_matcher(pairs.where(~holdout))
    model.write().overwrite().save(model_dir or os.path.join(new_work_dir(spark, "matcher"), "model"))
    scored = matching.predict_same(model, pairs.where(holdout))
    return scored.select("pair_id", "is_same", "p_same")


def learned_match_apply(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score listing-social linked candidates with the matcher saved in ``model_dir``.

    Without a folder, a matcher is trained on all labelled pairs.
    """
    model = PipelineModel.load(model_dir) if model_dir else matching.train_matcher(read_table(spark, data_dir, "pair_labels"))
    wide = linkage.link_wide(*read_sources(spark, data_dir))
    scored = matching.predict_same(model, matching.candidates_as_pairs(wide))
    return scored.select("domain", "country_name", "city", "gg_name", "fb_name", "p_same")


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains grouped into entities connected through shared phones."""
    return graph.entity_components(*read_sources(spark, data_dir))


def approx_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct domains per country."""
    return sketches.approx_distinct_domains(*read_sources(spark, data_dir))


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy listing domains with estimated row counts."""
    return sketches.approx_top_domains(read_source(spark, data_dir, LISTING))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated arrival-lag quantiles per source."""
    return sketches.arrival_lag_quantiles(read_table(spark, data_dir, "record_changes"))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely duplicate companies in one city under different domains."""
    return duplicates.similar_name_pairs(golden_records(spark, data_dir))


def field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records with the source behind each resolved field."""
    return merge.field_provenance(link_candidates(spark, data_dir))


def link_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, rows with a complete link key and why the others cannot link."""
    return profiling.link_key_coverage(*read_sources(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings within a country that block linking."""
    return profiling.city_name_variants(*read_sources(spark, data_dir))


def normalized_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged records after normalising the sources' link keys."""
    return merge.normalized_golden_records(*read_sources(spark, data_dir))


def company_master(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per company, over all source records that share two of name, domain and phone.

    Also written: which company each source record belongs to
    (``record_companies``), and the records that lack two identifiers
    (``unidentified_records``).
    """
    out = output_dir or new_work_dir(spark, "company-master")
    mapped, left_out = master.assign_companies(changes.base_records(*read_sources(spark, data_dir)))
    write_table(mapped, f"{out}/record_companies")
    write_table(left_out, f"{out}/unidentified_records")
    return master.company_master(spark.read.schema(mapped.schema).parquet(f"{out}/record_companies"))


def golden_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each merged record as the change feed is applied, with the time that it was valid.

    Changes that arrived more than a day late are taken in by a second
    update, which corrects the versions that the first one wrote.
    """
    out = output_dir or new_work_dir(spark, "golden-history")
    feed = read_table(spark, data_dir, "record_changes")
    late = F.coalesce(F.col("arrived_at") > F.col("observed_at") + F.expr("INTERVAL 1 DAY"), F.lit(False))
    for delivery in (feed.where(~late), feed.where(late)):
        history.update_history(spark, delivery, out)
    return history.read_history(spark, out)


def source_trust(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How credible each reported value is, from how far the sources confirm each other; each source's trust is written too."""
    out = output_dir or new_work_dir(spark, "source-trust")
    values = trust.values_with_sources(changes.base_records(*read_sources(spark, data_dir)))
    write_table(values, f"{out}/claims")
    values = spark.read.schema(values.schema).parquet(f"{out}/claims")
    found = trust.settle(values)
    write_table(spark.createDataFrame(list(found.items()), "source string, trust double"), f"{out}/trust")
    return trust.beliefs(values, found)


def unlabelled_match(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Chance that both records of a pair describe the same business, learned without labels; the match weights are written too."""
    out = output_dir or new_work_dir(spark, "unlabelled-match")
    sides = [f"{side}_{f}" for side in ("left", "right") for f in unlabelled.FIELDS]
    levels = unlabelled.with_levels(read_table(spark, data_dir, "pair_labels").select("pair_id", *sides))
    write_table(levels, f"{out}/levels")
    levels = spark.read.schema(levels.schema).parquet(f"{out}/levels")
    weights, share = unlabelled.match_weights(spark, levels)
    write_table(weights, f"{out}/weights")
    return unlabelled.score_pairs(levels, weights, share).select("pair_id", "p_same")


def address_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of social addresses with the words that stand for them in listing addresses, such as street types."""
    listing, social, _ = read_sources(spark, data_dir)
    return aliases.address_aliases(listing, social)


def missed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of different sources that match but stay unlinked, because their domain or city is spelt differently."""
    return misspelt.missed_links(changes.base_records(*read_sources(spark, data_dir)))


def column_rules(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Which columns determine which others in each source; the values that break a rule are written to ``broken_values``."""
    out = output_dir or new_work_dir(spark, "column-rules")
    counts = []
    for spec, source in zip((LISTING, SOCIAL, WEBSITE), read_sources(spark, data_dir)):
        write_table(source.distinct(), f"{out}/rows/{spec.tag}")
        rows = spark.read.schema(source.schema).parquet(f"{out}/rows/{spec.tag}")
        found = rules.check_rules(rows, rules.find_rules(rows))
        write_table(found, f"{out}/value_counts/{spec.tag}")
        counts.append((spec.tag, spark.read.schema(found.schema).parquet(f"{out}/value_counts/{spec.tag}")))

    def of_all(report) -> DataFrame:
        return reduce(DataFrame.unionByName, [report(found).select(F.lit(tag).alias("source"), "*") for tag, found in counts])

    write_table(of_all(rules.broken_values), f"{out}/broken_values")
    return of_all(rules.rule_report)


def warehouse_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the merged records into a star schema, load them again after the change feed, and return the facts with their members."""
    out = output_dir or new_work_dir(spark, "warehouse")
    merged = golden_records(spark, data_dir)
    write_table(merged, f"{out}/merged")  # a load reads its records several times
    load_warehouse(spark.read.schema(merged.schema).parquet(f"{out}/merged"), out)
    load_warehouse(incremental_golden_records(spark, data_dir), out)  # a written table already
    return read_warehouse(spark, out)

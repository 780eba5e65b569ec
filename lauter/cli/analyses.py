"""Commands that compute a single result table and print or save it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from lauter.cli.settings import CommandRegistry, Settings
from lauter.history import changes, trends, versions
from lauter.learning import closures, duplicates, positions, surprise, types
from lauter.learning.crossfit import CrossFitModel
from lauter.maps import districts, neighbours, placement, territories, views
from lauter.matching import businesses, masters, names
from lauter.quality import audits, drift, profiles, repairs, sampling
from lauter.queries import get_query_registry
from lauter.reports import census, marts
from lauter.sources.tables import write_table
from lauter.sources.timeline import Timeline, get_latest_snapshot_records

commands = CommandRegistry()


def _load_non_empty_timeline(settings: Settings) -> Timeline:
    return settings.timeline(skip_empty=True)


def _load_active_located_breweries(settings: Settings) -> DataFrame:
    return views.filter_active_located(settings.breweries())


def _load_linked_groups(settings: Settings) -> DataFrame:
    return businesses.linked_groups(settings.records())


def _load_latest_records(settings: Settings) -> DataFrame:
    return get_latest_snapshot_records(settings.bronze())


def _load_labelled_pairs(settings: Settings) -> DataFrame:
    return duplicates.get_latest_verdicts(settings.verdicts())


# A job function followed by one loader for each of its inputs.
Analysis = tuple[Callable[..., DataFrame], *tuple[Callable[[Settings], object], ...]]

REPORTS: dict[str, Analysis] = {
    "crawl_audit": (audits.audit_crawls, Settings.responses),
    "json_schema_profile": (audits.profile_json_fields, Settings.responses),
    "row_count_audit": (audits.reconcile_layers, Settings.timeline),
    "volume_drift_alerts": (drift.volume_drift, Settings.timeline),
    "type_mix_drift": (drift.type_mix, _load_non_empty_timeline),
    "reverted_changes": (changes.count_reverted_changes, Settings.timeline),
    "last_known_values": (versions.fullest_records, Settings.timeline),
    "top_states_history": (trends.top_states_over_time, _load_non_empty_timeline),
    "daily_country_counts": (trends.daily_counts_by_country, _load_non_empty_timeline),
    "type_transitions": (trends.count_type_transitions, Settings.timeline),
    "openings_and_closures": (
        trends.count_openings_and_closures,
        _load_non_empty_timeline,
    ),
    "listing_cohorts": (trends.follow_cohorts, Settings.timeline),
    "duplicate_id_conflicts": (audits.find_id_conflicts, Settings.records),
    "column_profile": (profiles.profile_columns, Settings.records),
    "place_spelling_variants": (profiles.spelling_variants, Settings.records),
    "approx_frequent_cities": (census.frequent_cities, Settings.records),
    "unusual_record_scores": (surprise.surprise_scores, Settings.records),
    "linked_listing_groups": (businesses.linked_groups, Settings.records),
    "type_repairs": (repairs.repair_types, Settings.records),
    "state_from_coordinates": (
        placement.locate_unplaced,
        Settings.records,
        Settings.places,
    ),
    "coordinate_repairs": (
        repairs.repair_coordinates,
        Settings.breweries,
        Settings.places,
    ),
    "city_repairs": (repairs.repair_cities, Settings.breweries),
    "stratified_review_sample": (sampling.sample_for_checking, Settings.breweries),
    "location_type_rollup": (marts.rollup_by_place_and_type, Settings.breweries),
    "type_pivot_by_state": (marts.pivot_types, Settings.breweries),
    "top_cities_per_state": (marts.top_cities, Settings.breweries),
    "ambiguous_state_names": (marts.shared_state_names, Settings.breweries),
    "map_grid_density": (views.grid_density, Settings.breweries),
    "approx_map_extents": (views.state_extents, Settings.breweries),
    "coordinate_outliers": (placement.far_from_their_city, Settings.breweries),
    "estimate_coordinates": (positions.estimate_and_report, Settings.breweries),
    "nearest_active_brewery": (
        neighbours.nearest_neighbours,
        _load_active_located_breweries,
    ),
    "brewery_districts": (districts.find_districts, _load_active_located_breweries),
    "market_territories": (
        territories.divide_into_territories,
        _load_active_located_breweries,
    ),
    "duplicate_listing_pairs": (names.misspelt_twins, Settings.breweries),
    "similar_name_pairs": (names.similar_names, Settings.breweries),
    "master_listings": (masters.with_masters, Settings.breweries),
    "counts_without_duplicates": (masters.count_masters, Settings.breweries),
    "market_concentration": (
        businesses.concentration_by_state,
        Settings.breweries,
        _load_linked_groups,
    ),
}

MODELS: dict[str, Analysis] = {
    "predict_brewery_type": (types.predict_types, _load_latest_records),
    "closure_risk": (
        closures.score_closure_risk,
        Settings.breweries,
        _load_latest_records,
    ),
    "duplicate_match_model": (
        duplicates.score_matches,
        _load_labelled_pairs,
        Settings.breweries,
    ),
}


@commands.taking(
    "source",
    "connections",
    "log-responses",
    "bronze",
    "silver",
    "places",
    "save",
    names=REPORTS,
)
def report(settings: Settings) -> None:
    """Compute a report from the stored layers. Only the inputs it reads are required."""
    job, *loaders = REPORTS[settings.options.name]
    _save_or_show(job(*(loader(settings) for loader in loaders)), settings)


@commands.taking("model", "bronze", "silver", "verdicts", "save", names=MODELS)
def score(settings: Settings) -> None:
    """Score the stored layers with a model, training it first if it does not exist yet."""
    job, *loaders = MODELS[settings.options.name]
    job = partial(job, model=CrossFitModel(settings.spark, settings.folder("model")))
    _save_or_show(job(*(loader(settings) for loader in loaders)), settings)


@commands.taking("bronze", "to", "save")
def distinct(settings: Settings) -> None:
    """Build id sketches for new snapshots and estimate the all-time distinct brewery count."""
    bronze = settings.bronze()
    sketches = census.IdSketches(settings.spark, settings.folder("to"))
    seen_keys = sketches.object_keys()
    sketches.add(
        bronze.records([s for s in bronze.snapshots() if s.object_key not in seen_keys])
    )
    _save_or_show(sketches.estimate(), settings, "approx_distinct_breweries")


@commands.taking("data", "save", names=get_query_registry())
def query(settings: Settings) -> None:
    """Run a named query on a data directory."""
    query_fn = get_query_registry()[settings.options.name]
    _save_or_show(query_fn(settings.spark, settings.folder("data")), settings)


@commands.taking()
def queries(settings: Settings) -> None:
    """List the named queries with their descriptions."""
    for name, query_fn in get_query_registry().items():
        print(f"{name}: {query_fn.__doc__}")


def _save_or_show(
    result_df: DataFrame, settings: Settings, name: str | None = None
) -> None:
    if settings.options.save:
        write_table(
            result_df, f"{settings.options.save}/{name or settings.options.name}"
        )
    else:
        result_df.show(truncate=40)

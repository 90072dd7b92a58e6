"""Registry of all jobs, indexed by topic and by name."""

from __future__ import annotations

from beatledger.models import forecasts, income, outliers, predictions, rates, themes
from beatledger.plans import all_reports
from beatledger.plans.closure import ranking, timelines
from beatledger.plans.drilldown import postal, rows, subtotals
from beatledger.plans.hotspots import places, repeats
from beatledger.plans.income import per_person, zones
from beatledger.plans.ingest import convert, exports, extracts, release
from beatledger.plans.methods import codebook, offences, patterns
from beatledger.plans.quality import audits, refiled, repair, sketches, validation
from beatledger.plans.stations import coverage, districts, nearest, siting
from beatledger.plans.trends import volumes
from beatledger.plans.upkeep import deliveries, reports, restatement, statuses
from beatledger.plans.victims import age_bands, age_distribution
from beatledger.streaming import alerts, counts, intake, totals

TOPICS = {
    "Standard reports": [
        all_reports.run_all_reports,
        age_bands.age_band_counts,
        age_bands.age_band_counts_by_offence,
        age_bands.age_band_counts_udf,
        ranking.closure_rate_rank,
        ranking.closure_rate_rank_sql,
        ranking.closure_rate_ordinal,
        per_person.income_per_person,
        per_person.income_per_person_csv,
        per_person.income_per_person_sorted,
        nearest.nearest_station_stats,
        nearest.nearest_station_stats_csv,
    ],
    "Loading": [
        convert.convert_datasets,
        extracts.land_extracts,
        extracts.extract_header_check,
        extracts.extract_column_types,
        extracts.extract_load,
    ],
    "Upkeep": [
        reports.incident_master_table,
        reports.extract_upsert,
        statuses.case_status_merge,
        statuses.case_status_history,
        deliveries.closure_rate_refresh,
        restatement.restate_reports,
    ],
    "Exports": [
        exports.incidents_by_age_export,
        release.public_release,
        exports.incidents_parquet_export,
        exports.incidents_csv_export,
        exports.case_lines_export,
        exports.zone_profiles_export,
        exports.area_summary_export,
    ],
    "Data quality": [
        validation.incident_validation,
        audits.report_date_audit,
        audits.repeated_report_audit,
        refiled.refiled_report_audit,
        repair.incident_repair,
        audits.stratified_incident_sample,
        per_person.zip_join_audit,
        sketches.approx_distinct_counts,
        sketches.approx_repeat_locations,
    ],
    "Victims": [
        age_bands.age_band_cube,
        age_bands.weapon_closure_by_age_band,
        age_distribution.victim_age_percentiles,
    ],
    "Closure": [
        ranking.yearly_area_lists,
        ranking.closure_rank_movement,
        ranking.closure_rate_adjusted,
        timelines.closure_rate_as_of,
        timelines.time_to_closure,
        timelines.open_case_backlog,
    ],
    "Offences and methods": [
        offences.search_incidents,
        offences.top_offences_per_area,
        codebook.parse_codebook,
        codebook.incidents_with_codes,
        codebook.codes_to_pattern,
        codebook.mo_code_usage,
        patterns.mo_code_pairs,
        patterns.frequent_mo_sets,
        patterns.similar_solved_cases,
    ],
    "Trends": [
        volumes.weapon_share_monthly,
        volumes.weekday_hour_profile,
        volumes.daily_spikes,
    ],
    "Stations": [
        nearest.nearest_stations,
        nearest.nearest_stations_by_measure,
        coverage.area_station_distances,
        coverage.station_radius_counts,
        coverage.station_closure_impact,
        coverage.jurisdiction_mismatch,
        coverage.approx_distance_quantiles,
        siting.station_relocation,
        siting.new_station_sites,
        districts.balanced_station_districts,
    ],
    "Postal zones": [
        zones.zip_crime_rates,
        zones.income_decile_crime,
        zones.station_catchment_income,
    ],
    "Hotspots": [
        places.grid_hotspots,
        places.weapon_hotspot_clusters,
        repeats.near_repeat_incidents,
        repeats.crime_series,
    ],
    "Streams": [
        intake.stream_extract_ingest,
        intake.stream_update_intake,
        counts.stream_age_band_counts,
        counts.stream_area_windows,
        totals.stream_closure_rates,
        totals.stream_nearest_station_stats,
        alerts.stream_quick_closures,
        alerts.stream_location_episodes,
    ],
    "Models": [
        predictions.closure_prediction,
        predictions.offence_from_mo_codes,
        predictions.victim_age_imputation,
        forecasts.monthly_volume_forecast,
        forecasts.hotspot_forecast,
        income.zip_income_estimate,
        themes.mo_themes,
        rates.zip_crime_regression,
        outliers.unusual_incident_scores,
    ],
    "Drill-down: incident rows": [
        rows.period_incidents,
        rows.all_incidents,
        rows.current_and_delivered_incidents,
        rows.incidents_under_source_headers,
        rows.case_register,
        rows.incidents_without_identifiers,
        rows.interpreted_incidents,
        rows.offence_victims,
        rows.incidents_mentioning,
        rows.victims_aged,
        rows.victim_age_groups,
        rows.classified_victims,
        rows.solved_flags,
        rows.report_times,
        rows.undated_reports,
        rows.incident_positions,
        rows.distances_to_own_station,
        rows.deciding_updates,
    ],
    "Drill-down: subtotals": [
        subtotals.query_incidents,
        subtotals.offence_ranks,
        subtotals.offences_by_frequency,
        subtotals.offence_spellings,
        subtotals.offence_closure_rates,
        subtotals.area_names,
        subtotals.area_closure_counts,
        subtotals.area_yearbook,
        subtotals.area_volume_ranks,
        subtotals.busiest_years,
        subtotals.gaps_to_best_area,
        subtotals.area_response_distances,
        subtotals.yearly_update_counts,
    ],
    "Drill-down: postal statistics": [
        postal.household_incomes,
        postal.usable_household_sizes,
        postal.census_income_pairs,
        postal.household_counts,
        postal.zip_codes_as_numbers,
        postal.trimmed_zip_codes,
        postal.zip_directory,
        postal.map_labels,
    ],
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}

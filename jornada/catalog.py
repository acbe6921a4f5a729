"""Registry of batch and streaming jobs, keyed by name."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from jornada.plans.acquisition import api_pages, downloads
from jornada.plans.bulletins import series as bulletin_series
from jornada.plans.enrolments import cleaning as enrolment_cleaning
from jornada.plans.enrolments import demand
from jornada.plans.forecasting import (
    alternatives,
    backtests,
    departments,
    publishing,
    release,
    runs,
    seasonal,
)
from jornada.plans.informality import analysis, sheets
from jornada.plans.informality import views as informality_views
from jornada.plans.lake import csv_loads, documents, inventory, validation
from jornada.plans.microdata import income, labour_rates, national, profiles
from jornada.plans.quality import suites
from jornada.plans.reports import dashboard, metrics
from jornada.plans.reports import views as report_views
from jornada.plans.series import cleaning as series_cleaning
from jornada.plans.series import comparison, features, statistics
from jornada.plans.warehouse import audit, dimensions, facts, incremental, star
from jornada.plans.workflows import integration, rebuild
from jornada.streaming.informality_upsert import InformalityUpsert
from jornada.streaming.lake_alerts import LakeAlerts
from jornada.streaming.latest_indicators import LatestIndicators
from jornada.streaming.model_update import HoltWintersUpdate
from jornada.streaming.monthly_refresh import MonthlyRefresh
from jornada.streaming.survey_load import SurveyLoad

JOBS = {
    job.__name__: job
    for job in (
        api_pages.api_pages_landing,
        downloads.catalog_download_plan,
        downloads.bulletin_backlog,
        inventory.lake_file_inventory,
        inventory.lake_csv_profile,
        validation.lake_validation_report,
        csv_loads.enrolment_csv_files_load,
        csv_loads.survey_csv_files_load,
        documents.bulletin_pdf_decode,
        documents.workbook_decode,
        bulletin_series.bulletin_series_build,
        bulletin_series.bulletin_extraction_log,
        dimensions.calendar_dim_load,
        facts.enrolment_fact_load,
        facts.rates_fact_load,
        facts.survey_fact_load,
        facts.informality_fact_load,
        star.star_schema_load,
        incremental.warehouse_incremental_load,
        audit.warehouse_constraint_audit,
        audit.warehouse_integrity_check,
        series_cleaning.series_clean,
        series_cleaning.rates_range_offenders,
        series_cleaning.series_gap_report,
        features.rates_yoy_change,
        features.rates_lags_and_moving_means,
        features.feature_matrix,
        features.holdout_split,
        statistics.seasonal_profile,
        statistics.rates_describe,
        statistics.rates_correlation,
        statistics.rates_histogram,
        comparison.source_comparison_groups,
        comparison.source_comparison_anova,
        comparison.source_comparison_tukey,
        comparison.external_rate_traffic_light,
        enrolment_cleaning.enrolment_clean,
        demand.top_occupations,
        demand.top_enrolment_lines,
        demand.occupation_year_comparison,
        demand.enrolment_by_level,
        sheets.sheet_header_periods,
        analysis.informality_anova,
        analysis.informality_tukey,
        analysis.informality_boxplot,
        informality_views.informality_latest_year,
        informality_views.informality_city_map,
        informality_views.informality_sex_gap,
        informality_views.informality_trend_view,
        profiles.survey_null_profile,
        profiles.survey_duplicate_profile,
        profiles.survey_coverage_approx,
        income.income_describe,
        income.income_boxplot,
        income.income_anova,
        income.income_quantiles_approx,
        labour_rates.survey_labour_rates,
        labour_rates.survey_informality_moving_quarter,
        national.survey_national_series,
        seasonal.holt_winters_fit,
        seasonal.saved_model_forecast,
        seasonal.forecast_band_comparison,
        alternatives.fourier_trend_forecast,
        alternatives.changepoint_seasonal_forecast,
        alternatives.pooled_next_month_model,
        backtests.forecast_model_selection,
        backtests.forecast_rolling_backtest,
        backtests.forecast_evaluation_view,
        departments.survey_department_forecast,
        publishing.forecast_from_warehouse,
        publishing.forecast_replace_by_model,
        runs.forecast_accuracy,
        release.forecast_release_check,
        suites.series_quality_suite,
        suites.enrolment_quality_suite,
        suites.forecast_quality_suite,
        report_views.panorama_view,
        report_views.history_forecast_view,
        metrics.metrics_report,
        dashboard.warehouse_dashboard_export,
        integration.consolidated_dataset_build,
        integration.forecast_full_run,
        rebuild.end_to_end_rebuild,
    )
}

STREAMS = {
    stream.name: stream
    for stream in (
        MonthlyRefresh,
        SurveyLoad,
        InformalityUpsert,
        LatestIndicators,
        HoltWintersUpdate,
        LakeAlerts,
    )
}


def run_job(
    name: str, spark: SparkSession, data_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job by name, passing ``output_dir`` only if the job accepts it."""
    job = JOBS[name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    return (
        job(spark, data_dir, output_dir, **options)
        if accepts_output_dir
        else job(spark, data_dir, **options)
    )

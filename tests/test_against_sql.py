"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from aulamart.plans import analytics, landing_audit, mart, published, quality, staging, students, usage

M = mart.MART_SQL

CASES = [
    (analytics.use_by_year_subsystem, M + analytics.USE_BY_YEAR_SUBSYSTEM_SQL),
    (analytics.primary_use_by_department, M + analytics.PRIMARY_USE_BY_DEPARTMENT_SQL),
    (analytics.use_by_department_zone, M + analytics.USE_BY_DEPARTMENT_ZONE_SQL),
    (analytics.use_by_context_quintile, M + analytics.USE_BY_CONTEXT_QUINTILE_SQL),
    (analytics.use_by_grade, M + analytics.USE_BY_GRADE_SQL),
    (analytics.use_by_sex, M + analytics.USE_BY_SEX_SQL),
    (analytics.platform_reach_by_year, M + analytics.PLATFORM_REACH_BY_YEAR_SQL),
    (analytics.rollup_year_subsystem_cycle, M + analytics.ROLLUP_YEAR_SUBSYSTEM_CYCLE_SQL),
    (analytics.cube_department_zone_year, M + analytics.CUBE_DEPARTMENT_ZONE_YEAR_SQL),
    (analytics.top_departments_by_crea_days, M + analytics.TOP_DEPARTMENTS_BY_CREA_DAYS_SQL),
    (analytics.platform_correlation, M + analytics.PLATFORM_CORRELATION_SQL),
    (mart.dim_time, M + mart.DIM_TIME_SQL),
    (mart.dim_geography, M + mart.DIM_GEOGRAPHY_SQL),
    (mart.dim_context, M + mart.DIM_CONTEXT_SQL),
    (mart.dim_student, M + mart.DIM_STUDENT_SQL),
    (mart.fact_activity, M + mart.FACT_ACTIVITY_SQL),
    (mart.fact_partitioned_by_year, M + mart.FACT_ACTIVITY_SQL),
    (mart.fact_activity_recode_lookups, M + mart.FACT_ACTIVITY_RECODE_LOOKUPS_SQL),
    (mart.fact_activity_match_all_attributes, M + mart.FACT_ACTIVITY_MATCH_ALL_ATTRIBUTES_SQL),
    (mart.fact_activity_null_safe, M + mart.FACT_ACTIVITY_NULL_SAFE_SQL),
    (mart.fact_activity_corrected, M + mart.FACT_ACTIVITY_CORRECTED_SQL),
    (mart.lookup_student, M + mart.LOOKUP_STUDENT_SQL),
    (mart.lookup_time, M + mart.LOOKUP_TIME_SQL),
    (mart.lookup_geography, M + mart.LOOKUP_GEOGRAPHY_SQL),
    (mart.lookup_context, M + mart.LOOKUP_CONTEXT_SQL),
    (mart.rebuild_mart_job, M + mart.REBUILD_MART_SQL),
    (mart.row_counts, M + mart.ROW_COUNTS_SQL),
    (mart.fact_null_key_audit, M + mart.FACT_NULL_KEY_AUDIT_SQL),
    (mart.fact_inflation_audit, M + mart.FACT_INFLATION_AUDIT_SQL),
    (mart.referential_integrity_check, M + mart.REFERENTIAL_INTEGRITY_CHECK_SQL),
    (mart.orphan_dimension_members, M + mart.ORPHAN_DIMENSION_MEMBERS_SQL),
    (mart.activity_at_stated_grain, M + mart.ACTIVITY_AT_STATED_GRAIN_SQL),
    (published.read_published_mart, M + published.READ_PUBLISHED_MART_SQL),
    (published.student_lifetime_use, M + published.STUDENT_LIFETIME_USE_SQL),
    (students.student_placement_history, students.STUDENT_PLACEMENT_HISTORY_SQL),
    (students.fact_activity_student_history, students.FACT_ACTIVITY_STUDENT_HISTORY_SQL),
    (staging.project_columns, staging.PROJECT_COLUMNS_SQL),
    (staging.cast_year, staging.CAST_YEAR_SQL),
    (staging.cast_measures, staging.CAST_MEASURES_SQL),
    (staging.recode_sentinels, staging.RECODE_SENTINELS_SQL),
    (staging.typed_staging_view, staging.TYPED_STAGING_SQL),
    (staging.distinct_members, staging.DISTINCT_MEMBERS_SQL),
    (staging.sorted_members, staging.SORTED_MEMBERS_SQL),
    (staging.surrogate_keys, staging.SURROGATE_KEYS_SQL),
    (quality.raw_column_profile, quality.RAW_COLUMN_PROFILE_SQL),
    (quality.sentinel_value_census, quality.SENTINEL_VALUE_CENSUS_SQL),
    (quality.duplicate_raw_rows, quality.DUPLICATE_RAW_ROWS_SQL),
    (quality.conflicting_student_sex, quality.CONFLICTING_STUDENT_SEX_SQL),
    (quality.top_student_ids_by_rows, quality.TOP_STUDENT_IDS_BY_ROWS_SQL),
    (quality.students_per_year, quality.STUDENTS_PER_YEAR_SQL),
    (usage.crea_days_histogram, usage.CREA_DAYS_HISTOGRAM_SQL),
    (usage.not_applicable_share, usage.NOT_APPLICABLE_SHARE_SQL),
    (usage.student_rank_within_grade, usage.STUDENT_RANK_WITHIN_GRADE_SQL),
    (usage.year_over_year_change, usage.YEAR_OVER_YEAR_CHANGE_SQL),
    (usage.student_retention, usage.STUDENT_RETENTION_SQL),
    (usage.inactive_students, usage.INACTIVE_STUDENTS_SQL),
    (usage.platform_overlap, usage.PLATFORM_OVERLAP_SQL),
    (landing_audit.csv_landing_scan, landing_audit.CSV_LANDING_SCAN_SQL),
    (landing_audit.landing_file_audit, landing_audit.LANDING_FILE_AUDIT_SQL),
    (landing_audit.late_file_arrivals, landing_audit.LATE_FILE_ARRIVALS_SQL),
]


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}"))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    def connect(folder):
        con = duckdb.connect()
        con.sql("SET TimeZone='UTC'")
        for t in ("actividad_estudiantes", "landing_archivos", "landing_lineas"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        return con

    return connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_matches_sql(spark, duck, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    df = query(spark, tables_dir)
    expected = duck(tables_dir).sql(sql)
    assert list(df.columns) == list(expected.columns)
    assert _rows(df.collect()) == _rows(expected.fetchall())

"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant computes what the job of the same name returns, over the input
tables registered as views under their table names. The tests run both and
compare; nothing in the library depends on these.
"""

from lakelens.plans.lake import (COLUMN_COMPLETENESS_SQL, DATASET_ROW_COUNTS_SQL,
                                 DETECT_INTEGERS_SQL, DETECT_REALS_SQL, FREQUENT_VALUES_SQL,
                                 HEADER_KEYS_SQL, LAKE_CATALOG_SQL, RAGGED_LINES_SQL)
from lakelens.plans.profiling import PENDING_DATASETS_SQL
from lakelens.plans.requests import (CATEGORY_COUNTS_BY_AREA_SEASON_SQL,
                                     CATEGORY_COUNTS_BY_AREA_SQL,
                                     COMPLAINT_TOP5_PER_BOROUGH_SQL,
                                     PARSE_SERVICE_REQUESTS_SQL, RANK_CATEGORIES_SQL,
                                     REQUEST_CALENDAR_SQL, REQUEST_SEASONS_SQL,
                                     SEASONAL_COMPLAINT_REPORT_SQL)
from lakelens.plans.semantic import (DETECT_AREA_OF_STUDY_SQL, DETECT_BOROUGH_SQL,
                                     DETECT_CITY_AGENCY_SQL, DETECT_COLLEGE_SQL,
                                     DETECT_PHONE_SQL, DETECT_ZIP_SQL, LOAD_GAZETTEER_SQL,
                                     LOAD_NAME_LIST_SQL, LOAD_VOCABULARY_SQL, MATCH_EXACT_SQL,
                                     MISSING_VALUES_SQL)

REFERENCE_SQL = {
    "lake_catalog": LAKE_CATALOG_SQL,
    "dataset_row_counts": DATASET_ROW_COUNTS_SQL,
    "column_completeness": COLUMN_COMPLETENESS_SQL,
    "frequent_values": FREQUENT_VALUES_SQL,
    "ragged_lines": RAGGED_LINES_SQL,
    "pending_datasets": PENDING_DATASETS_SQL,
    "category_counts_by_area": CATEGORY_COUNTS_BY_AREA_SQL,
    "category_counts_by_area_season": CATEGORY_COUNTS_BY_AREA_SEASON_SQL,
    "rank_categories": RANK_CATEGORIES_SQL,
    "request_seasons": REQUEST_SEASONS_SQL,
    "load_vocabulary": LOAD_VOCABULARY_SQL,
    "load_gazetteer": LOAD_GAZETTEER_SQL,
    "load_name_list": LOAD_NAME_LIST_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "detect_integers": DETECT_INTEGERS_SQL,
    "detect_reals": DETECT_REALS_SQL,
    "header_keys": HEADER_KEYS_SQL,
    "parse_service_requests": PARSE_SERVICE_REQUESTS_SQL,
    "request_calendar": REQUEST_CALENDAR_SQL,
    "seasonal_complaint_report": SEASONAL_COMPLAINT_REPORT_SQL,
    "complaint_top5_per_borough": COMPLAINT_TOP5_PER_BOROUGH_SQL,
    "match_exact": MATCH_EXACT_SQL,
    "detect_borough": DETECT_BOROUGH_SQL,
    "detect_area_of_study": DETECT_AREA_OF_STUDY_SQL,
    "detect_city_agency": DETECT_CITY_AGENCY_SQL,
    "detect_zip": DETECT_ZIP_SQL,
    "detect_phone": DETECT_PHONE_SQL,
    "detect_college": DETECT_COLLEGE_SQL,
}

"""The application feed's schema and the column groups the jobs use.

This is the one module that knows loan column names; operators take column
names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# Columns of the delivered application feed, in file order, with their types.
FEED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("sk_id_curr", _L), ("target", _I), ("name_contract_type", _S),
    ("code_gender", _S), ("flag_own_car", _S), ("flag_own_realty", _S),
    ("cnt_children", _I), ("amt_income_total", _D), ("amt_credit", _D),
    ("name_income_type", _S), ("name_education_type", _S),
    ("name_family_status", _S), ("name_housing_type", _S),
    ("region_population_relative", _D), ("days_birth", _D),
    ("days_employed", _D), ("days_registration", _D), ("days_id_publish", _D),
    ("flag_mobil", _I), ("flag_emp_phone", _I), ("flag_work_phone", _I),
    ("flag_cont_mobile", _I), ("flag_phone", _I), ("flag_email", _I),
    ("region_rating_client", _I), ("region_rating_client_w_city", _I),
    ("weekday_appr_process_start", _S), ("hour_appr_process_start", _I),
    ("reg_region_not_live_region", _I), ("reg_region_not_work_region", _I),
    ("live_region_not_work_region", _I), ("reg_city_not_live_city", _I),
    ("reg_city_not_work_city", _I), ("live_city_not_work_city", _I),
    ("organization_type", _S), ("obs_30_cnt_social_circle", _D),
    ("def_30_cnt_social_circle", _D), ("obs_60_cnt_social_circle", _D),
    ("def_60_cnt_social_circle", _D), ("days_last_phone_change", _D),
] + [(f"flag_document_{i}", _I) for i in range(2, 22)] + [
    ("received_at", T.TimestampType()),
]

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])

ID, LABEL, ARRIVAL = "sk_id_curr", "target", "received_at"

# The fifteen model features, in the order the prepared files carry them.
FEATURES = [
    "amt_income_total", "name_education_type", "amt_credit",
    "name_housing_type", "name_family_status", "name_income_type",
    "name_contract_type", "region_population_relative", "days_birth",
    "days_employed", "days_registration", "days_id_publish",
    "weekday_appr_process_start", "hour_appr_process_start",
    "organization_type",
]

# Text features are filled with their mode and label-encoded; the rest are
# filled with their median.
TEXT_FEATURES = [
    "name_education_type", "name_housing_type", "name_family_status",
    "name_income_type", "name_contract_type", "weekday_appr_process_start",
    "organization_type",
]
NUMERIC_FEATURES = [
    "amt_income_total", "amt_credit", "region_population_relative",
    "days_birth", "days_employed", "days_registration", "days_id_publish",
    "hour_appr_process_start",
]

# Integer columns that hold categories rather than amounts.
CODED_INT_COLUMNS = [
    "cnt_children", "region_rating_client", "region_rating_client_w_city",
    "hour_appr_process_start",
]

DOCUMENT_FLAGS = [f"flag_document_{i}" for i in range(2, 22)]
CONTACT_FLAGS = [
    "flag_mobil", "flag_emp_phone", "flag_work_phone", "flag_cont_mobile",
    "flag_phone", "flag_email",
]

# The seven weekday names a valid application carries, exactly as stored.
WEEKDAYS = ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY",
            "SATURDAY", "SUNDAY"]

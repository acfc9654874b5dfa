"""Declared schemas of the analysis inputs.

Every job reads its inputs with one of these schemas instead of inferring types, so
a type drift in a delivery fails loudly at read time rather than deep in a job.
Timestamps are naive wall-clock times (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(), "STRING": StringType(),
    "DATE": DateType(), "TIMESTAMP_NTZ": TimestampNTZType(), "BOOLEAN": BooleanType(),
}

_DDL = {
    # Ticket sales
    "ticket_orders": (
        "order_id BIGINT, user_id STRING, created_dt_msk DATE, created_ts_msk TIMESTAMP_NTZ, "
        "event_id BIGINT, cinema_circuit STRING, age_limit INT, currency_code STRING, "
        "device_type_canonical STRING, revenue DOUBLE, service_name STRING, tickets_count INT, "
        "total DOUBLE, days_since_prev DOUBLE, loaded_at TIMESTAMP_NTZ"
    ),
    "shows": (
        "event_id BIGINT, event_name STRING, event_type_description STRING, event_type_main STRING, "
        "organizers STRING, region_name STRING, city_name STRING, venue_id BIGINT, venue_name STRING, "
        "venue_address STRING, city_id BIGINT"
    ),
    "fx_rates": "data DATE, nominal INT, curs DOUBLE, cdx STRING",
    # App A/B test
    "app_sessions": (
        "user_id STRING, session_id STRING, session_date DATE, session_start_ts TIMESTAMP_NTZ, "
        "install_date DATE, session_number INT, registration_flag INT, page_counter INT, "
        "region STRING, device STRING, test_group STRING"
    ),
    # Game catalogue (sales and user score arrive as text)
    "games": (
        "name STRING, platform STRING, year_of_release DOUBLE, genre STRING, na_sales DOUBLE, "
        "eu_sales STRING, jp_sales STRING, other_sales DOUBLE, critic_score DOUBLE, "
        "user_score STRING, rating STRING"
    ),
    # Food venues
    "venues": (
        "id STRING, name STRING, category STRING, address STRING, district STRING, hours STRING, "
        "rating DOUBLE, chain BIGINT, seats DOUBLE"
    ),
    "venue_prices": "id STRING, price STRING, avg_bill STRING",
    # Reader activity
    "reader_hours": "rec_no BIGINT, puid BIGINT, city STRING, hours DOUBLE",
    # Startup funding
    "company_rounds": (
        "company_id BIGINT, name STRING, category_code STRING, status STRING, founded_at DATE, "
        "closed_at DATE, domain STRING, network_username STRING, country_code STRING, "
        "investment_rounds INT, funding_rounds INT, funding_total DOUBLE, milestones INT, "
        "funding_round_id BIGINT, round_company_id BIGINT, funded_at DATE, "
        "funding_round_type STRING, raised_amount DOUBLE, pre_money_valuation DOUBLE, "
        "participants INT, is_first_round INT, is_last_round INT"
    ),
    "acquisitions": (
        "id BIGINT, acquiring_company_id BIGINT, acquired_company_id BIGINT, term_code STRING, "
        "price_amount DOUBLE, acquired_at DATE"
    ),
    "people": "id BIGINT, first_name STRING, last_name STRING, company_id BIGINT, network_username STRING",
    "education": "id BIGINT, person_id BIGINT, instituition STRING, graduated_at DATE",
    "degrees": "id BIGINT, object_id STRING, degree_type STRING, subject STRING",
    "fund": (
        "id BIGINT, name STRING, category_code STRING, founded_at DATE, domain STRING, "
        "network_username STRING, country_code STRING, investment_rounds INT, "
        "invested_companies INT, milestones INT"
    ),
    "investment": (
        "id BIGINT, funding_round_id BIGINT, company_id BIGINT, funding_round_type STRING, fund_id BIGINT"
    ),
}



def _struct(columns: str) -> StructType:
    # "name TYPE, name TYPE, ..." with flat types only.
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}

# The twelve source tables of the six analyses, in the order reports list them.
SOURCE_TABLES = [
    "ticket_orders", "shows", "fx_rates", "app_sessions", "games", "venues", "venue_prices",
    "reader_hours", "company_rounds", "acquisitions", "people", "education",
]

# Column groups of the pre-joined company-and-round table.
COMPANY_COLUMNS = [
    "company_id", "name", "category_code", "status", "founded_at", "closed_at", "domain",
    "network_username", "country_code", "investment_rounds", "funding_rounds", "funding_total",
    "milestones",
]
ROUND_COLUMNS = [
    "funding_round_id", "round_company_id", "funded_at", "funding_round_type", "raised_amount",
    "pre_money_valuation", "participants", "is_first_round", "is_last_round",
]


def schema_of(name: str) -> StructType:
    return SCHEMAS[name]

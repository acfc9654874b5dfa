"""Every query that SQL can state exactly, compared with DuckDB over the same tables.

Runs on the small copy of the tables with nulls, repeated rows and repeated keys, and
on the 0.01 scale tables for the ticket and A/B-test jobs.
"""

import pytest

from oracle import assert_same
from quarry.plans import (
    ab_test, catalog, games, listings, players, readers, salon, shop, startups, talks, tickets, venues,
)

CASES = [
    (catalog, "table_null_profile"), (catalog, "table_key_audit"),
    (tickets, "ticket_orders_clean"), (tickets, "season_segment_share"), (tickets, "season_type_pivot"),
    (tickets, "ticket_price_season_change"), (tickets, "autumn_daily_kpis"), (tickets, "autumn_day_type_kpis"),
    (tickets, "autumn_region_shares"), (tickets, "autumn_partner_shares"), (tickets, "order_revenue_boxplot"),
    (tickets, "order_value_describe"), (tickets, "rates_in_order_span"), (tickets, "order_revenue_rub"),
    (tickets, "order_revenue_trim"), (tickets, "order_copy_counts"), (tickets, "orders_with_shows"),
    (tickets, "order_gap_days"),
    (ab_test, "app_sessions_load"), (ab_test, "history_daily_users"), (ab_test, "history_page_depth"),
    (ab_test, "history_good_session_rate"), (ab_test, "heaviest_user_sessions"),
    (ab_test, "first_day_arm_balance"), (ab_test, "arm_overlap_users"), (ab_test, "arm_covariate_balance"),
    (ab_test, "good_session_lift"), (ab_test, "session_number_check"), (ab_test, "daily_sessions_by_arm"),
    (ab_test, "session_log_edges"),
    (games, "games_clean"), (games, "games_null_profile"), (games, "games_distinct_values"),
    (games, "games_copy_count"), (games, "games_row_attrition"), (games, "games_sales_impute"),
    (games, "games_score_bands"), (games, "games_top_platforms"), (games, "games_schema_profile"),
    (readers, "reader_hours_dedup"), (readers, "reader_hours_describe"), (readers, "reader_hours_density"),
    (startups, "company_round_split"), (startups, "funding_rounds_extract"), (startups, "funded_company_base"),
    (startups, "rounds_by_year"), (startups, "education_coverage_by_size"),
    (startups, "education_coverage_share"), (startups, "person_key_overlap"),
    (startups, "acquired_company_overlap"), (startups, "token_price_acquisitions"),
    (startups, "token_sale_funding_fences"), (startups, "category_funding_spread"),
    (startups, "rounds_by_status"), (startups, "funding_rounds_mix"), (startups, "funding_quantiles"),
    (startups, "company_key_overlap"),
    (venues, "venues_clean"), (venues, "venue_bill_midpoints"), (venues, "venue_case_duplicates"),
    (venues, "venue_category_mix"), (venues, "venue_chain_share"), (venues, "venue_seats_by_category"),
    (venues, "venue_seat_histogram"), (venues, "venue_seat_boxplot"), (venues, "venue_district_rating"),
    (venues, "venue_round_the_clock_share"), (venues, "venue_top_names"), (venues, "venue_top_name_categories"),
    (venues, "venue_bill_by_district"), (venues, "venue_coffee_price_matrix"),
    (tickets, "ticket_buyer_profiles"), (ab_test, "app_retention_cohorts"),
    (startups, "funding_outlier_companies"), (startups, "company_role_overlap"),
    (shop, "shop_sales_trend"), (shop, "delivery_customer_base"), (players, "payer_share_by_race"),
    (players, "game_item_popularity"), (listings, "listing_days_on_market"), (talks, "talk_topic_popularity"),
    (salon, "salon_cost_structure"), (tickets, "ticket_demand_shift"), (startups, "staff_education_table"),
    (startups, "acquisition_price_by_rounds"), (startups, "company_ultimate_owners"), (venues, "venue_niche_gaps"),
    (shop, "delivery_cohort_value"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, module, name):
    base = f"{data_root}/odd"
    assert_same(getattr(module, name)(spark, base), base, getattr(module, name.upper() + "_SQL"))


SCALE_CASES = [(tickets, "ticket_orders_clean"), (tickets, "autumn_region_shares"),
               (ab_test, "session_number_check"), (startups, "category_funding_spread"),
               (venues, "venue_top_names")]


@pytest.mark.parametrize("module,name", SCALE_CASES, ids=[n for _, n in SCALE_CASES])
def test_matches_sql_at_scale(spark, data_root, module, name):
    base = f"{data_root}/sf0.01"
    assert_same(getattr(module, name)(spark, base), base, getattr(module, name.upper() + "_SQL"))

"""Declared schemas of the input tables (DDL), so no job depends on inference."""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "ratings": "user_id BIGINT, item_id BIGINT, rating DOUBLE, epoch_s BIGINT",
    "titles": "item_id BIGINT, title STRING, release_date STRING",
    "incidents": (
        "incident_id BIGINT, dates TIMESTAMP_NTZ, category STRING, descript STRING, "
        "day_of_week STRING, pd_district STRING, resolution STRING, address STRING, "
        "x DOUBLE, y DOUBLE"
    ),
    "turnstiles": (
        "unit STRING, station STRING, datetime TIMESTAMP_NTZ, daten STRING, timen STRING, "
        "hour INT, day_week INT, weekday INT, entries_hourly DOUBLE, exits_hourly DOUBLE, "
        "conds STRING, fog INT, rain INT, precipi DOUBLE, pressurei DOUBLE, tempi DOUBLE, "
        "wspdi DOUBLE, meanprecipi DOUBLE, meanpressurei DOUBLE, meantempi DOUBLE, "
        "meanwspdi DOUBLE, latitude DOUBLE, longitude DOUBLE, weather_lat DOUBLE, "
        "weather_lon DOUBLE"
    ),
    "prices": (
        "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
        "volume BIGINT, adj_close DOUBLE"
    ),
    "bank_customers": (
        "row_number BIGINT, customer_id BIGINT, surname STRING, credit_score INT, "
        "geography STRING, gender STRING, age INT, tenure INT, balance DOUBLE, "
        "num_of_products INT, has_cr_card INT, is_active_member INT, "
        "estimated_salary DOUBLE, exited INT"
    ),
    "compensation": (
        "name STRING, loaded_at TIMESTAMP_NTZ, email_address STRING, poi BOOLEAN, "
        "salary DOUBLE, bonus DOUBLE, long_term_incentive DOUBLE, deferred_income DOUBLE, "
        "deferral_payments DOUBLE, loan_advances DOUBLE, other DOUBLE, expenses DOUBLE, "
        "director_fees DOUBLE, total_payments DOUBLE, exercised_stock_options DOUBLE, "
        "restricted_stock DOUBLE, restricted_stock_deferred DOUBLE, total_stock_value DOUBLE, "
        "to_messages DOUBLE, from_messages DOUBLE, from_poi_to_this_person DOUBLE, "
        "from_this_person_to_poi DOUBLE, shared_receipt_with_poi DOUBLE"
    ),
    "team_seasons": (
        "year_id INT, lg_id STRING, team_id STRING, franch_id STRING, div_id STRING, "
        "g INT, w INT, l INT, div_win STRING, wc_win STRING, r INT, ab INT, h INT, "
        "doubles INT, triples INT, hr INT, bb INT, so INT, sb INT, cs INT, hbp INT, sf INT, "
        "ra INT, er INT, era DOUBLE, cg INT, sho INT, sv INT, ha INT, hra INT, bba INT, "
        "soa INT, e INT, dp INT, name STRING"
    ),
    "player_seasons": (
        "player_id STRING, year_id INT, stint INT, team_id STRING, lg_id STRING, pos STRING, "
        "g INT, ab INT, r INT, h INT, doubles INT, triples INT, hr INT, rbi INT, sb INT, "
        "cs INT, bb INT, so INT, ibb INT, hbp INT, sh INT, sf INT, gidp INT, salary BIGINT"
    ),
    "players": (
        "player_id STRING, name_first STRING, name_last STRING, birth_year INT, "
        "debut STRING, final_game STRING, bats STRING, throws STRING"
    ),
    "reviews": "review_id BIGINT, label STRING, text STRING",
    "messages": "msg_id BIGINT, ts TIMESTAMP, payload STRING",
}

# The nineteen amount columns of the compensation table, in table order.
COMPENSATION_AMOUNTS = [
    "salary", "bonus", "long_term_incentive", "deferred_income", "deferral_payments",
    "loan_advances", "other", "expenses", "director_fees", "total_payments",
    "exercised_stock_options", "restricted_stock", "restricted_stock_deferred",
    "total_stock_value", "to_messages", "from_messages", "from_poi_to_this_person",
    "from_this_person_to_poi", "shared_receipt_with_poi",
]


def schema(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])

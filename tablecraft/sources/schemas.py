"""Schemas of the raw tables. All columns are nullable, and string values may be malformed."""

SCHEMAS = {
    "bike_trips": """
        ride_id bigint, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz,
        start_station_name string, start_station_id string,
        end_station_name string, end_station_id string,
        start_lat double, start_lng double, end_lat double, end_lng double, member_casual string
    """,
    "shots": """
        shot_id bigint, season int, is_playoff_game int, game_no bigint,
        team string, home_team_code string, away_team_code string, is_home_team double,
        goalie_id_for_shot double, goalie_name_for_shot string,
        goal int, shot_was_on_goal double, game_seconds int, shot_on_empty_net int
    """,
    "team_games": """
        row_id bigint, game_code bigint, season int, playoff_game int, game_date int,
        team string, team_name string, opposing_team string, home_or_away string,
        situation string, ice_time double, goals_for double, goals_against double,
        penalties_for double, penalties_against double,
        shots_on_goal_for double, shots_on_goal_against double,
        x_goals_for double, x_goals_against double, hits_for double, hits_against double,
        corsi_percentage double, x_goals_percentage double
    """,
    "feed_responses": """
        response_id bigint, feed string, request_key string, fetched_at timestamp_ntz,
        status_code int, body string
    """,
    "outbreak_days": """
        location_name string, report_date timestamp_ntz, sheet string, continent string,
        population double, total_cases double, new_cases double,
        total_deaths string, new_deaths string, new_vaccinations string
    """,
    "property_sales": """
        unique_id bigint, parcel_id string, land_use string, property_address string,
        sale_date timestamp_ntz, sale_price double, legal_reference string, sold_as_vacant string,
        owner_name string, owner_address string, acreage double, tax_district string,
        land_value double, building_value double, total_value double, year_built int, bedrooms int
    """,
    "crime_reports": """
        file_number string, date_of_report string, crime_date_time string, crime string,
        reporting_area double, neighborhood string, location_text string
    """,
    "crime_incidents": """
        incident_number string, file_year int, offense_code int, offense_group string,
        district string, reporting_area string, shooting string, occurred_at timestamp_ntz,
        ucr_part string, street string, lat double, lng double, location_text string
    """,
    "bond_quotes": """
        quote_id bigint, source_file string, risk_sec_code string,
        close_date string, mturty_date string, next_inc_date string, dated_date string,
        prev_inc_date string, last_inc_date string, next_refix_date string,
        is_callable string, is_putable string, issuer string, sector string, rating string,
        coupon double, pay_frequency int, prc double, base_level double
    """,
    "housing_blocks": """
        block_id bigint, longitude double, latitude double, housing_median_age double,
        total_rooms double, total_bedrooms double, population double, households double,
        median_income double, median_house_value double, ocean_proximity string
    """,
    "car_listings": """
        listing_id bigint, model_year int, make string, model_name string, used_new string,
        price string, mileage double, consumer_rating double, consumer_reviews int,
        seller_type string, deal_type string, exterior_color string, interior_color string,
        drivetrain string, fuel_type string, transmission string,
        seller_name string, seller_state string, zipcode string,
        min_mpg int, max_mpg int, engine_text string, stock_no string
    """,
    "passengers": """
        passenger_id string, source_file string, home_planet string, cryo_sleep boolean,
        cabin string, destination string, age double, vip boolean,
        room_service double, food_court double, shopping_mall double, spa double, vr_deck double,
        full_name string, transported boolean
    """,
}

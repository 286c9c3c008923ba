SELECT * REPLACE (
    TRY_CAST(regexp_extract(total_deaths, '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT) AS total_deaths,
    TRY_CAST(regexp_extract(new_deaths, '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT) AS new_deaths,
    TRY_CAST(regexp_extract(new_vaccinations, '^(-?\d{1,15})(\.\d+)?$', 1) AS BIGINT)
        AS new_vaccinations
)
FROM outbreak_days

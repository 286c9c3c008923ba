-- uses: counted_days
SELECT location_name, report_date, population, total_cases, total_deaths,
    100 * total_deaths / nullif(total_cases, 0) AS death_pct
FROM counted_days
WHERE sheet = 'deaths' AND location_name ILIKE '%states%'

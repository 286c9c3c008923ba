-- uses: comparable_reports
SELECT 'country' AS area_kind, location_name, population,
    max(total_deaths) AS highest_death_count,
    max(100 * total_deaths / nullif(population, 0)) AS pct_population_dead
FROM comparable_reports
WHERE continent IS NOT NULL
GROUP BY location_name, population
UNION ALL
SELECT 'region', location_name, max(population), max(total_deaths),
    max(100 * total_deaths / nullif(population, 0))
FROM comparable_reports
WHERE continent IS NULL
GROUP BY location_name

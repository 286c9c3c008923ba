-- uses: comparable_reports
SELECT location_name, population,
    max(total_cases) AS highest_infection_count,
    max(100 * total_cases / nullif(population, 0)) AS pct_population_infected
FROM comparable_reports
GROUP BY location_name, population

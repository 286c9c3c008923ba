-- uses: vaccinated_days
SELECT *, total_doses / nullif(population, 0) AS doses_per_person
FROM (
    SELECT location_name, count(*) AS pair_count, max(report_date) AS last_report_date,
        max(if(isnan(population), NULL, population)) AS population,
        sum(new_vaccinations)::BIGINT AS total_doses
    FROM vaccinated_days
    GROUP BY location_name
)

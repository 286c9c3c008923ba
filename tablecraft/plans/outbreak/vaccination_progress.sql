-- uses: vaccinated_days
SELECT *,
    sum(new_vaccinations) OVER (PARTITION BY location_name ORDER BY report_date)::BIGINT
        AS rolling_total_vax,
    rolling_total_vax / nullif(population, 0) AS total_vax_pct
FROM vaccinated_days
QUALIFY rolling_total_vax IS NOT NULL

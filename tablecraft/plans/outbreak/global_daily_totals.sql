-- uses: comparable_reports
SELECT report_date, sum(new_cases) AS total_cases, sum(new_deaths)::BIGINT AS total_deaths,
    100 * sum(new_deaths) / nullif(sum(new_cases), 0) AS death_pct
FROM comparable_reports
WHERE continent IS NOT NULL AND new_cases IS NOT NULL AND new_deaths IS NOT NULL
GROUP BY report_date

-- uses: counted_days
SELECT d.continent, d.location_name, d.report_date, d.population, v.new_vaccinations
FROM counted_days d
JOIN counted_days v USING (location_name, report_date)
WHERE d.sheet = 'deaths' AND d.continent IS NOT NULL AND v.sheet = 'vaccinations'

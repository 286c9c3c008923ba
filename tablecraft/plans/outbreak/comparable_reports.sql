-- uses: counted_days
SELECT * REPLACE (
    if(isnan(population), NULL, population) AS population,
    if(isnan(total_cases), NULL, total_cases) AS total_cases,
    if(isnan(new_cases), NULL, new_cases) AS new_cases
)
FROM counted_days
WHERE sheet = 'deaths'

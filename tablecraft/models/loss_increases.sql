WITH rises AS (
    SELECT shuffled.shuffled_input, own.loss AS own_loss, shuffled.loss - own.loss AS rise
    FROM scored_copies AS shuffled
    JOIN scored_copies AS own ON own.id = shuffled.id AND own.shuffled_input IS NULL
    WHERE shuffled.shuffled_input IS NOT NULL
)
SELECT shuffled_input, count(rise) AS row_count, avg(own_loss) AS base_loss,
    avg(rise) AS loss_increase, stddev_samp(rise) / sqrt(count(rise)) AS standard_error,
    row_number() OVER (ORDER BY avg(rise) DESC, shuffled_input) AS importance_rank
FROM rises
GROUP BY shuffled_input

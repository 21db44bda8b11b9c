-- uses: readings
WITH arrivals AS (
    SELECT
        *,
        coalesce(ingested_at, TIMESTAMP '-infinity') AS arrival,
        round(avg(temperature_c) OVER (
            PARTITION BY city ORDER BY observed_at ROWS 2 PRECEDING
        ), 2) AS final_avg_c
    FROM readings
)
SELECT
    this.city,
    this.observed_at,
    this.ingested_at,
    round(list_avg([
        entry.value FOR entry IN arg_max({'value': known.temperature_c}, known.observed_at, 3)
    ]), 2) AS known_avg_c,
    this.final_avg_c,
    known_avg_c IS DISTINCT FROM this.final_avg_c AS differs
FROM arrivals AS this JOIN arrivals AS known
    ON known.city = this.city
    AND known.observed_at <= this.observed_at
    AND known.arrival <= this.arrival
GROUP BY this.city, this.observed_at, this.ingested_at, this.final_avg_c

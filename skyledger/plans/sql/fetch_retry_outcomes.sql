-- uses: validate_responses
WITH fetches AS (
    SELECT
        first(city ORDER BY attempt, response_id) AS city,
        first(received_at ORDER BY attempt, response_id)::DATE AS fetch_date,
        first(verdict ORDER BY attempt, response_id) = 'ok' AS first_ok,
        bool_or(verdict = 'ok') AS any_ok,
        count(*) AS responses,
        count(*) - count(http_status) AS timeouts
    FROM api_responses JOIN validate_responses USING (response_id, city)
    GROUP BY fetch_id
)
SELECT
    city,
    fetch_date,
    count(*) AS fetches,
    sum(responses)::BIGINT AS responses,
    count(*) FILTER (first_ok) AS first_try,
    count(*) FILTER (any_ok AND NOT first_ok) AS recovered,
    count(*) FILTER (NOT any_ok) AS lost,
    sum(timeouts)::BIGINT AS timeouts
FROM fetches
GROUP BY city, fetch_date

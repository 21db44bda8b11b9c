-- Every pair of cities within half a degree of latitude, which covers all within 55 km.
SELECT a.city, b.city AS other, round(2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
)))) AS metres
FROM locations AS a JOIN locations AS b ON b.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5

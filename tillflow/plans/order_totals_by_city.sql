-- Order amounts per state and city, for databases that print doubles in full and round decimals
-- half away from zero, such as MySQL and PostgreSQL. A price is rounded once, as it prints.
-- A price from 1E16 on has no cents and fits no decimal, so such amounts are summed as doubles.
SELECT state, city,
       COALESCE(SUM(ROUND(amount, 0)) + SUM(vast), SUM(ROUND(amount, 0)), SUM(vast))
           AS commandes_totales,
       COALESCE(SUM(amount) + SUM(vast), SUM(amount), SUM(vast)) AS unrounded_total
FROM (
    SELECT RTRIM(state) AS state, RTRIM(city) AS city,
           CASE WHEN ABS(totalprice) < 1E16
                THEN numunit * CAST(CAST(totalprice AS CHAR(32)) AS DECIMAL(19, 2))
           END AS amount,
           CASE WHEN ABS(totalprice) >= 1E16 AND totalprice - totalprice = 0
                THEN numunit * totalprice
           END AS vast
    FROM orders
) amounts
GROUP BY state, city

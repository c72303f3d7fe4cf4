WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n
    FROM bar_facts WHERE atr14 IS NOT NULL
),
moves AS (
    SELECT b.ticker, b.trade_date, b.n, b.tr, b.high - p.high AS rise, p.low - b.low AS fall,
           if(rise > fall AND rise > 0, rise, 0) AS plus_dm,
           if(fall > rise AND fall > 0, fall, 0) AS minus_dm
    FROM numbered b LEFT JOIN numbered p ON p.ticker = b.ticker AND p.n = b.n - 1
),
indicators AS (
    SELECT b.ticker, b.trade_date, b.n, b.plus_dm, b.minus_dm,
           if(avg(w.tr) > 0, 100 * avg(w.plus_dm) / avg(w.tr), 0) AS plus_di,
           if(avg(w.tr) > 0, 100 * avg(w.minus_dm) / avg(w.tr), 0) AS minus_di
    FROM moves b JOIN moves w ON w.ticker = b.ticker AND b.n - w.n BETWEEN 0 AND 13
    GROUP BY ALL
),
spreads AS (
    SELECT *,
           if(plus_di + minus_di > 0, 100 * abs(plus_di - minus_di) / (plus_di + minus_di), 0) AS dx
    FROM indicators
)
SELECT b.ticker, b.trade_date, b.plus_dm, b.minus_dm, b.plus_di, b.minus_di, b.dx,
       round(avg(w.dx) + 1e-9, 2) AS adx14
FROM spreads b JOIN spreads w ON w.ticker = b.ticker AND b.n - w.n BETWEEN 0 AND 13
GROUP BY ALL

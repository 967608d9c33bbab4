SELECT *, if(revenue > 0, profit::DOUBLE / revenue * 100, 0) AS margin
FROM (
    SELECT
        ['store', 'city', 'county', 'total'][1 + grouping(county) + grouping(city) + grouping(store)] AS grain,
        county, city, store, count(*) AS line_count,
        coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(profit), 0)::DECIMAL(20, 2) AS profit,
        coalesce(sum(liters), 0)::DECIMAL(20, 2) AS liters
    FROM ${reported_facts}
    GROUP BY ROLLUP (county, city, store)
)

SELECT
    county,
    year_quarter,
    sum(if(dayname(sale_date) = 'Monday', liters, 0))::DECIMAL(20, 2) AS monday,
    sum(if(dayname(sale_date) = 'Tuesday', liters, 0))::DECIMAL(20, 2) AS tuesday,
    sum(if(dayname(sale_date) = 'Wednesday', liters, 0))::DECIMAL(20, 2) AS wednesday,
    sum(if(dayname(sale_date) = 'Thursday', liters, 0))::DECIMAL(20, 2) AS thursday,
    sum(if(dayname(sale_date) = 'Friday', liters, 0))::DECIMAL(20, 2) AS friday,
    sum(if(dayname(sale_date) = 'Saturday', liters, 0))::DECIMAL(20, 2) AS saturday,
    sum(if(dayname(sale_date) = 'Sunday', liters, 0))::DECIMAL(20, 2) AS sunday
FROM ${reported_facts}
WHERE sale_date IS NOT NULL
GROUP BY ALL

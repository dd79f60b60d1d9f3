-- Each store's mean sales per weekday, as shares of the week.
-- uses: bronze_full_build
WITH weekdays AS (
    SELECT store_name, lower(strftime(business_date, '%a')) AS day_name, avg(sales_qty) AS mean
    FROM bronze_full_build
    WHERE business_date IS NOT NULL AND store_name IS NOT NULL AND sales_qty > 0
    GROUP BY ALL
    HAVING count(*) >= 4
), shares AS (
    SELECT store_name, day_name, mean / sum(mean) OVER (PARTITION BY store_name) AS part
    FROM weekdays
    QUALIFY count(*) OVER (PARTITION BY store_name) = 7
)
FROM shares
PIVOT (max(part) AS share FOR day_name IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'))

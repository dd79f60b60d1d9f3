-- The limits in days of cover, by region.
SELECT *
FROM (
    VALUES ('Central Warehouse', 5, 25, 25, 15),
        ('Metro Region', 5, 25, 25, 15),
        ('Remote Region', 10, 50, 50, 45)
) limits (store_region, critical_days, excess_days, target_days, skip_days)

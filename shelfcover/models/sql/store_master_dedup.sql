-- One row per store, preferring a real city to none, and none to a broken cell.
SELECT upper(trim(outlet_name, ' ')) AS match_name, *
FROM store_master
QUALIFY row_number() OVER (
    PARTITION BY match_name
    ORDER BY trim(city, ' ') IS NOT DISTINCT FROM '#ERROR!',
        city, outlet_name, outlet_type, field_coach, area_coach, state_name
) = 1

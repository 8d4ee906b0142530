-- Regions used by practices, named.
SELECT DISTINCT CAST(region AS BIGINT) AS location_id,
       CASE region WHEN 1 THEN 'North East' WHEN 2 THEN 'North West'
                   WHEN 3 THEN 'Yorkshire & The Humber' WHEN 4 THEN 'East Midlands'
                   WHEN 5 THEN 'West Midlands' WHEN 6 THEN 'East of England'
                   WHEN 7 THEN 'South West' WHEN 8 THEN 'South Central' WHEN 9 THEN 'London'
                   WHEN 10 THEN 'South East Coast' WHEN 11 THEN 'Northern Ireland'
                   WHEN 12 THEN 'Scotland' WHEN 13 THEN 'Wales' ELSE 'Missing' END
         AS location_source_value
FROM practice WHERE region IS NOT NULL

, named AS (
  SELECT location_id, zone,
         lower(nfc_normalize(trim(regexp_replace(zone, '\s+', ' ', 'g')))) AS normalized_name
  FROM taxi_zones WHERE zone IS NOT NULL
), shared AS (
  SELECT normalized_name, count(*) AS n FROM named GROUP BY normalized_name HAVING count(*) > 1
)
SELECT named.location_id, named.zone, named.normalized_name, CAST(shared.n AS BIGINT) AS group_size
FROM named JOIN shared USING (normalized_name)

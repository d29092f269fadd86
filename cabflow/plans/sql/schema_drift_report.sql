, contract(column_name, contract_type) AS (
  VALUES ('vendorid', 'bigint'), ('tpep_pickup_datetime', 'timestamp'),
         ('tpep_dropoff_datetime', 'timestamp'), ('passenger_count', 'double'),
         ('trip_distance', 'double'), ('ratecodeid', 'double'), ('store_and_fwd_flag', 'string'),
         ('pulocationid', 'bigint'), ('dolocationid', 'bigint'), ('payment_type', 'bigint'),
         ('fare_amount', 'double'), ('extra', 'double'), ('mta_tax', 'double'),
         ('tip_amount', 'double'), ('tolls_amount', 'double'), ('improvement_surcharge', 'double'),
         ('total_amount', 'double'), ('congestion_surcharge', 'double'), ('airport_fee', 'double')
), described AS (
  SELECT 'yellow_trips' AS table_name, column_name AS source_name, column_type
  FROM (DESCRIBE yellow_trips)
  UNION ALL
  SELECT 'trip_resends', column_name, column_type FROM (DESCRIBE trip_resends)
), sources AS (
  SELECT table_name, source_name, lower(source_name) AS column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                          WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS source_type
  FROM described
)
SELECT s.table_name, s.source_name, s.column_name, s.source_type, c.contract_type,
       CASE WHEN c.column_name IS NULL THEN 'extra'
            WHEN s.source_name = s.column_name
                 AND replace(s.source_type, '_ntz', '') = c.contract_type THEN 'same'
            WHEN replace(s.source_type, '_ntz', '') = c.contract_type THEN 'case'
            WHEN s.source_name = s.column_name THEN 'type'
            ELSE 'case_and_type' END AS status
FROM sources s LEFT JOIN contract c USING (column_name)
UNION ALL
SELECT t.table_name, NULL, c.column_name, NULL, c.contract_type, 'missing'
FROM contract c, (VALUES ('yellow_trips'), ('trip_resends')) t(table_name)
WHERE NOT EXISTS (SELECT 1 FROM sources s WHERE s.table_name = t.table_name AND s.column_name = c.column_name)

"""Reference SQL for the read-only queries, written for DuckDB over views named
``trip_records``, ``trip_files`` and ``taxi_zones``.

Each constant states what its query returns in plain SQL, independently of the
Spark plan, and the test suite compares the two. Engine differences are handled
here, not in the library: DuckDB rounds on casts to integer (so values are
truncated first), numbers Sunday 0 (so weekdays add 1), rounds doubles on their
binary value (so rounding goes through decimal text), does not reliably filter
NaN through ``isnan`` or equality on these files (so NaN is tested on its text), and returns BIGINT date
parts and HUGEINT sums (so results are cast to the Spark types).
"""

from __future__ import annotations

# Silver, gold and wide rows as common table expressions.
_CLEAN = """
silver AS (
  SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
         passenger_count, trip_distance, fare_amount, total_amount, payment_type, RatecodeID,
         store_and_fwd_flag
  FROM trip_records
  WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND passenger_count > 0
    AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL
    AND passenger_count IS NOT NULL AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan')
    AND trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan')
    AND fare_amount IS NOT NULL AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan')
    AND total_amount IS NOT NULL AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan')
    AND RatecodeID IS NOT NULL AND CAST(RatecodeID AS VARCHAR) NOT IN ('nan', '-nan')
),
gold AS (
  SELECT VendorID, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         trip_distance, fare_amount, total_amount, payment_type,
         TRY_CAST(trunc(RatecodeID) AS INTEGER) AS RatecodeID,
         CASE WHEN store_and_fwd_flag = 'N' THEN 'NO' WHEN store_and_fwd_flag = 'Y' THEN 'YES'
              ELSE 'Unknown' END AS store_and_fwd_flag,
         CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
         CAST(day(pickup_datetime) AS INTEGER) AS pickup_day,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
         CAST(floor(((epoch_us(dropoff_datetime) // 1000000) - (epoch_us(pickup_datetime) // 1000000)) / 60)
              AS INTEGER) AS trip_duration
  FROM silver
),
wide AS (
  SELECT CAST(day(g.pickup_datetime) AS INTEGER) AS day,
         CAST(month(g.pickup_datetime) AS INTEGER) AS month,
         CAST(year(g.pickup_datetime) AS INTEGER) AS year,
         pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
         dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
         CASE g.VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc'
              WHEN 4 THEN 'MTData' ELSE 'Unknown' END AS vendor_name,
         g.passenger_count, g.trip_distance, g.fare_amount, g.total_amount, g.trip_duration,
         CASE g.RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK Airport' WHEN 3 THEN 'Newark Airport'
              WHEN 4 THEN 'Nassau / Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride'
              ELSE 'Unknown' END AS ratecode_name,
         CASE g.payment_type WHEN 1 THEN 'Cash' WHEN 2 THEN 'Credit Card' WHEN 3 THEN 'Dispute'
              WHEN 4 THEN 'No Charges' ELSE 'Other' END AS payment_type
  FROM gold g
  LEFT JOIN taxi_zones pz ON g.pickup_location_id = pz.LocationID
  LEFT JOIN taxi_zones dz ON g.dropoff_location_id = dz.LocationID
)
"""

WITH_CLEAN = "WITH " + _CLEAN


def _round2(x: str) -> str:
    """Half-up rounding of a double to two places on its decimal text."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"


def _money(x: str) -> str:
    return f"format('{{:,.2f}}', CAST({x} AS DOUBLE))"


def _half_up_mean(s: str, n: str) -> str:
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((abs({s}) * 200 + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


_REV = "sum(CAST(total_amount AS DECIMAL(18,2)))"

RAW_ANOMALY_ROWS = """
SELECT * FROM trip_records WHERE trip_distance <= 0 AND fare_amount < 0 AND total_amount < 0
"""

NONPOSITIVE_DISTANCE_COUNT = """
SELECT count(*) FILTER (WHERE trip_distance <= 0) AS nonpositive_distance FROM trip_records
"""

TRIPS_BY_HOUR_RAW = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS count
FROM trip_records GROUP BY 1
"""

RAW_QUALITY_REPORT = """
WITH c AS (
  SELECT count(*) FILTER (WHERE VendorID IS NULL) AS a,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS b,
         count(*) FILTER (WHERE trip_distance < 0) AS c,
         count(*) FILTER (WHERE fare_amount < 0) AS d,
         count(*) FILTER (WHERE passenger_count <= 0) AS e
  FROM trip_records
)
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'not_null_VendorID' AS rule, a AS violations FROM c
  UNION ALL SELECT 'not_null_pickup_datetime', b FROM c
  UNION ALL SELECT 'non_negative_trip_distance', c FROM c
  UNION ALL SELECT 'non_negative_fare_amount', d FROM c
  UNION ALL SELECT 'positive_passenger_count', e FROM c
)
"""

STORE_FLAG_VALUES = """
SELECT store_and_fwd_flag, count(*) AS lines FROM trip_records GROUP BY 1
"""

DUPLICATE_LINE_REPORT = """
SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) >= 2
"""

FILE_RECONCILIATION = """
WITH landed AS (SELECT file_id, count(*) AS n FROM trip_records GROUP BY 1)
SELECT f.file_id, f.file_name, f.trip_month, f.declared_rows, coalesce(l.n, 0) AS landed_rows,
       CASE WHEN f.declared_rows IS NULL THEN 'undeclared'
            WHEN f.declared_rows = coalesce(l.n, 0) THEN 'match'
            WHEN f.declared_rows > coalesce(l.n, 0) THEN 'short' ELSE 'over' END AS status
FROM trip_files f LEFT JOIN landed l USING (file_id)
"""

REDELIVERED_FILES = """
SELECT file_id, file_name, landed_at, first_file_id, first_landed_at FROM (
  SELECT *, row_number() OVER w AS rn,
         first_value(file_id) OVER w AS first_file_id, first_value(landed_at) OVER w AS first_landed_at
  FROM trip_files
  WINDOW w AS (PARTITION BY file_name, checksum ORDER BY landed_at, file_id)
) WHERE rn > 1
"""

LATE_ROW_REPORT = """
SELECT f.trip_month, strftime(r.tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS lines
FROM trip_records r JOIN trip_files f USING (file_id)
WHERE r.tpep_pickup_datetime IS NULL OR strftime(r.tpep_pickup_datetime, '%Y-%m') <> f.trip_month
GROUP BY 1, 2
"""

REJECTION_RATE_BY_FILE = (
    WITH_CLEAN
    + """
, per_file AS (
  SELECT file_id, count(*) AS lines FROM trip_records GROUP BY 1
), kept AS (
  SELECT r.file_id, count(*) AS kept FROM trip_records r
  WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND passenger_count > 0
    AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
    AND store_and_fwd_flag IS NOT NULL AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan') AND RatecodeID IS NOT NULL AND CAST(RatecodeID AS VARCHAR) NOT IN ('nan', '-nan')
  GROUP BY 1
)
SELECT f.file_id, f.file_name, f.trip_month, coalesce(p.lines, 0) AS lines,
       coalesce(p.lines, 0) - coalesce(k.kept, 0) AS rejected,
       CASE WHEN coalesce(p.lines, 0) > 0 THEN (p.lines - coalesce(k.kept, 0)) / p.lines END AS reject_rate
FROM trip_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN kept k USING (file_id)
"""
)

ORPHAN_LOCATION_TRIPS = (
    WITH_CLEAN
    + """
, ends AS (
  SELECT 'pickup' AS trip_end, pickup_location_id AS location_id FROM silver
  UNION ALL SELECT 'dropoff', dropoff_location_id FROM silver
)
SELECT trip_end, location_id, count(*) AS trips FROM ends
WHERE location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2
"""
)

LOCATION_IDS_USED = (
    WITH_CLEAN
    + """
SELECT pickup_location_id AS location_id FROM gold UNION SELECT dropoff_location_id FROM gold
"""
)

CODE_DOMAINS = (
    WITH_CLEAN
    + """
SELECT * FROM (
  SELECT 'payment_type' AS code_column, payment_type AS code, count(*) AS trips FROM gold GROUP BY 2
  UNION ALL SELECT 'VendorID', VendorID, count(*) FROM gold GROUP BY 2
  UNION ALL SELECT 'RatecodeID', RatecodeID, count(*) FROM gold GROUP BY 2
) ORDER BY code_column, code
"""
)

NEGATIVE_DURATION_BY_VENDOR = (
    WITH_CLEAN
    + """
SELECT VendorID, count(*) AS trips, count(*) FILTER (WHERE trip_duration < 0) AS negative_trips,
       (count(*) FILTER (WHERE trip_duration < 0)) / count(*) AS negative_share,
       min(trip_duration) AS min_duration
FROM gold GROUP BY 1
"""
)

REVENUE_BY_YEAR_MONTH = (
    WITH_CLEAN
    + f"""
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, CAST({_REV} AS DECIMAL(18,2)) AS revenue
FROM gold GROUP BY 1, 2 ORDER BY 1, 2
"""
)

HOURLY_DEMAND_BY_ZONE = (
    WITH_CLEAN
    + f"""
SELECT pickup_location_id, pickup_hour, count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue
FROM gold GROUP BY 1, 2
"""
)

DAILY_TRIP_SUMMARY = (
    WITH_CLEAN
    + f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue, avg(trip_distance) AS avg_distance,
       avg(trip_duration) AS avg_duration
FROM gold GROUP BY 1
"""
)

FARE_EFFICIENCY_BY_HOUR = (
    WITH_CLEAN
    + """
SELECT pickup_hour, count(*) AS trips, sum(fare_amount) / sum(trip_distance) AS fare_per_distance
FROM gold GROUP BY 1
"""
)

PASSENGER_COUNT_DISTRIBUTION = (
    WITH_CLEAN
    + """
SELECT passenger_count, count(*) AS trips, count(*) / (SELECT count(*) FROM gold) AS share
FROM gold GROUP BY 1
"""
)

ZONE_PAIR_FLOWS = (
    WITH_CLEAN
    + f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       CAST({_REV} AS DECIMAL(18,2)) AS revenue, avg(trip_duration) AS avg_duration
FROM gold GROUP BY 1, 2
"""
)

AIRPORT_TRIP_SHARE = (
    WITH_CLEAN
    + """
, air AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
flagged AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
         (pickup_location_id IN (SELECT LocationID FROM air)
          OR dropoff_location_id IN (SELECT LocationID FROM air)) AS is_air
  FROM gold
)
SELECT year, month, count(*) AS trips, count(*) FILTER (WHERE is_air) AS airport_trips,
       (count(*) FILTER (WHERE is_air)) / count(*) AS airport_share
FROM flagged GROUP BY 1, 2
"""
)

TRIP_DURATION_HISTOGRAM = (
    WITH_CLEAN
    + """
SELECT CAST(floor(trip_duration / 5) * 5 AS INTEGER) AS bucket_start, count(*) AS trips FROM gold GROUP BY 1
"""
)

WEEKDAY_HOUR_DEMAND = (
    WITH_CLEAN
    + """
SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday, pickup_hour, count(*) AS trips,
       avg(passenger_count) AS avg_passengers
FROM gold GROUP BY 1, 2
"""
)

MONTHLY_ZONE_RANK = (
    WITH_CLEAN
    + """
SELECT * FROM (
  SELECT year, month, pickup_location_id, trips,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (
    SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
           pickup_location_id, count(*) AS trips
    FROM gold GROUP BY 1, 2, 3
  )
) WHERE rank <= 10
"""
)

MONTH_OVER_MONTH_REVENUE = (
    WITH_CLEAN
    + f"""
, m AS (
  SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
         CAST({_REV} AS DECIMAL(18,2)) AS revenue
  FROM gold GROUP BY 1, 2
)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE)) / CAST(b.revenue AS DOUBLE) * 100 END
         AS change_pct
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
"""
)

MONTH_TO_DATE_REVENUE = (
    WITH_CLEAN
    + f"""
, d AS (
  SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST({_REV} AS DECIMAL(18,2)) AS day_revenue
  FROM gold GROUP BY 1
)
SELECT pickup_date, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY year(pickup_date), month(pickup_date) ORDER BY pickup_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS month_to_date
FROM d
"""
)

DIM_PAYMENT = (
    WITH_CLEAN
    + """
SELECT DISTINCT payment_type AS payment_type_id,
       CASE payment_type WHEN 1 THEN 'Cash' WHEN 2 THEN 'Credit Card' WHEN 3 THEN 'Dispute'
            WHEN 4 THEN 'No Charges' ELSE 'Other' END AS payment_type
FROM gold ORDER BY 1
"""
)

DIM_DATE = (
    WITH_CLEAN
    + """
SELECT DISTINCT CAST(strftime(pickup_datetime, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS week
FROM gold
"""
)

DIM_LOCATION = (
    WITH_CLEAN
    + """
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
WHERE LocationID IN (SELECT pickup_location_id FROM gold UNION SELECT dropoff_location_id FROM gold)
"""
)

DIM_VENDOR = (
    WITH_CLEAN
    + """
SELECT DISTINCT VendorID AS vendor_id,
       CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc'
            WHEN 4 THEN 'MTData' ELSE 'Unknown' END AS vendor_name
FROM gold ORDER BY 1
"""
)

DIM_RATECODE = (
    WITH_CLEAN
    + """
SELECT DISTINCT RatecodeID AS ratecode_id,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK Airport' WHEN 3 THEN 'Newark Airport'
            WHEN 4 THEN 'Nassau / Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride'
            ELSE 'Unknown' END AS ratecode_name
FROM gold ORDER BY 1
"""
)

REVENUE_BY_MONTH = (
    WITH_CLEAN
    + f"""
SELECT month, {_money(_REV)} AS revenue FROM wide GROUP BY month ORDER BY month
"""
)

TOP_PICKUP_ZONES = (
    WITH_CLEAN
    + """
SELECT pickup_zone, count(pickup_zone) AS count FROM wide GROUP BY 1
ORDER BY count DESC, pickup_zone ASC NULLS LAST LIMIT 5
"""
)

HIGH_DEMAND_ZONES = TOP_PICKUP_ZONES

REVENUE_BY_PAYMENT = (
    WITH_CLEAN
    + f"""
SELECT payment_type, {_money(_REV)} AS revenue FROM wide GROUP BY 1
ORDER BY {_REV} DESC, payment_type ASC
"""
)

AVG_TRIP_DISTANCE = (
    WITH_CLEAN
    + f"""
SELECT {_round2("avg(trip_distance)")} AS avg_trip_distance FROM wide
"""
)

AVG_TRIP_DURATION = (
    WITH_CLEAN
    + f"""
SELECT CAST({_half_up_mean("sum(trip_duration)", "count(trip_duration)")} AS VARCHAR) || ' MINS'
  AS avg_trip_duration FROM wide
"""
)

REVENUE_BY_BOROUGH_PAIR = (
    WITH_CLEAN
    + f"""
SELECT pickup_borough, dropoff_borough, {_money(_REV)} AS revenue FROM wide GROUP BY 1, 2
ORDER BY {_REV} DESC, pickup_borough ASC NULLS LAST, dropoff_borough ASC NULLS LAST
"""
)

AVG_PASSENGER_COUNT = (
    WITH_CLEAN
    + f"""
SELECT {_half_up_mean("sum(passenger_count)", "count(passenger_count)")} AS avg_passenger_count
FROM wide WHERE passenger_count > 0
"""
)

FARE_PER_DISTANCE_BY_ZONE = (
    WITH_CLEAN
    + f"""
SELECT pickup_zone, {_round2("sum(fare_amount) / sum(trip_distance)")} AS fare_per_distance
FROM wide WHERE trip_distance > 0 GROUP BY 1
ORDER BY fare_per_distance DESC, pickup_zone ASC NULLS LAST LIMIT 5
"""
)

AVG_FARE_PER_DISTANCE = (
    WITH_CLEAN
    + f"""
SELECT {_round2("avg(fare_amount / trip_distance)")} AS avg_fare_per_kilometer
FROM wide WHERE trip_distance > 0
"""
)

REVENUE_BY_VENDOR = (
    WITH_CLEAN
    + f"""
SELECT vendor_name, count(*) AS trips, CAST({_REV} AS DECIMAL(18,2)) AS revenue FROM wide GROUP BY 1
ORDER BY revenue DESC, vendor_name
"""
)

REVENUE_BY_RATECODE = (
    WITH_CLEAN
    + f"""
SELECT ratecode_name, count(*) AS trips, CAST({_REV} AS DECIMAL(18,2)) AS revenue FROM wide GROUP BY 1
ORDER BY revenue DESC, ratecode_name
"""
)

PAYMENT_MIX_BY_BOROUGH = (
    WITH_CLEAN
    + """
SELECT pickup_borough,
       count(*) FILTER (WHERE payment_type = 'Cash') AS cash,
       count(*) FILTER (WHERE payment_type = 'Credit Card') AS credit_card,
       count(*) FILTER (WHERE payment_type = 'Dispute') AS dispute,
       count(*) FILTER (WHERE payment_type = 'No Charges') AS no_charges,
       count(*) FILTER (WHERE payment_type = 'Other') AS other
FROM wide GROUP BY 1
"""
)

BOROUGH_REVENUE_SHARE = (
    WITH_CLEAN
    + f"""
SELECT pickup_borough, CAST({_REV} AS DECIMAL(18,2)) AS revenue,
       CAST({_REV} AS DOUBLE) / (SELECT CAST({_REV} AS DOUBLE) FROM wide) AS share
FROM wide GROUP BY 1
"""
)

REVENUE_ROLLUP_BOROUGH_ZONE = (
    WITH_CLEAN
    + f"""
SELECT CASE grouping(pickup_borough, pickup_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END
         AS level,
       pickup_borough, pickup_zone, count(*) AS trips, CAST({_REV} AS DECIMAL(18,2)) AS revenue
FROM wide GROUP BY ROLLUP (pickup_borough, pickup_zone)
"""
)


_KEEP = """
trip_distance > 0 AND fare_amount > 0 AND total_amount > 0 AND passenger_count > 0
AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND payment_type IS NOT NULL
AND store_and_fwd_flag IS NOT NULL AND RatecodeID IS NOT NULL
AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan')
AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan')
AND CAST(RatecodeID AS VARCHAR) NOT IN ('nan', '-nan')
"""

BRONZE_INGEST = """
SELECT * EXCLUDE (_c0) FROM trip_records
"""

SILVER_CLEAN = WITH_CLEAN + " SELECT * FROM silver"

GOLD_ENRICH = WITH_CLEAN + " SELECT * FROM gold"

SILVER_QUALITY_GATE = (
    WITH_CLEAN
    + """
, c AS (
  SELECT count(*) FILTER (WHERE VendorID IS NULL) AS a,
         count(*) FILTER (WHERE pickup_datetime IS NULL) AS b,
         count(*) FILTER (WHERE trip_distance < 0) AS c,
         count(*) FILTER (WHERE fare_amount < 0) AS d,
         count(*) FILTER (WHERE passenger_count <= 0) AS e
  FROM silver
)
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'not_null_VendorID' AS rule, a AS violations FROM c
  UNION ALL SELECT 'not_null_pickup_datetime', b FROM c
  UNION ALL SELECT 'non_negative_trip_distance', c FROM c
  UNION ALL SELECT 'non_negative_fare_amount', d FROM c
  UNION ALL SELECT 'positive_passenger_count', e FROM c
)
"""
)

STAGE_ROW_COUNTS = (
    WITH_CLEAN
    + """
SELECT * FROM (
  SELECT 'raw' AS stage, (SELECT count(*) FROM trip_records) AS rows
  UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
  UNION ALL SELECT 'gold', (SELECT count(*) FROM gold)
  UNION ALL SELECT 'fact', (SELECT count(*) FROM gold)
  UNION ALL SELECT 'wide', (SELECT count(*) FROM wide)
)
"""
)

REJECTED_ROWS_QUARANTINE = f"""
SELECT * EXCLUDE (_c0, reasons_all), list_filter(reasons_all, lambda x: x IS NOT NULL) AS reasons FROM (
  SELECT *, [
    CASE WHEN VendorID IS NULL THEN 'missing_VendorID' END,
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'missing_pickup_datetime' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'missing_dropoff_datetime' END,
    CASE WHEN PULocationID IS NULL THEN 'missing_pickup_location_id' END,
    CASE WHEN DOLocationID IS NULL THEN 'missing_dropoff_location_id' END,
    CASE WHEN passenger_count IS NULL OR CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')
         THEN 'missing_passenger_count' END,
    CASE WHEN trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')
         THEN 'missing_trip_distance' END,
    CASE WHEN fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) IN ('nan', '-nan') THEN 'missing_fare_amount' END,
    CASE WHEN total_amount IS NULL OR CAST(total_amount AS VARCHAR) IN ('nan', '-nan') THEN 'missing_total_amount' END,
    CASE WHEN payment_type IS NULL THEN 'missing_payment_type' END,
    CASE WHEN RatecodeID IS NULL OR CAST(RatecodeID AS VARCHAR) IN ('nan', '-nan') THEN 'missing_RatecodeID' END,
    CASE WHEN store_and_fwd_flag IS NULL THEN 'missing_store_and_fwd_flag' END,
    CASE WHEN trip_distance <= 0 THEN 'not_positive_trip_distance' END,
    CASE WHEN fare_amount <= 0 THEN 'not_positive_fare_amount' END,
    CASE WHEN total_amount <= 0 THEN 'not_positive_total_amount' END,
    CASE WHEN passenger_count <= 0 THEN 'not_positive_passenger_count' END
  ] AS reasons_all
  FROM trip_records
  WHERE NOT coalesce(({_KEEP}), false)
)
"""

DEDUP_REDELIVERED_TRIPS = """
WITH landed AS (SELECT file_id, count(*) AS n FROM trip_records GROUP BY 1),
ranked AS (
  SELECT f.file_id, row_number() OVER (PARTITION BY f.file_name, f.checksum
                                       ORDER BY coalesce(l.n, 0) DESC, f.landed_at, f.file_id) AS rn
  FROM trip_files f LEFT JOIN landed l USING (file_id)
)
SELECT * EXCLUDE (_c0) FROM trip_records
WHERE file_id NOT IN (SELECT file_id FROM ranked WHERE rn > 1)
"""

DIMENSION_KEY_CHECK = (
    WITH_CLEAN
    + """
, dp AS (SELECT DISTINCT payment_type AS k FROM gold),
dd AS (SELECT DISTINCT CAST(strftime(pickup_datetime, '%Y%m%d') AS INTEGER) AS k FROM gold),
dl AS (SELECT LocationID AS k FROM taxi_zones
       WHERE LocationID IN (SELECT pickup_location_id FROM gold UNION SELECT dropoff_location_id FROM gold)),
dv AS (SELECT DISTINCT VendorID AS k FROM gold),
dr AS (SELECT DISTINCT RatecodeID AS k FROM gold),
tz AS (SELECT LocationID AS k FROM taxi_zones),
stats AS (
  SELECT 'taxi_zones' AS table_name, k FROM tz UNION ALL SELECT 'dim_payment', k FROM dp
  UNION ALL SELECT 'dim_date', k FROM dd UNION ALL SELECT 'dim_location', k FROM dl
  UNION ALL SELECT 'dim_vendor', k FROM dv UNION ALL SELECT 'dim_ratecode', k FROM dr
),
per_key AS (SELECT table_name, k, count(*) AS n FROM stats GROUP BY ALL)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, count(k) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AND coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0
         AS passed
FROM per_key GROUP BY 1
"""
)

CATALOG_LISTING = """
SELECT table_name, column_name, data_type, CAST(position AS INTEGER) AS position FROM (VALUES
  ('dim_payment', 'payment_type_id', 'int', 1), ('dim_payment', 'payment_type', 'string', 2),
  ('dim_date', 'date_id', 'int', 1), ('dim_date', 'year', 'int', 2), ('dim_date', 'month', 'int', 3),
  ('dim_date', 'day', 'int', 4), ('dim_date', 'week', 'int', 5),
  ('dim_location', 'location_id', 'int', 1), ('dim_location', 'borough', 'string', 2),
  ('dim_location', 'zone', 'string', 3), ('dim_location', 'service_zone', 'string', 4),
  ('dim_vendor', 'vendor_id', 'int', 1), ('dim_vendor', 'vendor_name', 'string', 2),
  ('dim_ratecode', 'ratecode_id', 'int', 1), ('dim_ratecode', 'ratecode_name', 'string', 2),
  ('facts_trip', 'trip_id', 'bigint', 1), ('facts_trip', 'vendor_id', 'int', 2), ('facts_trip', 'date_id', 'int', 3),
  ('facts_trip', 'pickup_location_id', 'int', 4), ('facts_trip', 'dropoff_location_id', 'int', 5),
  ('facts_trip', 'payment_type_id', 'int', 6), ('facts_trip', 'ratecode_id', 'int', 7),
  ('facts_trip', 'passenger_count', 'int', 8), ('facts_trip', 'trip_distance', 'double', 9),
  ('facts_trip', 'fare_amount', 'double', 10), ('facts_trip', 'total_amount', 'double', 11),
  ('facts_trip', 'store_and_fwd_flag', 'string', 12), ('facts_trip', 'trip_duration', 'int', 13),
  ('trip_analytics', 'trip_id', 'bigint', 1), ('trip_analytics', 'day', 'int', 2), ('trip_analytics', 'month', 'int', 3),
  ('trip_analytics', 'year', 'int', 4), ('trip_analytics', 'pickup_borough', 'string', 5),
  ('trip_analytics', 'pickup_zone', 'string', 6), ('trip_analytics', 'dropoff_borough', 'string', 7),
  ('trip_analytics', 'dropoff_zone', 'string', 8), ('trip_analytics', 'vendor_name', 'string', 9),
  ('trip_analytics', 'passenger_count', 'int', 10), ('trip_analytics', 'trip_distance', 'double', 11),
  ('trip_analytics', 'fare_amount', 'double', 12), ('trip_analytics', 'total_amount', 'double', 13),
  ('trip_analytics', 'trip_duration', 'int', 14), ('trip_analytics', 'ratecode_name', 'string', 15),
  ('trip_analytics', 'payment_type', 'string', 16)
) AS t(table_name, column_name, data_type, position)
"""

MONTH_PARTITION_REFRESH = (
    "WITH "
    + _CLEAN.replace(
        "FROM trip_records\n  WHERE",
        "FROM trip_records\n  WHERE file_id IN (SELECT file_id FROM trip_files WHERE trip_month = '2024-03') AND",
        1,
    )
    + " SELECT *, '2024-03' AS source_month FROM gold"
)

REPORT_SUITE = (
    WITH_CLEAN
    + f"""
SELECT * FROM (
  SELECT 'revenue_by_month' AS report, CAST(month AS VARCHAR) AS label, {_money(_REV)} AS value
  FROM wide GROUP BY month
  UNION ALL
  SELECT * FROM (SELECT 'top_pickup_zones', coalesce(pickup_zone, 'NULL'), CAST(count(pickup_zone) AS VARCHAR)
                 FROM wide GROUP BY pickup_zone ORDER BY count(pickup_zone) DESC, pickup_zone ASC NULLS LAST LIMIT 5)
  UNION ALL
  SELECT 'revenue_by_payment', coalesce(payment_type, 'NULL'), {_money(_REV)} FROM wide GROUP BY payment_type
  UNION ALL
  SELECT 'avg_trip_distance', '', CAST({_round2("avg(trip_distance)")} AS VARCHAR) FROM wide
  UNION ALL
  SELECT 'avg_trip_duration', '',
         CAST({_half_up_mean("sum(trip_duration)", "count(trip_duration)")} AS VARCHAR) || ' MINS' FROM wide
  UNION ALL
  SELECT 'revenue_by_borough_pair', coalesce(pickup_borough, 'NULL') || ' -> ' || coalesce(dropoff_borough, 'NULL'),
         {_money(_REV)} FROM wide GROUP BY pickup_borough, dropoff_borough
  UNION ALL
  SELECT 'avg_passenger_count', '',
         CAST({_half_up_mean("sum(passenger_count)", "count(passenger_count)")} AS VARCHAR)
  FROM wide WHERE passenger_count > 0
  UNION ALL
  SELECT * FROM (SELECT 'high_demand_zones', coalesce(pickup_zone, 'NULL'), CAST(count(pickup_zone) AS VARCHAR)
                 FROM wide GROUP BY pickup_zone ORDER BY count(pickup_zone) DESC, pickup_zone ASC NULLS LAST LIMIT 5)
  UNION ALL
  SELECT * FROM (SELECT 'fare_per_distance_by_zone', coalesce(pickup_zone, 'NULL'),
                        CAST({_round2("sum(fare_amount) / sum(trip_distance)")} AS VARCHAR)
                 FROM wide WHERE trip_distance > 0 GROUP BY pickup_zone
                 ORDER BY {_round2("sum(fare_amount) / sum(trip_distance)")} DESC, pickup_zone ASC NULLS LAST LIMIT 5)
  UNION ALL
  SELECT 'avg_fare_per_distance', '', CAST({_round2("avg(fare_amount / trip_distance)")} AS VARCHAR)
  FROM wide WHERE trip_distance > 0
)
"""
)

INCREMENTAL_FILE_INGEST = """
SELECT r.* EXCLUDE (_c0), f.landed_at FROM trip_records r LEFT JOIN trip_files f USING (file_id)
"""

STREAM_SILVER_CLEAN = f"""
SELECT file_id, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count, trip_distance,
       fare_amount, total_amount, payment_type, RatecodeID, store_and_fwd_flag
FROM trip_records WHERE {_KEEP}
"""

STREAM_DAILY_REVENUE = (
    WITH_CLEAN
    + f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, CAST({_REV} AS DECIMAL(18,2)) AS revenue
FROM gold GROUP BY 1
"""
)

STREAM_HOURLY_ZONE_DEMAND = f"""
SELECT date_trunc('hour', r.tpep_pickup_datetime) AS window_start, r.PULocationID AS pickup_location_id,
       count(*) AS trips
FROM trip_records r LEFT JOIN trip_files f USING (file_id)
WHERE {_KEEP}
  AND (f.landed_at IS NULL
       OR date_trunc('hour', r.tpep_pickup_datetime) + INTERVAL 1 HOUR + INTERVAL 35 DAY >= f.landed_at)
GROUP BY 1, 2
"""

STREAM_DELIVERY_MONITOR = f"""
SELECT r.file_id, f.landed_at, count(*) AS lines,
       count(*) FILTER (WHERE NOT coalesce(({_KEEP}), false)) AS rejected,
       CASE WHEN max(f.trip_month) IS NOT NULL THEN count(*) FILTER (
         WHERE r.tpep_pickup_datetime IS NULL OR strftime(r.tpep_pickup_datetime, '%Y-%m') <> f.trip_month) END
         AS off_month
FROM trip_records r LEFT JOIN trip_files f USING (file_id)
GROUP BY r.file_id, f.landed_at
"""


STREAM_SENDER_SILENCE = """
WITH landed AS (
  SELECT DISTINCT lower(split_part(u.upload_name, '_', 1)) AS sender, f.landed_at
  FROM trip_files f LEFT JOIN file_uploads u USING (file_id)
), followed AS (
  SELECT *, lead(landed_at) OVER (PARTITION BY sender ORDER BY landed_at) AS resumed_at, max(landed_at) OVER () AS clock
  FROM landed
)
SELECT sender, landed_at AS silent_since, landed_at + INTERVAL 30 DAY AS alert_at, resumed_at
FROM followed WHERE coalesce(resumed_at, clock) > landed_at + INTERVAL 30 DAY
"""


TIP_RATE_BY_PAYMENT = f"""
WITH kept AS (
  SELECT r.*, z.Borough AS pickup_borough,
         CASE r.payment_type WHEN 1 THEN 'Cash' WHEN 2 THEN 'Credit Card' WHEN 3 THEN 'Dispute'
              WHEN 4 THEN 'No Charges' ELSE 'Other' END AS payment_label
  FROM trip_records r LEFT JOIN taxi_zones z ON r.PULocationID = z.LocationID
  WHERE {_KEEP}
)
SELECT payment_label, pickup_borough, count(*) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fares,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS tips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CASE WHEN sum(CAST(fare_amount AS DECIMAL(18,2))) <> 0
            THEN CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE)
                 / CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) END AS tip_rate
FROM kept GROUP BY 1, 2
"""


_RENAMED = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count, trip_distance,
       fare_amount, total_amount, payment_type, RatecodeID, store_and_fwd_flag
FROM trip_records
"""

_RENAMED_COMPLETE = """
VendorID IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND payment_type IS NOT NULL
AND store_and_fwd_flag IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
AND fare_amount IS NOT NULL AND total_amount IS NOT NULL AND RatecodeID IS NOT NULL
AND CAST(passenger_count AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(trip_distance AS VARCHAR) NOT IN ('nan', '-nan')
AND CAST(fare_amount AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(total_amount AS VARCHAR) NOT IN ('nan', '-nan')
AND CAST(RatecodeID AS VARCHAR) NOT IN ('nan', '-nan')
"""

ZONE_ROWS = "SELECT * FROM taxi_zones"

PROJECTED_TRIP_COLUMNS = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, passenger_count,
       trip_distance, fare_amount, total_amount, payment_type, RatecodeID, store_and_fwd_flag
FROM trip_records
"""

RENAMED_TRIP_COLUMNS = _RENAMED

POSITIVE_TRIPS = (
    "SELECT * FROM (" + _RENAMED + ") WHERE trip_distance > 0 AND fare_amount > 0 AND total_amount > 0"
    " AND passenger_count > 0"
)

COMPLETE_TRIPS = "SELECT * FROM (" + _RENAMED + ") WHERE " + _RENAMED_COMPLETE

NOT_NULL_VIOLATIONS = """
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'not_null_VendorID' AS rule, count(*) FILTER (WHERE VendorID IS NULL) AS violations FROM trip_records
  UNION ALL
  SELECT 'not_null_pickup_datetime', count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) FROM trip_records
)
"""

NEGATIVE_VIOLATIONS = """
SELECT rule, violations, violations = 0 AS passed FROM (
  SELECT 'non_negative_trip_distance' AS rule, count(*) FILTER (WHERE trip_distance < 0) AS violations
  FROM trip_records
  UNION ALL
  SELECT 'non_negative_fare_amount', count(*) FILTER (WHERE fare_amount < 0) FROM trip_records
)
"""

PASSENGER_VIOLATIONS = """
SELECT 'positive_passenger_count' AS rule, count(*) FILTER (WHERE passenger_count <= 0) AS violations,
       count(*) FILTER (WHERE passenger_count <= 0) = 0 AS passed
FROM trip_records
"""

PICKUP_TIME_PARTS = """
SELECT file_id, tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS day, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
FROM trip_records
"""

DECODED_FLAGS = """
SELECT DISTINCT store_and_fwd_flag,
       CASE WHEN store_and_fwd_flag = 'N' THEN 'NO' WHEN store_and_fwd_flag = 'Y' THEN 'YES' ELSE 'Unknown' END
         AS decoded
FROM trip_records
"""

LINE_DURATIONS = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(floor(((epoch_us(tpep_dropoff_datetime) // 1000000) - (epoch_us(tpep_pickup_datetime) // 1000000)) / 60)
            AS INTEGER) AS trip_duration
FROM trip_records
"""

PICKUP_DATE_KEYS = """
SELECT DISTINCT CAST(strftime(tpep_pickup_datetime, '%Y%m%d') AS INTEGER) AS date_id FROM trip_records
"""

GOLD_CALENDAR_PARTS = (
    WITH_CLEAN
    + """
SELECT DISTINCT CAST(pickup_datetime AS DATE) AS d, CAST(year(pickup_datetime) AS INTEGER) AS year,
       CAST(month(pickup_datetime) AS INTEGER) AS month, CAST(day(pickup_datetime) AS INTEGER) AS day,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS week
FROM gold
"""
)

PAYMENT_CODE_LABELS = """
SELECT DISTINCT payment_type,
       CASE payment_type WHEN 1 THEN 'Cash' WHEN 2 THEN 'Credit Card' WHEN 3 THEN 'Dispute'
            WHEN 4 THEN 'No Charges' ELSE 'Other' END AS label
FROM trip_records
"""

SURROGATE_KEY_COUNTS = WITH_CLEAN + " SELECT count(*) AS rows, count(*) AS distinct_ids FROM gold"

FORMATTED_REVENUE_BY_PAYMENT_CODE = (
    WITH_CLEAN + f" SELECT payment_type, {_money(_REV)} AS revenue FROM gold GROUP BY payment_type"
)

MINUTES_TEXT_BY_HOUR = (
    WITH_CLEAN
    + f"""
SELECT pickup_hour, CAST({_half_up_mean("sum(trip_duration)", "count(trip_duration)")} AS VARCHAR) || ' MINS'
  AS avg_duration
FROM gold GROUP BY pickup_hour
"""
)

USED_LOOKUP_ZONES = (
    WITH_CLEAN
    + """
SELECT * FROM taxi_zones
WHERE LocationID IN (SELECT pickup_location_id FROM gold UNION SELECT dropoff_location_id FROM gold)
"""
)

GOLD_WITH_ZONE_ROLES = (
    WITH_CLEAN
    + """
SELECT g.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone, dz.Borough AS dropoff_borough,
       dz.Zone AS dropoff_zone
FROM gold g
LEFT JOIN taxi_zones pz ON g.pickup_location_id = pz.LocationID
LEFT JOIN taxi_zones dz ON g.dropoff_location_id = dz.LocationID
"""
)

DISTINCT_CODE_COMBINATIONS = "SELECT DISTINCT VendorID, payment_type, RatecodeID FROM trip_records"

GOLD_ROWS = WITH_CLEAN + " SELECT * FROM gold"

TOP_PICKUP_ZONE_IDS = (
    WITH_CLEAN
    + """
SELECT pickup_location_id, count(*) AS trips FROM gold GROUP BY 1
ORDER BY trips DESC, pickup_location_id ASC NULLS LAST LIMIT 5
"""
)

BOROUGH_TRIPS_AND_REVENUE = (
    WITH_CLEAN
    + f"""
SELECT pickup_borough, count(*) AS trips, CAST({_REV} AS DECIMAL(18,2)) AS revenue FROM wide GROUP BY 1
"""
)

VENDOR_DIMENSION = DIM_VENDOR


TRUNCATED_CODES = """
SELECT passenger_count, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count_int,
       RatecodeID, TRY_CAST(trunc(RatecodeID) AS INTEGER) AS ratecode_int
FROM trip_records
"""

ROUNDED_FARE_PER_DISTANCE = (
    WITH_CLEAN
    + f"""
SELECT fare_amount, trip_distance,
       CASE WHEN trip_distance <> 0 THEN {_round2("fare_amount / trip_distance")} END AS fare_per_distance
FROM gold
"""
)

_ONE_COPY = """
landed AS (SELECT file_id, count(*) AS n FROM trip_records GROUP BY 1),
ranked AS (
  SELECT f.file_id, row_number() OVER (PARTITION BY f.file_name, f.checksum
                                       ORDER BY coalesce(l.n, 0) DESC, f.landed_at, f.file_id) AS rn
  FROM trip_files f LEFT JOIN landed l USING (file_id)
),
all_lines AS (SELECT * FROM trip_records),
once AS (SELECT * FROM all_lines WHERE file_id NOT IN (SELECT file_id FROM ranked WHERE rn > 1)),
"""
# Silver and gold rows of the lines that remain once each delivered file counts once.
_WITH_CLEAN_ONCE = "WITH " + _ONE_COPY + _CLEAN.replace("FROM trip_records", "FROM once")

SHARED_RIDE_POTENTIAL = (
    _WITH_CLEAN_ONCE
    + """
, trips AS (
  SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM silver) WHERE dropoff_datetime > pickup_datetime
), pairs AS (
  SELECT a.id AS a, b.id AS b, a.pickup_location_id, a.dropoff_location_id
  FROM trips a JOIN trips b ON a.pickup_location_id = b.pickup_location_id AND a.dropoff_location_id = b.dropoff_location_id
   AND a.id < b.id AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
), met AS (SELECT a AS id FROM pairs UNION SELECT b FROM pairs),
counted AS (SELECT pickup_location_id, dropoff_location_id, count(*) AS n FROM pairs GROUP BY ALL)
SELECT t.pickup_location_id, t.dropoff_location_id, count(*) AS trips, count(m.id) AS shareable_trips, coalesce(any_value(c.n), 0) AS overlapping_pairs
FROM trips t LEFT JOIN met m USING (id)
LEFT JOIN counted c ON c.pickup_location_id = t.pickup_location_id AND c.dropoff_location_id = t.dropoff_location_id
GROUP BY 1, 2
"""
)

ZONE_VEHICLE_BALANCE = (
    _WITH_CLEAN_ONCE
    + """
, moves AS (
  SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS o, 0 AS i FROM silver
  UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 0, 1 FROM silver
), hours AS (
  SELECT location_id, hour_start, CAST(sum(o) AS BIGINT) AS departures, CAST(sum(i) AS BIGINT) AS arrivals FROM moves GROUP BY 1, 2
)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY location_id ORDER BY hour_start) AS BIGINT) AS balance FROM hours
"""
)

CONGESTION_DELAY_BY_HOUR = (
    WITH_CLEAN
    + """
, medians AS (
  SELECT z.Borough AS pickup_borough, g.pickup_hour, count(*) AS trips,
         median((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000 / trip_distance) AS median_pace
  FROM gold g LEFT JOIN taxi_zones z ON g.pickup_location_id = z.LocationID
  WHERE dropoff_datetime > pickup_datetime AND trip_distance < 'Infinity'::DOUBLE
  GROUP BY 1, 2
)
SELECT *, median_pace / min(median_pace) OVER (PARTITION BY pickup_borough) AS delay FROM medians
"""
)

STUCK_CLOCK_TIMES = """
SELECT tpep_pickup_datetime AS pickup_datetime, count(*) AS lines FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.00005 * (SELECT count(tpep_pickup_datetime) FROM trip_records)
"""

TOTAL_AMOUNT_AUDIT = """
WITH each AS (
  SELECT VendorID, total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + congestion_surcharge) AS d
  FROM trip_records
), judged AS (
  SELECT VendorID, CASE WHEN CAST(d AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') THEN CAST(round(d, 2) AS DECIMAL(18,2)) END AS d FROM each
)
SELECT VendorID, CASE WHEN d IS NULL THEN 'unknown' WHEN d = 0 THEN 'match' WHEN d > 0 THEN 'over' ELSE 'under' END AS verdict,
       count(*) AS lines, CAST(sum(d) AS DECIMAL(18,2)) AS difference
FROM judged GROUP BY 1, 2
"""

STABLE_TRIP_IDS = f"""
SELECT row_number() OVER (ORDER BY f.landed_at NULLS LAST, r.file_id, r.VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         passenger_count, trip_distance, fare_amount, total_amount, payment_type, RatecodeID, store_and_fwd_flag) AS trip_id,
       r.file_id, VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, passenger_count, trip_distance, fare_amount, total_amount,
       payment_type, RatecodeID, store_and_fwd_flag
FROM trip_records r LEFT JOIN trip_files f USING (file_id) WHERE {_KEEP}
"""

CHECKED_DELIVERY_PUBLISH = f"""
WITH landed AS (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE {_KEEP}) AS clean FROM trip_records GROUP BY 1),
checked AS (SELECT f.*, coalesce(l.clean, 0) AS clean, coalesce(declared_rows > coalesce(l.n, 0), false) AS short FROM trip_files f LEFT JOIN landed l USING (file_id)),
copies AS (SELECT *, row_number() OVER (PARTITION BY file_name, checksum ORDER BY landed_at, file_id) AS place FROM checked),
placed AS (SELECT *, min(CASE WHEN NOT short THEN place END) OVER (PARTITION BY file_name, checksum) AS first_whole FROM copies)
SELECT file_id, CASE WHEN first_whole IS NULL THEN 'held' WHEN place < first_whole THEN 'replaced' WHEN place = first_whole THEN 'published' ELSE 'repeat' END AS status,
       CASE WHEN place = first_whole THEN clean ELSE 0 END AS gold_rows
FROM placed
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "congestion_delay_by_hour": CONGESTION_DELAY_BY_HOUR,
    "stuck_clock_times": STUCK_CLOCK_TIMES,
    "raw_anomaly_rows": RAW_ANOMALY_ROWS,
    "nonpositive_distance_count": NONPOSITIVE_DISTANCE_COUNT,
    "trips_by_hour_raw": TRIPS_BY_HOUR_RAW,
    "raw_quality_report": RAW_QUALITY_REPORT,
    "store_flag_values": STORE_FLAG_VALUES,
    "duplicate_line_report": DUPLICATE_LINE_REPORT,
    "orphan_location_trips": ORPHAN_LOCATION_TRIPS,
    "location_ids_used": LOCATION_IDS_USED,
    "code_domains": CODE_DOMAINS,
    "negative_duration_by_vendor": NEGATIVE_DURATION_BY_VENDOR,
    "revenue_by_year_month": REVENUE_BY_YEAR_MONTH,
    "hourly_demand_by_zone": HOURLY_DEMAND_BY_ZONE,
    "daily_trip_summary": DAILY_TRIP_SUMMARY,
    "fare_efficiency_by_hour": FARE_EFFICIENCY_BY_HOUR,
    "passenger_count_distribution": PASSENGER_COUNT_DISTRIBUTION,
    "zone_pair_flows": ZONE_PAIR_FLOWS,
    "airport_trip_share": AIRPORT_TRIP_SHARE,
    "trip_duration_histogram": TRIP_DURATION_HISTOGRAM,
    "weekday_hour_demand": WEEKDAY_HOUR_DEMAND,
    "monthly_zone_rank": MONTHLY_ZONE_RANK,
    "month_over_month_revenue": MONTH_OVER_MONTH_REVENUE,
    "month_to_date_revenue": MONTH_TO_DATE_REVENUE,
    "dim_payment": DIM_PAYMENT,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_vendor": DIM_VENDOR,
    "dim_ratecode": DIM_RATECODE,
    "revenue_by_month": REVENUE_BY_MONTH,
    "top_pickup_zones": TOP_PICKUP_ZONES,
    "high_demand_zones": HIGH_DEMAND_ZONES,
    "revenue_by_payment": REVENUE_BY_PAYMENT,
    "avg_trip_distance": AVG_TRIP_DISTANCE,
    "avg_trip_duration": AVG_TRIP_DURATION,
    "revenue_by_borough_pair": REVENUE_BY_BOROUGH_PAIR,
    "avg_passenger_count": AVG_PASSENGER_COUNT,
    "fare_per_distance_by_zone": FARE_PER_DISTANCE_BY_ZONE,
    "avg_fare_per_distance": AVG_FARE_PER_DISTANCE,
    "revenue_by_vendor": REVENUE_BY_VENDOR,
    "revenue_by_ratecode": REVENUE_BY_RATECODE,
    "payment_mix_by_borough": PAYMENT_MIX_BY_BOROUGH,
    "borough_revenue_share": BOROUGH_REVENUE_SHARE,
    "revenue_rollup_borough_zone": REVENUE_ROLLUP_BOROUGH_ZONE,
    "dimension_key_check": DIMENSION_KEY_CHECK,
    "report_suite": REPORT_SUITE,
    "tip_rate_by_payment": TIP_RATE_BY_PAYMENT,
}

# Reference SQL for jobs that write layers or tables; their results are the stored
# rows read back.
STORED_REFERENCE_SQL = {
    "total_amount_audit": TOTAL_AMOUNT_AUDIT,
    "stable_trip_ids": STABLE_TRIP_IDS,
    "checked_delivery_publish": CHECKED_DELIVERY_PUBLISH,
    "bronze_ingest": BRONZE_INGEST,
    "silver_clean": SILVER_CLEAN,
    "silver_quality_gate": SILVER_QUALITY_GATE,
    "gold_enrich": GOLD_ENRICH,
    "stage_row_counts": STAGE_ROW_COUNTS,
    "rejected_rows_quarantine": REJECTED_ROWS_QUARANTINE,
    "dedup_redelivered_trips": DEDUP_REDELIVERED_TRIPS,
    "catalog_listing": CATALOG_LISTING,
    "month_partition_refresh": MONTH_PARTITION_REFRESH,
}

# Reference SQL for the final results of the streaming jobs (equal to one batch run).
STREAMING_REFERENCE_SQL = {
    "incremental_file_ingest": INCREMENTAL_FILE_INGEST,
    "stream_silver_clean": STREAM_SILVER_CLEAN,
    "stream_daily_revenue": STREAM_DAILY_REVENUE,
    "stream_hourly_zone_demand": STREAM_HOURLY_ZONE_DEMAND,
    "stream_delivery_monitor": STREAM_DELIVERY_MONITOR,
    "stream_sender_silence": STREAM_SENDER_SILENCE,
}

# Reference SQL for the per-operator jobs and for names that run the same job as
# another query.
OPERATOR_REFERENCE_SQL = {
    "csv_scan": ZONE_ROWS,
    "compact_output": ZONE_ROWS,
    "external_csv_table": ZONE_ROWS,
    "replace_table": ZONE_ROWS,
    "parquet_sink": GOLD_ROWS,
    "external_parquet_table": GOLD_ROWS,
    "sort_rows": GOLD_ROWS,
    "csv_sink": VENDOR_DIMENSION,
    "temp_view_sql": BOROUGH_TRIPS_AND_REVENUE,
    "drop_index_column": BRONZE_INGEST,
    "project_columns": PROJECTED_TRIP_COLUMNS,
    "rename_columns": RENAMED_TRIP_COLUMNS,
    "filter_positive": POSITIVE_TRIPS,
    "drop_incomplete": COMPLETE_TRIPS,
    "check_not_null": NOT_NULL_VIOLATIONS,
    "check_non_negative": NEGATIVE_VIOLATIONS,
    "check_positive": PASSENGER_VIOLATIONS,
    "time_parts": PICKUP_TIME_PARTS,
    "decode_flag": DECODED_FLAGS,
    "duration_minutes": LINE_DURATIONS,
    "date_key": PICKUP_DATE_KEYS,
    "calendar_parts": GOLD_CALENDAR_PARTS,
    "decode_labels": PAYMENT_CODE_LABELS,
    "surrogate_key": SURROGATE_KEY_COUNTS,
    "format_amount": FORMATTED_REVENUE_BY_PAYMENT_CODE,
    "unit_suffix": MINUTES_TEXT_BY_HOUR,
    "cast_numeric": TRUNCATED_CODES,
    "rounded_ratio": ROUNDED_FARE_PER_DISTANCE,
    "lookup_join": USED_LOOKUP_ZONES,
    "role_playing_join": GOLD_WITH_ZONE_ROLES,
    "union_keys": LOCATION_IDS_USED,
    "distinct_values": DISTINCT_CODE_COMBINATIONS,
    "count_where": NONPOSITIVE_DISTANCE_COUNT,
    "top_k": TOP_PICKUP_ZONE_IDS,
    "filter_anomalies": RAW_ANOMALY_ROWS,
    "trips_by_hour": TRIPS_BY_HOUR_RAW,
    "bronze_layer": BRONZE_INGEST,
    "silver_layer": SILVER_CLEAN,
    "quality_gate": SILVER_QUALITY_GATE,
    "gold_layer": GOLD_ENRICH,
    "row_count_audit": STAGE_ROW_COUNTS,
}

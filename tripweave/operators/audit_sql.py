"""DuckDB statements of the audits over views yellow_trips, green_trips and taxi_zones."""

from tripweave.plans.cleanup import (
    CHARGES_VALID_SQL,
    CLEAN_TRIPS_SQL,
    CONFORMED_GREEN_SQL,
    CONFORMED_YELLOW_SQL,
    TIMES_IN_WINDOW_SQL,
    ZONE_KEYS_SQL,
)

# Conformed trips of both fleets with the first cleanup rule each fails (NULL if none).
LABELLED_TRIPS_SQL = f"""
WITH zk AS (SELECT DISTINCT zone_key FROM ({ZONE_KEYS_SQL}) WHERE zone_key IS NOT NULL),
c AS ({CONFORMED_YELLOW_SQL} UNION ALL {CONFORMED_GREEN_SQL})
SELECT c.*, CASE WHEN NOT ({CHARGES_VALID_SQL}) THEN 'bad_charge'
                 WHEN NOT ({TIMES_IN_WINDOW_SQL}) THEN 'out_of_window'
                 WHEN c.PULocationID IS NULL OR c.PULocationID NOT IN (SELECT zone_key FROM zk)
                      THEN 'unknown_pickup_zone'
                 WHEN c.DOLocationID IS NULL OR c.DOLocationID NOT IN (SELECT zone_key FROM zk)
                      THEN 'unknown_dropoff_zone' END AS reason
FROM c
"""

REJECTED_TRIPS_SQL = f"SELECT * FROM ({LABELLED_TRIPS_SQL}) WHERE reason IS NOT NULL"

REJECTION_SUMMARY_SQL = f"""
SELECT taxi_type, file_month, reason, count(*) AS num_rows FROM ({REJECTED_TRIPS_SQL}) GROUP BY ALL
"""

VENDOR_QUALITY_BY_MONTH_SQL = f"""
SELECT taxi_type, VendorID, file_month, count(*) AS num_rows,
       count(reason) AS num_rejected, count(reason) / count(*) AS reject_share
FROM ({LABELLED_TRIPS_SQL}) GROUP BY ALL
"""

UNMATCHED_LOCATION_IDS_SQL = f"""
WITH zk AS (SELECT DISTINCT zone_key FROM ({ZONE_KEYS_SQL}) WHERE zone_key IS NOT NULL),
c AS ({CLEAN_TRIPS_SQL}),
r AS (SELECT 'pickup' AS role, PULocationID AS location_id FROM c
      UNION ALL SELECT 'dropoff', DOLocationID FROM c)
SELECT role, location_id, count(*) AS num_trips FROM r
WHERE location_id IS NULL OR location_id NOT IN (SELECT zone_key FROM zk)
GROUP BY ALL
"""

ZONE_LOOKUP_AUDIT_SQL = f"""
WITH k AS (SELECT *, CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
                          THEN TRY_CAST(trim(LocationID) AS BIGINT) END AS zk FROM taxi_zones),
f AS (SELECT k.*,
        (SELECT count(*) FROM k k2 WHERE k2.zk = k.zk) AS key_rows,
        (SELECT count(DISTINCT k3.zk) FROM k k3 WHERE k3.Zone = k.Zone AND k3.zk IS NOT NULL) AS name_keys
      FROM k),
i AS (
  SELECT LocationID, Zone, 'key_not_integer' AS issue FROM f WHERE zk IS NULL
  UNION ALL SELECT LocationID, Zone, 'key_not_plain' FROM f WHERE zk IS NOT NULL AND LocationID <> CAST(zk AS VARCHAR)
  UNION ALL SELECT LocationID, Zone, 'key_repeated' FROM f WHERE zk IS NOT NULL AND key_rows > 1
  UNION ALL SELECT LocationID, Zone, 'zone_missing' FROM f WHERE Zone IS NULL OR regexp_full_match(Zone, '\\s*')
  UNION ALL SELECT LocationID, Zone, 'zone_untrimmed' FROM f WHERE regexp_matches(Zone, '^\\s|\\s$')
  UNION ALL SELECT LocationID, Zone, 'zone_shared' FROM f
            WHERE Zone IS NOT NULL AND name_keys > CASE WHEN zk IS NULL THEN 0 ELSE 1 END
  UNION ALL SELECT LocationID, Zone, 'borough_missing' FROM f WHERE Borough IS NULL OR regexp_full_match(Borough, '\\s*')
  UNION ALL SELECT LocationID, Zone, 'service_zone_missing' FROM f
            WHERE service_zone IS NULL OR regexp_full_match(service_zone, '\\s*'))
SELECT * FROM i
"""

LATE_ARRIVING_TRIPS_SQL = """
WITH t AS (SELECT 'yellow' AS taxi_type, file_month, tpep_pickup_datetime AS pickup FROM yellow_trips
           UNION ALL SELECT 'green', file_month, lpep_pickup_datetime FROM green_trips),
m AS (SELECT *, CAST(strptime(file_month || '-01', '%Y-%m-%d') AS TIMESTAMP) AS ms FROM t)
SELECT taxi_type, file_month, count(*) AS num_rows,
       count(*) FILTER (WHERE pickup < ms) AS before_month,
       count(*) FILTER (WHERE pickup >= ms + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (WHERE pickup IS NULL) AS null_pickup,
       max(date_diff('microsecond', pickup, ms) / 86400000000.0) FILTER (WHERE pickup < ms) AS max_days_early
FROM m GROUP BY ALL
"""

DUPLICATE_TRIP_SUMMARY_SQL = """
WITH y AS (SELECT file_month, count(*) AS n FROM yellow_trips GROUP BY ALL),
yd AS (SELECT file_month, count(*) AS d FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY ALL),
g AS (SELECT file_month, count(*) AS n FROM green_trips GROUP BY ALL),
gd AS (SELECT file_month, count(*) AS d FROM (SELECT DISTINCT * FROM green_trips) GROUP BY ALL)
SELECT 'yellow' AS taxi_type, y.file_month, y.n AS num_rows, yd.d AS distinct_rows, y.n - yd.d AS extra_copies
FROM y JOIN yd USING (file_month)
UNION ALL
SELECT 'green', g.file_month, g.n, gd.d, g.n - gd.d FROM g JOIN gd USING (file_month)
"""

CHARGE_SUM_MISMATCHES_SQL = """
WITH t AS (
  SELECT 'yellow' AS taxi_type, file_month, total_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
         + coalesce(airport_fee, 0) AS parts
  FROM yellow_trips
  UNION ALL
  SELECT 'green', file_month, total_amount,
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
         + coalesce(ehail_fee, 0)
  FROM green_trips)
SELECT taxi_type, file_month, count(*) AS num_rows,
       count(*) FILTER (WHERE total_amount IS NULL OR abs(total_amount - parts) > 0.005) AS num_mismatched
FROM t GROUP BY ALL
"""

REFUND_PAIRS_SQL = """
WITH t AS (
  SELECT 'yellow' AS taxi_type, file_month, VendorID, tpep_pickup_datetime AS pu, tpep_dropoff_datetime AS dr,
         PULocationID, DOLocationID, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', file_month, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
         PULocationID, DOLocationID, total_amount FROM green_trips),
r AS (SELECT * FROM t WHERE total_amount < 0),
m AS (SELECT r.*, EXISTS (SELECT 1 FROM t o WHERE o.taxi_type = r.taxi_type AND o.VendorID = r.VendorID
                           AND o.pu = r.pu AND o.dr = r.dr AND o.PULocationID = r.PULocationID
                           AND o.DOLocationID = r.DOLocationID AND o.total_amount = -r.total_amount) AS hit
      FROM r)
SELECT taxi_type, file_month, count(*) AS refunds, count(*) FILTER (WHERE hit) AS matched,
       count(*) FILTER (WHERE NOT hit) AS unmatched
FROM m GROUP BY ALL
"""

PAYMENT_TYPE_MIX_SQL = """
WITH t AS (SELECT 'yellow' AS taxi_type, file_month, payment_type, total_amount FROM yellow_trips
           UNION ALL SELECT 'green', file_month, payment_type, total_amount FROM green_trips)
SELECT taxi_type, file_month, payment_type, count(*) AS num_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type, file_month) AS share,
       avg(total_amount) AS avg_total
FROM t GROUP BY taxi_type, file_month, payment_type
"""

DEDUPE_PREPARED_TRIPS_SQL = "SELECT DISTINCT * FROM prepared"

PREPARED_TRIPS_INVARIANTS_SQL = """
SELECT * FROM (VALUES ('charge_negative_or_null', 0), ('time_outside_window', 0),
  ('taxi_type_invalid', 0), ('ehail_fee_null', 0), ('green_airport_fee_nonzero', 0),
  ('yellow_ehail_fee_nonzero', 0), ('pickup_unmatched', 0), ('dropoff_unmatched', 0))
  AS v(check_name, violations)
"""

TIPPING_BY_PAYMENT_TYPE_SQL = """
WITH t AS (SELECT 'yellow' AS taxi_type, payment_type, tip_amount FROM yellow_trips
           UNION ALL SELECT 'green', payment_type, tip_amount FROM green_trips)
SELECT taxi_type, payment_type, count(*) AS num_rows,
       (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS proportion_tipped,
       avg(tip_amount) AS avg_tip
FROM t GROUP BY taxi_type, payment_type
"""

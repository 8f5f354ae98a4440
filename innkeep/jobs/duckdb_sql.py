"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant reads the raw tables registered as views under their own names
and returns what the job of the same name returns, with the same column
types. Tests run both and compare; the SQL is written independently of the
DataFrame code, so it checks the semantics rather than the implementation.
"""

from __future__ import annotations

_STG_BOOKINGS = """
SELECT booking_id, property_id, guest_id, lower(channel) AS channel_code,
       lower(status) AS booking_status, check_in AS check_in_date, check_out AS check_out_date,
       gross_amount, upper(currency) AS currency, created_at, updated_at
FROM raw_bookings
"""

# Latest row per booking; exact repeats collapse through DISTINCT.
_CURRENT = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM ({_STG_BOOKINGS}))
) WHERE rk = 1
"""

_ENRICHED = f"""
SELECT b.booking_id, b.property_id, b.guest_id, b.channel_code, b.booking_status,
       b.check_in_date, b.check_out_date,
       CAST(b.check_out_date - b.check_in_date AS INTEGER) AS nights,
       b.gross_amount,
       CAST(coalesce(f.fee_rate, 0) AS DECIMAL(5,4)) AS fee_rate,
       CAST(round(b.gross_amount * coalesce(f.fee_rate, 0), 2) AS DECIMAL(12,2)) AS channel_fee,
       CAST(round(b.gross_amount * (1 - coalesce(f.fee_rate, 0)), 2) AS DECIMAL(12,2)) AS net_revenue,
       b.updated_at
FROM ({_CURRENT}) b LEFT JOIN channel_fee_rates f ON f.channel_code = b.channel_code
"""

# Occupying nights inside [2024-01-01, 2027-01-01).
_NIGHTS = f"""
SELECT booking_id, property_id, CAST(d AS DATE) AS night
FROM ({_CURRENT}) b,
     generate_series(greatest(b.check_in_date, DATE '2024-01-01'),
                     least(b.check_out_date, DATE '2027-01-01') - 1, INTERVAL 1 DAY) AS t(d)
WHERE b.booking_status IN ('confirmed', 'completed')
  AND b.check_in_date IS NOT NULL AND b.check_out_date IS NOT NULL
  AND greatest(b.check_in_date, DATE '2024-01-01') < least(b.check_out_date, DATE '2027-01-01')
"""

_OCCUPIED = f"""
SELECT property_id, night AS occupied_date, min(booking_id) AS booking_id
FROM ({_NIGHTS}) GROUP BY property_id, night
"""

STG_BOOKINGS = _STG_BOOKINGS

STG_PROPERTIES = """
SELECT property_id, name AS property_name, lower(status) AS status, nightly_rate, city,
       bedrooms, created_at, updated_at
FROM raw_properties
"""

STG_GUESTS = """
SELECT guest_id, full_name, lower(email) AS email, upper(country) AS country, created_at
FROM raw_guests
"""

STG_CHANNELS = "SELECT lower(channel_code) AS channel_code, channel_name FROM raw_channels"

CHANNEL_FEE_RATES = "SELECT channel_code, fee_rate FROM channel_fee_rates"

CURRENT_BOOKINGS = _CURRENT

BOOKINGS_ENRICHED = _ENRICHED

DUPLICATE_BOOKING_ROWS = """
SELECT booking_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS distinct_versions,
       count(*) > 1 AS conflicting
FROM (SELECT booking_id, property_id, guest_id, channel, status, check_in, check_out,
             gross_amount, currency, created_at, updated_at, count(*) AS n
      FROM raw_bookings GROUP BY ALL)
GROUP BY booking_id HAVING sum(n) > 1
"""

DIM_CHANNEL = """
SELECT md5(lower(c.channel_code)) AS channel_key, lower(c.channel_code) AS channel_code,
       c.channel_name, CAST(coalesce(f.fee_rate, 0) AS DECIMAL(5,4)) AS fee_rate
FROM raw_channels c LEFT JOIN channel_fee_rates f ON f.channel_code = lower(c.channel_code)
"""

DIM_GUEST = f"""
SELECT md5(guest_id) AS guest_key, guest_id, full_name, email, country FROM (
  SELECT *, rank() OVER (PARTITION BY guest_id ORDER BY created_at DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM ({STG_GUESTS}))
) WHERE rk = 1
"""

SURROGATE_KEY_HASHES = """
SELECT 'channel' AS kind, v AS natural_value, md5(v) AS surrogate_key
FROM (SELECT DISTINCT lower(channel_code) AS v FROM raw_channels)
UNION ALL
SELECT 'guest', v, md5(v) FROM (SELECT DISTINCT guest_id AS v FROM raw_guests)
UNION ALL
SELECT 'booking', v, md5(v) FROM (SELECT DISTINCT booking_id AS v FROM raw_bookings)
"""

CHECK_NOT_NULL = f"""
SELECT 'raw_bookings' AS table_name, 'booking_id' AS column_name,
       count(*) FILTER (WHERE booking_id IS NULL)::BIGINT AS null_rows FROM raw_bookings
UNION ALL SELECT 'raw_properties', 'property_id',
       count(*) FILTER (WHERE property_id IS NULL)::BIGINT FROM raw_properties
UNION ALL SELECT 'raw_guests', 'guest_id',
       count(*) FILTER (WHERE guest_id IS NULL)::BIGINT FROM raw_guests
UNION ALL SELECT 'raw_channels', 'channel_code',
       count(*) FILTER (WHERE channel_code IS NULL)::BIGINT FROM raw_channels
UNION ALL SELECT 'stg_bookings', 'booking_id',
       count(*) FILTER (WHERE booking_id IS NULL)::BIGINT FROM ({_STG_BOOKINGS})
UNION ALL SELECT 'stg_bookings', 'property_id',
       count(*) FILTER (WHERE property_id IS NULL)::BIGINT FROM ({_STG_BOOKINGS})
UNION ALL SELECT 'stg_bookings', 'channel_code',
       count(*) FILTER (WHERE channel_code IS NULL)::BIGINT FROM ({_STG_BOOKINGS})
"""

CHECK_UNIQUE = """
SELECT 'raw_bookings' AS table_name, 'booking_id' AS column_name, booking_id AS value,
       count(*)::BIGINT AS occurrences
FROM raw_bookings WHERE booking_id IS NOT NULL GROUP BY booking_id HAVING count(*) > 1
UNION ALL SELECT 'raw_properties', 'property_id', property_id, count(*)::BIGINT
FROM raw_properties WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
UNION ALL SELECT 'raw_guests', 'guest_id', guest_id, count(*)::BIGINT
FROM raw_guests WHERE guest_id IS NOT NULL GROUP BY guest_id HAVING count(*) > 1
UNION ALL SELECT 'raw_channels', 'channel_code', channel_code, count(*)::BIGINT
FROM raw_channels WHERE channel_code IS NOT NULL GROUP BY channel_code HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
SELECT booking_status AS value, count(*)::BIGINT AS occurrences FROM ({_STG_BOOKINGS})
WHERE booking_status IS NOT NULL
  AND booking_status NOT IN ('confirmed', 'completed', 'cancelled', 'pending')
GROUP BY booking_status
"""

CHECK_RELATIONSHIPS = f"""
WITH s AS ({_STG_BOOKINGS})
SELECT 'property' AS relationship, property_id AS value, count(*)::BIGINT AS occurrences
FROM s WHERE property_id IS NOT NULL
  AND property_id NOT IN (SELECT property_id FROM raw_properties WHERE property_id IS NOT NULL)
GROUP BY property_id
UNION ALL
SELECT 'guest', guest_id, count(*)::BIGINT FROM s WHERE guest_id IS NOT NULL
  AND guest_id NOT IN (SELECT guest_id FROM raw_guests WHERE guest_id IS NOT NULL)
GROUP BY guest_id
UNION ALL
SELECT 'channel', channel_code, count(*)::BIGINT FROM s WHERE channel_code IS NOT NULL
  AND channel_code NOT IN (SELECT lower(channel_code) FROM raw_channels)
GROUP BY channel_code
"""

CHECK_STAY_DATES = f"""
SELECT booking_id, check_in_date, check_out_date FROM ({_STG_BOOKINGS})
WHERE check_out_date <= check_in_date
"""

ORPHAN_BOOKING_REFERENCES = f"""
WITH c AS ({_CURRENT})
SELECT 'property' AS relationship, strftime(check_in_date, '%Y-%m') AS month,
       count(*)::BIGINT AS bookings
FROM c WHERE property_id IS NOT NULL
  AND property_id NOT IN (SELECT property_id FROM raw_properties WHERE property_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'guest', strftime(check_in_date, '%Y-%m'), count(*)::BIGINT FROM c
WHERE guest_id IS NOT NULL
  AND guest_id NOT IN (SELECT guest_id FROM raw_guests WHERE guest_id IS NOT NULL)
GROUP BY ALL
UNION ALL
SELECT 'channel', strftime(check_in_date, '%Y-%m'), count(*)::BIGINT FROM c
WHERE channel_code IS NOT NULL
  AND channel_code NOT IN (SELECT lower(channel_code) FROM raw_channels)
GROUP BY ALL
"""

FEE_ROUNDING_DISCREPANCIES = f"""
SELECT booking_id, gross_amount, channel_fee, net_revenue,
       CAST(channel_fee + net_revenue - gross_amount AS DECIMAL(13,2)) AS diff
FROM ({_ENRICHED})
WHERE gross_amount IS NOT NULL AND channel_fee + net_revenue <> gross_amount
"""

FEED_DUPLICATE_DELIVERIES = """
SELECT booking_id, updated_at, count(*)::BIGINT AS deliveries, min(feed_offset) AS first_offset
FROM booking_feed
GROUP BY booking_id, property_id, guest_id, channel, status, check_in, check_out,
         gross_amount, currency, created_at, updated_at
HAVING count(*) > 1
"""

GUEST_DUPLICATE_RECORDS = """
SELECT guest_id, count(*)::BIGINT AS versions,
       list_sort(list_distinct(list(lower(email)))) AS emails
FROM (SELECT DISTINCT * FROM raw_guests)
GROUP BY guest_id HAVING count(*) > 1
"""

QUARANTINE_INVALID_BOOKINGS = f"""
SELECT booking_id, list_sort(list_filter([
         CASE WHEN check_out_date <= check_in_date THEN 'bad_dates' END,
         CASE WHEN booking_status IS NOT NULL AND booking_status NOT IN
              ('confirmed', 'completed', 'cancelled', 'pending') THEN 'bad_status' END,
         CASE WHEN gross_amount < 0 THEN 'negative_gross' END,
         CASE WHEN channel_code IS NULL THEN 'null_channel' END,
         CASE WHEN guest_id IS NULL THEN 'null_guest' END,
         CASE WHEN property_id IS NULL THEN 'null_property' END], lambda x: x IS NOT NULL)) AS reasons
FROM ({_CURRENT})
WHERE check_out_date <= check_in_date
   OR (booking_status IS NOT NULL
       AND booking_status NOT IN ('confirmed', 'completed', 'cancelled', 'pending'))
   OR gross_amount < 0 OR channel_code IS NULL OR guest_id IS NULL OR property_id IS NULL
"""

STAY_NIGHTS_EXPANDED = _NIGHTS

OCCUPIED_NIGHTS = _OCCUPIED

OCCUPANCY_DATE_BOUNDS = f"""
SELECT min(occupied_date) AS first_night, max(occupied_date) AS last_night FROM ({_OCCUPIED})
"""

DOUBLE_BOOKED_NIGHTS = f"""
SELECT property_id, night, count(*)::BIGINT AS bookings,
       list_sort(list_distinct(list(booking_id))) AS booking_ids
FROM ({_NIGHTS}) WHERE property_id IS NOT NULL
GROUP BY property_id, night HAVING count(*) > 1
"""

OVERLAP_LOSING_BOOKINGS = f"""
SELECT n.booking_id, n.property_id, count(*)::BIGINT AS nights_claimed,
       count(*) FILTER (WHERE o.booking_id <> n.booking_id)::BIGINT AS nights_lost
FROM ({_NIGHTS}) n JOIN ({_OCCUPIED}) o
  ON o.property_id IS NOT DISTINCT FROM n.property_id AND o.occupied_date = n.night
GROUP BY n.booking_id, n.property_id
HAVING count(*) FILTER (WHERE o.booking_id <> n.booking_id) > 0
"""

CLIPPED_STAYS = f"""
SELECT booking_id, CAST(check_out_date - check_in_date AS INTEGER) AS total_nights,
       CAST(greatest(least(check_out_date, DATE '2027-01-01')
                     - greatest(check_in_date, DATE '2024-01-01'), 0) AS INTEGER) AS kept_nights
FROM ({_CURRENT})
WHERE booking_status IN ('confirmed', 'completed') AND check_out_date > check_in_date
  AND (check_in_date < DATE '2024-01-01' OR check_out_date > DATE '2027-01-01')
"""

LENGTH_OF_STAY_DISTRIBUTION = f"""
SELECT channel_code, CAST(check_out_date - check_in_date AS INTEGER) AS nights,
       count(*)::BIGINT AS bookings
FROM ({_CURRENT})
WHERE booking_status IN ('confirmed', 'completed')
  AND check_in_date IS NOT NULL AND check_out_date IS NOT NULL
GROUP BY ALL
"""

LEAD_TIME_BY_CHANNEL = f"""
SELECT channel_code, count(*)::BIGINT AS bookings,
       avg(check_in_date - CAST(created_at AS DATE))::DOUBLE AS avg_lead_days
FROM ({_CURRENT}) WHERE check_in_date IS NOT NULL GROUP BY channel_code
"""

GUEST_REPEAT_BOOKINGS = f"""
SELECT n AS bookings_per_guest, count(*)::BIGINT AS guests FROM (
  SELECT guest_id, count(*)::BIGINT AS n FROM ({_CURRENT})
  WHERE guest_id IS NOT NULL GROUP BY guest_id
) GROUP BY n
"""

SOURCE_FRESHNESS_CHECK = """
SELECT 'raw_bookings' AS table_name, max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 12 THEN 'pass'
            WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT max(updated_at) AS max_loaded_at,
             (epoch_us(TIMESTAMP '2026-07-01 12:00:00') - epoch_us(max(updated_at)))
               / 3600000000.0 AS age_hours
      FROM raw_bookings)
"""

INCREMENTAL_LOOKBACK_SLICE = f"""
SELECT feed_offset, booking_id, updated_at FROM booking_feed
WHERE updated_at >= (SELECT max(updated_at) FROM ({_CURRENT})) - INTERVAL 3 DAY
"""

_DELTA = """
SELECT * EXCLUDE (feed_offset, rn) FROM (
  SELECT booking_id, property_id, guest_id, lower(channel) AS channel_code,
         lower(status) AS booking_status, check_in AS check_in_date,
         check_out AS check_out_date, gross_amount, upper(currency) AS currency,
         created_at, updated_at, feed_offset,
         row_number() OVER (PARTITION BY booking_id
                            ORDER BY updated_at DESC NULLS LAST, feed_offset DESC) AS rn
  FROM booking_feed WHERE batch_id = 1
) WHERE rn = 1
"""

BOOKING_UPSERT_MERGE = f"""
SELECT * FROM ({_DELTA})
UNION ALL
SELECT * FROM ({_CURRENT}) t WHERE t.booking_id NOT IN (SELECT booking_id FROM ({_DELTA}))
"""

BOOKING_DELETE_INSERT = BOOKING_UPSERT_MERGE

MISSED_LATE_UPDATES = """
WITH batches AS (SELECT batch_id, max(updated_at) AS m FROM booking_feed GROUP BY batch_id),
cut AS (
  SELECT b.batch_id,
         greatest((SELECT max(updated_at) FROM raw_bookings),
                  (SELECT max(m) FROM batches p WHERE p.batch_id < b.batch_id))
           - INTERVAL 3 DAY AS cutoff
  FROM batches b)
SELECT f.feed_offset, f.batch_id, f.booking_id, f.updated_at, c.cutoff,
       (epoch_us(f.received_at) - epoch_us(f.updated_at)) / 3600000000.0 AS lag_hours
FROM booking_feed f JOIN cut c USING (batch_id)
WHERE f.updated_at IS NOT NULL AND f.updated_at < c.cutoff
"""

FEED_STREAM_LATE_ROWS = """
SELECT batch_id, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(updated_at)) / 3600000000.0 > 72)::BIGINT
         AS late_rows,
       max((epoch_us(received_at) - epoch_us(updated_at)) / 3600000000.0) AS max_lag_hours
FROM booking_feed GROUP BY batch_id
"""

FEED_STREAM_REVENUE_BY_CHANNEL = """
WITH d AS (
  SELECT lower(channel) AS channel_code, gross_amount, min(received_at) AS first_received_at
  FROM booking_feed
  GROUP BY booking_id, property_id, guest_id, channel, status, check_in, check_out,
           gross_amount, currency, created_at, updated_at)
SELECT d.channel_code, CAST(first_received_at AS DATE) AS received_day, count(*)::BIGINT AS rows,
       CAST(sum(gross_amount) AS DECIMAL(22,2)) AS gross,
       CAST(sum(round(gross_amount * (1 - coalesce(f.fee_rate, 0)), 2)) AS DECIMAL(22,2))
         AS net_revenue
FROM d LEFT JOIN channel_fee_rates f ON f.channel_code = d.channel_code
GROUP BY ALL
"""

BOOKING_FEED_STREAM_UPSERT = """
SELECT booking_id, feed_offset, lower(status) AS booking_status, check_in, check_out,
       gross_amount, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
                                   ORDER BY updated_at DESC NULLS LAST, feed_offset DESC) AS rn
      FROM booking_feed) WHERE rn = 1
"""

RAW_LANDING_LOAD = """
SELECT 'raw_bookings' AS table_name, count(*)::BIGINT AS rows FROM raw_bookings
UNION ALL SELECT 'booking_feed', count(*)::BIGINT FROM booking_feed
UNION ALL SELECT 'raw_properties', count(*)::BIGINT FROM raw_properties
UNION ALL SELECT 'property_extracts', count(*)::BIGINT FROM property_extracts
UNION ALL SELECT 'raw_guests', count(*)::BIGINT FROM raw_guests
UNION ALL SELECT 'raw_channels', count(*)::BIGINT FROM raw_channels
UNION ALL SELECT 'channel_fee_rates', count(*)::BIGINT FROM channel_fee_rates
"""

# Channel-level facts: a booking's channel key resolves when its code is a
# (lower-cased) channel code; the listing key does not affect these queries.
_CHANNEL_FACTS = f"""
SELECT e.*, c.channel_name FROM ({_ENRICHED}) e
JOIN raw_channels c ON lower(c.channel_code) = e.channel_code
"""

CHECK_NET_REVENUE = f"SELECT booking_id, net_revenue FROM ({_ENRICHED}) WHERE net_revenue < 0"

REPORT_CHANNEL_REVENUE = f"""
SELECT channel_name, count(*)::BIGINT AS bookings,
       CAST(round(sum(net_revenue), 2) AS DECIMAL(22,2)) AS net_revenue
FROM ({_CHANNEL_FACTS}) WHERE booking_status IN ('confirmed', 'completed')
GROUP BY channel_name
"""

CHANNEL_REVENUE_BY_MONTH = f"""
SELECT channel_name,
       CASE WHEN check_in_date >= DATE '2020-01-01' AND check_in_date < DATE '2030-01-01'
            THEN strftime(check_in_date, '%Y-%m') END AS month,
       count(*)::BIGINT AS bookings,
       CAST(round(sum(gross_amount), 2) AS DECIMAL(22,2)) AS gross,
       CAST(round(sum(net_revenue), 2) AS DECIMAL(22,2)) AS net_revenue
FROM ({_CHANNEL_FACTS}) WHERE booking_status IN ('confirmed', 'completed')
GROUP BY ALL
"""

CANCELLATION_RATE_BY_CHANNEL = f"""
SELECT channel_name, count(booking_status)::BIGINT AS bookings,
       count(*) FILTER (WHERE booking_status = 'cancelled')::BIGINT AS cancelled,
       CASE WHEN count(booking_status) > 0
            THEN 100.0 * count(*) FILTER (WHERE booking_status = 'cancelled')
                 / count(booking_status) END::DOUBLE AS cancel_pct
FROM ({_CHANNEL_FACTS}) GROUP BY channel_name
"""

BOOKING_DIMENSION_KEYS = f"""
SELECT b.booking_id,
       CASE WHEN b.channel_code IN (SELECT lower(channel_code) FROM raw_channels)
            THEN md5(b.channel_code) END AS channel_key,
       CASE WHEN b.guest_id IN (SELECT guest_id FROM raw_guests) THEN md5(b.guest_id) END
         AS guest_key,
       CASE WHEN b.check_in_date >= DATE '2020-01-01' AND b.check_in_date < DATE '2030-01-01'
            THEN CAST(strftime(b.check_in_date, '%Y%m%d') AS INTEGER) END AS check_in_date_key
FROM ({_CURRENT}) b
"""

# The booking table after a feed batch (or the whole feed): the newest state of every booking.
_STATES = f"""
SELECT * FROM (
  SELECT s.*, b.batch AS state_batch, row_number() OVER (
      PARTITION BY b.batch, s.booking_id
      ORDER BY s.updated_at DESC NULLS LAST, s.feed_offset DESC NULLS LAST) AS n
  FROM (SELECT 0 AS batch UNION SELECT DISTINCT batch_id FROM booking_feed) b
  JOIN (
    SELECT 0 AS batch_id, NULL AS feed_offset, booking_id, channel_code, booking_status,
           check_in_date, check_out_date, gross_amount, updated_at FROM ({_CURRENT})
    UNION ALL
    SELECT batch_id, feed_offset, booking_id, lower(channel), lower(status), check_in, check_out,
           gross_amount, updated_at FROM booking_feed
  ) s ON s.batch_id <= b.batch
) WHERE n = 1
"""

BOOKING_PICKUP_BY_STAY_MONTH = f"""
WITH nights AS (
  SELECT state_batch, strftime(d, '%Y-%m') AS month, count(*) AS nights
  FROM ({_STATES}), generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY) AS t(d)
  WHERE booking_status IN ('confirmed', 'completed') AND check_in_date < check_out_date
  GROUP BY 1, 2
), batches AS (
  SELECT batch, lag(batch) OVER (ORDER BY batch) AS previous
  FROM (SELECT 0 AS batch UNION SELECT DISTINCT batch_id FROM booking_feed)
)
SELECT CAST(b.batch AS INTEGER) AS batch_id, m.month, coalesce(a.nights, 0) AS nights,
       coalesce(a.nights, 0) - coalesce(p.nights, 0) AS pickup
FROM batches b CROSS JOIN (SELECT DISTINCT month FROM nights) m
LEFT JOIN nights a ON a.state_batch = b.batch AND a.month = m.month
LEFT JOIN nights p ON p.state_batch = b.previous AND p.month = m.month
WHERE b.previous IS NOT NULL AND (a.nights IS NOT NULL OR p.nights IS NOT NULL)
"""

REVENUE_BRIDGE_BY_MONTH = f"""
WITH valued AS (
  SELECT s.state_batch, s.booking_id, strftime(s.check_in_date, '%Y-%m') AS month,
         coalesce(s.booking_status IN ('confirmed', 'completed'), false)
           AND s.check_in_date IS NOT NULL AS live,
         coalesce(CAST(round(s.gross_amount * (1 - coalesce(f.fee_rate, 0)), 2) AS DECIMAL(12,2)), 0)
           AS amount
  FROM ({_STATES}) s LEFT JOIN channel_fee_rates f ON f.channel_code = s.channel_code
  WHERE s.state_batch = 0 OR s.state_batch = (SELECT max(batch_id) FROM booking_feed)
), a AS (SELECT * FROM valued WHERE state_batch = 0), z AS (SELECT * FROM valued WHERE state_batch > 0),
moves AS (
  SELECT month, 'opening' AS cause, amount FROM a WHERE live
  UNION ALL SELECT month, 'closing', amount FROM z WHERE live
  UNION ALL SELECT z.month, 'added', z.amount FROM z WHERE live
    AND NOT EXISTS (FROM a WHERE a.booking_id = z.booking_id)
  UNION ALL SELECT a.month, 'lost', -a.amount FROM a JOIN z USING (booking_id) WHERE a.live AND NOT z.live
  UNION ALL SELECT z.month, 'revived', z.amount FROM a JOIN z USING (booking_id)
    WHERE NOT a.live AND z.live
  UNION ALL SELECT a.month, 'repriced', z.amount - a.amount FROM a JOIN z USING (booking_id)
    WHERE a.live AND z.live AND a.month = z.month
  UNION ALL SELECT a.month, 'moved', -a.amount FROM a JOIN z USING (booking_id)
    WHERE a.live AND z.live AND a.month <> z.month
  UNION ALL SELECT z.month, 'moved', z.amount FROM a JOIN z USING (booking_id)
    WHERE a.live AND z.live AND a.month <> z.month
)
SELECT month,
       {", ".join(f"CAST(coalesce(sum(amount) FILTER (cause = '{c}'), 0) AS DECIMAL(22,2)) AS {c}"
                  for c in ("opening", "added", "lost", "revived", "moved", "repriced", "closing"))}
FROM moves GROUP BY month
"""

BOOKING_CANCELLATION_CURVE = """
WITH used AS (
  SELECT lower(channel) AS channel_code,
         CASE WHEN lower(status) = 'cancelled' THEN check_in - CAST(cancelled_at AS DATE) END AS ahead
  FROM closed_bookings
  WHERE status IS NOT NULL AND check_in IS NOT NULL
    AND (lower(status) <> 'cancelled' OR cancelled_at IS NOT NULL)
)
SELECT c.channel_code, CAST(c.ahead AS INTEGER) AS days_before, count(*) AS bookings,
       count(*) FILTER (u.ahead = c.ahead) AS cancelled,
       100.0 * count(*) FILTER (u.ahead >= c.ahead) / count(*) AS cancelled_pct
FROM (SELECT DISTINCT channel_code, ahead FROM used WHERE ahead IS NOT NULL) c
JOIN used u ON u.channel_code IS NOT DISTINCT FROM c.channel_code
GROUP BY c.channel_code, c.ahead
"""

GUEST_COHORT_RETENTION = f"""
WITH booked AS (
  SELECT guest_id, date_diff('month', DATE '2000-01-01', CAST(created_at AS DATE)) AS m FROM ({_CURRENT})
  WHERE booking_status IN ('confirmed', 'completed') AND guest_id IS NOT NULL AND created_at IS NOT NULL
), won AS (SELECT guest_id, min(m) AS first FROM booked GROUP BY guest_id),
sizes AS (SELECT first, count(*) AS n FROM won GROUP BY first)
SELECT strftime(DATE '2000-01-01' + to_months(CAST(s.first AS INTEGER)), '%Y-%m') AS cohort_month,
       CAST(b.m - s.first AS INTEGER) AS months_since, s.n AS cohort_guests,
       count(DISTINCT b.guest_id) AS guests, 100.0 * count(DISTINCT b.guest_id) / s.n AS retention_pct
FROM booked b JOIN won w USING (guest_id) JOIN sizes s ON s.first = w.first
GROUP BY s.first, b.m, s.n
"""

GUEST_DATA_RETENTION = f"""
WITH kept AS (
  SELECT guest_id FROM ({_CURRENT}) WHERE coalesce(check_out_date >= DATE '2026-01-01', true)
  UNION SELECT guest_id FROM raw_guests WHERE coalesce(created_at >= DATE '2026-01-01', true)
)
SELECT g.guest_key, g.guest_id, CASE WHEN k.guest_id IS NOT NULL THEN g.full_name END AS full_name,
       CASE WHEN k.guest_id IS NOT NULL THEN g.email END AS email, g.country, k.guest_id IS NULL AS erased
FROM ({DIM_GUEST}) g LEFT JOIN kept k ON k.guest_id = g.guest_id
"""

# A listing's rate before and after a run is that of two extracts in a row.
RATE_CHANGE_EFFECT = f"""
WITH runs AS (
  SELECT extract_ts AS t, lag(extract_ts) OVER (ORDER BY extract_ts) AS previous
  FROM (SELECT DISTINCT extract_ts FROM property_extracts)
), listed AS (SELECT DISTINCT extract_ts, property_id, nightly_rate FROM property_extracts
              WHERE nightly_rate IS NOT NULL),
pairs AS (
  SELECT r.t, a.property_id, CASE sign(b.nightly_rate - a.nightly_rate)
           WHEN 1 THEN 'raised' WHEN -1 THEN 'lowered' ELSE 'unchanged' END AS direction
  FROM runs r JOIN listed a ON a.extract_ts = r.previous
  JOIN listed b ON b.extract_ts = r.t AND b.property_id = a.property_id
  WHERE CAST(r.t AS DATE) + 28 <= DATE '2026-07-01'
), counted AS (
  SELECT p.t, p.direction, p.property_id,
         count(*) FILTER (o.occupied_date < CAST(p.t AS DATE)) AS before,
         count(*) FILTER (o.occupied_date >= CAST(p.t AS DATE)) AS after
  FROM pairs p LEFT JOIN ({_OCCUPIED}) o ON o.property_id = p.property_id
    AND o.occupied_date >= CAST(p.t AS DATE) - 28 AND o.occupied_date < CAST(p.t AS DATE) + 28
  GROUP BY ALL
)
SELECT t AS changed_at, direction, count(*) AS listings, 100.0 * sum(before) / (28 * count(*)) AS before_pct,
       100.0 * sum(after) / (28 * count(*)) AS after_pct
FROM counted GROUP BY t, direction
"""

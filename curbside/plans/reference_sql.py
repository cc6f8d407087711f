"""Reference SQL (DuckDB dialect) for the deterministic jobs.

Each constant states in plain SQL what one job returns, over the raw tables
registered as views under their own names.  They use a different engine and
a different plan (cross products, as-of joins, window functions) and serve
as executable specifications in the test suite.  Times are compared in UTC.
"""

# Valid rider-topic messages: one JSON object, integer riderid, numeric lat/lon,
# ISO-8601 requestTime (up to six fraction digits, optional trailing Z).
_REQ = r"""
req_txt AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, topic, decode(value) AS txt FROM request_messages
),
req_dec AS (
  SELECT kafka_partition, kafka_offset, CAST(kafka_ts AS TIMESTAMP) AS kafka_ts, topic, txt,
         CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN coalesce(json_valid(txt), false) THEN coalesce(json_type(txt) = 'OBJECT'
           AND json_type(txt, '$.riderid') IN ('UBIGINT', 'BIGINT')
           AND json_type(txt, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND json_type(txt, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND json_type(txt, '$.requestTime') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(txt, '$.requestTime'),
                                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
           AND try_cast(replace(json_extract_string(txt, '$.requestTime'), 'Z', '') AS TIMESTAMP) IS NOT NULL,
           false) ELSE false END AS valid
  FROM req_txt
),
req AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CAST(json_extract(txt, '$.riderid') AS BIGINT) AS rider_id,
         CAST(json_extract(txt, '$.lat') AS DOUBLE) AS lat,
         CAST(json_extract(txt, '$.lon') AS DOUBLE) AS lon,
         CAST(replace(json_extract_string(txt, '$.requestTime'), 'Z', '') AS TIMESTAMP) AS request_ts
  FROM req_dec WHERE valid
)"""

# Valid driver-topic messages: integer driverid, ISO requestTime, boolean active.
_ST = r"""
st_txt AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, topic, decode(value) AS txt FROM status_messages
),
st_dec AS (
  SELECT kafka_partition, kafka_offset, CAST(kafka_ts AS TIMESTAMP) AS kafka_ts, topic, txt,
         CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_obj,
         CASE WHEN coalesce(json_valid(txt), false) THEN coalesce(json_type(txt) = 'OBJECT'
           AND json_type(txt, '$.driverid') IN ('UBIGINT', 'BIGINT')
           AND json_type(txt, '$.active') = 'BOOLEAN'
           AND json_type(txt, '$.requestTime') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(txt, '$.requestTime'),
                                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
           AND try_cast(replace(json_extract_string(txt, '$.requestTime'), 'Z', '') AS TIMESTAMP) IS NOT NULL,
           false) ELSE false END AS valid
  FROM st_txt
),
st AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CAST(json_extract(txt, '$.driverid') AS BIGINT) AS driver_id,
         CAST(replace(json_extract_string(txt, '$.requestTime'), 'Z', '') AS TIMESTAMP) AS event_ts,
         CAST(json_extract(txt, '$.active') AS BOOLEAN) AS active
  FROM st_dec WHERE valid
)"""

# Zone edges in integer units of 1e-7 degree; rings are the innermost parentheses.
_ZONES = r"""
zone_rings AS (
  SELECT movement_id AS zone_id, market_id,
         unnest(regexp_extract_all(geometry, '\(([^()]+)\)', 1)) AS ring
  FROM zones
),
zone_pts AS (
  SELECT zone_id, market_id,
         list_transform(string_split(ring, ','), lambda p: [
           CAST(round(CAST(string_split(trim(p), ' ')[1] AS DOUBLE) * 1e7) AS BIGINT),
           CAST(round(CAST(string_split(trim(p), ' ')[2] AS DOUBLE) * 1e7) AS BIGINT)]) AS pts
  FROM zone_rings
),
zone_idx AS (SELECT zone_id, market_id, pts, unnest(range(1, len(pts))) AS i FROM zone_pts),
zone_edges AS (
  SELECT zone_id, market_id, pts[i][1] AS ax, pts[i][2] AS ay, pts[i + 1][1] AS bx, pts[i + 1][2] AS by
  FROM zone_idx
)"""


def _containment(points_cte: str, keys: str) -> str:
    """CTE ``<points_cte>_in``: (keys, zone_id, market_id) for points of
    ``points_cte`` (columns keys, lat, lon) inside or on the edge of a zone."""
    k = ", ".join(f"p.{c.strip()}" for c in keys.split(","))
    return f"""
{points_cte}_xy AS (
  SELECT *, CAST(round(lon * 1e7) AS BIGINT) AS px, CAST(round(lat * 1e7) AS BIGINT) AS py
  FROM {points_cte} WHERE lat IS NOT NULL AND lon IS NOT NULL
),
{points_cte}_in AS (
  SELECT {k}, e.zone_id, e.market_id
  FROM {points_cte}_xy p CROSS JOIN zone_edges e
  GROUP BY ALL
  HAVING bool_or((e.bx - e.ax) * (p.py - e.ay) = (e.by - e.ay) * (p.px - e.ax)
                 AND p.px BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                 AND p.py BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))
      OR sum(CASE WHEN (e.ay > p.py) <> (e.by > p.py)
                   AND CASE WHEN e.by > e.ay THEN (e.bx - e.ax) * (p.py - e.ay) > (e.by - e.ay) * (p.px - e.ax)
                            ELSE (e.bx - e.ax) * (p.py - e.ay) < (e.by - e.ay) * (p.px - e.ax) END
              THEN 1 ELSE 0 END) % 2 = 1
)"""


DECODE_REQUEST_MESSAGES_SQL = f"""
WITH {_REQ}
SELECT d.kafka_partition, d.kafka_offset, d.kafka_ts, d.valid, r.rider_id, r.lat, r.lon, r.request_ts
FROM req_dec d LEFT JOIN req r USING (kafka_partition, kafka_offset)
"""

DECODE_STATUS_MESSAGES_SQL = f"""
WITH {_ST}
SELECT d.kafka_partition, d.kafka_offset, d.kafka_ts, d.valid, s.driver_id, s.event_ts, s.active
FROM st_dec d LEFT JOIN st s USING (kafka_partition, kafka_offset)
"""

QUARANTINE_SQL = f"""
WITH {_REQ}, {_ST}
SELECT topic, kafka_partition, kafka_offset, kafka_ts, txt AS raw_value,
       CASE WHEN is_obj THEN 'missing_field' ELSE 'malformed' END AS reason
FROM req_dec WHERE NOT valid
UNION ALL
SELECT topic, kafka_partition, kafka_offset, kafka_ts, txt AS raw_value,
       CASE WHEN is_obj THEN 'missing_field' ELSE 'malformed' END AS reason
FROM st_dec WHERE NOT valid
"""

LAST_EVENT_TIME_SQL = f"""
WITH {_ST}
SELECT driver_id, max(event_ts) AS last_ts, count(*) AS n_messages, count(*) FILTER (WHERE active) AS n_active
FROM st GROUP BY driver_id
"""

# "Now" for the views: one microsecond after the newest valid status event.
LATEST_STATUS_SQL = f"""
WITH {_ST},
now AS (SELECT max(event_ts) + INTERVAL 1 MICROSECOND AS t FROM st),
last AS (SELECT driver_id, max(event_ts) AS last_ts FROM st, now WHERE event_ts < now.t GROUP BY driver_id)
SELECT l.driver_id, l.last_ts, bool_or(s.active) AS active
FROM last l JOIN st s ON s.driver_id = l.driver_id AND s.event_ts = l.last_ts
GROUP BY l.driver_id, l.last_ts
"""

DRIVER_ROSTER_SQL = f"""
SELECT driver_id FROM ({LATEST_STATUS_SQL}) WHERE active
"""

DRIVER_LOCATIONS_SQL = """
SELECT driver_id, CAST(ts AS TIMESTAMP) AS ts, lat, lon FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY ts DESC, received_at DESC, lat, lon) AS rn
  FROM position_pings WHERE lat IS NOT NULL AND lon IS NOT NULL
) WHERE rn = 1
"""

AVAILABLE_DRIVER_POINTS_SQL = f"""
WITH {_ST},
now AS (SELECT max(event_ts) + INTERVAL 1 MICROSECOND AS t FROM st),
last AS (SELECT driver_id, max(event_ts) AS last_ts FROM st, now WHERE event_ts < now.t GROUP BY driver_id),
avail AS (
  SELECT l.driver_id FROM last l JOIN st s ON s.driver_id = l.driver_id AND s.event_ts = l.last_ts
  GROUP BY l.driver_id HAVING bool_or(s.active)
),
pos AS (
  SELECT driver_id, CAST(ts AS TIMESTAMP) AS ts, lat, lon,
         row_number() OVER (PARTITION BY driver_id ORDER BY ts DESC, received_at DESC, lat, lon) AS rn
  FROM position_pings, now
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND CAST(ts AS TIMESTAMP) < now.t
)
SELECT p.driver_id, p.ts, p.lat, p.lon FROM pos p JOIN avail a USING (driver_id) WHERE rn = 1
"""

LATE_ACTIVATION_AUDIT_SQL = f"""
WITH {_ST}
SELECT m.kafka_partition, m.kafka_offset, m.driver_id, m.event_ts, m.kafka_ts, max(d.event_ts) AS off_ts
FROM st m JOIN st d ON d.driver_id = m.driver_id AND NOT d.active AND d.event_ts > m.event_ts AND d.kafka_ts < m.kafka_ts
WHERE m.active
GROUP BY ALL
"""

WAITING_RIDERS_SQL = f"""
WITH {_REQ},
now AS (SELECT max(request_ts) + INTERVAL 1 MICROSECOND AS t FROM req),
start AS (SELECT make_timestamp((epoch_us(t) // 120000000) * 120000000) AS s, t FROM now)
SELECT rider_id, request_ts, lat, lon FROM (
  SELECT r.*, row_number() OVER (PARTITION BY rider_id ORDER BY request_ts DESC, lat, lon) AS rn
  FROM req r, start WHERE r.request_ts >= start.s AND r.request_ts < start.t
) WHERE rn = 1
"""

RIDERS_IN_ZONES_SQL = f"""
WITH {_REQ}, {_ZONES}, {_containment("req", "kafka_partition, kafka_offset")}
SELECT r.kafka_partition, r.kafka_offset, r.rider_id, r.request_ts, z.zone_id, z.market_id,
       z.zone_id = min(z.zone_id) OVER (PARTITION BY r.kafka_partition, r.kafka_offset) AS is_lowest
FROM req_in z JOIN req r USING (kafka_partition, kafka_offset)
"""

BORDER_POINT_AUDIT_SQL = f"""
WITH {_REQ}, {_ZONES}, {_containment("req", "kafka_partition, kafka_offset")}
SELECT r.kafka_partition, r.kafka_offset, r.rider_id, CAST(count(*) AS INTEGER) AS n_zones,
       list_sort(list(z.zone_id)) AS zone_ids, min(z.zone_id) AS chosen_zone
FROM req_in z JOIN req r USING (kafka_partition, kafka_offset)
GROUP BY ALL HAVING count(*) >= 2
"""

_ROUND_RIDERS = f"""{_REQ}, {_ZONES}, {_containment("req", "kafka_partition, kafka_offset")},
req_zone AS (
  SELECT kafka_partition, kafka_offset, arg_min(zone_id, zone_id) AS zone_id, arg_min(market_id, zone_id) AS market_id
  FROM req_in GROUP BY ALL
),
riders AS (
  SELECT market_id, window_end, rider_id, request_ts, lat, lon, zone_id FROM (
    SELECT z.market_id, make_timestamp((epoch_us(r.request_ts) // 120000000 + 1) * 120000000) AS window_end,
           r.rider_id, r.request_ts, r.lat, r.lon, z.zone_id,
           row_number() OVER (PARTITION BY z.market_id, epoch_us(r.request_ts) // 120000000, r.rider_id
                              ORDER BY r.request_ts DESC, r.lat, r.lon) AS rn
    FROM req r JOIN req_zone z USING (kafka_partition, kafka_offset)
  ) WHERE rn = 1
)"""

DEDUPE_REQUESTS_SQL = f"""
WITH {_ROUND_RIDERS}
SELECT * FROM riders
"""

# Round drivers: as-of joins of every round end to each driver's newest
# status and newest usable ping, then the ping's lowest containing zone.
_ROUND_DRIVERS = f"""{_ROUND_RIDERS}, {_ST},
rounds AS (SELECT DISTINCT market_id, window_end FROM riders),
ends AS (SELECT DISTINCT window_end FROM rounds),
st_at AS (SELECT driver_id, event_ts, bool_or(active) AS active FROM st GROUP BY ALL),
ping1 AS (
  SELECT driver_id, CAST(ts AS TIMESTAMP) AS ts, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id, ts ORDER BY received_at DESC, lat, lon) AS rn
    FROM position_pings WHERE lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1
),
grid AS (
  SELECT e.window_end, d.driver_id FROM ends e CROSS JOIN (SELECT DISTINCT driver_id FROM st) d
),
status_at AS (
  SELECT g.window_end, g.driver_id, s.active FROM grid g
  ASOF JOIN st_at s ON s.driver_id = g.driver_id AND s.event_ts < g.window_end
),
pos_at AS (
  SELECT g.window_end, g.driver_id, p.lat, p.lon, p.ts AS pos_ts FROM status_at g
  ASOF JOIN ping1 p ON p.driver_id = g.driver_id AND p.ts < g.window_end
  WHERE g.active
),
pos_pts AS (SELECT DISTINCT lat, lon FROM pos_at),
{_containment("pos_pts", "lat, lon")},
pos_zone AS (SELECT lat, lon, min(zone_id) AS zone_id, arg_min(market_id, zone_id) AS market_id FROM pos_pts_in GROUP BY ALL),
drivers AS (
  SELECT z.market_id, p.window_end, p.driver_id, p.lat, p.lon, p.pos_ts, z.zone_id
  FROM pos_at p JOIN pos_zone z USING (lat, lon)
  JOIN rounds r ON r.market_id = z.market_id AND r.window_end = p.window_end
)"""

LOCATE_DRIVERS_SQL = f"""
WITH {_ROUND_DRIVERS}
SELECT * FROM drivers
"""

ROUND_COUNTS_SQL = f"""
WITH {_ROUND_DRIVERS},
r AS (SELECT market_id, window_end, count(*) AS n_riders FROM riders GROUP BY ALL),
d AS (SELECT market_id, window_end, count(*) AS n_drivers FROM drivers GROUP BY ALL)
SELECT r.market_id, r.window_end, r.n_riders, coalesce(d.n_drivers, 0) AS n_drivers,
       r.n_riders * coalesce(d.n_drivers, 0) AS n_pairs
FROM r LEFT JOIN d USING (market_id, window_end)
"""

_PAIRS = f"""{_ROUND_DRIVERS},
sizes AS (
  SELECT market_id, window_end, (SELECT count(*) FROM riders x WHERE x.market_id = r.market_id AND x.window_end = r.window_end) AS n_riders,
         count(*) AS n_drivers
  FROM drivers r GROUP BY ALL
),
pairs AS (
  SELECT r.market_id, r.window_end, r.rider_id, d.driver_id, d.zone_id AS src_zone, r.zone_id AS dst_zone,
         r.lat AS rider_lat, r.lon AS rider_lon, d.lat AS driver_lat, d.lon AS driver_lon, s.n_riders, s.n_drivers
  FROM riders r JOIN drivers d USING (market_id, window_end) JOIN sizes s USING (market_id, window_end)
),
tt_best AS (
  SELECT sourceid AS src_zone, destid AS dst_zone, hod,
         CAST(mean_travel_time AS DOUBLE) AS avg_s, CAST(standard_deviation_travel_time AS DOUBLE) AS std_s
  FROM (SELECT *, row_number() OVER (PARTITION BY sourceid, destid, hod
                   ORDER BY mean_travel_time ASC NULLS LAST, standard_deviation_travel_time ASC NULLS LAST) AS rn
        FROM travel_times) WHERE rn = 1
),
attached AS (
  SELECT p.*, CAST(hour(p.window_end) AS INTEGER) AS hod,
         coalesce(CASE WHEN p.src_zone = p.dst_zone THEN 0.0 ELSE t.avg_s END, 99999.0) AS avg_s,
         coalesce(CASE WHEN p.src_zone = p.dst_zone THEN 300.0 ELSE t.std_s END, 99999.0) AS std_s
  FROM pairs p LEFT JOIN tt_best t ON t.src_zone = p.src_zone AND t.dst_zone = p.dst_zone AND t.hod = hour(p.window_end)
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY market_id, window_end, rider_id ORDER BY avg_s) AS INTEGER) AS rank
  FROM attached
),
short AS (SELECT * FROM ranked WHERE rank <= 2 * n_riders),
routed AS (
  SELECT market_id, window_end, rider_id, driver_id,
         60 + (abs(CAST(round(rider_lon * 1e6) AS BIGINT) - CAST(round(driver_lon * 1e6) AS BIGINT))
             + abs(CAST(round(rider_lat * 1e6) AS BIGINT) - CAST(round(driver_lat * 1e6) AS BIGINT))) // 200 AS duration_s
  FROM short WHERE (rider_id + driver_id) % 7 <> 0
),
costs AS (
  SELECT a.*, r.duration_s, coalesce(CAST(r.duration_s AS DOUBLE), a.avg_s + 3 * a.std_s) AS cost_s
  FROM ranked a LEFT JOIN routed r USING (market_id, window_end, rider_id, driver_id)
)"""

CANDIDATE_PAIRS_SQL = f"""
WITH {_PAIRS}
SELECT market_id, window_end, rider_id, driver_id, src_zone, dst_zone, rider_lat, rider_lon, driver_lat, driver_lon,
       n_riders, n_drivers FROM pairs
"""

ATTACH_TRAVEL_TIMES_SQL = f"""
WITH {_PAIRS}
SELECT market_id, window_end, rider_id, driver_id, src_zone, dst_zone, hod, avg_s, std_s FROM attached
"""

RANK_DRIVERS_SQL = f"""
WITH {_PAIRS}
SELECT market_id, window_end, rider_id, driver_id, avg_s, rank FROM ranked
"""

SHORTLIST_SQL = f"""
WITH {_PAIRS}
SELECT market_id, window_end, rider_id, driver_id, rank, rider_lat, rider_lon, driver_lat, driver_lon FROM short
"""

ROUTE_SHORTLIST_SQL = f"""
WITH {_PAIRS}
SELECT * FROM routed
"""

PAIR_COSTS_SQL = f"""
WITH {_PAIRS}
SELECT market_id, window_end, rider_id, driver_id, avg_s, std_s, duration_s, cost_s FROM costs
"""

NEAREST_DRIVER_SQL = f"""
WITH {_PAIRS}
SELECT market_id, window_end, rider_id, driver_id, cost_s, n_drivers FROM (
  SELECT *, row_number() OVER (PARTITION BY market_id, window_end, rider_id ORDER BY cost_s, driver_id) AS rn FROM costs
) WHERE rn = 1
"""

SUPPLY_DEMAND_BY_ZONE_SQL = f"""
WITH {_ROUND_DRIVERS},
r AS (SELECT market_id, window_end, zone_id, count(*) AS n_riders FROM riders GROUP BY ALL),
d AS (SELECT market_id, window_end, zone_id, count(*) AS n_drivers FROM drivers GROUP BY ALL)
SELECT coalesce(r.market_id, d.market_id) AS market_id, coalesce(r.window_end, d.window_end) AS window_end,
       coalesce(r.zone_id, d.zone_id) AS zone_id, coalesce(n_riders, 0) AS n_riders, coalesce(n_drivers, 0) AS n_drivers
FROM r FULL JOIN d USING (market_id, window_end, zone_id)
"""

UNSERVED_RIDERS_SQL = f"""
WITH {_ROUND_DRIVERS},
flag AS (
  SELECT r.*, make_timestamp((epoch_us(r.request_ts) // 120000000 + 1) * 120000000) AS window_end,
         EXISTS (SELECT 1 FROM req_in z WHERE z.kafka_partition = r.kafka_partition AND z.kafka_offset = r.kafka_offset) AS inside
  FROM req r
),
outside AS (
  SELECT window_end, CAST(NULL AS BIGINT) AS market_id, rider_id, max(request_ts) AS request_ts, 'outside_zones' AS reason
  FROM flag GROUP BY window_end, rider_id HAVING NOT bool_or(inside)
),
no_driver AS (
  SELECT window_end, market_id, rider_id, request_ts, 'no_driver' AS reason FROM riders r
  WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.market_id = r.market_id AND d.window_end = r.window_end)
)
SELECT * FROM outside UNION ALL SELECT * FROM no_driver
"""

DRIVERS_IN_ZONES_SQL = f"""
WITH {_ZONES},
last AS ({DRIVER_LOCATIONS_SQL}),
{_containment("last", "driver_id")}
SELECT l.driver_id, l.ts, l.lat, l.lon, z.zone_id, z.market_id,
       z.zone_id = min(z.zone_id) OVER (PARTITION BY l.driver_id) AS is_lowest
FROM last_in z JOIN last l USING (driver_id)
"""

PING_ZONES_SQL = f"""
WITH {_ZONES},
pts AS (SELECT DISTINCT lat, lon FROM position_pings WHERE lat IS NOT NULL AND lon IS NOT NULL),
{_containment("pts", "lat, lon")}
SELECT p.driver_id, CAST(p.ts AS TIMESTAMP) AS ts, p.lat, p.lon, z.zone_id, z.market_id
FROM position_pings p JOIN pts_in z USING (lat, lon)
"""

POSITION_QUALITY_AUDIT_SQL = f"""
WITH {_ZONES},
pts AS (SELECT DISTINCT lat, lon FROM position_pings WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
{_containment("pts", "lat, lon")},
inside AS (SELECT DISTINCT lat, lon FROM pts_in),
base AS (
  SELECT p.*, i.lat IS NOT NULL AS is_in FROM position_pings p LEFT JOIN inside i USING (lat, lon)
),
d AS (SELECT driver_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM position_pings) GROUP BY driver_id)
SELECT b.driver_id, count(*) AS n_rows, count(*) - any_value(d.n_distinct) AS n_repeated,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS n_null_position,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS n_zero_position,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 60000000) AS n_late,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND NOT is_in) AS n_outside
FROM base b JOIN d USING (driver_id) GROUP BY b.driver_id
"""

ZONE_DEMAND_BY_HOUR_SQL = f"""
WITH {_REQ}, {_ZONES},
dreq AS (SELECT DISTINCT rider_id, lat, lon, request_ts FROM req),
pts AS (SELECT DISTINCT lat, lon FROM dreq),
{_containment("pts", "lat, lon")},
pz AS (SELECT lat, lon, min(zone_id) AS zone_id, arg_min(market_id, zone_id) AS market_id FROM pts_in GROUP BY ALL)
SELECT z.zone_id, z.market_id, CAST(hour(r.request_ts) AS INTEGER) AS hod, count(*) AS n_requests,
       count(DISTINCT r.rider_id) AS n_riders
FROM dreq r JOIN pz z USING (lat, lon) GROUP BY ALL
"""

PICKUPS_BY_ZONE_HOUR_SQL = f"""
WITH {_ZONES},
pk AS (
  SELECT origin_block_latitude AS lat, origin_block_longitude AS lon,
         CASE WHEN regexp_full_match(origindatetime_tr, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
              THEN try_strptime(origindatetime_tr, '%m/%d/%Y %H:%M') END AS ts
  FROM taxi_trips WHERE origin_block_latitude IS NOT NULL
),
ok AS (SELECT * FROM pk WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL),
pts AS (SELECT DISTINCT lat, lon FROM ok),
{_containment("pts", "lat, lon")},
pz AS (SELECT lat, lon, min(zone_id) AS zone_id, arg_min(market_id, zone_id) AS market_id FROM pts_in GROUP BY ALL)
SELECT z.zone_id, z.market_id, CAST(hour(o.ts) AS INTEGER) AS hod, count(*) AS n_pickups
FROM ok o JOIN pz z USING (lat, lon) GROUP BY ALL
"""

TRAVEL_TIMES_AT_HOUR_SQL = """
SELECT sourceid AS src_zone, destid AS dst_zone, CAST(mean_travel_time AS DOUBLE) AS avg_s,
       CAST(standard_deviation_travel_time AS DOUBLE) AS std_s
FROM travel_times WHERE hod = 8
"""

TRAVEL_TIME_COVERAGE_SQL = """
WITH z AS (SELECT market_id, count(*) AS z FROM zones GROUP BY market_id),
cov AS (
  SELECT a.market_id, t.hod, count(DISTINCT (t.sourceid, t.destid)) AS n_covered
  FROM travel_times t JOIN zones a ON a.movement_id = t.sourceid JOIN zones b ON b.movement_id = t.destid
  WHERE a.market_id = b.market_id AND t.sourceid <> t.destid
    AND t.mean_travel_time IS NOT NULL AND t.standard_deviation_travel_time IS NOT NULL
  GROUP BY ALL
)
SELECT z.market_id, CAST(h.hod AS INTEGER) AS hod, z.z * (z.z - 1) AS n_pairs, coalesce(c.n_covered, 0) AS n_covered,
       CASE WHEN z.z * (z.z - 1) > 0 THEN coalesce(c.n_covered, 0) / (z.z * (z.z - 1)) END AS coverage
FROM z CROSS JOIN range(24) h(hod) LEFT JOIN cov c ON c.market_id = z.market_id AND c.hod = h.hod
"""

BUILD_TRAVEL_TIMES_BASE_SQL = """
SELECT sourceid AS src_zone, destid AS dst_zone, hod, CAST(mean_travel_time AS DOUBLE) AS mean_s,
       CAST(standard_deviation_travel_time AS DOUBLE) AS std_s, CAST(geometric_mean_travel_time AS DOUBLE) AS geo_mean_s,
       CAST(geometric_standard_deviation_travel_time AS DOUBLE) AS geo_std
FROM travel_times
"""

BUILD_PICKUPS_BASE_SQL = """
SELECT objectid, origin_block_latitude AS lat, origin_block_longitude AS lon,
       CASE WHEN regexp_full_match(origindatetime_tr, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
            THEN try_strptime(origindatetime_tr, '%m/%d/%Y %H:%M') END AS ts
FROM taxi_trips WHERE origin_block_latitude IS NOT NULL
"""

ZONES_FROM_WKT_COUNTS_SQL = """
SELECT movement_id AS zone_id,
       CAST(CASE WHEN geometry LIKE 'MULTI%' THEN len(regexp_extract_all(geometry, '\\(\\(')) ELSE 1 END AS INTEGER) AS n_polygons,
       CAST(len(regexp_extract_all(geometry, '\\(([^()]+)\\)', 1)) AS INTEGER) AS n_rings,
       CAST(len(regexp_extract_all(geometry, '-?\\d+\\.?\\d*\\s+-?\\d+\\.?\\d*')) AS INTEGER) AS n_vertices
FROM zones
"""

# Trips with a start time, a duration and both ends in a zone; the travel-time row that counts for each key.
_TRIPS = rf"""
{_ZONES},
trip_rows AS (
  SELECT origin_block_latitude AS o_lat, origin_block_longitude AS o_lon, destination_block_latitude AS d_lat,
         destination_block_longitude AS d_lon, 60.0::DOUBLE * duration AS duration_s,
         CASE WHEN regexp_full_match(origindatetime_tr, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}')
              THEN try_strptime(origindatetime_tr, '%m/%d/%Y %H:%M') END AS ts
  FROM taxi_trips
),
pts AS (SELECT o_lat AS lat, o_lon AS lon FROM trip_rows WHERE lat IS NOT NULL AND lon IS NOT NULL
        UNION SELECT d_lat, d_lon FROM trip_rows WHERE d_lat IS NOT NULL AND d_lon IS NOT NULL),
{_containment("pts", "lat, lon")},
pz AS (SELECT lat, lon, min(zone_id) AS zone_id, arg_min(market_id, zone_id) AS market_id FROM pts_in GROUP BY ALL),
driven AS (
  SELECT o.zone_id AS src_zone, d.zone_id AS dst_zone, CAST(hour(t.ts) AS INTEGER) AS hod, duration_s,
         o.market_id AS src_market, d.market_id AS dst_market
  FROM trip_rows t JOIN pz o ON o.lat = o_lat AND o.lon = o_lon JOIN pz d ON d.lat = d_lat AND d.lon = d_lon
  WHERE t.ts IS NOT NULL AND duration_s IS NOT NULL
),
published AS (
  SELECT sourceid AS src_zone, destid AS dst_zone, hod, CAST(mean_travel_time AS DOUBLE) AS avg_s,
         CAST(standard_deviation_travel_time AS DOUBLE) AS std_s
  FROM travel_times
  QUALIFY row_number() OVER (PARTITION BY sourceid, destid, hod ORDER BY avg_s NULLS LAST, std_s NULLS LAST) = 1
)"""

COMPLETE_TRAVEL_TIMES_SQL = f"""
WITH {_TRIPS},
means AS (
  SELECT src_zone, dst_zone, hod, avg(duration_s) AS m, stddev_samp(duration_s) AS s
  FROM driven GROUP BY ALL HAVING count(*) >= 2
)
SELECT src_zone, dst_zone, hod,
       CASE WHEN m IS NULL OR (avg_s IS NOT NULL AND std_s IS NOT NULL) THEN avg_s ELSE m END AS mean_s,
       CASE WHEN m IS NULL OR (avg_s IS NOT NULL AND std_s IS NOT NULL) THEN std_s ELSE s END AS std_s,
       CASE WHEN m IS NULL OR (avg_s IS NOT NULL AND std_s IS NOT NULL) THEN 'published' ELSE 'trips' END AS source
FROM published FULL JOIN means USING (src_zone, dst_zone, hod)
"""

FALLBACK_COST_BACKTEST_SQL = f"""
WITH {_TRIPS},
judged AS (
  SELECT src_market AS market_id, d.hod, duration_s, CASE WHEN src_zone = dst_zone THEN 0 ELSE avg_s END AS a,
         CASE WHEN src_zone = dst_zone THEN 300 ELSE std_s END AS s
  FROM driven d LEFT JOIN published p USING (src_zone, dst_zone, hod) WHERE src_market = dst_market
)
SELECT market_id, hod, count(*) AS n_trips, count(*) FILTER (WHERE a IS NULL OR s IS NULL) AS n_unknown,
       count(*) FILTER (WHERE duration_s <= a + 3 * s) AS n_within,
       avg(duration_s - a) FILTER (WHERE a IS NOT NULL AND s IS NOT NULL) AS mean_error_s
FROM judged GROUP BY ALL
"""

TRAVEL_TIME_DRIFT_SQL = f"""
WITH {_TRIPS}
SELECT src_zone, dst_zone, hod, count(*) AS n_trips, avg_s AS mean_s, std_s, avg(duration_s) AS trip_mean_s,
       avg(duration_s) - avg_s AS drift_s, (avg(duration_s) - avg_s) / nullif(std_s, 0) AS drift_sigmas
FROM driven JOIN published USING (src_zone, dst_zone, hod) WHERE avg_s IS NOT NULL
GROUP BY src_zone, dst_zone, hod, avg_s, std_s
"""

ROUTED_TIME_STORE_SQL = f"""
WITH {_PAIRS},
drives AS (
  SELECT driver_lat, driver_lon, rider_lat, rider_lon, bool_or(window_end <= TIMESTAMP '2026-03-04') AS early
  FROM short GROUP BY ALL
),
whole AS (
  SELECT *, CAST(round(driver_lat * 1000000) AS BIGINT) AS a, CAST(round(driver_lon * 1000000) AS BIGINT) AS b,
         CAST(round(rider_lat * 1000000) AS BIGINT) AS c, CAST(round(rider_lon * 1000000) AS BIGINT) AS d
  FROM drives
)
SELECT driver_lat, driver_lon, rider_lat, rider_lon,
       CASE WHEN (a + b + c + d) % 7 != 0 THEN 60 + (abs(a - c) + abs(b - d)) // 200 END AS duration_s,
       CASE WHEN early THEN 1 ELSE 2 END AS first_run,
       CASE WHEN early AND (a + b + c + d) % 7 = 0 THEN 2 ELSE 1 END AS n_asked
FROM whole
"""

PUBLISH_EVENTS_SQL = f"""
SELECT 'RIDER' AS topic, CAST(rider_id AS VARCHAR) AS msg_key, rider_id AS entity_id, request_ts AS event_ts, lat, lon,
       CAST(NULL AS BOOLEAN) AS active
FROM ({DECODE_REQUEST_MESSAGES_SQL}) WHERE valid
UNION ALL
SELECT 'DRIVER', CAST(driver_id AS VARCHAR), driver_id, event_ts, NULL, NULL, active
FROM ({DECODE_STATUS_MESSAGES_SQL}) WHERE valid
"""

"""Reference SQL (DuckDB dialect) for the trip and audit queries.

Each constant is a standalone query over the tables registered as views
under their own names (``rides``, ``station_overrides``, ``vaults``,
``vault_items``, ``vault_users``, ``webhook_responses``). They are written
from the query definitions, separately from the Spark code, and the tests
compare the Spark jobs with them. Shared steps are CTE bodies composed
into each query.
"""

from __future__ import annotations

# Seconds as HH:MM:SS of the time of day they reach (wraps at 24 hours).
_CLOCK = "strftime(TIMESTAMP '1970-01-01' + to_seconds({x}), '%H:%M:%S')"


def _clock(x: str) -> str:
    return f"CASE WHEN ({x}) IS NULL THEN NULL ELSE {_CLOCK.format(x=f'CAST({x} AS BIGINT)')} END"


def _key(side: str) -> str:
    return (f"(CAST(abs(round({side}_lat * 1000)) AS BIGINT)::VARCHAR"
            f" || CAST(abs(round({side}_lng * 1000)) AS BIGINT)::VARCHAR)")


def _strip(c: str) -> str:
    return f"CASE WHEN {c} LIKE '%.0' THEN substr({c}, 1, length({c}) - 2) ELSE {c} END"


CLEAN_TRIPS_BODY = f"""
SELECT ride_id, rideable_type, started_at, ended_at,
       ended_at - started_at AS trip_duration,
       date_sub('second', started_at, ended_at) AS trip_duration_seconds,
       dayname(started_at) AS start_day_of_week,
       coalesce(start_station_name, start_station_id, {_key('start')}) AS start_station_name,
       coalesce({_strip('start_station_id')}, {_key('start')}) AS start_station_id,
       CASE WHEN end_station_name IS NULL AND end_station_id IS NULL THEN {_key('end')}
            ELSE end_station_name END AS end_station_name,
       coalesce({_strip('end_station_id')}, {_key('end')}) AS end_station_id,
       start_lat, start_lng, end_lat, end_lng,
       member_casual AS member_type
FROM rides
"""


def _id_list(side: str) -> str:
    ids = f"list_sort(list_distinct(list({side}_station_id)))"
    return (f"SELECT {side}_station_name AS n, CASE WHEN len({ids}) = 0 THEN NULL "
            f"ELSE array_to_string({ids}, ', ') END AS ids, count(*) AS rides, true AS present "
            f"FROM clean_trips GROUP BY {side}_station_name")


STATIONS_BODY = f"""
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
         || '-' || substr(h, 21, 12) AS uuid,
       coalesce(sn, cs) AS station_name, cs AS combined_start_ids, ce AS combined_end_ids,
       coalesce(cs = ce, false) AS validation
FROM (
  SELECT md5(CASE WHEN hs AND sn IS NOT NULL THEN 'S:' || sn WHEN hs THEN 'S'
                  WHEN en IS NOT NULL THEN 'E:' || en ELSE 'E' END) AS h,
         sn, en, coalesce(o.start_ids, sids, eids) AS cs, coalesce(o.end_ids, eids, sids) AS ce
  FROM (SELECT s.n AS sn, s.ids AS sids, s.present AS hs, e.n AS en, e.ids AS eids
        FROM ({_id_list('start')}) s FULL OUTER JOIN ({_id_list('end')}) e ON s.n = e.n) p
  LEFT JOIN station_overrides o ON o.station_name = p.sn
)
"""

ENRICHED_TRIPS_BODY = """
SELECT c.*, ls.uuid AS start_station_uuid, le.uuid AS end_station_uuid
FROM clean_trips c
LEFT JOIN (SELECT station_name, min(uuid) AS uuid FROM stations WHERE station_name IS NOT NULL GROUP BY 1) ls
  ON ls.station_name = c.start_station_name
LEFT JOIN (SELECT station_name, min(uuid) AS uuid FROM stations WHERE station_name IS NOT NULL GROUP BY 1) le
  ON le.station_name = c.end_station_name
"""

TRIP_SAMPLE_BODY = """
SELECT CAST(row_number() OVER (ORDER BY started_at NULLS FIRST, ride_id NULLS FIRST, ended_at NULLS FIRST,
         rideable_type NULLS FIRST, trip_duration_minutes NULLS FIRST, start_day_of_week NULLS FIRST,
         start_station_name NULLS FIRST, end_station_name NULLS FIRST, member_type NULLS FIRST,
         start_station_uuid NULLS FIRST, end_station_uuid NULLS FIRST) AS BIGINT) AS index,
       ride_id, rideable_type, started_at, ended_at, trip_duration_minutes, start_day_of_week,
       start_station_name, end_station_name, member_type, start_station_uuid, end_station_uuid
FROM (SELECT *, trip_duration_seconds / 60 AS trip_duration_minutes FROM enriched_trips
      WHERE ('0x' || substr(md5('42:' || ride_id), 1, 8))::BIGINT % 10000 < 100
        AND trip_duration_seconds > 0)
"""

_CTE_CLEAN = f"clean_trips AS ({CLEAN_TRIPS_BODY})"
_CTE_STATIONS = f"{_CTE_CLEAN}, stations AS ({STATIONS_BODY})"
_CTE_ENRICHED = f"{_CTE_STATIONS}, enriched_trips AS ({ENRICHED_TRIPS_BODY})"
_CTE_SAMPLE = f"{_CTE_ENRICHED}, trip_sample AS ({TRIP_SAMPLE_BODY})"

CLEAN_TRIPS = f"WITH {_CTE_CLEAN} SELECT * FROM clean_trips"
STATIONS = f"WITH {_CTE_STATIONS} SELECT * FROM stations"
ENRICHED_TRIPS = f"WITH {_CTE_ENRICHED} SELECT * FROM enriched_trips"
TRIP_SAMPLE = f"WITH {_CTE_SAMPLE} SELECT * FROM trip_sample"

STATION_ID_LISTS = f"""
WITH {_CTE_CLEAN}
SELECT 'start' AS side, n AS station_name, ids, rides FROM ({_id_list('start')})
UNION ALL
SELECT 'end', n, ids, rides FROM ({_id_list('end')})
"""

STATION_VALIDATION_COUNTS = f"""
WITH {_CTE_STATIONS} SELECT validation, count(*) AS stations FROM stations GROUP BY validation
"""

UNVALIDATED_STATIONS = f"WITH {_CTE_STATIONS} SELECT * FROM stations WHERE NOT validation"

_DAY_ROWS = f"""
base AS (SELECT strftime(started_at, '%Y-%m') AS ym, member_type AS mt, dayofweek(started_at) + 1 AS dn,
                start_day_of_week AS dname, trip_duration_seconds AS s FROM clean_trips),
wk AS (SELECT ym, mt, dn, dname, count(*) AS day_count, max(s) AS mx, avg(s) AS av
       FROM base WHERE ym IS NOT NULL AND mt IS NOT NULL GROUP BY ym, mt, dn, dname),
days AS (
  SELECT ym, mt, dn, dname, CASE WHEN day_count = max(day_count) OVER (PARTITION BY ym, mt) THEN true END AS is_max,
         day_count, mx, av FROM wk
  UNION ALL
  SELECT ym, mt, 0, 'Total', NULL::BOOLEAN, count(*), max(s), avg(s) FROM base GROUP BY ym, mt)
"""

DAILY_SUMMARY_FLAT = f"""
WITH {_CTE_CLEAN}, {_DAY_ROWS}
SELECT ym AS year_month, mt AS member_type, CAST(dn AS INTEGER) AS day_number, dname AS start_day_of_week,
       is_max AS is_max_rides, CAST(day_count AS BIGINT) AS day_count, {_clock('mx')} AS max_duration,
       {_clock('round(av)')} AS avg_duration
FROM days
"""

DAILY_SUMMARY = f"""
WITH {_CTE_CLEAN}, {_DAY_ROWS}
SELECT ym AS year_month, mt AS member_type,
       list({{'is_max_rides': is_max, 'start_day_of_week': dname, 'day_count': CAST(day_count AS BIGINT),
              'max_duration': {_clock('mx')}, 'avg_duration': {_clock('round(av)')}}} ORDER BY dn) AS day_metrics
FROM days GROUP BY ym, mt
"""

BUSIEST_WEEKDAYS = f"""
WITH {_CTE_CLEAN}, {_DAY_ROWS}
SELECT ym AS year_month, mt AS member_type, dname AS start_day_of_week, CAST(day_count AS BIGINT) AS day_count
FROM days WHERE is_max
"""


def _rider_measures(rider: str) -> str:
    r = f"member_type = '{rider}'"
    return (f"CAST(count(*) FILTER (WHERE {r}) AS BIGINT) AS {rider}_rides, "
            f"max(trip_duration_seconds) FILTER (WHERE {r}) AS {rider}_max, "
            f"avg(trip_duration_seconds) FILTER (WHERE {r}) AS {rider}_avg")


_MONTH_MEASURES = f"""
measures AS (SELECT strftime(started_at, '%Y-%m') AS ym, {_rider_measures('member')}, {_rider_measures('casual')}
             FROM {{source}} WHERE trip_duration_seconds > 0 GROUP BY 1)
"""


def _entry(rider: str, details: bool) -> str:
    fields = (f"'member_type': '{rider}', 'total_rides': {rider}_rides, "
              f"'max_duration': {_clock(f'{rider}_max')}, 'avg_duration': {_clock(f'round({rider}_avg)')}")
    if details:
        fields += f", 'bike_usage': b_{rider}.bikes, 'top_stations': t_{rider}.tops"
    return "{" + fields + "}"


MONTHLY_USAGE_BRIEF = f"""
WITH {_CTE_CLEAN}, {_MONTH_MEASURES.format(source='clean_trips')}
SELECT ym AS year_month, [{_entry('member', False)}, {_entry('casual', False)}] AS usage_details FROM measures
"""

MONTHLY_MEMBER_STATS = f"""
WITH {_CTE_ENRICHED}, {_MONTH_MEASURES.format(source='enriched_trips')},
td AS (SELECT strftime(started_at, '%Y-%m') AS ym, member_type AS mt, rideable_type AS bt,
              start_station_name AS sn, start_station_uuid AS su
       FROM enriched_trips WHERE trip_duration_seconds > 0 AND member_type IN ('member', 'casual')),
bikes AS (SELECT ym, mt, list({{'bike_type': bt, 'total_rides': n}} ORDER BY bt NULLS FIRST) AS bikes
          FROM (SELECT ym, mt, bt, CAST(count(*) AS BIGINT) AS n FROM td GROUP BY ym, mt, bt) GROUP BY ym, mt),
tops AS (SELECT ym, mt, list({{'station_name': sn, 'station_uuid': su, 'total_rides': n}}
                             ORDER BY n DESC, sn NULLS FIRST, su NULLS FIRST)[1:5] AS tops
         FROM (SELECT ym, mt, sn, su, CAST(count(*) AS BIGINT) AS n FROM td GROUP BY ym, mt, sn, su) GROUP BY ym, mt)
SELECT m.ym AS year_month, [{_entry('member', True)}, {_entry('casual', True)}] AS member_usage
FROM measures m
LEFT JOIN bikes b_member ON b_member.ym = m.ym AND b_member.mt = 'member'
LEFT JOIN bikes b_casual ON b_casual.ym = m.ym AND b_casual.mt = 'casual'
LEFT JOIN tops t_member ON t_member.ym = m.ym AND t_member.mt = 'member'
LEFT JOIN tops t_casual ON t_casual.ym = m.ym AND t_casual.mt = 'casual'
"""

STATION_MONTH_RIDES = f"""
WITH {_CTE_ENRICHED}
SELECT strftime(started_at, '%Y-%m') AS year_month, member_type, start_station_name, start_station_uuid,
       CAST(count(*) AS BIGINT) AS total_rides
FROM enriched_trips WHERE trip_duration_seconds > 0 GROUP BY ALL
"""

MONTHLY_BIKE_USAGE = f"""
WITH {_CTE_CLEAN}
SELECT strftime(started_at, '%Y-%m') AS year_month, member_type, rideable_type, CAST(count(*) AS BIGINT) AS total_rides
FROM clean_trips WHERE trip_duration_seconds > 0 GROUP BY ALL
"""

_FLAT_USAGE = f"""
flat AS (
  SELECT ym AS year_month, 'member' AS member_type, member_rides AS total_rides,
         {_clock('member_max')} AS max_duration, {_clock('round(member_avg)')} AS avg_duration FROM measures
  UNION ALL
  SELECT ym, 'casual', casual_rides, {_clock('casual_max')}, {_clock('round(casual_avg)')} FROM measures),
units AS (
  SELECT strptime(year_month || '-01', '%Y-%m-%d')::DATE AS month, member_type,
         total_rides / 100000.0 AS total_rides_100k,
         CAST(split_part(avg_duration, ':', 1) AS DOUBLE) * 60 + CAST(split_part(avg_duration, ':', 2) AS DOUBLE)
           + CAST(split_part(avg_duration, ':', 3) AS DOUBLE) / 60 AS avg_duration_minutes
  FROM flat)
"""

FLATTEN_MEMBER_USAGE = f"""
WITH {_CTE_ENRICHED}, {_MONTH_MEASURES.format(source='enriched_trips')}, {_FLAT_USAGE}
SELECT * FROM flat
"""

USAGE_UNITS = f"""
WITH {_CTE_ENRICHED}, {_MONTH_MEASURES.format(source='enriched_trips')}, {_FLAT_USAGE}
SELECT month, member_type, CAST(total_rides_100k AS DOUBLE) AS total_rides_100k, avg_duration_minutes FROM units
"""

MONTHLY_RIDES_PIVOT = f"""
WITH {_CTE_ENRICHED}, {_MONTH_MEASURES.format(source='enriched_trips')}, {_FLAT_USAGE}
SELECT month, CAST(max(total_rides_100k) FILTER (WHERE member_type = 'member') AS DOUBLE) AS member,
       CAST(max(total_rides_100k) FILTER (WHERE member_type = 'casual') AS DOUBLE) AS casual
FROM units GROUP BY month
"""

MONTHLY_DURATION_PIVOT = f"""
WITH {_CTE_ENRICHED}, {_MONTH_MEASURES.format(source='enriched_trips')}, {_FLAT_USAGE}
SELECT month, max(avg_duration_minutes) FILTER (WHERE member_type = 'member') AS member,
       max(avg_duration_minutes) FILTER (WHERE member_type = 'casual') AS casual
FROM units GROUP BY month
"""


def _share(source: str, cte: str) -> str:
    return f"""
WITH {cte}
SELECT member_type, CAST(count(*) AS BIGINT) AS rides, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS percent
FROM {source} WHERE member_type IS NOT NULL GROUP BY member_type
"""


def _bike_crosstab(source: str, cte: str) -> str:
    cols = ", ".join(f"CAST(nullif(count(*) FILTER (WHERE rideable_type = '{b}'), 0) AS BIGINT) AS {b}"
                     for b in ("classic_bike", "docked_bike", "electric_bike"))
    return f"""
WITH {cte}
SELECT member_type, {cols} FROM {source}
WHERE member_type IS NOT NULL AND rideable_type IN ('classic_bike', 'docked_bike', 'electric_bike')
GROUP BY member_type
"""


def _station_counts(source: str) -> str:
    return f"""
SELECT start_station_name, CAST(count(*) FILTER (WHERE member_type = 'casual') AS BIGINT) AS casual,
       CAST(count(*) FILTER (WHERE member_type = 'member') AS BIGINT) AS member
FROM {source} WHERE start_station_name IS NOT NULL AND member_type IN ('casual', 'member')
GROUP BY start_station_name
"""


def _top_stations(source: str, cte: str) -> str:
    return f"""
WITH {cte}
SELECT start_station_name, casual, member FROM ({_station_counts(source)})
ORDER BY casual + member DESC, start_station_name LIMIT 10
"""


MEMBER_SHARE = _share("trip_sample", _CTE_SAMPLE)
MEMBER_SHARE_ALL_TRIPS = _share("clean_trips", _CTE_CLEAN)
BIKE_TYPE_CROSSTAB = _bike_crosstab("trip_sample", _CTE_SAMPLE)
BIKE_TYPE_CROSSTAB_ALL_TRIPS = _bike_crosstab("clean_trips", _CTE_CLEAN)
STATION_CROSSTAB = f"""
WITH {_CTE_SAMPLE}
SELECT start_station_name, casual, member, casual + member AS "Total" FROM ({_station_counts('trip_sample')})
"""
TOP_START_STATIONS = _top_stations("trip_sample", _CTE_SAMPLE)
TOP_START_STATIONS_ALL_TRIPS = _top_stations("clean_trips", _CTE_CLEAN)

RIDER_COUNTS = f"""
WITH {_CTE_SAMPLE}
SELECT CAST(count(*) AS BIGINT) AS total_rides,
       CAST(count(*) FILTER (WHERE member_type = 'casual') AS BIGINT) AS casual_riders,
       CAST(count(*) FILTER (WHERE member_type = 'member') AS BIGINT) AS member_riders
FROM trip_sample
"""

MEAN_DURATION_BY_MEMBER = f"""
WITH {_CTE_SAMPLE}
SELECT member_type, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(CAST(round(trip_duration_minutes * 60) AS BIGINT)) AS DOUBLE) / count(trip_duration_minutes) / 60
         AS mean_minutes
FROM trip_sample WHERE member_type IS NOT NULL GROUP BY member_type
"""

MEAN_DURATION_BY_MEMBER_ALL_TRIPS = f"""
WITH {_CTE_CLEAN}
SELECT member_type, CAST(count(*) AS BIGINT) AS rides, avg(trip_duration_seconds) / 60 AS mean_minutes,
       {_clock('round(avg(trip_duration_seconds))')} AS mean_duration
FROM clean_trips WHERE member_type IS NOT NULL GROUP BY member_type
"""

LATE_TRIP_COUNTS = """
SELECT source_file, fm AS file_month, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(*) FILTER (WHERE strftime(started_at, '%Y-%m') < fm) AS BIGINT) AS late_rides,
       CAST(count(*) FILTER (WHERE strftime(started_at, '%Y-%m') > fm) AS BIGINT) AS future_rides,
       CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) AS unknown_start_rides
FROM (SELECT *, CASE WHEN regexp_matches(source_file, '^[0-9]{6}')
                     THEN substr(source_file, 1, 4) || '-' || substr(source_file, 5, 2) END AS fm FROM rides)
GROUP BY source_file, fm
"""

REPEATED_RIDE_IDS = """
SELECT ride_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(count(DISTINCT (rideable_type, started_at, ended_at, start_station_name, start_station_id,
                            end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng,
                            member_casual)) AS BIGINT) AS distinct_trips,
       CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM rides GROUP BY ride_id HAVING count(*) > 1
"""

DURATION_HISTOGRAM = f"""
WITH {_CTE_SAMPLE},
v AS (SELECT trip_duration_minutes AS x FROM trip_sample WHERE trip_duration_minutes IS NOT NULL),
r AS (SELECT count(*) AS n,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
g AS (SELECT CAST(b.range + 1 AS INTEGER) AS bin, r.n, r.lo, r.hi, (r.hi - r.lo) / 50 AS w
      FROM range(50) b, r WHERE r.n > 0),
bounds AS (SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, n, w, hi FROM g)
SELECT bin, lower, upper, CAST(rides AS BIGINT) AS rides, rides / (n * w) AS density
FROM (SELECT bounds.*, (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 50 AND x <= hi))) AS rides
      FROM bounds)
"""


def _box(by: str) -> str:
    return f"""
WITH {_CTE_SAMPLE},
v AS (SELECT {by} AS g, trip_duration_minutes AS x FROM trip_sample
      WHERE {by} IS NOT NULL AND trip_duration_minutes IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
w AS (SELECT q.*, (SELECT min(x) FROM v WHERE v.g = q.g AND x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(x) FROM v WHERE v.g = q.g AND x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT g AS {by}, CAST(n AS BIGINT) AS n, q1, median, q3, lower_whisker, upper_whisker,
       CAST((SELECT count(*) FROM v WHERE v.g = w.g AND (x < lower_whisker OR x > upper_whisker)) AS BIGINT) AS outliers
FROM w
"""


DURATION_BOX_STATS = _box("member_type")
DURATION_BOX_STATS_BY_BIKE = _box("rideable_type")

DURATION_DENSITY = f"""
WITH {_CTE_SAMPLE},
v AS (SELECT trip_duration_minutes AS x FROM trip_sample WHERE trip_duration_minutes IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, sd * pow(n, -0.2) AS h, lo - (hi - lo) / 2 AS a, hi + (hi - lo) / 2 AS b FROM s
      WHERE n >= 2 AND lo < hi),
grid AS (SELECT range AS point, a + range * (b - a) / 999 AS x, n, h FROM range(1000), p)
SELECT CAST(point AS BIGINT) AS point, grid.x,
       sum(exp(-0.5 * pow((grid.x - v.x) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, v GROUP BY point, grid.x, n, h
"""

TRIP_OVERVIEW = f"""
WITH {_CTE_SAMPLE},
top AS (SELECT start_station_name AS name, count(*) AS rides FROM trip_sample WHERE start_station_name IS NOT NULL
        GROUP BY 1 ORDER BY rides DESC, name LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS total_rides,
       roundbankers(min(trip_duration_minutes), 2) AS min_minutes,
       roundbankers(avg(trip_duration_minutes), 2) AS mean_minutes,
       roundbankers(max(trip_duration_minutes), 2) AS max_minutes,
       (SELECT name FROM top) AS top_start_station,
       (SELECT CAST(rides AS BIGINT) FROM top) AS top_start_station_rides,
       min(started_at) AS first_trip, max(started_at) AS last_trip
FROM trip_sample
"""

DURATION_BOX_STATS_APPROX_EXACT_PARTS = f"""
WITH {_CTE_CLEAN}
SELECT member_type, CAST(count(*) AS BIGINT) AS n, min(trip_duration_seconds / 60) AS min_minutes,
       max(trip_duration_seconds / 60) AS max_minutes
FROM clean_trips WHERE trip_duration_seconds > 0 AND member_type IS NOT NULL GROUP BY member_type
"""

# Credential audit, as of 2025-07-01 00:00:00 with a 90-day rule.
_AUDIT_VAULT = "gk7xm3u6lcpijmfuzg4acvxxxw"
_AGE = ("CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(try_cast(regexp_extract(updated_at, "
        r"'^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})?$', 1) AS TIMESTAMP))) "
        "/ 86400000000.0) AS BIGINT)")


def _candidates(one_vault: bool) -> str:
    vault_filter = f"AND i.vault.id = '{_AUDIT_VAULT}'" if one_vault else ""
    return f"""
candidates AS (
  SELECT i.id, i.title, i.updated_at, i.last_edited_by, i.vault.id AS vault_id, {_AGE} AS age
  FROM vault_items i
  WHERE upper(i.category) = 'LOGIN' {vault_filter}
    AND i.vault.id IN (SELECT id FROM vaults WHERE can_manage))
"""


LOGIN_ITEM_AGES = f"""
WITH {_candidates(True)}
SELECT id AS item_id, title, updated_at, last_edited_by, age AS age_days FROM candidates
"""

EXPIRY_REPORT = f"""
WITH {_candidates(True)}
SELECT id AS "itemID", title AS "itemName", updated_at AS "itemUpdatedAt", age AS "itemAge"
FROM candidates WHERE age >= 90
"""

EXPIRY_REPORT_ALL_VAULTS = f"""
WITH {_candidates(False)}
SELECT c.id AS "itemID", c.title AS "itemName", c.updated_at AS "itemUpdatedAt", c.age AS "itemAge",
       c.vault_id AS "vaultID", v.name AS "vaultName"
FROM candidates c JOIN vaults v ON v.id = c.vault_id WHERE c.age >= 90
"""

EXPIRED_COUNT = f"""
WITH {_candidates(True)}
SELECT CAST(count(*) AS BIGINT) AS expired_items FROM candidates WHERE age >= 90
"""

MANAGED_VAULT_LIST = """
SELECT id AS vault_id, name AS vault_name, type AS vault_type FROM vaults WHERE can_manage
"""

_OUTBOX = f"""
{_candidates(True)},
outbox AS (
  SELECT c.id AS item_id, c.title AS "itemTitle", u.email AS user_email, c.age AS "itemAge",
         to_json({{'itemTitle': c.title, 'user_email': u.email}})::VARCHAR AS message
  FROM candidates c LEFT JOIN vault_users u ON u.id = c.last_edited_by AND u.state = 'ACTIVE'
  WHERE c.age >= 90)
"""

EXPIRY_NOTIFICATIONS = f"WITH {_OUTBOX} SELECT * FROM outbox"

DELIVERY_LOG = f"""
WITH {_OUTBOX}
SELECT delivery_id, item_id, sent_at, status_code,
       CASE WHEN status_code = 200 THEN 'INFO' ELSE 'ERROR' END AS level,
       CASE WHEN status_code = 200 THEN NULL ELSE body END AS error_text
FROM webhook_responses WHERE item_id IN (SELECT item_id FROM outbox)
"""

READ_VAULT_EXPORTS = """
SELECT id, title, version, vault.id AS vault_id, vault.name AS vault_name, category, last_edited_by,
       created_at, updated_at
FROM vault_items
"""

LOAD_TRIP_FILES = "SELECT * FROM rides"

CLEAN_TRIPS_WITH_SOURCE_FILE = "SELECT * FROM (" + CLEAN_TRIPS_BODY.replace(
    "member_casual AS member_type", "member_casual AS member_type, source_file") + ")"

RESEND_FAILED_NOTIFICATIONS = f"""
WITH {_OUTBOX.replace(_candidates(True), _candidates(False))},
tried AS (
  SELECT item_id, count(*) AS attempts, bool_or(status_code = 200) AS delivered,
         arg_max({{'status': status_code, 'body': body}}, (sent_at, delivery_id)) AS last
  FROM webhook_responses GROUP BY item_id)
SELECT o.item_id, o."itemAge" AS item_age, coalesce(attempts, 0) AS attempts, last.status AS last_status,
       last.body AS last_error, message
FROM outbox o LEFT JOIN tried USING (item_id) WHERE NOT coalesce(delivered, false)
"""

STATION_FLOWS = f"""
WITH flows AS (
  SELECT start_station_name, end_station_name, count(*) AS rides,
         count(*) FILTER (member_type = 'member') AS member_rides,
         count(*) FILTER (member_type = 'casual') AS casual_rides,
         CAST(sum(trip_duration_seconds) AS DOUBLE) / 60 / count(*) AS mean_minutes
  FROM ({CLEAN_TRIPS})
  WHERE trip_duration_seconds > 0 AND start_station_name IS NOT NULL AND end_station_name IS NOT NULL
  GROUP BY ALL),
starts AS (SELECT start_station_name, sum(rides) AS total FROM flows GROUP BY ALL)
SELECT f.*, f.rides / s.total AS start_share, coalesce(b.rides, 0) AS return_rides
FROM flows f JOIN starts s USING (start_station_name)
LEFT JOIN flows b ON b.start_station_name = f.end_station_name AND b.end_station_name = f.start_station_name
"""

MONTHLY_FIGURES_CHANGED = f"""
WITH trips AS (
  SELECT strftime(started_at, '%Y-%m') AS year_month, member_type, trip_duration_seconds AS seconds,
         source_file = (SELECT max(source_file) FROM rides) AS is_new
  FROM ({CLEAN_TRIPS_WITH_SOURCE_FILE}) WHERE trip_duration_seconds > 0)
SELECT year_month, member_type, count(*) FILTER (NOT is_new) AS rides_before, count(*) AS rides_after,
       avg(seconds) FILTER (NOT is_new) AS mean_seconds_before, avg(seconds) AS mean_seconds_after,
       CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(is_new) THEN 'revised' ELSE 'same' END AS change
FROM trips GROUP BY year_month, member_type
"""

STATION_ALIASES = f"""
WITH RECURSIVE ends AS (
  SELECT start_station_name AS name, {_strip('start_station_id')} AS id FROM rides WHERE start_station_name IS NOT NULL
  UNION ALL SELECT end_station_name, {_strip('end_station_id')} FROM rides WHERE end_station_name IS NOT NULL),
links AS (SELECT DISTINCT name, id FROM ends WHERE id IS NOT NULL),
steps AS (SELECT DISTINCT a.name, b.name AS other FROM links a JOIN links b USING (id)),
reach AS (
  SELECT name, name AS other FROM ends
  UNION SELECT r.name, s.other FROM reach r JOIN steps s ON s.name = r.other),
groups AS (
  SELECT r.name, min(r.other) AS group_name, count(DISTINCT r.other) AS group_size,
         CASE WHEN count(l.id) > 0 THEN array_to_string(list_sort(list(DISTINCT l.id) FILTER (l.id IS NOT NULL)), ', ') END AS group_ids
  FROM reach r LEFT JOIN links l ON l.name = r.other GROUP BY r.name)
SELECT e.name AS station_name, group_name, group_size, group_ids, count(*) AS trip_ends
FROM ends e JOIN groups g ON g.name = e.name GROUP BY ALL
"""

DAILY_BIKE_BALANCE = f"""
WITH moves AS (
  SELECT start_station_name AS station_name, started_at AS moment, 1 AS leaves FROM ({CLEAN_TRIPS}) WHERE trip_duration_seconds > 0
  UNION ALL SELECT end_station_name, ended_at, 0 FROM ({CLEAN_TRIPS}) WHERE trip_duration_seconds > 0),
running AS (
  SELECT station_name, CAST(moment AS DATE) AS ride_date, leaves,
         sum(2 * leaves - 1) OVER (PARTITION BY station_name, CAST(moment AS DATE) ORDER BY moment, leaves ROWS UNBOUNDED PRECEDING) AS missing
  FROM moves WHERE station_name IS NOT NULL)
SELECT station_name, ride_date, CAST(sum(leaves) AS BIGINT) AS departures, CAST(sum(1 - leaves) AS BIGINT) AS arrivals,
       CAST(sum(1 - 2 * leaves) AS BIGINT) AS net_change, CAST(greatest(0, max(missing)) AS BIGINT) AS bikes_needed
FROM running GROUP BY station_name, ride_date
"""

CREDENTIAL_AUDIT_RUN = f"""
WITH {_candidates(False)},
judged AS (
  SELECT c.*, u.id AS recipient FROM candidates c LEFT JOIN vault_users u ON u.id = c.last_edited_by AND u.state = 'ACTIVE')
SELECT v.id AS vault_id, v.name AS vault_name, count(j.id) AS logins, count(j.id) FILTER (age >= 90) AS expired_items,
       max(age) FILTER (age >= 90) AS oldest_age, count(j.id) FILTER (age >= 90 AND recipient IS NULL) AS without_recipient,
       count(DISTINCT recipient) FILTER (age >= 90) AS editors_to_notify
FROM vaults v LEFT JOIN judged j ON j.vault_id = v.id WHERE v.can_manage GROUP BY v.id, v.name
"""

HAND_OVER_LOGINS = f"""
WITH {_candidates(False)},
edits AS (
  SELECT c.vault_id, u.id, u.email, count(*) AS n FROM candidates c JOIN vault_users u ON u.id = c.last_edited_by
  WHERE u.state = 'ACTIVE' AND u.type IS DISTINCT FROM 'SERVICE_ACCOUNT' GROUP BY ALL),
owners AS (SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY vault_id ORDER BY n DESC, id) = 1)
SELECT c.id AS item_id, c.vault_id, c.age AS item_age, u.state AS editor_state, o.id AS owner_id, o.n AS owner_logins,
       to_json({{'itemTitle': c.title, 'user_email': o.email}})::VARCHAR AS message
FROM candidates c LEFT JOIN vault_users u ON u.id = c.last_edited_by LEFT JOIN owners o ON o.vault_id = c.vault_id
WHERE u.state IS DISTINCT FROM 'ACTIVE'
"""

BIKES_IN_USE = f"""
WITH trips AS (SELECT started_at, ended_at, member_type FROM ({CLEAN_TRIPS}) WHERE trip_duration_seconds > 0),
parts AS (
  SELECT *, unnest(generate_series(date_trunc('hour', started_at), ended_at - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM trips),
clipped AS (
  SELECT *, greatest(started_at, hour_start) AS taken, least(ended_at, hour_start + INTERVAL 1 HOUR) AS back FROM parts),
moves AS (SELECT hour_start, taken AS moment, 1 AS change FROM clipped UNION ALL SELECT hour_start, back, -1 FROM clipped),
running AS (
  SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY moment, change ROWS UNBOUNDED PRECEDING) AS bikes FROM moves),
peaks AS (SELECT hour_start, CAST(max(bikes) AS BIGINT) AS peak_bikes FROM running GROUP BY hour_start),
spent AS (SELECT *, epoch_us(back) - epoch_us(taken) AS micros FROM clipped)
SELECT hour_start, count(*) FILTER (taken = started_at) AS trips_started, any_value(peak_bikes) AS peak_bikes,
       CAST(sum(micros) AS DOUBLE) / 3600e6 AS mean_bikes,
       CAST(coalesce(sum(micros) FILTER (member_type = 'member'), 0) AS DOUBLE) / 3600e6 AS member_bikes,
       CAST(coalesce(sum(micros) FILTER (member_type = 'casual'), 0) AS DOUBLE) / 3600e6 AS casual_bikes
FROM spent JOIN peaks USING (hour_start) GROUP BY hour_start
"""

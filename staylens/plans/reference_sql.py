"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant computes the result of the query of the same name, row for row,
directly over the raw tables registered as views ``bookings``,
``hotel_topic``, ``weather_readings`` and ``weather_topic``. They are written
the straightforward way (windows over whole hotels, literal joins) and serve
as an independent check of the distributed plans in this package.
"""

from __future__ import annotations

# Base-32 alphabet of geohash text, in digit order.
_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _date(text: str) -> str:
    """Strict yyyy-M-d text to DATE, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def _geohash(lat: str, lng: str) -> str:
    """Precision-4 geohash of (lat, lng) by the grid-index formula."""
    x = f"least(CAST(floor(({lng} + 180.0) / 360.0 * 1024.0) AS BIGINT), 1023)"
    y = f"least(CAST(floor(({lat} + 90.0) / 180.0 * 1024.0) AS BIGINT), 1023)"
    bits = []
    for i in range(10):
        bits.append(f"(((({x}) >> {i}) & 1) << {2 * i + 1})")
        bits.append(f"(((({y}) >> {i}) & 1) << {2 * i})")
    code = "(" + " | ".join(bits) + ")"
    chars = [f"substr('{_ALPHABET}', CAST((({code} >> {15 - 5 * k}) & 31) + 1 AS INTEGER), 1)" for k in range(4)]
    valid = (
        f"{lat} IS NOT NULL AND {lng} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lng}) "
        f"AND {lat} >= -90 AND {lat} < 90 AND {lng} >= -180 AND {lng} < 180"
    )
    return f"CASE WHEN {valid} THEN " + " || ".join(chars) + " END"


_BOOKING_COLS = (
    "booking_id, date_time, site_name, posa_continent, user_location_country, user_location_region, "
    "user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel"
)
_BOOKING_TAIL = "srch_adults_cnt, children, srch_rm_cnt, srch_destination_id, srch_destination_type_id, hotel_id"

_RENAMED = f"""renamed AS (
  SELECT id AS booking_id, date_time, site_name, posa_continent, user_location_country, user_location_region,
         user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel,
         srch_ci AS check_in, srch_co AS check_out, srch_adults_cnt, srch_children_cnt AS children, srch_rm_cnt,
         srch_destination_id, srch_destination_type_id, hotel_id
  FROM bookings)"""

_PARSED = f"""parsed AS (
  SELECT {_BOOKING_COLS}, {_date('check_in')} AS check_in, {_date('check_out')} AS check_out, {_BOOKING_TAIL}
  FROM renamed)"""

_REPAIRED = f"""repaired AS (
  SELECT {_BOOKING_COLS},
         CASE WHEN check_out < check_in THEN check_out ELSE check_in END AS check_in,
         CASE WHEN check_out < check_in THEN check_in ELSE check_out END AS check_out,
         {_BOOKING_TAIL},
         CASE WHEN check_out < check_in THEN TRUE END AS dates_swapped
  FROM parsed)"""

# Rows tied on check-in and booking id are ordered by their remaining columns.
_TIE_BREAK = ", ".join(
    f"{c} NULLS FIRST"
    for c in (_BOOKING_COLS + ", check_out, " + _BOOKING_TAIL + ", dates_swapped").split(", ")
    if c not in ("booking_id", "hotel_id")
)

_IDLE = f"""idle AS (
  SELECT *, CAST(check_in - prev_check_in AS INTEGER) AS idle_days
  FROM (SELECT *, lag(check_in) OVER (PARTITION BY hotel_id
                                      ORDER BY check_in NULLS FIRST, booking_id NULLS FIRST, {_TIE_BREAK})
                    AS prev_check_in
        FROM repaired))"""

_INVALID = """invalid AS (
  SELECT hotel_id, max(idle_days) AS max_idle_days FROM idle
  WHERE idle_days > 2 AND idle_days < 30 GROUP BY hotel_id)"""

_MSGS = """msgs AS (
  SELECT partition, "offset", timestamp, value,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM hotel_topic)"""

_DECODED = """decoded AS (
  SELECT partition, "offset", timestamp,
         json_extract_string(j, '$.Id') AS hotel_id, json_extract_string(j, '$.Name') AS hotel_name,
         json_extract_string(j, '$.Country') AS country, json_extract_string(j, '$.City') AS city,
         json_extract_string(j, '$.Address') AS address, json_extract_string(j, '$.Latitude') AS latitude,
         json_extract_string(j, '$.Longitude') AS longitude, json_extract_string(j, '$.Geohash') AS geohash
  FROM msgs)"""

_HOTELS = """hotels AS (
  SELECT partition, "offset", timestamp, CAST(hotel_id AS BIGINT) AS hotel_id, hotel_name, country, city, address,
         latitude, longitude, geohash
  FROM decoded WHERE regexp_full_match(hotel_id, '-?[0-9]+'))"""

_ENRICHED = f"""enriched AS (
  SELECT r.*, h.hotel_name, h.country, h.city, h.address, h.latitude, h.longitude, h.geohash
  FROM repaired r JOIN hotels h ON r.hotel_id = h.hotel_id)"""

_READINGS = f"""readings AS (
  SELECT lng, lat, avg_tmpr_f AS temp_f, avg_tmpr_c AS temp_c, wthr_date AS weather_date, year, month, day,
         {_geohash('lat', 'lng')} AS geohash
  FROM weather_readings)"""

_DAILY = """daily AS (
  SELECT geohash, weather_date, avg(temp_f) AS temp_f, avg(temp_c) AS temp_c, min(year) AS year,
         min(month) AS month, min(day) AS day
  FROM readings GROUP BY geohash, weather_date)"""

_CELLS = """cells AS (
  SELECT geohash, count(temp_c) AS days, avg(temp_c) AS temp_c, avg(temp_f) AS temp_f,
         sum(temp_c) AS sum_c, sum(temp_f) AS sum_f, count(temp_f) AS days_f
  FROM daily WHERE geohash IS NOT NULL GROUP BY geohash)"""

_REGISTRY = """registry AS (
  SELECT hotel_id, arg_max(struct_pack(hotel_name, country, city, address, latitude, longitude, geohash,
                                       updated_at := timestamp),
                           struct_pack(timestamp, partition, "offset")) AS m
  FROM hotels GROUP BY hotel_id),
reg AS (
  SELECT hotel_id, m.hotel_name AS hotel_name, m.country AS country, m.city AS city, m.address AS address,
         m.latitude AS latitude, m.longitude AS longitude, m.geohash AS geohash, m.updated_at AS updated_at
  FROM registry)"""

# Warm bookings with cell temperatures over all days, averaged per booking id.
_WARM = """stays AS (
  SELECT e.*, CAST(e.check_out - e.check_in AS INTEGER) AS nights FROM enriched e
  WHERE e.booking_id IS NOT NULL AND e.check_out - e.check_in >= 1),
temps AS (
  SELECT s.booking_id, min(s.nights) AS nights,
         CASE WHEN count(DISTINCT s.geohash) = 1 AND count(s.geohash) = count(*) THEN min(c.temp_c)
              ELSE sum(s.nights * c.sum_c) / sum(s.nights * c.days) END AS temp_c,
         CASE WHEN count(DISTINCT s.geohash) = 1 AND count(s.geohash) = count(*) THEN min(c.temp_f)
              ELSE sum(s.nights * c.sum_f) / sum(s.nights * c.days_f) END AS temp_f
  FROM stays s LEFT JOIN cells c ON s.geohash = c.geohash GROUP BY s.booking_id),
warm AS (SELECT * FROM temps WHERE round(temp_c, 6) > 0),
attached AS (
  SELECT e.*, w.nights, w.temp_c, w.temp_f FROM enriched e JOIN warm w ON e.booking_id = w.booking_id)"""

_STAY_TYPE = """CASE WHEN {n} = 1 THEN 'short_stay'
            WHEN {n} BETWEEN 2 AND 6 THEN 'standard_stay'
            WHEN {n} BETWEEN 7 AND 13 THEN 'standard_extended_stay'
            WHEN {n} BETWEEN 14 AND 30 THEN 'long_stay'
            ELSE 'erroneous_data' END"""

_COUNTS = f"""counted AS (
  SELECT hotel_name, {_STAY_TYPE.format(n='nights')} AS stay_type,
         coalesce(children > 0, FALSE) AS with_children
  FROM attached),
counts AS (
  SELECT hotel_name, stay_type, count(*) AS count, bool_or(with_children) AS with_children
  FROM counted GROUP BY hotel_name, stay_type)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _summary(row_temps: str) -> str:
    """Stay summary per name from per-row temperatures (``row_temps`` CTE text)."""
    return f"""{row_temps},
kept AS (
  SELECT hotel_name, {_STAY_TYPE.format(n='nights')} AS stay_type, coalesce(children > 0, FALSE) AS wc
  FROM rowtemps WHERE temp_c IS NOT NULL AND round(temp_c, 6) > 0 AND hotel_name IS NOT NULL),
piv AS (
  SELECT hotel_name, bool_or(wc) AS with_children,
         count(*) FILTER (WHERE stay_type = 'short_stay') AS short_stay,
         count(*) FILTER (WHERE stay_type = 'standard_stay') AS standard_stay,
         count(*) FILTER (WHERE stay_type = 'standard_extended_stay') AS standard_extended_stay,
         count(*) FILTER (WHERE stay_type = 'long_stay') AS long_stay,
         count(*) FILTER (WHERE stay_type = 'erroneous_data') AS erroneous_data
  FROM kept GROUP BY hotel_name),
labels AS (
  SELECT * FROM (VALUES ('short_stay'), ('standard_stay'), ('standard_extended_stay'), ('long_stay'),
                        ('erroneous_data')) t(label)),
summary AS (
  SELECT p.*, l.label AS most_popular_stay_type FROM piv p, labels l
  WHERE (CASE l.label WHEN 'short_stay' THEN p.short_stay WHEN 'standard_stay' THEN p.standard_stay
                      WHEN 'standard_extended_stay' THEN p.standard_extended_stay
                      WHEN 'long_stay' THEN p.long_stay ELSE p.erroneous_data END)
        = greatest(p.short_stay, p.standard_stay, p.standard_extended_stay, p.long_stay, p.erroneous_data))"""


_CELL_ROW_TEMPS = """rowtemps AS (
  SELECT e.hotel_name, e.children, CAST(e.check_out - e.check_in AS INTEGER) AS nights, c.temp_c
  FROM enriched e JOIN cells c ON e.geohash = c.geohash
  WHERE e.booking_id IS NOT NULL AND e.check_out - e.check_in >= 1)"""

_DATES_ROW_TEMPS = """nightly AS (
  SELECT row_number() OVER () AS rid, hotel_name, children, geohash, check_in,
         CAST(check_out - check_in AS INTEGER) AS nights
  FROM enriched WHERE booking_id IS NOT NULL AND check_out - check_in >= 1),
night_rows AS (
  SELECT rid, hotel_name, children, nights, geohash,
         strftime(check_in + CAST(unnest(generate_series(0, nights - 1)) AS INTEGER), '%Y-%m-%d') AS d
  FROM nightly),
rowtemps AS (
  SELECT n.rid, any_value(n.hotel_name) AS hotel_name, any_value(n.children) AS children,
         any_value(n.nights) AS nights, avg(w.temp_c) AS temp_c
  FROM night_rows n JOIN daily w ON n.geohash = w.geohash AND n.d = w.weather_date AND w.temp_c IS NOT NULL
  GROUP BY n.rid)"""

_SUMMARY_COLS = (
    "hotel_name, with_children, short_stay, standard_stay, standard_extended_stay, long_stay, erroneous_data, "
    "most_popular_stay_type"
)
_REPORT_COLS = (
    "hotel_name AS name, with_children, erroneous_data AS erroneous_data_cnt, short_stay AS short_stay_cnt, "
    "standard_stay AS standard_stay_cnt, standard_extended_stay AS standard_extended_stay_cnt, "
    "long_stay AS long_stay_cnt, most_popular_stay_type"
)

_ENRICH_STACK = (_RENAMED, _PARSED, _REPAIRED, _MSGS, _DECODED, _HOTELS, _ENRICHED)
_WEATHER_STACK = (_READINGS, _DAILY, _CELLS)

PARSE_STAY_DATES = _with(_RENAMED, _PARSED) + "SELECT * FROM parsed"

REPAIR_DATE_ORDER = _with(_RENAMED, _PARSED, _REPAIRED) + "SELECT * FROM repaired"

IDLE_DAYS = _with(_RENAMED, _PARSED, _REPAIRED, _IDLE) + "SELECT * FROM idle"

FILTER_IDLE_BAND = IDLE_DAYS + " WHERE idle_days > 2 AND idle_days < 30"

FIND_INVALID_HOTELS = _with(_RENAMED, _PARSED, _REPAIRED, _IDLE, _INVALID) + "SELECT * FROM invalid"

EXCLUDE_INVALID_HOTELS = (
    _with(_RENAMED, _PARSED, _REPAIRED, _IDLE, _INVALID)
    + "SELECT * FROM idle i WHERE i.hotel_id IS NULL OR i.hotel_id NOT IN "
    "(SELECT hotel_id FROM invalid WHERE hotel_id IS NOT NULL)"
)

HOTEL_GAP_PROFILE = _with(_RENAMED, _PARSED, _REPAIRED, _IDLE) + """
SELECT hotel_id, count(*) AS bookings, count(check_in) AS dated, count(idle_days) AS gaps,
       count(*) FILTER (WHERE idle_days > 2 AND idle_days < 30) AS band_gaps, max(idle_days) AS max_gap,
       count(*) FILTER (WHERE idle_days > 2 AND idle_days < 30) > 0 AS invalid
FROM idle WHERE hotel_id IS NOT NULL GROUP BY hotel_id"""

LABEL_YEAR = _with(_RENAMED) + f"""
SELECT booking_id, check_in, coalesce(CAST(year({_date('check_in')}) AS VARCHAR), 'Unknown') AS year FROM renamed"""

NIGHT_OFFSETS = _with(_RENAMED, _PARSED, _REPAIRED) + """
SELECT booking_id, CAST(check_out - check_in AS INTEGER) AS nights,
       CASE WHEN check_out - check_in > 0
            THEN CAST(generate_series(0, CAST(check_out - check_in AS BIGINT) - 1) AS INTEGER[])
            ELSE CAST([] AS INTEGER[]) END AS offsets
FROM repaired"""

EXPAND_STAY_NIGHTS = _with(_RENAMED, _PARSED, _REPAIRED) + """
SELECT * EXCLUDE (k), CAST(check_in + CAST(k AS INTEGER) AS DATE) AS stay_date FROM (
  SELECT *, CAST(check_out - check_in AS INTEGER) AS nights,
         unnest(generate_series(0, CAST(check_out - check_in AS BIGINT) - 1)) AS k
  FROM repaired WHERE check_out - check_in >= 1)"""

CLASSIFY_STAYS = _with(_RENAMED, _PARSED, _REPAIRED) + f"""
SELECT *, CAST(check_out - check_in AS INTEGER) AS nights,
       {_STAY_TYPE.format(n='(check_out - check_in)')} AS stay_type
FROM repaired"""

FLAG_CHILDREN = _with(_RENAMED) + "SELECT *, coalesce(children > 0, FALSE) AS with_children FROM renamed"

BOOKING_DATE_QUARANTINE = _with(_RENAMED) + f"""
SELECT booking_id, check_in AS srch_ci, check_out AS srch_co,
       CASE WHEN bi AND bo THEN 'bad_both' WHEN bi THEN 'bad_check_in' ELSE 'bad_check_out' END AS reason
FROM (SELECT *, check_in IS NOT NULL AND {_date('check_in')} IS NULL AS bi,
                check_out IS NOT NULL AND {_date('check_out')} IS NULL AS bo FROM renamed)
WHERE bi OR bo"""

DUPLICATE_BOOKING_IDS = """
SELECT id AS booking_id, count(*) AS copies, count(DISTINCT b) = 1 AS identical
FROM (SELECT b.id AS id, b FROM bookings b) WHERE id IS NOT NULL
GROUP BY id HAVING count(*) >= 2"""

MONTHLY_CHECK_INS = _with(
    _RENAMED.replace("SELECT id AS", "SELECT DISTINCT id AS"),
    _PARSED,
    _REPAIRED,
) + """
SELECT hotel_id, CAST(date_trunc('month', check_in) AS DATE) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE dates_swapped) AS swapped
FROM repaired WHERE hotel_id IS NOT NULL AND check_in IS NOT NULL GROUP BY ALL"""

HOTEL_NIGHT_OCCUPANCY = _with(
    _RENAMED.replace("SELECT id AS", "SELECT DISTINCT id AS"),
    _PARSED,
    _REPAIRED,
) + """
SELECT hotel_id, night_date, count(*) AS nights, CAST(sum(g) AS BIGINT) AS guests FROM (
  SELECT hotel_id, coalesce(srch_adults_cnt, 0) + coalesce(children, 0) AS g,
         CAST(check_in + CAST(unnest(generate_series(0, CAST(check_out - check_in AS BIGINT) - 1)) AS INTEGER) AS DATE)
           AS night_date
  FROM repaired WHERE hotel_id IS NOT NULL AND check_out - check_in >= 1)
GROUP BY ALL"""

DECODE_HOTEL_MESSAGES = _with(_MSGS, _DECODED) + """
SELECT hotel_id, hotel_name, country, city, address, latitude, longitude, geohash FROM decoded"""

READ_WEATHER_MERGED = _with(_READINGS) + "SELECT * FROM readings"
ASSIGN_GEOHASH = READ_WEATHER_MERGED

DAILY_CELL_WEATHER = _with(*_WEATHER_STACK[:2]) + "SELECT * FROM daily"

CELL_MEAN_TEMPERATURE = _with(*_WEATHER_STACK) + "SELECT geohash, days, temp_c, temp_f FROM cells"

ENRICH_WITH_HOTELS = _with(*_ENRICH_STACK) + "SELECT * FROM enriched"

INVALID_HOTEL_REPORT = _with(
    _RENAMED, _PARSED, _REPAIRED, _IDLE, _INVALID, _MSGS, _DECODED, _HOTELS
) + """
SELECT i.hotel_id, h.hotel_name, h.country, h.city, h.geohash, i.max_idle_days
FROM invalid i JOIN hotels h ON i.hotel_id = h.hotel_id"""

_CLEAN = f"""clean AS (
  SELECT i.*, h.hotel_name, h.country, h.city, h.address, h.latitude, h.longitude, h.geohash,
         coalesce(CAST(year(i.check_in) AS VARCHAR), 'Unknown') AS year
  FROM idle i JOIN hotels h ON i.hotel_id = h.hotel_id
  WHERE i.hotel_id NOT IN (SELECT hotel_id FROM invalid WHERE hotel_id IS NOT NULL))"""

_CLEAN_STACK = (_RENAMED, _PARSED, _REPAIRED, _IDLE, _INVALID, _MSGS, _DECODED, _HOTELS, _CLEAN)

BOOKING_CLEANUP = _with(*_CLEAN_STACK) + "SELECT * FROM clean"

BOOKINGS_BY_HOTEL = _with(*_CLEAN_STACK) + "SELECT hotel_name, count(*) AS count FROM clean GROUP BY hotel_name"

BOOKINGS_BY_CITY = _with(*_CLEAN_STACK) + "SELECT city, count(*) AS count FROM clean GROUP BY city"

BOOKINGS_BY_YEAR = _with(*_CLEAN_STACK) + "SELECT year, count(*) AS count FROM clean GROUP BY year"

CITY_STAY_TYPE_MIX = _with(*_CLEAN_STACK) + f"""
SELECT country, city, stay_type, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, city) AS share
FROM (SELECT country, city, {_STAY_TYPE.format(n='(check_out - check_in)')} AS stay_type FROM clean)
GROUP BY country, city, stay_type"""

MEAN_STAY_TEMPERATURE = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM) + "SELECT * FROM temps"

FILTER_WARM_STAYS = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM) + "SELECT * FROM warm"

ATTACH_STAY_TEMPERATURE = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM) + "SELECT * FROM attached"

WARM_BOOKINGS_BY_CITY = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM) + """
SELECT country, city, count(*) AS bookings, avg(temp_c) AS temp_c FROM attached GROUP BY ALL"""

COUNT_STAY_TYPES = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM, _COUNTS) + "SELECT * FROM counts"

HOTEL_HAS_CHILDREN = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM, _COUNTS) + """
SELECT hotel_name, stay_type, count, bool_or(with_children) OVER (PARTITION BY hotel_name) AS with_children
FROM counts"""

MOST_POPULAR_STAY_TYPES = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM, _COUNTS) + """
SELECT hotel_name, stay_type, count FROM (
  SELECT *, max(count) OVER (PARTITION BY hotel_name) AS top FROM counts) WHERE count = top"""

PIVOT_STAY_TYPES = _with(*_ENRICH_STACK, *_WEATHER_STACK, _WARM, _COUNTS) + """
SELECT hotel_name, bool_or(with_children) AS with_children,
       coalesce(sum(count) FILTER (WHERE stay_type = 'short_stay'), 0)::BIGINT AS short_stay,
       coalesce(sum(count) FILTER (WHERE stay_type = 'standard_stay'), 0)::BIGINT AS standard_stay,
       coalesce(sum(count) FILTER (WHERE stay_type = 'standard_extended_stay'), 0)::BIGINT AS standard_extended_stay,
       coalesce(sum(count) FILTER (WHERE stay_type = 'long_stay'), 0)::BIGINT AS long_stay,
       coalesce(sum(count) FILTER (WHERE stay_type = 'erroneous_data'), 0)::BIGINT AS erroneous_data
FROM counts GROUP BY hotel_name"""

STAY_TYPE_SUMMARY = (
    _with(*_ENRICH_STACK, *_WEATHER_STACK, _summary(_CELL_ROW_TEMPS).lstrip()) + f"SELECT {_SUMMARY_COLS} FROM summary"
)

STAY_STATISTICS = _with(*_ENRICH_STACK, *_WEATHER_STACK, _summary(_CELL_ROW_TEMPS).lstrip()) + (
    f"SELECT {_REPORT_COLS} FROM summary"
)
STAY_REPORT_COLUMNS = STAY_STATISTICS
WRITE_REPORT_CSV = STAY_STATISTICS

STAY_STATISTICS_BY_DATES = _with(*_ENRICH_STACK, _READINGS, _DAILY, _summary(_DATES_ROW_TEMPS).lstrip()) + (
    f"SELECT {_REPORT_COLS} FROM summary"
)

MEAN_STAY_TEMPERATURE_BY_DATES = _with(*_ENRICH_STACK, _READINGS, _DAILY) + """,
copies AS (
  SELECT DISTINCT booking_id, geohash, check_in, check_out, CAST(check_out - check_in AS INTEGER) AS nights
  FROM enriched WHERE booking_id IS NOT NULL AND check_out - check_in >= 1),
nights AS (
  SELECT booking_id, nights, geohash,
         strftime(CAST(check_in + CAST(unnest(generate_series(0, nights - 1)) AS INTEGER) AS DATE), '%Y-%m-%d') AS d
  FROM copies)
SELECT n.booking_id, min(n.nights) AS nights, avg(w.temp_c) AS temp_c, avg(w.temp_f) AS temp_f
FROM nights n LEFT JOIN daily w ON n.geohash = w.geohash AND n.d = w.weather_date
GROUP BY n.booking_id"""

HOTEL_REGISTRY_UPSERT = _with(_MSGS, _DECODED, _HOTELS, _REGISTRY) + "SELECT * FROM reg"

SHARED_HOTEL_NAMES = _with(_MSGS, _DECODED, _HOTELS, _REGISTRY) + """
SELECT hotel_name, count(DISTINCT hotel_id) AS hotels,
       count(DISTINCT CASE WHEN country IS NOT NULL AND city IS NOT NULL THEN struct_pack(country, city) END) AS cities
FROM reg WHERE hotel_name IS NOT NULL GROUP BY hotel_name HAVING count(DISTINCT hotel_id) >= 2"""

ORPHAN_BOOKINGS = _with(_MSGS, _DECODED, _HOTELS) + """
SELECT hotel_id, count(*) AS bookings FROM bookings b
WHERE hotel_id IS NULL OR NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotel_id = b.hotel_id)
GROUP BY hotel_id"""

_DEC = "CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"

GEOHASH_CONSISTENCY = _with(_MSGS, _DECODED, _HOTELS) + f"""
SELECT partition, "offset", hotel_id, geohash, computed,
       CASE WHEN computed IS NULL THEN 'no_coordinates' WHEN geohash IS NULL THEN 'missing'
            WHEN geohash = computed THEN 'match' WHEN lower(geohash) = lower(computed) THEN 'case'
            ELSE 'mismatch' END AS status
FROM (SELECT *, {_geohash(_DEC.format(t='latitude'), _DEC.format(t='longitude'))} AS computed FROM hotels)"""

HOTEL_MESSAGE_QUARANTINE = _with(_MSGS, _DECODED) + """
SELECT d.partition, d."offset", d.timestamp,
       CASE WHEN m.j IS NULL THEN 'malformed' WHEN d.hotel_id IS NULL THEN 'no_id' ELSE 'bad_id' END AS reason,
       decode(m.value) AS payload
FROM decoded d JOIN msgs m ON d.partition = m.partition AND d."offset" = m."offset"
WHERE m.j IS NULL OR d.hotel_id IS NULL OR NOT regexp_full_match(d.hotel_id, '-?[0-9]+')"""

HOTELS_WITHOUT_WEATHER = _with(_MSGS, _DECODED, _HOTELS, _REGISTRY, _READINGS, _DAILY) + """
SELECT r.hotel_id, r.hotel_name, r.geohash,
       (SELECT count(*) FROM bookings b WHERE b.hotel_id = r.hotel_id) AS bookings
FROM reg r
WHERE r.geohash IS NULL
   OR r.geohash NOT IN (SELECT geohash FROM daily WHERE geohash IS NOT NULL AND temp_c IS NOT NULL)"""

_WEATHER_MSGS = """wmsgs AS (
  SELECT value, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN decode(value) END AS j
  FROM weather_topic),
wdecoded AS (
  SELECT value, json_extract_string(j, '$.geohash') AS geohash, json_extract_string(j, '$.wthr_date') AS weather_date,
         CASE WHEN json_type(json_extract(j, '$.avg_tmpr_c')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.avg_tmpr_c') AS DOUBLE) END AS temp_c
  FROM wmsgs)"""

WEATHER_SOURCE_RECONCILIATION = _with(_READINGS, _DAILY, _WEATHER_MSGS) + """,
files AS (SELECT geohash, weather_date, temp_c AS file_temp_c FROM daily
          WHERE geohash IS NOT NULL AND temp_c IS NOT NULL),
topic AS (SELECT geohash, weather_date, avg(temp_c) AS topic_temp_c
          FROM (SELECT DISTINCT value, geohash, weather_date, temp_c FROM wdecoded)
          WHERE geohash IS NOT NULL AND weather_date IS NOT NULL AND temp_c IS NOT NULL GROUP BY ALL)
SELECT coalesce(f.geohash, t.geohash) AS geohash, coalesce(f.weather_date, t.weather_date) AS weather_date,
       f.file_temp_c, t.topic_temp_c,
       CASE WHEN f.file_temp_c IS NOT NULL AND t.topic_temp_c IS NOT NULL THEN 'both'
            WHEN f.file_temp_c IS NOT NULL THEN 'file_only' ELSE 'topic_only' END AS status
FROM files f FULL JOIN topic t ON f.geohash = t.geohash AND f.weather_date = t.weather_date"""

WEATHER_PREFIX_FALLBACK = _with(_MSGS, _DECODED, _HOTELS, _REGISTRY, _READINGS, _DAILY) + f""",
h AS (SELECT hotel_id, geohash FROM reg WHERE regexp_full_match(geohash, '[{_ALPHABET}]{{4}}')),
p AS (SELECT * FROM (VALUES (4), (3), (2), (1)) t(p)),
regions AS (
  SELECT h.hotel_id, p.p, count(d.temp_c) AS days, avg(d.temp_c) AS temp_c
  FROM h CROSS JOIN p JOIN daily d ON d.temp_c IS NOT NULL AND d.geohash IS NOT NULL
                         AND substr(d.geohash, 1, p.p) = substr(h.geohash, 1, p.p)
  GROUP BY h.hotel_id, p.p HAVING count(d.temp_c) >= 30),
best AS (SELECT hotel_id, arg_max(struct_pack(p, days, temp_c), p) AS b FROM regions GROUP BY hotel_id)
SELECT h.hotel_id, h.geohash, CAST(b.b.p AS INTEGER) AS precision, b.b.days AS days, b.b.temp_c AS temp_c
FROM h LEFT JOIN best b ON h.hotel_id = b.hotel_id"""

def _cell_code(col: str) -> str:
    parts = [f"((instr('{_ALPHABET}', substr({col}, {i + 1}, 1)) - 1)::BIGINT << {15 - 5 * i})" for i in range(4)]
    return "(" + " | ".join(parts) + ")"


def _deinterleave(code: str, odd: bool) -> str:
    # Longitude bits sit at odd positions from the bottom (2i + 1), latitude at even (2i).
    return "(" + " | ".join(f"((({code} >> {2 * i + (1 if odd else 0)}) & 1) << {i})" for i in range(10)) + ")"


NEAREST_WEATHER_FILL = _with(_MSGS, _DECODED, _HOTELS, _REGISTRY, *_WEATHER_STACK) + f""",
h AS (SELECT hotel_id, geohash FROM reg
      WHERE regexp_full_match(geohash, '[{_ALPHABET}]{{4}}')
        AND geohash NOT IN (SELECT geohash FROM cells WHERE temp_c IS NOT NULL)),
hc AS (SELECT DISTINCT geohash, {_deinterleave(_cell_code('geohash'), True)} AS x,
              {_deinterleave(_cell_code('geohash'), False)} AS y FROM h),
tc AS (SELECT geohash, temp_c, {_deinterleave(_cell_code('geohash'), True)} AS x,
              {_deinterleave(_cell_code('geohash'), False)} AS y FROM cells WHERE temp_c IS NOT NULL),
ringed AS (
  SELECT hc.geohash, greatest(abs(tc.x - hc.x), abs(tc.y - hc.y)) AS ring, count(*) AS cells, avg(tc.temp_c) AS temp_c
  FROM hc JOIN tc ON abs(tc.x - hc.x) <= 10 AND abs(tc.y - hc.y) <= 10
  WHERE greatest(abs(tc.x - hc.x), abs(tc.y - hc.y)) >= 1
  GROUP BY ALL),
best AS (SELECT geohash, arg_min(struct_pack(ring, cells, temp_c), ring) AS b FROM ringed GROUP BY geohash)
SELECT h.hotel_id, h.geohash, CAST(b.b.ring AS INTEGER) AS ring, b.b.cells AS cells, b.b.temp_c AS temp_c
FROM h LEFT JOIN best b ON h.geohash = b.geohash"""

READ_TOPIC_SNAPSHOT = "SELECT key, value, topic, partition, \"offset\", timestamp, timestampType FROM hotel_topic"
READ_WEATHER_TOPIC = "SELECT key, value, topic, partition, \"offset\", timestamp, timestampType FROM weather_topic"

WRITE_BY_YEAR = _with(_RENAMED, _PARSED, _REPAIRED) + """
SELECT *, coalesce(CAST(year(check_in) AS VARCHAR), 'Unknown') AS year FROM repaired"""

_WEATHER_DECODED = """wmsg AS (
  SELECT value, timestamp, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                                THEN decode(value) END AS j
  FROM weather_topic),
wdec AS (
  SELECT value, timestamp, json_extract_string(j, '$.geohash') AS geohash,
         CASE WHEN json_type(json_extract(j, '$.lng')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.lng') AS DOUBLE) END AS lng,
         CASE WHEN json_type(json_extract(j, '$.lat')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.lat') AS DOUBLE) END AS lat,
         CASE WHEN json_type(json_extract(j, '$.avg_tmpr_f')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.avg_tmpr_f') AS DOUBLE) END AS temp_f,
         CASE WHEN json_type(json_extract(j, '$.avg_tmpr_c')) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(json_extract(j, '$.avg_tmpr_c') AS DOUBLE) END AS temp_c,
         json_extract_string(j, '$.wthr_date') AS weather_date, json_extract_string(j, '$.year') AS year,
         json_extract_string(j, '$.month') AS month, json_extract_string(j, '$.day') AS day
  FROM wmsg)"""

DECODE_WEATHER_MESSAGES = _with(_WEATHER_DECODED) + """
SELECT geohash, lng, lat, temp_f, temp_c, weather_date, year, month, day FROM wdec"""

HOTEL_TOPIC_STREAM_DECODE = _with(_MSGS, _DECODED) + "SELECT * FROM decoded"

WEATHER_TOPIC_DAILY_CELLS = _with(_WEATHER_DECODED) + """
SELECT geohash, weather_date, count(temp_c) AS readings, avg(temp_c) AS temp_c, avg(temp_f) AS temp_f
FROM (SELECT DISTINCT value, geohash, weather_date, temp_c, temp_f FROM wdec)
WHERE geohash IS NOT NULL AND weather_date IS NOT NULL
GROUP BY geohash, weather_date"""

DAILY_SEARCH_COUNTS_STREAM = """
SELECT hotel_id, CAST(ts AS DATE) AS search_date, count(*) AS searches,
       count(*) FILTER (WHERE srch_children_cnt > 0) AS children_searches
FROM (SELECT DISTINCT *, try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS ts FROM bookings)
WHERE ts IS NOT NULL AND hotel_id IS NOT NULL
GROUP BY ALL"""

BOOKING_DEDUP_STREAM = _with(_RENAMED.replace("FROM bookings)", "FROM (SELECT *, row_number() OVER () AS _pos FROM bookings))").replace("hotel_id\n", "hotel_id, _pos\n")) + """
SELECT * EXCLUDE (_pos) FROM renamed
WHERE booking_id IS NULL OR _pos = (SELECT min(r2._pos) FROM renamed r2 WHERE r2.booking_id = renamed.booking_id)"""

INVALID_HOTELS_STREAM = FIND_INVALID_HOTELS
BOOKING_CLEANUP_INCREMENTAL = BOOKING_CLEANUP
STAY_STATISTICS_INCREMENTAL = STAY_STATISTICS

CLEANUP_LOSS_REPORT = _with(_RENAMED, _PARSED, _REPAIRED, _IDLE, _INVALID, _MSGS, _DECODED, _HOTELS) + """
SELECT coalesce(CAST(year(check_in) AS VARCHAR), 'Unknown') AS year,
       CASE WHEN bad AND unknown THEN 'invalid_and_no_hotel' WHEN bad THEN 'invalid_hotel'
            WHEN unknown THEN 'no_hotel' ELSE 'kept' END AS outcome,
       count(*) AS bookings
FROM (SELECT r.check_in,
             r.hotel_id IN (SELECT hotel_id FROM invalid WHERE hotel_id IS NOT NULL) AS bad,
             NOT EXISTS (SELECT 1 FROM hotels h WHERE h.hotel_id = r.hotel_id) AS unknown
      FROM repaired r)
GROUP BY ALL"""

# A stay begins a trip when it starts after every earlier stay of its guest has ended.
GUEST_TRIPS = _with(
    _RENAMED.replace("SELECT id AS", "SELECT DISTINCT id AS"),
    _PARSED,
    _REPAIRED,
    """guest_stays AS (
  SELECT row_number() OVER () AS rid, user_id, check_in, check_out, hotel_id FROM repaired
  WHERE check_out - check_in BETWEEN 1 AND 30),
reached AS (
  SELECT *, max(check_out) OVER (PARTITION BY user_id ORDER BY check_in, rid
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM guest_stays),
numbered AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR check_in > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY check_in, rid) AS trip
  FROM reached),
double AS (
  SELECT user_id, trip, count(*) AS double_nights
  FROM (SELECT user_id, trip, night
        FROM (SELECT user_id, trip, unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS night FROM numbered)
        GROUP BY ALL HAVING count(*) >= 2)
  GROUP BY ALL)""",
) + """
SELECT n.user_id, min(check_in) AS trip_start, max(check_out) AS trip_end, count(*) AS stays,
       count(DISTINCT hotel_id) AS hotels, coalesce(min(double_nights), 0) AS double_nights
FROM numbered n LEFT JOIN double d ON n.user_id = d.user_id AND n.trip = d.trip
GROUP BY n.user_id, n.trip"""

HOTEL_HISTORY = _with(_MSGS, _DECODED, _HOTELS, """described AS (
  SELECT *, struct_pack(hotel_name, country, city, address, latitude, longitude, geohash) AS d FROM hotels)""",
"""changes AS (
  SELECT *, lag(d) OVER w AS before, row_number() OVER w AS n
  FROM described WINDOW w AS (PARTITION BY hotel_id ORDER BY timestamp, partition, "offset"))""") + """
SELECT hotel_id, CAST(row_number() OVER w AS INTEGER) AS version, hotel_name, country, city, address, latitude, longitude,
       geohash, timestamp AS valid_from, lead(timestamp) OVER w AS valid_to
FROM changes WHERE n = 1 OR d IS DISTINCT FROM before
WINDOW w AS (PARTITION BY hotel_id ORDER BY timestamp, partition, "offset")"""

WEATHER_DEMAND_CORRELATION = _with(
    _RENAMED.replace("SELECT id AS", "SELECT DISTINCT id AS"), _PARSED, _REPAIRED, _MSGS, _DECODED, _HOTELS, _REGISTRY,
    _READINGS, _DAILY,
    """city_days AS (
  SELECT country, city, CAST(try_strptime(weather_date, '%Y-%m-%d') AS DATE) AS date, avg(temp_c) AS temp_c
  FROM (SELECT DISTINCT country, city, geohash FROM reg WHERE country IS NOT NULL AND city IS NOT NULL)
  JOIN daily USING (geohash)
  WHERE temp_c IS NOT NULL AND regexp_full_match(weather_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(weather_date, '%Y-%m-%d') IS NOT NULL
  GROUP BY ALL)""",
    """arrivals AS (
  SELECT country, city, check_in AS date, count(*) AS n FROM repaired JOIN reg USING (hotel_id) GROUP BY ALL)""",
) + """
SELECT country, city, count(*) AS days, CAST(sum(coalesce(n, 0)) AS BIGINT) AS check_ins,
       CASE WHEN min(temp_c) < max(temp_c) AND min(coalesce(n, 0)) < max(coalesce(n, 0))
            THEN corr(temp_c, coalesce(n, 0)) END AS correlation
FROM city_days LEFT JOIN arrivals USING (country, city, date)
GROUP BY country, city HAVING count(*) >= 30"""

DUPLICATE_HOTEL_LISTINGS = _with(_MSGS, _DECODED, _HOTELS, _REGISTRY, r"""located AS (
  SELECT hotel_id, trim(regexp_replace(lower(hotel_name), '[ \t\r\n]+', ' ', 'g')) AS name,
         radians(CAST(latitude AS DOUBLE)) AS lat, radians(CAST(longitude AS DOUBLE)) AS lng
  FROM (SELECT * FROM reg WHERE regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?')
                            AND regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?'))
  WHERE abs(TRY_CAST(latitude AS DOUBLE)) <= 90 AND abs(TRY_CAST(longitude AS DOUBLE)) <= 180)""",
"""near AS MATERIALIZED (
  SELECT a.hotel_id AS a, b.hotel_id AS b FROM located a JOIN located b USING (name)
  WHERE name <> '' AND a.hotel_id <> b.hotel_id
    AND 2 * 6371.0088 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
                                           + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) <= 1)""").replace("WITH ", "WITH RECURSIVE ", 1) + """,
reached AS (
  SELECT a, b FROM near
  UNION
  SELECT r.a, n.b FROM reached r JOIN near n ON r.b = n.a)
SELECT a AS hotel_id, min(least(a, b)) AS listing_id, count(DISTINCT b) AS listings FROM reached GROUP BY a"""

_DISTINCT = _RENAMED.replace("SELECT id AS", "SELECT DISTINCT id AS")
_SEARCHED = "try_strptime(date_time, '%Y-%m-%d %H:%M:%S')"

BOOKINGS_AS_DESCRIBED = _with(_RENAMED, _PARSED, _REPAIRED, "history AS (" + HOTEL_HISTORY + ")") + f"""
SELECT r.*, version, hotel_name, country, city, address, latitude, longitude, geohash
FROM repaired r JOIN history h ON r.hotel_id = h.hotel_id
WHERE version = coalesce((SELECT max(version) FROM history v
                          WHERE v.hotel_id = r.hotel_id AND CAST(v.valid_from AS TIMESTAMP) <= {_SEARCHED}), 1)"""

_STAYS = """located_stays AS (
  SELECT country, city, CAST(date_trunc('month', check_in) AS DATE) AS month, check_out - check_in AS nights, user_id,
         check_in, date_time
  FROM repaired JOIN reg USING (hotel_id) WHERE check_out - check_in BETWEEN 1 AND 30)"""

STAY_TOTALS = _with(_DISTINCT, _PARSED, _REPAIRED, _MSGS, _DECODED, _HOTELS, _REGISTRY, _STAYS) + "".join(
    f"""{union}
SELECT '{level}' AS level, {country} AS country, {city} AS city, {month} AS month, count(*) AS stays,
       CAST(sum(nights) AS BIGINT) AS nights, count(DISTINCT user_id) AS guests
FROM located_stays GROUP BY {by}"""
    for union, level, country, city, month, by in (
        ("", "all", "NULL", "NULL", "NULL", "()"),
        (" UNION ALL", "country", "country", "NULL", "NULL", "country"),
        (" UNION ALL", "city", "country", "city", "NULL", "country, city"),
        (" UNION ALL", "month", "NULL", "NULL", "month", "month"),
        (" UNION ALL", "country_month", "country", "NULL", "month", "country, month"),
        (" UNION ALL", "city_month", "country", "city", "month", "country, city, month"),
    )
)

BOOKING_PACE = _with(_DISTINCT, _PARSED, _REPAIRED, _MSGS, _DECODED, _HOTELS, _REGISTRY, _STAYS) + f"""
SELECT country, month, CAST(days_ahead AS INTEGER) AS days_ahead,
       count(*) FILTER (check_in - CAST({_SEARCHED} AS DATE) >= days_ahead) AS booked, count(*) AS stays,
       count(*) FILTER (check_in - CAST({_SEARCHED} AS DATE) >= days_ahead) / count(*) AS share
FROM located_stays CROSS JOIN (SELECT unnest([0, 7, 14, 30, 60, 90, 180]) AS days_ahead)
GROUP BY country, month, days_ahead"""

GUEST_RETENTION = _with(_RENAMED, _PARSED, _REPAIRED, """visits AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', check_in) AS DATE) AS month
  FROM repaired WHERE check_out - check_in BETWEEN 1 AND 30)""",
"""cohorts AS (SELECT user_id, min(month) AS cohort_month FROM visits GROUP BY user_id)""",
"""sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)""") + """
SELECT *, guests / cohort_size AS share FROM (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
         (SELECT count(*) FROM visits v JOIN cohorts c USING (user_id)
          WHERE v.month = m.month AND c.cohort_month = s.cohort_month) AS guests
  FROM sizes s JOIN (SELECT DISTINCT month FROM visits) m ON month >= cohort_month)"""

GUEST_SEARCH_SESSIONS_STREAM = _with(
    _DISTINCT,
    f"""searches AS (SELECT user_id, srch_destination_id, {_SEARCHED} AS t FROM renamed WHERE {_SEARCHED} IS NOT NULL)""",
    """breaks AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM searches WINDOW w AS (PARTITION BY user_id ORDER BY t))""",
    """numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS no FROM breaks)""",
) + """
SELECT user_id, strftime(min(t), '%Y-%m-%d %H:%M:%S') AS session_start, strftime(max(t), '%Y-%m-%d %H:%M:%S') AS session_end,
       count(*) AS searches, count(DISTINCT srch_destination_id) AS destinations
FROM numbered GROUP BY user_id, no"""

ARRIVAL_WEATHER_STREAM = _with(
    _DISTINCT, _PARSED, _REPAIRED, _MSGS, _DECODED, _HOTELS, _REGISTRY, "cell_days AS (" + WEATHER_TOPIC_DAILY_CELLS + ")"
) + """
SELECT booking_id, hotel_id, check_in, geohash, temp_c
FROM repaired JOIN reg USING (hotel_id) JOIN cell_days USING (geohash)
WHERE weather_date = strftime(check_in, '%Y-%m-%d') AND temp_c IS NOT NULL"""

"""DuckDB SQL equivalents of the queries in ``queries.stations``."""

from panelcast.queries.shared_sql import (
    WHITESPACE_PATTERN,
    extract_decimal_sql,
    finite_or_null_sql,
    parse_number_sql,
    format_per_measure,
    trim_sql,
)

_MEASURE_COLUMNS = format_per_measure("{m}")
_HAVERSINE_DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(s.lat - c.lat) / 2), 2)
    + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2)
)))"""


def _measure_from_name_sql(name: str) -> str:
    return f"""CASE
        WHEN contains({name}, 'temp') AND contains({name}, 'max') THEN 'temp_max'
        WHEN contains({name}, 'temp') AND contains({name}, 'min') THEN 'temp_min'
        WHEN contains({name}, 'temp') AND regexp_matches({name}, 'mean|avg') THEN 'temp_mean'
        WHEN contains({name}, 'precip') AND contains({name}, 'mm') OR {name} = 'precip' THEN 'precip_mm'
    END"""


def _parse_station_id_sql(expr: str) -> str:
    return f"try_cast(trunc(try_cast({extract_decimal_sql(expr)} AS DECIMAL(38, 18))) AS BIGINT)"


def _json_number_sql(json_expr: str, path: str) -> str:
    is_number = f"json_type({json_expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return finite_or_null_sql(
        f"(CASE WHEN {is_number} THEN try_cast({json_expr} ->> '{path}' AS DOUBLE) END)"
    )


def _covers_period_sql(first_date: str, last_date: str) -> str:
    first_year, last_year = (
        rf"coalesce(try_cast(regexp_extract({d}, '^\d{{4}}') AS INT), 0)"
        for d in (first_date, last_date)
    )
    return f"coalesce({first_date} <> '' AND {last_date} <> '' AND {first_year} <= 2024 AND {last_year} >= 2025, false)"


def slugify_sql(name: str) -> str:
    return f"regexp_replace(replace(lower({trim_sql(name)}), ' ', '_'), '[^a-z0-9_]+', '_', 'g')"


_CSV_FIELD_PATTERN = (
    f'({WHITESPACE_PATTERN}*"(?:[^"]|"")*"{WHITESPACE_PATTERN}*|[^,]*),'
)
_UNQUOTED_FIELD = trim_sql(
    """if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)"""
)

REPORT_CELLS = rf"""
WITH texts AS (
    SELECT report_id, list_filter(
        regexp_split_to_array(regexp_replace(payload, '^\x{{FEFF}}', ''), '\r\n|\r|\n'),
        lambda line: {trim_sql("line")} <> ''
    ) AS lines
    FROM station_reports
), numbered AS (
    SELECT report_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
), records AS (
    SELECT report_id, line, regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1) AS fields,
        line_no - min(line_no) FILTER (contains(line, ',') AND regexp_matches(line, 'Date|DATE'))
            OVER (PARTITION BY report_id) AS row_no
    FROM numbered QUALIFY row_no >= 0
), readable AS (
    SELECT report_id FROM records GROUP BY report_id
    HAVING max(len(fields)) = arg_min(len(fields), row_no) AND bool_and(len(regexp_extract_all(line, '"')) % 2 = 0)
), fields AS (
    SELECT report_id, row_no, col_no, {_UNQUOTED_FIELD} AS text
    FROM (
        SELECT report_id, row_no, generate_subscripts(fields, 1) AS col_no, {trim_sql("unnest(fields)")} AS field
        FROM records JOIN readable USING (report_id)
    )
)
SELECT report_id, c.row_no::INT AS row_no, col_no::INT AS col_no, station_id, report_year,
    h.text AS header, c.text AS cell
FROM fields c JOIN (FROM fields WHERE row_no = 0) h USING (report_id, col_no) JOIN station_reports USING (report_id)
WHERE c.row_no > 0 AND c.text <> ''
"""

_DATED_RECORDS_CTES = rf"""
cells AS (SELECT *, lower(header) AS name FROM ({REPORT_CELLS})),
layouts AS (
    SELECT report_id,
        coalesce(min(col_no) FILTER (contains(name, 'date')), min(col_no) FILTER (contains(name, 'time'))) AS date_no,
        min(col_no) FILTER (name = 'metric') AS metric_no, min(col_no) FILTER (name = 'value') AS value_no,
        metric_no + value_no IS NOT NULL AS is_long
    FROM cells GROUP BY report_id
), dated AS (
    SELECT l.*, row_no, station_id, report_year,
        try_cast(regexp_extract(cell, '^\d{{4}}-\d\d-\d\d') AS DATE) AS obs_date
    FROM cells JOIN layouts l USING (report_id) WHERE col_no = date_no AND obs_date IS NOT NULL
)
"""

WIDE_REPORT_DAYS = f"""
WITH {_DATED_RECORDS_CTES}, winners AS (
    SELECT report_id, {_measure_from_name_sql("name")} AS measure, min(col_no) AS col_no
    FROM cells JOIN layouts USING (report_id) WHERE col_no <> date_no GROUP BY ALL
)
SELECT report_id, obs_date, station_id, report_year,
    {format_per_measure("max(reading) FILTER (measure = '{m}') AS {m}")}
FROM (FROM dated WHERE NOT is_long QUALIFY row_no = min(row_no) OVER (PARTITION BY report_id, obs_date))
LEFT JOIN (
    SELECT report_id, row_no, measure, {parse_number_sql("cell")} AS reading FROM cells JOIN winners USING (report_id, col_no)
) USING (report_id, row_no)
GROUP BY ALL
"""

LONG_REPORT_DAYS = f"""
WITH {_DATED_RECORDS_CTES}, readings AS (
    SELECT d.*, {parse_number_sql("v.cell")} AS reading, {_measure_from_name_sql("lower(m.cell)")} AS measure,
        m.cell = min(m.cell) OVER (PARTITION BY d.report_id, measure) AS wins
    FROM dated d
    JOIN cells m ON m.report_id = d.report_id AND m.row_no = d.row_no AND m.col_no = metric_no
    LEFT JOIN cells v ON v.report_id = d.report_id AND v.row_no = d.row_no AND v.col_no = value_no
    WHERE is_long
)
SELECT report_id, obs_date, station_id, report_year,
    {format_per_measure("avg(reading) FILTER (wins AND measure = '{m}') AS {m}")}
FROM readings GROUP BY ALL
"""


def build_station_days_sql(agg_func: str) -> str:
    """Build the daily station query, using ``agg_func`` (min or max) to select one ``report_id`` per station-year."""
    return f"""
    SELECT station_id, report_year, obs_date, {_MEASURE_COLUMNS}, report_id
    FROM (FROM ({WIDE_REPORT_DAYS}) UNION ALL FROM ({LONG_REPORT_DAYS}))
    WHERE report_year IN (2024, 2025) AND year(obs_date) IN (2024, 2025)
        AND report_id IN (SELECT {agg_func}(report_id) FROM station_reports GROUP BY station_id, report_year)
    """


STATION_DAYS = f"SELECT * EXCLUDE (report_id) FROM ({build_station_days_sql('max')})"

STATION_DAY_CHANGES = f"""
SELECT station_id, report_year, obs_date, {format_per_measure("if(n.report_id IS NULL, o.{m}, n.{m}) AS {m}")},
    CASE WHEN o.report_id IS NULL THEN 'inserted' WHEN n.report_id IS NULL THEN 'deleted'
        WHEN {format_per_measure("abs(o.{m} - n.{m}) > 1e-9 OR (o.{m} IS NULL) <> (n.{m} IS NULL)", " OR ")} THEN 'updated'
        ELSE 'unchanged' END AS row_change
FROM ({build_station_days_sql("min")}) o FULL JOIN ({build_station_days_sql("max")}) n USING (station_id, report_year, obs_date)
"""

STATION_VALID_CELLS = f"""
SELECT station_id, count(cell) AS valid_cells, valid_cells > 200 AS is_valid
FROM (SELECT DISTINCT station_id FROM station_reports) LEFT JOIN (
    FROM ({REPORT_CELLS})
    WHERE report_year IN (2024, 2025) AND {parse_number_sql("cell")} IS NOT NULL
        AND report_id IN (SELECT max(report_id) FROM station_reports GROUP BY station_id, report_year)
        AND regexp_matches(lower(header), 'temp|precip|rain|snow') AND NOT starts_with(lower(header), 'flag')
) USING (station_id)
GROUP BY station_id
"""

CATALOG_STATIONS = f"""
WITH pages AS (
    SELECT page_id, json_extract(if(json_valid(payload), payload, NULL), '$.features[*]') AS features
    FROM station_catalog
), parsed AS (
    SELECT page_id, place, {_parse_station_id_sql("feature ->> '$.properties.STN_ID'")} AS station_id,
        coalesce(feature ->> '$.properties.STATION_NAME', '?') AS station_name,
        {_json_number_sql("feature", "$.geometry.coordinates[1]")} AS lat,
        {_json_number_sql("feature", "$.geometry.coordinates[0]")} AS lon,
        coalesce(nullif(feature ->> '$.properties.DLY_FIRST_DATE', ''),
            nullif(feature ->> '$.properties.dly_first_date', '')) AS first_date,
        coalesce(nullif(feature ->> '$.properties.DLY_LAST_DATE', ''),
            nullif(feature ->> '$.properties.dly_last_date', '')) AS last_date
    FROM (SELECT page_id, unnest(features) AS feature, generate_subscripts(features, 1) AS place FROM pages)
)
SELECT * EXCLUDE (page_id, place), {_covers_period_sql("first_date", "last_date")} AS has_coverage
FROM parsed WHERE station_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY page_id, place) = 1
"""

LISTED_STATIONS = f"""
WITH replies AS (
    SELECT DISTINCT city_id, radius_km, if(json_valid(payload), payload, NULL) AS reply FROM station_listings
), entries AS (
    SELECT city_id, radius_km, reply, unnest(json_keys(reply)) AS station_name,
        unnest(json_extract(reply, '$.*')) AS entry, generate_subscripts(json_keys(reply), 1) AS place
    FROM replies WHERE json_type(reply) = 'OBJECT'
), last_entries AS (
    SELECT *, string_split(entry ->> '$.dlyRange', '|') AS span FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY city_id, radius_km, reply, station_name)
)
SELECT DISTINCT city_id, radius_km, {_parse_station_id_sql("entry ->> '$.id'")} AS station_id, station_name,
    coalesce({_json_number_sql("entry", "$.proximity")}, 9999) AS dist_km,
    3 * {_covers_period_sql("span[1]", "span[2]")}::INT + 2 * regexp_matches(lower(station_name), 'airport|a''')::INT AS score
FROM last_entries WHERE station_id IS NOT NULL
"""


def _lookup_name_sql(name: str) -> str:
    sanitized_name = (
        rf"regexp_replace({name}, '[^a-zA-Z0-9{WHITESPACE_PATTERN[1:-1]}-]', '', 'g')"
    )
    return f"lower({trim_sql(sanitized_name)})"


GEOCODED_CITIES = f"""
SELECT city_id, city_name, lookup_name, place_id, lat, lon
FROM (SELECT *, {_lookup_name_sql("city_name")} AS lookup_name FROM cities) LEFT JOIN (
    SELECT *, nullif({_lookup_name_sql("place_name")}, '') AS lookup_name FROM gazetteer
    WHERE country = 'Canada' AND abs(lat) <= 90 AND abs(lon) <= 180
) USING (lookup_name)
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY place_id) = 1
"""

PINNED_STATIONS = """
SELECT city_id, override_station_id AS station_id, 'OVERRIDE_' || override_station_id AS station_name
FROM cities WHERE override_station_id IS NOT NULL
"""

STATIONS_WITHIN_RADIUS = f"""
SELECT city_id, radius_km, station_id, station_name, {_HAVERSINE_DISTANCE_KM} AS dist_km,
    (row_number() OVER (PARTITION BY city_id, radius_km ORDER BY dist_km, station_id))::INT AS near_rank
FROM (SELECT *, unnest([50, 100, 200]) AS radius_km FROM ({GEOCODED_CITIES}) WHERE lat IS NOT NULL) c
JOIN ({CATALOG_STATIONS}) s ON {_HAVERSINE_DISTANCE_KM} <= radius_km
QUALIFY near_rank <= 20
"""

STATIONS_WITHIN_BOX = f"""
SELECT city_id, stage, station_id, station_name, {_HAVERSINE_DISTANCE_KM} AS dist_km,
    3 * contains(lower(station_name), lower({trim_sql("city_name")}))::INT
        + 2 * regexp_matches(lower(station_name), 'intl|airport|cda|climate| ap? ')::INT
        + contains(lower(station_name), 'auto')::INT + 3 * has_coverage::INT AS score
FROM (
    SELECT *, unnest([4, 5, 6, 7]) AS stage, unnest([0.6, 1.0, 1.8, 2.5]::DOUBLE[]) AS pad FROM ({GEOCODED_CITIES})
) c
JOIN ({CATALOG_STATIONS}) s ON abs(s.lat - c.lat) <= pad AND abs(s.lon - c.lon) <= pad
QUALIFY row_number() OVER (PARTITION BY city_id, stage ORDER BY dist_km, station_id) <= 800
"""

STATION_SHORTLISTS = f"""
SELECT city_id, stage,
    (row_number() OVER (
        PARTITION BY city_id, stage ORDER BY score DESC, dist_km, station_id, station_name
    ))::INT AS pick_order,
    station_id, station_name, dist_km, score
FROM (
    SELECT *, 0 AS stage FROM ({PINNED_STATIONS})
    UNION ALL BY NAME SELECT *, list_position([50, 100, 200], radius_km) AS stage FROM ({LISTED_STATIONS})
    UNION ALL BY NAME FROM ({STATIONS_WITHIN_BOX})
)
WHERE stage IS NOT NULL AND city_id IN (SELECT city_id FROM ({GEOCODED_CITIES}) WHERE lat IS NOT NULL)
QUALIFY pick_order <= if(stage <= 3, 8, 12)
"""

CHOSEN_STATIONS = f"""
SELECT city_id, stage, pick_order, station_id, station_name, dist_km, valid_cells
FROM ({STATION_SHORTLISTS}) JOIN ({STATION_VALID_CELLS}) USING (station_id)
WHERE is_valid QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY stage, pick_order) = 1
"""

CITY_WEATHER = f"""
SELECT city_id, report_year, obs_date, {trim_sql("city_name")} AS city, station_id, {_MEASURE_COLUMNS}
FROM ({CHOSEN_STATIONS}) JOIN cities USING (city_id) JOIN ({STATION_DAYS}) USING (station_id)
"""

INGESTION_SUMMARY = f"""
SELECT city_id, {trim_sql("city_name")} AS city, d.station_id,
    if(d.days > 0, s.station_name, NULL) AS station_name, if(d.days > 0, s.dist_km, NULL) AS dist_km,
    coalesce(d.days, 0) AS n_days, n_days > 0 AS ok,
    CASE WHEN s.station_id IS NULL THEN 'no candidates' WHEN NOT ok THEN 'no valid frames' END AS error
FROM ({GEOCODED_CITIES}) LEFT JOIN ({CHOSEN_STATIONS}) s USING (city_id)
LEFT JOIN (SELECT station_id, count(*) AS days FROM ({STATION_DAYS}) GROUP BY ALL) d ON d.station_id = s.station_id
WHERE lat IS NOT NULL
"""

CITY_WEATHER_MANIFEST = f"""
SELECT {slugify_sql("city")} AS city_slug, count(DISTINCT city_id) AS n_cities, count(*) AS n_rows,
    {format_per_measure("count(" + finite_or_null_sql("{m}") + ")", " + ")} AS n_values,
    min(obs_date) AS first_date, max(obs_date) AS last_date
FROM city_weather GROUP BY ALL
"""

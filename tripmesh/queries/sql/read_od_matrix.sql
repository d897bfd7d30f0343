WITH files AS (
    SELECT run_id, side, regexp_split_to_array(csv_text, '\r?\n') AS lines, string_split(lines[2], ',')[3:] AS labels
    FROM matrix_archive
    WHERE regexp_full_match(lines[2], 'dt_15,(,\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d)+')
), lines AS (
    SELECT run_id, side, labels, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), numbers AS (
    SELECT *, list_transform(string_split(line, ','), lambda f: try_cast(split_part(f, '.', 1) AS BIGINT)) AS fields
    FROM lines
    WHERE line_no > 3 AND regexp_full_match(line || ',', '([+-]?\d+(\.0*)?,)+')
), cells AS (
    SELECT run_id, side, line_no, generate_subscripts(labels, 1) AS interval_no,
           fields[1] AS centroidid_o, fields[2] AS centroidid_d, unnest(labels) AS dt_15, unnest(fields[3:]) AS trips
    FROM numbers
    WHERE len(fields) = len(labels) + 2 AND list_count(fields) = len(fields)
)
SELECT * EXCLUDE (dt_15, trips), timezone('UTC', dt_15::TIMESTAMPTZ) AS bucket_utc, dt_15, trips FROM cells

"""DuckDB reference queries for the CSV ingestion jobs."""

from seatcast.plans.shared_sql import each
from seatcast.sources.schemas import FEEDS, LEDGER

_REQUIRED_COLUMNS = [
    (feed, *column) for feed, columns in FEEDS.items() for column in columns.items()
]

_VALIDATED_LINES = f"""
required(feed, name, kind) AS (VALUES {each("('{}', '{}', '{}')", *_REQUIRED_COLUMNS)}),
parted AS (
  SELECT *, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
  FROM csv_lines
), cells AS (
  SELECT l.*, name, kind, len(h.fields) AS width,
         coalesce(len(list_filter(h.fields, lambda f: f = name)), 0) AS mentions,
         nullif(l.fields[list_position(h.fields, name)], '') AS text
  FROM parted l JOIN required USING (feed)
  LEFT JOIN parted h ON h.file_name = l.file_name AND h.line_no = 1
  WHERE l.line_no <> 1
), verdicts AS (
  SELECT line_id, feed, file_name, line_no, map(list(name), list(text)) AS field,
    CASE WHEN bool_or(mentions <> 1) THEN 'bad_header'
         WHEN bool_or(len(fields) <> width) THEN 'field_count'
         WHEN bool_or(text IS NOT NULL AND NOT CASE kind
           WHEN 'date' THEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND coalesce(year(try_cast(text AS DATE)) > 0, false)
           WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+')
                           AND try_cast(text AS INT) IS NOT NULL
           WHEN 'bigint' THEN regexp_full_match(text, '-?[0-9]+')
                           AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN 'double' THEN regexp_full_match(text, '-?[0-9]+([.][0-9]+)?')
                              AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
           ELSE true END) THEN 'bad_value' END AS reason
  FROM cells GROUP BY ALL
)"""

TYPED_LEDGER = f"""
WITH {_VALIDATED_LINES}
SELECT line_id, {each("try_cast(field['{0}'] AS {1}) AS {0}", *LEDGER.items())},
       srcid || '_' || destid AS route
FROM verdicts WHERE reason IS NULL AND feed = 'ledger'
"""

TYPED_JOURNEYS = f"""
WITH {_VALIDATED_LINES}
SELECT line_id, field['route_key'] AS route_key,
       {each("try_cast(field['{0}'] AS {1}) AS {0}", *FEEDS["labelled"].items())},
       srcid || '_' || destid AS route, (feed = 'scoring')::INT AS is_test
FROM verdicts WHERE reason IS NULL AND feed <> 'ledger'
"""

REJECTED_LINES = f"""
WITH {_VALIDATED_LINES}
SELECT line_id, file_name, line_no, reason FROM verdicts WHERE reason IS NOT NULL
"""

LEDGER_WITH_EXPORTS = f"""
SELECT * EXCLUDE (line_id, route)
FROM (FROM booking_ledger UNION ALL BY NAME FROM ({TYPED_LEDGER}))
WHERE COLUMNS(['doj', 'doi', 'srcid', 'destid', 'dbd']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY srcid, destid, doj, doi ORDER BY line_id DESC NULLS FIRST) = 1"""

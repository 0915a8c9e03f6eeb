"""Reference SQL (DuckDB) for the hourly readings, computed straight from the landing table.

It shares no decoding code with the Spark job: meters, day items and
attributes are cut out of the XML text with regular expressions.  Used by the
tests to check the job row by row.
"""

from __future__ import annotations

_FAMILIES = ["MiuCybleEverBluV2_1", "MiuCybleFdc", "MiuPulseEverBluV2", "MiuPulseEverblu"]
_HOURLY = [f"HourlyConsumptionInPulses{h:02d}_{h + 1:02d}" for h in range(24)]


def _attr(src: str, name: str) -> str:
    return (
        f"CASE WHEN regexp_matches({src}, '\\s{name}=\"') "
        f"THEN regexp_extract({src}, '\\s{name}=\"([^\"]*)\"', 1) END"
    )


def _meters() -> str:
    parts = [
        f"SELECT path, '{f}' AS version, unnest(regexp_extract_all(t, '(?s)<{f}[\\s>].*?</{f}>')) AS m FROM docs"
        for f in _FAMILIES
    ]
    return "\nUNION ALL\n".join(parts)


_pulses = ", ".join(f"coalesce(TRY_CAST(trim({_attr('d', a)}) AS INTEGER), 0)" for a in _HOURLY)

HOURLY_READINGS_SQL = f"""
WITH docs AS (
  SELECT path, regexp_replace(try(decode(content)), '^' || chr(65279), '') AS t
  FROM export_files
  WHERE NOT regexp_matches(lower(path), '\\.(dat|gp2)$')
    AND (path LIKE '%/ITRON/%' OR path LIKE '%.xml')
),
valid AS (SELECT * FROM docs WHERE regexp_matches(t, '</Export>\\s*$')),
meters AS ({_meters().replace('FROM docs', 'FROM valid')}),
heads AS (
  SELECT path, version, m, regexp_extract(m, '^<\\w+([^>]*)>', 1) AS tag FROM meters
),
items AS (
  SELECT path, version, {_attr('tag', 'ID')} AS id, {_attr('tag', 'SerialNumber')} AS numero_serie,
         unnest(regexp_extract_all(m, '(?s)<Miu\\w*DataItem\\w*[\\s>].*?</Miu\\w*DataItem\\w*>')) AS item
  FROM heads
),
days AS (
  SELECT path, version, id, numero_serie,
         TRY_CAST(regexp_extract(item, 'DataDate="([^"]*)"', 1) AS DATE) AS data_date,
         regexp_extract(item, '<Miu\\w*DailyData\\w*(\\s[^>]*?)/?>', 1) AS d,
         regexp_extract(item, '<PulseValueUnit(\\s[^>]*?)/?>', 1) AS pvu
  FROM items
),
cal AS (
  SELECT *,
    coalesce(TRY_CAST(trim({_attr('pvu', 'PulseWeight')}) AS DECIMAL(12,6)),
             CASE {_attr('d', 'PulseUnit')} WHEN 'Hectolitre' THEN 0.1 WHEN 'Decalitre' THEN 0.01
                  WHEN 'Litre' THEN 0.001 ELSE 1 END::DECIMAL(12,6)) AS weight,
    TRY_CAST(trim({_attr('d', 'IndexAtZeroHourInCubicMetre')}) AS DECIMAL(18,6)) AS m3,
    TRY_CAST(trim({_attr('d', 'IndexAtZeroHourInPulses')}) AS DECIMAL(18,6)) AS n,
    CASE {_attr('d', 'PulseUnit')} WHEN 'Hectolitre' THEN 'hl' WHEN 'Decalitre' THEN 'dal' ELSE 'l' END AS unidad,
    coalesce({_attr('pvu', 'Unit')}, 'm3') AS precision,
    [{_pulses}] AS p
  FROM days
),
based AS (
  SELECT *, CASE WHEN m3 >= 0 THEN m3 WHEN n >= 0 AND weight > 0 THEN n * weight END AS base FROM cal
),
hours AS (
  SELECT b.*, h.range AS h FROM based b, range(24) h WHERE base IS NOT NULL
)
SELECT
  substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-' || substr(k, 13, 4) || '-' || substr(k, 17, 4) || '-' || substr(k, 21, 12)
    AS reading_id,
  version, id, numero_serie, fecha, valor, unidad, precision, path
FROM (
  SELECT *,
    md5(concat_ws(chr(31), coalesce(version, chr(0)), coalesce(id, chr(0)), coalesce(numero_serie, chr(0)),
        strftime(data_date, '%Y-%m-%d') || 'T' || lpad(CAST(h AS VARCHAR), 2, '0') || ':00:00+01:00')) AS k,
    CAST(data_date AS TIMESTAMP) + to_hours(h) - INTERVAL 1 HOUR AS fecha,
    CAST(base + weight * coalesce(list_sum(p[1:h]), 0) AS DECIMAL(26,6)) AS valor
  FROM hours
)
"""

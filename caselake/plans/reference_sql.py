"""Reference SQL (DuckDB dialect) stating what the exactly defined queries return.

Each constant is an independent formulation of one query over the tables registered as
views under their own names; tests run it in DuckDB and compare with the Spark query.
Approximate queries and fitted models have no entry: their results are checked against
exact values with tolerances instead.
"""

from __future__ import annotations

# Fragments shared by the statements below.
_DATE = (r"CASE WHEN regexp_full_match({c}, '[\x00-\x20]*[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}"
         r"([ T][0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}}(\.[0-9]+)?)?)?)?)?[\x00-\x20]*') "
         r"THEN TRY_CAST(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS TIMESTAMP) END")
_AGE = (r"CASE WHEN regexp_full_match({c}, '[\x00-\x20\x7f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7f]*') "
        r"THEN TRY_CAST(regexp_extract({c}, '^[\x00-\x20\x7f]*([+-]?)', 1) || '0' || "
        r"regexp_extract({c}, '^[\x00-\x20\x7f]*[+-]?([0-9]*)', 1) AS INTEGER) END")


def _date(c: str) -> str:
    return _DATE.format(c=c)


def _age(c: str) -> str:
    return _AGE.format(c=c)


RUN_TS = "TIMESTAMP '2022-07-01 00:00:00'"

_STD = f"""std AS (
  SELECT *,
    {_date('fecha_reporte_web')} AS p_report,
    {_date('fecha_de_notificaci_n')} AS p_notified,
    {_date('fecha_diagnostico')} AS p_diagnosed,
    {_date('fecha_recuperado')} AS p_recovered,
    {_date('fecha_muerte')} AS p_died,
    {_age('edad')} AS p_age,
    upper(trim(departamento_nom, ' ')) AS n_dep,
    upper(trim(ciudad_municipio_nom, ' ')) AS n_city,
    coalesce(upper(trim(estado, ' ')), 'SIN INFORMACIÓN') AS n_status
  FROM case_reports),
valid AS (SELECT * FROM std WHERE p_report IS NOT NULL AND p_age BETWEEN 0 AND 120)"""

VALID_CASES_BY_STATUS_SQL = f"""WITH {_STD}
SELECT n_status AS estado, count(*)::BIGINT AS total_cases, avg(p_age)::DOUBLE AS avg_age
FROM valid GROUP BY n_status ORDER BY total_cases DESC, estado"""

DAILY_CASES_BY_DEPARTMENT_SQL = f"""WITH {_STD}
SELECT n_dep AS departamento_nom, CAST(p_report AS DATE) AS report_date, count(*)::BIGINT AS cases
FROM valid GROUP BY 1, 2"""

ROLLING_7DAY_CASES_SQL = f"""WITH {_STD},
daily AS (SELECT n_dep AS d, CAST(p_report AS DATE) AS day, count(*) AS cases FROM valid
          WHERE n_dep IS NOT NULL GROUP BY 1, 2),
span AS (SELECT d, min(day) AS lo, max(day) AS hi FROM daily GROUP BY d),
days AS (SELECT d, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
filled AS (SELECT days.d, days.day, coalesce(daily.cases, 0) AS cases
           FROM days LEFT JOIN daily ON days.d = daily.d AND days.day = daily.day)
SELECT d AS departamento_nom, day AS report_date, cases::BIGINT AS cases,
  (sum(cases) OVER (PARTITION BY d ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0)::DOUBLE AS avg_7d
FROM filled"""

TOP_MUNICIPALITIES_SQL = f"""WITH {_STD},
c AS (SELECT ciudad_municipio, count(*) AS cases FROM valid WHERE ciudad_municipio IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cases DESC, ciudad_municipio) AS INTEGER) AS rank, ciudad_municipio,
  cases::BIGINT AS cases
FROM c ORDER BY cases DESC, ciudad_municipio LIMIT 20"""

FATALITY_BY_DEPARTMENT_SQL = f"""WITH {_STD}
SELECT n_dep AS departamento_nom, count(*)::BIGINT AS cases, count(p_died)::BIGINT AS deaths,
  (count(p_died) / count(*))::DOUBLE AS fatality
FROM valid GROUP BY 1"""

CASES_BY_AGE_BAND_SEX_SQL = f"""WITH {_STD}
SELECT CAST(floor(p_age / 10) * 10 AS INTEGER) AS age_band, sexo, count(*)::BIGINT AS cases
FROM valid GROUP BY 1, 2"""

RECOVERY_DAYS_BY_STATUS_SQL = f"""WITH {_STD}
SELECT n_status AS estado, count(*)::BIGINT AS rows,
  avg((epoch_us(p_recovered) - epoch_us(p_diagnosed)) / 86400000000.0)::DOUBLE AS avg_days
FROM valid WHERE p_diagnosed IS NOT NULL AND p_recovered IS NOT NULL GROUP BY 1"""

SOURCE_MIX_BY_DEPARTMENT_SQL = f"""WITH {_STD},
p AS (SELECT n_dep, fuente_tipo_contagio, count(*) AS rows FROM valid WHERE n_dep IS NOT NULL GROUP BY 1, 2)
SELECT n_dep AS departamento_nom, fuente_tipo_contagio, rows::BIGINT AS rows,
  (rows / sum(rows) OVER (PARTITION BY n_dep))::DOUBLE AS share
FROM p"""

QUALITY_REPORT_SQL = f"""WITH {_STD}
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE p_report IS NOT NULL AND p_age BETWEEN 0 AND 120)::BIGINT AS valid_rows,
  count(*) FILTER (WHERE NOT (p_report IS NOT NULL AND coalesce(p_age BETWEEN 0 AND 120, false)))::BIGINT
    AS rejected_rows,
  count(*) FILTER (WHERE p_report IS NULL)::BIGINT AS bad_report_date,
  count(*) FILTER (WHERE p_age IS NULL)::BIGINT AS bad_age,
  count(*) FILTER (WHERE p_age < 0 OR p_age > 120)::BIGINT AS age_out_of_range
FROM std"""

_RAW_COLUMNS = ("id_de_caso, fecha_reporte_web, fecha_de_notificaci_n, departamento, departamento_nom, "
                "ciudad_municipio, ciudad_municipio_nom, edad, unidad_medida, sexo, fuente_tipo_contagio, "
                "ubicacion, estado, recuperado, fecha_inicio_sintomas, fecha_diagnostico, fecha_recuperado, "
                "fecha_muerte, tipo_recuperacion, pais_viajo_1_nom, per_etn_, nom_grupo_, source_file")

QUARANTINE_REJECTED_CASES_SQL = f"""WITH {_STD}
SELECT {_RAW_COLUMNS},
  CASE WHEN p_report IS NULL THEN 'bad_report_date' WHEN p_age IS NULL THEN 'bad_age'
       ELSE 'age_out_of_range' END AS reason
FROM std WHERE p_report IS NULL OR p_age IS NULL OR p_age < 0 OR p_age > 120"""

PARSE_AGE_TEXT_SQL = f"""SELECT edad AS edad_text, count(*)::BIGINT AS rows, any_value({_age('edad')}) AS edad
FROM case_reports WHERE edad IS NOT NULL GROUP BY edad"""

PARSE_CASE_DATES_SQL = f"""SELECT fecha_reporte_web AS date_text, count(*)::BIGINT AS rows,
  any_value({_date('fecha_reporte_web')}) AS parsed
FROM case_reports WHERE fecha_reporte_web IS NOT NULL GROUP BY fecha_reporte_web"""

DEPARTMENT_NAME_VARIANTS_SQL = """WITH s AS (
  SELECT departamento_nom AS raw, upper(trim(departamento_nom, ' ')) AS name, count(*) AS rows
  FROM case_reports WHERE departamento_nom IS NOT NULL GROUP BY 1, 2)
SELECT raw, name, rows::BIGINT AS rows, (count(*) OVER (PARTITION BY name))::BIGINT AS variants FROM s"""

CITY_CODE_NAME_CONFLICTS_SQL = """WITH p AS (
  SELECT ciudad_municipio, upper(trim(ciudad_municipio_nom, ' ')) AS name, count(*) AS rows
  FROM case_reports WHERE ciudad_municipio IS NOT NULL AND ciudad_municipio_nom IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, count(*) OVER (PARTITION BY ciudad_municipio) AS names FROM p)
SELECT ciudad_municipio, name, rows::BIGINT AS rows, names::BIGINT AS names FROM n WHERE names >= 2"""

_PROFILE_ONE = (r"SELECT '{c}' AS column, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
                r"count(*) FILTER (WHERE regexp_full_match({c}, '[\x09-\x0D\x20\xA0]*'))::BIGINT AS blanks, "
                r"count(DISTINCT {c})::BIGINT AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length "
                r"FROM case_reports")

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _PROFILE_ONE.format(c=c.strip()) for c in _RAW_COLUMNS.split(","))

STAGE_ROW_COUNTS_SQL = f"""WITH {_STD}
SELECT 'raw' AS stage, (SELECT count(*) FROM std)::BIGINT AS rows
UNION ALL SELECT 'valid', (SELECT count(*) FROM valid)::BIGINT
UNION ALL SELECT 'simulated', (SELECT count(*) FROM simulated_cases)::BIGINT
UNION ALL SELECT 'combined', ((SELECT count(*) FROM valid) + (SELECT count(*) FROM simulated_cases))::BIGINT"""

CASE_RECURRENCE_SQL = """SELECT id_de_caso, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files,
  min(source_file) AS first_file, max(source_file) AS last_file
FROM case_reports GROUP BY id_de_caso"""

_ORDER_ROW = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _RAW_COLUMNS.split(","))

LATEST_CASE_STATE_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id_de_caso ORDER BY source_file DESC, {_ORDER_ROW}) AS rn,
    count(DISTINCT source_file) OVER (PARTITION BY id_de_caso) AS versions
  FROM case_reports)
SELECT id_de_caso, source_file, fecha_reporte_web, estado, recuperado, fecha_recuperado, fecha_muerte,
  versions::BIGINT AS versions
FROM r WHERE rn = 1"""

STATUS_TRANSITIONS_SQL = """WITH s AS (
  SELECT id_de_caso, source_file, max(coalesce(upper(trim(estado, ' ')), 'SIN INFORMACIÓN')) AS st
  FROM case_reports GROUP BY 1, 2),
p AS (SELECT st AS from_status, lead(st) OVER (PARTITION BY id_de_caso ORDER BY source_file) AS to_status FROM s)
SELECT from_status, to_status, count(*)::BIGINT AS transitions FROM p
WHERE to_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2"""

BATCH_CHANGES_SQL = """WITH r AS (
  SELECT source_file, id_de_caso, coalesce(upper(trim(estado, ' ')), 'SIN INFORMACIÓN') AS s, recuperado AS o
  FROM case_reports),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_file, id_de_caso ORDER BY s DESC, o DESC NULLS LAST) AS rn,
  count(*) OVER (PARTITION BY source_file, id_de_caso) AS n FROM r),
per AS (SELECT * FROM ranked WHERE rn = 1),
m AS (SELECT *, lag(s) OVER w AS ps, lag(o) OVER w AS po, lag(source_file) OVER w AS pf FROM per
      WINDOW w AS (PARTITION BY id_de_caso ORDER BY source_file))
SELECT source_file, sum(n)::BIGINT AS rows, count(*)::BIGINT AS cases,
  count(*) FILTER (WHERE pf IS NULL)::BIGINT AS new_cases,
  count(*) FILTER (WHERE pf IS NOT NULL AND (s IS DISTINCT FROM ps OR o IS DISTINCT FROM po))::BIGINT AS changed_cases,
  count(*) FILTER (WHERE pf IS NOT NULL AND s IS NOT DISTINCT FROM ps AND o IS NOT DISTINCT FROM po)::BIGINT
    AS unchanged_cases
FROM m GROUP BY source_file"""

LATE_ARRIVALS_SQL = f"""WITH r AS (
  SELECT source_file, strptime(regexp_extract(source_file, '([0-9]{{8}}_[0-9]{{6}})', 1), '%Y%m%d_%H%M%S') AS landed_at,
    {_date('fecha_reporte_web')} AS p_report FROM case_reports),
l AS (SELECT *, (epoch_us(landed_at) - epoch_us(p_report)) / 86400000000.0 AS lag FROM r)
SELECT source_file, landed_at, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 30)::BIGINT AS late_rows,
  max(lag)::DOUBLE AS max_lag
FROM l GROUP BY 1, 2"""

_COMBINED_STATUS_AGE = f"""WITH {_STD},
combined AS (
  SELECT n_status AS estado, CAST(p_age AS VARCHAR) AS edad FROM valid
  UNION ALL SELECT estado, edad FROM simulated_cases)"""

CASES_BY_STATUS_SQL = f"""{_COMBINED_STATUS_AGE}
SELECT estado, count(*)::BIGINT AS total_cases FROM combined GROUP BY estado
ORDER BY total_cases DESC, estado NULLS LAST"""

AVG_AGE_BY_STATUS_SQL = f"""{_COMBINED_STATUS_AGE}
SELECT estado, avg(CASE WHEN regexp_full_match(edad, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
                        THEN TRY_CAST(trim(edad, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
                   END)::DOUBLE AS avg_age
FROM combined WHERE edad IS NOT NULL GROUP BY estado ORDER BY avg_age DESC NULLS LAST, estado NULLS LAST"""

NOTIFIED_IN_RANGE_SQL = f"""WITH {_STD}
SELECT n_city AS ciudad_municipio_nom, n_dep AS departamento_nom, p_age AS edad, n_status AS estado,
  p_notified AS fecha_de_notificaci_n
FROM valid WHERE CAST(p_notified AS DATE) BETWEEN DATE '2020-07-01' AND DATE '2020-07-31'"""

_MODEL_ROWS = f"""{_STD},
model AS (SELECT *, CASE WHEN substr(md5('42:' || id_de_caso), 1, 8) < 'cccccccd' THEN 'train' ELSE 'test' END AS split
          FROM valid WHERE sexo IS NOT NULL AND fuente_tipo_contagio IS NOT NULL)"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""WITH {_MODEL_ROWS}
SELECT id_de_caso, split FROM model"""

_INDEXED = f"""{_MODEL_ROWS},
sx AS (SELECT sexo, CAST(row_number() OVER (ORDER BY count(*) DESC, sexo) - 1 AS DOUBLE) AS sexo_index
       FROM model GROUP BY sexo),
src AS (SELECT fuente_tipo_contagio, CAST(row_number() OVER (ORDER BY count(*) DESC, fuente_tipo_contagio) - 1 AS DOUBLE)
          AS contagio_index FROM model GROUP BY fuente_tipo_contagio),
indexed AS (SELECT model.*, sexo_index, contagio_index FROM model JOIN sx USING (sexo) JOIN src USING (fuente_tipo_contagio))"""

INDEX_CATEGORIES_SQL = f"""WITH {_INDEXED}
SELECT id_de_caso, sexo, sexo_index, fuente_tipo_contagio, contagio_index FROM indexed"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_INDEXED}
SELECT id_de_caso, [CAST(p_age AS DOUBLE), sexo_index, contagio_index] AS features,
  '[' || CAST(CAST(p_age AS DOUBLE) AS VARCHAR) || ',' || CAST(sexo_index AS VARCHAR) || ',' ||
    CAST(contagio_index AS VARCHAR) || ']' AS features_json,
  CASE WHEN recuperado = 'Recuperado' THEN 1 ELSE 0 END AS recuperado_bin
FROM indexed"""

CATEGORY_MAPPING_SQL = f"""WITH {_MODEL_ROWS},
t AS (SELECT * FROM model WHERE split = 'train')
SELECT 'sexo' AS feature, sexo AS label, CAST(row_number() OVER (ORDER BY count(*) DESC, sexo) - 1 AS INTEGER) AS index
FROM t GROUP BY sexo
UNION ALL
SELECT 'fuente_tipo_contagio', fuente_tipo_contagio,
  CAST(row_number() OVER (ORDER BY count(*) DESC, fuente_tipo_contagio) - 1 AS INTEGER)
FROM t GROUP BY fuente_tipo_contagio"""

ONE_HOT_STATUS_SQL = f"""WITH {_STD},
v AS (SELECT * FROM valid WHERE n_status <> ''),
r AS (SELECT n_status, row_number() OVER (ORDER BY count(*) DESC, n_status) - 1 AS idx FROM v GROUP BY n_status),
k AS (SELECT count(*) AS k FROM r)
SELECT id_de_caso, v.n_status AS estado, CAST(idx AS DOUBLE) AS estado_index,
  list_transform(range(k.k - 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS estado_encoded
FROM v JOIN r USING (n_status), k"""

SERVE_PREDICTION_FILES_SQL = """SELECT r.request_id, r.path AS file, e.body AS content,
  CASE WHEN e.path IS NULL THEN 'File not found' END AS error
FROM part_requests r LEFT JOIN export_parts e ON r.path = e.path"""

_BODIES = r"""files AS (
  SELECT path, landed_at, body,
    coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false) AS is_array,
    list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines
  FROM raw_files),
classified AS (
  SELECT *,
    CASE WHEN is_array THEN 'array'
         WHEN len(lines) > 0 AND list_bool_and(list_transform(lines, lambda l: coalesce(json_type(TRY_CAST(l AS JSON)) = 'OBJECT', false)))
         THEN 'lines' END AS layout
  FROM files)"""

INGEST_MANIFEST_SQL = f"""WITH {_BODIES}
SELECT path AS filename, strftime(timezone('UTC', landed_at), '%Y%m%d_%H%M%S') AS timestamp,
  CASE WHEN layout = 'array' THEN json_array_length(TRY_CAST(body AS JSON)) WHEN layout = 'lines' THEN len(lines) END::BIGINT
    AS records_count,
  'case-feed' AS source,
  CASE WHEN layout IS NULL THEN 'corrupt' ELSE 'success' END AS status
FROM classified"""

_FEED_FIELDS = ["fecha_reporte_web", "id_de_caso", "fecha_de_notificaci_n", "departamento", "departamento_nom",
                "ciudad_municipio", "ciudad_municipio_nom", "edad", "unidad_medida", "sexo", "fuente_tipo_contagio",
                "ubicacion", "estado", "recuperado", "fecha_inicio_sintomas", "fecha_diagnostico", "fecha_recuperado",
                "fecha_muerte", "tipo_recuperacion"]

READ_RAW_JSON_SQL = f"""WITH {_BODIES},
records AS (
  SELECT path, unnest(CAST(TRY_CAST(body AS JSON) AS JSON[])) AS r FROM classified WHERE layout = 'array'
  UNION ALL
  SELECT path, unnest(lines)::JSON AS r FROM classified WHERE layout = 'lines')
SELECT path, {", ".join(f"json_extract_string(r, '$.{f}') AS {f}" for f in _FEED_FIELDS)}
FROM records"""

_LOADED = ("id_de_caso, fecha_reporte_web, fecha_de_notificaci_n, fecha_diagnostico, fecha_recuperado, fecha_muerte, "
           "edad, departamento_nom, ciudad_municipio_nom, estado, ciudad_municipio, sexo, fuente_tipo_contagio, "
           "recuperado, proceso_etl_timestamp, anio, mes, dia")

_NEW_DB_ROWS = f"""{_STD},
new_rows AS (
  SELECT id_de_caso, p_report AS fecha_reporte_web, p_notified AS fecha_de_notificaci_n,
    p_diagnosed AS fecha_diagnostico, p_recovered AS fecha_recuperado, p_died AS fecha_muerte, p_age AS edad,
    n_dep AS departamento_nom, n_city AS ciudad_municipio_nom, n_status AS estado, ciudad_municipio, sexo,
    fuente_tipo_contagio, recuperado, {RUN_TS} AS proceso_etl_timestamp,
    CAST(year(p_report) AS INTEGER) AS anio, CAST(month(p_report) AS INTEGER) AS mes,
    CAST(day(p_report) AS INTEGER) AS dia
  FROM valid),
existing AS (
  SELECT id_de_caso, timezone('UTC', fecha_reporte_web) AS fecha_reporte_web,
    timezone('UTC', fecha_de_notificaci_n) AS fecha_de_notificaci_n, timezone('UTC', fecha_diagnostico) AS fecha_diagnostico,
    timezone('UTC', fecha_recuperado) AS fecha_recuperado, timezone('UTC', fecha_muerte) AS fecha_muerte, edad,
    departamento_nom, ciudad_municipio_nom, estado, ciudad_municipio, sexo, fuente_tipo_contagio, recuperado,
    timezone('UTC', proceso_etl_timestamp) AS proceso_etl_timestamp, anio, mes, dia
  FROM loaded_cases)"""

READ_DB_TABLE_SQL = f"""WITH {_NEW_DB_ROWS} SELECT {_LOADED} FROM existing"""

APPEND_DB_ROWS_SQL = f"""WITH {_NEW_DB_ROWS}
SELECT {_LOADED} FROM existing UNION ALL SELECT {_LOADED} FROM new_rows"""

_NO_TS = [c.strip() for c in _LOADED.split(",") if c.strip() != "proceso_etl_timestamp"]

IDEMPOTENT_DB_APPEND_SQL = f"""WITH {_NEW_DB_ROWS},
fresh AS (
  SELECT DISTINCT * FROM new_rows n
  WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE {" AND ".join(f"e.{c} IS NOT DISTINCT FROM n.{c}" for c in _NO_TS)}))
SELECT {_LOADED} FROM existing UNION ALL SELECT {_LOADED} FROM fresh"""

LAND_BATCH_SQL = f"SELECT {_RAW_COLUMNS} FROM case_reports"

STREAM_DAILY_CASES_SQL = f"""WITH {_STD}
SELECT CAST(p_report AS DATE) AS report_date, count(*)::BIGINT AS cases FROM valid GROUP BY 1"""

STREAM_STATUS_COUNTS_SQL = f"""WITH {_STD}
SELECT n_status AS estado, count(*)::BIGINT AS total_cases FROM valid GROUP BY 1"""

APPROX_TOP_MUNICIPALITIES_SQL = """WITH c AS (
  SELECT ciudad_municipio, count(*) AS rows FROM case_reports WHERE ciudad_municipio IS NOT NULL GROUP BY 1)
SELECT ciudad_municipio, rows::BIGINT AS rows FROM c
WHERE rows >= 0.01 * (SELECT count(*) FROM case_reports WHERE ciudad_municipio IS NOT NULL)"""


_TRUSTED_VALUES = f"""id_de_caso, p_report AS fecha_reporte_web, p_notified AS fecha_de_notificaci_n, departamento,
    n_dep AS departamento_nom, ciudad_municipio, n_city AS ciudad_municipio_nom, p_age AS edad, unidad_medida, sexo,
    fuente_tipo_contagio, ubicacion, n_status AS estado, recuperado, fecha_inicio_sintomas,
    p_diagnosed AS fecha_diagnostico, p_recovered AS fecha_recuperado, p_died AS fecha_muerte, tipo_recuperacion,
    pais_viajo_1_nom, per_etn_, nom_grupo_, source_file, {RUN_TS} AS proceso_etl_timestamp"""

ETL_TO_LAKE_SQL = f"""WITH {_STD}
SELECT {_TRUSTED_VALUES}, CAST(day(p_report) AS INTEGER) AS dia,
  CAST(year(p_report) AS INTEGER) AS "año", CAST(month(p_report) AS INTEGER) AS mes
FROM valid"""

_COMBINED = f"""{_STD},
trusted AS (
  SELECT id_de_caso, p_report AS fecha_reporte_web, p_notified AS fecha_de_notificaci_n, departamento,
    n_dep AS departamento_nom, ciudad_municipio AS ciudad_municipio_nom, CAST(p_age AS VARCHAR) AS edad,
    unidad_medida, sexo, fuente_tipo_contagio, ubicacion, n_status AS estado, recuperado, fecha_inicio_sintomas,
    p_diagnosed AS fecha_diagnostico, p_recovered AS fecha_recuperado, p_died AS fecha_muerte, tipo_recuperacion,
    pais_viajo_1_nom, per_etn_, nom_grupo_, source_file, {RUN_TS} AS proceso_etl_timestamp,
    CAST(year(p_report) AS INTEGER) AS "año", CAST(month(p_report) AS INTEGER) AS mes,
    CAST(day(p_report) AS INTEGER) AS dia
  FROM valid),
sim AS (
  SELECT sim_id, ciudad_municipio_nom, departamento_nom, edad, estado, sexo, fuente_tipo_contagio, recuperado,
    timezone('UTC', fecha_reporte_web) AS fecha_reporte_web, origin
  FROM simulated_cases),
combined AS (SELECT * FROM trusted UNION ALL BY NAME SELECT * FROM sim)"""

COMBINE_SOURCES_SQL = f"""WITH {_COMBINED} SELECT * FROM combined"""

DESCRIBE_AND_ENCODE_SQL = f"""WITH {_COMBINED},
v AS (SELECT * REPLACE (coalesce(nullif(estado, ''), 'SIN INFORMACIÓN') AS estado) FROM combined),
r AS (SELECT estado, row_number() OVER (ORDER BY count(*) DESC, estado) - 1 AS idx FROM v GROUP BY estado),
k AS (SELECT count(*) AS k FROM r)
SELECT v.*, CAST(r.idx AS DOUBLE) AS estado_index,
  list_transform(range(k.k - 1), lambda i: CASE WHEN i = r.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS estado_encoded
FROM v JOIN r ON v.estado = r.estado CROSS JOIN k"""


DUPLICATE_ROWS_BY_FILE_SQL = f"""WITH c AS (SELECT {_RAW_COLUMNS}, count(*) AS n FROM case_reports GROUP BY ALL)
SELECT source_file, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
  (sum(n) - count(*))::BIGINT AS duplicate_rows
FROM c GROUP BY source_file"""


REPORTED_IN_RANGE_SQL = f"""WITH {_STD}
SELECT id_de_caso, p_report AS fecha_reporte_web, n_dep AS departamento_nom, n_city AS ciudad_municipio_nom,
  p_age AS edad, n_status AS estado
FROM valid WHERE CAST(p_report AS DATE) BETWEEN DATE '2020-07-01' AND DATE '2020-07-31'"""


_AUDIT_FILES = r"""files AS (
  SELECT path AS fpath,
    coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false) AS is_array,
    list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines, body
  FROM raw_files),
classified AS (
  SELECT fpath,
    CASE WHEN is_array THEN json_array_length(TRY_CAST(body AS JSON))
         WHEN len(lines) > 0 AND list_bool_and(list_transform(lines, lambda l: coalesce(json_type(TRY_CAST(l AS JSON)) = 'OBJECT', false))) THEN len(lines)
    END AS n
  FROM files),
audit AS (
  SELECT a.*, c.fpath, c.n,
    coalesce(a.error IS NULL AND a.http_status = 200 AND c.fpath IS NOT NULL AND c.n IS NOT NULL, false) AS ok
  FROM ingest_attempts a LEFT JOIN classified c ON a.landed_path = c.fpath),
rows AS (
  SELECT attempt_id, strftime(timezone('UTC', started_at), '%Y%m%d_%H%M%S') AS timestamp,
    CASE WHEN ok THEN n END::BIGINT AS records_count, source,
    CASE WHEN ok THEN 'success' ELSE 'error' END AS status, landed_path AS filename,
    CASE WHEN ok THEN NULL WHEN error IS NOT NULL THEN error WHEN fpath IS NULL THEN 'file not found'
         ELSE 'unreadable file' END AS error
  FROM audit)"""

INGEST_AUDIT_SQL = f"""WITH {_AUDIT_FILES} SELECT * FROM rows"""

INGEST_ERRORS_SQL = f"""WITH {_AUDIT_FILES}
SELECT attempt_id, timestamp, error, source FROM rows WHERE status = 'error'"""

READ_PREDICTION_PARTS_SQL = r"""WITH split AS (
  SELECT path, regexp_split_to_array(body, '\r?\n') AS lines FROM export_parts),
numbered AS (
  SELECT path, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS pos FROM split),
data AS (
  SELECT path, line FROM numbered
  WHERE pos > 1 AND regexp_full_match(line, '"((?:[^"]|"")*)",([^,"]*),([^,"]*)'))
SELECT path AS file,
  TRY_CAST(replace(regexp_extract(line, '^"((?:[^"]|"")*)",([^,"]*),([^,"]*)$', 1), '""', '"') AS DOUBLE[]) AS features,
  TRY_CAST(regexp_extract(line, '^"((?:[^"]|"")*)",([^,"]*),([^,"]*)$', 2) AS INTEGER) AS recuperado_bin,
  TRY_CAST(regexp_extract(line, '^"((?:[^"]|"")*)",([^,"]*),([^,"]*)$', 3) AS DOUBLE) AS prediction
FROM data
WHERE TRY_CAST(regexp_extract(line, '^"((?:[^"]|"")*)",([^,"]*),([^,"]*)$', 2) AS INTEGER) IS NOT NULL
  AND TRY_CAST(regexp_extract(line, '^"((?:[^"]|"")*)",([^,"]*),([^,"]*)$', 3) AS DOUBLE) IS NOT NULL"""

SCHEMA_BY_FILE_SQL = f"""WITH {_BODIES},
records AS (
  SELECT path, unnest(CAST(TRY_CAST(body AS JSON) AS JSON[])) AS r FROM classified WHERE layout = 'array'
  UNION ALL
  SELECT path, unnest(lines)::JSON AS r FROM classified WHERE layout = 'lines'),
per_file AS (
  SELECT path, count(*)::BIGINT AS records, list_sort(list_distinct(flatten(list(json_keys(r))))) AS fields
  FROM records GROUP BY path)
SELECT path, records, fields,
  list_sort(list_filter(['edad', 'estado', 'fecha_de_notificaci_n', 'fecha_diagnostico', 'fecha_muerte',
                         'fecha_recuperado', 'fecha_reporte_web', 'ciudad_municipio_nom', 'departamento_nom'],
                        lambda f: NOT list_contains(fields, f))) AS missing
FROM per_file"""


MONTHLY_CASES_BY_DEPARTMENT_SQL = f"""WITH {_STD}
SELECT n_dep AS departamento_nom, year(p_report)::INTEGER AS anio, month(p_report)::INTEGER AS mes, count(*)::BIGINT AS cases
FROM valid GROUP BY 1, 2, 3"""

MISSPELT_MUNICIPALITY_NAMES_SQL = """WITH n AS (
  SELECT departamento AS d, upper(trim(ciudad_municipio_nom, ' ')) AS name, count(*)::BIGINT AS n
  FROM case_reports WHERE departamento IS NOT NULL AND ciudad_municipio_nom IS NOT NULL GROUP BY 1, 2),
pairs AS (
  SELECT a.d, a.name, a.n, b.name AS other, b.n AS other_n,
    row_number() OVER (PARTITION BY a.d, a.name ORDER BY b.n DESC, encode(b.name)) AS rn
  FROM n a JOIN n b ON a.d = b.d AND b.n > a.n AND abs(length(a.name) - length(b.name)) <= 1 AND CASE
    WHEN length(a.name) = length(b.name)
      THEN len(list_filter(range(1, length(a.name) + 1), lambda i: a.name[i] <> b.name[i])) = 1
    WHEN length(a.name) > length(b.name)
      THEN len(list_filter(range(1, length(a.name) + 1), lambda i: left(a.name, i - 1) || substring(a.name, i + 1) = b.name)) > 0
    ELSE len(list_filter(range(1, length(b.name) + 1), lambda i: left(b.name, i - 1) || substring(b.name, i + 1) = a.name)) > 0 END)
SELECT d AS departamento, name, n AS rows, other AS suggestion, other_n AS suggestion_rows FROM pairs WHERE rn = 1"""

FAILED_INGESTS_SQL = """SELECT attempt_id, strftime(started_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS timestamp,
  coalesce(error, 'file not found') AS error, source
FROM ingest_attempts a WHERE error IS NOT NULL OR NOT EXISTS (
  SELECT 1 FROM raw_files f WHERE f.path = a.landed_path
    AND f.landed_at BETWEEN a.started_at AND a.started_at + INTERVAL 1 HOUR)"""

_CURRENT = f"""current_rows AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id_de_caso ORDER BY source_file DESC, {_ORDER_ROW}) AS rn
  FROM case_reports) WHERE rn = 1)"""

NOWCAST_CASES_BY_ONSET_SQL = f"""WITH {_CURRENT},
d AS (SELECT CAST({_date('fecha_inicio_sintomas')} AS DATE) AS o, CAST({_date('fecha_reporte_web')} AS DATE) AS r FROM current_rows),
c AS (SELECT o, r - o AS delay, max(r) OVER () AS latest FROM d WHERE r - o BETWEEN 0 AND 28),
f AS (SELECT k, CASE WHEN count_if(delay < k) = 0 THEN 1.0 ELSE count_if(delay <= k)::DOUBLE / count_if(delay < k) END AS f
      FROM c, range(1, 29) s(k) WHERE latest - o >= k GROUP BY k),
days AS (SELECT o, any_value(latest) - o AS age, count(*)::BIGINT AS reported FROM c GROUP BY o)
SELECT o AS onset_date, reported, reported * coalesce(product(f), 1.0) AS estimated
FROM days LEFT JOIN f ON k > age GROUP BY o, reported"""

OUTCOME_CURVE_BY_AGE_SQL = f"""WITH {_CURRENT},
{_STD.replace('FROM case_reports', 'FROM current_rows')},
c AS (SELECT p_age // 10 * 10 AS band, p_recovered IS NOT NULL AS rec, p_recovered IS NULL AND p_died IS NOT NULL AS dead,
        CAST(coalesce(p_recovered, p_died, strptime(regexp_extract(source_file, '([0-9]{{8}}_[0-9]{{6}})', 1), '%Y%m%d_%H%M%S')) AS DATE)
          - CAST(p_diagnosed AS DATE) AS t FROM valid),
e AS (SELECT band, t AS day, count_if(rec) AS rec, count_if(dead) AS dead FROM c WHERE t >= 0 GROUP BY 1, 2 HAVING bool_or(rec OR dead)),
k AS (SELECT e.*, (SELECT count(*) FROM c WHERE c.band = e.band AND c.t >= e.day) AS n FROM e),
s AS (SELECT *, product(1 - (rec + dead) / n) OVER (PARTITION BY band ORDER BY day) AS ill FROM k),
p AS (SELECT *, lag(ill, 1, 1.0) OVER (PARTITION BY band ORDER BY day) AS before FROM s)
SELECT band::INTEGER AS age_band, day::INTEGER AS day, n::BIGINT AS at_risk, rec::BIGINT AS recovered, dead::BIGINT AS died, ill AS share_ill,
  sum(rec / n * before) OVER (PARTITION BY band ORDER BY day) AS share_recovered,
  sum(dead / n * before) OVER (PARTITION BY band ORDER BY day) AS share_died FROM p"""


RUN_CASE_WORKFLOW_SQL = f"""WITH feed AS ({READ_RAW_JSON_SQL}),
{_STD.replace('FROM case_reports', 'FROM feed')},
combined AS (SELECT n_status AS estado, CAST(p_age AS VARCHAR) AS edad FROM valid UNION ALL SELECT estado, edad FROM simulated_cases)
SELECT estado, count(*)::BIGINT AS total_cases,
  avg(CASE WHEN regexp_full_match(edad, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
           THEN TRY_CAST(regexp_replace(edad, '\\s', '', 'g') AS DOUBLE) END)::DOUBLE AS avg_age
FROM combined GROUP BY estado"""


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "quality_report": QUALITY_REPORT_SQL,
        "quarantine_rejected_cases": QUARANTINE_REJECTED_CASES_SQL,
        "parse_age_text": PARSE_AGE_TEXT_SQL,
        "parse_case_dates": PARSE_CASE_DATES_SQL,
        "department_name_variants": DEPARTMENT_NAME_VARIANTS_SQL,
        "city_code_name_conflicts": CITY_CODE_NAME_CONFLICTS_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "case_recurrence": CASE_RECURRENCE_SQL,
        "latest_case_state": LATEST_CASE_STATE_SQL,
        "upsert_case_state": LATEST_CASE_STATE_SQL,
        "stream_latest_case_state": LATEST_CASE_STATE_SQL,
        "status_transitions": STATUS_TRANSITIONS_SQL,
        "batch_changes": BATCH_CHANGES_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
        "keyed_train_test_split": KEYED_TRAIN_TEST_SPLIT_SQL,
        "stream_ingest_manifest": INGEST_MANIFEST_SQL,
        "stream_daily_cases": STREAM_DAILY_CASES_SQL,
        "stream_status_counts": STREAM_STATUS_COUNTS_SQL,
        "approx_top_municipalities": APPROX_TOP_MUNICIPALITIES_SQL,
        "etl_to_lake": ETL_TO_LAKE_SQL,
        "duplicate_rows_by_file": DUPLICATE_ROWS_BY_FILE_SQL,
        "ingest_audit": INGEST_AUDIT_SQL,
        "ingest_errors": INGEST_ERRORS_SQL,
        "monthly_cases_by_department": MONTHLY_CASES_BY_DEPARTMENT_SQL,
        "misspelt_municipality_names": MISSPELT_MUNICIPALITY_NAMES_SQL,
        "stream_failed_ingests": FAILED_INGESTS_SQL,
        "nowcast_cases_by_onset": NOWCAST_CASES_BY_ONSET_SQL,
        "outcome_curve_by_age": OUTCOME_CURVE_BY_AGE_SQL,
        "run_case_workflow": RUN_CASE_WORKFLOW_SQL,
    }

"""Column lists and schemas of the case tables."""

from pyspark.sql import types as T

# Fields of the public case feed, in the order the raw zone stores them.
RAW_CASE_COLUMNS = [
    "id_de_caso", "fecha_reporte_web", "fecha_de_notificaci_n", "departamento",
    "departamento_nom", "ciudad_municipio", "ciudad_municipio_nom", "edad", "unidad_medida",
    "sexo", "fuente_tipo_contagio", "ubicacion", "estado", "recuperado",
    "fecha_inicio_sintomas", "fecha_diagnostico", "fecha_recuperado", "fecha_muerte",
    "tipo_recuperacion", "pais_viajo_1_nom", "per_etn_", "nom_grupo_", "source_file",
]

RAW_CASE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_CASE_COLUMNS])

# The 19 feed fields a raw JSON record may carry, in the feed's own order.
FEED_FIELDS = [
    "fecha_reporte_web", "id_de_caso", "fecha_de_notificaci_n", "departamento",
    "departamento_nom", "ciudad_municipio", "ciudad_municipio_nom", "edad", "unidad_medida",
    "sexo", "fuente_tipo_contagio", "ubicacion", "estado", "recuperado",
    "fecha_inicio_sintomas", "fecha_diagnostico", "fecha_recuperado", "fecha_muerte",
    "tipo_recuperacion",
]

FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FEED_FIELDS])

# Date columns the ETL parses into timestamps.
DATE_COLUMNS = [
    "fecha_reporte_web", "fecha_de_notificaci_n", "fecha_diagnostico",
    "fecha_recuperado", "fecha_muerte",
]

# The nine fields the ETL names; every other raw field passes through unchanged.
ETL_FIELDS = DATE_COLUMNS + ["edad", "departamento_nom", "ciudad_municipio_nom", "estado"]

# Columns of the case database table the ETL appends to, in table order.
DB_CASE_COLUMNS = [
    "id_de_caso", "fecha_reporte_web", "fecha_de_notificaci_n", "fecha_diagnostico",
    "fecha_recuperado", "fecha_muerte", "edad", "departamento_nom", "ciudad_municipio_nom",
    "estado", "ciudad_municipio", "sexo", "fuente_tipo_contagio", "recuperado",
    "proceso_etl_timestamp", "anio", "mes", "dia",
]

# Status given to a case whose status is missing.
MISSING_STATUS = "SIN INFORMACIÓN"

# Outcome text that is the positive class of the recovery model.
POSITIVE_OUTCOME = "Recuperado"

# Normalised outcome text of a case that is still ill.
ACTIVE_OUTCOME = "ACTIVO"

# Header of the exported prediction CSV parts.
PREDICTION_COLUMNS = ["features_json", "recuperado_bin", "prediction"]

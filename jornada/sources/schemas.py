"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from jornada.domain import ENROLMENT_COUNTS, OCCUPATION, RATES

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
# Timestamps are timezone-naive, so results do not depend on the session time zone.
TIMESTAMP = TimestampNTZType()
DOUBLE_ARRAY = ArrayType(DOUBLE)


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RATE_COLUMNS = dict.fromkeys(RATES, DOUBLE)
ENROLMENT_COLUMNS = dict.fromkeys(
    [OCCUPATION, "nivel", *ENROLMENT_COUNTS.values()], STRING
)

INPUT_SCHEMAS = {
    "api_pages": schema(
        respuesta_id=LONG,
        territorio_id=LONG,
        desde=INT,
        estado=INT,
        cuerpo=STRING,
        recibido=TIMESTAMP,
    ),
    "bulletin_pages": schema(
        territorio_id=LONG,
        nombre=STRING,
        pagina=INT,
        texto=STRING,
        filas_tabla=ArrayType(STRING),
        recibido=TIMESTAMP,
    ),
    "catalog_links": schema(
        enlace_id=LONG, territorio_id=LONG, anio=INT, texto=STRING, url=STRING
    ),
    "cities": schema(
        id_ciudad=LONG,
        territorio_id=LONG,
        ciudad=STRING,
        latitud=DecimalType(9, 6),
        longitud=DecimalType(9, 6),
        departamento=STRING,
        region=STRING,
    ),
    "departments": schema(
        id_departamento=LONG,
        codigo_dane=STRING,
        nombre=STRING,
        region=STRING,
        es_area_metro=BOOLEAN,
    ),
    "enrolments": schema(fila_id=LONG, territorio_id=LONG, **ENROLMENT_COLUMNS),
    "external_rates": schema(territorio_id=LONG, anio=INT, tasa=DOUBLE),
    "lake_files": schema(
        archivo_id=LONG,
        territorio_id=LONG,
        carpeta=STRING,
        nombre=STRING,
        modificado=TIMESTAMP,
        contenido=BINARY,
    ),
    "monthly_rates": schema(
        fila_id=LONG,
        territorio_id=LONG,
        anio=INT,
        mes=INT,
        fecha=DATE,
        **RATE_COLUMNS,
        fuente_archivo=STRING,
        recibido=TIMESTAMP,
    ),
    "sheet_cells": schema(
        libro_id=LONG,
        territorio_id=LONG,
        sheet=STRING,
        row_idx=INT,
        col_idx=INT,
        valor=STRING,
        recibido=TIMESTAMP,
    ),
    "stored_forecasts": schema(
        prediccion_id=LONG,
        territorio_id=LONG,
        fecha=DATE,
        td_predicha=DecimalType(6, 2),
        td_lower=DecimalType(6, 2),
        td_upper=DecimalType(6, 2),
        mae=DecimalType(6, 4),
        rmse=DecimalType(6, 4),
        modelo=STRING,
        fecha_generado=TIMESTAMP,
    ),
    "survey_persons": schema(
        persona_id=LONG,
        directorio=LONG,
        carpeta=STRING,
        archivo=STRING,
        mes=INT,
        dpto=STRING,
        clase=INT,
        p6020=INT,
        p6040=INT,
        p6210=INT,
        rama2d=INT,
        p6430=INT,
        inglabo=DOUBLE,
        condicion=INT,
        cotiza=INT,
        fex=DOUBLE,
        recibido=TIMESTAMP,
    ),
}
INPUT_SCHEMAS["survey_history"] = INPUT_SCHEMAS["survey_persons"]

"""Column names and declared schemas of the subscriber tables.

Operators take their key and feature names as arguments; these are the defaults.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "id_cliente"
LINE_NO = "line_no"
SEGMENT = "segment"
COMPONENTS = ("pc1", "pc2")

HOURS = "horas_consumo_mensual"
SPEND = "gasto_mensual"
TITLES = "cantidad_contenidos_vistos"
INCOME = "ingreso_mensual"

# Key, label, PCA and index columns that a published table may contain in addition to its features.
NON_FEATURES = frozenset(
    {
        KEY,
        "cliente_id",
        LINE_NO,
        SEGMENT,
        "cluster",
        "pc1",
        "pc2",
        "pca1",
        "pca2",
        "Unnamed: 0",
    }
)


def struct_type(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def double_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each name to `DoubleType`, for unpacking into `struct_type`."""
    return dict.fromkeys(names, DoubleType())


# Feature columns of the usage export, in file order.
USAGE_FEATURES = (
    HOURS,
    SPEND,
    TITLES,
    "sesiones_semana",
    "porcentaje_finalizacion",
    "tiempo_promedio_sesion_min",
    "cantidad_generos_consumidos",
    "porcentaje_uso_promociones",
    "antiguedad_cliente_meses",
)
USAGE_SCHEMA = struct_type(
    line_no=LongType(),
    id_cliente=LongType(),
    **dict.fromkeys(USAGE_FEATURES, StringType())
)

# Columns of the profile table, in table order.
PROFILE_SCHEMA = struct_type(
    id_cliente=LongType(),
    edad=IntegerType(),
    dispositivos_registrados=IntegerType(),
    porcentaje_uso_app_movil=DoubleType(),
    cantidad_perfiles_creados=IntegerType(),
    interacciones_mensuales_soporte=IntegerType(),
    distancia_promedio_red_km=DoubleType(),
)
PROFILE_FEATURES = tuple(PROFILE_SCHEMA.names[1:])

FEATURES = USAGE_FEATURES + PROFILE_FEATURES

LINES_SCHEMA = struct_type(line_no=LongType(), line_text=StringType())
REQUEST_SCHEMA = struct_type(
    request_id=LongType(),
    requested_at=TimestampType(),
    id_cliente=LongType(),
    payload=StringType(),
)
RUN_DOCUMENT_SCHEMA = struct_type(run_id=LongType(), metrics_text=StringType())


def feature_columns(
    customers_df: DataFrame, requested_features: Iterable[str] | None = None
) -> list[str]:
    """Return the requested features present in a published table, or all its features if none are given."""
    available_features = [
        name for name in customers_df.columns if name not in NON_FEATURES
    ]
    return [
        name
        for name in dict.fromkeys(requested_features or available_features)
        if name in available_features
    ]

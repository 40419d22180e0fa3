"""Explicit schemas of the stored tables and of the landed service payloads."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DoubleType()
_S = T.StringType()
_DATE = T.DateType()

WEATHER_MEASURES = [
    "t_max", "t_mean", "t_min",
    "soil_max", "soil_mean", "soil_min",
    "rh_max", "rh_mean", "rh_min",
    "rain", "radiation", "wind_max", "wind_mean",
]

FORECAST_MEASURES = ["t_max", "t_mean", "t_min", "rh_max", "rh_mean", "rh_min", "rain_prob", "wind_mean"]


def _fields(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


STATIONS = _fields(("station_id", _L), ("name", _S), ("altitude", _D), ("lat", _D), ("lon", _D))
MUNICIPALITIES = _fields(
    ("municipality_id", _L), ("name", _S), ("altitude", _D), ("station_id", _L), ("lat", _D), ("lon", _D)
)
STATION_DISTANCES = _fields(
    ("municipality_id", _L), ("station_id", _L), ("distance_km", _D), ("altitude_diff", _D)
)
TRAPS = _fields(("trap_id", _L), ("name", _S), ("municipality_id", _L))
CAPTURES = _fields(("capture_id", _L), ("trap_id", _L), ("day", _DATE), ("moths", _L))
WEATHER = _fields(("station_id", _L), ("day", _DATE), *[(m, _D) for m in WEATHER_MEASURES])
FORECASTS = _fields(("municipality_id", _L), ("day", _DATE), *[(m, _D) for m in FORECAST_MEASURES])
PREDICTIONS = _fields(
    ("municipality_id", _L), ("day", _DATE), ("probability", _D), ("detected", _L), ("risk", _L)
)
STATION_PAYLOADS = _fields(
    ("request_id", _L), ("station_id", _L), ("request_group", _S), ("date_from", _DATE),
    ("date_to", _DATE), ("requested_at", T.TimestampNTZType()), ("payload", _S),
)
FORECAST_PAYLOADS = _fields(
    ("request_id", _L), ("municipality_id", _L), ("requested_at", T.TimestampNTZType()), ("payload", _S)
)

TABLES = {
    "stations": STATIONS,
    "municipalities": MUNICIPALITIES,
    "station_distances": STATION_DISTANCES,
    "traps": TRAPS,
    "captures": CAPTURES,
    "weather": WEATHER,
    "forecasts": FORECASTS,
    "predictions": PREDICTIONS,
    "station_payloads": STATION_PAYLOADS,
    "forecast_payloads": FORECAST_PAYLOADS,
}

# Station service body: {"datos": [{"parametro", "fecha", "funcion_agregacion", "valor"}, ...]}.
# Every member is read as text so that a malformed value can be nulled on its own.
STATION_BODY = T.StructType([
    T.StructField("datos", T.ArrayType(T.StructType([
        T.StructField("parametro", _S),
        T.StructField("fecha", _S),
        T.StructField("funcion_agregacion", _S),
        T.StructField("valor", _S),
    ])))
])

_READINGS = T.StructType([
    T.StructField("maxima", _D),
    T.StructField("minima", _D),
    T.StructField("dato", T.ArrayType(T.StructType([T.StructField("value", _D), T.StructField("hora", _S)]))),
])

# Forecast service body: a list whose first element holds prediccion.dia, one entry per day.
FORECAST_BODY = T.ArrayType(T.StructType([
    T.StructField("prediccion", T.StructType([
        T.StructField("dia", T.ArrayType(T.StructType([
            T.StructField("fecha", _S),
            T.StructField("temperatura", _READINGS),
            T.StructField("humedadRelativa", _READINGS),
            T.StructField("probPrecipitacion", T.ArrayType(T.StructType([
                T.StructField("value", _D), T.StructField("periodo", _S)]))),
            T.StructField("viento", T.ArrayType(T.StructType([
                T.StructField("direccion", _S), T.StructField("velocidad", _D)]))),
        ])))
    ]))
]))

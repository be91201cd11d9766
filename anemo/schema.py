"""Field specification, envelope and table schemas.

Every typed step is driven by a field specification (wire key, column name,
wire type, physical range, unit). It normally comes from the ``field_specs``
table; ``DEFAULT_FIELDS`` holds the same values for callers without one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    wire_key: str
    column_name: str
    wire_type: str  # "string", "float" or "integer"
    lo: float | None = None
    hi: float | None = None
    unit: str | None = None

    @property
    def is_measure(self) -> bool:
        return self.wire_type in ("float", "integer")


# The wire record of the telemetry gateways, in table-column order:
# wire key, column, wire type, physical low and high, unit.
DEFAULT_FIELDS: tuple[Field, ...] = (
    Field("Turbine_ID", "turbine_id", "string"),
    Field("Nacelle_Position", "nacelle_position", "float", 0.0, 360.0, "degree"),
    Field("Wind_direction", "wind_direction", "float", 0.0, 360.0, "degree"),
    Field("Ambient_Air_temp", "ambient_air_temp", "float", -30.0, 45.0, "degC"),
    Field("Bearing_Temp", "bearing_temp", "float", 10.0, 70.0, "degC"),
    Field("BladePitchAngle", "blade_pitch_angle", "float", 0.0, 210.0, "degree"),
    Field("GearBoxSumpTemp", "gearbox_sump_temp", "float", 20.0, 130.0, "degC"),
    Field("Generator_Speed", "generator_speed", "float", 40.0, 60.0, "rpm"),
    Field("Hub_Speed", "hub_speed", "integer", 1.0, 5.0, "rpm"),
    Field("Power", "power", "float", 50.0, 1500.0, "kW"),
    Field("Wind_Speed", "wind_speed", "float", 2.0, 25.0, "m/s"),
    Field("GearTemp", "gear_temp", "float", 50.0, 350.0, "degC"),
    Field("GeneratorTemp", "generator_temp", "float", 25.0, 150.0, "degC"),
    Field("Timestamp", "timestamp", "string"),
)

# Column names with a special role in a wire record.
TURBINE_COLUMN = "turbine_id"
TIME_COLUMN = "timestamp"


class FieldSpec:
    """An ordered set of wire fields with helpers for schemas and lookups."""

    def __init__(self, fields: tuple[Field, ...] | list[Field]):
        self.fields = tuple(fields)
        names = [f.column_name for f in self.fields]
        if TURBINE_COLUMN not in names or TIME_COLUMN not in names:
            raise ValueError("a field specification needs turbine_id and timestamp columns")

    @classmethod
    def default(cls) -> "FieldSpec":
        return cls(DEFAULT_FIELDS)

    @classmethod
    def from_table(cls, df: DataFrame) -> "FieldSpec":
        """Read the specification from a ``field_specs`` table.

        The table is a fixed, small description of the wire format (one row per
        field), so it is collected to build the schema at planning time. Rows keep
        the order of ``DEFAULT_FIELDS`` where they appear there; others follow.
        """
        rows = df.select("wire_key", "column_name", "wire_type", "lo", "hi", "unit").collect()
        fields = [Field(r.wire_key, r.column_name, r.wire_type, r.lo, r.hi, r.unit) for r in rows]
        order = {f.column_name: i for i, f in enumerate(DEFAULT_FIELDS)}
        fields.sort(key=lambda f: (order.get(f.column_name, len(order)), f.column_name))
        return cls(fields)

    @property
    def wire_keys(self) -> list[str]:
        return [f.wire_key for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.column_name for f in self.fields]

    @property
    def measures(self) -> list[Field]:
        return [f for f in self.fields if f.is_measure]

    @property
    def measure_columns(self) -> list[str]:
        return [f.column_name for f in self.measures]

    def by_column(self, name: str) -> Field:
        for f in self.fields:
            if f.column_name == name:
                return f
        raise KeyError(name)

    def raw_struct(self) -> T.StructType:
        """Every wire key as a nullable string: values are typed after parsing."""
        return T.StructType([T.StructField(f.wire_key, T.StringType(), True) for f in self.fields])

    def reading_struct(self) -> T.StructType:
        """The typed reading: turbine label as text, measures as doubles, time as an instant."""
        out = []
        for f in self.fields:
            if f.column_name == TIME_COLUMN:
                out.append(T.StructField(f.column_name, T.TimestampType(), True))
            elif f.is_measure:
                out.append(T.StructField(f.column_name, T.DoubleType(), True))
            else:
                out.append(T.StructField(f.column_name, T.StringType(), True))
        return T.StructType(out)


# Messages as Spark's Kafka source presents them.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

POSITION_COLUMNS = ["topic", "partition", "offset"]

# Log lines as the text reader numbers them.
LOG_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Set-aside records; the position is null for rejects of the publish stage.
REJECT_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType(), False),
    T.StructField("reject_reason", T.StringType(), False),
    T.StructField("payload", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
])

# Load outcomes in the order they are tested; the first that applies wins.
LOAD_OUTCOMES = ("null_payload", "invalid_utf8", "invalid_json", "not_an_object",
                 "bad_number", "bad_timestamp", "stored")


def stored_schema(spec: FieldSpec) -> T.StructType:
    """The readings table: a generated ``id`` followed by the typed reading."""
    return T.StructType([T.StructField("id", T.LongType(), False)] + list(spec.reading_struct().fields))

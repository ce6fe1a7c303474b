"""Source type names and the Spark types a copied column takes.

A column descriptor names a source type (``nvarchar``, ``bigint``, ``bit`` ...).
The target type follows from that name alone, plus precision and scale for
exact numerics. Unknown names fall back to text and never raise.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source type names (lower case) and the Spark type each one maps to.
# decimal/numeric are handled separately because they carry precision and scale.
SOURCE_TO_SPARK: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "smallint": T.ShortType(),
    "tinyint": T.ShortType(),
    "bit": T.BooleanType(),
    "float": T.DoubleType(),
    "real": T.FloatType(),
    "datetime": T.TimestampNTZType(),
    "datetime2": T.TimestampNTZType(),
    "smalldatetime": T.TimestampNTZType(),
    "date": T.DateType(),
    "time": T.StringType(),
    "varbinary": T.BinaryType(),
    "binary": T.BinaryType(),
    "char": T.StringType(),
    "nchar": T.StringType(),
    "varchar": T.StringType(),
    "nvarchar": T.StringType(),
    "text": T.StringType(),
    "ntext": T.StringType(),
    "xml": T.StringType(),
    "uniqueidentifier": T.StringType(),
}

# Character types whose declared length bounds the value.
BOUNDED_TEXT_TYPES = frozenset({"char", "nchar", "varchar", "nvarchar"})

# Types the load format renders as plain text; their columns are always nullable
# because an empty string and NULL are written the same way.
TEXT_TYPES = frozenset({"char", "nchar", "varchar", "nvarchar", "text", "ntext"})

# Names that map to a dedicated target type; anything else is unknown and becomes text.
KNOWN_TYPES = frozenset(SOURCE_TO_SPARK) | {"decimal", "numeric"}

# Inclusive value range of each source integer type.
INTEGER_RANGES: dict[str, tuple[int, int]] = {
    "tinyint": (0, 255),
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "integer": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}


def spark_type(data_type: str, num_prec: int | None = None, num_scale: int | None = None) -> T.DataType:
    """Spark type for a source type name; unknown names become ``StringType``."""
    name = (data_type or "").strip().lower()
    if name in ("decimal", "numeric"):
        precision = 18 if num_prec is None else int(num_prec)
        return T.DecimalType(min(precision, 38), int(num_scale or 0))
    return SOURCE_TO_SPARK.get(name, T.StringType())


def type_name(data_type: str, num_prec: int | None = None, num_scale: int | None = None) -> str:
    """Spark SQL name of the mapped type, for example ``timestamp_ntz`` or ``smallint``."""
    return spark_type(data_type, num_prec, num_scale).simpleString()


def is_text(data_type: str) -> bool:
    """True for the character types, or unknown types that fall back to text."""
    name = (data_type or "").strip().lower()
    return name in TEXT_TYPES or name not in KNOWN_TYPES


def target_nullable(data_type: str, declared_nullable: bool) -> bool:
    """Text columns are always nullable; the rest keep their declaration."""
    return True if is_text(data_type) else bool(declared_nullable)

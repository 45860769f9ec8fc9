"""Safe type conversions that preserve valid values and never fail a job on invalid ones."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MAX_DECIMAL_DIGITS = 38
_WIDE_DECIMAL = DecimalType(_MAX_DECIMAL_DIGITS, 19)
_FLOAT_TYPES = (FloatType(), DoubleType())
_EXACT_AS_DOUBLE = (ByteType(), ShortType(), IntegerType(), FloatType())
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_NESTED_TYPES = (StructType, ArrayType, MapType)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``. Invalid input, including ``''`` and ``nan``, becomes null.

    Numbers must use ASCII digits and may be surrounded by whitespace. Decimals are
    rounded half away from zero.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        # An extreme exponent would make the decimal parser expand the number to that many digits.
        is_zero = F.abs(text.try_cast("double")) < 1e-40
        number = F.when(is_zero, F.lit(0).cast(data_type)).otherwise(
            text.try_cast(data_type)
        )
        return F.when(text.rlike(_NUMBER_PATTERN), number)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)


def find_common_type(left: DataType, right: DataType) -> DataType:
    """Return a common type by widening numerics and merging structs, falling back to string."""
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, StructType) and isinstance(right, StructType):
        return merge_schemas(left, right)
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(find_common_type(left.elementType, right.elementType))
    if isinstance(left, MapType) and isinstance(right, MapType):
        return MapType(
            find_common_type(left.keyType, right.keyType),
            find_common_type(left.valueType, right.valueType),
        )
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return _find_common_numeric_type(left, right)
    return StringType()


def merge_schemas(
    left: StructType,
    right: StructType,
    widen_type: Callable[[DataType, DataType], DataType] = find_common_type,
) -> StructType:
    """Return the fields of ``left``, widened as needed, followed by those only in ``right``."""
    fields = {field.name.lower(): field for field in left.toNullable()}
    for field in right.toNullable():
        existing = fields.get(field.name.lower(), field)
        widened = widen_type(existing.dataType, field.dataType)
        fields[field.name.lower()] = StructField(
            existing.name, widened, True, existing.metadata
        )
    return StructType(list(fields.values()))


def widen_type_losslessly(existing: DataType, incoming: DataType) -> DataType:
    """Widen the existing type to accept the incoming type wherever that is lossless for both."""
    if isinstance(existing, NullType):
        return incoming
    if isinstance(existing, StructType) and isinstance(incoming, StructType):
        return merge_schemas(existing, incoming, widen_type_losslessly)
    if isinstance(existing, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(
            widen_type_losslessly(existing.elementType, incoming.elementType)
        )
    if isinstance(existing, MapType) and isinstance(incoming, MapType):
        return MapType(
            existing.keyType,
            widen_type_losslessly(existing.valueType, incoming.valueType),
        )
    widened = find_common_type(existing, incoming)
    return (
        widened if holds(widened, existing) and holds(widened, incoming) else existing
    )


def holds(target: DataType, source: DataType) -> bool:
    """Return whether :func:`widen` converts every ``source`` value to ``target`` losslessly."""
    if isinstance(target, StructType) and isinstance(source, StructType):
        field_types = {field.name.lower(): field.dataType for field in target}
        return all(
            holds(field_types.get(f.name.lower(), NullType()), f.dataType)
            for f in source
        )
    if isinstance(target, ArrayType) and isinstance(source, ArrayType):
        return holds(target.elementType, source.elementType)
    if isinstance(target, MapType) and isinstance(source, MapType):
        return holds(target.keyType, source.keyType) and holds(
            target.valueType, source.valueType
        )
    if source in (target, NullType()):
        return True
    if target in _FLOAT_TYPES:
        return target == DoubleType() and source in _EXACT_AS_DOUBLE
    both_numeric = isinstance(target, NumericType) and isinstance(source, NumericType)
    return both_numeric and _find_common_numeric_type(target, source) == target


def try_cast_lossless(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to ``target``, returning null if it cannot be converted losslessly.

    Numbers and numeric strings (optional sign, digits, optional fraction) cast to a numeric type
    if no rounding is needed. Integers cast to strings, and ``yyyy-MM-dd`` strings cast to dates.
    """
    if holds(target, source):
        return widen(value, source, target)
    is_string = isinstance(source, StringType)
    if is_string and isinstance(target, NumericType):
        return _parse_exact_number(value, target)
    if is_string and isinstance(target, DateType):
        return F.when(value.rlike(_DATE_PATTERN), value.try_cast(target))
    if isinstance(source, IntegralType) and isinstance(target, StringType):
        return value.cast(target)
    if isinstance(source, NumericType) and isinstance(target, NumericType):
        number = value.try_cast(target)
        round_trips = number.try_cast(source) == value
        if source in _FLOAT_TYPES and target == LongType():
            # Spark clamps 2**63 to the maximum bigint, which would pass the round-trip check.
            round_trips &= value < 2.0**63
        return F.when(round_trips, number)
    return F.lit(None).cast(target)


def _parse_exact_number(text: Column, target: NumericType) -> Column:
    trimmed = F.regexp_replace(text, r"\.0+\z|(\.\d*[1-9])0+\z", "$1")
    if target in _FLOAT_TYPES:
        number = text.try_cast(target)
        exact = _parse_exact_number(text, _WIDE_DECIMAL)
        return F.when(number.cast("string").try_cast(_WIDE_DECIMAL) == exact, number)
    decimal_places = F.length(F.regexp_extract(trimmed, r"\.(\d+)", 1))
    is_exact = text.rlike(_PLAIN_NUMBER_PATTERN) & (
        decimal_places <= getattr(target, "scale", 0)
    )
    return F.when(is_exact, trimmed.try_cast(target))


def _find_common_numeric_type(left: NumericType, right: NumericType) -> DataType:
    if left in _INTEGER_DIGITS and right in _INTEGER_DIGITS:
        return max(left, right, key=_INTEGER_DIGITS.get)
    if any(isinstance(dtype, (FloatType, DoubleType)) for dtype in (left, right)):
        return DoubleType()
    decimal_types = [
        DecimalType(_INTEGER_DIGITS[dtype]) if dtype in _INTEGER_DIGITS else dtype
        for dtype in (left, right)
    ]
    scale = max(dtype.scale for dtype in decimal_types)
    precision = scale + max(dtype.precision - dtype.scale for dtype in decimal_types)
    return (
        DecimalType(precision, scale)
        if precision <= _MAX_DECIMAL_DIGITS
        else StringType()
    )


def widen(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to a wider type from :func:`find_common_type`. Struct fields match by name."""
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        source_fields = {field.name.lower(): field for field in source}
        columns = []
        for field in target:
            source_field = source_fields.get(field.name.lower())
            column = (
                widen(value[source_field.name], source_field.dataType, field.dataType)
                if source_field
                else F.lit(None)
            )
            columns.append(column.cast(field.dataType).alias(field.name))
        return F.when(value.isNotNull(), F.struct(*columns))
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value, lambda item: widen(item, source.elementType, target.elementType)
        )
    if isinstance(source, MapType) and isinstance(target, MapType):
        return F.transform_values(
            value, lambda _, item: widen(item, source.valueType, target.valueType)
        ).cast(target)
    if isinstance(source, _NESTED_TYPES) and isinstance(target, StringType):
        return F.to_json(value)
    return value.cast(target)

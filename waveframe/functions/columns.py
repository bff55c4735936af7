"""Column expressions used throughout the library. Values are given as column names or SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from waveframe.model import BEAT_SYMBOLS, LEAD_COLUMNS


def is_finite(column: str) -> Column:
    """Return true unless the value is null, NaN or infinite; never null. Spark orders NaN above every number."""
    return expr(f"{column} IS NOT NULL AND abs({column}) < double('Infinity')")


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), expr(column))


def is_beat(symbols: Sequence[str] = BEAT_SYMBOLS) -> Column:
    """Return true if ``beat_type`` exactly matches one of ``symbols``; never null."""
    return coalesce(col("beat_type").isin(*symbols), lit(False))


def floor_div(value: str, divisor: int) -> Column:
    """Divide and round toward negative infinity, exactly for all 64-bit values. The divisor must be positive."""
    return expr(f"({value}) div {divisor} - bigint(({value}) % {divisor} < 0)")


def rms(value: str) -> Column:
    """Return an aggregate expression for the root mean square."""
    return expr(f"sqrt(avg(({value}) * ({value})))")


def explode_lead_numbers() -> Column:
    """Generate one row per ``lead_no``."""
    return explode(lit(list(LEAD_COLUMNS))).alias("lead_no")


def explode_lead_voltages() -> Column:
    """Unpivot the voltage columns into ``(lead_no, voltage)`` rows, including missing values."""
    leads = (
        struct(lit(lead_no).alias("lead_no"), col(name).alias("voltage"))
        for lead_no, name in LEAD_COLUMNS.items()
    )
    return inline(array(*leads))


def matching_condition_names(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the names of all conditions that are true."""
    # Unlike ``array_compact``, this supports whole-stage code generation.
    return array_remove(
        array(*(name.otherwise("") for name in _condition_name_columns(conditions))), ""
    )


def first_matching_condition(
    conditions: Mapping[str, Column | str], default: str | None
) -> Column:
    """Return the name of the first condition that is true, or ``default`` if none is."""
    return coalesce(*_condition_name_columns(conditions), lit(default))


def _condition_name_columns(conditions: Mapping[str, Column | str]) -> list[Column]:
    return [
        when(expr(condition) if isinstance(condition, str) else condition, name)
        for name, condition in conditions.items()
    ]

"""Column expressions that read the text fields of a retail export.

Every function here returns a ``Column`` built from built-in Spark SQL
functions, so it runs inside whole-stage code generation on the executors.
Unparseable text becomes NULL instead of failing the job (Spark runs with
ANSI mode on, where a plain ``cast`` of bad text raises).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text an export uses for "no value"; an empty field counts as well.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "n/a", "<NA>")

# A plain decimal number: sign, digits, optional point and fraction, optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd, optionally followed by a space or T and HH:mm[:ss[.fraction]].
_LOCAL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
# Surrounding white space that number parsing ignores.
_WHITESPACE = " \t\n\r\f\u000b"
_SPACES_TABS = " \t"
# A whole number that any 32-bit int can hold.
_SHORT_WHOLE = r"^-?[0-9]{1,9}\z"
# A whole customer number, perhaps padded or with a fraction of zeros: its first digits are the canonical form.
USUAL_CUSTOMER = r"^[ \t]*[1-9][0-9]*(\.0*)?[ \t]*\z"
_MOST_DIGITS = 400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_blank(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else is kept byte for byte."""
    c = _col(c)
    return F.when(c != "", c)


def null_if_token(c: Column | str) -> Column:
    """Empty text and the export's null tokens become NULL."""
    c = _col(c)
    return F.when((c != "") & ~c.isin(*NULL_TOKENS), c)


def _number_text(c: Column) -> Column:
    """The text without surrounding white space, or NULL when it is no decimal number."""
    stripped = F.btrim(c, F.lit(_WHITESPACE))
    return F.when(stripped.rlike(_DECIMAL_NUMBER), stripped)


def _exponent_applied(text: Column) -> tuple[Column, Column]:
    """Digits before and after the point of a number with an exponent, once the exponent has moved the point.

    Exact up to ``_MOST_DIGITS`` digits before the point; larger numbers get more digits than that.
    """
    digits = F.concat(F.regexp_extract(text, r"^[+-]?([0-9]*)", 1), F.regexp_extract(text, r"\.([0-9]*)", 1))
    written = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)\z", 1)
    beyond = F.length(digits) + _MOST_DIGITS
    exponent = F.coalesce(written.try_cast("int"), F.when(written.startswith("-"), -beyond).otherwise(beyond))
    point = F.length(F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)) + F.greatest(-beyond, F.least(beyond, exponent))
    before = F.greatest(point, F.lit(0))
    return F.rpad(F.substr(digits, F.lit(1), before), before, "0"), F.substr(digits, before + 1)


def _with_rare_forms(c: Column, usual: str, value: Column, rare: Callable[[Column], Column]) -> Column:
    """``value`` where the text ``c`` has its ``usual`` form, else ``rare(c)``.

    The long rule for the rare forms is a function of its own. Inline, it makes
    the generated code of a whole query step too large for the JVM to compile.
    """
    return F.when(c.isNull() | c.rlike(usual), value).otherwise(F.get(F.transform(F.array(c), rare), F.lit(0)))


def parse_quantity(c: Column | str) -> Column:
    """Decimal text truncated toward zero to a 32-bit int ('6.7' -> 6, '3e10' -> NULL)."""
    c = _col(c)
    return _with_rare_forms(c, _SHORT_WHOLE, c.try_cast("int"), _any_quantity)


def _any_quantity(c: Column) -> Column:
    text = _number_text(c)
    # without an exponent, the digits before the point are the number cut toward zero
    whole = F.regexp_extract(text, r"^[+-]?[0-9]*", 0)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    shifted = F.concat(F.regexp_extract(text, "^-?", 0), F.lit("0"), _exponent_applied(text)[0]).try_cast("int")
    return F.when(text.rlike("[eE]"), shifted).when(text.isNotNull(), plain)


def parse_price(c: Column | str) -> Column:
    """Decimal text as a finite double; NaN, infinities and other text are NULL."""
    value = _number_text(_col(c)).try_cast("double")
    # The pattern admits no NaN or infinity text; only an overflow ('1e400') is left to reject.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_local_timestamp(c: Column | str) -> Column:
    """ISO local time ('2025-01-03 08:26:00', '2025-01-03T08:26', '2025-01-03') as timestamp_ntz."""
    c = _col(c)
    return F.when(c.rlike(_LOCAL_TIMESTAMP), c).try_cast("timestamp_ntz")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def canonical_customer_id(c: Column | str) -> Column:
    """Canonical customer number: '17850', '17850.0', ' 17850 ' and '\\t17850' all give '17850'.

    Whole numbers (ignoring surrounding spaces and tabs) are written in plain
    digits without point, exponent or leading zeros; anything else keeps its
    text with surrounding spaces removed.
    """
    c = _col(c)
    return _with_rare_forms(c, USUAL_CUSTOMER, F.regexp_extract(c, "[0-9]+", 0), _any_customer)


def _any_customer(c: Column) -> Column:
    core = F.btrim(c, F.lit(_SPACES_TABS))
    before, after = _exponent_applied(core)

    def signed(digits: Column) -> Column:
        digits = F.ltrim(digits, F.lit("0"))
        return F.when(digits == "", F.lit("0")).when(core.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits)

    plain = core.rlike(r"^[+-]?([0-9]+\.?0*|\.0+)\z")
    scaled = core.rlike(r"^[^eE]*[eE]") & core.rlike(_DECIMAL_NUMBER) & after.rlike(r"^0*\z") & (F.length(F.ltrim(before, F.lit("0"))) <= _MOST_DIGITS)
    return F.when(plain, signed(F.regexp_extract(core, r"^[+-]?([0-9]*)", 1))).when(scaled, signed(before)).otherwise(trim_spaces(c))


def canonical_customer_sql(expr: str) -> str:
    """The canonical customer id rule as a DuckDB expression over the SQL expression ``expr``.

    Used by reference SQL in tests; it states the rule of ``canonical_customer_id``.
    """
    core = f"trim({expr}, ' ' || chr(9))"
    number = f"TRY_CAST(CASE WHEN regexp_full_match({core}, '{_DECIMAL_NUMBER[1:-2]}') THEN {core} END AS DECIMAL(38,10))"
    return (
        f"CASE WHEN {number} IS NOT NULL AND {number} = floor({number}) "
        f"THEN CAST(CAST({number} AS DECIMAL(38,0)) AS VARCHAR) ELSE trim({expr}, ' ') END"
    )

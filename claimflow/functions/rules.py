"""Field rules as Spark column expressions.

Each rule turns a raw string column into a clean value (NULL when the text
fails) and, where it can fail, an error struct ``(column, rule, value)``. Rules
are plain built-in expressions, so a whole entity validates in one projection
inside whole-stage code generation. Checks are written as "error unless the
check is true", which makes a NULL input fail where it must.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructField, StructType

ERROR_TYPE = StructType([
    StructField("column", StringType(), True),
    StructField("rule", StringType(), True),
    StructField("value", StringType(), True),
])
ERRORS_TYPE = ArrayType(ERROR_TYPE, containsNull=False)

AMOUNT_TYPE = DecimalType(18, 2)

# Exactly eight ASCII digits, year 0000 excluded; `\z` so a trailing newline never passes.
DATE_SHAPE = r"^(?!0000)[0-9]{8}\z"
YEAR_SHAPE = r"^[0-9]{4}\z"
# ASCII digits with at most one dot, and at least one digit.
AMOUNT_SHAPE = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Facility type codes, after trimming: one or two digits led by 1-5, 7 or 8.
FACILITY_SHAPE = r"^[1234578][0-9]?\z"
# Admission source codes 0-9 and A-F; admission type codes 0-9.
ADMISSION_SOURCE_SHAPE = r"^[0-9A-F]\z"
ADMISSION_TYPE_SHAPE = r"^[0-9]\z"

GENDER_CODES = ("M", "F", "U")
CLAIM_TYPES = {"I": "INSTITUTIONAL", "P": "PROFESSIONAL"}
PROVIDER_TYPES = {"1": "PROFESSIONAL", "PROFESSIONAL": "PROFESSIONAL",
                  "2": "ORGANIZATION", "ORGANIZATION": "ORGANIZATION"}
KNOWN_CODE_SYSTEMS = ("ICD10", "ICD9", "CPT", "HCPCS", "NDC", "REV")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def error(column: str, rule: str, value) -> Column:
    """One error struct naming the source column, the failed rule and the raw text."""
    return F.struct(F.lit(column).alias("column"), F.lit(rule).alias("rule"),
                    _col(value).cast("string").alias("value"))


def error_when(condition: Column, column: str, rule: str, value) -> Column:
    """The error struct where ``condition`` is true, else NULL."""
    return F.when(condition, error(column, rule, value))


def present(values, none: Column, filler: Column) -> Column:
    """The non-NULL values in order; ``none`` is the empty array of their type.

    An array of arrays is flattened, because Spark compiles that into the projection, while
    ``array_compact`` runs a function per element and keeps all that it reads from being compiled.
    ``filler`` is any value of the type. It never shows; it tells Spark that no element is NULL.
    """
    return F.flatten(F.array(*[F.when(v.isNotNull(), F.array(F.coalesce(v, filler))).otherwise(none) for v in values]))


def collect(*problems: Column) -> Column:
    """All non-NULL problems in the given order; an empty array when none."""
    none = F.array().cast(ERRORS_TYPE)
    return present(problems, none, error("", "", F.lit(""))).cast(ERRORS_TYPE) if problems else none


def none_of(*problems: Column) -> Column:
    """True when every problem is NULL, as if ``collect`` gave an empty array, without making one."""
    out = F.lit(True)
    for problem in problems:
        out = out & problem.isNull()
    return out


def parse_date(raw) -> Column:
    """A real calendar date from exactly eight digits ``yyyyMMdd``, year 0001 or later.

    The shape check runs first, so the date parser only sees eight-digit text.
    """
    raw = _col(raw)
    return F.when(raw.rlike(DATE_SHAPE), F.try_to_date(raw, "yyyyMMdd"))


def date_is_bad(raw, value=None) -> Column:
    """True when text is present but is not a valid date; never NULL.

    ``value`` is the already parsed date of ``raw``, when a projection has it,
    so the text is not parsed a second time.
    """
    raw = _col(raw)
    value = parse_date(raw) if value is None else _col(value)
    return raw.isNotNull() & value.isNull()


def date_error(raw, column: str, required: bool, value=None) -> Column:
    """Bad text is always an error; NULL is one only for a required field."""
    raw = _col(raw)
    bad = error_when(date_is_bad(raw, value), column, "invalid_date", raw)
    if not required:
        return bad
    return F.when(raw.isNull(), error(column, "required", raw)).otherwise(bad)


def birth_date(raw_year) -> Column:
    """1 January of a four-digit birth year, year 0001 or later."""
    raw_year = _col(raw_year)
    return F.when(raw_year.rlike(YEAR_SHAPE), parse_date(F.concat(raw_year, F.lit("0101"))))


def enum_value(raw, allowed) -> Column:
    """The raw value when it is exactly one of ``allowed`` (case-sensitive), else NULL."""
    raw = _col(raw)
    return F.when(raw.isin(*allowed), raw)


def amount(raw) -> Column:
    """A two-decimal amount, rounded half up, from plain ASCII digits with at most one dot.

    Signs, exponents, separators, blanks and non-ASCII digits fail, and so do
    amounts whose rounded value does not fit ``decimal(18,2)``.
    """
    raw = _col(raw)
    return F.when(raw.rlike(AMOUNT_SHAPE), raw.try_cast(AMOUNT_TYPE))


def _decode(raw, mapping: dict) -> Column:
    raw = _col(raw)
    out = None
    for code, name in mapping.items():
        out = F.when(raw == code, F.lit(name)) if out is None else out.when(raw == code, F.lit(name))
    return out


def claim_type(raw) -> Column:
    """``I`` is institutional, ``P`` professional; anything else is NULL."""
    return _decode(raw, CLAIM_TYPES)


def provider_type(raw) -> Column:
    """Provider type id ``1``/``2`` or its name; anything else is NULL."""
    return _decode(raw, PROVIDER_TYPES)


def facility_type_ok(raw) -> Column:
    """Facility code check after trimming blanks; NULL fails. Never NULL itself."""
    return F.coalesce(F.trim(_col(raw)).rlike(FACILITY_SHAPE), F.lit(False))


def admission_source_ok(raw) -> Column:
    """Strict admission source check: one character among 0-9, A-F; NULL passes."""
    raw = _col(raw)
    return raw.isNull() | raw.rlike(ADMISSION_SOURCE_SHAPE)


def admission_source_value(raw) -> Column:
    """Strict admission source value: ``0`` becomes ``9``, everything else unchanged."""
    raw = _col(raw)
    return F.when(raw == "0", F.lit("9")).otherwise(raw)


def admission_type_ok(raw) -> Column:
    """Strict admission type check: exactly one ASCII digit; NULL passes."""
    raw = _col(raw)
    return raw.isNull() | raw.rlike(ADMISSION_TYPE_SHAPE)


def code_system(version_raw, type_raw=None) -> Column:
    """Standard code system from a version id and, for procedures, the lookup's type code.

    ``2`` is ICD10 and ``1`` ICD9 whatever the type; version ``-1`` is CPT for
    type ``C`` and HCPCS for ``H``. Everything else is NULL.
    """
    version = _col(version_raw)
    out = F.when(version == "2", F.lit("ICD10")).when(version == "1", F.lit("ICD9"))
    if type_raw is not None:
        typ = _col(type_raw)
        out = (out.when((version == "-1") & (typ == "C"), F.lit("CPT"))
                  .when((version == "-1") & (typ == "H"), F.lit("HCPCS")))
    return out


def code_system_known(system) -> Column:
    """True exactly when the name is one of the known systems; NULL is not known."""
    return F.coalesce(_col(system).isin(*KNOWN_CODE_SYSTEMS), F.lit(False))


def care_setting(admission_raw) -> Column:
    """Inpatient when the raw admission date is present, even if it does not parse."""
    return F.when(_col(admission_raw).isNotNull(), F.lit("INPATIENT")).otherwise(F.lit("OUTPATIENT"))


def pack(*cols) -> Column:
    """The non-NULL values in position order, repeats kept; an empty array when none."""
    return present([_col(c) for c in cols], F.array().cast(ArrayType(StringType(), False)), F.lit(""))

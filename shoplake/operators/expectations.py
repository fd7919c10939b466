"""Row-level data quality expectations, grouped into suites.

A suite file is JSON with an ``expectation_suite_name`` and a list of ``expectations``, each with an
``expectation_type`` and ``kwargs``. Nulls fail only the not-null expectation, and bounds are inclusive.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from importlib import resources
from typing import Any

import pyarrow as pa
import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, lit, make_valid_utf8, nanvl
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from shoplake.events import EVENT_SCHEMAS

# Maps the expectation types in suite files to the short names used in results.
KINDS = {
    "expect_column_to_exist": "exists",
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_between": "between",
    "expect_column_values_to_be_in_set": "in_set",
    "expect_column_value_lengths_to_be_between": "length_between",
    "expect_column_values_to_match_regex": "match_regex",
}

# Use Unicode character classes, and treat only the line feed as a line terminator for ``$``.
_REGEX_FLAGS = "(?Ud)"
# Java's regex engine recurses on every repetition of a group, so long strings would overflow the stack.
_REPEATED_GROUP_PATTERN = regex.compile(r"(\)|\\[RX])\s*[*+{]")


@dataclass(frozen=True)
class Expectation:
    """A data quality check on a single column."""

    type: str
    kwargs: Mapping[str, Any]

    @classmethod
    def from_text(cls, expectation_type: str, kwargs: str) -> Expectation:
        """Build an expectation from JSON-encoded arguments. If they are malformed, it cannot be evaluated."""
        try:
            parsed_kwargs = json.loads(kwargs)
        except ValueError:
            parsed_kwargs = {}
        return cls(
            expectation_type, parsed_kwargs if isinstance(parsed_kwargs, dict) else {}
        )

    @property
    def kind(self) -> str:
        """The short name of the expectation type."""
        return KINDS.get(self.type, self.type)

    @property
    def column(self) -> str | None:
        """The name of the column to check."""
        name = self.kwargs.get("column")
        return name if isinstance(name, str) else None

    def value(self, df: DataFrame) -> Column | None:
        """Return the target column with NaN replaced by null, or None if ``df`` lacks it (case-sensitive)."""
        if self.column not in df.columns:
            return None
        value = col("`" + self.column.replace("`", "``") + "`")
        can_be_nan = isinstance(df.schema[self.column].dataType, DoubleType | FloatType)
        return nanvl(value, lit(None)) if can_be_nan else value

    def broken(self, df: DataFrame) -> Column | None:
        """Return a predicate matching the rows of ``df`` that violate this expectation.

        Return None if it cannot be evaluated because of an unknown type, a missing column or invalid arguments.
        """
        value = self.value(df)
        if value is None or self.type not in KINDS:
            return None
        return _CONDITIONS[self.kind](
            value, df.schema[self.column].dataType, self.kwargs
        )


@dataclass(frozen=True)
class Suite:
    """The expectations for one lake table."""

    name: str
    table: str
    expectations: tuple[Expectation, ...]

    @classmethod
    def from_json(cls, text: str, table: str | None = None) -> Suite:
        """Parse a suite from JSON. ``table`` defaults to the suite name."""
        document = json.loads(text)
        name = document["expectation_suite_name"]
        expectations = tuple(
            Expectation(item["expectation_type"], item["kwargs"])
            for item in document["expectations"]
        )
        if not expectations:
            raise ValueError(f"The suite {name} has no expectations.")
        return cls(name, table or name, expectations)


def standard_suites() -> dict[str, Suite]:
    """Load the built-in suites, keyed by table. They are stricter than ingestion-time validation."""
    suites_dir = resources.files("shoplake") / "suites"
    return {
        schema.table: Suite.from_json(
            (suites_dir / f"{schema.table}.json").read_text("utf-8")
        )
        for schema in EVENT_SCHEMAS
    }


def _is_number(value: object) -> bool:
    return (
        isinstance(value, int | float)
        and not isinstance(value, bool)
        and value == value
    )


def _numeric_literal(value: float) -> Column:
    """Return a numeric literal, falling back to a double if the value would overflow a 64-bit integer."""
    return lit(value if abs(value) < 2**63 else float(str(value)))


def _outside_bounds(value: Column, kwargs: Mapping[str, Any]) -> Column | None:
    min_value = kwargs.get("min_value")
    max_value = kwargs.get("max_value")
    if not all(bound is None or _is_number(bound) for bound in (min_value, max_value)):
        return None
    is_below_min = (
        lit(False) if min_value is None else value < _numeric_literal(min_value)
    )
    return (
        is_below_min
        if max_value is None
        else is_below_min | (value > _numeric_literal(max_value))
    )


def _out_of_range(
    value: Column, data_type: DataType, kwargs: Mapping[str, Any]
) -> Column | None:
    return (
        _outside_bounds(value, kwargs) if isinstance(data_type, NumericType) else None
    )


def _wrong_length(
    value: Column, data_type: DataType, kwargs: Mapping[str, Any]
) -> Column | None:
    return (
        _outside_bounds(length(value), kwargs)
        if isinstance(data_type, StringType)
        else None
    )


def _not_in_set(
    value: Column, data_type: DataType, kwargs: Mapping[str, Any]
) -> Column | None:
    allowed_values = kwargs.get("value_set")
    if not isinstance(allowed_values, list) or not isinstance(
        data_type, NumericType | StringType
    ):
        return None
    # Drop values of a different type: they should never match, but Spark would implicitly cast them.
    if isinstance(data_type, NumericType):
        allowed_values = [
            _numeric_literal(item) for item in allowed_values if _is_number(item)
        ]
    else:
        allowed_values = [item for item in allowed_values if isinstance(item, str)]
    return ~value.isin(allowed_values) if allowed_values else value.isNotNull()


def _regex_mismatch(
    value: Column, data_type: DataType, kwargs: Mapping[str, Any]
) -> Column | None:
    pattern = kwargs.get("regex")
    if not isinstance(pattern, str) or not isinstance(data_type, StringType):
        return None
    if not _REPEATED_GROUP_PATTERN.search(pattern) and _compiles_in_java(
        _REGEX_FLAGS + pattern
    ):
        return ~value.rlike(_REGEX_FLAGS + pattern)
    try:
        compiled = regex.compile(pattern)
    except (regex.error, ValueError, RecursionError):
        return None

    def has_no_match(strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        mismatches = [
            compiled.search(text) is None for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(mismatches, pa.bool_()).take(encoded.indices)

    return arrow_udf(has_no_match, "boolean")(make_valid_utf8(value))


def _compiles_in_java(pattern: str) -> bool:
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


_CONDITIONS: dict[
    str, Callable[[Column, DataType, Mapping[str, Any]], Column | None]
] = {
    "exists": lambda *_: lit(False),
    "not_null": lambda value, *_: value.isNull(),
    "between": _out_of_range,
    "in_set": _not_in_set,
    "length_between": _wrong_length,
    "match_regex": _regex_mismatch,
}

"""Column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.words import WORD_PATTERN

RANDOM_RESOLUTION = 1 << 52


def split_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode nested lists and dicts as a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def deterministic_rand(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in ``[0, 1)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(RANDOM_RESOLUTION)) / RANDOM_RESOLUTION


def deterministic_randint(limit: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom integer in ``[0, limit)`` that is stable across task retries."""
    return F.floor(deterministic_rand(*keys) * limit).cast("int")

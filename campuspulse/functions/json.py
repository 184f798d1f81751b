"""JSON texts as they were sent by phones and logged by servers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON as the standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: str) -> Column:
    """Whether a text is one JSON value and nothing else.

    Spark's parsers stop at the end of the first value, so the text is read inside a list and inside an object: only white
    space can follow a value in both.
    """
    inside = lambda before, after: F.try_parse_json(F.concat(F.lit(before), F.col(text), F.lit(after))).isNotNull()
    return inside("[", "]") & inside('{"value":', "}")

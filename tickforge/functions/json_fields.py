"""Strict decoding of feed messages into their top-level text fields.

Spark's JSON readers (``from_json``, ``get_json_object``, ``parse_json``) accept
text after the closing brace and re-format number literals (``1.00`` becomes
``1.0``).  The feed needs both strictness and the literal as written, so this
decoder runs Python's C-accelerated ``json`` module over Arrow batches in a
pandas UDF.  It is the only Python code on the message path; everything after
it is built-in Spark expressions.
"""

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = ("type", "id", "time", "value")

DECODED = T.StructType(
    [T.StructField("valid", T.BooleanType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in FIELDS]
)


class _Literal(str):
    """A JSON number kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _decoder():
    # Built on first use in each worker: the C scanner object cannot be pickled.
    return json.JSONDecoder(parse_int=_Literal, parse_float=_Literal, parse_constant=_reject_constant)


class _Mark(str):
    """Punctuation and names, written as they are."""


def _compact(value):
    """Compact JSON text of a nested value, numbers as written; any depth of nesting."""
    text, waiting = [], [value]
    while waiting:
        value = waiting.pop()
        if isinstance(value, (_Literal, _Mark)):
            text.append(str(value))
        elif isinstance(value, dict):
            parts = [_Mark("{")]
            for i, (k, v) in enumerate(value.items()):
                parts += [_Mark("," * (i > 0) + json.dumps(k, ensure_ascii=False) + ":"), v]
            waiting += reversed([*parts, _Mark("}")])
        elif isinstance(value, list):
            parts = [_Mark("[")]
            for i, v in enumerate(value):
                parts += [_Mark("," * (i > 0)), v]
            waiting += reversed([*parts, _Mark("]")])
        else:
            text.append(json.dumps(value, ensure_ascii=False))
    return "".join(text)


def _utf8_safe(text):
    """Replace lone surrogates (from escapes such as \\ud800) with U+FFFD, as a
    UTF-8 encoder does; Arrow strings must be valid UTF-8."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _field_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return _utf8_safe(str(value))
    return _utf8_safe(_compact(value))


def decode_one(message, decoder=None):
    """Decode one message: ``(valid, type, id, time, value)``.

    Valid means exactly one JSON object with double-quoted names and strings and
    only JSON white space around it.  Strings give their content, numbers their
    literal as written, null or a missing field gives None.
    """
    if message is None:
        return (False, None, None, None, None)
    try:
        obj = (decoder or _decoder()).decode(message)
    except (ValueError, RecursionError):
        return (False, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None)
    return (True,) + tuple(_field_text(obj.get(name)) for name in FIELDS)


def _decode_batch(messages: pd.Series) -> pd.DataFrame:
    decoder = _decoder()
    rows = [decode_one(m, decoder) for m in messages]
    return pd.DataFrame(rows, columns=("valid",) + FIELDS)


# Marked non-deterministic only so the optimizer keeps one evaluation per
# message: otherwise a filter on the decoded fields is pushed below the
# projection and the decoder runs twice.
_decode_udf = F.pandas_udf(_decode_batch, DECODED).asNondeterministic()


# Ship this module's code with the UDF, so Python workers need no installed copy
# of the package (the same effect as --py-files for this one module).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_json_fields(message) -> Column:
    """Struct ``<valid, type, id, time, value>`` decoded from a message column."""
    col = F.col(message) if isinstance(message, str) else message
    return _decode_udf(col)

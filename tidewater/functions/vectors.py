"""Parsing vectors and labelled points from text with built-in expressions.

Accepted forms, with white space around numbers and brackets ignored:

* dense ``[v1,v2,...]``;
* sparse ``(size,[i1,...],[v1,...])``, expanded to a dense array with zeros
  elsewhere (NULL when the lists differ in length or an index is out of
  range);
* labelled ``(label,<dense or sparse>)`` and ``label,v1 v2 ...``.

Numbers are decimal doubles with optional sign, fraction and exponent
(``.5`` and ``1.`` included).  Any other text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMS = rf"(?:{NUM}(?:\s*,\s*{NUM})*)?"
_INTS = r"(?:[0-9]+(?:\s*,\s*[0-9]+)*)?"
DENSE = rf"\[\s*({_NUMS})\s*\]"
SPARSE = rf"\(\s*([0-9]+)\s*,\s*\[\s*({_INTS})\s*\]\s*,\s*\[\s*({_NUMS})\s*\]\s*\)"
VECTOR = rf"(?:\[\s*{_NUMS}\s*\]|\(\s*[0-9]+\s*,\s*\[\s*{_INTS}\s*\]\s*,\s*\[\s*{_NUMS}\s*\]\s*\))"
LABELED_TUPLE = rf"\A\s*\(\s*({NUM})\s*,\s*({VECTOR})\s*\)\s*\z"
LABELED_PLAIN = rf"\A\s*({NUM})\s*,\s*({NUM}(?:\s+{NUM})*)\s*\z"


def _numbers(text: Column, sep: str) -> Column:
    """Array of doubles from a list text; an empty text gives an empty array."""
    return F.when(text == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(text, sep, -1), lambda s: s.try_cast("double")))


def _dense(text: Column) -> Column:
    inner = F.regexp_extract(text, rf"\A\s*{DENSE}\s*\z", 1)
    return F.when(text.rlike(rf"\A\s*{DENSE}\s*\z"), _numbers(F.trim(inner), r"\s*,\s*"))


def _sparse(text: Column) -> Column:
    pattern = rf"\A\s*{SPARSE}\s*\z"
    size = F.regexp_extract(text, pattern, 1).try_cast("int")
    idx = F.transform(_numbers(F.trim(F.regexp_extract(text, pattern, 2)), r"\s*,\s*"),
                      lambda v: v.try_cast("int"))
    vals = _numbers(F.trim(F.regexp_extract(text, pattern, 3)), r"\s*,\s*")
    ok = (text.rlike(pattern) & (F.size(idx) == F.size(vals))
          & F.forall(idx, lambda i: i < size))
    positions = F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
    dense = F.transform(positions, lambda i: F.coalesce(
        F.get(vals, F.array_position(idx, i).cast("int") - 1), F.lit(0.0)))
    return F.when(ok, dense)


def parse_vector(text: Column) -> Column:
    """Dense array of doubles for a dense or sparse vector text, else NULL."""
    return F.coalesce(_dense(text), _sparse(text))


def parse_labeled(text: Column) -> Column:
    """Struct ``label, features`` of a labelled point text; both NULL if it does not parse."""
    tuple_label = F.regexp_extract(text, LABELED_TUPLE, 1)
    tuple_vec = F.regexp_extract(text, LABELED_TUPLE, 2)
    plain_label = F.regexp_extract(text, LABELED_PLAIN, 1)
    plain_vec = F.regexp_extract(text, LABELED_PLAIN, 2)
    is_tuple = F.coalesce(text.rlike(LABELED_TUPLE), F.lit(False))
    is_plain = F.coalesce(text.rlike(LABELED_PLAIN), F.lit(False))
    features = (F.when(is_tuple, parse_vector(tuple_vec))
                .when(is_plain, _numbers(F.trim(plain_vec), r"\s+")))
    label = (F.when(is_tuple, tuple_label.try_cast("double"))
             .when(is_plain, plain_label.try_cast("double")))
    ok = label.isNotNull() & features.isNotNull()
    return F.struct(F.when(ok, label).alias("label"), F.when(ok, features).alias("features"))

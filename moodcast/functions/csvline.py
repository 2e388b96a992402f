"""Fields of one CSV line, parsed natively: comma separator, double-quote quoting.

A quoted field may hold commas; a doubled quote inside it stands for one quote; an unclosed
quote runs to the end of the line, and text after a closing quote belongs to the field.  Each line is parsed on its own, so a record broken over
two lines yields two independent pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: either a quoted run (doubled quotes allowed, closing quote optional)
# with what follows it, or any run without commas.  Possessive loops keep matching linear
# on long lines.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"?[^,]*+|[^,]*+)'
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def csv_fields(line: Column) -> Column:
    """All raw (still quoted) fields of the line, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """The value of a raw field: quotes removed and doubled quotes collapsed when quoted."""
    return F.when(
        F.startswith(field, F.lit('"')),
        F.concat(
            F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(field, _QUOTED, 2)
        ),
    ).otherwise(field)


def csv_field(fields: Column, index: int) -> Column:
    """Zero-based field ``index`` of a ``csv_fields`` array, unquoted; null when absent."""
    return unquote(F.get(fields, index))

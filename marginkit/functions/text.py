"""Name normalisation for matching spellings that differ only in form.

Spark SQL has no Unicode normalisation function, so the normal form is a
vectorised (Arrow-batched) pandas UDF. Callers apply it to distinct spellings
only, after aggregation, so it never runs per sales row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NON_ALNUM = re.compile(r"[\W_]+")


def normal_form_text(name: str | None) -> str | None:
    """Compatibility-decomposed, accent-free, lower-case name with '&' as 'and'
    and every run of other non-letter, non-digit characters as one space."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    lowered = stripped.lower().replace("&", " and ")
    return _NON_ALNUM.sub(" ", lowered).strip()


@F.pandas_udf(T.StringType())
def name_normal_form(names: pd.Series) -> pd.Series:
    return names.map(normal_form_text, na_action="ignore")

"""Unicode-aware normalization of names and other free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

# The lookbehind keeps matching time linear on long runs of interior whitespace.
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def title_case(text: ColumnOrName) -> Column:
    """Uppercase the first letter in each run of cased letters and lowercase the rest.

    Any other character is a word boundary, so ``o'neil mc-gee`` becomes ``O'Neil Mc-Gee``. Spark's
    ``initcap`` starts a new word only after a space.
    """

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(rf"\A[{_CASED}]"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(tokens, capitalise), "")

"""Fill-in-the-middle examples: a text is cut into prefix, middle and suffix at unit borders,
and the middle moves to the end, so that a model learns to fill gaps.

The number of units in a text comes from counting matches of the unit's pattern. Each row then
gets a pattern of its own, which repeats the unit a counted number of times for the prefix and
for the middle, and one match of it captures the three parts. The repetitions are possessive:
they never give back what they took, so a text of any length needs one pass and no recursion.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line break, or the rest after the last one.
LINE = r"[^\n]*+\n|[^\n]++"


@dataclass(frozen=True)
class MiddleFormat:
    """``unit`` matches one unit (never nothing) and matches every text from end to end.
    ``rate`` of 100 texts are rearranged, ``suffix_first`` of 100 of those as suffix, prefix,
    middle; the others as prefix, suffix, middle. ``seed`` changes all draws."""
    unit: str = LINE
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rate: int = 100
    suffix_first: int = 50
    seed: int = 7

    @property
    def any_marker(self) -> str:
        return "|".join(re.escape(m) for m in (self.prefix, self.suffix, self.middle))


def _draw(digest: Column, which: int) -> Column:
    """One of the 32-bit numbers in a hexadecimal digest, from 1."""
    return F.conv(F.substring(digest, 8 * which - 7, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, layout: MiddleFormat = MiddleFormat()) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form`` and ``output`` of every row of ``documents``.

    The draws depend on the seed and the id alone, so repeated rows give the same output. Form
    ``psm`` and ``spm`` name the order of the parts; any of them may be empty. A text that is
    NULL, empty, holds a marker or is not drawn stays as it is (``plain``; NULL reads as
    empty). A NULL id draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{layout.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "*", F.regexp_count("text", F.lit(layout.unit)).cast("long").alias("n"))
    ends = [_draw(F.col("digest"), i) % (F.col("n") + 1) for i in (1, 2)]
    kept = ((F.col("text") == "") | F.col("text").rlike(layout.any_marker)
            | (_draw(F.col("digest"), 3) % 100 >= layout.rate))
    drawn = counted.select(
        "doc_id", "text", "n", F.least(*ends).alias("a"), F.greatest(*ends).alias("b"),
        F.when(kept, "plain").when(_draw(F.col("digest"), 4) % 100 < layout.suffix_first, "spm")
        .otherwise("psm").alias("form"))
    unit = f"(?:{layout.unit})"
    pattern = F.concat(F.lit(rf"(?s)\A(?<prefix>{unit}{{"), F.col("a").cast("string"),
                       F.lit(rf"}}+)(?<middle>{unit}{{"), (F.col("b") - F.col("a")).cast("string"),
                       F.lit("}+)(?<suffix>.*+)"))
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", m) for m in (layout.prefix, layout.suffix, layout.middle))
    order = (F.when(F.col("form") == "psm", f"{prefix}${{prefix}}{suffix}${{suffix}}{middle}${{middle}}")
             .otherwise(f"{suffix}${{suffix}}{prefix}${{prefix}}{middle}${{middle}}"))
    return drawn.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("text"))
                        .otherwise(F.regexp_replace("text", pattern, order)).alias("output"))


def parts(output: Column, form: Column, layout: MiddleFormat = MiddleFormat()) -> Column:
    """Prefix, middle and suffix of an output, as an array; NULL for form ``plain``."""
    found = F.split(output, layout.any_marker, -1)
    return (F.when(form == "psm", F.array(found[1], found[3], found[2]))
            .when(form == "spm", F.array(found[2], found[3], found[1])))


def restored(output: Column, form: Column, layout: MiddleFormat = MiddleFormat()) -> Column:
    """The text that an output was made from."""
    return F.coalesce(F.array_join(parts(output, form, layout), ""), output)

"""Parse post titles and vote badges."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substring, when


def badge_or_zero(badge: Column) -> Column:
    """Default a null or empty vote badge to '0', since a post without a badge has zero net votes."""
    return coalesce(nullif(badge, lit("")), lit("0"))


def badge_votes(badge: Column) -> Column:
    """Parse net votes: '0' to '99' as is, '爆' as 100, 'X1' to 'X9' as -10 to -90, 'XX' as -100, else null."""
    return (
        when(badge.rlike(r"\A[0-9]{1,2}\z"), badge.try_cast("int"))
        .when(badge == "爆", 100)
        .when(badge.rlike(r"\AX[1-9]\z"), substring(badge, 2, 1).try_cast("int") * -10)
        .when(badge == "XX", -100)
    )


def title_category(title: Column) -> Column:
    """Extract the tag between a title's first '[' and the next ']', or '' if there is none."""
    return coalesce(regexp_extract(title, r"\A[^\[]*+\[([^\]]*+)\]", 1), lit(""))

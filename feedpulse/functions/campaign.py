"""Install-campaign parsing of the ``referrer`` text.

A referrer is ``k=v`` pairs joined by ``&`` in any order.  When it is null,
empty, or any pair lacks exactly one ``=``, the campaign is
('unknown', '', '').  Otherwise source, medium and campaign are the lower-cased
values of utm_source, utm_medium and utm_campaign (defaults 'unknown', '',
''; a repeated key keeps its last value), followed by the fixed renames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed value renames applied after parsing: (field, value, replacement).
RENAMES = (
    ("source", "(not%20set)", "facebook"),
    ("source", "cherrymobile", "cosmic"),
    ("medium", "(not%20set)", "facebook"),
    ("campaign", "cedu", "cebu"),
)


def _value_of(pairs: Column, key: str) -> Column:
    hits = F.filter(pairs, lambda p: F.split(p, "=", -1)[0] == F.lit(key))
    last = F.try_element_at(hits, F.lit(-1))
    return F.lower(F.split(last, "=", -1)[1])


def _rename(col: Column, field: str) -> Column:
    for f, old, new in RENAMES:
        if f == field:
            col = F.when(col == old, F.lit(new)).otherwise(col)
    return col


def campaign_of(referrer: str | Column = "referrer") -> Column:
    """Struct (utm_source, utm_medium, utm_campaign) parsed from a referrer."""
    r = F.col(referrer) if isinstance(referrer, str) else referrer
    pairs = F.split(r, "&", -1)
    bad = r.isNull() | (r == "") | F.exists(pairs, lambda p: F.size(F.split(p, "=", -1)) != 2)
    source = _rename(F.coalesce(_value_of(pairs, "utm_source"), F.lit("unknown")), "source")
    medium = _rename(F.coalesce(_value_of(pairs, "utm_medium"), F.lit("")), "medium")
    camp = _rename(F.coalesce(_value_of(pairs, "utm_campaign"), F.lit("")), "campaign")
    return F.when(bad, F.struct(F.lit("unknown").alias("utm_source"), F.lit("").alias("utm_medium"),
                                F.lit("").alias("utm_campaign"))).otherwise(
        F.struct(source.alias("utm_source"), medium.alias("utm_medium"), camp.alias("utm_campaign"))
    )


def campaign_sql(referrer: str = "referrer") -> dict[str, str]:
    """The same parse as DuckDB SQL expressions, for reference queries."""
    pairs = f"string_split({referrer}, '&')"
    bad = f"({referrer} is null or {referrer} = '' or len(list_filter({pairs}, lambda p: len(string_split(p, '=')) <> 2)) > 0)"

    def val(key: str) -> str:
        return (f"lower(list_transform(list_filter({pairs}, lambda p: string_split(p, '=')[1] = '{key}'), "
                f"lambda p: string_split(p, '=')[2])[-1])")

    def ren(expr: str, field: str) -> str:
        for f, old, new in RENAMES:
            if f == field:
                expr = f"(case when {expr} = '{old}' then '{new}' else {expr} end)"
        return expr

    return {
        "utm_source": f"(case when {bad} then 'unknown' else {ren(f'coalesce({val('utm_source')}, ' + chr(39) + 'unknown' + chr(39) + ')', 'source')} end)",
        "utm_medium": f"(case when {bad} then '' else {ren(f'coalesce({val('utm_medium')}, ' + chr(39) + chr(39) + ')', 'medium')} end)",
        "utm_campaign": f"(case when {bad} then '' else {ren(f'coalesce({val('utm_campaign')}, ' + chr(39) + chr(39) + ')', 'campaign')} end)",
    }

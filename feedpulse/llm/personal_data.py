"""Personal data in texts: exact forms, and further spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers
are matched by their forms and checked (number ranges, check digit, digit
count).  Other candidates - national phone numbers, identity numbers and
opaque tokens such as keys - are voted on by labelers that look at the form,
at lists of telling words and at the text just before.  Expectation
maximisation over the vote patterns estimates how reliable each labeler is;
the resulting probabilities train a classifier of span features, which
decides.  Everything that touches texts is a built-in Spark expression, and
only counts of vote and feature patterns reach the driver.

Positions are in characters, ends exclusive.  Null and empty texts hold no
spans.  No form crosses a line break.  Of overlapping matches of one form the
leftmost counts.  Repeated rows each get their own spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import chain
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_dir

# Possessive groups keep long runs linear and off the stack; a form starts only where a run of its
# characters starts, or right after the match before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

NATIONAL = r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"
IDENTITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]{0,64}[0-9])[A-Za-z0-9+/_-]{20,}+"
BEFORE = 24              # characters before a candidate that labelers see
BLOCK = 64               # matches that are folded at once
FAR = 2**31 - 1

PRIVATE_WORDS = "phone|tel|call|mobile|fax|ssn|social|passport|token|key|secret|password|passwd|auth"
PUBLIC_WORDS = "isbn|version|order|invoice|sha|md5|commit|hash|http|page|figure|id="
DUMMY_VALUES = "(?i)^(?:123-45-6789|000-00-0000|[0()-]+|.*(?:example|sample|dummy|xxxx).*)$"


def _held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def before_each(values: Column, first: Column, merge: Callable[[Column, Column], Column], levels: int = 3) -> Column:
    """For each of some integers, ``first`` merged with all that stand before it; ``merge`` is associative.

    Blocks are folded apart and their totals in the same way, so no fold copies a list that grows with the array."""
    def short(part: Column, start: Column) -> Column:
        begin = F.struct(start.alias("now"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(part, begin, lambda done, v: F.struct(merge(done["now"], v).alias("now"), F.concat(done["all"], F.array(done["now"])).alias("all")),
                           lambda done: done["all"])

    if not levels:
        return short(values, first)
    cut = lambda whole: F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(whole, at, F.lit(BLOCK)))
    totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, first, lambda a, b: merge(a, b)))
    return _held(values, lambda whole: F.when(F.size(whole) <= BLOCK, short(whole, first)).otherwise(
        _held(cut(whole), lambda parts: F.flatten(F.zip_with(parts, before_each(totals(parts), first, merge, levels - 1), short)))))


def located(text: Column, form: str) -> Column:
    """Leftmost matches of ``form``: array of (start, end, value, before)."""
    pairs = F.filter(F.zip_with(F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1),
                                lambda value, gap: F.struct(value.alias("value"), gap.alias("gap"))), lambda pair: pair["value"].isNotNull())

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(BEFORE)).alias("before"))

    lengths = lambda found: F.transform(found, lambda pair: F.length(pair["gap"]) + F.length(pair["value"]))
    return _held(pairs, lambda found: F.zip_with(found, before_each(lengths(found), F.lit(0), lambda a, b: a + b), span))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans``, sorted and apart from each other, that overlap none of ``others``."""
    mark = lambda own: lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"))
    line = F.sort_array(F.concat(F.transform(spans, mark(True)), F.transform(others, mark(False))))

    def free(line: Column) -> Column:
        """Whether each of ``spans`` starts after the others before it end, and ends before the next one starts."""
        ended = before_each(F.transform(line, lambda s: F.when(s["own"], 0).otherwise(s["end"])), F.lit(0), F.greatest)
        coming = F.reverse(before_each(F.reverse(F.transform(line, lambda s: F.when(s["own"], FAR).otherwise(s["start"]))), F.lit(FAR), F.least))
        early = F.zip_with(line, ended, lambda s, end: F.struct(s["own"].alias("own"), s["end"].alias("end"), (end <= s["start"]).alias("free")))
        both = F.zip_with(early, coming, lambda s, start: F.when(s["own"], s["free"] & (s["end"] <= start)))
        return F.filter(both, lambda s: s.isNotNull())

    kept = _held(_held(line, free), lambda flags: F.filter(spans, lambda s, i: F.get(flags, i)))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(kept)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    def worth(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def exact_spans(text: Column) -> Column:
    """Checked spans of the four exact kinds, by kind and start: array of (kind, start, end)."""
    small = lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255)
    card = lambda v: F.when(F.length(_digits(v)).between(13, 19), passes_luhn(_digits(v))).otherwise(False)
    kinds = ((EMAIL, text.contains("@"), lambda v: F.lit(True)), (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: F.forall(F.split(v, r"\."), small)),
             (CARD, text.rlike("[0-9][ -]?[0-9]"), card), (PHONE, text.contains("+"), lambda v: F.length(_digits(v)).between(9, 15)))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")

    def checked(kind: str, form: str, hint: Column, passes: Callable[[Column], Column]) -> Column:
        kept = F.filter(located(text, form), lambda s: passes(s["value"]))
        return F.when(hint, F.transform(kept, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))).otherwise(none)

    return F.concat(*(checked(kind, *rest) for kind, rest in zip(KINDS, kinds)))


def _votes(kind: Column, value: Column, before: Column) -> Column:
    """One letter per labeler: y personal, n not, - no opinion."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(no, "n").when(yes, "y").otherwise("-")
    near = F.lower(before)
    form = vote(value.rlike(r"^\([0-9]{3}\) |^[0-9]{3}-[0-9]{2,3}-[0-9]{4}$|^[0-9a-fA-F]{32,}$"), value.rlike("^[A-Za-z/_-]*[0-9]{1,3}$"))
    words = vote(near.rlike(f"(?:{PRIVATE_WORDS})"), near.rlike(f"(?:{PUBLIC_WORDS})"))
    dummy = vote(F.lit(False), value.rlike(DUMMY_VALUES))
    context = vote(near.rlike("[:=] ?[\"'(]?$"), near.rlike("[/#@.][\"']?$"))
    return F.concat(form, words, dummy, context)


def candidates(text: Column) -> Column:
    """Possible spans of further kinds: array of (kind, start, end, votes, traits)."""
    def describe(s: Column) -> Column:
        value, before = s["value"], s["before"]
        kind = F.when(value.rlike("^[0-9]{3}-[0-9]{2}-"), "identity").when(F.length(value) >= 20, "token").otherwise("national_phone")
        traits = F.array(F.concat(F.lit("kind "), kind), F.concat(F.lit("length "), F.least(F.length(value) / 8, F.lit(9)).cast("int")),
                         F.concat(F.lit("letters "), value.rlike("[A-Za-z]").cast("string")), F.concat(F.lit("mixed case "), value.rlike("[a-z].*[A-Z]|[A-Z].*[a-z]").cast("string")),
                         F.concat(F.lit("before "), F.when(before.rlike("[A-Za-z] $"), "word").when(before.rlike("[:=] ?[\"'(]?$"), "sign").otherwise("other")))
        return F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _votes(kind, value, before).alias("votes"), traits.alias("traits"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,votes:string,traits:array<string>>>")
    return F.when(text.rlike("[0-9]"), F.transform(located(text, f"{NATIONAL}|{IDENTITY}|{TOKEN}"), describe)).otherwise(none)


def vote_probabilities(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that a span with each vote pattern is personal, by expectation maximisation."""
    share = {p: (1 + p.count("y")) / (2 + p.count("y") + p.count("n")) for p in patterns}
    for _ in range(rounds):
        prior = [1.0, 1.0]
        seen = [defaultdict(lambda: 1.0) for _ in range(2)]
        for p, n in patterns.items():
            for y, weight in ((1, n * share[p]), (0, n * (1 - share[p]))):
                prior[y] += weight
                for place_vote in enumerate(p):
                    seen[y][place_vote] += weight
        for p in patterns:
            odds = log(prior[1] / prior[0]) + sum(log(seen[1][v] / (prior[1] + 1)) - log(seen[0][v] / (prior[0] + 1)) for v in enumerate(p) if v[1] != "-")
            share[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return share


def trait_weights(counts: list[tuple[str, list[str], int]]) -> dict[str, float]:
    """Log odds per span trait from (votes, traits, count), with the prior under ``""``."""
    patterns: dict[str, int] = defaultdict(int)
    for votes, _, n in counts:
        patterns[votes] += n
    share = vote_probabilities(dict(patterns))
    seen: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for votes, traits, n in counts:
        for trait in ["", *traits]:
            seen[trait][1] += n * share[votes]
            seen[trait][0] += n * (1 - share[votes])
    base = log(seen[""][1] / seen[""][0])
    return {t: log(y / n) - (base if t else 0.0) for t, (n, y) in seen.items()}


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col`` and with exact and spans: arrays of (kind, start, end).

    ``exact`` holds the checked spans of the exact kinds; ``spans`` adds what the classifier accepts."""
    checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, "exact", "spans", "_open")]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(*kept, exact_spans(text).alias("exact"), candidates(text).alias("_open"))
    found = found.select(*kept, "exact", apart_from(F.col("_open"), F.col("exact")).alias("_open")).checkpoint()
    counts = found.select(F.explode("_open").alias("c")).groupBy("c.votes", "c.traits").count().collect()  # a few hundred patterns
    weights = trait_weights([tuple(r) for r in counts])
    if counts:
        table = F.create_map(*chain.from_iterable((F.lit(t), F.lit(w)) for t, w in weights.items()))
        odds = lambda c: F.aggregate(c["traits"], F.lit(weights[""]), lambda a, t: a + F.coalesce(table[t], F.lit(0.0)))
        more = F.transform(F.filter("_open", lambda c: odds(c) > 0), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
        return found.select(*kept, "exact", F.concat("exact", F.array_sort(more)).alias("spans"))
    return found.select(*kept, "exact", F.col("exact").alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of the exact spans of every document, and all spans as text."""
    found = find(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("exact"), 256).alias("base_sha256"), joined("spans").alias("spans"))

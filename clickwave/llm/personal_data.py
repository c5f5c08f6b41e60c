"""Personal data in texts: fixed patterns, and contexts learnt from what they find.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  These finds are the seeds of a bootstrap: the two words before a
find are a context, contexts and the values seen in them form a graph, and a few
rounds of scoring pass confidence from values to contexts and back.  Other
identifier-like words that stand in a context of high confidence are reported as
well, with the context's kind.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwave.llm.common import saved

#: The patterns, with possessive quantifiers and look-behinds added that change no match but keep
#: long runs of fitting characters from being tried again from each position.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: A word of six characters or more with a digit or an @: what an unseen identifier may look like.
IDENTIFIER = r"(?<![0-9A-Za-z._@-])(?=[A-Za-z._-]*+[0-9@])[0-9A-Za-z._@-]{6,}+"

#: Bits of the table that word pairs are looked up in before they are counted.
FILTER_BITS = 1 << 18

FOUND = "array<struct<kind:int,start:int,end:int,value:string,context:string>>"


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a match of a pattern is a find: what its form alone doesn't tell."""
    digits = lambda f: F.regexp_replace(f["value"], "[^0-9]", "")
    too_large = lambda part: (F.length(F.ltrim(part, F.lit("0"))) > 3) | (
        F.right(part, F.lit(3)).cast("int") > 255
    )
    checks = {
        "email": lambda f: F.lit(True),
        "ip": lambda f: ~F.exists(F.split(f["value"], r"\."), too_large),
        "card": lambda f: F.length(digits(f)).between(13, 19) & F.call_function("luhn_check", digits(f)),
        "phone": lambda f: F.length(digits(f)).between(9, 15),
    }
    return checks[kind]


def _context(before: Column) -> Column:
    """The last two words of the text before a find, in lower case; empty if there are fewer."""
    words = F.regexp_extract(before, r"(?<!\S)(\S++\s++\S++)\s++$", 1)
    return F.regexp_replace(F.lower(words), r"\s+", " ")


def _finds(text: Column, kind: int, pattern: str) -> Column:
    """All matches with their places in code points: the text is cut at them and lengths add up."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda before, value: F.struct(before.alias("before"), value.alias("value")),
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.char_length(part["value"])
        find = F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            part["value"].alias("value"),
            _context(part["before"]).alias("context"),
        )
        more = F.struct(end.alias("at"), F.array_append(done["out"], find).alias("out"))
        return F.when(part["value"].isNull(), done).otherwise(more)

    none = F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("out"))
    return F.aggregate(parts, none, add, lambda done: done["out"])


def _base(text: Column) -> Column:
    """Valid finds of all patterns, by kind and place."""
    found = [
        F.filter(_finds(text, i, PATTERNS[kind]), _valid(kind))
        for i, kind in enumerate(KINDS)
    ]
    return F.concat(*found)


def _trusted_contexts(
    texts: DataFrame, finds: DataFrame, support: int, confidence: float, rounds: int
) -> DataFrame:
    """``context, kind`` pairs that nearly always introduce personal data of that kind.

    ``finds`` holds ``kind, value, context`` of seeds and, with a null kind, of
    other identifiers.  A context's confidence is the score of all values seen in
    it over how often it occurs before any word; a value's score is 1 for seeds,
    else the confidence of its best context.  A context needs ``support``
    different values of high score, so what one round finds can carry contexts
    that hold no seeds in the next.
    """
    graph = finds.where("context != ''").groupBy("context", "value", "kind").count()
    held = graph.groupBy("context").agg(F.countDistinct("value").alias("values"))
    graph = saved(graph.join(held.where(F.col("values") >= support), "context"), "contexts")

    seeds = graph.where("kind is not null").select(
        "context", "value", "count", F.col("kind").alias("as_kind"), F.lit(1.0).alias("score")
    )
    others = graph.where("kind is null").select("context", "value", "count")
    trusted = graph.sparkSession.createDataFrame([], "context string, as_kind int, trust double")
    counted = trusted.select("context", F.lit(0).cast("long").alias("occurs"))
    scored = seeds
    for _ in range(rounds):
        # Only a context with enough values of high score can be trusted; no other one is counted.
        sure = scored.where(F.col("score") >= confidence).groupBy("context", "as_kind")
        sure = saved(sure.agg(F.countDistinct("value").alias("support")).where(F.col("support") >= support), "contexts")
        new = saved(sure.select("context").distinct().join(counted, "context", "left_anti"), "contexts")
        if not new.isEmpty():
            counted = saved(counted.unionByName(_occurrences(texts, new)), "contexts")
        trust = F.least(F.lit(1.0), F.sum(F.col("score") * F.col("count")) / F.max("occurs")).alias("trust")
        supported = scored.join(sure, ["context", "as_kind"]).join(counted, "context")
        trusted = saved(supported.groupBy("context", "as_kind").agg(trust), "contexts")
        if trusted.isEmpty():
            break
        values = others.join(trusted, "context").groupBy("value", "as_kind").agg(F.max("trust").alias("score"))
        scored = seeds.unionByName(others.join(values, "value").select(seeds.columns))
    return trusted.where(F.col("trust") >= confidence).select("context", F.col("as_kind").alias("kind"))


def _occurrences(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """``context, occurs``: how often each of the contexts stands in all texts.

    A table of bits, one for each hash of a context, passes few other word pairs.  Every
    task counts what passes, so a common context is joined as a count and not as often
    as it occurs.
    """
    bit = F.pmod(F.xxhash64("context"), F.lit(FILTER_BITS))
    blocks = contexts.select(bit.alias("bit")).groupBy(F.expr("int(bit div 64)").alias("block"))
    table = [0] * (FILTER_BITS // 64)
    for row in blocks.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).collect():  # of fixed size
        table[row.block] = row.bits
    table = F.split(F.lit(" ".join(map(str, table))), " ").cast("array<bigint>")
    is_set = F.getbit(F.get(table, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1

    words = F.split(F.lower("text"), r"\s+")
    pairs = F.zip_with(
        words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b)
    )
    found = texts.select(F.explode(pairs).alias("context")).where(is_set)
    counts = found.groupBy("context").agg(F.count("*").alias("occurs"))
    return counts.join(contexts, "context", "left_semi")


def with_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    support: int = 5,
    confidence: float = 0.8,
    rounds: int = 3,
) -> DataFrame:
    """``docs`` with two more columns, ``__base`` and ``__learnt``: personal data in each text.

    Both are arrays of ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in
    code points, end exclusive, ``value`` and ``context``, sorted by kind and
    start.  ``__base`` holds the valid matches of the patterns, ``__learnt`` what
    stands in a trusted context and overlaps none of them.  A context is trusted
    if ``support`` different seeds, or values learnt from other trusted contexts,
    stand in it and its confidence is reached.

    Null and empty texts hold nothing.  Rows are neither merged nor dropped, also
    when they repeat.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    marked = docs.withColumn("__row", F.monotonically_increasing_id()).withColumn("__base", _base(text))
    overlaps = lambda a: F.exists("__base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
    others = F.filter(_finds(text, -1, IDENTIFIER), lambda a: ~overlaps(a))
    marked = saved(marked.withColumn("__others", others), "personal-data")

    seeds = marked.select(F.inline("__base")).select("kind", "value", "context")
    unknown = marked.select("__row", F.inline("__others")).drop("kind")
    finds = seeds.unionByName(unknown.select(F.lit(None).cast("int").alias("kind"), "value", "context"))
    trusted = _trusted_contexts(docs.select(text.alias("text")), finds, support, confidence, rounds)
    learnt = (
        unknown.join(trusted, "context")
        .groupBy("__row")
        .agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end", "value", "context"))).alias("__learnt"))
    )
    none = F.array().cast(FOUND)
    joined = marked.drop("__others").join(learnt, "__row", "left").drop("__row")
    return joined.withColumn("__learnt", F.coalesce("__learnt", none))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    text = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, text), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in the texts replaced by its kind, as in ``[email]``.

    Where finds overlap, all their text goes and the first one names it.  Texts
    without personal data, null ones included, stay as they are.
    """
    found = with_personal_data(docs, text_col)
    text = F.col(f"`{text_col}`")
    by_place = F.array_sort(
        F.transform(
            F.concat("__base", "__learnt"),
            lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
        )
    )
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def cut(done: Column, s: Column) -> Column:
        fresh = F.concat(
            done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"])
        )
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))
    clean = F.when(F.size(by_place) == 0, text).otherwise(F.aggregate(by_place, start, cut, rest))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])

"""Sanitising personal data, and the terms that reveal it.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Words in a
document with such a value can give it away when they occur with hardly anything else.  Over
the whole corpus, a term t discloses the share

    log(n(t, e) N / (n(t) n(e))) / log(N / n(e))

of what there is to know about the value e: N documents, n(t) with the term, n(e) with the
value, and n(t, e) with both.  It is 1 when the term always means the value and 0 when they
are independent.  Terms at or above a threshold, seen with the value in several different
contexts, are removed with it.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Workspace

# Each pattern can only start where a greedy run starts, or right after the last match, so
# that long runs are read once.
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12}(?:[\x20-]?[0-9])*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
TERM = "term"
CONTEXT = 60  # characters on either side of a value that tell its contexts apart
AROUND = 5  # words on either side of a term that do so for terms anywhere in the document
LEAST_CONTEXTS = 3
DISCLOSURE = 0.8
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    digits = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda: F.length(digits).between(13, 19) & _luhn(digits),
        "phone": lambda: F.length(digits).between(9, 15),
    }[kind]()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not again for each element that ``use`` looks at."""
    return F.transform(F.array(value), use)[0]


def _placed(text: Column, pattern: Column, found: Column, kind: str) -> Column:
    """Matches with their places in characters: the lengths of the gaps between them and of the matches before.

    The lengths before a match are summed over whole blocks first, then within its own block, so
    that a text with very many matches takes little longer than its length asks for.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    width = F.ceil(F.sqrt(F.size(found))).cast("int")

    def total(lengths: Column, start: Column, n: Column) -> Column:
        return F.aggregate(F.slice(lengths, start + 1, n), F.lit(0), lambda a, x: a + x)

    def spans(gaps: Column) -> Column:
        steps = F.zip_with(gaps, found, lambda gap, value: gap + F.coalesce(F.length(value), F.lit(0)))
        return _once(steps, lambda steps: _once(
            F.transform(F.sequence(F.lit(0), width - 1), lambda block: total(steps, block * width, width)),
            lambda blocks: F.transform(found, lambda value, i: _once(
                total(blocks, F.lit(0), F.floor(i / width).cast("int")) + total(steps, i - i % width, i % width) + F.get(gaps, i),
                lambda start: F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")),
            )),
        ))

    return F.when(F.size(found) > 0, _once(gaps, spans)).otherwise(F.array().cast(SPANS))


def find_values(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found``: the pattern matches in ``text``, by kind in the order of PATTERNS, then by place."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    matches = docs.select("*", *[
        (F.when(F.contains(text, F.lit(NEEDED[k])), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none) if NEEDED[k] else F.regexp_extract_all(text, F.lit(p), F.lit(0))).alias(f"_{k}")
        for k, p in PATTERNS.items()
    ])

    def valid_spans(kind: str) -> Column:
        return F.filter(_placed(text, F.lit(PATTERNS[kind]), F.col(f"_{kind}"), kind), lambda span: _valid(kind, span["value"]))

    return matches.withColumn("found", F.concat(*map(valid_spans, PATTERNS))).drop(*[f"_{k}" for k in PATTERNS])


def _terms(text: Column) -> Column:
    """Distinct lower-case words of three or more letters."""
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), lambda w: F.length(w) > 2)


def _surroundings(text: Column) -> Column:
    """Every lower-case word of three or more letters with a hash of the words around it."""

    def placed(words: Column) -> Column:
        around = F.transform(words, lambda w, i: F.struct(w.alias("term"), F.xxhash64(F.slice(words, F.greatest(i + 1 - AROUND, F.lit(1)), 2 * AROUND + 1)).alias("around")))
        return F.filter(around, lambda w: F.length(w["term"]) > 2)

    # As the only element of an array, the words are split once and not again for each of them.
    return F.transform(F.array(F.split(F.lower(text), r"[^\p{L}]+")), placed)[0]


def disclosing_terms(found: DataFrame, space: Workspace, threshold: float = DISCLOSURE, least_contexts: int = LEAST_CONTEXTS) -> DataFrame:
    """``term`` for every term that discloses some value; ``found`` is the result of ``find_values``."""
    documents = found.count()
    rows = found.where(F.size("found") > 0).select(F.monotonically_increasing_id().alias("doc"), "text", "found")
    rows = space.save(rows, "rows")
    held = rows.select("doc", F.explode(F.transform("found", lambda s: F.lower(s["value"]))).alias("value")).groupBy("doc", "value").agg(F.count("*").alias("matches"))
    values = held.groupBy("value").agg(F.count("*").alias("with_value"), F.sum("matches").alias("matches"))
    # Each context takes a match of its own, and a value in every document tells nothing about any of them.
    values = space.save(values.where((F.col("matches") >= least_contexts) & (F.col("with_value") < documents)).drop("matches"), "values")
    if values.isEmpty():
        return values.select(F.col("value").alias("term"))
    held = space.save(held.join(values, "value").select("doc", "value"), "held")
    texts = space.save(rows.join(held.groupBy("doc").agg(F.collect_list("value").alias("values")), "doc"), "texts_with_values")

    # Each row has a term and a value once for each document.
    together = texts.select("values", F.explode(_terms(F.col("text"))).alias("term")).select("term", F.explode("values").alias("value")).groupBy("term", "value").agg(F.count("*").alias("together"))
    counted = found.select(F.explode(_terms(F.coalesce("text", F.lit("")))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    known = F.log(F.col("together") * F.lit(float(documents)) / (F.col("with_term") * F.col("with_value")))
    enough = known >= threshold * F.log(F.lit(float(documents)) / F.col("with_value"))
    pairs = space.save(together.join(values, "value").join(counted, "term").where(enough).select("term", "value"), "pairs")

    # Contexts are told apart by the text around the value for terms near it, and by the words around the term, once for each document, for all.
    near = texts.select("values", "text", F.explode("found").alias("span")).where(F.array_contains("values", F.lower("span.value"))).select(
        F.lower("span.value").alias("value"),
        # Words cut at the far ends are left out.
        F.concat_ws(
            " ", F.regexp_replace(F.expr(f"substring(text, greatest(span.start - {CONTEXT}, 0) + 1, least(span.start, {CONTEXT}))"), r"^\S+", ""),
            F.regexp_replace(F.expr(f"substring(text, span.end + 1, {CONTEXT})"), r"\S+$", ""),
        ).alias("context"),
    )
    near = near.select("value", F.xxhash64("context").alias("context"), F.explode(_terms(F.col("context"))).alias("term")).join(pairs, ["term", "value"])
    anywhere = texts.select("doc", "values", F.explode(_surroundings(F.col("text"))).alias("at")).select("doc", F.explode("values").alias("value"), "at.*").join(pairs, ["term", "value"])
    anywhere = anywhere.groupBy("term", "value", "doc").agg(F.xxhash64(F.array_sort(F.collect_set("around"))).alias("context"))

    def several(contexts: DataFrame) -> DataFrame:
        return contexts.groupBy("term", "value").agg(F.countDistinct("context").alias("contexts")).where(F.col("contexts") >= least_contexts).select("term")

    return space.save(several(near).unionByName(several(anywhere)).distinct(), "disclosing")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found`` (pattern matches), ``terms`` (disclosing terms) and ``sanitised`` (the text with each replaced by its kind in brackets).

    Spans are in characters, the end exclusive.  A null text is treated as empty.  Repeated
    rows are sanitised alike, and copies of a context count once as evidence.  Existing
    columns named like the new ones are replaced; all others stay, whatever their names.
    """
    kept = [c for c in docs.columns if c not in ("found", "terms", "sanitised")]
    docs = docs.select(F.struct(*kept).alias("row"), "text")
    space = Workspace(docs.sparkSession, "privacy")
    found = find_values(docs)
    revealing = disclosing_terms(found, space)
    if revealing.isEmpty():
        found = found.withColumn("terms", F.array().cast(SPANS))
    else:
        texts = docs.select(F.xxhash64("text").alias("key"), F.explode(_terms(F.col("text"))).alias("term")).join(revealing, "term")
        by_text = space.save(texts.groupBy("key").agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("any")), "texts")
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("any"), F.lit(r")(?!\p{L})"))
        found = found.withColumn("key", F.xxhash64("text")).join(by_text, "key", "left").withColumn("pattern", pattern)
        matches = F.when(F.col("any").isNotNull(), F.regexp_extract_all("text", "pattern", F.lit(0))).otherwise(F.array().cast("array<string>"))
        found = found.withColumn("matches", matches).withColumn("terms", _placed(F.col("text"), F.col("pattern"), F.col("matches"), TERM))
    sanitised = _replaced(F.coalesce("text", F.lit("")), F.concat("found", "terms"))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "found", "terms", sanitised.alias("sanitised"))


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind; of overlapping spans the first names the kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(done: Column, s: Column) -> Column:
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        apart = s["start"] >= done["at"]
        return F.struct(
            F.when(apart, F.concat(done["out"], between, F.lit("["), s["kind"], F.lit("]"))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
